"""The sales summary of every scope a report can be asked for: a day, month or year, of one branch or of all.

Sales are added up per day and branch first. The wider scopes are sums of those few rows, so
every figure of a month equals the sum over its days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillspark.functions.columns import is_booked, zero_if_null
from tillspark.functions.distributed import task_count
from tillspark.operators.reports import by_category, item_sales, sales_in_period

GRAINS = ("day", "month", "year")
SCOPE = ("grain", "period_start", "branch_id")
# Sale lines per task when items are added up: each may count in six scopes, whose sums the task holds in memory.
LINES_PER_TASK = 200_000


def in_scopes(per_day: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Repeat rows of a day (``period_start``) and ``branch_id`` for every scope that they count in.

    ``branch_id`` NULL stands for all branches. A sale without a branch counts only there.
    """
    day, branch, every = F.col("period_start"), F.col("branch_id"), F.lit(None).cast("long")
    periods = F.array(*[F.struct(F.lit(g).alias("grain"), (day if g == "day" else F.trunc(day, g)).alias("start"))
                        for g in grains])
    choices = F.when(branch.isNull(), F.array(every)).otherwise(F.array(every, branch))
    measures = [c for c in per_day.columns if c not in SCOPE]
    return (per_day.withColumn("_period", F.explode(periods)).withColumn("_branch", F.explode(choices))
            .select("_period.grain", F.col("_period.start").alias("period_start"),
                    F.col("_branch").alias("branch_id"), *measures))


def scope_totals(tickets: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Booked count, total and average, refunded and voided totals of every scope with any ticket."""
    status, booked = F.col("status"), is_booked()

    def total(rows):
        return F.sum(F.when(rows, zero_if_null("total")).otherwise(0.0))

    per_day = (sales_in_period(tickets, "day").groupBy("period_start", "branch_id")
               .agg(F.count_if(booked).alias("transaction_count"), total(booked).alias("total_sales"),
                    total(status == "refunded").alias("refunded_total"), total(status == "voided").alias("voided_total")))
    sums = in_scopes(per_day, grains).groupBy(*SCOPE).agg(
        *[F.sum(c).alias(c) for c in ("transaction_count", "total_sales", "refunded_total", "voided_total")])
    average = F.coalesce(F.try_divide("total_sales", "transaction_count"), F.lit(0.0))
    return sums.select(*SCOPE, "transaction_count", "total_sales", average.alias("average_sale"),
                       "refunded_total", "voided_total")


def scope_tenders(tickets: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Booked count and total of every payment method in every scope."""
    per_day = (sales_in_period(tickets, "day").where(is_booked()).groupBy("period_start", "branch_id", "payment_method")
               .agg(F.count(F.lit(1)).alias("transaction_count"), F.sum(zero_if_null("total")).alias("total_sales")))
    return in_scopes(per_day, grains).groupBy(*SCOPE, "payment_method").agg(
        F.sum("transaction_count").alias("transaction_count"), F.sum("total_sales").alias("total_sales"))


def scope_items(tickets: DataFrame, lines: DataFrame, products: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Units, revenue, cost and profit of every product in every scope.

    A product's days are brought together before they are repeated for their scopes, so the repeated rows are
    added up where they are made. The number of tasks follows the number of lines.
    """
    tasks = task_count(lines, LINES_PER_TASK)
    per_day = item_sales(tickets, lines.repartition(tasks, "sale_id"), "day", by_branch=True).repartition(tasks, "item_id")
    sums = (in_scopes(per_day, grains).groupBy(*SCOPE, "item_id")
            .agg(*[F.sum(c).alias(c) for c in ("total_quantity", "total_revenue", "total_cogs")]))
    return (sums.join(products.select(F.col("id").alias("item_id"), "name"), "item_id")
            .withColumn("total_profit", F.col("total_revenue") - F.col("total_cogs")))


def scope_categories(items: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Revenue, cost and profit of every category in every scope, from the rows of :func:`scope_items`."""
    return by_category(items, products, categories, SCOPE)


SALES_SUMMARY_BY_SCOPE_SQL = """
WITH sales AS (
  SELECT CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day, branch_id, status, coalesce(total, 0) AS total,
         status IS NULL OR status IN ('completed', 'pending', 'preparing', 'ready') AS booked
  FROM tickets WHERE timestamp IS NOT NULL
), choices AS (
  SELECT day, NULL AS branch_id, status, total, booked FROM sales
  UNION ALL SELECT day, branch_id, status, total, booked FROM sales WHERE branch_id IS NOT NULL
), scopes AS (
  SELECT grain, CAST(date_trunc(grain, day) AS DATE) AS period_start, branch_id, status, total, booked
  FROM choices, (VALUES ('day'), ('month'), ('year')) AS g(grain)
)
SELECT grain, period_start, branch_id, count(*) FILTER (WHERE booked) AS transaction_count,
       coalesce(sum(total) FILTER (WHERE booked), 0) AS total_sales,
       coalesce(sum(total) FILTER (WHERE booked) / nullif(count(*) FILTER (WHERE booked), 0), 0) AS average_sale,
       coalesce(sum(total) FILTER (WHERE status = 'refunded'), 0) AS refunded_total,
       coalesce(sum(total) FILTER (WHERE status = 'voided'), 0) AS voided_total
FROM scopes GROUP BY ALL
"""
