"""What sells: products bought together, and how much each will sell next month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillspark.functions.columns import is_booked, month_start, period_bounds
from tillspark.functions.distributed import task_count

# Sale lines per task when products are paired: each task sorts and adds up the pairs of about so many lines.
LINES_PER_TASK = 500_000
# Months that a forecast averages.
FORECAST_MONTHS = 6


def bought_together(tickets: DataFrame, lines: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The k products that share the largest part of their baskets with each product.

    A basket is the set of known products on a booked ticket. Pairs are added up where their baskets are built. Rows of
    two or three ids are so narrow that tasks sized by bytes would hold many millions of them, so the number of tasks
    follows the number of lines.
    """
    tasks = task_count(lines, LINES_PER_TASK)
    booked = tickets.where(is_booked()).select(F.col("id").alias("sale_id")).repartition(tasks, "sale_id")
    known = lines.select("sale_id", "item_id").join(products.select(F.col("id").alias("item_id")), "item_id", "left_semi")
    baskets = (known.repartition(tasks, "sale_id").join(booked, "sale_id").groupBy("sale_id")
               .agg(F.collect_set("item_id").alias("items")))
    held = (baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("baskets"))
            .repartition(tasks, "item"))
    pairs = (baskets.select(F.explode("items").alias("a"), "items")
             .select("a", F.explode(F.filter("items", lambda b: b > F.col("a"))).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("together")))
    scored = (pairs.repartition(tasks, "a").join(held.select(F.col("item").alias("a"), F.col("baskets").alias("_a")), "a")
              .repartition(tasks, "b").join(held.select(F.col("item").alias("b"), F.col("baskets").alias("_b")), "b")
              .withColumn("score", F.col("together") / (F.col("_a") + F.col("_b") - F.col("together"))))
    both = F.array(F.struct(F.col("a").alias("item_id"), F.col("b").alias("companion_id")),
                   F.struct(F.col("b").alias("item_id"), F.col("a").alias("companion_id")))
    closest = Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("together").desc(), "companion_id")
    return (scored.select(F.explode(both).alias("_p"), "together", "score").select("_p.*", "together", "score")
            .withColumn("rank", F.row_number().over(closest)).where(F.col("rank") <= k)
            .select("item_id", "rank", "companion_id", "together", "score"))


def forecast_demand(tickets: DataFrame, lines: DataFrame, products: DataFrame, month: str) -> DataFrame:
    """Units each product will sell in ``month`` (``YYYY-MM``): its average over the six months before.

    Only tickets from before the month are read. Single months are noisy, and the average has a smaller
    error than the last month alone. A product without sales gets 0, as does one with more returned than sold.
    """
    start = period_bounds("month", month)[2]
    months = [_months_before(start, n) for n in range(1, FORECAST_MONTHS + 1)]
    low, high = (dt.datetime(m.year, m.month, 1, tzinfo=dt.timezone.utc) for m in (months[-1], start))
    sales = (tickets.where(is_booked() & (F.col("timestamp") >= F.lit(low)) & (F.col("timestamp") < F.lit(high)))
             .select(F.col("id").alias("sale_id"), (month_start("timestamp") == F.lit(months[0])).alias("_last")))
    units = F.coalesce("quantity", F.lit(0))
    sold = (lines.select("sale_id", "item_id", "quantity").join(sales, "sale_id").groupBy("item_id")
            .agg(F.sum(units).alias("units"), F.sum(F.when(F.col("_last"), units).otherwise(0)).alias("last")))
    average = F.greatest(F.coalesce("units", F.lit(0)) / F.lit(FORECAST_MONTHS), F.lit(0.0))
    return (products.select(F.col("id").alias("item_id")).join(sold, "item_id", "left")
            .select("item_id", F.coalesce("last", F.lit(0)).cast("long").alias("last_month_units"),
                    average.alias("forecast_units")))


def _months_before(month: dt.date, n: int) -> dt.date:
    at = month.year * 12 + month.month - 1 - n
    return dt.date(at // 12, at % 12 + 1, 1)


BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
  SELECT DISTINCT l.sale_id, l.item_id
  FROM ticket_lines l JOIN products p ON p.id = l.item_id JOIN tickets t ON t.id = l.sale_id
  WHERE t.status IS NULL OR t.status IN ('completed', 'pending', 'preparing', 'ready')
), held AS (SELECT item_id, count(*) AS n FROM baskets GROUP BY item_id),
pairs AS (
  SELECT a.item_id, b.item_id AS companion_id, count(*) AS together
  FROM baskets a JOIN baskets b ON b.sale_id = a.sale_id AND b.item_id <> a.item_id GROUP BY ALL
), scored AS (
  SELECT p.item_id, companion_id, together, together / (x.n + y.n - together) AS score
  FROM pairs p JOIN held x ON x.item_id = p.item_id JOIN held y ON y.item_id = p.companion_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, together DESC, companion_id) AS rank,
       companion_id, together, score
FROM scored QUALIFY rank <= 5
"""

FORECAST_DECEMBER_2025_SQL = """
WITH sold AS (
  SELECT l.item_id, sum(coalesce(l.quantity, 0)) AS units,
         sum(CASE WHEN t.timestamp >= TIMESTAMPTZ '2025-11-01 00:00:00+00' THEN coalesce(l.quantity, 0) ELSE 0 END) AS last
  FROM ticket_lines l JOIN tickets t ON t.id = l.sale_id
  WHERE t.timestamp >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND t.timestamp < TIMESTAMPTZ '2025-12-01 00:00:00+00'
    AND (t.status IS NULL OR t.status IN ('completed', 'pending', 'preparing', 'ready'))
  GROUP BY l.item_id
)
SELECT p.id AS item_id, CAST(coalesce(last, 0) AS BIGINT) AS last_month_units, greatest(coalesce(units, 0) / 6, 0) AS forecast_units
FROM products p LEFT JOIN sold ON sold.item_id = p.id
"""
