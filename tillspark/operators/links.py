"""Records that contradict others: links to unknown records, and totals that do not follow from their lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillspark.functions.columns import zero_if_missing

# Links between the shop's tables: table, column, and the table whose ids it names.
LINKS = (("ticket_lines", "sale_id", "tickets"), ("ticket_lines", "item_id", "products"),
         ("stock_adjustments", "item_id", "products"), ("products", "category_id", "categories"),
         ("tickets", "customer_id", "shoppers"), ("tickets", "branch_id", "branches"),
         ("tickets", "completed_at_branch_id", "branches"), ("staff", "branch_id", "branches"))


def broken_rows(table: DataFrame, column: str, target: DataFrame) -> DataFrame:
    """Rows whose ``column`` names no id of ``target``. NULL names nothing and is not broken."""
    ids = target.select(F.col("id").alias(column))
    return table.where(F.col(column).isNotNull()).join(ids, column, "left_anti").select(*table.columns)


def broken_links(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per link: rows that name something, rows that name an unknown id, and how many such ids."""
    report = None
    for name, column, target in LINKS:
        # Counted per value first, so that a popular value is one row in the lookup.
        values = (tables[name].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("id"))
                  .agg(F.count(F.lit(1)).alias("n")))
        looked_up = values.join(tables[target].select("id", F.lit(True).alias("_known")), "id", "left")
        missing = F.col("_known").isNull()
        row = looked_up.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("linked_rows"),
                            F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).alias("broken_rows"),
                            F.count_if(missing).alias("missing_ids"))
        row = row.select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "*")
        report = row if report is None else report.unionByName(row)
    return report


def wrong_totals(tickets: DataFrame, lines: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Tickets whose amounts are missing or differ from what their lines add up to by more than ``tolerance``.

    ``problem`` is the first that applies: ``missing`` (an amount is NULL or NaN), ``subtotal`` (not the sum of the lines) or
    ``total`` (not subtotal plus tax less discount, at least 0). NULL and NaN in lines and discounts count as 0.
    """
    sums = lines.groupBy(F.col("sale_id").alias("id")).agg(F.sum(zero_if_missing(F.col("quantity") * F.col("price_at_sale"))).alias("_lines"))
    missing = F.lit(False)
    for c in ("subtotal", "tax", "total"):
        missing |= F.col(c).isNull() | F.isnan(c)
    expected = F.greatest(F.col("subtotal") + F.col("tax") - zero_if_missing("discount"), F.lit(0.0))
    problem = (F.when(missing, F.lit("missing"))
               .when(F.abs(F.col("subtotal") - F.col("lines_total")) > tolerance, F.lit("subtotal"))
               .when(F.abs(F.col("total") - expected) > tolerance, F.lit("total")))
    return (tickets.select("id", "subtotal", "tax", "discount", "total").join(sums, "id", "left")
            .withColumn("lines_total", F.coalesce("_lines", F.lit(0.0))).withColumn("problem", problem).where("problem IS NOT NULL")
            .select("id", "problem", "lines_total", "subtotal", F.when(~missing, expected).alias("expected_total"), "total"))


WRONG_TOTALS_SQL = """
WITH sums AS (
  SELECT sale_id, sum(CASE WHEN isnan(quantity * price_at_sale) THEN 0 ELSE coalesce(quantity * price_at_sale, 0) END) AS n
  FROM ticket_lines GROUP BY sale_id
), t AS (
  SELECT t.*, coalesce(s.n, 0) AS lines_total, coalesce(subtotal + tax + total, 'nan') = 'nan' AS missing,
         greatest(subtotal + tax - CASE WHEN isnan(discount) THEN 0 ELSE coalesce(discount, 0) END, 0) AS expected
  FROM tickets t LEFT JOIN sums s ON s.sale_id = t.id
), checked AS (
  SELECT *, CASE WHEN missing THEN 'missing' WHEN abs(subtotal - lines_total) > 0.005 THEN 'subtotal'
                 WHEN abs(total - expected) > 0.005 THEN 'total' END AS problem FROM t)
SELECT id, problem, lines_total, subtotal, CASE WHEN NOT missing THEN expected END AS expected_total, total
FROM checked WHERE problem IS NOT NULL
"""

BROKEN_LINKS_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS linked_rows,
       count(*) FILTER (WHERE {column} NOT IN (SELECT id FROM {target})) AS broken_rows,
       count(DISTINCT {column}) FILTER (WHERE {column} NOT IN (SELECT id FROM {target})) AS missing_ids
FROM {table} WHERE {column} IS NOT NULL
""" for table, column, target in LINKS)
