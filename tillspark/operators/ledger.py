"""Stock movements: the running ledger, adjustment history and batch adjustments.

Running balances are computed per product in UTC-day chunks (see
:mod:`tillspark.functions.distributed`), so a best-selling product's
movements are spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillspark.functions.columns import month_start, period_bounds, user_or_system, utc_date, zero_if_missing
from tillspark.functions.distributed import chunked_balance, chunked_running, write_once



def _no_day():
    """Chunk for rows without a timestamp; sorts before every real day."""
    return F.make_date(F.lit(1), F.lit(1), F.lit(1))


def stock_movements(tickets: DataFrame, lines: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Signed movements: sale lines subtract at the sale's time, adjustments add at theirs.

    Every status counts, pending and reversed sales included; rows without a
    time are left out.
    """
    sale_times = tickets.where(F.col("timestamp").isNotNull()).select(F.col("id").alias("sale_id"),
                                                                       F.col("timestamp").alias("at"))
    sold = lines.join(sale_times, "sale_id").select(
        "item_id", F.lit("sale").alias("source"), F.col("id").alias("source_id"), "at",
        (-F.col("quantity")).alias("delta"))
    adjusted = adjustments.where(F.col("timestamp").isNotNull()).select(
        "item_id", F.lit("adjustment").alias("source"), F.col("id").alias("source_id"),
        F.col("timestamp").alias("at"), F.col("adjustment").alias("delta"))
    return sold.unionByName(adjusted)


# Order of movements at the same instant: an opening balance first, then sales,
# then adjustments, then stock overwrites from item edits.
_SOURCE_RANK = {"opening": 0, "sale": 1, "adjustment": 2, "set": 3}


def _rank(source):
    expr = F.lit(len(_SOURCE_RANK))
    for name, rank in reversed(list(_SOURCE_RANK.items())):
        expr = F.when(source == name, F.lit(rank)).otherwise(expr)
    return expr


def stock_ledger(movements: DataFrame, stock_sets: DataFrame | None = None,
                 opening: DataFrame | None = None) -> DataFrame:
    """Balance before and after each movement, per item, in time order.

    Ties in time put sales before adjustments, then order by source id. There
    is no floor at 0. Without ``opening`` every item starts at 0.

    ``stock_sets`` (``item_id, source_id, at, stock``) are item edits that
    overwrite the balance; ``opening`` (``item_id, stock``) sets each item's
    balance before its first movement. With either, the balance after a row
    is the last overwrite at or before it plus the deltas since.
    """
    if stock_sets is not None or opening is not None:
        return _ledger_with_overwrites(movements, stock_sets, opening)
    order = [F.col("at"), F.when(F.col("source") == "sale", 0).otherwise(1), F.col("source_id")]
    ran = chunked_running(write_once(movements, "movements"), ["item_id"], utc_date("at"), order, value="delta", out="balance_after")
    return ran.select("item_id", "source", "source_id", "at", "delta",
                      (F.col("balance_after") - F.col("delta")).alias("balance_before"), "balance_after")


def _ledger_with_overwrites(movements: DataFrame, stock_sets: DataFrame | None,
                            opening: DataFrame | None) -> DataFrame:
    rows = movements.select("item_id", "source", "source_id", "at", "delta", F.lit(None).cast("long").alias("_set"))
    if stock_sets is not None:
        rows = rows.unionByName(stock_sets.select(
            "item_id", F.lit("set").alias("source"), "source_id", "at", F.lit(None).cast("long").alias("delta"),
            F.col("stock").cast("long").alias("_set")))
    if opening is not None:
        rows = rows.unionByName(opening.select(
            "item_id", F.lit("opening").alias("source"), F.lit(0).cast("long").alias("source_id"),
            F.lit(None).cast("timestamp").alias("at"), F.lit(None).cast("long").alias("delta"),
            F.coalesce(F.col("stock"), F.lit(0)).cast("long").alias("_set")))
    rows = write_once(rows, "movements")
    order = [F.col("at"), _rank(F.col("source")), F.col("source_id")]  # no time sorts first, as openings must
    ran = chunked_balance(rows, ["item_id"], F.coalesce(utc_date("at"), _no_day()), order, "delta", "_set")
    change = F.col("balance_after") - F.col("balance_before")
    return ran.select("item_id", "source", "source_id", "at", F.when(F.col("_set").isNull(), F.col("delta")).otherwise(change).alias("delta"),
                      "balance_before", "balance_after")


def stock_valuation_history(products: DataFrame, tickets: DataFrame, lines: DataFrame, adjustments: DataFrame,
                            first: str, last: str) -> DataFrame:
    """Stock and its value per product at the end of every month from ``first`` to ``last`` (``YYYY-MM``).

    A product's stock is its balance after all movements, so later movements are taken off it. A unit costs
    what the latest sale up to then froze, or else the product's current cost.
    """
    start, end = period_bounds("month", first)[2], period_bounds("month", last)[1].date()
    # Months outside the range only matter as one sum before it and one after it.
    month = F.least(F.greatest(month_start("at"), F.lit(start)), F.lit(end))
    moved = (stock_movements(tickets, lines, adjustments).groupBy("item_id", month.alias("month"))
             .agg(F.sum(F.coalesce("delta", F.lit(0))).alias("moved")))
    times = tickets.where(F.col("timestamp").isNotNull()).select(F.col("id").alias("sale_id"), F.col("timestamp").alias("at"))
    cost = F.col("cost_price_at_sale")
    costs = (lines.where(cost.isNotNull() & ~F.isnan(cost)).join(times, "sale_id").groupBy("item_id", month.alias("month"))
             .agg(F.max_by(cost, F.struct("at", "id")).alias("cost")))
    months = F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 MONTH"))
    rows = (products.select(F.col("id").alias("item_id"), "stock", "cost_price", F.explode(months).alias("month"))
            .join(moved, ["item_id", "month"], "left").join(costs, ["item_id", "month"], "left"))
    in_time = Window.partitionBy("item_id").orderBy("month")
    later = F.sum("moved").over(in_time.rowsBetween(1, Window.unboundedFollowing))
    latest = F.last("cost", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    return (rows.withColumn("closing_stock", F.coalesce("stock", F.lit(0)) - F.coalesce(later, F.lit(0)))
            .withColumn("unit_cost", F.coalesce(latest, zero_if_missing("cost_price")))
            .where(F.col("month") < F.lit(end))
            .select("item_id", "month", "closing_stock", "unit_cost",
                    (F.col("closing_stock") * F.col("unit_cost")).alias("stock_value")))


def stock_history(adjustments: DataFrame, item_ids: DataFrame | None = None) -> DataFrame:
    """Each item's adjustments ranked newest first (rows without time last), blank users as System."""
    if item_ids is not None:
        adjustments = adjustments.join(item_ids.select("item_id"), "item_id", "left_semi")
    chunk = F.coalesce(utc_date("timestamp"), _no_day())
    order = [F.col("timestamp").desc_nulls_last(), F.col("id").desc()]
    ranked = chunked_running(adjustments, ["item_id"], chunk, order, chunk_order=[F.col("_chunk").desc()],
                             out="rank")
    return ranked.select("item_id", F.col("rank").cast("int").alias("rank"), "id", "adjustment", "reason",
                         user_or_system("username").alias("user"), "timestamp")


def apply_stock_adjustments(products: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Apply signed adjustments to product stock; requests for unknown products are rejected.

    Returns (per-product summary, updated products, one ADJUST_STOCK audit row
    per request with stock before and after, rejected requests).
    """
    known = products.select(F.col("id").alias("item_id"))
    accepted = requests.join(known, "item_id", "left_semi")
    rejects = requests.join(known, "item_id", "left_anti").withColumn("reason", F.lit("unknown_item"))
    opening = products.select(F.col("id").alias("item_id"), F.coalesce("stock", F.lit(0)).alias("old_stock"))
    summary = (accepted.groupBy("item_id")
               .agg(F.sum("adjustment").alias("total_adjustment"), F.count(F.lit(1)).alias("request_count"))
               .join(opening, "item_id")
               .select("item_id", "old_stock", "total_adjustment",
                       (F.col("old_stock") + F.col("total_adjustment")).alias("new_stock"), "request_count"))
    new_stock = summary.select(F.col("item_id").alias("id"), F.col("new_stock").alias("_new"))
    updated = products.join(new_stock, "id", "left").select(
        *[F.coalesce("_new", "stock").alias("stock") if c == "stock" else F.col(c) for c in products.columns])
    chunk = F.coalesce(utc_date("timestamp"), _no_day())
    order = [F.col("timestamp").asc_nulls_first(), F.col("id")]
    # Unknown products drop out in the last join: a join by product before the sums would undo the split into days.
    ran = chunked_running(requests, ["item_id"], chunk, order, value="adjustment", out="_moved")
    after = F.col("old_stock") + F.col("_moved")
    audit = ran.join(opening, "item_id").select(
        F.lit("items").alias("table_name"), F.col("item_id").alias("row_id"), F.lit("ADJUST_STOCK").alias("action"),
        F.format_string("Stock: %d -> %d (%s)", after - F.col("adjustment"), after,
                        F.coalesce("reason", F.lit(""))).alias("details"),
        "username", "timestamp", F.col("id").alias("request_id"))
    return summary, updated, audit, rejects


STOCK_LEDGER_SQL = """
WITH m AS (
  SELECT l.item_id, 'sale' AS source, l.id AS source_id, t."timestamp" AS "at", -l.quantity AS delta, 0 AS o
  FROM ticket_lines l JOIN tickets t ON t.id = l.sale_id WHERE t."timestamp" IS NOT NULL
  UNION ALL
  SELECT item_id, 'adjustment', id, "timestamp", adjustment, 1 FROM stock_adjustments WHERE "timestamp" IS NOT NULL)
SELECT item_id, source, source_id, "at", delta,
       CAST(sum(delta) OVER w - delta AS BIGINT) AS balance_before, CAST(sum(delta) OVER w AS BIGINT) AS balance_after
FROM m WINDOW w AS (PARTITION BY item_id ORDER BY "at", o, source_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

STOCK_HISTORY_SQL = """
SELECT item_id,
       CAST(row_number() OVER (PARTITION BY item_id ORDER BY "timestamp" DESC NULLS LAST, id DESC) AS INTEGER) AS rank,
       id, adjustment, reason,
       CASE WHEN username IS NULL OR trim(username) = '' THEN 'System' ELSE username END AS "user", "timestamp"
FROM stock_adjustments
"""

APPLY_STOCK_ADJUSTMENTS_SQL = """
SELECT a.item_id, coalesce(p.stock, 0) AS old_stock, CAST(sum(a.adjustment) AS BIGINT) AS total_adjustment,
       CAST(coalesce(p.stock, 0) + sum(a.adjustment) AS BIGINT) AS new_stock, count(*) AS request_count
FROM stock_adjustments a JOIN products p ON p.id = a.item_id
GROUP BY a.item_id, p.stock
"""

STOCK_VALUATION_2024_2025_SQL = """
WITH months AS (SELECT CAST(m AS DATE) AS month, m + INTERVAL 1 MONTH AS next FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) r(m)),
sold AS (
  SELECT l.id, l.item_id, t.timestamp AT TIME ZONE 'UTC' AS sold_at, l.quantity, l.cost_price_at_sale AS cost
  FROM ticket_lines l JOIN tickets t ON t.id = l.sale_id WHERE t.timestamp IS NOT NULL
), moves AS (
  SELECT item_id, sold_at, -coalesce(quantity, 0) AS delta FROM sold
  UNION ALL SELECT item_id, timestamp AT TIME ZONE 'UTC', coalesce(adjustment, 0) FROM stock_adjustments WHERE timestamp IS NOT NULL
), later AS (SELECT item_id, month, sum(delta) AS delta FROM moves JOIN months ON sold_at >= next GROUP BY ALL),
costs AS (
  SELECT item_id, month, arg_max(cost, (sold_at, id)) AS cost FROM sold JOIN months ON sold_at < next
  WHERE cost IS NOT NULL AND NOT isnan(cost) GROUP BY ALL
), valued AS (
  SELECT p.id AS item_id, m.month, CAST(coalesce(p.stock, 0) - coalesce(l.delta, 0) AS BIGINT) AS closing_stock,
         coalesce(c.cost, CASE WHEN isnan(p.cost_price) THEN 0 ELSE p.cost_price END, 0) AS unit_cost
  FROM products p CROSS JOIN months m LEFT JOIN later l ON l.item_id = p.id AND l.month = m.month
  LEFT JOIN costs c ON c.item_id = p.id AND c.month = m.month
)
SELECT *, closing_stock * unit_cost AS stock_value FROM valued
"""
