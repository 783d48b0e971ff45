"""Period sales reports: tender summary, item and category performance,
reversals, header totals, top items and recent sales.

Every report covers all periods in one pass: a sale is tagged with the first
day of its UTC period and the aggregation groups on that tag. Booked sales
(status NULL, completed, pending, preparing or ready) count as revenue.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillspark.functions.columns import (counts_as_revenue, is_booked, period_bounds, period_start,
                                         utc_date, zero_if_null)
from tillspark.functions.distributed import global_rank, look_up


def sales_in_period(tickets: DataFrame, grain: str = "month", anchor: str | None = None,
                    branch_id: int | None = None) -> DataFrame:
    """Tickets of one UTC day, month or year (all periods when ``anchor`` is None).

    An anchor becomes a half-open timestamp range, so the filter reaches the
    Parquet scan. Adds ``period_start``; NULL timestamps belong to no period.
    """
    if grain not in ("day", "month", "year"):
        grain = "day"
    ts = F.col("timestamp")
    if anchor is None:
        out = tickets.where(ts.isNotNull()).withColumn("period_start", period_start(ts, grain))
    else:
        low, high, start = period_bounds(grain, anchor)
        out = (tickets.where((ts >= F.lit(low)) & (ts < F.lit(high)))
               .withColumn("period_start", F.lit(start)))
    if branch_id is not None:
        out = out.where(F.col("branch_id") == F.lit(branch_id))
    return out


def _booked_in_periods(tickets: DataFrame, grain: str = "month", policy: str = "booked") -> DataFrame:
    return sales_in_period(tickets, grain).where(counts_as_revenue(policy))


def sales_by_payment_method(tickets: DataFrame, grain: str = "month", policy: str = "booked") -> DataFrame:
    """Ticket count and revenue per period and tender, tenders grouped as stored.

    Under ``booked`` both count and total cover booked tickets only. Under
    ``completed`` the count covers tickets of every status and only the total
    is limited to completed ones.
    """
    if policy == "completed":
        revenue = F.when(counts_as_revenue(policy), zero_if_null("total")).otherwise(0.0)
        return (sales_in_period(tickets, grain).groupBy("period_start", "payment_method")
                .agg(F.count(F.lit(1)).alias("transaction_count"), F.sum(revenue).alias("total_sales")))
    return (_booked_in_periods(tickets, grain, policy)
            .groupBy("period_start", "payment_method")
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 F.sum(zero_if_null("total")).alias("total_sales")))


def monthly_tender_mix_by_branch(tickets: DataFrame, grain: str = "month") -> DataFrame:
    """Booked ticket count and total per period, origin branch and tender."""
    return (_booked_in_periods(tickets, grain)
            .groupBy("period_start", "branch_id", "payment_method")
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 F.sum(zero_if_null("total")).alias("total_sales")))


def period_totals(tickets: DataFrame, grain: str = "month", policy: str = "booked") -> DataFrame:
    """Report header: rows per tender plus one total row per period.

    One rollup over (period, tender) gives both levels in one shuffle. The
    total row exists for every period with any ticket, with zeros when none
    counts; tender rows exist only for tenders with counted tickets. Under
    ``completed`` every ticket is counted but only completed ones add revenue,
    which lowers the average sale.
    """
    revenue = counts_as_revenue(policy)
    counted = revenue if policy == "booked" else F.lit(True)
    rolled = (sales_in_period(tickets, grain)
              .rollup("period_start", "payment_method")
              .agg(F.sum(F.when(counted, 1).otherwise(0)).cast("long").alias("transaction_count"),
                   F.sum(F.when(revenue, zero_if_null("total")).otherwise(0.0)).alias("total_sales"),
                   F.grouping("period_start").alias("_gp"), F.grouping("payment_method").alias("_gm")))
    rolled = rolled.where(F.col("_gp") == 0)
    is_total = F.col("_gm") == 1
    kept = rolled.where(is_total | (F.col("transaction_count") > 0))
    return kept.select(
        "period_start",
        F.when(is_total, F.lit(None).cast("string")).otherwise(F.col("payment_method")).alias("payment_method"),
        is_total.alias("is_total"),
        "transaction_count",
        "total_sales",
        F.coalesce(F.try_divide("total_sales", "transaction_count"), F.lit(0.0)).alias("average_sale"),
    )


def reversal_totals(tickets: DataFrame, grain: str = "month") -> DataFrame:
    """Refunded and voided totals and counts per period, dated by the original sale."""
    status = F.col("status")
    return (sales_in_period(tickets, grain)
            .groupBy("period_start")
            .agg(F.sum(F.when(status == "refunded", zero_if_null("total")).otherwise(0.0)).alias("refunded_total"),
                 F.sum(F.when(status == "voided", zero_if_null("total")).otherwise(0.0)).alias("voided_total"),
                 F.count_if(status == "refunded").alias("refunded_count"),
                 F.count_if(status == "voided").alias("voided_count")))


def period_overview(tickets: DataFrame, grain: str = "month") -> DataFrame:
    """One header row per period: booked count, revenue, average sale and reversals."""
    status, booked = F.col("status"), is_booked()
    agg = (sales_in_period(tickets, grain)
           .groupBy("period_start")
           .agg(F.count_if(booked).alias("transaction_count"),
                F.sum(F.when(booked, zero_if_null("total")).otherwise(0.0)).alias("revenue"),
                F.sum(F.when(status == "refunded", zero_if_null("total")).otherwise(0.0)).alias("refunded_total"),
                F.sum(F.when(status == "voided", zero_if_null("total")).otherwise(0.0)).alias("voided_total")))
    return agg.select("period_start", "transaction_count", "revenue",
                      F.coalesce(F.try_divide("revenue", "transaction_count"), F.lit(0.0)).alias("average_sale"),
                      "refunded_total", "voided_total")


def daily_branch_sales(tickets: DataFrame) -> DataFrame:
    """Per UTC day and origin branch: booked count and total, refunded and voided totals."""
    status, booked = F.col("status"), is_booked()
    return (tickets.where(F.col("timestamp").isNotNull())
            .groupBy(utc_date("timestamp").alias("day"), "branch_id")
            .agg(F.count_if(booked).alias("booked_count"),
                 F.sum(F.when(booked, zero_if_null("total")).otherwise(0.0)).alias("booked_total"),
                 F.sum(F.when(status == "refunded", zero_if_null("total")).otherwise(0.0)).alias("refunded_total"),
                 F.sum(F.when(status == "voided", zero_if_null("total")).otherwise(0.0)).alias("voided_total")))


def item_sales(tickets: DataFrame, lines: DataFrame, grain: str = "month",
               by_branch: bool = False, policy: str = "booked") -> DataFrame:
    """Units, revenue and cost per period (and branch) and item id, from booked lines.

    Lines are joined to the booked tickets on ``sale_id`` and aggregated
    before any product lookup, so a best-selling item is pre-combined on the
    map side and the product join sees one row per (period, item).
    """
    keys = ["period_start", "branch_id"] if by_branch else ["period_start"]
    sales = _booked_in_periods(tickets, grain, policy).select(F.col("id").alias("sale_id"), *keys)
    qty, price = F.col("quantity"), F.col("price_at_sale")
    cost = F.coalesce(F.col("cost_price_at_sale"), F.lit(0.0))
    return (lines.select("sale_id", "item_id", "quantity", "price_at_sale", "cost_price_at_sale")
            .join(sales, "sale_id")
            .groupBy(*keys, "item_id")
            .agg(F.sum(qty).alias("total_quantity"),
                 F.sum(qty * price).alias("total_revenue"),
                 F.sum(qty * cost).alias("total_cogs")))


def item_performance(tickets: DataFrame, lines: DataFrame, products: DataFrame,
                     grain: str = "month", policy: str = "booked") -> DataFrame:
    """Per period and product id: units, revenue, cost of goods and profit at frozen prices."""
    names = products.select(F.col("id").alias("item_id"), "name")
    return (item_sales(tickets, lines, grain, policy=policy).join(names, "item_id")
            .select("period_start", "item_id", "name", "total_quantity", "total_revenue", "total_cogs",
                    (F.col("total_revenue") - F.col("total_cogs")).alias("total_profit")))


def category_performance(tickets: DataFrame, lines: DataFrame, products: DataFrame,
                         categories: DataFrame, grain: str = "month", policy: str = "booked") -> DataFrame:
    """Revenue, cost and profit per period and current category.

    A product whose category is missing or unknown falls in one Uncategorized
    group; categories with equal names but different ids stay apart.
    """
    return by_category(item_sales(tickets, lines, grain, policy=policy), products, categories, ["period_start"])


def by_category(per_item: DataFrame, products: DataFrame, categories: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add up item sales (``item_id``, ``total_revenue``, ``total_cogs``) per ``keys`` and current category."""
    items = products.select(F.col("id").alias("item_id"), "category_id")
    cats = categories.select(F.col("id").alias("category_id"), F.col("id").alias("_cat"),
                             F.col("name").alias("_cat_name"))
    return (per_item.join(items, "item_id").join(cats, "category_id", "left")
            .groupBy(*keys, F.col("_cat").alias("category_id"),
                     F.coalesce(F.col("_cat_name"), F.lit("Uncategorized")).alias("category_name"))
            .agg(F.sum("total_revenue").alias("revenue"),
                 F.sum("total_cogs").alias("cost"))
            .withColumn("profit", F.col("revenue") - F.col("cost")))


def _top_k(df: DataFrame, group: list[str], order: list, k: int) -> DataFrame:
    """Rows ranked 1..k per group. The ``rank <= k`` filter lets Spark keep
    only k rows per group on each partition before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_items(performance: DataFrame, k: int = 10) -> DataFrame:
    """The k items with most revenue per period, ties by item id."""
    ranked = _top_k(performance, ["period_start"], [F.col("total_revenue").desc(), F.col("item_id")], k)
    return ranked.select("period_start", "rank", "item_id", "name", "total_quantity", "total_revenue")


def top_items_by_branch(tickets: DataFrame, lines: DataFrame, products: DataFrame, k: int = 10,
                        grain: str = "month") -> DataFrame:
    """The k items with most booked revenue per period and origin branch."""
    known = products.select(F.col("id").alias("item_id"))
    per_item = item_sales(tickets, lines, grain, by_branch=True).join(known, "item_id", "left_semi")
    ranked = _top_k(per_item, ["period_start", "branch_id"],
                    [F.col("total_revenue").desc(), F.col("item_id")], k)
    return ranked.select("period_start", "branch_id", "rank", "item_id", "total_quantity", "total_revenue")


def _branch_label(branch_id, branch_name):
    """Main for a sale without branch, else the branch's name (NULL if unknown)."""
    return F.when(branch_id.isNull(), F.lit("Main")).otherwise(branch_name)


def recent_sales(tickets: DataFrame, shoppers: DataFrame, branches: DataFrame, k: int = 10,
                 grain: str = "month") -> DataFrame:
    """The k newest tickets of each period, any status, with customer and branch names.

    Names are looked up after the cut, so the joins see k rows per period.
    """
    ranked = _top_k(sales_in_period(tickets, grain), ["period_start"],
                    [F.col("timestamp").desc(), F.col("id").desc()], k)
    cust = shoppers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"))
    br = branches.select(F.col("id").alias("branch_id"), F.col("name").alias("_branch_name"))
    out = ranked.join(cust, "customer_id", "left").join(br, "branch_id", "left")
    return out.select("period_start", "rank", "id", "timestamp", "status", "total", "customer_name",
                      _branch_label(F.col("branch_id"), F.col("_branch_name")).alias("branch_name"))


def sales_report_rows(tickets: DataFrame, shoppers: DataFrame, branches: DataFrame) -> DataFrame:
    """Every ticket with customer contact fields and origin and completing branch names."""
    cust = shoppers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"),
                           F.col("phone").alias("customer_phone"), F.col("address").alias("customer_address"))
    origin = branches.select(F.col("id").alias("branch_id"), F.col("name").alias("_origin"))
    done = branches.select(F.col("id").alias("completed_at_branch_id"),
                           F.col("name").alias("completed_branch_name"))
    out = (look_up(tickets, cust, "customer_id").join(origin, "branch_id", "left")
           .join(done, "completed_at_branch_id", "left"))
    cab, bid = F.col("completed_at_branch_id"), F.col("branch_id")
    via = cab.isNotNull() & (bid.isNull() | (cab != bid))
    return out.select("id", "timestamp", period_start("timestamp").alias("period_start"), "status",
                      "payment_method", "total", "customer_name", "customer_phone", "customer_address",
                      _branch_label(bid, F.col("_origin")).alias("branch_name"),
                      "completed_branch_name", via.alias("via"))


def sales_list(tickets: DataFrame, shoppers: DataFrame, branches: DataFrame, grain: str, anchor: str,
               branch_id: int | None = None) -> DataFrame:
    """Tickets of any status in one period, and of one branch if given, numbered from the newest, with names looked up."""
    kept = global_rank(sales_in_period(tickets, grain, anchor, branch_id).select(
        "id", "timestamp", "status", "payment_method", "subtotal", "tax", "total", "branch_id", "customer_id"),
        [F.col("timestamp").desc(), F.col("id").desc()], out="position")
    cust = shoppers.select(F.col("id").alias("customer_id"), *[F.col(c).alias(f"customer_{c}") for c in ("name", "phone", "address")])
    named = look_up(kept, cust, "customer_id").join(
        branches.select(F.col("id").alias("branch_id"), F.col("name").alias("_origin")), "branch_id", "left")
    return named.select("position", "id", "timestamp", "status", "payment_method", "subtotal", "tax", "total", "branch_id",
                        _branch_label(F.col("branch_id"), F.col("_origin")).alias("branch_name"),
                        "customer_name", "customer_phone", "customer_address")


def approx_distinct_customers(tickets: DataFrame, lg_config_k: int = 14, grain: str = "month") -> DataFrame:
    """Estimated distinct customers per period and origin branch over booked sales.

    Uses a mergeable HLL sketch (``hll_sketch_agg``): small groups are kept
    as exact lists of hashes, large ones in ``2^lg_config_k`` registers
    (about 0.8% relative error at the default), and partial sketches are
    combined on the map side.
    """
    sketch = F.hll_sketch_agg(F.col("customer_id"), lg_config_k)
    return (_booked_in_periods(tickets, grain).where(F.col("customer_id").isNotNull())
            .groupBy("period_start", "branch_id")
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("approx_customers")))


def approx_sale_value_quantiles(tickets: DataFrame, accuracy: int = 10_000,
                                grain: str = "month") -> DataFrame:
    """Estimated median and 90th percentile ticket total per period and origin branch."""
    q = F.percentile_approx("total", [0.5, 0.9], accuracy)
    return (_booked_in_periods(tickets, grain).where(F.col("total").isNotNull())
            .groupBy("period_start", "branch_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("period_start", "branch_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


# Reference SQL (DuckDB, tables registered as views) for the reports above.
_MONTH = "CAST(date_trunc('month', timezone('UTC', t.\"timestamp\")) AS DATE)"
_BOOKED = "(t.status IS NULL OR t.status IN ('completed', 'pending', 'preparing', 'ready'))"

SALES_BY_PAYMENT_METHOD_SQL = f"""
SELECT {_MONTH} AS period_start, t.payment_method,
       count(*) AS transaction_count, sum(coalesce(t.total, 0.0)) AS total_sales
FROM tickets t WHERE t."timestamp" IS NOT NULL AND {_BOOKED}
GROUP BY ALL
"""

MONTHLY_TENDER_MIX_BY_BRANCH_SQL = f"""
SELECT {_MONTH} AS period_start, t.branch_id, t.payment_method,
       count(*) AS transaction_count, sum(coalesce(t.total, 0.0)) AS total_sales
FROM tickets t WHERE t."timestamp" IS NOT NULL AND {_BOOKED}
GROUP BY ALL
"""

PERIOD_TOTALS_SQL = f"""
WITH m AS (
  SELECT {_MONTH} AS period_start, t.payment_method,
         CAST(sum(CASE WHEN {_BOOKED} THEN 1 ELSE 0 END) AS BIGINT) AS n,
         sum(CASE WHEN {_BOOKED} THEN coalesce(t.total, 0.0) ELSE 0.0 END) AS s
  FROM tickets t WHERE t."timestamp" IS NOT NULL GROUP BY ALL)
SELECT period_start, payment_method, false AS is_total, n AS transaction_count, s AS total_sales,
       s / n AS average_sale
FROM m WHERE n > 0
UNION ALL
SELECT period_start, NULL, true, CAST(sum(n) AS BIGINT), sum(s),
       CASE WHEN sum(n) = 0 THEN 0.0 ELSE sum(s) / sum(n) END
FROM m GROUP BY period_start
"""

REVERSAL_TOTALS_SQL = f"""
SELECT {_MONTH} AS period_start,
       sum(CASE WHEN t.status = 'refunded' THEN coalesce(t.total, 0.0) ELSE 0.0 END) AS refunded_total,
       sum(CASE WHEN t.status = 'voided' THEN coalesce(t.total, 0.0) ELSE 0.0 END) AS voided_total,
       count(*) FILTER (WHERE t.status = 'refunded') AS refunded_count,
       count(*) FILTER (WHERE t.status = 'voided') AS voided_count
FROM tickets t WHERE t."timestamp" IS NOT NULL GROUP BY ALL
"""

PERIOD_OVERVIEW_SQL = f"""
SELECT period_start, transaction_count, revenue,
       CASE WHEN transaction_count = 0 THEN 0.0 ELSE revenue / transaction_count END AS average_sale,
       refunded_total, voided_total
FROM (
  SELECT {_MONTH} AS period_start,
         count(*) FILTER (WHERE {_BOOKED}) AS transaction_count,
         sum(CASE WHEN {_BOOKED} THEN coalesce(t.total, 0.0) ELSE 0.0 END) AS revenue,
         sum(CASE WHEN t.status = 'refunded' THEN coalesce(t.total, 0.0) ELSE 0.0 END) AS refunded_total,
         sum(CASE WHEN t.status = 'voided' THEN coalesce(t.total, 0.0) ELSE 0.0 END) AS voided_total
  FROM tickets t WHERE t."timestamp" IS NOT NULL GROUP BY ALL)
"""

DAILY_BRANCH_SALES_SQL = f"""
SELECT CAST(timezone('UTC', t."timestamp") AS DATE) AS day, t.branch_id,
       count(*) FILTER (WHERE {_BOOKED}) AS booked_count,
       sum(CASE WHEN {_BOOKED} THEN coalesce(t.total, 0.0) ELSE 0.0 END) AS booked_total,
       sum(CASE WHEN t.status = 'refunded' THEN coalesce(t.total, 0.0) ELSE 0.0 END) AS refunded_total,
       sum(CASE WHEN t.status = 'voided' THEN coalesce(t.total, 0.0) ELSE 0.0 END) AS voided_total
FROM tickets t WHERE t."timestamp" IS NOT NULL GROUP BY ALL
"""

_ITEM_SALES = f"""
SELECT {_MONTH} AS period_start, t.branch_id, l.item_id,
       l.quantity AS q, l.quantity * l.price_at_sale AS rev,
       l.quantity * coalesce(l.cost_price_at_sale, 0.0) AS cogs
FROM ticket_lines l JOIN tickets t ON l.sale_id = t.id
WHERE t."timestamp" IS NOT NULL AND {_BOOKED}
  AND l.item_id IN (SELECT id FROM products)
"""

ITEM_PERFORMANCE_SQL = f"""
SELECT s.period_start, s.item_id, p.name, CAST(sum(s.q) AS BIGINT) AS total_quantity,
       sum(s.rev) AS total_revenue, sum(s.cogs) AS total_cogs, sum(s.rev) - sum(s.cogs) AS total_profit
FROM ({_ITEM_SALES}) s JOIN products p ON p.id = s.item_id
GROUP BY s.period_start, s.item_id, p.name
"""

CATEGORY_PERFORMANCE_SQL = f"""
SELECT s.period_start, c.id AS category_id, coalesce(any_value(c.name), 'Uncategorized') AS category_name,
       sum(s.rev) AS revenue, sum(s.cogs) AS cost, sum(s.rev) - sum(s.cogs) AS profit
FROM ({_ITEM_SALES}) s JOIN products p ON p.id = s.item_id
LEFT JOIN categories c ON c.id = p.category_id
GROUP BY s.period_start, c.id
"""

TOP_ITEMS_SQL = f"""
SELECT period_start, CAST(rank AS INTEGER) AS rank, item_id, name, total_quantity, total_revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY period_start ORDER BY total_revenue DESC, item_id) AS rank
  FROM ({ITEM_PERFORMANCE_SQL}))
WHERE rank <= 10
"""

TOP_ITEMS_BY_BRANCH_SQL = f"""
SELECT period_start, branch_id, CAST(rank AS INTEGER) AS rank, item_id, total_quantity, total_revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY period_start, branch_id ORDER BY total_revenue DESC, item_id) AS rank
  FROM (SELECT period_start, branch_id, item_id, CAST(sum(q) AS BIGINT) AS total_quantity,
               sum(rev) AS total_revenue
        FROM ({_ITEM_SALES}) GROUP BY ALL))
WHERE rank <= 10
"""

RECENT_SALES_SQL = f"""
SELECT r.period_start, CAST(r.rank AS INTEGER) AS rank, r.id, r."timestamp", r.status, r.total,
       s.name AS customer_name,
       CASE WHEN r.branch_id IS NULL THEN 'Main' ELSE b.name END AS branch_name
FROM (SELECT t.*, {_MONTH} AS period_start,
             row_number() OVER (PARTITION BY {_MONTH} ORDER BY t."timestamp" DESC, t.id DESC) AS rank
      FROM tickets t WHERE t."timestamp" IS NOT NULL) r
LEFT JOIN shoppers s ON s.id = r.customer_id
LEFT JOIN branches b ON b.id = r.branch_id
WHERE r.rank <= 10
"""

SALES_REPORT_ROWS_SQL = f"""
SELECT t.id, t."timestamp", {_MONTH} AS period_start, t.status, t.payment_method, t.total,
       s.name AS customer_name, s.phone AS customer_phone, s.address AS customer_address,
       CASE WHEN t.branch_id IS NULL THEN 'Main' ELSE b.name END AS branch_name,
       c.name AS completed_branch_name,
       coalesce(t.completed_at_branch_id IS NOT NULL
                AND (t.branch_id IS NULL OR t.completed_at_branch_id <> t.branch_id), false) AS via
FROM tickets t
LEFT JOIN shoppers s ON s.id = t.customer_id
LEFT JOIN branches b ON b.id = t.branch_id
LEFT JOIN branches c ON c.id = t.completed_at_branch_id
"""

SALES_IN_MARCH_2025_SQL = """
SELECT id, "timestamp", status, payment_method, total, branch_id, DATE '2025-03-01' AS period_start
FROM tickets
WHERE "timestamp" >= TIMESTAMPTZ '2025-03-01 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2025-04-01 00:00:00+00'
"""

SALES_LIST_MARCH_2025_BRANCH_1_SQL = """
SELECT row_number() OVER (ORDER BY t."timestamp" DESC, t.id DESC) AS position, t.id, t."timestamp", t.status, t.payment_method,
       t.subtotal, t.tax, t.total, t.branch_id, b.name AS branch_name, s.name AS customer_name, s.phone AS customer_phone,
       s.address AS customer_address
FROM tickets t LEFT JOIN shoppers s ON s.id = t.customer_id LEFT JOIN branches b ON b.id = t.branch_id
WHERE t."timestamp" >= TIMESTAMPTZ '2025-03-01 00:00:00+00' AND t."timestamp" < TIMESTAMPTZ '2025-04-01 00:00:00+00' AND t.branch_id = 1
"""
