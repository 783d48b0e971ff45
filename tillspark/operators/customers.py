"""Customer list, lookups and lifetime value.

Walk-in sales carry no customer; they are dropped before any grouping on
``customer_id`` so the NULL key never becomes one huge group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillspark.functions.columns import zero_if_null
from tillspark.functions.distributed import global_rank


def customer_stats(tickets: DataFrame, customer_ids: DataFrame | None = None) -> DataFrame:
    """Per customer id on tickets: orders of every status, spend, distinct branches.

    With ``customer_ids`` (a ``customer_id`` column) only those customers are reported.
    """
    if customer_ids is not None:
        tickets = tickets.join(customer_ids.select("customer_id"), "customer_id", "left_semi")
    return (tickets.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum(zero_if_null("total")).alias("total_spent"),
                 F.count_distinct("branch_id").alias("branch_count")))


def customer_totals(shoppers: DataFrame, tickets: DataFrame) -> DataFrame:
    """Every shopper with lifetime order count and spend, zeros without tickets.

    Tickets are aggregated per customer first, then joined to shoppers, so
    the join sees one row per customer.
    """
    spend = (tickets.where(F.col("customer_id").isNotNull())
             .groupBy(F.col("customer_id").alias("id"))
             .agg(F.count(F.lit(1)).alias("total_orders"), F.sum(zero_if_null("total")).alias("total_spent")))
    return (shoppers.join(spend, "id", "left")
            .withColumn("total_orders", F.coalesce("total_orders", F.lit(0)))
            .withColumn("total_spent", F.coalesce("total_spent", F.lit(0.0))))


def customer_spend(shoppers: DataFrame, tickets: DataFrame) -> DataFrame:
    """Shoppers ranked by lifetime spend (rank 1 highest, ties by id)."""
    totals = customer_totals(shoppers, tickets).select("id", "name", "total_orders", "total_spent")
    return global_rank(totals, [F.col("total_spent").desc(), F.col("id").asc()], out="spend_rank")


def customer_report(shoppers: DataFrame, tickets: DataFrame) -> DataFrame:
    """Customer list for export: contact text with NULL as empty, lifetime orders and spend."""
    totals = customer_totals(shoppers, tickets)
    def blank(c):
        return F.coalesce(F.col(c), F.lit("")).alias(c)

    return totals.select("id", blank("name"), blank("phone"), blank("email"), blank("address"),
                         "total_orders", "total_spent")


def search_shoppers(shoppers: DataFrame, text: str | None = None, with_text_limit: int = 20,
                    without_text_limit: int = 100) -> DataFrame:
    """First shoppers by id whose name or phone contains ``text``, ignoring case.

    ``%`` and ``_`` in the text act as wildcards, as in a SQL LIKE search. With
    no text the first 100 shoppers by id are returned.
    """
    if text:
        pattern = "%" + text.replace("\\", "\\\\") + "%"
        hits = shoppers.where(F.col("name").ilike(pattern) | F.col("phone").ilike(pattern))
        limit = with_text_limit
    else:
        hits, limit = shoppers, without_text_limit
    top = hits.select("id", "name", "phone", "email").orderBy("id").limit(limit)
    # At most ``limit`` rows remain, so a single ordered window is cheap here.
    return top.withColumn("rank", F.row_number().over(Window.orderBy("id")))


def customer_history(tickets: DataFrame, lines: DataFrame, products: DataFrame, shoppers: DataFrame,
                     branches: DataFrame, customer_ids: DataFrame | None = None) -> DataFrame:
    """Every purchase of a known customer with branch name, contact fields and line counts.

    With ``customer_ids`` (a ``customer_id`` column) only those customers' purchases are listed.
    """
    if customer_ids is not None:
        shoppers = shoppers.join(customer_ids.select(F.col("customer_id").alias("id")), "id", "left_semi")
    known_lines = lines.join(products.select(F.col("id").alias("item_id")), "item_id", "left_semi")
    per_sale = (known_lines.groupBy("sale_id")
                .agg(F.count(F.lit(1)).alias("line_count"), F.sum("quantity").alias("units")))
    cust = shoppers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"),
                           F.col("phone").alias("customer_phone"))
    br = branches.select(F.col("id").alias("branch_id"), F.col("name").alias("branch_name"))
    sales = (tickets.select(F.col("id").alias("sale_id"), "customer_id", "timestamp", "status", "total",
                            "branch_id")
             .join(cust, "customer_id"))
    out = sales.join(br, "branch_id", "left").join(per_sale, "sale_id", "left")
    return out.select("sale_id", "customer_id", "timestamp", "status", "total", "branch_name",
                      "customer_name", "customer_phone",
                      F.coalesce("line_count", F.lit(0)).alias("line_count"),
                      F.coalesce("units", F.lit(0)).alias("units"))


CUSTOMER_STATS_SQL = """
SELECT customer_id, count(*) AS total_orders, sum(coalesce(total, 0.0)) AS total_spent,
       count(DISTINCT branch_id) AS branch_count
FROM tickets WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

_CUSTOMER_TOTALS = """
SELECT s.*, coalesce(a.n, 0) AS total_orders, coalesce(a.spent, 0.0) AS total_spent
FROM shoppers s LEFT JOIN (
  SELECT customer_id, count(*) AS n, sum(coalesce(total, 0.0)) AS spent
  FROM tickets WHERE customer_id IS NOT NULL GROUP BY customer_id) a ON a.customer_id = s.id
"""

CUSTOMER_SPEND_SQL = f"""
SELECT id, name, total_orders, total_spent,
       row_number() OVER (ORDER BY total_spent DESC, id) AS spend_rank
FROM ({_CUSTOMER_TOTALS})
"""

CUSTOMER_REPORT_SQL = f"""
SELECT id, coalesce(name, '') AS name, coalesce(phone, '') AS phone, coalesce(email, '') AS email,
       coalesce(address, '') AS address, total_orders, total_spent
FROM ({_CUSTOMER_TOTALS})
"""

SEARCH_SHOPPERS_REN_SQL = """
SELECT id, name, phone, email, CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS rank
FROM (SELECT * FROM shoppers WHERE name ILIKE '%ren%' OR phone ILIKE '%ren%' ORDER BY id LIMIT 20)
"""

CUSTOMER_HISTORY_SQL = """
SELECT t.id AS sale_id, t.customer_id, t."timestamp", t.status, t.total, b.name AS branch_name,
       s.name AS customer_name, s.phone AS customer_phone,
       coalesce(l.line_count, 0) AS line_count, coalesce(l.units, 0) AS units
FROM tickets t JOIN shoppers s ON s.id = t.customer_id
LEFT JOIN branches b ON b.id = t.branch_id
LEFT JOIN (SELECT sale_id, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS units
           FROM ticket_lines WHERE item_id IN (SELECT id FROM products) GROUP BY sale_id) l
  ON l.sale_id = t.id
"""
