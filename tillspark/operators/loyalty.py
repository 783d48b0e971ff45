"""Customers over time: what each bought, who comes back, and people registered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillspark.functions.columns import is_blank, is_booked, month_start, utc_date, zero_if_null
from tillspark.functions.distributed import chunked_running


def purchase_lines(tickets: DataFrame, lines: DataFrame, products: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Every sale of a known customer, newest first, with its items nested.

    ``position`` counts a customer's sales from the newest. Lines of unknown products are left out.
    """
    customers = shoppers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"),
                                F.col("phone").alias("customer_phone"), F.col("address").alias("customer_address"))
    sales = (tickets.where(F.col("customer_id").isNotNull())
             .select("customer_id", F.col("id").alias("sale_id"), "timestamp", "status", "total"))
    day = F.coalesce(utc_date("timestamp"), F.make_date(F.lit(1), F.lit(1), F.lit(1)))
    placed = chunked_running(sales, ["customer_id"], day, [F.col("timestamp").desc_nulls_last(), F.col("sale_id").desc()],
                             chunk_order=[F.col("_chunk").desc()], out="position")
    names = products.select(F.col("id").alias("item_id"), "name")
    items = F.struct(F.col("id").alias("line_id"), "item_id", "name", "quantity", "price_at_sale")
    per_sale = lines.join(names, "item_id").groupBy("sale_id").agg(F.array_sort(F.collect_list(items)).alias("items"))
    return (placed.join(customers, "customer_id").join(per_sale, "sale_id", "left")
            .select("customer_id", F.col("position").cast("long").alias("position"), "sale_id", "timestamp", "status",
                    "total", "customer_name", "customer_phone", "customer_address",
                    F.coalesce("items", F.array().cast(per_sale.schema["items"].dataType)).alias("items")))


def customer_retention(tickets: DataFrame) -> DataFrame:
    """Per month of first purchase, how many of its customers bought in each later month."""
    active = (tickets.where(is_booked() & F.col("timestamp").isNotNull() & F.col("customer_id").isNotNull())
              .select("customer_id", month_start("timestamp").alias("month")).distinct())
    # A customer has at most one row per calendar month here.
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = (active.withColumn("cohort_month", first).groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    # Every customer of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return (counts.withColumn("cohort_size", size)
            .select("cohort_month", "months_since", "cohort_size", "active_customers",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


def duplicate_people(shoppers: DataFrame) -> DataFrame:
    """People with several shopper rows: the same name and phone but for case and outer blanks.

    The smallest id is kept. Email and address are the first in id order that aren't blank.
    """
    def first_filled(c):
        return F.min_by(c, F.when(~is_blank(c), F.col("id"))).alias(c)

    filled = shoppers.where(~is_blank("name") & ~is_blank("phone"))
    ids = F.array_sort(F.collect_list("id"))
    return (filled.groupBy(F.lower(F.trim("name")).alias("_name"), F.lower(F.trim("phone")).alias("_phone"))
            .agg(ids.alias("_ids"), first_filled("email"), first_filled("address"))
            .where(F.size("_ids") > 1)
            .select(F.col("_ids")[0].alias("keep_id"), F.slice("_ids", 2, F.size("_ids")).alias("merged_ids"),
                    "email", "address"))


def kept_ids(people: DataFrame) -> DataFrame:
    """The kept id of every shopper row that is merged away."""
    return people.select(F.explode("merged_ids").alias("customer_id"), "keep_id")


def merged_totals(people: DataFrame, tickets: DataFrame) -> DataFrame:
    """People with the number and total of all sales under any of their ids."""
    sales = (tickets.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
             .agg(F.count(F.lit(1)).alias("orders"), F.sum(zero_if_null("total")).alias("spent")))
    ids = people.select("keep_id", F.explode(F.concat(F.array("keep_id"), "merged_ids")).alias("customer_id"))
    sums = ids.join(sales, "customer_id").groupBy("keep_id").agg(F.sum("orders").alias("orders"), F.sum("spent").alias("spent"))
    return (people.join(sums, "keep_id", "left")
            .select("keep_id", "merged_ids", "email", "address", F.coalesce("orders", F.lit(0)).alias("total_orders"),
                    F.coalesce("spent", F.lit(0.0)).alias("total_spent")))


def merge_shoppers(shoppers: DataFrame, people: DataFrame) -> DataFrame:
    """The customer table with one row per person."""
    merged = people.select(F.col("keep_id").alias("id"), F.col("email").alias("_email"), F.col("address").alias("_address"),
                           F.lit(True).alias("_merged"))
    rest = shoppers.join(kept_ids(people).select(F.col("customer_id").alias("id")), "id", "left_anti")
    values = {c: F.when(F.col("_merged"), F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in ("email", "address")}
    return rest.join(merged, "id", "left").select(*[values.get(c, F.col(c)) for c in shoppers.columns])


def reassign_sales(tickets: DataFrame, people: DataFrame) -> DataFrame:
    """Tickets with merged customers replaced by the kept one. Walk-in sales stay out of the join."""
    known = tickets.where(F.col("customer_id").isNotNull()).join(kept_ids(people), "customer_id", "left")
    known = known.withColumn("customer_id", F.coalesce("keep_id", "customer_id")).select(*tickets.columns)
    return known.unionByName(tickets.where(F.col("customer_id").isNull()))


CUSTOMER_PURCHASE_LINES_SQL = """
WITH items AS (
  SELECT l.sale_id, list({'line_id': l.id, 'item_id': l.item_id, 'name': p.name, 'quantity': l.quantity,
                          'price_at_sale': l.price_at_sale} ORDER BY l.id) AS items
  FROM ticket_lines l JOIN products p ON p.id = l.item_id GROUP BY l.sale_id
)
SELECT t.customer_id, row_number() OVER (PARTITION BY t.customer_id ORDER BY t.timestamp DESC NULLS LAST, t.id DESC) AS position,
       t.id AS sale_id, t.timestamp, t.status, t.total, s.name AS customer_name, s.phone AS customer_phone,
       s.address AS customer_address, coalesce(i.items, []) AS items
FROM tickets t JOIN shoppers s ON s.id = t.customer_id LEFT JOIN items i ON i.sale_id = t.id
"""

CUSTOMER_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', timestamp AT TIME ZONE 'UTC') AS DATE) AS month
  FROM tickets WHERE timestamp IS NOT NULL AND customer_id IS NOT NULL
    AND (status IS NULL OR status IN ('completed', 'pending', 'preparing', 'ready'))
), cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
       count(*) AS active_customers, count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
"""

MERGE_DUPLICATE_SHOPPERS_SQL = """
WITH people AS (
  SELECT min(id) AS keep_id, list(id ORDER BY id) AS ids,
         first(email ORDER BY id) FILTER (WHERE trim(email) <> '') AS email,
         first(address ORDER BY id) FILTER (WHERE trim(address) <> '') AS address
  FROM shoppers WHERE trim(name) <> '' AND trim(phone) <> ''
  GROUP BY lower(trim(name)), lower(trim(phone)) HAVING count(*) > 1
)
SELECT keep_id, ids[2:] AS merged_ids, email, address, count(t.id) AS total_orders, coalesce(sum(t.total), 0) AS total_spent
FROM people LEFT JOIN tickets t ON list_contains(ids, t.customer_id) GROUP BY ALL
"""
