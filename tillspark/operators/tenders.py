"""Payment methods: the names typed on tickets against the shop's list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillspark.functions.columns import is_booked, zero_if_null


def method_of(name: str) -> Column:
    """The form in which names of one payment method agree; NULL for none."""
    return F.nullif(F.lower(F.trim(name)), F.lit(""))


def listed_methods(payment_methods: DataFrame) -> DataFrame:
    """One row per method of the list: its smallest id, that row's spelling, and whether any row of it is active."""
    rows = payment_methods.withColumn("method", method_of("name")).where("method IS NOT NULL")
    return rows.groupBy("method").agg(F.min("id").alias("list_id"), F.min_by("name", "id").alias("spelling"),
                                      F.coalesce(F.bool_or("is_active"), F.lit(False)).alias("is_active"))


def match(payment_methods: DataFrame, tickets: DataFrame) -> DataFrame:
    """Every method listed or used, with its place on the list, spellings, tickets, booked revenue and latest use.

    Tickets are counted per spelling first, so a method with most of the sales is combined before the shuffle.
    """
    booked = F.sum(F.when(is_booked(), zero_if_null("total")).otherwise(0.0))
    typed = tickets.groupBy("payment_method").agg(F.count(F.lit(1)).alias("n"), booked.alias("total"), F.max("timestamp").alias("last"))
    used = typed.groupBy(method_of("payment_method").alias("method")).agg(
        F.count("payment_method").alias("spellings"), F.sum("n").alias("ticket_count"), F.sum("total").alias("booked_total"),
        F.max("last").alias("last_used"))
    both = used.join(listed_methods(payment_methods).drop("spelling"), "method", "full")
    return both.select("method", "list_id", "is_active", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("spellings", "ticket_count")],
                       F.coalesce("booked_total", F.lit(0.0)).alias("booked_total"), "last_used")


def respell(tickets: DataFrame, payment_methods: DataFrame) -> DataFrame:
    """Tickets with listed payment methods spelled as on the list; others stay as typed."""
    listed = listed_methods(payment_methods).select("method", "spelling")
    named = tickets.withColumn("method", method_of("payment_method")).join(F.broadcast(listed), "method", "left")  # a shop's list is short
    return named.withColumn("payment_method", F.coalesce("spelling", "payment_method")).select(*tickets.columns)


MATCH_PAYMENT_METHODS_SQL = """
WITH listed AS (
  SELECT lower(trim(name)) AS method, min(id) AS list_id, coalesce(bool_or(is_active), false) AS is_active
  FROM payment_methods WHERE trim(name) <> '' GROUP BY 1
), used AS (
  SELECT nullif(lower(trim(payment_method)), '') AS method, count(DISTINCT payment_method) AS spellings, count(*) AS n,
         sum(CASE WHEN status IS NULL OR status IN ('completed', 'pending', 'preparing', 'ready') THEN coalesce(total, 0) ELSE 0 END) AS total,
         max("timestamp") AS last_used
  FROM tickets GROUP BY 1
)
SELECT coalesce(u.method, l.method) AS method, l.list_id, l.is_active, coalesce(u.spellings, 0), coalesce(u.n, 0), coalesce(u.total, 0.0), u.last_used
FROM used u FULL JOIN listed l ON l.method = u.method
"""
