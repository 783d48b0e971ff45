"""When the shop is busy, and how long its stock will last."""

from __future__ import annotations

import datetime as dt
import zoneinfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillspark.functions.columns import MICROS_PER_DAY, is_booked, period_bounds, utc_date, zero_if_null


def shop_time_zone(settings: DataFrame) -> str:
    """The setting ``timezone``, or UTC where it is missing or names no time zone."""
    zone = settings.where("key = 'timezone'").agg(F.max("value")).first()[0]
    return zone if zone in zoneinfo.available_timezones() else "UTC"


def busy_hours(tickets: DataFrame, zone: str) -> DataFrame:
    """Booked sales per branch, weekday (1 is Monday) and hour in the time zone ``zone``, in all and on average.

    The average is over the branch's ``open_days``: dates of that weekday with a sale at any hour. Sales without a
    branch form a group of their own.
    """
    local = F.from_utc_timestamp("timestamp", zone)
    hour = F.floor(F.pmod(F.unix_micros(local), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_DAY // 24)).cast("int")
    # Counted per day first: what follows sees a row per branch, day and hour, however many sales there are.
    hourly = (tickets.where(is_booked() & F.col("timestamp").isNotNull())
              .groupBy("branch_id", utc_date(local).alias("day"), hour.alias("hour"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum(zero_if_null("total")).alias("total"))
              .withColumn("weekday", (F.weekday("day") + 1).cast("int")))
    days = hourly.groupBy(F.col("branch_id").alias("_branch"), F.col("weekday").alias("_weekday")).agg(
        F.count_distinct("day").alias("open_days"))
    return (hourly.groupBy("branch_id", "weekday", "hour").agg(F.sum("n").alias("ticket_count"), F.sum("total").alias("booked_total"))
            .join(days, F.col("branch_id").eqNullSafe(F.col("_branch")) & (F.col("weekday") == F.col("_weekday")))
            .select("branch_id", "weekday", "hour", "ticket_count", "booked_total", "open_days",
                    (F.col("ticket_count") / F.col("open_days")).alias("average_tickets")))


def stock_cover(products: DataFrame, tickets: DataFrame, lines: DataFrame, as_of: str, days: int) -> DataFrame:
    """Per product, how many days its stock lasts at the rate of the ``days`` before the date ``as_of``.

    ``days_left`` is 0 without stock and NULL for stock that did not sell. ``last_sold`` looks back without limit.
    """
    end = period_bounds("day", as_of)[0]
    sales = tickets.where(is_booked() & (F.col("timestamp") < F.lit(end))).select(F.col("id").alias("sale_id"), "timestamp")
    recent = F.col("timestamp") >= F.lit(end - dt.timedelta(days=days))
    sold = (lines.select("sale_id", "item_id", "quantity").join(sales, "sale_id").groupBy("item_id")
            .agg(F.sum(F.when(recent, F.col("quantity"))).alias("units"), F.max("timestamp").alias("last_sold")))
    stock, units = F.coalesce("stock", F.lit(0)).cast("long"), F.coalesce("units", F.lit(0)).cast("long")
    left = F.when(F.col("stock") <= 0, F.lit(0.0)).when(F.col("units_sold") > 0, F.col("stock") * F.lit(float(days)) / F.col("units_sold"))
    return (products.select(F.col("id").alias("item_id"), "stock").join(sold, "item_id", "left")
            .select("item_id", stock.alias("stock"), units.alias("units_sold"), "last_sold")
            .select("item_id", "stock", "units_sold", left.alias("days_left"), "last_sold"))


_BOOKED = "(t.status IS NULL OR t.status IN ('completed', 'pending', 'preparing', 'ready'))"

BUSY_HOURS_SQL = f"""
WITH zone AS (
  SELECT coalesce(max(value) FILTER (WHERE key = 'timezone' AND value IN (SELECT name FROM pg_timezone_names())), 'UTC') AS name
  FROM shop_settings
), sales AS (
  SELECT t.branch_id, timezone(zone.name, t."timestamp") AS sold_at, coalesce(t.total, 0) AS total
  FROM tickets t, zone WHERE t."timestamp" IS NOT NULL AND {_BOOKED}
), days AS (SELECT branch_id, isodow(sold_at) AS weekday, count(DISTINCT CAST(sold_at AS DATE)) AS open_days FROM sales GROUP BY ALL)
SELECT s.branch_id, CAST(isodow(s.sold_at) AS INTEGER) AS weekday, CAST(hour(s.sold_at) AS INTEGER) AS hour, count(*) AS ticket_count,
       sum(s.total) AS booked_total, any_value(d.open_days) AS open_days, count(*) / any_value(d.open_days) AS average_tickets
FROM sales s JOIN days d ON d.branch_id IS NOT DISTINCT FROM s.branch_id AND d.weekday = isodow(s.sold_at)
GROUP BY 1, 2, 3
"""

STOCK_COVER_2025_SQL = f"""
WITH sold AS (
  SELECT l.item_id, max(t."timestamp") AS last_sold,
         sum(l.quantity) FILTER (WHERE t."timestamp" >= TIMESTAMPTZ '2025-10-03 00:00:00+00') AS units
  FROM ticket_lines l JOIN tickets t ON t.id = l.sale_id
  WHERE t."timestamp" < TIMESTAMPTZ '2026-01-01 00:00:00+00' AND {_BOOKED} GROUP BY l.item_id)
SELECT p.id AS item_id, coalesce(p.stock, 0) AS stock, CAST(coalesce(s.units, 0) AS BIGINT) AS units_sold,
       CASE WHEN coalesce(p.stock, 0) <= 0 THEN 0.0 WHEN s.units > 0 THEN p.stock * 90.0::DOUBLE / s.units END AS days_left, s.last_sold
FROM products p LEFT JOIN sold s ON s.item_id = p.id
"""
