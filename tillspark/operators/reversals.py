"""Voiding and refunding whole sales.

The first reversal of a sale wins: later requests for the same sale, and
requests for unknown or already reversed sales, are rejected. Each line's
quantity returns to stock and is recorded as a stock adjustment.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillspark.functions.columns import REVERSED_STATUSES

_NEW_STATUS = {"refund": "refunded", "void": "voided"}


def reversal_requests_from_log(logs: DataFrame) -> DataFrame:
    """Reversal requests recorded in the audit trail (sales, REFUND or VOID)."""
    kind = F.when(F.col("action") == "REFUND", F.lit("refund")).otherwise(F.lit("void"))
    return (logs.where((F.col("table_name") == "sales") & F.col("action").isin("REFUND", "VOID"))
            .select(F.col("id").alias("request_id"), F.col("row_id").alias("sale_id"), kind.alias("kind"),
                    F.col("details").alias("note"), "username", "timestamp"))


@dataclass
class Reversal:
    summary: DataFrame      # one row per accepted request
    tickets: DataFrame      # the tickets table with new status and reason
    adjustments: DataFrame  # one stock adjustment per returned line
    audit: DataFrame        # one REFUND or VOID entry per accepted request
    rejects: DataFrame      # rejected requests with a reason


def check_reversals(tickets: DataFrame, requests: DataFrame) -> DataFrame:
    """Reversal requests with the ``reason`` of those rejected, taken by time (NULL last) then request id.

    ``requests`` has ``request_id, sale_id, kind`` (refund or void), ``note``
    (the reason given), ``username`` and ``timestamp``.

    The earliest request per sale is found with ``min_by`` (combined on the
    map side); only it can be accepted.
    """
    order_key = F.struct(F.col("timestamp").isNull().alias("_late"), "timestamp", "request_id")
    first = (requests.where(F.col("sale_id").isNotNull())
             .groupBy("sale_id").agg(F.min_by("request_id", order_key).alias("_first_id")))
    stored = tickets.select(F.col("id").alias("sale_id"), F.col("status").alias("_stored"), F.lit(True).alias("_found"))
    reason = (F.when(F.col("sale_id").isNull() | F.col("_found").isNull(), F.lit("unknown_sale"))
              .when(F.col("_stored").isin(*REVERSED_STATUSES), F.lit("already_reversed"))
              .when(F.col("request_id") != F.col("_first_id"), F.lit("already_reversed")))
    return (requests.join(first, "sale_id", "left").join(stored, "sale_id", "left")
            .select(*requests.columns, reason.alias("reason")))


def reverse_sales(tickets: DataFrame, lines: DataFrame, checked: DataFrame) -> Reversal:
    """Apply the requests that passed :func:`check_reversals`."""
    rejects = checked.where(F.col("reason").isNotNull())
    accepted = checked.where(F.col("reason").isNull()).select(
        "request_id", "sale_id", "kind", F.col("note").alias("status_reason"), "username", "timestamp",
        F.when(F.col("kind") == "refund", F.lit(_NEW_STATUS["refund"])).otherwise(F.lit(_NEW_STATUS["void"]))
        .alias("new_status"))
    returned = (lines.join(accepted.select("sale_id"), "sale_id", "left_semi"))
    per_sale = returned.groupBy("sale_id").agg(F.count(F.lit(1)).alias("line_count"),
                                               F.sum("quantity").alias("returned_units"))
    summary = (accepted.join(per_sale, "sale_id", "left")
               .select("sale_id", "request_id", "new_status",
                       F.coalesce("returned_units", F.lit(0)).cast("long").alias("returned_units"),
                       F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count")))
    change = accepted.select(F.col("sale_id").alias("id"), "new_status", "status_reason")
    updated = tickets.join(change.withColumnRenamed("status_reason", "_reason"), "id", "left").select(
        *[F.coalesce("new_status", "status").alias("status") if c == "status"
          else F.when(F.col("new_status").isNotNull(), F.col("_reason")).otherwise(F.col("status_reason"))
          .alias("status_reason") if c == "status_reason" else F.col(c) for c in tickets.columns])
    adjustments = returned.join(accepted.select("sale_id", "kind", "username", "timestamp"), "sale_id").select(
        "item_id", F.col("quantity").alias("adjustment"),
        F.format_string("%s of sale #%d", F.initcap("kind"), F.col("sale_id")).alias("reason"),
        "username", "timestamp", F.col("id").alias("line_id"))
    audit = accepted.select(F.lit("sales").alias("table_name"), F.col("sale_id").alias("row_id"),
                            F.upper("kind").alias("action"),
                            F.format_string("Sale %s: %s", F.col("new_status"),
                                            F.coalesce("status_reason", F.lit(""))).alias("details"),
                            "username", "timestamp", "request_id")
    return Reversal(summary, updated, adjustments, audit, rejects)


REVERSE_SALES_SQL = """
WITH r AS (
  SELECT id AS request_id, row_id AS sale_id, CASE WHEN action = 'REFUND' THEN 'refunded' ELSE 'voided' END AS new_status,
         row_number() OVER (PARTITION BY row_id ORDER BY "timestamp" ASC NULLS LAST, id) AS k
  FROM edit_logs WHERE table_name = 'sales' AND action IN ('REFUND', 'VOID') AND row_id IS NOT NULL),
a AS (
  SELECT r.* FROM r JOIN tickets t ON t.id = r.sale_id
  WHERE r.k = 1 AND coalesce(t.status NOT IN ('voided', 'refunded'), true))
SELECT a.sale_id, a.request_id, a.new_status,
       CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS returned_units, count(l.id) AS line_count
FROM a LEFT JOIN ticket_lines l ON l.sale_id = a.sale_id
GROUP BY a.sale_id, a.request_id, a.new_status
"""
