"""CSV downloads: sales, audit trail, catalog, customers and inventory.

All exports share one writer with standard quoting: fields with quotes,
commas or line breaks are quoted and quotes are doubled; nothing is trimmed.
NULL is written as an empty field and an empty string as ``""``, so both
read back as they were.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillspark.functions.columns import iso_utc, is_blank, money2, user_or_system

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

SALES_HEADER = (("id", "ID"), ("time_iso", "Time"), ("method", "Method"), ("subtotal", "Subtotal"),
                ("tax", "Tax"), ("total", "Total"), ("status", "Status"))
AUDIT_HEADER = (("timestamp_iso", "Timestamp"), ("user", "User"), ("table_name", "Table"),
                ("action", "Action"), ("details", "Details"))
CUSTOMER_HEADER = (("name", "Name"), ("phone", "Phone"), ("email", "Email"), ("address", "Address"),
                   ("total_orders", "TotalOrders"), ("total_spent", "TotalSpent"))
INVENTORY_HEADER = (("name", "Name"), ("sku", "SKU"), ("category_name", "Category"), ("stock", "Stock"),
                    ("cost_price", "CostPrice"), ("price", "SalePrice"), ("valuation", "Valuation"),
                    ("stock_status", "Status"))


def write_csv(df: DataFrame, path: str, header: Sequence[tuple[str, str]]) -> None:
    """Write the chosen columns under their CSV headings, in the DataFrame's order."""
    df.select(*[F.col(c).alias(h) for c, h in header]).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with its schema; quoted line breaks are kept.

    Only an unquoted empty field is NULL; a quoted empty field ``""`` reads
    as the empty string it was written from.
    """
    return (spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true")
            .option("nullValue", "\u0000").csv(path))


def sales_csv_rows(tickets: DataFrame) -> DataFrame:
    """Sales download rows: ISO time, tender, money to 2 decimals, blank status as completed."""
    status = F.when(is_blank("status"), F.lit("completed")).otherwise(F.col("status"))
    return tickets.select(
        "id", F.coalesce(iso_utc("timestamp"), F.lit("")).alias("time_iso"),
        F.coalesce("payment_method", F.lit("")).alias("method"),
        money2("subtotal").alias("subtotal"), money2("tax").alias("tax"), money2("total").alias("total"),
        status.alias("status"))


def audit_csv_rows(logs: DataFrame) -> DataFrame:
    """Audit download rows: ISO time, user (System by default), details verbatim."""
    return logs.select(
        "id", F.coalesce(iso_utc("timestamp"), F.lit("")).alias("timestamp_iso"),
        user_or_system("username").alias("user"), "table_name", "action",
        F.coalesce("details", F.lit("")).alias("details"), F.col("timestamp").alias("_ts"))


def export_sales_csv(tickets: DataFrame, path: str) -> DataFrame:
    rows = sales_csv_rows(tickets)
    write_csv(rows.orderBy("id"), path, SALES_HEADER)
    return rows


def export_audit_csv(logs: DataFrame, path: str) -> DataFrame:
    """Write the whole audit trail newest first (then id descending)."""
    rows = audit_csv_rows(logs)
    write_csv(rows.orderBy(F.col("_ts").desc_nulls_last(), F.col("id").desc()), path, AUDIT_HEADER)
    return rows.drop("_ts")


def export_catalog_csv(catalog: DataFrame, path: str,
                       columns: Sequence[str] = ("name", "sku", "price", "stock", "category_name")) -> DataFrame:
    """Write the caller's chosen catalog columns unchanged: zeros, NULLs and NaN kept."""
    write_csv(catalog.orderBy("id"), path, [(c, c) for c in columns])
    return catalog.select("id", *columns)


def export_customers_csv(report: DataFrame, path: str) -> DataFrame:
    """Write the customer list by spend descending, then id."""
    write_csv(report.orderBy(F.col("total_spent").desc(), F.col("id")), path, CUSTOMER_HEADER)
    return report


def export_inventory_csv(valued: DataFrame, path: str) -> DataFrame:
    write_csv(valued.orderBy("id"), path, INVENTORY_HEADER)
    return valued


SALES_CSV_EXPORT_SQL = """
SELECT id, coalesce(strftime(timezone('UTC', "timestamp"), '%Y-%m-%dT%H:%M:%S.%g') || 'Z', '') AS time_iso,
       coalesce(payment_method, '') AS method,
       CAST(round(CAST(CAST(coalesce(subtotal, 0.0) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DECIMAL(18, 2)) AS subtotal,
       CAST(round(CAST(CAST(coalesce(tax, 0.0) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DECIMAL(18, 2)) AS tax,
       CAST(round(CAST(CAST(coalesce(total, 0.0) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DECIMAL(18, 2)) AS total,
       CASE WHEN status IS NULL OR trim(status) = '' THEN 'completed' ELSE status END AS status
FROM tickets
"""

AUDIT_LOG_EXPORT_SQL = """
SELECT id, coalesce(strftime(timezone('UTC', "timestamp"), '%Y-%m-%dT%H:%M:%S.%g') || 'Z', '') AS timestamp_iso,
       CASE WHEN username IS NULL OR trim(username) = '' THEN 'System' ELSE username END AS "user",
       table_name, action, coalesce(details, '') AS details
FROM edit_logs
"""
