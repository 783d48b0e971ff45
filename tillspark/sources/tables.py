"""Declared schemas of the shop's tables and a typed reader.

Tables are read with their declared schema (no inference), so a projection
reads only the columns it needs and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, S, D, TS = T.LongType(), T.StringType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CART_LINE = T.StructType([T.StructField("id", L), T.StructField("quantity", L), T.StructField("price", D)])

SCHEMAS: dict[str, T.StructType] = {
    "branches": _schema(("id", L), ("name", S), ("address", S), ("contact", S), ("tax_rate", S),
                        ("vat_id", S), ("logo_url", S)),
    "staff": _schema(("id", L), ("username", S), ("role", S), ("branch_id", L), ("created_at", TS)),
    "categories": _schema(("id", L), ("name", S)),
    "shop_settings": _schema(("key", S), ("value", S)),
    "products": _schema(("id", L), ("name", S), ("price", D), ("cost_price", D), ("category_id", L),
                        ("sku", S), ("stock", L), ("image_url", S), ("low_stock_threshold", L)),
    "shoppers": _schema(("id", L), ("name", S), ("phone", S), ("email", S), ("address", S),
                        ("created_at", TS)),
    "tickets": _schema(("id", L), ("subtotal", D), ("tax", D), ("discount", D), ("total", D),
                       ("timestamp", TS), ("payment_method", S), ("status", S), ("status_reason", S),
                       ("customer_id", L), ("branch_id", L), ("preparation_status", S),
                       ("completed_by", S), ("completed_at_branch_id", L)),
    "ticket_lines": _schema(("id", L), ("sale_id", L), ("item_id", L), ("quantity", L),
                            ("price_at_sale", D), ("cost_price_at_sale", D)),
    "stock_adjustments": _schema(("id", L), ("item_id", L), ("adjustment", L), ("reason", S),
                                 ("username", S), ("timestamp", TS)),
    "edit_logs": _schema(("id", L), ("table_name", S), ("row_id", L), ("action", S), ("details", S),
                         ("username", S), ("timestamp", TS)),
    "checkouts": _schema(("seq", L), ("checkout_key", S), ("items", T.ArrayType(CART_LINE)),
                         ("subtotal", D), ("tax", D), ("discount", D), ("total", D),
                         ("payment_method", S), ("timestamp", TS), ("received_at", TS),
                         ("customer_id", L), ("branch_id", L), ("status", S), ("username", S),
                         ("role", S)),
    "order_events": _schema(("seq", L), ("sale_id", L), ("status", S), ("preparation_status", S),
                            ("completed_by", S), ("branch_id", L), ("received_at", TS)),
    "product_requests": _schema(("seq", L), ("action", S), ("item_id", L), ("name", S), ("price", D),
                                ("cost_price", D), ("category_id", L), ("sku", S), ("stock", L), ("image_url", S),
                                ("low_stock_threshold", L), ("username", S), ("received_at", TS)),
    "settings_requests": _schema(("seq", L), ("company_name", S), ("tax_rate", S), ("address", S), ("contact", S),
                                 ("logo_url", S), ("app_logo_url", S), ("vat_id", S), ("currency", S),
                                 ("timezone", S), ("username", S), ("received_at", TS)),
    "payment_methods": _schema(("id", L), ("name", S), ("is_active", T.BooleanType())),
    "master_requests": _schema(("seq", L), ("table_name", S), ("action", S), ("row_id", L), ("customer_id", L), ("name", S),
                               ("phone", S), ("email", S), ("address", S), ("contact", S), ("tax_rate", S), ("vat_id", S),
                               ("logo_url", S), ("role", S), ("branch_id", L), ("username", S), ("received_at", TS)),
}

# The stored tables a backup covers; the others are feeds of requests.
STORED_TABLES = ("branches", "staff", "categories", "shop_settings", "products", "shoppers",
                 "tickets", "ticket_lines", "stock_adjustments", "edit_logs")

# Tables whose size does not grow with the business: a shop has tens of
# branches and categories and hundreds of staff, never millions.
FIXED_TABLES = ("branches", "staff", "categories", "shop_settings")

# Primary key of every stored table.
PRIMARY_KEYS = {name: ("key" if name == "shop_settings" else "id") for name in STORED_TABLES}

# Unique names besides the primary key, compared exactly.
UNIQUE_NAMES = {"branches": "name", "categories": "name", "staff": "username"}

# Largest row count a table may have to be shipped to every executor.
BROADCAST_MAX_ROWS = 200_000


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def scan_table(spark: SparkSession, root: str, name: str, keys: DataFrame | None = None) -> DataFrame:
    """A table, optionally only the rows whose primary key is in ``keys`` (one column named as the key)."""
    df = read_table(spark, root, name)
    if keys is not None:
        key = "key" if name == "shop_settings" else "id"
        df = df.join(keys.select(key), key, "left_semi")
    return df


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger table is returned
    unmarked, so the planner falls back to a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


class Tables:
    """The shop's tables under one folder, read lazily and once each."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}
        self._small: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def small(self, name: str) -> DataFrame:
        """A fixed-size table, marked for broadcast once its size is checked."""
        if name not in self._small:
            self._small[name] = broadcast_if_small(getattr(self, name))
        return self._small[name]
