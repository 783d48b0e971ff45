"""Product catalog, stock valuation, stock alerts and product clean-up.

Stock status: out when stock is NULL or at most 0, low when at most the
product's threshold (NULL or 0 meaning 5), else normal. Valuation treats NULL,
NaN and 0 in stock, cost and price as 0; negative stock values negatively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillspark.functions.columns import effective_threshold, stock_status, zero_if_missing


def product_catalog(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product with its category name (NULL when missing or unknown)."""
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    return (products.join(cats, "category_id", "left")
            .select("id", "name", "sku", "price", "cost_price", "stock", "category_id", "category_name",
                    "low_stock_threshold"))


def search_products(products: DataFrame, text: str = "", category_id: int | None = None) -> DataFrame:
    """Products whose name or SKU contains ``text`` as a literal, ignoring case.

    Both sides are lower-cased with full Unicode rules; a blank text matches
    every product. NULL name or SKU never matches.
    """
    out = products
    if text.strip():
        needle = F.lit(text.lower())
        out = out.where(F.lower("name").contains(needle) | F.lower("sku").contains(needle))
    if category_id is not None:
        out = out.where(F.col("category_id") == F.lit(category_id))
    return out.select("id", "name", "sku", "category_id", "price", "stock")


def inventory_valuation(catalog: DataFrame) -> DataFrame:
    """Add valuation, potential profit and stock status to catalog rows."""
    stock, cost, price = (zero_if_missing(c) for c in ("stock", "cost_price", "price"))
    return catalog.select("*",
                          (stock * cost).alias("valuation"),
                          (stock * (price - cost)).alias("potential_profit"),
                          stock_status().alias("stock_status"))


def inventory_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """The inventory report's rows: catalog fields plus value and status."""
    valued = inventory_valuation(product_catalog(products, categories))
    return valued.select("id", "name", "sku", "category_id", "category_name", "stock", "cost_price",
                         "price", "low_stock_threshold", "valuation", "potential_profit", "stock_status")


def filter_inventory(valued: DataFrame, status: str = "all", category_id: int | None = None) -> DataFrame:
    """Keep valued rows of one stock status (low excludes out) and category."""
    out = valued
    if status != "all":
        out = out.where(F.col("stock_status") == F.lit(status))
    if category_id is not None:
        out = out.where(F.col("category_id") == F.lit(category_id))
    return out


def inventory_summary(valued: DataFrame) -> DataFrame:
    """One row over all products: counts, stock, valuation, potential profit; zeros when empty."""
    status = F.col("stock_status")
    agg = valued.agg(
        F.count(F.lit(1)).alias("total_items"),
        F.coalesce(F.sum(F.coalesce("stock", F.lit(0))), F.lit(0)).cast("long").alias("total_stock"),
        F.coalesce(F.sum("valuation"), F.lit(0.0)).alias("total_valuation"),
        F.coalesce(F.sum("potential_profit"), F.lit(0.0)).alias("total_potential_profit"),
        F.count_if(status == "low").alias("low_stock_count"),
        F.count_if(status == "out").alias("out_of_stock_count"))
    return agg


def low_stock_products(products: DataFrame) -> DataFrame:
    """Products at or below their threshold, out-of-stock and negative stock included."""
    stock = F.col("stock")
    eff = effective_threshold()
    return (products.where(F.coalesce(stock, F.lit(0)) <= eff)
            .select("id", "name", "stock", eff.alias("effective_threshold"),
                    (stock.isNull() | (stock <= 0)).alias("is_out")))


def category_item_counts(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Products per category, 0 for empty ones; uncategorized products count nowhere."""
    counts = (products.where(F.col("category_id").isNotNull())
              .groupBy(F.col("category_id").alias("id")).agg(F.count(F.lit(1)).alias("item_count")))
    return (categories.join(counts, "id", "left")
            .select("id", "name", F.coalesce("item_count", F.lit(0)).alias("item_count")))


def clean_product_prices(products: DataFrame) -> DataFrame:
    """Repair prices: NULL or NaN becomes 0, every other price (negatives too) stays.

    Returns all product columns plus ``repaired``.
    """
    price = F.col("price")
    bad = price.isNull() | F.isnan(price)
    cols = [F.when(bad, F.lit(0.0)).otherwise(price).alias("price") if c == "price" else F.col(c)
            for c in products.columns]
    return products.select(*cols, bad.alias("repaired"))


def _leading_number(c: str):
    """A number read from the leading characters of text, as a form field does.

    ``'12.5kg'`` gives 12.5; text that does not start with a number gives NULL.
    """
    head = F.regexp_extract(F.trim(F.col(c)), r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", 0)
    return F.when(head != "", head.try_cast("double"))


def validate_product_submissions(raw: DataFrame, allow_free: bool = False) -> tuple[DataFrame, DataFrame]:
    """Check raw product form rows (all text) and apply defaults.

    A row needs a non-blank name and a price read from leading digits; unless
    ``allow_free``, the price must not be 0. Cost and stock default to 0 and the
    low-stock threshold to 5. A whole number too large to store rejects the row. Returns (accepted rows, rejects with a reason);
    both keep ``submission_id``.
    """
    price = _leading_number("price")
    reason = (F.when(F.col("name").isNull() | (F.trim("name") == ""), F.lit("missing_name"))
              .when(price.isNull(), F.lit("bad_price")))
    if not allow_free:
        reason = reason.when(price == 0, F.lit("free_price"))
    for name in ("category_id", "stock", "low_stock_threshold"):
        number = _leading_number(name)
        reason = reason.when(number.isNotNull() & number.try_cast("long").isNull(), F.lit(f"bad_{name}"))
    checked = raw.withColumn("reason", reason)
    accepted = (checked.where(F.col("reason").isNull())
                .select("submission_id", F.trim("name").alias("name"), price.alias("price"),
                        F.coalesce(_leading_number("cost_price"), F.lit(0.0)).alias("cost_price"),
                        _leading_number("category_id").try_cast("long").alias("category_id"),
                        F.when(F.trim("sku") != "", F.col("sku")).alias("sku"),
                        F.coalesce(_leading_number("stock").try_cast("long"), F.lit(0).cast("long")).alias("stock"),
                        F.col("image_url"),
                        F.coalesce(F.when(_leading_number("low_stock_threshold") > 0,
                                          _leading_number("low_stock_threshold").try_cast("long")),
                                   F.lit(5).cast("long")).alias("low_stock_threshold")))
    rejects = checked.where(F.col("reason").isNotNull()).select("submission_id", "name", "price", "reason")
    return accepted, rejects


PRODUCT_CATALOG_SQL = """
SELECT p.id, p.name, p.sku, p.price, p.cost_price, p.stock, p.category_id, c.name AS category_name,
       p.low_stock_threshold
FROM products p LEFT JOIN categories c ON c.id = p.category_id
"""

SEARCH_PRODUCTS_LATTE_SQL = """
SELECT id, name, sku, category_id, price, stock FROM products
WHERE contains(lower(name), 'latte') OR contains(lower(sku), 'latte')
"""

_STATUS = """CASE WHEN p.stock IS NULL OR p.stock <= 0 THEN 'out'
     WHEN p.stock <= CASE WHEN coalesce(p.low_stock_threshold, 0) = 0 THEN 5 ELSE p.low_stock_threshold END
     THEN 'low' ELSE 'normal' END"""


def _nz(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END"


INVENTORY_REPORT_SQL = f"""
SELECT p.id, p.name, p.sku, p.category_id, c.name AS category_name, p.stock, p.cost_price, p.price,
       p.low_stock_threshold,
       coalesce(p.stock, 0) * {_nz('p.cost_price')} AS valuation,
       coalesce(p.stock, 0) * ({_nz('p.price')} - {_nz('p.cost_price')}) AS potential_profit,
       {_STATUS} AS stock_status
FROM products p LEFT JOIN categories c ON c.id = p.category_id
"""

FILTER_INVENTORY_LOW_SQL = f"""
SELECT id, name, stock, low_stock_threshold, valuation, stock_status FROM ({INVENTORY_REPORT_SQL})
WHERE stock_status = 'low'
"""

INVENTORY_SUMMARY_SQL = f"""
SELECT count(*) AS total_items, CAST(coalesce(sum(coalesce(stock, 0)), 0) AS BIGINT) AS total_stock,
       coalesce(sum(valuation), 0.0) AS total_valuation,
       coalesce(sum(potential_profit), 0.0) AS total_potential_profit,
       count(*) FILTER (WHERE stock_status = 'low') AS low_stock_count,
       count(*) FILTER (WHERE stock_status = 'out') AS out_of_stock_count
FROM ({INVENTORY_REPORT_SQL})
"""

LOW_STOCK_PRODUCTS_SQL = """
SELECT id, name, stock,
       CAST(CASE WHEN coalesce(low_stock_threshold, 0) = 0 THEN 5 ELSE low_stock_threshold END AS BIGINT)
         AS effective_threshold,
       (stock IS NULL OR stock <= 0) AS is_out
FROM products
WHERE coalesce(stock, 0) <= CASE WHEN coalesce(low_stock_threshold, 0) = 0 THEN 5 ELSE low_stock_threshold END
"""

CATEGORY_ITEM_COUNTS_SQL = """
SELECT c.id, c.name, count(p.id) AS item_count
FROM categories c LEFT JOIN products p ON p.category_id = c.id
GROUP BY c.id, c.name
"""

CLEAN_PRODUCT_PRICES_SQL = """
SELECT id, CASE WHEN price IS NULL OR isnan(price) THEN 0.0 ELSE price END AS price,
       (price IS NULL OR isnan(price)) AS repaired
FROM products
"""

CATALOG_CSV_EXPORT_SQL = """
SELECT p.id, p.name, p.sku, p.price, p.stock, c.name AS category_name
FROM products p LEFT JOIN categories c ON c.id = p.category_id
"""
