"""Applying the requests of the product, customer and settings forms, one after another.

What a request changes depends on the requests before it. Each looks up the version just before it
in chunks of the request order, so that the many edits of one product or setting are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillspark.functions.columns import effective_threshold, zero_if_missing
from tillspark.functions.distributed import chunked_asof
from tillspark.operators.records import PRODUCT_FIELDS, SETTINGS_FIELDS, change_text, value_text

# Columns of a product that the form sends, in the order changes are listed.
PRODUCT_COLUMNS = ("name", "price", "cost_price", "category_id", "sku", "stock", "image_url", "low_stock_threshold")
# Columns of a customer that the form sends, with their labels in the audit trail.
CUSTOMER_FIELDS = (("name", "Name"), ("phone", "Phone"), ("email", "Email"), ("address", "Address"))
CUSTOMER_COLUMNS = tuple(c for c, _ in CUSTOMER_FIELDS)
# Settings that the form sends, in the order changes are listed, and their labels in the audit trail.
SETTING_KEYS = ("company_name", "tax_rate", "address", "contact", "logo_url", "app_logo_url", "vat_id", "currency",
                "timezone")
SETTING_LABELS = dict(SETTINGS_FIELDS) | {"logo_url": "Logo", "app_logo_url": "App logo"}
# Requests whose earlier versions are looked up together. Results don't depend on it.
CHUNK = 10_000


def _chunk() -> Column:
    return F.floor(F.col("seq") / CHUNK)


def _as_stored() -> Column:
    """The product row that a form's values make."""
    stock = F.when(F.col("action") == "create", F.coalesce("stock", F.lit(0))).otherwise(F.col("stock"))
    image = F.when(F.col("image_url") != "", F.col("image_url"))
    values = {"cost_price": zero_if_missing("cost_price"), "stock": stock, "image_url": image,
              "low_stock_threshold": effective_threshold()}
    return F.struct(*[values.get(c, F.col(c)).alias(c) for c in PRODUCT_COLUMNS])


def _with_stored(table: DataFrame, requests: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Requests with the row that they name as ``stored`` and the ``seq`` of that row's first deletion as ``_deleted``."""
    stored = table.select(F.col("id").alias(key), F.struct(*columns).alias("stored"))
    first_delete = requests.where(F.col("action") == "delete").groupBy(key).agg(F.min("seq").alias("_deleted"))
    is_create = F.col("action").eqNullSafe("create")
    # Creations name no row. Kept out of the joins, they don't gather under the NULL key.
    known = requests.where(~is_create).join(stored, key, "left").join(first_delete, key, "left")
    return known.unionByName(requests.where(is_create), allowMissingColumns=True)


def check_product_requests(products: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests with a ``reason`` if rejected, the product as ``stored`` and the ``form`` as it would be stored.

    An update or delete needs a product of the table as given that no earlier request deleted. Creating and
    updating need a name and a price.
    """
    action = F.col("action")
    writes, is_create = action.isin("create", "update"), action.eqNullSafe("create")
    reason = (F.when(action.isNull() | ~action.isin("create", "update", "delete"), F.lit("unknown_action"))
              .when(writes & (F.col("name").isNull() | (F.col("name") == "")), F.lit("missing_name"))
              .when(writes & (F.col("price").isNull() | F.isnan("price")), F.lit("missing_price"))
              .when(~is_create & F.col("stored").isNull(), F.lit("unknown_item"))
              .when(~is_create & (F.col("seq") > F.col("_deleted")), F.lit("deleted_item")))
    rows = _with_stored(products, requests, "item_id", PRODUCT_COLUMNS)
    return rows.withColumn("reason", reason).withColumn("form", _as_stored()).drop("_deleted")


def check_customer_requests(shoppers: DataFrame, requests: DataFrame) -> DataFrame:
    """The customer form's ``requests`` as :func:`check_product_requests` returns them. Only a name is needed."""
    action = F.col("action")
    writes, is_create = action.isin("create", "update"), action.eqNullSafe("create")
    reason = (F.when(action.isNull() | ~action.isin("create", "update", "delete"), F.lit("unknown_action"))
              .when(writes & (F.col("name").isNull() | (F.col("name") == "")), F.lit("missing_name"))
              .when(~is_create & F.col("stored").isNull(), F.lit("unknown_customer"))
              .when(~is_create & (F.col("seq") > F.col("_deleted")), F.lit("deleted_customer")))
    rows = _with_stored(shoppers, requests.where(F.col("table_name") == "shoppers"), "customer_id", CUSTOMER_COLUMNS)
    return rows.withColumn("reason", reason).withColumn("form", F.struct(*CUSTOMER_COLUMNS)).drop("_deleted")


def with_previous_version(checked: DataFrame, key: str = "item_id") -> DataFrame:
    """Accepted updates and deletes with ``before``: the row of ``key`` as the requests before this one left it."""
    accepted = checked.where(F.col("reason").isNull() & F.col("action").isin("update", "delete"))
    accepted = accepted.withColumn("_update", F.when(F.col("action") == "update", F.col("form")))
    found = chunked_asof(accepted, [key], _chunk(), [F.col("seq")], "_update", out="_previous", inclusive=False)
    return found.withColumn("before", F.coalesce("_previous", "stored")).drop("_update", "_previous")


def edit_outcomes(checked: DataFrame, versions: DataFrame, columns: Sequence[str] = PRODUCT_COLUMNS,
                  key: str = "item_id") -> DataFrame:
    """One row per request: whether it was accepted, and the columns that an accepted update changed."""
    differs = [F.when(~F.col("before")[c].eqNullSafe(F.col("form")[c]), F.lit(c)) for c in columns]
    changed = versions.where(F.col("action") == "update").select("seq", F.array_compact(F.array(*differs)).alias("changed"))
    return (checked.select("seq", "action", key, F.col("reason").isNull().alias("accepted"))
            .join(changed, "seq", "left"))


def edited_rows(table: DataFrame, checked: DataFrame, id_base: Column, columns: Sequence[str] = PRODUCT_COLUMNS,
                key: str = "item_id") -> DataFrame:
    """``table`` after all accepted requests. A created row gets the id ``id_base + seq``, and its request's time as
    ``created_at`` if the table has that column."""
    accepted = checked.where(F.col("reason").isNull())
    created = accepted.where(F.col("action") == "create").select(
        (id_base + F.col("seq")).alias("id"), "form.*", F.col("received_at").alias("created_at"))
    deleted = accepted.where(F.col("action") == "delete").select(F.col(key).alias("id"))
    last = (accepted.where(F.col("action") == "update").groupBy(F.col(key).alias("id"))
            .agg(F.max_by("form", "seq").alias("_form")))
    kept = table.join(deleted, "id", "left_anti").join(last, "id", "left")
    values = {c: F.when(F.col("_form").isNull(), F.col(c)).otherwise(F.col("_form")[c]) for c in columns}
    return kept.withColumns(values).select(*table.columns).unionByName(created.select(*table.columns))


def edit_audit(table: DataFrame, checked: DataFrame, versions: DataFrame, id_base: Column, name: str = "items",
               key: str = "item_id", fields=PRODUCT_FIELDS, image_field: str | None = "image_url") -> DataFrame:
    """One CREATE, UPDATE or DELETE change per accepted request, for the audit trail's table ``name``.

    Updates name old and new values."""
    text = change_text(lambda c: F.col("before")[c], lambda c: F.col("form")[c], table.schema, fields, image_field)

    def named(row):
        return F.concat(F.lit("Name: "), value_text(row["name"], "string"))

    def entries(rows, row_id, details):
        return rows.select("seq", F.lit(name).alias("table_name"), row_id.alias("row_id"), F.upper("action").alias("action"),
                           details.alias("details"), "username", F.col("received_at").alias("timestamp"))

    created = checked.where(F.col("reason").isNull() & (F.col("action") == "create"))
    return entries(created, id_base + F.col("seq"), named(F.col("form"))).unionByName(
        entries(versions, F.col(key), F.when(F.col("action") == "update", text).otherwise(named(F.col("before")))))


def setting_changes(settings: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per setting that a request replaced: the value ``before`` (NULL if none) and ``after``.

    NULL in a request means not sent. Values are compared exactly.
    """
    pairs = F.array(*[F.struct(F.lit(k).alias("key"), F.col(k).alias("after")) for k in SETTING_KEYS])
    sent = (requests.select("seq", "username", "received_at", F.explode(pairs).alias("_pair"))
            .select("seq", "username", "received_at", "_pair.*").where(F.col("after").isNotNull()))
    found = chunked_asof(sent, ["key"], _chunk(), [F.col("seq")], "after", out="_previous", inclusive=False)
    stored = settings.select("key", F.col("value").alias("_stored"))
    return (found.join(stored, "key", "left").withColumn("before", F.coalesce("_previous", "_stored"))
            .where(~F.col("before").eqNullSafe(F.col("after")))
            .select("seq", "key", "before", "after", "username", "received_at"))


def setting_audit(changes: DataFrame) -> DataFrame:
    """One UPDATE change per request that replaced any setting."""
    labels = F.create_map(*[F.lit(x) for k in SETTING_KEYS for x in (k, SETTING_LABELS[k])])
    position = F.array_position(F.array(*[F.lit(k) for k in SETTING_KEYS]), F.col("key"))
    text = F.format_string("%s: %s -> %s", labels[F.col("key")], value_text(F.col("before"), "string"),
                           value_text(F.col("after"), "string"))
    # A request holds at most one text per setting.
    texts = F.array_sort(F.collect_list(F.struct(position.alias("at"), text.alias("text"))))
    return (changes.groupBy("seq", "username", "received_at").agg(texts.alias("_texts"))
            .select("seq", F.lit("settings").alias("table_name"), F.lit(0).cast("long").alias("row_id"),
                    F.lit("UPDATE").alias("action"), F.array_join("_texts.text", ", ").alias("details"), "username",
                    F.col("received_at").alias("timestamp")))


SAVE_SETTINGS_EDITS_SQL = """
WITH sent AS (
  SELECT seq, key, value
  FROM settings_requests UNPIVOT (value FOR key IN
    (company_name, tax_rate, address, contact, logo_url, app_logo_url, vat_id, currency, timezone))
), versions AS (
  SELECT s.seq, s.key, coalesce(lag(s.value) OVER (PARTITION BY s.key ORDER BY s.seq), o.value) AS before, s.value AS after
  FROM sent s LEFT JOIN shop_settings o ON o.key = s.key
)
SELECT seq, key, before, after FROM versions WHERE before IS DISTINCT FROM after
"""

SAVE_PRODUCT_EDITS_SQL = """
WITH deletions AS (
  SELECT item_id, min(seq) AS deleted_at FROM product_requests WHERE action = 'delete' GROUP BY item_id
), checked AS (
  SELECT r.seq, r.action, r.item_id,
         coalesce(r.action IN ('create', 'update', 'delete'), false)
         AND (r.action = 'delete' OR (coalesce(r.name, '') <> '' AND r.price IS NOT NULL AND NOT isnan(r.price)))
         AND (r.action = 'create' OR (p.id IS NOT NULL AND (d.deleted_at IS NULL OR r.seq <= d.deleted_at))) AS accepted,
         {'name': r.name, 'price': r.price,
          'cost_price': CASE WHEN r.cost_price IS NULL OR isnan(r.cost_price) THEN 0 ELSE r.cost_price END,
          'category_id': r.category_id, 'sku': r.sku, 'stock': r.stock, 'image_url': nullif(r.image_url, ''),
          'low_stock_threshold': coalesce(nullif(r.low_stock_threshold, 0), 5)} AS form,
         {'name': p.name, 'price': p.price, 'cost_price': p.cost_price, 'category_id': p.category_id, 'sku': p.sku,
          'stock': p.stock, 'image_url': p.image_url, 'low_stock_threshold': p.low_stock_threshold} AS stored
  FROM product_requests r LEFT JOIN products p ON p.id = r.item_id LEFT JOIN deletions d ON d.item_id = r.item_id
), updates AS (
  SELECT seq, form AS a, coalesce(lag(form) OVER (PARTITION BY item_id ORDER BY seq), stored) AS b
  FROM checked WHERE accepted AND action = 'update'
)
SELECT c.seq, c.action, c.item_id, c.accepted,
       CASE WHEN u.seq IS NOT NULL THEN list_filter([
         CASE WHEN a.name IS DISTINCT FROM b.name THEN 'name' END,
         CASE WHEN a.price IS DISTINCT FROM b.price THEN 'price' END,
         CASE WHEN a.cost_price IS DISTINCT FROM b.cost_price THEN 'cost_price' END,
         CASE WHEN a.category_id IS DISTINCT FROM b.category_id THEN 'category_id' END,
         CASE WHEN a.sku IS DISTINCT FROM b.sku THEN 'sku' END,
         CASE WHEN a.stock IS DISTINCT FROM b.stock THEN 'stock' END,
         CASE WHEN a.image_url IS DISTINCT FROM b.image_url THEN 'image_url' END,
         CASE WHEN a.low_stock_threshold IS DISTINCT FROM b.low_stock_threshold THEN 'low_stock_threshold' END
       ], lambda x: x IS NOT NULL) END AS changed
FROM checked c LEFT JOIN updates u ON u.seq = c.seq
"""

SAVE_CUSTOMER_EDITS_SQL = """
WITH requests AS (
  SELECT * FROM master_requests WHERE table_name = 'shoppers'
), deletions AS (
  SELECT customer_id, min(seq) AS deleted_at FROM requests WHERE action = 'delete' GROUP BY customer_id
), checked AS (
  SELECT r.seq, r.action, r.customer_id,
         r.action IN ('create', 'update', 'delete') AND (r.action = 'delete' OR coalesce(r.name, '') <> '')
         AND (r.action = 'create' OR (c.id IS NOT NULL AND (d.deleted_at IS NULL OR r.seq <= d.deleted_at))) AS accepted,
         {'name': r.name, 'phone': r.phone, 'email': r.email, 'address': r.address} AS form,
         {'name': c.name, 'phone': c.phone, 'email': c.email, 'address': c.address} AS stored
  FROM requests r LEFT JOIN shoppers c ON c.id = r.customer_id LEFT JOIN deletions d ON d.customer_id = r.customer_id
), updates AS (
  SELECT seq, form AS a, coalesce(lag(form) OVER (PARTITION BY customer_id ORDER BY seq), stored) AS b
  FROM checked WHERE accepted AND action = 'update'
)
SELECT c.seq, c.action, c.customer_id, c.accepted,
       CASE WHEN u.seq IS NOT NULL THEN list_filter([
         CASE WHEN a.name IS DISTINCT FROM b.name THEN 'name' END, CASE WHEN a.phone IS DISTINCT FROM b.phone THEN 'phone' END,
         CASE WHEN a.email IS DISTINCT FROM b.email THEN 'email' END,
         CASE WHEN a.address IS DISTINCT FROM b.address THEN 'address' END], lambda x: x IS NOT NULL) END AS changed
FROM checked c LEFT JOIN updates u ON u.seq = c.seq
"""
