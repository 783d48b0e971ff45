"""Inserting, editing, deleting and diffing master records in batches.

Requests carry a unique ``seq`` (arrival order). Each job returns the new
table and the rejected requests with a reason; nothing is written in place.
Unique keys are compared exactly; NULL keys never collide.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillspark.functions.columns import is_blank
from tillspark.session import new_output_dir


@dataclass(frozen=True)
class RecordRules:
    required: str                      # column that must be non-blank
    unique: str | None = None          # column whose non-blank value must be unique
    defaults: dict = field(default_factory=dict)


# What each master table requires on insert.
RULES = {
    "products": RecordRules("name", "sku", {"cost_price": 0.0, "stock": 0, "low_stock_threshold": 5}),
    "shoppers": RecordRules("name"),
    "categories": RecordRules("name", "name"),
    "branches": RecordRules("name", "name", {"tax_rate": "", "vat_id": "", "logo_url": ""}),
    "staff": RecordRules("username", "username", {"role": "cashier"}),
}


def _key_present(c: str) -> Column:
    return ~is_blank(c)


def insert_records(table: DataFrame, requests: DataFrame, name: str, id_base: Column) -> tuple[DataFrame, DataFrame]:
    """Insert request rows (``seq`` plus table columns, no id) into ``table``.

    A request needs its required name; its unique key must be free in the
    table and not claimed by an earlier request. Accepted rows get id
    ``id_base + seq`` and the table's defaults. Returns (inserted rows, rejects).
    """
    rules = RULES[name]
    reqs = requests.withColumn("reason", F.when(is_blank(rules.required), F.lit("missing_name")))
    if rules.unique:
        key = rules.unique
        taken = table.where(_key_present(key)).select(F.col(key).alias("_k")).distinct().withColumn("_taken", F.lit(True))
        firsts = (reqs.where(F.col("reason").isNull() & _key_present(key)).groupBy(F.col(key).alias("_k"))
                  .agg(F.min("seq").alias("_first_seq")))
        reqs = (reqs.join(taken, reqs[key] == taken["_k"], "left").drop("_k")
                .join(firsts, reqs[key] == firsts["_k"], "left").drop("_k"))
        reqs = reqs.withColumn("reason", F.coalesce(
            "reason",
            F.when(F.col("_taken"), F.lit("taken_key")),
            F.when(F.col("_first_seq").isNotNull() & (F.col("seq") != F.col("_first_seq")), F.lit("taken_key"))))
        reqs = reqs.drop("_taken", "_first_seq")
    accepted = reqs.where(F.col("reason").isNull())
    cols = []
    for f in table.schema.fields:
        if f.name == "id":
            cols.append((id_base + F.col("seq")).alias("id"))
        elif f.name in accepted.columns:
            value = F.col(f.name)
            if f.name in rules.defaults:
                value = F.coalesce(value, F.lit(rules.defaults[f.name]))
            cols.append(value.cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(rules.defaults.get(f.name)).cast(f.dataType).alias(f.name))
    inserted = accepted.select(*cols, "seq")
    rejects = reqs.where(F.col("reason").isNotNull())
    return inserted, rejects


def _written(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back, so that each step of a loop starts from a table."""
    path = new_output_dir(df.sparkSession, "key-moves")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def granted_moves(table: DataFrame, moves: DataFrame, key: str) -> DataFrame:
    """``id`` of the rows of ``moves`` (``seq``, ``id``, ``key``) that may take the key they ask for.

    The first request for a key may have it if no row of ``table`` holds it or its one holder moves away itself.
    Chains of such hand-overs end at a key that is free or at one that stays taken; a ring of rows that swap their keys
    goes through. Each turn doubles how far along its chain a row looks, so the turns grow with the log of the
    longest chain.
    """
    asks = _key_present(key)
    first = moves.where(asks).groupBy(key).agg(F.min("seq").alias("_first"))
    holders = table.where(asks).groupBy(key).agg(F.max("id").alias("_holder"), F.count(F.lit(1)).alias("_holders"))
    state = F.when(~asks | F.col("_holder").isNull(), F.lit(True)).when(F.col("_holders") > 1, F.lit(False))
    chain = _written(moves.join(first, key, "left").where(~asks | (F.col("seq") == F.col("_first")))
                     .join(holders, key, "left").select("id", F.col("_holder").alias("next"), state.alias("free")))
    waiting = chain.where("free IS NULL").count()
    while waiting:
        ahead = chain.select(F.col("id").alias("next"), F.col("next").alias("_next"), F.col("free").alias("_free"), F.lit(True).alias("_moves"))
        chain = _written(chain.where("free IS NOT NULL").unionByName(
            chain.where("free IS NULL").join(ahead, "next", "left").select(
                "id", F.col("_next").alias("next"), F.when(F.col("_moves").isNull(), F.lit(False)).otherwise(F.col("_free")).alias("free"))))
        before, waiting = waiting, chain.where("free IS NULL").count()
        if waiting == before:  # every chain with an end has found it
            break
    return chain.where("free IS NULL OR free").select("id")


def update_records(table: DataFrame, changes: DataFrame, name: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Overwrite every editable column of the rows named by ``changes.id``.

    The last change per id (by ``seq``) wins and replaces all columns it
    carries, NULLs included. Unknown ids are rejected, as is a change to a
    unique key that another row keeps or an earlier change asks for. Rows may swap their keys or
    hand them on in the same batch (:func:`granted_moves`). Returns (new table, applied changes, rejects).
    """
    editable = [c for c in changes.columns if c not in ("seq", "id")]
    last = (changes.groupBy("id").agg(F.max_by(F.struct("seq", *editable), "seq").alias("_c"))
            .select("id", "_c.*"))
    known = table.select("id").distinct().withColumn("_known", F.lit(True))
    checked = last.join(known, "id", "left").withColumn(
        "reason", F.when(F.col("_known").isNull(), F.lit("unknown_id"))).drop("_known")
    rules = RULES[name]
    candidate = checked.where(F.col("reason").isNull())
    if rules.unique and rules.unique in editable:
        key = rules.unique
        asked = candidate.join(table.select("id", F.col(key).alias("_old_key")), "id", "left").withColumn(
            "_moves", ~F.col(key).eqNullSafe(F.col("_old_key")))
        granted = granted_moves(table, asked.where("_moves").select("seq", "id", key), key).withColumn("_granted", F.lit(True))
        flagged = (asked.join(granted, "id", "left")
                   .withColumn("reason", F.when(F.col("_moves") & F.col("_granted").isNull(), F.lit("taken_key")))
                   .drop("_granted", "_moves", "_old_key"))
        checked = checked.where(F.col("reason").isNotNull()).unionByName(flagged)
    applied = checked.where(F.col("reason").isNull())
    rejects = checked.where(F.col("reason").isNotNull())
    renamed = applied.select("id", *[F.col(c).alias(f"_new_{c}") for c in editable], F.lit(True).alias("_hit"))
    joined = table.join(renamed, "id", "left")
    cols = [F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).cast(table.schema[c].dataType).alias(c)
            if c in editable else F.col(c) for c in table.columns]
    return joined.select(*cols), applied, rejects


def upsert_settings(settings: DataFrame, changes: DataFrame) -> DataFrame:
    """Settings with only the keys sent replaced or added; the last value per key wins."""
    last = changes.groupBy("key").agg(F.max_by("value", "seq").alias("value"))
    return settings.join(last.select("key"), "key", "left_anti").unionByName(last)


def delete_records(table: DataFrame, keys: DataFrame, referenced_by: Sequence[tuple[DataFrame, str]] = ()
                   ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Hard-delete rows by ``keys.id`` without cascade.

    With ``referenced_by`` (a table and its column pointing at this table),
    keys still in use are rejected. Returns (remaining table, deleted keys,
    rejects).
    """
    wanted = keys.select("id").distinct()
    known = wanted.join(table.select("id"), "id", "left_semi")
    unknown = wanted.join(table.select("id"), "id", "left_anti").withColumn("reason", F.lit("unknown_id"))
    in_use = None
    for ref, col in referenced_by:
        used = ref.select(F.col(col).alias("id")).where(F.col("id").isNotNull()).distinct()
        in_use = used if in_use is None else in_use.unionByName(used)
    if in_use is not None:
        blocked = known.join(in_use, "id", "left_semi").withColumn("reason", F.lit("in_use"))
        deleted = known.join(in_use, "id", "left_anti")
    else:
        blocked = known.limit(0).withColumn("reason", F.lit(None).cast("string"))
        deleted = known
    remaining = table.join(deleted, "id", "left_anti")
    return remaining, deleted, unknown.unionByName(blocked)


# Fields of a product edit, in the order the change text lists them.
PRODUCT_FIELDS = (("name", "Name"), ("price", "Price"), ("cost_price", "Cost"), ("category_id", "Category"),
                  ("sku", "SKU"), ("stock", "Stock"), ("low_stock_threshold", "Low stock threshold"))
# Settings keys of an edit, in the order the change text lists them.
SETTINGS_FIELDS = (("company_name", "Company name"), ("tax_rate", "Tax rate"), ("currency", "Currency"),
                   ("address", "Address"), ("contact", "Contact"), ("vat_id", "VAT ID"),
                   ("timezone", "Timezone"), ("receipt_footer", "Receipt footer"))


def value_text(c: Column, dtype: str) -> Column:
    """A value as the change text shows it: text in quotes, whole numbers without a decimal point."""
    if dtype == "string":
        return F.when(c.isNull(), F.lit("null")).otherwise(F.concat(F.lit('"'), c, F.lit('"')))
    if dtype in ("double", "float"):
        whole = (c == F.floor(c)) & (F.abs(c) < F.lit(1e15))
        return F.when(c.isNull(), F.lit("null")).when(whole, c.cast("long").cast("string")).otherwise(c.cast("string"))
    return F.coalesce(c.cast("string"), F.lit("null"))


def change_text(old: Callable[[str], Column], new: Callable[[str], Column], types: StructType, fields=PRODUCT_FIELDS,
                image_field: str | None = "image_url") -> Column:
    """``Label: old -> new`` for every changed field, in field order; ``No changes`` if there is none.

    ``old`` and ``new`` give a field's value by name. An image change adds only ``Image updated``.
    """
    parts = []
    for c, label in fields:
        dtype = types[c].dataType.simpleString()
        text = F.format_string("%s: %s -> %s", F.lit(label), value_text(old(c), dtype), value_text(new(c), dtype))
        parts.append(F.when(~old(c).eqNullSafe(new(c)), text))
    if image_field:
        parts.append(F.when(~old(image_field).eqNullSafe(new(image_field)), F.lit("Image updated")))
    details = F.concat_ws(", ", *parts)
    return F.when(details == "", F.lit("No changes")).otherwise(details)


def diff_records(before: DataFrame, after: DataFrame, fields=PRODUCT_FIELDS, key: str = "id",
                 image_field: str | None = "image_url") -> DataFrame:
    """The :func:`change_text` of every row present in both versions."""
    columns = [c for c, _ in fields] + ([image_field] if image_field else [])
    b = before.select(key, *[F.col(c).alias(f"_b_{c}") for c in columns])
    a = after.select(key, *[F.col(c).alias(f"_a_{c}") for c in columns])
    text = change_text(lambda c: F.col(f"_b_{c}"), lambda c: F.col(f"_a_{c}"), before.schema, fields, image_field)
    return b.join(a, key).select(key, text.alias("details"))


def diff_settings(before: DataFrame, after: DataFrame, fields=SETTINGS_FIELDS) -> DataFrame:
    """One change text for a settings edit (row id 0), or no row when nothing changed.

    Both versions are tagged and pivoted in one aggregation, which always
    yields exactly one row.
    """
    both = (before.select("key", "value", F.lit("b").alias("_side"))
            .unionByName(after.select("key", "value", F.lit("a").alias("_side"))))
    cols = []
    for k, _ in fields:
        for side in ("b", "a"):
            hit = (F.col("_side") == side) & (F.col("key") == k)
            cols.append(F.max(F.when(hit, F.col("value"))).alias(f"_{side}_{k}"))
    row = both.agg(*cols)
    parts = [F.when(~F.col(f"_b_{k}").eqNullSafe(F.col(f"_a_{k}")),
                    F.format_string("%s: %s -> %s", F.lit(label), value_text(F.col(f"_b_{k}"), "string"),
                                    value_text(F.col(f"_a_{k}"), "string")))
             for k, label in fields]
    details = F.concat_ws(", ", *parts)
    return row.select(F.lit(0).cast("long").alias("row_id"), details.alias("details")).where(F.col("details") != "")
