"""The audit trail: building entries, the recent log, and exploding JSON details."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillspark.functions.columns import user_or_system
from tillspark.functions.distributed import global_rank

# Actions an audit entry may carry.
AUDIT_ACTIONS = ("CREATE", "UPDATE", "DELETE", "ADJUST_STOCK", "UPDATE_STATUS", "REFUND", "VOID")
AUDIT_FIELDS = ("table_name", "row_id", "action", "details", "username", "timestamp")


def audit_entries(changes: DataFrame, first_id: Column, key: str) -> DataFrame:
    """Audit entries for one change set whose ``key`` column is unique: id ``first_id + key``.

    Applies the entry rules (settings rows get row id 0, a missing user is
    System, actions upper-cased and known) without any global sort.
    """
    return _normalized(changes.select(*AUDIT_FIELDS, F.col(key).alias("_key"))).select(
        (first_id + F.col("_key")).alias("id"), *AUDIT_FIELDS)


def _normalized(entries: DataFrame) -> DataFrame:
    extra = [c for c in entries.columns if c not in AUDIT_FIELDS]
    out = entries.select(
        "table_name",
        F.when(F.col("table_name") == "settings", F.lit(0).cast("long")).otherwise(F.col("row_id")).alias("row_id"),
        F.upper("action").alias("action"), "details",
        user_or_system("username").alias("username"), "timestamp", *extra)
    return out.where(F.col("action").isin(*AUDIT_ACTIONS))


def build_audit_log(changes: Sequence[DataFrame], first_id: Column) -> DataFrame:
    """Audit entries for accepted changes of every kind.

    Each change set has ``table_name, row_id, action, details, username,
    timestamp``. Settings changes get row id 0 and a missing user becomes
    System. Ids continue from ``first_id`` in time order (then table, row and
    action), assigned with a distributed rank.
    """
    union = None
    for change in changes:
        part = change.select(*AUDIT_FIELDS)
        union = part if union is None else union.unionByName(part)
    entries = _normalized(union)
    order = [F.col("timestamp").asc_nulls_first(), F.col("table_name"), F.col("row_id").asc_nulls_first(),
             F.col("action"), F.col("details").asc_nulls_first(), F.col("username")]
    ranked = global_rank(entries, order, out="_n")
    return ranked.select((first_id + F.col("_n")).alias("id"), *AUDIT_FIELDS)


def recent_audit_log(logs: DataFrame, limit: int | None = 100) -> DataFrame:
    """Audit entries newest first (NULL times last, then id descending), with a rank.

    With a limit, each partition keeps only its newest ``limit`` rows before
    they are merged, so the final ranking sees ``limit`` rows.
    """
    order = [F.col("timestamp").desc_nulls_last(), F.col("id").desc()]
    cols = ["id", "table_name", "row_id", "action", "details", "username", "timestamp"]
    if limit is None:
        return global_rank(logs.select(*cols), order, out="rank").select(
            F.col("rank").cast("int").alias("rank"), *cols)
    newest = logs.select(*cols).orderBy(*order).limit(limit)
    return newest.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *cols)


# Signs put before numbers and strings while JSON is parsed. Both are noncharacters, which texts do not contain.
_NUMBER, _STRING = "\ufdd0", "\ufdd1"


def _with_types(json: Column) -> Column:
    """Quote all numbers and put a sign before each number and string, so that parsing keeps what they were."""
    parts = F.regexp_extract_all(json, F.lit(r'(?s)"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"]++|"'), F.lit(0))
    return F.array_join(F.transform(parts, lambda part: F.when(
        part.startswith('"') & (F.length(part) > 1), F.concat(F.lit(f'"{_STRING}'), F.substring(part, F.lit(2), F.length(part)))
    ).otherwise(F.regexp_replace(part, r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?", f'"{_NUMBER}$0"'))), "")


def _as_text(value: Column) -> Column:
    """A parsed value without signs: strings without quotes, numbers as written, objects and arrays as JSON."""
    nested = F.replace(F.regexp_replace(value, f'"{_NUMBER}([^"]*)"', "$1"), F.lit(f'"{_STRING}'), F.lit('"'))
    return F.when(F.substring(value, 1, 1).isin(_NUMBER, _STRING), F.substring(value, F.lit(2), F.length(value))).otherwise(nested)


def explode_audit_details(logs: DataFrame) -> DataFrame:
    """One row per top-level field of JSON-object details, with before/after or a value.

    A field whose value is an object with a ``before`` or ``after`` member
    gives those two as text; any other value gives ``value``. JSON strings
    lose their quotes, numbers keep their written form, and nested objects stay
    compact JSON text. Text that itself holds JSON is a plain value. Details that
    are not a JSON object (broken JSON included) give one row with field NULL
    and the details unchanged as value; NULL details give one row of NULLs.
    A repeated key keeps its last value.
    """
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    # Inside an array, text after the object makes the JSON broken or a second element.
    typed = F.when(F.col("details").rlike(r"^\s*\{"), F.concat(F.lit("["), _with_types(F.col("details")), F.lit("]")))
    listed = F.from_json(typed, "array<map<string,string>>", strict)
    as_map = F.when(F.size(listed) == 1, F.get(listed, F.lit(0)))
    parsed = logs.select(F.col("id").alias("log_id"), "details", as_map.alias("_fields"))
    # A key written twice keeps its last value: drop an entry when a later one has its key.
    entries = F.map_entries("_fields")
    last_only = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)),
                                                          lambda later: later["key"] == e["key"]))
    objects = parsed.where(F.col("_fields").isNotNull()).select(
        "log_id", F.inline(last_only).alias("field", "_raw"))
    inner = F.when(F.col("_raw").startswith("{"), F.from_json("_raw", "map<string,string>", strict))
    objects = objects.withColumn("_inner", inner)
    before, after = F.lit(f"{_STRING}before"), F.lit(f"{_STRING}after")
    has_change = F.coalesce(F.map_contains_key("_inner", before) | F.map_contains_key("_inner", after), F.lit(False))
    exploded = objects.select(
        "log_id", _as_text(F.col("field")).alias("field"),
        F.when(has_change, _as_text(F.col("_inner")[before])).alias("before"),
        F.when(has_change, _as_text(F.col("_inner")[after])).alias("after"),
        F.when(~has_change, _as_text(F.col("_raw"))).alias("value"))
    plain = parsed.where(F.col("_fields").isNull()).select(
        "log_id", F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("before"),
        F.lit(None).cast("string").alias("after"), F.col("details").alias("value"))
    return exploded.unionByName(plain)


RECENT_AUDIT_LOG_SQL = """
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC NULLS LAST, id DESC) AS INTEGER) AS rank,
       id, table_name, row_id, action, details, username, "timestamp"
FROM edit_logs ORDER BY "timestamp" DESC NULLS LAST, id DESC LIMIT 100
"""
