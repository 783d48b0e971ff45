"""Cases that need more than one request, file or partition. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from tillspark.functions.distributed import global_rank
from tillspark.operators import audit, inventory, planning, records
from tillspark.session import new_output_dir
from tillspark.sources.tables import SCHEMAS


def test_global_rank_with_columns_outside_the_order(spark):
    df = spark.range(100_000).select("id", (F.col("id") % 97 * (F.col("id") % 3)).alias("v"), F.uuid().alias("other"))
    ranked = global_rank(df, [F.col("v").desc(), F.col("id")], partitions=13).select("id", "v", "rank").toPandas()
    want = ranked.sort_values(["v", "id"], ascending=[False, True])
    assert want["rank"].tolist() == list(range(1, 100_001))


def test_a_key_has_one_holder_after_updates(spark):
    products = spark.createDataFrame([(1, "S1"), (2, "S2"), (3, "S3"), (4, "S4")], "id long, sku string")

    def update(changes):
        table, _, rejects = records.update_records(products, spark.createDataFrame(changes, "seq long, id long, sku string"), "products")
        return {r["id"]: r["sku"] for r in table.collect()}, {r["id"] for r in rejects.collect()}
    assert update([(1, 2, "S3"), (2, 1, "S2")]) == ({1: "S1", 2: "S2", 3: "S3", 4: "S4"}, {1, 2})
    assert update([(1, 2, "new"), (2, 1, "new")]) == ({1: "S1", 2: "new", 3: "S3", 4: "S4"}, {1})


def test_keys_are_swapped_and_handed_on_in_one_batch(spark):
    """Random moves, a long chain and a ring, against removing refused moves until none is left to refuse."""
    rng = random.Random(4)
    held = {i: f"S{i}" for i in range(1, 301)} | {301: "twice", 302: "twice", 303: None}
    asked = {i: f"S{i + 1}" for i in range(1, 60)} | {60: "free"} | {i: f"S{i + 1}" for i in range(61, 90)} | {90: "S61"}
    asked |= {i: rng.choice([None, " ", "twice", f"S{rng.randrange(90, 301)}", f"new{rng.randrange(20)}"]) for i in range(100, 304) if rng.random() < 0.8}
    first = {}
    for i, key in asked.items():
        first.setdefault(key, i)
    moved = {i for i, key in asked.items() if not (key or "").strip() or first[key] == i or key == held[i]}
    while refused := {i for i in moved if (asked[i] or "").strip() and asked[i] != held[i]
                      and any(k == asked[i] and (h not in moved or asked[h] == k or k == "twice") for h, k in held.items())}:
        moved -= refused
    products = spark.createDataFrame(list(held.items()), "id long, sku string")
    changes = spark.createDataFrame([(n, i, key) for n, (i, key) in enumerate(asked.items())], "seq long, id long, sku string")
    table, applied, rejects = records.update_records(products, changes, "products")
    assert {r["id"] for r in applied.collect()} == moved and set(range(1, 91)) <= moved
    assert {r["id"] for r in rejects.collect()} == set(asked) - moved
    assert {r["id"]: r["sku"] for r in table.collect()} == held | {i: asked[i] for i in moved}


def test_shop_time_zone(spark):
    for value, zone in (("Asia/Manila", "Asia/Manila"), ("", "UTC"), (None, "UTC"), ("Mars/Base", "UTC")):
        assert planning.shop_time_zone(spark.createDataFrame([("timezone", value)], "key string, value string")) == zone
    assert planning.shop_time_zone(spark.createDataFrame([], "key string, value string")) == "UTC"


def test_numbers_too_large_to_store_are_rejected(spark):
    names = ["submission_id", "name", "price", "cost_price", "category_id", "sku", "stock", "image_url", "low_stock_threshold"]
    rows = [("1", "a", "5", None, None, None, "99999999999999999999", None, None), ("2", "b", "5", None, "7", None, "3 pcs", None, "1e40"),
            ("3", "c", "5", None, None, None, "3 pcs", None, None)]
    accepted, rejects = inventory.validate_product_submissions(spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names)))
    assert {r["submission_id"]: r["reason"] for r in rejects.collect()} == {"1": "bad_stock", "2": "bad_low_stock_threshold"}
    assert [(r["submission_id"], r["stock"]) for r in accepted.collect()] == [("3", 3)]


def test_broken_json_details_stay_text(spark):
    broken = ['{"a":1} trailing', "{'a': 1}", '{"a": NaN}', '{"a":1},{"b":2}', "[1]", "7", ""]
    logs = spark.createDataFrame([(i, d) for i, d in enumerate([*broken, '{"a":"x"}', None])], "id long, details string")
    got = {r["log_id"]: (r["field"], r["value"]) for r in audit.explode_audit_details(logs).collect()}
    assert got == {**{i: (None, d) for i, d in enumerate(broken)}, 7: ("a", "x"), 8: (None, None)}


def write_file(spark, folder, name, rows, table):
    path = new_output_dir(spark, "one-file")
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(path)
    part = next(f for f in os.listdir(path.removeprefix("file:")) if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    os.link(os.path.join(path.removeprefix("file:"), part), os.path.join(folder, name))
