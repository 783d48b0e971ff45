"""Exports read back unchanged, backups restore to the same tables, and brute-force checks."""

from __future__ import annotations

import json
import math
import os
import re
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import data_dir
from tillspark.operators import audit, records
from tillspark.plans import batch, jobs
from tillspark.sources import backup, csv_export
from tillspark.sources.tables import SCHEMAS, Tables


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_catalog_csv_reads_back_unchanged(spark):
    # Made-up product rows with awkward text: quotes, commas, line breaks, blanks and non-ASCII.
    catalog = spark.createDataFrame(
        [(1, 'Say "hi", ok', "S-1", 0.0, 0, "Food"), (2, "two\nlines", "", float("nan"), None, None),
         (3, "  padded  ", None, -1.5, -3, "Café"), (4, None, "x,y", None, 7, "")],
        "id long, name string, sku string, price double, stock long, category_name string")
    out = tempfile.mkdtemp(prefix="csv-") + "/catalog"
    csv_export.export_catalog_csv(catalog, out, ("id", "name", "sku", "price", "stock", "category_name"))
    back = csv_export.read_csv(spark, out, catalog.schema).orderBy("id").collect()
    want = catalog.orderBy("id").collect()
    assert len(back) == len(want)
    for b, w in zip(back, want):
        assert all(_same(x, y) for x, y in zip(b, w)), (b, w)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_csv_round_trip(spark, scale):
    root = data_dir(scale)
    out = tempfile.mkdtemp(prefix="audit-") + "/csv"
    rows = batch.audit_log_export(spark, root, out=out)
    schema = T.StructType([T.StructField(h, T.StringType()) for h in ("Timestamp", "User", "Table", "Action", "Details")])
    back = csv_export.read_csv(spark, out, schema)
    want = rows.select("timestamp_iso", "user", "table_name", "action", "details")
    got_rows = sorted(tuple("" if v is None else v for v in r) for r in back.collect())
    want_rows = sorted(tuple("" if v is None else v for v in r) for r in want.collect())
    assert got_rows == want_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backup_then_restore_changes_nothing(spark, scale):
    root = data_dir(scale)
    folder = tempfile.mkdtemp(prefix="backups-")
    summary = {r.table_name: r for r in batch.backup_export(spark, root, out=f"{folder}/b1").collect()}
    t = Tables(spark, root)
    for name, r in summary.items():
        assert r.row_count == getattr(t, name).count()
        assert r.column_count == len(SCHEMAS[name].fields)
    restored = {r.table_name: r for r in batch.restore_backups(spark, root, folder).collect()}
    if scale == "sf0.01":
        assert all(r.changed_rows == 0 for r in restored.values()), restored
        assert all(restored[n].row_count == summary[n].row_count for n in summary)


def test_restore_replaces_by_key_or_unique_name(spark):
    current = spark.createDataFrame([(1, "Drinks"), (2, "Food")], SCHEMAS["categories"])
    incoming = spark.createDataFrame([(1, "Food")], SCHEMAS["categories"]).select(
        "*", F.lit("b1").alias("_source_file"), F.struct(F.lit("b1").alias("f"), F.lit(0).cast("long").alias("b"),
                                                         F.lit(0).cast("long").alias("r")).alias("_order"))
    merged = backup.restore_table(current, incoming, "categories")
    assert sorted(tuple(r) for r in merged.collect()) == [(1, "Food")]


def test_later_rows_win_and_single_rows_stay_where_they_are(spark):
    # Backups made up for the test: b2 repeats customer 2 of b1.
    current = spark.createDataFrame([(i, "old", None, None, None, None) for i in (1, 2, 9)], SCHEMAS["shoppers"])
    rows = [(1, "b1", 0), (2, "b1", 1), (2, "b2", 0), (3, "b2", 1)]
    incoming = spark.createDataFrame(rows, "id long, name string, r long").selectExpr(
        "id", "name", "NULL::string AS phone", "NULL::string AS email", "NULL::string AS address", "NULL::timestamp AS created_at",
        "name AS _source_file", "named_struct('f', name, 'b', 0L, 'r', r) AS _order")
    merged = backup.restore_table(current, incoming, "shoppers")
    assert sorted((r.id, r.name) for r in merged.collect()) == [(1, "b1"), (2, "b2"), (3, "b2"), (9, "old")]
    replaced = backup.restore_table(current, incoming, "shoppers", "replace")
    plan = replaced._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_restore_deals_keys_and_rows_out_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(backup, "KEYS_PER_TASK", 100, raising=False)
    current = spark.range(0, 1000).selectExpr("id", "'old' AS name", "NULL::string AS phone", "NULL::string AS email", "NULL::string AS address",
                                              "NULL::timestamp AS created_at")
    incoming = current.where("id < 700").selectExpr("*", "'b1' AS _source_file", "named_struct('f', 'b1', 'b', 0L, 'r', id) AS _order")
    merged = backup.restore_table(current, incoming, "shoppers")
    changed = backup.changed_rows(current, merged)
    assert merged.count() == 1000 and changed.count() == 0
    assert re.search(r"hashpartitioning\(id#\w+, 7\), REPARTITION_BY_NUM", merged._jdf.queryExecution().executedPlan().toString())
    plan = changed._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"hashpartitioning\(_h#\w+, 10\), REPARTITION_BY_NUM", plan)) == 2 and plan.count("hashpartitioning(_h") == 2


def test_restore_keeps_rows_without_a_key_and_the_last_of_each_repeated_one(spark):
    # Backups made up for the test: ids and names that are repeated or NULL.
    current = spark.createDataFrame([(1, "Drinks"), (None, "Food"), (3, None), (4, "Gifts")], SCHEMAS["categories"])
    rows = [(1, "Tea"), (1, "Tea"), (None, "Gifts"), (None, None), (None, None), (5, None), (6, "Tea"), (7, "Cake"), (7, "Pie")]
    incoming = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "id long, name string, r long").selectExpr(
        "id", "name", "'b1' AS _source_file", "named_struct('f', 'b1', 'b', 0L, 'r', r) AS _order")
    merged = backup.restore_table(current, incoming, "categories")
    assert Counter(map(tuple, merged.collect())) == Counter(
        [(None, "Food"), (3, None), (None, "Gifts"), (None, None), (None, None), (5, None), (6, "Tea"), (7, "Pie")])
    assert backup.changed_rows(current, merged).count() == 6


def test_backup_files_are_compressed_and_cut(spark, monkeypatch):
    monkeypatch.setattr(backup, "ROWS_PER_FILE", 300, raising=False)
    folder = tempfile.mkdtemp(prefix="backups-")
    rows = spark.range(0, 1000, 1, 1).selectExpr("id", "'Drinks' AS name")
    backup.write_backup({"categories": rows}, f"{folder}/b1")
    files = [f for f in os.listdir(f"{folder}/b1/categories") if f.startswith("part-")]
    assert len(files) == 4 and sum(os.path.getsize(f"{folder}/b1/categories/{f}") for f in files) < 10_000
    back, rejects = backup.read_backup(spark, folder, "categories")
    assert sorted((r.id, r.name) for r in back.collect()) == [(i, "Drinks") for i in range(1000)] and rejects.collect() == []


def _parse_details(details):
    """Brute force: what each details text should explode to."""
    if details is None:
        return [(None, None, None, None)]
    try:
        obj = json.loads(details)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return [(None, None, None, details)]

    def text(v):
        if v is None:
            return None
        if isinstance(v, str):
            return v
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, (dict, list)):
            return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
        return json.dumps(v)

    out = []
    for k, v in obj.items():
        if isinstance(v, dict) and ("before" in v or "after" in v):
            out.append((k, text(v.get("before")), text(v.get("after")), None))
        else:
            out.append((k, None, None, text(v)))
    return out


def test_explode_audit_details_matches_brute_force(spark):
    root = data_dir("sf0.01")
    logs = Tables(spark, root).edit_logs
    got = sorted((r.log_id, r.field, r.before, r.after, r.value) for r in jobs.explode_audit_details(spark, root).collect())
    want = sorted((r.id, *x) for r in logs.select("id", "details").collect() for x in _parse_details(r.details))
    def key(t):
        return tuple("" if v is None else str(v) for v in t)

    assert sorted(got, key=key) == sorted(want, key=key)


def _fold(events):
    """Brute force cart fold in plain Python."""
    lines = {}
    for basket, seq, item, action, delta, price in sorted(events, key=lambda e: (e[0], e[1])):
        key = (basket, item)
        good = price is not None and not math.isnan(price) and price >= 0
        if action == "add" and good:
            if key in lines:
                lines[key][0] += 1
            else:
                lines[key] = [1, price]
        elif action == "remove":
            lines.pop(key, None)
        elif action == "change" and key in lines and delta is not None:
            lines[key][0] = max(1, lines[key][0] + delta)
    return sorted((b, i, q, p) for (b, i), (q, p) in lines.items())


def test_global_rank_is_dense_and_ordered(spark):
    from tillspark.functions.distributed import global_rank
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("id"), (F.col("id") % 13).alias("v"))
    ranked = global_rank(df, [F.col("v").desc(), F.col("id")], partitions=7).orderBy("rank").collect()
    assert [r.rank for r in ranked] == list(range(1, 5001))
    assert [(r.v, r.id) for r in ranked] == sorted(((r.v, r.id) for r in ranked), key=lambda t: (-t[0], t[1]))


def test_update_rejects_only_the_row_that_takes_a_key(spark):
    products = spark.createDataFrame([(1, "A", 1.0, None, None, "S1", 1, None, 5), (2, "B", 1.0, None, None, "S2", 1, None, 5)],
                                     SCHEMAS["products"])
    changes = spark.createDataFrame([(1, 1, "A", 2.0, None, None, "S1", 1, None, 5),
                                     (2, 2, "B", 2.0, None, None, "S1", 1, None, 5)],
                                    "seq long, id long, name string, price double, cost_price double, category_id long, "
                                    "sku string, stock long, image_url string, low_stock_threshold long")
    table, applied, rejects = records.update_records(products, changes, "products")
    assert [r.id for r in applied.collect()] == [1]
    assert [(r.id, r.reason) for r in rejects.collect()] == [(2, "taken_key")]
    assert {r.id: r.price for r in table.collect()} == {1: 2.0, 2: 1.0}


def test_insert_checks_names_and_keys(spark):
    cats = spark.createDataFrame([(1, "Drinks")], SCHEMAS["categories"])
    reqs = spark.createDataFrame([(1, "Drinks"), (2, "Food"), (3, "Food"), (4, " ")], "seq long, name string")
    inserted, rejects = records.insert_records(cats, reqs, "categories", F.lit(100).cast("long"))
    assert [(r.id, r.name) for r in inserted.collect()] == [(102, "Food")]
    assert sorted((r.seq, r.reason) for r in rejects.collect()) == [(1, "taken_key"), (3, "taken_key"), (4, "missing_name")]


def test_diff_text(spark):
    before = spark.createDataFrame([(1, "Tea", 5.0, 2.0, 1, "T", 1, "a.png", 5), (2, "Mug", 3.0, 1.0, 1, "M", 2, None, 5)],
                                   SCHEMAS["products"])
    after = spark.createDataFrame([(1, "Tea", 6.0, 2.0, 1, "T", 2, "b.png", 5), (2, "Mug", 3.0, 1.0, 1, "M", 2, None, 5)],
                                  SCHEMAS["products"])
    got = {r.id: r.details for r in records.diff_records(before, after).collect()}
    assert got == {1: "Price: 5 -> 6, Stock: 1 -> 2, Image updated", 2: "No changes"}
    s1 = spark.createDataFrame([("currency", "₱"), ("tax_rate", "12")], SCHEMAS["shop_settings"])
    s2 = spark.createDataFrame([("currency", "PHP"), ("tax_rate", "12")], SCHEMAS["shop_settings"])
    assert [r.details for r in records.diff_settings(s1, s2).collect()] == ['Currency: "₱" -> "PHP"']
    assert records.diff_settings(s1, s1).count() == 0


def test_recent_audit_log_limit_and_order(spark):
    got = jobs.recent_audit_log(spark, data_dir("sf0.01")).orderBy("rank").collect()
    assert [r.rank for r in got] == list(range(1, 101))
    stamps = [r.timestamp for r in got]
    assert all(a is not None for a in stamps) and stamps == sorted(stamps, reverse=True)
    assert audit.recent_audit_log(Tables(spark, data_dir("sf0.01")).edit_logs, limit=5).count() == 5


def test_single_object_backup_reads_rows_in_order(spark):
    # A made-up backup in the one-object layout: table name to array of rows.
    folder = tempfile.mkdtemp(prefix="object-backup-")
    with open(f"{folder}/shop.json", "w") as fh:
        json.dump({"categories": [{"id": 1, "name": "Drinks"}, {"id": 1, "name": "Food"}],
                   "branches": [{"id": 5, "name": "North", "tax_rate": ""}]}, fh)
    cats = backup.read_backup_object(spark, folder, "categories")
    current = spark.createDataFrame([(2, "Food")], SCHEMAS["categories"])
    merged = backup.restore_table(current, cats, "categories")
    assert sorted(tuple(r) for r in merged.collect()) == [(1, "Food")]
    assert backup.read_backup_object(spark, folder, "staff").count() == 0


def test_approximate_reports_stay_within_tolerance(spark):
    root = data_dir("sf0.01")
    t = Tables(spark, root)
    from tillspark.functions.columns import is_booked, month_start
    booked = t.tickets.where(is_booked() & F.col("timestamp").isNotNull()).withColumn("period_start", month_start())
    exact = {(r.period_start, r.branch_id): r.n for r in booked.where(F.col("customer_id").isNotNull())
             .groupBy("period_start", "branch_id").agg(F.count_distinct("customer_id").alias("n")).collect()}
    approx = {(r.period_start, r.branch_id): r.approx_customers
              for r in jobs.approx_distinct_customers_by_branch_month(spark, root).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    totals = {}
    for r in booked.where(F.col("total").isNotNull()).select("period_start", "branch_id", "total").collect():
        totals.setdefault((r.period_start, r.branch_id), []).append(r.total)
    for r in jobs.approx_sale_value_quantiles(spark, root).collect():
        values = sorted(totals[(r.period_start, r.branch_id)])
        n = len(values)
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            exact_rank = next(i for i, v in enumerate(values, 1) if i >= q * n)
            est_rank = values.index(est) + 1
            assert abs(est_rank - exact_rank) <= max(1, 0.01 * n)


def test_explode_keeps_last_value_of_a_repeated_key(spark):
    # Made-up audit details: a repeated key, a change object, broken JSON and an array.
    logs = spark.createDataFrame(
        [(1, '{"a": 1, "a": 2, "b": {"before": "x", "after": null}}'), (2, '{"broken": '), (3, "[1, 2]"), (4, None)],
        "id long, details string").select(
        "id", F.lit("items").alias("table_name"), F.lit(1).cast("long").alias("row_id"), F.lit("UPDATE").alias("action"),
        "details", F.lit(None).cast("string").alias("username"), F.lit(None).cast("timestamp").alias("timestamp"))
    def key(t):
        return tuple("" if v is None else str(v) for v in t)

    got = sorted((tuple(r) for r in audit.explode_audit_details(logs).collect()), key=key)
    want = [(1, "a", None, None, "2"), (1, "b", "x", None, None), (2, None, None, None, '{"broken": '),
            (3, None, None, None, "[1, 2]"), (4, None, None, None, None)]
    assert got == sorted(want, key=key)
