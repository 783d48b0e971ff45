"""Physical plans: filters reach the scan, batch plans run no Python, top-k is limited early."""

from __future__ import annotations

import contextlib
import io
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillspark.operators import demand, reports, scopes
from tillspark.plans import jobs
from tillspark.sources.tables import Tables


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_month_filter_reaches_the_parquet_scan(spark):
    plan = plan_of(jobs.sales_in_period(spark, data_dir("sf0.01")))
    assert "GreaterThanOrEqual(timestamp,2025-03-01" in plan and "LessThan(timestamp,2025-04-01" in plan


def test_only_needed_columns_are_read(spark):
    plan = plan_of(jobs.sales_by_payment_method(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<total:double,timestamp:timestamp,payment_method:string,status:string>" in plan


def test_top_k_is_limited_before_the_shuffle(spark):
    plan = plan_of(jobs.top_items(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("job", [jobs.item_performance, jobs.category_performance, jobs.stock_ledger,
                                 jobs.stock_history, jobs.customer_spend, jobs.build_receipts, jobs.price_checkouts,
                                 jobs.sales_for_viewers, jobs.checkout_retry_report, jobs.explode_audit_details])
def test_batch_plans_run_no_python_and_no_cartesian_product(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_settings_are_read_once_per_query(spark):
    plan = plan_of(jobs.build_receipts(spark, data_dir("sf0.01")))
    assert plan.count("Subquery:") == 1


def test_sales_without_a_customer_do_not_meet_in_one_task(spark):
    tickets = spark.range(0, 400, 1, 4).selectExpr("id", "timestamp'2025-03-01' AS timestamp", "'completed' AS status", "'cash' AS payment_method",
                                                  "1.0D AS total", "if(id % 4 = 0, id, NULL) AS customer_id", "1L AS branch_id", "NULL::long AS completed_at_branch_id")
    shoppers = spark.range(0, 400, 8).selectExpr("id", "concat('n', id) AS name", "'1' AS phone", "'a' AS address")
    branches = spark.range(1, 2).selectExpr("id", "'North' AS name")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = reports.sales_report_rows(tickets, shoppers, F.broadcast(branches)).select("id", "customer_name", F.spark_partition_id().alias("task")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted((r.id, r.customer_name) for r in rows) == [(i, f"n{i}" if i % 8 == 0 else None) for i in range(400)]
    assert max(Counter(r.task for r in rows if r.id % 4).values()) == 75


def test_products_are_paired_in_tasks_that_follow_the_number_of_lines(spark, monkeypatch):
    monkeypatch.setattr(demand, "LINES_PER_TASK", 50, raising=False)
    lines = Tables(spark, data_dir("sf0.001")).ticket_lines.count()
    plan = plan_of(jobs.bought_together(spark, data_dir("sf0.001")))
    fixed = re.findall(r"hashpartitioning\((\w+)#\w+, (\d+)\), REPARTITION_BY_NUM", plan)
    assert {("sale_id", str(-(-lines // 50))), ("a", str(-(-lines // 50))), ("b", str(-(-lines // 50)))} <= set(fixed)


def test_repeated_and_empty_rows_do_not_change_what_is_bought_together(spark):
    tickets = spark.createDataFrame([(1, "completed"), (1, "completed"), (2, None), (3, "voided"), (None, "completed")], "id long, status string")
    lines = spark.createDataFrame([(1, 10), (1, 10), (1, 20), (2, 10), (2, 20), (2, 30), (2, None), (2, 99), (3, 10), (3, 30), (None, 10), (None, 30)],
                                  "sale_id long, item_id long")
    products = spark.createDataFrame([(10,), (20,), (20,), (30,), (None,)], "id long")
    rows = demand.bought_together(tickets, lines, products).orderBy("item_id", "rank").collect()
    assert [tuple(r) for r in rows] == [(10, 1, 20, 2, 1.0), (10, 2, 30, 1, 0.5), (20, 1, 10, 2, 1.0), (20, 2, 30, 1, 0.5),
                                        (30, 1, 10, 1, 0.5), (30, 2, 20, 1, 0.5)]


def test_items_of_all_scopes_are_added_up_where_they_are_repeated(spark, monkeypatch):
    monkeypatch.setattr(scopes, "LINES_PER_TASK", 50, raising=False)
    t = Tables(spark, data_dir("sf0.001"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        items = scopes.scope_items(t.tickets, t.ticket_lines, t.products)
        above_repeats = plan_of(items).split("Generate", 1)[0]
        assert "Exchange" not in above_repeats.replace("BroadcastExchange", "")
        assert items.rdd.getNumPartitions() == -(-t.ticket_lines.count() // 50)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
