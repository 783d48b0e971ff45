"""Hand-worked answers on a six-sale shop and edge cases of each rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.shop import UTC, frame, golden_shop, ts
from tillspark.operators import customers, inventory, ledger, orders, reports
from tillspark.sources import legacy

MARCH = dt.date(2024, 3, 1)


@pytest.fixture(scope="module")
def shop(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return golden_shop(spark)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_period_filter_keeps_last_second_of_month(shop):
    march = reports.sales_in_period(shop["tickets"], "month", "2024-03")
    assert sorted(r.id for r in march.collect()) == [1, 2, 3, 4, 5]
    assert {r.period_start for r in march.collect()} == {MARCH}
    assert [r.id for r in reports.sales_in_period(shop["tickets"], "year", "2024").collect()] != []
    day = reports.sales_in_period(shop["tickets"], "weekly", "2024-03-15")
    assert sorted(r.id for r in day.collect()) == [3, 4]


def test_tender_summary_booked(shop):
    got = reports.sales_by_payment_method(shop["tickets"]).where(F.col("period_start") == MARCH)
    assert rows(got, "payment_method", "transaction_count", "total_sales") == [("card", 1, 15.0), ("cash", 2, 34.56)]


def test_period_totals_header(shop):
    got = reports.period_totals(shop["tickets"]).where(F.col("is_total") & (F.col("period_start") == MARCH)).collect()[0]
    assert (got.transaction_count, round(got.total_sales, 2), round(got.average_sale, 2)) == (3, 49.56, 16.52)


def test_period_totals_month_without_booked_sales_has_zero_total_row(spark, shop):
    voided = shop["tickets"].withColumn("status", F.lit("voided"))
    got = reports.period_totals(voided).collect()
    assert {(r.period_start, r.is_total, r.transaction_count, r.total_sales, r.average_sale) for r in got} == {
        (MARCH, True, 0, 0.0, 0.0), (dt.date(2024, 4, 1), True, 0, 0.0, 0.0)}


def test_item_and_category_performance(shop):
    perf = reports.item_performance(shop["tickets"], shop["ticket_lines"], shop["products"]).where(
        F.col("period_start") == MARCH)
    # booked March lines: sale 1 (1x2, 2x1), sale 2 (3x1, 4x1), sale 5 (1x4)
    assert rows(perf, "item_id", "total_quantity", "total_revenue", "total_cogs", "total_profit") == [
        (1, 6, 30.0, 12.0, 18.0), (2, 1, 3.0, 1.0, 2.0), (3, 1, 10.0, 4.0, 6.0), (4, 1, 6.0, 0.0, 6.0)]
    cats = reports.category_performance(shop["tickets"], shop["ticket_lines"], shop["products"],
                                        shop["categories"]).where(F.col("period_start") == MARCH)
    assert rows(cats, "category_name", "revenue", "cost", "profit") == [
        ("Drinks", 30.0, 12.0, 18.0), ("Food", 3.0, 1.0, 2.0), ("Uncategorized", 16.0, 4.0, 12.0)]
    top = reports.top_items(perf, k=2)
    assert rows(top, "rank", "item_id") == [(1, 1), (2, 3)]


def test_reversal_totals_by_original_sale(shop):
    got = reports.reversal_totals(shop["tickets"]).where(F.col("period_start") == MARCH).collect()[0]
    assert (got.refunded_total, got.voided_total, got.refunded_count, got.voided_count) == (6.72, 5.6, 1, 1)


def test_recent_sales_order(shop):
    got = reports.recent_sales(shop["tickets"], shop["shoppers"], shop["branches"], k=10).where(
        F.col("period_start") == MARCH)
    assert [r.id for r in got.orderBy("rank").collect()] == [2, 5, 4, 3, 1]
    assert {r.id: r.branch_name for r in got.collect()}[2] == "South"


def test_inventory_valuation_and_summary(shop):
    valued = inventory.inventory_valuation(shop["products"])
    assert rows(valued, "id", "valuation", "potential_profit", "stock_status") == [
        (1, 20.0, 30.0, "normal"), (2, 5.0, 10.0, "low"), (3, -4.0, -6.0, "out"), (4, 0.0, 0.0, "out")]
    s = inventory.inventory_summary(valued).collect()[0]
    assert tuple(s) == (4, 14, 21.0, 34.0, 1, 2)
    empty = inventory.inventory_summary(inventory.inventory_valuation(shop["products"].limit(0))).collect()[0]
    assert tuple(empty) == (0, 0, 0.0, 0.0, 0, 0)
    assert sorted(r.id for r in inventory.low_stock_products(shop["products"]).collect()) == [2, 3, 4]
    counts = inventory.category_item_counts(shop["categories"], shop["products"])
    assert rows(counts, "name", "item_count") == [("Drinks", 1), ("Food", 1), ("Gifts", 0)]


def test_customer_spend_counts_every_status(shop):
    got = customers.customer_spend(shop["shoppers"], shop["tickets"]).withColumn("total_spent", F.round("total_spent", 2))
    assert rows(got, "id", "total_orders", "total_spent", "spend_rank") == [
        (1, 2, 29.56, 1), (2, 2, 25.6, 2), (3, 0, 0.0, 3)]


def test_open_orders_nest_lines(shop):
    got = orders.open_orders(shop["tickets"], shop["ticket_lines"], shop["products"], shop["shoppers"]).collect()
    assert [r.id for r in got] == [5]
    assert [(x.item_id, x.quantity) for x in got[0].lines] == [(1, 4)]


def test_stock_ledger_runs_per_item_in_time_order(spark):
    moves = spark.createDataFrame(
        [(1, "sale", 1, ts("2024-01-01 10:00:00"), -3), (1, "adjustment", 1, ts("2024-01-01 10:00:00"), 5),
         (1, "adjustment", 2, ts("2024-01-03 09:00:00"), -2), (2, "sale", 2, ts("2024-01-02 00:00:00"), -1),
         (1, "sale", 3, ts("2024-01-02 23:59:59"), -4)],
        "item_id long, source string, source_id long, at timestamp, delta long")
    got = ledger.stock_ledger(moves)
    assert rows(got, "item_id", "source", "source_id", "balance_before", "balance_after") == [
        (1, "adjustment", 1, -3, 2), (1, "adjustment", 2, -2, -4), (1, "sale", 1, 0, -3), (1, "sale", 3, 2, -2),
        (2, "sale", 2, 0, -1)]


def test_status_events_last_write_wins_by_seq(spark, shop):
    events = spark.createDataFrame(
        [(2, 5, "ready", None, "kim", 2, ts("2024-03-20 08:05:00")),
         (1, 5, "preparing", None, None, None, ts("2024-03-20 08:06:00")),
         (3, 5, None, None, None, None, ts("2024-03-20 08:07:00")),
         (4, 3, "ready", None, None, None, ts("2024-03-20 08:07:00")),
         (5, 5, "voided", None, None, None, ts("2024-03-20 08:07:00"))],
        "seq long, sale_id long, status string, preparation_status string, completed_by string, branch_id long, "
        "received_at timestamp")
    summary, rejects, _ = orders.apply_order_status(shop["tickets"], events)
    assert rows(summary, "id", "status", "completed_by", "completed_at_branch_id", "events_applied") == [
        (5, "ready", "kim", 2, 2)]
    assert rows(rejects, "seq", "reason") == [(3, "no_status"), (4, "sale_reversed"), (5, "reversal_status")]


def test_legacy_ticket_split(spark):
    t = spark.createDataFrame([(1, 112.0)], "id long, total double")
    got = legacy.upgrade_legacy_tickets(t).collect()[0]
    assert (round(got.subtotal, 6), round(got.tax, 6), got.discount, got.legacy) == (100.0, 12.0, 0.0, True)


def test_product_submission_leading_digits(spark):
    raw = spark.createDataFrame(
        [(1, "Rice", "12.5kg", None, None, None, None, None, None), (2, "Salt", "abc", None, None, None, None, None, None),
         (3, " ", "3", None, None, None, None, None, None), (4, "Free", "0", None, None, None, None, None, None)],
        "submission_id long, name string, price string, cost_price string, category_id string, sku string, "
        "stock string, image_url string, low_stock_threshold string")
    accepted, rejects = inventory.validate_product_submissions(raw)
    assert rows(accepted, "submission_id", "price", "cost_price", "stock", "low_stock_threshold") == [(1, 12.5, 0.0, 0, 5)]
    assert rows(rejects, "submission_id", "reason") == [(2, "bad_price"), (3, "missing_name"), (4, "free_price")]
    accepted_free, _ = inventory.validate_product_submissions(raw, allow_free=True)
    assert sorted(r.submission_id for r in accepted_free.collect()) == [1, 4]


def test_completed_policy_counts_every_status_but_sums_completed(shop):
    got = reports.sales_by_payment_method(shop["tickets"], policy="completed").where(F.col("period_start") == MARCH)
    assert rows(got, "payment_method", "transaction_count", "total_sales") == [("card", 2, 15.0), ("cash", 3, 14.56)]
    head = reports.period_totals(shop["tickets"], policy="completed").where(
        F.col("is_total") & (F.col("period_start") == MARCH)).collect()[0]
    assert (head.transaction_count, round(head.total_sales, 2), round(head.average_sale, 3)) == (5, 29.56, 5.912)
    perf = reports.item_performance(shop["tickets"], shop["ticket_lines"], shop["products"], policy="completed").where(
        F.col("period_start") == MARCH)
    assert rows(perf, "item_id", "total_quantity", "total_revenue", "total_cogs", "total_profit") == [
        (1, 2, 10.0, 4.0, 6.0), (2, 1, 3.0, 1.0, 2.0), (3, 1, 10.0, 4.0, 6.0), (4, 1, 6.0, 0.0, 6.0)]


def test_ledger_with_opening_and_overwrite(spark):
    moves = spark.createDataFrame(
        [(1, "sale", 1, ts("2024-01-01 10:00:00"), -3), (1, "adjustment", 2, ts("2024-01-03 10:00:00"), -2),
         (2, "sale", 3, ts("2024-01-02 10:00:00"), -1)],
        "item_id long, source string, source_id long, at timestamp, delta long")
    sets = spark.createDataFrame([(1, 9, ts("2024-01-02 12:00:00"), 20)], "item_id long, source_id long, at timestamp, stock long")
    opening = spark.createDataFrame([(1, 10)], "item_id long, stock long")
    got = ledger.stock_ledger(moves, stock_sets=sets, opening=opening)
    assert rows(got, "item_id", "source", "balance_before", "balance_after") == [
        (1, "adjustment", 20, 18), (1, "opening", 0, 10), (1, "sale", 10, 7), (1, "set", 7, 20), (2, "sale", 0, -1)]


def test_overwrites_and_additions_fold_to_the_balance_of_a_loop(spark):
    import datetime as dt
    import random
    rng, moves, sets, want = random.Random(4), [], [], []
    for item in (1, 2, None):
        balance = 0
        for n in range(60):
            at = dt.datetime(2024, 1, 1 + n // 9, n % 9)
            before = balance
            if rng.random() < 0.15:
                balance = rng.randint(-5, 50)
                sets.append((item, n, at, balance))
            else:
                delta = rng.choice([None, -3, -1, 4])
                balance += delta or 0
                moves.append((item, "sale", n, at, delta))
            want.append((item, n, before, balance))
    got = ledger.stock_ledger(
        spark.createDataFrame(moves, "item_id long, source string, source_id long, at timestamp, delta long"),
        spark.createDataFrame(sets, "item_id long, source_id long, at timestamp, stock long"))
    found = [tuple(r) for r in got.select("item_id", "source_id", "balance_before", "balance_after").collect()]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_viewer_pinning_per_screen(spark, shop):
    from tillspark.operators import directory
    staff = frame(spark, "staff", [(1, "cash1", "cashier", 1, None), (2, "chef", "kds", 2, None),
                                   (3, "boss", "admin", 1, None), (4, "float", "cashier", None, None)])
    def seen(view):
        return {r.username: r.visible_tickets for r in directory.sales_for_viewers(staff, shop["tickets"], view).collect()}
    assert seen("reports") == {"cash1": 3, "chef": 6, "boss": 6, "float": 6}
    assert seen("orders") == {"cash1": 3, "chef": 2, "boss": 6, "float": 6}
    assert seen("kitchen") == {"cash1": 3, "chef": 2, "boss": 3, "float": 6}


def test_search_rules(spark):
    from tillspark.operators import customers
    # Made-up catalog and customers with mixed case, non-ASCII and wildcard characters.
    products = frame(spark, "products", [(1, "Iced LATTE", 3.0, 1.0, 1, "L-1", 5, None, 5),
                                         (2, "Crème Brûlée", 4.0, 1.0, 2, "CB", 5, None, 5),
                                         (3, None, 1.0, 1.0, 2, "latte-sku", 5, None, 5),
                                         (4, "Tea", 1.0, 1.0, 2, None, 5, None, 5)])
    assert sorted(r.id for r in inventory.search_products(products, "LaTtE").collect()) == [1, 3]
    assert [r.id for r in inventory.search_products(products, "CRÈME").collect()] == [2]
    assert sorted(r.id for r in inventory.search_products(products, "  ").collect()) == [1, 2, 3, 4]
    assert [r.id for r in inventory.search_products(products, "latte", category_id=2).collect()] == [3]
    people = frame(spark, "shoppers", [(i, f"Name{i}", f"555-{i:03d}", None, None, None) for i in range(1, 151)]
                   + [(200, "50%_off", None, None, None, None)])
    found = customers.search_shoppers(people, "name1").collect()
    assert [r.id for r in found] == [1] + list(range(10, 20)) + list(range(100, 109))
    assert [r.rank for r in found] == list(range(1, 21))
    assert len(customers.search_shoppers(people, None).collect()) == 100
    # "_" matches any one character, so "me1_" needs a character after the 1.
    assert [r.id for r in customers.search_shoppers(people, "me1_").collect()] == list(range(10, 20)) + list(range(100, 110))
