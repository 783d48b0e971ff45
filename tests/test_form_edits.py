"""What the form-edit, merge and scope jobs write, on small tables made up for the tests."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tests.shop import frame, golden_shop, ts
from tillspark.operators import edits, loyalty
from tillspark.plans import batch
from tillspark.sources.tables import SCHEMAS

NAN = float("nan")


@pytest.fixture
def shop_folder(spark, tmp_path):
    def write(**tables):
        for name in SCHEMAS:
            df = tables.get(name)
            (df if df is not None else frame(spark, name, [])).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


def product_request(seq, action, item_id, name=None, price=None, cost=None, stock=None, image=None, user="ana"):
    return seq, action, item_id, name, price, cost, None, None, stock, image, None, user, ts("2025-01-01")


def test_product_requests_apply_in_order(spark, shop_folder, tmp_path):
    products = frame(spark, "products", [(1, "Coffee", 5.0, 2.0, None, None, 10, None, 5), (2, "Bagel", 3.0, 1.0, None, None, 5, None, 5)])
    requests = frame(spark, "product_requests", [
        product_request(1, "update", 1, "Coffee", 6.0, 2.0, 10),
        product_request(2, "update", 1, "Coffee", 6.0, NAN, None, ""),
        product_request(3, "update", 1, "Coffee", 6.0, None, None),
        product_request(4, "delete", 2),
        product_request(5, "update", 2, "Bagel", 4.0),
        product_request(6, "create", None, "Mug", 0.0, user=None),
        product_request(7, "create", None, "", 1.0),
        product_request(8, "update", 1, "Coffee", NAN),
        product_request(9, "rename", 1, "Tea", 1.0),
        product_request(10, "delete", 2)])
    root = shop_folder(products=products, product_requests=requests)
    out = f"{tmp_path}/out"
    rows = {r.seq: (r.accepted, r.changed) for r in batch.save_product_edits(spark, root, out).collect()}
    assert rows == {1: (True, ["price"]), 2: (True, ["cost_price", "stock"]), 3: (True, []), 4: (True, None), 5: (False, None),
                    6: (True, None), 7: (False, None), 8: (False, None), 9: (False, None), 10: (False, None)}
    stored = {r.id: (r.name, r.price, r.cost_price, r.stock, r.low_stock_threshold) for r in spark.read.parquet(f"{out}/products").collect()}
    assert stored == {1: ("Coffee", 6.0, 0.0, None, 5), 8: ("Mug", 0.0, 0.0, 0, 5)}
    reasons = {r.seq: r.reason for r in spark.read.parquet(f"{out}/rejects").collect()}
    assert reasons == {5: "deleted_item", 7: "missing_name", 8: "missing_price", 9: "unknown_action", 10: "deleted_item"}
    audit = {r.id: (r.row_id, r.action, r.details, r.username) for r in spark.read.parquet(f"{out}/edit_logs").collect()}
    assert audit == {1: (1, "UPDATE", "Price: 5 -> 6", "ana"), 2: (1, "UPDATE", "Cost: 2 -> 0, Stock: 10 -> null", "ana"),
                     3: (1, "UPDATE", "No changes", "ana"), 4: (2, "DELETE", 'Name: "Bagel"', "ana"),
                     6: (8, "CREATE", 'Name: "Mug"', "System")}


def master_request(seq, table, action, row_id=None, name=None, **sent):
    return {"seq": seq, "table_name": table, "action": action, "name": name, "received_at": ts("2025-01-01"), "username": "ana",
            ("customer_id" if table == "shoppers" else "row_id"): row_id} | sent


def test_customer_requests_write_customers_rejects_and_audit(spark, shop_folder, tmp_path):
    shoppers = frame(spark, "shoppers", [(1, "Ren", "5", None, "", ts("2024-01-01")), (2, "Kim", None, None, None, None)])
    requests = spark.createDataFrame([
        master_request(1, "shoppers", "update", 1, "Ren", phone="5", address=None), master_request(2, "shoppers", "delete", 2),
        master_request(3, "shoppers", "update", 2, "Kim"), master_request(4, "shoppers", "create", None, "Ren"),
        master_request(5, "shoppers", "create", None, ""), master_request(6, "branches", "create", None, "North")],
        SCHEMAS["master_requests"])
    root, out = shop_folder(shoppers=shoppers, master_requests=requests), f"{tmp_path}/out"
    rows = {r.seq: (r.accepted, r.changed) for r in batch.save_customer_edits(spark, root, out).collect()}
    assert rows == {1: (True, ["address"]), 2: (True, None), 3: (False, None), 4: (True, None), 5: (False, None)}
    stored = {r.id: (r.name, r.phone, r.address, r.created_at.year) for r in spark.read.parquet(f"{out}/shoppers").collect()}
    assert stored == {1: ("Ren", "5", None, 2024), 6: ("Ren", None, None, 2025)}
    assert {r.seq: r.reason for r in spark.read.parquet(f"{out}/rejects").collect()} == {3: "deleted_customer", 5: "missing_name"}
    audit = {r.id: (r.table_name, r.row_id, r.action, r.details) for r in spark.read.parquet(f"{out}/edit_logs").collect()}
    assert audit == {1: ("customers", 1, "UPDATE", 'Address: "" -> null'), 2: ("customers", 2, "DELETE", 'Name: "Kim"'),
                     4: ("customers", 6, "CREATE", 'Name: "Ren"')}


def test_master_requests_free_and_take_names_in_order(spark, shop_folder, tmp_path):
    requests = spark.createDataFrame([
        master_request(1, "branches", "create", None, "North"), master_request(2, "branches", "update", 1, "South", tax_rate=""),
        master_request(3, "branches", "create", None, "North", address="x"), master_request(4, "branches", "update", 2, "South"),
        master_request(5, "branches", "delete", 2), master_request(6, "branches", "delete", 2),
        master_request(7, "categories", "update", 1, "Tea"), master_request(8, "categories", "create", None, "Tea"),
        master_request(9, "payment_methods", "create", None, "CASH"), master_request(10, "payment_methods", "update", 1, "Cheque"),
        master_request(11, "payment_methods", "create", None, "Cash"), master_request(12, "staff", "update", 1, None, branch_id=0, role="admin"),
        master_request(13, "staff", "create", None, "bo", branch_id=2), master_request(14, "Branches", "create", None, "East"),
        master_request(15, "shoppers", "create", None, "Kim"), master_request(16, "staff", "delete", None),
        master_request(17, "branches", "rename", 1, "West"), master_request(18, "branches", "update", 1, "South", tax_rate="8")],
        SCHEMAS["master_requests"])
    root = shop_folder(
        branches=frame(spark, "branches", [(1, "North", None, None, None, None, None), (2, "East", None, None, None, None, None)]),
        staff=frame(spark, "staff", [(1, "ana", "kds", 1, None)]), categories=frame(spark, "categories", [(1, "Coffee")]),
        payment_methods=frame(spark, "payment_methods", [(1, "cash", True)]), master_requests=requests)
    out = f"{tmp_path}/out"
    rows = {r.seq: r.changed if r.accepted else False for r in batch.save_master_edits(spark, root, out).collect()}
    assert rows == {1: False, 2: ["name"], 3: None, 4: False, 5: None, 6: False, 7: False, 8: None, 9: False, 10: ["name"], 11: None,
                    12: ["branch_id"], 13: None, 14: False, 16: False, 17: False, 18: ["tax_rate"]}

    def table(name, *columns):
        return sorted(tuple(r) for r in spark.read.parquet(f"{out}/{name}").select(*columns).collect())
    assert table("branches", "id", "name", "tax_rate") == [(1, "South", "8"), (5, "North", None)]
    assert table("categories", "id", "name") == [(1, "Coffee"), (9, "Tea")]
    assert table("payment_methods", "id", "name", "is_active") == [(1, "cheque", True), (12, "cash", True)]
    assert table("staff", "id", "username", "role", "branch_id") == [(1, "ana", "kds", None), (14, "bo", "cashier", 2)]
    assert table("rejects", "seq", "reason") == [(1, "name_taken"), (4, "name_taken"), (6, "deleted_row"), (7, "unknown_action"),
                                                 (9, "name_taken"), (14, "unknown_table"), (16, "unknown_row"), (17, "unknown_action")]
    audit = {i: rest for i, *rest in table("edit_logs", "id", "table_name", "row_id", "action", "details")}
    assert audit[2] == ["branches", 1, "UPDATE", 'Name: "North" -> "South"'] and audit[5] == ["branches", 2, "DELETE", 'Name: "East"']
    assert audit[13] == ["users", 14, "CREATE", 'Username: "bo"'] and len(audit) == 9


def test_tickets_take_the_listed_spelling(spark):
    from tillspark.operators import tenders
    listed = frame(spark, "payment_methods", [(2, "card", None), (1, "Card ", False), (3, "", True)])
    tickets = spark.createDataFrame([{"id": i, "payment_method": m} for i, m in enumerate(["CARD", " card", "coins", "", None])], SCHEMAS["tickets"])
    assert [r.payment_method for r in tenders.respell(tickets, listed).orderBy("id").collect()] == ["Card ", "Card ", "coins", "", None]


def test_versions_are_found_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(edits, "CHUNK", 2)
    settings = frame(spark, "shop_settings", [("currency", "PHP"), ("vat_id", None)])
    sent = [("PHP", None), ("USD", ""), (None, None), (None, None), (None, None), ("USD", ""), ("PHP", "7")]
    requests = frame(spark, "settings_requests", [
        (n, None, None, None, None, None, None, vat, currency, None, None, ts("2025-01-01")) for n, (currency, vat) in enumerate(sent)])
    changes = edits.setting_changes(settings, requests)
    assert {(r.seq, r.key, r.before, r.after) for r in changes.collect()} == {
        (1, "currency", "PHP", "USD"), (1, "vat_id", None, ""), (6, "currency", "USD", "PHP"), (6, "vat_id", "", "7")}
    entries = {r.seq: r.details for r in edits.setting_audit(changes).collect()}
    assert entries == {1: 'VAT ID: null -> "", Currency: "PHP" -> "USD"', 6: 'VAT ID: "" -> "7", Currency: "USD" -> "PHP"'}


def test_merging_customers_twice_finds_nobody_new(spark, tmp_path):
    root = data_dir("sf0.01")
    people = batch.merge_duplicate_shoppers(spark, root, f"{tmp_path}/merged")
    merged, before = spark.read.parquet(f"{tmp_path}/merged/shoppers"), spark.read.parquet(f"{root}/shoppers.parquet")
    removed = people.selectExpr("sum(size(merged_ids))").first()[0]
    assert removed > 0 and merged.count() == before.count() - removed
    assert loyalty.duplicate_people(merged).count() == 0
    tickets = spark.read.parquet(f"{tmp_path}/merged/tickets")
    assert tickets.count() == spark.read.parquet(f"{root}/tickets.parquet").count()
    assert tickets.join(loyalty.kept_ids(people), "customer_id").count() == 0


@pytest.mark.parametrize("scope,count,total", [
    ({"grain": "day", "anchor": "2024-03-31"}, 1, 15.0), ({"grain": "month", "anchor": "2024-03"}, 3, 49.56),
    ({"grain": "month", "anchor": "2024-03", "branch_id": 2}, 2, 35.0), ({"grain": "year", "anchor": "2024"}, 4, 49.56)])
def test_one_scope(spark, shop_folder, tmp_path, scope, count, total):
    root = shop_folder(**golden_shop(spark))
    out = f"{tmp_path}/out"
    [row] = batch.sales_summary_by_scope(spark, root, out, **scope).collect()
    assert (row.grain, row.branch_id, row.transaction_count) == (scope["grain"], scope.get("branch_id"), count)
    assert row.total_sales == pytest.approx(total)
    tenders, items, categories = (spark.read.parquet(f"{out}/{name}") for name in ("payment_methods", "items", "categories"))
    assert tenders.selectExpr("sum(total_sales)").first()[0] == pytest.approx(total)
    profit = items.selectExpr("sum(total_profit)").first()[0]
    assert profit > 0 and categories.selectExpr("sum(profit)").first()[0] == pytest.approx(profit)
