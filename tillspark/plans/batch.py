"""Jobs that write: exports, batch postings and table changes.

Each job writes into a fresh folder (``out``, or a new folder under the
session's ``spark.checkpoint.dir``) and never over its input. A job that
feeds several outputs from one checked input writes that input once and
reads it back, which cuts the lineage and keeps retries cheap. Each returns
the job's summary as a DataFrame.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillspark.operators import audit as audit_ops
from tillspark.operators import (checkout, customers, directory, edits, inventory, ledger, links, loyalty, masters, orders,
                                 records, reports, reversals, scopes, tenders)
from tillspark.session import new_output_dir, use_utc
from tillspark.sources import backup, csv_export, legacy
from tillspark.sources.tables import STORED_TABLES, Tables


def _setup(spark: SparkSession, root: str, out: str | None, job: str) -> tuple[Tables, str]:
    use_utc(spark)
    return Tables(spark, root), (out or new_output_dir(spark, job)).rstrip("/")


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def write_all(outputs: list[tuple[DataFrame, str]], parallel: int = 4) -> None:
    """Write independent outputs as concurrent Spark jobs.

    Small outputs leave most of the cluster idle when written one after the
    other; Spark schedules jobs submitted from several driver threads side by
    side.
    """
    run_all([lambda df=df, path=path: write_table(df, path) for df, path in outputs], parallel)


def run_all(tasks: list, parallel: int = 4) -> list:
    """Run driver-side callables that each submit Spark jobs, a few at a time; re-raise failures."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tasks)))) as pool:
        return [f.result() for f in [pool.submit(task) for task in tasks]]


def staged(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and continue from the written copy."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def _max_id(df: DataFrame, col: str = "id"):
    """Largest id in a table (0 when empty), as a scalar subquery."""
    return df.agg(F.coalesce(F.max(col), F.lit(0)).cast("long")).scalar()


# Exports

def backup_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write a backup of the ten stored tables and report rows and columns written."""
    t, out = _setup(spark, root, out, "backup")
    run_all([lambda name=name: backup.write_backup({name: getattr(t, name)}, out) for name in STORED_TABLES])
    return backup.backup_summary(spark, out)


def restore_backups(spark: SparkSession, root: str, backups: str, out: str | None = None,
                    mode: str = "merge") -> DataFrame:
    """Merge every backup under ``backups`` into the tables at ``root``; write the result.

    Writes each merged table to ``out/<table>`` and rows that do not fit their
    schema to ``out/rejects/<table>``. Returns row count and changed rows per table.
    """
    t, out = _setup(spark, root, out, "restore")

    def restore_one(name: str) -> DataFrame:
        current = getattr(t, name)
        incoming, rejects = backup.read_backup(spark, backups, name)
        merged = staged(backup.restore_table(current, incoming, name, mode), f"{out}/{name}")
        write_table(rejects, f"{out}/rejects/{name}")
        return merged.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            backup.changed_rows(current, merged).agg(F.count(F.lit(1))).scalar().alias("changed_rows"))

    summaries = run_all([lambda name=name: restore_one(name) for name in STORED_TABLES])
    result = summaries[0]
    for part in summaries[1:]:
        result = result.unionByName(part)
    return result


def sales_csv_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the sales CSV of all tickets."""
    t, out = _setup(spark, root, out, "sales-csv")
    return csv_export.export_sales_csv(t.tickets, out)


def audit_log_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the whole audit trail as CSV, newest first."""
    t, out = _setup(spark, root, out, "audit-csv")
    return csv_export.export_audit_csv(t.edit_logs, out)


def catalog_csv_export(spark: SparkSession, root: str, out: str | None = None,
                       columns=("name", "sku", "price", "stock", "category_name")) -> DataFrame:
    """Write the chosen catalog columns as CSV."""
    t, out = _setup(spark, root, out, "catalog-csv")
    catalog = inventory.product_catalog(t.products, t.small("categories"))
    return csv_export.export_catalog_csv(catalog, out, columns)


def customer_report_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the customer list with lifetime orders and spend as CSV."""
    t, out = _setup(spark, root, out, "customers-csv")
    report = staged(customers.customer_report(t.shoppers, t.tickets), f"{out}/report")
    return csv_export.export_customers_csv(report, f"{out}/csv")


def inventory_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Value every product, then write the summary row and the inventory CSV."""
    t, out = _setup(spark, root, out, "inventory")
    rows = staged(inventory.inventory_rows(t.products, t.small("categories")), f"{out}/rows")
    write_table(inventory.inventory_summary(rows), f"{out}/summary")
    csv_export.export_inventory_csv(rows, f"{out}/csv")
    return rows


def period_sales_reports(spark: SparkSession, root: str, out: str | None = None,
                         anchor: str | None = None) -> DataFrame:
    """The monthly sales report for every month (or the month of ``anchor``) at once.

    Tickets of the period are written once; the header, tender summary, item
    and category performance, top items and recent sales are all derived from
    that copy. With an anchor only that month's rows are read.
    """
    t, out = _setup(spark, root, out, "period-reports")
    tickets = reports.sales_in_period(t.tickets, "month", anchor).drop("period_start")
    tickets = staged(tickets, f"{out}/tickets")
    performance = staged(reports.item_performance(tickets, t.ticket_lines, t.products), f"{out}/item_performance")
    write_all([
        (reports.sales_by_payment_method(tickets), f"{out}/tender_summary"),
        (reports.period_totals(tickets), f"{out}/period_totals"),
        (reports.by_category(performance, t.products, t.small("categories"), ["period_start"]), f"{out}/category_performance"),
        (reports.top_items(performance, 10), f"{out}/top_items"),
        (reports.recent_sales(tickets, t.shoppers, t.small("branches"), 10), f"{out}/recent_sales"),
        (reports.period_overview(tickets), f"{out}/overview"),
    ])
    return spark.read.parquet(f"{out}/overview")


def sales_summary_by_scope(spark: SparkSession, root: str, out: str | None = None, grain: str | None = None,
                           anchor: str | None = None, branch_id: int | None = None) -> DataFrame:
    """Sales, payment methods, items and categories of every day, month and year, per branch and for all.

    With a ``grain``, only periods of that size are reported, with an ``anchor`` only the one holding that date
    (a day if no grain is given), and with a ``branch_id`` only that branch.
    """
    t, out = _setup(spark, root, out, "scope-summary")
    if anchor is not None:
        grain = grain or "day"
    grains = (grain,) if grain else scopes.GRAINS
    tickets = reports.sales_in_period(t.tickets, grain or "day", anchor, branch_id).drop("period_start")

    def chosen(rows: DataFrame) -> DataFrame:
        if branch_id is not None:
            return rows.where(F.col("branch_id") == branch_id)
        return rows if anchor is None else rows.where(F.col("branch_id").isNull())

    items = staged(chosen(scopes.scope_items(tickets, t.ticket_lines, t.products, grains)), f"{out}/items")
    write_all([(chosen(scopes.scope_totals(tickets, grains)), f"{out}/summary"),
               (chosen(scopes.scope_tenders(tickets, grains)), f"{out}/payment_methods"),
               (scopes.scope_categories(items, t.products, t.small("categories")), f"{out}/categories")])
    return spark.read.parquet(f"{out}/summary")


def itemised_receipts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every ticket's full receipt; list its customer and items."""
    t, out = _setup(spark, root, out, "receipts")
    receipts = directory.build_receipts(t.tickets, t.ticket_lines, t.small("branches"), t.shop_settings, t.shoppers)
    full = directory.itemised_receipts(receipts, t.tickets, t.ticket_lines, t.products, t.shoppers)
    return staged(full, f"{out}/receipts").select("sale_id", "customer_name", "customer_phone", "customer_address", "lines")


def broken_links_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Count links to unknown records and write their rows to ``out/<table>.<column>``."""
    t, out = _setup(spark, root, out, "broken-links")
    write_all([(links.broken_rows(getattr(t, name), column, getattr(t, target)), f"{out}/{name}.{column}")
               for name, column, target in links.LINKS])
    return links.broken_links({name: getattr(t, name) for link in links.LINKS for name in (link[0], link[2])})


# Clean-up and upgrades

def clean_product_prices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write products with NULL and NaN prices set to 0; report each product's price."""
    t, out = _setup(spark, root, out, "clean-prices")
    cleaned = staged(inventory.clean_product_prices(t.products), f"{out}/checked")
    write_table(cleaned.drop("repaired"), f"{out}/products")
    return cleaned.select("id", "price", "repaired")


def upgrade_legacy_tickets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the tickets table upgraded to the current schema."""
    t, out = _setup(spark, root, out, "upgrade-tickets")
    upgraded = staged(legacy.upgrade_legacy_tickets(t.tickets), f"{out}/tickets")
    return upgraded.select("id", "subtotal", "tax", "discount", "total", "preparation_status", "status", "legacy")


def upgrade_legacy_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the sale lines table with unknown frozen costs set to 0."""
    t, out = _setup(spark, root, out, "upgrade-lines")
    upgraded = staged(legacy.upgrade_legacy_lines(t.ticket_lines), f"{out}/ticket_lines")
    return upgraded.select("id", "cost_price_at_sale", "filled")


# Batch changes

def post_checkout_queue(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Post the whole checkout queue: tickets, lines, stock, audit entries and rejects."""
    t, out = _setup(spark, root, out, "post-checkouts")
    checked = staged(checkout.check_queue(t.checkouts), f"{out}/checked")
    posting = checkout.post_checkouts(checked, t.products, t.small("staff"), _max_id(t.tickets), _max_id(t.ticket_lines))
    lines = staged(posting.lines, f"{out}/ticket_lines")
    entries = audit_ops.audit_entries(posting.audit, _max_id(t.edit_logs), key="seq")
    write_all([
        (posting.tickets, f"{out}/tickets"),
        (checkout.apply_movements(t.products, checkout.sale_movements(lines)), f"{out}/products"),
        (entries, f"{out}/edit_logs"),
        (posting.rejects, f"{out}/rejects"),
        (posting.summary, f"{out}/summary"),
    ])
    return spark.read.parquet(f"{out}/summary")


def apply_stock_adjustments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply every stock adjustment request; write products, audit entries and rejects."""
    t, out = _setup(spark, root, out, "adjust-stock")
    summary, updated, entries, rejects = ledger.apply_stock_adjustments(t.products, t.stock_adjustments)
    entries = audit_ops.audit_entries(entries, _max_id(t.edit_logs), key="request_id")
    write_all([(summary, f"{out}/summary"), (updated, f"{out}/products"), (entries, f"{out}/edit_logs"),
               (rejects, f"{out}/rejects")])
    return spark.read.parquet(f"{out}/summary")


def reverse_logged_sales(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the refunds and voids recorded in the audit trail; write every changed table."""
    t, out = _setup(spark, root, out, "reverse-sales")
    checked = staged(reversals.check_reversals(t.tickets, reversals.reversal_requests_from_log(t.edit_logs)), f"{out}/checked")
    result = reversals.reverse_sales(t.tickets, t.ticket_lines, checked)
    # Line ids are unique, so they give each returned line's adjustment a unique id.
    adjustments = staged(result.adjustments.withColumn("id", _max_id(t.stock_adjustments) + F.col("line_id")),
                         f"{out}/stock_adjustments")
    write_all([(result.summary, f"{out}/summary"), (result.tickets, f"{out}/tickets"),
               (checkout.apply_movements(t.products, adjustments), f"{out}/products"),
               (audit_ops.audit_entries(result.audit, _max_id(t.edit_logs), key="request_id"), f"{out}/edit_logs"),
               (result.rejects, f"{out}/rejects")])
    return spark.read.parquet(f"{out}/summary")


def apply_order_status_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply every order status event; write tickets, rejects and UPDATE_STATUS entries."""
    t, out = _setup(spark, root, out, "order-status")
    checked = staged(orders.check_order_events(t.tickets, t.order_events), f"{out}/checked")
    changed = staged(orders.changed_by_events(t.tickets, checked), f"{out}/changed")
    write_all([(orders.with_changes(t.tickets, changed), f"{out}/tickets"),
               (checked.where(F.col("reason").isNotNull()).select(*t.order_events.columns, "reason"),
                f"{out}/rejects"),
               (audit_ops.audit_entries(orders.order_status_audit(checked), _max_id(t.edit_logs), key="source_seq"),
                f"{out}/edit_logs")])
    return orders.status_summary(changed)


def save_product_edits(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the product form's requests; write products, rejects and an audit entry per change."""
    t, out = _setup(spark, root, out, "product-edits")
    checked = staged(edits.check_product_requests(t.products, t.product_requests), f"{out}/checked")
    versions = staged(edits.with_previous_version(checked), f"{out}/versions")
    base = _max_id(t.products)
    write_all([
        (edits.edited_rows(t.products, checked, base), f"{out}/products"),
        (checked.where(F.col("reason").isNotNull()).select(*t.product_requests.columns, "reason"), f"{out}/rejects"),
        (audit_ops.audit_entries(edits.edit_audit(t.products, checked, versions, base), _max_id(t.edit_logs),
                                 key="seq"), f"{out}/edit_logs"),
    ])
    return edits.edit_outcomes(checked, versions)


def save_customer_edits(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the customer form's requests; write customers, rejects and an audit entry per change."""
    t, out = _setup(spark, root, out, "customer-edits")
    checked = staged(edits.check_customer_requests(t.shoppers, t.master_requests), f"{out}/checked")
    versions = staged(edits.with_previous_version(checked, "customer_id"), f"{out}/versions")
    base, columns = _max_id(t.shoppers), edits.CUSTOMER_COLUMNS
    audited = edits.edit_audit(t.shoppers, checked, versions, base, "customers", "customer_id", edits.CUSTOMER_FIELDS, None)
    write_all([
        (edits.edited_rows(t.shoppers, checked, base, columns, "customer_id"), f"{out}/shoppers"),
        (checked.where(F.col("reason").isNotNull()).select(*t.master_requests.columns, "reason"), f"{out}/rejects"),
        (audit_ops.audit_entries(audited, _max_id(t.edit_logs), key="seq"), f"{out}/edit_logs"),
    ])
    return edits.edit_outcomes(checked, versions, columns, "customer_id")


def save_master_edits(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the forms for branches, staff, categories and payment methods; write the tables, rejects and audit entries."""
    t, out = _setup(spark, root, out, "master-edits")
    tables = {name: getattr(t, name) for name in masters.FORMS}
    applied = staged(masters.apply_requests(tables, t.master_requests), f"{out}/applied")
    write_all([
        *[(masters.edited_table(name, table, applied), f"{out}/{name}") for name, table in tables.items()],
        (applied.where(F.col("reason").isNotNull()).select(*t.master_requests.columns, "reason"), f"{out}/rejects"),
        (audit_ops.audit_entries(masters.audit(applied), _max_id(t.edit_logs), key="seq"), f"{out}/edit_logs"),
    ])
    return applied.select("seq", "table_name", "action", "row_id", F.col("reason").isNull().alias("accepted"), "changed")


def match_payment_methods(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Match the payment methods on tickets to the shop's list; write the tickets with the list's spelling."""
    t, out = _setup(spark, root, out, "payment-methods")
    write_table(tenders.respell(t.tickets, t.payment_methods), f"{out}/tickets")
    return tenders.match(t.payment_methods, t.tickets)


def save_settings_edits(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the settings form's requests; write settings and audit entries, and list every replaced value."""
    t, out = _setup(spark, root, out, "settings-edits")
    changes = staged(edits.setting_changes(t.small("shop_settings"), t.settings_requests), f"{out}/changes")
    write_all([
        (records.upsert_settings(t.shop_settings, changes.select("seq", "key", F.col("after").alias("value"))), f"{out}/shop_settings"),
        (audit_ops.audit_entries(edits.setting_audit(changes), _max_id(t.edit_logs), key="seq"), f"{out}/edit_logs"),
    ])
    return changes.select("seq", "key", "before", "after")


def merge_duplicate_shoppers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge customers registered more than once; write the customer table and the tickets under the kept ids."""
    t, out = _setup(spark, root, out, "merge-shoppers")
    people = staged(loyalty.duplicate_people(t.shoppers), f"{out}/people")
    write_all([(loyalty.merge_shoppers(t.shoppers, people), f"{out}/shoppers"),
               (loyalty.reassign_sales(t.tickets, people), f"{out}/tickets")])
    return loyalty.merged_totals(people, t.tickets)


# Jobs that change tables and write an audit entry per accepted change.
AUDITED_JOBS = (post_checkout_queue, apply_stock_adjustments, reverse_logged_sales, apply_order_status_events,
                save_product_edits, save_customer_edits, save_master_edits, save_settings_edits)


def audit_all_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run every job that changes tables and put their audit entries into one trail, numbered after the existing one.

    Covers sale postings (CREATE), stock adjustments (ADJUST_STOCK), logged
    reversals (REFUND, VOID), order status events (UPDATE_STATUS), and edits of
    products, customers, other master records and settings (CREATE, UPDATE,
    DELETE). Each job starts from the tables as given and writes to ``out/<job>``.
    """
    t, out = _setup(spark, root, out, "audit")
    run_all([lambda job=job: job(spark, root, f"{out}/{job.__name__}") for job in AUDITED_JOBS], parallel=2)
    written = [spark.read.parquet(f"{out}/{job.__name__}/edit_logs") for job in AUDITED_JOBS]
    return staged(audit_ops.build_audit_log(written, _max_id(t.edit_logs)), f"{out}/edit_logs")
