"""One job per report: ``job(spark, root) -> DataFrame``.

``root`` is a folder holding the shop's tables as ``<name>.parquet``. Each job
reads only the tables it needs, with declared schemas, and returns a lazy
DataFrame; nothing is collected to the driver. Jobs pin the session to UTC,
the time zone all reports are defined in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillspark.operators import (audit, checkout, customers, demand, directory, inventory, ledger, links, loyalty, orders, planning,
                                 reports)
from tillspark.session import use_utc
from tillspark.sources.tables import Tables


def _tables(spark: SparkSession, root: str) -> Tables:
    use_utc(spark)
    return Tables(spark, root)


# Sales reports

def sales_by_payment_method(spark: SparkSession, root: str) -> DataFrame:
    """Booked count and total per month and tender."""
    return reports.sales_by_payment_method(_tables(spark, root).tickets)


def monthly_tender_mix_by_branch(spark: SparkSession, root: str) -> DataFrame:
    """Booked count and total per month, origin branch and tender."""
    return reports.monthly_tender_mix_by_branch(_tables(spark, root).tickets)


def period_totals(spark: SparkSession, root: str) -> DataFrame:
    """Report header rows per month: tenders plus a grand total with the average sale."""
    return reports.period_totals(_tables(spark, root).tickets)


def reversal_totals(spark: SparkSession, root: str) -> DataFrame:
    """Refunded and voided totals per month of the original sale."""
    return reports.reversal_totals(_tables(spark, root).tickets)


def daily_branch_sales(spark: SparkSession, root: str) -> DataFrame:
    """Booked, refunded and voided totals per UTC day and origin branch."""
    return reports.daily_branch_sales(_tables(spark, root).tickets)


def item_performance(spark: SparkSession, root: str) -> DataFrame:
    """Units, revenue, cost and profit per month and product."""
    t = _tables(spark, root)
    return reports.item_performance(t.tickets, t.ticket_lines, t.products)


def category_performance(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, cost and profit per month and current category."""
    t = _tables(spark, root)
    return reports.category_performance(t.tickets, t.ticket_lines, t.products, t.small("categories"))


def top_items(spark: SparkSession, root: str) -> DataFrame:
    """The ten products with most booked revenue per month."""
    t = _tables(spark, root)
    return reports.top_items(reports.item_performance(t.tickets, t.ticket_lines, t.products), k=10)


def top_items_by_branch(spark: SparkSession, root: str) -> DataFrame:
    """The ten products with most booked revenue per month and origin branch."""
    t = _tables(spark, root)
    return reports.top_items_by_branch(t.tickets, t.ticket_lines, t.products, k=10)


def recent_sales(spark: SparkSession, root: str) -> DataFrame:
    """The ten newest tickets per month with customer and branch names."""
    t = _tables(spark, root)
    return reports.recent_sales(t.tickets, t.shoppers, t.small("branches"), k=10)


def sales_report_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every ticket with contact fields and branch names."""
    t = _tables(spark, root)
    return reports.sales_report_rows(t.tickets, t.shoppers, t.small("branches"))


def sales_list(spark: SparkSession, root: str, grain: str = "month", anchor: str = "2025-03",
               branch_id: int | None = None) -> DataFrame:
    """The sales list of one UTC day, month or year, newest first, for one branch or all."""
    t = _tables(spark, root)
    return reports.sales_list(t.tickets, t.shoppers, t.small("branches"), grain, anchor, branch_id)


def branch_sales_list(spark: SparkSession, root: str) -> DataFrame:
    """The sales list of branch 1 for March 2025."""
    return sales_list(spark, root, "month", "2025-03", 1)


def sales_in_period(spark: SparkSession, root: str, grain: str = "month", anchor: str = "2025-03",
                    branch_id: int | None = None) -> DataFrame:
    """Tickets of one UTC day, month or year (by default March 2025), optionally of one branch."""
    t = _tables(spark, root)
    return reports.sales_in_period(t.tickets, grain, anchor, branch_id).select(
        "id", "timestamp", "status", "payment_method", "total", "branch_id", "period_start")


def approx_distinct_customers_by_branch_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per month and origin branch."""
    return reports.approx_distinct_customers(_tables(spark, root).tickets)


def approx_sale_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 90th percentile ticket total per month and origin branch."""
    return reports.approx_sale_value_quantiles(_tables(spark, root).tickets)


def bought_together(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The products most closely tied to each product in customers' baskets."""
    t = _tables(spark, root)
    return demand.bought_together(t.tickets, t.ticket_lines, t.products, k)


def forecast_product_demand(spark: SparkSession, root: str, month: str = "2025-12") -> DataFrame:
    """Units that each product is expected to sell in a month (by default December 2025)."""
    t = _tables(spark, root)
    return demand.forecast_demand(t.tickets, t.ticket_lines, t.products, month)


def busy_hours(spark: SparkSession, root: str) -> DataFrame:
    """Average sales per branch, weekday and hour in the shop's own time zone."""
    t = _tables(spark, root)
    return planning.busy_hours(t.tickets, planning.shop_time_zone(t.shop_settings))


def stock_cover(spark: SparkSession, root: str, as_of: str = "2026-01-01", days: int = 90) -> DataFrame:
    """How many days each product's stock lasts at its recent rate of sale."""
    t = _tables(spark, root)
    return planning.stock_cover(t.products, t.tickets, t.ticket_lines, as_of, days)


def check_ticket_totals(spark: SparkSession, root: str) -> DataFrame:
    """Sales whose stored amounts do not follow from their lines."""
    t = _tables(spark, root)
    return links.wrong_totals(t.tickets, t.ticket_lines)


# Customers

def customer_purchase_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's sales, newest first, with the items bought."""
    t = _tables(spark, root)
    return loyalty.purchase_lines(t.tickets, t.ticket_lines, t.products, t.shoppers)


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers who buy again in the months after their first purchase."""
    return loyalty.customer_retention(_tables(spark, root).tickets)


def customer_stats(spark: SparkSession, root: str) -> DataFrame:
    """Orders, spend and distinct branches per customer id on tickets."""
    return customers.customer_stats(_tables(spark, root).tickets)


def customer_spend(spark: SparkSession, root: str) -> DataFrame:
    """All shoppers ranked by lifetime spend."""
    t = _tables(spark, root)
    return customers.customer_spend(t.shoppers, t.tickets)


def search_shoppers(spark: SparkSession, root: str, text: str | None = "ren") -> DataFrame:
    """The first 20 shoppers by id whose name or phone contains ``text`` (first 100 without text)."""
    return customers.search_shoppers(_tables(spark, root).shoppers, text)


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every known customer's purchases with branch, contact and line counts."""
    t = _tables(spark, root)
    return customers.customer_history(t.tickets, t.ticket_lines, t.products, t.shoppers, t.small("branches"))


# Inventory and catalog

def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every product with its category name."""
    t = _tables(spark, root)
    return inventory.product_catalog(t.products, t.small("categories"))


def search_products(spark: SparkSession, root: str, text: str = "latte", category_id: int | None = None) -> DataFrame:
    """Products whose name or SKU contains ``text``, ignoring case, optionally in one category."""
    return inventory.search_products(_tables(spark, root).products, text, category_id)


def inventory_rows(spark: SparkSession, root: str) -> DataFrame:
    """Valued and classified inventory rows."""
    t = _tables(spark, root)
    return inventory.inventory_rows(t.products, t.small("categories"))


def filter_inventory(spark: SparkSession, root: str, status: str = "low", category_id: int | None = None) -> DataFrame:
    """Inventory rows of one stock status (all, low or out) and optionally one category."""
    t = _tables(spark, root)
    rows = inventory.inventory_rows(t.products, t.small("categories"))
    return inventory.filter_inventory(rows, status=status, category_id=category_id).select(
        "id", "name", "stock", "low_stock_threshold", "valuation", "stock_status")


def inventory_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row inventory summary."""
    t = _tables(spark, root)
    return inventory.inventory_summary(inventory.inventory_valuation(t.products))


def low_stock_products(spark: SparkSession, root: str) -> DataFrame:
    """Products at or below their low-stock threshold."""
    return inventory.low_stock_products(_tables(spark, root).products)


def category_item_counts(spark: SparkSession, root: str) -> DataFrame:
    """Products per category, empty categories included."""
    t = _tables(spark, root)
    return inventory.category_item_counts(t.categories, t.products)


# Orders, staff and receipts

def sale_line_details(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines with current product name and SKU and line total."""
    t = _tables(spark, root)
    return orders.sale_line_details(t.ticket_lines, t.products)


def open_orders(spark: SparkSession, root: str) -> DataFrame:
    """Open orders with contact fields and nested named lines."""
    t = _tables(spark, root)
    return orders.open_orders(t.tickets, t.ticket_lines, t.products, t.shoppers)


def kitchen_board(spark: SparkSession, root: str, day: str = "2025-06-14", show_closed: bool = True,
                  branch_id: int | None = None) -> DataFrame:
    """The kitchen board of one UTC day with next steps and line counts."""
    t = _tables(spark, root)
    return orders.kitchen_board(t.tickets, t.ticket_lines, t.products, day=day, show_closed=show_closed,
                                branch_id=branch_id)


def order_prep_times(spark: SparkSession, root: str) -> DataFrame:
    """Minutes from an order's first event to ready and to completed, per branch and day."""
    t = _tables(spark, root)
    return orders.order_prep_times(t.tickets, t.order_events)


def staff_directory(spark: SparkSession, root: str) -> DataFrame:
    """Staff with branch names."""
    t = _tables(spark, root)
    return directory.staff_directory(t.staff, t.small("branches"))


def settings_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The shop settings as one row."""
    return directory.settings_snapshot(_tables(spark, root).shop_settings)


def sales_for_viewers(spark: SparkSession, root: str) -> DataFrame:
    """Tickets and booked revenue visible to each staff user."""
    t = _tables(spark, root)
    return directory.sales_for_viewers(t.staff, t.tickets)


def staff_activity(spark: SparkSession, root: str) -> DataFrame:
    """Sales, reversals, status updates and stock adjustments per staff user and month."""
    t = _tables(spark, root)
    return directory.staff_activity(t.tickets, t.edit_logs, t.stock_adjustments)


def build_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Receipt content for every ticket."""
    t = _tables(spark, root)
    return directory.build_receipts(t.tickets, t.ticket_lines, t.small("branches"), t.shop_settings, t.shoppers)


# Checkout queue

def validate_checkouts(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected checkout row with its first failing check."""
    return checkout.validate_checkouts(_tables(spark, root).checkouts)


def price_checkouts(spark: SparkSession, root: str) -> DataFrame:
    """Subtotal, rate, tax and total of every checkout recomputed from its lines."""
    t = _tables(spark, root)
    return checkout.price_checkouts(t.checkouts, t.small("branches"), t.small("staff"), t.shop_settings)


def capture_line_costs(spark: SparkSession, root: str) -> DataFrame:
    """Every checkout line stamped with the product's cost at posting."""
    t = _tables(spark, root)
    return checkout.capture_line_costs(t.checkouts, t.products)


def checkout_retry_report(spark: SparkSession, root: str) -> DataFrame:
    """Checkout keys received more than once and whether the copies agree."""
    return checkout.checkout_retry_report(_tables(spark, root).checkouts)


# Stock and audit

def stock_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Balance before and after every stock movement of every product."""
    t = _tables(spark, root)
    return ledger.stock_ledger(ledger.stock_movements(t.tickets, t.ticket_lines, t.stock_adjustments))


def stock_history(spark: SparkSession, root: str) -> DataFrame:
    """Every product's adjustment history, newest first."""
    return ledger.stock_history(_tables(spark, root).stock_adjustments)


def stock_valuation_history(spark: SparkSession, root: str, first: str = "2024-01", last: str = "2025-12") -> DataFrame:
    """Month-end stock and value of every product (by default for 2024 and 2025)."""
    t = _tables(spark, root)
    return ledger.stock_valuation_history(t.products, t.tickets, t.ticket_lines, t.stock_adjustments, first, last)


def recent_audit_log(spark: SparkSession, root: str) -> DataFrame:
    """The hundred newest audit entries."""
    return audit.recent_audit_log(_tables(spark, root).edit_logs, limit=100)


def explode_audit_details(spark: SparkSession, root: str) -> DataFrame:
    """Audit details split into one row per changed field."""
    return audit.explode_audit_details(_tables(spark, root).edit_logs)
