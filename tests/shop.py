"""A six-sale shop with hand-worked answers, built as DataFrames (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from tillspark.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def golden_shop(spark) -> dict:
    branches = frame(spark, "branches", [(1, "North", None, None, "", "", ""), (2, "South", None, None, "0", "", "")])
    categories = frame(spark, "categories", [(1, "Drinks"), (2, "Food"), (3, "Gifts")])
    settings = frame(spark, "shop_settings", [("tax_rate", "12"), ("currency", "₱"), ("company_name", "Shop")])
    products = frame(spark, "products", [
        (1, "Coffee", 5.0, 2.0, 1, "C1", 10, None, 5),
        (2, "Bagel", 3.0, 1.0, 2, "B1", 5, None, 0),
        (3, "Mug", 10.0, 4.0, None, "M1", -1, None, 5),
        (4, "Coffee", 6.0, None, 99, "C2", None, None, None),
    ])
    shoppers = frame(spark, "shoppers", [(1, "Ana", "555-1", None, "Addr 1", None),
                                         (2, "Ben", "555-2", None, None, None),
                                         (3, "Cy", None, None, None, None)])
    sales = [
        # id, time, branch, customer, tender, status, discount, subtotal, tax, total
        (1, "2024-03-01 00:00:00", 1, 1, "cash", "completed", 0.0, 13.0, 1.56, 14.56),
        (2, "2024-03-31 23:59:59", 2, 1, "card", "completed", 1.0, 16.0, 0.0, 15.0),
        (3, "2024-03-15 12:00:00", 1, 2, "cash", "voided", 0.0, 5.0, 0.60, 5.60),
        (4, "2024-03-15 12:00:00", 1, None, "card", "refunded", 0.0, 6.0, 0.72, 6.72),
        (5, "2024-03-20 08:00:00", 2, 2, "cash", "pending", 0.0, 20.0, 0.0, 20.0),
        (6, "2024-04-01 00:00:00", None, None, "cash", "completed", 10.0, 3.0, 0.36, 0.0),
    ]
    tickets = frame(spark, "tickets", [
        (i, sub, tax, disc, tot, ts(t), tender, status, None, cust, br, None, None, None)
        for i, t, br, cust, tender, status, disc, sub, tax, tot in sales])
    line_rows = [(1, 1, 1, 2), (2, 1, 2, 1), (3, 2, 3, 1), (4, 2, 4, 1), (5, 3, 1, 1), (6, 4, 2, 2),
                 (7, 5, 1, 4), (8, 6, 2, 1)]
    price = {1: 5.0, 2: 3.0, 3: 10.0, 4: 6.0}
    cost = {1: 2.0, 2: 1.0, 3: 4.0, 4: 0.0}
    lines = frame(spark, "ticket_lines", [(i, s, it, q, price[it], cost[it]) for i, s, it, q in line_rows])
    return dict(branches=branches, categories=categories, shop_settings=settings, products=products,
                shoppers=shoppers, tickets=tickets, ticket_lines=lines)
