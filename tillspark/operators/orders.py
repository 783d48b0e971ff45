"""Sale detail, the open-order and kitchen boards, and order status updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillspark.functions.columns import REVERSED_STATUSES, is_blank, is_open, utc_date
from tillspark.functions.distributed import look_up


def sale_line_details(lines: DataFrame, products: DataFrame, sale_ids: DataFrame | None = None) -> DataFrame:
    """Lines with the product's current name and SKU and the line total at the frozen price.

    Lines of deleted products drop out; lines of unknown sales stay. With
    ``sale_ids`` (a ``sale_id`` column) only those sales' lines are kept.
    """
    if sale_ids is not None:
        lines = lines.join(sale_ids.select("sale_id"), "sale_id", "left_semi")
    names = products.select(F.col("id").alias("item_id"), "name", "sku")
    return (lines.join(names, "item_id")
            .select(F.col("id").alias("line_id"), "sale_id", "item_id", "name", "sku", "quantity",
                    "price_at_sale", (F.col("quantity") * F.col("price_at_sale")).alias("line_total")))


def _named_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    names = products.select(F.col("id").alias("item_id"), "name")
    return lines.join(names, "item_id").select(F.col("id").alias("line_id"), "sale_id", "item_id", "name",
                                               "quantity", "price_at_sale")


def open_orders(tickets: DataFrame, lines: DataFrame, products: DataFrame, shoppers: DataFrame,
                statuses: tuple[str, ...] | None = None, include_unset: bool = True,
                branch_id: int | None = None) -> DataFrame:
    """Open orders with customer contact fields and their named lines nested by line id.

    Open means status NULL, pending, preparing or ready; ``statuses`` and
    ``include_unset`` narrow it (for example only pending ones). Lines are
    restricted to open orders with a semi join before they are grouped, so
    only the board's lines are shuffled.
    """
    if statuses is None:
        wanted = is_open() if include_unset else F.col("status").isin("pending", "preparing", "ready")
    else:
        wanted = F.col("status").isin(*statuses)
        if include_unset:
            wanted = wanted | F.col("status").isNull()
    orders = tickets.where(wanted)
    if branch_id is not None:
        orders = orders.where(F.col("branch_id") == F.lit(branch_id))
    orders = orders.select("id", "timestamp", "status", "preparation_status",
                                             "branch_id", "customer_id")
    nested = (_named_lines(lines, products)
              .join(orders.select(F.col("id").alias("sale_id")), "sale_id", "left_semi")
              .groupBy("sale_id")
              .agg(F.sort_array(F.collect_list(F.struct("line_id", "item_id", "name", "quantity",
                                                        "price_at_sale"))).alias("lines")))
    cust = shoppers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"),
                           F.col("phone").alias("customer_phone"), F.col("address").alias("customer_address"))
    out = (look_up(orders, cust, "customer_id")
           .join(nested.withColumnRenamed("sale_id", "id"), "id", "left"))
    empty = F.array().cast(nested.schema["lines"].dataType)
    return out.select("id", "timestamp", "status", "preparation_status", "branch_id", "customer_name",
                      "customer_phone", "customer_address", F.coalesce("lines", empty).alias("lines"))


def kitchen_board(tickets: DataFrame, lines: DataFrame, products: DataFrame, day: str,
                  show_closed: bool = True, branch_id: int | None = None) -> DataFrame:
    """Orders of one UTC day with a displayed status, the next step and line counts."""
    import datetime as dt
    start = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    ts = F.col("timestamp")
    orders = tickets.where((ts >= F.lit(start)) & (ts < F.lit(end)))
    if not show_closed:
        orders = orders.where(is_open())
    if branch_id is not None:
        orders = orders.where(F.col("branch_id") == F.lit(branch_id))
    orders = orders.select("id", "timestamp", "branch_id", "status")
    counts = (lines.join(orders.select(F.col("id").alias("sale_id")), "sale_id", "left_semi")
              .join(products.select(F.col("id").alias("item_id")), "item_id", "left_semi")
              .groupBy(F.col("sale_id").alias("id"))
              .agg(F.count(F.lit(1)).alias("line_count"), F.sum("quantity").alias("units")))
    status = F.col("status")
    display = F.coalesce(status, F.lit("pending"))
    following = (F.when(display == "pending", "preparing").when(display == "preparing", "ready")
                 .when(display == "ready", "completed"))
    return (orders.join(counts, "id", "left")
            .select("id", "timestamp", "branch_id", display.alias("display_status"),
                    following.alias("next_status"),
                    F.coalesce("line_count", F.lit(0)).alias("line_count"),
                    F.coalesce("units", F.lit(0)).alias("units")))


def _event_reason(status, prep, ticket_status, ticket_found):
    """Why a status event cannot apply, or NULL when it can."""
    return (F.when(is_blank(status) & is_blank(prep), F.lit("no_status"))
            .when(~ticket_found, F.lit("unknown_sale"))
            .when(status.isin(*REVERSED_STATUSES), F.lit("reversal_status"))
            .when(ticket_status.isin(*REVERSED_STATUSES), F.lit("sale_reversed")))


def check_order_events(tickets: DataFrame, events: DataFrame) -> DataFrame:
    """Events joined to their ticket's stored status and origin branch, with a reject reason."""
    stored = tickets.select(F.col("id").alias("sale_id"), F.col("status").alias("_stored_status"),
                            F.col("preparation_status").alias("_stored_prep"),
                            F.col("branch_id").alias("_origin_branch"), F.lit(True).alias("_found"))
    joined = events.join(stored, "sale_id", "left")
    reason = _event_reason(F.col("status"), F.col("preparation_status"), F.col("_stored_status"),
                           F.col("_found").isNotNull())
    return joined.withColumn("reason", reason)


def changed_by_events(tickets: DataFrame, checked: DataFrame) -> DataFrame:
    """Tickets with at least one accepted event, with their new values and ``events_applied``.

    ``checked`` comes from :func:`check_order_events`. ``status`` and
    ``preparation_status`` each take the last non-blank value sent (highest
    ``seq``). Completer and completing branch change together, from the last
    event carrying both a status and a completer. One aggregation per sale
    picks each field by the highest qualifying ``seq``, so no sale's events
    are gathered into a list.
    """
    accepted = checked.where(F.col("reason").isNull())
    has_status = ~is_blank("status")
    has_prep = ~is_blank("preparation_status")
    completes = has_status & F.col("completed_by").isNotNull()
    seq = F.col("seq")
    latest = (accepted.groupBy("sale_id")
              .agg(F.max_by("status", F.when(has_status, seq)).alias("_status"),
                   F.max_by("preparation_status", F.when(has_prep, seq)).alias("_prep"),
                   F.max_by(F.struct("completed_by", "branch_id"), F.when(completes, seq)).alias("_done"),
                   F.count(F.lit(1)).alias("events_applied")))
    changed = tickets.withColumnRenamed("id", "sale_id").join(latest, "sale_id")
    done = F.col("_done").isNotNull()
    new_cols = {
        "status": F.coalesce("_status", "status"),
        "preparation_status": F.coalesce("_prep", "preparation_status"),
        "completed_by": F.when(done, F.col("_done.completed_by")).otherwise(F.col("completed_by")),
        "completed_at_branch_id": F.when(done, F.col("_done.branch_id")).otherwise(F.col("completed_at_branch_id")),
    }
    return (changed.withColumns(new_cols).withColumnRenamed("sale_id", "id")
            .select(*tickets.columns, "events_applied"))


def apply_order_status(tickets: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply status events with last-write-wins per field, in ``seq`` order.

    Returns (changed tickets' new values with ``events_applied``, rejected
    events with a reason, the updated tickets table).
    """
    checked = check_order_events(tickets, events)
    rejects = checked.where(F.col("reason").isNotNull()).select(*events.columns, "reason")
    changed = changed_by_events(tickets, checked)
    return status_summary(changed), rejects, with_changes(tickets, changed)


def status_summary(changed: DataFrame) -> DataFrame:
    return changed.select("id", "status", "preparation_status", "completed_by", "completed_at_branch_id",
                          "events_applied")


def with_changes(tickets: DataFrame, changed: DataFrame) -> DataFrame:
    """The tickets table with the changed rows replaced."""
    return (tickets.join(changed.select("id"), "id", "left_anti")
            .unionByName(changed.select(*tickets.columns)))


def order_status_audit(events_checked: DataFrame) -> DataFrame:
    """One UPDATE_STATUS audit entry per accepted event."""
    details = F.concat_ws(", ",
                          F.when(~is_blank("status"), F.concat(F.lit("Status: "), F.col("status"))),
                          F.when(~is_blank("preparation_status"),
                                 F.concat(F.lit("Preparation: "), F.col("preparation_status"))))
    return events_checked.where(F.col("reason").isNull()).select(
        F.lit("sales").alias("table_name"), F.col("sale_id").alias("row_id"),
        F.lit("UPDATE_STATUS").alias("action"), details.alias("details"),
        F.col("completed_by").alias("username"), F.col("received_at").alias("timestamp"),
        F.col("seq").alias("source_seq"))


SALE_LINE_DETAILS_SQL = """
SELECT l.id AS line_id, l.sale_id, l.item_id, p.name, p.sku, l.quantity, l.price_at_sale,
       l.quantity * l.price_at_sale AS line_total
FROM ticket_lines l JOIN products p ON p.id = l.item_id
"""

KITCHEN_BOARD_2025_06_14_SQL = """
SELECT t.id, t."timestamp", t.branch_id, coalesce(t.status, 'pending') AS display_status,
       CASE coalesce(t.status, 'pending') WHEN 'pending' THEN 'preparing' WHEN 'preparing' THEN 'ready'
            WHEN 'ready' THEN 'completed' END AS next_status,
       coalesce(l.line_count, 0) AS line_count, coalesce(l.units, 0) AS units
FROM tickets t
LEFT JOIN (SELECT sale_id, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS units
           FROM ticket_lines WHERE item_id IN (SELECT id FROM products) GROUP BY sale_id) l ON l.sale_id = t.id
WHERE t."timestamp" >= TIMESTAMPTZ '2025-06-14 00:00:00+00' AND t."timestamp" < TIMESTAMPTZ '2025-06-15 00:00:00+00'
"""

APPLY_ORDER_STATUS_EVENTS_SQL = """
WITH e AS (
  SELECT e.*, t.status AS stored_status, t.preparation_status AS stored_prep,
         t.completed_by AS stored_by, t.completed_at_branch_id AS stored_branch
  FROM order_events e JOIN tickets t ON t.id = e.sale_id
  WHERE NOT (coalesce(trim(e.status), '') = '' AND coalesce(trim(e.preparation_status), '') = '')
    AND coalesce(e.status NOT IN ('voided', 'refunded'), true)
    AND coalesce(t.status NOT IN ('voided', 'refunded'), true))
SELECT sale_id AS id,
       coalesce(arg_max(status, seq) FILTER (WHERE coalesce(trim(status), '') <> ''), any_value(stored_status)) AS status,
       coalesce(arg_max(preparation_status, seq) FILTER (WHERE coalesce(trim(preparation_status), '') <> ''),
                any_value(stored_prep)) AS preparation_status,
       CASE WHEN count(*) FILTER (WHERE coalesce(trim(status), '') <> '' AND completed_by IS NOT NULL) > 0
            THEN arg_max(completed_by, seq) FILTER (WHERE coalesce(trim(status), '') <> '' AND completed_by IS NOT NULL)
            ELSE any_value(stored_by) END AS completed_by,
       CASE WHEN count(*) FILTER (WHERE coalesce(trim(status), '') <> '' AND completed_by IS NOT NULL) > 0
            THEN arg_max({'b': branch_id}, seq) FILTER (WHERE coalesce(trim(status), '') <> '' AND completed_by IS NOT NULL).b
            ELSE any_value(stored_branch) END AS completed_at_branch_id,
       count(*) AS events_applied
FROM e GROUP BY sale_id
"""


def order_prep_times(tickets: DataFrame, events: DataFrame) -> DataFrame:
    """Kitchen speed per origin branch and UTC day: minutes from an order's first status event to
    ready and to completed.

    Per order (events of unknown sales are left out) the first event time and
    the first times a status of exactly ``ready`` and ``completed`` was
    received are found with one aggregation; averages per branch and day of
    the first event follow. Orders never ready or completed count only in
    ``orders``.
    """
    known = tickets.select(F.col("id").alias("sale_id"), "branch_id")
    status, at = F.col("status"), F.col("received_at")
    has_status = status.isNotNull() | F.col("preparation_status").isNotNull()
    per_order = (events.where(at.isNotNull() & has_status).groupBy("sale_id")
                 .agg(F.min(at).alias("_first"), F.min(F.when(status == "ready", at)).alias("_ready"),
                      F.min(F.when(status == "completed", at)).alias("_done"))
                 .join(known, "sale_id"))

    def minutes(later):
        return (F.unix_micros(F.col(later)) - F.unix_micros(F.col("_first"))) / F.lit(60_000_000.0)

    return (per_order.groupBy(utc_date("_first").alias("day"), "branch_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count("_ready").alias("ready_orders"), F.avg(minutes("_ready")).alias("avg_minutes_to_ready"),
                 F.count("_done").alias("completed_orders"),
                 F.avg(minutes("_done")).alias("avg_minutes_to_complete")))


ORDER_PREP_TIMES_SQL = """
WITH o AS (
  SELECT e.sale_id, min(e.received_at) AS first_at,
         min(e.received_at) FILTER (WHERE e.status = 'ready') AS ready_at,
         min(e.received_at) FILTER (WHERE e.status = 'completed') AS done_at
  FROM order_events e WHERE e.received_at IS NOT NULL AND (e.status IS NOT NULL OR e.preparation_status IS NOT NULL)
  GROUP BY e.sale_id)
SELECT CAST(timezone('UTC', o.first_at) AS DATE) AS day, t.branch_id, count(*) AS orders,
       count(o.ready_at) AS ready_orders,
       avg((epoch_us(o.ready_at) - epoch_us(o.first_at)) / 60000000.0) AS avg_minutes_to_ready,
       count(o.done_at) AS completed_orders,
       avg((epoch_us(o.done_at) - epoch_us(o.first_at)) / 60000000.0) AS avg_minutes_to_complete
FROM o JOIN tickets t ON t.id = o.sale_id
GROUP BY ALL
"""
