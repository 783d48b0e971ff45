"""Staff, shop settings, per-viewer report scope and receipts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillspark.functions.columns import is_booked, parse_rate, period_start, user_or_system, zero_if_null
from tillspark.functions.distributed import look_up

# Settings keys a shop can hold, in the order the settings screen shows them.
KNOWN_SETTINGS = ("company_name", "tax_rate", "currency", "address", "contact", "vat_id", "timezone")
# Currency symbol used when the shop has none set.
DEFAULT_CURRENCY = "₱"


def staff_directory(staff: DataFrame, branches: DataFrame) -> DataFrame:
    """Staff with branch name; a dangling branch shows as Unknown Branch. No password data."""
    br = branches.select(F.col("id").alias("branch_id"), F.col("name").alias("_name"), F.lit(True).alias("_hit"))
    name = (F.when(F.col("branch_id").isNull(), F.lit(None).cast("string"))
            .when(F.col("_hit").isNull(), F.lit("Unknown Branch")).otherwise(F.col("_name")))
    return (staff.join(br, "branch_id", "left")
            .select("id", "username", "role", "branch_id", name.alias("branch_name"), "created_at"))


def settings_snapshot(settings: DataFrame, keys=KNOWN_SETTINGS) -> DataFrame:
    """Key-value settings as exactly one row with a column per known key."""
    return settings.agg(*[F.max(F.when(F.col("key") == k, F.col("value"))).alias(k) for k in keys])


def settings_value(settings: DataFrame) -> Column:
    """All settings as one map-valued scalar subquery.

    Project it once into a column (``df.withColumn("_shop", settings_value(s))``)
    and read keys from that column, so the query runs one subquery; a missing
    key gives NULL. A key stored twice keeps its largest value.
    """
    per_key = settings.where(F.col("key").isNotNull()).groupBy("key").agg(F.max("value").alias("value"))
    return per_key.agg(F.map_from_entries(F.collect_list(F.struct("key", "value")))).scalar()


# Which roles a screen pins to their home branch; None pins every role.
PINNED_ROLES = {"reports": ("cashier",), "orders": ("cashier", "kds"), "kitchen": None}


def sales_for_viewers(staff: DataFrame, tickets: DataFrame, view: str = "reports") -> DataFrame:
    """Tickets and booked revenue each staff user sees on a screen.

    On the sales report a cashier with a home branch sees that branch's
    tickets; on the order list cashiers and kitchen staff are pinned; on the
    kitchen board anyone with a home branch is. Everyone else sees all
    tickets. Tickets are aggregated per branch once; each user then picks
    either their branch's row or the all-branches row by an equi-join on
    (scope, branch), so no user is paired with individual tickets.
    """
    per_branch = (tickets.groupBy("branch_id")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.sum(F.when(is_booked(), zero_if_null("total")).otherwise(0.0)).alias("booked")))
    scoped = per_branch.where(F.col("branch_id").isNotNull()).select(
        F.lit("branch").alias("_scope"), F.col("branch_id").alias("_bid"), "n", "booked")
    everything = per_branch.agg(F.sum("n").alias("n"), F.sum("booked").alias("booked")).select(
        F.lit("all").alias("_scope"), F.lit(0).cast("long").alias("_bid"), "n", "booked")
    views = scoped.unionByName(everything)
    roles = PINNED_ROLES[view]
    pinned = F.col("branch_id").isNotNull()
    if roles is not None:
        pinned = pinned & F.coalesce(F.col("role").isin(*roles), F.lit(False))
    users = staff.select(F.col("id").alias("user_id"), "username",
                         F.when(pinned, F.lit("branch")).otherwise(F.lit("all")).alias("_scope"),
                         F.when(pinned, F.col("branch_id")).otherwise(F.lit(0).cast("long")).alias("_bid"))
    return (users.join(views, ["_scope", "_bid"], "left")
            .select("user_id", "username",
                    F.coalesce("n", F.lit(0)).cast("long").alias("visible_tickets"),
                    F.coalesce("booked", F.lit(0.0)).alias("visible_booked_total")))


def _present(c: Column) -> Column:
    """The value unless NULL or empty text."""
    return F.when(c.isNotNull() & (c != ""), c)


def build_receipts(tickets: DataFrame, lines: DataFrame, branches: DataFrame, settings: DataFrame,
                   shoppers: DataFrame) -> DataFrame:
    """Receipt content per ticket: store identity, tax rate, currency, customer, totals, tender."""
    br = branches.select(F.col("id").alias("branch_id"), F.col("name").alias("_b_name"),
                         F.col("address").alias("_b_address"), F.col("contact").alias("_b_contact"),
                         F.col("vat_id").alias("_b_vat"), F.col("tax_rate").alias("_b_rate"))
    cust = shoppers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"))
    counts = lines.groupBy(F.col("sale_id").alias("id")).agg(F.count(F.lit(1)).alias("line_count"))
    out = (look_up(tickets, cust, "customer_id").join(br, "branch_id", "left")
           .join(counts, "id", "left").withColumn("_shop", settings_value(settings)))
    shop = F.col("_shop")
    discount = F.col("discount")
    return out.select(
        F.col("id").alias("sale_id"),
        F.coalesce(_present(F.col("_b_name")), shop["company_name"]).alias("store_name"),
        F.coalesce(_present(F.col("_b_address")), shop["address"]).alias("store_address"),
        F.coalesce(_present(F.col("_b_contact")), shop["contact"]).alias("store_contact"),
        F.coalesce(_present(F.col("_b_vat")), _present(shop["vat_id"])).alias("vat_id"),
        F.coalesce(parse_rate("_b_rate"), parse_rate(shop["tax_rate"]), F.lit(0.0)).alias("tax_rate"),
        F.coalesce(_present(shop["currency"]), F.lit(DEFAULT_CURRENCY)).alias("currency"),
        "customer_name",
        zero_if_null("subtotal").alias("subtotal"), zero_if_null("tax").alias("tax"),
        F.when(discount > 0, discount).alias("discount"),
        zero_if_null("total").alias("total"),
        F.upper("payment_method").alias("tender"),
        F.coalesce("line_count", F.lit(0)).alias("line_count"))


def itemised_receipts(receipts: DataFrame, tickets: DataFrame, lines: DataFrame, products: DataFrame,
                      shoppers: DataFrame) -> DataFrame:
    """Receipts (of :func:`build_receipts`) with every item sold and the customer's contact details.

    Lines of unknown products are left out. A customer without a name shows no details.
    """
    names = products.select(F.col("id").alias("item_id"), "name")
    amount = F.coalesce("quantity", F.lit(0)) * zero_if_null("price_at_sale")
    line = F.struct(F.col("id").alias("line_id"), "name", "quantity", amount.alias("amount"))
    per_sale = lines.join(names, "item_id").groupBy("sale_id").agg(F.array_sort(F.collect_list(line)).alias("lines"))
    contact = shoppers.where(_present(F.col("name")).isNotNull()).select(
        F.col("id").alias("customer_id"), F.col("name").alias("customer_name"),
        _present(F.col("phone")).alias("customer_phone"), _present(F.col("address")).alias("customer_address"))
    # Walk-in sales stay out of the join.
    sold_to = (tickets.where(F.col("customer_id").isNotNull()).select(F.col("id").alias("sale_id"), "customer_id")
               .join(contact, "customer_id").drop("customer_id"))
    return (receipts.drop("customer_name").join(sold_to, "sale_id", "left").join(per_sale, "sale_id", "left")
            .withColumn("lines", F.coalesce("lines", F.array().cast(per_sale.schema["lines"].dataType))))


STAFF_DIRECTORY_SQL = """
SELECT s.id, s.username, s.role, s.branch_id,
       CASE WHEN s.branch_id IS NULL THEN NULL WHEN b.id IS NULL THEN 'Unknown Branch' ELSE b.name END AS branch_name,
       s.created_at
FROM staff s LEFT JOIN branches b ON b.id = s.branch_id
"""

SETTINGS_SNAPSHOT_SQL = """
SELECT max(value) FILTER (WHERE key = 'company_name') AS company_name,
       max(value) FILTER (WHERE key = 'tax_rate') AS tax_rate,
       max(value) FILTER (WHERE key = 'currency') AS currency,
       max(value) FILTER (WHERE key = 'address') AS address,
       max(value) FILTER (WHERE key = 'contact') AS contact,
       max(value) FILTER (WHERE key = 'vat_id') AS vat_id,
       max(value) FILTER (WHERE key = 'timezone') AS timezone
FROM shop_settings
"""

SALES_FOR_VIEWERS_SQL = """
SELECT s.id AS user_id, s.username,
       count(t.id) AS visible_tickets,
       coalesce(sum(CASE WHEN t.status IS NULL OR t.status IN ('completed', 'pending', 'preparing', 'ready')
                         THEN coalesce(t.total, 0.0) ELSE 0.0 END), 0.0) AS visible_booked_total
FROM staff s LEFT JOIN tickets t
  ON (s.role = 'cashier' AND s.branch_id IS NOT NULL AND t.branch_id = s.branch_id)
  OR NOT (s.role = 'cashier' AND s.branch_id IS NOT NULL) OR s.role IS NULL
GROUP BY s.id, s.username
"""

_RATE = ("CASE WHEN isfinite(TRY_CAST(trim({c}) AS DOUBLE)) THEN TRY_CAST(trim({c}) AS DOUBLE) END")

BUILD_RECEIPTS_SQL = f"""
WITH cfg AS ({SETTINGS_SNAPSHOT_SQL})
SELECT t.id AS sale_id,
       coalesce(nullif(b.name, ''), cfg.company_name) AS store_name,
       coalesce(nullif(b.address, ''), cfg.address) AS store_address,
       coalesce(nullif(b.contact, ''), cfg.contact) AS store_contact,
       coalesce(nullif(b.vat_id, ''), nullif(cfg.vat_id, '')) AS vat_id,
       coalesce({_RATE.format(c='b.tax_rate')}, {_RATE.format(c='cfg.tax_rate')}, 0.0) AS tax_rate,
       coalesce(nullif(cfg.currency, ''), '₱') AS currency,
       s.name AS customer_name,
       coalesce(t.subtotal, 0.0) AS subtotal, coalesce(t.tax, 0.0) AS tax,
       CASE WHEN t.discount > 0 THEN t.discount END AS discount,
       coalesce(t.total, 0.0) AS total, upper(t.payment_method) AS tender,
       coalesce(l.n, 0) AS line_count
FROM tickets t CROSS JOIN cfg
LEFT JOIN branches b ON b.id = t.branch_id
LEFT JOIN shoppers s ON s.id = t.customer_id
LEFT JOIN (SELECT sale_id, count(*) AS n FROM ticket_lines GROUP BY sale_id) l ON l.sale_id = t.id
"""


def staff_activity(tickets: DataFrame, logs: DataFrame, adjustments: DataFrame, grain: str = "month") -> DataFrame:
    """Per staff username and period: sales completed, their booked total, reversals,
    status updates and stock adjustments.

    The three sources are tagged and unioned, then aggregated once, so the
    whole report costs one shuffle; a missing user counts as System. A sale
    whose status was never set counts as completed.
    """
    sales = tickets.where(F.col("timestamp").isNotNull()).select(
        user_or_system("completed_by").alias("username"), period_start("timestamp", grain).alias("period_start"),
        F.when(F.coalesce("status", F.lit("completed")) == "completed", 1).otherwise(0).alias("sales_count"), F.when(is_booked(), zero_if_null("total")).otherwise(0.0).alias("booked_total"),
        F.lit(0).alias("reversals"), F.lit(0).alias("status_updates"), F.lit(0).alias("stock_adjustments"))
    logged = logs.where(F.col("timestamp").isNotNull() & F.col("action").isin("REFUND", "VOID", "UPDATE_STATUS")).select(
        user_or_system("username").alias("username"), period_start("timestamp", grain).alias("period_start"),
        F.lit(0).alias("sales_count"), F.lit(0.0).alias("booked_total"),
        F.when(F.col("action").isin("REFUND", "VOID"), 1).otherwise(0).alias("reversals"),
        F.when(F.col("action") == "UPDATE_STATUS", 1).otherwise(0).alias("status_updates"),
        F.lit(0).alias("stock_adjustments"))
    moved = adjustments.where(F.col("timestamp").isNotNull()).select(
        user_or_system("username").alias("username"), period_start("timestamp", grain).alias("period_start"),
        F.lit(0).alias("sales_count"), F.lit(0.0).alias("booked_total"), F.lit(0).alias("reversals"),
        F.lit(0).alias("status_updates"), F.lit(1).alias("stock_adjustments"))
    return (sales.unionByName(logged).unionByName(moved).groupBy("username", "period_start")
            .agg(F.sum("sales_count").cast("long").alias("sales_count"), F.sum("booked_total").alias("booked_total"),
                 F.sum("reversals").cast("long").alias("reversals"),
                 F.sum("status_updates").cast("long").alias("status_updates"),
                 F.sum("stock_adjustments").cast("long").alias("stock_adjustments")))


_USER = "CASE WHEN {c} IS NULL OR trim({c}) = '' THEN 'System' ELSE {c} END"
_MONTH_OF = "CAST(date_trunc('month', timezone('UTC', {c})) AS DATE)"

STAFF_ACTIVITY_SQL = f"""
SELECT username, period_start, CAST(sum(s) AS BIGINT) AS sales_count, sum(b) AS booked_total,
       CAST(sum(r) AS BIGINT) AS reversals, CAST(sum(u) AS BIGINT) AS status_updates,
       CAST(sum(a) AS BIGINT) AS stock_adjustments
FROM (
  SELECT {_USER.format(c='completed_by')} AS username, {_MONTH_OF.format(c='"timestamp"')} AS period_start,
         CASE WHEN coalesce(status, 'completed') = 'completed' THEN 1 ELSE 0 END AS s,
         CASE WHEN status IS NULL OR status IN ('completed', 'pending', 'preparing', 'ready')
              THEN coalesce(total, 0.0) ELSE 0.0 END AS b, 0 AS r, 0 AS u, 0 AS a
  FROM tickets WHERE "timestamp" IS NOT NULL
  UNION ALL
  SELECT {_USER.format(c='username')}, {_MONTH_OF.format(c='"timestamp"')}, 0, 0.0,
         CASE WHEN action IN ('REFUND', 'VOID') THEN 1 ELSE 0 END, CASE WHEN action = 'UPDATE_STATUS' THEN 1 ELSE 0 END, 0
  FROM edit_logs WHERE "timestamp" IS NOT NULL AND action IN ('REFUND', 'VOID', 'UPDATE_STATUS')
  UNION ALL
  SELECT {_USER.format(c='username')}, {_MONTH_OF.format(c='"timestamp"')}, 0, 0.0, 0, 0, 1
  FROM stock_adjustments WHERE "timestamp" IS NOT NULL)
GROUP BY username, period_start
"""

ITEMISED_RECEIPTS_SQL = """
WITH items AS (
  SELECT l.sale_id, list({'line_id': l.id, 'name': p.name, 'quantity': l.quantity,
                          'amount': coalesce(l.quantity, 0) * coalesce(l.price_at_sale, 0)} ORDER BY l.id) AS lines
  FROM ticket_lines l JOIN products p ON p.id = l.item_id GROUP BY l.sale_id
)
SELECT t.id AS sale_id, s.name AS customer_name, nullif(s.phone, '') AS customer_phone,
       nullif(s.address, '') AS customer_address, coalesce(i.lines, []) AS lines
FROM tickets t LEFT JOIN shoppers s ON s.id = t.customer_id AND s.name <> '' LEFT JOIN items i ON i.sale_id = t.id
"""
