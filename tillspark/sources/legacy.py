"""Bringing rows written by older till versions up to the current schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillspark.sources.tables import SCHEMAS

# Older tickets stored only the total; the tax then included was the shop's
# 12 percent, so the subtotal is recovered as total / 1.12.
LEGACY_TAX_FACTOR = 1.12

# Values for columns an older table version does not have.
COLUMN_DEFAULTS = {
    "branches": {"tax_rate": "", "vat_id": "", "logo_url": ""},
    "staff": {"role": "cashier"},
    "products": {"cost_price": 0.0, "stock": 0, "low_stock_threshold": 5},
    "tickets": {"discount": 0.0, "payment_method": "cash", "status": "completed", "preparation_status": "pending"},
    "ticket_lines": {"cost_price_at_sale": 0.0},
}


def add_missing_columns(df: DataFrame, name: str) -> DataFrame:
    """Add every column of the current schema that ``df`` lacks, with its default (else NULL)."""
    defaults = COLUMN_DEFAULTS.get(name, {})
    present = set(df.columns)
    cols = []
    for field in SCHEMAS[name].fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def upgrade_legacy_tickets(tickets: DataFrame) -> DataFrame:
    """Fill what older tickets lack: subtotal and tax from the total, discount 0, preparation pending.

    Only tickets with both subtotal and tax NULL and a total get the split;
    ``legacy`` marks them. Status is left as stored, NULL included.
    """
    tickets = add_missing_columns(tickets, "tickets") if set(SCHEMAS["tickets"].names) - set(tickets.columns) else tickets
    legacy = F.col("subtotal").isNull() & F.col("tax").isNull() & F.col("total").isNotNull()
    subtotal = F.col("total") / F.lit(LEGACY_TAX_FACTOR)
    filled = {
        "subtotal": F.when(legacy, subtotal).otherwise(F.col("subtotal")),
        "tax": F.when(legacy, F.col("total") - subtotal).otherwise(F.col("tax")),
        "discount": F.coalesce("discount", F.lit(0.0)),
        "preparation_status": F.coalesce("preparation_status", F.lit("pending")),
    }
    return tickets.withColumn("legacy", legacy).withColumns(filled)


def upgrade_legacy_lines(lines: DataFrame) -> DataFrame:
    """Lines written before costs were frozen get cost 0, so profit equals revenue on them."""
    missing = F.col("cost_price_at_sale").isNull()
    return lines.withColumns({"cost_price_at_sale": F.coalesce("cost_price_at_sale", F.lit(0.0)),
                              "filled": missing})


UPGRADE_LEGACY_TICKETS_SQL = """
SELECT id,
       CASE WHEN subtotal IS NULL AND tax IS NULL AND total IS NOT NULL THEN total / 1.12 ELSE subtotal END AS subtotal,
       CASE WHEN subtotal IS NULL AND tax IS NULL AND total IS NOT NULL THEN total - total / 1.12 ELSE tax END AS tax,
       coalesce(discount, 0.0) AS discount, total, coalesce(preparation_status, 'pending') AS preparation_status,
       status, (subtotal IS NULL AND tax IS NULL AND total IS NOT NULL) AS legacy
FROM tickets
"""

UPGRADE_LEGACY_LINES_SQL = """
SELECT id, coalesce(cost_price_at_sale, 0.0) AS cost_price_at_sale, cost_price_at_sale IS NULL AS filled
FROM ticket_lines
"""
