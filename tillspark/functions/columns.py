"""Column expressions for the shop's business rules.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "BOOKED_STATUSES", "OPEN_STATUSES", "REVERSED_STATUSES", "DEFAULT_LOW_STOCK", "MICROS_PER_DAY",
    "is_booked", "is_open", "counts_as_revenue", "POLICIES", "is_blank", "utc_date", "month_start", "period_start", "zero_if_null",
    "zero_if_missing", "effective_threshold", "stock_status", "parse_rate", "iso_utc", "money2",
    "user_or_system", "period_bounds",
]

# Sale statuses that count as revenue: a NULL status (never set) counts too.
BOOKED_STATUSES = ("completed", "pending", "preparing", "ready")
# Order statuses still on the order board; a NULL status is open as well.
OPEN_STATUSES = ("pending", "preparing", "ready")
# Statuses written by a reversal.
REVERSED_STATUSES = ("voided", "refunded")
# Low-stock threshold used when a product's own is NULL or 0.
DEFAULT_LOW_STOCK = 5
MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_booked(status="status") -> Column:
    """Revenue rule: status NULL or exactly one of the booked statuses."""
    s = _col(status)
    return s.isNull() | s.isin(*BOOKED_STATUSES)


# Revenue policies: "booked" counts every sale not reversed (open orders too);
# "completed" counts completed sales only.
POLICIES = ("booked", "completed")


def counts_as_revenue(policy: str = "booked", status="status") -> Column:
    """Whether a sale's total counts as revenue under ``policy``."""
    if policy == "booked":
        return is_booked(status)
    if policy == "completed":
        return F.coalesce(_col(status) == "completed", F.lit(False))
    raise ValueError(f"unknown revenue policy {policy!r}; use one of {POLICIES}")


def is_open(status="status") -> Column:
    s = _col(status)
    return s.isNull() | s.isin(*OPEN_STATUSES)


def is_blank(c) -> Column:
    """NULL or only white space."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")


def utc_date(ts="timestamp") -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def month_start(ts="timestamp") -> Column:
    """First day of the UTC month of a timestamp; NULL for a NULL timestamp."""
    return F.trunc(utc_date(ts), "month")


def period_start(ts="timestamp", grain: str = "month") -> Column:
    """First day of the UTC day, month or year holding ``ts``; unknown grains mean day."""
    day = utc_date(ts)
    if grain == "month":
        return F.trunc(day, "month")
    if grain == "year":
        return F.trunc(day, "year")
    return day


def period_bounds(grain: str, anchor: str) -> tuple[dt.datetime, dt.datetime, dt.date]:
    """Half-open UTC bounds of the period at ``grain`` holding ``anchor``.

    ``anchor`` is ``YYYY``, ``YYYY-MM`` or ``YYYY-MM-DD``; missing parts are 1.
    Returns (low, high, period start date).
    """
    parts = [int(p) for p in anchor.strip().split("-")]
    year, month, day = (parts + [1, 1])[:3]
    if grain == "year":
        start = dt.date(year, 1, 1)
        end = dt.date(year + 1, 1, 1)
    elif grain == "month":
        start = dt.date(year, month, 1)
        end = dt.date(year + (month == 12), month % 12 + 1, 1)
    else:
        start = dt.date(year, month, day)
        end = start + dt.timedelta(days=1)
    utc = dt.timezone.utc
    low = dt.datetime(start.year, start.month, start.day, tzinfo=utc)
    high = dt.datetime(end.year, end.month, end.day, tzinfo=utc)
    return low, high, start


def zero_if_null(c) -> Column:
    """Money rule for totals: NULL counts as 0."""
    return F.coalesce(_col(c), F.lit(0.0))


def zero_if_missing(c) -> Column:
    """Stock and valuation rule: NULL, NaN and 0 all count as 0."""
    return F.nanvl(F.coalesce(_col(c).cast("double"), F.lit(0.0)), F.lit(0.0))


def effective_threshold(c="low_stock_threshold") -> Column:
    """A NULL or 0 low-stock threshold means the default of 5."""
    c = _col(c)
    return F.when(c.isNull() | (c == 0), F.lit(DEFAULT_LOW_STOCK)).otherwise(c).cast("long")


def stock_status(stock="stock", threshold="low_stock_threshold") -> Column:
    """out at stock NULL or at most 0, low at most the threshold, else normal."""
    s = _col(stock)
    return (F.when(s.isNull() | (s <= 0), F.lit("out"))
            .when(s <= effective_threshold(threshold), F.lit("low"))
            .otherwise(F.lit("normal")))


def parse_rate(text) -> Column:
    """A percentage stored as text: trimmed and read as a finite number, else NULL.

    ``''`` and unreadable text such as ``'abc'`` or ``'n/a'`` give NULL, so the
    caller can fall back to the shop default; ``'0'`` gives 0.
    """
    value = F.trim(_col(text)).try_cast("double")
    finite = ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(value.isNotNull() & finite, value)


def iso_utc(ts) -> Column:
    """ISO text ``YYYY-MM-DDTHH:MM:SS.mmmZ`` with milliseconds truncated (UTC session)."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def money2(c) -> Column:
    """Money to 2 decimals, NULL as 0, an exact half cent rounded away from zero.

    ``round`` on a double works on the value's shortest decimal form and rounds
    half up, which is the display rule of the tills.
    """
    return F.round(zero_if_null(c), 2).try_cast("decimal(18,2)")


def user_or_system(c="username") -> Column:
    """The acting user, or System when the user is NULL or blank."""
    return F.when(is_blank(c), F.lit("System")).otherwise(_col(c))
