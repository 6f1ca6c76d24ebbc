"""Calendar arithmetic on ``timestamp_ntz`` values. Results are independent of the session time zone."""

from __future__ import annotations

import re
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import datediff, expr, lit, months_between, sequence, trunc

from tallymill.functions.values import ColumnOrName, column

GRAINS = ("day", "week", "month")


def period_start(timestamp: ColumnOrName, grain: str) -> Column:
    """Truncate ``timestamp`` to the start date of its day, week (Monday) or month."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    day = column(timestamp).cast("date")
    return day if grain == "day" else trunc(day, grain)


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    return period_start(timestamp, "month")


def periods_between(
    start: ColumnOrName, end: ColumnOrName, grain: str = "month"
) -> Column:
    """Count the period boundaries crossed: 31 January to 1 February is one month."""
    start_period = period_start(start, grain)
    end_period = period_start(end, grain)
    if grain == "month":
        return months_between(end_period, start_period).cast("int")
    return (datediff(end_period, start_period) / (7 if grain == "week" else 1)).cast(
        "int"
    )


def period_range(start: ColumnOrName, end: ColumnOrName, grain: str) -> Column:
    """Return the first date of each period from the one containing ``start`` to the one containing ``end``."""
    return sequence(
        period_start(start, grain),
        period_start(end, grain),
        expr(f"interval 1 {grain}"),
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds with microsecond precision."""
    return (column(end) - column(start)).cast("decimal(18,6)")


def moment(value: date | datetime | str) -> Column:
    """Build a ``timestamp_ntz`` literal from a date, datetime or ISO string."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    return lit(value.isoformat()).cast("timestamp_ntz")


def within_months(
    timestamp: ColumnOrName, first_month: date, last_month: date
) -> Column:
    """Build a filter from the start of ``first_month`` to the end of ``last_month``. Supports predicate pushdown."""
    return (column(timestamp) >= moment(first_month)) & (
        column(timestamp) < moment(next_month(last_month))
    )


def parse_month(text: str) -> date:
    """Parse a ``YYYY-MM`` string into the first day of that month."""
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", text):
        raise ValueError(f"a month is written as YYYY-MM, not {text!r}")
    return date.fromisoformat(f"{text}-01")


def next_month(month: date) -> date:
    return date(month.year + month.month // 12, month.month % 12 + 1, 1)
