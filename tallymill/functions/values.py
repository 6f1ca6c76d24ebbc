"""The library's conventions for money, ratios and missing labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, try_divide, var_samp

ColumnOrName = Column | str

MONEY = "decimal(22,2)"
UNKNOWN = "unknown"


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide without rounding, returning null if the denominator is zero."""
    return try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def to_money(amount: ColumnOrName) -> Column:
    """Cast an amount to the ``MONEY`` decimal type, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY)


def sum_money(amount: ColumnOrName) -> Column:
    """Return the exact sum of the amounts, or 0 if there are none."""
    return to_money(F.sum(amount))


def coalesce_zero(count: ColumnOrName) -> Column:
    return coalesce(count, lit(0))


def coalesce_unknown(label: ColumnOrName) -> Column:
    return coalesce(label, lit(UNKNOWN))


def group_key(group_cols: Sequence[str]) -> Column:
    """Combine zero or more grouping columns into a single null-safe join key."""
    return struct(lit(0), *group_cols)


def sample_variance(value: ColumnOrName) -> Column:
    """Compute ``var_samp``, returning exactly 0 for constant values.

    Merging partial aggregates introduces rounding error that would otherwise look like real variance.
    """
    return var_samp(value) * (F.min(value) < F.max(value)).cast("int")
