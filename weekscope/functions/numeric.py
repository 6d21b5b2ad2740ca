"""Arithmetic helpers: safe percentage changes, rounding and exact money sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed as a decimal so that the result does not depend on the order of a shuffle.
MONEY_SUM_TYPE = "decimal(38,9)"


def pct_change(cur: Column, prev: Column) -> Column:
    """``(cur - prev) / prev * 100``; NULL when either side is NULL or ``prev`` is 0."""
    return F.when(prev != 0, (cur - prev) / prev * 100.0)


def ratio(num: Column, den: Column, mult: float = 1.0) -> Column:
    """``num / den * mult`` as a double, NULL unless the denominator is positive."""
    return F.when(den > 0, num.cast("double") / den.cast("double") * mult)


def signed_1dp(c: Column) -> Column:
    """A number as signed text with one decimal, such as ``+12.5`` or ``-3.0``."""
    return F.format_string("%+.1f", F.round(c, 1))
