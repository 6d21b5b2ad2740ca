"""Usability of segment values under the three placeholder profiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weekscope.config import BASE_PLACEHOLDERS, SIGNAL_PLACEHOLDER_SUBSTRINGS, SIGNAL_PLACEHOLDERS


def usable_completeness(c: Column) -> Column:
    """Completeness profile: NULL or a placeholder after trimming spaces is unusable."""
    return F.coalesce(~F.trim(c).isin(BASE_PLACEHOLDERS), F.lit(False))


def usable_products(c: Column) -> Column:
    """Product profile: NULL or exactly a placeholder (no trimming) is unusable."""
    return F.coalesce(~c.isin(BASE_PLACEHOLDERS), F.lit(False))


def usable_signals(c: Column) -> Column:
    """Signal profile: also drops empty channels and anything containing an obfuscation marker."""
    contains_marker = F.lit(False)
    for marker in SIGNAL_PLACEHOLDER_SUBSTRINGS:
        contains_marker = contains_marker | F.contains(c, F.lit(marker))
    return F.coalesce(~c.isin(SIGNAL_PLACEHOLDERS) & ~contains_marker, F.lit(False))


def unusable_completeness(c: Column) -> Column:
    return ~usable_completeness(c)
