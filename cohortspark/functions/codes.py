"""Hierarchical event codes: levels are separated by '//' (a single '/' is text)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEP = "//"


def code_levels(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.split(c, SEP)


def truncate_code(c, levels) -> Column:
    """First ``levels`` levels of a code; shorter codes are unchanged."""
    levels = F.lit(levels) if isinstance(levels, int) else levels
    return F.array_join(F.slice(code_levels(c), 1, levels), SEP)


def feature_of(code, is_numeric) -> Column:
    """Numeric codes keep two levels, all others three."""
    is_numeric = F.col(is_numeric) if isinstance(is_numeric, str) else is_numeric
    return truncate_code(code, F.when(is_numeric, F.lit(2)).otherwise(F.lit(3)))


def parent_codes(c) -> Column:
    """Proper prefixes of a code, shortest first; empty for one-level codes."""
    lv = code_levels(c)
    n = F.size(lv)
    return F.when(
        n <= 1, F.array().cast("array<string>")
    ).otherwise(
        F.transform(F.sequence(F.lit(1), n - 1), lambda k: F.array_join(F.slice(lv, 1, k), SEP))
    )
