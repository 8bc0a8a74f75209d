"""Deterministic pseudo-random numbers from md5, equal across engines and partitionings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_u32(*cols) -> Column:
    """First 8 hex digits of md5 over the '|'-joined text of ``cols``, as a long in [0, 2^32)."""
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit("")) for c in cols]
    return F.conv(F.substring(F.md5(F.concat_ws("|", *parts)), 1, 8), 16, 10).cast("long")


def md5_unit(*cols) -> Column:
    """Uniform double in [0, 1) from md5."""
    return md5_u32(*cols) / F.lit(4294967296.0)


def md5_prefix_decimal(c) -> Column:
    """First 15 hex digits of md5 as decimal(38,0), for order-free sums."""
    c = F.col(c) if isinstance(c, str) else c
    return F.conv(F.substring(F.md5(c), 1, 15), 16, 10).cast("decimal(38,0)")
