"""Time expressions that never depend on the session time zone.

Raw site times are UTC instants (Spark ``timestamp``). Clinical logic runs on the
site's wall clock as ``timestamp_ntz``. Going through epoch microseconds and
zone-free arithmetic keeps results identical whatever
``spark.sql.session.timeZone`` is.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SITE_ZONE = "America/Chicago"  # US/Central

US_PER_SECOND = 1_000_000
US_PER_HOUR = 3_600 * US_PER_SECOND
US_PER_DAY = 24 * US_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def instant_micros(c) -> Column:
    """Epoch microseconds of a UTC instant (``timestamp``)."""
    return F.unix_micros(_col(c))


def utc_wall_clock(c) -> Column:
    """The UTC wall clock of an instant, as ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", instant_micros(c), epoch_ntz())


def to_site_time(c, zone: str = SITE_ZONE) -> Column:
    """Wall-clock time at ``zone`` of a UTC instant, zone dropped.

    In the hour repeated when daylight time ends two instants share one result;
    the skipped spring hour never occurs.
    """
    # convert_timezone looks both zones up by name for every row, which takes several times as long
    return utc_wall_clock(F.from_utc_timestamp(_col(c), zone))


def ntz_micros(c) -> Column:
    """Microseconds of a ``timestamp_ntz`` since 1970-01-01 00:00 on the same clock."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), _col(c))


def ntz_from_micros(c) -> Column:
    return F.timestamp_add("MICROSECOND", _col(c), epoch_ntz())


def floor_div(x, d: int) -> Column:
    """Integer floor division for longs, exact for negatives too."""
    x = _col(x)
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("long")


def ceil_div(x, d: int) -> Column:
    return -floor_div(-_col(x), d)
