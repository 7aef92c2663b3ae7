"""UTC calendar parts of timestamps, independent of the session time zone.

Timestamps are instants; turning them into dates or text normally uses the
session time zone.  These helpers work on the microseconds since the epoch
instead, so a report gives the same UTC days whatever the session says.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(c) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / _MICROS_PER_DAY).cast("int"))


def utc_month(c) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(c), "month")


def micros_to_hours(c) -> Column:
    return _col(c).cast("double") / 3_600_000_000.0


def utc_label(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, then ``.`` and the fraction of a second
    without trailing zeros when the fraction is not zero."""
    us = F.unix_micros(_col(c))
    day = F.floor(us / _MICROS_PER_DAY)
    in_day = us - day * _MICROS_PER_DAY
    secs = F.floor(in_day / 1_000_000)
    frac = in_day - secs * 1_000_000

    def two(x):
        return F.lpad(x.cast("string"), 2, "0")

    clock = F.concat(
        two(F.floor(secs / 3600)), F.lit(":"), two(F.floor(secs / 60) % 60), F.lit(":"), two(secs % 60)
    )
    fraction = F.when(
        frac != 0, F.concat(F.lit("."), F.regexp_replace(F.lpad(frac.cast("string"), 6, "0"), "0+$", ""))
    ).otherwise(F.lit(""))
    date_text = F.date_from_unix_date(day.cast("int")).cast("string")
    return F.concat(date_text, F.lit(" "), clock, fraction)
