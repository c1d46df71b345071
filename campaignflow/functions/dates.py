"""Date expressions: archive name dates, business weeks and whole-day windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Archive names end in the archive Sunday written day, month, two-digit year.
ARCHIVE_DATE_FORMAT = "ddMMyy"


def archive_suffix(day: Column) -> Column:
    """A date as the six-character ``ddMMyy`` suffix used in archive names."""
    return F.date_format(day, ARCHIVE_DATE_FORMAT)


def parse_archive_suffix(text: Column) -> Column:
    """Six characters ``ddMMyy`` read as a date in 20yy; NULL when they are not a valid date."""
    return F.when(F.length(text) == 6, F.try_to_date(text, ARCHIVE_DATE_FORMAT))


def archive_date_from_name(name: Column) -> Column:
    """The archive date carried by the last six characters of an archive name."""
    return parse_archive_suffix(F.substring(name, -6, 6))


def week_end_sunday(day: Column) -> Column:
    """The first Sunday on or after ``day``: the end of its Monday-to-Sunday week."""
    return F.next_day(F.date_sub(day, 1), "Sun")


def ntz_literal(value: dt.datetime | None) -> Column:
    """A wall-clock ``timestamp_ntz`` literal, the same whatever the session time zone."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def day_start(day: dt.date) -> Column:
    """Midnight at the start of ``day`` as a ``timestamp_ntz`` literal."""
    return ntz_literal(dt.datetime.combine(day, dt.time()))


def within_days(ts: Column, first: dt.date, last: dt.date) -> Column:
    """``ts`` falls on a day from ``first`` to ``last``, both counted in full.

    Written as a half-open range on the raw timestamp so the bounds reach the Parquet scan.
    """
    return (ts >= day_start(first)) & (ts < day_start(last + dt.timedelta(days=1)))
