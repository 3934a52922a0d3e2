"""Day arithmetic between local (zone-less) instants, and cursor windows.

Differences are taken in microseconds of wall-clock time: the day number of
the date part plus the time of day, both read field by field.  No time zone
is involved, so the session zone and daylight-saving changes cannot shift a
result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

MICROS_PER_DAY = 86_400_000_000


def local_micros(instant: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a local instant's wall-clock time."""
    instant = F.col(instant) if isinstance(instant, str) else instant
    days = F.unix_date(instant.cast("date")).cast("long")
    seconds = F.extract(F.lit("SECOND"), instant)
    return (days * F.lit(MICROS_PER_DAY)
            + F.hour(instant).cast("long") * F.lit(3_600_000_000)
            + F.minute(instant).cast("long") * F.lit(60_000_000)
            + (seconds * F.lit(1_000_000)).cast("long"))


def fractional_day_diff(start: Column | str, end: Column | str) -> Column:
    """Signed fractional days from ``start`` to ``end``; null if either is null."""
    micros = local_micros(end) - local_micros(start)
    return micros.cast("double") / F.lit(float(MICROS_PER_DAY))


def round_days(days: Column) -> Column:
    """Round to whole days, exact halves away from zero (HALF_UP), as bigint."""
    return F.round(days, 0).cast("bigint")


def inclusive_day_count(days: Column) -> Column:
    """Rounded day count plus one, so an instant on the start day counts as day 1."""
    return round_days(days) + F.lit(1)


def year_before(as_of: dt.datetime) -> dt.datetime:
    """The same instant one calendar year earlier; 29 February steps to 28 February."""
    try:
        return as_of.replace(year=as_of.year - 1)
    except ValueError:
        return as_of.replace(year=as_of.year - 1, day=28)


def trailing_year_window(as_of: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """[as_of minus one calendar year, as_of): the calendar year ending at ``as_of``."""
    return year_before(as_of), as_of


def typed_lit(value, data_type: DataType | str) -> Column:
    """A literal of the column's own type, so comparisons need no cast of the
    column and stay pushable to the scan.

    Python datetimes are passed as text and parsed by Spark, so a naive instant
    means the same wall-clock time whatever the Python process's zone; for a
    zoned column (arrival times) a naive instant is taken as UTC.
    """
    type_name = data_type if isinstance(data_type, str) else data_type.simpleString()
    if isinstance(value, dt.datetime):
        zoned = type_name == "timestamp"
        if zoned and value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        elif not zoned and value.tzinfo is not None:
            value = value.replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast(type_name)


def in_window(df: DataFrame, cursor: str, start=None, end=None) -> Column:
    """``start <= cursor < end`` over ``df``'s column; a None bound is open."""
    data_type = df.schema[cursor].dataType
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(cursor) >= typed_lit(start, data_type))
    if end is not None:
        cond = cond & (F.col(cursor) < typed_lit(end, data_type))
    return cond
