"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

Durations use direct timestamp subtraction. ``timestamp_diff`` and ``unix_micros`` would convert
through the session time zone and shift timestamps that fall in a daylight-saving gap.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.functions import ColumnOrName, to_column

EPOCH = datetime(1970, 1, 1)


def timestamp_literal(moment: datetime) -> Column:
    """Return the wall-clock time as a ``TIMESTAMP_NTZ`` literal, with no time zone conversion."""
    return F.expr(f"TIMESTAMP_NTZ '{moment.replace(tzinfo=None).isoformat()}'")


def whole_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count elapsed 24-hour periods (not calendar days), truncated toward zero: -36 hours is -1."""
    return F.extract(F.lit("DAY"), to_column(end) - to_column(start))


def floor_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count elapsed 24-hour periods, rounded down: -36 hours is -2."""
    days = whole_days(start, end)
    is_rounded_up = to_column(end) - to_column(start) < F.make_dt_interval(days)
    return days - is_rounded_up.cast("int")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed seconds as a decimal with microsecond precision."""
    return (to_column(end) - to_column(start)).cast("decimal(18,6)")


def epoch_seconds(moment: ColumnOrName) -> Column:
    """Return seconds since 1970-01-01 as a decimal with microsecond precision."""
    return seconds_between(timestamp_literal(EPOCH), moment)


def month_start(moment: ColumnOrName) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(to_column(moment).cast("date"), "month")


def month_number(moment: ColumnOrName) -> Column:
    """Return calendar months since January 1970, so that months can be compared and subtracted."""
    return (F.year(moment) - EPOCH.year) * 12 + F.month(moment) - 1


def month_from_number(month_index: ColumnOrName) -> Column:
    """Convert a :func:`month_number` value to the first day of that month."""
    return F.add_months(F.expr("DATE '1970-01-01'"), to_column(month_index))
