"""Dates, moments and whole numbers as places on one axis, whatever the session's time zone.

A tick is a day for dates, a microsecond for timestamps, and 1 for whole numbers.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    LongType,
    TimestampNTZType,
    TimestampType,
)

from metricloom.functions.columns import quoted

AxisInterval = timedelta | int

MICROSECOND = timedelta(microseconds=1)
_MICROS_PER_SECOND = 10**6


def to_ticks(df: DataFrame, col_name: str) -> Column:
    """Convert a column to ticks since the Unix epoch, or since 0 for integers."""
    column = F.col(quoted(col_name))
    data_type = df.schema[col_name].dataType
    if isinstance(data_type, TimestampNTZType):
        return interval_to_micros(column - _epoch())
    if isinstance(data_type, TimestampType):
        return F.unix_micros(column)
    if isinstance(data_type, DateType):
        return F.unix_date(column).cast("long")
    if isinstance(data_type, IntegralType):
        return column.cast("long")
    raise TypeError(f"{col_name} must hold dates, timestamps or whole numbers")


def from_ticks(df: DataFrame, col_name: str, ticks: Column) -> Column:
    """Convert ticks back to the data type of ``col_name``; the inverse of :func:`to_ticks`."""
    data_type = df.schema[col_name].dataType
    if isinstance(data_type, TimestampNTZType):
        return micros_to_timestamp(ticks)
    if isinstance(data_type, TimestampType):
        return F.timestamp_micros(ticks)
    if isinstance(data_type, DateType):
        return F.date_from_unix_date(ticks.cast("int"))
    return ticks.cast(data_type)


def interval_to_ticks(df: DataFrame, col_name: str, interval: AxisInterval) -> int:
    """Convert ``interval`` to ticks for the data type of ``col_name``, rounding down."""
    data_type = df.schema[col_name].dataType
    if isinstance(interval, timedelta) == isinstance(data_type, IntegralType):
        raise TypeError(f"{interval!r} is no length on the axis of {col_name}")
    if not isinstance(interval, timedelta):
        return interval
    return interval // (
        timedelta(days=1) if isinstance(data_type, DateType) else MICROSECOND
    )


def require_same_axis(*columns: tuple[DataFrame, str]) -> None:
    """Raise ``TypeError`` if the columns' ticks are incompatible, e.g. a date and a timestamp."""
    types = {df.schema[name].dataType for df, name in columns}
    if len({LongType() if isinstance(t, IntegralType) else t for t in types}) > 1:
        raise TypeError(f"cast {[name for _, name in columns]} to one type first")


def micros_to_timestamp(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to ``timestamp_ntz``."""
    return _epoch() + F.lit(MICROSECOND) * micros


def interval_to_micros(interval: Column) -> Column:
    """Convert a timestamp difference to microseconds without losing precision."""
    seconds = interval.cast("long")
    fraction = interval - seconds.cast("interval second")
    return seconds * _MICROS_PER_SECOND + (fraction * _MICROS_PER_SECOND).cast("long")


def elapsed_time(
    start_col: str, end_col: str, unit: timedelta = timedelta(seconds=1)
) -> Column:
    """Return the time between two timestamp columns as a fractional number of ``unit``."""
    return interval_to_micros(F.col(end_col) - F.col(start_col)) / (unit // MICROSECOND)


def floor_to_multiple(ticks: Column, step: int) -> Column:
    """Round ``ticks`` down to the nearest multiple of ``step``."""
    return ticks - F.pmod(ticks, step)


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")
