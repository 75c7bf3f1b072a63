"""Timestamp arithmetic that is independent of the session time zone.

Timestamps are stored as TIMESTAMP_NTZ in UTC. Spark's ``date_trunc``, ``timestampdiff`` and plain casts
convert these values through the session time zone, which shifts them at daylight saving transitions.
These expressions use offsets from the epoch instead.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3600
DAY = 86400


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def time_literal(time: datetime) -> Column:
    """Convert a datetime to a TIMESTAMP_NTZ literal in UTC. Naive datetimes are treated as UTC."""
    utc_time = time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time
    return F.lit(utc_time.isoformat()).cast("timestamp_ntz")


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def to_epoch_micros(time: Column | str) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to microseconds since the epoch."""
    time = F.col(time) if isinstance(time, str) else time
    return F.call_function("div", time - _epoch(), F.expr("INTERVAL '0.000001' SECOND"))


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the epoch to a TIMESTAMP_NTZ in UTC. Inverse of ``to_epoch_micros``."""
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return to_epoch_micros(end) - to_epoch_micros(start)


def time_bucket(time: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of width ``seconds`` that contains ``time``."""
    return floor_div(to_epoch_micros(time), seconds * MICROS_PER_SECOND)


def tick_start(bucket: Column, seconds: int) -> Column:
    """Return the start timestamp for a bucket index from ``time_bucket``."""
    return from_epoch_micros(bucket * (seconds * MICROS_PER_SECOND))


def hour_start(time: Column | str) -> Column:
    """Truncate ``time`` to the hour."""
    return tick_start(time_bucket(time, HOUR), HOUR)


def to_instant(time: Column | str) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to TIMESTAMP_LTZ, the type that watermarks require."""
    return F.timestamp_micros(to_epoch_micros(time))


def from_instant(instant: Column | str) -> Column:
    """Convert a TIMESTAMP_LTZ to a TIMESTAMP_NTZ in UTC. Inverse of ``to_instant``."""
    return from_epoch_micros(F.unix_micros(instant))
