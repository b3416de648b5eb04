"""Time parsing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_utc(text: Column, pattern: str) -> Column:
    """Parse wall-clock ``text`` in ``pattern`` as a UTC instant; null if it does not parse."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))


def parse_with_offset(text: Column, pattern: str) -> Column:
    """Parse text that carries its own zone offset; null if it does not parse."""
    return F.try_to_timestamp(text, F.lit(pattern))


def wall_clock_utc(ts_ntz: Column) -> Column:
    """Read a zone-less timestamp as UTC wall-clock time and return the instant."""
    return parse_utc(F.date_format(ts_ntz, "yyyy-MM-dd HH:mm:ss.SSSSSS"), "yyyy-MM-dd HH:mm:ss.SSSSSS")


def epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000)).cast("bigint")


def bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the ``seconds``-wide bucket (aligned to the epoch) holding ``ts``."""
    micros = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(F.unix_micros(ts) - F.pmod(F.unix_micros(ts), micros))
