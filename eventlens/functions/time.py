"""Event-time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z, the span a timestamp may take.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def event_time_from_epoch(seconds: Column) -> Column:
    """Event time from epoch seconds, null outside years 1 to 9999."""
    ok = seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return F.when(ok, F.timestamp_seconds(seconds))


def floor_time(ts: Column, unit: str) -> Column:
    """Start of the UTC second, minute, hour or day containing ``ts``."""
    step = MICROS[unit]
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)).cast("bigint") * F.lit(step))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS["day"])).cast("int"))


def whole_seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole seconds, rounded toward zero."""
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    return (diff / F.lit(1_000_000)).cast("bigint")


def utc_wall_clock(ts: Column) -> Column:
    """``ts`` as a UTC wall-clock timestamp without time zone, for formatting."""
    seconds = F.unix_micros(ts).cast("decimal(18,0)") / F.lit(1_000_000).cast("decimal(7,0)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
