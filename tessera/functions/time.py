"""Time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01 and 9999-12-31 23:59:59, the timestamp range.
_MIN_EPOCH = -62135596800
_MAX_EPOCH = 253402300799


def epoch_to_time(seconds: Column) -> Column:
    """Epoch seconds to a UTC timestamp, dropping the fraction.

    NaN, infinite and out-of-range values give NULL.
    """
    whole = seconds.try_cast("long")
    return F.when(whole.between(_MIN_EPOCH, _MAX_EPOCH), F.timestamp_seconds(whole))


def time_to_epoch(ts: Column) -> Column:
    """A timestamp as fractional epoch seconds."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def now_literal(now) -> Column:
    """``now`` as a timestamp column; ``None`` means the query's current time."""
    if now is None:
        return F.current_timestamp()
    return F.lit(now).cast("timestamp")


def is_recent(ts: Column, max_age_seconds: int, now=None) -> Column:
    """True when ``ts`` is at most ``max_age_seconds`` older than now; the bound counts."""
    return ts >= now_literal(now) - F.make_dt_interval(secs=F.lit(max_age_seconds))
