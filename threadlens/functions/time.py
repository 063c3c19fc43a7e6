"""Event-time expressions. All window arithmetic is on epoch seconds, so results
do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First second of year 10000, UTC: the end of the range a calendar time can hold.
YEAR_10000_EPOCH = 253402300800


def epoch_to_event_time(epoch: Column) -> Column:
    """Epoch seconds to a UTC time cut to whole seconds toward minus infinity.

    Null when the value is null, NaN, infinite or outside years 1970 to 9999; never
    raises, since the range check runs before the conversion.
    """
    in_range = (epoch >= F.lit(0.0)) & (epoch < F.lit(float(YEAR_10000_EPOCH)))
    return F.when(in_range, F.timestamp_seconds(F.floor(epoch)))


def epoch_seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)


def floor_time(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` containing ``ts``."""
    s = F.unix_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(seconds)))


def tumbling_bounds(ts: Column, seconds: int) -> tuple[Column, Column]:
    """``(window_start, window_end)`` of the half-open epoch-aligned window of ``ts``."""
    s = F.unix_seconds(ts)
    start = s - F.pmod(s, F.lit(seconds))
    return F.timestamp_seconds(start), F.timestamp_seconds(start + seconds)
