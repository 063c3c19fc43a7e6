"""The watermark a stream of references holds at each trigger, recomputed in batch.

Rows arrive in triggers. Before a trigger, the watermark is the greatest event time
of any reference in earlier triggers minus the delay; there is none before the
first trigger, and rows without references never move it. A reference counts in
those of its sliding windows whose end is later than its trigger's watermark, so
a reference none of whose windows ends after it is dropped entirely.

The per-trigger table has one row per trigger, bounded by the span of arrival
times and not by the number of rows, so the running maximum over it is cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.messages import landed_columns
from threadlens.operators.references import reference_events

TRIGGER = "trigger_start"


def trigger_start(received_at: Column, trigger_seconds: int) -> Column:
    s = F.unix_seconds(received_at)
    return s - F.pmod(s, F.lit(trigger_seconds))


def arrival_references(messages: DataFrame, trigger_seconds: int = 60) -> DataFrame:
    """Reference events of wire messages (``value``, ``received_at``) with their
    ``event_time`` and the trigger they arrive in."""
    landed = messages.select("received_at", *landed_columns(F.col("value")))
    return reference_events(landed, "comment", ["received_at", "timestamp"]).select(
        "received_at",
        trigger_start(F.col("received_at"), trigger_seconds).alias(TRIGGER),
        F.col("timestamp").alias("event_time"),
        "kind",
        "reference",
    )


def newest_per_trigger(events: DataFrame) -> DataFrame:
    """``(trigger_start, newest)``: the greatest event time, in epoch seconds, of each
    trigger holding a reference."""
    return events.groupBy(TRIGGER).agg(F.max(F.unix_seconds("event_time")).alias("newest"))


def watermark_per_trigger(newest: DataFrame, delay_seconds: int) -> DataFrame:
    """``(trigger_start, watermark)`` for every trigger of :func:`newest_per_trigger`;
    null watermark for the first one."""
    earlier = Window.orderBy(TRIGGER).rowsBetween(Window.unboundedPreceding, -1)
    return newest.select(
        TRIGGER, F.timestamp_seconds(F.max("newest").over(earlier) - F.lit(delay_seconds)).alias("watermark")
    )


def last_window_end(event_time: Column, size_seconds: int, slide_seconds: int) -> Column:
    """End of the latest sliding window holding ``event_time``."""
    s = F.unix_seconds(event_time)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(slide_seconds)) + F.lit(size_seconds))


def dropped_references(
    events: DataFrame, delay_seconds: int = 120, size_seconds: int = 60, slide_seconds: int = 5
) -> DataFrame:
    """References that count in none of their windows, with the watermark in force.

    ``events`` holds ``received_at``, ``trigger_start``, ``event_time``, ``kind`` and
    ``reference``; references without an event time are not listed.
    """
    timed = events.where(F.col("event_time").isNotNull())
    marks = watermark_per_trigger(newest_per_trigger(timed), delay_seconds)
    return (
        timed.join(marks, TRIGGER)
        .where(last_window_end(F.col("event_time"), size_seconds, slide_seconds) <= F.col("watermark"))
        .select("received_at", "event_time", "kind", "reference", "watermark")
    )


def window_totals_after_watermark(
    events: DataFrame,
    delay_seconds: int = 120,
    size_seconds: int = 60,
    slide_seconds: int = 5,
    newest: DataFrame | None = None,
) -> DataFrame:
    """Final totals per sliding window of a stream whose triggers and watermark
    follow the rule above: each reference counts in those of its windows that end
    after its trigger's watermark. ``events`` as for :func:`dropped_references`.
    ``newest`` may name the newest event times of these and earlier triggers, where
    ``events`` are only a part of what has arrived."""
    timed = events.where(F.col("event_time").isNotNull())
    marks = watermark_per_trigger(newest_per_trigger(timed) if newest is None else newest, delay_seconds)
    per_event = size_seconds // slide_seconds
    s = F.unix_seconds("event_time")
    last_start = s - F.pmod(s, F.lit(slide_seconds))
    windows = timed.join(marks, TRIGGER).select(
        F.explode(F.sequence(F.lit(0), F.lit(per_event - 1))).alias("_k"), last_start.alias("_last"), "watermark"
    )
    start = F.col("_last") - F.col("_k") * F.lit(slide_seconds)
    open_windows = windows.select(start.alias("_start"), "watermark").where(
        F.col("watermark").isNull() | (F.timestamp_seconds(F.col("_start") + F.lit(size_seconds)) > F.col("watermark"))
    )
    return (
        open_windows.groupBy("_start")
        .agg(F.count(F.lit(1)).alias("total_references"))
        .select(
            F.timestamp_seconds("_start").alias("window_start"),
            F.timestamp_seconds(F.col("_start") + F.lit(size_seconds)).alias("window_end"),
            "total_references",
        )
    )
