"""Reference totals of messages that arrive minute by minute, with late ones dropped
by a watermark, as a stream that takes many arrival minutes per micro-batch.

A backlog of a day holds 1,440 arrival minutes; a micro-batch for each of them costs
more in scheduling than in work. Here each micro-batch gives its rows the watermark
of their own arrival minute. What later batches need to know of earlier ones, the
newest event time of each arrival minute, is kept in a table of one row per minute.
Files must arrive in order of arrival time; a minute may be split between batches.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadlens.operators import watermarks
from threadlens.streaming import batches
from threadlens.streaming.triggers import EVERY_FIVE_SECONDS

NEWEST_SCHEMA = f"{watermarks.TRIGGER} long, newest long, {batches.BATCH_COLUMN} long"
ADDED_SCHEMA = f"window_start timestamp, window_end timestamp, total_references long, {batches.BATCH_COLUMN} long"


def count_batch(totals_path: str, newest_path: str, delay_seconds: int):
    """The ``foreachBatch`` function: writes what the batch adds to each window."""

    def run(messages: DataFrame, batch_id: int) -> None:
        events = watermarks.arrival_references(messages).where("event_time is not null").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            batches.write_batch(watermarks.newest_per_trigger(events), newest_path, batch_id)
            seen = batches.read_batches(messages.sparkSession, newest_path, NEWEST_SCHEMA)
            newest = seen.groupBy(watermarks.TRIGGER).agg(F.max("newest").alias("newest"))
            added = watermarks.window_totals_after_watermark(events, delay_seconds, newest=newest)
            batches.write_batch(added, totals_path, batch_id)
        finally:
            events.unpersist()

    return run


def start_late_totals(
    messages: DataFrame, totals_path: str, newest_path: str, checkpoint: str, delay_seconds: int = 120, trigger: dict | None = None
) -> StreamingQuery:
    return (
        messages.writeStream.outputMode("update")
        .foreachBatch(count_batch(totals_path, newest_path, delay_seconds))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or EVERY_FIVE_SECONDS))
        .start()
    )


def final_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """The total of each window over all batches."""
    added = batches.read_batches(spark, totals_path, ADDED_SCHEMA)
    return added.groupBy("window_start", "window_end").agg(F.sum("total_references").alias("total_references"))
