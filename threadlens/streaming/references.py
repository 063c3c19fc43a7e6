"""Reference counts over watermarked sliding windows, as a stream over landed records.

The watermark is set after reference extraction, so only rows holding a
reference move it. A late reference still counts in those of its 12 windows that
remain open; windows that closed lose it. Update mode emits the new running
total of each changed window, never a delta, so the result table keeps the last
value per window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadlens.operators import references as refs
from threadlens.streaming import batches
from threadlens.streaming.triggers import EVERY_FIVE_SECONDS

WATERMARK_DELAY = "2 minutes"

# Late rows are dropped by the watermark in force at their own trigger: the
# greatest event time of earlier triggers minus the delay. Spark's default, made
# for chains of stateful operators, filters late rows by the previous trigger's
# watermark instead; these queries hold a single aggregation.
_LATE_ROWS_BY_CURRENT_WATERMARK = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


def watermarked_references(landed: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """``(timestamp, kind, reference)`` events with the watermark on ``timestamp``."""
    return refs.reference_events(landed, "comment", ["timestamp"]).withWatermark("timestamp", delay)


def window_total_updates(landed: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    return refs.window_totals(watermarked_references(landed, delay), "timestamp")


def window_count_updates(landed: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    return refs.window_reference_counts(watermarked_references(landed, delay), "timestamp")


def window_kind_updates(landed: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    return refs.window_kind_totals(watermarked_references(landed, delay), "timestamp")


def start_updates(
    updates: DataFrame, result_path: str, checkpoint: str, trigger: dict | None = None, query_name: str | None = None
) -> StreamingQuery:
    """Write each micro-batch of window updates to the result table. A later update of a
    window, and of its kind or reference where there is one, replaces earlier ones."""
    keys = [c for c in ("window_start", "kind", "reference") if c in updates.columns]
    spark = updates.sparkSession
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(batches.batch_writer(result_path, batches.keep_latest(*keys)))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or EVERY_FIVE_SECONDS))
    )
    if query_name:
        writer = writer.queryName(query_name)
    # A query takes its settings when it starts, so the session keeps its own.
    saved = {k: spark.conf.get(k, None) for k in _LATE_ROWS_BY_CURRENT_WATERMARK}
    try:
        for k, v in _LATE_ROWS_BY_CURRENT_WATERMARK.items():
            spark.conf.set(k, v)
        return writer.start()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def start_reference_totals(landed: DataFrame, result_path: str, checkpoint: str, trigger: dict | None = None, query_name: str | None = None) -> StreamingQuery:
    return start_updates(window_total_updates(landed), result_path, checkpoint, trigger, query_name)


def start_reference_counts(landed: DataFrame, result_path: str, checkpoint: str, trigger: dict | None = None, query_name: str | None = None) -> StreamingQuery:
    return start_updates(window_count_updates(landed), result_path, checkpoint, trigger, query_name)


_WINDOW_FIELDS = "window_start timestamp, window_end timestamp"
TOTALS_SCHEMA = f"{_WINDOW_FIELDS}, total_references long, {batches.BATCH_COLUMN} long"
COUNTS_SCHEMA = f"{_WINDOW_FIELDS}, reference string, count long, {batches.BATCH_COLUMN} long"
KIND_TOTALS_SCHEMA = f"{_WINDOW_FIELDS}, kind string, total_references long, {batches.BATCH_COLUMN} long"


def final_totals(spark: SparkSession, result_path: str) -> DataFrame:
    """The last total the stream emitted for each window."""
    rows = batches.read_batches(spark, result_path, TOTALS_SCHEMA)
    return batches.latest_rows(rows, ["window_start"]).select("window_start", "window_end", "total_references")


def final_counts(spark: SparkSession, result_path: str) -> DataFrame:
    """The last count the stream emitted for each window and reference."""
    rows = batches.read_batches(spark, result_path, COUNTS_SCHEMA)
    return batches.latest_rows(rows, ["window_start", "reference"]).select(
        "window_start", "window_end", "reference", F.col("count")
    )


def final_kind_totals(spark: SparkSession, result_path: str) -> DataFrame:
    """The last total the stream emitted for each window and kind."""
    rows = batches.read_batches(spark, result_path, KIND_TOTALS_SCHEMA)
    return batches.latest_rows(rows, ["window_start", "kind"]).select(
        "window_start", "window_end", "kind", "total_references"
    )
