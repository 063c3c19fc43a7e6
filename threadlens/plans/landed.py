"""Jobs over the landing table: deduplication, event time, reference counts,
JSON encoding and hourly term ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.messages import encode_record, landed_columns
from threadlens.functions import time as event_time
from threadlens.operators import approx
from threadlens.operators import references as refs
from threadlens.operators import tfidf, trends
from threadlens.operators.versions import exact_dedup
from threadlens.plans import inputs
from threadlens.functions.text import tokens
from threadlens.schemas import RECORD_FIELDS


def landed_exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records without exact repeats, such as rows landed twice after a replay."""
    return exact_dedup(inputs.landed(spark, tables_dir))


def epoch_to_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed ``created_utc`` with its event time, null where no calendar holds it."""
    return inputs.landed(spark, tables_dir).select(
        "created_utc", event_time.epoch_to_event_time(F.col("created_utc")).alias("event_time")
    )


def _events(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    return refs.reference_events(inputs.landed(spark, tables_dir), "comment", keep or ["timestamp"])


def reference_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References of all kinds per 60 s window sliding by 5 s."""
    return refs.window_totals(_events(spark, tables_dir), "timestamp")


def reference_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct reference text per 60 s window sliding by 5 s."""
    return refs.window_reference_counts_by_slot(_events(spark, tables_dir), "timestamp")


def reference_kind_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User, community and URL references per whole minute."""
    return refs.minute_kind_totals(_events(spark, tables_dir), "timestamp")


def top_references_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent references of each whole minute."""
    return refs.top_references(_events(spark, tables_dir), "timestamp")


def approx_distinct_references_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact references and estimated distinct reference texts per hour."""
    e = _events(spark, tables_dir).where(F.col("timestamp").isNotNull())
    return e.groupBy(event_time.floor_time(F.col("timestamp"), 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_references"), approx.approx_distinct(F.col("reference")).alias("n_distinct_est")
    )


def approx_top_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References holding at least a thousandth of all references, over all history."""
    return approx.heavy_hitters(_events(spark, tables_dir), "reference")


def message_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed record as a one-line JSON message."""
    return inputs.landed(spark, tables_dir).select(encode_record(*RECORD_FIELDS).alias("value"))


def message_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records encoded as JSON lines and landed again."""
    return message_encode(spark, tables_dir).select(*landed_columns(F.col("value")))


def hourly_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten TF-IDF cells of each hour of landed records, each hour its own corpus."""
    stop = inputs.stop_words(spark, tables_dir)
    docs = landed_documents(inputs.landed(spark, tables_dir), stop, 3600)
    keys = ["window_start", "window_end"]
    hist, weights = tfidf.fit(docs, keys)
    return tfidf.top_cells(hist, weights, keys).select("word", "tfidf", F.col("rank").cast("int"), *keys)


def landed_documents(landed: DataFrame, stop_words: list[str], seconds: int) -> DataFrame:
    """Landed rows with a time as documents of their epoch-aligned window."""
    s = F.unix_seconds(F.col("timestamp"))
    start = s - F.pmod(s, F.lit(seconds))
    return landed.where(F.col("timestamp").isNotNull()).select(
        F.timestamp_seconds(start).alias("window_start"),
        F.timestamp_seconds(start + seconds).alias("window_end"),
        tokens(F.col("comment"), stop_words).alias("tokens"),
    )


def trending_terms_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words of each hour whose share of comments rose most since the hour before."""
    docs = landed_documents(inputs.landed(spark, tables_dir), inputs.stop_words(spark, tables_dir), 3600)
    rising = trends.rising_words(docs, "window_start", 3600)
    return rising.select(F.col("window_start").alias("hour_start"), "rank", "word", "n_comments", "share", "rise")
