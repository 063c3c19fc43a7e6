"""Streaming jobs over the tables of a folder, each run to completion.

Each job starts its streaming queries with the production five-second trigger
(at most ten files per batch for the ranking stream), waits until every
available input row is processed, stops the queries and returns the result
table read back. Tables, checkpoints and results go to a fresh run folder under
the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadlens.plans import inputs
from threadlens.schemas import COMMENT_SCHEMA, LANDED_SCHEMA, WIRE_SCHEMA
from threadlens.plans.enrichment import enrich_feed, publish_lines
from threadlens.sources.tables import stream_named_table, stream_table
from threadlens.streaming import enrich as enrich_stream
from threadlens.streaming import batches, landing, late, references, terms
from threadlens.streaming.progress import ProgressLog
from threadlens.streaming.triggers import EVERY_FIVE_SECONDS
from threadlens.workspace import run_folder

# The ranking stream takes at most this many new landing files per micro-batch.
TERMS_FILES_PER_TRIGGER = 10

LINE_SCHEMA = "value string"


def run_to_end(*queries: StreamingQuery) -> None:
    """Process everything available, in order, then stop the queries."""
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Write the latest values as a result table and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def wire_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_named_table(spark, tables_dir, "wire_messages", WIRE_SCHEMA)


def landed_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    return stream_named_table(spark, tables_dir, "landed_records", LANDED_SCHEMA, max_files)


def message_landing_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wire messages landed as typed records by a checkpointed stream."""
    run = run_folder(spark, "landing")
    q = landing.start_landing(wire_stream(spark, tables_dir), f"{run}/landed", f"{run}/checkpoint")
    run_to_end(q)
    return landing.read_landing_table(spark, f"{run}/landed")


def reference_totals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final reference totals per sliding window, maintained by a stream."""
    run = run_folder(spark, "reference_totals")
    q = references.start_reference_totals(landed_stream(spark, tables_dir), f"{run}/totals", f"{run}/checkpoint")
    run_to_end(q)
    return _stored(references.final_totals(spark, f"{run}/totals"), f"{run}/latest")


def stream_reference_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final per-reference counts per sliding window, maintained by a stream."""
    run = run_folder(spark, "reference_counts")
    q = references.start_reference_counts(landed_stream(spark, tables_dir), f"{run}/counts", f"{run}/checkpoint")
    run_to_end(q)
    return _stored(references.final_counts(spark, f"{run}/counts"), f"{run}/latest")


def reference_kind_totals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final user, community and URL totals per sliding window, each kind kept
    apart, maintained by a watermarked stream over landed records."""
    run = run_folder(spark, "reference_kind_totals")
    updates = references.window_kind_updates(landed_stream(spark, tables_dir))
    q = references.start_updates(updates, f"{run}/totals", f"{run}/checkpoint")
    run_to_end(q)
    return references.final_kind_totals(spark, f"{run}/totals")


def stream_late_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final reference totals per sliding window when messages arrive in one trigger per
    minute of arrival time and a 2-minute watermark closes old windows, maintained by a
    checkpointed stream that takes many arrival minutes per micro-batch."""
    run = run_folder(spark, "late_data")
    q = late.start_late_totals(wire_stream(spark, tables_dir), f"{run}/totals", f"{run}/newest", f"{run}/checkpoint")
    run_to_end(q)
    return late.final_totals(spark, f"{run}/totals")


def top_terms_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest top-ten TF-IDF ranking of every minute, maintained by a stream."""
    run = run_folder(spark, "top_terms")
    stop = inputs.stop_words(spark, tables_dir)
    q = terms.start_top_terms(
        landed_stream(spark, tables_dir, TERMS_FILES_PER_TRIGGER), stop, f"{run}/history", f"{run}/rankings", f"{run}/checkpoint"
    )
    run_to_end(q)
    return terms.latest_rankings(spark, f"{run}/rankings")


class Deployment:
    """Landing and both analyses as one streaming deployment in one session.

    Messages land once; the reference totals and the ranking both read the landing
    table as streams. Each of the three queries has its own checkpoint.
    """

    def __init__(self, spark: SparkSession, messages: DataFrame, stop_words, run: str, trigger: dict | None = None):
        self.spark = spark
        self.run = run
        t = trigger or EVERY_FIVE_SECONDS
        self.landing = landing.start_landing(messages, f"{run}/landed", f"{run}/checkpoints/landing", t, query_name="landing")
        # The analyses read the landing table, which exists once the first batch is in.
        self.landing.processAllAvailable()
        landed = landing.stream_landing_table(spark, f"{run}/landed")
        self.totals = references.start_reference_totals(
            landed, f"{run}/totals", f"{run}/checkpoints/totals", t, query_name="reference_totals"
        )
        ranked_input = landing.stream_landing_table(spark, f"{run}/landed", TERMS_FILES_PER_TRIGGER)
        self.terms = terms.start_top_terms(
            ranked_input, stop_words, f"{run}/history", f"{run}/rankings", f"{run}/checkpoints/terms", t, query_name="top_terms"
        )

    @property
    def queries(self) -> tuple[StreamingQuery, ...]:
        return (self.landing, self.totals, self.terms)

    def drain(self) -> None:
        """Land everything available, let both analyses catch up, then stop."""
        run_to_end(*self.queries)

    def minute_summary(self) -> DataFrame:
        """One row per whole minute in which either analysis has a row: the sliding
        window total starting at that minute, the landed rows in the minute and the
        rank-1 cell of the minute's ranking."""
        totals = references.final_totals(self.spark, f"{self.run}/totals")
        top = terms.latest_rankings(self.spark, f"{self.run}/rankings").where(F.col("rank") == 1)
        landed = landing.read_landing_table(self.spark, f"{self.run}/landed").where(F.col("timestamp").isNotNull())
        s = F.unix_seconds("timestamp")
        docs = landed.groupBy(F.timestamp_seconds(s - F.pmod(s, F.lit(60))).alias("window_start")).agg(
            F.count(F.lit(1)).alias("n_docs")
        )
        minute_totals = totals.where(F.unix_seconds("window_start") % 60 == 0).select("window_start", "total_references")
        ranked = top.select("window_start", F.col("word").alias("top_word"), F.col("tfidf").alias("top_tfidf"))
        minutes = minute_totals.select("window_start").unionByName(ranked.select("window_start")).distinct()
        return (
            minutes.join(minute_totals, "window_start", "left")
            .join(docs, "window_start", "left")
            .join(ranked, "window_start", "left")
            .select(
                "window_start",
                (F.col("window_start") + F.expr("INTERVAL 60 SECONDS")).alias("window_end"),
                "total_references",
                F.coalesce("n_docs", F.lit(0)).cast("long").alias("n_docs"),
                "top_word",
                "top_tfidf",
            )
        )


def landing_fanout_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing and both analyses from one landing table, summarised per minute."""
    d = Deployment(spark, wire_stream(spark, tables_dir), inputs.stop_words(spark, tables_dir), run_folder(spark, "fanout"))
    d.drain()
    return d.minute_summary()


def published_reference_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole way of a comment: the selected communities' comments are enriched and
    published as JSON lines, a stream lands the lines as records, and another counts
    the landed references per sliding window."""
    run = run_folder(spark, "published_totals")
    enriched, _ = enrich_feed(inputs.comment_feed(spark, tables_dir), inputs.post_fetches(spark, tables_dir))
    publish_lines(enriched, f"{run}/messages")
    return count_published(spark, f"{run}/messages", run)


def count_published(spark: SparkSession, lines_path: str, run: str) -> DataFrame:
    """Land the text lines of a folder in ``<run>/landed`` and count their references."""
    lines = stream_table(spark, lines_path, LINE_SCHEMA, file_format="text")
    run_to_end(landing.start_landing(lines, f"{run}/landed", f"{run}/checkpoints/landing"))
    landed = landing.stream_landing_table(spark, f"{run}/landed")
    run_to_end(references.start_reference_totals(landed, f"{run}/totals", f"{run}/checkpoints/totals"))
    return references.final_totals(spark, f"{run}/totals")


def stream_progress_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch rates, durations and state sizes of the landing and analysis streams."""
    run = run_folder(spark, "progress")
    log = ProgressLog(spark, f"{run}/reports")
    d = Deployment(spark, wire_stream(spark, tables_dir), inputs.stop_words(spark, tables_dir), run)
    d.drain()
    return log.reports(d.queries)


def _enrich_feed_stream(spark: SparkSession, tables_dir: str) -> str:
    """Run the feed enrichment stream to the end; returns its run folder."""
    run = run_folder(spark, "stream_enrich")
    comments_path, posts_path = enrich_stream.write_history(
        inputs.comments(spark, tables_dir).drop("event_time"), inputs.posts(spark, tables_dir), f"{run}/history"
    )
    feed = stream_named_table(spark, tables_dir, "forum_comments", COMMENT_SCHEMA)
    q = enrich_stream.start_enrichment(
        feed,
        spark.read.parquet(comments_path),
        spark.read.parquet(posts_path),
        f"{run}/enriched",
        f"{run}/rejects",
        f"{run}/checkpoint",
    )
    run_to_end(q)
    return run


def stream_thread_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comment feed enriched as a stream against history tables of the latest
    comments and posts; rejects go to their own table."""
    return enrich_stream.read_output(spark, f"{_enrich_feed_stream(spark, tables_dir)}/enriched")


def stream_thread_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed rows the enrichment stream rejects, each with its reason: a parent
    not in history (taking priority) or a post not in history."""
    return enrich_stream.read_output(spark, f"{_enrich_feed_stream(spark, tables_dir)}/rejects")


QUARANTINE_SCHEMA = "value string, received_at timestamp, reason string, batch long"


def landing_quarantine_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing stream with validation: messages that fail a check are written
    with their reason to a quarantine table, and only passing messages land."""
    run = run_folder(spark, "validated_landing")
    q = landing.start_validated_landing(wire_stream(spark, tables_dir), f"{run}/landed", f"{run}/quarantine", f"{run}/checkpoint")
    run_to_end(q)
    return batches.read_batches(spark, f"{run}/quarantine", QUARANTINE_SCHEMA).drop(batches.BATCH_COLUMN)
