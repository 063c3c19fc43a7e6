"""Enrichment jobs that keep tables: the feed enrichment with its rejects, the
published wire lines, keyed upserts of later batches and retries of rejects."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.messages import encode_record
from threadlens.operators import enrich, merge
from threadlens.operators.approx import exact_median
from threadlens.operators.versions import latest_comments, latest_posts
from threadlens.plans import inputs
from threadlens.schemas import RECORD_FIELDS
from threadlens.workspace import run_folder


def feed_lookup(comments: DataFrame, posts: DataFrame, channels=inputs.SELECTED_CHANNELS) -> DataFrame:
    """The selected communities' comments with what was found of their parents and posts.

    ``comments`` holds feed rows (any number of deliveries per comment) and
    ``posts`` post fetches. The channel selection runs before the lookups; parents
    are looked up among all communities' comments.
    """
    history = latest_comments(comments, shared=True)
    selected = enrich.select_channels(history, channels)
    return enrich.thread_lookup(selected, history, latest_posts(posts))


def enrich_feed(comments: DataFrame, posts: DataFrame, channels=inputs.SELECTED_CHANNELS):
    """``(enriched, rejects)`` of ``feed_lookup``."""
    lookup = feed_lookup(comments, posts, channels)
    return enrich.enriched(lookup), enrich.rejects(lookup)


def feed_enrich_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich the selected communities' comments; write the enriched records and
    the rejects as tables and return the enriched table."""
    run = run_folder(spark, "feed_enrich")
    lookup = feed_lookup(inputs.comment_feed(spark, tables_dir), inputs.post_fetches(spark, tables_dir))
    lookup.persist(StorageLevel.MEMORY_AND_DISK)  # both tables are written from one lookup
    try:
        enrich.enriched(lookup).write.mode("errorifexists").parquet(f"{run}/enriched")
        enrich.rejects(lookup).write.mode("errorifexists").parquet(f"{run}/rejects")
    finally:
        lookup.unpersist()
    return spark.read.parquet(f"{run}/enriched")


def publish_lines(enriched: DataFrame, folder: str) -> DataFrame:
    """Write each enriched record as one JSON line to text files in ``folder``
    and return ``(comment_id, value)``."""
    lines = enriched.select("comment_id", encode_record(*RECORD_FIELDS).alias("value"))
    lines.select("value").write.mode("errorifexists").text(folder)
    return lines


def enriched_message_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched comments published as JSON lines, the landing job's wire form."""
    enriched, _ = enrich_feed(inputs.comment_feed(spark, tables_dir), inputs.post_fetches(spark, tables_dir))
    run = run_folder(spark, "publish")
    enriched.write.parquet(f"{run}/enriched")  # published and returned without enriching again
    return publish_lines(spark.read.parquet(f"{run}/enriched"), f"{run}/messages")


def _split_time(comments: DataFrame) -> float:
    """Median delivery time of the feed, in epoch microseconds."""
    return exact_median(comments, F.unix_micros(F.col("retrieved_at")))


def _before(comments: DataFrame, micros: float) -> DataFrame:
    return comments.where(F.unix_micros(F.col("retrieved_at")) < F.lit(micros))


def _enrich_all(comments: DataFrame, posts: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """The latest comments enriched, or those whose ``comment_id`` is in ``wanted``."""
    history = latest_comments(comments, shared=True)
    children = history if wanted is None else history.join(wanted, "comment_id", "left_semi")
    return enrich.enriched(enrich.thread_lookup(children, history, latest_posts(posts)))


def enriched_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich the feed delivered before the median delivery time into a table,
    then merge the enrichment of the comments delivered again or first at or after
    it, in place and keyed by comment id."""
    feed = inputs.comment_feed(spark, tables_dir)
    posts = inputs.post_fetches(spark, tables_dir)
    m = _split_time(feed)
    table = f"{run_folder(spark, 'enriched_upsert')}/enriched"
    early = _before(feed, m)
    # no more records than deliveries, which are counted without enriching them
    merge.write_keyed_table(_enrich_all(early, posts), table, "comment_id", merge.buckets_for(early.count()))
    later = feed.where(F.unix_micros(F.col("retrieved_at")) >= F.lit(m)).select("comment_id").distinct()
    merge.upsert(spark, table, _enrich_all(feed, posts, later), "comment_id")
    return merge.read_keyed_table(spark, table)


def retry_rejects(spark: SparkSession, rejects_path: str, enriched: DataFrame) -> DataFrame:
    """Check the stored rejects against a later enrichment.

    Returns every stored reject with ``resolved`` (the comment is now enriched),
    then rewrites the rejects table without the resolved rows. The outcome is
    checkpointed first, since the rewrite replaces the files it was read from.
    """
    stored = spark.read.parquet(rejects_path)
    done = enriched.select(F.col("comment_id").alias("_done")).distinct()
    outcome = (
        stored.join(done, stored["comment_id"] == done["_done"], "left")
        .select("comment_id", "reason", F.col("_done").isNotNull().alias("resolved"))
        .checkpoint()
    )
    outcome.where(~F.col("resolved")).select("comment_id", "reason").write.mode("overwrite").parquet(rejects_path)
    return outcome


def reject_retry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejects of the feed delivered before the median delivery time, retried once
    the whole feed has arrived."""
    feed = inputs.comment_feed(spark, tables_dir)
    posts = inputs.post_fetches(spark, tables_dir)
    m = _split_time(feed)
    rejects_path = f"{run_folder(spark, 'reject_retry')}/rejects"
    early = latest_comments(_before(feed, m), shared=True)
    enrich.rejects(enrich.thread_lookup(early, early, latest_posts(posts))).write.mode("errorifexists").parquet(rejects_path)
    return retry_rejects(spark, rejects_path, _enrich_all(feed, posts))
