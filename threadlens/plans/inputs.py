"""The tables the jobs start from, read and reduced the same way everywhere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.time import epoch_to_event_time
from threadlens.operators.versions import latest_comments, latest_posts
from threadlens.sources.tables import read_stop_words, read_table

# The communities the feed jobs follow: the forum's football cup, basketball,
# tennis and continental-cup fan communities.
SELECTED_CHANNELS = ("EuroCupLive", "hoopsnight", "courtline", "CopaFanzone")


def comment_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "forum_comments")


def post_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "forum_posts")


def comments(spark: SparkSession, tables_dir: str, shared: bool = False, **derived: Column) -> DataFrame:
    """One row per comment in its latest delivery, with ``event_time``. With
    ``shared``, the reduction is one aggregate that both sides of a self-join read.

    ``derived`` columns are computed before the reduction, so a job that needs only a
    length or a few references of each body does not shuffle the bodies."""
    latest = latest_comments(comment_feed(spark, tables_dir).withColumns(derived), shared)
    return latest.withColumn("event_time", epoch_to_event_time(F.col("created_utc")))


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post in its latest fetch."""
    return latest_posts(post_fetches(spark, tables_dir))


def landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_records")


def wire(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wire_messages")


def stop_words(spark: SparkSession, tables_dir: str) -> list[str]:
    return read_stop_words(spark, tables_dir)
