"""Activity summaries of the comment feed: per thread, author, community and hour.

All inputs hold one row per comment (latest delivery) with an ``event_time``
column, created_utc cut to whole seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.time import floor_time

GONE_BODIES = ("[deleted]", "[removed]")


def thread_summary(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Per post id in the feed: comments, top-level comments, distinct authors, first
    and last comment time, and whether the post itself is known."""
    per_thread = comments.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.count(F.when(F.col("parent_id").isNull(), F.lit(1))).alias("n_top_level"),
        F.countDistinct("author").alias("n_authors"),
        F.min("event_time").alias("first_comment_at"),
        F.max("event_time").alias("last_comment_at"),
    )
    known = posts.select(F.col("post_id").alias("_known")).distinct()
    return per_thread.join(known, per_thread["post_id"] == known["_known"], "left").select(
        "post_id",
        "n_comments",
        "n_top_level",
        "n_authors",
        "first_comment_at",
        "last_comment_at",
        F.col("_known").isNotNull().alias("has_post"),
    )


def author_activity(comments: DataFrame) -> DataFrame:
    return (
        comments.where(F.col("author").isNotNull())
        .groupBy("author")
        .agg(
            F.count(F.lit(1)).alias("n_comments"),
            F.countDistinct(F.lower("channel")).alias("n_channels"),
            F.countDistinct("post_id").alias("n_threads"),
            F.min("event_time").alias("first_at"),
            F.max("event_time").alias("last_at"),
        )
    )


def is_gone(body: Column) -> Column:
    """Whether a comment's text was deleted or removed."""
    return body.isNull() | body.isin(*GONE_BODIES)


def channel_minute_activity(comments: DataFrame) -> DataFrame:
    return comments.groupBy(
        F.lower("channel").alias("channel"), floor_time(F.col("event_time"), 60).alias("window_start")
    ).agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.countDistinct("author").alias("n_authors"),
        F.count_if("gone").alias("n_gone"),
    )


def hot_threads(comments: DataFrame, posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` threads with most comments written in each hour, ties by post id,
    with the post's latest title (null when the post is unknown)."""
    per_hour = comments.groupBy(floor_time(F.col("event_time"), 3600).alias("hour_start"), "post_id").agg(
        F.count(F.lit(1)).alias("n_comments")
    )
    w = Window.partitionBy("hour_start").orderBy(F.col("n_comments").desc(), F.col("post_id").asc())
    top = per_hour.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    titles = posts.select(F.col("post_id").alias("_pid"), "title")
    return top.join(titles, top["post_id"] == titles["_pid"], "left").select(
        "hour_start", F.col("rank").cast("int").alias("rank"), "post_id", "n_comments", "title"
    )
