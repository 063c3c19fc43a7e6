"""Streaming enrichment of the comment feed against history tables.

A parent can be arbitrarily old, so a watermarked stream-to-stream join would
lose matches. Each micro-batch of feed rows is joined instead to the latest
version of every comment and post in history tables. Rows whose parent or post
is not in history yet go to a rejects table, which a later batch run can retry.

Each micro-batch writes both outputs to folders named by its batch id, so a
replayed batch replaces its own output.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadlens.operators import enrich
from threadlens.streaming import batches
from threadlens.streaming.triggers import EVERY_FIVE_SECONDS


def _needed(table: DataFrame, table_key: str, rows: DataFrame, row_key: str) -> DataFrame:
    """Rows of a history table whose key some row of the micro-batch refers to."""
    keys = rows.select(F.col(row_key).alias(table_key)).where(F.col(table_key).isNotNull()).distinct()
    return table.join(keys, table_key, "left_semi")


def with_parents(rows: DataFrame, parents: DataFrame) -> DataFrame:
    """``rows`` with the columns of their parent, whose id is ``_parent_key``. Comments
    without a parent take no part in the join, where they would all meet in one task."""
    replies = rows.where("parent_id IS NOT NULL").join(parents, F.col("parent_id") == F.col("_parent_key"), "left")
    return replies.unionByName(rows.where("parent_id IS NULL"), allowMissingColumns=True)


def enrich_batch(history: DataFrame, posts: DataFrame, enriched_path: str, rejects_path: str):
    """The ``foreachBatch`` function: every feed row of the batch, repeats and
    re-deliveries included, is either enriched or rejected with its reason.

    The history tables are narrowed to the keys the batch refers to before the
    lookups; Spark sends few keys to every task and shuffles many. The posts are
    stored once narrowed, so that Spark can split the comments of one huge post.
    """
    parents = history.select(F.col("comment_id").alias("_parent_key"), F.col("body").alias("_parent_body"))
    post_text = posts.select(F.col("post_id").alias("_post_key"), F.col("selftext").alias("_post_text"))

    def run(rows: DataFrame, batch_id: int) -> None:
        rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            found_parents = _needed(parents, "_parent_key", rows, "parent_id")
            found_posts = _needed(post_text, "_post_key", rows, "post_id").checkpoint()
            looked_up = (
                with_parents(rows, found_parents)
                .join(found_posts, F.col("post_id") == F.col("_post_key"), "left")
                .select(
                    "comment_id",
                    F.col("body").alias("comment"),
                    F.col("_parent_body").alias("prev_comment"),
                    F.col("_post_text").alias("post"),
                    F.coalesce(F.col("author"), F.lit(enrich.DELETED_AUTHOR)).alias("author"),
                    "created_utc",
                    F.col("_parent_key").isNotNull().alias("has_parent"),
                    F.col("_post_key").isNotNull().alias("has_post"),
                )
                .checkpoint()
            )
            batches.write_batch(enrich.enriched(looked_up), enriched_path, batch_id)
            batches.write_batch(enrich.rejects(looked_up), rejects_path, batch_id)
        finally:
            rows.unpersist()

    return run


def write_history(comments: DataFrame, posts: DataFrame, folder: str) -> tuple[str, str]:
    """Store the latest comments and posts as the history tables the stream looks
    up, so micro-batches read them instead of recomputing the latest versions."""
    comments.write.mode("errorifexists").parquet(f"{folder}/comments")
    posts.write.mode("errorifexists").parquet(f"{folder}/posts")
    return f"{folder}/comments", f"{folder}/posts"


def start_enrichment(
    feed: DataFrame,
    history: DataFrame,
    posts: DataFrame,
    enriched_path: str,
    rejects_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """``history`` holds one row per comment id and ``posts`` one per post id."""
    return (
        feed.writeStream.foreachBatch(enrich_batch(history, posts, enriched_path, rejects_path))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or EVERY_FIVE_SECONDS))
        .start()
    )


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """All rows a stream wrote to per-batch folders, across batches."""
    return batches.read_batches(spark, path).drop(batches.BATCH_COLUMN)
