"""Removing deleted text from stored records.

A comment's text is stored in its own record and, as the parent's text, in the record of
every reply. Records are a table in buckets of their comment id. An index in buckets of the
parent's id names the replies of each comment. So a purge reads and rewrites only the buckets
that hold text of deleted comments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators import merge


def store_records(records: DataFrame, table: str, index: str) -> None:
    """Write enriched ``records``, which have a ``parent_id``, and the index of replies."""
    merge.write_keyed_table(records, table, "comment_id")
    merge.write_keyed_table(records.select("parent_id", "comment_id"), index, "parent_id")


def purge(spark: SparkSession, table: str, index: str, gone: DataFrame) -> None:
    """Give every record the text that is left of ``gone`` comments (``comment_id`` and
    ``body``, one row each), in its own text and in its parent's. Buckets whose records all
    have it already are not written, so a second purge changes nothing."""
    gone = gone.select("comment_id", F.struct("body").alias("left")).checkpoint()
    replies = merge.read_keys(spark, index, gone.select(F.col("comment_id").alias("parent_id")), "parent_id")
    of_parents = replies.join(gone.select(F.col("comment_id").alias("parent_id"), F.col("left").alias("parent_left")), "parent_id")
    changes = gone.join(of_parents.select("comment_id", "parent_left"), "comment_id", "full").checkpoint()
    text = F.when(F.col("left").isNotNull(), F.col("left.body")).otherwise(F.col("comment"))
    parent_text = F.when(F.col("parent_left").isNotNull(), F.col("parent_left.body")).otherwise(F.col("prev_comment"))
    merge.update(spark, table, changes, "comment_id", {"comment": text, "prev_comment": parent_text})
