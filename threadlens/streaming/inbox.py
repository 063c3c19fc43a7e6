"""Notices to users about replies to their comments and mentions of their names.

Each notice is appended once, when it falls due: a reply's as soon as it and its parent
have both arrived, a mention's with the first delivery that names the user. Due times come
from the deliveries, so the notices do not depend on how these are grouped into
micro-batches, as long as they come in order of arrival. Edits, deletions and copies change
nothing.

The tables behind this are sorted by comment id, or by the parent that a reply waits for, so a
micro-batch reads a few ranges of ids.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadlens.functions.references import mentioned_users
from threadlens.streaming import batches
from threadlens.streaming.live import first_deliveries
from threadlens.streaming.triggers import EVERY_FIVE_SECONDS

REPLY, MENTION = "reply", "mention"
NOTICE = ["to_user", "comment_id", "kind", "from_author", "notified_at"]
FIRST_SCHEMA = f"comment_id long, parent_id long, author string, at timestamp, {batches.BATCH_COLUMN} long"
NOTICE_SCHEMA = f"to_user string, comment_id long, kind string, from_author string, notified_at timestamp, {batches.BATCH_COLUMN} long"


def reply_notices(replies: DataFrame, parents: DataFrame) -> DataFrame:
    """A notice to the author of each reply's parent, for first deliveries of both."""
    parent = parents.select(F.col("comment_id").alias("parent_id"), F.col("author").alias("to_user"), F.col("at").alias("parent_at"))
    due = F.greatest("at", "parent_at").alias("notified_at")
    return replies.join(parent, "parent_id").select("to_user", "comment_id", F.lit(REPLY).alias("kind"), F.col("author").alias("from_author"), due)


def mention_notices(deliveries: DataFrame, comments: DataFrame) -> DataFrame:
    """A notice to every user whom a comment names in any of these deliveries, given with
    the users ``named``."""
    named = deliveries.select("comment_id", "retrieved_at", F.explode("named").alias("to_user"))
    named = named.groupBy("comment_id", "to_user").agg(F.min("retrieved_at").alias("notified_at"))
    author = comments.select("comment_id", F.col("author").alias("from_author"))
    return named.join(author, "comment_id").withColumn("kind", F.lit(MENTION)).select(*NOTICE)


def notify_batch(folder: str):
    """The ``foreachBatch`` function over deliveries of comments."""

    def run(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        comments = batches.StreamTable(spark, f"{folder}/comments", sort_by="comment_id")
        waiting = batches.StreamTable(spark, f"{folder}/waiting", sort_by="parent_id")
        notices = batches.StreamTable(spark, f"{folder}/notices", sort_by="comment_id")
        before = F.col(batches.BATCH_COLUMN) < batch_id  # a batch that runs again must not see itself
        near = lambda column, ids: batches.near_values(F.col(column), ids)
        # the batch is read several times, its texts only here
        named = F.array_distinct(mentioned_users(F.col("body"))).alias("named")
        rows = rows.select("comment_id", "parent_id", "author", "retrieved_at", named).persist(StorageLevel.MEMORY_AND_DISK)
        new = None
        try:
            ids = rows.select(F.explode(F.array("comment_id", "parent_id")).alias("id")).where("id IS NOT NULL")
            earlier = comments.read(schema=FIRST_SCHEMA).where(before & near("comment_id", ids)).drop(batches.BATCH_COLUMN)
            new = first_deliveries(rows.select("comment_id", "parent_id", "author", "retrieved_at"))
            new = new.withColumnRenamed("retrieved_at", "at").join(earlier, "comment_id", "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
            known = earlier.unionByName(new)
            held = waiting.read(schema=FIRST_SCHEMA).where(before & near("parent_id", new.select("comment_id")))
            replies = reply_notices(new, known).unionByName(reply_notices(held.drop(batches.BATCH_COLUMN), new))
            sent = notices.read(schema=NOTICE_SCHEMA).where(before & (F.col("kind") == MENTION) & near("comment_id", rows.select("comment_id")))
            mentions = mention_notices(rows, known).join(sent.select("comment_id", "to_user"), ["comment_id", "to_user"], "left_anti")
            due = replies.unionByName(mentions).where("to_user IS NOT NULL AND NOT to_user <=> from_author")
            notices.append(due.select(*NOTICE), batch_id)
            orphans = new.where("parent_id IS NOT NULL").join(known.select(F.col("comment_id").alias("parent_id")), "parent_id", "left_anti")
            waiting.append(orphans, batch_id)
            comments.append(new, batch_id)
        finally:
            if new is not None:
                new.unpersist()
            rows.unpersist()

    return run


def start_inbox(feed: DataFrame, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """Write the notices that a stream of deliveries gives rise to into ``folder``, which also
    holds the checkpoint."""
    return (
        feed.writeStream.foreachBatch(notify_batch(folder))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**(trigger or EVERY_FIVE_SECONDS))
        .start()
    )


def notices(spark: SparkSession, folder: str) -> DataFrame:
    return batches.read_batches(spark, f"{folder}/notices", NOTICE_SCHEMA).select(*NOTICE)
