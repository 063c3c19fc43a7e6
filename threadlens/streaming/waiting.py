"""Enrichment that waits: a comment is held until its parent and its post have arrived.

Comments and posts come as one stream of arrivals, in order of time. All versions of their
texts go to a table. A comment that lacks its parent or post is written to a table of
waiting comments, under the id of what it lacks. When a micro-batch brings that id for the
first time, exactly the comments that wait for it are looked at again. Nothing is retried as a
whole.

A comment is released at the moment its last missing part arrives, with all texts as they
were then, so the result does not depend on how arrivals are grouped into micro-batches.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadlens.operators.enrich import DELETED_AUTHOR
from threadlens.schemas import ENRICHED_COLUMNS
from threadlens.streaming import batches
from threadlens.streaming.live import first_deliveries
from threadlens.streaming.triggers import EVERY_FIVE_SECONDS

COMMENT, POST = "comment", "post"
KEY = ["kind", "id"]
OWN = ["comment_id", "parent_id", "post_id", "author", "created_utc", "retrieved_at"]
_FIELDS = "comment_id long, parent_id long, post_id long, author string, created_utc double, retrieved_at timestamp"
WAITING_SCHEMA = f"{_FIELDS}, kind string, id long, {batches.BATCH_COLUMN} long"
TEXTS_SCHEMA = f"kind string, id long, at timestamp, text string, {batches.BATCH_COLUMN} long"
RELEASED_SCHEMA = (
    "comment_id long, comment string, prev_comment string, post string, author string, created_utc double, "
    f"released_at timestamp, {batches.BATCH_COLUMN} long"
)


def arrivals(feed: DataFrame, fetches: DataFrame) -> DataFrame:
    """Deliveries of comments and fetches of posts as rows of one stream: ``kind``, ``id``,
    ``at``, ``text``, and for comments their own fields."""
    own = F.struct(*OWN)
    comments = feed.select(F.lit(COMMENT).alias("kind"), F.col("comment_id").alias("id"), F.col("retrieved_at").alias("at"), F.col("body").alias("text"), own.alias("own"))
    posts = fetches.select(F.lit(POST).alias("kind"), F.col("post_id").alias("id"), F.col("fetched_at").alias("at"), F.col("selftext").alias("text"))
    return comments.unionByName(posts, allowMissingColumns=True)


def texts_at_release(ready: DataFrame, texts: DataFrame) -> DataFrame:
    """``ready`` comments as enriched records, with each text in its latest version that had
    arrived at ``released_at``."""
    roles = {"comment": (COMMENT, "comment_id"), "prev_comment": (COMMENT, "parent_id"), "post": (POST, "post_id")}
    wanted = F.array(*(F.struct(F.lit(r).alias("role"), F.lit(kind).alias("kind"), F.col(c).alias("id")) for r, (kind, c) in roles.items()))
    asked = ready.select("comment_id", "released_at", F.explode(wanted).alias("w")).select("comment_id", "released_at", "w.*")
    met = asked.join(texts, KEY).where("at <= released_at")
    latest = lambda role: F.max_by(F.struct("text"), F.when(F.col("role") == role, F.col("at")))["text"].alias(role)
    found = met.groupBy("comment_id").agg(*map(latest, roles))
    author = F.coalesce("author", F.lit(DELETED_AUTHOR)).alias("author")
    return ready.join(found, "comment_id").select(*(author if c == "author" else c for c in ENRICHED_COLUMNS), "released_at")


def release_batch(folder: str):
    """The ``foreachBatch`` function over ``arrivals``."""

    def run(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        texts = batches.StreamTable(spark, f"{folder}/texts", sort_by="id")
        waiting = batches.StreamTable(spark, f"{folder}/waiting", sort_by="id")
        before = F.col(batches.BATCH_COLUMN) < batch_id
        near = lambda ids: batches.near_values(F.col("id"), ids)
        rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            texts.append(rows.select(*KEY, "at", "text"), batch_id)  # with copies, of which lookups take one
            seen = texts.read().where(before & near(rows.select("id"))).select(*KEY)
            fresh = rows.select(*KEY).distinct().join(seen, KEY, "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
            new = first_deliveries(rows.where("own IS NOT NULL").select("own.*"))
            new = new.join(fresh.where(F.col("kind") == COMMENT).select(F.col("id").alias("comment_id")), "comment_id", "left_semi")
            woken = waiting.read(schema=WAITING_SCHEMA).where(before & near(fresh.select("id"))).join(fresh, KEY, "left_semi")
            open_ = new.select(*OWN).unionByName(woken.select(*OWN)).persist(StorageLevel.MEMORY_AND_DISK)

            known = texts.read().where(near(open_.select(F.explode(F.array("comment_id", "parent_id", "post_id")).alias("id"))))
            first = known.groupBy(*KEY).agg(F.min("at").alias("first"))
            of = lambda kind, key, name: first.where(F.col("kind") == kind).select(F.col("id").alias(key), F.col("first").alias(name))
            checked = open_.join(of(COMMENT, "parent_id", "parent_at"), "parent_id", "left").join(of(POST, "post_id", "post_at"), "post_id", "left")
            lacks_parent, lacks_post = F.col("parent_at").isNull(), F.col("post_at").isNull()
            ready = checked.where(~lacks_parent & ~lacks_post).withColumn("released_at", F.greatest("retrieved_at", "parent_at", "post_at"))
            held = checked.where(lacks_parent | lacks_post).select(
                *OWN,
                F.when(lacks_parent, COMMENT).otherwise(POST).alias("kind"),
                F.when(lacks_parent, F.col("parent_id")).otherwise(F.col("post_id")).alias("id"),
            )
            batches.write_batch(texts_at_release(ready, known), f"{folder}/released", batch_id)
            waiting.append(held, batch_id)
            open_.unpersist()
            fresh.unpersist()
        finally:
            rows.unpersist()

    return run


def start_releasing(arrived: DataFrame, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """Enrich a stream of ``arrivals`` into tables in ``folder``, which also holds the
    checkpoint."""
    return (
        arrived.writeStream.foreachBatch(release_batch(folder))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**(trigger or EVERY_FIVE_SECONDS))
        .start()
    )


def released(spark: SparkSession, folder: str) -> DataFrame:
    return batches.read_batches(spark, f"{folder}/released", RELEASED_SCHEMA).drop(batches.BATCH_COLUMN)


def still_waiting(spark: SparkSession, folder: str) -> DataFrame:
    """The comments that have not been released, with what each still lacks."""
    held = batches.read_batches(spark, f"{folder}/waiting", WAITING_SCHEMA).select(*OWN).dropDuplicates(["comment_id"])
    held = held.join(released(spark, folder), "comment_id", "left_anti")
    arrived = batches.read_batches(spark, f"{folder}/texts", TEXTS_SCHEMA).select(*KEY).distinct()
    of = lambda kind, key, name: arrived.where(F.col("kind") == kind).select(F.col("id").alias(key), F.lit(True).alias(name))
    held = held.join(of(COMMENT, "parent_id", "parent"), "parent_id", "left").join(of(POST, "post_id", "thread"), "post_id", "left")
    return held.select(*OWN, F.col("parent").isNull().alias("lacks_parent"), F.col("thread").isNull().alias("lacks_post"))
