"""Influence of authors in the network of replies: PageRank with weighted links.

An author passes their score on to those they reply to, in proportion to the number of
replies; authors who reply to nobody pass it on to all. The iteration stops by a bound on
the error of every single score, not by how little the scores still change in total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAMPING = 0.85
#: Largest relative error of a score.
ERROR = 0.0005


def reply_counts(comments: DataFrame) -> DataFrame:
    """``writer``, ``to`` and the number ``n`` of replies between different, known authors.
    ``comments`` has one row per comment."""
    parents = comments.where("author IS NOT NULL").select(F.col("comment_id").alias("parent_id"), F.col("author").alias("to"))
    replies = comments.where("author IS NOT NULL").select("parent_id", F.col("author").alias("writer"))
    return replies.join(parents, "parent_id").where("writer <> to").groupBy("writer", "to").agg(F.count("*").alias("n"))


def influence(replies: DataFrame, folder: str) -> DataFrame:
    """``author``, ``n_replies`` received and ``score``, which is positive and sums to 1.
    Rounds are written to ``folder``, which must be new.

    Where one more round changes no score by more than ``ERROR`` times the least score an
    author can have, the solution lies within about that share of every score: scaled up or
    down by it, the scores bound the solution from above and below."""
    spark = replies.sparkSession
    replies.write.parquet(f"{folder}/replies")
    replies = spark.read.parquet(f"{folder}/replies")
    written = replies.groupBy("writer").agg(F.sum("n").alias("written"))
    links = replies.join(written, "writer").select("writer", "to", (F.col("n") / F.col("written")).alias("share"))
    links.repartition("writer").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    sides = F.array(F.struct(F.col("writer").alias("author"), F.lit(0).cast("long").alias("got"), F.lit(True).alias("writes")),
                    F.struct(F.col("to").alias("author"), F.col("n").alias("got"), F.lit(False).alias("writes")))
    authors = replies.select(F.explode(sides).alias("s")).groupBy("s.author").agg(F.sum("s.got").alias("n_replies"), F.max("s.writes").alias("writes"))
    authors.write.parquet(f"{folder}/authors")
    authors = spark.read.parquet(f"{folder}/authors")
    n = authors.count()
    scores = authors.select("*", F.lit(1 / max(n, 1)).alias("score"), F.lit(1.0).alias("change"))
    k = 0
    while n:
        scores.write.parquet(f"{folder}/{k}")
        scores = spark.read.parquet(f"{folder}/{k}")
        k += 1
        change, idle = scores.agg(F.max("change"), F.sum(F.when(F.col("writes"), 0.0).otherwise(F.col("score")))).first()
        least = (1 - DAMPING) / n
        if change <= ERROR * least:
            break
        passed = scores.select(F.col("author").alias("writer"), "score").join(links, "writer")
        passed = passed.groupBy(F.col("to").alias("author")).agg(F.sum(F.col("score") * F.col("share")).alias("passed"))
        new = F.lit(least + DAMPING * idle / n) + DAMPING * F.coalesce("passed", F.lit(0.0))
        scores = scores.join(passed, "author", "left").select("author", "n_replies", "writes", new.alias("score"), F.abs(new - F.col("score")).alias("change"))
    return scores.select("author", "n_replies", "score")
