"""Words that a time window uses more than the window directly before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.operators.tfidf import DEFAULT_TOP_K, SCORE_DECIMALS


def rising_words(docs: DataFrame, start: str, seconds: int, k: int = DEFAULT_TOP_K) -> DataFrame:
    """``start``, ``rank``, ``word``, ``n_comments``, ``share`` and ``rise`` of the ``k`` words
    per window whose share of documents rose most.

    ``docs`` have the start of their window and ``tokens``. A window without documents in the
    one before it has nothing to be compared with and gets no rows. Every count is also sent
    to the window after its own, so a word's two counts meet in one aggregate, not in a join;
    so do the numbers of documents, as those of the null word.
    """
    words = F.concat(F.array(F.lit(None).cast("string")), F.array_distinct("tokens"))
    counts = docs.select(start, F.explode(words).alias("word")).groupBy(start, "word").agg(F.count("*").alias("n"))
    later = F.timestamp_seconds(F.unix_seconds(F.col(start)) + seconds)
    both = counts.select(
        "word", "n", F.explode(F.array(F.struct(F.col(start).alias("at"), F.lit(True).alias("own")), F.struct(later.alias("at"), F.lit(False).alias("own")))).alias("to")
    )
    count = lambda own: F.sum(F.when(F.col("to.own") == own, F.col("n")).otherwise(0))
    met = both.groupBy(F.col("to.at").alias(start), "word").agg(count(True).alias("n_comments"), count(False).alias("before"))
    sizes = met.where("word IS NULL").select(start, F.col("n_comments").alias("all_here"), F.col("before").alias("all_before"))
    share = F.col("n_comments") / F.col("all_here")
    rises = (
        met.where("word IS NOT NULL AND n_comments > 0")
        .join(sizes.where("all_here > 0 AND all_before > 0"), start)
        .select(start, "word", "n_comments", share.alias("share"), (share - F.col("before") / F.col("all_before")).alias("rise"))
    )
    rounded = F.round("rise", SCORE_DECIMALS)
    order = Window.partitionBy(start).orderBy(rounded.desc(), "word")
    return rises.where(rounded > 0).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
