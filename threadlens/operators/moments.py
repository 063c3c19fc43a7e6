"""Moments when a community suddenly starts writing, and the words that mark them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.operators.tfidf import SCORE_DECIMALS

#: Comments a minute of a moment has at least, also as a share of those in the minutes before it.
LEAST_COMMENTS, LEAST_SHARE = 10, 0.1
MINUTES_BEFORE = 30
WORDS = 5


def bursts(per_minute: DataFrame) -> DataFrame:
    """``channel``, ``first`` and ``last`` minute of every unbroken run of minutes in which
    the channel wrote much more than in the half hour before each. ``per_minute`` has ``channel``,
    ``minute`` (a number) and ``n`` comments. The first half hour of a channel has no bursts,
    as there is nothing to compare it with."""
    channel = Window.partitionBy("channel")
    in_time = channel.orderBy("minute")
    before = F.coalesce(F.sum("n").over(in_time.rangeBetween(-MINUTES_BEFORE, -1)), F.lit(0))
    known = F.min("minute").over(channel) < F.col("minute") - MINUTES_BEFORE
    compared = per_minute.select("channel", "minute", "n", before.alias("before"), known.alias("known"))
    # n / before >= 0.1, in whole numbers
    bursting = compared.where(F.col("known") & (F.col("n") >= LEAST_COMMENTS) & (F.col("n") * round(1 / LEAST_SHARE) >= F.col("before")))
    run = F.col("minute") - F.row_number().over(in_time)
    return bursting.select("channel", "minute", run.alias("run")).groupBy("channel", "run").agg(
        F.min("minute").alias("first"), F.max("minute").alias("last")
    ).drop("run")


def moments(comments: DataFrame, tokens: Column) -> DataFrame:
    """``channel``, ``start_at``, ``end_at``, ``n_comments`` and ``words`` of every burst. The words
    are those whose share of comments rose most over the half hour before the burst.

    ``comments`` have ``channel`` and ``minute``; their ``tokens`` are taken only near bursts. Words are counted per minute before
    they meet the bursts, on equal minutes, so a busy minute is one row per word by then. The
    number of comments travels along as the count of the null word.
    """
    per_minute = comments.groupBy("channel", "minute").agg(F.count("*").alias("n"))
    found = bursts(per_minute)
    minutes = found.select("channel", "first", "last", F.explode(F.sequence(F.col("first") - MINUTES_BEFORE, F.col("last"))).alias("minute"))
    words = F.concat(F.array(F.lit(None).cast("string")), F.array_distinct(tokens))
    near = comments.join(minutes.select("channel", "minute").distinct(), ["channel", "minute"], "left_semi")
    counts = near.select("channel", "minute", F.explode(words).alias("word")).groupBy("channel", "minute", "word").agg(F.count("*").alias("n"))
    within = F.col("minute") >= F.col("first")
    count = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    met = counts.join(minutes, ["channel", "minute"]).groupBy("channel", "first", "last", "word").agg(
        count(within).alias("here"), count(~within).alias("before")
    )
    sizes = met.where("word IS NULL").select("channel", "first", "last", F.col("here").alias("all_here"), F.col("before").alias("all_before"))
    share_before = F.when(F.col("all_before") > 0, F.col("before") / F.col("all_before")).otherwise(0.0)
    rise = F.round(F.col("here") / F.col("all_here") - share_before, SCORE_DECIMALS)
    rises = met.where("word IS NOT NULL AND here > 0").join(sizes.drop("last"), ["channel", "first"]).select("channel", "first", "word", rise.alias("rise"))
    order = Window.partitionBy("channel", "first").orderBy(F.desc("rise"), "word")
    top = rises.where("rise > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= WORDS)
    marked = top.groupBy("channel", "first").agg(F.array_sort(F.collect_list(F.struct("rank", "word")))["word"].alias("words"))
    return sizes.join(marked, ["channel", "first"], "left").select(
        "channel",
        F.timestamp_seconds(F.col("first") * 60).alias("start_at"),
        F.timestamp_seconds((F.col("last") + 1) * 60).alias("end_at"),
        F.col("all_here").alias("n_comments"),
        F.coalesce("words", F.array().cast("array<string>")).alias("words"),
    )
