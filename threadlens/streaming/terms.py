"""Top TF-IDF terms per tumbling window, as a stream that rescores a window
whenever it gains rows, however late.

One new document changes a window's document count and with it every score in the
window. What the scores are made of adds up, though: how many documents hold a word how
often. Each micro-batch:

1. counts its own documents into such a histogram and adds it to a table, sorted by window;
2. sums up the histograms of the windows it touched, and only those;
3. scores those windows and writes their complete rankings to the result table.

So a late row costs its window's histogram, never the texts that came before. The current
ranking of a window is the one written by the latest batch that touched it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadlens.functions.text import tokens
from threadlens.operators import tfidf
from threadlens.streaming import batches
from threadlens.streaming.triggers import EVERY_FIVE_SECONDS

WINDOW = ["window_start", "window_end"]
WINDOW_KEY = "window_id"
#: When the rows of a window arrived, where that is known.
ARRIVED = "arrived"


def window_rows(landed: DataFrame, seconds: int = 60, arrived: Column | None = None) -> DataFrame:
    """Landed rows with a time: ``window_id`` (epoch seconds of the start of their
    epoch-aligned window), ``comment`` and ``arrived``."""
    s = F.unix_seconds(F.col("timestamp"))
    arrived = F.lit(None).cast("timestamp") if arrived is None else arrived
    return landed.where(F.col("timestamp").isNotNull()).select(
        (s - F.pmod(s, F.lit(seconds))).alias(WINDOW_KEY), "comment", arrived.alias(ARRIVED)
    )


def window_histogram(rows: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """How many documents of each window hold each word how often, and when the last of
    them ``arrived``."""
    docs = rows.select(WINDOW_KEY, ARRIVED, tokens(F.col("comment"), stop_words).alias("tokens"))
    return tfidf.histogram(docs, [WINDOW_KEY], latest=[ARRIVED])


def added_up(histograms: DataFrame) -> DataFrame:
    """Histograms of several batches as one, which counts as written by the last."""
    last = F.max(batches.BATCH_COLUMN).alias(batches.BATCH_COLUMN)
    return histograms.groupBy(WINDOW_KEY, "word", "tf").agg(F.sum("n_cells").alias("n_cells"), last)


def rankings(cells: DataFrame, seconds: int, k: int, vocab_size: int) -> DataFrame:
    """The top cells of every window, given its histogram."""
    hist, weights = tfidf.fit_histogram(cells, [WINDOW_KEY], vocab_size)
    start = F.col(WINDOW_KEY)
    return tfidf.top_cells(hist, weights, [WINDOW_KEY], k).select(
        WINDOW_KEY,
        "word",
        "tfidf",
        F.col("rank").cast("int").alias("rank"),
        F.timestamp_seconds(start).alias("window_start"),
        F.timestamp_seconds(start + seconds).alias("window_end"),
    )


def rescore_batch(
    stop_words: Sequence[str],
    history_path: str,
    result_path: str,
    seconds: int = 60,
    k: int = tfidf.DEFAULT_TOP_K,
    vocab_size: int = tfidf.DEFAULT_VOCAB_SIZE,
):
    """The ``foreachBatch`` function of the ranking stream."""

    def run(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        history = batches.StreamTable(spark, history_path, WINDOW_KEY, added_up)
        new = window_histogram(rows, stop_words).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = new.groupBy(WINDOW_KEY).agg(F.max(ARRIVED).alias("rescored_at"))
            history.append(new.drop(ARRIVED), batch_id)
            near = batches.near_values(F.col(WINDOW_KEY), touched.select(WINDOW_KEY))
            cells = history.read().where(near).join(touched.select(WINDOW_KEY), WINDOW_KEY, "left_semi")
            ranking = rankings(tfidf.merged_histogram(cells, [WINDOW_KEY]), seconds, k, vocab_size)
            ranking = ranking.join(touched, WINDOW_KEY).select("word", "tfidf", "rank", *WINDOW, "rescored_at")
            batches.write_batch(ranking, result_path, batch_id, batches.keep_latest("window_start"))
        finally:
            new.unpersist()

    return run


def start_top_terms(
    landed: DataFrame,
    stop_words: Sequence[str],
    history_path: str,
    result_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    seconds: int = 60,
    k: int = tfidf.DEFAULT_TOP_K,
    query_name: str | None = None,
    arrived: Column | None = None,
) -> StreamingQuery:
    """Rank the terms of a stream of landed rows. With ``arrived``, a column of the rows,
    each ranking says when the last row came that it was rescored for."""
    writer = (
        window_rows(landed, seconds, arrived)
        .writeStream.foreachBatch(rescore_batch(stop_words, history_path, result_path, seconds, k))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or EVERY_FIVE_SECONDS))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


RANKING_SCHEMA = (
    "word string, tfidf double, rank int, window_start timestamp, window_end timestamp, rescored_at timestamp, "
    f"{batches.BATCH_COLUMN} long"
)


def latest_rankings(spark: SparkSession, result_path: str, arrivals: bool = False) -> DataFrame:
    """Each window's ranking from the latest batch that rescored it; with ``arrivals``,
    also ``rescored_at``."""
    rows = batches.latest_rows(batches.read_batches(spark, result_path, RANKING_SCHEMA), ["window_start"])
    return rows if arrivals else rows.drop("rescored_at")
