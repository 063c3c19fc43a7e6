"""Reference events and their counts over time windows.

A comment yields 0 to 3 reference events (first match of each kind). Sliding
windows are 60 s long and start every 5 s since the epoch, half-open, so each
event lies in 12 windows; windows without references produce no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.references import first_references, mentioned_users, url_host
from threadlens.functions.text import term_counts


def reference_events(df: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``kind`` and ``reference``, one row per first match of each
    kind in ``text_col``. Null or empty text yields nothing. One scan and one explode
    replace a union of three filtered scans."""
    return unnested(df, first_references(F.col(text_col)), keep)


def unnested(df: DataFrame, found: Column, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``kind`` and ``reference`` of every element of ``found``."""
    return df.select(*keep, F.explode(found).alias("_ref")).select(*keep, "_ref.kind", "_ref.reference")


def sliding_windows(ts: Column, size_seconds: int = 60, slide_seconds: int = 5) -> Column:
    return F.window(ts, f"{size_seconds} seconds", f"{slide_seconds} seconds")


def window_totals(events: DataFrame, time_col: str, size_seconds: int = 60, slide_seconds: int = 5) -> DataFrame:
    """``(window_start, window_end, total_references)`` per sliding window.

    The events are narrowed to their time before the 12-way window expansion, and
    counts are combined map-side, so only per-window partial counts are shuffled.
    """
    return (
        events.select(time_col)
        .groupBy(sliding_windows(F.col(time_col), size_seconds, slide_seconds).alias("w"))
        .agg(F.count(F.lit(1)).alias("total_references"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total_references")
    )


def window_reference_counts(events: DataFrame, time_col: str, size_seconds: int = 60, slide_seconds: int = 5) -> DataFrame:
    """``(window_start, window_end, reference, count)`` per sliding window and text."""
    return (
        events.select(time_col, "reference")
        .groupBy(sliding_windows(F.col(time_col), size_seconds, slide_seconds).alias("w"), "reference")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "reference", "count")
    )


def window_reference_counts_by_slot(
    events: DataFrame, time_col: str, size_seconds: int = 60, slide_seconds: int = 5
) -> DataFrame:
    """The rows of :func:`window_reference_counts`, for tables rather than streams.

    References are counted per slot of ``slide_seconds`` first. The slots of a reference
    then meet in one partition, where each is added to the windows that hold it, so
    nothing is shuffled once per window. A reference has one row per slot at most.
    """
    s = F.unix_seconds(F.col(time_col))
    slots = (
        events.where(s.isNotNull())
        .groupBy((s - F.pmod(s, F.lit(slide_seconds))).alias("_slot"), "reference")
        .agg(F.count(F.lit(1)).alias("_n"))
        .repartition("reference")
    )
    starts = F.sequence(F.col("_slot") - F.lit(size_seconds - slide_seconds), F.col("_slot"), F.lit(slide_seconds).cast("long"))
    return (
        slots.select("reference", "_n", F.explode(starts).alias("_start"))
        .groupBy("reference", "_start")
        .agg(F.sum("_n").alias("count"))
        .select(
            F.timestamp_seconds("_start").alias("window_start"),
            F.timestamp_seconds(F.col("_start") + F.lit(size_seconds)).alias("window_end"),
            "reference",
            "count",
        )
    )


def window_kind_totals(events: DataFrame, time_col: str, size_seconds: int = 60, slide_seconds: int = 5) -> DataFrame:
    """``(window_start, window_end, kind, total_references)`` per sliding window and kind."""
    return (
        events.select(time_col, "kind")
        .groupBy(sliding_windows(F.col(time_col), size_seconds, slide_seconds).alias("w"), "kind")
        .agg(F.count(F.lit(1)).alias("total_references"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "kind", "total_references")
    )


def minute_kind_totals(events: DataFrame, time_col: str, seconds: int = 60) -> DataFrame:
    """References per tumbling window and kind."""
    return (
        events.groupBy(F.window(F.col(time_col), f"{seconds} seconds").alias("w"), "kind")
        .agg(F.count(F.lit(1)).alias("n_references"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "kind", "n_references")
    )


def top_references(events: DataFrame, time_col: str, seconds: int = 60, k: int = 10) -> DataFrame:
    """The ``k`` most frequent reference texts per tumbling window, ties by text."""
    counts = (
        events.groupBy(F.window(F.col(time_col), f"{seconds} seconds").alias("w"), "reference")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "reference", "count")
    )
    w = Window.partitionBy("window_start").orderBy(F.col("count").desc(), F.col("reference").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("window_start", "window_end", "rank", "reference", "count")
    )


def url_host_counts(events: DataFrame) -> DataFrame:
    """``(host, n_urls, distinct_urls)`` over URL reference events."""
    return (
        events.where(F.col("kind") == "url")
        .groupBy(url_host(F.col("reference")).alias("host"))
        .agg(F.count(F.lit(1)).alias("n_urls"), F.countDistinct("reference").alias("distinct_urls"))
    )


def mention_counts(text: Column) -> Column:
    """How often a text mentions each user."""
    return term_counts(mentioned_users(text))


def mention_edges(comments: DataFrame) -> DataFrame:
    """Who mentions whom: ``(from_author, to_user, n_mentions, n_comments)``.

    ``comments`` holds one row per comment with ``author`` and ``mentions``, the
    :func:`mention_counts` of its text. Mentions are counted inside each row first, so
    the shuffle carries (author, user) partial sums and no comment ids.
    """
    per_comment = comments.where(F.col("author").isNotNull()).select(
        F.col("author").alias("from_author"), F.explode("mentions").alias("m")
    )
    return per_comment.groupBy("from_author", F.col("m.word").alias("to_user")).agg(
        F.sum("m.tf").alias("n_mentions"), F.count(F.lit(1)).alias("n_comments")
    )
