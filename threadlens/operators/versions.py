"""Reducing re-deliveries: latest version per key and exact-duplicate removal."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, key: str, order_col: str, shared: bool = False) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col`` (a null
    ``order_col`` ranks lowest). Rows tied on ``(key, order_col)`` must be identical
    copies.

    By default a per-key top-1 window, which Spark limits on each map task before
    the shuffle, so a key delivered many times sends one row per task. With
    ``shared``, an aggregate keeping the whole row of the greatest order value,
    also combined per task: every consumer of the result shares that aggregate
    whatever columns it reads, so a self-join (a comment and its parent) scans and
    shuffles the table once instead of once per side.
    """
    if shared:
        rank = F.struct(F.col(order_col).isNotNull(), F.col(order_col))
        return df.groupBy(key).agg(F.max_by(F.struct(*df.columns), rank).alias("_latest")).select("_latest.*")
    w = Window.partitionBy(key).orderBy(F.col(order_col).desc_nulls_last())
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def latest_comments(comments: DataFrame, shared: bool = False) -> DataFrame:
    """Each comment in its latest delivery (greatest ``retrieved_at``)."""
    return latest_rows(comments, "comment_id", "retrieved_at", shared)


def latest_posts(posts: DataFrame) -> DataFrame:
    """Each post in its latest fetch (greatest ``fetched_at``). An aggregate rather than
    a window, so that Spark can split a join with the comments of one huge post."""
    return latest_rows(posts, "post_id", "fetched_at", shared=True)


def exact_dedup(df: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns; nulls compare equal.

    A hash aggregate on every column, combined map-side first, so repeated rows
    collapse before they are shuffled.
    """
    return df.distinct()
