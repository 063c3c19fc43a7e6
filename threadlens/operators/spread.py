"""How links travel between communities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.references import URL_PATTERN
from threadlens.functions.time import epoch_to_event_time

#: Punctuation that ends a sentence or closes markup around a link, not the link.
TRAILING = r"[)\].,;:!?*]+\z"


def shared_links(text: Column) -> Column:
    """The distinct links of a text, without the punctuation that follows them."""
    links = F.transform(F.regexp_extract_all(text, F.lit(URL_PATTERN), 0), lambda u: F.regexp_replace(u, TRAILING, ""))
    return F.array_distinct(F.filter(links, lambda u: u != F.lit("https://")))


def link_spread(comments: DataFrame) -> DataFrame:
    """One row per link and community that posted it, numbered by who posted it first.

    ``comments`` have one row per comment with its ``links``. They are reduced to one row per
    link and community before a link's communities are put in order, so a link that
    everyone posts makes no large group.
    """
    posted = comments.select(F.lower("channel").alias("channel"), "created_utc", "comment_id", "author", F.explode("links").alias("link"))
    first = F.min(F.struct("created_utc", "comment_id", "author")).alias("first")
    arrived = posted.groupBy("link", "channel").agg(first, F.count("*").alias("n_comments"))
    arrived = arrived.withColumn("first_at", epoch_to_event_time(F.col("first.created_utc")))
    order = Window.partitionBy("link").orderBy("first.created_utc", "first.comment_id")
    return arrived.select(
        "link",
        "channel",
        F.row_number().over(order).alias("position"),
        "first_at",
        (F.unix_seconds("first_at") - F.first(F.unix_seconds("first_at")).over(order)).alias("delay_s"),
        F.col("first.author").alias("first_author"),
        "n_comments",
    )
