"""Jobs over the comment feed: versions, enrichment, activity and references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.references import all_references, first_references
from threadlens.functions.text import tokens
from threadlens.functions.time import floor_time
from threadlens.operators import activity, approx, enrich, growth, influence, moments, spread, threads
from threadlens.operators import references as refs
from threadlens.operators.versions import exact_dedup, latest_comments
from threadlens.plans import inputs
from threadlens.workspace import run_folder


def channel_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows, repeats included, of the selected communities, matched ignoring case."""
    return enrich.select_channels(inputs.comment_feed(spark, tables_dir), inputs.SELECTED_CHANNELS)


def comment_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each comment in its latest delivery, all columns unchanged."""
    return latest_comments(inputs.comment_feed(spark, tables_dir))


def comment_exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed without rows that repeat another row exactly."""
    return exact_dedup(inputs.comment_feed(spark, tables_dir))


def post_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post in its latest fetch, all columns unchanged."""
    return inputs.posts(spark, tables_dir)


def _lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = inputs.comments(spark, tables_dir, shared=True).drop("event_time")
    return enrich.thread_lookup(c, c, inputs.posts(spark, tables_dir))


def thread_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every comment, of any community, with its parent's body and its post's text;
    comments whose parent or post is unknown are left out."""
    return enrich.enriched(_lookup(spark, tables_dir))


def thread_enrich_keep_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every comment enriched where possible, with flags for what was found."""
    return _lookup(spark, tables_dir)


def thread_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comments enrichment skips, with the first reason."""
    return enrich.rejects(_lookup(spark, tables_dir))


def thread_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per thread: comments, top-level comments, authors, first and last time, post known."""
    return activity.thread_summary(inputs.comments(spark, tables_dir), inputs.post_fetches(spark, tables_dir))


def reply_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each comment's thread root and depth, following parent links."""
    return threads.reply_depth(inputs.comments(spark, tables_dir))


def hot_threads_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten threads with most comments written in each hour."""
    return activity.hot_threads(inputs.comments(spark, tables_dir), inputs.posts(spark, tables_dir))


def channel_minute_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments, distinct authors and gone comments per community and minute."""
    return activity.channel_minute_activity(inputs.comments(spark, tables_dir, gone=activity.is_gone(F.col("body"))))


def author_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: comments, communities, threads and active period."""
    return activity.author_activity(inputs.comments(spark, tables_dir))


def approx_distinct_authors_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors per community and hour."""
    c = inputs.comments(spark, tables_dir).where(F.col("author").isNotNull())
    return c.groupBy(F.lower("channel").alias("channel"), floor_time(F.col("event_time"), 3600).alias("hour_start")).agg(
        approx.approx_distinct(F.col("author")).alias("n_authors_est")
    )


def approx_comment_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of comment length per community."""
    c = inputs.comments(spark, tables_dir, length=F.length("body")).where(F.col("length").isNotNull())
    q = approx.length_quantiles(c, F.lower("channel"), F.col("length"))
    return q.select(F.col("_g").alias("channel"), "n", "q50", "q90", "q99")


def _reference_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = inputs.comments(spark, tables_dir, found=first_references(F.col("body")))
    return refs.unnested(c, F.col("found"), ["comment_id", "channel", "event_time"])


def reference_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each comment's first user, community and URL reference as event rows."""
    return _reference_events(spark, tables_dir).select("comment_id", "event_time", "kind", "reference")


def reference_extract_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user, community and URL reference of each comment, numbered per kind."""
    c = inputs.comments(spark, tables_dir, found=all_references(F.col("body")))
    return c.select("comment_id", F.explode("found").alias("r")).select(
        "comment_id", "r.kind", F.col("r.occurrence").cast("int").alias("occurrence"), "r.reference"
    )


def channel_reference_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References and referencing comments per community and hour."""
    e = _reference_events(spark, tables_dir)
    return e.groupBy(F.lower("channel").alias("channel"), floor_time(F.col("event_time"), 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_references"), F.countDistinct("comment_id").alias("n_comments")
    )


def url_host_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First URL references per host, and distinct URLs per host."""
    return refs.url_host_counts(_reference_events(spark, tables_dir))


def mention_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The who-mentions-whom graph of authors and mentioned users."""
    return refs.mention_edges(inputs.comments(spark, tables_dir, mentions=refs.mention_counts(F.col("body"))))


def reply_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors ranked by the replies they draw, those of influential authors counting more."""
    replies = influence.reply_counts(inputs.comments(spark, tables_dir, shared=True))
    return influence.influence(replies, run_folder(spark, "influence"))


def _dated_comments(spark: SparkSession, tables_dir: str, **derived) -> DataFrame:
    """One row per comment, without those whose time no calendar can hold."""
    return inputs.comments(spark, tables_dir, **derived).where("event_time IS NOT NULL")


def link_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each link, the communities that posted it, in order, with who brought it there."""
    return spread.link_spread(_dated_comments(spark, tables_dir, links=spread.shared_links(F.col("body"))))


def match_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moments when a community suddenly writes much more, with the words that mark them."""
    minute = F.floor(F.unix_seconds("event_time") / 60).alias("minute")
    written = _dated_comments(spark, tables_dir).select(F.lower("channel").alias("channel"), minute, "body")
    return moments.moments(written, tokens(F.col("body"), inputs.stop_words(spark, tables_dir)))


def thread_growth_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many comments the threads of the later half of the feed get within two hours,
    forecast from their first 15 minutes by what the threads of the earlier half did."""
    written = _dated_comments(spark, tables_dir).select("post_id", "parent_id", "author", "created_utc")
    first, last = written.agg(F.min("created_utc"), F.max("created_utc")).first()
    if first is None:
        first = last = 0.0
    folder = f"{run_folder(spark, 'growth')}/threads"
    growth.early_signs(written).write.parquet(folder)  # learnt from and forecast, so computed once
    half, start = F.lit((first + last) / 2), F.col("start")
    return growth.forecast_growth(
        spark.read.parquet(folder),
        learn=start + growth.GROWN_AT <= half,
        forecast=(start + growth.JUDGED_AT >= half) & (start + growth.GROWN_AT <= F.lit(last)),
    )
