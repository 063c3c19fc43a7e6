"""Laws the jobs' results obey, checked on the odd tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from threadlens.operators import references as refs
from threadlens.plans import feed, inputs, landed


def test_window_totals_sum_to_twelve_per_reference(spark, odd_tables):
    events = refs.reference_events(inputs.landed(spark, odd_tables), "comment", ["timestamp"])
    n = events.where(F.col("timestamp").isNotNull()).count()
    total = landed.reference_totals(spark, odd_tables).agg(F.sum("total_references")).first()[0]
    assert total == 12 * n


def test_counts_sum_to_totals_per_window(spark, odd_tables):
    counts = landed.reference_counts(spark, odd_tables).groupBy("window_start").agg(F.sum("count").alias("s"))
    totals = landed.reference_totals(spark, odd_tables)
    joined = totals.join(counts, "window_start", "full_outer")
    assert joined.where(F.col("s").isNull() | (F.col("s") != F.col("total_references"))).count() == 0


def test_enriched_and_rejected_partition_the_comments(spark, odd_tables):
    enriched = feed.thread_enrich(spark, odd_tables).select("comment_id")
    rejected = feed.thread_rejects(spark, odd_tables).select("comment_id")
    everyone = inputs.comment_feed(spark, odd_tables).select("comment_id").distinct()
    both = enriched.unionByName(rejected)
    assert both.count() == everyone.count()
    assert both.exceptAll(everyone).count() == 0


def test_reply_depth_is_parent_depth_plus_one(spark, odd_tables):
    depth = feed.reply_depth(spark, odd_tables)
    comments = inputs.comments(spark, odd_tables).select("comment_id", "parent_id")
    child = depth.join(comments, "comment_id")
    parent = depth.select(F.col("comment_id").alias("parent_id"), F.col("depth").alias("parent_depth"))
    pairs = child.join(parent, "parent_id")
    assert pairs.count() > 0
    assert pairs.where(F.col("depth") != F.col("parent_depth") + 1).count() == 0


def test_mentions_of_first_occurrences_equal_extraction(spark, odd_tables):
    first = feed.reference_extract_all(spark, odd_tables).where("occurrence = 1").select("comment_id", "kind", "reference")
    extracted = feed.reference_extract(spark, odd_tables).select("comment_id", "kind", "reference")
    assert first.exceptAll(extracted).count() == 0
    assert extracted.exceptAll(first).count() == 0
