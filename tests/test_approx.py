"""Approximate aggregates against exact answers computed here by brute force."""

from __future__ import annotations

import json
import math
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from threadlens.plans import enrichment, feed, inputs, landed, streams


def _latest(spark, tables):
    """Each comment's latest delivery, chosen in plain Python."""
    latest = {}
    for r in spark.read.parquet(f"{tables}/forum_comments.parquet").collect():
        if r.comment_id not in latest or r.retrieved_at > latest[r.comment_id].retrieved_at:
            latest[r.comment_id] = r
    return list(latest.values())


def test_distinct_authors_within_five_percent(spark, medium_tables):
    exact = defaultdict(set)
    for c in _latest(spark, medium_tables):
        if c.author is not None:
            hour = int(math.floor(c.created_utc)) // 3600 * 3600
            exact[(c.channel.lower(), hour)].add(c.author)
    got = {
        (r.channel, r.hs): r.n_authors_est
        for r in feed.approx_distinct_authors_window(spark, medium_tables)
        .withColumn("hs", F.unix_seconds("hour_start"))
        .collect()
    }
    assert set(got) == set(exact)
    for k, authors in exact.items():
        assert abs(got[k] - len(authors)) <= 0.05 * len(authors)


def _landed_references(spark, tables):
    from threadlens.functions.references import first_references

    rows = spark.read.parquet(f"{tables}/landed_records.parquet").select(
        F.unix_seconds("timestamp").alias("s"), first_references(F.col("comment")).alias("refs")
    )
    return [(r.s, ref.reference) for r in rows.collect() for ref in (r.refs or [])]


def test_distinct_references_within_five_percent(spark, medium_tables):
    per_hour = defaultdict(list)
    for s, ref in _landed_references(spark, medium_tables):
        if s is not None:
            per_hour[s // 3600 * 3600].append(ref)
    got = {
        r.hs: r
        for r in landed.approx_distinct_references_window(spark, medium_tables)
        .withColumn("hs", F.unix_seconds("hour_start"))
        .collect()
    }
    assert set(got) == set(per_hour)
    for hour, refs in per_hour.items():
        assert got[hour].n_references == len(refs)
        assert abs(got[hour].n_distinct_est - len(set(refs))) <= 0.05 * len(set(refs))


def test_heavy_hitters_meet_their_bounds(spark, medium_tables):
    counts = Counter(ref for _, ref in _landed_references(spark, medium_tables))
    total = sum(counts.values())
    got = {r.reference: r.count_est for r in landed.approx_top_references(spark, medium_tables).collect()}
    for ref, c in counts.items():
        if c >= 0.001 * total:
            assert ref in got
        if c < 0.0005 * total:
            assert ref not in got
    for ref, est in got.items():
        assert abs(est - counts[ref]) <= 0.0001 * total


def test_length_quantiles_meet_rank_bounds(spark, medium_tables):
    lengths = defaultdict(list)
    for c in _latest(spark, medium_tables):
        if c.body is not None:
            lengths[c.channel.lower()].append(len(c.body))
    got = {r.channel: r for r in feed.approx_comment_length_quantiles(spark, medium_tables).collect()}
    assert set(got) == set(lengths)
    for channel, values in lengths.items():
        values.sort()
        n = len(values)
        assert got[channel].n == n
        for p, q in ((0.5, got[channel].q50), (0.9, got[channel].q90), (0.99, got[channel].q99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks, (channel, p, q)
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_published_lines_parse_back_to_records(spark, small_tables):
    lines = {r.comment_id: r.value for r in enrichment.enriched_message_publish(spark, small_tables).collect()}
    enriched, _ = enrichment.enrich_feed(inputs.comment_feed(spark, small_tables), inputs.post_fetches(spark, small_tables))
    records = enriched.collect()
    assert set(lines) == {r.comment_id for r in records}
    for r in records:
        assert "\n" not in lines[r.comment_id]
        assert json.loads(lines[r.comment_id]) == {
            "comment": r.comment,
            "prev_comment": r.prev_comment,
            "post": r.post,
            "author": r.author,
            "created_utc": r.created_utc,
        }


def test_progress_reports_every_query(spark, small_tables):
    rows = streams.stream_progress_metrics(spark, small_tables).collect()
    assert {r.query for r in rows} == {"landing", "reference_totals", "top_terms"}
    landed_rows = sum(r.num_input_rows for r in rows if r.query == "landing")
    assert landed_rows == spark.read.parquet(f"{small_tables}/wire_messages.parquet").count()
