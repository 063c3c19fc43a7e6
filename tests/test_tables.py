"""Jobs that keep tables: keyed upserts, reject retries, the streaming deployment."""

from __future__ import annotations

from pyspark.sql import functions as F

from threadlens.operators import merge
from threadlens.plans import enrichment, landed, streams
from threadlens.plans.enrichment import retry_rejects


def test_upsert_inserts_replaces_and_is_idempotent(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    base = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "comment_id long, text string")
    merge.write_keyed_table(base, path, "comment_id", buckets=4)
    update = spark.createDataFrame([(2, "B"), (4, "D")], "comment_id long, text string")
    merge.upsert(spark, path, update, "comment_id")
    once = sorted(tuple(r) for r in merge.read_keyed_table(spark, path).collect())
    merge.upsert(spark, path, update, "comment_id")
    twice = sorted(tuple(r) for r in merge.read_keyed_table(spark, path).collect())
    assert once == [(1, "a"), (2, "B"), (3, "c"), (4, "D")]
    assert twice == once


def test_retry_removes_resolved_rejects(spark, scratch_dir):
    path = f"{scratch_dir}/rejects"
    spark.createDataFrame([(1, "missing_parent"), (2, "missing_post")], "comment_id long, reason string").write.parquet(path)
    enriched = spark.createDataFrame([(2,), (5,)], "comment_id long")
    outcome = sorted(tuple(r) for r in retry_rejects(spark, path, enriched).collect())
    assert outcome == [(1, "missing_parent", False), (2, "missing_post", True)]
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(1, "missing_parent")]


def test_feed_enrichment_reconciles(spark, small_tables):
    from threadlens.plans import inputs

    enriched, rejects = enrichment.enrich_feed(inputs.comment_feed(spark, small_tables), inputs.post_fetches(spark, small_tables))
    selected = (
        inputs.comments(spark, small_tables)
        .where(F.lower(F.upper("channel")).isin("eurocuplive", "hoopsnight", "courtline", "copafanzone"))
        .select("comment_id")
    )
    ids = enriched.select("comment_id").unionByName(rejects.select("comment_id"))
    assert ids.count() == selected.count()
    assert ids.exceptAll(selected).count() == 0


def test_streams_over_tables_stored_as_folders(spark, scratch_dir, small_tables):
    # Made-up landed records for the test: one without references, stored as a folder.
    rows = spark.createDataFrame(
        [("plain words here", None, None, "a", 1781956802.0)],
        "comment string, prev_comment string, post string, author string, created_utc double",
    ).selectExpr("*", "timestamp_seconds(CAST(created_utc AS BIGINT)) AS timestamp")
    rows.coalesce(1).write.parquet(f"{scratch_dir}/landed_records.parquet")
    spark.read.parquet(f"{small_tables}/stop_words.parquet").write.parquet(f"{scratch_dir}/stop_words.parquet")
    assert streams.reference_totals_stream(spark, scratch_dir).count() == 0
    ranking = streams.top_terms_stream(spark, scratch_dir).collect()
    assert sorted(r.word for r in ranking) == ["plain", "words"]


def test_an_upsert_computes_its_updates_once(spark, scratch_dir):
    path, computed = f"{scratch_dir}/once", spark.sparkContext.accumulator(0)

    def counted(key):
        computed.add(1)
        return key

    merge.write_keyed_table(spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "id long, v string"), path, "id", buckets=4)
    updates = spark.createDataFrame([(2, "B"), (3, "C"), (None, "D")], "id long, v string")
    merge.upsert(spark, path, updates.withColumn("id", F.udf(counted, "long")("id")), "id")
    assert computed.value == 3
    found = {tuple(r) for r in merge.read_keyed_table(spark, path).select("id", "v").collect()}
    assert found == {(1, "a"), (2, "B"), (3, "C"), (None, "c"), (None, "D")}
