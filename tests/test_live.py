"""Jobs that follow the feed: the same result however arrivals are grouped, also when a
batch runs again or a stream is stopped and started."""

from __future__ import annotations

import random
import shutil
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from compare import diff
from pyspark.sql import functions as F
from test_streams import START, rows_of, written_in_turn
from threadlens.operators import influence, merge, purge, tfidf
from threadlens.operators.references import reference_events, window_totals
from threadlens.streaming import batches, inbox
from threadlens.streaming.terms import window_histogram


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A made-up feed for the test: replies before and after their parents, deliveries
    again with edited, deleted or null bodies, exact copies, and posts fetched twice."""
    folder, pick = str(tmp_path_factory.mktemp("feed")), random.Random(5)
    comments = []
    for k in range(120):
        parent = pick.choice([None, pick.randrange(1, 120), 999])
        own = (k + 1, parent, pick.randrange(6), pick.choice(["EuroCupLive", "courtline", "other"]), pick.choice(["ann", "bob", None]))
        at = START + pick.randrange(3000)
        for text in pick.choice([["first"], ["first", "edited"], ["first", "[deleted]"], ["first", None], [None]]):
            comments.append((*own, text and f"{text} {k} /u/ann", float(at - 9), at))
            at += pick.randrange(1, 900)
    comments += comments[::17]
    posts = [(k, "courtline", "a", "t", f"{v} {k}", 0.0, START + 700 * k + 900 * v) for k in range(5) for v in (0, 1)]
    timed = lambda rows, schema, at: spark.createDataFrame(rows, schema).withColumn(at, F.timestamp_seconds(at))
    feed = timed(sorted(comments, key=lambda r: r[-1]), "comment_id long, parent_id long, post_id long, channel string, author string, body string, created_utc double, retrieved_at long", "retrieved_at")
    feed.coalesce(1).write.parquet(f"{folder}/forum_comments.parquet")
    fetches = timed(posts, "post_id long, channel string, author string, title string, selftext string, created_utc double, fetched_at long", "fetched_at")
    fetches.coalesce(1).write.parquet(f"{folder}/forum_posts.parquet")
    # DuckDB reads single files
    for name in ("forum_comments", "forum_posts"):
        part = next(Path(f"{folder}/{name}.parquet").glob("*.parquet"))
        Path(f"{folder}/sql").mkdir(exist_ok=True)
        shutil.copy(part, f"{folder}/sql/{name}.parquet")
    return folder


def in_parts(spark, df, at, parts, folder):
    """Rows of ``df`` in order of time as a stream of so many files."""
    rows = df.orderBy(at).collect()
    size = -(-len(rows) // parts)
    return written_in_turn(spark, [rows[k : k + size] for k in range(0, len(rows), size)], df.schema, folder)


def feed(spark, tables):
    return spark.read.parquet(f"{tables}/forum_comments.parquet")


def test_notices_are_sent_once_also_after_a_restart(spark, scratch_dir):
    # made-up deliveries: a reply before its parent, and a mention added by an edit
    rows = [
        (2, 1, "bob", "hello", 10), (1, None, "ann", "see /u/bob and /u/ann", 20), (2, 1, "bob", "hello /u/cid", 30),
        (2, 1, None, "[deleted]", 40), (3, 2, None, "to /u/cid", 50), (3, 2, None, "to /u/cid", 50), (4, 1, "ann", "mine", 60),
    ]
    schema = "comment_id long, parent_id long, author string, body string, at long"
    deliveries = spark.createDataFrame(rows, schema).withColumn("retrieved_at", F.timestamp_seconds("at"))
    run = inbox.notify_batch(scratch_dir)
    for batch, at in enumerate((10, 20, 20, 30, 40, 50, 60)):
        # the delivery of second 20 comes again, as after a failure
        run(deliveries.where(F.col("at") == at), batch - (batch > 1))
    found = inbox.notices(spark, scratch_dir).withColumn("notified_at", F.unix_seconds("notified_at"))
    assert sorted(map(tuple, found.collect()), key=lambda r: (r[4], r[0], r[2])) == [
        ("ann", 2, "reply", "bob", 20), ("bob", 1, "mention", "ann", 20), ("cid", 2, "mention", "bob", 30),
        ("bob", 3, "reply", None, 50), ("cid", 3, "mention", None, 50),
    ]


def test_second_purge_writes_nothing(spark, scratch_dir):
    records = spark.createDataFrame([(1, "a", "x", 9), (2, "b", "a", 1), (3, "c", "a", 1)], "comment_id long, comment string, prev_comment string, parent_id long")
    table, index = f"{scratch_dir}/records", f"{scratch_dir}/index"
    purge.store_records(records, table, index)
    gone = spark.createDataFrame([(1, None), (3, "[removed]")], "comment_id long, body string")
    files = lambda: {r.f for r in spark.read.parquet(table).select(F.input_file_name().alias("f")).collect()}
    purge.purge(spark, table, index, gone)
    assert rows_of(merge.read_keyed_table(spark, table).select("comment_id", F.coalesce("comment", F.lit("-")), F.coalesce("prev_comment", F.lit("-")))) == [
        (1, "-", "x"), (2, "b", "-"), (3, "[removed]", "-")
    ]
    before = files()
    purge.purge(spark, table, index, gone)
    assert files() == before


def test_update_changes_given_keys_and_leaves_other_buckets(spark, scratch_dir):
    table = f"{scratch_dir}/table"
    rows = [(k, f"text {k}") for k in range(200)] + [(None, "no key"), (7, "text 7")]
    merge.write_keyed_table(spark.createDataFrame(rows, "id long, text string"), table, "id")
    files = lambda: {r.f for r in spark.read.parquet(table).select(F.input_file_name().alias("f")).collect()}
    before = files()
    changes = spark.createDataFrame([(7, None), (8, "text 8"), (999, "new"), (None, "x")], "id long, given string")
    merge.update(spark, table, changes, "id", {"text": F.col("given")})
    expected = Counter((k, None if k == 7 else text) for k, text in rows)
    assert Counter(map(tuple, merge.read_keyed_table(spark, table).select("id", "text").collect())) == expected
    assert len(files() - before) == 1


def test_parents_are_found_without_shuffling_comments_that_have_no_reply(spark):
    versions = spark.range(20_000).select(F.col("id").alias("comment_id"), F.lit("text").alias("body"))
    wanted = spark.range(0, 20_000, 100).select(F.when(F.col("id") > 0, F.col("id")).alias("parent_id"))
    found = batches.possible_matches(versions, "comment_id", wanted)
    ids = [r.comment_id for r in found.collect()]
    assert set(range(100, 20_000, 100)) <= set(ids) and len(ids) == len(set(ids)) < 250
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_histogram_tells_when_rows_of_a_window_arrived(spark):
    # made-up comments, one of them without words
    rows = spark.range(4).selectExpr("id DIV 2 * 60 AS window_id", "if(id = 3, '', 'late goal') AS comment", "timestamp_seconds(id) AS arrived")
    found = window_histogram(rows, []).groupBy("window_id").agg(F.unix_seconds(F.max("arrived")).alias("s"))
    assert {tuple(r) for r in found.collect()} == {(0, 1), (60, 3)}


def test_many_batches_become_few_parts(spark, scratch_dir):
    latest = batches.StreamTable(spark, f"{scratch_dir}/latest", combine=batches.keep_latest("k"))
    every = batches.StreamTable(spark, f"{scratch_dir}/every", sort_by="k")
    batch = lambda n: spark.createDataFrame([(k, n) for k in (n % 3, 7)], "k long, n long")
    for n in range(20):
        latest.append(batch(n), n)
        every.append(batch(n), n)
        every.append(batch(n + 100), n)  # the batch again
    assert rows_of(every.read()) == sorted((k, n, n) for n in range(20) for k in (n % 3, 7))
    for n in (0, 7, 11):
        assert rows_of(every.read(up_to=n)) == sorted((k, m, m) for m in range(n + 1) for k in (m % 3, 7))
    assert rows_of(batches.latest_rows(latest.read(), ["k"])) == [(0, 18), (1, 19), (2, 17), (7, 19)]
    assert latest.read().count() < 20
    assert len(every._current()[1]["parts"]) == 6 and len(every.unused_parts()) == 16


def test_ranges_cover_all_values(spark):
    pick = random.Random(3)
    for values in ([5], [0, 10**12], [pick.randrange(10**9) for _ in range(300)], [-3, None, 4]):
        table = spark.createDataFrame([(v,) for v in values], "v long")
        assert table.where(batches.near_values(F.col("v"), table, most=4)).count() == len([v for v in values if v is not None])
    near = batches.near_values(F.col("id"), spark.createDataFrame([(1,), (10**6,)], "v long"))
    assert spark.range(0, 10**6).where(near).count() < 3000


def test_influence_equals_the_solved_equations(spark, scratch_dir):
    pick = random.Random(1)
    links = Counter((pick.choice("abcdefgh"), pick.choice("abcdefghij")) for _ in range(60))
    links = {(w, u): n for (w, u), n in links.items() if w != u}
    replies = spark.createDataFrame([(w, u, n) for (w, u), n in links.items()], "writer string, to string, n long")
    found = {r.author: r for r in influence.influence(replies, f"{scratch_dir}/a").collect()}
    names = sorted(found)
    passed = np.array([[links.get((w, u), 0) for w in names] for u in names], float)
    out = passed.sum(axis=0)
    passed = np.where(out > 0, passed / np.maximum(out, 1), 1 / len(names))
    want = np.linalg.solve(np.eye(len(names)) - 0.85 * passed, np.full(len(names), 0.15 / len(names)))
    assert all(abs(found[a].score / w - 1) < 0.001 for a, w in zip(names, want, strict=True))
    assert all(found[u].n_replies == sum(n for (_, v), n in links.items() if v == u) for u in names)
    assert influence.influence(replies.where("false"), f"{scratch_dir}/b").count() == 0
