"""Streams over several micro-batches: what one batch needs of earlier ones."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from threadlens.operators import tfidf, watermarks
from threadlens.operators.references import reference_events, window_totals
from threadlens.operators.threads import reply_depth
from threadlens.plans import inputs
from threadlens.plans.enrichment import enrich_feed, publish_lines
from threadlens.plans.landed import landed_documents
from threadlens.plans.streams import count_published, run_to_end
from threadlens.schemas import LANDED_SCHEMA, RECORD_FIELDS, WIRE_SCHEMA
from threadlens.streaming import batches, enrich, late, terms
from threadlens.streaming.progress import ProgressLog
from threadlens.streaming.triggers import AVAILABLE_NOW

START = 1_781_956_800


def written_in_turn(spark, rows, schema, folder):
    """One file per element of ``rows``, with modification times in that order."""
    fs = None
    for k, part in enumerate(rows):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{folder}/{k:03d}")
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{k:03d}/*.parquet")
        fs = fs or path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        fs.setTimes(fs.globStatus(path)[0].getPath(), (START + k) * 1000, -1)
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(folder)


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def arrivals(spark):
    # Made-up messages for the test: each minute brings one on time and one 0 to 5 minutes late.
    def message(n, created):
        return json.dumps({"comment": f"see /u/user{n}", "created_utc": created})

    minutes = [[(message(m, at), at), (message(m, at - 37 * m), at + 20)] for m in range(9) for at in [START + 60 * m + 5]]
    return [[(v, at) for v, at in minute] for minute in minutes]


def test_late_totals_do_not_depend_on_the_batches(spark, scratch_dir):
    parts = [spark.createDataFrame(p, "value string, at long").selectExpr("value", "timestamp_seconds(at) received_at").collect() for p in arrivals(spark)]
    # the third minute is split between two files
    parts[2:3] = [parts[2][:1], parts[2][1:]]
    stream = written_in_turn(spark, parts, WIRE_SCHEMA, f"{scratch_dir}/in")
    query = late.start_late_totals(stream, f"{scratch_dir}/totals", f"{scratch_dir}/newest", f"{scratch_dir}/checkpoint", trigger=AVAILABLE_NOW)
    query.awaitTermination()
    events = watermarks.arrival_references(spark.createDataFrame([r for p in parts for r in p], WIRE_SCHEMA))
    expected = rows_of(watermarks.window_totals_after_watermark(events))
    assert sum(r[2] for r in expected) < 12 * events.count()  # some are late
    assert rows_of(late.final_totals(spark, f"{scratch_dir}/totals")) == expected

    # a batch that runs again replaces what it wrote before
    again = spark.createDataFrame(parts[-1], WIRE_SCHEMA)
    late.count_batch(f"{scratch_dir}/totals", f"{scratch_dir}/newest", 120)(again, len(parts) - 1)
    assert rows_of(late.final_totals(spark, f"{scratch_dir}/totals")) == expected


def test_late_rows_rescore_old_windows(spark, scratch_dir):
    # Made-up comments for the test: the last file adds to the first minute.
    texts = [(0, "apple apple pear"), (0, "pear plum"), (60, "kiwi"), (120, "fig fig"), (5, "plum cherry cherry")]
    parts = [[(text, None, None, "a", float(START + at))] for at, text in texts]
    columns = "comment string, prev_comment string, post string, author string, created_utc double"
    parts = [spark.createDataFrame(p, columns).selectExpr("*", "timestamp_seconds(created_utc) timestamp").collect() for p in parts]
    stream = written_in_turn(spark, parts, LANDED_SCHEMA, f"{scratch_dir}/in")
    args = [f"{scratch_dir}/{name}" for name in ("history", "rankings", "checkpoint")]
    terms.start_top_terms(stream, ["the"], *args, trigger=AVAILABLE_NOW).awaitTermination()

    landed = spark.createDataFrame([r for p in parts for r in p], LANDED_SCHEMA)
    hist, weights = tfidf.fit(landed_documents(landed, ["the"], 60), terms.WINDOW)
    expected = tfidf.top_cells(hist, weights, terms.WINDOW).select("word", "tfidf", "rank", *terms.WINDOW)
    assert rows_of(terms.latest_rankings(spark, args[1])) == rows_of(expected)
    last = batches.read_batches(spark, args[1]).where("batch = 4")
    assert [r[0] for r in last.select(F.unix_seconds("window_start")).distinct().collect()] == [START]


def test_published_lines_land_as_the_enriched_records(spark, small_tables, scratch_dir):
    feed, posts = inputs.comment_feed(spark, small_tables), inputs.post_fetches(spark, small_tables)
    enriched = enrich_feed(feed, posts)[0]
    publish_lines(enriched, f"{scratch_dir}/messages")
    totals = count_published(spark, f"{scratch_dir}/messages", scratch_dir)
    landed = spark.read.parquet(f"{scratch_dir}/landed")
    assert landed.count() > 0
    assert rows_of(landed.select(F.to_json(F.struct(*RECORD_FIELDS)))) == rows_of(enriched.select(F.to_json(F.struct(*RECORD_FIELDS))))
    events = reference_events(landed, "comment", ["timestamp"])
    assert rows_of(totals) == rows_of(window_totals(events, "timestamp"))


def test_progress_of_every_batch_is_kept(spark, scratch_dir):
    setting = "spark.sql.streaming.numRecentProgressUpdates"
    spark.conf.set(setting, "2")
    try:
        log = ProgressLog(spark, f"{scratch_dir}/reports", rows_per_write=3)
        stream = written_in_turn(spark, [[(n,)] for n in range(7)], "n long", f"{scratch_dir}/in")
        query = stream.writeStream.format("noop").option("checkpointLocation", f"{scratch_dir}/checkpoint").start()
        run_to_end(query)
        assert len(query.recentProgress) <= 2
        reports = log.reports([query]).where("num_input_rows > 0")
        assert sorted(r.batch_id for r in reports.collect()) == list(range(7))
    finally:
        spark.conf.unset(setting)


def test_reply_chains(spark):
    # Made-up chains for the test: one of 9 replies, one under a comment that is missing.
    links = [("a0", None), *((f"a{k}", f"a{k - 1}") for k in range(1, 10)), ("b1", "gone"), ("b2", "b1"), ("c", None)]
    found = {r.comment_id: (r.root_id, r.depth, r.root_found) for r in reply_depth(spark.createDataFrame(links, "comment_id string, parent_id string")).collect()}
    expected = {f"a{k}": ("a0", k, True) for k in range(10)}
    assert found == expected | {"b1": (None, 0, False), "b2": (None, 1, False), "c": ("c", 0, True)}
    assert reply_depth(spark.createDataFrame([], "comment_id string, parent_id string")).isEmpty()


def test_comments_without_a_parent_do_not_meet_in_one_task(spark):
    rows = spark.range(4000, numPartitions=8).select("id", F.when(F.col("id") % 10 == 0, F.col("id")).alias("parent_id"))
    parents = spark.range(0, 4000, 20).select(F.col("id").alias("_parent_key"))
    looked_up = enrich.with_parents(rows, parents.hint("merge"))
    assert looked_up.where("_parent_key IS NOT NULL").count() == 200
    largest = looked_up.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert looked_up.count() == 4000 and largest < 1000
