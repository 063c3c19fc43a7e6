"""Wire message decoding and validation against a plain-Python reading of each line."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from threadlens.functions.messages import parse_message
from threadlens.operators import validation
from threadlens.plans import landed, streams

TEXT_FIELDS = ("comment", "prev_comment", "post", "author")
YEAR_10000 = 253402300800


def python_decode(value: str):
    """The record a line gives under strict JSON, or None when it is not an object."""
    try:
        obj = json.loads(value)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for f in TEXT_FIELDS:
        x = obj.get(f)
        out[f] = None if x is None else x if isinstance(x, str) else json.dumps(x, separators=(",", ":"), ensure_ascii=False)
    c = obj.get("created_utc")
    out["created_utc"] = float(c) if isinstance(c, (int, float)) and not isinstance(c, bool) else None
    return out


def python_outcome(value: str) -> str:
    rec = python_decode(value)
    if rec is None:
        return "not_json"
    c = rec["created_utc"]
    if c is None or math.isnan(c) or not (0 <= c < YEAR_10000):
        return "bad_time"
    if not isinstance(json.loads(value).get("comment"), str):
        return "bad_comment"
    return "ok"


# Made-up lines for the test: odd shapes a feed can deliver.
ODD_LINES = [
    '{"comment": "hi", "prev_comment": null, "post": "p", "author": "None", "created_utc": 1781956802}',
    '  {"comment": "tab\\there", "author": null, "created_utc": 1781956802.75}\r',
    '{"comment": 12.5, "post": [1, 2], "author": {"a": true}, "created_utc": "1781956802"}',
    '{"comment": "x", "created_utc": 1e300}',
    '{"comment": "x", "created_utc": -5e12}',
    "{'comment': 'single quotes', 'created_utc': 1}",
    '{"comment": "truncated',
    "",
    "keepalive",
    "[]",
    "{}",
    "null",
    '{"comment": "caf\\u00e9 \\ud83d\\ude00", "created_utc": 1781956802, "extra": 1}',
]


def test_decode_matches_python_on_odd_lines(spark):
    rows = spark.createDataFrame([(v,) for v in ODD_LINES], "value string").select(
        "value", parse_message(F.col("value")).alias("p")
    ).collect()
    for r in rows:
        got = {f: r.p[f] for f in TEXT_FIELDS + ("created_utc",)} if r.p.is_object else None
        assert got == python_decode(r.value), r.value


def test_decode_matches_python_on_odd_table(spark, odd_tables):
    wire = spark.read.parquet(f"{odd_tables}/wire_messages.parquet")
    rows = wire.select("value", parse_message(F.col("value")).alias("p")).collect()
    for r in rows:
        got = {f: r.p[f] for f in TEXT_FIELDS + ("created_utc",)} if r.p.is_object else None
        assert got == python_decode(r.value), r.value


def test_outcomes_match_python(spark, odd_tables):
    wire = spark.read.parquet(f"{odd_tables}/wire_messages.parquet")
    extra = spark.createDataFrame([(v, None) for v in ODD_LINES], wire.schema)
    rows = validation.with_outcome(wire.unionByName(extra)).select("value", "outcome").collect()
    for r in rows:
        assert r.outcome == python_outcome(r.value), r.value


def test_summary_counts_every_line(spark, odd_tables):
    from threadlens.plans import messages

    total = spark.read.parquet(f"{odd_tables}/wire_messages.parquet").count()
    summary = messages.message_validation_summary(spark, odd_tables).collect()
    assert sum(r.n_messages for r in summary) == total


def test_encode_round_trips_every_record(spark, odd_tables):
    lines = landed.message_encode(spark, odd_tables).collect()
    records = spark.read.parquet(f"{odd_tables}/landed_records.parquet").collect()
    assert len(lines) == len(records)
    decoded = sorted((json.dumps(json.loads(r.value), sort_keys=True) for r in lines))
    expected = sorted(
        json.dumps({f: getattr(r, f) for f in TEXT_FIELDS + ("created_utc",)}, sort_keys=True) for r in records
    )
    for line in lines:
        assert "\n" not in line.value and set(json.loads(line.value)) == set(TEXT_FIELDS + ("created_utc",))
    assert decoded == expected


def test_quarantine_and_landing_split_the_wire(spark, small_tables, scratch_dir):
    wire = spark.read.parquet(f"{small_tables}/wire_messages.parquet")
    validation.quarantine_and_land(wire, f"{scratch_dir}/q", f"{scratch_dir}/l")
    quarantined = spark.read.parquet(f"{scratch_dir}/q")
    landed_rows = spark.read.parquet(f"{scratch_dir}/l")
    assert quarantined.count() + landed_rows.count() == wire.count()
    assert landed_rows.where("timestamp IS NULL OR comment IS NULL").count() == 0


def test_validated_landing_stream_equals_batch_quarantine(spark, small_tables):
    from threadlens.plans import messages

    streamed = streams.landing_quarantine_stream(spark, small_tables)
    batch = validation.quarantined(validation.with_outcome(spark.read.parquet(f"{small_tables}/wire_messages.parquet")))
    assert streamed.exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed).count() == 0
    assert messages.message_quarantine(spark, small_tables).count() == batch.count()


def test_a_line_must_be_one_json_object(spark):
    """Lines made up for the test: text or another value after an object."""
    from threadlens.functions.messages import parse_message

    good = '{"comment":"a","created_utc":5}'
    lines = [good, f"  {good}\r", f"{good} trailing", f"{good}{good}", f"{good},{good}", f'{good},{{"_end":1}}', f"{good}]", None]
    rows = spark.createDataFrame([(k, x) for k, x in enumerate(lines)], "k int, value string")
    found = rows.select("k", parse_message(F.col("value")).alias("m")).select("k", "m.is_object", "m.comment").collect()
    assert {r.k for r in found if r.is_object} == {0, 1} == {r.k for r in found if r.comment}
