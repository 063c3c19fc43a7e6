"""Column functions on small rows built here, including odd ones."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from threadlens.functions.references import all_references, first_references, url_host
from threadlens.functions.text import remove_stop_words, term_counts, tokens
from threadlens.functions.time import epoch_to_event_time

STOP = ["the", "a", "don't", "is"]


def _one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col(F.col("v")).alias("r")).first()["r"]


def test_first_references_follow_patterns(spark):
    # Made-up comment text for the test, with near misses of each pattern.
    text = "hey /u/renée and /U/x u/y http://no /r/Court_1-x see https://a.io/r/deep). /u/bob"
    refs = _one(spark, first_references, text)
    assert [(r.kind, r.reference) for r in refs] == [
        ("user", "/u/ren"),
        ("community", "/r/Court_1"),
        ("url", "https://a.io/r/deep)."),
    ]


def test_first_references_of_empty_and_null(spark):
    assert _one(spark, first_references, "") == []
    assert _one(spark, first_references, None) in (None, [])


def test_all_references_number_each_kind(spark):
    refs = _one(spark, all_references, "/u/a /u/a /r/x https://h\x0bhttps://k\t/u/b")
    got = [(r.kind, r.occurrence, r.reference) for r in refs]
    assert got == [
        ("user", 1, "/u/a"),
        ("user", 2, "/u/a"),
        ("user", 3, "/u/b"),
        ("community", 1, "/r/x"),
        ("url", 1, "https://h"),
        ("url", 2, "https://k"),
    ]


def test_url_host(spark):
    assert _one(spark, url_host, "https://News.Example.COM/path?q") == "news.example.com"
    assert _one(spark, url_host, "https://x.io)") == "x.io"


def test_tokens_delete_characters_and_stop_words(spark):
    # Made-up comment text for the test.
    text = "Don't  STOP\tthe half-time\x0bMbappé https://x.io　end"
    words = _one(spark, lambda c: tokens(c, STOP), text)
    assert words == ["dont", "stop", "halftime", "mbapp", "httpsxioend"]
    assert _one(spark, lambda c: tokens(c, STOP), None) == []
    assert _one(spark, lambda c: tokens(c, STOP), " \r\n ") == []


def test_remove_stop_words_keeps_case_and_repeats(spark):
    assert _one(spark, lambda c: remove_stop_words(c, STOP), " The the cat\tthe. is  cat ") == "The cat the. cat"
    assert _one(spark, lambda c: remove_stop_words(c, STOP), "the a") == ""
    assert _one(spark, lambda c: remove_stop_words(c, STOP), None) is None


def test_term_counts_match_python(spark):
    words = ["b", "a", "b", "", "c", "a", "b"]
    got = _one(spark, term_counts, words, "v array<string>")
    assert {r.word: r.tf for r in got} == {"a": 2, "b": 3, "": 1, "c": 1}
    assert _one(spark, term_counts, [], "v array<string>") == []


def test_epoch_to_event_time_refuses_what_no_calendar_holds(spark):
    values = [1781956802.9, -0.5, float("nan"), float("inf"), 1e15, -5e12, 1e300, None, 253402300799.99]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select(
        "v", epoch_to_event_time(F.col("v")).alias("t")
    ).collect()
    got = {(None if r.v is None else ("nan" if math.isnan(r.v) else r.v)): r.t for r in rows}
    assert got[1781956802.9] == datetime(2026, 6, 20, 12, 0, 2, tzinfo=timezone.utc).replace(tzinfo=None)
    assert got[253402300799.99] == datetime(9999, 12, 31, 23, 59, 59)
    for bad in (-0.5, "nan", float("inf"), 1e15, -5e12, 1e300, None):
        assert got[bad] is None


def test_dense_vectors_follow_vocabulary_order(spark):
    from threadlens.operators import tfidf

    # Two windows, one with a two-word vocabulary, one with three.
    docs = spark.createDataFrame(
        [(1, 1, ["goal", "goal", "ref"]), (1, 2, ["ref"]), (2, 3, ["a", "b", "c", "c"]), (2, 4, [])],
        "w int, doc int, tokens array<string>",
    )
    _, weights = tfidf.fit(docs, ["w"])
    features = tfidf.dense_features(docs, weights, ["w"], "doc")
    vectors = {r.doc: r for r in tfidf.dense_vectors(features, ["w"], "doc").collect()}
    rows = {(r.doc, r.term_index): r.tfidf for r in features.collect()}
    for doc, v in vectors.items():
        assert v.n_terms == len(v.scores)
        assert v.scores == [rows[(doc, i)] for i in range(v.n_terms)]
    assert vectors[4].scores == [0.0, 0.0, 0.0]


def test_stop_list_is_read_whole_and_never_made_up(spark, scratch_dir):
    from pyspark.errors import AnalysisException

    from threadlens.sources.tables import read_stop_words

    with pytest.raises(AnalysisException):
        read_stop_words(spark, scratch_dir)
    spark.range(12_000).selectExpr("concat('w', id) AS word").write.parquet(f"{scratch_dir}/stop_words.parquet")
    assert len(read_stop_words(spark, scratch_dir)) == 12_000


def test_single_corpus_without_documents_has_no_weights(spark):
    from threadlens.operators import tfidf

    docs = spark.createDataFrame([], "tokens array<string>")
    assert tfidf.fit(docs, [])[1].count() == 0
