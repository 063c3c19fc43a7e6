"""Properties on random text: reference extraction and term counting agree with
plain Python on every string, whatever the characters."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from threadlens.functions.references import first_references
from threadlens.functions.text import term_counts, tokens

PATTERNS = (("user", r"/u/[A-Za-z0-9_]+"), ("community", r"/r/[A-Za-z0-9_]+"), ("url", r"https://[^ \t\n\x0b\f\r]+"))
STOP = ["the", "and", "don't"]

# Random text built from pieces that make matches, near misses and odd characters.
PIECES = st.sampled_from(
    ["/u/", "/r/", "https://", "http://", "/U/", "u/", "ab", "Z9", "_", "-", ".", ")", " ", "\t", "\n", "\x0b",
     "\r\n", "é", "ß", "İ", "　", "😀", "The", "the", "don't", "and", "x"]
)
TEXTS = st.lists(st.lists(PIECES, max_size=25).map("".join), min_size=1, max_size=30)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TEXTS)
def test_first_references_match_python(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", first_references(F.col("t")).alias("refs")
    ).collect()
    for r in rows:
        expected = []
        for kind, pattern in PATTERNS:
            m = re.search(pattern, r.t)
            if m:
                expected.append((kind, m.group(0)))
        assert [(x.kind, x.reference) for x in r.refs] == expected
        assert len(r.refs) <= 3


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TEXTS)
def test_token_counts_match_python(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", tokens(F.col("t"), STOP).alias("words")
    ).select("t", "words", term_counts(F.col("words")).alias("counts")).collect()
    for r in rows:
        cleaned = re.sub(r"[^a-z \t\n\x0b\f\r]", "", r.t.lower())
        words = [w for w in re.split(r"[ \t\n\x0b\f\r]+", cleaned) if w and w not in STOP]
        assert r.words == words
        assert {c.word: c.tf for c in r.counts} == dict(Counter(words))


def test_partitioning_does_not_change_results(spark, small_tables):
    from threadlens.plans import landed, terms

    results = []
    saved = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(
                (
                    sorted(tuple(r) for r in terms.tfidf_top_terms(spark, small_tables).collect()),
                    sorted(tuple(r) for r in landed.reference_totals(spark, small_tables).collect()),
                )
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", saved)
    assert results[0] == results[1]
