"""Physical plans: no Python evaluation, and shared scans where a job reads a
table for several purposes."""

from __future__ import annotations

import re

import pytest

from threadlens.plans import feed, landed, messages, terms

JOBS = {
    "reference_totals": landed.reference_totals,
    "reference_counts": landed.reference_counts,
    "hourly_top_terms": landed.hourly_top_terms,
    "message_decode": messages.message_decode,
    "message_validation_summary": messages.message_validation_summary,
    "thread_enrich": feed.thread_enrich,
    "mention_edges": feed.mention_edges,
    "text_prepare": terms.text_prepare,
    "tfidf_top_terms": terms.tfidf_top_terms,
    "tfidf_dense_features": terms.tfidf_dense_features,
}


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_evaluation(spark, small_tables, name):
    plan = executed_plan(JOBS[name](spark, small_tables))
    assert not re.search(r"EvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas", plan)


def _final_scans(plan: str) -> int:
    return len(re.findall(r"Scan parquet", plan.split("== Initial Plan ==")[0]))


def test_references_read_their_table_once(spark, small_tables):
    assert _final_scans(executed_plan(landed.reference_totals(spark, small_tables))) == 1


def test_term_ranking_reads_comments_once(spark, small_tables):
    plan = executed_plan(terms.tfidf_top_terms(spark, small_tables))
    assert _final_scans(plan) == 1
    assert "Reused" in plan


def _text_preparations(plan: str) -> int:
    return sum("regexp_replace" in line for line in plan.split("== Initial Plan ==")[0].splitlines())


@pytest.mark.parametrize("job", [terms.tfidf_top_terms, terms.tfidf_top_terms_empty_token, terms.channel_top_terms], ids=lambda job: job.__name__)
def test_term_ranking_prepares_texts_once(spark, small_tables, job):
    assert _text_preparations(executed_plan(job(spark, small_tables))) == 1


def test_scores_use_stored_term_counts(spark, small_tables):
    assert _text_preparations(executed_plan(terms.tfidf_scores(spark, small_tables))) == 0


def test_enrichment_reads_comments_once(spark, small_tables):
    plan = executed_plan(feed.thread_enrich(spark, small_tables))
    # One scan of comments (shared by a comment and its parent) and one of posts.
    assert _final_scans(plan) == 2


@pytest.mark.parametrize(
    "job",
    [feed.channel_minute_activity, feed.reference_extract, feed.reference_extract_all, feed.channel_reference_totals,
     feed.url_host_counts, feed.mention_edges, feed.approx_comment_length_quantiles],
    ids=lambda job: job.__name__,
)
def test_bodies_are_not_shuffled(spark, small_tables, job):
    node = job(spark, small_tables)._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Window":  # picks the latest version of each comment
        node = node.children().apply(0)
    assert "body#" not in node.output().mkString(",")
