"""Forecasts of thread growth, moments of sudden activity and the spread of links."""

from __future__ import annotations

import math
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from threadlens.operators import growth, moments, spread
from threadlens.plans import feed, inputs


def test_forecasts_beat_the_median_of_earlier_threads(spark, medium_tables):
    rows = feed.thread_growth_forecast(spark, medium_tables).collect()
    usual = median(r.n_later for r in rows)
    error = lambda guess: mean(abs(math.log((1 + guess(r)) / (1 + r.n_later))) for r in rows)
    assert len(rows) > 50 and all(r.forecast >= 0 and math.isfinite(r.forecast) for r in rows)
    assert error(lambda r: r.forecast) < 0.8 * error(lambda r: usual)


def test_forecasts_do_not_see_later_comments(spark, medium_tables):
    threads = growth.early_signs(inputs.comments(spark, medium_tables).where("event_time IS NOT NULL"))
    odd, changed = F.col("post_id") % 2 == 1, F.when(F.col("post_id") % 2 == 0, 1000).otherwise(F.col("n_later"))
    found = [growth.forecast_growth(t, odd, ~odd).orderBy("post_id").select("forecast").collect() for t in (threads, threads.withColumn("n_later", changed))]
    assert [r[0] for r in found[0]] == pytest.approx([r[0] for r in found[1]])


def test_forecast_with_nothing_to_learn_from(spark):
    comments = spark.createDataFrame([(1, None, "a", 0.0), (1, 5, None, 899.0), (1, 5, "b", 900.0)], "post_id long, parent_id long, author string, created_utc double")
    row = growth.forecast_growth(growth.early_signs(comments), F.lit(False), F.lit(True)).first()
    assert (row.n_early, row.n_later, row.forecast) == (2, 1, 16.0)


def test_moment_and_its_words(spark):
    # a made-up match: a comment in each of 40 quiet minutes, then two minutes of cheers
    quiet = [("cup", minute, "we wait") for minute in range(40)]
    cheers = [("cup", minute, "goal") for minute in (40, 41) for _ in range(12)] + [("cup", 41, None)]
    early = [("other", minute, "goal") for minute in (0, 40) for _ in range(12)][:12]
    comments = spark.createDataFrame(quiet + cheers + early, "channel string, minute long, body string")
    words = F.coalesce(F.split("body", " "), F.array().cast("array<string>"))
    (row,) = moments.moments(comments, words).collect()
    assert (row.channel, row.start_at.minute, row.end_at.minute, row.n_comments, row.words) == ("cup", 40, 42, 25, ["goal"])


def test_links_lose_the_punctuation_after_them(spark):
    texts = spark.createDataFrame([("(see https://a.io/x_(y)). https://a.io/x_(y https://... https://b.io/?q=1!*",), (None,)], "body string")
    found = [r[0] for r in texts.select(spread.shared_links(F.col("body"))).collect()]
    assert found == [["https://a.io/x_(y", "https://b.io/?q=1"], None]
