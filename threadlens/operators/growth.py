"""Forecasts of how much threads will grow, from their first minutes."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Seconds after its first comment at which a thread is judged, and at which its growth ends.
JUDGED_AT, GROWN_AT = 900, 8100
RECENT = 300
SIGNS = ("n_early", "n_recent", "n_authors", "n_replies")


def early_signs(comments: DataFrame) -> DataFrame:
    """Per ``post_id``: ``start``, what is known ``JUDGED_AT`` seconds later, and ``n_later``, the
    comments from then until ``GROWN_AT``. ``comments`` have ``post_id``, ``parent_id``, ``author`` and
    ``created_utc``. Starts are joined back to the comments, and counts are combined
    before they are shuffled, so one huge thread is spread over tasks."""
    starts = comments.groupBy("post_id").agg(F.min("created_utc").alias("start"))
    age = F.col("created_utc") - F.col("start")
    aged = comments.join(starts, "post_id").where(age < GROWN_AT).withColumn("age", age)
    early = F.col("age") < JUDGED_AT
    count = lambda condition: F.count(F.when(condition, 1))
    return aged.groupBy("post_id", "start").agg(
        count(early).alias("n_early"),
        count(early & (F.col("age") >= JUDGED_AT - RECENT)).alias("n_recent"),
        F.approx_count_distinct(F.when(early, F.col("author"))).alias("n_authors"),
        count(early & F.col("parent_id").isNotNull()).alias("n_replies"),
        count(~early).alias("n_later"),
    )


def forecast_growth(threads: DataFrame, learn: Column, forecast: Column) -> DataFrame:
    """``threads``, as ``early_signs`` gives them, that ``forecast`` picks, with a ``forecast`` of
    ``n_later`` learnt from those that ``learn`` picks. The regression is on logarithms: threads
    grow in proportion, and a few huge ones would rule a fit of counts. With nothing to learn
    from, a thread is expected to go on as it began."""
    logs = threads.select("*", *(F.log1p(F.col(c).cast("double")).alias(f"log_{c}") for c in (*SIGNS, "n_later")))
    logs = VectorAssembler(inputCols=[f"log_{c}" for c in SIGNS], outputCol="signs").transform(logs)
    known, wanted = logs.where(learn), logs.where(forecast)
    if known.isEmpty():
        expected = F.col("n_early") * (GROWN_AT - JUDGED_AT) / JUDGED_AT
    else:
        # a little regularisation, as the signs say nearly the same in small threads
        model = LinearRegression(featuresCol="signs", labelCol="log_n_later", predictionCol="log_forecast", regParam=0.01).fit(known)
        wanted, expected = model.transform(wanted), F.greatest(F.expm1("log_forecast"), F.lit(0.0))
    return wanted.select("post_id", "n_early", "n_later", expected.cast("double").alias("forecast"))
