"""Message validation: which wire lines can become a usable record, and why not.

Checks run in order and the first failure names the outcome:

* ``not_json``: the line, trimmed of white space, is not a JSON object;
* ``bad_time``: ``created_utc`` is absent, null, not a JSON number, or outside
  years 1970 to 9999 once cut to whole seconds;
* ``bad_comment``: ``comment`` is absent, null or not a JSON string (an empty
  string passes).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.functions.messages import comment_is_json_string, landed_columns, parse_message
from threadlens.functions.time import epoch_to_event_time

OK = "ok"
NOT_JSON = "not_json"
BAD_TIME = "bad_time"
BAD_COMMENT = "bad_comment"


def outcome(value: Column) -> Column:
    parsed = parse_message(value)
    return (
        F.when(~parsed["is_object"], F.lit(NOT_JSON))
        .when(epoch_to_event_time(parsed["created_utc"]).isNull(), F.lit(BAD_TIME))
        .when(~comment_is_json_string(value), F.lit(BAD_COMMENT))
        .otherwise(F.lit(OK))
    )


def with_outcome(messages: DataFrame) -> DataFrame:
    return messages.withColumn("outcome", outcome(F.col("value")))


def quarantined(checked: DataFrame) -> DataFrame:
    """``(value, received_at, reason)`` for every line that fails a check."""
    return checked.where(F.col("outcome") != OK).select("value", "received_at", F.col("outcome").alias("reason"))


def outcome_counts(checked: DataFrame) -> DataFrame:
    return checked.groupBy("outcome").agg(F.count(F.lit(1)).alias("n_messages"))


def duplicate_lines(messages: DataFrame) -> DataFrame:
    """Lines that arrived more than once, compared exactly."""
    return (
        messages.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("n_copies") >= 2)
    )


def quarantine_and_land(messages: DataFrame, quarantine_path: str, landing_path: str) -> None:
    """Write the lines that fail a check, with their reason, to the quarantine
    table, and land only the lines that pass, as typed records with an event time."""
    checked = with_outcome(messages)
    quarantined(checked).write.mode("errorifexists").parquet(quarantine_path)
    passed = checked.where(F.col("outcome") == OK)
    passed.select(*landed_columns(F.col("value"))).write.mode("errorifexists").parquet(landing_path)
