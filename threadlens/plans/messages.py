"""Jobs over the raw wire messages: decoding, validation and duplicate lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.messages import decode_record
from threadlens.operators import validation, watermarks
from threadlens.plans import inputs
from threadlens.workspace import run_folder


def message_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every wire line parsed against the fixed five-field record schema."""
    return inputs.wire(spark, tables_dir).select(*decode_record(F.col("value")), "received_at")


def message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wire lines that cannot become a usable record, with the first reason found,
    written to their own table while only the passing lines are landed."""
    run = run_folder(spark, "quarantine")
    validation.quarantine_and_land(inputs.wire(spark, tables_dir), f"{run}/quarantine", f"{run}/landed")
    return spark.read.parquet(f"{run}/quarantine")


def message_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wire lines per validation outcome."""
    return validation.outcome_counts(validation.with_outcome(inputs.wire(spark, tables_dir)))


def duplicate_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that arrived more than once, with their copies and first and last arrival."""
    return validation.duplicate_lines(inputs.wire(spark, tables_dir))


def late_reference_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References of wire messages that the 2-minute watermark drops from every
    window, when messages arrive in one trigger per minute of arrival time."""
    return watermarks.dropped_references(watermarks.arrival_references(inputs.wire(spark, tables_dir)))
