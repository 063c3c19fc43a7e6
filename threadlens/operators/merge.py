"""Keyed upserts into a Parquet table, in place.

The table is stored in hash buckets of its key (``buckets=<count>/bucket=<n>`` folders),
as many as its first rows need. Merges take the count from the table. A merge
reads only the buckets the update touches, keeps their rows whose key the update
does not carry, adds the update's rows, and overwrites exactly those buckets
(dynamic partition overwrite). Untouched buckets are never read or rewritten. The
merged buckets are checkpointed to the session's checkpoint folder before they
overwrite the files they were read from.

Merging the same update twice gives the same table: every key of the update ends
with the update's row, and every other key keeps its row. A merge interrupted
midway is finished by running it again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BUCKETS, BUCKET = "buckets", "bucket"
ROWS_PER_BUCKET = 1_000_000
LEAST_BUCKETS = 16


def bucket_of(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def in_buckets(df: DataFrame, key: str, buckets: int) -> DataFrame:
    return df.withColumn(BUCKETS, F.lit(buckets)).withColumn(BUCKET, bucket_of(F.col(key), buckets))


def buckets_for(rows: int) -> int:
    """Number of buckets that hold about ``ROWS_PER_BUCKET`` each."""
    return max(LEAST_BUCKETS, -(-rows // ROWS_PER_BUCKET))


def write_keyed_table(df: DataFrame, path: str, key: str, buckets: int | None = None) -> None:
    """Create the table at ``path`` from ``df``, bucketed by ``key``. By default the
    rows are counted first, which computes ``df`` twice."""
    buckets = buckets or buckets_for(df.count())
    (
        in_buckets(df, key, buckets)
        .repartition(BUCKET)
        .write.mode("errorifexists")
        .partitionBy(BUCKETS, BUCKET)
        .option("compression", "zstd")
        .parquet(path)
    )


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(BUCKETS, BUCKET)


def read_keys(spark: SparkSession, path: str, keys: DataFrame, key: str) -> DataFrame:
    """Rows of the table whose ``key`` is among ``keys``, read from their buckets only."""
    table = spark.read.parquet(path)
    stored = table.select(BUCKETS).first()
    if not stored:
        return table.drop(BUCKETS, BUCKET)
    touched = [r[0] for r in keys.select(bucket_of(F.col(key), stored[BUCKETS])).distinct().collect()]
    return table.where(F.col(BUCKET).isin(touched)).drop(BUCKETS, BUCKET).join(keys.select(key), key, "left_semi")


def upsert(spark: SparkSession, path: str, updates: DataFrame, key: str) -> None:
    """Merge ``updates`` (one row per key) into the table at ``path``: insert new
    keys, replace existing ones, delete nothing."""
    current = spark.read.parquet(path)
    stored = current.select(BUCKETS).first()
    upd = in_buckets(updates, key, stored[BUCKETS] if stored else LEAST_BUCKETS).select(*current.columns).checkpoint()
    current_touched = current.join(F.broadcast(upd.select(BUCKET).distinct()), BUCKET, "left_semi")
    both = current_touched.withColumn("_new", F.lit(False)).unionByName(upd.withColumn("_new", F.lit(True)))
    # buckets are gathered once: a key's rows are compared and written where their bucket is
    replaced = F.max("_new").over(Window.partitionBy(BUCKET, key)) & F.col(key).isNotNull()
    merged = both.repartition(BUCKET).withColumn("_replaced", replaced).where("_new OR NOT _replaced")
    merged = merged.drop("_new", "_replaced").checkpoint()
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKETS, BUCKET)
        .option("compression", "zstd")
        .parquet(path)
    )


def update(spark: SparkSession, path: str, changes: DataFrame, key: str, values: Mapping[str, Column]) -> None:
    """Set columns of the table's rows whose ``key`` has ``changes`` (one row per key) to
    ``values``, which may read the columns of both. The rows of the touched buckets are
    gathered once, and only buckets in which a value differs from before are written."""
    current = spark.read.parquet(path)
    stored = current.select(BUCKETS).first()
    if not stored:
        return
    given = [c for c in changes.columns if c != key]
    changes = in_buckets(changes.where(F.col(key).isNotNull()).withColumn("_change", F.lit(True)), key, stored[BUCKETS])
    touched = current.join(F.broadcast(changes.select(BUCKET).distinct()), BUCKET, "left_semi")
    both = touched.unionByName(changes, allowMissingColumns=True).repartition(BUCKET)
    change = F.max_by(F.struct(*given), "_change").over(Window.partitionBy(BUCKET, key))
    rows = both.withColumn("_given", change).where("_change IS NULL").drop("_change", *given)
    rows = rows.select("*", *(F.col("_given")[c].alias(c) for c in given)).withColumn("_found", F.col("_given").isNotNull()).drop("_given")
    new = {c: F.when(F.col("_found"), v).otherwise(F.col(c)) for c, v in values.items()}
    differs = F.lit(False)
    for c, v in new.items():
        differs |= ~v.eqNullSafe(F.col(c))
    rows = rows.select("*", differs.alias("_differs")).withColumns(new).select(*current.columns, "_differs").checkpoint()
    changed = rows.where("_differs").select(BUCKET).distinct()
    (
        rows.join(F.broadcast(changed), BUCKET, "left_semi")
        .select(*current.columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKETS, BUCKET)
        .option("compression", "zstd")
        .parquet(path)
    )
