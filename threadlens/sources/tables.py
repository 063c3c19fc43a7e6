"""Batch and streaming scans of the tables a folder holds, one parquet per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_stop_words(spark: SparkSession, tables_dir: str) -> list[str]:
    """The stop list as Python strings. The table is a fixed list of function words
    that does not grow with the data."""
    words = read_table(spark, tables_dir, "stop_words").where("word IS NOT NULL").select("word").distinct()
    return sorted(r.word for r in words.collect())


def stream_table(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str = "*",
    max_files_per_trigger: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a folder of files as a stream, with a fixed schema.

    ``file_glob`` picks the files of one table when several share the folder.
    ``max_files_per_trigger`` bounds the work of one micro-batch.
    """
    reader = spark.readStream.schema(schema).format(file_format).option("pathGlobFilter", file_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_named_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Table ``name`` of a folder as a file stream, whether it is stored as one
    ``<name>.parquet`` file beside other tables or as a folder of that name."""
    path = table_path(tables_dir, name)
    if _is_directory(spark, path):
        return stream_table(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
    return stream_table(spark, tables_dir, schema, file_glob=f"{name}.parquet", max_files_per_trigger=max_files_per_trigger)
