"""Landing tables registered in the session catalog, and their compaction.

Readers that resolve a table by name see one location at a time. Compaction
writes the table's rows into fewer, larger files at a new location and then
points the table at it in one catalog change, so a reader sees either the old
files or the new ones, never a mix. The old folder is left as it is: streams that
read it keep their record of consumed files and are not fed the rows again, and
the files can be removed once no reader uses them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

# Rows per compacted file: about 100-200 MB of comment records.
DEFAULT_ROWS_PER_FILE = 500_000


def register_table(spark: SparkSession, name: str, path: str, file_format: str = "parquet") -> DataFrame:
    """Register the files at ``path`` as the external table ``name``."""
    return spark.catalog.createTable(name, path=path, source=file_format)


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def compact_table(spark: SparkSession, name: str, new_path: str, rows_per_file: int = DEFAULT_ROWS_PER_FILE) -> int:
    """Rewrite table ``name`` into ``ceil(rows / rows_per_file)`` files at
    ``new_path`` and switch the table to it. Returns the number of files written.

    The rows are copied unchanged, repeats and all-null rows included; only their
    grouping into files changes.
    """
    table = spark.table(name)
    n_files = max(1, math.ceil(table.count() / rows_per_file))
    table.repartition(n_files).write.mode("errorifexists").format("parquet").save(new_path)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{new_path}'")
    spark.catalog.refreshTable(name)
    return n_files
