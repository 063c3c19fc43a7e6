"""Tables that streams write batch by batch.

A table is a folder of parts and a list of those that are current. A micro-batch writes
its rows as a new part and then publishes a new list, in one step: readers see all of a
batch or nothing. A batch that Spark replays after a failure finds itself on the list and
changes nothing. Batch ids belong to a checkpoint, so a table and its checkpoint are kept
or thrown away together, and one query writes a table at a time.

When ``MERGE`` parts of one size class have come together they become one part of the
next, so a table has few parts however many batches it took. Every row keeps the number of
its batch: the table as it was after any batch stays readable, merged or not. A table may
``combine`` rows where it merges, such as dropping those that a later batch has replaced;
then only its newest state counts.

Parts that were merged stay where they are, for readers that began before. ``unused_parts``
names them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "batch"
Combine = Callable[[DataFrame], DataFrame]
#: Parts of one size class that are merged, and the class that is left alone: a part of
#: it holds ``MERGE ** TOP`` batches.
MERGE, TOP = 8, 4


class StreamTable:
    """The table at ``path``. Parts are sorted by the column ``sort_by``, if given, so that
    reading a few of its values skips most of the files."""

    def __init__(self, spark: SparkSession, path: str, sort_by: str | None = None, combine: Combine | None = None):
        self.spark, self.path, self.sort_by, self.combine = spark, path.rstrip("/"), sort_by, combine

    def _file(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _current(self) -> tuple[int, dict]:
        """Number and content of the newest list."""
        fs, path = self._file("lists")
        if not fs.exists(path):
            return 0, {"batch": -1, "schema": None, "parts": []}
        for _ in range(2):  # lists lie in folders of a thousand
            path = max((f.getPath() for f in fs.listStatus(path)), key=lambda p: p.getName())
        stream = fs.open(path)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return int(path.getName()), json.loads(text)

    def _publish(self, number: int, content: dict) -> None:
        fs, draft = self._file(f"drafts/{uuid.uuid4().hex}")
        stream = fs.create(draft)
        stream.write(bytearray(json.dumps(content).encode()))
        stream.close()
        _, path = self._file(f"lists/{number // 1000:09d}/{number:012d}")
        fs.mkdirs(path.getParent())
        if fs.exists(path) or not fs.rename(draft, path):
            raise RuntimeError(f"another query writes to {self.path}")

    def _write(self, rows: DataFrame, first: int, last: int, size: int) -> dict:
        part = f"parts/{last}-{uuid.uuid4().hex}"
        if self.sort_by:
            rows = rows.repartitionByRange(self.sort_by).sortWithinPartitions(self.sort_by)
        rows.write.option("compression", "zstd").parquet(f"{self.path}/{part}")
        return {"part": part, "first": first, "last": last, "size": size}

    def _load(self, parts: list[dict], schema: str | T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*(f"{self.path}/{p['part']}" for p in parts))

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of a batch, unless the table has them already."""
        number, content = self._current()
        if batch_id <= content["batch"]:
            return
        rows = rows.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("long"))
        parts = [*content["parts"], self._write(rows, batch_id, batch_id, 0)]
        while len(alike := parts[-MERGE:]) == MERGE and alike[0]["size"] == alike[-1]["size"] < TOP:
            merged = self._load(alike, rows.schema)
            merged = self.combine(merged) if self.combine else merged
            merged = merged if self.sort_by else merged.hint("rebalance")
            parts[-MERGE:] = [self._write(merged, alike[0]["first"], alike[-1]["last"], alike[0]["size"] + 1)]
        schema = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema])
        self._publish(number + 1, {"batch": batch_id, "schema": schema.jsonValue(), "parts": parts})

    def read(self, up_to: int | None = None, schema: str | None = None) -> DataFrame:
        """The rows with their ``batch``, or those of the batches up to one. A table that
        no batch has written is empty and needs its ``schema`` given."""
        _, content = self._current()
        parts = [p for p in content["parts"] if up_to is None or p["first"] <= up_to]
        known = T.StructType.fromJson(content["schema"]) if content["schema"] else schema
        if not parts:
            return self.spark.createDataFrame([], known)
        rows = self._load(parts, known)
        return rows if up_to is None or up_to >= parts[-1]["last"] else rows.where(F.col(BATCH_COLUMN) <= up_to)

    def unused_parts(self) -> list[str]:
        """Folders of parts that have been merged into others, or that a failed batch left."""
        fs, parts = self._file("parts")
        used = {p["part"] for p in self._current()[1]["parts"]}
        return [str(f.getPath()) for f in fs.listStatus(parts) if f"parts/{f.getPath().getName()}" not in used]


def keep_latest(*keys: str) -> Combine:
    """Of the rows merged, keep what the last batch wrote for each of the keys."""
    return lambda rows: latest_batch(rows, keys)


def write_batch(df: DataFrame, root: str, batch_id: int, combine: Combine | None = None) -> None:
    """Add a micro-batch to the table at ``root``."""
    StreamTable(df.sparkSession, root, combine=combine).append(df, batch_id)


def batch_writer(root: str, combine: Combine | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds each micro-batch to the table at ``root``."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, root, batch_id, combine)

    return write


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """All rows of the table at ``root``, with the batch id as a column. With a ``schema``
    (which names the batch column too), a table that no batch has written is empty."""
    return StreamTable(spark, root).read(schema=schema)


def latest_batch(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batches`` written by the greatest batch id of their key. A key's rows from
    one batch stay together, so a batch that replaced a whole group (such as a window's
    ranking) replaces it whole."""
    last = F.max(BATCH_COLUMN).over(Window.partitionBy(*keys))
    return batches.withColumn("_last", last).where(F.col(BATCH_COLUMN) == F.col("_last")).drop("_last")


def latest_rows(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """As ``latest_batch``, without the batch column."""
    return latest_batch(batches, keys).drop(BATCH_COLUMN)


def near_values(column: Column, values: DataFrame, most: int = 32, steps: int = 1024) -> Column:
    """A condition that holds for all ``values`` (one whole-number column) and for few
    others: up to ``most`` ranges that cover them, which a scan of sorted files can use to
    skip the rest. The ranges come from the values' places among ``steps`` equal steps, so
    the Spark driver never sees more than that."""
    value = F.col(values.columns[0])
    low, high = values.agg(F.min(value), F.max(value)).first()
    if low is None:
        return F.lit(False)
    width = (high - low) // steps + 1
    taken = sorted(r[0] for r in values.where(value.isNotNull()).select(F.floor((value - F.lit(low)) / width).cast("long")).distinct().collect())
    gaps = sorted(range(1, len(taken)), key=lambda k: taken[k - 1] - taken[k])[: most - 1]
    begins = [0, *sorted(k for k in gaps if taken[k] - taken[k - 1] > 1), len(taken)]
    found = F.lit(False)
    for a, b in zip(begins, begins[1:], strict=False):
        found |= column.between(low + taken[a] * width, low + (taken[b - 1] + 1) * width - 1)
    return found


def possible_matches(rows: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """The ``rows`` whose ``column`` is among ``values`` (one column) and few others, found
    without a shuffle of ``rows``, so that a join which follows shuffles little else. The
    values' hashes set bits in at most 8 MB of bitmaps, which are broadcast."""
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(1 << 26))
    page, bit = (lambda c: F.shiftright(place(c), 15)), (lambda c: place(c).bitwiseAND(F.lit(32767)))
    value = F.col(values.columns[0])
    bitmaps = values.where(value.isNotNull()).groupBy(page(value).alias("_page")).agg(F.bitmap_construct_agg(bit(value)).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(bit(F.col(column)), 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, bit(F.col(column)).bitwiseAND(F.lit(7)).cast("int")) == 1
    return rows.join(F.broadcast(bitmaps), (page(F.col(column)) == F.col("_page")) & is_set, "left_semi")
