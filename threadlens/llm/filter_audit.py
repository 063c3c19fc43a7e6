"""How five filters interact: what each removes in every order of applying them.

One transducer pass over the bytes of a text (``spans``) counts its words, capitals,
characters and symbols and finds its distinct words. From then on a text is the set of
filters it fails. Documents are counted by these sets, of which each part of the table has 32
at most, and all orders are worked out from the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm import arrays, spans
from threadlens.sources.tables import read_table
from threadlens.workspace import run_folder

#: What a text that fails each filter is; the last one looks at all texts.
FILTERS = {"A": "short", "B": "repetitive", "C": "many capitals", "D": "has symbols", "E": "copy of an earlier document"}
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 200, 50, 2  # the latter two in percent
COPY = "E"
ORDERS = ["".join(p) for p in permutations(FILTERS)]

JUDGED = "doc_id long, part string, text_key binary, fails string"


def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``JUDGED``: the filters a text fails by itself, and 16 bytes that tell
    texts apart."""
    table = spans.transitions(spans.SYMBOLS)
    for batch in batches:
        for at, data, begins in arrays.byte_blocks(batch.column("text")):
            found = spans.scan(data, begins, table)
            words, code_points, capitals, symbols = found.counts.T
            first = spans.equal_words(found) == np.arange(len(found.start))
            distinct = np.bincount(found.text[first], minlength=len(words))
            fails = {
                "A": words < LEAST_WORDS,
                "B": 100 * distinct < LEAST_DISTINCT * words,
                "C": 100 * capitals > MOST_CAPITALS * code_points,
                "D": symbols > 0,
            }
            letters = ["".join(f for f, x in zip(fails, row, strict=True) if x) for row in zip(*fails.values(), strict=True)]
            keys = [blake2b(data[a:b], digest_size=16).digest() for a, b in zip(begins, begins[1:], strict=False)]
            own = [batch.column(c).slice(at, len(letters)) for c in ("doc_id", "part")]
            yield pa.RecordBatch.from_arrays([*own, pa.array(keys, pa.binary()), pa.array(letters, pa.string())], ["doc_id", "part", "text_key", "fails"])


def failed_filters(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the source) and ``fails``, the letters of the ``FILTERS``
    that a document fails, for every row.

    A document is a copy if a smaller ``doc_id`` has the same text; null ids come after
    all others, and rows that repeat an id and its text are no copies of each other. Null
    texts and sources are empty."""
    folder = run_folder(documents.sparkSession, "filter_audit")
    rows = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text")
    rows.mapInArrow(judged, JUDGED).write.parquet(f"{folder}/judged")
    rows = documents.sparkSession.read.parquet(f"{folder}/judged")
    # joined by both columns, so a text with many copies is no hot key
    first = rows.groupBy(F.col("text_key").alias("first_key")).agg(F.min("doc_id").alias("first_id"))
    joined = rows.join(first, (F.col("text_key") == F.col("first_key")) & F.col("doc_id").eqNullSafe(F.col("first_id")), "left")
    return joined.select("doc_id", "part", F.concat("fails", F.when(F.col("first_key").isNull(), COPY).otherwise("")).alias("fails"))


def interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per ``part`` of the documents, ``filter_order`` and ``step`` in it, with
    the ``filter`` of that step and counts of documents:

    - ``kept`` after this step, ``removed`` by it, and ``redundant``: failing its filter,
      but removed before;
    - ``unique_fails``: failing no other filter;
    - ``good_lost`` and ``toxic_lost``: removed here, with the label ``quality`` or
      ``toxic`` of 1;
    - ``shapley``: removed by the filter in all orders together.

    An empty table has no parts and gives no rows."""
    marked = lambda name: F.coalesce(F.max((F.col(name) == 1).cast("long")), F.lit(0))
    marks = labels.groupBy("doc_id").agg(marked("quality").alias("good"), marked("toxic").alias("toxic"))
    sets = failed_filters(documents).join(marks, "doc_id", "left").groupBy("part", "fails").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")
    )
    parts = sets.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("sets"))
    orders = parts.select("*", F.explode(F.array(*map(F.lit, ORDERS))).alias("filter_order"))
    steps = orders.select("*", F.posexplode(F.split("filter_order", "")).alias("before", "filter"))
    earlier = F.substring(F.col("filter_order"), F.lit(1), F.col("before"))

    fails = lambda s: F.contains(s["fails"], F.col("filter"))
    gone = lambda s: F.call_function("translate", earlier, s["fails"], F.lit("")) != earlier
    removed = lambda s: fails(s) & ~gone(s)

    def total(which, count=lambda s: s["n"]) -> Column:
        return F.aggregate("sets", F.lit(0).cast("long"), lambda n, s: n + F.when(which(s), count(s)).otherwise(0))

    return steps.select(
        "part",
        "filter_order",
        (F.col("before") + 1).alias("step"),
        "filter",
        total(lambda s: ~fails(s) & ~gone(s)).alias("kept"),
        total(removed).alias("removed"),
        total(lambda s: fails(s) & gone(s)).alias("redundant"),
        total(lambda s: s["fails"] == F.col("filter")).alias("unique_fails"),
        total(removed, lambda s: s["good"]).alias("good_lost"),
        total(removed, lambda s: s["toxic"]).alias("toxic_lost"),
        # each filter that a text fails comes first in an equal share of the orders
        total(fails, lambda s: (s["n"] * len(ORDERS) / F.length(s["fails"])).cast("long")).alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``interactions`` of the filters on the table ``documents``."""
    return interactions(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
