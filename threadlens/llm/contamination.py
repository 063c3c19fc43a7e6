"""Benchmark texts inside documents, also with other numbers and names.

A text becomes a template: numbers, the units after them and names (capitalised words
within a sentence) are replaced by typed placeholders. Windows of template words are
joined by hash between documents and benchmark items. Where one occurrence of an item
matches, its slots must be filled consistently: equal values in the item have equal
values in the document, as in a question asked again with other parameters. As a copy
may have other capitals, windows with names are also joined with the names as plain words.
Items shorter than a window are joined as a whole, word by word.

Documents first pass a bitmap of fixed size of the items' window hashes, so only
windows that may match are joined, however large the benchmark is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm import arrays
from threadlens.sources.tables import read_table

WINDOW = 8
#: An item counts as present if a run of so many of its words is there, or this share.
LEAST_WORDS, LEAST_SHARE = 13, 0.6
#: An occurrence with other parameters and fewer words that are no placeholders says nothing.
LEAST_LITERALS = 5
#: Windows with fewer words that are no placeholders match by their values: tables of numbers
#: would all look alike.
WINDOW_LITERALS = 2
BITMAP_BITS = 22

UNITS = (
    "mm cm m km inch inches ft feet yard yards mile miles mg g kg gram grams pound pounds ton tons ml l liter liters "
    "litre litres gallon gallons s second seconds minute minutes hour hours day days week weeks month months year years "
    "mph kmh percent dollar dollars cent cents euro euros degree degrees"
).split()

WINDOWS = "hash:long,at:int,words:int,slots:array<string>,literals:array<int>"


def hash_of(word: str) -> np.uint64:
    data = np.frombuffer(word.encode(), np.uint8)
    return arrays.words(data, np.array([0, len(data)])).hash[0]


NUMBER, UNIT, NAME = (np.uint64(k) for k in (1, 2, 3))
UNIT_HASHES = np.sort([hash_of(u) for u in UNITS])


def template(data: np.ndarray, begins: np.ndarray) -> tuple[arrays.Words, np.ndarray, np.ndarray]:
    """Words of texts, and which of them are names, and numbers or units. Numbers are 1,
    units 2, other words 0."""
    words = arrays.words(data, begins, numbers=True)
    if not len(words.start):
        return words, np.zeros(0, bool), np.zeros(0, np.int64)
    first = data[words.start]
    number = (first >= 48) & (first < 58)
    unit = np.isin(words.hash, UNIT_HASHES) & np.concatenate([[False], number[:-1]])
    # a capital after a word and one space is no sentence's first
    after = np.concatenate([[False], (words.start[1:] - words.end[:-1] == 1) & (data[words.end[:-1]] == 32)])
    name = after & (first >= 65) & (first < 91) & ~unit
    return words, name, np.select([number, unit], [1, 2], 0)


def window_rows(texts: pa.Array, bitmap: np.ndarray | None, width: int, short: Sequence[int] | None) -> pa.Array:
    """For every text a list of ``WINDOWS``; with a bitmap only those it holds. Of
    widths below ``width`` there are the plain windows of every width in ``short``, or, if
    that is None, each shorter text as a whole."""
    lists = []
    for _, data, begins in arrays.byte_blocks(texts):
        words, name, measure = template(data, begins)
        begin = np.searchsorted(words.text, np.arange(len(begins)))
        lengths = np.diff(begin)
        measured = np.select([measure == 1, measure == 2], [NUMBER, UNIT], words.hash)
        forms = [(width, np.where(name, NAME, measured), name | (measure > 0)), (width, measured, measure > 0)]
        forms += [(n, words.hash, np.zeros(len(name), bool)) for n in (range(1, width) if short is None else short)]
        names = np.concatenate([[0], np.cumsum(name)])
        found: list[list[dict]] = [[] for _ in begins[1:]]
        for form, (n, hashes, slot) in enumerate(forms):
            first, hashes = replace(words, hash=hashes).windows(n)
            keep = np.ones(len(first), bool)
            if form < 2:
                literals = np.concatenate([[0], np.cumsum(~slot)])
                few = literals[first + n] - literals[first] < WINDOW_LITERALS
                hashes = np.where(few, arrays.mixed(words.windows(n)[1]), hashes)
            if form == 1:
                keep = names[first + n] > names[first]
            elif n < width and short is None:
                keep = lengths[words.text[first]] == n
            if bitmap is not None:
                keep &= bitmap[hashes >> np.uint64(64 - BITMAP_BITS)]
            for k, h in zip(first[keep].tolist(), hashes[keep].view(np.int64).tolist(), strict=True):
                t = words.text[k]
                slots = [words.written(i).lower() for i in range(k, k + n) if slot[i]]
                literals = [i - begin[t] for i in range(k, k + n) if not slot[i]]
                found[t].append({"hash": h, "at": k - begin[t], "words": lengths[t], "slots": slots, "literals": literals})
        lists += found
    kind = pa.struct([("hash", pa.int64()), ("at", pa.int32()), ("words", pa.int32()), ("slots", pa.list_(pa.string())), ("literals", pa.list_(pa.int32()))])
    return pa.array(lists, pa.list_(kind))


def template_windows(text: Column, bitmap: np.ndarray | None = None, width: int = WINDOW, short: Sequence[int] | None = None) -> Column:
    """The windows of a text by ``window_rows``, as an array of ``WINDOWS``."""

    @F.arrow_udf(f"array<struct<{WINDOWS}>>")
    def windows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield window_rows(texts, bitmap, width, short)

    return windows(text)


def window_bitmap(items: DataFrame) -> np.ndarray:
    """Which leading bits the items' hashes have: a table of fixed size."""
    leading = items.select(F.shiftrightunsigned("hash", 64 - BITMAP_BITS).cast("int").alias("k")).distinct()
    bitmap = np.zeros(1 << BITMAP_BITS, bool)
    bitmap[leading.toPandas()["k"].to_numpy(np.int64)] = True
    return bitmap


def matched_windows(documents: DataFrame, benchmark: DataFrame, key: str, width: int) -> DataFrame:
    """One row for every window of a document that a benchmark item has too."""
    items = benchmark.select("item_id", F.explode(template_windows(F.col("text"), width=width)).alias("w")).select("item_id", "w.*")
    short = sorted(r.words for r in items.where(F.col("words") < width).select("words").distinct().collect())
    found = documents.select(
        F.col(key).alias("key"), F.xxhash64("text").alias("text"), F.explode(template_windows(F.col("text"), window_bitmap(items), width, short)).alias("w")
    ).select("key", "text", "w.hash", "w.at", "w.slots")
    return found.alias("d").join(items.alias("b"), "hash").select(
        "key",
        "text",
        "item_id",
        (F.col("d.at") - F.col("b.at")).alias("shift"),
        F.col("b.at").alias("at"),
        "words",
        "literals",
        F.arrays_zip(F.col("b.slots").alias("asked"), F.col("d.slots").alias("here")).alias("slots"),
    )


def contaminated(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", width: int = WINDOW) -> DataFrame:
    """``key``, ``item_id``, ``matched_words``, ``share`` of the item's words and
    ``verbatim`` (no slot differs) for each item found in a document, at its best
    occurrence. Items shorter than a window are found as a whole only; null texts and
    texts without words match nothing. Of texts that share a ``key``, each is searched by
    itself and the best occurrence counts."""
    pairs = matched_windows(documents, benchmark, key, width)
    occurrences = pairs.groupBy("key", "text", "item_id", "shift", "words").agg(
        F.size(F.collect_set("at")).cast("long").alias("windows"),
        F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"),
        F.size(F.array_distinct(F.flatten(F.collect_set("literals")))).alias("literals"),
    )
    matched = F.when(F.col("words") < width, F.col("words")).otherwise(F.col("windows") + (width - 1))
    consistent = F.size(F.array_distinct("slots.asked")) == F.size("slots")
    return (
        occurrences.where(consistent)
        .select(
            "key", "item_id", matched.alias("matched_words"), (matched / F.col("words")).alias("share"),
            F.forall("slots", lambda s: s["asked"] == s["here"]).alias("verbatim"), "literals",
        )
        .where((F.col("literals") >= LEAST_LITERALS) | F.col("verbatim"))
        .where((F.col("matched_words") >= LEAST_WORDS) | (F.col("share") >= LEAST_SHARE))
        .groupBy("key", "item_id")
        .agg(F.max(F.struct("matched_words", "share", "verbatim")).alias("best"))
        .select(F.col("key").alias(key), "item_id", "best.*")
    )


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found."""
    texts = documents.select(F.xxhash64("text").alias("text_hash"), "text").where("text IS NOT NULL")
    found = contaminated(texts, benchmark, "text_hash").select("text_hash").distinct()
    return documents.join(found, F.xxhash64(documents["text"]) == found["text_hash"], "left_anti")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
