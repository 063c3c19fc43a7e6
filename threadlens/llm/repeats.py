"""Removal of long passages that occur more than once, in any documents.

A passage is repeated if a string of ``window`` bytes in it also starts elsewhere. For
passages of so many words, texts are first written with ``CODE`` bytes for each word. To
find all such strings without sorting every suffix of the corpus:

1. Every window of ``window`` bytes has an anchor, its run of ``GRAM`` bytes with the
   least hash. Equal windows have equal anchors at equal offsets. Anchors that occur
   once rule out their windows. Where all that the windows of an anchor span occurs
   twice, all of them are repeated.
2. For the others the suffixes that start at the anchors are sorted. Each task sorts its
   own and writes them front-coded: how many bytes a suffix shares with the one before,
   and the rest. The runs are exchanged and merged with a loser tree that knows how much
   each suffix shares with the last one merged, and compares only what follows.
3. Neighbours in the merged order share a known number of bytes after the anchor. With
   the bytes before it, this tells for each window whether another one equals it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.llm import arrays
from threadlens.sources.tables import read_table
from threadlens.workspace import run_folder

WINDOW, GRAM = 400, 120
#: Words that make a passage long, and bytes that stand for a word.
PASSAGE_WORDS, CODE = 51, 8
#: Suffixes that are merged together, on average.
MERGED_ROWS = 40_000
HOT = 1_000
TOGETHER = 500
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

ANCHORS = "text long, gram long, span long, at int, first int, last int"
SUFFIXES = "part int, run long, place int, shared int, rest binary, before binary, text long, at int, first int, last int, single boolean"
SPANS = "text long, begin int, end int"


class Hashes:
    """Hashes of any substring of some bytes."""

    known = np.zeros(0, np.uint64), np.zeros(0, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(Hashes.known[0]) <= len(data):
            Hashes.known = arrays.powers(BASE, len(data) + 1), arrays.powers(INVERSE, len(data) + 1)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * Hashes.known[0][: len(data)])])

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return arrays.mixed((self.sums[end] - self.sums[begin]) * Hashes.known[1][begin])


def anchors(data: np.ndarray, begins: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Text, hash, hash of what its windows span, place, and first and last window of
    every anchor. Places are offsets in the text."""
    n = len(data) - GRAM + 1
    valid = np.zeros(max(n, 0) + 1, np.int8)
    lengths = np.diff(begins)
    full = lengths >= window
    valid[begins[:-1][full]] = 1
    np.add.at(valid, begins[1:][full] - window + 1, -1)
    start = np.flatnonzero(np.cumsum(valid[:-1], dtype=np.int8))
    if not len(start):
        return (np.zeros(0, np.int64),) * 6
    hashes = Hashes(data)
    place = np.arange(n)
    least = hashes.of(place, place + GRAM) >> np.uint64(32) << np.uint64(32) | place.astype(np.uint64)
    width, covered = window - GRAM + 1, 1
    while covered < width:  # the least of ``covered`` hashes from each place on
        step = min(covered, width - covered)
        least[:-step] = np.minimum(least[:-step], least[step:])
        covered += step
    at = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    first, at = start[new], at[new]
    last = start[np.append(new[1:], len(start)) - 1]
    text = np.searchsorted(begins, first, side="right") - 1
    span = arrays.mixed(hashes.of(first, last + window) + (at - first).astype(np.uint64))
    offset = begins[text]
    return text, hashes.of(at, at + GRAM), span, at - offset, first - offset, last - offset


def coded(texts: pa.Array) -> pa.Array:
    """The words of texts, ``CODE`` letters for each."""
    found = []
    for _, data, begins in arrays.byte_blocks(texts):
        words = arrays.words(data, begins)
        six_bits = words.hash[:, None] >> (np.arange(CODE, dtype=np.uint64) * np.uint64(6)) & np.uint64(63)
        letters = (six_bits + np.uint64(48)).astype(np.uint8).tobytes().decode()
        edges = (np.searchsorted(words.text, np.arange(len(begins))) * CODE).tolist()
        found.append(pa.array([letters[a:b] for a, b in zip(edges, edges[1:], strict=False)], pa.large_string()))
    return pa.concat_arrays(found) if found else texts


def searched(values: pa.Array, by_words: bool) -> Iterator[tuple[int, pa.Array]]:
    """Index of the first text and ``TOGETHER`` texts at a time, as they are searched."""
    for at in range(0, len(values), TOGETHER):
        texts = values.slice(at, TOGETHER)
        yield at, coded(texts) if by_words else texts


def anchored(window: int, by_words: bool):
    """Rows of ``ANCHORS`` for rows of ``text`` and ``value``."""

    @arrays.tidied
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("text").to_numpy()
            blocks = ((at + k, *block) for at, texts in searched(batch.column("value"), by_words) for k, *block in arrays.byte_blocks(texts))
            for k, data, begins in blocks:
                text, gram, span, at, first, last = anchors(data, begins, window)
                columns = [keys[k + text], gram.view(np.int64), span.view(np.int64), *(x.astype(np.int32) for x in (at, first, last))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in ANCHORS.split(", ")])

    return rows


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """How many bytes two strings have in common at their start, ``known`` at least."""
    end = min(len(a), len(b))
    low, step = known, 32
    while low < end:
        high = min(end, low + step)
        if a[low:high] != b[low:high]:
            while a[low] == b[low]:
                low += 1
            return low
        low, step = high, 2 * step
    return end


def suffix_runs(parts: int, window: int, by_words: bool):
    """Sort a task's suffixes; rows of ``SUFFIXES``, front-coded in each part."""

    @arrays.tidied
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            keys, found = batch.column("text").to_pylist(), batch.column("anchors")
            for k, value in ((at + k, v) for at, texts in searched(batch.column("value"), by_words) for k, v in enumerate(texts)):
                data, text = value.as_py().encode(), keys[k]
                for a in found[k].as_py():
                    gram, at = a["gram"], a["at"]
                    suffix = gram.to_bytes(8, "big", signed=True) + data[at + GRAM : a["last"] + window]
                    rows.append((gram % parts, suffix, data[a["first"] : at][::-1], text, at, a["first"], a["last"], a["single"]))
        rows.sort(key=lambda r: r[:2])
        run = TaskContext.get().taskAttemptId()
        names = [c.split()[0] for c in SUFFIXES.split(", ")]
        out, before, part = [], b"", -1
        for k, (p, suffix, *rest) in enumerate(rows):
            shared = shared_prefix(before, suffix) if p == part else 0
            out.append((p, run, k, shared, suffix[shared:], *rest))
            before, part = suffix, p
            if len(out) == 10_000 or k + 1 == len(rows):
                types = [pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), *[pa.int32()] * 3, pa.bool_()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)
                out = []

    return runs


def merged(runs: list[Iterator[tuple[int, bytes, int]]]) -> Iterator[tuple[int, int]]:
    """Merge sorted runs of front-coded strings: the number of each string, in order,
    and how many bytes it shares with the one before.

    ``shared`` has what the head of each run shares with the last string merged. The
    head that shares more comes first; only equals are compared, after those bytes.
    """
    size = 1 << max(1, (len(runs) - 1).bit_length())
    heads: list[bytes] = [b""] * size
    number, shared = [-1] * size, [-1] * size  # -1: the run has ended

    def advance(k: int) -> None:
        common, rest, number[k] = next(runs[k], (-1, b"", -1)) if k < len(runs) else (-1, b"", -1)
        shared[k], heads[k] = common, heads[k][: max(0, common)] + rest

    def first(a: int, b: int) -> tuple[int, int]:
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        if shared[a] < 0:
            return a, b
        common = shared_prefix(heads[a], heads[b], shared[a])
        if heads[a][common : common + 1] > heads[b][common : common + 1]:
            a, b = b, a
        shared[b] = common
        return a, b

    for k in range(size):
        advance(k)
    losers, winners = [0] * size, list(range(size))
    level = size
    while level > 1:
        level //= 2
        played = [first(winners[2 * k], winners[2 * k + 1]) for k in range(level)]
        losers[level : 2 * level] = [loser for _, loser in played]
        winners = [winner for winner, _ in played]
    winner = winners[0]
    while number[winner] >= 0:
        yield number[winner], shared[winner]
        advance(winner)
        node = (winner + size) // 2
        while node:
            winner, losers[node] = first(winner, losers[node])
            node //= 2


def repeated_windows(shared: np.ndarray, before: np.ndarray, nearest: np.ndarray, furthest: np.ndarray, window: int) -> np.ndarray:
    """For suffixes in order: whether the window that starts so many bytes before the
    anchor (column) equals another one. ``shared`` counts bytes after the anchor that a
    suffix shares with the one above it, -1 at another anchor. ``before`` has the bytes
    before the anchor, the nearest first; a suffix has windows from ``nearest`` to
    ``furthest`` bytes before it."""
    found = np.zeros((len(shared), window - GRAM + 1), bool)
    left = np.zeros(len(shared), np.uint64)
    for back in range(found.shape[1]):
        if back:
            left = arrays.mixed(left * BASE + before[:, back - 1].astype(np.uint64) + np.uint64(1))
        rows = np.flatnonzero((nearest <= back) & (back <= furthest))
        group = np.cumsum(shared < window - GRAM - back).astype(np.uint64)
        _, kind, count = np.unique(arrays.mixed(left[rows] ^ group[rows] * BASE), return_inverse=True, return_counts=True)
        found[rows, back] = count[kind] > 1
    return found


def merged_spans(table: pa.Table, window: int) -> pa.Table:
    """Merge the runs of one part; rows of ``SPANS`` that its repeated windows cover."""
    table = table.sort_by([("run", "ascending"), ("place", "ascending")])
    run = table["run"].to_numpy()
    edges = [0, *(np.flatnonzero(run[1:] != run[:-1]) + 1).tolist(), len(run)]
    common, rest = table["shared"].to_pylist(), table["rest"].to_pylist()
    runs = [iter(zip(common[a:b], rest[a:b], range(a, b), strict=True)) for a, b in zip(edges, edges[1:], strict=False)]
    order, shared = np.array(list(merged(runs)), np.int64).reshape(-1, 2).T
    table = table.take(order)
    text, at, first, last, single = (table[c].to_numpy() for c in ("text", "at", "first", "last", "single"))
    width = window - GRAM
    spans = []
    # anchors are whole in each block, so no group is cut
    heads = np.append(np.flatnonzero(np.concatenate([[True], shared[1:] < 8])), len(shared))
    begin = 0
    while begin < len(shared):
        end = int(heads[max(np.searchsorted(heads, begin + MERGED_ROWS, side="right") - 1, np.searchsorted(heads, begin, side="right"))])
        rows = slice(begin, end)
        before = np.frombuffer(b"".join(b.ljust(width, b"\0") for b in table["before"][rows].to_pylist()), np.uint8).reshape(-1, width)
        after = np.where(shared[rows] < 8, -1, shared[rows] - 8)
        after[0] = -1
        found = repeated_windows(after, before, at[rows] - last[rows], at[rows] - first[rows], window)
        found[~single[rows]] = False  # known to be repeated as a whole
        edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, near), (_, far) = np.nonzero(edge == 1), np.nonzero(edge == -1)
        spans.append(np.stack([text[rows][row], at[rows][row] - far + 1, at[rows][row] - near + window]))
        begin = end
    text, begins, ends = np.concatenate(spans, axis=1)
    return pa.table({"text": text, "begin": begins.astype(np.int32), "end": ends.astype(np.int32)})


def joined(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """``rows`` that have one of the ``keys``. ``n`` of a key is its number of rows: keys with
    more than one in ``HOT`` of all rows, of which there are ``HOT`` at most, are broadcast,
    so that their rows stay where they are."""
    many = F.col("n") > F.lit(rows.count() // HOT)
    hot, others = F.broadcast(keys.where(many).select(*on)), keys.where(~many).select(*on)
    return rows.join(hot, on, "left_semi").unionByName(rows.join(hot, on, "left_anti").join(others, on, "left_semi"))


def repeated_spans(documents: DataFrame, window: int = WINDOW, by_words: bool = False) -> DataFrame:
    """``text``, the hash of a text, and ``spans``, the sorted ranges of its bytes that
    repeated strings of ``window`` bytes cover. They may overlap. With ``by_words``, bytes
    are those of the ``coded`` text. Texts are coded where they are searched, so that a
    task needs one Python worker."""
    spark = documents.sparkSession
    folder = run_folder(spark, "repeats")
    values = documents.select(F.xxhash64("text").alias("text"), F.col("text").alias("value")).where("value IS NOT NULL")
    values.mapInArrow(anchored(window, by_words), ANCHORS).write.parquet(f"{folder}/anchors")
    found = spark.read.parquet(f"{folder}/anchors")
    repeated = joined(found, found.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1"), ["gram"])
    # copies of a text, and of a passage within it, count once each but are counted
    by_place = repeated.groupBy("gram", "span", "text", "at", "first", "last").agg(F.count("*").alias("n"))
    by_place.write.parquet(f"{folder}/repeated")
    by_place = spark.read.parquet(f"{folder}/repeated")
    spans = by_place.groupBy("gram", "span").agg(
        F.sum("n").alias("times"), F.count("*").alias("n"), F.min(F.struct("text", "at", "first", "last")).alias("one")
    )
    several = by_place.groupBy("gram").agg(F.min("span").alias("low"), F.max("span").alias("high")).where("low < high").select("gram")
    whole = joined(by_place, spans.where("times > 1"), ["gram", "span"]).select(
        "text", F.col("first").alias("begin"), (F.col("last") + window).alias("end")
    )
    open_ = spans.join(several, "gram").select("one.*", "gram", (F.col("times") == 1).alias("single"))
    places = open_.groupBy("text").agg(F.collect_list(F.struct("gram", "at", "first", "last", "single")).alias("anchors"))
    places.write.parquet(f"{folder}/open")
    places = spark.read.parquet(f"{folder}/open")
    rows = places.agg(F.sum(F.size("anchors"))).first()[0] or 0
    one_each = F.row_number().over(Window.partitionBy("text").orderBy("text"))
    suffixes = values.join(places, "text").withColumn("copy", one_each).where("copy = 1").select("value", "text", "anchors")
    parts = max(1, -(-rows // MERGED_ROWS))

    def merge(table: pa.Table) -> pa.Table:
        return merged_spans(table, window)

    merged_ = suffixes.mapInArrow(suffix_runs(parts, window, by_words), SUFFIXES).groupBy("part").applyInArrow(merge, SPANS)
    return whole.unionByName(merged_).groupBy("text").agg(F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("spans"))


def cut(value: bytes, spans: list[dict] | None) -> tuple[bytes, int]:
    """What is left of a text without its spans, and how many gaps that leaves."""
    kept, at, gaps = [], 0, 0
    for s in spans or []:
        if s["begin"] > at or not gaps:
            kept.append(value[at : s["begin"]])
            gaps += 1
        at = max(at, s["end"])
    return b"".join([*kept, value[at:]]), gaps


def slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[tuple[pa.Array, ...]]:
    """The columns of Arrow batches, ``TOGETHER`` rows at a time, so that copies of texts
    take little memory."""
    for columns in batches:
        for at in range(0, len(columns[0]), TOGETHER):
            yield tuple(c.slice(at, TOGETHER) for c in columns)


def without_spans(value: Column, spans: Column) -> Column:
    """Struct of the bytes ``kept`` of a text and the number of ``gaps``. A character
    may be cut."""

    @F.arrow_udf("kept binary, gaps long")
    @arrays.tidied
    def left(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for values, spans in slices(batches):
            found = [cut((v.as_py() or "").encode(), s.as_py()) for v, s in zip(values, spans, strict=True)]
            yield pa.StructArray.from_arrays(
                [pa.array([k for k, _ in found], pa.binary()), pa.array([g for _, g in found], pa.int64())], ["kept", "gaps"]
            )

    return left(value, spans)


def without_repeats(documents: DataFrame) -> DataFrame:
    """Each document as the struct ``row``, with the bytes ``kept`` of its text and the
    number of ``gaps``. Every byte in a string of ``WINDOW`` bytes that also starts
    elsewhere, in this text or another, is gone, at its first occurrence too. A null
    text is empty."""
    spans = repeated_spans(documents).withColumnRenamed("text", "of_text")
    keyed = documents.select(F.struct("*").alias("row"))
    joined = keyed.join(spans, F.xxhash64("row.text") == F.col("of_text"), "left")
    return joined.select("row", without_spans(F.col("row.text"), F.col("spans")).alias("left")).select("row", "left.*")


def passage_spans(value: bytes, passages: list[dict]) -> list[dict]:
    """Ranges of a text's bytes that ranges of the coded text stand for: whole words only."""
    data = np.frombuffer(value, np.uint8)
    words = arrays.words(data, np.array([0, len(data)]))
    return [{"begin": int(words.start[-(-s["begin"] // CODE)]), "end": int(words.end[s["end"] // CODE - 1])} for s in passages]


def readable_rest(value: Column, spans: Column, passages: Column) -> Column:
    """A text without its ``spans`` and what the ranges ``passages`` of the coded text stand
    for, and without the remains of characters that were cut."""

    @F.arrow_udf("string")
    @arrays.tidied
    def texts(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for columns in slices(batches):
            out = []
            for value, own, found in zip(*columns, strict=True):
                value, gone = (value.as_py() or "").encode(), own.as_py() or []
                if found.as_py():
                    gone = sorted([*gone, *passage_spans(value, found.as_py())], key=lambda s: s["begin"])
                out.append(cut(value, gone)[0].decode(errors="ignore"))
            yield pa.array(out, pa.string())

    return texts(value, spans, passages)


def cleaned_texts(documents: DataFrame) -> DataFrame:
    """The documents without their repeated passages of ``PASSAGE_WORDS`` words or
    ``WINDOW`` bytes, which also finds those in scripts without spaces, and their new
    ``n_chars``. Words are compared without regard to case and punctuation. A document
    of which nothing is left has an empty text; null texts stay."""
    spark = documents.sparkSession
    folder = run_folder(spark, "passages")
    # each search is written, so that Spark can drop its shuffle files before the next one
    repeated_spans(documents).select(F.col("text").alias("of_text"), "spans").write.parquet(f"{folder}/bytes")
    found = repeated_spans(documents, PASSAGE_WORDS * CODE, by_words=True)
    found.select(F.col("text").alias("of_text"), F.col("spans").alias("passages")).write.parquet(f"{folder}/words")
    spans, passages = (spark.read.parquet(f"{folder}/{k}") for k in ("bytes", "words"))
    # what is found is gathered by text first, so texts themselves are joined once
    gone = spans.join(passages, "of_text", "full")
    found = documents.select(F.struct("*").alias("row")).join(gone, F.xxhash64("row.text") == F.col("of_text"), "left")
    left = readable_rest(F.col("row.text"), F.col("spans"), F.col("passages"))
    cleaned = found.select("row", F.when(F.col("row.text").isNotNull(), left).alias("left"))
    new = {"text": F.col("left").alias("text"), "n_chars": F.length("left").cast("long").alias("n_chars")}
    return cleaned.select(*(new.get(c, F.col("row")[c].alias(c)) for c in documents.columns))


def deduplicated_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What ``without_repeats`` removes from each document, and a digest of the rest."""
    found = without_repeats(read_table(spark, tables_dir, "documents"))
    size = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long")
    return found.select(
        "row.doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        F.col("gaps").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
