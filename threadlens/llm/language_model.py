"""Log probabilities of texts by prediction by partial matching.

A text is spelt out as its tokens in lower case, each with a space after it, and an end.
Every byte is predicted from the ``ORDER`` bytes before it, across tokens. A byte not
seen after a context is an escape to the context without its first byte, where the
bytes already ruled out are excluded. The share of escapes is learnt from the contexts
themselves: of all contexts with as many bytes, and as many different ones, how often
was the next byte new? Shorter contexts count in how many longer ones a byte was seen.

Each text also adapts the model to itself: after two tokens that it has had before, the
token that followed them then is predicted first, with a probability learnt from the
training texts for so many right predictions in a row; anything else is an escape to
its bytes.

All contexts are counted, and their probabilities worked out, in tables. The most common
ones, and the most common tokens, are broadcast: those that make up at least a
``RAREST``-th of all, and so at most ``RAREST`` entries, however large the corpus. All
others are looked up by a join, so the scores do not depend on what is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.llm import arrays
from threadlens.sources.tables import read_table
from threadlens.workspace import run_folder

ORDER = 4
RAREST = 5_000_000
#: Contexts with more bytes, or more different ones, than this count as alike up to
#: a power of two.
TOTAL_GRADES, KIND_GRADES = 40, 12
#: Entries that a task counts before it adds them up.
TALLY = 2_000_000

IN_TOKEN = np.ones(256, bool)
IN_TOKEN[[9, 10, 11, 12, 13, 32]] = False
#: The end of a text, as a token's hash and as a byte.
END, END_BYTE, TOKEN_END = np.int64(0), 10, 32

#: What a row of ``COUNTS`` counts.
CONTEXT, TOKEN, REPEAT = 0, 1, 2
#: Tokens that must recur for a prediction, and right predictions in a row to tell apart.
RECURRING, RUNS = 2, 12

COUNTS = "kind int, key long, n long"
SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double, rare array<struct<kind:int,key:long>>"


def context_keys(tokens: arrays.Words, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the texts as they are spelt out: the byte with the ``ORDER``
    bytes before it in one number, and its token, counted as in ``with_ends``."""
    at = np.searchsorted(tokens.text, np.arange(texts), side="right")
    start = np.insert(tokens.start, at, 0)
    length = np.insert(tokens.end - tokens.start + 1, at, 1)
    last = np.cumsum(length) - 1
    token = np.repeat(np.arange(len(length)), length)
    place = np.arange(len(token))
    byte = arrays.LOWER[np.append(tokens.data, np.uint8(0))[start[token] + place - (last - length + 1)[token]]].astype(np.uint64)
    ends = last[at + np.arange(texts)]
    byte[last], byte[ends] = TOKEN_END, END_BYTE
    place -= np.repeat(np.append(0, ends[:-1] + 1)[:texts], np.diff(ends, prepend=-1))
    key = byte.copy()
    for k in range(1, ORDER + 1):
        key[k:] |= np.where(place[k:] >= k, byte[:-k] << np.uint64(8 * k), np.uint64(0))
    return key, token


def with_ends(tokens: arrays.Words, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every token, with the end of each text as its last token."""
    at = np.searchsorted(tokens.text, np.arange(texts), side="right")
    return np.insert(tokens.hash, at, np.uint64(END)), np.insert(tokens.text, at, np.arange(texts))


def repeats(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token: where the token that it is predicted to be stands, or -1;
    whether that is right; and how many predictions before it were right in a row."""
    n = len(hashes)
    context = text.astype(np.uint64) * arrays.MULTIPLIER
    for k in range(1, RECURRING + 1):
        context = (context ^ np.concatenate([np.zeros(min(k, n), np.uint64), hashes[:-k]])) * arrays.MULTIPLIER
    order = np.argsort(context, kind="stable")
    same = context[order][1:] == context[order][:-1]
    predicted = np.full(n, -1)
    predicted[order[1:][same]] = order[:-1][same]
    right = (predicted >= 0) & (hashes[predicted] == hashes)
    wrong = np.maximum.accumulate(np.where(right, -1, np.arange(n)))
    run = np.arange(n) - np.concatenate([[0], wrong[:-1] + 1])
    return predicted, right, np.minimum(run, RUNS)


class Tally:
    """Counts of keys, added up whenever many have gathered."""

    def __init__(self):
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((keys, counts))
        self.size += len(keys)
        if self.size > TALLY:
            self.parts = [self.total()]
            self.size = len(self.parts[0][0]) // 2  # do not add up again too soon

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.parts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        keys, at = np.unique(np.concatenate([k for k, _ in self.parts]), return_inverse=True)
        return keys, np.bincount(at, np.concatenate([n for _, n in self.parts]), len(keys)).astype(np.int64)


def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``COUNTS``: a task's tokens and contexts. Contexts that only texts held
    out have count 0 times."""
    tokens, contexts, recurring = Tally(), Tally(), Tally()
    for batch in batches:
        trains = ~batch.column("held_out").to_numpy(zero_copy_only=False)
        for at, data, begins in arrays.byte_blocks(batch.column("text")):
            texts = len(begins) - 1
            found = arrays.words(data, begins, in_word=IN_TOKEN)
            sequence, text = with_ends(found, texts)
            learnt = trains[at : at + texts][text]
            keys, n = np.unique(sequence[learnt].view(np.int64), return_counts=True)
            tokens.add(keys, n)
            key, token = context_keys(found, texts)
            learnt_key = learnt[token]
            for part, times in ((key[learnt_key], 1), (key[~learnt_key], 0)):
                keys, n = np.unique(part.view(np.int64), return_counts=True)
                contexts.add(keys, n * times)
            predicted, right, run = repeats(sequence, text)
            n = np.bincount((2 * run + right)[(predicted >= 0) & learnt], minlength=2 * RUNS + 2)
            recurring.add(np.arange(len(n)), n)
    for kind, tally in ((TOKEN, tokens), (CONTEXT, contexts), (REPEAT, recurring)):
        keys, n = tally.total()
        for k in range(0, len(keys), 100_000):
            part = slice(k, k + 100_000)
            kinds = pa.array(np.full(len(keys[part]), kind, np.int32))
            yield pa.RecordBatch.from_arrays([kinds, pa.array(keys[part]), pa.array(n[part])], ["kind", "key", "n"])


def found_at(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in sorted ``keys``, and whether they are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def grade(total: Column, kinds: Column) -> Column:
    """A number for all contexts that count as alike."""
    return F.least(F.log2(F.greatest(total, F.lit(1))) * 4, F.lit(TOTAL_GRADES)).cast("int") * KIND_GRADES + F.least(kinds, F.lit(KIND_GRADES - 1)).cast("int")


def escape_shares(level: DataFrame) -> np.ndarray:
    """The share of escapes by ``grade``, from ``key`` and ``n`` of all contexts of one
    length. Each byte seen is left out in turn: one seen once would be an escape from
    the context as it is without it."""
    total, kinds, once = F.col("total"), F.col("kinds"), F.col("once")
    contexts = level.where("n > 0").groupBy(F.shiftright("key", 8)).agg(
        F.sum("n").alias("total"), F.count("*").alias("kinds"), F.count_if(F.col("n") == 1).alias("once")
    )
    left_out = F.array(
        F.struct(grade(total - 1, kinds - 1).alias("grade"), once.alias("escapes"), F.lit(0).cast("long").alias("stays")),
        F.struct(grade(total - 1, kinds).alias("grade"), F.lit(0).cast("long").alias("escapes"), (total - once).alias("stays")),
    )
    rows = contexts.where("total > 1").select(F.inline(left_out)).groupBy("grade").agg(F.sum("escapes"), F.sum("stays")).collect()
    escapes, stays = np.zeros((2, (TOTAL_GRADES + 1) * KIND_GRADES))
    for k, e, s in rows:
        escapes[k], stays[k] = e, s
    return np.clip((escapes + 0.5) / (escapes + stays + 1), 1e-5, 0.99)


def byte_logs(counts: DataFrame, folder: str) -> DataFrame:
    """``key``, ``n`` and ``log``, the natural logarithm of the probability of the last
    byte of each key, for keys as ``context_keys`` gives them and their counts ``n``."""
    spark = counts.sparkSession
    levels = [counts.select("key", "n")]
    for length in range(ORDER - 1, -1, -1):
        short = F.col("key").bitwiseAND(F.lit((1 << 8 * (length + 1)) - 1))
        levels[-1].groupBy(short.alias("key")).agg(F.count_if(F.col("n") > 0).alias("n")).write.parquet(f"{folder}/seen{length}")
        levels.append(spark.read.parquet(f"{folder}/seen{length}"))
    logs = None
    for length, level in enumerate(reversed(levels)):
        shares = F.array(*(F.lit(float(x)) for x in escape_shares(level)))
        if logs is None:
            level = level.withColumn("shorter", F.lit(-float(np.log(256))))
        else:
            level = level.withColumn("short", F.col("key").bitwiseAND(F.lit((1 << 8 * length) - 1)))
            level = level.join(logs.select(F.col("key").alias("short"), F.col("log").alias("shorter")), "short")
        seen, context = F.col("n") > 0, Window.partitionBy(F.shiftright("key", 8))
        level = level.select(
            "key", "n", "shorter",
            F.sum("n").over(context).alias("total"),
            F.count_if(seen).over(context).alias("kinds"),
            F.greatest(1 - F.sum(F.when(seen, F.exp("shorter")).otherwise(0.0)).over(context), F.lit(1e-12)).alias("free"),
        ).withColumn("left", F.get(shares, grade(F.col("total"), F.col("kinds"))))
        log = (
            F.when(seen, F.log(F.col("n") / F.col("total") * (1 - F.col("left"))))
            .when(F.col("total") > 0, F.col("shorter") + F.log("left") - F.log("free"))
            .otherwise(F.col("shorter"))
        )
        level.select("key", "n", log.alias("log")).write.parquet(f"{folder}/log{length}")
        logs = spark.read.parquet(f"{folder}/log{length}")
    return logs


@dataclass
class TokenCounts:
    """Counts of the common tokens, and of all: tokens, and different ones."""

    keys: np.ndarray
    counts: np.ndarray
    total: int
    distinct: int

    def log10(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.5) / (self.total + 0.5 * (self.distinct + 1)))


def scorer(keys: np.ndarray, logs: np.ndarray, common: TokenCounts, trust: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of ``SCORED``. ``rare`` has the tokens that are not in ``common``, which
    ``base`` takes for tokens never seen, and the contexts that are not in ``keys``, which
    ``score`` leaves out. ``trust`` is the share of right predictions after so many
    right ones in a row."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, begins in arrays.byte_blocks(batch.column("text")):
                texts = len(begins) - 1
                tokens = arrays.words(data, begins, in_word=IN_TOKEN)
                sequence, text = with_ends(tokens, texts)
                predicted, right, run = repeats(sequence, text)
                adapted = np.where(predicted < 0, 0, np.where(right, np.log(trust[run]), np.log1p(-trust[run])))
                key, token = context_keys(tokens, texts)
                spelt = ~right[token]
                different, kind = np.unique(key[spelt].view(np.int64), return_inverse=True)
                of_key = text[token[spelt]]
                place, there = found_at(keys, different)
                log = np.where(there, logs[place] if len(keys) else 0, 0)
                score = np.bincount(text, adapted, texts) + np.bincount(of_key, log[kind], texts)
                rare_key = ~there[kind]
                hashes = sequence.view(np.int64)
                place, known = found_at(common.keys, hashes)
                counts = np.where(known, common.counts[place] if len(common.keys) else 0, 0)
                rare_text = np.concatenate([text[~known], of_key[rare_key]])
                order = np.argsort(rare_text, kind="stable")
                kinds = np.repeat(np.array([TOKEN, CONTEXT], np.int32), [np.sum(~known), np.sum(rare_key)])
                rare = np.concatenate([hashes[~known], different[kind[rare_key]]])
                entries = pa.StructArray.from_arrays([pa.array(kinds[order]), pa.array(rare[order])], ["kind", "key"])
                lengths = np.bincount(rare_text, minlength=texts)
                columns = [
                    batch.column("doc_id").slice(at, texts),
                    batch.column("held_out").slice(at, texts),
                    pa.array(np.bincount(text, minlength=texts)),
                    pa.array(np.bincount(text[known], minlength=texts)),
                    pa.array(np.bincount(text, common.log10(counts), texts)),
                    pa.array(score / np.log(10)),
                    pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), entries),
                ]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in SCORED.split(", ")])

    return scored


def held_out(doc_id: Column) -> Column:
    """One document in five, by a checksum of its id, is kept out of training."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 1


def score_documents(documents: DataFrame, rarest: int = RAREST) -> DataFrame:
    """``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` and ``score`` of every document. Scores are log10 probabilities of
    its tokens and its end: ``score`` by the model, ``base_score`` by the smoothed
    frequency of each token. Repeated rows stay; null texts are empty."""
    spark = documents.sparkSession
    folder = run_folder(spark, "language_model")
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), held_out(F.col("doc_id")).alias("held_out"))
    counts = texts.select("text", "held_out").mapInArrow(counted, COUNTS).groupBy("kind", "key").agg(F.sum("n").alias("n"))
    counts.write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    totals = {r.kind: r for r in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("keys")).collect()}
    total = lambda kind: totals[kind].n if kind in totals else 0
    is_common = lambda kind: F.col("n") >= max(1, total(kind) / rarest)

    def sorted_columns(rows: DataFrame) -> list[np.ndarray]:
        return [c.to_numpy() for c in rows.toArrow().sort_by("key").columns]

    tokens = counts.where(F.col("kind") == TOKEN).select("key", "n")
    common = TokenCounts(*sorted_columns(tokens.where(is_common(TOKEN))), total(TOKEN), totals[TOKEN]["keys"] if TOKEN in totals else 0)
    key, n = sorted_columns(counts.where(F.col("kind") == REPEAT).select("key", "n"))
    wrong, right = np.bincount(key, n, 2 * RUNS + 2).reshape(-1, 2).T
    logs = byte_logs(counts.where(F.col("kind") == CONTEXT), folder)
    keys, log = sorted_columns(logs.where(is_common(CONTEXT)).select("key", "log"))
    scored = texts.mapInArrow(scorer(keys, log, common, (right + 0.5) / (right + wrong + 1)), SCORED)
    scored.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    others = tokens.where(~is_common(TOKEN)).select(F.lit(TOKEN).alias("kind"), "key", F.log10((F.col("n") + 0.5) / 0.5).alias("more")).unionByName(
        logs.where(~is_common(CONTEXT)).select(F.lit(CONTEXT).alias("kind"), "key", (F.col("log") / float(np.log(10))).alias("more"))
    )
    is_token = F.col("kind") == TOKEN
    rare = (
        scored.select("row", F.inline("rare"))
        .groupBy("row", "kind", "key")
        .agg(F.count("*").alias("times"))
        .join(others, ["kind", "key"])
        .groupBy("row")
        .agg(
            F.sum(F.when(is_token, F.col("times"))).alias("known"),
            F.sum(F.when(is_token, F.col("times") * F.col("more"))).alias("base_more"),
            F.sum(F.when(~is_token, F.col("times") * F.col("more"))).alias("more"),
        )
    )
    or_none = lambda c: F.coalesce(F.col(c), F.lit(0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + or_none("known")).alias("n_known"),
        F.lit(common.total).cast("long").alias("train_tokens"),
        (F.col("base") + or_none("base_more")).alias("base_score"),
        (F.col("score") + or_none("more")).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``score_documents`` of the table ``documents``."""
    return score_documents(read_table(spark, tables_dir, "documents"))
