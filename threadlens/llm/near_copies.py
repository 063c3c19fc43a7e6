"""Groups of documents that are near copies of each other, by Order MinHash.

A text is also the sequence of its runs of five words, each labelled with how often it has
occurred before. A sketch samples the labelled runs with the smallest hashes and keeps
them in text order, so texts share sketches the likelier the fewer edits turn one into
the other. Texts that share any of many sketches are candidates and are aligned word by
word: their similarity is the length of the longest common subsequence of words over the
number of words in either, 0.8 or more for near copies. One changed word touches five runs,
so the sketches sample few runs each and still meet where every tenth word differs.

A group of candidates is first aligned with its most central member only. Texts that it
leaves apart have other sketches to meet by, of which only those drawn from a passage that
many texts share lead to strangers. Those with 0.8 of their runs in common are found in any
case: they are joined with the texts of their groups by their rarest runs, of which such texts
share one. So no group is compared pair by pair. Exact copies count as one text throughout.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.llm import arrays
from threadlens.llm.components import components
from threadlens.sources.tables import read_table
from threadlens.workspace import run_folder

RUN, SIMILARITY = 5, 0.8
#: Sketches of a text, and runs that each samples.
SKETCHES, SAMPLED = 24, 2
#: Sketches that a text shares with others at least if it has 0.8 of its runs in common with
#: one: 15 on average, fewer than this once in 5,000 times.
LEAST_SHARED = 7
#: How much longer the longest texts of a band are than its shortest.
BAND = 1.05

#: Texts whose runs are listed at a time.
TOGETHER = 250

SEEDS = arrays.mixed(np.arange(1, SKETCHES + 1, dtype=np.uint64) * arrays.MULTIPLIER)
SKETCHED = "doc_id long, key binary, sketches array<long>, words binary"


def text_keys(words: arrays.Words, texts: int) -> np.ndarray:
    """16 bytes that tell the word sequences of texts apart."""
    at = np.searchsorted(words.text, np.arange(texts + 1))
    place = np.arange(len(words.hash)) - at[words.text]
    keys = np.zeros((texts, 2), np.uint64)
    full = np.flatnonzero(np.diff(at))
    for k, base in enumerate((0xD6E8FEB86659FD93, 0xA0761D6478BD642F)):
        if len(full):
            power = arrays.powers(np.uint64(base), int(np.diff(at).max()))
            keys[full, k] = arrays.mixed(np.add.reduceat(words.hash * power[place], at[full]))
    return keys


def labelled_runs(words: arrays.Words) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every run of words, the latter with its number of earlier
    occurrences in the text."""
    first, run = words.windows(RUN)
    text = words.text[first]
    own = run ^ (text.astype(np.uint64) * arrays.MULTIPLIER)
    order = np.argsort(own, kind="stable")
    begins = np.concatenate([[True], own[order][1:] != own[order][:-1]]) if len(order) else np.zeros(0, bool)
    place = np.arange(len(order))
    earlier = np.empty(len(order), np.uint64)
    earlier[order] = place - np.maximum.accumulate(np.where(begins, place, 0))
    return text, arrays.mixed(run + earlier * arrays.MULTIPLIER)


def sketches(text: np.ndarray, runs: np.ndarray, texts: int) -> list[list[int]]:
    """The sketches of every text."""
    count = np.bincount(text, minlength=texts)
    # about eight times the sampled runs lie under this limit
    share = np.minimum(1.0, 8 * SAMPLED / np.maximum(count, 1))
    limit = np.where(share < 1, share * 2.0**64, 2.0**64 - 2048).astype(np.uint64)[text]
    found: list[list[int]] = [[] for _ in range(texts)]
    for seed in SEEDS:
        value = arrays.mixed(runs ^ seed)
        low = np.flatnonzero(value <= limit)
        few = np.flatnonzero(np.bincount(text[low], minlength=texts) < np.minimum(SAMPLED, count))
        if len(few):
            low = np.flatnonzero((value <= limit) | np.isin(text, few))
        low = low[np.lexsort((value[low], text[low]))]
        rank = np.arange(len(low)) - np.searchsorted(text[low], text[low])
        kept = np.sort(low[rank < SAMPLED])  # in text order
        if not len(kept):
            continue
        begin = np.flatnonzero(np.concatenate([[True], text[kept][1:] != text[kept][:-1]]))
        place = np.arange(len(kept)) - np.repeat(begin, np.diff(np.append(begin, len(kept))))
        power = arrays.powers(np.uint64(0xE7037ED1A0B428DB), SAMPLED)
        total = arrays.mixed(np.add.reduceat(runs[kept] * power[place], begin) ^ seed)
        for t, sketch in zip(text[kept][begin].tolist(), total.view(np.int64).tolist(), strict=True):
            found[t].append(sketch)
    return found


@arrays.tidied
def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``SKETCHED``; ``words`` has two bytes of each word's hash."""
    for batch in batches:
        for at, data, begins in arrays.byte_blocks(batch.column("text")):
            texts = len(begins) - 1
            words = arrays.words(data, begins)
            keys = text_keys(words, texts)
            ends = np.searchsorted(words.text, np.arange(texts + 1))
            short = words.hash.astype(np.uint16)
            columns = [
                batch.column("doc_id").slice(at, texts),
                pa.array([k.tobytes() for k in keys], pa.binary()),
                pa.array(sketches(*labelled_runs(words), texts), pa.list_(pa.int64())),
                pa.array([short[a:b].tobytes() for a, b in zip(ends, ends[1:], strict=False)], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "sketches", "words"])


def aligned(a: list[int], b: list[int], band: int) -> int:
    """Length of the longest common subsequence whose members lie at most ``band``
    places apart. The bits of a number stand for the places of ``b``: a bit is 0
    where the subsequence grows."""
    places: dict[int, int] = {}
    for k, word in enumerate(b):
        places[word] = places.get(word, 0) | 1 << k
    every = (1 << len(b)) - 1
    open_, width = every, (1 << 2 * band + 1) - 1
    for k, word in enumerate(a):
        if match := places.get(word):
            match &= width << k - band if k >= band else width >> band - k
            grown = open_ & match
            open_ = (open_ + grown | open_ - grown) & every
    return len(b) - open_.bit_count()


def compared(a: bytes, b: bytes, least: float = SIMILARITY) -> bool:
    """Whether two texts are near."""
    a, b = np.frombuffer(a, np.uint16).tolist(), np.frombuffer(b, np.uint16).tolist()
    total = len(a) + len(b)
    shared = (Counter(a) & Counter(b)).total()
    if not total or shared < least * (total - shared) - 1e-9:
        return False
    # near texts differ in so few words that no match lies further apart
    common = aligned(a, b, int(total * (1 - least) / (1 + least)) + 1)
    return common >= least * (total - common) - 1e-9


def labelled(words: Column) -> Column:
    """Hashes of the labelled runs of a text, given as its ``words``."""

    @F.arrow_udf("array<long>")
    @arrays.tidied
    def runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                found = []
                for text in batch.slice(at, TOGETHER):
                    word = np.frombuffer(text.as_py(), np.uint16).astype(np.uint64)
                    none = np.zeros(len(word), np.int64)
                    found.append(labelled_runs(arrays.Words(word, none, none, none, arrays.mixed(word + np.uint64(1))))[1].view(np.int64))
                yield pa.array(found, pa.list_(pa.int64()))

    # Spark would evaluate it again to filter by it
    return runs.asNondeterministic()(words)


def rarest_runs(texts: DataFrame) -> DataFrame:
    """``key``, ``size``, ``run`` and its place ``at`` for those of the rarest runs of
    each text, given with its ``words``, of which one must be shared by a near text, and
    that another text has at all."""
    runs = texts.select("key", labelled(F.col("words")).alias("runs")).select("key", F.size("runs").alias("size"), F.explode("runs").alias("run"))
    shared = runs.groupBy("run").agg(F.count("*").alias("n")).where("n > 1")
    sorted_ = runs.join(shared, "run").groupBy("key", "size").agg(F.array_sort(F.collect_list(F.struct("n", "run"))).alias("runs"))
    # runs that no other text has are the rarest of all
    unique = F.col("size") - F.size("runs")
    wanted = F.col("size") - F.ceil(F.col("size") * SIMILARITY - 1e-6) + 1 - unique
    rarest = F.slice("runs", F.lit(1), wanted.cast("int"))
    return sorted_.where(wanted > 0).select("key", "size", unique.alias("unique"), F.posexplode(rarest).alias("k", "r")).select(
        "key", "size", (F.col("unique") + F.col("k")).alias("at"), "r.run"
    )


def meetings(rarest: DataFrame) -> DataFrame:
    """Rows ``a`` and ``b`` of texts of different components that share one of their rarest
    runs, ``a`` being ``apart``, where what they can still share from this run on is enough
    to be near. Some rows of one component are among them.

    The largest component of a run is not joined with itself, so that no more rows of one
    component meet than of different ones, and texts only meet those of a length that
    their place of the run allows."""
    sizes = rarest.groupBy("run", "component").agg(F.count("*").alias("n")).groupBy("run")
    largest = sizes.agg(F.max(F.struct("n", "component")).alias("most"), F.count("*").alias("n")).where("n > 1")
    mixed = rarest.join(largest.select("run", F.col("most.component").alias("largest")), "run")
    within = F.col("component") == F.col("largest")
    needed = SIMILARITY / (1 + SIMILARITY)  # of the runs of both that near texts share

    def band(size: Column) -> Column:
        return F.floor(F.log(size) / math.log(BAND))

    longest = (F.col("size") - F.col("at")) / needed - F.col("size")
    bands = F.sequence(band(F.col("size") * SIMILARITY - 1e-3), band(longest + 1e-3))
    a = mixed.where("apart").withColumn("band", F.explode(bands))
    a = a.withColumn("within", F.explode(F.when(within, F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True))))).alias("a")
    b = mixed.select("*", within.alias("within"), band(F.col("size")).alias("band")).alias("b")
    left = F.least(F.col("a.size") - F.col("a.at"), F.col("b.size") - F.col("b.at"))
    same = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in ("run", "within", "band")]
    return a.join(b, same).where(left >= needed * (F.col("a.size") + F.col("b.size")) - 1e-6)


def near(a: Column, b: Column) -> Column:
    """Whether two texts, given as their ``words``, are near."""

    @F.arrow_udf("boolean")
    @arrays.tidied
    def pairs(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for a, b in batches:
            yield pa.array([compared(x.as_py(), y.as_py()) for x, y in zip(a, b, strict=True)], pa.bool_())

    return pairs(a, b)


def text_key(text: Column) -> Column:
    """The key of a text in the tables of this module."""

    @F.arrow_udf("binary")
    @arrays.tidied
    def keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            blocks = ((arrays.words(d, b), len(b) - 1) for _, d, b in arrays.byte_blocks(texts))
            yield pa.array([k.tobytes() for w, n in blocks for k in text_keys(w, n)], pa.binary())

    # Spark would evaluate it again to filter by it
    return keys.asNondeterministic()(text)


def near_copies(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``key`` of its text, ``class_id``, ``links`` and ``kept`` of every
    document.

    A class holds the texts that chains of near copies connect, and all their exact
    copies (texts equal but for ASCII case, punctuation and white space); ``class_id`` is its
    least ``doc_id``, and ``links`` counts the near copies found for the text. The row
    of the least id is ``kept``; of repeated rows all are, as rows are not told apart.
    Texts without five words have exact copies only. Null texts are empty."""
    spark = documents.sparkSession
    folder = run_folder(spark, "near_copies")
    documents.select("doc_id", "text").mapInArrow(sketched, SKETCHED).write.parquet(f"{folder}/sketched")
    rows = spark.read.parquet(f"{folder}/sketched")

    texts = rows.groupBy("key").agg(F.min("sketches").alias("sketches"))
    members = texts.select("key", F.explode("sketches").alias("sketch"))
    members.join(members.groupBy("sketch").agg(F.count("*").alias("n")).where("n > 1"), "sketch").write.parquet(f"{folder}/shared")
    members = spark.read.parquet(f"{folder}/shared")
    # the text that others resemble most leads: an original rather than one of its variants
    central = members.groupBy("key").agg(F.sum("n").alias("met"))
    leaders = members.join(central, "key").groupBy("sketch").agg(F.max(F.struct("met", "key")).alias("most"))
    leaders = leaders.select("sketch", F.col("most.key").alias("leader"))
    members.select("sketch", "key").join(leaders, "sketch").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        """Write the pairs ``a`` - ``b`` and whether they are ``linked``."""
        words = rows.select("key", "words").join(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), "key", "left_semi")
        words = words.groupBy("key").agg(F.first("words").alias("words"))
        joined = pairs.join(words.select(F.col("key").alias("a"), F.col("words").alias("words_a")), "a").join(
            words.select(F.col("key").alias("b"), F.col("words").alias("words_b")), "b"
        )
        joined.select("a", "b", near(F.col("words_a"), F.col("words_b")).alias("linked")).write.parquet(
            f"{folder}/{name}"
        )
        return spark.read.parquet(f"{folder}/{name}")

    first = verified(members.where("key <> leader").select(F.col("key").alias("a"), F.col("leader").alias("b")).distinct(), "first")
    joined = components(first.where("linked"), f"{folder}/joined")

    # texts apart from the leader of a sketch, and all others that have the sketch
    component = F.coalesce("component", "key").alias("component")
    placed = members.join(joined.withColumnRenamed("node", "key"), "key", "left").select("sketch", "leader", "key", component)
    led = joined.select(F.col("node").alias("leader"), F.col("component").alias("led"))
    apart = F.col("component") != F.coalesce("led", "leader")
    placed = placed.join(led, "leader", "left").select("sketch", "key", "component", apart.alias("apart"))
    mixed = placed.where("apart").select("sketch").distinct()
    open_ = placed.join(mixed, "sketch", "left_semi").groupBy("key", "component").agg(F.max("apart").alias("apart"))
    met = members.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_SHARED)
    open_.join(met, "key", "left_semi").write.parquet(f"{folder}/open")
    open_ = spark.read.parquet(f"{folder}/open")
    words = rows.join(open_, "key", "left_semi").groupBy("key").agg(F.first("words").alias("words"))
    rarest_runs(words).join(open_, "key").write.parquet(f"{folder}/rarest")
    rarest = spark.read.parquet(f"{folder}/rarest")
    more = meetings(rarest).where("a.component <> b.component")
    second = verified(more.select(F.least("a.key", "b.key").alias("a"), F.greatest("a.key", "b.key").alias("b")).distinct(), "second")

    links = first.where("linked").unionByName(second.where("linked")).select("a", "b")
    counted = links.select(F.explode(F.array("a", "b")).alias("key")).groupBy("key").agg(F.count("*").alias("links"))
    # the second links connect components of the first
    for end in ("a", "b"):
        of_end = joined.select(F.col("node").alias(end), "component")
        second = second.where("linked").join(of_end, end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    merged = components(second, f"{folder}/merged").select(F.col("node").alias("component"), F.col("component").alias("least"))
    classes = counted.join(joined.withColumnRenamed("node", "key"), "key", "left").select("key", "links", component)
    classes = classes.join(merged, "component", "left").select("key", "links", F.coalesce("least", "component").alias("component"))
    ids = rows.groupBy("key").agg(F.min("doc_id").alias("first_id")).join(classes, "key", "left")
    ids = ids.select("key", "first_id", component, F.coalesce("links", F.lit(0)).alias("links"))
    least = ids.groupBy("component").agg(F.min(F.struct("first_id", "key")).alias("least"))
    texts = ids.join(least, "component").select("key", "links", "least")
    return rows.select("doc_id", "key").join(texts, "key").select(
        "doc_id",
        "key",
        F.col("least.first_id").alias("class_id"),
        "links",
        (F.col("doc_id").eqNullSafe(F.col("least.first_id")) & (F.col("key") == F.col("least.key"))).alias("kept"),
    )


def one_of_each_class(documents: DataFrame) -> DataFrame:
    """The documents without near copies of others: one row of every class stays."""
    kept = near_copies(documents).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("key").alias("kept_key")).distinct()
    keyed = documents.select(F.struct("*").alias("row"), text_key(F.col("text")).alias("key"))
    joined = keyed.join(kept, (F.col("key") == F.col("kept_key")) & F.col("row.doc_id").eqNullSafe(F.col("kept_id")))
    return (
        joined.select("row", "key", F.row_number().over(Window.partitionBy("key").orderBy("key")).alias("place"))
        .where("place = 1")
        .select("row.*")
    )


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``near_copies`` of the table ``documents``, without the keys."""
    return near_copies(read_table(spark, tables_dir, "documents")).drop("key")
