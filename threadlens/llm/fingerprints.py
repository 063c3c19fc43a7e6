"""Homomorphic fingerprints of texts.

The fingerprint of a text is a vector: the sum, lane by lane, of vectors hashed from
its paragraphs. Sums ignore order, so texts with the same paragraphs have equal
fingerprints, and a paragraph is added or removed by adding or subtracting its own
vector (``combined``), without the rest of the text.

Two groups of lanes make up a vector:

- eight 32-bit lanes hashed from the whole paragraph, summed modulo 2**32, tell
  texts apart;
- 126 lanes count, over the phrases of the paragraph, one bit each of the phrase's
  hash, modulo 2**21. Read as sums of signs they estimate the share of phrases that
  two texts have in common.

Everything is a column expression or an aggregate of Spark.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.sources.tables import read_table

#: Where one phrase of a paragraph ends and the next begins.
PHRASE_END = r"[.,;:!?|]+\s*"
HASHES = 4
#: Three counters of 21 bits share a long.
COUNTER_BITS, COUNTERS = 21, sum(1 << 21 * k for k in range(3))
MODULUS = 1 << 32
#: Documents of a range of ids, which are sorted together, and ranges at most: with more
#: documents the ranges grow.
RANGE_ROWS, MAX_RANGES = 2_000, 10_000

LANES = [f"lane_{k}" for k in range(2 * HASHES)]
COUNTER_LONGS = [f"counters_{k}" for k in range(2 * COUNTER_BITS)]
VECTOR = ["phrases", *LANES, *COUNTER_LONGS]


def pieces(text: Column) -> Column:
    """The paragraphs of a text, and the phrases of each, to be exploded."""
    as_pieces = lambda parts, whole: F.transform(parts, lambda p: F.struct(F.lit(whole).alias("whole"), p.alias("text")))
    paragraphs = F.split(text, "\n")
    phrases = F.flatten(F.transform(paragraphs, lambda p: F.split(p, PHRASE_END)))
    return F.concat(as_pieces(paragraphs, True), as_pieces(F.filter(phrases, lambda p: p != ""), False))


def vector_sums(piece: Column) -> list[Column]:
    """Aggregates named ``VECTOR`` that add up the vectors of exploded ``pieces``."""
    whole = piece["whole"]
    hashes = [F.xxhash64(F.lit(k), piece["text"]) for k in range(HASHES)]
    low = F.lit(MODULUS - 1)
    lanes = [h for x in hashes for h in (x.bitwiseAND(low), F.shiftrightunsigned(x, 32))]
    counters = [F.shiftrightunsigned(x, k).bitwiseAND(F.lit(COUNTERS)) for x in hashes[:2] for k in range(COUNTER_BITS)]
    return [
        F.count_if(~whole).alias("phrases"),
        *(F.sum(F.when(whole, h).otherwise(0)).bitwiseAND(low).alias(n) for n, h in zip(LANES, lanes, strict=True)),
        *(F.sum(F.when(whole, 0).otherwise(c)).alias(n) for n, c in zip(COUNTER_LONGS, counters, strict=True)),
    ]


def combined(a: Column, b: Column, sign: int = 1) -> Column:
    """Vector of the paragraphs of ``a`` and ``b`` together, or, with ``sign`` -1, of
    ``a`` without those of ``b``. Vectors are arrays in the order of ``VECTOR``."""
    total = F.zip_with(a, b, lambda x, y: x + sign * y)
    return F.transform(total, lambda x, k: F.when(k.between(1, len(LANES)), F.pmod(x, F.lit(MODULUS))).otherwise(x))


def vectors(texts: DataFrame, key: str) -> DataFrame:
    """``key`` and the ``vector`` of the paragraphs of all its rows' ``text`` together; a
    null text has no paragraph."""
    found = texts.select(key, F.explode_outer(pieces(F.col("text"))).alias("piece"))
    return found.groupBy(key).agg(*vector_sums(F.col("piece"))).select(key, F.array(*VECTOR).alias("vector"))


def signs(vector: Column) -> Column:
    """The sum of signs of every counter of a vector."""
    longs = F.slice(vector, 2 + len(LANES), len(COUNTER_LONGS))
    mask = F.lit((1 << COUNTER_BITS) - 1)
    counts = F.flatten(
        F.transform(longs, lambda c: F.array(*(F.shiftrightunsigned(c, COUNTER_BITS * k).bitwiseAND(mask) for k in range(3))))
    )
    return F.transform(counts, lambda c: (2 * c - vector[0]).cast("double"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of phrases that two texts have in common, from 0 to 1, given
    their vectors and ``signs`` as structs. Equal vectors give 1."""
    total = lambda products: F.aggregate(products, F.lit(0.0), lambda s, x: s + x)
    product = lambda x, y: total(F.zip_with(x, y, lambda p, q: p * q))
    estimate = 2 * product(a["signs"], b["signs"]) / F.greatest(a["norm"] + b["norm"], F.lit(1.0))
    return F.when(a["vector"] == b["vector"], 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), estimate)))


def in_ranges(documents: DataFrame) -> DataFrame:
    """Documents with the ``range`` of ids they belong to. The first document of every
    range, in falling order of ids, also closes the range above it (``closing``), so
    that every document meets its successor within one range; the very first follows
    the very last. Ranges have about as many documents each, wherever the ids lie; null ids
    are in the lowest. The table of first documents is broadcast and has ``MAX_RANGES`` rows at most."""
    numbered = documents.withColumn("id", F.col("doc_id").cast("double"))
    ranges = max(1, min(MAX_RANGES, documents.count() // RANGE_ROWS))
    shares = [k / ranges for k in range(1, ranges)]
    borders = numbered.agg(F.percentile_approx("id", shares, 10 * ranges)).first()[0] if shares else []
    splits = [-math.inf, *sorted(set(borders or [0.0])), math.inf]
    numbered = Bucketizer(splits=splits, inputCol="id", outputCol="found", handleInvalid="keep").transform(numbered)
    numbered = numbered.withColumn("range", F.when(F.col("id").isNull(), 0).otherwise(F.col("found")).cast("int"))
    above = F.lag("range").over(Window.orderBy(F.desc("range")))
    firsts = numbered.groupBy("range").agg(F.max("doc_id").alias("first_id"))
    firsts = firsts.select("first_id", F.coalesce(above, F.min("range").over(Window.partitionBy())).alias("closes"))
    places = F.array(
        F.struct("range", F.lit(False).alias("closing")), F.struct(F.col("closes").alias("range"), F.lit(True).alias("closing"))
    )
    return (
        numbered.join(F.broadcast(firsts), F.col("doc_id").eqNullSafe(F.col("first_id")), "left")
        .withColumn("place", F.explode(F.when(F.col("closes").isNull(), F.slice(places, 1, 1)).otherwise(places)))
        .select("doc_id", "text", "place.range", "place.closing")
    )


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy of it, and compare them.

    The edit replaces the second half of a text by as much of the beginning of the
    next document's, in falling order of ``doc_id``. Columns: ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next``, the likeness to the edited and to the next text. A null text is
    empty, null ids come last, and rows of equal ids are ordered by text.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("range").orderBy("closing", F.desc_nulls_last("doc_id"), "text")
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")), F.substring("next", F.lit(1), half)
    )
    versions = (
        in_ranges(texts)
        .select("*", F.row_number().over(order).alias("row"), F.lead("text", 1, "").over(order).alias("next"))
        .withColumn("n_chars", F.length("text").cast("long"))
        .withColumn("edited", edited)
        .withColumn("sha256", F.sha2("edited", 256))
        .select("range", "row", "closing", "doc_id", "n_chars", "sha256", F.posexplode(F.array("text", "edited")).alias("version", "text"))
    )
    row = ["range", "row", "version", "closing", "doc_id", "n_chars", "sha256"]
    sums = versions.select(*row, F.explode(pieces(F.col("text"))).alias("piece")).groupBy(*row).agg(*vector_sums(F.col("piece")))
    vectors = sums.select(*row, F.array(*VECTOR).alias("vector")).withColumn("signs", signs(F.col("vector")))
    norm = F.aggregate("signs", F.lit(0.0), lambda s, x: s + x * x)
    of_row = Window.partitionBy("range").orderBy("row", "version")
    own = F.struct("vector", "signs", norm.alias("norm"))
    return (
        vectors.select(*row, own.alias("own"))
        .select("*", F.lead("own", 1).over(of_row).alias("edited"), F.lead("own", 2).over(of_row).alias("next"))
        .where("version = 0 AND NOT closing")
        .select(
            "doc_id",
            "n_chars",
            F.col("sha256").alias("edited_sha256"),
            written(F.col("own.vector")).alias("fingerprint"),
            written(F.col("edited.vector")).alias("edited_fingerprint"),
            likeness(F.col("own"), F.col("edited")).alias("near_edited"),
            likeness(F.col("own"), F.col("next")).alias("near_next"),
        )
    )


def written(vector: Column) -> Column:
    """A vector as text: its numbers in hexadecimal, in the order of ``VECTOR``."""
    return F.array_join(F.transform(vector, lambda x: F.lower(F.hex(x))), ".")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``edited_fingerprints`` of the table ``documents``."""
    return edited_fingerprints(read_table(spark, tables_dir, "documents"))
