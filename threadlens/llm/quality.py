"""Text quality by a vote of the nearest labelled texts in a latent space.

A text is described by how it is written, not by what it says: the shapes of its
words (``Aa,`` for ``Hello,``) and how much of it repeats. A singular value
decomposition of these terms over a bounded sample of labelled texts gives a latent
space. Every document is compared with all labelled vectors, block by block, and
its nearest neighbours vote with their labels, weighted by their cosines.

The sample's size bounds what is broadcast: ``SAMPLE`` vectors of ``DIMENSIONS``
numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.sources.tables import read_table

SAMPLE, DIMENSIONS, TERMS = 10_000, 48, 2_000
NEIGHBOURS, BLOCK = 15, 512
GOOD_FROM = 0.3

#: Bytes as classes: letters, digits, white space; punctuation stands for itself.
CLASSES = np.arange(256, dtype=np.uint8)
CLASSES[ord("a") : ord("z") + 1] = CLASSES[128:] = ord("a")
CLASSES[ord("A") : ord("Z") + 1] = ord("A")
CLASSES[ord("0") : ord("9") + 1] = ord("0")
CLASSES[:33] = ord(" ")


def grade(share: float) -> int:
    """A share as one of eleven grades."""
    return round(10 * share)


def terms(text: str | None) -> dict[str, float]:
    """Terms of a text and their weights."""
    text = text or ""
    classes = CLASSES[np.frombuffer(text.encode(), np.uint8)]
    shapes = Counter(classes[np.diff(classes, prepend=0) != 0].tobytes().decode("latin-1").split(" "))
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    found = {shape[:12]: (count / n) ** 0.5 for shape, count in shapes.items() if shape}
    found[f"distinct words {grade(len(set(words)) / n)}"] = 1.0
    found[f"word again {grade(sum(map(eq, words, words[1:])) / n)}"] = 1.0
    found[f"distinct lines {grade(len(set(lines)) / len(lines))}"] = 1.0
    found[f"word length {min(20, sum(map(len, words)) // n)}"] = 0.5
    found[f"words {n.bit_length()}"] = 0.5
    return found


@F.arrow_udf(T.MapType(T.StringType(), T.DoubleType()))
def text_terms(texts: pa.Array) -> pa.Array:
    return pa.array([list(terms(t).items()) for t in texts.to_pylist()], pa.map_(pa.string(), pa.float64()))


@dataclass
class Neighbours:
    """Labelled vectors in the latent space of their terms."""

    vocabulary: dict[str, int]
    basis: np.ndarray  # terms x dimensions
    vectors: np.ndarray  # labelled texts x dimensions
    labels: np.ndarray

    def latent(self, rows: list[dict[str, float]]) -> np.ndarray:
        """Unit vectors of texts, given their terms."""
        table = np.zeros((len(rows), len(self.vocabulary)), np.float32)
        for k, row in enumerate(rows):
            for term, weight in row.items():
                if (at := self.vocabulary.get(term)) is not None:
                    table[k, at] = weight
        found = table @ self.basis
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The vote of the nearest neighbours of every text, from 0 to 1."""
        k = min(NEIGHBOURS, len(self.labels))
        out = np.empty(len(texts))
        for at in range(0, len(texts), BLOCK):
            cosines = self.latent([terms(t) for t in texts[at : at + BLOCK]]) @ self.vectors.T
            nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0) ** 4 + 1e-9
            out[at : at + BLOCK] = (weight * self.labels[nearest]).sum(axis=1) / weight.sum(axis=1)
        return out


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Neighbours:
    """Vectors of up to ``sample`` labelled documents, picked by a hash of their id.
    Without any, one neighbour of quality 1 stands for all."""
    picked = (
        labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )
    rows = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    learnt = rows.select("doc_id", "quality", text_terms("text").alias("terms")).collect()
    learnt.sort(key=lambda r: (r.doc_id, sorted(r.terms.items())))
    if not learnt:
        return Neighbours({}, np.zeros((0, 1), np.float32), np.zeros((1, 1), np.float32), np.ones(1))
    used = Counter(t for r in learnt for t in r.terms)
    common = sorted((t for t, n in used.items() if n > 1), key=lambda t: (-used[t], t))[:TERMS] or list(used)
    found = Neighbours({t: k for k, t in enumerate(common)}, np.eye(len(common), dtype=np.float32), np.empty(0), np.empty(0))
    rarity = np.log(1 + len(learnt) / np.array([used[t] for t in common]))
    table = np.zeros((len(common), len(common)))
    for at in range(0, len(learnt), BLOCK):
        block = np.zeros((min(BLOCK, len(learnt) - at), len(common)), np.float32)
        for k, r in enumerate(learnt[at : at + BLOCK]):
            for t, w in r.terms.items():
                if (c := found.vocabulary.get(t)) is not None:
                    block[k, c] = w * rarity[c]
        table += block.T @ block
    # the right singular vectors of the weighted table are the eigenvectors of its square
    _, directions = np.linalg.eigh(table)
    found.basis = (rarity[:, None] * directions[:, ::-1][:, :DIMENSIONS]).astype(np.float32)
    found.vectors = np.vstack([found.latent([r.terms for r in learnt[k : k + BLOCK]]) for k in range(0, len(learnt), BLOCK)])
    found.labels = np.array([r.quality for r in learnt], float)
    return found


def quality_score(neighbours: Neighbours, text: Column) -> Column:
    @F.arrow_udf(T.DoubleType())
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(neighbours.score(texts.to_pylist()))

    return scored(text)


def held_out(doc_id: Column) -> Column:
    """One document in five, by a checksum of its id, is kept out of training."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document as the labels mark it: ``score`` from 0 to 1 and
    ``predicted``. Rows ``held_out`` were not learnt from. Repeated rows stay; a
    null text is judged as an empty one."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = documents.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(train(documents, labels), F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
