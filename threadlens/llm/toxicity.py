"""Toxicity categories predicted by a chain of linear classifiers.

The categories are predicted one after another, and each classifier also sees the
probabilities of the categories before it. It is trained with out-of-fold
predictions of those: probabilities from classifiers that did not learn from the
row, as they will be on unseen texts.

Features are the words of a text and the beginnings of words, each counted once, so
an insult weighs as much in a long text as in a short one, and so do its inflected
forms. The classifiers learn from a bounded sample of the labelled documents and
keep the features that differ clearly between the classes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm import arrays, linear
from threadlens.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5)
#: Labelled documents to learn from, features to keep, and the least difference
#: between the classes that a feature must show, in standard errors.
SAMPLE, FEATURES, LEAST_Z = 20_000, 4_096, 5.0
FOLDS = 3
TOGETHER = 250
REJECTED_FROM = 0.5

#: What the words of a toxic document say about its kind, where they do.
INSULTS = r"(?i)\b(idiot|moron|loser|clown|stupid)"
CONTEMPT = r"(?i)\b(scum|trash|worthless|pathetic|disgusting)"
CATEGORIES = ("insult", "contempt", "toxic")


def categories(toxic: Column, text: Column) -> list[Column]:
    """0 or 1 for each of ``CATEGORIES``. The first two are marked only in toxic
    documents that hold a telling English word; the last is the label itself."""
    marked = lambda words: F.when(toxic.eqNullSafe(1) & text.rlike(words), 1).otherwise(0)
    kinds = [marked(INSULTS), marked(CONTEMPT), F.when(toxic.eqNullSafe(1), 1).otherwise(0)]
    return [k.alias(n) for k, n in zip(kinds, CATEGORIES, strict=True)]


def features(text: str | None) -> set[str]:
    words = set(WORD.findall((text or "").lower()))
    return words | {f"{w[:n]}*" for w in words for n in PREFIXES if len(w) >= n}


def slices(texts: pa.Array) -> Iterator[list[str | None]]:
    """The texts of an Arrow batch, ``TOGETHER`` at a time: as Python objects, features take
    many times the memory of their text."""
    for at in range(0, len(texts), TOGETHER):
        yield texts.slice(at, TOGETHER).to_pylist()


@arrays.tidied
def with_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows with the ``features`` of their ``text`` in its place."""
    for batch in batches:
        place = batch.schema.get_field_index("text")
        for at in range(0, len(batch), TOGETHER):
            part = batch.slice(at, TOGETHER)
            found = pa.array([sorted(features(t)) for t in part.column(place).to_pylist()], pa.list_(pa.string()))
            yield part.set_column(place, "features", found)


@dataclass
class Chain:
    """One classifier for each category, in order."""

    vocabulary: dict[str, int]
    weights: list[np.ndarray]

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        """A row of probabilities for every text."""
        found = [[self.vocabulary[f] for f in features(t) & self.vocabulary.keys()] for t in texts]
        return chained(self.weights, entries_of(found), len(texts))


def entries_of(rows: list[list[int]]) -> linear.Rows:
    lengths = np.fromiter(map(len, rows), np.int64, len(rows))
    return np.repeat(np.arange(len(rows)), lengths), np.fromiter((f for r in rows for f in r), np.int64, int(lengths.sum()))


def chained(weights: list[np.ndarray], entries: linear.Rows, n: int) -> np.ndarray:
    found = np.zeros((n, 0))
    for w in weights:
        found = np.hstack([found, linear.sigmoid(linear.scores(w, entries, found, n))[:, None]])
    return found


def fit_chain(entries: linear.Rows, y: np.ndarray, features: int, folds: int = FOLDS) -> list[np.ndarray]:
    """Weights of the classifiers of the columns of ``y``."""
    n, weights = len(y), []
    before = np.zeros((n, 0))
    fold = np.arange(n) % folds
    for k in range(y.shape[1]):
        weights.append(linear.fit(entries, before, y[:, k], features))
        if k + 1 == y.shape[1]:
            break
        unseen = np.zeros(n)
        for f in range(folds):
            learn = fold != f
            kept = learn[entries[0]]
            place = np.cumsum(learn) - 1
            w = linear.fit((place[entries[0][kept]], entries[1][kept]), before[learn], y[learn, k], features)
            unseen[~learn] = linear.sigmoid(linear.scores(w, entries, before, n))[~learn]
        before = np.hstack([before, unseen[:, None]])
    return weights


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Chain:
    """Learn from up to ``sample`` labelled documents, picked by a hash of their id.
    Without a toxic or without a clean document among them, nothing is toxic."""
    picked = (
        labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    marked = texts.select("doc_id", *categories(F.col("toxic"), F.col("text")), "text")
    rows = marked.mapInArrow(with_features, f"doc_id long, {', '.join(f'{c} int' for c in CATEGORIES)}, features array<string>")
    known = [F.sum(c) for c in CATEGORIES]
    n, *positive = rows.agg(F.count("*"), *known).first()
    if not n or not positive[-1] or positive[-1] == n:
        return Chain({}, [np.array([*[0.0] * k, -30.0]) for k in range(len(CATEGORIES))])
    counts = rows.select(*CATEGORIES, F.explode("features").alias("feature")).groupBy("feature")
    # difference in frequency between the toxic and the others, in standard errors
    hit, total, share = F.sum("toxic"), F.count("*"), positive[-1] / n
    z = (hit - total * share) / F.sqrt(total * share * (1 - share))
    chosen = counts.agg(z.alias("z")).where(F.abs("z") >= LEAST_Z).orderBy(F.desc(F.abs("z")), "feature").limit(FEATURES)
    vocabulary = {r.feature: k for k, r in enumerate(chosen.collect())}
    names = F.array(*map(F.lit, vocabulary)) if vocabulary else F.array().cast("array<string>")
    table = rows.select("doc_id", *CATEGORIES, F.array_intersect("features", names).alias("features")).toPandas()
    table = table.sort_values("doc_id", kind="stable")
    entries = entries_of([[vocabulary[f] for f in r] for r in table["features"]])
    return Chain(vocabulary, fit_chain(entries, table[list(CATEGORIES)].to_numpy(float), len(vocabulary)))


def probabilities(chain: Chain, text: Column) -> Column:
    """A struct with the probability of each category."""

    @F.arrow_udf(", ".join(f"{c} double" for c in CATEGORIES))
    @arrays.tidied
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in slices(texts):
                yield pa.StructArray.from_arrays([pa.array(c) for c in chain.probabilities(part).T], list(CATEGORIES))

    return scored(text)


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not toxic, with their own columns."""
    scored = probabilities(train(documents, labels), F.col("text"))["toxic"]
    kept = documents.select(F.struct("*").alias("row"), scored.alias("toxic")).where(F.col("toxic") < REJECTED_FROM)
    return kept.select("row.*")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probabilities of ``CATEGORIES`` and the verdict ``is_toxic`` of every document.
    Repeated rows stay; an empty or null text is judged by the classifiers' bias."""
    documents = read_table(spark, tables_dir, "documents")
    chain = train(documents, read_table(spark, tables_dir, "labels"))
    scored = documents.select("doc_id", probabilities(chain, F.col("text")).alias("scored"))
    return scored.select("doc_id", "scored.*", (F.col("scored.toxic") >= REJECTED_FROM).alias("is_toxic"))
