"""Whitening of embeddings: projections on the leading principal components, each scaled
to variance 1.

Entries are rounded down to steps of 1/64, so equal vectors stay equal whatever computed
them, and sums are exact. The components are fitted on every distinct vector once: a
vector with many copies weighs no more than others. Spark adds up the sums and the
products of centred vectors; what reaches the driver is one matrix of the vectors' width.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm import symmetric
from threadlens.sources.tables import read_table
from threadlens.workspace import run_folder

STEPS, SHIFT = 64, 1_000_000
#: Entries of more steps than this do not count as numbers.
LARGEST = 2.0**40
COMPONENTS = 16
#: Vectors that one task turns into products at a time.
TOGETHER = 4_096


def steps(vector: Column) -> Column:
    """The vector in whole steps above ``-SHIFT``; null if it is null or holds a null,
    a value that is not finite, or one beyond ``LARGEST`` steps."""
    scaled = F.transform(vector, lambda c: c.cast("double") * STEPS)
    usable = F.forall(scaled, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) <= LARGEST), F.lit(False)))
    return F.when(usable, F.transform(scaled, lambda c: F.floor(c) + SHIFT))


def rows_of(vectors: pa.Array) -> Iterator[np.ndarray]:
    """Vectors of one width as matrices of at most ``TOGETHER`` rows."""
    for at in range(0, len(vectors), TOGETHER):
        part = vectors.slice(at, TOGETHER)
        yield part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)


def sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors in the column ``x``, and the exact sum of every dimension."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in rows_of(batch.column("x")):
                yield pa.RecordBatch.from_pydict({"n": [len(x)], "total": [x.sum(axis=0).tolist()]})

    parts = vectors.select("x").mapInArrow(added, "n long, total array<long>")
    exact = lambda name: F.sum(F.col(name).cast("decimal(38,0)"))
    table = parts.select("n", F.posexplode("total").alias("k", "total")).groupBy("k").agg(exact("n").alias("n"), exact("total").alias("total"))
    found = table.orderBy("k").collect()
    return (int(found[0].n), [int(r.total) for r in found]) if found else (0, [])


@dataclass
class Centre:
    """The mean of integer vectors as whole steps and the rest, which is exact: ``n``
    times the mean is ``n * whole + rest``."""

    n: int
    whole: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, n: int, total: list[int]) -> Centre:
        return cls(n, np.array([t // n for t in total], np.int64), np.array([t % n for t in total], np.int64))

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest / self.n

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Sum over the dimensions of the squares of ``n * x`` less the total, exactly; null
        where that is no long."""
        apart = x - self.whole
        small = (np.abs(self.centred(x)) * self.n).max(initial=0) < 2.0**62
        fits = (self.centred(x) ** 2).sum(axis=1) * float(self.n) ** 2 < 2.0**62
        if small and fits.all():
            return ((self.n * apart - self.rest) ** 2).sum(axis=1).tolist()
        whole = [sum((self.n * a - r) ** 2 for a, r in zip(row, self.rest.tolist(), strict=True)) for row in apart.tolist()]
        return [w if w < 2**63 else None for w in whole]


def covariance(vectors: DataFrame, values: Callable[[np.ndarray], np.ndarray], width: int, n: int) -> np.ndarray:
    """Products of the centred ``values`` of the ``n`` vectors in column ``x``, summed and
    divided by ``n``."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for x in rows_of(batch.column("x")):
                centred = values(x)
                total += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"k": list(range(width)), "part": total.tolist()})

    def added(parts: pa.Table) -> pa.Table:
        rows = parts.column("part").combine_chunks().flatten().to_numpy().reshape(len(parts), width)
        return pa.table({"k": parts.column("k").slice(0, 1), "part": [rows.sum(axis=0).tolist()]})

    parts = vectors.select("x").mapInArrow(products, "k long, part array<double>")
    table = parts.groupBy("k").applyInArrow(added, "k long, part array<double>").orderBy("k").collect()
    return np.array([r.part for r in table]) / n


@dataclass
class Whitening:
    """What turns vectors into whitened ones. ``scaled`` has a column per component: the
    eigenvector over the root of its eigenvalue."""

    centre: Centre
    scaled: np.ndarray
    explained: np.ndarray
    identity_error: float

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return self.centre.centred(x) @ self.scaled


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on distinct vectors of one width, in steps, in the column ``x``. Components of no
    variance are left out; without any, there is no whitening.

    ``identity_error`` is the largest difference between the covariance of the whitened
    vectors, measured on all of them, and the identity."""
    n, total = sums(vectors)
    if not n or not total:
        return None
    centre = Centre.of(n, total)
    matrix = covariance(vectors, centre.centred, len(total), n)
    values, found = symmetric.leading((matrix + matrix.T) / 2, components)
    kept = values > len(total) * symmetric.EPS * values[0]
    if not kept.any():
        return None
    whitening = Whitening(centre, found[:, kept] / np.sqrt(values[kept]), values[kept] / np.trace(matrix), 0.0)
    # linear in centred vectors, so centred themselves
    off = covariance(vectors, whitening, int(kept.sum()), n) - np.eye(int(kept.sum()))
    whitening.identity_error = float(np.abs(off).max())
    return whitening


def whitened(embeddings: DataFrame) -> DataFrame:
    """One row per vector and component: ``vec_id``, ``component`` from 1 by falling
    variance, ``n`` distinct vectors fitted on, ``deviation`` (see ``Centre``),
    ``whitened``, the share of the variance ``explained`` and ``identity_error``.

    Vectors that are null or hold an entry that is no number (see ``steps``) are left out,
    and so are those of another width than most distinct vectors have. Repeated rows stay.
    Where all vectors are equal there are no components, hence no rows."""
    spark = embeddings.sparkSession
    folder = run_folder(spark, "whitening")
    rows = embeddings.select("vec_id", steps(F.col("embedding")).alias("x")).where("x IS NOT NULL")
    rows.select("x").distinct().write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    width = distinct.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    fitted = fit(distinct.where(F.size("x") == width.width)) if width else None
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not fitted:
        return spark.createDataFrame([], schema)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(fitted.explained)
        for batch in batches:
            at = 0
            for x in rows_of(batch.column("x")):
                ids = batch.column("vec_id").slice(at, len(x)).take(pa.array(np.repeat(np.arange(len(x)), k)))
                at += len(x)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": ids,
                    "component": pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()),
                    "n": pa.array(np.full(len(ids), fitted.centre.n), pa.int64()),
                    "deviation": pa.array(fitted.centre.deviation(x), pa.int64()).take(pa.array(np.repeat(np.arange(len(x)), k))),
                    "whitened": fitted(x).ravel(),
                    "explained": np.tile(fitted.explained, len(x)),
                    "identity_error": np.full(len(ids), fitted.identity_error),
                })

    return rows.where(F.size("x") == width.width).mapInArrow(projected, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``whitened`` of the table ``embeddings``."""
    return whitened(read_table(spark, tables_dir, "embeddings"))
