"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component``, the least node it is connected to, for every node of
    the edges ``a`` - ``b`` between different nodes. Each round merges every node with its
    least neighbour and goes on with the edges that are left between merged nodes, so few
    rows take part in later rounds. It takes few rounds where the order of nodes has nothing
    to do with the edges, as with hashes. Rounds are written to ``folder``, which must be new."""
    spark = edges.sparkSession

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rounds: list[DataFrame] = []
    while True:
        ordered = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        edges = written(ordered.where("a < b").distinct(), f"edges_{len(rounds)}")
        if rounds and edges.isEmpty():
            break
        least = edges.select(F.col("b").alias("node"), "a").unionByName(edges.select(F.col("a").alias("node"), "a"))
        merged = written(least.groupBy("node").agg(F.min("a").alias("label")), f"merged_{len(rounds)}")
        rounds.append(merged)
        of_a, of_b = (merged.select(F.col("node").alias(k), F.col("label").alias(f"label_{k}")) for k in "ab")
        edges = edges.join(of_a, "a").join(of_b, "b").select(F.col("label_a").alias("a"), F.col("label_b").alias("b"))
    found = rounds.pop().withColumnRenamed("label", "component")
    while rounds:
        later = found.withColumnRenamed("node", "label")
        found = rounds.pop().join(later, "label", "left").select("node", F.coalesce("component", "label").alias("component"))
    return written(found, "found")
