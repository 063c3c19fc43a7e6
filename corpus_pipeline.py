"""From a table of documents to the token ids that a language model trains on.

Each stage works on what the one before it kept and takes effect in what it returns:
toxic documents go, one document of every group of near copies stays, passages that
occur more than once are cut out, documents with benchmark questions go, and the texts
that are left are encoded.

    python -c "import corpus_pipeline as p; from pyspark.sql import SparkSession; \
p.run(SparkSession.builder.getOrCreate(), '/data/corpus').write.parquet('/data/encoded')"
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlens.llm import contamination, near_copies, pieces, repeats, toxicity
from threadlens.sources.tables import read_table
from threadlens.workspace import run_folder


def drop_finished_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of a query when it ends, from now on. Stages
    write what they go on with, so such files would only fill the executors' disks."""
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.without_toxic(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    drop_finished_shuffles(spark)
    return near_copies.one_of_each_class(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    drop_finished_shuffles(spark)
    return repeats.cleaned_texts(docs)


def reject_benchmark_questions(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return contamination.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pieces.encode_documents(docs, pieces.read_vocabulary())


STAGES = [
    ("toxicity", reject_toxic),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark questions", reject_benchmark_questions),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each one's result is written to a
    new folder and read back."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
