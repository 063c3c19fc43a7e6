"""Quality rules judged by host as well as by document.

Every document is held against a few rules. How often the documents of a host fail a
rule says something about all of them, but little if there are few: the rates are shrunk
towards those of other hosts, by a beta distribution fitted to the hosts themselves. A
host that fails a rule too often loses all its documents; other hosts lose those that
fail a rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm import arrays, spans
from threadlens.sources.tables import read_table
from threadlens.workspace import run_folder

#: Characters that prose rarely has.
SYMBOLS = b"#*$%&|<>"
RUN = 3
LEAST_WORDS, MOST_REPEATED = 50, 50  # the latter in percent of the words
MOST_SYMBOLS, MOST_DUPLICATE_LINES = 0.1, 0.3  # per word, and of the lines
WORD_LENGTHS = (3, 10)  # on average
#: Share of a host's documents that may fail a rule.
HOST_LIMIT = 0.5
#: Rows of one host are dealt to so many tasks where they meet its verdict.
SPREAD = 32

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
MEASURED = f"doc_id long, source string, {', '.join(f'{m} long' for m in MEASURES)}"


def repeated_words(found: spans.Spans) -> np.ndarray:
    """Words of each text that lie in a run of ``RUN`` words which the text has twice."""
    n, stands = len(found.start), spans.equal_words(found)
    run = stands
    for k in range(1, RUN):  # number the runs that are one word longer
        if n <= k:
            return np.zeros(len(found.counts), np.int64)
        _, run = np.unique(run[: n - k] * n + stands[k:], return_inverse=True)
    whole = found.text[: len(run)] == found.text[RUN - 1 :]
    twice = whole & (np.bincount(run[whole], minlength=len(run))[run] > 1)
    covered = np.zeros(n, bool)
    for k in range(RUN):
        covered[k : k + len(run)] |= twice
    return np.bincount(found.text[covered], minlength=len(found.counts))


def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``MEASURED``."""
    table = spans.transitions(SYMBOLS, spaces=False)
    for batch in batches:
        for at, data, begins in arrays.byte_blocks(batch.column("text")):
            found = spans.scan(data, begins, table)
            words, characters, _, symbols = found.counts.T
            lines = [[x for x in data[a:b].tobytes().split(b"\n") if x.strip()] for a, b in zip(begins, begins[1:], strict=False)]
            n_lines = np.array([len(x) for x in lines])
            duplicates = n_lines - [len(set(x)) for x in lines]
            values = (words, characters, symbols, duplicates, repeated_words(found), n_lines)
            own = [batch.column(c).slice(at, len(lines)) for c in ("doc_id", "source")]
            yield pa.RecordBatch.from_arrays([*own, *(pa.array(v, pa.int64()) for v in values)], ["doc_id", "source", *MEASURES])


def base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def rules() -> dict[str, Column]:
    """What a document that fails each rule is."""
    length = F.col("word_chars") / F.greatest("n_words", F.lit(1))
    return {
        "base": base_failed(),
        "symbols": F.col("n_symbols") > MOST_SYMBOLS * F.col("n_words"),
        "lines": F.col("n_dup_lines") > MOST_DUPLICATE_LINES * F.col("n_lines"),
        "lengths": ~length.between(*WORD_LENGTHS),
    }


def host_rates(documents: DataFrame) -> DataFrame:
    """``source`` and, for each of the ``rules``, the share of its documents that fail
    it, as expected after shrinking.

    The beta distribution has the mean of the hosts' rates, and their variance less what
    chance adds to it. Where chance explains all of it, hosts do not differ and each gets
    the mean."""
    names = list(rules())
    failures = [F.sum(rule.cast("long")).alias(name) for name, rule in rules().items()]
    hosts = documents.where("source IS NOT NULL").groupBy("source").agg(F.count("*").alias("n"), *failures)
    shares = {name: F.col(name) / F.col("n") for name in names}
    moments = [F.struct(F.avg(s).alias("mean"), F.var_pop(s).alias("spread")).alias(n) for n, s in shares.items()]
    fitted = hosts.agg(F.avg(1 / F.col("n")).alias("chance"), *moments).first()

    def shrunk(name: str) -> Column:
        mean, spread = fitted[name]["mean"] or 0.0, fitted[name]["spread"] or 0.0
        chance = mean * (1 - mean) * (fitted["chance"] or 0.0)
        if spread <= chance:
            return F.lit(mean)
        weight = max(0.0, mean * (1 - mean) / (spread - chance) - 1)
        return (F.col(name) + mean * weight) / (F.col("n") + weight)

    return hosts.select("source", *(shrunk(n).alias(n) for n in names))


def judged(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``MEASURES`` without the lines, ``base_failed``, ``host_rejected`` and
    ``kept`` of every document.

    Null texts have no words. Documents without a source are judged by themselves."""
    folder = run_folder(documents.sparkSession, "host_rules")
    documents.select("doc_id", "source", "text").mapInArrow(measured, MEASURED).write.parquet(f"{folder}/measured")
    rows = documents.sparkSession.read.parquet(f"{folder}/measured")
    rejected = host_rates(rows).where(F.greatest(*list(rules())) > HOST_LIMIT)
    rejected = rejected.select("source", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("share"), F.lit(True).alias("host_rejected"))
    share = F.pmod(F.xxhash64("doc_id", "n_words", "word_chars"), F.lit(SPREAD)).cast("int")
    joined = rows.withColumn("share", share).join(rejected, ["source", "share"], "left")
    failed = [F.coalesce("host_rejected", F.lit(False)), *rules().values()]
    any_failed = failed[0]
    for rule in failed[1:]:
        any_failed |= rule
    return joined.select("doc_id", *MEASURES[:-1], base_failed().alias("base_failed"), failed[0].alias("host_rejected"), (~any_failed).alias("kept"))


def without_poor_hosts(documents: DataFrame) -> DataFrame:
    """The documents that are kept, with their own columns. Rows that share an id stay
    only if all of them are kept."""
    gone = judged(documents).where(~F.col("kept")).select(F.col("doc_id").alias("gone")).distinct()
    return documents.join(gone, documents["doc_id"].eqNullSafe(gone["gone"]), "left_anti")


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``judged`` of the table ``documents``."""
    return judged(read_table(spark, tables_dir, "documents"))
