"""TF-IDF over many corpora at once, each corpus fitted on its own.

A corpus is the set of documents sharing the values of ``keys`` (a time window,
a community, or the whole table when ``keys`` is empty). For each corpus:

* ``N`` is its number of documents, tokenless ones included;
* ``tf`` is a word's raw count in one document;
* ``term_count`` is the word's total count and ``doc_freq`` the number of
  documents holding it;
* the vocabulary keeps words with ``doc_freq >= min_df``, the first
  ``vocab_size`` by ``term_count`` descending and word ascending, indexed from 0;
* ``idf = ln((N + 1) / (doc_freq + 1))`` and ``tfidf = tf * idf``, with no other
  smoothing and no normalisation.

This is one relational plan keyed by corpus, not a model fitted per corpus on the
Spark driver. Terms are counted inside each document row, so token-level data
never needs a document id and is shuffled only once, already combined map-side
into a histogram of ``(corpus, word, tf) -> number of documents``. Everything
that ranks or scores whole corpora (vocabulary, top cells) works from that
histogram, whose size is bounded by the distinct words and counts per corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.text import sorted_term_counts, word_starts

DEFAULT_VOCAB_SIZE = 1000
DEFAULT_TOP_K = 10
SCORE_DECIMALS = 6
#: Column of the documents that :func:`counted` returns.
COUNTS = "term_counts"


def _marker() -> Column:
    """The cell each document adds to the histogram to be counted: null word, tf 0."""
    return F.struct(F.lit(None).cast("string").alias("word"), F.lit(0).cast("long").alias("tf"))


def corpus_sizes(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys + n_docs``: documents per corpus, counted before any explode so that
    documents without words are included."""
    return docs.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_docs"))


def counted(docs: DataFrame, keep: Sequence[str], tokens_col: str = "tokens") -> DataFrame:
    """``keep + term_counts``: each document with its distinct words and their counts.

    Every function here that takes documents takes these too, so a job that needs
    them more than once can store them and count once."""
    if COUNTS in docs.columns:
        return docs.select(*keep, COUNTS)
    words = docs.select(*keep, F.sort_array(F.col(tokens_col)).alias("_sorted"))
    words = words.select(*keep, "_sorted", word_starts(F.col("_sorted")).alias("_starts"))
    return words.select(*keep, sorted_term_counts(F.col("_sorted"), F.col("_starts")).alias(COUNTS))


def term_cells(docs: DataFrame, keys: Sequence[str], tokens_col: str, id_cols: Sequence[str] = ()) -> DataFrame:
    """``keys + id_cols + (word, tf)``: one row per document and distinct word."""
    return counted(docs, [*keys, *id_cols], tokens_col).select(*keys, *id_cols, F.explode(COUNTS).alias("_t")).select(
        *keys, *id_cols, F.col("_t.word").alias("word"), F.col("_t.tf").alias("tf")
    )


def tf_histogram(cells: DataFrame, keys: Sequence[str], latest: Sequence[str] = ()) -> DataFrame:
    """``keys + (word, tf, n_cells)``: how many documents hold each word exactly tf times,
    and the greatest value of each column in ``latest`` among them.

    ``tf`` comes out as an aggregate. Spark would move a filter on a grouping column
    below the counting, and then each use of the histogram would count the documents
    again instead of sharing one count."""
    found = cells.groupBy(*keys, "word", F.col("tf").alias("_tf")).agg(
        F.max("tf").alias("tf"), F.count(F.lit(1)).alias("n_cells"), *(F.max(c).alias(c) for c in latest)
    )
    return found.drop("_tf")


def term_stats(hist: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys + (word, term_count, doc_freq, max_tf)`` per corpus and word."""
    return hist.groupBy(*keys, "word").agg(
        F.sum(F.col("tf") * F.col("n_cells")).alias("term_count"),
        F.sum("n_cells").alias("doc_freq"),
        F.max("tf").alias("max_tf"),
    )


def vocabulary(stats: DataFrame, keys: Sequence[str], vocab_size: int = DEFAULT_VOCAB_SIZE, min_df: int = 1) -> DataFrame:
    """The kept words of each corpus with ``term_index`` from 0.

    The cut orders by total occurrences, not by document frequency, and breaks ties
    by word so that it is deterministic. Per corpus it is a top-k that Spark limits
    on each map task before the shuffle.
    """
    order = [F.col("term_count").desc(), F.col("word").asc()]
    eligible = stats.where(F.col("doc_freq") >= min_df)
    if keys:
        w = Window.partitionBy(*keys).orderBy(*order)
        ranked = eligible.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= vocab_size)
    else:
        # One corpus: take the top rows first, then number the at most vocab_size rows.
        top = eligible.orderBy(*order).limit(vocab_size)
        ranked = top.withColumn("_pos", F.row_number().over(Window.orderBy(*order)))
    return ranked.withColumn("term_index", (F.col("_pos") - 1).cast("int")).drop("_pos")


def idf_column(n_docs: Column, doc_freq: Column) -> Column:
    return F.log((n_docs + F.lit(1)) / (doc_freq + F.lit(1)))


def idf_weights(vocab: DataFrame, sizes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Vocabulary rows with ``n_docs`` and ``idf``. Both sides are already
    partitioned by corpus, so the join adds no shuffle."""
    if keys:
        joined = vocab.join(sizes, list(keys))
    else:
        joined = vocab.crossJoin(sizes)
    return joined.withColumn("idf", idf_column(F.col("n_docs"), F.col("doc_freq")))


def histogram(docs: DataFrame, keys: Sequence[str], tokens_col: str = "tokens", latest: Sequence[str] = ()) -> DataFrame:
    """``keys + (word, tf, n_cells)`` of a document set, and its columns ``latest`` as in
    :func:`tf_histogram`.

    Every document also emits one marker cell (null word, ``tf`` 0), so the
    histogram carries each corpus's document count, tokenless documents included,
    and the documents are read and shuffled once for counts, vocabulary and scores.
    Histograms of parts of a corpus add up, by ``merged_histogram``, to that of the whole.
    """
    kept = [*keys, *latest]
    marked = counted(docs, kept, tokens_col).select(
        *kept, F.explode(F.concat(F.array(_marker()), F.col(COUNTS))).alias("_t")
    ).select(*kept, F.col("_t.word").alias("word"), F.col("_t.tf").alias("tf"))
    return tf_histogram(marked, keys, latest)


def merged_histogram(histograms: DataFrame, keys: Sequence[str]) -> DataFrame:
    return histograms.groupBy(*keys, "word", "tf").agg(F.sum("n_cells").alias("n_cells"))


def fit_histogram(all_cells: DataFrame, keys: Sequence[str], vocab_size: int = DEFAULT_VOCAB_SIZE, min_df: int = 1):
    """A ``histogram`` without its markers, and per-corpus weights (vocabulary with idf)."""
    sizes = all_cells.where(F.col("tf") == 0).select(*keys, F.col("n_cells").alias("n_docs"))
    # A join on a column that may be null filters its nulls below the counting, see tf_histogram.
    hist = all_cells.where(F.col("tf") > 0).withColumn("word", F.coalesce("word", F.lit("")))
    weights = idf_weights(vocabulary(term_stats(hist, keys), keys, vocab_size, min_df), sizes, keys)
    return hist, weights


def fit(docs: DataFrame, keys: Sequence[str], tokens_col: str = "tokens", vocab_size: int = DEFAULT_VOCAB_SIZE, min_df: int = 1):
    """``fit_histogram`` of a document set."""
    return fit_histogram(histogram(docs, keys, tokens_col), keys, vocab_size, min_df)


def score_cells(cells: DataFrame, weights: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``cells`` restricted to vocabulary words, with ``idf`` and ``tfidf``."""
    w = weights.select(*keys, "word", "idf")
    return cells.join(w, [*keys, "word"]).withColumn("tfidf", F.col("tf") * F.col("idf"))


def _rank(df: DataFrame, keys: Sequence[str], score_col: str, k: int) -> DataFrame:
    order = [F.round(F.col(score_col), SCORE_DECIMALS).desc(), F.col("word").asc()]
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def _copies(multiplicity: Column, k: int) -> Column:
    """At most k copies of a row that stands for ``multiplicity`` equal cells: no
    more can reach a top-k."""
    return F.explode(F.sequence(F.lit(1), F.least(multiplicity, F.lit(k)).cast("long")))


def top_cells(hist: DataFrame, weights: DataFrame, keys: Sequence[str], k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` highest (document, vocabulary word) cells of each corpus.

    Ordered by score rounded to six places descending, then word ascending. Cells
    with equal word and count are interchangeable, so each histogram row stands for
    its ``n_cells`` documents and is repeated at most ``k`` times.
    """
    scored = hist.join(weights.select(*keys, "word", "idf"), [*keys, "word"]).select(
        *keys, "word", (F.col("tf") * F.col("idf")).alias("tfidf"), "n_cells"
    )
    expanded = scored.select(*keys, "word", "tfidf", _copies(F.col("n_cells"), k).alias("_copy"))
    return _rank(expanded, keys, "tfidf", k).select("word", "tfidf", "rank", *keys)


def top_distinct_words(weights: DataFrame, keys: Sequence[str], k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` best words of each corpus, each scored by its best document
    (``max_tf * idf``)."""
    scored = weights.select(*keys, "word", (F.col("max_tf") * F.col("idf")).alias("tfidf"))
    return _rank(scored, keys, "tfidf", k).select("word", "tfidf", "rank", *keys)


def padded_top_cells(hist: DataFrame, weights: DataFrame, keys: Sequence[str], k: int = DEFAULT_TOP_K) -> DataFrame:
    """Top cells of the dense document × vocabulary matrix, zeros included.

    A vocabulary word absent from a document scores 0, and so does a word held by
    every document. Absent cells are counted, never materialised: a word missing
    from ``N - doc_freq`` documents adds that many zero cells, repeated at most ``k``
    times like any histogram row.
    """
    w = weights.select(*keys, "word", "idf", "n_docs", "doc_freq")
    present = hist.join(w, [*keys, "word"]).select(
        *keys, "word", (F.col("tf") * F.col("idf")).alias("tfidf"), F.col("n_cells").alias("n")
    )
    absent = w.where(F.col("n_docs") > F.col("doc_freq")).select(
        *keys, "word", F.lit(0.0).alias("tfidf"), (F.col("n_docs") - F.col("doc_freq")).alias("n")
    )
    cells = present.unionByName(absent)
    expanded = cells.select(*keys, "word", "tfidf", _copies(F.col("n"), k).alias("_copy"))
    return _rank(expanded, keys, "tfidf", k).select("word", "tfidf", "rank", *keys)


def dense_features(docs: DataFrame, weights: DataFrame, keys: Sequence[str], id_col: str, tokens_col: str = "tokens") -> DataFrame:
    """One row per document and vocabulary word of its corpus, zeros included:
    ``keys + (id_col, term_index, word, tfidf)``.

    Each corpus's vocabulary is gathered into one array, bounded by the vocabulary
    size, and looked up against a per-document map of word counts.
    """
    vocab = weights.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("term_index", "word", "idf"))).alias("_vocab")
    )
    per_doc = counted(docs, [*keys, id_col], tokens_col).select(*keys, id_col, F.map_from_entries(COUNTS).alias("_tf"))
    joined = per_doc.join(vocab, list(keys))
    cells = F.transform(
        F.col("_vocab"),
        lambda v: F.struct(
            v["term_index"].alias("term_index"),
            v["word"].alias("word"),
            (F.coalesce(F.col("_tf")[v["word"]], F.lit(0)) * v["idf"]).alias("tfidf"),
        ),
    )
    return joined.select(*keys, id_col, F.explode(cells).alias("_c")).select(
        *keys, id_col, "_c.term_index", "_c.word", "_c.tfidf"
    )


def dense_vectors(features: DataFrame, keys: Sequence[str], id_col: str, size_col: str = "n_terms") -> DataFrame:
    """One ``array<double>`` of scores per document, in vocabulary order, from the
    rows of :func:`dense_features`: ``keys + (id_col, n_terms, scores)``.

    Each document's array has one entry per word of its corpus's vocabulary, so it
    is bounded by the vocabulary size; positions missing from the rows score 0.
    """
    per_doc = features.groupBy(*keys, id_col).agg(
        F.map_from_entries(F.collect_list(F.struct("term_index", "tfidf"))).alias("_scores"),
        F.count(F.lit(1)).cast("int").alias(size_col),
    )
    return per_doc.select(
        *keys,
        id_col,
        size_col,
        F.transform(
            F.sequence(F.lit(0), F.col(size_col) - 1), lambda i: F.coalesce(F.col("_scores")[i], F.lit(0.0))
        ).alias("scores"),
    )
