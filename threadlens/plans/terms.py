"""Term ranking over the comment feed: text preparation and TF-IDF per
whole-minute window, per community, and as one fitted model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.text import remove_stop_words, tokens, tokens_or_empty_word
from threadlens.functions.time import floor_time
from threadlens.operators import tfidf
from threadlens.operators.approx import median
from threadlens.plans import inputs
from threadlens.workspace import run_folder

WINDOW = ["window_start", "window_end"]


def _prepared(spark: SparkSession, tables_dir: str, empty_word: bool = False, windowed: bool = True) -> DataFrame:
    """Latest comments with their whole-minute window and cleaned tokens. With
    ``windowed``, comments without a valid event time (no window) are left out."""
    stop = inputs.stop_words(spark, tables_dir)
    c = inputs.comments(spark, tables_dir)
    if windowed:
        c = c.where(F.col("event_time").isNotNull())
    s = F.unix_seconds(F.col("event_time"))
    start = s - F.pmod(s, F.lit(60))
    tok = tokens_or_empty_word if empty_word else tokens
    return c.select(
        "comment_id",
        F.lower("channel").alias("channel"),
        "created_utc",
        F.timestamp_seconds(start).alias("window_start"),
        F.timestamp_seconds(start + 60).alias("window_end"),
        tok(F.col("body"), stop).alias("tokens"),
    )


def text_prepare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each comment cleaned, tokenised and without stop words."""
    stop = inputs.stop_words(spark, tables_dir)
    c = inputs.comments(spark, tables_dir).select("comment_id", tokens(F.col("body"), stop).alias("t"))
    return c.select(
        "comment_id", F.array_join("t", " ").alias("filtered_comment"), F.size("t").cast("int").alias("n_tokens")
    )


def stop_word_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw comment text without stop words, order and repeats kept."""
    stop = inputs.stop_words(spark, tables_dir)
    c = inputs.comments(spark, tables_dir)
    return c.select("comment_id", remove_stop_words(F.col("body"), stop).alias("filtered"))


def window_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each minute's cleaned comments gathered into one sorted array, for inspection.

    The scoring jobs never gather texts; this output holds a whole window's text in
    one row by definition.
    """
    d = _prepared(spark, tables_dir)
    return d.groupBy(*WINDOW).agg(
        F.count(F.lit(1)).alias("n_docs"), F.sort_array(F.collect_list(F.array_join("tokens", " "))).alias("texts")
    )


def term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw count of each word in each comment, with the comment's minute."""
    return tfidf.term_cells(_prepared(spark, tables_dir), WINDOW, "tokens", ["comment_id"])


def _weights(spark: SparkSession, tables_dir: str, empty_word: bool = False):
    return tfidf.fit(_prepared(spark, tables_dir, empty_word), WINDOW)


def _counted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments with their minute and term counts, stored for jobs that fit weights on
    them and then score each of them: texts are prepared once."""
    path = f"{run_folder(spark, 'term_counts')}/comments"
    tfidf.counted(_prepared(spark, tables_dir), [*WINDOW, "comment_id"]).write.parquet(path)
    return spark.read.parquet(path)


def window_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each minute's 1,000 most frequent words with counts and index."""
    _, w = _weights(spark, tables_dir)
    return w.select(*WINDOW, "word", "term_count", "doc_freq", "term_index")


def window_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverse document frequency of each vocabulary word within its minute."""
    _, w = _weights(spark, tables_dir)
    return w.select(*WINDOW, "word", "idf")


def tfidf_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF of every vocabulary word present in every comment, per minute corpus."""
    docs = _counted(spark, tables_dir)
    _, w = tfidf.fit(docs, WINDOW)
    cells = tfidf.term_cells(docs, WINDOW, "tokens", ["comment_id"])
    return tfidf.score_cells(cells, w, WINDOW).select(*WINDOW, "comment_id", "word", "tfidf")


def tfidf_dense_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense TF-IDF rows over each minute's first 20 vocabulary words, zeros included."""
    docs = _counted(spark, tables_dir)
    _, w = tfidf.fit(docs, WINDOW, vocab_size=20)
    return tfidf.dense_features(docs, w, WINDOW, "comment_id")


def tfidf_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest (comment, word) TF-IDF cells of each minute."""
    hist, w = _weights(spark, tables_dir)
    return tfidf.top_cells(hist, w, WINDOW).withColumn("rank", F.col("rank").cast("int"))


def tfidf_top_distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best distinct words of each minute, each scored by its best comment."""
    _, w = _weights(spark, tables_dir)
    return tfidf.top_distinct_words(w, WINDOW).withColumn("rank", F.col("rank").cast("int"))


def tfidf_top_terms_padded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten cells of each minute's dense matrix, where absent words score zero."""
    hist, w = _weights(spark, tables_dir)
    return tfidf.padded_top_cells(hist, w, WINDOW).withColumn("rank", F.col("rank").cast("int"))


def tfidf_top_terms_empty_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten cells of each minute when a wordless comment holds one empty word."""
    hist, w = _weights(spark, tables_dir, empty_word=True)
    return tfidf.top_cells(hist, w, WINDOW).withColumn("rank", F.col("rank").cast("int"))


def channel_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most distinctive words of each community over the whole feed."""
    docs = _prepared(spark, tables_dir, windowed=False)
    _, w = tfidf.fit(docs, ["channel"])
    return tfidf.top_distinct_words(w, ["channel"]).select(
        "channel", F.col("rank").cast("int").alias("rank"), "word", "tfidf"
    )


def channel_hourly_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most distinctive words of each community in each hour."""
    docs = _prepared(spark, tables_dir).withColumn("hour_start", floor_time(F.col("window_start"), 3600))
    keys = ["channel", "hour_start"]
    _, w = tfidf.fit(docs, keys)
    return tfidf.top_distinct_words(w, keys).select(*keys, F.col("rank").cast("int").alias("rank"), "word", "tfidf")


MODEL_COLUMNS = ["word", "term_index", "term_count", "doc_freq", "idf"]


def fit_model(docs: DataFrame, path: str, vocab_size: int = tfidf.DEFAULT_VOCAB_SIZE) -> DataFrame:
    """Fit one vocabulary and IDF weights over all ``docs`` and store them at ``path``."""
    _, w = tfidf.fit(docs, [], vocab_size=vocab_size)
    w.select(*MODEL_COLUMNS).write.mode("errorifexists").parquet(path)
    return docs.sparkSession.read.parquet(path)


def apply_model(docs: DataFrame, model: DataFrame, id_col: str = "comment_id") -> DataFrame:
    """Score documents with a stored model; words outside its vocabulary are ignored."""
    cells = tfidf.term_cells(docs, [], "tokens", [id_col])
    return cells.join(model.select("word", "idf"), "word").select(id_col, "word", "tf", (F.col("tf") * F.col("idf")).alias("tfidf"))


def tfidf_model_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary and IDF weights fitted on the whole comment history, stored as a table."""
    return fit_model(_prepared(spark, tables_dir, windowed=False), f"{run_folder(spark, 'tfidf_model')}/model")


def tfidf_model_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Later comments scored with a model fitted on earlier ones, split at the median time."""
    docs = _prepared(spark, tables_dir, windowed=False)
    m = median(docs, F.col("created_utc"))
    model = fit_model(docs.where(F.col("created_utc") < F.lit(m)), f"{run_folder(spark, 'tfidf_model')}/model")
    return apply_model(docs.where(F.col("created_utc") >= F.lit(m)), model)
