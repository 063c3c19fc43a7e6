"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

A library that encodes a text in one go needs memory and time beyond its length. A
text longer than a chunk is therefore encoded piecewise, each chunk overlapping the
one before, with the offsets of its tokens. The two encodings are spliced at a
common token boundary between a character and a following space. Merge-type
vocabularies have no piece that holds a space after another character, so nothing
on one side of such a boundary can change the tokens on the other side: the splice
gives the tokens of the whole text. An overlap without such a boundary is widened.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.pieces import SPACE, read_vocabulary
from threadlens.sources.tables import read_table

CHUNK, OVERLAP = 32_768, 512
TOKEN_LIMIT = 4096


def stable_boundary(text: str, starts_left: list[int], starts_right: list[int], low: int, high: int) -> int | None:
    """The last position in (low, high) where both encodings start a token and a
    space follows another character."""
    left, right = set(starts_left), set(starts_right)
    at = text.rfind(" ", low + 1, high)
    while at > low:
        if text[at - 1] not in (" ", SPACE) and at in left and at in right:
            return at
        at = text.rfind(" ", low + 1, at)
    return None


def spliced_count(text: str, starts: Callable[[str], list[int]], chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of ``text``; ``starts`` gives the offset of each token of a string."""
    begun, end = 0, min(chunk, len(text))
    found = starts(text[:end])
    counted, cut = 0, 0  # tokens before ``cut`` are counted
    while end < len(text):
        width = overlap
        while True:
            begun = end - width if end - width > cut else cut - (cut > 0)  # a chunk's first token is never used
            stop = min(len(text), end + max(chunk, end - begun))
            following = [begun + s for s in starts(text[begun:stop])]
            at = stable_boundary(text, found, following, max(begun, cut), end)
            if at is not None:
                counted += bisect_left(found, at) - bisect_left(found, cut)
                found, cut, end = following, at, stop
                break
            if begun <= cut:  # no boundary since the last splice: encode on from there
                found, end = following, stop
                break
            width *= 4
    return counted + len(found) - bisect_left(found, cut)


def token_starts(sp: sentencepiece.SentencePieceProcessor, text: str) -> list[int]:
    """The character at which each token of ``text`` starts."""
    starts = [p.begin for p in sp.encode(text, return_type="proto").pieces]
    if text.isascii():
        return starts
    data = np.frombuffer(text.encode(), np.uint8)
    characters = np.append(np.cumsum((data & 0xC0) != 0x80) - 1, len(text))
    return characters[starts].tolist()


@lru_cache(maxsize=1)
def library(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def token_counter(model: bytes, chunk: int = CHUNK, overlap: int = OVERLAP):
    """An Arrow function from texts to their token counts; null counts as empty."""

    @F.arrow_udf("long")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sp = library(model)
        starts = partial(token_starts, sp)
        for texts in batches:
            yield pa.array(
                [
                    0 if not t else len(sp.encode(t)) if len(t) <= chunk else spliced_count(t, starts, chunk, overlap)
                    for t in texts.to_pylist()
                ],
                pa.int64(),
            )

    return counts


def token_count(texts: Column, model: bytes) -> Column:
    return token_counter(model)(texts)


def document_token_counts(spark: SparkSession, tables_dir: str, vocabulary: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of
    ``limit`` tokens. Repeated rows stay; a null text has no bytes and no tokens."""
    return (
        read_table(spark, tables_dir, "documents")
        .select(
            "doc_id",
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
            token_count(F.col("text"), read_vocabulary(vocabulary)).alias("n_tokens"),
        )
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
