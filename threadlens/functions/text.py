"""Text preparation for term ranking: clean, tokenise, drop stop words, count terms.

Cleaning lower-cases by the Unicode default mapping and then deletes every
character except ``a``-``z`` and ASCII white space. Characters are deleted, not
replaced, so ``Don't`` gives ``dont``, ``half-time`` gives ``halftime``, a URL
becomes one word and accented letters vanish from inside words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters: space, tab, line feed, vertical tab,
# form feed and carriage return. Spelled out, since engines disagree on \s.
ASCII_SPACE = r" \t\n\x0B\f\r"
NOT_LETTER_OR_SPACE = rf"[^a-z{ASCII_SPACE}]"
SPACE_RUN = rf"[{ASCII_SPACE}]+"

EMPTY_WORDS_TYPE = "array<string>"


def _not_stop_word(word: Column, stop_words: Sequence[str]) -> Column:
    if not stop_words:
        return F.lit(True)
    return ~word.isin(list(stop_words))


def clean_text(text: Column) -> Column:
    return F.regexp_replace(F.lower(text), NOT_LETTER_OR_SPACE, "")


def tokens(text: Column, stop_words: Sequence[str]) -> Column:
    """Cleaned words in order, repeats kept; empty for a null or wordless text."""
    words = F.split(clean_text(text), SPACE_RUN)
    kept = F.filter(words, lambda w: (w != F.lit("")) & _not_stop_word(w, stop_words))
    return F.coalesce(kept, F.array().cast(EMPTY_WORDS_TYPE))


def tokens_or_empty_word(text: Column, stop_words: Sequence[str]) -> Column:
    """As :func:`tokens`, but a text left without words holds one empty word."""
    t = tokens(text, stop_words)
    return F.when(F.size(t) > 0, t).otherwise(F.array(F.lit("")))


def remove_stop_words(text: Column, stop_words: Sequence[str]) -> Column:
    """Raw text without stop words: split at ASCII white space, drop empty pieces and
    exact (case-sensitive) stop words, rejoin with single spaces. Null stays null."""
    pieces = F.split(text, SPACE_RUN)
    kept = F.filter(pieces, lambda w: (w != F.lit("")) & _not_stop_word(w, stop_words))
    return F.array_join(kept, " ")


def term_counts(words: Column) -> Column:
    """``array<struct<word, tf>>``: each distinct word of an array with its count.

    Counted inside the row by sorting and measuring runs of equal words, which costs
    n log n per text and needs no document id and no shuffle. Every lambda reads
    only its own arguments: an outer array referenced inside a lambda would be
    evaluated again for each element.
    """
    s = F.sort_array(words)
    n = F.size(s)
    # Each sorted word beside its predecessor and its 1-based position.
    previous = F.slice(F.concat(F.array(F.lit(None).cast("string")), s), 1, F.greatest(n, F.lit(1)))
    aligned = F.arrays_zip(
        s.alias("w"), previous.alias("p"), F.sequence(F.lit(1), F.greatest(n, F.lit(1))).alias("i")
    )
    starts = F.filter(aligned, lambda z: z["p"].isNull() | (z["w"] != z["p"]))
    next_starts = F.concat(
        F.slice(F.transform(starts, lambda z: z["i"]), 2, F.greatest(n, F.lit(1))), F.array(n + 1)
    )
    runs = F.zip_with(
        starts, next_starts, lambda a, b: F.struct(a["w"].alias("word"), (b - a["i"]).cast("long").alias("tf"))
    )
    return F.when(n > 0, runs).otherwise(F.array().cast("array<struct<word:string,tf:bigint>>"))


def word_starts(sorted_words: Column) -> Column:
    """Where each distinct word of a sorted array begins, from 1.

    The lambda indexes the column directly, which is cheap only when it is a
    column of an earlier projection (``sort_array`` in one ``select``, this in the
    next), not an expression that would be evaluated again for each element.
    """
    s = sorted_words
    return F.filter(
        F.sequence(F.lit(1), F.greatest(F.size(s), F.lit(1))),
        lambda i: (i == 1) | (F.try_element_at(s, i) != F.try_element_at(s, i - 1)),
    )


def sorted_term_counts(sorted_words: Column, starts: Column) -> Column:
    """As :func:`term_counts`, for a sorted array and its :func:`word_starts`, both
    columns of earlier projections."""
    s = sorted_words
    n = F.size(s)
    one = F.greatest(n, F.lit(1))
    ends = F.concat(F.slice(starts, 2, one), F.array(n + 1))
    runs = F.zip_with(
        starts, ends, lambda a, b: F.struct(F.try_element_at(s, a).alias("word"), (b - a).cast("long").alias("tf"))
    )
    return F.when(n > 0, runs).otherwise(F.array().cast("array<struct<word:string,tf:bigint>>"))
