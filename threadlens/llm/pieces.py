"""Encoding and decoding of texts with a merge-type SentencePiece vocabulary.

A text becomes symbols of one character each. An agenda holds every adjacent pair
of symbols that forms a piece of the vocabulary, best score first and leftmost
first among equals; taking the top pair merges it and offers the pairs the merge
creates. No piece holds a space after another character, so merges never cross the
start of a word and equal words always get equal ids: each task remembers the
words it has merged, and merges the new words of a batch side by side in arrays. When it
remembers too many, it forgets those it has met only once.

A share of the texts of every Arrow batch is also encoded by the ``sentencepiece``
library, and a difference stops the job. Decoding is the library's.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm import arrays
from threadlens.sources.tables import read_table

DEFAULT_VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"
#: Words, line ends and spaces of a text whose spaces are written as ``SPACE``.
WORD = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
#: Words, and ids of them, beyond which a task forgets some; longer words are merged by
#: themselves.
WORDS_KEPT, IDS_KEPT, LONGEST = 120_000, 1_500_000, 40
#: Texts encoded at a time.
TOGETHER = 250
NONE = np.iinfo(np.int32).max
#: One text in this many, and the first of each batch, is checked against the library.
CHECK_EVERY = 32

ENCODED = "struct<ids:array<int>,decoded:string>"


class Numbered(dict):
    """Numbers words in the order in which they are first looked up."""

    def __init__(self, words: Iterable[str] = ()):
        super().__init__(zip(words, count()))
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number


class PieceMerger:
    """The merge rules of one vocabulary file, given as its bytes."""

    def __init__(self, model: bytes):
        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if len({*self.bytes}) < 256:
            raise ValueError("the vocabulary has no piece for every byte")
        self.ids: dict[str, int] = {}
        self.cost: dict[str, float] = {}
        for i in range(sp.get_piece_size()):
            if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i)):
                piece = sp.id_to_piece(i)
                if SPACE in piece.lstrip(SPACE) or "\n" in piece:
                    raise ValueError(f"piece {piece!r} spans words")
                self.ids[piece], self.cost[piece] = i, -sp.get_score(i)
        self.forget_all()
        self._pair_table()

    def forget_all(self) -> None:
        self.known = Numbered()
        # of each known word: where its ids begin, how many there are, how often it was met
        self.begin = self.length = self.met = np.zeros(0, np.int64)
        self.word_pieces = np.zeros(0, np.int32)

    def _pair_table(self) -> None:
        """Every pair of symbols that forms a piece, as sorted arrays."""
        symbols = [*self.ids, *sorted({c for p in self.ids for c in p} - self.ids.keys())]
        codes = {s: k for k, s in enumerate(symbols)}
        self.character_codes = np.full(0x110000, -1, np.int32)
        for symbol, code in codes.items():
            if len(symbol) == 1:
                self.character_codes[ord(symbol)] = code
        # the last place, which code -1 reads, stands for unknown characters
        self.piece_ids = np.array([self.ids.get(s, -1) for s in symbols] + [-1], np.int32)
        order = {p: k for k, p in enumerate(sorted(self.cost, key=self.cost.get))}
        pairs = sorted(
            (codes[p[:k]] << 32 | codes[p[k:]], order[p], codes[p])
            for p in self.ids
            for k in range(1, len(p))
            if p[:k] in codes and p[k:] in codes
        )
        self.pairs = np.array([p[0] for p in pairs] or [-1], np.int64)
        self.pair_order = np.array([p[1] for p in pairs] or [NONE], np.int32)
        self.pair_code = np.array([p[2] for p in pairs] or [-1], np.int32)

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place in score order and code of what each pair forms; ``NONE`` if nothing."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        found = (self.pairs[at] == key) & (left >= 0) & (right >= 0)
        return np.where(found, self.pair_order[at], NONE), self.pair_code[at]

    def learn(self, words: list[str]) -> None:
        """Add new words in the order of their numbers. Those of at most ``LONGEST``
        characters are merged side by side: each step takes the best pair of every word that
        still has one."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable")
        short = int(np.searchsorted(lengths[order], LONGEST, side="right"))
        count, kept, alone = np.zeros(len(words), np.int64), [], order[short:].tolist()
        begin, end = count.copy(), len(self.word_pieces)
        for k in range(0, short, 20_000):
            part = order[k : min(short, k + 20_000)]
            ids, count[part] = self._merge([words[i] for i in part.tolist()])
            begin[part] = end + np.cumsum(count[part]) - count[part]
            kept.append(ids)
            end += len(ids)
            if (ids < 0).any():  # words with characters that are no pieces
                alone += part[np.unique(np.searchsorted(np.cumsum(count[part]), np.flatnonzero(ids < 0), side="right"))].tolist()
        for i in alone:
            ids = np.array(self.word_ids(words[i]), np.int32)
            begin[i], count[i] = end, len(ids)
            kept.append(ids)
            end += len(ids)
        self.word_pieces = np.concatenate([self.word_pieces, *kept])
        self.begin, self.length = np.concatenate([self.begin, begin]), np.concatenate([self.length, count])
        self.met = np.concatenate([self.met, np.zeros(len(words), np.int64)])

    def forget(self) -> None:
        """Keep the words that were met more than once since this was last done, or none if
        those are still too many."""
        often = self.met > 1
        if often.sum() > WORDS_KEPT // 2 or self.length[often].sum() > IDS_KEPT // 2:
            often[:] = False
        self.known = Numbered(w for w, keep in zip(self.known, often.tolist(), strict=True) if keep)
        begin, self.length = self.begin[often], self.length[often]
        self.begin = np.cumsum(self.length) - self.length
        self.word_pieces = self.word_pieces[np.repeat(begin - self.begin, self.length) + np.arange(self.length.sum())]
        self.met = np.zeros(len(begin), np.int64)

    def _merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words sorted by length, one after another, and how many each has. -1
        stands for a character that is no piece."""
        n, width = len(words), len(words[-1]) + 2
        code = np.full((n, width), -1, np.int32)  # a free column on either side
        lengths = np.fromiter(map(len, words), np.int64, n)
        inside = np.arange(width - 2) < lengths[:, None]
        code[:, 1:-1][inside] = self.character_codes[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        after = np.tile(np.arange(1, width + 1, dtype=np.int16), (n, 1))
        before = np.tile(np.arange(-1, width - 1, dtype=np.int16), (n, 1))
        alive = np.zeros((n, width), bool)
        alive[:, 1:-1] = inside
        order = np.full((n, width), NONE, np.int32)
        forms = np.zeros((n, width), np.int32)
        order[:, :-1], forms[:, :-1] = self._look_up(code[:, :-1], code[:, 1:])
        rows = np.arange(n)
        while len(rows):
            i = order[rows].argmin(axis=1)
            more = order[rows, i] < NONE
            rows, i = rows[more], i[more]
            j = after[rows, i]
            code[rows, i] = forms[rows, i]
            code[rows, j], order[rows, j], alive[rows, j] = -1, NONE, False
            after[rows, i] = j = after[rows, j]
            before[rows, j] = i
            h = before[rows, i]
            order[rows, i], forms[rows, i] = self._look_up(code[rows, i], code[rows, j])
            order[rows, h], forms[rows, h] = self._look_up(code[rows, h], code[rows, i])
        return self.piece_ids[code[alive]], alive.sum(axis=1)

    def merged(self, word: str) -> list[str]:
        """The pieces left when no adjacent pair of symbols forms a piece."""
        cost, n = self.cost, len(word)
        symbols, after, before = list(word), list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(cost[p], i, 2) for i in range(n - 1) if (p := word[i : i + 2]) in cost]
        heapq.heapify(agenda)
        while agenda:
            _, i, size = heapq.heappop(agenda)
            j = after[i]
            if not symbols[i] or j >= n or len(symbols[i]) + len(symbols[j]) != size:
                continue  # one of the two has been merged since
            symbols[i] += symbols[j]
            symbols[j] = ""
            after[i] = j = after[j]
            if j < n:
                before[j] = i
                if (p := symbols[i] + symbols[j]) in cost:
                    heapq.heappush(agenda, (cost[p], i, len(p)))
            if (h := before[i]) >= 0 and (p := symbols[h] + symbols[i]) in cost:
                heapq.heappush(agenda, (cost[p], h, len(p)))
        return [s for s in symbols if s]

    def word_ids(self, word: str) -> list[int]:
        out: list[int] = []
        for piece in self.merged(word):
            i = self.ids.get(piece)
            out += [i] if i is not None else [self.bytes[b] for b in piece.encode()]
        return out

    def encode(self, texts: list[str], last: Sequence[int] = ()) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``last``, and where each text's begin and
        the last one's end."""
        split = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        words = np.cumsum([0, *map(len, split)])
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, int(words[-1]))
        if self.known.new:
            self.learn(self.known.new)
            self.known.new = []
        self.met += np.bincount(numbers, minlength=len(self.met))
        length = self.length[numbers]
        ends = np.concatenate([[0], np.cumsum(length)])
        ids = self.word_pieces[np.repeat(self.begin[numbers] - ends[:-1], length) + np.arange(ends[-1])]
        begins = ends[words]
        if last:
            ids = np.insert(ids, np.repeat(begins[1:], len(last)), np.tile(last, len(texts)))
            begins = begins + len(last) * np.arange(len(begins))
        if len(self.known) > WORDS_KEPT or len(self.word_pieces) > IDS_KEPT:
            self.forget()
        return ids, begins


@lru_cache(maxsize=1)
def merger(model: bytes) -> PieceMerger:
    return PieceMerger(model)


def encoder(model: bytes, end: bool = True, check_every: int = CHECK_EVERY):
    """An Arrow function from texts to ``ENCODED``: the ids, and the ids decoded."""

    @F.arrow_udf(ENCODED)
    @arrays.tidied
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merge = merger(model)
        library, last = merge.library, [merge.library.eos_id()] if end else []
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                texts = [t or "" for t in batch.slice(at, TOGETHER).to_pylist()]
                ids, begins = merge.encode(texts, last)
                decoded = []
                for k, text in enumerate(texts):
                    found = ids[begins[k] : begins[k + 1]].tolist()
                    if k % check_every == 0 and found != library.encode(text, add_eos=end):
                        raise AssertionError(f"ids differ from the library's for {text[:200]!r}")
                    decoded.append(library.decode(found))
                lists = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string())], ["ids", "decoded"])
        merge.forget_all()

    return encoded


def encode_texts(texts: Column, model: bytes, end: bool = True) -> Column:
    """``ENCODED`` of every text; null counts as empty. ``end`` adds the end id."""
    return encoder(model, end)(texts)


def read_vocabulary(path: str | None = None) -> bytes:
    """A vocabulary file, read where the job starts and sent along with its tasks;
    by default ``DEFAULT_VOCABULARY`` in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY), "rb") as f:
        return f.read()


def encode_documents(documents: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``source``, ``piece_ids`` with an end id, and ``decoded`` text of
    every document. Repeated rows stay; a null text has the end id only."""
    return documents.select("doc_id", "source", encode_texts(F.col("text"), model).alias("encoded")).select(
        "doc_id", "source", F.col("encoded.ids").alias("piece_ids"), F.col("encoded.decoded").alias("decoded")
    )


def encoded_digests(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Length and digests of the ids and of the decoded text of every document, to
    compare an encoded corpus with another copy of it."""
    encoded = encode_documents(read_table(spark, tables_dir, "documents"), read_vocabulary(vocabulary))
    return encoded.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("piece_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
