"""Whitening, the filter audit and the host rules against brute-force versions, on small
invented tables."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from threadlens.llm import arrays, filter_audit, host_rules, spans, symmetric, whitening

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, part string, share int, fails string"


def invented_texts(n: int) -> list[str | None]:
    pick = random.Random(n)
    pieces = ["a", "B", "é", "日本", " ", "\n", "#", "x" * 70, "y" * 70, "abcdefgh", "abcdefghi", "  ", "\x0b", "a b c "]
    return ["".join(pick.choice(pieces) for _ in range(pick.choice([0, 9, 90, 900]))) for _ in range(n)] + [None, "", "w " * 300]


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, under ids of which one repeats and one is null, from hosts of
    which one is null."""
    texts = invented_texts(60)
    texts += texts[:20]
    found = [(k, t, f"host{k % 3}") for k, t in enumerate(texts)]
    return [*found, found[0], (None, texts[5], None), (500, "only " * 60, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, 1, "p", 1, "f") for i, t, s in rows], SCHEMA).repartition(3)


def test_transducer_counts_and_tells_words_apart():
    texts = invented_texts(400)
    table = spans.transitions(spans.SYMBOLS)
    found = []
    for _, data, begins in arrays.byte_blocks(pa.array(texts), 5_000):
        run = spans.scan(data, begins, table)
        first = spans.equal_words(run) == np.arange(len(run.start))
        distinct = np.bincount(run.text[first], minlength=len(begins) - 1)
        found += [(*c, d) for c, d in zip(run.counts.tolist(), distinct.tolist(), strict=True)]
    words = [WORD.findall(t or "") for t in texts]
    assert found == [
        (len(w), len(t or ""), len(re.findall("[A-Z]", t or "")), len(re.findall(r"[#$%&*|]", t or "")), len(set(w)))
        for t, w in zip(texts, words, strict=True)
    ]


def test_audit_equals_filters_applied_in_every_order(spark, rows, documents):
    labels = spark.createDataFrame([(k, k % 2, int(k % 3 == 0)) for k in range(0, 80, 2)], "doc_id long, quality int, toxic int")
    fewest: dict[str, int] = {}
    for i, t, _ in rows:
        if i is not None:
            fewest[t or ""] = min(fewest.get(t or "", i), i)

    def fails(i, text):
        words = WORD.findall(text or "")
        text = text or ""
        tests = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": text in fewest and (i is None or i > fewest[text]),
        }
        return {k for k, v in tests.items() if v}

    parts: dict[str, list] = {}
    for i, t, s in rows:
        labelled = i is not None and i < 80 and i % 2 == 0
        parts.setdefault(s or "", []).append((fails(i, t), labelled and i % 2 == 1, labelled and i % 3 == 0))
    want, everywhere = {}, Counter()
    for part, documents_of in parts.items():
        for order in permutations("ABCDE"):
            left = documents_of
            for step, letter in enumerate(order, 1):
                gone, left = [d for d in left if letter in d[0]], [d for d in left if letter not in d[0]]
                everywhere[part, letter] += len(gone)
                failing = [d for d in documents_of if letter in d[0]]
                want[part, "".join(order), step] = (
                    len(left), len(gone), len(failing) - len(gone), sum(d[0] == {letter} for d in failing), sum(d[1] for d in gone), sum(d[2] for d in gone)
                )
    found = filter_audit.interactions(documents, labels).collect()
    assert len(found) == len(want) == len(parts) * 600
    for r in found:
        assert want[r.part, r.filter_order, r.step] == (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost)
        assert r.shapley == everywhere[r.part, r.filter]
    assert filter_audit.interactions(documents.where("false"), labels).count() == 0


def test_measures_equal_plain_counts(rows, documents):
    def measures(text):
        words = WORD.findall(text or "")
        runs = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {j for k, r in enumerate(zip(words, words[1:], words[2:], strict=False)) if runs[r] > 1 for j in range(k, k + 3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed

    found = host_rules.judged(documents).collect()
    assert Counter(tuple(r)[:7] for r in found) == Counter((i, *measures(t)) for i, t, _ in rows)
    assert not any(r.kept and r.base_failed for r in found)
    assert host_rules.judged(documents.where("false")).count() == 0
    assert host_rules.without_poor_hosts(documents).columns == documents.columns


def test_poor_hosts_lose_their_good_documents(spark):
    good = lambda k: " ".join(f"word{k}x{j}" for j in range(60))
    texts = [(k, good(k), "fine") for k in range(300)] + [(300 + k, "short", "poor") for k in range(90)]
    texts += [(400, good(400), "poor"), (401, "short", "fine"), (402, "short", "new"), (403, good(403), None)]
    table = spark.createDataFrame(texts, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in host_rules.judged(table).collect()}
    assert found[400].host_rejected and not found[400].kept
    assert found[0].kept and found[403].kept and not found[401].kept
    rates = {r.source: r.base for r in host_rules.host_rates(spark.createDataFrame(
        [(h, 100 if k >= bad else 1, 500, 0, 0, 0, 9) for h, n, bad in (("a", 400, 40), ("b", 400, 360), ("c", 1, 1), ("d", 300, 150)) for k in range(n)],
        "source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long",
    )).collect()}
    # one document says little: its host stays near the mean of the others
    assert abs(rates["a"] - 0.1) < 0.01 and abs(rates["b"] - 0.9) < 0.01 and 0.5 < rates["c"] < 0.9


@pytest.mark.parametrize("values", [
    [9.0, 4.0, 1.0, 0.5], [3.0] * 4 + [2.9999999] * 4 + [1.0] * 9, [1.0] + [0.0] * 20, [2.0], [0.0] * 5, list(1 + np.arange(40)[::-1] * 1e-6),
])
def test_leading_eigenvectors(values):
    n = len(values)
    q, _ = np.linalg.qr(np.random.default_rng(n).standard_normal((n, n)))
    matrix = (q * values) @ q.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = symmetric.leading(matrix, 16)
    assert np.allclose(found, values[:16], atol=1e-13 * max(values + [1]))
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12)


def test_whitened_vectors(spark):
    pick = np.random.default_rng(3)
    vectors = (pick.standard_normal((90, 7)) @ pick.standard_normal((7, 7))).astype(np.float32).tolist()
    vectors += [vectors[0]] * 40
    table = [(k, v, 1, 2) for k, v in enumerate(vectors)]
    # left out: null vectors, and entries that are null, infinite, no number or too large
    odd = [None, [None] * 7, [1.0] * 6 + [float("nan")], [float("inf")] + [1.0] * 6, [1e30] * 7, [], [1.0]]
    table += [(200 + k, v, 1, 2) for k, v in enumerate(odd)] + [(0, vectors[0], 1, 2)]
    frame = spark.createDataFrame(table, "vec_id long, embedding array<float>, component int, x int")
    found = whitening.whitened(frame).collect()

    x = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, total = len(fitted), fitted.sum(axis=0)
    matrix = np.cov((fitted - total / n).T, bias=True)
    values, directions = np.linalg.eigh(matrix)
    want = np.abs((x - total / n) @ directions[:, ::-1] / np.sqrt(values[::-1]))
    assert Counter((r.vec_id, r.component) for r in found) == Counter((k, c) for k in [*range(130), 0] for c in range(1, 8))
    for r in found:
        assert abs(abs(r.whitened) - want[r.vec_id, r.component - 1]) < 1e-9
        assert (r.n, r.deviation) == (n, int(((n * x[r.vec_id] - total) ** 2).sum())) and r.identity_error < 1e-9
        assert abs(r.explained - values[-r.component] / np.trace(matrix)) < 1e-12
    assert whitening.whitened(frame.where("false")).count() == 0
    assert whitening.whitened(frame.where("vec_id = 3")).columns == whitening.whitened(frame).columns


def test_deviation_that_no_long_holds():
    centre = whitening.Centre.of(3_000_000_000, [3_000_000_000 * 5 + 1] * 2)
    assert centre.deviation(np.array([[5, 5], [9, 9]])) == [2, None]
