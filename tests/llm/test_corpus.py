"""The corpus operators against brute-force versions, on small invented texts."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from threadlens.llm import (
    contamination, fingerprints, language_model, near_copies, pieces, quality, repeats, token_counts, toxicity, warc,
)
from threadlens.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, key string"


def prose(words: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(["th", "er", "on", "an", "é", "re", "st"]) for _ in range(pick.randint(1, 4))) for _ in range(words))


PASSAGE = prose(150, 99)
#: Invented rows: nulls, empty and blank texts, copies, near copies, repeated rows and
#: ids, a long text, and columns whose names the operators use themselves.
TEXTS = [
    (1, None), (2, ""), (3, "  \n\t "), (4, "one"), (4, "one"), (4, "other text"),
    (5, prose(120, 1)), (6, prose(120, 1)), (7, prose(120, 1).upper().replace("É", "é")), (8, prose(118, 1) + " new end"), (9, prose(120, 2)),
    (10, prose(40, 3) + " " + PASSAGE + " " + prose(30, 4)), (11, prose(9, 5) + " " + PASSAGE), (12, "ab " * 400), (13, prose(20_000, 6)),
    (None, prose(50, 7)), (14, "日本語 " * 300),
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en", None, len(t or ""), 1, "k") for i, t in TEXTS]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(documents):
    return documents.where("false")


@pytest.fixture(scope="module")
def library():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=pieces.read_vocabulary())


def same_rows(a, b) -> bool:
    return Counter(map(tuple, a)) == Counter(map(tuple, b))


def test_pieces_equal_the_library(documents, empty, library):
    encoded = pieces.encode_documents(documents, pieces.read_vocabulary())
    want = [(i, tuple(library.encode(t or "", add_eos=True)), t or "") for i, t in TEXTS]
    assert same_rows([(r.doc_id, tuple(r.piece_ids), r.decoded) for r in encoded.collect()], want)
    assert pieces.encode_documents(empty, pieces.read_vocabulary()).count() == 0


@pytest.mark.parametrize("kept", [pieces.WORDS_KEPT, 50])
def test_agenda_and_arrays_merge_alike(library, monkeypatch, kept):
    monkeypatch.setattr(pieces, "WORDS_KEPT", kept)
    merge = pieces.PieceMerger(pieces.read_vocabulary())
    pick = random.Random(1)
    texts = ["".join(pick.choice("theing  é日\n▁<0x>") for _ in range(pick.randrange(90))) for _ in range(500)] + ["x" * 300, "", "日" * 50]
    for k in range(0, len(texts), 60):
        ids, begins = merge.encode(texts[k : k + 60], [7, 8])
        found = [ids[a:b].tolist() for a, b in zip(begins, begins[1:], strict=False)]
        assert found == [[*library.encode(t), 7, 8] for t in texts[k : k + 60]]


@pytest.mark.parametrize(("chunk", "overlap"), [(7, 2), (50, 10), (400, 20)])
def test_spliced_counts_equal_whole_counts(library, chunk, overlap):
    pick = random.Random(chunk)
    for _ in range(300):
        text = "".join(pick.choice("the  in g▁é日\n") for _ in range(pick.randrange(300)))
        starts = lambda s: token_counts.token_starts(library, s)
        assert token_counts.spliced_count(text, starts, chunk, overlap) == len(library.encode(text))


def test_near_copies_form_classes(documents, empty):
    found = {(r.doc_id, r.class_id) for r in near_copies.near_copies(documents).collect()}
    assert {(5, 5), (6, 5), (7, 5), (8, 5), (9, 9), (10, 10), (11, 11), (1, 1), (2, 1), (3, 1)} <= found
    kept = near_copies.one_of_each_class(documents)
    assert kept.columns == documents.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 4, 4, 5, 9, 10, 11, 12, 13, None, 14])
    assert near_copies.one_of_each_class(empty).count() == 0


def test_edited_copies_are_found_by_words(spark):
    """Copies with one word in 5 to 40 changed, left out or put in, and texts that share a
    third of their words with them as one passage, against all pairs by brute force."""
    pick, passage = random.Random(11), prose(60, 7).split()

    def edited(words, every):
        out = []
        for w in words:
            change = pick.randrange(3 * every)
            out += [] if change == 0 else [w, prose(1, pick.random())] if change == 1 else [prose(1, pick.random())] if change == 2 else [w]
        return out

    def similarity(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            before = row
            row = [0]
            for k, y in enumerate(b):
                row.append(before[k] + 1 if x == y else max(before[k + 1], row[k]))
        return row[-1] / (len(a) + len(b) - row[-1])

    texts = []
    for k in range(25):
        own = [*prose(120, 100 + k).split(), *passage]
        texts += [own, *(edited(own, every) for every in (5, 12, 20, 40))]
    table = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_copies.near_copies(table).collect()}
    near, far = [], []
    for k, a in enumerate(texts):
        for j in range(k):
            alike = similarity(a, texts[j]) if k // 5 == j // 5 or (j + k) % 40 == 0 else None
            if alike is not None:
                (near if alike >= 0.85 else far if k // 5 != j // 5 else []).append(classes[k] == classes[j])
    assert len(near) > 60 and sum(near) / len(near) > 0.97
    assert len(far) > 50 and not any(far)


def test_texts_of_one_component_hardly_meet(spark):
    # component, length and place of the run for each text; the last two texts are other components
    rows = [(f"{k}", 100, k % 12, "r", "big", True) for k in range(200)] + [("x", 99, 3, "r", "x", True), ("y", 80, 0, "r", "y", False)]
    rarest = spark.createDataFrame(rows, "key string, size int, at int, run string, component string, apart boolean")
    found = near_copies.meetings(rarest).select("a.key", "b.key", "a.component", "b.component").collect()
    enough = lambda a, b: min(a[1] - a[2], b[1] - b[2]) >= (a[1] + b[1]) * 0.8 / 1.8 - 1e-6
    want = Counter((a[0], b[0]) for a in rows if a[5] for b in rows if a[4] != b[4] and enough(a, b))
    assert Counter((a, b) for a, b, c, d in found if c != d) == want
    assert len(found) <= 2 * want.total()


def test_components_equal_a_plain_search(spark, scratch_dir):
    pick = random.Random(5)
    edges = [(pick.randrange(300), pick.randrange(300, 600)) for _ in range(250)] + [(k + 1, k) for k in range(1000, 1008)] + [(7, 2000 + k) for k in range(50)]
    least = {n: n for e in edges for n in e}
    for _ in least:
        for a, b in edges:
            least[a] = least[b] = min(least[a], least[b])
    found = components(spark.createDataFrame(edges, "a long, b long"), f"{scratch_dir}/some").collect()
    assert same_rows(found, least.items())
    assert components(spark.createDataFrame([], "a long, b long"), f"{scratch_dir}/none").count() == 0


def test_repeated_windows_go(documents, empty):
    values = [(i, (t or "").encode()) for i, t in TEXTS]
    width = repeats.WINDOW
    seen = Counter(v[k : k + width] for _, v in values for k in range(len(v) - width + 1))
    want = []
    for i, v in values:
        gone = {b for k in range(len(v) - width + 1) if seen[v[k : k + width]] > 1 for b in range(k, k + width)}
        want.append((i, bytes(c for k, c in enumerate(v) if k not in gone)))
    found = repeats.without_repeats(documents).select("row.doc_id", "kept").collect()
    assert same_rows([(r.doc_id, bytes(r.kept)) for r in found], want)
    assert repeats.cleaned_texts(documents).columns == documents.columns
    assert repeats.cleaned_texts(empty).count() == 0


def test_passages_of_over_50_words_go(spark):
    words = lambda n, first: " ".join(f"{'abcdefghij'[k % 10]}{k}" for k in range(first, first + n))
    long, short = words(51, 100), words(50, 200)
    assert len(long) < repeats.WINDOW
    texts = [(1, f"One {long} two {short} three"), (2, f"Four {short} five {long} six"), (3, None), (4, "")]
    found = repeats.cleaned_texts(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {1: f"One  two {short} three", 2: f"Four {short} five  six", 3: None, 4: ""}


def test_tasks_that_search_texts_need_one_python_worker(documents, capsys):
    texts = documents.select("text", near_copies.text_key(F.col("text")).alias("key")).where("key IS NOT NULL")
    texts.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    repeats.repeated_spans(documents, repeats.PASSAGE_WORDS * repeats.CODE, by_words=True).explain()
    assert "ArrowEvalPython" not in capsys.readouterr().out


def test_fingerprints_ignore_order_and_add_up(spark, documents, empty):
    found = fingerprints.edited_fingerprints(documents).collect()
    order = sorted(TEXTS, key=lambda x: (x[0] is None, -(x[0] or 0), x[1] or ""))
    want = []
    for k, (i, text) in enumerate(order):
        text, after = text or "", order[(k + 1) % len(order)][1] or ""
        half = len(text) // 2
        want.append((i, len(text), hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()))
    assert same_rows([r[:3] for r in found], want)
    swapped = spark.createDataFrame([(1, "a b.\nc d"), (2, "c d\na b."), (3, "a b.\nc e")], "doc_id long, text string")
    one, two, three = (r.fingerprint for r in fingerprints.edited_fingerprints(swapped).orderBy("doc_id").collect())
    assert one == two != three
    assert fingerprints.edited_fingerprints(empty).count() == 0


def test_paragraphs_are_added_and_removed_in_any_order(spark):
    pick = random.Random(4)
    paragraphs = [pick.choice(["a b.", "c d", "", "e, f; g.", "h!  i?", "| |", prose(20, k)]) for k in range(30)]
    shuffled = pick.sample(paragraphs, len(paragraphs))
    texts = [(1, paragraphs), (2, shuffled), (3, paragraphs[:11]), (4, paragraphs[11:]), (5, paragraphs[:29])]
    table = spark.createDataFrame([(k, "\n".join(t)) for k, t in texts], "doc_id long, text string")
    found = {r.doc_id: r.vector for r in fingerprints.vectors(table, "doc_id").collect()}
    both = lambda a, b, sign: spark.createDataFrame([(a, b)], "a array<long>, b array<long>").select(fingerprints.combined(F.col("a"), F.col("b"), sign)).first()[0]
    assert found[1] == found[2] == both(found[3], found[4], 1) != found[5]
    assert both(found[1], found[4], -1) == found[3]
    # counted one by one
    sums = Counter(p for t in paragraphs for p in re.split(r"[.,;:!?|]+\s*", t) if p)
    assert found[1][0] == sums.total()
    # rows of one key are the paragraphs of one text
    apart = spark.createDataFrame([(1, p) for p in shuffled], "doc_id long, text string")
    assert fingerprints.vectors(apart, "doc_id").first().vector == found[1]


def test_ranges_hold_as_many_documents_wherever_ids_lie(spark):
    ids = spark.range(6 * fingerprints.RANGE_ROWS).selectExpr("id * id % 1000003 AS doc_id", "'a' AS text")
    table = ids.unionByName(spark.createDataFrame([(10**15, "b"), (-(10**15), "c"), (None, "d")], ids.schema))
    counts = [r["count"] for r in fingerprints.in_ranges(table).groupBy("range").count().collect()]
    assert max(counts) < 1.2 * fingerprints.RANGE_ROWS


def test_scores_follow_the_token_counts(documents, empty):
    tokens = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")) + ["\n"]
    unseen = lambda i: zlib.crc32(("" if i is None else str(i)).encode()) % 5 == 1
    counts = Counter(w for i, t in TEXTS if not unseen(i) for w in tokens(t))
    total = counts.total()
    base = lambda t: sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens(t))
    found = language_model.score_documents(documents).collect()
    want = [(i, unseen(i), len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), round(base(t), 3)) for i, t in TEXTS]
    assert same_rows([(r.doc_id, r.held_out, r.n_tokens, r.n_known, round(r.base_score, 3)) for r in found], want)
    assert all(r.score < 0 and r.train_tokens == total for r in found)
    assert language_model.score_documents(empty).count() == 0


def test_scores_do_not_depend_on_what_is_broadcast(documents):
    rows = lambda rarest: [(r.doc_id, r.n_known, round(r.base_score, 4), round(r.score, 4)) for r in language_model.score_documents(documents, rarest).collect()]
    assert same_rows(rows(language_model.RAREST), rows(50))


def test_bytes_are_predicted_across_tokens(spark):
    held = next(i for i in range(99) if zlib.crc32(str(i).encode()) % 5 == 1)
    learnt = [i for i in range(1000) if zlib.crc32(str(i).encode()) % 5 != 1]
    pairs = [("ax by", "cx dy")[k % 2] for k in range(len(learnt))]
    texts = [*zip(learnt, pairs, strict=True), (held, "ax by"), (held, "ax dy")]
    found = language_model.score_documents(spark.createDataFrame(texts, "doc_id long, text string")).where("held_out").collect()
    usual, mixed = sorted((r.score for r in found), reverse=True)
    assert len({round(r.base_score, 2) for r in found}) == 1 and usual > mixed + 1


def test_items_are_found_with_other_parameters(spark, documents, empty):
    asked = "In total Anna buys 3 apples and then Anna gives 5.5 kg apples to the old farmer Bob near town today"
    again = "In total Carl buys 12 apples and then Carl gives 7 miles apples to the old farmer Dora near town today"
    mixed = again.replace("then Carl", "then Emil")
    texts = spark.createDataFrame([(1, asked), (2, f"x {again} ok"), (3, mixed), (4, None), (5, "")], "doc_id long, text string")
    items = spark.createDataFrame([(7, asked)], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.verbatim) for r in contamination.contaminated(texts, items).collect()} == {(1, 7, True), (2, 7, False)}
    assert {r.doc_id for r in contamination.without_benchmark(texts, items).collect()} == {3, 4, 5}
    assert contamination.without_benchmark(documents, items).count() == len(TEXTS)
    assert contamination.contaminated(empty, items.where("false")).count() == 0


def test_items_of_many_numbers_and_copies_in_capitals_are_found(spark):
    trains = "A train travels 60 miles in 2 hours and 90 miles in 3 hours. What is its average speed?"
    farm = "On the farm of old Anna there are 12 geese and Bob counts all of their feet before lunch"
    texts = [(1, f"so: {trains} ok"), (2, trains.replace("60", "70")), (3, farm.upper()), (4, "60 2 90 3 " * 9)]
    found = contamination.contaminated(
        spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([(1, trains), (2, farm)], "item_id long, text string")
    ).collect()
    assert {(r.doc_id, r.item_id, r.matched_words, r.verbatim) for r in found} == {(1, 1, 19, True), (2, 1, 19, False), (3, 2, 19, True)}


def test_tables_of_numbers_match_by_value(spark):
    pick = random.Random(2)
    numbers = lambda n: " ".join(str(pick.randrange(10_000)) for _ in range(n))
    row = numbers(30)
    texts = spark.createDataFrame([(k, numbers(5_000)) for k in range(10)] + [(10, f"{numbers(50)} {row}")], "doc_id long, text string")
    items = spark.createDataFrame([(0, row)] + [(k, numbers(30)) for k in range(1, 41)], "item_id long, text string")
    assert contamination.matched_windows(texts, items, "doc_id", contamination.WINDOW).count() == 23
    assert [(r.doc_id, r.item_id, r.verbatim) for r in contamination.contaminated(texts, items).collect()] == [(10, 0, True)]


def test_texts_that_share_an_id_are_searched_apart(spark):
    asked = [f"{w}{k}" for k in range(4) for w in ("oak", "elm", "fir", "ash", "yew")]
    halves = [(1, " ".join(asked[:11])), (1, " ".join(asked[9:])), (None, " ".join(asked[:11])), (None, " ".join(asked[9:]))]
    items = spark.createDataFrame([(1, " ".join(asked))], "item_id long, text string")
    assert contamination.contaminated(spark.createDataFrame(halves, "doc_id long, text string"), items).count() == 0


def test_short_items_are_found_as_a_whole(spark):
    texts = [(1, "Q: what is the capital of France? Paris"), (2, "What is the capital of Spain?"), (3, "the capital of France")]
    items = [(1, "What is the capital of France?"), (2, "?")]
    found = contamination.contaminated(
        spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert [(r.doc_id, r.item_id, r.matched_words, r.share, r.verbatim) for r in found] == [(1, 1, 6, 1.0, True)]


def test_archives_give_back_every_page(spark, scratch_dir):
    pages = [(1, "http://a/ b", "<p>é"), (2, None, "<p>é"), (3, "u", None), (4, "u", ""), (5, "u", "x" * 3_000_000), (5, "u", "x" * 3_000_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(table, f"{scratch_dir}/a")
    found = warc.read_archives(spark, f"{scratch_dir}/a").collect()
    last = {h or "": max(i for i, _, g in pages if (g or "") == (h or "")) for _, _, h in pages}
    want = []
    for i, _, h in pages:
        data, kept = (h or "").encode(), last[h or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.append((i, len(data), digest, "response" if i == kept else "revisit", None if i == kept else kept))
    assert same_rows(found, want)
    bundles = [bytes(r.content) for r in spark.read.format("binaryFile").load(f"{scratch_dir}/a").collect() if r.content]
    ids = {b: [r[0] for r in warc.read_index(memoryview(b), warc.seek_table(memoryview(b)))] for b in bundles}
    assert any(2 in i and "<p>é".encode() in warc.read_record(b, 2) for b, i in ids.items())
    warc.write_archives(table.where("false"), f"{scratch_dir}/b")
    assert warc.read_archives(spark, f"{scratch_dir}/b").count() == 0


def test_classifiers_on_held_out_labels(spark, documents, empty):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    texts, labels = (spark.read.parquet(f"{tables}/{n}.parquet") for n in ("documents", "labels"))
    learnt, asked = labels.where("doc_id % 4 <> 0"), texts.join(labels.where("doc_id % 4 = 0"), "doc_id")
    chain, neighbours = toxicity.train(texts, learnt), quality.train(texts, learnt)
    rows = asked.select(
        "toxic", "quality", toxicity.probabilities(chain, F.col("text"))["toxic"].alias("p"), quality.quality_score(neighbours, F.col("text")).alias("q")
    ).collect()
    right = lambda truth, guess: sum(a == b for a, b in zip(truth, guess, strict=True)) / len(rows)
    assert right([r.toxic for r in rows], [int(r.p >= 0.5) for r in rows]) > 0.97
    assert right([r.quality for r in rows], [int(r.q >= 0.3) for r in rows]) > 0.97
    assert toxicity.without_toxic(documents, labels.where("false")).count() == len(TEXTS)
    assert toxicity.without_toxic(empty, labels).columns == documents.columns
    assert quality.train(empty, labels).score([None, "a"]).tolist() == [1.0, 1.0]


def test_pipeline_runs_on_odd_tables(spark, odd_tables):
    assert 0 < corpus_pipeline.run(spark, odd_tables).count() < 1000
