"""Repeated passages, spelling variants and ranked search against exhaustive versions, on small made-up texts."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from tessera.llm.ranking import rank_documents, run_rank_documents
from tessera.llm.repeats import remove_repeats, run_remove_repeats
from tessera.llm.spelling import corpus_words, near_words, run_spelling_variants, spelling_variants

DOCS = "doc_id long, text string, removed string, n long"


def docs(spark, texts, first=0):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts, first)], DOCS)


@pytest.fixture
def tables(spark, tmp_path):
    """Write tables to a folder, as the jobs read them."""
    def write(**given):
        for name, df in given.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


# ---------------------------------------------------------------- repeated passages

def cut(texts, length):
    """For each text its remaining bytes and removed spans, from the places of all strings."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    result = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        result.append((bytes(b for b, g in zip(d, gone) if not g), [m.span() for m in re.finditer(b"\1+", bytes(gone))]))
    return result


def passages(rng, length):
    shared = ["".join(rng.choices("abcdeé ", k=rng.randint(length // 2, 4 * length))) for _ in range(12)]
    texts = []
    for _ in range(150):
        parts = [rng.choice(shared) if rng.random() < 0.4 else "".join(rng.choices("abcdefgh ", k=rng.randint(0, 2 * length))) for _ in range(6)]
        texts.append("".join(parts))
    odd = [None, "", "a", "ab" * 300, "z" * 500, "z" * length, "z" * (length - 1), texts[0], texts[0], texts[1][3:], "x" + texts[2]]
    return texts + odd + [shared[0]] * 40


@pytest.mark.parametrize("length", [9, 30, 200])
def test_repeats_equal_those_of_all_strings(spark, length):
    texts = passages(random.Random(length), length)
    found = {r.doc_id: (bytes(r.kept), [tuple(s) for s in r.removed]) for r in remove_repeats(docs(spark, texts).repartition(7), length).collect()}
    assert found == dict(enumerate(cut(texts, length)))


@pytest.mark.parametrize("length", [9, 30, 200])
def test_a_string_may_repeat_within_a_short_passage_of_one_text(spark, length):
    rng = random.Random(length)
    periods = ["".join(chr(0x4E00 + 60 * i + k) for k in range(n)) for i, n in enumerate([1, 1, 2, 5, 16, 33, 34])]
    texts = [(p * length).encode()[:length + extra].decode(errors="ignore") for p, extra in zip(periods, [1, 3, 9, 16, 48, 99, 101])]
    texts += ["-" * (length + 1), "".join(rng.choices("abcdefgh", k=300)) + "=" * (length + length // 4) + "."]
    found = {r.doc_id: (bytes(r.kept), [tuple(s) for s in r.removed]) for r in remove_repeats(docs(spark, texts), length).collect()}
    assert found == dict(enumerate(cut(texts, length))) and found[7] == (b"", [(0, length + 1)])


def test_a_passage_is_found_anywhere_in_a_very_long_text(spark):
    rng = random.Random(1)
    long = "".join(rng.choices("abcdefghijklmnop", k=2_300_000))
    found = {r.doc_id: [tuple(s) for s in r.removed] for r in remove_repeats(
        docs(spark, [long, "-" + long[999_900:1_000_150] + "-", "-" + long[2_299_000:], long[:199]])).collect()}
    assert found == {0: [(999_900, 1_000_150), (2_299_000, 2_300_000)], 1: [(1, 251)], 2: [(1, 1001)], 3: []}


def test_repeated_rows_and_shared_ids_are_documents_of_their_own(spark):
    a, b = "first " * 50, "".join(map(str, range(200)))
    rows = spark.createDataFrame([(1, b, "", 0), (1, a, "", 0), (None, b, "", 0), (None, None, "", 0), (2, "short", "", 0)], DOCS)
    found = sorted((str(r.doc_id), r.n_kept, len(r.removed)) for r in remove_repeats(rows.union(rows.limit(0))).collect())
    assert found == [("1", 0, 1), ("1", 0, 1), ("2", 5, 0), ("None", 0, 0), ("None", 0, 1)]
    assert remove_repeats(rows.limit(0)).count() == 0


def test_repeat_counts_and_digest(spark, tables):
    texts = passages(random.Random(5), 200)
    found = {r.doc_id: tuple(r)[1:] for r in run_remove_repeats(spark, tables(documents=docs(spark, texts))).collect()}
    assert found == {i: (len((t or "").encode()), sum(b - a for a, b in spans), len(spans), hashlib.sha256(kept).hexdigest())
                     for i, (t, (kept, spans)) in enumerate(zip(texts, cut(texts, 200)))}


# ---------------------------------------------------------------- spelling variants

def edits(word, letters):
    """All strings that one edit away from a word."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters}
            | {a + c + b for a, b in cuts for c in letters}) - {word}


def variants(counts):
    letters, result = {c for w in counts for c in w}, {}
    near = {w: [v for v in edits(w, letters) if v in counts] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        result[w] = (form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None)
    return result


def test_variants_equal_those_of_all_edits(spark):
    rng = random.Random(2)
    words = {"".join(rng.choices("aabé", k=rng.randint(7, 9))) for _ in range(1500)} | {"aaaaaaa", "aaaaaaaa", "ÿaaaaaa"}
    counts = {w: int(10 ** rng.uniform(0.4, 5)) for w in words}
    found = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r.word: tuple(r)[1:] for r in found} == variants(counts)
    assert len(found) == len(counts) and any(r.root != r.form for r in found if r.form)


def test_near_words_come_once_each(spark):
    words = spark.createDataFrame([("aaaaaaa", 3), ("aaaaaaaa", 2), ("baaaaaaa", 5), ("aaaabaaa", 1)], "word string, n long")
    pairs = [(r.word, r.near) for r in near_words(words).collect()]
    near = {"aaaaaaa": {"aaaaaaaa", "baaaaaaa", "aaaabaaa"}, "aaaaaaaa": {"aaaaaaa", "baaaaaaa", "aaaabaaa"},
            "baaaaaaa": {"aaaaaaa", "aaaaaaaa"}, "aaaabaaa": {"aaaaaaa", "aaaaaaaa"}}
    assert sorted(pairs) == sorted((a, b) for a, others in near.items() for b in others)


def test_words_of_documents_with_slips(spark, tables):
    rng = random.Random(4)
    vocabulary = ["Grossen", "GROSSEN", "grössere", "ÀÉÎabcd", "kurz", "wunderbar", "elephants", "über×÷all", "sieben7sieben"]
    texts = [" ".join(rng.choices(vocabulary, k=300)) for _ in range(60)] + [None, "", "wunderbar" * 2000]
    counts = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{i}:{run}".encode())
            counts[run if h % 31 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    table = docs(spark, texts)
    assert {r.word: r.n for r in corpus_words(table).collect()} == counts
    found = run_spelling_variants(spark, tables(documents=table))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {r.word: tuple(r)[1:] for r in found.collect()} == variants(counts)
    assert corpus_words(table.limit(0)).count() == 0 and spelling_variants(corpus_words(table.limit(0))).count() == 0


# ---------------------------------------------------------------- ranked search

def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranking(texts, items, most):
    bags = {i: Counter(terms(t)) for i, t in texts if terms(t)}
    n_docs, n_terms = len(bags), sum(b.total() for b in bags.values())
    df = Counter(t for b in bags.values() for t in b)
    result = {}
    for item, text in items:
        scores = []
        for i, bag in bags.items():
            m = 50 + 50 * bag.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * bag[t] // (1000 * bag[t] + 20 * m))
                        for t in set(terms(text)) if bag[t])
            scores += [(-score, i)] if score > 0 else []
        result |= {(item, rank): (i, -s) for rank, (s, i) in enumerate(sorted(scores)[:most], 1)}
    return result


@pytest.mark.parametrize("most, block", [(50, 8_000_000), (3, 400)])
def test_ranking_equals_that_of_all_documents(spark, most, block):
    rng = random.Random(6)
    vocabulary = [f"w{i}é" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    texts = [" ".join(rng.choices(vocabulary, weights, k=rng.randint(1, 120))) for _ in range(9000)]
    texts += [None, "", "...", texts[0], texts[0], texts[0].upper(), "w5é " * 5000]
    items = [(i, " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, 40)))) for i in range(25)]
    items += [(50, None), (51, ""), (52, "unknown"), (53, texts[0]), (54, "w299é, W299É! w298é")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = rank_documents(docs(spark, texts).coalesce(2), table, most, block).collect()
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in found} == ranking(enumerate(texts), items, most)


def test_ranking_of_odd_tables(spark, tables):
    table = docs(spark, ["alpha beta", "beta", None, "gamma"])
    items = spark.createDataFrame([("a", "alpha"), ("a", "gamma"), (None, "beta"), ("b", None)], "item_id string, text string")
    found = run_rank_documents(spark, tables(documents=table, benchmark=items))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {(r.item_id, r["rank"], r.doc_id) for r in found.collect()} == {("a", 1, 3), ("a", 2, 0), (None, 1, 1), (None, 2, 0)}
    assert rank_documents(table.limit(0), items).count() == 0 and rank_documents(table, items.limit(0)).count() == 0
