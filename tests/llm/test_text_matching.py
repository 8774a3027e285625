"""Passage search and similarity groups against exhaustive versions, on small made-up texts."""

import random
import re

import pytest

from tessera.llm import similarity
from tessera.llm.components import components
from tessera.llm.decontamination import contamination
from tessera.llm.similarity import similar_groups

WORDS = [f"w{i}" for i in range(400)]
DOCS = "doc_id long, text string, extra string"


def sentence(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = sentence(rng, 120).split()
    found = [sentence(rng, rng.randint(5, 200)) for _ in range(40)]
    for _ in range(60):  # near copies of one text, a few words changed in each
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(len(copy))] = rng.choice(WORDS)
        found.append(" ".join(copy))
    return [*found, found[0], found[0].upper(), None, "", " \n\t", "one", "ONE", "one two", "é ü", " ".join(base * 30)]


def grams(text, n):
    words = re.findall(r"[^\x20\t-\r]+", (text or "").lower())
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} if words else set()


@pytest.mark.parametrize("percent, words, block", [(90, 3, 1024), (90, 3, 7), (80, 5, 20)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, texts, percent, words, block):
    monkeypatch.setattr(similarity, "_BLOCK", block)
    sets = [grams(t, words) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs, percent, words).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    assert len(set(group)) < len(texts) - 30


def test_no_documents_have_no_groups_and_no_hits(spark):
    docs = spark.createDataFrame([], DOCS)
    assert similar_groups(docs).count() == 0
    assert contamination(docs, spark.createDataFrame([(1, "a b")], "item_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (5, 5), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in components(edges).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 100: 90}


def test_exact_and_near_passages(spark):
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    docs = spark.createDataFrame([
        (1, f"before {passage} after", ""), (2, passage.upper().replace(" ", ", "), ""), (3, passage.replace("gamma", "gamma extra"), ""),
        (4, "short item", ""), (5, None, ""), (6, "...", ""), (7, f"{passage} {passage}", "")], DOCS)
    items = spark.createDataFrame([(10, passage), (10, passage), (9, "short item"), (8, None), (7, "!")], "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in contamination(docs, items).collect()}
    assert found == {1: (13, 11, ["10"], True), 2: (11, 11, ["10"], True), 3: (12, 0, [], False), 4: (2, 2, ["9"], True), 5: (0, 0, [], False),
                     6: (0, 0, [], False), 7: (22, 22, ["10"], True)}
    near = {r.doc_id for r in contamination(docs, items).where("n_near > 0").collect()}
    assert near == {3}


def test_an_empty_benchmark_clears_all(spark):
    docs = spark.createDataFrame([(1, "a b c", "")], DOCS)
    assert not contamination(docs, spark.createDataFrame([], "item_id long, text string")).first().contaminated
