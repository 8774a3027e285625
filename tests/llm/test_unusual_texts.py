"""Repetitive, very long and oddly labelled input, on small tables made up for the tests."""

import hashlib
import random
import re

import numpy as np

from tessera.llm.decontamination import contamination, run_contamination
from tessera.llm.mixing import mix_sources
from tessera.llm.neighbours import nearest_neighbours


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def passages_of(text, items, window=10):
    """Words of a text, how many lie in windows of the items, and these items, by comparing every place."""
    have, hit, found = words(text), set(), set()
    for item_id, item in items:
        want = words(item)
        for i in range(max(1, len(want) - window + 1) if want else 0):
            part = want[i:i + window]
            for at in range(len(have) - len(part) + 1):
                if have[at:at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    found.add(str(item_id))
    return len(have), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_passages_equal_those_of_every_place(spark, tmp_path):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["a", "b", "B,", "é"], [6, 2, 1, 1], k=rng.randint(0, 90))) for _ in range(60)] + [None, "", "...", "a " * 300]
    items = [(i, " ".join(rng.choices("ab", [5, 1], k=rng.randint(1, 25)))) for i in range(12)] + [(3, "b a b"), (20, None), (21, "a " * 40)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = run_contamination(spark, str(tmp_path))
    assert found.columns[:6] == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert {r[0]: tuple(r)[1:6] for r in found.collect()} == {i: passages_of(t, items) for i, t in enumerate(texts)}


def test_one_word_repeated_in_item_and_text(spark):
    docs = spark.createDataFrame([(1, "again " * 100_000), (2, "once")], "doc_id long, text string")
    found = contamination(docs, spark.createDataFrame([(1, "again " * 5_000)], "item_id long, text string")).collect()
    # The two windows that reach one and two places beyond the text's end are near matches.
    assert {r.doc_id: (r.n_hit, r.n_near) for r in found} == {1: (100_000, 2), 2: (0, 0)}


def test_vectors_with_very_large_components_are_found(spark):
    rng = np.random.default_rng(2)
    data = np.concatenate([rng.normal(size=(2000, 8)), rng.normal(size=(30, 8)) * 1e20])
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id >= 2000")).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    hits = 0
    for query in range(2000, 2030):
        far = np.sqrt(((data - data[query]) ** 2).sum(1))
        far[query] = np.inf
        hits += len(set(found[query].values()) & set(np.argsort(far, kind="stable")[:10].tolist()))
    assert hits >= 0.9 * 300


def test_every_stretch_of_training_holds_its_share_of_words(spark):
    rows = [(i, "word " * 10, "abc"[i % 3], i) for i in range(3000)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string, place long")).toPandas()
    at = np.array([p for row in mixed.positions for p in row])
    assert abs((at < 0.5).mean() - 0.5) < 0.01 and abs((at < 0.25).mean() - 0.25) < 0.01
