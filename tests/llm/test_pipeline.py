"""The corpus pipeline's stages on rows that share a doc_id, made up for the tests."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_rows_with_one_doc_id_are_decided_one_by_one(spark, tmp_path):
    rng = random.Random(3)
    words = "the quick brown fox jumps over lazy dog and then it rests near old river bank for while".split()
    texts = [" ".join(rng.choices(words, k=40)) for _ in range(4)]
    rows = [(1, texts[0]), (1, texts[0]), (1, None), (2, texts[1]), (2, texts[2]), (3, texts[1]), (None, texts[3])]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], DOCS)
    spark.createDataFrame([(0, texts[2])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    def kept(stage, table):
        return sorted(((r.doc_id or 0, r.text) for r in stage(spark, table, str(tmp_path)).collect()), key=str)

    known = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert known.count() == 6 and known.where("text is null").count() == 0
    single = [(1, texts[0]), (2, texts[1]), (2, texts[2]), (0, texts[3])]
    assert kept(corpus_pipeline.keep_one_of_similar, known) == sorted(single, key=str)
    clean = [r for r in [(i or 0, t) for i, t in rows] if r[1] != texts[2]]
    assert kept(corpus_pipeline.drop_contaminated, docs) == sorted(clean, key=str)
