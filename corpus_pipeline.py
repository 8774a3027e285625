"""From raw documents to a training mix, stage by stage.

Each stage takes the documents that the previous one kept and returns those it
keeps, with the same columns; the last returns the training plan. ``run``
writes each stage's result to the shared folder and reads it back, so a lost
executor costs at most one stage's work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import contamination
from tessera.llm.language import identify_language
from tessera.llm.mixing import mix_sources
from tessera.llm.secrets import mask_secrets
from tessera.llm.similarity import similar_groups
from tessera.operators.reuse import stored
from tessera.sources.files import read_table


def _repeated(docs: DataFrame) -> DataFrame:
    """Each doc_id that several rows have, and null."""
    return docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select("doc_id")


def _without(docs: DataFrame, dropped: Callable[[DataFrame], DataFrame], name: str) -> DataFrame:
    """The documents that are not in ``dropped(docs)``, which is written first so that its size is known to the join.

    Different texts with one doc_id are decided one by one: while they are, all
    rows have numbers in the order of doc_id in its place.
    """
    if _repeated(docs).isEmpty():
        return docs.join(stored(dropped(docs).select("doc_id"), name), "doc_id", "left_anti").select(docs.columns)
    hashed = docs.withColumn("_text", F.xxhash64("text"))
    rows = stored(hashed.select("doc_id", "_text").distinct().orderBy("doc_id", "_text").withColumn("_row", F.monotonically_increasing_id()), "rows")
    same = hashed["doc_id"].eqNullSafe(rows["doc_id"]) & (hashed["_text"] == rows["_text"])
    numbered = stored(hashed.join(rows, same).select(*(hashed[c] for c in docs.columns), "_row"), "numbered")
    out = stored(dropped(numbered.withColumn("doc_id", F.col("_row")).drop("_row")).select(F.col("doc_id").alias("_row")), name)
    return numbered.join(out, "_row", "left_anti").select(docs.columns)


def _once(docs: DataFrame) -> DataFrame:
    """One row for each doc_id and text; of rows that differ elsewhere, the first in order."""
    repeated = stored(_repeated(docs), "repeated")
    if repeated.isEmpty():
        return docs
    same = docs["doc_id"].eqNullSafe(repeated["doc_id"])
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    single = docs.join(repeated, same, "left_semi").groupBy("doc_id", "text").agg(F.min(F.struct(*others)).alias("_first"))
    return stored(docs.join(repeated, same, "left_anti").unionByName(single.select("doc_id", "text", "_first.*")), "once")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in no known language, among them null, empty and letterless ones."""
    return _without(docs, lambda rows: identify_language(rows).where("not known"), "no-language")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies (80% of five-word shingles in common) keep the one with the smallest doc_id, and of repeated rows one."""
    return _without(_once(docs), lambda rows: similar_groups(rows, percent=80, words=5).where("component_id <> doc_id"), "copies")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten or more words in a row of a benchmark item."""
    return _without(docs, lambda rows: contamination(rows, read_table(spark, sf_dir, "benchmark")).where("contaminated"), "contaminated")


def mask_all_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts and keep all documents."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def plan_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """When and how often each document is used in training."""
    return mix_sources(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", mask_all_secrets),
    ("mixing sources to target weights", plan_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return STAGES[-1][1](spark, docs, sf_dir)
