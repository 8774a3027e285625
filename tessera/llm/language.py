"""Identifying the language of documents from text, declared language and address together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import text_slices
from tessera.llm.words import mix
from tessera.operators.reuse import stored
from tessera.sources.files import read_table

#: Labelled documents of each language that the text model is fitted on, at most.
TRAINING_DOCUMENTS = 4000
#: How many documents of the wider group a host's or suffix' own documents are weighed against.
SMOOTHING = 20.0
#: Neighbouring letters are not independent evidence: each trigram counts as this part of one.
TRIGRAM_WEIGHT = 0.2
#: How many texts are taken to be in no language before they are read.
NO_LANGUAGE = 0.01

_BITS = 16
_SLICE_BYTES = 1_000_000
#: The name of texts that fit no known language.
UNKNOWN = "und"

_byte = np.arange(256)
_LETTERS = np.where((_byte >= 65) & (_byte <= 90), _byte + 32, _byte).astype(np.uint64)
_LETTERS[(_byte < 65) | ((_byte > 90) & (_byte < 97)) | ((_byte > 122) & (_byte < 128))] = 0


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter trigrams of all texts, with a gap between words as a letter, and the text each is from."""
    texts = texts.cast(pa.large_string()).fill_null("").cast(pa.large_binary())
    padded = pa.array([b"\0\0" + t + b"\0" for t in texts.to_pylist()], pa.large_binary())
    data = _LETTERS[np.frombuffer(padded.buffers()[2] or b"", np.uint8)]
    text = np.repeat(np.arange(len(padded)), np.diff(np.frombuffer(padded.buffers()[1], np.int64)[:len(padded) + 1])) if len(padded) else np.zeros(0, int)
    kept = np.ones(len(data), bool)
    kept[1:] = (data[1:] > 0) | (data[:-1] > 0)  # one gap for any run of other characters
    data, text = data[kept], text[kept]
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = mix((data[:-2] << np.uint64(16)) | (data[1:-1] << np.uint64(8)) | data[2:]) >> np.uint64(64 - _BITS)
    own = (text[2:] == text[:-2]) & (data[1:-1] > 0)
    return grams[own].astype(np.int64), text[2:][own]


def _count(languages: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), 1 << _BITS), np.int64)
        for part in text_slices(batches, "text", _SLICE_BYTES):
            grams, text = _trigrams(part["text"])
            which = np.array([languages.index(x) for x in part["lang"].to_pylist()], np.int64)
            np.add.at(counts, (which[text], grams), 1)
        row, gram = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(gram), pa.array(counts[row, gram])], names=["language", "gram", "n"])
    return run


def main_language(label: Column) -> Column:
    """The language of a label without its region or script: ``en`` for ``en``, ``EN`` and ``en-US``; null if it has another form."""
    return F.nullif(F.regexp_extract(F.lower(F.trim(label)), "^([a-z]{2,8})([-_].*)?$", 1), F.lit(""))


def _sample(known: DataFrame, languages: DataFrame, documents: int) -> DataFrame:
    """The first ``documents`` of each language by a hash of doc_id: doc_id and lang.

    Hashes are spread evenly, so a bound that follows from the language's size
    leaves about twice as many to sort, however large the language is.
    """
    part = F.least(F.lit(1.0), (2.0 * documents + 100) / F.col("ids"))
    bounds = languages.select("lang", F.greatest(F.col("first").cast("double"), part * 2.0 ** 64 - 2.0 ** 63).alias("bound"))
    near = (known.select("doc_id", "lang", F.xxhash64("doc_id").alias("hash")).join(F.broadcast(bounds), "lang")
            .where(F.col("hash").cast("double") <= F.col("bound")).select("doc_id", "lang", "hash").distinct())
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash", "doc_id"))
    return near.withColumn("place", place).where(F.col("place") <= documents).select("doc_id", "lang")


def fit_text_model(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages and, for each, log likelihood ratios of letter trigrams against text of no language, and its share of the labelled rows.

    ``labelled`` has doc_id, text and lang. Every language that a row with
    letters declares is in the model, however rare; regions and scripts of one
    language are not told apart, and labels that cannot be a language's are left
    out. Of each, at most ``documents`` are used, chosen by a hash of doc_id.
    """
    known = labelled.withColumn("lang", main_language(F.col("lang"))).where("doc_id is not null and lang is not null").where(F.col("text").rlike("[A-Za-z\\x{80}-\\x{10ffff}]"))
    found = stored(known.groupBy("lang").agg(F.count("*").alias("n"), F.approx_count_distinct("doc_id").alias("ids"), F.min(F.xxhash64("doc_id")).alias("first")), "languages")
    sizes = dict(sorted((r["lang"], r["n"]) for r in found.collect()))
    languages = list(sizes)
    if not languages:
        return [], np.zeros((0, 1 << _BITS), np.float32), np.zeros(0)
    chosen = stored(_sample(known, found, documents), "labelled")
    counted = (known.join(chosen, ["doc_id", "lang"], "left_semi").select("text", "lang").mapInArrow(_count(languages), "language long, gram long, n long")
               .groupBy("language", "gram").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros((len(languages), 1 << _BITS))
    counts[counted["language"].to_numpy(), counted["gram"].to_numpy()] = counted["n"].to_numpy()
    share = (counts + 0.05) / (counts + 0.05).sum(1, keepdims=True)
    rows = np.array(list(sizes.values()), float)
    return languages, np.log(share * (1 << _BITS)).astype(np.float32), rows / rows.sum()


def _likelihoods(model: Broadcast):
    """For each text one number per language: how much better than no language it explains the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.value
        for part in text_slices(batches, "text", _SLICE_BYTES):
            grams, text = _trigrams(part["text"])
            found = [np.bincount(text, row[grams], minlength=part.num_rows) * TRIGRAM_WEIGHT for row in weights]
            values = np.stack(found, 1) if found else np.zeros((part.num_rows, 0))
            seen = np.bincount(text, minlength=part.num_rows)
            yield pa.RecordBatch.from_arrays([
                *(part[c] for c in ("doc_id", "declared", "host", "suffix")), pa.array(seen),
                pa.ListArray.from_arrays(pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * len(found)), pa.array(values.ravel()))],
                names=["doc_id", "declared", "host", "suffix", "seen", "evidence"])
    return run


def identify_language(documents: DataFrame, declared: str = "lang", address: str = "source",
                      training: DataFrame | None = None) -> DataFrame:
    """The language of each document: doc_id, lang, probability, text_lang, known.

    Four kinds of evidence are multiplied by Bayes' rule:

    * the text's letter trigrams, under a model of each language;
    * the language that the document or its markup declares, weighed by how
      often each declaration goes with each language in the whole table;
    * the address' suffix, the part after its last dot;
    * the host, whose share of each language is smoothed towards that of its
      suffix, and this one towards that of all documents.

    The model is fitted on ``training`` (doc_id, text, lang; by default the
    documents themselves with what they declare). A text that is explained
    better by no language at all is ``und``, and so are null and empty texts
    and texts without letters; ``known`` is false for these. Ties go to the
    language that comes first by name. Null declarations and addresses are
    groups of their own.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text", F.col(declared).cast("string").alias("declared"), F.lower(F.col(address)).alias("host"))
    texts = texts.withColumn("declared", F.coalesce(main_language(F.col("declared")), "declared"))
    texts = texts.withColumn("suffix", F.when(F.col("host").contains("."), F.substring_index("host", ".", -1)))
    languages, model, common = fit_text_model(training if training is not None else texts.withColumnRenamed("declared", "lang"))
    scored = texts.mapInArrow(_likelihoods(spark.sparkContext.broadcast(model)),
                              "doc_id long, declared string, host string, suffix string, seen long, evidence array<double>")
    if not languages:
        return scored.select("doc_id", F.lit(UNKNOWN).alias("lang"), F.lit(1.0).alias("probability"), F.lit(UNKNOWN).alias("text_lang"), F.lit(False).alias("known"))
    names = F.array(*map(F.lit, languages))

    # A language of few documents says little for or against any text, so it takes more evidence to find it.
    weighed = F.zip_with("evidence", F.array(*(F.lit(float(x)) for x in np.log(common))), lambda e, p: e + p)

    def best(scores: str) -> Column:
        return F.get(names, F.array_position(scores, F.array_max(scores)).cast("int") - 1)

    readable = (F.col("seen") > 0) & (F.array_max("weighed") > float(np.log(NO_LANGUAGE / (1 - NO_LANGUAGE))))
    scored = stored(scored.withColumn("weighed", weighed).withColumn("text_lang", F.when(readable, best("weighed"))).drop("weighed"), "evidence")

    def counted(*keys: str) -> DataFrame:
        return scored.where("text_lang is not null").groupBy(*keys).agg(
            F.array(*(F.sum((F.col("text_lang") == x).cast("double")) for x in languages)).alias("counts"))

    def smoothed(counts: Column, wider: Column) -> Column:
        total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(counts, wider, lambda n, share: (n + SMOOTHING * share) / (total + SMOOTHING))

    even = F.array(*[F.lit(1.0 / len(languages))] * len(languages))
    overall = counted().select(smoothed(F.coalesce("counts", F.array(*[F.lit(0.0)] * len(languages))), even).alias("overall"))
    by_suffix = counted("suffix").crossJoin(F.broadcast(overall)).select("suffix", smoothed(F.col("counts"), F.col("overall")).alias("suffix_share"))
    hosts = counted("host", "suffix")
    by_host = stored(hosts.join(by_suffix, hosts["suffix"].eqNullSafe(by_suffix["suffix"])).select(
        F.col("host").alias("_host"), smoothed(F.col("counts"), F.col("suffix_share")).alias("host_share")), "hosts")
    # How likely each language's documents are to declare this: a share of the
    # language's documents, so that common languages are not counted twice.
    by_declared = counted("declared").select("declared", F.posexplode("counts").alias("i", "n")).withColumn(
        "share", (F.col("n") + 1) / (F.sum("n").over(Window.partitionBy("i")) + 10))
    by_declared = stored(by_declared.groupBy(F.col("declared").alias("_declared")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("i", "share"))), lambda x: x["share"]).alias("declared_share")), "declared")

    joined = (scored.join(by_host, F.col("host").eqNullSafe(F.col("_host")), "left")
              .join(by_declared, F.col("declared").eqNullSafe(F.col("_declared")), "left"))
    score = F.zip_with(F.zip_with("evidence", F.coalesce("host_share", even), lambda e, p: e + F.log(p)),
                       F.coalesce("declared_share", even), lambda e, p: e + F.log(p))
    fused = joined.withColumn("score", score).withColumn("top", F.array_max("score"))
    known = F.col("text_lang").isNotNull()
    chance = 1 / F.aggregate("score", F.lit(0.0), lambda total, x: total + F.exp(x - F.col("top")))
    return fused.select("doc_id", F.when(known, best("score")).otherwise(UNKNOWN).alias("lang"), F.when(known, chance).otherwise(1.0).alias("probability"),
                        F.coalesce("text_lang", F.lit(UNKNOWN)).alias("text_lang"), known.alias("known"))


def run_identify_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents."""
    return identify_language(read_table(spark, folder, "documents"))
