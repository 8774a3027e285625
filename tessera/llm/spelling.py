"""Grouping spelling variants of the words of a corpus."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.reuse import stored
from tessera.sources.files import read_table

#: Shortest word that is compared, and how often it must occur.
LEAST_LETTERS, LEAST_COUNT = 7, 2
#: How many times as frequent as a word its form must be.
MORE_FREQUENT = 10
#: One in so many running words loses a letter before counting.
SLIPS = 31


def letter_runs(documents: DataFrame, least: int = LEAST_LETTERS) -> DataFrame:
    """All runs of at least ``least`` Latin letters (A-Z in lower case), one row for each occurrence: doc_id, run."""
    found = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{least},}}"), F.lit(0))
    return documents.select("doc_id", F.explode(found).alias("run")).select(
        "doc_id", F.translate("run", ascii_uppercase, ascii_lowercase).alias("run"))


def with_slips(doc_id: Column, run: Column, slips: int = SLIPS) -> Column:
    """The run, or in one of ``slips`` cases the run without one letter; case and letter follow from a checksum."""
    checksum = F.crc32(F.concat_ws(":", doc_id.cast("string"), run).cast("binary"))
    lost = (checksum % F.length(run)).cast("int")
    return F.when(checksum % slips == 0, F.concat(F.substring(run, F.lit(1), lost), F.substring(run, lost + 2, F.length(run)))).otherwise(run)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter: word, n, near, near_n.

    ``words`` has distinct words and their counts n. A single edit falls into
    one quarter of a word and leaves two disjoint chunks whole, those before and
    after it. So one word of a pair gives these two chunks for each quarter. The
    other gives its positional grams of the same sizes: the first stands where it
    stood, the second is shifted by the difference in length, at most one. Words
    that share both are compared in full, as part of the join.
    """
    def chunks(word: str, shift: Column) -> Column:
        length = F.length(word)
        return F.array(*(F.concat(F.substring(word, F.lit(1), cut(k)), F.lit(" "), F.substring(word, cut(k + 1) + shift + 1, length))
                         for k in range(4)))

    def cut(quarter: int) -> Column:
        return F.floor(F.col("length") * quarter / 4).cast("int")

    own = words.select("word", "n", F.length("word").alias("length")).select(
        "word", "n", "length", F.posexplode(chunks("word", F.lit(0))).alias("quarter", "chunks")).alias("own")
    other = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(F.array(
        *(F.length("word") + d for d in (-1, 0, 1)))).alias("length")).select(
        "near", "near_n", "length", F.posexplode(chunks("near", F.length("near") - F.col("length"))).alias("quarter", "chunks")).alias("other")
    same = [F.col(f"own.{c}") == F.col(f"other.{c}") for c in ("length", "quarter", "chunks")]
    # A pair may share chunks around several quarters; the one with the first difference counts.
    end = F.floor(F.col("own.length") * (F.col("own.quarter") + 1) / 4).cast("int")
    here = (F.col("own.quarter") == 3) | (F.substring("word", F.lit(1), end) != F.substring("near", F.lit(1), end))
    return own.join(other, [*same, here & (F.levenshtein("word", "near", 1) == 1)]).select("word", "n", "near", "near_n")


def follow(links: DataFrame) -> DataFrame:
    """The last word that each word leads to: word, root.

    ``links`` has word and form, each word once, and no circles. Every turn
    doubles the steps taken, so turns grow with the logarithm of the longest way.
    """
    ways = stored(links.select("word", F.col("form").alias("root")), "ways")
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if ways.join(onward, "root", "left_semi").isEmpty():
            return ways
        ways = stored(ways.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "ways")


def spelling_variants(words: DataFrame, more_frequent: int = MORE_FREQUENT) -> DataFrame:
    """For each word the more frequent word that it is probably a variant of.

    ``words`` has distinct words and their counts n. Returns word, form, root,
    n, n_near and form_n. A word's form is its most frequent near word (ties:
    the smallest in code-point order), if that is at least ``more_frequent``
    times as frequent; else form and form_n are null. Forms may have forms; root
    is the last of them, or the word itself. n_near counts near words, 0 if none.
    """
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    known = words.join(best, "word", "left")
    is_form = F.coalesce(-F.col("best.less") >= more_frequent * F.col("n"), F.lit(False))
    known = stored(known.select("word", F.when(is_form, F.col("best.form")).alias("form"), "n",
                                F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                                F.when(is_form, -F.col("best.less")).alias("form_n")), "forms")
    return known.join(follow(known.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def corpus_words(documents: DataFrame, least: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, slips: int = SLIPS) -> DataFrame:
    """Distinct words of at least ``least`` letters that occur ``least_count`` times or more, and their counts n.

    Words are runs of Latin letters with A-Z in lower case. A share of them
    loses a letter first (see :func:`with_slips`), which plants variants whose
    right form is known. Null and empty texts have no words; repeated rows
    count again; a null doc_id counts as no text before the checksum's colon.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return (letter_runs(documents, least).select(with_slips(doc_id, F.col("run"), slips).alias("word"))
            .where(F.length("word") >= least).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count))


def run_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(stored(corpus_words(read_table(spark, folder, "documents")), "words"))
