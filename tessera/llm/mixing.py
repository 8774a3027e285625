"""Mixing sources to target weights, with weights that change over training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import running
from tessera.operators.reuse import stored
from tessera.sources.files import read_table

#: Shares of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: For each weight, the source's relative rate at the start and the end of
#: training: large sources fade out while small ones come in.
RAMPS = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))
#: No document is used more often than this.
MAX_PASSES = 3


def _pick(values: tuple, index: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (index % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """Words to take from each source: source, source_size, target, place (its place by name, from 0).

    Sources share the total in proportion to their weights. A source stops at
    ``max_passes`` times its own words and the others share what it leaves,
    again by weight. That fills sources in the order of what they can give for
    each unit of weight: with running totals in that order, the level at which
    the rest ends up is known at each source without repeated rounds.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = totals.withColumn("named", F.col("source").isNull()).withColumn("one", F.lit(1))
    ranked = running(totals, [], ["named", "source"], {"place": (F.sum, "one")}).drop("named", "one")
    ranked = (ranked.withColumn("place", F.col("place") - 1).withColumn("weight", _pick(weights, F.col("place")))
              .withColumn("cap", F.col("source_size") * max_passes)
              .withColumn("depth", F.col("cap") / F.col("weight")))
    filled = stored(running(ranked, [], ["depth", "place"], {"cap_sum": (F.sum, "cap"), "weight_sum": (F.sum, "weight")}), "targets")
    whole = filled.agg(F.sum("source_size").alias("all_size"), F.sum("weight").alias("all_weight"))
    # If this source and all shallower ones were full, each unit of weight of
    # the others would get `level`; the last source that fits under its own
    # level is full, and everyone deeper gets the level beyond it.
    shares = filled.crossJoin(F.broadcast(whole)).withColumn(
        "level", (F.col("all_size") - F.col("cap_sum") + F.col("cap")) / (F.col("all_weight") - F.col("weight_sum") + F.col("weight")))
    open_level = shares.where("depth > level").agg(F.min_by("level", F.struct("depth", "place")).alias("open_level"))
    return shares.crossJoin(F.broadcast(open_level)).select(
        "source", "source_size", "place",
        F.least(F.col("cap").cast("double"), F.coalesce("open_level", F.lit(0.0)) * F.col("weight")).alias("target"))


def _position(share: Column, start: Column, end: Column) -> Column:
    """When a source's rate goes linearly from start to end, the time from 0 to 1 at which it has given ``share`` of its words."""
    total = (start + end) / 2
    ramp = end - start
    return F.when(ramp == 0, share).otherwise((F.sqrt(start * start + 2 * ramp * total * share) - start) / F.when(ramp != 0, ramp))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, ramps: tuple = RAMPS,
                max_passes: int = MAX_PASSES) -> DataFrame:
    """Plan a training mix: how many words of each document are used, and when.

    Returns doc_id, size, source_size, target, taken and positions, sorted by
    the first position. A source's documents follow each other in a fixed
    shuffled order and start again until the source's target is met; the last
    document is used in part. ``positions`` holds, for each use, the share of all
    training words that the schedules of all sources ask for until this source's
    schedule has asked for the words before it; unused documents have none and
    come last. So any stretch of positions holds its share of the words.

    Null or blank texts have size 0 and are never taken. Null sources are one
    source, last by name. An empty table gives an empty result.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = stored(documents.select("doc_id", "source", words.alias("size")), "sizes")
    placed = running(sizes.withColumn("shuffled", F.xxhash64("doc_id")), ["source"], ["shuffled", "doc_id"], {"upto": (F.sum, "size")})
    targets = source_targets(sizes, weights, max_passes).withColumnRenamed("source", "_source")
    start, end = (_pick(tuple(r[i] for r in ramps), F.col("place")) for i in (0, 1))
    # All sources together ask for words at a rate that is linear in time, too.
    demand = targets.agg(F.sum(F.col("target") * 2 * start / (start + end)).alias("first_rate"), F.sum("target").alias("all_words"))
    joined = placed.join(targets, F.col("source").eqNullSafe(F.col("_source"))).crossJoin(F.broadcast(demand))
    before = F.col("upto") - F.col("size")
    wanted = F.round("target").cast("long")

    def used(k: Column) -> Column:
        return F.greatest(F.lit(0), F.least(F.col("size"), wanted - k * F.col("source_size") - before))

    def position(k: int) -> Column:
        time = _position((before + k * F.col("source_size")) / F.greatest(wanted, F.lit(1)), start, end)
        return F.try_divide(F.col("first_rate") * time + (F.col("all_words") - F.col("first_rate")) * time * time, F.col("all_words"))

    passes = F.array(*(F.struct(used(F.lit(k)).alias("words"), position(k).alias("position")) for k in range(max_passes)))
    uses = joined.withColumn("uses", F.filter(passes, lambda use: use["words"] > 0))
    return (uses.select("doc_id", "size", "source_size", "target",
                        F.aggregate("uses", F.lit(0).cast("long"), lambda total, use: total + use["words"]).alias("taken"),
                        F.col("uses.position").alias("positions"))
            .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id"))


def run_mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of all documents."""
    return mix_sources(read_table(spark, folder, "documents"))
