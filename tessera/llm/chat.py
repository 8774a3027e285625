"""Collapsing logged conversation snapshots and rendering the longest of each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import running
from tessera.operators.reuse import stored
from tessera.sources.files import read_table

#: Turns in one rendered part of a conversation.
PART_TURNS = 256


def format_conversations(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Render conversations that no other conversation continues.

    ``turns`` has conv_id, turn, role and text. Chat logs often hold a
    snapshot after each answer, so most conversations are beginnings of longer
    ones. Each turn gets a rolling hash of the conversation so far; a whole
    conversation whose hash also occurs within a longer one is dropped. Of
    equal conversations the one with the smallest conv_id stays.

    Returns conv_id, part, n_turns (of the whole conversation) and text. A
    conversation is rendered in parts of ``part_turns`` turns, so most have
    one part and none outgrows a task. Repeated rows count once. Turns are
    sorted by turn, then role and text; null turns come first. A null role
    is written as unknown and a null text as an empty one. Turn numbers are
    part of a conversation: the same words under other numbers differ.
    """
    rows = turns.select("conv_id", "turn", "role", "text").distinct()
    rows = rows.withColumn("one", F.lit(1).cast("long")).withColumn("x", F.xxhash64("turn", "role", "text", F.isnull("role"), F.isnull("text"))).withColumn(
        "y", F.xxhash64(F.lit(1), "text", F.isnull("text"), "role", "turn"))
    so_far = stored(running(rows, ["conv_id"], ["turn", "role", "text"], {"n": (F.sum, "one"), "hash": (F.bit_xor, "x"), "check": (F.bit_xor, "y")})
                    .drop("one", "x", "y"), "turns")
    ends = so_far.groupBy("conv_id").agg(F.max(F.struct("n", "hash", "check")).alias("end")).select("conv_id", "end.*")
    whole = ends.groupBy("n", "hash", "check").agg(F.count("*").alias("ending"), F.min(F.struct("conv_id")).alias("first"))
    passing = so_far.groupBy("n", "hash", "check").agg(F.count("*").alias("passing"))
    continued = whole.join(passing, ["n", "hash", "check"]).where("passing > ending").select("n", "hash", "check")
    kept = stored(whole.join(continued, ["n", "hash", "check"], "left_anti").select(F.col("first.conv_id").alias("conv_id"), F.col("n").alias("n_turns")), "longest")
    message = F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), F.coalesce("text", F.lit("")), F.lit("<|end|>\n"))
    rendered = so_far.select("conv_id", "n", ((F.col("n") - 1) / part_turns).cast("long").alias("part"), message.alias("message"))
    return (rendered.join(kept, rendered["conv_id"].eqNullSafe(kept["conv_id"])).select(rendered["conv_id"], "part", "n", "message", "n_turns")
            .groupBy("conv_id", "part", "n_turns").agg(F.array_sort(F.collect_list(F.struct("n", "message"))).alias("messages"))
            .select("conv_id", "part", "n_turns", F.array_join("messages.message", "").alias("text")))


def run_format_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """All logged conversations that are not continued elsewhere, rendered for training."""
    return format_conversations(read_table(spark, folder, "conversations"))
