"""Exact places and percentiles per group, for groups of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import new_work_dir


def ranked_values(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Each group's distinct values with the places they take in ascending order.

    Beside ``keys`` and ``value``: ``_n`` rows hold the value, the last of them is at
    place ``_last`` (from 1), and the group has ``_total`` rows. NULL values are
    left out. NULL is a key value like any other.

    Values are counted, then range-sorted into slices. What earlier slices hold
    of a group gives each value's places, so a group with most of the rows is
    spread over many tasks and no group is ever gathered. The sorted counts are
    written to the shared folder first, as a repeated sort may cut them elsewhere.
    """
    path = new_work_dir(df.sparkSession, "value-counts")
    (df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
     .repartitionByRange(*keys, value).withColumn("_slice", F.spark_partition_id()).write.parquet(path))
    counts = df.sparkSession.read.parquet(path)

    group = Window.partitionBy(*keys)
    before = group.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (counts.groupBy(*keys, "_slice").agg(F.sum("_n").alias("_held"))
              .select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_slice").alias("_part"),
                      F.coalesce(F.sum("_held").over(before), F.lit(0)).alias("_before"), F.sum("_held").over(group).alias("_total")))
    same = reduce(lambda a, b: a & b, [counts[k].eqNullSafe(slices[f"_{k}"]) for k in keys], counts["_slice"] == slices["_part"])
    within = Window.partitionBy("_slice", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return (counts.withColumn("_last", F.sum("_n").over(within)).join(slices, same)
            .select(*[counts[k] for k in keys], value, "_n", (F.col("_last") + F.col("_before")).alias("_last"), "_total"))


def exact_quantiles(df: DataFrame, keys: list[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """One row per group with exact percentiles of ``value``, linear between neighbours.

    ``quantiles`` maps a new column to its share p: of n values in ascending
    order, the one at place 1 + p(n - 1). NULL values are left out; a group
    without others is absent. NULL is a key value like any other.
    """
    placed = ranked_values(df, keys, value)

    def at(place) -> F.Column:
        """The value at a place, counted from 1."""
        return F.min(F.when((place <= F.col("_last")) & (place > F.col("_last") - F.col("_n")), F.col(value)))

    results = []
    for name, p in quantiles.items():
        exact = F.lit(p) * (F.col("_total") - 1) + 1
        low, high = at(F.floor(exact)), at(F.ceil(exact))
        results.append((low + (high - low) * F.max(exact - F.floor(exact))).alias(name))
    return placed.groupBy(*keys).agg(*results)
