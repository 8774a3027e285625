"""Intermediate tables in the cluster's shared folder, and running totals over skewed groups."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.reuse import stored
from tessera.session import new_work_dir


@contextmanager
def stored_meanwhile(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like :func:`tessera.operators.reuse.stored`, for a table that is only read inside the block and deleted after it."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def freed_shuffles(df: DataFrame) -> Iterator[None]:
    """Let Spark delete each job's shuffled data as soon as it ends, for steps whose results are all stored."""
    conf, name = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name)
    conf.set(name, "true")
    try:
        yield
    finally:
        conf.set(name, before)


def running(df: DataFrame, group: list[str], order: list[str], totals: dict[str, Column]) -> DataFrame:
    """Add running aggregates within each group, however large the group.

    ``totals`` maps a new column to an aggregate that can be built up from
    parts: a sum or an exclusive or. Rows are range-sorted into slices; a slice
    adds what earlier slices of its group came to, so a group with most of the
    rows is still spread over all tasks. ``order`` must tell rows of a group
    apart. The value of a row includes the row itself.
    """
    sliced = stored(df.repartitionByRange(*group, *order).withColumn("_slice", F.spark_partition_id()), "slices")
    by_slice = sliced.groupBy("_slice", *group).agg(*(how(F.col(of)).alias(name) for name, (how, of) in totals.items()))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = by_slice.select("_slice", *group, *(F.coalesce(how(F.col(name)).over(before), F.lit(0)).alias(f"_{name}")
                                                  for name, (how, _) in totals.items()))
    within = Window.partitionBy("_slice", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = sliced.select("*", *(how(F.col(of)).over(within).alias(name) for name, (how, of) in totals.items()))
    same = F.lit(True)
    for key in ("_slice", *group):
        same = same & local[key].eqNullSafe(carried[key])
    joined = local.join(carried, same, "left").select(*(local[c] for c in local.columns), *(carried[f"_{n}"] for n in totals))
    for name, (how, _) in totals.items():
        joined = joined.withColumn(name, F.col(name).bitwiseXOR(F.col(f"_{name}")) if how is F.bit_xor
                                   else F.col(name) + F.col(f"_{name}"))
    return joined.drop("_slice", *(f"_{n}" for n in totals))


def text_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(at, to - at)
            at = to
