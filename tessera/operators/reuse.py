"""Keeping a computed table for several actions."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from tessera.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table of any size to the shared folder and read it back.

    The result no longer depends on how it was made, so a lost executor
    costs a re-read and later jobs do not repeat the work.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep ``df`` for the actions run inside the block, then free it.

    The first action computes and stores the partitions; later actions read
    them instead of scanning and shuffling again. Partitions that do not fit
    in memory go to local disk, and a partition lost with its executor is
    recomputed from its lineage. Meant for aggregates, whose size is bounded
    by their keys rather than by the input.
    """
    kept = df.persist(level)
    try:
        yield kept
    finally:
        kept.unpersist()
