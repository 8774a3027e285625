"""Dispatch units: how often each unit answers urgent calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.aggregates import top_k
from tessera.operators.quantiles import exact_quantiles
from tessera.operators.reuse import cached
from tessera.session import new_work_dir
from tessera.sources.files import read_table


def busy_units(calls: DataFrame, below: int = 3, more_than: int = 2) -> DataFrame:
    """Units with more than ``more_than`` rows of final priority below ``below``.

    NULL priority is not below the limit; a NULL unit is its own group.
    """
    return (calls.where(F.col("final_priority") < below).groupBy("unit_id").count()
            .where(F.col("count") > more_than))


def unit_priority_counts(calls: DataFrame) -> DataFrame:
    """Rows per (unit, final priority); NULL is a value of either."""
    return calls.groupBy("unit_id", "final_priority").agg(F.count(F.lit(1)).alias("rows"))


def top_busy_units(calls: DataFrame, below: int = 3, k: int = 10) -> DataFrame:
    """The ``k`` units with most rows of priority below ``below``; ties to the smaller id."""
    counts = (calls.where((F.col("final_priority") < below) & F.col("unit_id").isNotNull())
              .groupBy("unit_id").count())
    return top_k(counts, [F.col("count").desc(), F.col("unit_id").asc()], k)


def unit_priority_report(calls: DataFrame, out_dir: str, below: int = 3, more_than: int = 2,
                         partitions: int | None = None) -> DataFrame:
    """Busy units and the priority mix of each, from one pass over the calls.

    Rows per (unit, final priority) are counted once and kept for two
    writes: ``out_dir/busy_units`` (as ``busy_units``: units with more than
    ``more_than`` rows of priority below ``below``, summed from the kept
    counts) and ``out_dir/busy_unit_mix`` (the kept counts of those units,
    with their urgent count). Then the counts are freed. The kept table has
    one row per unit and priority, whatever the number of calls. With
    ``partitions`` the calls are first spread round-robin over that many
    partitions. Returns the mix as written; a NULL unit or priority is a
    value of its own.
    """
    if partitions:
        calls = calls.repartition(partitions)
    spark = calls.sparkSession
    with cached(unit_priority_counts(calls)) as mix:
        busy = (mix.where(F.col("final_priority") < below).groupBy("unit_id")
                .agg(F.sum("rows").alias("count")).where(F.col("count") > more_than))
        busy.write.mode("overwrite").parquet(f"{out_dir}/busy_units")
        busy = spark.read.parquet(f"{out_dir}/busy_units").withColumnRenamed("unit_id", "busy_unit")
        report = (mix.join(busy, mix["unit_id"].eqNullSafe(busy["busy_unit"]))
                  .select("unit_id", "final_priority", "rows", F.col("count").alias("urgent_calls")))
        report.write.mode("overwrite").parquet(f"{out_dir}/busy_unit_mix")
    return spark.read.parquet(f"{out_dir}/busy_unit_mix")


def call_response_times(calls: DataFrame) -> DataFrame:
    """How long calls wait for their first unit, per battalion and call type.

    A call is all rows that share number, battalion and type. It waits from the
    first time it was received to the first time a unit was dispatched, in
    seconds. Calls without a dispatch count as ``never_dispatched`` and have no
    wait. Median and 90th percentile are exact.
    """
    groups = ["battalion", "call_type"]
    spark, work = calls.sparkSession, new_work_dir(calls.sparkSession, "call-waits")
    wait = F.unix_micros(F.min("dispatched_at")) - F.unix_micros(F.min("received_at"))
    calls.groupBy("call_number", *groups).agg(wait.alias("wait")).write.parquet(work)
    waits = spark.read.parquet(work)
    totals = waits.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col("wait").isNull()).alias("never_dispatched"),
        (F.try_divide(F.sum(F.col("wait").cast("decimal(20,0)")).cast("double"), F.count("wait")) / 1_000_000).alias("avg_wait"))
    ranks = exact_quantiles(waits, groups, "wait", {"median_wait": 0.5, "p90_wait": 0.9})
    same = [totals[g].eqNullSafe(ranks[g]) for g in groups]
    return totals.join(ranks, same, "left").select(
        *[totals[g] for g in groups], "calls", "never_dispatched", "avg_wait",
        *((F.col(c) / 1_000_000).alias(c) for c in ("median_wait", "p90_wait")))


def run_call_response_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return call_response_times(read_table(spark, tables_dir, "unit_calls"))


def run_busy_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return busy_units(read_table(spark, tables_dir, "unit_calls"))


def run_unit_priority_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unit_priority_counts(read_table(spark, tables_dir, "unit_calls"))


def run_top_busy_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_busy_units(read_table(spark, tables_dir, "unit_calls"))


def run_unit_priority_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unit_priority_report(read_table(spark, tables_dir, "unit_calls"), new_work_dir(spark, "unit_report"))


BUSY_UNITS_SQL = """
SELECT unit_id, count(*) AS count FROM unit_calls WHERE final_priority < 3
GROUP BY unit_id HAVING count(*) > 2
"""

UNIT_PRIORITY_COUNTS_SQL = """
SELECT unit_id, final_priority, count(*) AS rows FROM unit_calls GROUP BY unit_id, final_priority
"""

TOP_BUSY_UNITS_SQL = """
SELECT unit_id, count(*) AS count FROM unit_calls WHERE final_priority < 3 AND unit_id IS NOT NULL
GROUP BY unit_id ORDER BY count DESC, unit_id LIMIT 10
"""

UNIT_PRIORITY_REPORT_SQL = """
WITH mix AS (SELECT unit_id, final_priority, count(*) AS rows FROM unit_calls GROUP BY unit_id, final_priority),
busy AS (SELECT unit_id, count(*) AS count FROM unit_calls WHERE final_priority < 3
         GROUP BY unit_id HAVING count(*) > 2)
SELECT mix.unit_id, mix.final_priority, mix.rows, busy.count AS urgent_calls
FROM mix JOIN busy ON mix.unit_id IS NOT DISTINCT FROM busy.unit_id
"""

CALL_RESPONSE_TIMES_SQL = """
WITH c AS (SELECT battalion, call_type, epoch_us(min(dispatched_at)) - epoch_us(min(received_at)) AS us, us / 1000000 AS wait
           FROM unit_calls GROUP BY call_number, battalion, call_type)
SELECT battalion, call_type, count(*) AS calls, count(*) FILTER (WHERE wait IS NULL) AS never_dispatched,
       CAST(sum(us) AS DOUBLE) / count(us) / 1000000 AS avg_wait, quantile_cont(wait, 0.5) AS median_wait, quantile_cont(wait, 0.9) AS p90_wait
FROM c GROUP BY battalion, call_type
"""
