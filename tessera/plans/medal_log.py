"""The medal log: an append-only table of medal counts, and checks over it.

The log has one row per snapshot: a rising id, the medal label, the count
and the insert time in whole seconds. Appends come from one writer at a
time; the next id is the largest stored id plus one.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from tessera.functions.time import is_recent
from tessera.operators.aggregates import last_by
from tessera.sources.files import read_table

LOG_SCHEMA = StructType([StructField("id", LongType()), StructField("medal_type", StringType()),
                         StructField("count", IntegerType()), StructField("created_at", TimestampType())])


def ensure_log_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Create the log table at ``location`` unless it exists; return it."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} "
              "(id BIGINT, medal_type STRING, count INT, created_at TIMESTAMP) "
              f"USING parquet LOCATION '{location}'")
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name)


def count_snapshot(spark: SparkSession, results: DataFrame, log_table: str, label: str,
                   now: datetime | None = None) -> DataFrame:
    """Count results whose medal equals ``label`` exactly and append the count to the log.

    Returns the appended row. The count is one distributed aggregation; only
    its single number and the largest id come back to the driver.
    """
    if label is None:
        raise ValueError("medal_type must not be NULL")
    count = results.where(F.col("medal") == label).count()
    last_id = spark.table(log_table).agg(F.max("id")).first()[0]
    new_id = (last_id or 0) + 1
    stamp = (now or datetime.now(timezone.utc)).replace(microsecond=0)
    row = spark.createDataFrame([(new_id, label, int(count), stamp)], LOG_SCHEMA)
    checked = row.select("id", F.when(F.col("medal_type").isNull(), F.raise_error("NULL medal_type"))
                         .otherwise(F.col("medal_type")).alias("medal_type"),
                         F.when(F.col("count").isNull(), F.raise_error("NULL count"))
                         .otherwise(F.col("count")).alias("count"), "created_at")
    checked.write.insertInto(log_table)
    spark.sql(f"REFRESH TABLE {log_table}")
    return spark.table(log_table).where(F.col("id") == new_id)


def log_freshness(log: DataFrame, now=None, max_age_seconds: int = 30) -> DataFrame:
    """One row: rows tied at the latest time, if that time is within ``max_age_seconds`` of now.

    0 for a stale or empty log. The latest time is a scalar subquery.
    """
    latest = log.select(F.max("created_at")).scalar()
    fresh = is_recent(latest, max_age_seconds, now)
    return log.agg(F.count_if((F.col("created_at") == latest) & fresh).alias("fresh_rows"))


def latest_medal_counts(log: DataFrame) -> DataFrame:
    """Per medal label, the row with the greatest created_at (ties to the greatest id)."""
    latest = last_by(log, ["medal_type"], ["created_at", "id"], ["count"])
    return latest.select("medal_type", "id", "count", "created_at")


def medal_log_gaps(log: DataFrame, max_gap_seconds: int = 180, bucket_seconds: int = 3600) -> DataFrame:
    """Consecutive distinct log times more than ``max_gap_seconds`` apart.

    Times are grouped into buckets of ``bucket_seconds``. Neighbours inside a
    bucket come from a window partitioned by bucket; neighbours across
    buckets from each bucket's first time and the previous bucket's last
    time, taken over one summary row per bucket. No task ever orders the
    whole log.
    """
    us = F.unix_micros(F.col("t"))
    times = (log.select(F.col("created_at").alias("t")).where(F.col("t").isNotNull()).distinct()
             .withColumn("bucket", F.floor(us / (bucket_seconds * 1_000_000))))
    within = (times.withColumn("prev", F.lag("t").over(Window.partitionBy("bucket").orderBy("t")))
              .where(F.col("prev").isNotNull()).select(F.col("prev").alias("gap_start"),
                                                       F.col("t").alias("gap_end")))
    bounds = times.groupBy("bucket").agg(F.min("t").alias("first"), F.max("t").alias("last"))
    across = (bounds.withColumn("prev", F.lag("last").over(Window.orderBy("bucket")))
              .where(F.col("prev").isNotNull())
              .select(F.col("prev").alias("gap_start"), F.col("first").alias("gap_end")))
    seconds = F.floor((F.unix_micros("gap_end") - F.unix_micros("gap_start")) / 1_000_000).cast("long")
    return (within.unionByName(across).withColumn("gap_seconds", seconds)
            .where(F.unix_micros("gap_end") - F.unix_micros("gap_start") > max_gap_seconds * 1_000_000))


# ---------------------------------------------------------------- jobs

def run_log_freshness(spark: SparkSession, tables_dir: str, now=None, max_age_seconds: int = 30) -> DataFrame:
    """Freshness of the medal log at ``now``, by default the current time."""
    return log_freshness(read_table(spark, tables_dir, "medal_log"), now, max_age_seconds)


def run_latest_medal_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_medal_counts(read_table(spark, tables_dir, "medal_log"))


def run_medal_log_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return medal_log_gaps(read_table(spark, tables_dir, "medal_log"))


# ---------------------------------------------------------------- reference SQL

LATEST_MEDAL_COUNTS_SQL = """
SELECT medal_type, id, count, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY medal_type ORDER BY created_at DESC, id DESC) AS rn
  FROM medal_log) WHERE rn = 1
"""

MEDAL_LOG_GAPS_SQL = """
WITH t AS (SELECT DISTINCT created_at AS t FROM medal_log),
p AS (SELECT lag(t) OVER (ORDER BY t) AS gap_start, t AS gap_end FROM t)
SELECT gap_start, gap_end, CAST(floor((epoch_us(gap_end) - epoch_us(gap_start)) / 1000000) AS BIGINT) AS gap_seconds
FROM p WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 180000000
"""

LOG_FRESHNESS_SQL = """
SELECT count(*) FILTER (WHERE created_at = (SELECT max(created_at) FROM medal_log)
                        AND (SELECT max(created_at) FROM medal_log) >= now() - INTERVAL 30 SECOND)
       AS fresh_rows FROM medal_log
"""
