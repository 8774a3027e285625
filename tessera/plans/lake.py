"""The athlete lake: landed CSV files to bronze, silver and gold Parquet tables.

Each layer is a Spark job that reads only the written tables of the layer
before it and overwrites its own, so a rerun replaces a layer instead of
adding to it, and a failed run can restart from the last written layer.

- bronze: the landed file, unchanged, as Parquet.
- silver: every text column scrubbed to a small character set (NULL becomes
  the text 'None'), then repeated rows removed.
- gold: average weight and height of result rows per sport, medal, sex and
  the athlete's country, over athletes with plausible measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tessera.functions.time import now_literal
from tessera.operators.cleaning import clean_measures, scrub_strings
from tessera.session import new_work_dir
from tessera.sources.files import csv_scan_declared, parquet_overwrite

def _schema(fields: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, kind) for name, kind in fields])


# Table definitions of the two bronze tables.
ATHLETE_BIO_SCHEMA = _schema([
    ("athlete_id", LongType()), ("name", StringType()), ("sex", StringType()), ("born", StringType()),
    ("height", StringType()), ("weight", StringType()), ("country", StringType()),
    ("country_noc", StringType()), ("description", StringType()), ("special_notes", StringType())])
EVENT_RESULTS_SCHEMA = _schema([
    ("edition", StringType()), ("edition_id", IntegerType()), ("country_noc", StringType()),
    ("sport", StringType()), ("event", StringType()), ("result_id", LongType()),
    ("athlete", StringType()), ("athlete_id", LongType()), ("pos", StringType()),
    ("medal", StringType()), ("is_team_sport", StringType())])

LAKE_TABLES = {"athlete_bio": ATHLETE_BIO_SCHEMA, "athlete_event_results": EVENT_RESULTS_SCHEMA}


def to_bronze(spark: SparkSession, landed_path: str, bronze_path: str,
              declared: StructType | None = None) -> DataFrame:
    """Convert a landed CSV file (header, inferred types) to a bronze Parquet table."""
    parquet_overwrite(csv_scan_declared(spark, landed_path, declared), bronze_path)
    return spark.read.parquet(bronze_path)


def silver(bronze: DataFrame) -> DataFrame:
    """Scrub every string column, then keep one row per distinct scrubbed row."""
    return scrub_strings(bronze).distinct()


def to_silver(spark: SparkSession, bronze_path: str, silver_path: str) -> DataFrame:
    parquet_overwrite(silver(spark.read.parquet(bronze_path)), silver_path)
    return spark.read.parquet(silver_path)


def gold_athlete_stats(silver_bio: DataFrame, silver_results: DataFrame, now=None) -> DataFrame:
    """Average weight and height per sport, medal, sex and the athlete's country.

    Profiles are narrowed to five columns and de-duplicated over those, then
    their measures are cleaned. Medal labels stay as silver wrote them.
    """
    bio = clean_measures(
        silver_bio.select("athlete_id", "sex", "country_noc", "height", "weight").distinct())
    joined = silver_results.select("athlete_id", "sport", "medal").join(bio, "athlete_id")
    return (joined.groupBy("sport", "medal", "sex", "country_noc")
            .agg(F.avg("weight").alias("avg_weight"), F.avg("height").alias("avg_height"))
            .withColumn("timestamp", now_literal(now)))


def to_gold(spark: SparkSession, silver_bio_path: str, silver_results_path: str, gold_path: str,
            now=None) -> DataFrame:
    stats = gold_athlete_stats(spark.read.parquet(silver_bio_path),
                               spark.read.parquet(silver_results_path), now)
    parquet_overwrite(stats, gold_path)
    return spark.read.parquet(gold_path)


def refresh_lake(spark: SparkSession, landing_dir: str, lake_root: str, now=None) -> DataFrame:
    """Run every layer: ``{landing_dir}/<table>.csv`` to ``{lake_root}/{bronze,silver,gold}``.

    Returns the gold table as written.
    """
    root = lake_root.rstrip("/")
    for table, schema in LAKE_TABLES.items():
        to_bronze(spark, f"{landing_dir.rstrip('/')}/{table}.csv", f"{root}/bronze/{table}", schema)
        to_silver(spark, f"{root}/bronze/{table}", f"{root}/silver/{table}")
    return to_gold(spark, f"{root}/silver/athlete_bio", f"{root}/silver/athlete_event_results",
                   f"{root}/gold/athlete_stats", now)


def run_silver_athlete_bio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver profiles from the bronze profile table in ``tables_dir``."""
    return to_silver(spark, f"{tables_dir.rstrip('/')}/athlete_bio.parquet",
                     new_work_dir(spark, "silver_athlete_bio"))


def run_silver_event_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_silver(spark, f"{tables_dir.rstrip('/')}/athlete_event_results.parquet",
                     new_work_dir(spark, "silver_event_results"))


def run_gold_athlete_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver and gold layers from the bronze tables in ``tables_dir``."""
    root = new_work_dir(spark, "lake")
    for table in LAKE_TABLES:
        to_silver(spark, f"{tables_dir.rstrip('/')}/{table}.parquet", f"{root}/silver/{table}")
    return to_gold(spark, f"{root}/silver/athlete_bio", f"{root}/silver/athlete_event_results",
                   f"{root}/gold/athlete_stats")


# ---------------------------------------------------------------- reference SQL

_SCRUB = "regexp_replace(coalesce({c}, 'None'), '[^A-Za-z0-9,.\\\\\"'']', '', 'g')"


def _scrubbed(cols: list[str], text_cols: set[str]) -> str:
    return ", ".join((_SCRUB.format(c=c) + f" AS {c}") if c in text_cols else c for c in cols)


_BIO_COLS = [f.name for f in ATHLETE_BIO_SCHEMA.fields]
_RES_COLS = [f.name for f in EVENT_RESULTS_SCHEMA.fields]
_BIO_TEXT = {f.name for f in ATHLETE_BIO_SCHEMA.fields if f.dataType.typeName() == "string"}
_RES_TEXT = {f.name for f in EVENT_RESULTS_SCHEMA.fields if f.dataType.typeName() == "string"}

SILVER_ATHLETE_BIO_SQL = f"SELECT DISTINCT {_scrubbed(_BIO_COLS, _BIO_TEXT)} FROM athlete_bio"
SILVER_EVENT_RESULTS_SQL = f"SELECT DISTINCT {_scrubbed(_RES_COLS, _RES_TEXT)} FROM athlete_event_results"
BRONZE_ATHLETE_BIO_SQL = "SELECT * FROM athlete_bio"
BRONZE_EVENT_RESULTS_SQL = "SELECT * FROM athlete_event_results"

# Gold without its run-time column, for tests that fix nothing about the clock.
GOLD_ATHLETE_STATS_SQL = f"""
WITH sb AS ({SILVER_ATHLETE_BIO_SQL}), sr AS ({SILVER_EVENT_RESULTS_SQL}),
b5 AS (SELECT DISTINCT athlete_id, sex, country_noc, height, weight FROM sb),
m AS (SELECT *, TRY_CAST(height AS DOUBLE) AS h, TRY_CAST(replace(weight, ',', '.') AS DOUBLE) AS w
      FROM b5 WHERE NOT (height IS NULL OR trim(height) = '' OR weight IS NULL OR trim(weight) = '')),
c AS (SELECT * FROM m WHERE h IS NOT NULL AND w IS NOT NULL AND NOT isnan(h) AND NOT isnan(w)
      AND h BETWEEN 100 AND 250 AND w BETWEEN 25 AND 250)
SELECT sr.sport, sr.medal, c.sex, c.country_noc, avg(c.w) AS avg_weight, avg(c.h) AS avg_height
FROM sr JOIN c ON sr.athlete_id = c.athlete_id GROUP BY 1, 2, 3, 4
"""
