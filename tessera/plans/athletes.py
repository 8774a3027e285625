"""Athlete results: medal labels, medal tables, enrichment and profile checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import MEDALS, medal_label
from tessera.operators.cleaning import athlete_bio_rejections, clean_athlete_bio, clean_measures
from tessera.operators.reuse import stored
from tessera.session import new_work_dir
from tessera.sources.files import parquet_overwrite, read_table

RESULT_COLUMNS = ["edition", "edition_id", "country_noc", "sport", "event", "result_id",
                  "athlete", "athlete_id", "pos", "medal", "is_team_sport"]


def normalize_medals(results: DataFrame) -> DataFrame:
    """Every result row with ``medal_type``: the medal, or 'No medal' when missing."""
    return results.withColumn("medal_type", medal_label(F.col("medal")))


def enrich_results(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Result rows joined to clean profiles: sex, height, weight and the athlete's country.

    An inner join: results without a clean profile drop out, and an athlete
    with two clean profile rows doubles their results.
    """
    profiles = clean_athlete_bio(bio).select(
        "athlete_id", "sex", "height", "weight", F.col("country_noc").alias("athlete_country_noc"))
    return results.join(profiles, "athlete_id").select(
        *RESULT_COLUMNS, "sex", "height", "weight", "athlete_country_noc")


def _medal_counts(results: DataFrame, key: str) -> DataFrame:
    medal = F.col("medal")
    counts = [F.count_if(medal == m).alias(m.lower()) for m in MEDALS]
    return (results.where(medal.isin(*MEDALS)).groupBy(key).agg(*counts)
            .withColumn("total", F.col("gold") + F.col("silver") + F.col("bronze")))


def medal_table_by_country(results: DataFrame) -> DataFrame:
    """Gold, silver and bronze rows per team country code (as stored; NULL is a group)."""
    return _medal_counts(results, "country_noc")


def athlete_medal_tally(results: DataFrame) -> DataFrame:
    """Gold, silver and bronze rows per athlete."""
    return _medal_counts(results.where(F.col("athlete_id").isNotNull()), "athlete_id")


def medal_share_by_edition(results: DataFrame) -> DataFrame:
    """Per edition: result rows, rows that won a gold, silver or bronze, and that share in percent."""
    medalled = F.count_if(F.col("medal").isin(*MEDALS)).alias("medal_rows")
    return (results.groupBy("edition").agg(F.count(F.lit(1)).alias("result_rows"), medalled)
            .withColumn("medal_share", F.round(F.col("medal_rows") * 100.0 / F.col("result_rows"), 2)))


def duplicate_athlete_bios(bio: DataFrame) -> DataFrame:
    """Athletes that keep more than one profile row after cleaning."""
    return (clean_athlete_bio(bio).groupBy("athlete_id").agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def results_without_bio(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Result rows whose athlete_id is set but has no profile row at all."""
    return (results.where(F.col("athlete_id").isNotNull())
            .join(bio.select("athlete_id"), "athlete_id", "left_anti")
            .select(*RESULT_COLUMNS))


def games_year(edition: Column) -> Column:
    """The four-digit number that an edition begins with, else NULL."""
    return F.regexp_extract(edition, r"^([0-9]{4})(?![0-9])", 1).try_cast("int")


def athlete_careers(results: DataFrame, bio: DataFrame) -> DataFrame:
    """First and last year, number of Games, longest break and age at debut of each athlete.

    Each athlete's distinct years are kept as one sorted set, in which the longest
    break is the greatest step. The birth year is the last run of exactly four
    digits in ``born``, of several profiles the smallest; without any the age is
    NULL. Repeated rows change nothing.
    """
    careers = (results.select("athlete_id", "edition", games_year(F.col("edition")).alias("year"))
               .where("athlete_id IS NOT NULL AND year IS NOT NULL").groupBy("athlete_id")
               .agg(F.array_sort(F.collect_set("year")).alias("years"), F.count_distinct("edition").alias("games")))
    born = F.try_element_at(F.regexp_extract_all("born", F.lit("(?<![0-9])[0-9]{4}(?![0-9])"), F.lit(0)), F.lit(-1)).cast("int")
    births = bio.groupBy("athlete_id").agg(F.min(born).alias("birth"))
    steps = F.zip_with(F.expr("slice(years, 2, size(years))"), F.expr("slice(years, 1, size(years) - 1)"), lambda a, b: a - b)
    first = F.element_at("years", 1)
    return careers.join(births, "athlete_id", "left").select(
        "athlete_id", first.alias("first_year"), F.element_at("years", -1).alias("last_year"), "games",
        F.coalesce(F.array_max(steps), F.lit(0)).alias("longest_break"), (first - F.col("birth")).alias("debut_age"))


def _earlier(rows: DataFrame, keys: list[str], totals: dict[str, Column]) -> DataFrame:
    """Per group and year, what all smaller years of the group came to; NULL for its rows without a year.

    Rows are counted per year first, so a window holds one row per year of a
    group, however many results it has. Those without a year come last, so no
    year counts them.
    """
    by_year = rows.dropna(subset=keys).groupBy(*keys, "year").agg(*(t.alias(name) for name, t in totals.items()))
    before = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("year")).rowsBetween(Window.unboundedPreceding, -1)
    sums = (F.coalesce(F.sum(name).over(before), F.lit(0)) for name in totals)
    return by_year.select(*keys, "year", *(F.when(F.col("year").isNotNull(), c).alias(name) for name, c in zip(totals, sums)))


def result_features(results: DataFrame, bio: DataFrame, path: str) -> DataFrame:
    """Write a training table: every distinct result with what was known before its Games.

    Adds the athlete's earlier results and medals, and the earlier medals of the
    team's country in the sport. Only smaller years count, never the same Games, so
    no row looks ahead. Counts are NULL where the row has no year or no value to
    match by. Height and weight are means over the athlete's clean profiles.

    The distinct results are stored once for all counts. Measures are added to the
    athlete's years, not to the results, which saves moving the full rows again.
    """
    rows = stored(results.select(*RESULT_COLUMNS).distinct(), "results").withColumn("year", games_year(F.col("edition")))
    medals = F.count_if(F.col("medal").isin(*MEDALS))
    of_athlete = _earlier(rows, ["athlete_id"], {"athlete_starts": F.count(F.lit(1)), "athlete_medals": medals})
    of_country = _earlier(rows, ["country_noc", "sport"], {"country_medals": medals})
    body = clean_athlete_bio(bio).groupBy("athlete_id").agg(F.avg("height").alias("height"), F.avg("weight").alias("weight"))
    athletes = of_athlete.join(body, "athlete_id", "left").withColumnsRenamed({"athlete_id": "known_id", "year": "known_year"})
    # Athletes have measures in results without a year, too.
    same = (F.col("athlete_id") == F.col("known_id")) & F.col("year").eqNullSafe(F.col("known_year"))
    features = (rows.join(of_country, ["country_noc", "sport", "year"], "left").join(athletes, same, "left")
                .select(*RESULT_COLUMNS, "athlete_starts", "athlete_medals", "country_medals", "height", "weight"))
    parquet_overwrite(features, path)
    return results.sparkSession.read.parquet(path)


def approx_athletes_per_sport(results: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct athletes per sport (0 when no row names an athlete)."""
    return results.groupBy("sport").agg(F.approx_count_distinct("athlete_id", rsd).alias("athletes"))


def approx_sport_measure_quantiles(results: DataFrame, bio: DataFrame,
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate median height and weight per sport over enriched result rows."""
    enriched = enrich_results(results, bio)
    return enriched.groupBy("sport").agg(
        F.percentile_approx("height", 0.5, accuracy).alias("median_height"),
        F.percentile_approx("weight", 0.5, accuracy).alias("median_weight"))


def bio_quarantine(bio: DataFrame) -> DataFrame:
    """Distinct profile rows that cleaning rejects, with the first rule each fails."""
    return athlete_bio_rejections(bio.distinct())


def split_bio(bio: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write clean profiles and rejected ones to two tables beside each other; repeats are removed once for both."""
    profiles = stored(bio.distinct(), "profiles")
    parquet_overwrite(clean_measures(profiles), clean_path)
    parquet_overwrite(athlete_bio_rejections(profiles), quarantine_path)


# ---------------------------------------------------------------- jobs

def _results(spark, d):
    return read_table(spark, d, "athlete_event_results")


def _bio(spark, d):
    return read_table(spark, d, "athlete_bio")


def run_normalize_medals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_medals(_results(spark, tables_dir))


def run_enrich_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich_results(_results(spark, tables_dir), _bio(spark, tables_dir))


def run_medal_table_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return medal_table_by_country(_results(spark, tables_dir))


def run_athlete_medal_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    return athlete_medal_tally(_results(spark, tables_dir))


def run_medal_share_by_edition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return medal_share_by_edition(_results(spark, tables_dir))


def run_athlete_careers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return athlete_careers(_results(spark, tables_dir), _bio(spark, tables_dir))


def run_result_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return result_features(_results(spark, tables_dir), _bio(spark, tables_dir), new_work_dir(spark, "result_features"))


def run_duplicate_athlete_bios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_athlete_bios(_bio(spark, tables_dir))


def run_results_without_bio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results_without_bio(_results(spark, tables_dir), _bio(spark, tables_dir))


def run_approx_athletes_per_sport(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_athletes_per_sport(_results(spark, tables_dir))


def run_approx_sport_measure_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_sport_measure_quantiles(_results(spark, tables_dir), _bio(spark, tables_dir))


def run_clean_athlete_bio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_athlete_bio(_bio(spark, tables_dir))


def run_bio_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean and quarantined profile tables, return the quarantine."""
    work = new_work_dir(spark, "bio_quarantine")
    split_bio(_bio(spark, tables_dir), f"{work}/clean", f"{work}/quarantine")
    return spark.read.parquet(f"{work}/quarantine")


# ---------------------------------------------------------------- reference SQL

# Cleaning of the profile table, as SQL: repeats removed over all columns,
# blank measures dropped, commas in weight made dots, both parsed, NaN and
# implausible values dropped.
CLEAN_BIO_CTE = """
d AS (SELECT DISTINCT * FROM athlete_bio),
m AS (SELECT *, TRY_CAST(height AS DOUBLE) AS h, TRY_CAST(replace(weight, ',', '.') AS DOUBLE) AS w,
             (height IS NULL OR trim(height) = '' OR weight IS NULL OR trim(weight) = '') AS blank
      FROM d),
r AS (SELECT *, CASE WHEN blank THEN 'blank'
                     WHEN h IS NULL OR w IS NULL OR isnan(h) OR isnan(w) THEN 'unparseable'
                     WHEN NOT (h BETWEEN 100 AND 250) OR NOT (w BETWEEN 25 AND 250) THEN 'out_of_range'
                END AS reason FROM m),
clean_bio AS (SELECT athlete_id, name, sex, born, h AS height, w AS weight, country, country_noc,
                     description, special_notes FROM r WHERE reason IS NULL)
"""

NORMALIZE_MEDALS_SQL = """
SELECT *, CASE WHEN medal IS NULL OR trim(medal) = '' OR lower(trim(medal)) = 'nan' THEN 'No medal'
               ELSE medal END AS medal_type FROM athlete_event_results
"""

CLEAN_ATHLETE_BIO_SQL = "WITH " + CLEAN_BIO_CTE + "SELECT * FROM clean_bio"

BIO_QUARANTINE_SQL = "WITH " + CLEAN_BIO_CTE + """
SELECT athlete_id, height, weight, reason FROM r WHERE reason IS NOT NULL
"""

ENRICH_RESULTS_SQL = "WITH " + CLEAN_BIO_CTE + """
SELECT e.*, b.sex, b.height, b.weight, b.country_noc AS athlete_country_noc
FROM athlete_event_results e JOIN clean_bio b ON e.athlete_id = b.athlete_id
"""

DUPLICATE_ATHLETE_BIOS_SQL = "WITH " + CLEAN_BIO_CTE + """
SELECT athlete_id, count(*) AS rows FROM clean_bio GROUP BY athlete_id HAVING count(*) > 1
"""

MEDAL_TABLE_BY_COUNTRY_SQL = """
SELECT country_noc, count(*) FILTER (WHERE medal = 'Gold') AS gold,
       count(*) FILTER (WHERE medal = 'Silver') AS silver,
       count(*) FILTER (WHERE medal = 'Bronze') AS bronze, count(*) AS total
FROM athlete_event_results WHERE medal IN ('Gold', 'Silver', 'Bronze') GROUP BY country_noc
"""

ATHLETE_MEDAL_TALLY_SQL = """
SELECT athlete_id, count(*) FILTER (WHERE medal = 'Gold') AS gold,
       count(*) FILTER (WHERE medal = 'Silver') AS silver,
       count(*) FILTER (WHERE medal = 'Bronze') AS bronze, count(*) AS total
FROM athlete_event_results WHERE medal IN ('Gold', 'Silver', 'Bronze') AND athlete_id IS NOT NULL
GROUP BY athlete_id
"""

MEDAL_SHARE_BY_EDITION_SQL = """
SELECT edition, count(*) AS result_rows, count(*) FILTER (WHERE medal IN ('Gold', 'Silver', 'Bronze')) AS medal_rows,
       round(count(*) FILTER (WHERE medal IN ('Gold', 'Silver', 'Bronze')) * 100.0 / count(*), 2) AS medal_share
FROM athlete_event_results GROUP BY edition
"""

_YEAR = "TRY_CAST(regexp_extract({}, '^([0-9]{{4}})([^0-9]|$)', 1) AS INTEGER)"

ATHLETE_CAREERS_SQL = """
WITH r AS (SELECT DISTINCT athlete_id, edition, """ + _YEAR.format("edition") + """ AS year FROM athlete_event_results),
y AS (SELECT DISTINCT athlete_id, year FROM r WHERE athlete_id IS NOT NULL AND year IS NOT NULL),
g AS (SELECT *, year - lag(year) OVER (PARTITION BY athlete_id ORDER BY year) AS step FROM y),
b AS (SELECT athlete_id, min(CAST(regexp_extract_all('_' || regexp_replace(born, '[^0-9]', '__', 'g') || '_', '_([0-9]{4})_', 1)[-1] AS INTEGER))
             AS birth FROM athlete_bio GROUP BY 1),
n AS (SELECT athlete_id, count(DISTINCT edition) AS games FROM r WHERE year IS NOT NULL GROUP BY 1)
SELECT g.athlete_id, min(year) AS first_year, max(year) AS last_year, any_value(games) AS games,
       coalesce(max(step), 0) AS longest_break, min(year) - any_value(birth) AS debut_age
FROM g JOIN n USING (athlete_id) LEFT JOIN b USING (athlete_id) GROUP BY g.athlete_id
"""

RESULT_FEATURES_SQL = "WITH " + CLEAN_BIO_CTE + """,
e AS (SELECT *, """ + _YEAR.format("edition") + """ AS year, coalesce(medal IN ('Gold', 'Silver', 'Bronze'), false) AS won
      FROM (SELECT DISTINCT * FROM athlete_event_results)),
a AS (SELECT x.athlete_id, x.year, count(h.year) AS starts, count(h.year) FILTER (WHERE h.won) AS medals
      FROM (SELECT DISTINCT athlete_id, year FROM e WHERE athlete_id IS NOT NULL AND year IS NOT NULL) x
      LEFT JOIN e h ON h.athlete_id = x.athlete_id AND h.year < x.year GROUP BY 1, 2),
c AS (SELECT x.country_noc, x.sport, x.year, count(h.year) AS medals
      FROM (SELECT DISTINCT country_noc, sport, year FROM e WHERE country_noc IS NOT NULL AND sport IS NOT NULL AND year IS NOT NULL) x
      LEFT JOIN e h ON h.country_noc = x.country_noc AND h.sport = x.sport AND h.year < x.year AND h.won GROUP BY 1, 2, 3),
b AS (SELECT athlete_id, avg(height) AS height, avg(weight) AS weight FROM clean_bio GROUP BY 1)
SELECT e.* EXCLUDE (year, won), a.starts AS athlete_starts, a.medals AS athlete_medals, c.medals AS country_medals, b.height, b.weight
FROM e LEFT JOIN a ON a.athlete_id = e.athlete_id AND a.year = e.year
       LEFT JOIN c ON c.country_noc = e.country_noc AND c.sport = e.sport AND c.year = e.year
       LEFT JOIN b ON b.athlete_id = e.athlete_id
"""

RESULTS_WITHOUT_BIO_SQL = """
SELECT * FROM athlete_event_results e WHERE athlete_id IS NOT NULL
AND NOT EXISTS (SELECT 1 FROM athlete_bio b WHERE b.athlete_id = e.athlete_id)
"""

# Exact counterparts of the two estimates, for checking their error.
EXACT_ATHLETES_PER_SPORT_SQL = """
SELECT sport, count(DISTINCT athlete_id) AS athletes FROM athlete_event_results GROUP BY sport
"""

SPORT_MEASURES_SQL = "WITH " + CLEAN_BIO_CTE + """
SELECT e.sport, b.height, b.weight FROM athlete_event_results e JOIN clean_bio b ON e.athlete_id = b.athlete_id
"""
