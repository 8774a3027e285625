"""Chance that a result row wins a medal, learnt from athlete features and history.

Features of a result row: the athlete's height, weight and sex (from the
cleaned profile), the sport, whether it is a team sport, and the athlete's
record before that edition: results entered and medals won in earlier
years. The model is a regularised logistic regression (Spark ML).

Rows are split into training and held-out sets by a hash of the result and
athlete, so the split is stable across runs and machines. The model trains
on the training rows and scores every row.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.reuse import stored
from tessera.plans.athletes import enrich_results
from tessera.sources.files import read_table

NUMERIC_FEATURES = ["height", "weight", "is_female", "is_team", "past_results", "past_medals",
                    "past_medal_rate"]

# One row in this many is held out from training.
HOLDOUT_EVERY = 5


def won_medal(medal) -> F.Column:
    """A medal of any spelling: gold, silver or bronze after trimming, in any case.

    A missing medal is no medal, so the result is never NULL.
    """
    return F.coalesce(F.lower(F.trim(medal)).isin("gold", "silver", "bronze"), F.lit(False))


def athlete_history(results: DataFrame) -> DataFrame:
    """Per athlete and edition year: results and medals in all earlier years.

    Results are first summed per (athlete, year), so the running sums walk
    one row per year an athlete competed in, however many results they hold.
    """
    per_year = (results.where(F.col("athlete_id").isNotNull())
                .withColumn("year", F.substring("edition", 1, 4).try_cast("int"))
                .groupBy("athlete_id", "year")
                .agg(F.count(F.lit(1)).alias("n"), F.count_if(won_medal(F.col("medal"))).alias("m")))
    earlier = Window.partitionBy("athlete_id").orderBy("year").rangeBetween(Window.unboundedPreceding, -1)
    return per_year.select(
        "athlete_id", "year",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).cast("double").alias("past_results"),
        F.coalesce(F.sum("m").over(earlier), F.lit(0)).cast("double").alias("past_medals"))


def medal_features(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Enriched result rows with the model's label, features and split."""
    enriched = enrich_results(results, bio).withColumn(
        "year", F.substring("edition", 1, 4).try_cast("int"))
    history = athlete_history(results)
    holdout = F.abs(F.xxhash64("result_id", "athlete_id", "event")) % HOLDOUT_EVERY == 0
    return (enriched.join(history, ["athlete_id", "year"], "left")
            .select("result_id", "athlete_id", "edition", "sport", "event", "height", "weight",
                    (F.lower(F.col("sex")) == "female").cast("double").alias("is_female"),
                    (F.col("is_team_sport") == "True").cast("double").alias("is_team"),
                    F.coalesce("past_results", F.lit(0.0)).alias("past_results"),
                    F.coalesce("past_medals", F.lit(0.0)).alias("past_medals"),
                    won_medal(F.col("medal")).cast("double").alias("label"),
                    F.when(holdout, F.lit("test")).otherwise(F.lit("train")).alias("split"))
            .withColumn("past_medal_rate",
                        F.coalesce(F.try_divide("past_medals", "past_results"), F.lit(0.0))))


def medal_chance_model(results: DataFrame, bio: DataFrame, reg_param: float = 0.01,
                       max_iter: int = 50) -> DataFrame:
    """Train on the training rows; return every row with its medal probability.

    The features are written once; indexing, training and scoring read them.
    """
    rows = stored(medal_features(results, bio).na.fill(0.0, ["is_female", "is_team"]), "medal-features")
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="sport", outputCol="sport_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["sport_ix"], outputCols=["sport_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC_FEATURES + ["sport_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                           maxIter=max_iter),
    ])
    fitted = pipeline.fit(rows.where(F.col("split") == "train"))
    scored = fitted.transform(rows)
    return scored.select("result_id", "athlete_id", "edition", "sport", "event", "split", "label",
                         vector_to_array("probability")[1].alias("medal_probability"))


def run_medal_chance_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return medal_chance_model(read_table(spark, tables_dir, "athlete_event_results"),
                              read_table(spark, tables_dir, "athlete_bio"))
