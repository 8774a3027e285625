"""Ratings of athletes from their placings, a good place in a strong field counting more."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.quantiles import ranked_values
from tessera.session import new_work_dir
from tessera.sources.files import read_table

FIELD = ["edition", "sport", "event"]
ATHLETE = ["athlete_id", "sport"]

# Rating of an average athlete, and the spread between winning and losing against equals.
AVERAGE = 1000.0
SPREAD = 1000.0


def athlete_ratings(results: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Starts and rating of every athlete per sport.

    A start is a distinct result row with an athlete and a place (``3``, or ``=3``
    when shared), and a field is all starts of one event. A start's performance is
    the field's mean rating, plus ``SPREAD`` times the share of the others that it
    beat (equal places count half) less a half. A rating is the mean of an athlete's
    performances and one extra value of ``AVERAGE``. Fields of one start say nothing
    and are left out, as are rows without an edition, sport or event.

    Ratings depend on each other through the fields: they solve a symmetric, positive
    definite system with one equation per athlete and sport. It is solved by conjugate
    gradients, each step two joins and two sums over all entries, written to the shared
    folder. No rating is further off than the largest residual, so steps end when
    that is within ``tolerance``.
    """
    spark = results.sparkSession
    work = new_work_dir(spark, "ratings")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    placed = results.where(F.col("athlete_id").isNotNull() & F.col("pos").rlike(r"\A=?[0-9]+\z")).distinct()
    starts = kept(placed.select("athlete_id", *FIELD, F.ltrim(F.col("pos"), F.lit("=")).cast("decimal(38,0)").alias("place")), "starts")
    places = kept(ranked_values(starts, FIELD, "place").where("_total > 1"), "places")
    fields = kept(places.groupBy(*FIELD).agg(F.max("_total").alias("size")).withColumn("field", F.monotonically_increasing_id()), "fields")

    beaten = (F.col("_total") - F.col("_last") + (F.col("_n") - 1) / 2) / (F.col("_total") - 1)
    entries = kept(starts.join(places, [*FIELD, "place"]).join(fields, FIELD).groupBy(*ATHLETE, "field", "size").agg(
        F.count(F.lit(1)).alias("times"), F.sum(SPREAD * (beaten - 0.5)).alias("gain")), "entries")

    # Unknown is the offset from AVERAGE; "rest" is the residual and "step" the search direction.
    state = kept(entries.groupBy(*ATHLETE).agg(
        F.sum("times").alias("starts"), F.sum("gain").alias("rest"),
        (F.sum("times") + 1 - F.sum(F.col("times") * F.col("times") / F.col("size"))).alias("diagonal"),
    ).select("*", F.lit(0.0).alias("offset"), (F.col("rest") / F.col("diagonal")).alias("step")), "start")
    size = [F.sum(F.col("rest") * F.col("rest") / F.col("diagonal")).alias("energy"), F.max(F.abs("rest")).alias("worst")]
    now = state.agg(*size).first()
    round_ = 0
    while now.worst is not None and now.worst > tolerance:
        means = entries.join(state, ATHLETE).groupBy("field").agg(F.sum(F.col("times") * F.col("step") / F.col("size")).alias("mean"))
        shared = entries.join(means, "field").groupBy(*ATHLETE).agg(F.sum(F.col("times") * F.col("mean")).alias("shared"))
        pulled = kept(state.join(shared, ATHLETE).withColumn("pull", (F.col("starts") + 1) * F.col("step") - F.col("shared"))
                      .drop("shared"), f"step-{round_}")
        length = now.energy / pulled.agg(F.sum(F.col("step") * F.col("pull"))).first()[0]
        moved = pulled.withColumns({"offset": F.col("offset") + length * F.col("step"), "rest": F.col("rest") - length * F.col("pull")})
        before, now = now, moved.agg(*size).first()
        state = moved.withColumn("step", F.col("rest") / F.col("diagonal") + now.energy / before.energy * F.col("step")).drop("pull")
        round_ += 1
    return state.select(*ATHLETE, "starts", (AVERAGE + F.col("offset")).alias("rating"))


def run_athlete_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return athlete_ratings(read_table(spark, tables_dir, "athlete_event_results"))
