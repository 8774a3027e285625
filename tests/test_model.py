"""The medal chance model, judged on held-out rows.

On rows built here with a planted signal (taller athletes win more often)
the model must rank held-out winners well above chance. On the given
tables, where medals carry no measurable signal, its held-out predictions
must be no worse calibrated than always predicting the base rate. Every
enriched result row is scored exactly once, with a probability.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tessera.plans import model
from tessera.plans.athletes import ENRICH_RESULTS_SQL
from tests.oracle import data_dir, duck_rows


def _auc(scored):
    return BinaryClassificationEvaluator(rawPredictionCol="medal_probability", labelCol="label",
                                         metricName="areaUnderROC").evaluate(scored)


def _log_loss(scored, p):
    clipped = F.least(F.greatest(p, F.lit(1e-12)), F.lit(1 - 1e-12))
    loss = -(F.col("label") * F.log(clipped) + (1 - F.col("label")) * F.log(1 - clipped))
    return scored.agg(F.avg(loss)).first()[0]


def test_learns_a_planted_signal(spark, sf):
    """Made-up athletes: those taller than 185 cm win 70% of their results, the others 10%."""
    rng = np.random.default_rng(7)
    bio_schema = spark.read.parquet(f"{sf}/athlete_bio.parquet").schema
    res_schema = spark.read.parquet(f"{sf}/athlete_event_results.parquet").schema
    heights = rng.uniform(150, 215, 600)
    bio = [(i, f"A{i}", "Male" if i % 2 else "Female", None, f"{h:.1f}", f"{60 + h / 10:.1f}",
            "Land", "LND", None, None) for i, h in enumerate(heights)]
    results = []
    for i, h in enumerate(heights):
        for k in range(8):
            won = rng.random() < (0.7 if h > 185 else 0.1)
            results.append((f"{2000 + 4 * k} Summer Games", k, "LND", ["Rowing", "Judo"][k % 2], "Final",
                            i * 10 + k, f"A{i}", i, "1", "Gold" if won else None, "False"))
    scored = model.medal_chance_model(spark.createDataFrame(results, res_schema),
                                      spark.createDataFrame(bio, bio_schema))
    assert _auc(scored.where(F.col("split") == "test")) > 0.8


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_held_out_calibration_and_coverage(spark, scale):
    tables = data_dir(scale)
    scored = model.run_medal_chance_model(spark, tables).cache()
    test = scored.where(F.col("split") == "test")
    base_rate = scored.where(F.col("split") == "train").agg(F.avg("label")).first()[0]
    assert _log_loss(test, F.col("medal_probability")) <= _log_loss(test, F.lit(base_rate)) + 0.01
    assert 0 < test.count() < scored.count()
    assert scored.where(~F.col("medal_probability").between(0.0, 1.0)
                        | F.col("medal_probability").isNull()).count() == 0
    assert scored.count() == len(duck_rows(ENRICH_RESULTS_SQL, tables))
    scored.unpersist()


def test_split_is_stable_across_runs(spark, sf):
    a = model.run_medal_chance_model(spark, sf).select("result_id", "athlete_id", "event", "split")
    b = model.run_medal_chance_model(spark, sf).select("result_id", "athlete_id", "event", "split")
    assert a.exceptAll(b).count() == 0


def test_history_counts_only_earlier_years(spark):
    results = spark.createDataFrame(
        [(1, "2000 Summer Games", "Gold"), (1, "2000 Summer Games", None), (1, "2004 Summer Games", " silver"),
         (1, "2008 Summer Games", "nan"), (2, "2004 Summer Games", "Bronze"), (None, "2004 Summer Games", "Gold")],
        "athlete_id long, edition string, medal string")
    got = {(r.athlete_id, r.year): (r.past_results, r.past_medals)
           for r in model.athlete_history(results).collect()}
    assert got == {(1, 2000): (0.0, 0.0), (1, 2004): (2.0, 1.0), (1, 2008): (3.0, 2.0), (2, 2004): (0.0, 0.0)}
