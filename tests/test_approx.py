"""Approximate aggregates, checked against exact answers within their allowed error.

Distinct counts must be within 5% of the exact count. A quantile estimate
must be a value of its group whose rank is within 1% of the exact
quantile's rank.
"""

from __future__ import annotations

import bisect
import math

import pytest

from tessera.plans import athletes, retail, sensors
from tests.oracle import data_dir, duck_rows, spark_rows


def _check_counts(df, key, col, exact_sql, tables):
    got = {tuple(r[:-1]): r[-1] for r in spark_rows(df.select(*key, col)).itertuples(index=False)}
    want = {tuple(r[:-1]): r[-1] for r in duck_rows(exact_sql, tables).itertuples(index=False)}
    assert set(got) == set(want)
    for k, exact in want.items():
        assert abs(got[k] - exact) <= 0.05 * exact, (k, got[k], exact)


def _check_quantile(values_by_group, estimates, p):
    """Every estimate occurs in its group at a rank within 1% of rank p*n."""
    assert set(estimates) == set(values_by_group)
    for g, est in estimates.items():
        values = values_by_group[g]
        n = len(values)
        lo, hi = bisect.bisect_left(values, est), bisect.bisect_right(values, est)
        assert lo < hi, (g, est, "not a value of the group")
        target = p * n
        slack = 0.01 * n + 1
        assert lo - slack <= target <= hi + slack, (g, est, lo, hi, target)


def _groups(pdf, key, col):
    out = {}
    for k, v in zip(pdf[key], pdf[col]):
        if v is not None and not (isinstance(v, float) and math.isnan(v)):
            out.setdefault(k, []).append(float(v))
    return {k: sorted(v) for k, v in out.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_athletes_per_sport(spark, scale):
    tables = data_dir(scale)
    _check_counts(athletes.run_approx_athletes_per_sport(spark, tables), ["sport"], "athletes",
                  athletes.EXACT_ATHLETES_PER_SPORT_SQL, tables)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_buyers_per_category(spark, scale):
    tables = data_dir(scale)
    _check_counts(retail.run_approx_buyers_per_category(spark, tables), ["category"], "buyers",
                  retail.EXACT_BUYERS_PER_CATEGORY_SQL, tables)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_active_sensors_per_hour(spark, scale):
    tables = data_dir(scale)
    df = sensors.run_approx_active_sensors_per_hour(spark, tables)
    got = {r.hour: r.sensors for r in df.collect()}
    want = duck_rows(sensors.EXACT_ACTIVE_SENSORS_PER_HOUR_SQL, tables)
    assert len(got) == len(want)
    for hour, exact in zip(want.hour, want.sensors):
        assert abs(got[hour.to_pydatetime()] - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sport_measure_medians(spark, scale):
    tables = data_dir(scale)
    est = spark_rows(athletes.run_approx_sport_measure_quantiles(spark, tables))
    exact = duck_rows(athletes.SPORT_MEASURES_SQL, tables)
    for col, measure in [("median_height", "height"), ("median_weight", "weight")]:
        _check_quantile(_groups(exact, "sport", measure), dict(zip(est.sport, est[col])), 0.5)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_line_amount_quantiles(spark, scale):
    tables = data_dir(scale)
    est = spark_rows(retail.run_approx_line_amount_quantiles(spark, tables))
    values = _groups(duck_rows(retail.LINE_AMOUNTS_SQL, tables), "category", "amount")
    _check_quantile(values, dict(zip(est.category, est.p50)), 0.5)
    _check_quantile(values, dict(zip(est.category, est.p90)), 0.9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sensor_temperature_quantiles(spark, scale):
    tables = data_dir(scale)
    est = spark_rows(sensors.run_approx_sensor_quantiles(spark, tables))
    values = _groups(duck_rows(sensors.SENSOR_TEMPERATURES_SQL, tables), "sensor_id", "temperature")
    _check_quantile(values, dict(zip(est.sensor_id, est.t_p50)), 0.5)
    _check_quantile(values, dict(zip(est.sensor_id, est.t_p95)), 0.95)
