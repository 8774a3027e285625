"""The unit report keeps one aggregate for two writes and frees it afterwards."""

from __future__ import annotations

import tempfile

from tessera.plans import units
from tessera.sources.files import read_table
from tests.oracle import assert_same


def test_report_is_the_same_after_round_robin_spread(spark, odd):
    calls = read_table(spark, odd, "unit_calls")
    out = tempfile.mkdtemp(prefix="unit-report-")
    kept_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    report = units.unit_priority_report(calls, out, partitions=3)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept_before
    assert_same(report, units.UNIT_PRIORITY_REPORT_SQL, odd)


def test_busy_units_written_beside_the_mix(spark, sf):
    calls = read_table(spark, sf, "unit_calls")
    out = tempfile.mkdtemp(prefix="unit-report-")
    units.unit_priority_report(calls, out)
    assert_same(spark.read.parquet(f"{out}/busy_units"), units.BUSY_UNITS_SQL, sf)
