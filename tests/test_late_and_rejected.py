"""Readings that miss their windows, and rows that are set aside in tables of their own."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.plans import athletes, sensors
from tessera.session import new_work_dir
from tessera.sources.files import read_table
from tests.oracle import assert_same

START = dt.datetime(2026, 5, 4, 12, 0, 0)


def _at(seconds):
    return None if seconds is None else START + dt.timedelta(seconds=seconds)


def test_late_readings_in_a_given_order_of_arrival(spark):
    # (offset, arrival, event time), made up for the test: windows of 60 s begin every 30 s.
    rows = [(0, 0, 0), (1, 50, 69), (2, 51, 29), (3, 52, 70), (4, 53, 29), (5, 53, 31), (6, 170, None), (7, 171, 5), (8, 200, 160), (9, 200, 5)]
    readings = spark.createDataFrame([(0, o, _at(a), "s", _at(e)) for o, a, e in rows],
                                     "partition int, offset long, timestamp timestamp, sensor_id string, event_time timestamp")
    found = {r.offset: (r.watermark, r.missed_windows) for r in sensors.late_sensor_readings(readings).collect()}
    assert found == {2: (_at(59), 1), 4: (_at(60), 2), 5: (_at(60), 1), 7: (_at(60), 2), 9: (_at(150), 2)}


def test_late_readings_equal_those_of_a_loop_over_the_topic(spark, odd):
    readings = sensors.sensor_readings(read_table(spark, odd, "sensor_messages")).where("event_time IS NOT NULL")
    rows = readings.select("timestamp", "partition", "offset", F.unix_seconds("event_time").alias("at")).collect()
    want, latest = {}, None
    for r in sorted(rows, key=lambda r: (r.timestamp, r.partition, r.offset)):
        if latest is not None:
            missed = sum(r["at"] // 30 * 30 + end <= latest - 10 for end in (30, 60))
            if missed:
                want[r.partition, r.offset] = missed
        latest = r["at"] if latest is None else max(latest, r["at"])
    found = sensors.run_late_sensor_readings(spark, odd).collect()
    assert want and {(r.partition, r.offset): r.missed_windows for r in found} == want


def test_unusable_messages_have_a_table_of_their_own(spark, odd):
    path = new_work_dir(spark, "split")
    sensors.split_readings(read_table(spark, odd, "sensor_messages"), path)
    aside = spark.read.parquet(f"{path}/table=quarantine").select("partition", "offset", "value", "reason")
    assert_same(aside, sensors.SENSOR_MESSAGE_QUARANTINE_SQL, odd)
    assert_same(spark.read.parquet(f"{path}/table=readings").select(*sensors.READING_COLUMNS), sensors.DECODE_SENSOR_MESSAGES_SQL, odd)


def test_clean_and_rejected_profiles_are_all_distinct_profiles(spark, odd):
    bio, path = read_table(spark, odd, "athlete_bio"), new_work_dir(spark, "profiles")
    athletes.split_bio(bio, f"{path}/clean", f"{path}/rejected")
    clean, rejected = (spark.read.parquet(f"{path}/{t}") for t in ("clean", "rejected"))
    assert_same(clean, athletes.CLEAN_ATHLETE_BIO_SQL, odd)
    assert_same(rejected, athletes.BIO_QUARANTINE_SQL, odd)
    assert clean.count() + rejected.count() == bio.distinct().count()
