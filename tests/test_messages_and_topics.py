"""Strict decoding, start offsets, rule plans, rounding and freshness, on rows made up for the tests."""

import json
from datetime import UTC, datetime, timedelta

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tessera.functions.messages import _TEXT_AFTER_BRACE, decode_json
from tessera.functions.text import to_double
from tessera.plans import sensors
from tessera.plans.medal_log import log_freshness
from tessera.plans.retail import as_text
from tessera.sources.files import csv_scan
from tessera.sources.topics import (MESSAGE_SCHEMA, Topic, kafka_read_options, kafka_write_options, kept_start, message_rows,
                                    read_topic, read_topics, write_messages)


def test_only_single_json_objects_are_accepted(spark):
    good = ['{"a":1}', ' {"a":NaN} ', '{"b":"it\'s }x"}', '{"c":{"d":[1]},"a":2}', '{"a":"1"}']
    bad = ['{"a":1}}', '{"a":1},', '{"a":1}]', '{"a":1},{"b":"x"}', '{"c":{"d":1}}}', "{'a':1}", '{"a":1} xyz', '{"a":1}{"a":2}', '{"a":1', "[1]", "ping", "", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    schema = StructType([StructField("a", DoubleType()), StructField("b", StringType())])
    found = decode_json(rows, "t", schema).collect()
    assert {r.t: r.accepted for r in found} == {**dict.fromkeys(good, True), **dict.fromkeys(bad, False)}
    assert {r.t: r.a for r in found}['{"a":"1"}'] is None


def test_fields_of_the_wrong_kind_are_null(spark):
    nan, inf = float("nan"), float("inf")
    wanted = {
        '{"a":"NaN","b":NaN}': (None, None), '{"a":"Infinity","b":7}': (None, None), '{"a":Infinity,"b":"7x"}': (inf, "7x"),
        '{"c":{"b":7,"a":"1"},"b":"7x","a":2}': (2.0, "7x"), '{"a":NaN,"b":"true"}': (nan, "true"), '{"b":true}': (None, None),
        '{"b":[1],"a":null}': (None, None), '{"b":"[1]"}': (None, "[1]"), '{"b":null,"a":1e400}': (inf, None),
    }
    schema = StructType([StructField("a", DoubleType()), StructField("b", StringType())])
    found = decode_json(spark.createDataFrame([(t,) for t in wanted], "t string"), "t", schema).collect()
    assert {r.t: repr((r.a, r.b)) for r in found} == {t: repr(v) for t, v in wanted.items()}


def test_messages_are_parsed_once(spark, sf):
    plan = sensors.run_hourly_sensor_stats(spark, sf)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
    assert plan.count(_TEXT_AFTER_BRACE) == 1


def test_only_decimal_notation_is_a_number(spark):
    rows = spark.createDataFrame([("180d",), ("180f ",), ("180",), ("1e2",), (" 70.5 ",), ("x",), (None,), ("0xB4p0",), ("NaN",), (".5",), ("-3.",), (".",)], "t string")
    assert [r[0] for r in rows.select(to_double(F.col("t"))).collect()] == [
        None, None, 180.0, 100.0, 70.5, None, None, None, None, 0.5, -3.0, None]


def _topic(spark, path, name, times):
    rows = [(None, bytearray(b"{}"), name, 0, i, t, 0) for i, t in enumerate(times)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(str(path))
    return Topic(name, path=str(path))


def test_topics_at_two_locations_and_start_times(spark, tmp_path):
    old, new = datetime(2026, 1, 1, tzinfo=UTC), datetime.now(UTC) + timedelta(days=1)
    topics = [_topic(spark, tmp_path / "a", "a", [old, new]), _topic(spark, tmp_path / "b", "b", [old])]

    def count(starting):
        return sorted((r.topic, r["count"]) for r in read_topics(spark, topics, False, starting).groupBy("topic").count().collect())

    assert count("earliest") == [("a", 2), ("b", 1)]
    assert count("latest") == [("a", 1)]
    assert count("2026-01-01T00:00:00") == [("a", 2), ("b", 1)]
    assert count("2026-01-01T00:00:01") == [("a", 1)]


def test_kafka_options():
    server = {"kafka.bootstrap.servers": "host:9092"}
    assert kafka_read_options(["a", "b"], server) == {**server, "subscribe": "a,b", "startingOffsets": "earliest"}
    assert kafka_read_options(["a"], server, "1970-01-01T00:00:02")["startingTimestamp"] == "2000"
    assert json.loads(kafka_read_options(["a"], server, {0: 5, 1: 7})["startingOffsets"]) == {"a": {"0": 5, "1": 7}}
    assert kafka_write_options({**server, "kafka.security.protocol": "SSL", "maxOffsetsPerTrigger": "9"}) == {
        **server, "kafka.security.protocol": "SSL"}


def test_a_stream_keeps_the_place_where_it_first_started(spark, tmp_path):
    topic = _topic(spark, tmp_path / "t", "t", [datetime(2026, 1, 1, tzinfo=UTC)] * 3)
    start = kept_start(spark, topic, "latest", str(tmp_path / "checkpoint"))
    assert start == {0: 3} and read_topic(spark, topic, starting=start).count() == 0
    for text in ("x", "y"):
        write_messages(spark.range(4).repartition(2).select(*message_rows(F.lit(text), "t")), topic)
        assert kept_start(spark, topic, "latest", str(tmp_path / "checkpoint")) == start
    later = read_topic(spark, topic, starting=start)
    assert later.count() == 8 and later.select("partition", "offset").distinct().count() == 8
    order = [bytes(r.value).decode() for r in later.where("partition = 0").orderBy("offset").collect()]
    assert order == sorted(order)
    assert read_topic(spark, topic, starting={0: 2}).count() == 9


def test_freshness_at_a_given_time(spark):
    last = datetime(2026, 5, 1, 12, 0, 0)
    log = spark.createDataFrame([(1, last - timedelta(minutes=3)), (2, last), (3, last)], "id long, created_at timestamp")

    def fresh(age, rows=log):
        return log_freshness(rows, last + timedelta(seconds=age)).first()[0]

    assert [fresh(0), fresh(30), fresh(31)] == [2, 2, 0]
    assert fresh(0, log.where("id < 0")) == 0


def test_reports_show_all_rows(spark):
    assert len(as_text(spark.range(250)).split("\n")) == 251


def test_one_large_csv_file_gives_several_tasks(spark, tmp_path):
    path = tmp_path / "big.csv"
    path.write_text("a,b\n" + "1,some text\n" * 900_000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2m")
    try:
        assert csv_scan(spark, str(path), "a int, b string").rdd.getNumPartitions() > 3
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
