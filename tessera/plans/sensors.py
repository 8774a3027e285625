"""Sensor readings: decoding the topic, window averages, rule alerts and routing.

Every query starts from the sensor topic, a table of Kafka-shaped messages
whose value is a JSON reading. Decoding keeps every message that is a JSON
object, including redelivered copies; the others are set aside with a
reason. Event time is the reading's epoch seconds with the fraction
dropped, in UTC.

Window queries give the result of reading the whole topic in one pass with
a watermark 10 s behind the greatest event time: a window is final once its
end is at or before that watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tessera.functions.bounds import exact_mean, exact_total, total_mean
from tessera.functions.messages import decode_json, payload_text
from tessera.functions.text import nan_to_null
from tessera.functions.time import epoch_to_time, now_literal
from tessera.operators.aggregates import first_by, top_k
from tessera.operators.rules import match_rules, route, rule_condition
from tessera.session import new_work_dir
from tessera.sources.files import parquet_overwrite, read_table
from tessera.sources.topics import Topic, exported_topic, read_topic

SENSOR_TOPIC = "sensor_readings"

READING_SCHEMA = StructType([
    StructField("timestamp", DoubleType()),
    StructField("sensor_id", StringType()),
    StructField("temperature", DoubleType()),
    StructField("humidity", DoubleType()),
])

READING_COLUMNS = ["partition", "offset", "timestamp", "sensor_id", "event_time",
                   "temperature", "humidity"]

# Window geometry and lateness allowance of the alert stream.
WINDOW_SIZE = "60 seconds"
WINDOW_SLIDE = "30 seconds"
WATERMARK_DELAY_SECONDS = 10

# Strict limits of the threshold router.
HOT_ABOVE = 40.0
DRY_BELOW = 20.0
DAMP_ABOVE = 80.0
TEMPERATURE_TOPIC = "temperature_alerts"
HUMIDITY_TOPIC = "humidity_alerts"

# The rule table's bound columns for each averaged measure.
RULE_MEASURES = [("h_avg", "humidity_min", "humidity_max"),
                 ("t_avg", "temperature_min", "temperature_max")]


def sensor_topic(tables_dir: str) -> Topic:
    """The sensor topic as exported to ``sensor_messages.parquet`` in a folder of tables."""
    return exported_topic(SENSOR_TOPIC, tables_dir, "sensor_messages")


def decode_readings(messages: DataFrame) -> DataFrame:
    """Every message with its decoded reading, ``accepted`` and a quarantine ``reason``.

    ``reason`` is 'not_json' for a value that is not a JSON object, else
    'no_time' when there is no usable event time, else 'no_sensor' when the
    sensor id is missing, else NULL.
    """
    text = messages.select("partition", "offset", F.col("timestamp").alias("broker_time"),
                           payload_text(F.col("value")).alias("text"))
    decoded = decode_json(text, "text", READING_SCHEMA)
    event_time = epoch_to_time(F.col("timestamp"))
    reason = (F.when(~F.col("accepted"), F.lit("not_json"))
              .when(event_time.isNull(), F.lit("no_time"))
              .when(F.col("sensor_id").isNull(), F.lit("no_sensor")))
    return decoded.select("partition", "offset", F.col("broker_time").alias("timestamp"), "text",
                          "accepted", "sensor_id", event_time.alias("event_time"), "temperature",
                          "humidity", reason.alias("reason"))


def sensor_readings(messages: DataFrame) -> DataFrame:
    """One typed reading per accepted message, redelivered copies included."""
    return decode_readings(messages).where(F.col("accepted")).select(*READING_COLUMNS)


def sensor_quarantine(messages: DataFrame) -> DataFrame:
    """Messages that cannot be used, with the reason; missing measures are not listed."""
    return (decode_readings(messages).where(F.col("reason").isNotNull())
            .select("partition", "offset", F.col("text").alias("value"), "reason"))


def split_readings(messages: DataFrame, path: str) -> None:
    """Write readings and quarantined messages to two tables side by side.

    They are ``path/table=readings`` and ``path/table=quarantine``. One scan and one JSON parse serve both; a message
    that decodes but lacks its time or sensor is in both tables.
    """
    tables = F.array_compact(F.array(F.when(F.col("accepted"), F.lit("readings")),
                                     F.when(F.col("reason").isNotNull(), F.lit("quarantine"))))
    out = decode_readings(messages).withColumn("table", F.explode(tables)).withColumn(
        "value", F.when(F.col("table") == "quarantine", F.col("text")))
    parquet_overwrite(out.select(*READING_COLUMNS, "value", "reason", "table"), path, partition_by=["table"])


# ---------------------------------------------------------------- windows

def window_averages(readings: DataFrame, keys: list[str] | None = None,
                    size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Mean temperature and humidity per sliding event-time window (and key).

    NULL and NaN measures are left out of the means, which are exact (see
    :func:`exact_mean`) so that matching them to rule bounds gives the same
    windows however the readings are partitioned. Works on batch and
    streaming DataFrames alike; ``last_event`` is the window's greatest
    event time.
    """
    keys = keys or []
    return (readings.where(F.col("event_time").isNotNull())
            .groupBy(*keys, F.window("event_time", size, slide).alias("window"))
            .agg(exact_mean(nan_to_null(F.col("temperature"))).alias("t_avg"),
                 exact_mean(nan_to_null(F.col("humidity"))).alias("h_avg"),
                 F.count(F.lit(1)).alias("readings"),
                 F.max("event_time").alias("last_event")))


def closed_windows(windows: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Windows whose end is at or before the final watermark.

    The watermark is the greatest event time minus the delay, which is the
    greatest ``last_event`` over the windows themselves. The aggregated
    windows are written once to the shared folder and both the watermark
    (a scalar subquery) and the filter read that table, so the messages are
    scanned, decoded and aggregated once; the table holds one row per
    window, far fewer than the readings.
    """
    spark = windows.sparkSession
    path = new_work_dir(spark, "windows")
    windows.write.parquet(path)
    kept = spark.read.parquet(path)
    latest = kept.select(F.max("last_event")).scalar()
    watermark = latest - F.make_dt_interval(secs=F.lit(delay_seconds))
    return kept.where(F.col("window.end") <= watermark).drop("last_event")


def sensor_window_averages(messages: DataFrame) -> DataFrame:
    """Closed one-minute windows sliding by 30 s over all sensors pooled."""
    return closed_windows(window_averages(sensor_readings(messages))).select(
        "window", "t_avg", "h_avg", "readings")


def per_sensor_window_averages(messages: DataFrame) -> DataFrame:
    """Closed sliding windows per sensor id as sent (NULL is a group)."""
    windows = closed_windows(window_averages(sensor_readings(messages), ["sensor_id"]))
    return windows.select("sensor_id", "window", "t_avg", "h_avg", "readings")


def tumbling_sensor_averages(messages: DataFrame, size: str = WINDOW_SIZE) -> DataFrame:
    """Closed non-overlapping windows per sensor id as sent (NULL is a group).

    Each reading falls in exactly one window, so the windows of a sensor
    add up to its readings.
    """
    windows = window_averages(sensor_readings(messages), ["sensor_id"], size=size, slide=size)
    return closed_windows(windows).select("sensor_id", "window", "t_avg", "h_avg", "readings")


def window_alerts(windows: DataFrame, rules: DataFrame, now=None) -> DataFrame:
    """One alert per window and matching rule, stamped with the processing time."""
    matched = match_rules(windows, rules, RULE_MEASURES)
    return matched.select("window", "t_avg", "h_avg", F.col("code").cast("string").alias("code"),
                          "message", now_literal(now).alias("timestamp"))


def alert_counts_by_code(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Closed pooled windows matched by each rule; 0 for a rule that never fired.

    Matches are counted per rule id first, then attached to the rule table
    with a left join, so every rule appears once.
    """
    windows = closed_windows(window_averages(sensor_readings(messages)))
    matched = match_rules(windows, rules, RULE_MEASURES).groupBy("id").agg(
        F.count(F.lit(1)).alias("windows"))
    return (rules.select("id", "code", "message").join(matched, "id", "left")
            .select("code", "message", F.coalesce(F.col("windows"), F.lit(0)).alias("windows")))


def alert_episodes(messages: DataFrame, rules: DataFrame, slide_seconds: int = 30) -> DataFrame:
    """Runs of consecutive closed pooled windows that match the same rule.

    One row per run: the rule's code and message, the start of its first
    window, the end of its last and the number of windows. Windows are
    consecutive when their starts are one slide apart. Numbering a rule's
    matches in start order, the start (in slides) minus that number is the
    same along a run and changes across a gap, so grouping on it gives the
    runs. Each rule orders at most one row per slide of event time, so the
    ordering grows with the time the data spans, not with its readings.
    """
    windows = closed_windows(window_averages(sensor_readings(messages)))
    matched = match_rules(windows, rules, RULE_MEASURES).select("id", "code", "message", "window")
    slot = F.floor(F.unix_seconds(F.col("window.start")) / slide_seconds)
    in_rule = Window.partitionBy("id").orderBy(F.col("window.start"))
    runs = matched.withColumn("run", slot - F.row_number().over(in_rule))
    return (runs.groupBy("id", "code", "message", "run")
            .agg(F.min("window.start").alias("episode_start"), F.max("window.end").alias("episode_end"),
                 F.count(F.lit(1)).alias("windows"))
            .select("code", "message", "episode_start", "episode_end", "windows"))


def single_sensor_alerts(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Window alerts that would not have been raised without one of the sensors.

    One row per alert (closed pooled window and matching rule) and sensor such that
    the rule does not match the means of the window's other readings, ``t_rest`` and
    ``h_rest``. These are NULL without other readings, and then only a rule without
    bounds still matches. Readings without a sensor id count as one sensor, NULL.

    Readings are added up once per window and sensor. Pooled means are sums of these
    totals, and the other readings' means what is left after taking one sensor's away.
    """
    measures = {"t": "temperature", "h": "humidity"}
    parts = ["exact", "large", "n"]
    totals = (sensor_readings(messages).where(F.col("event_time").isNotNull())
              .groupBy(F.window("event_time", WINDOW_SIZE, WINDOW_SLIDE).alias("window"), "sensor_id")
              .agg(*[exact_total(nan_to_null(F.col(name))).alias(m) for m, name in measures.items()],
                   F.count(F.lit(1)).alias("readings"), F.max("event_time").alias("last_event")))
    sensors = closed_windows(totals)
    pooled = sensors.groupBy("window").agg(*[F.sum(f"{m}.{part}").alias(f"{m}_{part}") for m in measures for part in parts])
    means = [total_mean(*[F.col(f"{m}_{part}") for part in parts]).alias(f"{m}_avg") for m in measures]
    alerts = match_rules(pooled.select("*", *means), rules, RULE_MEASURES)

    def rest(m: str) -> Column:
        exact, large, n = [F.col(f"{m}_{part}") - F.col(f"{m}.{part}") for part in parts]
        return total_mean(exact, F.when(F.col(f"{m}.large") == F.col(f"{m}_large"), 0.0).otherwise(large), n)

    candidates = alerts.join(sensors, "window").withColumns({f"{m}_rest": rest(m) for m in measures})
    still_fires = rule_condition(candidates, candidates, [("h_rest", *RULE_MEASURES[0][1:]), ("t_rest", *RULE_MEASURES[1][1:])])
    return candidates.where(~still_fires).select(
        "window", "id", F.col("code").cast("string").alias("code"), "message", "sensor_id", "readings",
        "t_avg", "h_avg", "t_rest", "h_rest")


def reading_rule_matches(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Every single reading matched against the rules, NaN counting as NULL."""
    readings = sensor_readings(messages).select(
        "partition", "offset", "sensor_id",
        nan_to_null(F.col("temperature")).alias("t_avg"),
        nan_to_null(F.col("humidity")).alias("h_avg"))
    return match_rules(readings, rules, RULE_MEASURES).select(
        "partition", "offset", "sensor_id", "code", "message")


def validate_alert_rules(rules: DataFrame, unset: int = -999) -> DataFrame:
    """Rules that can never fire ('null_bound', 'inverted') or always fire ('unbounded')."""
    bounds = ["humidity_min", "humidity_max", "temperature_min", "temperature_max"]

    def is_set(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) != unset)

    def inverted(lo: str, hi: str) -> Column:
        return is_set(lo) & is_set(hi) & (F.col(lo) > F.col(hi))

    problems = F.array(
        F.when(F.exists(F.array(*[F.col(c) for c in bounds]), lambda b: b.isNull()), F.lit("null_bound")),
        F.when(inverted("humidity_min", "humidity_max") | inverted("temperature_min", "temperature_max"),
               F.lit("inverted")),
        F.when(F.forall(F.array(*[F.col(c) for c in bounds]), lambda b: F.coalesce(b == unset, F.lit(False))),
               F.lit("unbounded")),
    )
    return (rules.select("id", "code", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem")))


# ---------------------------------------------------------------- per-reading statistics

def hourly_sensor_stats(messages: DataFrame) -> DataFrame:
    """Per sensor and UTC hour: readings, and min, mean and max of both measures."""
    t, h = nan_to_null(F.col("temperature")), nan_to_null(F.col("humidity"))
    return (sensor_readings(messages).where(F.col("event_time").isNotNull())
            .groupBy("sensor_id", F.date_trunc("hour", "event_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.min(t).alias("t_min"), F.avg(t).alias("t_avg"), F.max(t).alias("t_max"),
                 F.min(h).alias("h_min"), F.avg(h).alias("h_avg"), F.max(h).alias("h_max")))


def sensor_bias(messages: DataFrame) -> DataFrame:
    """Each sensor's mean readings beside what all sensors measured in the same hours.

    For temperature (t) and humidity (h): the sensor's number of readings, their
    mean, and the mean over the same readings of the hourly mean of all sensors.
    Missing and NaN measures are left out. Readings are summed once per sensor and
    hour; hourly means and both results come from these sums, so readings are
    neither joined nor read again.
    """
    readings = sensor_readings(messages).where("sensor_id IS NOT NULL AND event_time IS NOT NULL")
    measures = {"t": "temperature", "h": "humidity"}
    sums = []
    for short, name in measures.items():
        value = nan_to_null(F.col(name))
        sums += [F.count(value).alias(f"{short}_n"), F.sum(value).alias(f"{short}_sum")]
    work = new_work_dir(messages.sparkSession, "sensor-hours")
    readings.groupBy("sensor_id", F.date_trunc("hour", "event_time").alias("hour")).agg(*sums).write.parquet(work)
    hours = messages.sparkSession.read.parquet(work)
    pooled = hours.groupBy("hour").agg(*(F.try_divide(F.sum(f"{m}_sum"), F.sum(f"{m}_n")).alias(f"{m}_mean") for m in measures))
    results = []
    for m in measures:
        n = F.sum(f"{m}_n")
        results += [n.alias(f"{m}_readings"), F.try_divide(F.sum(f"{m}_sum"), n).alias(f"{m}_avg"),
                    F.try_divide(F.sum(F.when(F.col(f"{m}_n") > 0, F.col(f"{m}_n") * F.col(f"{m}_mean"))), n).alias(f"{m}_expected")]
    return hours.join(pooled, "hour").groupBy("sensor_id").agg(*results)


def dedupe_sensor_readings(messages: DataFrame) -> DataFrame:
    """Accepted messages with one row per distinct value: the first arrival.

    The first arrival is the smallest (broker timestamp, partition, offset).
    The choice is one aggregation per value, combined map-side, and only the
    surviving copy is decoded.
    """
    text = messages.select("partition", "offset", "timestamp", "value")
    firsts = first_by(text, ["value"], ["timestamp", "partition", "offset"], [])
    return sensor_readings(firsts)


def approx_sensor_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile temperature per sensor."""
    t = nan_to_null(F.col("temperature"))
    q = F.percentile_approx(t, [0.5, 0.95], accuracy)
    return (sensor_readings(messages).where(t.isNotNull()).groupBy("sensor_id").agg(q.alias("q"))
            .select("sensor_id", F.col("q")[0].alias("t_p50"), F.col("q")[1].alias("t_p95")))


def approx_active_sensors_per_hour(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct sensors reporting in each UTC hour."""
    return (sensor_readings(messages)
            .where(F.col("event_time").isNotNull() & F.col("sensor_id").isNotNull())
            .groupBy(F.date_trunc("hour", "event_time").alias("hour"))
            .agg(F.approx_count_distinct("sensor_id", rsd).alias("sensors")))


# ---------------------------------------------------------------- threshold routing

def threshold_routes(readings: DataFrame) -> DataFrame:
    """Each reading once per route it takes: hot, or too dry or damp.

    NULL and NaN measures take no route.
    """
    t, h = nan_to_null(F.col("temperature")), nan_to_null(F.col("humidity"))
    routes = [(TEMPERATURE_TOPIC, t > HOT_ABOVE, t),
              (HUMIDITY_TOPIC, (h < DRY_BELOW) | (h > DAMP_ABOVE), h)]
    return route(readings, routes).withColumnRenamed("route", "alert_topic")


def threshold_alerts(readings: DataFrame, now=None) -> DataFrame:
    """Routed alerts stamped with the processing time, to the millisecond."""
    stamp = F.date_trunc("millisecond", now_literal(now))
    return threshold_routes(readings).select(
        "partition", "offset", "alert_topic", "sensor_id", "measure", stamp.alias("alerted_at"))


def noisiest_sensors(messages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sensors raising the most threshold alerts; ties to the smaller id."""
    routed = threshold_routes(sensor_readings(messages)).where(F.col("sensor_id").isNotNull())
    counts = routed.groupBy("sensor_id").agg(
        F.count_if(F.col("alert_topic") == TEMPERATURE_TOPIC).alias("temperature_alerts"),
        F.count_if(F.col("alert_topic") == HUMIDITY_TOPIC).alias("humidity_alerts"),
        F.count(F.lit(1)).alias("alerts"))
    return top_k(counts, [F.col("alerts").desc(), F.col("sensor_id").asc()], k)


# ---------------------------------------------------------------- silences

def sensor_silences(messages: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Per sensor, every stretch longer than ``gap_seconds`` with no reading.

    A silence runs from one reading's event time to the sensor's next one.
    A sensor whose last reading is more than ``gap_seconds`` before the
    topic's latest event time is still silent: that row has no
    ``silence_end`` and is measured up to the latest event time. Readings
    without a sensor id or an event time are left out.

    The work never gathers one sensor's readings into one task. Readings are
    first reduced to distinct (sensor, second) pairs, an aggregation combined
    map-side and spread over tasks by both columns. Gaps inside one UTC day
    come from ordering a sensor's seconds of that day (at most 86,400 rows);
    gaps that cross midnight come from ordering the sensor's per-day first
    and last seconds, one row per day it reported.
    """
    pairs = (sensor_readings(messages)
             .where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull())
             .select("sensor_id", "event_time").distinct())
    # Written once, so the latest time and both kinds of gaps read the pairs, not the messages.
    spark = messages.sparkSession
    path = new_work_dir(spark, "sensor_seconds")
    pairs.write.parquet(path)
    seconds = spark.read.parquet(path).withColumn("day", F.to_date("event_time"))
    in_day = Window.partitionBy("sensor_id", "day").orderBy("event_time")
    marked = seconds.select(
        "sensor_id", "day", "event_time",
        F.lag("event_time").over(in_day).alias("previous"),
        F.max("event_time").over(Window.partitionBy("sensor_id", "day")).alias("last"))
    within = (marked.where(F.col("previous").isNotNull())
              .select("sensor_id", F.col("previous").alias("silence_start"),
                      F.col("event_time").alias("silence_end")))
    # One row per sensor and day: its first and last second.
    days = marked.where(F.col("previous").isNull()).select(
        "sensor_id", "day", F.col("event_time").alias("first"), "last")
    by_day = Window.partitionBy("sensor_id").orderBy("day")
    linked = days.select("sensor_id", "first", "last",
                         F.lag("last").over(by_day).alias("previous_last"),
                         F.lead("day").over(by_day).isNull().alias("final_day"))
    from_previous_day = F.struct(F.col("previous_last").alias("silence_start"),
                                 F.col("first").alias("silence_end"))
    still_silent = F.struct(F.when(F.col("final_day"), F.col("last")).alias("silence_start"),
                            F.lit(None).cast("timestamp").alias("silence_end"))
    across = (linked.select("sensor_id", F.explode(F.array(from_previous_day, still_silent)).alias("s"))
              .select("sensor_id", "s.silence_start", "s.silence_end")
              .where(F.col("silence_start").isNotNull()))
    latest = seconds.select(F.max("event_time")).scalar()
    until = F.coalesce(F.col("silence_end"), latest)
    length = F.unix_timestamp(until) - F.unix_timestamp("silence_start")
    return (within.unionByName(across).withColumn("seconds", length)
            .where(F.col("seconds") > F.lit(gap_seconds))
            .withColumn("ongoing", F.col("silence_end").isNull())
            .select("sensor_id", "silence_start", "silence_end", "seconds", "ongoing"))


# ---------------------------------------------------------------- late readings

def late_sensor_readings(readings: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS,
                         slide_seconds: int = 30, size_seconds: int = 60) -> DataFrame:
    """Readings that arrived after some of their windows had closed.

    A window closes once a reading arrives whose event time is at least
    ``delay_seconds`` past the window's end. Readings arrive in the order of
    broker time, then partition and offset. One row per reading that came too
    late for at least one of its windows, with the watermark it met (the
    greatest event time that arrived before it, minus the delay) and how many
    of its windows it missed. Readings without an event time are left out.

    Readings are range-sorted by arrival into slices of even size and written to the
    shared folder, as a repeated sort may cut them elsewhere. The greatest earlier
    event time is found within each slice and carried from slice to slice over one
    row each, so that neither the topic nor a busy minute is ordered by one task.
    """
    spark, arrival = readings.sparkSession, ["timestamp", "partition", "offset"]
    path = new_work_dir(spark, "sensor_arrivals")
    (readings.where(F.col("event_time").isNotNull()).select(*arrival, "sensor_id", "event_time")
     .repartitionByRange(*arrival).withColumn("slice", F.spark_partition_id()).write.parquet(path))
    timed = spark.read.parquet(path)
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (timed.groupBy("slice").agg(F.max("event_time").alias("latest"))
               .select("slice", F.max("latest").over(earlier).alias("carried")))
    before = Window.partitionBy("slice").orderBy(*arrival).rowsBetween(Window.unboundedPreceding, -1)
    seen = (timed.withColumn("within", F.max("event_time").over(before)).join(carried, "slice")
            .withColumn("watermark", F.greatest("carried", "within") - F.make_dt_interval(secs=F.lit(delay_seconds))))
    last_end = F.floor(F.unix_seconds("event_time") / slide_seconds) * slide_seconds + size_seconds
    closed = [F.when(last_end - i * slide_seconds <= F.unix_seconds("watermark"), 1).otherwise(0)
              for i in range(size_seconds // slide_seconds)]
    return (seen.withColumn("missed_windows", sum(closed, F.lit(0))).where(F.col("missed_windows") > 0)
            .select("partition", "offset", "sensor_id", "event_time",
                    F.col("timestamp").alias("arrived_at"), "watermark", "missed_windows"))


# ---------------------------------------------------------------- jobs

def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, sensor_topic(tables_dir))


def _rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "alert_conditions")


def run_decode_sensor_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the topic from the start into a table of readings, and set unusable messages aside in another."""
    messages, path = _messages(spark, tables_dir), new_work_dir(spark, "sensor_decode")
    split_readings(messages, path)
    tables = spark.read.schema(sensor_readings(messages).schema.add("table", "string")).parquet(path)
    return tables.where(F.col("table") == "readings").select(*READING_COLUMNS)


def run_sensor_message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the messages that cannot be used to their own table, and return it."""
    path = new_work_dir(spark, "sensor_quarantine")
    parquet_overwrite(sensor_quarantine(_messages(spark, tables_dir)), path)
    return spark.read.parquet(path)


def run_sensor_window_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensor_window_averages(_messages(spark, tables_dir))


def run_per_sensor_window_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return per_sensor_window_averages(_messages(spark, tables_dir))


def run_hourly_sensor_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_sensor_stats(_messages(spark, tables_dir))


def run_sensor_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensor_bias(_messages(spark, tables_dir))


def run_tumbling_sensor_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tumbling_sensor_averages(_messages(spark, tables_dir))


def run_sensor_silences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensor_silences(_messages(spark, tables_dir))


def run_reading_rule_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reading_rule_matches(_messages(spark, tables_dir), _rules(spark, tables_dir))


def run_validate_alert_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_alert_rules(_rules(spark, tables_dir))


def run_alert_counts_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alert_counts_by_code(_messages(spark, tables_dir), _rules(spark, tables_dir))


def run_alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alert_episodes(_messages(spark, tables_dir), _rules(spark, tables_dir))


def run_single_sensor_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return single_sensor_alerts(_messages(spark, tables_dir), _rules(spark, tables_dir))


def run_dedupe_sensor_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_sensor_readings(_messages(spark, tables_dir))


def run_approx_sensor_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_sensor_quantiles(_messages(spark, tables_dir))


def run_approx_active_sensors_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_active_sensors_per_hour(_messages(spark, tables_dir))


def run_noisiest_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return noisiest_sensors(_messages(spark, tables_dir))


def run_late_sensor_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_sensor_readings(sensor_readings(_messages(spark, tables_dir)))


# ---------------------------------------------------------------- reference SQL

# Decoding in SQL: a value is accepted when it is a JSON object once bare
# NaN/Infinity tokens are read as null; a field of the wrong JSON type is
# NULL; a bare NaN token gives NaN.
READING_DECODE_CTES = r"""
raw AS (SELECT "partition", "offset", "timestamp", decode(value) AS v FROM sensor_messages
        WHERE topic = 'sensor_readings'),
fx AS (SELECT *, regexp_replace(v, '([:\[,]\s*)[-+]?(NaN|Infinity|INF)(\s*[,\]}])', '\1null\3', 'g') AS f
       FROM raw),
va AS (SELECT *, CASE WHEN coalesce(json_valid(f), false) THEN f END AS g FROM fx),
acc AS (SELECT "partition", "offset", "timestamp", v,
               coalesce(json_type(g) = 'OBJECT', false) AS accepted,
               CASE WHEN json_type(g) = 'OBJECT' THEN g END AS f FROM va),
dec AS (SELECT "partition", "offset", "timestamp", v, accepted,
   CASE WHEN accepted AND json_type(f, '$.sensor_id') = 'VARCHAR' THEN json_extract_string(f, '$.sensor_id') END
     AS sensor_id,
   CASE WHEN NOT accepted THEN NULL
        WHEN regexp_matches(v, '"timestamp"\s*:\s*NaN') THEN 'NaN'::DOUBLE
        WHEN json_type(f, '$.timestamp') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(f, '$.timestamp') AS DOUBLE)
   END AS epoch,
   CASE WHEN NOT accepted THEN NULL
        WHEN regexp_matches(v, '"temperature"\s*:\s*NaN') THEN 'NaN'::DOUBLE
        WHEN json_type(f, '$.temperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(f, '$.temperature') AS DOUBLE)
   END AS temperature,
   CASE WHEN NOT accepted THEN NULL
        WHEN regexp_matches(v, '"humidity"\s*:\s*NaN') THEN 'NaN'::DOUBLE
        WHEN json_type(f, '$.humidity') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(f, '$.humidity') AS DOUBLE)
   END AS humidity
   FROM acc),
rd AS (SELECT *, CASE WHEN epoch BETWEEN -62135596800 AND 253402300799
                      THEN make_timestamp(CAST(trunc(epoch) AS BIGINT) * 1000000) END AS event_time,
              CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS t,
              CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS h
       FROM dec),
readings AS (SELECT * FROM rd WHERE accepted)
"""

_WINDOW_CTES = READING_DECODE_CTES + r""",
e AS (SELECT *, epoch_us(event_time) // 1000000 AS es FROM readings WHERE event_time IS NOT NULL),
w AS (SELECT *, (es // 30) * 30 AS ws FROM e UNION ALL SELECT *, (es // 30) * 30 - 30 AS ws FROM e),
m AS (SELECT max(es) AS mx FROM e)
"""

# Exact window mean of a measure in SQL, as ``exact_mean`` computes it.
_MEAN = ("CASE WHEN count(*) FILTER (WHERE {c} IS NOT NULL AND NOT abs({c}) < 1e14) = 0 "
         "THEN CAST(avg(CAST(CASE WHEN abs({c}) < 1e14 THEN {c} END AS DECIMAL(26, 12))) AS DOUBLE) "
         "ELSE avg({c}) END")
_MEANS = _MEAN.format(c="t") + " AS t_avg, " + _MEAN.format(c="h") + " AS h_avg"

DECODE_SENSOR_MESSAGES_SQL = "WITH " + READING_DECODE_CTES + """
SELECT "partition", "offset", "timestamp", sensor_id, event_time, temperature, humidity FROM readings
"""

SENSOR_MESSAGE_QUARANTINE_SQL = "WITH " + READING_DECODE_CTES + """
SELECT "partition", "offset", v AS value,
       CASE WHEN NOT accepted THEN 'not_json' WHEN event_time IS NULL THEN 'no_time' ELSE 'no_sensor' END AS reason
FROM rd WHERE NOT accepted OR event_time IS NULL OR sensor_id IS NULL
"""

SENSOR_WINDOW_AVERAGES_SQL = "WITH " + _WINDOW_CTES + """
SELECT {'start': make_timestamp(ws * 1000000), 'end': make_timestamp((ws + 60) * 1000000)} AS window,
       """ + _MEANS + """, count(*) AS readings
FROM w, m WHERE ws + 60 <= mx - 10 GROUP BY ws
"""

PER_SENSOR_WINDOW_AVERAGES_SQL = "WITH " + _WINDOW_CTES + """
SELECT sensor_id, {'start': make_timestamp(ws * 1000000), 'end': make_timestamp((ws + 60) * 1000000)} AS window,
       """ + _MEANS + """, count(*) AS readings
FROM w, m WHERE ws + 60 <= mx - 10 GROUP BY sensor_id, ws
"""

_RULE_MATCH = """
  (r.humidity_min = -999 OR x.h_avg >= r.humidity_min) AND (r.humidity_max = -999 OR x.h_avg <= r.humidity_max)
  AND (r.temperature_min = -999 OR x.t_avg >= r.temperature_min)
  AND (r.temperature_max = -999 OR x.t_avg <= r.temperature_max)
"""

ALERT_COUNTS_BY_CODE_SQL = "WITH " + _WINDOW_CTES + """,
x AS (SELECT ws, """ + _MEANS + """ FROM w, m WHERE ws + 60 <= mx - 10 GROUP BY ws),
hits AS (SELECT r.id, count(*) AS n FROM x JOIN alert_conditions r ON """ + _RULE_MATCH + """ GROUP BY r.id)
SELECT r.code, r.message, coalesce(hits.n, 0) AS windows
FROM alert_conditions r LEFT JOIN hits ON r.id = hits.id
"""

ALERT_EPISODES_SQL = "WITH " + _WINDOW_CTES + """,
x AS (SELECT ws, """ + _MEANS + """ FROM w, m WHERE ws + 60 <= mx - 10 GROUP BY ws),
hit AS (SELECT r.id, r.code, r.message, x.ws FROM x JOIN alert_conditions r ON """ + _RULE_MATCH + """),
isl AS (SELECT *, ws // 30 - row_number() OVER (PARTITION BY id ORDER BY ws) AS run FROM hit)
SELECT code, message, make_timestamp(min(ws) * 1000000) AS episode_start,
       make_timestamp((max(ws) + 60) * 1000000) AS episode_end, count(*) AS windows
FROM isl GROUP BY id, code, message, run
"""

# Each alert beside the means of the other sensors' readings, taken from the readings themselves.
SINGLE_SENSOR_ALERTS_SQL = "WITH " + _WINDOW_CTES + """,
p AS (SELECT ws, """ + _MEANS + """ FROM w, m WHERE ws + 60 <= mx - 10 GROUP BY ws),
alerts AS (SELECT x.*, r.* FROM p AS x JOIN alert_conditions r ON """ + _RULE_MATCH + """),
s AS (SELECT ws, sensor_id, count(*) AS readings FROM w GROUP BY ws, sensor_id),
o AS (SELECT s.ws, s.sensor_id, s.readings, w.t, w.h
      FROM s LEFT JOIN w ON w.ws = s.ws AND w.sensor_id IS DISTINCT FROM s.sensor_id),
x AS (SELECT ws, sensor_id, readings, """ + _MEANS + """ FROM o GROUP BY ws, sensor_id, readings)
SELECT {'start': make_timestamp(x.ws * 1000000), 'end': make_timestamp((x.ws + 60) * 1000000)} AS window, r.id,
       CAST(r.code AS VARCHAR) AS code, r.message, x.sensor_id, x.readings, r.t_avg, r.h_avg, x.t_avg AS t_rest, x.h_avg AS h_rest
FROM alerts r JOIN x ON x.ws = r.ws WHERE NOT coalesce((""" + _RULE_MATCH + """), false)
"""

READING_RULE_MATCHES_SQL = "WITH " + READING_DECODE_CTES + """,
x AS (SELECT "partition", "offset", sensor_id, t AS t_avg, h AS h_avg FROM readings)
SELECT x."partition", x."offset", x.sensor_id, r.code, r.message
FROM x JOIN alert_conditions r ON """ + _RULE_MATCH

VALIDATE_ALERT_RULES_SQL = """
SELECT id, code, 'null_bound' AS problem FROM alert_conditions
WHERE humidity_min IS NULL OR humidity_max IS NULL OR temperature_min IS NULL OR temperature_max IS NULL
UNION ALL
SELECT id, code, 'inverted' FROM alert_conditions
WHERE (humidity_min <> -999 AND humidity_max <> -999 AND humidity_min > humidity_max)
   OR (temperature_min <> -999 AND temperature_max <> -999 AND temperature_min > temperature_max)
UNION ALL
SELECT id, code, 'unbounded' FROM alert_conditions
WHERE humidity_min = -999 AND humidity_max = -999 AND temperature_min = -999 AND temperature_max = -999
"""

HOURLY_SENSOR_STATS_SQL = "WITH " + READING_DECODE_CTES + """
SELECT sensor_id, date_trunc('hour', event_time) AS hour, count(*) AS readings,
       min(t) AS t_min, avg(t) AS t_avg, max(t) AS t_max, min(h) AS h_min, avg(h) AS h_avg, max(h) AS h_max
FROM readings WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

SENSOR_BIAS_SQL = "WITH " + READING_DECODE_CTES + """,
e AS (SELECT sensor_id, t, h, avg(t) OVER w AS tm, avg(h) OVER w AS hm FROM readings
      WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL WINDOW w AS (PARTITION BY date_trunc('hour', event_time)))
SELECT sensor_id, count(t) AS t_readings, avg(t) AS t_avg, avg(tm) FILTER (WHERE t IS NOT NULL) AS t_expected,
       count(h) AS h_readings, avg(h) AS h_avg, avg(hm) FILTER (WHERE h IS NOT NULL) AS h_expected
FROM e GROUP BY sensor_id
"""

TUMBLING_SENSOR_AVERAGES_SQL = "WITH " + READING_DECODE_CTES + """,
e AS (SELECT *, epoch_us(event_time) // 1000000 AS es FROM readings WHERE event_time IS NOT NULL),
m AS (SELECT max(es) AS mx FROM e)
SELECT sensor_id, {'start': make_timestamp((es // 60) * 60000000), 'end': make_timestamp(((es // 60) * 60 + 60) * 1000000)}
         AS window, """ + _MEANS + """, count(*) AS readings
FROM e, m WHERE (es // 60) * 60 + 60 <= mx - 10 GROUP BY sensor_id, es // 60
"""

# Silences longer than 60 s, stated over each sensor's distinct seconds as one ordered list.
SENSOR_SILENCES_SQL = "WITH " + READING_DECODE_CTES + """,
s AS (SELECT DISTINCT sensor_id, event_time FROM readings WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL),
n AS (SELECT sensor_id, event_time AS silence_start,
             lead(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time) AS silence_end FROM s),
l AS (SELECT max(event_time) AS latest FROM s),
g AS (SELECT n.*, epoch(coalesce(silence_end, latest))::BIGINT - epoch(silence_start)::BIGINT AS seconds FROM n, l)
SELECT sensor_id, silence_start, silence_end, seconds, silence_end IS NULL AS ongoing FROM g WHERE seconds > 60
"""

DEDUPE_SENSOR_READINGS_SQL = "WITH " + READING_DECODE_CTES + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY v ORDER BY "timestamp", "partition", "offset") AS rn
           FROM readings)
SELECT "partition", "offset", "timestamp", sensor_id, event_time, temperature, humidity FROM ranked WHERE rn = 1
"""

NOISIEST_SENSORS_SQL = "WITH " + READING_DECODE_CTES + """,
routed AS (SELECT sensor_id, 'temperature_alerts' AS topic FROM readings WHERE t > 40
           UNION ALL
           SELECT sensor_id, 'humidity_alerts' FROM readings WHERE h < 20 OR h > 80)
SELECT sensor_id, count(*) FILTER (WHERE topic = 'temperature_alerts') AS temperature_alerts,
       count(*) FILTER (WHERE topic = 'humidity_alerts') AS humidity_alerts, count(*) AS alerts
FROM routed WHERE sensor_id IS NOT NULL GROUP BY sensor_id ORDER BY alerts DESC, sensor_id LIMIT 10
"""

THRESHOLD_ALERTS_SQL = "WITH " + READING_DECODE_CTES + """
SELECT "partition", "offset", 'temperature_alerts' AS alert_topic, sensor_id, t AS measure
FROM readings WHERE t > 40
UNION ALL
SELECT "partition", "offset", 'humidity_alerts', sensor_id, h FROM readings WHERE h < 20 OR h > 80
"""

# Window alerts without their processing-time column.
WINDOW_ALERTS_SQL = "WITH " + _WINDOW_CTES + """,
x AS (SELECT ws, """ + _MEANS + """ FROM w, m WHERE ws + 60 <= mx - 10 GROUP BY ws)
SELECT {'start': make_timestamp(x.ws * 1000000), 'end': make_timestamp((x.ws + 60) * 1000000)} AS window,
       x.t_avg, x.h_avg, CAST(r.code AS VARCHAR) AS code, r.message
FROM x JOIN alert_conditions r ON """ + _RULE_MATCH

# Exact counterparts of the two estimates, for checking their error.
EXACT_ACTIVE_SENSORS_PER_HOUR_SQL = "WITH " + READING_DECODE_CTES + """
SELECT date_trunc('hour', event_time) AS hour, count(DISTINCT sensor_id) AS sensors
FROM readings WHERE event_time IS NOT NULL AND sensor_id IS NOT NULL GROUP BY 1
"""

SENSOR_TEMPERATURES_SQL = "WITH " + READING_DECODE_CTES + """
SELECT sensor_id, t AS temperature FROM readings WHERE t IS NOT NULL
"""
