"""Sensor silences on a handful of readings, checked against a plain loop over each sensor."""

from __future__ import annotations

import datetime as dt
import json

from tessera.plans.sensors import sensor_silences, tumbling_sensor_averages

UTC = dt.timezone.utc
DAY = dt.datetime(2026, 5, 4, tzinfo=UTC).timestamp()


def _messages(spark, readings):
    """Topic rows for (epoch seconds, sensor id, temperature) readings, plus one non-JSON value."""
    rows = []
    for i, (epoch, sensor, temp) in enumerate(readings):
        value = json.dumps({"timestamp": epoch, "sensor_id": sensor, "temperature": temp, "humidity": 50.0})
        rows.append((None, value.encode(), "sensor_readings", 0, i, dt.datetime.fromtimestamp(epoch, UTC), 0))
    rows.append((None, b"not json", "sensor_readings", 0, len(rows), dt.datetime.fromtimestamp(DAY, UTC), 0))
    schema = ("key binary, value binary, topic string, partition int, offset long, "
              "timestamp timestamp, timestampType int")
    return spark.createDataFrame(rows, schema)


def _expected(readings, gap):
    """Silences by brute force: each sensor's distinct seconds in order, then the trailing one."""
    seconds: dict[str, set[int]] = {}
    for epoch, sensor, _ in readings:
        if sensor is not None:
            seconds.setdefault(sensor, set()).add(int(epoch))
    latest = max(max(s) for s in seconds.values())
    out = set()
    for sensor, secs in seconds.items():
        ordered = sorted(secs)
        for a, b in zip(ordered, ordered[1:]):
            if b - a > gap:
                out.add((sensor, a, b, b - a, False))
        if latest - ordered[-1] > gap:
            out.add((sensor, ordered[-1], None, latest - ordered[-1], True))
    return out


def _as_tuples(df):
    def sec(t):
        return None if t is None else int(t.replace(tzinfo=UTC).timestamp())
    return {(r.sensor_id, sec(r.silence_start), sec(r.silence_end), r.seconds, r.ongoing)
            for r in df.collect()}


def test_silences_match_a_loop_across_midnight_and_repeats(spark):
    readings = [
        (DAY - 90.4, "a", 20.0),          # late on the day before
        (DAY + 30.2, "a", 21.0),          # after midnight: a 120 s silence across days
        (DAY + 30.9, "a", 21.5),          # same second again
        (DAY + 60.0, "a", 22.0),          # 30 s: not a silence
        (DAY + 200.0, "a", 22.0),         # 140 s silence inside one day
        (DAY + 3600.0, "a", 23.0),
        (DAY - 10.0, "b", 19.0),
        (DAY + 100.0, "b", 19.5),         # b then goes quiet for good
        (DAY + 500.0, None, 18.0),        # no sensor id: left out
        (DAY + 2 * 86400.0, "c", 25.0),   # the topic's latest reading
    ]
    got = _as_tuples(sensor_silences(_messages(spark, readings), gap_seconds=60))
    assert got == _expected(readings, 60)
    assert ("a", int(DAY - 90.4), int(DAY + 30.2), 121, False) in got


def test_tumbling_windows_count_every_closed_reading_once(spark):
    readings = [(DAY + s, "a", 20.0) for s in (0, 10, 59, 60, 61, 119)] + [(DAY + 200.0, "a", 30.0)]
    windows = tumbling_sensor_averages(_messages(spark, readings)).collect()
    # The watermark is 190 s, so only the windows ending at 60 s and 120 s are closed.
    assert sorted(w.readings for w in windows) == [3, 3]
    assert all(w.t_avg == 20.0 for w in windows)
