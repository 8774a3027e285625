"""Athlete ratings equal the solution of the full system of equations."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from tessera.plans.ratings import athlete_ratings
from tessera.sources.files import read_table
from tests.oracle import data_dir


def solve(rows) -> dict:
    """Ratings by (athlete, sport), from one dense matrix per sport."""
    sports = defaultdict(lambda: defaultdict(list))
    for r in set(rows):
        place = (r.pos or "").removeprefix("=")
        if r.athlete_id is not None and place.isascii() and place.isdigit():
            sports[r.sport][r.edition, r.event].append((r.athlete_id, int(place)))
    ratings = {}
    for sport, fields in sports.items():
        fields = [f for f in fields.values() if len(f) > 1]
        index = {a: i for i, a in enumerate(sorted({a for f in fields for a, _ in f}))}
        matrix, right = np.eye(len(index)), np.full(len(index), 1000.0)
        starts = np.zeros(len(index), int)
        for f in fields:
            for k, (a, place) in enumerate(f):
                others = [p for j, (_, p) in enumerate(f) if j != k]
                share = sum((p > place) + (p == place) / 2 for p in others) / len(others)
                right[index[a]] += 1000 * (share - 0.5)
                matrix[index[a], index[a]] += 1
                starts[index[a]] += 1
                for b, _ in f:
                    matrix[index[a], index[b]] -= 1 / len(f)
        solution = np.linalg.solve(matrix, right)
        ratings |= {(a, sport): (starts[i], solution[i]) for a, i in index.items()}
    return ratings


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ratings_solve_the_equations(spark, scale):
    results = read_table(spark, data_dir(scale), "athlete_event_results")
    want = solve(results.collect())
    got = {(r.athlete_id, r.sport): (r.starts, r.rating) for r in athlete_ratings(results).collect()}
    assert got.keys() == want.keys() and want
    for key, (starts, rating) in want.items():
        assert got[key][0] == starts
        assert abs(got[key][1] - rating) <= 0.002


def test_ties_and_tables_without_places(spark):
    columns = "edition string, sport string, event string, athlete_id long, pos string"
    tied = [("G", "S", "E", 1, "=1"), ("G", "S", "E", 2, "=1"), ("G", "S", "alone", 1, "1"), ("G", "S", "E", 3, "DNF"), ("G", "S", "E", None, "3")]
    got = sorted(map(tuple, athlete_ratings(spark.createDataFrame(tied, columns)).collect()))
    assert got == [(1, "S", 1, 1000.0), (2, "S", 1, 1000.0)]
    assert athlete_ratings(spark.createDataFrame(tied[3:], columns)).count() == 0
