"""Each query with an exact answer, checked against reference SQL run in DuckDB.

The SQL is written beside the query it states, in the library, and reads
the raw tables as views of the same names. Both the sf0.01 tables and the
small tables with NULLs, repeated rows and repeated keys are checked.
"""

from __future__ import annotations

import pytest

from tessera.plans import  lake, sensors
from tests.oracle import assert_same


def test_gold_matches_sql_apart_from_its_clock(spark, sf):
    gold = lake.run_gold_athlete_stats(spark, sf)
    assert gold.where("timestamp IS NULL").count() == 0
    assert_same(gold.drop("timestamp"), lake.GOLD_ATHLETE_STATS_SQL, sf)
