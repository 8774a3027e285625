"""The training table on small made-up results: rows without a year or an athlete, and repeated rows."""

from tessera.plans import athletes
from tessera.plans.lake import ATHLETE_BIO_SCHEMA, EVENT_RESULTS_SCHEMA


def results(spark, rows):
    """Result rows from (edition, country, athlete_id, medal)."""
    return spark.createDataFrame(
        [(edition, 1, noc, "Rowing", "Eights", 7, "A", athlete, "1", medal, "True") for edition, noc, athlete, medal in rows], EVENT_RESULTS_SCHEMA)


def profiles(spark, rows):
    """Profiles from (athlete_id, name, height, weight)."""
    return spark.createDataFrame([(i, name, "Male", None, h, w, None, None, None, None) for i, name, h, w in rows], ATHLETE_BIO_SCHEMA)


BIO = [(1, "a", "180", "80"), (1, "a", "180", "80"), (1, "b", "190", "70,5"), (2, "c", "tall", "60")]


def test_rows_without_a_year_or_athlete_keep_what_is_known(spark, tmp_path):
    rows = [("2000 Summer", "GER", 1, "Gold"), ("2000 Summer", "GER", 1, "Gold"), ("2004 Summer", "GER", 1, None), ("Summer", "GER", 1, "Gold"),
            ("2004 Summer", "GER", None, "Silver"), ("2004 Summer", None, 2, "Bronze"), ("2008 Summer", "GER", 2, "Gold"), (None, None, None, None)]
    found = athletes.result_features(results(spark, rows), profiles(spark, BIO), str(tmp_path / "features"))
    known = {(r.edition, r.country_noc, r.athlete_id): (r.athlete_starts, r.athlete_medals, r.country_medals, r.height, r.weight) for r in found.collect()}
    assert found.count() == len(known) == 7
    assert known == {
        ("2000 Summer", "GER", 1): (0, 0, 0, 185.0, 75.25), ("2004 Summer", "GER", 1): (1, 1, 1, 185.0, 75.25),
        ("Summer", "GER", 1): (None, None, None, 185.0, 75.25), ("2004 Summer", "GER", None): (None, None, 1, None, None),
        ("2004 Summer", None, 2): (0, 0, None, None, None), ("2008 Summer", "GER", 2): (1, 1, 2, None, None),
        (None, None, None): (None, None, None, None, None)}


def test_results_are_read_once_for_all_features(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = results(spark, [("2000 Summer", "GER", i, None) for i in range(10)])
    assert athletes.result_features(rows.mapInArrow(counted, rows.schema), profiles(spark, BIO), str(tmp_path / "features")).count() == 10
    assert read.value == 10
