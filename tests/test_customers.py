"""Customer jobs on small made-up purchases, and what segments promise on the given tables."""

import datetime
import random
import re

import pytest

from tessera.operators.quantiles import exact_quantiles
from tessera.plans import customers
from tests.oracle import assert_same, data_dir, spark_rows

PURCHASES = "purchase_id long, user_id long, product_id long, date date, quantity int"
PRODUCTS = "product_id long, product_name string, category string, price double"
DAY = datetime.date(2026, 1, 15)


def bought(spark, pairs):
    return spark.createDataFrame([(i, u, p, DAY, 1) for i, (u, p) in enumerate(pairs)], PURCHASES)


def test_a_user_who_bought_everything_counts_for_every_pair(spark):
    rng = random.Random(1)
    pairs = [(0, p) for p in range(300)] + [(u, rng.randrange(300)) for u in range(1, 200) for _ in range(5)]
    sets = {}
    for u, p in pairs:
        sets.setdefault(p, set()).add(u)
    table = customers.baskets(bought(spark, pairs))
    for block in (7, 200):
        found = {(r.product_id, r.other_product_id): r.common_buyers for r in customers.product_pairs(table, block).collect()}
        assert found == {(a, b): len(sets[a] & sets[b]) for a in sets for b in sets if a < b}


def test_similar_products_and_recommendations_by_hand(spark):
    table = bought(spark, [(1, 10), (1, 10), (1, 20), (2, 10), (2, 20), (2, 30), (3, 30), (4, 40), (None, 10), (5, None)])
    found = {(r.product_id, r["rank"]): (r.other_product_id, r.common_buyers, r.similarity) for r in customers.also_bought(table).collect()}
    assert found == {(10, 1): (20, 2, 1.0), (10, 2): (30, 1, 1 / 3), (20, 1): (10, 2, 1.0), (20, 2): (30, 1, 1 / 3),
                     (30, 1): (10, 1, 1 / 3), (30, 2): (20, 1, 1 / 3)}
    offers = {(r.user_id, r["rank"]): (r.product_id, r.score) for r in customers.recommend_products(table).collect()}
    assert offers == {(1, 1): (30, 0.666667), (3, 1): (10, 0.333333), (3, 2): (20, 0.333333)}


def test_products_that_several_others_point_to_are_ranked_once(spark):
    baskets = {1: (1, 2), 2: (1, 2, 3, 4), 3: (1, 2, 3, 4), 4: (5, 6), 5: (5,), 6: ()}
    table = bought(spark, [(u, p) for u, products in baskets.items() for p in products] * 2 + [(None, 1), (7, None)])
    offers = customers.recommend_products(table, n=1)
    # Products 1 and 2 both point to 3 and 4, each with 2 common buyers out of 3; the tie goes to 3.
    assert sorted(tuple(r) for r in offers.collect()) == [(1, 1, 3, 1.333333), (5, 1, 6, 0.5)]
    more = customers.recommend_products(table, n=5)
    assert sorted(tuple(r) for r in more.collect()) == [(1, 1, 3, 1.333333), (1, 2, 4, 1.333333), (5, 1, 6, 0.5)]
    assert customers.recommend_products(table.limit(0)).count() == 0


def test_all_scores_of_a_user_are_shuffled_once(spark):
    offers = customers.recommend_products(bought(spark, [(1, 1), (1, 2), (2, 1)]))
    plan = offers._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(user_id#\w+, \d+\), REPARTITION_BY_COL", plan)) == 1
    assert not re.search(r"Exchange hashpartitioning\(user_id#\w+, (other_)?product_id", plan)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_segments_are_whole_and_users_are_nearest_to_their_own(spark, scale):
    found = customers.run_customer_segments(spark, data_dir(scale)).cache()
    assert_same(found.drop("segment"), customers.BUYER_MEASURES_SQL, data_dir(scale))
    rows = spark_rows(found)
    assert set(rows.segment) == {0, 1, 2, 3}
    assert rows.groupby(customers.MEASURES).segment.nunique().max() == 1
    import numpy as np
    x = np.stack([np.log1p(rows.lines.clip(lower=0).astype(float)), np.log1p(rows.total_spent.clip(lower=0)), rows.days_since_last.astype(float)], 1)
    x = (x - x.mean(0)) / x.std(0)
    means = np.stack([x[rows.segment == s].mean(0) for s in range(4)])
    far = ((x[:, None] - means) ** 2).sum(2)
    assert (far[np.arange(len(x)), rows.segment] <= far.min(1) + 1e-9).mean() >= 0.99
    found.unpersist()


def test_few_distinct_users_are_a_segment_each(spark):
    goods = spark.createDataFrame([(1, "a", "x", 2.0), (2, "b", "x", 90.0)], PRODUCTS)
    table = bought(spark, [(1, 1), (2, 1), (3, 2), (4, 2), (5, 2), (5, 2)])
    found = {r.user_id: r.segment for r in customers.customer_segments(table, goods).collect()}
    assert found[1] == found[2] != found[3] == found[4] != found[5] != found[1] and set(found.values()) == {0, 1, 2}
    same = {r.segment for r in customers.customer_segments(table.where("product_id = 1"), goods).collect()}
    assert same == {0}
    assert customers.customer_segments(table.limit(0), goods).count() == 0


def test_months_without_buyers_appear_with_none(spark):
    days = [(1, datetime.date(2025, 11, 3)), (1, datetime.date(2026, 2, 1)), (2, datetime.date(2025, 11, 30)), (3, datetime.date(2026, 1, 1))]
    table = spark.createDataFrame([(i, u, 1, d, 1) for i, (u, d) in enumerate(days * 2)], PURCHASES)
    found = sorted(tuple(r) for r in customers.buyer_retention(table).collect())
    first, third = datetime.date(2025, 11, 1), datetime.date(2026, 1, 1)
    assert found == [(first, 0, 2, 2, 1.0), (first, 1, 2, 0, 0.0), (first, 2, 2, 0, 0.0), (first, 3, 2, 1, 0.5),
                     (third, 0, 1, 1, 1.0), (third, 1, 1, 0, 0.0)]
    assert customers.buyer_retention(table.limit(0)).count() == 0


def test_percentiles_of_large_and_small_groups_are_exact(spark):
    import numpy as np
    rng = random.Random(3)
    large, small = [int(rng.gauss(0, 1e6)) for _ in range(20_000)], [5, 5, 7]
    table = spark.createDataFrame([(None, v) for v in large] + [("b", v) for v in small] + [("c", None)], "g string, v long")
    found = {r.g: (r.a, r.b, r.c) for r in exact_quantiles(table.repartition(8), ["g"], "v", {"a": 0.5, "b": 0.9, "c": 1.0}).collect()}
    assert found["b"] == (5, pytest.approx(6.6), 7) and set(found) == {None, "b"}
    assert found[None] == pytest.approx(tuple(np.quantile(large, [0.5, 0.9, 1.0])))
