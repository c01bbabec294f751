"""Basket rules and recommender accuracy by segment, on small and larger tables."""

import datetime

from tests.compare import assert_same, duckdb_result
from tests.conftest import MEDIUM
from wardrobe.plans import baskets, evaluation
from wardrobe.sources.schemas import TRANSACTIONS

DAY = datetime.date(2024, 5, 1)


def test_rules_by_hand(spark):
    # Baskets: {1, 2}, {1, 2} (spelt in two cases, one unit repeated), {1}, {3}.
    rows = [("a", 1, 1), ("A", 2, 1), ("a", 2, 1), ("b", 1, 1), ("b", 2, 1), ("a", 1, 2), ("c", 3, 1), (None, 2, 1)]
    tx = spark.createDataFrame([(DAY, c, article, 1.0, channel) for c, article, channel in rows], TRANSACTIONS)
    found = {tuple(r)[:3]: (round(r.confidence, 6), round(r.lift, 6)) for r in baskets.pair_rules(tx, 2).collect()}
    assert found == {(1, 2, 2): (0.666667, 1.333333), (2, 1, 2): (1.0, 1.333333)}


def test_rules_equal_sql(spark):
    got = baskets.basket_rules(spark, MEDIUM)
    assert got.count() > 0
    assert_same(got, duckdb_result(MEDIUM, baskets.BASKET_RULES_SQL))


def test_segments_add_up_to_the_whole(spark):
    parts = evaluation.recommendation_holdout_by_segment(spark, MEDIUM).collect()
    n, score = evaluation.recommendation_holdout_map12(spark, MEDIUM).first()
    assert sum(p.n_customers for p in parts) == n
    assert abs(sum(p.n_customers * p.map12 for p in parts) / n - score) < 1e-9
    assert all(p.map12 == p.popular_map12 for p in parts if p.segment == "new")


def test_baskets_are_stored_as_sorted_articles(spark):
    rows = [("a", 2, 1), ("A", 1, 1), ("a", 2, 1), ("a", 3, 2), ("b", 1, 1), (None, 2, 1)]
    tx = spark.createDataFrame([(DAY, c, article, 1.0, channel) for c, article, channel in rows], TRANSACTIONS)
    assert sorted(r[0] for r in baskets.shopping_baskets(tx).collect()) == [[1], [1, 2], [3]]


def test_a_row_for_each_article_with_those_after_it(spark):
    rows = spark.createDataFrame([([1, 2, 3],), ([],)], "items array<int>")
    assert sorted(map(tuple, baskets.each_with_later(rows).collect())) == [(1, [2, 3]), (2, [3]), (3, [])]
