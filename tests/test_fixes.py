"""Irregular ids and texts, constant columns, stored pairs, and accuracy worked by hand."""

import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import SMALL
from wardrobe.operators import candidates as C
from wardrobe.operators import pairs as P
from wardrobe.plans import cleaning, customers, recommendation
from wardrobe.plans.evaluation import average_precision
from wardrobe.sources import files
from wardrobe.sources.schemas import CUSTOMERS, TRANSACTIONS
from wardrobe.streaming.daily_sales import current_daily_channel_sales, run_daily_channel_sales

DAY = datetime.date(2024, 5, 1)


def _purchases(spark, rows):
    return spark.createDataFrame([(DAY, buyer, article, 1.0, 1) for buyer, article in rows], TRANSACTIONS)


def test_buyers_without_a_hex_id_have_pairs(spark):
    tx = _purchases(spark, [("store-account", 1), ("STORE-account", 2), ("other", 3), (None, 1), (None, 3)])
    pairs = {(r.article_id, r.paired_article_id) for r in P.purchased_together(tx).collect()}
    assert pairs == {(1, 2), (2, 1)}
    assert C.repurchase_candidates(tx, 7).where("customer_id = 'store-account'").count() == 2


def test_customer_texts_that_look_missing_survive_csv(spark, scratch):
    rows = [("a", None, None, "NA", "null", 1.0, "x"), ("b", 1.0, None, None, "", None, "NaN")]
    spark.createDataFrame(rows, CUSTOMERS).write.parquet(f"{scratch}/customers.parquet")
    assert sorted(map(tuple, cleaning.customers_csv_round_trip(spark, scratch).collect())) == rows


def test_correlation_of_a_constant_flag_is_null(spark, scratch):
    rows = [("a", None, 1.0, None, None, 1.0, "x"), ("b", None, None, None, None, None, "x")]
    spark.createDataFrame(rows, CUSTOMERS).write.parquet(f"{scratch}/customers.parquet")
    assert customers.flag_correlation(spark, scratch).first() == (2, None)


def test_best_sellers_from_a_given_day(spark):
    rows = [(DAY, "a", 1, 1.0, 1), (DAY + datetime.timedelta(days=1), "a", 2, 1.0, 1)]
    tx = spark.createDataFrame(rows, TRANSACTIONS)
    later = C.popular_articles(tx, since=DAY + datetime.timedelta(days=1))
    assert [r.article_id for r in later.collect()] == [2]


def test_scoring_from_stored_pairs(spark, scratch):
    recommendation.mine_pairs(spark, SMALL, f"{scratch}/pairs")
    stored = recommendation.recommend_top12(spark, SMALL, pairs_path=f"{scratch}/pairs")
    assert sorted(stored.collect()) == sorted(recommendation.recommend_top12(spark, SMALL).collect())
    before = files.read_stored(spark, f"{scratch}/pairs").count()
    assert recommendation.mine_pairs(spark, SMALL, f"{scratch}/pairs").count() == before


def test_a_failed_rerun_leaves_the_stored_table(spark, scratch):
    path = f"{scratch}/table"
    files.write_table(spark.range(3), path)
    with pytest.raises(Exception, match="made up"):
        files.write_table(spark.range(9).where(F.when(F.col("id") < 8, True).otherwise(
            F.raise_error(F.lit("made up failure")).cast("boolean"))), path)
    assert files.read_stored(spark, path).count() == 3
    files.write_table(spark.range(5), path)
    assert files.read_stored(spark, path).count() == 5


def test_average_precision_by_hand(spark):
    # Hits at places 1 and 3, a repeat at 4 that does not count: (1/1 + 2/3) / 3 bought.
    lists = spark.createDataFrame([([5, 9, 7, 5], [5, 7, 8])], "p array<int>, a array<int>")
    assert abs(lists.select(average_precision(F.col("p"), F.col("a"))).first()[0] - 5 / 9) < 1e-12


def test_continuous_stream_returns_the_running_query(spark, scratch):
    query = run_daily_channel_sales(spark, SMALL, f"{scratch}/out", f"{scratch}/progress",
                                    continuous="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
        assert current_daily_channel_sales(spark, f"{scratch}/out").count() > 0
    finally:
        query.stop()
