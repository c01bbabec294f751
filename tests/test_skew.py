"""A buyer holding a third of all purchase rows and a basket large enough to be sliced:
the recommender's queries still equal their SQL definitions, and results do not depend
on the number of shuffle partitions."""

import datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duckdb_result
from tests.conftest import ODD
from wardrobe.plans import recommendation as R
from wardrobe.sources import tables

# A made-up store account for the test that buys most of the catalogue, many times over.
HOT_BUYER = "f" * 48 + "0123456789abcdef"


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed"))
    tx = tables.transactions(spark, ODD)
    n = tx.count()
    articles = [r.article_id for r in tables.articles(spark, ODD).select("article_id").collect()]
    hot_rows = [(datetime.date(2024, 5, 1) + datetime.timedelta(days=i % 40),
                 HOT_BUYER.upper() if i % 7 == 0 else HOT_BUYER,
                 articles[(i * 7) % 800], 9.99, 1 + i % 2)
                for i in range(n // 2)]
    hot = spark.createDataFrame(hot_rows, tx.schema)
    tx.unionByName(hot).repartition(4).write.parquet(f"{folder}/transactions.parquet")
    for name in ("customers", "articles", "targets"):
        tables.read_table(spark, ODD, name).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", ["repurchase_candidates", "purchased_together",
                                  "personal_candidates", "recommend_top12"])
def test_hot_buyer_matches_sql(spark, skewed, name):
    sql = getattr(R, f"{name.upper()}_SQL")
    assert_same(getattr(R, name)(spark, skewed), duckdb_result(skewed, sql))


def test_hot_buyer_is_sliced(spark, skewed):
    hot = tables.transactions(spark, skewed).where(F.lower("customer_id") == HOT_BUYER)
    assert hot.select("article_id").distinct().count() > 512


def test_partition_count_does_not_change_results(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted((r.customer_id, tuple(r.prediction))
                                  for r in R.recommend_top12(spark, ODD).collect()))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
