"""Approximate queries stay inside their stated error bounds."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import MEDIUM, ODD
from wardrobe.operators.candidates import popular_articles
from wardrobe.plans import approximate as AP
from wardrobe.plans.sales import distinct_buyers_per_article
from wardrobe.sources import tables

PATHS = pytest.mark.parametrize("path", [MEDIUM, ODD], ids=["sf0.01", "odd"])


@PATHS
def test_percentiles_within_one_percent_of_rank(spark, path):
    prices = sorted(r.price for r in tables.transactions(spark, path).select("price").collect()
                    if r.price is not None)
    n = len(prices)
    for r in AP.approx_price_percentiles(spark, path).collect():
        below = sum(1 for p in prices if p < r.price)
        at_or_below = sum(1 for p in prices if p <= r.price)
        assert below <= (r.q + 0.01) * n and at_or_below >= (r.q - 0.01) * n


@PATHS
def test_distinct_buyers_close(spark, path):
    exact = distinct_buyers_per_article(spark, path)
    est = AP.approx_buyers_per_article(spark, path).withColumnRenamed("n_buyers", "est")
    both = exact.join(est, "article_id", "full").collect()
    assert all(r.est is not None and r.n_buyers is not None for r in both)
    errs = [abs(r.est - r.n_buyers) / r.n_buyers for r in both]
    assert max(errs) <= 0.3 and sum(e <= 0.1 for e in errs) >= 0.95 * len(errs)
    assert min(r.est for r in both) >= 1


@PATHS
def test_popular_counts_bounded(spark, path):
    tx = tables.transactions(spark, path)
    rows = tx.where(F.col("customer_id").isNotNull())
    since = rows.agg(F.date_sub(F.max("t_dat"), 6)).collect()[0][0]
    window = rows.where(F.col("t_dat") >= since)
    w = window.count()
    exact = {r.article_id: r["count"] for r in window.groupBy("article_id").count().collect()}
    twelfth = sorted(exact.values(), reverse=True)[min(11, len(exact) - 1)]
    got = AP.approx_popular_articles(spark, path).collect()
    assert len(got) == min(12, len(exact)) and len({r.article_id for r in got}) == len(got)
    assert sorted(r.rank for r in got) == list(range(1, len(got) + 1))
    for r in got:
        assert abs(r.units - exact[r.article_id]) <= 0.01 * w
        assert exact[r.article_id] >= twelfth - 0.02 * w
    top = {r.article_id for r in popular_articles(tx).collect()}
    assert len(top & {r.article_id for r in got}) >= 6
