"""Approximate versions of the price percentiles, buyers per article and recent best
sellers, for logs too large to count exactly in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe.operators import sketches as SK
from wardrobe.operators.candidates import buyer_rows
from wardrobe.sources import tables

PRICE_QS = (0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99)
DAYS = 7
K = 12


def approx_price_percentiles(spark: SparkSession, path: str) -> DataFrame:
    """Price percentiles within a small fraction of a percent in rank."""
    return SK.approx_percentiles(tables.transactions(spark, path), "price", PRICE_QS)


def approx_buyers_per_article(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct buyers per article."""
    return (buyer_rows(tables.transactions(spark, path)).groupBy("article_id")
            .agg(F.greatest(SK.approx_distinct(F.col("customer_id")), F.lit(1))
                 .alias("n_buyers")))


def approx_popular_articles(spark: SparkSession, path: str) -> DataFrame:
    """Estimated twelve best sellers of the table's last seven days."""
    rows = buyer_rows(tables.transactions(spark, path)).select("t_dat", "article_id")
    since = rows.select(F.date_sub(F.max("t_dat"), DAYS - 1)).scalar()
    return SK.approx_top(rows.where(F.col("t_dat") >= since), "article_id", K)
