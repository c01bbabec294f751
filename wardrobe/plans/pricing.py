"""What price cuts do to sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardrobe.sources import tables

WEEK = 7


def price_cuts(tx: DataFrame) -> DataFrame:
    """Every day on which an article's price fell, with its units in the week before and the week
    from that day on.

    The price of a day is the one most units were sold at, the higher one on a tie. Units are
    summed by article and day first, so the windows see one row for each day of an article.
    """
    priced = tx.groupBy("article_id", "t_dat", "price").agg(F.count(F.lit(1)).alias("n"))
    daily = priced.groupBy("article_id", "t_dat").agg(
        F.sum("n").alias("units"), F.max(F.struct("n", "price"))["price"].alias("price_after"))
    by_day = Window.partitionBy("article_id").orderBy(F.unix_date("t_dat"))
    weeks = daily.select("article_id", F.col("t_dat").alias("cut_dat"), F.lag("price_after").over(by_day).alias("price_before"),
                         "price_after", F.coalesce(F.sum("units").over(by_day.rangeBetween(-WEEK, -1)), F.lit(0)).alias("units_before"),
                         F.sum("units").over(by_day.rangeBetween(0, WEEK - 1)).alias("units_after"))
    return weeks.where("price_after < price_before")


def markdown_effect(spark: SparkSession, path: str) -> DataFrame:
    """Units before and after each price cut, also of guest purchases."""
    return price_cuts(tables.transactions(spark, path))


MARKDOWN_EFFECT_SQL = """
WITH priced AS (SELECT article_id AS a, t_dat AS d, price AS p, count(*) AS n FROM transactions GROUP BY ALL),
daily AS (
  SELECT a, d, p FROM priced QUALIFY row_number() OVER (PARTITION BY a, d ORDER BY n DESC, p DESC) = 1),
cuts AS (SELECT *, lag(p) OVER (PARTITION BY a ORDER BY d) AS was FROM daily QUALIFY p < was)
SELECT a AS article_id, d AS cut_dat, was AS price_before, p AS price_after,
       (SELECT count(*) FROM transactions t WHERE t.article_id = a AND t.t_dat BETWEEN d - 7 AND d - 1) AS units_before,
       (SELECT count(*) FROM transactions t WHERE t.article_id = a AND t.t_dat BETWEEN d AND d + 6) AS units_after
FROM cuts
"""
