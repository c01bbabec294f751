"""Offline accuracy of the recommender: mean average precision at 12 on the last week,
with every part of the recommendation (personal lists, pairs, best sellers) computed
from the earlier weeks only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe.operators import candidates as C
from wardrobe.operators import pairs as P
from wardrobe.plans import recommendation as R
from wardrobe.sources import tables

K = 12
HOLDOUT_DAYS = 7


def average_precision(predicted: Column, actual: Column, k: int = K) -> Column:
    """AP@k of a predicted id list against the set of ids actually bought.

    A position is a hit when its id was bought and does not occur earlier in the list;
    AP sums precision at each hit and divides by min(|actual|, k).
    """
    hits = F.transform(predicted, lambda x, i: F.when(
        F.array_contains(actual, x) & (F.array_position(predicted, x) == i + 1), 1)
        .otherwise(0))
    gains = F.transform(hits, lambda h, i: h * F.aggregate(
        F.slice(hits, 1, i + 1), F.lit(0), lambda acc, y: acc + y) / (i + 1))
    total = F.aggregate(gains, F.lit(0.0), lambda acc, g: acc + g)
    return total / F.least(F.size(actual), F.lit(k))


def holdout_split(tx: DataFrame, days: int = HOLDOUT_DAYS) -> tuple[DataFrame, DataFrame]:
    """(training rows, holdout rows) of the purchases with a buyer: the holdout is the
    last ``days`` days of the table, training everything before."""
    rows = C.buyer_rows(tx)
    start = rows.select(F.date_sub(F.max("t_dat"), days - 1)).scalar()
    return rows.where(F.col("t_dat") < start), rows.where(F.col("t_dat") >= start)


def evaluated_buyers(train: DataFrame, hold: DataFrame, k: int = K) -> DataFrame:
    """(customer_id, ap, popular_ap) per buyer with a holdout purchase: average precision of
    the recommended list, and of the training rows' best sellers alone."""
    actual = hold.groupBy("customer_id").agg(F.collect_set("article_id").alias("actual"))
    cands = C.repurchase_candidates(train, R.DAYS)
    pairs = P.purchased_together(train)
    personal = C.personal_lists(cands, pairs, max_rank=k)
    popular = C.popular_articles(train, R.DAYS, k)
    scored = C.recommend(actual.select("customer_id"), personal, popular, k)
    best = F.coalesce(C.popular_list(popular).scalar(), F.array().cast("array<int>"))
    return scored.withColumn("best", best).join(actual, "customer_id").select(
        "customer_id", average_precision(F.col("prediction"), F.col("actual"), k).alias("ap"),
        average_precision(F.col("best"), F.col("actual"), k).alias("popular_ap"))


def holdout_map(tx: DataFrame, k: int = K, days: int = HOLDOUT_DAYS) -> DataFrame:
    """(n_customers, map12) over the buyers with a holdout purchase."""
    return evaluated_buyers(*holdout_split(tx, days), k).agg(
        F.count(F.lit(1)).alias("n_customers"), F.avg("ap").alias("map12"))


def recommendation_holdout_map12(spark: SparkSession, path: str) -> DataFrame:
    """MAP@12 of the recommender on the table's last week."""
    return holdout_map(tables.transactions(spark, path))


def recommendation_holdout_by_segment(spark: SparkSession, path: str) -> DataFrame:
    """MAP@12 on the last week by how long before it a buyer last bought, next to that of
    best sellers alone: shows where personal lists help. Buyers without earlier purchases
    are the segment ``new``."""
    train, hold = holdout_split(tables.transactions(spark, path))
    start = hold.select(F.date_sub(F.max("t_dat"), HOLDOUT_DAYS - 1)).scalar()
    gap = F.datediff(start, F.col("last_dat")) - 1
    segment = (F.when(gap < 7, "0-6").when(gap < 30, "7-29").when(gap < 90, "30-89")
               .when(gap < 180, "90-179").when(gap >= 180, "180+").otherwise("new"))
    return (evaluated_buyers(train, hold).join(C.last_purchase(train), "customer_id", "left")
            .groupBy(segment.alias("segment"))
            .agg(F.count(F.lit(1)).alias("n_customers"), F.avg("ap").alias("map12"),
                 F.avg("popular_ap").alias("popular_map12")))


def pair_score_stability(spark: SparkSession, path: str) -> DataFrame:
    """How many articles keep their co-purchase partner when the last week is left out:
    tells how often pairs must be mined again."""
    tx = tables.transactions(spark, path)
    full = P.purchased_together(tx).select("article_id", "paired_article_id")
    earlier = P.purchased_together(holdout_split(tx)[0]).select(
        "article_id", F.col("paired_article_id").alias("before"))
    same = F.col("before") == F.col("paired_article_id")
    return full.join(earlier, "article_id", "left").agg(
        F.count("before").alias("n_articles"), F.count_if(same).alias("n_same"),
        F.count_if(F.col("before").isNull()).alias("n_new")).withColumn(
        "share_same", F.col("n_same") / F.nullif(F.col("n_articles"), F.lit(0)))


# Reference SQL: the recommender's SQL over the training rows, scored on the holdout.
_TRAINED_LISTS = (R._FULL_LISTS.replace("FROM transactions", "FROM train")
                  .replace("FROM targets t", "FROM holdout_buyers t"))

RECOMMENDATION_HOLDOUT_MAP12_SQL = f"""
WITH hold_start AS (
  SELECT max(t_dat) - 6 AS start_dat FROM transactions WHERE customer_id IS NOT NULL),
train AS (
  SELECT * FROM transactions
  WHERE customer_id IS NOT NULL AND t_dat < (SELECT start_dat FROM hold_start)),
holdout AS (
  SELECT lower(customer_id) AS customer_id, list(DISTINCT article_id) AS actual
  FROM transactions
  WHERE customer_id IS NOT NULL AND t_dat >= (SELECT start_dat FROM hold_start)
  GROUP BY lower(customer_id)),
holdout_buyers AS (SELECT customer_id FROM holdout),
{_TRAINED_LISTS},
scored AS (
  SELECT f.customer_id, f.l[1:12] AS p, h.actual
  FROM full_lists f JOIN holdout h USING (customer_id)),
positions AS (
  SELECT customer_id, actual, p, unnest(p) AS x, unnest(range(1, len(p) + 1)) AS i FROM scored),
hits AS (
  SELECT customer_id, actual, i,
         CASE WHEN list_contains(actual, x) AND list_position(p, x) = i THEN 1 ELSE 0 END AS h
  FROM positions),
gains AS (
  SELECT customer_id, actual, i, h,
         sum(h) OVER (PARTITION BY customer_id ORDER BY i) AS cum FROM hits),
ap AS (
  SELECT customer_id,
         sum(CASE WHEN h = 1 THEN cum / i ELSE 0 END) / least(len(any_value(actual)), 12) AS ap
  FROM gains GROUP BY customer_id)
SELECT count(*) AS n_customers, avg(coalesce(a.ap, 0)) AS map12
FROM scored s LEFT JOIN ap a USING (customer_id)
"""

PAIR_SCORE_STABILITY_SQL = f"""
WITH hold_start AS (SELECT max(t_dat) - 6 AS d FROM transactions WHERE customer_id IS NOT NULL),
train AS (SELECT * FROM transactions WHERE t_dat < (SELECT d FROM hold_start)),
now AS (WITH {R._PAIRS} SELECT * FROM pairs),
earlier AS (WITH {R._PAIRS.replace("FROM transactions", "FROM train")} SELECT * FROM pairs)
SELECT count(e.article_id) AS n_articles,
       count(*) FILTER (WHERE e.paired_article_id = n.paired_article_id) AS n_same,
       count(*) FILTER (WHERE e.article_id IS NULL) AS n_new,
       count(*) FILTER (WHERE e.paired_article_id = n.paired_article_id)
         / nullif(count(e.article_id), 0) AS share_same
FROM now n LEFT JOIN earlier e USING (article_id)
"""
