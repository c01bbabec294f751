"""Candidate generation for the recommender.

A buyer is the lower-cased ``customer_id``: store rows may spell the same buyer in upper
case. Rows without a customer are guest purchases and have no buyer. Every row is one
unit sold, so repeated rows are counted, never de-duplicated.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardrobe.functions.keys import buyer
from wardrobe.operators.ranking import ordered_items, top_k


def buyer_rows(tx: DataFrame) -> DataFrame:
    """Purchase rows that have a buyer, with ``customer_id`` lower-cased."""
    return (tx.where(F.col("customer_id").isNotNull())
              .withColumn("customer_id", buyer(F.col("customer_id"))))


def last_purchase(rows: DataFrame) -> DataFrame:
    """Each buyer's latest purchase day; one small row per buyer."""
    return rows.groupBy("customer_id").agg(F.max("t_dat").alias("last_dat"))


def recent_purchases(tx: DataFrame, days: int = 7) -> DataFrame:
    """Every purchase row from the ``days`` days ending at that buyer's own last purchase.

    The last day is aggregated per buyer and joined back instead of computed with a
    window over raw rows: the aggregate combines map-side, and adaptive execution can
    split a buyer with a huge share of the rows when it joins them back.
    """
    rows = buyer_rows(tx).select("t_dat", "customer_id", "article_id")
    diff = F.datediff(F.col("last_dat"), F.col("t_dat"))
    return (rows.join(last_purchase(rows), "customer_id")
                .withColumn("diff_dat", diff)
                .where(F.col("diff_dat").between(0, days - 1))
                .select("t_dat", "customer_id", "article_id", "last_dat", "diff_dat"))


def repurchase_candidates(tx: DataFrame, days: int = 7) -> DataFrame:
    """One row per buyer and article bought in the buyer's last ``days`` days, ranked.

    ``product_count`` is the units bought in that window, ``last_dat`` the latest day,
    and ``rank`` orders a buyer's articles by units, then recency, then article id.

    ``recent_purchases`` keeps only the last days of every buyer, and those rows are combined
    per article map-side, so the ranking never sees a buyer's whole history.
    """
    cands = recent_purchases(tx, days).groupBy("customer_id", "article_id").agg(
        F.count(F.lit(1)).alias("product_count"), F.max("t_dat").alias("last_dat"))
    w = Window.partitionBy("customer_id").orderBy(
        F.col("product_count").desc(), F.col("last_dat").desc(), F.col("article_id").asc())
    return cands.withColumn("rank", F.row_number().over(w))


def paired_candidates(cands: DataFrame, pairs: DataFrame) -> DataFrame:
    """The partner of each candidate article, placed by the best rank that led to it.

    ``pairs`` holds at most one row per catalogue article, so adaptive execution can
    broadcast it after measuring it; otherwise it is a shuffled join.
    """
    return (cands.select("customer_id", "article_id", "rank")
                 .join(pairs.select("article_id", "paired_article_id"), "article_id")
                 .groupBy("customer_id", "paired_article_id")
                 .agg(F.min("rank").alias("seed_rank"))
                 .select("customer_id", F.col("paired_article_id").alias("article_id"),
                         "seed_rank"))


def personal_entries(cands: DataFrame, pairs: DataFrame, max_rank: int | None = None
                     ) -> DataFrame:
    """(customer_id, pos, tier, item): each candidate's own article (tier 0) and its
    partner (tier 1), both placed at the candidate's rank.

    Each candidate row is looked up in ``pairs`` once (a left join; the pairs table has
    at most one row per catalogue article), so the candidates have a single consumer.
    With ``max_rank`` only the first ``max_rank`` candidates are used.
    """
    own = cands.select("customer_id", "article_id", F.col("rank").alias("pos"))
    if max_rank is not None:
        own = own.where(F.col("pos") <= max_rank)
    looked_up = own.join(pairs.select("article_id", "paired_article_id"), "article_id", "left")
    entries = looked_up.select("customer_id", "pos", F.inline(F.array(
        F.struct(F.lit(0).alias("tier"), F.col("article_id").alias("item")),
        F.struct(F.lit(1).alias("tier"), F.col("paired_article_id").alias("item")))))
    return entries.where(F.col("item").isNotNull())


def personal_lists(cands: DataFrame, pairs: DataFrame, max_rank: int | None = None) -> DataFrame:
    """Per buyer: own candidates in rank order, then partners not already listed.

    The entries are collected in one aggregation by buyer and merged with a sort on
    (tier, rank) and ``array_distinct``, which keeps each article's first place. With
    ``max_rank`` only the first ``max_rank`` own articles and their partners are used,
    which leaves the first ``max_rank`` entries of the list unchanged.
    """
    return ordered_items(personal_entries(cands, pairs, max_rank), ["customer_id"], "item",
                         ["tier", "pos"], "prediction", distinct=True)


def popular_articles(tx: DataFrame, days: int = 7, k: int = 12,
                     since: datetime.date | None = None) -> DataFrame:
    """The ``k`` articles with most units in the last ``days`` days of the table, or from the
    day ``since`` on.

    The window start is a scalar subquery over the same rows, computed once; the top-k
    keeps at most ``k`` rows per task before merging.
    """
    rows = tx.where(F.col("customer_id").isNotNull()).select("t_dat", "article_id")
    start = (F.lit(since) if since is not None
             else rows.select(F.date_sub(F.max("t_dat"), days - 1)).scalar())
    units = (rows.where(F.col("t_dat") >= start)
                 .groupBy("article_id").agg(F.count(F.lit(1)).alias("units")))
    return top_k(units, [F.col("units").desc(), F.col("article_id").asc()], k)


def popular_list(popular: DataFrame) -> DataFrame:
    """The ranked best sellers as a single one-row array column ``popular``."""
    return popular.agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "article_id"))),
                                   lambda e: e["article_id"]).alias("popular"))


def recommend(targets: DataFrame, personal: DataFrame, popular: DataFrame, k: int = 12,
              dedupe: bool = False) -> DataFrame:
    """For every target row: its personal list, then the best sellers, cut to ``k``.

    Targets match buyers by lower-cased id and keep their own spelling. A target without
    purchases gets the best sellers alone. The best sellers enter as a scalar subquery
    of at most ``k`` ids, so no join is needed to attach them. With ``dedupe`` later
    repeats are dropped before the cut.
    """
    best = popular_list(popular).scalar()
    scored = (targets.select("customer_id", buyer(F.col("customer_id")).alias("buyer"))
                     .join(personal.withColumnRenamed("customer_id", "buyer"), "buyer", "left"))
    full = F.concat(F.coalesce(F.col("prediction"), F.array().cast("array<int>")),
                    F.coalesce(best, F.array().cast("array<int>")))
    if dedupe:
        full = F.array_distinct(full)
    return scored.select("customer_id", F.slice(full, 1, k).alias("prediction"))
