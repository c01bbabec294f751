"""Sales reports: units per article, buyers per article, what buyers of the best seller
also bought, weekly best sellers, sales per product group and per-customer activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe.functions.keys import packed_buyer, unpacked_buyer
from wardrobe.operators.candidates import buyer_rows
from wardrobe.operators.ranking import rank_all, top_k, top_k_per_group
from wardrobe.sources import tables

K = 12


def article_unit_counts(spark: SparkSession, path: str) -> DataFrame:
    """Units per article over all rows, ranked; the order pair mining visits articles.

    One row per sold article, which the catalogue bounds, so the ranking window is small.
    """
    units = (tables.transactions(spark, path).groupBy("article_id")
             .agg(F.count(F.lit(1)).alias("units")))
    return rank_all(units, [F.col("units").desc(), F.col("article_id").asc()])


def distinct_buyers_per_article(spark: SparkSession, path: str) -> DataFrame:
    """Exact number of distinct buyers of each article."""
    return (buyer_rows(tables.transactions(spark, path)).groupBy("article_id")
            .agg(F.count_distinct("customer_id").alias("n_buyers")))


def also_bought_ranking(spark: SparkSession, path: str) -> DataFrame:
    """Every other article ranked by units bought by the buyers of the best seller.

    The best seller is a scalar subquery; its buyers are a semi-join, so buyers are never
    collected anywhere.
    """
    rows = buyer_rows(tables.transactions(spark, path)).select("customer_id", "article_id")
    units = rows.groupBy("article_id").agg(F.count(F.lit(1)).alias("units"))
    seed = top_k(units, [F.col("units").desc(), F.col("article_id").asc()], 1) \
        .select("article_id").scalar()
    seed_buyers = rows.where(F.col("article_id") == seed).select("customer_id")
    others = (rows.join(seed_buyers, "customer_id", "left_semi")
                  .where(F.col("article_id") != seed)
                  .groupBy("article_id").agg(F.count(F.lit(1)).alias("units")))
    return rank_all(others, [F.col("units").desc(), F.col("article_id").asc()])


def best_sellers_per_week(spark: SparkSession, path: str) -> DataFrame:
    """The twelve best sellers of every Monday-to-Sunday week."""
    rows = buyer_rows(tables.transactions(spark, path))
    weekly = (rows.groupBy(F.date_trunc("week", F.col("t_dat")).cast("date").alias("week_start"),
                           "article_id")
                  .agg(F.count(F.lit(1)).alias("units")))
    ranked = top_k_per_group(weekly, ["week_start"],
                             [F.col("units").desc(), F.col("article_id").asc()], K)
    return ranked.select("week_start", "rank", "article_id", "units")


def sales_by_product_group(spark: SparkSession, path: str) -> DataFrame:
    """Units, revenue, distinct buyers and unit share per product group.

    The catalogue side of the join is one row per article; adaptive execution broadcasts
    it once it has measured it.
    """
    tx = tables.transactions(spark, path)
    total = tx.select(F.count(F.lit(1))).scalar()
    groups = tables.articles(spark, path).select("article_id", "product_group_name")
    return (tx.join(groups, "article_id", "left")
              .groupBy("product_group_name")
              .agg(F.count(F.lit(1)).alias("units"), F.sum("price").alias("revenue"),
                   F.count_distinct(F.lower("customer_id")).alias("buyers"))
              .withColumn("unit_share", F.col("units") * 100.0 / total))


def customer_activity_summary(spark: SparkSession, path: str) -> DataFrame:
    """Per buyer: units, distinct articles and days, first and last day, spend, online units.

    Sets of articles and days, which tasks combine before the shuffle, let each row be read and
    shuffled once; counting distinct values would make a copy of every row for each count.
    """
    rows = tables.transactions(spark, path).where(F.col("customer_id").isNotNull())
    size = lambda name: F.size(F.collect_set(name)).cast("long")
    return rows.groupBy(packed_buyer(F.col("customer_id")).alias("buyer")).agg(
        F.count(F.lit(1)).alias("units"),
        size("article_id").alias("n_articles"),
        size("t_dat").alias("n_days"),
        F.min("t_dat").alias("first_dat"), F.max("t_dat").alias("last_dat"),
        F.sum("price").alias("spend"),
        F.count_if(F.col("sales_channel_id") == 2).alias("online_units")) \
        .select(unpacked_buyer(F.col("buyer")).alias("customer_id"), "units", "n_articles", "n_days",
                "first_dat", "last_dat", "spend", "online_units")


# Reference SQL, for DuckDB with the tables registered as views under their names.

ARTICLE_UNIT_COUNTS_SQL = """
SELECT article_id, count(*) AS units,
       CAST(row_number() OVER (ORDER BY count(*) DESC, article_id) AS INTEGER) AS rank
FROM transactions GROUP BY article_id
"""
DISTINCT_BUYERS_PER_ARTICLE_SQL = """
SELECT article_id, count(DISTINCT lower(customer_id)) AS n_buyers
FROM transactions WHERE customer_id IS NOT NULL GROUP BY article_id
"""
ALSO_BOUGHT_RANKING_SQL = """
WITH r AS (SELECT lower(customer_id) AS c, article_id FROM transactions
           WHERE customer_id IS NOT NULL),
seed AS (SELECT article_id FROM r GROUP BY article_id
         ORDER BY count(*) DESC, article_id LIMIT 1),
b AS (SELECT DISTINCT c FROM r WHERE article_id = (SELECT article_id FROM seed))
SELECT article_id, count(*) AS units,
       CAST(row_number() OVER (ORDER BY count(*) DESC, article_id) AS INTEGER) AS rank
FROM r WHERE c IN (SELECT c FROM b) AND article_id <> (SELECT article_id FROM seed)
GROUP BY article_id
"""
BEST_SELLERS_PER_WEEK_SQL = """
SELECT CAST(date_trunc('week', t_dat) AS DATE) AS week_start,
       CAST(row_number() OVER (PARTITION BY date_trunc('week', t_dat)
            ORDER BY count(*) DESC, article_id) AS INTEGER) AS rank,
       article_id, count(*) AS units
FROM transactions WHERE customer_id IS NOT NULL
GROUP BY date_trunc('week', t_dat), article_id
QUALIFY rank <= 12
"""
SALES_BY_PRODUCT_GROUP_SQL = """
SELECT a.product_group_name, count(*) AS units, sum(t.price) AS revenue,
       count(DISTINCT lower(t.customer_id)) AS buyers,
       100.0 * count(*) / (SELECT count(*) FROM transactions) AS unit_share
FROM transactions t LEFT JOIN articles a USING (article_id)
GROUP BY a.product_group_name
"""
CUSTOMER_ACTIVITY_SUMMARY_SQL = """
SELECT lower(customer_id) AS customer_id, count(*) AS units,
       count(DISTINCT article_id) AS n_articles, count(DISTINCT t_dat) AS n_days,
       min(t_dat) AS first_dat, max(t_dat) AS last_dat, sum(price) AS spend,
       count(*) FILTER (WHERE sales_channel_id = 2) AS online_units
FROM transactions WHERE customer_id IS NOT NULL GROUP BY lower(customer_id)
"""


# Segment edges in days since a buyer's last purchase, counted back from the table's
# last day: 0-6, 7-29, 30-89, 90-179 and 180 or more.
RECENCY_EDGES = (7, 30, 90, 180)


def customer_recency_segments(spark: SparkSession, path: str) -> DataFrame:
    """Buyers and their units by how long before the table's last day they last bought.

    Shows how much of the customer base the per-customer "last week" window of the
    recommender reaches only through long-inactive history.
    """
    rows = buyer_rows(tables.transactions(spark, path))
    end = rows.select(F.max("t_dat")).scalar()
    per_buyer = rows.groupBy("customer_id").agg(F.max("t_dat").alias("last_dat"),
                                                F.count(F.lit(1)).alias("units"))
    idle = F.datediff(end, F.col("last_dat"))
    segment = F.lit(len(RECENCY_EDGES))
    for i, edge in reversed(list(enumerate(RECENCY_EDGES))):
        segment = F.when(idle < edge, F.lit(i)).otherwise(segment)
    seg = F.col("segment")
    lo = F.element_at(F.array(*[F.lit(b) for b in (0,) + RECENCY_EDGES]), seg + 1)
    hi = F.element_at(F.array(*[F.lit(b - 1) for b in RECENCY_EDGES] + [F.lit(None)]), seg + 1)
    return (per_buyer.withColumn("segment", segment.cast("int"))
            .groupBy("segment")
            .agg(F.count(F.lit(1)).alias("buyers"), F.sum("units").alias("units"))
            .select("segment", lo.cast("int").alias("min_days"),
                    hi.cast("int").alias("max_days"), "buyers", "units"))


CUSTOMER_RECENCY_SEGMENTS_SQL = """
WITH r AS (SELECT lower(customer_id) AS c, t_dat FROM transactions WHERE customer_id IS NOT NULL),
b AS (SELECT c, date_diff('day', max(t_dat), (SELECT max(t_dat) FROM r)) AS idle, count(*) AS units
      FROM r GROUP BY c),
s AS (SELECT CASE WHEN idle < 7 THEN 0 WHEN idle < 30 THEN 1 WHEN idle < 90 THEN 2
                  WHEN idle < 180 THEN 3 ELSE 4 END AS segment, units FROM b)
SELECT CAST(segment AS INTEGER) AS segment,
       CAST([0, 7, 30, 90, 180][segment + 1] AS INTEGER) AS min_days,
       CAST([6, 29, 89, 179, NULL][segment + 1] AS INTEGER) AS max_days,
       count(*) AS buyers, sum(units) AS units
FROM s GROUP BY segment
"""


def last_purchase_date(spark: SparkSession, path: str) -> DataFrame:
    """Each buyer's latest purchase day: the anchor of their personal last-week window."""
    rows = buyer_rows(tables.transactions(spark, path))
    return rows.groupBy("customer_id").agg(F.max("t_dat").alias("last_dat"))


def purchase_counts(spark: SparkSession, path: str) -> DataFrame:
    """Units per buyer and article over all history, repeated rows counted."""
    rows = buyer_rows(tables.transactions(spark, path))
    return rows.groupBy("customer_id", "article_id").agg(F.count(F.lit(1)).alias("product_count"))


LAST_PURCHASE_DATE_SQL = """
SELECT lower(customer_id) AS customer_id, max(t_dat) AS last_dat
FROM transactions WHERE customer_id IS NOT NULL GROUP BY lower(customer_id)
"""
PURCHASE_COUNTS_SQL = """
SELECT lower(customer_id) AS customer_id, article_id, count(*) AS product_count
FROM transactions WHERE customer_id IS NOT NULL GROUP BY lower(customer_id), article_id
"""
