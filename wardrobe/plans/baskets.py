"""Basket analysis: which articles are bought in the same shopping trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe.functions.keys import buyer_digest
from wardrobe.operators.pairs import pair_key, split_pair_key
from wardrobe.session import materialize
from wardrobe.sources import tables

MIN_BASKETS = 10
RARE = 100_000  # a set counts if it is in one of so many baskets


def shopping_baskets(tx: DataFrame) -> DataFrame:
    """(items): the sorted different articles of every basket, stored one row per basket.

    The log has no receipt number: a basket is what a buyer bought on one day through one
    channel. Whose it was matters no more once it is put together.
    """
    rows = tx.where(F.col("customer_id").isNotNull())
    basket = [buyer_digest(F.col("customer_id")).alias("buyer"), "t_dat", "sales_channel_id"]
    return materialize(rows.groupBy(*basket).agg(F.array_sort(F.collect_set("article_id")).alias("items"))
                           .select("items"), "baskets")


def each_with_later(rows: DataFrame, *others: str) -> DataFrame:
    """For each of a row's sorted ``items`` a row with this ``article_id`` and the ``items`` after it."""
    later = F.slice("items", F.col("place") + 2, F.size("items"))
    return rows.select(*others, "items", F.posexplode("items").alias("place", "article_id")) \
               .select(*others, "article_id", later.alias("items"))


def frequent_pairs(baskets: DataFrame, least: int) -> DataFrame:
    """(article_id, other, n_baskets) of the pairs in at least so many baskets, smaller id first."""
    pairs = each_with_later(baskets).select("article_id", F.explode("items").alias("other"))
    return (pairs.groupBy(pair_key(F.col("article_id"), F.col("other")).alias("pair"))
                 .agg(F.count(F.lit(1)).alias("n_baskets")).where(F.col("n_baskets") >= least)
                 .select(*(c.alias(n) for c, n in zip(split_pair_key(F.col("pair")), ["article_id", "other"])), "n_baskets"))


def pair_rules(tx: DataFrame, min_baskets: int = MIN_BASKETS) -> DataFrame:
    """Confidence and lift of every ordered article pair found in ``min_baskets`` baskets.

    A basket holds its articles in one row, so its pairs are listed where it is read, each in one
    direction, and only their counts are shuffled.
    """
    baskets = shopping_baskets(tx)
    n_all = baskets.count()
    sold = baskets.select(F.explode("items").alias("article_id")).groupBy("article_id").agg(F.count(F.lit(1)).alias("n"))
    met = frequent_pairs(baskets, min_baskets)
    ends = F.array(F.struct(F.col("article_id").alias("article_id"), F.col("other").alias("paired_article_id")),
                   F.struct(F.col("other").alias("article_id"), F.col("article_id").alias("paired_article_id")))
    both = met.select("n_baskets", F.inline(ends))
    partner = sold.select(F.col("article_id").alias("paired_article_id"), F.col("n").alias("n_partner"))
    confidence = F.col("n_baskets") / F.col("n")
    return both.join(sold, "article_id").join(partner, "paired_article_id").select(
        "article_id", "paired_article_id", "n_baskets", confidence.alias("confidence"),
        (confidence * n_all / F.col("n_partner")).alias("lift"))


def basket_rules(spark: SparkSession, path: str) -> DataFrame:
    """Articles bought together in one trip, for suggestions at the checkout."""
    return pair_rules(tables.transactions(spark, path))


BASKET_RULES_SQL = """
WITH items AS (
  SELECT DISTINCT lower(customer_id) AS c, t_dat AS d, sales_channel_id AS s, article_id AS a
  FROM transactions WHERE customer_id IS NOT NULL),
n_all AS (SELECT count(*) AS n FROM (SELECT DISTINCT c, d, s FROM items)),
sold AS (SELECT a, count(*) AS n FROM items GROUP BY a),
met AS (
  SELECT x.a, y.a AS b, count(*) AS n FROM items x JOIN items y USING (c, d, s)
  WHERE x.a <> y.a GROUP BY x.a, y.a HAVING count(*) >= 10)
SELECT m.a AS article_id, m.b AS paired_article_id, m.n AS n_baskets,
       m.n / p.n AS confidence, (m.n / p.n) / (q.n / (SELECT n FROM n_all)) AS lift
FROM met m JOIN sold p ON p.a = m.a JOIN sold q ON q.a = m.b
"""


def frequent_sets(tx: DataFrame, min_baskets: int = MIN_BASKETS) -> DataFrame:
    """(articles, n_baskets, lift) of every set of three or more articles found together in
    ``min_baskets`` baskets and in one of ``RARE`` baskets at least.

    Sets grow by one article at a time, in rising order. For each frequent set, the baskets that
    hold it are kept as rows of their own with the articles that may follow: those after its last
    one that are frequent with the set before it. These rows are small and spread over all tasks.
    """
    baskets = shopping_baskets(tx)
    n_all = baskets.count()
    least = max(min_baskets, -(-n_all // RARE))
    sold = baskets.select(F.explode("items").alias("article_id")).groupBy("article_id").agg(F.count(F.lit(1)).alias("n"))
    known = frequent_pairs(baskets, least).select(F.array("article_id").alias("start"), F.col("other").alias("article_id"), "n_baskets")
    known = materialize(known, "frequent_sets")
    held = each_with_later(baskets.where(F.size("items") > 2)).select(F.array("article_id").alias("start"), "items")
    found = None
    while True:
        follow = known.groupBy("start").agg(F.collect_list("article_id").alias("follow"))
        held = held.join(follow, "start").select("start", F.array_intersect("items", "follow").alias("items"))
        held = each_with_later(held.where(F.size("items") > 1), "start").where(F.size("items") > 0)
        held = materialize(held.select(F.array_append("start", F.col("article_id")).alias("start"), "items"), "held_sets")
        known = materialize(held.select("start", F.explode("items").alias("article_id")).groupBy("start", "article_id")
                                .agg(F.count(F.lit(1)).alias("n_baskets")).where(F.col("n_baskets") >= least), "frequent_sets")
        sets = known.select(F.array_append("start", F.col("article_id")).alias("articles"), "n_baskets")
        found = sets if found is None else found.unionByName(sets)
        if known.isEmpty():
            break
    singles = found.select("articles", "n_baskets", F.explode("articles").alias("article_id")).join(sold, "article_id")
    return singles.groupBy("articles", "n_baskets").agg(
        (F.col("n_baskets") / n_all / F.product(F.col("n") / n_all)).alias("lift"))


def frequent_article_sets(spark: SparkSession, path: str) -> DataFrame:
    """Outfits and bundles: sets of articles that buyers put together themselves."""
    return frequent_sets(tables.transactions(spark, path))
