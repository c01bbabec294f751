"""What buyers do next: article sequences, moves between product groups, and how long they take
to return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardrobe.functions.keys import buyer_digest
from wardrobe.operators.candidates import buyer_rows
from wardrobe.session import materialize
from wardrobe.sources import tables

MIN_BUYERS = 10
RARE = 1_000    # a sequence counts if one of so many buyers made it
STEP_DAYS = 7   # most days from one article of a sequence to the next


def purchase_steps(owned: DataFrame) -> DataFrame:
    """(buyer, article_id, t_dat, next_id, next_dat): every two purchases of a buyer that lie 1 to
    ``STEP_DAYS`` days apart, from rows (buyer, article_id, days).

    Days are dealt into spans of ``STEP_DAYS``. The purchase before lies in the same span or the
    one before it, so two copies of a purchase meet all of them, and the join is on buyer and
    span: no buyer's history meets in one task.
    """
    bought = owned.select("buyer", "article_id", F.explode("days").alias("t_dat"))
    span = F.floor(F.unix_date("t_dat") / STEP_DAYS).cast("int")
    after = bought.select("buyer", F.col("article_id").alias("next_id"), F.col("t_dat").alias("next_dat"),
                          F.explode(F.array(span, span - 1)).alias("span"))
    return (bought.withColumn("span", span).join(after, ["buyer", "span"])
                  .where(F.datediff("next_dat", "t_dat").between(1, STEP_DAYS)).drop("span"))


def longer_candidates(known: DataFrame) -> DataFrame:
    """(articles, article_id, next_id): each of the equally long sequences ``known`` with its last
    article and one that may follow. Without its first article, the longer sequence is known too."""
    head, tail = F.slice("articles", 1, F.size("articles") - 1), F.slice("articles", 2, F.size("articles"))
    last = F.element_at("articles", -1)
    return known.select("articles", last.alias("article_id"), tail.alias("shared")).join(
        known.select(head.alias("shared"), last.alias("next_id")), "shared").drop("shared")


def frequent_sequences(tx: DataFrame, min_buyers: int = MIN_BUYERS) -> DataFrame:
    """(articles, n_buyers, share) of every ordered list of two or more articles that enough
    buyers bought one after the other, each 1 to ``STEP_DAYS`` days after the one before.

    Every part of a frequent sequence is frequent. So only frequent articles are paired, and
    sequences grow by one article at a time along the steps of frequent pairs. There is one row
    for each sequence and buyer, with the days on which the buyer completed it. Buyers are
    numbered, since their ids would be most of what is shuffled.
    """
    rows = tx.where(F.col("customer_id").isNotNull()).select(
        buyer_digest(F.col("customer_id")).alias("digest"), "article_id", "t_dat")
    owned = materialize(rows.groupBy("digest", "article_id").agg(F.collect_set("t_dat").alias("days")), "purchases")
    buyers = materialize(owned.select("digest").distinct().withColumn("buyer", F.monotonically_increasing_id()), "buyers")
    least = max(min_buyers, -(-buyers.count() // RARE))

    def frequent(made: DataFrame) -> DataFrame:
        return materialize(made.groupBy("articles").agg(F.count(F.lit(1)).alias("n_buyers"))
                               .where(F.col("n_buyers") >= least), "sequences")

    before = frequent(owned.select(F.array("article_id").alias("articles")))
    common = owned.join(before.select(F.col("articles")[0].alias("article_id")), "article_id", "left_semi")
    steps = materialize(purchase_steps(common.join(buyers, "digest").drop("digest")), "steps")
    pair = F.array("article_id", "next_id").alias("articles")
    made = materialize(steps.groupBy(pair, "buyer").agg(F.collect_set("next_dat").alias("days")), "sequence_ends")
    known, result = frequent(made), None
    while True:
        shorter = before.select(F.col("articles").alias("start"), F.col("n_buyers").alias("n_start"))
        found = known.withColumn("start", F.slice("articles", 1, F.size("articles") - 1)).join(shorter, "start").select(
            "articles", "n_buyers", (F.col("n_buyers") / F.col("n_start")).alias("share"))
        result = found if result is None else result.unionByName(found)
        longer = materialize(longer_candidates(known), "candidates")
        if longer.isEmpty():
            return result
        ends = made.join(longer, "articles", "left_semi").select(
            "articles", "buyer", F.element_at("articles", -1).alias("article_id"), F.explode("days").alias("t_dat"))
        steps = materialize(steps.join(longer, ["article_id", "next_id"], "left_semi"), "steps")
        met = ends.join(steps, ["buyer", "article_id", "t_dat"]).join(longer, ["articles", "next_id"], "left_semi")
        made = materialize(met.groupBy(F.array_append("articles", F.col("next_id")).alias("articles"), "buyer")
                              .agg(F.collect_set("next_dat").alias("days")), "sequence_ends")
        before, known = known, frequent(made)


def purchase_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Which articles buyers come back for within a week, in which order: what to suggest next."""
    return frequent_sequences(tables.transactions(spark, path))


def category_switching(spark: SparkSession, path: str) -> DataFrame:
    """From the product groups of a buyer's first purchase to those of the next one.

    A purchase is all that a buyer bought on one day. Buyers are counted once per pair of groups,
    and ``n_first`` holds all that began with the first group, returned or not.
    """
    groups = tables.articles(spark, path).select("article_id", "product_group_name")
    days = buyer_rows(tables.transactions(spark, path)).select("customer_id", "t_dat", "article_id").distinct()
    nth = F.dense_rank().over(Window.partitionBy("customer_id").orderBy("t_dat"))
    early = materialize(days.withColumn("nth", nth).where("nth <= 2").join(groups, "article_id", "left")
                            .select("customer_id", "nth", F.col("product_group_name").alias("g")).distinct(), "first_groups")
    first = early.where("nth = 1").select("customer_id", F.col("g").alias("first_group"))
    then = early.where("nth = 2").select("customer_id", F.col("g").alias("next_group"))
    moves = first.join(then, "customer_id").groupBy("first_group", "next_group").agg(F.count(F.lit(1)).alias("n_buyers"))
    began = first.groupBy(F.col("first_group").alias("began")).agg(F.count(F.lit(1)).alias("n_first"))
    return moves.join(began, F.col("first_group").eqNullSafe(F.col("began"))).select(
        "first_group", "next_group", "n_buyers", "n_first", (F.col("n_buyers") / F.col("n_first")).alias("share"))


def repurchase_survival_curve(spark: SparkSession, path: str) -> DataFrame:
    """The share of buyers still waiting after so many days, counting those who haven't returned.

    Waits are counted by length first, so the curve itself is drawn from one row per length.
    """
    days = buyer_rows(tables.transactions(spark, path)).select("customer_id", "t_dat").distinct()
    end = days.agg(F.max("t_dat")).scalar()
    back = F.lead("t_dat").over(Window.partitionBy("customer_id").orderBy("t_dat"))
    waits = days.withColumn("back", back).groupBy(F.datediff(F.coalesce("back", end), "t_dat").alias("days")).agg(
        F.count(F.lit(1)).alias("n"), F.count("back").alias("n_returned"))
    longer = F.sum("n").over(Window.orderBy(F.desc("days")))
    left = F.product(1 - F.col("n_returned") / F.col("n_waiting")).over(Window.orderBy("days"))
    return (waits.withColumn("n_waiting", longer).where("n_returned > 0")
                 .select("days", "n_waiting", "n_returned", left.alias("share_waiting")))


# Reference SQL, for DuckDB with the tables registered as views under their names.

CATEGORY_SWITCHING_SQL = """
WITH days AS (
  SELECT DISTINCT lower(customer_id) AS c, t_dat, product_group_name AS g
  FROM transactions LEFT JOIN articles USING (article_id) WHERE customer_id IS NOT NULL),
placed AS (SELECT *, dense_rank() OVER (PARTITION BY c ORDER BY t_dat) AS nth FROM days),
began AS (SELECT g, count(*) AS n_first FROM placed WHERE nth = 1 GROUP BY g)
SELECT a.g AS first_group, b.g AS next_group, count(*) AS n_buyers, any_value(n_first) AS n_first,
       count(*) / any_value(n_first) AS share
FROM placed a JOIN placed b ON a.c = b.c AND a.nth = 1 AND b.nth = 2
JOIN began ON began.g IS NOT DISTINCT FROM a.g GROUP BY a.g, b.g
"""

REPURCHASE_SURVIVAL_CURVE_SQL = """
WITH days AS (SELECT DISTINCT lower(customer_id) AS c, t_dat AS d FROM transactions WHERE customer_id IS NOT NULL),
waits AS (SELECT d, lead(d) OVER (PARTITION BY c ORDER BY d) AS back FROM days),
lengths AS (
  SELECT date_diff('day', d, coalesce(back, (SELECT max(d) FROM days))) AS n, back IS NOT NULL AS returned FROM waits),
rates AS (
  SELECT n AS days, count(*) AS n_returned, (SELECT count(*) FROM lengths l WHERE l.n >= r.n) AS n_waiting
  FROM lengths r WHERE returned GROUP BY n)
SELECT CAST(days AS INTEGER) AS days, n_waiting, n_returned,
       product(1 - n_returned / n_waiting) OVER (ORDER BY days) AS share_waiting
FROM rates
"""
