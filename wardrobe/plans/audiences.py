"""How many buyers product groups share, from stored daily summaries.

A day's audience of a product group is kept as a theta sketch: a fixed number of hashed buyers,
exact while there are fewer. Sketches of several days unite without counting a buyer twice, and
two groups' sketches intersect, so any date range is answered without the purchase log.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe.operators.candidates import buyer_rows
from wardrobe.session import new_run_dir
from wardrobe.sources import files, tables

LOG_SIZE = 14  # 2**14 hashes a sketch: sizes are within 1 % in two of three cases


def store_daily_audiences(spark: SparkSession, path: str, out: str) -> None:
    """Store (t_dat, product_group_name, audience) at ``out``."""
    groups = tables.articles(spark, path).select("article_id", "product_group_name")
    rows = buyer_rows(tables.transactions(spark, path)).select("t_dat", "article_id", "customer_id")
    files.write_table(rows.join(groups, "article_id").groupBy("t_dat", "product_group_name")
                          .agg(F.theta_sketch_agg("customer_id", LOG_SIZE).alias("audience")), out)


def overlaps(days: DataFrame, period: Column) -> DataFrame:
    """(period, group_a, group_b, n_a, n_b, n_both): estimated audiences of every two groups that
    both have buyers in a period. ``days`` are stored daily audiences."""
    whole = days.groupBy(period.alias("period"), "product_group_name").agg(F.theta_union_agg("audience", LOG_SIZE).alias("s"))
    a, b = (whole.select("period", F.col("product_group_name").alias(f"group_{x}"), F.col("s").alias(f"s_{x}")) for x in "ab")
    return a.join(b, "period").where("group_a < group_b").select(
        "period", "group_a", "group_b", F.theta_sketch_estimate("s_a").alias("n_a"), F.theta_sketch_estimate("s_b").alias("n_b"),
        F.theta_sketch_estimate(F.theta_intersection("s_a", "s_b")).alias("n_both"))


def overlap_between(spark: SparkSession, stored: str, first: datetime.date, last: datetime.date) -> DataFrame:
    """The overlaps of one date range, both ends included."""
    days = files.read_stored(spark, stored).where(F.col("t_dat").between(F.lit(first), F.lit(last)))
    return overlaps(days, F.lit(first))


def audience_overlap(spark: SparkSession, path: str) -> DataFrame:
    """The overlaps of every calendar month."""
    stored = new_run_dir(spark, "audiences")
    store_daily_audiences(spark, path, stored)
    return overlaps(files.read_stored(spark, stored), F.trunc("t_dat", "month")).withColumnRenamed("period", "month_start")


# Exact counts: sketches equal them while an audience is below their size.
AUDIENCE_OVERLAP_SQL = """
WITH audiences AS (
  SELECT DISTINCT CAST(date_trunc('month', t_dat) AS DATE) AS m, product_group_name AS g, lower(customer_id) AS c
  FROM transactions JOIN articles USING (article_id) WHERE customer_id IS NOT NULL AND product_group_name IS NOT NULL),
sizes AS (SELECT m, g, count(*) AS n FROM audiences GROUP BY m, g),
shared AS (
  SELECT a.m, a.g AS ga, b.g AS gb, count(*) AS n
  FROM audiences a JOIN audiences b ON a.m = b.m AND a.c = b.c AND a.g < b.g GROUP BY ALL)
SELECT a.m AS month_start, a.g AS group_a, b.g AS group_b, a.n AS n_a, b.n AS n_b, coalesce(s.n, 0) AS n_both
FROM sizes a JOIN sizes b ON a.m = b.m AND a.g < b.g LEFT JOIN shared s ON s.m = a.m AND s.ga = a.g AND s.gb = b.g
"""
