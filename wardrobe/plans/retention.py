"""How buyers come back: intervals between purchases of the same article, and the share of
each month's new buyers who buy again later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardrobe.operators.candidates import buyer_rows
from wardrobe.sources import tables


def repurchase_intervals(spark: SparkSession, path: str) -> DataFrame:
    """Per product type, how many buyers bought an article on more than one day, and the
    median number of days in between.

    Days of a buyer and article are distinct before the shuffle, so the window sees at most
    one row per day. Articles missing from the catalogue count under a null name.
    """
    days = buyer_rows(tables.transactions(spark, path)).select("customer_id", "article_id", "t_dat").distinct()
    earlier = F.lag("t_dat").over(Window.partitionBy("customer_id", "article_id").orderBy("t_dat"))
    gaps = days.select("article_id", F.datediff("t_dat", earlier).alias("gap"),
                       F.lead("t_dat").over(Window.partitionBy("customer_id", "article_id").orderBy("t_dat"))
                        .isNull().alias("last"))
    # A pair's last day closes it; it was repeated if that day has one before it.
    types = tables.articles(spark, path).select("article_id", "product_type_name")
    return (gaps.join(types, "article_id", "left").groupBy("product_type_name")
                .agg(F.count_if("last").alias("n_pairs"),
                     F.count_if(F.col("last") & F.col("gap").isNotNull()).alias("n_repeated"),
                     F.median("gap").alias("median_gap"))
                .select("product_type_name", "n_pairs", "n_repeated",
                        (F.col("n_repeated") / F.col("n_pairs")).alias("repeat_share"), "median_gap"))


def customer_cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    """Of the buyers who first bought in a month, how many bought in each month since."""
    months = buyer_rows(tables.transactions(spark, path)).select(
        "customer_id", F.trunc("t_dat", "month").alias("month")).distinct()
    cohorts = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    active = months.join(cohorts, "customer_id").groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since")
    ).agg(F.count(F.lit(1)).alias("n_active"))
    # Every buyer of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_active"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "n_active",
        (F.col("n_active") / F.col("cohort_size")).alias("retention"))


# Reference SQL, for DuckDB with the tables registered as views under their names.

REPURCHASE_INTERVALS_SQL = """
WITH days AS (
  SELECT DISTINCT lower(customer_id) AS buyer, article_id, t_dat
  FROM transactions WHERE customer_id IS NOT NULL),
gaps AS (
  SELECT buyer, article_id, date_diff('day', lag(t_dat) OVER (
           PARTITION BY buyer, article_id ORDER BY t_dat), t_dat) AS gap FROM days),
pairs AS (
  SELECT article_id, count(*) AS n_pairs, sum(CAST(n > 1 AS INTEGER)) AS n_repeated
  FROM (SELECT buyer, article_id, count(*) AS n FROM days GROUP BY ALL) GROUP BY ALL),
medians AS (
  SELECT product_type_name, median(gap) AS median_gap
  FROM gaps LEFT JOIN articles USING (article_id) GROUP BY ALL)
SELECT p.product_type_name, p.n_pairs, p.n_repeated, p.n_repeated / p.n_pairs AS repeat_share,
       CAST(m.median_gap AS DOUBLE) AS median_gap
FROM (SELECT product_type_name, CAST(sum(n_pairs) AS BIGINT) AS n_pairs,
             CAST(sum(n_repeated) AS BIGINT) AS n_repeated
      FROM pairs LEFT JOIN articles USING (article_id) GROUP BY ALL) p
JOIN medians m ON p.product_type_name IS NOT DISTINCT FROM m.product_type_name
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH months AS (
  SELECT DISTINCT lower(customer_id) AS buyer, CAST(date_trunc('month', t_dat) AS DATE) AS month
  FROM transactions WHERE customer_id IS NOT NULL),
cohorts AS (SELECT buyer, min(month) AS cohort_month FROM months GROUP BY buyer),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       any_value(cohort_size) AS cohort_size, count(*) AS n_active,
       count(*) / any_value(cohort_size) AS retention
FROM months JOIN cohorts USING (buyer) JOIN sizes USING (cohort_month) GROUP BY ALL
"""
