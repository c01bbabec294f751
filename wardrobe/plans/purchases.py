"""Reports over the purchase log: profile, summaries, head and tail, counts per customer,
date coverage, channel shares, price outliers, box statistics, skewness and histogram."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe.operators import profile as PR
from wardrobe.operators import stats as ST
from wardrobe.plans import sql_text
from wardrobe.session import materialize
from wardrobe.sources import tables
from wardrobe.sources.schemas import TRANSACTIONS

FENCE_SETTINGS = ((0.25, 0.75), (0.01, 0.99))
NUMERIC = ["article_id", "price", "sales_channel_id"]


def transactions_profile(spark: SparkSession, path: str) -> DataFrame:
    """Shape, column types and null count per purchase-log column."""
    return PR.table_profile(tables.transactions(spark, path))


def transactions_describe(spark: SparkSession, path: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of the numeric purchase-log columns."""
    return ST.numeric_summary(tables.transactions(spark, path), NUMERIC)


def transactions_head_tail(spark: SparkSession, path: str) -> DataFrame:
    """The first and last five rows in a fixed order over all columns."""
    tx = tables.transactions(spark, path)
    return ST.head_tail(tx, tx.columns, 5)


def counts_per_customer(spark: SparkSession, path: str) -> DataFrame:
    """Per customer id as written, the non-null count of every other column."""
    return PR.counts_per_key(tables.transactions(spark, path), "customer_id")


def date_coverage(spark: SparkSession, path: str) -> DataFrame:
    """First and last purchase day and the number of distinct days."""
    return PR.date_coverage(tables.transactions(spark, path), "t_dat")


def sales_channel_shares(spark: SparkSession, path: str) -> DataFrame:
    """Rows and percentage of rows per sales channel."""
    return PR.category_shares(tables.transactions(spark, path), "sales_channel_id")


def price_counts(spark: SparkSession, path: str) -> DataFrame:
    """(price, n): how often each price was paid. Stored, so that statistics which need
    several passes read the purchase log once."""
    return materialize(tables.transactions(spark, path).groupBy("price")
                       .agg(F.count(F.lit(1)).alias("n")), "price_counts")


def price_skewness(spark: SparkSession, path: str) -> DataFrame:
    """Sample skewness of price, and of log price over the prices above 0."""
    tx = tables.transactions(spark, path)
    n_raw, skew_raw = ST.sample_skewness(F.col("price"))
    n_log, skew_log = ST.sample_skewness(F.when(F.col("price") > 0, F.ln("price")))
    return tx.agg(n_raw.alias("n_raw"), skew_raw.alias("skew_raw"),
                  n_log.alias("n_log"), skew_log.alias("skew_log"))


def price_histogram(spark: SparkSession, path: str, prices: DataFrame | None = None) -> DataFrame:
    """Price histogram with a data-driven number of bins. This and the next reports can
    share one table of ``price_counts``."""
    return ST.histogram_auto(prices or price_counts(spark, path), "price", times="n")


def price_outlier_fences(spark: SparkSession, path: str, prices: DataFrame | None = None) -> DataFrame:
    """Interquartile fences for price at the 25/75 and 1/99 settings."""
    return ST.fences(prices or price_counts(spark, path), "price", FENCE_SETTINGS, times="n")


def price_has_outliers(spark: SparkSession, path: str, prices: DataFrame | None = None) -> DataFrame:
    """Whether, and how many, prices lie outside the fences at each setting."""
    return ST.outlier_counts(prices or price_counts(spark, path), "price", FENCE_SETTINGS, times="n")


def price_outliers_iqr(spark: SparkSession, path: str) -> DataFrame:
    """Purchase rows with a price strictly outside the 25/75 fences."""
    return ST.outlier_rows(tables.transactions(spark, path), "price", 0.25, 0.75)


def price_outliers_1_99(spark: SparkSession, path: str) -> DataFrame:
    """Purchase rows with a price strictly outside the 1/99 fences."""
    return ST.outlier_rows(tables.transactions(spark, path), "price", 0.01, 0.99)


def price_box_stats(spark: SparkSession, path: str, prices: DataFrame | None = None) -> DataFrame:
    """Box-plot statistics of price."""
    return ST.box_stats(prices or price_counts(spark, path), "price", times="n")


def price_custom_box_stats(spark: SparkSession, path: str, prices: DataFrame | None = None) -> DataFrame:
    """Price box statistics with the box edges at the 1st and 99th percentiles."""
    return ST.box_stats(prices or price_counts(spark, path), "price", box=(0.01, 0.99), times="n")


# Reference SQL, for DuckDB with the tables registered as views under their names.

_PRICE = "SELECT price AS x FROM transactions WHERE price IS NOT NULL"

TRANSACTIONS_PROFILE_SQL = sql_text.profile_sql("transactions", TRANSACTIONS.fieldNames())
TRANSACTIONS_DESCRIBE_SQL = sql_text.describe_sql("transactions", NUMERIC)
TRANSACTIONS_HEAD_TAIL_SQL = """
(SELECT 'head' AS side,
        CAST(row_number() OVER (ORDER BY t_dat NULLS FIRST, customer_id NULLS FIRST,
             article_id NULLS FIRST, price NULLS FIRST, sales_channel_id NULLS FIRST) AS INTEGER) AS pos,
        t_dat, customer_id, article_id, price, sales_channel_id
 FROM transactions QUALIFY pos <= 5)
UNION ALL
(SELECT 'tail' AS side,
        CAST(row_number() OVER (ORDER BY t_dat DESC NULLS LAST, customer_id DESC NULLS LAST,
             article_id DESC NULLS LAST, price DESC NULLS LAST,
             sales_channel_id DESC NULLS LAST) AS INTEGER) AS pos,
        t_dat, customer_id, article_id, price, sales_channel_id
 FROM transactions QUALIFY pos <= 5)
"""
COUNTS_PER_CUSTOMER_SQL = """
SELECT customer_id, count(t_dat) AS t_dat, count(article_id) AS article_id,
       count(price) AS price, count(sales_channel_id) AS sales_channel_id
FROM transactions WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
DATE_COVERAGE_SQL = """
SELECT min(t_dat) AS first_dat, max(t_dat) AS last_dat, count(DISTINCT t_dat) AS n_days
FROM transactions
"""
SALES_CHANNEL_SHARES_SQL = sql_text.shares_sql("transactions", "sales_channel_id")
PRICE_SKEWNESS_SQL = """
SELECT count(price) AS n_raw,
       CASE WHEN count(price) < 3 THEN NULL WHEN min(price) = max(price) THEN 0.0
            ELSE skewness(price) END AS skew_raw,
       count(price) FILTER (WHERE price > 0) AS n_log,
       CASE WHEN count(price) FILTER (WHERE price > 0) < 3 THEN NULL
            WHEN min(price) FILTER (WHERE price > 0) = max(price) FILTER (WHERE price > 0) THEN 0.0
            ELSE skewness(ln(price)) FILTER (WHERE price > 0) END AS skew_log
FROM transactions
"""
PRICE_HISTOGRAM_SQL = sql_text.histogram_sql(
    _PRICE,
    "ceil((hi - lo) / least(greatest(2 * iqr / pow(n, 1.0 / 3), (hi - lo) / (2 * sqrt(n))),"
    " (hi - lo) / (log2(n) + 1)))")
PRICE_OUTLIER_FENCES_SQL = sql_text.fences_sql(_PRICE, FENCE_SETTINGS)
PRICE_HAS_OUTLIERS_SQL = f"""
WITH f AS ({PRICE_OUTLIER_FENCES_SQL})
SELECT f.q1, f.q3, count(t.price) > 0 AS has_outliers, count(t.price) AS n_outliers
FROM f LEFT JOIN transactions t ON t.price < f.low_limit OR t.price > f.up_limit
GROUP BY f.q1, f.q3
"""
_OUTLIER_ROWS = """
WITH f AS ({fences})
SELECT t.* FROM transactions t, f WHERE t.price < f.low_limit OR t.price > f.up_limit
"""
PRICE_OUTLIERS_IQR_SQL = _OUTLIER_ROWS.format(
    fences=sql_text.fences_sql(_PRICE, [(0.25, 0.75)]))
PRICE_OUTLIERS_1_99_SQL = _OUTLIER_ROWS.format(
    fences=sql_text.fences_sql(_PRICE, [(0.01, 0.99)]))
PRICE_BOX_STATS_SQL = sql_text.box_sql(_PRICE)
PRICE_CUSTOM_BOX_STATS_SQL = sql_text.box_sql(_PRICE, (0.01, 0.99))
