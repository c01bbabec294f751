"""Reports over customer master data: profile, summaries, joint missing values, value
counts, means per club status, flag correlation and the age distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe.operators import profile as PR
from wardrobe.operators import stats as ST
from wardrobe.plans import sql_text
from wardrobe.sources import tables
from wardrobe.sources.schemas import CUSTOMERS

AGE_BINS = 50
AGE_PERCENTILES = (0.10, 0.20, 0.30, 0.40, 0.50, 0.60, 0.70, 0.80, 0.90, 0.95, 0.99)


def customers_head_tail(spark: SparkSession, path: str) -> DataFrame:
    """The first and last five rows of the table by customer_id."""
    return ST.head_tail(tables.customers(spark, path), ["customer_id"], 5)


def customers_profile(spark: SparkSession, path: str) -> DataFrame:
    """Shape, column types and null count per customer column."""
    return PR.table_profile(tables.customers(spark, path))


def customers_describe(spark: SparkSession, path: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of FN, Active and age, before cleaning."""
    return ST.numeric_summary(tables.customers(spark, path), ["FN", "Active", "age"])


def missingness_conditions() -> dict:
    """The five joint missing-value patterns among flags, club status and news frequency.

    A news frequency of exactly ``NONE`` counts as missing here; the string ``None``
    does not.
    """
    fn, active = F.col("FN"), F.col("Active")
    club, news = F.col("club_member_status"), F.col("fashion_news_frequency")
    return {
        "active_fn_null": active.isNull() & fn.isNull(),
        "active_null_fn_set": active.isNull() & fn.isNotNull(),
        "club_fn_null": club.isNull() & fn.isNull(),
        "club_null_news_none": club.isNull() & (news.isNull() | (news == "NONE")),
        "club_active_null": club.isNull() & active.isNull(),
    }


def customer_missingness_patterns(spark: SparkSession, path: str) -> DataFrame:
    """Counts of the five joint missing-value patterns, in one pass."""
    return PR.count_where(tables.customers(spark, path), missingness_conditions())


def customer_attribute_counts(spark: SparkSession, path: str) -> DataFrame:
    """Value frequencies, nulls included, of FN, Active, club status and news frequency."""
    return PR.value_counts(tables.customers(spark, path),
                           ["FN", "Active", "club_member_status", "fashion_news_frequency"])


def club_status_means(spark: SparkSession, path: str) -> DataFrame:
    """Mean flags (missing counted as 0) and mean age per club status, null kept."""
    return PR.group_means(tables.customers(spark, path), "club_member_status",
                          ["FN", "Active"], ["age"])


def flag_correlation(spark: SparkSession, path: str) -> DataFrame:
    """Pearson correlation of FN and Active with missing flags counted as 0; null if either
    is constant."""
    c = tables.customers(spark, path)
    fn = F.coalesce(F.col("FN"), F.lit(0.0))
    active = F.coalesce(F.col("Active"), F.lit(0.0))
    # ``corr`` raises an error for a constant column, so the quotient is written out.
    spread = F.stddev_pop(fn) * F.stddev_pop(active)
    return c.agg(F.count(F.lit(1)).alias("n"),
                 F.try_divide(F.covar_pop(fn, active), spread).alias("corr"))


def age_outliers(spark: SparkSession, path: str) -> DataFrame:
    """Customers whose age lies strictly outside the 25/75 interquartile fences."""
    return ST.outlier_rows(tables.customers(spark, path), "age")


def age_box_stats(spark: SparkSession, path: str) -> DataFrame:
    """Box-plot statistics of age."""
    return ST.box_stats(tables.customers(spark, path), "age")


def age_histogram(spark: SparkSession, path: str) -> DataFrame:
    """Age distribution in fifty equal-width bins."""
    return ST.histogram(tables.customers(spark, path), "age", AGE_BINS)


def age_percentiles(spark: SparkSession, path: str) -> DataFrame:
    """Age count, mean, std, extremes, deciles and the 95th and 99th percentiles."""
    return ST.numeric_summary(tables.customers(spark, path), ["age"],
                              AGE_PERCENTILES).drop("column")


# Reference SQL, for DuckDB with the tables registered as views under their names.

CUSTOMERS_PROFILE_SQL = sql_text.profile_sql("customers", CUSTOMERS.fieldNames())
CUSTOMERS_DESCRIBE_SQL = sql_text.describe_sql("customers", ["FN", "Active", "age"])
CUSTOMER_MISSINGNESS_PATTERNS_SQL = """
SELECT count(*) FILTER (WHERE Active IS NULL AND FN IS NULL) AS active_fn_null,
       count(*) FILTER (WHERE Active IS NULL AND FN IS NOT NULL) AS active_null_fn_set,
       count(*) FILTER (WHERE club_member_status IS NULL AND FN IS NULL) AS club_fn_null,
       count(*) FILTER (WHERE club_member_status IS NULL
                        AND (fashion_news_frequency IS NULL OR fashion_news_frequency = 'NONE'))
         AS club_null_news_none,
       count(*) FILTER (WHERE club_member_status IS NULL AND Active IS NULL) AS club_active_null
FROM customers
"""
CUSTOMER_ATTRIBUTE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value, count(*) AS count "
    f"FROM customers GROUP BY {c}"
    for c in ["FN", "Active", "club_member_status", "fashion_news_frequency"])
CLUB_STATUS_MEANS_SQL = """
SELECT club_member_status, count(*) AS n, avg(coalesce(FN, 0)) AS FN,
       avg(coalesce(Active, 0)) AS Active, avg(age) AS age
FROM customers GROUP BY club_member_status
"""
FLAG_CORRELATION_SQL = """
SELECT count(*) AS n,
       CASE WHEN stddev_pop(coalesce(FN, 0)) = 0 OR stddev_pop(coalesce(Active, 0)) = 0 THEN NULL
            ELSE corr(coalesce(FN, 0), coalesce(Active, 0)) END AS corr
FROM customers
"""
AGE_OUTLIERS_SQL = """
WITH f AS (SELECT quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.75) AS q3 FROM customers)
SELECT c.* FROM customers c, f
WHERE c.age < f.q1 - 1.5 * (f.q3 - f.q1) OR c.age > f.q3 + 1.5 * (f.q3 - f.q1)
"""
AGE_BOX_STATS_SQL = sql_text.box_sql("SELECT age AS x FROM customers WHERE age IS NOT NULL")
AGE_HISTOGRAM_SQL = sql_text.histogram_sql("SELECT age AS x FROM customers", str(AGE_BINS))
AGE_PERCENTILES_SQL = (sql_text.describe_sql("customers", ["age"], AGE_PERCENTILES)
                       .replace("""SELECT 'age' AS "column", """, "SELECT "))
CUSTOMERS_HEAD_TAIL_SQL = sql_text.head_tail_sql("customers", "customer_id", CUSTOMERS.names)
