"""Exploration jobs: every report about one table gathered into a single long-form
result (report, key, field, value), ready to be stored or browsed.

Each report is its own aggregation over the table with only the columns it needs; the
union runs them as one job. Values are rendered as text so that reports of different
shapes share one schema.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe.plans import catalogue as CA
from wardrobe.plans import customers as CU
from wardrobe.plans import purchases as PU


def long_form(report: str, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``df`` as (report, key, field, value) rows: one per non-key cell."""
    key = (F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys])
           if keys else F.lit(""))
    fields = [c for c in df.columns if c not in keys]
    cells = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value"))
                      for c in fields])
    return df.select(F.lit(report).alias("report"), key.alias("key"), F.inline(cells))


def _gather(spark: SparkSession, path: str, reports) -> DataFrame:
    parts = [long_form(name, build(spark, path), keys) for name, build, keys in reports]
    return reduce(DataFrame.unionByName, parts)


ARTICLE_REPORTS = [
    ("profile", CA.articles_profile, ["column"]),
    ("describe", CA.articles_describe, ["column"]),
    ("product_group_shares", CA.product_group_shares, ["product_group_name"]),
    ("garment_group_shares", CA.garment_group_shares, ["garment_group_name"]),
    ("index_group_shares", CA.index_group_shares, ["index_group_name"]),
    ("product_group_by_index_group", CA.product_group_by_index_group,
     ["product_group_name", "index_group_name"]),
    ("garment_group_by_index_group", CA.garment_group_by_index_group,
     ["garment_group_name", "index_group_name"]),
    ("index_name_by_index_group", CA.index_name_by_index_group,
     ["index_group_name", "index_name"]),
    ("product_type_shares", CA.product_type_shares, ["product_type_name"]),
    ("top_product_types", CA.top_product_types, ["rank"]),
]

TRANSACTION_REPORTS = [
    ("profile", PU.transactions_profile, ["column"]),
    ("describe", PU.transactions_describe, ["column"]),
    ("head_tail", PU.transactions_head_tail, ["side", "pos"]),
    ("counts_per_customer", PU.counts_per_customer, ["customer_id"]),
    ("date_coverage", PU.date_coverage, []),
    ("price_skewness", PU.price_skewness, []),
    ("sales_channel_shares", PU.sales_channel_shares, ["sales_channel_id"]),
]

PRICE_REPORTS = [
    ("price_outlier_fences", PU.price_outlier_fences, ["q1", "q3"]),
    ("price_has_outliers", PU.price_has_outliers, ["q1", "q3"]),
    ("price_box_stats", PU.price_box_stats, []),
    ("price_custom_box_stats", PU.price_custom_box_stats, []),
    ("price_histogram", PU.price_histogram, ["bin"]),
]

CUSTOMER_REPORTS = [
    ("profile", CU.customers_profile, ["column"]),
    ("describe", CU.customers_describe, ["column"]),
    ("missingness_patterns", CU.customer_missingness_patterns, []),
    ("attribute_counts", CU.customer_attribute_counts, ["column", "value"]),
    ("club_status_means", CU.club_status_means, ["club_member_status"]),
    ("age_percentiles", CU.age_percentiles, []),
    ("age_histogram", CU.age_histogram, ["bin"]),
    ("age_outliers", CU.age_outliers, ["customer_id"]),
    ("age_box_stats", CU.age_box_stats, []),
]


def articles_exploration(spark: SparkSession, path: str) -> DataFrame:
    """Catalogue profile, category shares and breakdowns, and the top product types."""
    return _gather(spark, path, ARTICLE_REPORTS)


def transactions_exploration(spark: SparkSession, path: str) -> DataFrame:
    """Purchase-log profile, counts per customer, dates, price outliers, box statistics,
    skewness, histogram and channel shares. The price reports share one table of counts."""
    prices = PU.price_counts(spark, path)
    shared = [(name, partial(build, prices=prices), keys) for name, build, keys in PRICE_REPORTS]
    return _gather(spark, path, TRANSACTION_REPORTS + shared)


def customers_exploration(spark: SparkSession, path: str) -> DataFrame:
    """Customer profile, joint missing values, value counts, means per club status and
    the age distribution with its outliers."""
    return _gather(spark, path, CUSTOMER_REPORTS)
