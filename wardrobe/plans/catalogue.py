"""Reports over the product catalogue: profile, numeric summary, category shares,
category by index-group breakdowns and the most common product types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wardrobe.operators import profile as PR
from wardrobe.operators import stats as ST
from wardrobe.plans import sql_text
from wardrobe.sources import tables
from wardrobe.sources.schemas import ARTICLES


def articles_head_tail(spark: SparkSession, path: str) -> DataFrame:
    """The first and last five rows of the table by article_id."""
    return ST.head_tail(tables.articles(spark, path), ["article_id"], 5)


def _articles(spark: SparkSession, path: str) -> DataFrame:
    return tables.articles(spark, path)


def articles_profile(spark: SparkSession, path: str) -> DataFrame:
    """Shape, column types and null count per catalogue column."""
    return PR.table_profile(_articles(spark, path))


def articles_describe(spark: SparkSession, path: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of every integer catalogue column."""
    df = _articles(spark, path)
    ints = [f.name for f in df.schema.fields if isinstance(f.dataType, T.IntegerType)]
    return ST.numeric_summary(df, ints)


def _shares(column: str):
    def report(spark: SparkSession, path: str) -> DataFrame:
        return PR.category_shares(_articles(spark, path), column)
    report.__name__ = f"{column.removesuffix('_name')}_shares"
    report.__doc__ = f"Count and percentage of articles per {column}."
    return report


product_group_shares = _shares("product_group_name")
garment_group_shares = _shares("garment_group_name")
index_group_shares = _shares("index_group_name")
product_type_shares = _shares("product_type_name")


def product_group_by_index_group(spark: SparkSession, path: str) -> DataFrame:
    """Article counts per (product group, index group)."""
    return PR.category_breakdown(_articles(spark, path), "product_group_name", "index_group_name")


def garment_group_by_index_group(spark: SparkSession, path: str) -> DataFrame:
    """Article counts per (garment group, index group)."""
    return PR.category_breakdown(_articles(spark, path), "garment_group_name", "index_group_name")


def index_name_by_index_group(spark: SparkSession, path: str) -> DataFrame:
    """Article counts per (index group, index name)."""
    return PR.category_breakdown(_articles(spark, path), "index_group_name", "index_name")


def top_product_types(spark: SparkSession, path: str) -> DataFrame:
    """The twenty product types with most articles and their share of all articles."""
    return PR.top_categories(_articles(spark, path), "product_type_name", 20)


# Reference SQL, for DuckDB with the tables registered as views under their names.

_INT_COLUMNS = ["article_id", "product_code", "product_type_no", "graphical_appearance_no",
                "colour_group_code", "perceived_colour_value_id", "perceived_colour_master_id",
                "department_no", "index_group_no", "section_no", "garment_group_no"]

ARTICLES_PROFILE_SQL = sql_text.profile_sql("articles", ARTICLES.fieldNames())
ARTICLES_DESCRIBE_SQL = sql_text.describe_sql("articles", _INT_COLUMNS)
PRODUCT_GROUP_SHARES_SQL = sql_text.shares_sql("articles", "product_group_name")
GARMENT_GROUP_SHARES_SQL = sql_text.shares_sql("articles", "garment_group_name")
INDEX_GROUP_SHARES_SQL = sql_text.shares_sql("articles", "index_group_name")
PRODUCT_TYPE_SHARES_SQL = sql_text.shares_sql("articles", "product_type_name")
PRODUCT_GROUP_BY_INDEX_GROUP_SQL = sql_text.breakdown_sql(
    "articles", "product_group_name", "index_group_name")
GARMENT_GROUP_BY_INDEX_GROUP_SQL = sql_text.breakdown_sql(
    "articles", "garment_group_name", "index_group_name")
INDEX_NAME_BY_INDEX_GROUP_SQL = sql_text.breakdown_sql("articles", "index_group_name", "index_name")
TOP_PRODUCT_TYPES_SQL = """
SELECT product_type_name, count(*) AS count,
       100.0 * count(*) / (SELECT count(*) FROM articles) AS ratio,
       CAST(row_number() OVER (ORDER BY count(*) DESC, product_type_name) AS INTEGER) AS rank
FROM articles WHERE product_type_name IS NOT NULL GROUP BY product_type_name
QUALIFY rank <= 20
"""
ARTICLES_HEAD_TAIL_SQL = sql_text.head_tail_sql("articles", "article_id", ARTICLES.names)
