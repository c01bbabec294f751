"""Cleaning rules for the three source tables, and customer re-keying."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardrobe.functions.columns import log_price
from wardrobe.functions.keys import compact_key, has_hex_suffix

# The news-frequency spellings that mean "no news": the literal string None (case
# matters) and a missing value both become NONE.
NO_NEWS = "NONE"
NO_NEWS_ALIASES = ("None",)
NO_STATUS = "NONE"


def split_transactions(tx: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine). Clean rows have a customer id ending in sixteen hex digits;
    they get the log price and the compact customer key, and keep every unit row. The
    other rows go to quarantine unchanged."""
    valid = F.coalesce(has_hex_suffix(F.col("customer_id")), F.lit(False))
    clean = tx.where(valid).select(
        "t_dat", "customer_id", "article_id", log_price(F.col("price")).alias("price"),
        "sales_channel_id", compact_key(F.col("customer_id")).alias("customer_key"))
    return clean, tx.where(~valid)


def clean_customers(customers: DataFrame) -> DataFrame:
    """Zero-fill the flags, unify missing news frequency and club status, and fill a
    missing age with the exact median of the known ages (junk ages included)."""
    median_age = customers.select(F.median("age")).scalar()
    news = F.col("fashion_news_frequency")
    return customers.select(
        "customer_id",
        F.coalesce(F.col("FN"), F.lit(0.0)).alias("FN"),
        F.coalesce(F.col("Active"), F.lit(0.0)).alias("Active"),
        F.coalesce(F.col("club_member_status"), F.lit(NO_STATUS)).alias("club_member_status"),
        F.when(news.isNull() | news.isin(*NO_NEWS_ALIASES), F.lit(NO_NEWS))
         .otherwise(news).alias("fashion_news_frequency"),
        F.coalesce(F.col("age"), median_age).alias("age"),
        "postal_code")


def clean_articles(articles: DataFrame) -> DataFrame:
    """Drop every article row with a null in any column; blank text is kept."""
    return articles.na.drop(how="any")


def id_spellings(frames: Sequence[DataFrame]) -> DataFrame:
    """Every distinct non-null ``customer_id`` string, exactly as written, in any frame."""
    ids = [f.select("customer_id").where(F.col("customer_id").isNotNull()) for f in frames]
    union = ids[0]
    for more in ids[1:]:
        union = union.unionByName(more)
    return union.distinct()


def key_map(spellings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(mapped, rejected): spellings with their compact key, and those without a
    sixteen-digit hex suffix, which are reported instead of being parsed."""
    valid = has_hex_suffix(F.col("customer_id"))
    mapped = spellings.where(valid).select(
        "customer_id", compact_key(F.col("customer_id")).alias("customer_key"))
    return mapped, spellings.where(~valid)


def key_collisions(mapped: DataFrame) -> DataFrame:
    """Keys shared by two or more distinct spellings, with the spellings sorted by code
    point. A key has few spellings (case variants), so the list per key is small."""
    return (mapped.groupBy("customer_key")
                  .agg(F.count(F.lit(1)).alias("n_spellings"),
                       F.array_sort(F.collect_list("customer_id")).alias("spellings"))
                  .where(F.col("n_spellings") > 1))


def prepare_tables(tx: DataFrame, customers: DataFrame, articles: DataFrame
                   ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(transactions, customers, articles), each cleaned: the purchase log with log
    price and compact key (invalid ids left out), customers with filled flags, statuses
    and ages, and the catalogue without incomplete rows."""
    clean_tx, _ = split_transactions(tx)
    return clean_tx, clean_customers(customers), clean_articles(articles)
