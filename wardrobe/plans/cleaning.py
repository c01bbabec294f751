"""Cleaning and re-keying jobs, and the CSV round trips of the master tables.

Each job writes its tables to an output folder, replacing them, and returns the cleaned
table read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardrobe.operators import cleaning as CL
from wardrobe.session import new_run_dir
from wardrobe.sources import files, tables
from wardrobe.sources.schemas import ARTICLES, CUSTOMERS

# The writer marks a missing value with an empty field and nothing else, so every other text,
# such as None or NA, is a value.
MISSING_TOKENS = ("",)


def write_clean_transactions(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Write the cleaned purchase log to ``out/clean`` and the rejected rows to
    ``out/quarantine``."""
    clean, quarantine = CL.split_transactions(tables.transactions(spark, path))
    files.write_table(clean, f"{out}/clean")
    files.write_table(quarantine, f"{out}/quarantine")
    return files.read_stored(spark, f"{out}/clean")


def clean_transactions(spark: SparkSession, path: str) -> DataFrame:
    return write_clean_transactions(spark, path, new_run_dir(spark, "clean_transactions"))


def write_clean_customers(spark: SparkSession, path: str, out: str) -> DataFrame:
    files.write_table(CL.clean_customers(tables.customers(spark, path)), out)
    return files.read_stored(spark, out)


def clean_customers(spark: SparkSession, path: str) -> DataFrame:
    return write_clean_customers(spark, path, new_run_dir(spark, "clean_customers"))


def write_clean_articles(spark: SparkSession, path: str, out: str) -> DataFrame:
    files.write_table(CL.clean_articles(tables.articles(spark, path)), out)
    return files.read_stored(spark, out)


def clean_articles(spark: SparkSession, path: str) -> DataFrame:
    return write_clean_articles(spark, path, new_run_dir(spark, "clean_articles"))


def _spellings(spark: SparkSession, path: str) -> DataFrame:
    return CL.id_spellings([tables.customers(spark, path), tables.targets(spark, path),
                            tables.transactions(spark, path)])


def write_customer_key_map(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Write the id-to-key map to ``out/map`` and the rejected ids to ``out/rejected``."""
    mapped, rejected = CL.key_map(_spellings(spark, path))
    files.write_table(mapped, f"{out}/map")
    files.write_table(rejected, f"{out}/rejected")
    return files.read_stored(spark, f"{out}/map")


def customer_key_map(spark: SparkSession, path: str) -> DataFrame:
    return write_customer_key_map(spark, path, new_run_dir(spark, "customer_key_map"))


def customer_key_collisions(spark: SparkSession, path: str) -> DataFrame:
    """Compact keys shared by more than one distinct id spelling across the tables."""
    mapped, _ = CL.key_map(_spellings(spark, path))
    return CL.key_collisions(mapped)


def articles_csv_round_trip(spark: SparkSession, path: str) -> DataFrame:
    """Write the catalogue as headered CSV and read it back with the declared schema."""
    out = new_run_dir(spark, "articles_csv")
    files.write_csv(tables.articles(spark, path), out)
    return files.read_csv(spark, out, ARTICLES)


def customers_csv_round_trip(spark: SparkSession, path: str) -> DataFrame:
    """Write customer data as headered CSV and read it back with the declared schema and
    an explicit list of missing-value tokens."""
    out = new_run_dir(spark, "customers_csv")
    files.write_csv(tables.customers(spark, path), out)
    return files.read_csv(spark, out, CUSTOMERS, MISSING_TOKENS)


# Reference SQL, for DuckDB with the tables registered as views under their names.

# The signed key: the last sixteen hex digits as an unsigned number, moved into the
# signed range by subtracting 2^64 from values of 2^63 and above.
_KEY = ("CAST(CASE WHEN CAST(('0x' || right(customer_id, 16)) AS UBIGINT) >= 9223372036854775808"
        " THEN CAST(CAST(('0x' || right(customer_id, 16)) AS UBIGINT) AS HUGEINT)"
        " - 18446744073709551616"
        " ELSE CAST(CAST(('0x' || right(customer_id, 16)) AS UBIGINT) AS HUGEINT) END AS BIGINT)")
_VALID = "regexp_matches(customer_id, '[0-9A-Fa-f]{16}$')"

CLEAN_TRANSACTIONS_SQL = f"""
SELECT t_dat, customer_id, article_id, CASE WHEN price > 0 THEN ln(price) END AS price,
       sales_channel_id, {_KEY} AS customer_key
FROM transactions WHERE customer_id IS NOT NULL AND {_VALID}
"""
CLEAN_CUSTOMERS_SQL = """
SELECT customer_id, coalesce(FN, 0.0) AS FN, coalesce(Active, 0.0) AS Active,
       coalesce(club_member_status, 'NONE') AS club_member_status,
       CASE WHEN fashion_news_frequency IS NULL OR fashion_news_frequency = 'None' THEN 'NONE'
            ELSE fashion_news_frequency END AS fashion_news_frequency,
       coalesce(age, (SELECT median(age) FROM customers)) AS age, postal_code
FROM customers
"""
CLEAN_ARTICLES_SQL = "SELECT * FROM articles WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in ARTICLES.fieldNames())
_SPELLINGS = """
spellings AS (
  SELECT customer_id FROM customers WHERE customer_id IS NOT NULL
  UNION SELECT customer_id FROM targets WHERE customer_id IS NOT NULL
  UNION SELECT customer_id FROM transactions WHERE customer_id IS NOT NULL)"""
CUSTOMER_KEY_MAP_SQL = f"""
WITH {_SPELLINGS}
SELECT customer_id, {_KEY} AS customer_key FROM spellings WHERE {_VALID}
"""
CUSTOMER_KEY_COLLISIONS_SQL = f"""
WITH {_SPELLINGS},
keyed AS (SELECT customer_id, {_KEY} AS customer_key FROM spellings WHERE {_VALID})
SELECT customer_key, count(*) AS n_spellings, list_sort(list(customer_id)) AS spellings
FROM keyed GROUP BY customer_key HAVING count(*) > 1
"""
ARTICLES_CSV_ROUND_TRIP_SQL = "SELECT * FROM articles"
CUSTOMERS_CSV_ROUND_TRIP_SQL = "SELECT * FROM customers"
