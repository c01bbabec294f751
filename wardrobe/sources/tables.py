"""Readers for the four retail tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardrobe.sources.files import read_stored
from wardrobe.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``path`` with its declared schema.

    Column pruning and filters reach the Parquet scan, so callers select only what they
    use and let Catalyst narrow the read.
    """
    return read_stored(spark, f"{path.rstrip('/')}/{name}.parquet", SCHEMAS[name])


def transactions(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "transactions")


def customers(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "customers")


def articles(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "articles")


def targets(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "targets")
