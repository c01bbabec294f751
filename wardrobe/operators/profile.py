"""Table profiles, category shares and breakdowns, value counts and group summaries.

Each profile is one aggregation pass over the table with partial aggregation in every
task; wide results are turned into long form with ``inline`` over a single row, never by
collecting to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardrobe.operators.ranking import top_k


def table_profile(df: DataFrame) -> DataFrame:
    """(column, dtype, n_rows, n_cols, n_null): one row per column of ``df``.

    Only nulls are missing: blank strings and zeros count as values.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("n_rows"),
                    *[F.count_if(F.col(f.name).isNull()).alias(f"null_{i}")
                      for i, f in enumerate(fields)])
    entries = [F.struct(F.lit(f.name).alias("column"),
                        F.lit(f.dataType.simpleString()).alias("dtype"),
                        F.col("n_rows").alias("n_rows"),
                        F.lit(len(fields)).alias("n_cols"),
                        F.col(f"null_{i}").alias("n_null"))
               for i, f in enumerate(fields)]
    return counts.select(F.inline(F.array(*entries)))


def category_shares(df: DataFrame, column: str) -> DataFrame:
    """(column, count, ratio) per non-null value; ``ratio`` is a percentage of all rows,
    rows with a null value included in the total."""
    total = df.select(F.count(F.lit(1))).scalar()
    return (df.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("count"))
              .withColumn("ratio", F.col("count") * 100.0 / total))


def top_categories(df: DataFrame, column: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-null values with their share of all rows, ranked."""
    return top_k(category_shares(df, column),
                 [F.col("count").desc(), F.col(column).asc()], k)


def category_breakdown(df: DataFrame, category: str, sub_category: str) -> DataFrame:
    """Row counts per observed pair of non-null values: the numbers of a stacked chart."""
    return (df.where(F.col(category).isNotNull() & F.col(sub_category).isNotNull())
              .groupBy(category, sub_category).agg(F.count(F.lit(1)).alias("count")))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value, count) for each listed column; null is a value of its own.

    Values are compared and reported as text, so 1.0 reads '1.0'. All columns are
    counted in one pass: each row is spread into one (column, value) entry per column
    and counted with map-side combine.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("column"),
                                 F.col(c).cast("string").alias("value"))
                        for c in columns])
    return (df.select(F.inline(entries))
              .groupBy("column", "value").agg(F.count(F.lit(1)).alias("count")))


def counts_per_key(df: DataFrame, key: str) -> DataFrame:
    """Per non-null ``key``, the number of non-null values of every other column."""
    others = [c for c in df.columns if c != key]
    return (df.where(F.col(key).isNotNull()).groupBy(key)
              .agg(*[F.count(F.col(c)).alias(c) for c in others]))


def date_coverage(df: DataFrame, column: str) -> DataFrame:
    """First and last day and the exact number of distinct days."""
    return df.agg(F.min(column).alias("first_dat"), F.max(column).alias("last_dat"),
                  F.count_distinct(column).alias("n_days"))


def count_where(df: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    """One row counting the rows that meet each named condition, in a single pass."""
    return df.agg(*[F.count_if(cond).alias(name) for name, cond in conditions.items()])


def group_means(df: DataFrame, key: str, zero_filled: Sequence[str],
                skip_null: Sequence[str]) -> DataFrame:
    """Per ``key`` value (null kept as its own group): the row count, the mean of each
    ``zero_filled`` column with nulls counted as 0, and the mean of each ``skip_null``
    column over its non-null values. The input is left unchanged."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(F.coalesce(F.col(c), F.lit(0.0))).alias(c) for c in zero_filled],
        *[F.avg(c).alias(c) for c in skip_null])
