"""Approximate aggregates for the largest tables: rank-bounded percentiles, distinct
counts and frequent items, each a fixed-size sketch per group merged across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sketch sizes. percentile_approx keeps a rank error of about 1/accuracy; the distinct
# count's relative standard deviation is DISTINCT_RSD; the frequent-items sketch tracks
# TOP_TRACKED items, which bounds each estimated count by a small fraction of the rows.
PERCENTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.03
TOP_TRACKED = 10_000


def approx_percentiles(df: DataFrame, column: str, qs: Sequence[float]) -> DataFrame:
    """(q, <column>) per requested percentile, from one sketch over all rows."""
    est = df.agg(F.percentile_approx(F.col(column), F.array(*[F.lit(q) for q in qs]),
                                     PERCENTILE_ACCURACY).alias("v"))
    entries = [F.struct(F.lit(q).alias("q"), F.col("v")[i].alias(column))
               for i, q in enumerate(qs)]
    return est.select(F.inline(F.array(*entries)))


def approx_distinct(value: Column) -> Column:
    """HyperLogLog++ estimate of the number of distinct ``value``s."""
    return F.approx_count_distinct(value, DISTINCT_RSD)


def approx_top(df: DataFrame, item: str, k: int) -> DataFrame:
    """(item, units, rank): the ``k`` most frequent values with estimated counts.

    One frequent-items sketch is built per task and merged; the result holds at most
    ``k`` entries, exploded into ranked rows.
    """
    top = df.select(F.expr(f"approx_top_k({item}, {k}, {TOP_TRACKED})").alias("top"))
    return (top.select(F.posexplode("top").alias("pos", "entry"))
               .select(F.col("entry.item").cast("int").alias(item),
                       F.col("entry.count").cast("long").alias("units"),
                       (F.col("pos") + 1).cast("int").alias("rank")))
