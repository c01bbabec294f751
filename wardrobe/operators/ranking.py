"""Top-k, ranking and ordered-list operators.

Ranks are explicit columns, never an implied row order, so every result can be compared
and reused without a global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, numbered 1..k in ``rank_col``.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of at most
    ``k`` rows per partition, so only the winners leave the map tasks. The numbering
    window then runs over those ``k`` rows alone.
    """
    winners = df.orderBy(*order).limit(k)
    return winners.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group, numbered 1..k; Spark plans a group limit
    before the sort so each task keeps at most ``k`` rows per group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row 1, 2, ... in ``order`` with no ties.

    Meant for small, bounded results such as one row per catalogue article: the window
    has no partition key, so all rows meet in one task.
    """
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def ordered_items(df: DataFrame, key: Sequence[str], item: str, order: Sequence[str],
                  out: str, distinct: bool = False) -> DataFrame:
    """Collect ``item`` per ``key`` into an array sorted by the ``order`` columns.

    With ``distinct`` an item keeps only its first place; ``array_distinct`` preserves
    first occurrences, which is what merging ranked candidate lists needs.
    """
    return df.groupBy(*key).agg(ordered_list(item, order, distinct).alias(out))


def ordered_list(item: str, order: Sequence[str], distinct: bool = False) -> Column:
    """The aggregate behind ``ordered_items``, for use beside other aggregates."""
    entries = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in order], F.col(item))))
    items = F.transform(entries, lambda e: e[item])
    return F.array_distinct(items) if distinct else items
