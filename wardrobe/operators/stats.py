"""Exact descriptive statistics: summaries, outlier fences, box statistics, skewness and
histograms.

Percentiles are exact with linear interpolation between the sorted non-null values at
position q * (n - 1), which is Spark's ``percentile``; its buffer keeps one entry per
distinct value, which suits prices and ages. Statistics that a second pass needs (fences,
bin edges) enter that pass as a scalar subquery computed once, not through a join.

Functions that take ``times`` also work on a table of distinct values, where it names the
column that holds how often each value occurs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardrobe.operators.ranking import top_k

QUARTILES = (0.25, 0.50, 0.75)
IQR_FACTOR = 1.5     # fences and whiskers lie 1.5 interquartile ranges beyond the box
NOTCH_FACTOR = 1.57  # notch half-width is 1.57 * iqr / sqrt(n)


def _times(times: str | None) -> Column:
    return F.col(times) if times else F.lit(1)


def _count(condition: Column, times: str | None) -> Column:
    return F.coalesce(F.sum(F.when(condition, _times(times))), F.lit(0)).cast("long")


def pct_name(q: float) -> str:
    return f"p{round(q * 100):d}"


def numeric_summary(df: DataFrame, columns: Sequence[str],
                    percentiles: Sequence[float] = QUARTILES) -> DataFrame:
    """(column, count, mean, std, min, p.., max): one row per listed column.

    ``std`` is the sample standard deviation, null below two values. All columns are
    summarised in one aggregation pass.
    """
    ps = list(percentiles)
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs.append(F.struct(
            F.lit(c).alias("column"),
            F.count(x).alias("count"),
            F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("std"),
            F.min(x).alias("min"),
            F.percentile(x, F.array(*[F.lit(q) for q in ps])).alias("pcts"),
            F.max(x).alias("max")).alias(f"s{i}"))
    one = df.agg(*aggs)
    rows = one.select(F.inline(F.array(*[F.col(f"s{i}") for i in range(len(columns))])))
    return rows.select("column", "count", "mean", "std", "min",
                       *[F.col("pcts")[j].alias(pct_name(q)) for j, q in enumerate(ps)],
                       "max")


def fences(df: DataFrame, column: str,
           settings: Sequence[tuple[float, float]] = ((0.25, 0.75),),
           times: str | None = None) -> DataFrame:
    """(q1, q3, quantile_low, quantile_high, iqr, low_limit, up_limit) per setting.

    All percentiles come from one aggregation pass.
    """
    qs = sorted({q for pair in settings for q in pair})
    pcts = df.agg(F.percentile(F.col(column), F.array(*[F.lit(q) for q in qs]),
                               _times(times)).alias("p"))
    entries = []
    for q1, q3 in settings:
        lo = F.col("p")[qs.index(q1)]
        hi = F.col("p")[qs.index(q3)]
        iqr = hi - lo
        entries.append(F.struct(F.lit(q1).alias("q1"), F.lit(q3).alias("q3"),
                                lo.alias("quantile_low"), hi.alias("quantile_high"),
                                iqr.alias("iqr"),
                                (lo - IQR_FACTOR * iqr).alias("low_limit"),
                                (hi + IQR_FACTOR * iqr).alias("up_limit")))
    return pcts.select(F.inline(F.array(*entries)))


def _limits(df: DataFrame, column: str, q1: float, q3: float, times: str | None) -> Column:
    return fences(df, column, [(q1, q3)], times).select(
        F.struct("low_limit", "up_limit")).scalar()


def outside(df: DataFrame, column: str, q1: float = 0.25, q3: float = 0.75,
            times: str | None = None) -> Column:
    """True where ``column`` lies strictly outside the (q1, q3) fences of ``df``.

    A value on a fence, or null, is not an outlier.
    """
    lim = _limits(df, column, q1, q3, times)
    x = F.col(column)
    return F.coalesce((x < lim["low_limit"]) | (x > lim["up_limit"]), F.lit(False))


def outlier_rows(df: DataFrame, column: str, q1: float = 0.25, q3: float = 0.75) -> DataFrame:
    """Every row of ``df`` whose ``column`` lies strictly outside the fences."""
    return df.where(outside(df, column, q1, q3))


def outlier_counts(df: DataFrame, column: str,
                   settings: Sequence[tuple[float, float]] = ((0.25, 0.75), (0.01, 0.99)),
                   times: str | None = None) -> DataFrame:
    """(q1, q3, has_outliers, n_outliers) per setting, counted in one pass."""
    counts = df.agg(*[_count(outside(df, column, q1, q3, times), times).alias(f"n{i}")
                      for i, (q1, q3) in enumerate(settings)])
    entries = [F.struct(F.lit(q1).alias("q1"), F.lit(q3).alias("q3"),
                        (F.col(f"n{i}") > 0).alias("has_outliers"),
                        F.col(f"n{i}").alias("n_outliers"))
               for i, (q1, q3) in enumerate(settings)]
    return counts.select(F.inline(F.array(*entries)))


def box_stats(df: DataFrame, column: str, box: tuple[float, float] | None = None,
              times: str | None = None) -> DataFrame:
    """Box-plot statistics: n, mean, med, q1, q3, iqr, whiskers, notch and n_fliers.

    Whiskers reach the most extreme values within 1.5 iqr of the quartiles but never
    inside the box. With ``box`` = (lo, hi) percentiles only the reported box edges move;
    iqr, whiskers, notch and fliers still come from the quartiles.
    """
    x = F.col(column)
    ps = [0.25, 0.5, 0.75] + (list(box) if box else [])
    n = _count(x.isNotNull(), times)
    first = df.agg(n.alias("n"), (F.sum(x * _times(times)) / F.nullif(n, F.lit(0))).alias("mean"),
                   F.percentile(x, F.array(*[F.lit(q) for q in ps]), _times(times)).alias("p"))
    first = first.select("n", "mean", F.col("p")[1].alias("med"), F.col("p")[0].alias("q1"),
                         F.col("p")[2].alias("q3"),
                         (F.col("p")[2] - F.col("p")[0]).alias("iqr"),
                         F.col("p")[3 if box else 0].alias("box_lo"),
                         F.col("p")[4 if box else 2].alias("box_hi"))
    s = first.select(F.struct(*first.columns)).scalar()
    hi_reach = s["q3"] + IQR_FACTOR * s["iqr"]
    lo_reach = s["q1"] - IQR_FACTOR * s["iqr"]
    reach = df.agg(F.max(F.when(x <= hi_reach, x)).alias("hi_val"),
                   F.min(F.when(x >= lo_reach, x)).alias("lo_val"))
    whis = reach.select(
        F.when(F.col("hi_val").isNull() | (F.col("hi_val") < s["q3"]), s["q3"])
         .otherwise(F.col("hi_val")).alias("whishi"),
        F.when(F.col("lo_val").isNull() | (F.col("lo_val") > s["q1"]), s["q1"])
         .otherwise(F.col("lo_val")).alias("whislo"))
    w = whis.select(F.struct("whislo", "whishi")).scalar()
    fliers = df.agg(_count((x < w["whislo"]) | (x > w["whishi"]), times).alias("n_fliers"))
    half = NOTCH_FACTOR * s["iqr"] / F.sqrt(s["n"])
    return fliers.select(
        s["n"].alias("n"), s["mean"].alias("mean"), s["med"].alias("med"),
        s["box_lo"].alias("q1"), s["box_hi"].alias("q3"), s["iqr"].alias("iqr"),
        w["whislo"].alias("whislo"), w["whishi"].alias("whishi"),
        (s["med"] - half).alias("cilo"), (s["med"] + half).alias("cihi"),
        F.col("n_fliers"))


def sample_skewness(x: Column) -> tuple[Column, Column]:
    """(n, skewness) aggregate expressions: the bias-corrected sample skewness.

    Spark's ``skewness`` is the population estimator g1; the sample estimator is
    g1 * sqrt(n (n - 1)) / (n - 2). Null below three values and 0 for a constant column.
    """
    n = F.count(x)
    g1 = F.skewness(x)
    skew = (F.when(n < 3, F.lit(None).cast("double"))
             .when(F.min(x) == F.max(x), F.lit(0.0))
             .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2)))
    return n, skew


def _binned(df: DataFrame, column: str, edges: DataFrame, times: str | None = None) -> DataFrame:
    """Counts per equal-width bin; ``edges`` is a one-row frame with lo, r (the range)
    and bins. Empty bins are listed with count 0."""
    e = edges.select(F.struct("lo", "r", "bins")).scalar()
    x = F.col(column)
    idx = F.least(F.floor((x - e["lo"]) / e["r"] * e["bins"]), e["bins"] - 1).cast("int")
    counts = df.where(x.isNotNull()).groupBy(idx.alias("bin")).agg(
        F.sum(_times(times)).alias("count"))
    all_bins = edges.select(F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin"),
                            "lo", "r", "bins")
    return (all_bins.join(counts, "bin", "left")
                    .select(F.col("bin").cast("int").alias("bin"),
                            (F.col("lo") + F.col("bin") * F.col("r") / F.col("bins")).alias("bin_lo"),
                            (F.col("lo") + (F.col("bin") + 1) * F.col("r") / F.col("bins")).alias("bin_hi"),
                            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def _range(lo: Column, hi: Column) -> tuple[Column, Column]:
    """The histogram range; a constant column spans lo - 0.5 to lo + 0.5."""
    const = lo == hi
    return F.when(const, lo - 0.5).otherwise(lo), F.when(const, F.lit(1.0)).otherwise(hi - lo)


def histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """(bin, bin_lo, bin_hi, count) over ``bins`` equal-width bins from min to max; the
    maximum falls in the last bin."""
    x = F.col(column).cast("double")
    mm = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).where(F.col("lo").isNotNull())
    lo, r = _range(F.col("lo"), F.col("hi"))
    edges = mm.select(lo.alias("lo"), r.alias("r"), F.lit(bins).alias("bins"))
    return _binned(df, column, edges)


def histogram_auto(df: DataFrame, column: str, times: str | None = None) -> DataFrame:
    """Histogram whose bin count follows from the data (Freedman-Diaconis width, bounded
    below by range / (2 sqrt n) and above by the Sturges width)."""
    x = F.col(column).cast("double")
    st = df.agg(_count(x.isNotNull(), times).alias("n"), F.min(x).alias("lo"), F.max(x).alias("hi"),
                F.percentile(x, F.array(F.lit(0.25), F.lit(0.75)), _times(times)).alias("q")
                ).where(F.col("n") > 0)
    n = F.col("n").cast("double")
    rng = F.col("hi") - F.col("lo")
    fd = 2.0 * (F.col("q")[1] - F.col("q")[0]) / F.pow(n, 1.0 / 3.0)
    width = F.least(F.greatest(fd, rng / (2.0 * F.sqrt(n))), rng / (F.log2(n) + 1.0))
    bins = F.when(rng == 0, F.lit(1)).otherwise(F.ceil(rng / width).cast("int"))
    lo, r = _range(F.col("lo"), F.col("hi"))
    edges = st.select(lo.alias("lo"), r.alias("r"), bins.alias("bins"))
    return _binned(df, column, edges, times)


def head_tail(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first and last ``n`` rows in ``order`` (ascending, nulls first), with
    (side, pos); pos 1 of the tail is the very last row."""
    asc = [F.col(c).asc_nulls_first() for c in order]
    desc = [F.col(c).desc_nulls_last() for c in order]
    head = top_k(df, asc, n, "pos").withColumn("side", F.lit("head"))
    tail = top_k(df, desc, n, "pos").withColumn("side", F.lit("tail"))
    cols = ["side", "pos", *df.columns]
    return head.select(cols).unionByName(tail.select(cols))
