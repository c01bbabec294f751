"""Statistics on a small hand-worked column (1..9, 100 and a null), checked against
values worked out by hand and against NumPy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardrobe.operators import profile as PR
from wardrobe.operators import stats as ST

VALUES = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, 100.0, None]


@pytest.fixture()
def x(spark):
    return spark.createDataFrame([(v,) for v in VALUES], "x double")


def one(df):
    return df.collect()[0].asDict()


def test_summary(x):
    r = one(ST.numeric_summary(x, ["x"]))
    assert (r["count"], r["mean"]) == (10, 14.5)
    assert r["std"] == pytest.approx(30.152391, abs=1e-6)
    assert (r["p25"], r["p50"], r["p75"]) == pytest.approx((3.25, 5.5, 7.75))
    known = np.array([v for v in VALUES if v is not None])
    assert (r["p25"], r["p75"]) == pytest.approx(tuple(np.percentile(known, [25, 75])))


def test_fences_and_outliers(x):
    rows = {(r.q1, r.q3): r for r in ST.fences(x, "x", [(0.25, 0.75), (0.01, 0.99)]).collect()}
    iqr = rows[(0.25, 0.75)]
    assert (iqr.low_limit, iqr.up_limit) == pytest.approx((-3.5, 14.5))
    wide = rows[(0.01, 0.99)]
    assert (wide.quantile_low, wide.quantile_high) == pytest.approx((1.09, 91.81))
    assert (wide.low_limit, wide.up_limit) == pytest.approx((-134.99, 227.89))
    assert [r.x for r in ST.outlier_rows(x, "x").collect()] == [100.0]
    assert ST.outlier_rows(x, "x", 0.01, 0.99).count() == 0
    counts = {(r.q1, r.q3): (r.has_outliers, r.n_outliers)
              for r in ST.outlier_counts(x, "x").collect()}
    assert counts == {(0.25, 0.75): (True, 1), (0.01, 0.99): (False, 0)}


def test_box_stats(x):
    r = one(ST.box_stats(x, "x"))
    assert (r["whislo"], r["whishi"], r["n_fliers"]) == (1.0, 9.0, 1)
    assert (r["cilo"], r["cihi"]) == pytest.approx((5.5 - 2.234149, 5.5 + 2.234149), abs=1e-6)
    custom = one(ST.box_stats(x, "x", box=(0.01, 0.99)))
    assert (custom["q1"], custom["q3"]) == pytest.approx((1.09, 91.81))
    assert (custom["whislo"], custom["whishi"], custom["iqr"]) == (1.0, 9.0, 4.5)


def test_skewness(spark, x):
    n, skew = ST.sample_skewness(F.col("x"))
    assert x.agg(skew).collect()[0][0] == pytest.approx(3.118896, abs=1e-6)
    same = spark.createDataFrame([(2.0,), (2.0,), (2.0,)], "x double")
    two = spark.createDataFrame([(1.0,), (2.0,)], "x double")
    assert same.agg(skew).collect()[0][0] == 0.0
    assert two.agg(skew).collect()[0][0] is None


def test_histograms(spark, x):
    fixed = [(r.bin, r.bin_lo, r.bin_hi, r["count"])
             for r in ST.histogram(x, "x", 3).orderBy("bin").collect()]
    assert fixed == [(0, 1.0, 34.0, 9), (1, 34.0, 67.0, 0), (2, 67.0, 100.0, 1)]
    auto = ST.histogram_auto(x, "x").orderBy("bin").collect()
    assert len(auto) == 7 and sum(r["count"] for r in auto) == 10
    known = [v for v in VALUES if v is not None]
    edges = np.histogram_bin_edges(known, bins="auto")
    assert len(edges) - 1 == 7
    const = ST.histogram(spark.createDataFrame([(4.0,), (4.0,)], "x double"), "x", 2).collect()
    assert sorted((r.bin_lo, r.bin_hi, r["count"]) for r in const) == [(3.5, 4.0, 0), (4.0, 4.5, 2)]


def test_shares_keep_nulls_in_the_total(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "v string")
    got = {r.v: (r["count"], r.ratio) for r in PR.category_shares(df, "v").collect()}
    assert got == {"a": (2, 50.0), "b": (1, 25.0)}


def test_value_counts_keep_null_group(spark):
    df = spark.createDataFrame([(1.0, "x"), (None, "x"), (1.0, None)], "f double, s string")
    got = {(r.column, r.value): r["count"] for r in PR.value_counts(df, ["f", "s"]).collect()}
    assert got == {("f", "1.0"): 2, ("f", None): 1, ("s", "x"): 2, ("s", None): 1}


def test_profile_counts_only_nulls(spark):
    df = spark.createDataFrame([("", 0), (" ", None), (None, 1)], "s string, i int")
    got = {r.column: (r.dtype, r.n_rows, r.n_cols, r.n_null)
           for r in PR.table_profile(df).collect()}
    assert got == {"s": ("string", 3, 2, 1), "i": ("int", 3, 2, 1)}


def test_group_means_keep_input(spark):
    df = spark.createDataFrame([("M", None, 30.0), ("M", 1.0, None), (None, 1.0, 40.0)],
                               "club string, fn double, age double")
    got = {r.club: (r.n, r.fn, r.age) for r in PR.group_means(df, "club", ["fn"], ["age"]).collect()}
    assert got == {"M": (2, 0.5, 30.0), None: (1, 1.0, 40.0)}
    assert df.where(F.col("fn").isNull()).count() == 1
    assert math.isclose(sum(v[1] * v[0] for v in got.values()), 2.0)
