"""Cleaning rules, customer keys and lossless CSV round trips."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import ODD
from wardrobe.functions.columns import log_price
from wardrobe.functions.keys import compact_key
from wardrobe.operators import cleaning as CL
from wardrobe.plans import cleaning as plans
from wardrobe.sources import files, tables
from wardrobe.sources.schemas import ARTICLES, CUSTOMERS


@pytest.mark.parametrize("suffix,key", [
    ("000000000000000a", 10), ("7fffffffffffffff", 9223372036854775807),
    ("8000000000000000", -9223372036854775808), ("ffffffffffffffff", -1),
    ("FFFFFFFFFFFFFFFF", -1), ("12zz", None), ("0123456789abcdeg", None),
])
def test_compact_key(spark, suffix, key):
    df = spark.createDataFrame([("ab" * 24 + suffix,)], "customer_id string")
    assert df.select(compact_key(F.col("customer_id"))).collect()[0][0] == key


def test_log_price(spark):
    df = spark.createDataFrame([(0.0,), (-1.0,), (1.0,), (None,)], "price double")
    assert [r[0] for r in df.select(log_price(F.col("price"))).collect()] == [None, None, 0.0, None]


def test_clean_customers_rules(spark):
    # Made-up customer rows for the test.
    rows = [("a", None, 1.0, None, "None", None, "p"), ("b", 1.0, None, "MEMBER", None, 20.0, "p"),
            ("c", None, None, "LAPSED", "NONE", 31.0, "p"), ("d", None, None, None, "Weekly", 120.0, "p")]
    df = spark.createDataFrame(rows, CUSTOMERS)
    got = {r.customer_id: r for r in CL.clean_customers(df).collect()}
    assert [got[c].fashion_news_frequency for c in "abcd"] == ["NONE", "NONE", "NONE", "Weekly"]
    assert [got[c].club_member_status for c in "abcd"] == ["NONE", "MEMBER", "LAPSED", "NONE"]
    assert [got[c].FN for c in "abcd"] == [0.0, 1.0, 0.0, 0.0]
    assert got["a"].age == 31.0


def test_quarantine(spark, scratch):
    clean = plans.write_clean_transactions(spark, ODD, scratch)
    quarantine = files.read_stored(spark, f"{scratch}/quarantine")
    total = tables.transactions(spark, ODD).count()
    assert clean.count() + quarantine.count() == total
    assert quarantine.where(F.col("customer_id").isNotNull()).count() == 0


def test_rejected_ids_are_reported(spark):
    # Made-up ids for the test: one valid, one with a malformed suffix.
    spellings = spark.createDataFrame([("ab" * 24 + "0" * 15 + "a",), ("xyz12zz",)],
                                      "customer_id string")
    mapped, rejected = CL.key_map(spellings)
    assert [r.customer_key for r in mapped.collect()] == [10]
    assert [r.customer_id for r in rejected.collect()] == ["xyz12zz"]


def _exact(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("table,schema,tokens", [
    ("articles", ARTICLES, ()), ("customers", CUSTOMERS, plans.MISSING_TOKENS)])
def test_csv_round_trip_is_exact(spark, scratch, table, schema, tokens):
    original = tables.read_table(spark, ODD, table)
    files.write_csv(original, f"{scratch}/{table}")
    back = files.read_csv(spark, f"{scratch}/{table}", schema, tokens)
    assert _exact(back) == _exact(original)


def test_csv_keeps_tricky_text(spark, scratch):
    # Made-up catalogue text for the test.
    texts = [" ", "", "a  b ", 'a "b", c', "“quoted” café", "two\nlines", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    files.write_csv(df, f"{scratch}/t")
    back = files.read_csv(spark, f"{scratch}/t", df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_reads_leading_zero_ids(spark, scratch):
    path = f"{scratch}/ids.csv"
    with open(path, "w") as fh:
        fh.write('article_id,detail_desc\n0108775015,"a ""b"", c"\n')
    schema = T.StructType([T.StructField("article_id", T.IntegerType()),
                           T.StructField("detail_desc", T.StringType())])
    back = files.read_csv(spark, path, schema).collect()[0]
    assert (back.article_id, back.detail_desc) == (108775015, 'a "b", c')


def test_prepare_tables(spark):
    tx, cu, ar = (tables.read_table(spark, ODD, n) for n in ("transactions", "customers", "articles"))
    clean_tx, clean_cu, clean_ar = CL.prepare_tables(tx, cu, ar)
    valid = tx.where(F.col("customer_id").isNotNull()).count()
    assert clean_tx.count() == valid
    assert clean_cu.count() == cu.count()
    assert clean_cu.where(F.col("age").isNull() | F.col("FN").isNull()).count() == 0
    assert clean_ar.count() == ar.na.drop().count()
