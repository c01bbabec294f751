"""Reports over a few made-up purchases and customers, with results worked out by hand."""

import datetime

import pytest

from wardrobe.plans import cleaning, customers, purchases, sales
from wardrobe.sources.schemas import ARTICLES, CUSTOMERS, TARGETS, TRANSACTIONS

SUN, MON, TUE, WED = (datetime.date(2024, 4, 28) + datetime.timedelta(days=i) for i in range(4))
PURCHASES = [
    (SUN, "a", 1, 2.0, 1), (MON, "A", 1, 2.0, 2), (MON, "a", 2, 3.0, 2), (TUE, "b", 1, 2.0, 1),
    (TUE, "b", 3, 5.0, 1), (TUE, "b", 3, 5.0, 1), (WED, "c", 2, None, 1), (WED, None, 2, 3.0, 1)]
PEOPLE = [("a", None, None, None, "NONE", 30.0, "x"), ("b", 1.0, None, None, "None", 40.0, "x"),
          ("c", 1.0, 1.0, "MEMBER", None, None, "x")]
GROUPS = {1: "Shoes", 2: "Bags", 3: "Bags"}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    goods = [tuple({"article_id": i, "product_group_name": g}.get(c) for c in ARTICLES.fieldNames())
             for i, g in GROUPS.items()]
    for name, rows, schema in [("transactions", PURCHASES, TRANSACTIONS), ("customers", PEOPLE, CUSTOMERS),
                               ("articles", goods, ARTICLES), ("targets", [], TARGETS)]:
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


EXPECTED = [
    (sales.also_bought_ranking, ["article_id", "units", "rank"], {(3, 2, 1), (2, 1, 2)}),
    (sales.best_sellers_per_week, ["week_start", "rank", "article_id", "units"],
     {(MON - datetime.timedelta(days=7), 1, 1, 1), (MON, 1, 1, 2), (MON, 2, 2, 2), (MON, 3, 3, 2)}),
    (sales.sales_by_product_group, ["product_group_name", "units", "revenue", "buyers", "unit_share"],
     {("Shoes", 3, 6.0, 2, 37.5), ("Bags", 5, 16.0, 3, 62.5)}),
    (sales.customer_activity_summary,
     ["customer_id", "units", "n_articles", "n_days", "first_dat", "last_dat", "spend", "online_units"],
     {("a", 3, 2, 2, SUN, MON, 7.0, 2), ("b", 3, 2, 1, TUE, TUE, 12.0, 0), ("c", 1, 1, 1, WED, WED, None, 0)}),
    (purchases.counts_per_customer, ["customer_id", "t_dat", "price"],
     {("a", 2, 2), ("A", 1, 1), ("b", 3, 3), ("c", 1, 0)}),
    (purchases.date_coverage, ["first_dat", "last_dat", "n_days"], {(SUN, WED, 4)}),
    (purchases.transactions_head_tail, ["side", "pos", "customer_id", "article_id"],
     {("head", 1, "a", 1), ("head", 2, "A", 1), ("head", 3, "a", 2), ("head", 4, "b", 1), ("head", 5, "b", 3),
      ("tail", 1, "c", 2), ("tail", 2, None, 2), ("tail", 3, "b", 3), ("tail", 4, "b", 3), ("tail", 5, "b", 1)}),
    (purchases.price_box_stats, ["n", "med", "q1", "q3", "whislo", "whishi", "n_fliers"],
     {(7, 3.0, 2.0, 4.0, 2.0, 5.0, 0)}),
    (customers.customer_missingness_patterns,
     ["active_fn_null", "active_null_fn_set", "club_fn_null", "club_null_news_none", "club_active_null"],
     {(1, 1, 1, 1, 2)}),
]


@pytest.mark.parametrize("report,columns,rows", EXPECTED, ids=[e[0].__name__ for e in EXPECTED])
def test_report(spark, shop, report, columns, rows):
    got = [tuple(r) for r in report(spark, shop).select(columns).collect()]
    assert len(got) == len(rows) and set(got) == rows


def test_correlation_of_flags(spark, shop):
    n, corr = customers.flag_correlation(spark, shop).first()
    assert n == 3 and corr == pytest.approx(0.5)


def test_ids_with_the_same_last_digits_collide(spark, scratch):
    ids = ["0" * 63 + "7", "1" + "0" * 62 + "7", "0" * 63 + "8"]
    for name, schema in [("transactions", TRANSACTIONS), ("customers", CUSTOMERS), ("targets", TARGETS)]:
        rows = [tuple(i if c == "customer_id" else None for c in schema.fieldNames()) for i in ids]
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    (found,) = cleaning.customer_key_collisions(spark, scratch).collect()
    assert tuple(found) == (7, 2, sorted(ids[:2]))
