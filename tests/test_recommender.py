"""Hand-worked recommendation fixture, properties of the twelve-article lists, and pair
mining with heavy buyers split into slices."""

import datetime
import glob

import pytest
from pyspark.sql import functions as F

from tests.conftest import MEDIUM, ODD
from wardrobe.operators import candidates as C
from wardrobe.operators import pairs as P
from wardrobe.plans import recommendation as R
from wardrobe.plans import sales
from wardrobe.sources import tables
from wardrobe.sources.schemas import TARGETS, TRANSACTIONS

A, B, Cc, D, E, F_ = (100000001 + i for i in range(6))
# Made-up customer ids for the test: 64 hex digits each.
C1, C2, C3, C4, C5 = (f"{i:064x}" for i in range(1, 6))


def d(s):
    return datetime.date.fromisoformat(s)


ROWS = [
    (d("2020-09-01"), C1, E), (d("2020-09-15"), C1, D), (d("2020-09-16"), C1, A),
    (d("2020-09-16"), C1, A), (d("2020-09-22"), C1, B), (d("2020-08-01"), C2, Cc),
    (d("2020-08-01"), C2, A), (d("2020-09-20"), C3, B), (d("2020-09-21"), C3, D),
    (d("2020-09-21"), C3, D), (d("2020-09-21"), C3, D), (d("2020-09-18"), C4, F_),
]


@pytest.fixture()
def golden(spark):
    tx = spark.createDataFrame([(t, c, a, 1.0, 1) for t, c, a in ROWS], TRANSACTIONS)
    targets = spark.createDataFrame([(c, "x") for c in (C1, C2, C3, C4, C5)], TARGETS)
    return tx, targets


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_popular_articles(golden):
    tx, _ = golden
    got = [(r.article_id, r.units, r.rank) for r in C.popular_articles(tx).orderBy("rank").collect()]
    assert got == [(D, 3, 1), (A, 2, 2), (B, 2, 3), (F_, 1, 4)]


def test_pairs(golden):
    tx, _ = golden
    got = {r.article_id: (r.paired_article_id, r.score) for r in P.purchased_together(tx).collect()}
    assert got == {A: (B, 1), B: (D, 4), Cc: (A, 1), D: (A, 2), E: (A, 2)}


def test_candidates_and_personal_lists(golden):
    tx, _ = golden
    cands = C.repurchase_candidates(tx)
    own = {}
    for r in cands.orderBy("rank").collect():
        own.setdefault(r.customer_id, []).append(r.article_id)
    assert own == {C1: [A, B], C2: [A, Cc], C3: [D, B], C4: [F_]}
    personal = as_dict(C.personal_lists(cands, P.purchased_together(tx)), "customer_id",
                       "prediction")
    assert personal == {C1: [A, B, D], C2: [A, Cc, B], C3: [D, B, A], C4: [F_]}


@pytest.mark.parametrize("k,dedupe,expected", [
    (12, False, {C1: [A, B, D, D, A, B, F_], C2: [A, Cc, B, D, A, B, F_],
                 C3: [D, B, A, D, A, B, F_], C4: [F_, D, A, B, F_], C5: [D, A, B, F_]}),
    (4, False, {C1: [A, B, D, D], C2: [A, Cc, B, D], C3: [D, B, A, D], C4: [F_, D, A, B],
                C5: [D, A, B, F_]}),
    (12, True, {C1: [A, B, D, F_], C2: [A, Cc, B, D, F_], C3: [D, B, A, F_],
                C4: [F_, D, A, B], C5: [D, A, B, F_]}),
])
def test_recommend(golden, k, dedupe, expected):
    tx, targets = golden
    cands = C.repurchase_candidates(tx)
    personal = C.personal_lists(cands, P.purchased_together(tx), max_rank=k)
    got = as_dict(C.recommend(targets, personal, C.popular_articles(tx), k, dedupe),
                  "customer_id", "prediction")
    assert got == expected


def test_upper_case_spelling_is_the_same_buyer(spark, golden):
    tx, targets = golden
    # A store row spells c2 in upper case; it joins c2's recent purchases.
    extra = spark.createDataFrame([(d("2020-08-01"), C2.upper(), Cc, 1.0, 1)], TRANSACTIONS)
    own = C.repurchase_candidates(tx.unionByName(extra)).where(F.col("customer_id") == C2)
    assert [(r.article_id, r.product_count) for r in own.orderBy("rank").collect()] == \
        [(Cc, 2), (A, 1)]


@pytest.mark.parametrize("path", [MEDIUM, ODD], ids=["sf0.01", "odd"])
def test_every_target_gets_twelve(spark, path):
    out = R.recommend_top12(spark, path)
    n_targets = tables.targets(spark, path).count()
    stats = out.agg(F.count(F.lit(1)).alias("n"), F.min(F.size("prediction")).alias("lo"),
                    F.max(F.size("prediction")).alias("hi")).collect()[0]
    assert (stats.n, stats.lo, stats.hi) == (n_targets, 12, 12)
    dedup = R.recommend_deduped(spark, path)
    assert dedup.where(F.size(F.array_distinct("prediction")) != 12).count() == 0


@pytest.mark.parametrize("slice_size", [1, 3, 1000])
def test_slicing_heavy_buyers_keeps_pairs(spark, slice_size):
    tx = tables.transactions(spark, ODD)
    plain = P.purchased_together(tx, slice_size=10 ** 9)
    sliced = P.purchased_together(tx, slice_size=slice_size)
    assert plain.exceptAll(sliced).count() == 0 and sliced.exceptAll(plain).count() == 0


def test_seed_restriction_is_lossless(spark):
    tx = tables.transactions(spark, ODD)
    seeds = C.repurchase_candidates(tx).where(F.col("rank") <= 3).select("article_id")
    full = P.purchased_together(tx).join(seeds.distinct(), "article_id", "left_semi")
    part = P.purchased_together(tx, seeds=seeds)
    assert full.exceptAll(part).count() == 0 and part.exceptAll(full).count() == 0


def test_submission_file(spark, scratch):
    out = f"{scratch}/submission"
    sub = R.write_submission(spark, ODD, out)
    with open(sorted(glob.glob(f"{out}/part-*.csv"))[0]) as part:
        first = part.readline()
    assert first.strip() == "customer_id,prediction"
    preds = sub.collect()
    assert len(preds) == tables.targets(spark, ODD).count()
    for r in preds:
        ids = r.prediction.split(" ")
        assert len(ids) == 12 and all(len(i) == 10 and i.isdigit() for i in ids)
    # A rerun replaces the whole output.
    assert R.write_submission(spark, ODD, out, pairs_path=f"{out}_pairs").count() == len(preds)


def test_pair_key_round_trip(spark):
    ids = [(1, 2), (108775015, 999999999), (-5, 7), (3, -9), (2 ** 31 - 1, -(2 ** 31))]
    df = spark.createDataFrame(ids, "a int, b int")
    seed, partner = P.split_pair_key(P.pair_key(F.col("a"), F.col("b")))
    assert [tuple(r) for r in df.select(seed, partner).collect()] == ids


def test_mix_slots_add_up(spark):
    mix = R.recommendation_mix(spark, ODD).collect()[0]
    assert mix.own_slots + mix.partner_slots + mix.popular_slots == 12 * mix.n_targets
    assert 0 <= mix.cold_start <= mix.n_targets


def test_recency_segments_cover_all_buyers(spark):
    segs = sales.customer_recency_segments(spark, ODD).collect()
    buyers = C.buyer_rows(tables.transactions(spark, ODD)).select("customer_id").distinct().count()
    assert sum(r.buyers for r in segs) == buyers


@pytest.mark.parametrize("n_leaders", [0, 1, 3, 50])
def test_upper_bounds_do_not_change_pairs(spark, n_leaders):
    units = P.buyer_article_units(tables.transactions(spark, ODD))
    every = P.best_partner(P.co_purchase_scores(units))
    assert sorted(P.best_partners(units, n_leaders=n_leaders).collect()) == sorted(every.collect())
