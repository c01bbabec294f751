"""Article sets, sequences and audiences against plain loops over small made-up logs."""

import datetime
import random
from collections import defaultdict
from itertools import combinations, product

from tests.compare import assert_same, duckdb_result
from tests.conftest import MEDIUM, ODD
from wardrobe.plans import audiences, baskets, journeys
from wardrobe.sources.schemas import TRANSACTIONS

DAY = datetime.date(2024, 5, 1)


def made_up_log(seed, n=260, buyers=9, articles=5, days=14):
    rng = random.Random(seed)
    return [(DAY + datetime.timedelta(days=rng.randrange(days)), rng.choice("abcdefghijkl"[:buyers] + "A"),
             rng.randrange(1, articles + 1), 1.0, rng.choice((1, 2))) for _ in range(n)] + [(DAY, None, 1, 1.0, 1)]


def test_sets_equal_brute_force(spark):
    rows = made_up_log(1, n=300, buyers=3, days=9)
    held = defaultdict(set)
    for day, c, a, _, channel in rows:
        if c:
            held[day, c.lower(), channel].add(a)
    n = len(held)
    share = lambda s: sum(s <= h for h in held.values()) / n
    wanted = {}
    for size in (3, 4, 5):
        for s in map(set, combinations(range(1, 6), size)):
            if share(s) * n >= 10:
                single = 1.0
                for a in s:
                    single *= share({a})
                wanted[tuple(sorted(s))] = (round(share(s) * n), round(share(s) / single, 9))
    found = baskets.frequent_sets(spark.createDataFrame(rows, TRANSACTIONS)).collect()
    assert wanted and {tuple(r.articles): (r.n_baskets, round(r.lift, 9)) for r in found} == wanted
    assert baskets.frequent_sets(spark.createDataFrame([], TRANSACTIONS)).count() == 0


def test_sequences_equal_brute_force(spark):
    rows = made_up_log(2, n=45, buyers=6, articles=4, days=30)
    days = defaultdict(lambda: defaultdict(set))
    for day, c, a, _, _ in rows:
        if c:
            days[c.lower()][a].add((day - DAY).days)

    def made(own, articles):
        ends = own[articles[0]]
        for a in articles[1:]:
            ends = {d for d in own[a] if any(1 <= d - e <= 7 for e in ends)}
        return bool(ends)

    counts = {s: sum(made(own, s) for own in days.values()) for size in range(1, 8) for s in product(range(1, 5), repeat=size)}
    wanted = {(s, n, n / counts[s[:-1]]) for s, n in counts.items() if len(s) > 1 and n >= 3}
    found = journeys.frequent_sequences(spark.createDataFrame(rows, TRANSACTIONS), 3).collect()
    assert max(len(s) for s, _, _ in wanted) > 2
    assert {(tuple(r.articles), r.n_buyers, r.share) for r in found} == wanted
    assert journeys.frequent_sequences(spark.createDataFrame([], TRANSACTIONS)).count() == 0


def test_registered_sets_and_sequences(spark):
    found = {tuple(r.articles): r.n_buyers for r in journeys.purchase_sequences(spark, MEDIUM).collect()}
    assert found and all(found[s[:-1]] >= n <= found[s[1:]] for s, n in found.items() if len(s) > 2)
    assert all(r.n_baskets >= 10 and len(r.articles) > 2 for r in baskets.frequent_article_sets(spark, MEDIUM).collect())


def test_any_date_range_from_stored_audiences(spark, scratch):
    audiences.store_daily_audiences(spark, ODD, f"{scratch}/audiences")
    first, last = datetime.date(2024, 4, 20), datetime.date(2024, 5, 10)
    sql = audiences.AUDIENCE_OVERLAP_SQL.replace("CAST(date_trunc('month', t_dat) AS DATE)", f"DATE '{first}'").replace(
        "WHERE customer", f"WHERE t_dat BETWEEN '{first}' AND '{last}' AND customer").replace("month_start", "period")
    assert_same(audiences.overlap_between(spark, f"{scratch}/audiences", first, last), duckdb_result(ODD, sql))


def test_steps_reach_seven_days_across_spans(spark):
    owned = spark.createDataFrame([(1, 10, [DAY]), (1, 20, [DAY + datetime.timedelta(days=n) for n in range(9)]),
                                   (2, 20, [DAY + datetime.timedelta(days=1)])], "buyer long, article_id int, days array<date>")
    steps = journeys.purchase_steps(owned).where("article_id = 10").collect()
    assert sorted((s.next_id, (s.next_dat - s.t_dat).days) for s in steps) == [(20, n) for n in range(1, 8)]


def test_only_sequences_with_known_parts_are_tried(spark):
    known = spark.createDataFrame([([1, 2],), ([2, 3],), ([2, 2],)], "articles array<int>")
    tried = {(*r.articles, r.next_id) for r in journeys.longer_candidates(known).collect()}
    assert tried == {(1, 2, 3), (1, 2, 2), (2, 2, 3), (2, 2, 2)}
