"""Lexical search against scoring every document for every item."""

import math
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wardrobe.llm import lexical

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def brute_force(items, docs, k=10):
    bags = [(i, Counter(words(t))) for i, t in docs]
    n, total = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    df = Counter(w for _, b in bags for w in b)
    out = []
    for item_id, text in dict.fromkeys(items):
        scored = []
        for doc_id, bag in bags:
            m = 25 + 75 * bag.total() * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10 ** 9 * bag[w] // (1000 * bag[w] + 8 * m))
                        for w in words(text) if bag[w])
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        out += [(item_id, rank, d, -s) for rank, (s, _, d) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def search(spark, items, docs, k=10):
    items = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, doc_id string")
    docs = spark.createDataFrame([(*d, 1.5) for d in docs], "doc_id long, text string, score double")
    return sorted(map(tuple, lexical.top_documents(items, docs, k).collect()), key=str)


def test_ties_copies_nulls_and_repeats(spark):
    docs = [(9, "b a"), (3, "a b"), (None, "A-b"), (3, "a_B!"), (5, None), (6, ""), (7, "ñu É 12 a a a"), (8, "none"),
            *((100 - i, "copy of a text") for i in range(30)), (4, "word " * 50_000 + "é")]
    items = [(1, "a B a"), (1, "a B a"), (2, None), (3, "é É ñu word"), (4, "absent"), (5, "copy text none of")]
    assert search(spark, items, docs) == brute_force(items, docs)
    assert search(spark, items, docs, 2) == brute_force(items, docs, 2)
    assert search(spark, [], docs) == [] == search(spark, items, [])


def test_several_blocks_of_items(spark, monkeypatch):
    monkeypatch.setattr(lexical, "BLOCK_WORDS", 3)
    docs = [(i, f"w{i % 7} w{i % 5} common" + " w1" * (i % 3)) for i in range(60)]
    items = [(i, f"w{i} common w{i + 1}") for i in range(7)]
    assert search(spark, items, docs) == brute_force(items, docs)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 9), st.text("aB é.", max_size=8)), min_size=1, max_size=30),
       st.lists(st.text("Ab é", max_size=6), min_size=1, max_size=4))
def test_random_texts(spark, docs, texts):
    items = [*enumerate(texts)]
    assert search(spark, items, docs, 3) == brute_force(items, docs, 3)


def test_benchmark_table(spark, tmp_path):
    spark.createDataFrame([(1, "some passage")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(2, "Some PASSAGE", "x"), (3, "other", "x")], "doc_id long, text string, source string") \
         .write.parquet(f"{tmp_path}/documents.parquet")
    rows = lexical.benchmark_matches(spark, str(tmp_path)).collect()
    assert [(r.item_id, r.rank, r.doc_id) for r in rows] == [(1, 1, 2)]
