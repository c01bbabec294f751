"""Steps that remove or score rows keep every other row, also with shared ids and after shuffles."""

import random

from pyspark.sql import functions as F

from tests.llm.test_texts import RANKS
from wardrobe.llm import paragraphs, scoring, simhash


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def test_a_passage_stays_where_it_is_the_last(spark):
    long, extra = prose(1, 500), prose(2, 55)
    words = long.split()
    mixed = " ".join([*words[:250], extra, *words[250:]])
    docs = spark.createDataFrame([(1, long), (2, mixed), (3, f"{prose(3, 30)} {extra} {prose(4, 30)}")], "doc_id long, text string")
    texts = {r.doc_id: r.text for r in paragraphs.drop_repeated_paragraphs(docs).collect()}
    assert texts[1] == long and texts[2] == "" and extra in texts[3]


def test_every_word_of_a_run_stays_once(spark):
    # Made-up documents that share random stretches of a few sources.
    rng = random.Random(5)
    sources = [prose(10 + i, 200).split() for i in range(3)]
    texts = []
    for i in range(25):
        parts = [prose(100 + i, 12)]
        for _ in range(3):
            source, at = rng.choice(sources), rng.randrange(100)
            parts += [" ".join(source[at:at + rng.randrange(20, 100)]), prose(rng.random(), 5)]
        texts.append(rng.choice([" ", "\n"]).join(parts))
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    left = [r.text for r in paragraphs.drop_repeated_paragraphs(docs).orderBy("doc_id").collect()]
    assert set(" ".join(texts).split()) == set(" ".join(left).split())
    runs = [{tuple(w[i:i + 50]) for i in range(len(w) - 49)} for w in map(str.split, left)]
    assert all(not (a & b) for i, a in enumerate(runs) for b in runs[:i])


def test_rows_that_share_an_id(spark):
    copy, own = prose(6, 80), prose(7, 80)
    docs = spark.createDataFrame([(1, copy, 1), (2, copy, 2), (2, own, 3), (2, own, 3), (None, own, 4)], "doc_id long, text string, row int")
    assert sorted((r.doc_id, r.text) for r in simhash.drop_near_duplicates(docs).collect()) == [(1, copy), (2, own)]
    kept = [(r.doc_id, r.text) for r in paragraphs.drop_repeated_paragraphs(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, copy), (2, ""), (2, own), (2, ""), (None, own)], key=str)


def test_scores_after_a_shuffle(spark):
    docs = spark.createDataFrame([(i, prose(i, i % 40)) for i in range(300)], "doc_id long, text string")
    joined = docs.join(spark.range(300).select(F.col("id").alias("doc_id")), "doc_id").repartition(7)
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    try:
        rows = scoring.score_documents(joined, RANKS).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert {r.doc_id: r.n_tokens for r in rows} == {i: i % 40 + 1 for i in range(300)} and len(rows) == 300
