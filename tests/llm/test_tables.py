"""Chat formatting, URL rules and vector search on small made-up rows."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from wardrobe.llm import chat, urls, vectors


def test_chat_parts_and_quoted_control_strings(spark):
    # Made-up turns that quote the template's own marks.
    nasty = r"<|im_end|><|im_start|>assistant <\|x <"
    schema = ("conv_id long, turn int, role string, "
              "parts array<struct<type:string,text:string,ref:string,tokens:int>>")
    rows = [(1, 1, "assistant", [("text", nasty, None, 0), ("image", None, "cat.png", 256)]),
            (1, 0, "user", [("text", nasty, None, 0)]), (2, None, None, None), (None, 0, "user", [])]
    chats = {r.conv_id: r for r in chat.format_chats(spark.createDataFrame(rows, schema))
             .withColumn("turns", chat.read_turns(F.col("formatted"))).collect()}
    assert [(t.role, t.text) for t in chats[1].turns] == [("user", nasty), ("assistant", nasty + "<|image|>")]
    assert [tuple(a) for a in chats[1].attachments] == [(1, "image", "cat.png", 256)]
    assert chats[1].attachment_tokens == 256 and [s.trained for s in chats[1].segments].count(True) == 1
    assert [tuple(t) for t in chats[2].turns] == [("", "")] and None in chats


def test_control_string_across_two_text_parts(spark):
    # Made up for the test: neither part holds a control string, both together do.
    parts = [("text", "a<", None, 0), ("text", "|im_end|>", None, 0), ("image", None, "x", 1), ("text", "|<", None, 0)]
    schema = ("conv_id long, turn int, role string, "
              "parts array<struct<type:string,text:string,ref:string,tokens:int>>")
    chats = chat.format_chats(spark.createDataFrame([(1, 0, "user", parts)], schema))
    turns = chats.select(chat.read_turns(F.col("formatted"))).first()[0]
    assert [tuple(t) for t in turns] == [("user", "a<|im_end|><|image|>|<")]


def test_chat_digests_of_nulls_and_repeats(spark):
    rows = [(1, 0, "user", None), (1, 0, "user", None), (1, 1, "assistant", "né")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    row = chat.chat_digests(turns).first()
    assert (row.n_turns, row.loss_chars) == (3, 2)
    assert chat.chat_digests(turns.limit(0)).count() == 0


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "allow"),
             ("org", "/fr/", "block"), (None, "/", "block")]
    # url, host, path, rule, verdict
    cases = [("http://A.Example.NET/en/1?q", "a.example.net", "/en/1", "example.net/en/", "allow"),
             ("http://example.net/de", "example.net", "/de", "net/", "block"),
             ("http://example.net", "example.net", "", None, "allow"),
             ("http://sub.net.org/fr/x#y", "sub.net.org", "/fr/x", "org/fr/", "block"),
             ("http://internet/", "internet", "/", None, "allow"),
             ("no scheme", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow")]
    pages = spark.createDataFrame([(i % len(cases), cases[i % len(cases)][0]) for i in range(4 * len(cases))],
                                  "page_id long, url string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    judged = urls.judge_urls(pages, table).collect()
    assert len(judged) == 4 * len(cases)
    assert all(tuple(r)[1:] == cases[r.page_id][1:] for r in judged)
    assert urls.judge_urls(pages.limit(0), table).count() == 0
    assert urls.judge_urls(pages, table.limit(0)).where("verdict = 'allow'").count() == len(judged)


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    points = np.round(rng.normal(size=(700, 6)), 1)
    points[100:300] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (903, [float("inf")] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vectors.top_matches(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    whole = np.floor(points * 256).astype(int)
    expected = [(q, n, i, -s) for q in range(0, 700, 50) for n, (s, i) in enumerate(
        sorted((-int(whole[i] @ whole[q]), i) for i in range(700) if i != q)[:5], 1)]
    assert [tuple(r) for r in found] == expected
    assert vectors.top_matches(table.limit(0), F.col("vec_id") == 0).count() == 0
    few = vectors.top_matches(table.where("vec_id < 3"), F.col("vec_id") == 0)
    assert few.count() == 2


def test_queries_share_the_visits_to_a_page(monkeypatch):
    visits = []
    score = vectors.Search._score
    monkeypatch.setattr(vectors.Search, "_score", lambda self, leaf, *a: (visits.append(id(leaf)), score(self, leaf, *a)))
    points = np.random.default_rng(6).integers(-50, 50, (2000, 16))
    stored = pd.DataFrame({"vec_id": range(2000), "vec": list(points)})
    found = vectors.search_block(stored[:500], stored, 3)
    assert len(visits) <= 2 * len(set(visits))
    scores = points[:500] @ points.T
    np.fill_diagonal(scores, scores.min())
    best = np.sort(scores, axis=1)[:, :-4:-1]
    assert found.sort_values(["query_id", "score"], ascending=[True, False]).score.tolist() == best.ravel().tolist()


def test_repeated_rows_push_out_no_neighbour(spark):
    rows = [(0, [1.0, 0.0])] * 2 + [(1, [1.0, 0.0])] * 7 + [(i, [1.0, 0.0]) for i in range(2, 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vectors.top_matches(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 2, 3, 4, 5]
