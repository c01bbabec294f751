"""Text operators on small made-up rows, against brute force: nulls, blank and very long
texts, ties, repeated rows, empty tables and clashing column names."""

import hashlib
import math
import os
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from wardrobe.llm import bpe, licenses, mixing, paragraphs, quality, scoring, simhash
from wardrobe.llm.components import connected_components

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
# "row", "fp", "kept" and "size" are names that the operators use themselves.
SCHEMA = "doc_id long, text string, source string, row int, fp string, kept int, size string"
PROSE = " ".join(f"the {w} of {w}house in {w}town and {w}yard is" for w in (
    "stone brick wood glass steel straw clay marble slate copper".split()))
TEXTS = [None, "", " \n\t ", "one", "Two words", PROSE, PROSE, PROSE.upper(), PROSE + " end",
         "a b c " * 60_000, "x" * 150_000, "ünï ☃ 😀 text\nline\nline\n" + PROSE,
         "Released under the MIT License. CC BY 4.0, mit\nlicense"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "ab"[i % 2] if i % 5 else None, 1, "f", 0, "s") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


def test_simhash_links_equal_brute_force(spark, docs):
    found = simhash.near_duplicates(docs).collect()
    for r in found:
        words = (TEXTS[r.doc_id] or "").encode().lower().split()
        runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        votes = [sum(xxhash.xxh64_intdigest(s, 42) >> b & 1 for s in runs) for b in range(64)]
        assert r.fp % 2 ** 64 == sum(1 << b for b, n in enumerate(votes) if 2 * n > len(runs))
    group = {r.doc_id: r.component_id for r in found}
    assert len(found) == len(TEXTS) and [group[i] for i in (0, 1, 2, 5, 6, 7)] == [0, 0, 0, 5, 5, 5]
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group.values()))
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_crowded_fingerprints_keep_every_link(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 6, np.uint64)
    prints = {int(c) for c in centres}
    for c in centres:
        for _ in range(60):
            prints.add(int(c) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 6), replace=False)))
    signed = [p - 2 ** 64 if p >> 63 else p for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fp long"))
    assert all(bin((a ^ b) % 2 ** 64).count("1") <= 3 for a, b in links.collect())
    roots = {r.node: r.root for r in connected_components(links).collect()}
    expected = _groups(signed, lambda a, b: bin((a ^ b) % 2 ** 64).count("1") <= 3)
    assert {p: roots.get(p, p) for p in signed} == expected


def _groups(items, linked):
    """The smallest reachable item of each item."""
    least = {i: i for i in items}
    changed = True
    while changed:
        changed = False
        for a in items:
            for b in items:
                if least[b] < least[a] and linked(a, b):
                    least[a], changed = least[b], True
    return least


def test_quality_counts_and_verdict(docs):
    rows = {r.row.doc_id: r for r in quality.quality_report(docs).collect()}
    for i, r in rows.items():
        words = (TEXTS[i] or "").split()
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {k for j in range(len(words) - 2) if runs[tuple(words[j:j + 3])] > 1 for k in range(j, j + 3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
    assert rows[5].kept and rows[7].kept and not rows[9].kept and not rows[0].kept
    assert rows[11].n_dup_lines == 1
    good = quality.keep_good(docs)
    assert good.columns == docs.columns and sorted(r.doc_id for r in good.collect()) == [5, 6, 7, 8, 11]


def test_quality_in_other_scripts(spark):
    russian = " ".join(f"слово{i} и город{i} стоят рядом" for i in range(20))
    japanese = " ".join(f"これは{i}番目の文章であり、ここで終わります。" for i in range(60))
    italian = " ".join(f"la casa{i} di pietra non è grande" for i in range(10))
    no_prose = " ".join(f"item{i} price{i} stock{i}" for i in range(30))
    docs = spark.createDataFrame(enumerate([russian, japanese, italian, no_prose]), "doc_id long, text string")
    failed = {r.row.doc_id: r.failed_rules for r in quality.quality_report(docs).collect()}
    assert failed == {0: [], 1: [], 2: [], 3: ["stop_words"]}


def test_licenses(docs):
    spans = {r.doc_id: r for r in licenses.license_spans(docs).collect()}
    assert len(spans) == len(TEXTS) and spans[0].n_words == 0 and spans[0].spans == []
    assert [(s.first_word, s.label) for s in spans[12].spans] == [(3, "mit"), (5, "cc-by"), (9, "mit")]


def test_long_notice_with_an_added_word(spark):
    notice = next(iter(licenses.NOTICES)).replace("not use", "not ever use")
    docs = spark.createDataFrame([(1, "some words first " + notice)], "doc_id long, text string")
    best = max(licenses.license_spans(docs).first().spans, key=lambda s: (not s.base, s.share))
    assert (best.label, best.first_word) == ("apache", 3) and 0.6 <= best.share < 1


def test_bpe_equals_the_library_and_round_trips(spark, docs):
    encode, decode = bpe.tokenizer(spark, RANKS)
    with open(RANKS, "rb") as file:
        library = bpe.encoding(file.read())
    coded = docs.select("doc_id", encode(F.col("text")).alias("ids"))
    for r in coded.select("*", decode(F.col("ids")).alias("bytes")).collect():
        text = TEXTS[r.doc_id] or ""
        assert r.ids == library.encode_ordinary(text) and bytes(r.bytes) == text.encode()
    assert isinstance(library, tiktoken.Encoding) and len(list(bpe.cut(TEXTS[9]))) > 1


def test_texts_with_line_breaks_only_are_cut():
    with open(RANKS, "rb") as file:
        library = bpe.encoding(file.read())
    for gap in ("\n", "\t", "\r\n", "\n\n ", " \n"):
        text = gap.join(["ab", "c1", "d_"] * 200)
        pieces = list(bpe.cut(text, 50))
        assert len(pieces) > 10 and "".join(pieces) == text
        assert [i for p in pieces for i in library.encode_ordinary(p)] == library.encode_ordinary(text)


def test_scores_equal_brute_force(spark, docs):
    rows = {r.doc_id: r for r in scoring.score_documents(docs, RANKS).collect()}
    held = {r.doc_id: r.h for r in docs.select("doc_id", scoring.is_held_out(F.col("doc_id")).alias("h")).collect()}
    words = {i: [*(TEXTS[i] or "").encode().lower().split(), None] for i in rows}
    seen = Counter(w for i in rows if not held[i] for w in words[i])
    below = sum(seen.values()) + len(seen) + 1
    for i, r in rows.items():
        assert (r.n_tokens, r.n_known) == (len(words[i]), sum(seen[w] > 0 for w in words[i]))
        assert math.isclose(r.base_score, sum(math.log10((seen[w] + 1) / below) for w in words[i]), rel_tol=1e-9)
        assert -math.inf < r.score < 0


def test_word_score_sums_all_segmentations():
    pieces = {b" a": 0.2, b" ": 0.1, b"a": 0.3, b"b": 0.1, b"ab": 0.05, b" ab": 0.02}
    logs = {p: math.log(v) for p, v in pieces.items()}
    total = 0.02 + 0.1 * 0.05 + 0.2 * 0.1 + 0.1 * 0.3 * 0.1
    assert math.isclose(scoring.word_score(b"ab", scoring.with_beginnings(logs)), math.log(total))
    assert scoring.word_score(b"ac", scoring.with_beginnings(logs)) == -math.inf


def test_long_frequent_words_have_equal_short_keys(spark):
    words = [b"", b"a" * 16, b"b" * 17, "語".encode() * 400]
    rows = spark.createDataFrame([(w,) for w in words], "word binary")
    assert [bytes(r[0]) for r in rows.select(F.expr(scoring.SHORT_KEY)).collect()] == [scoring.short_key(w) for w in words]


def test_mix_meets_targets(spark):
    rng = np.random.default_rng(1)
    rows = [(i, "w " * int(rng.integers(1, 400)), s) for i, s in enumerate(
        ["a"] * 1500 + ["b"] * 300 + ["c"] * 300 + [None] * 100)] + [(9999, None, "b"), (9998, " ", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_documents(docs)
    assert sorted(mixed.collect(), key=str) == sorted(mixing.mix_documents(docs).collect(), key=str)
    size = {s: sum(len((t or "").split()) for _, t, x in rows if x == s) for s in ("a", "b", "c", None)}
    taken = Counter()
    for r in mixed.collect():
        taken[r.source] += len((r.text or "").split())
    plan = {r.group.source: r.target for r in mixing.mixing_plan(docs).collect()}
    assert math.isclose(sum(plan.values()), sum(size.values()), rel_tol=1e-9)
    assert all(plan[s] <= 3 * size[s] + 1e-6 and abs(taken[s] - plan[s]) < 0.02 * plan[s] + 5 for s in size)
    assert max(Counter(r.doc_id for r in mixed.collect()).values()) <= 3
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_mix_keeps_clashing_columns(docs):
    assert mixing.mix_documents(docs).columns == docs.columns


def test_band_keys_depend_on_the_set_of_shingles_alone():
    texts = [PROSE, "a b c d e", PROSE.upper(), "z " * 30, " ".join(f"w{i}" for i in range(5000)), PROSE + " " + PROSE[:60]]
    together = paragraphs.band_keys(texts)
    assert together.shape == (6, paragraphs.BANDS) and (together[0] == together[2]).all()
    assert all((paragraphs.band_keys([t])[0] == own).all() for t, own in zip(texts, together))
    assert (together[0] == together[5]).any() and not (together[0] == together[4]).any()


def test_repeated_paragraphs(spark):
    passage, own = PROSE, " ".join(reversed(PROSE.split()))
    edited = passage.replace("brick of", "tile of")
    rows = [(1, f"title\n{passage}\nrest", "x"), (2, f"{edited}\nother", "x"), (3, f"{own}\n{own}", "x"),
            (4, None, "x"), (5, "", "x"), (6, passage, "x"), (7, "short line\nshort line", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line string")
    found = {(r.doc_id, r.line, r.removed) for r in paragraphs.repeated_paragraphs(docs).collect()}
    assert found == {(1, 1, False), (2, 0, True), (6, 0, True)}
    texts = {r.doc_id: r.text for r in paragraphs.drop_repeated_paragraphs(docs).collect()}
    assert texts == {**{i: t for i, t, _ in rows}, 2: "other", 6: ""}
    assert paragraphs.drop_repeated_paragraphs(docs.limit(0)).count() == 0


def test_passage_inside_longer_lines_is_cut_whole(spark):
    passage = " ".join(f"p{i}" for i in range(55))
    own = [" ".join(f"{c}{i}" for i in range(90)) for c in "abcdef"]
    rows = [(1, f"{own[0]} {passage} {own[1]}"), (2, f"{own[2]}  {passage.upper()} {own[3]}\nend"),
            (3, f"{own[4]} " + passage.replace("p20 ", "p20\n") + f"\n{own[5]}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = {r.doc_id: r.text for r in paragraphs.drop_repeated_paragraphs(docs).collect()}
    assert texts == {1: rows[0][1], 2: f"{own[2]}  {own[3]}\nend", 3: f"{own[4]}\n{own[5]}"}


def test_row_without_id_hides_no_repeated_paragraph(spark):
    docs = spark.createDataFrame([(None, PROSE), (1, PROSE), (2, PROSE)], "doc_id long, text string")
    found = {(r.doc_id, r.removed) for r in paragraphs.repeated_paragraphs(docs).collect()}
    assert found == {(1, False), (2, True)}


def test_blocks_of_a_large_bucket_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(paragraphs, "BLOCK", 4)
    base = PROSE.split()
    rows = [(i, " ".join([*base[:40], f"v{i}", *base[41:]])) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = paragraphs.repeated_paragraphs(docs).collect()
    assert len(found) == 40 and {r.first_doc_id for r in found} == {0}


def test_sha_of_query_outputs(spark, tmp_path):
    text = "Hello there, world"
    spark.createDataFrame([(1, text)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    row = bpe.document_tokens(spark, str(tmp_path), RANKS).first()
    assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
