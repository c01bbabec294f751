"""Removal of passages that repeat across documents: alike paragraphs by MinHash banding, and
equal runs of words wherever they begin and end (see ``runs``).

A paragraph is a line of at least ``MIN_WORDS`` words. Two paragraphs are alike when the sets
of their five-word shingles have a Jaccard similarity of 0.8 or more; groups are what is
connected by that. A group counts when it spans at least two documents: a document may repeat
itself. The first paragraph of a group stays, the others are removed.

Equal paragraphs are one node from the start. Each distinct one gets ``BANDS`` keys of
``ROWS_PER_BAND`` MinHash values, which finds a pair at the threshold with probability
1 - (1 - 0.8**4)**12 = 99.8 %. Colliding paragraphs meet in a band's bucket; buckets with the
same members are joined once. Members of a bucket are dealt into blocks, and every two blocks
are compared in a task of their own, so a bucket of any size needs little memory per task,
and only links that join something new leave it.

Runs are looked for in what the removal of paragraphs leaves. A passage therefore always stays
somewhere: no run is cut because of a copy that goes itself with its paragraph.

Null and empty texts have no paragraphs. Rows without an id keep their text and are in no
group. Rows are told apart by a stored number: repeated rows are copies of each other, and two
texts that share an id are two documents. Lines shorter than ``MIN_WORDS`` are only removed
within a longer equal run. Other columns are kept, whatever their names; an empty table stays so.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardrobe.llm.components import connected_components
from wardrobe.llm.runs import repeated_runs, stretch_hashes
from wardrobe.llm.text import lower_words, numbered, word_count
from wardrobe.session import discard, free_shuffles, materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
MIN_WORDS = 20
BANDS, ROWS_PER_BAND = 12, 4
BLOCK = 256
WORD = re.compile(r"[^\x20\x09-\x0D]+")
_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 1 << 63, BANDS * ROWS_PER_BAND, np.uint64) | np.uint64(1)
_MIX = _random.integers(1, 1 << 63, ROWS_PER_BAND, np.uint64) | np.uint64(1)


def shingles(text: str) -> set[bytes]:
    """Runs of five lower-cased words; a shorter text is one run."""
    words = lower_words(text)
    return {b" ".join(words[i:i + SHINGLE_WORDS]) for i in range(max(1, len(words) - SHINGLE_WORDS + 1))}


def band_keys(texts: list[str]) -> np.ndarray:
    """The band keys of each text of at least ``SHINGLE_WORDS`` words, one row per text.

    The words of all texts stand in one array, so that every MinHash value is one pass over it.
    """
    words = [lower_words(t) for t in texts]
    ends = np.cumsum([len(own) for own in words])
    hashes = stretch_hashes(np.array([xxhash.xxh3_64_intdigest(w) for own in words for w in own], np.uint64), SHINGLE_WORDS)
    # Shingles that begin in one text and end in the next are left out.
    inside = np.ones(len(hashes), bool)
    inside[(ends[:-1, None] - np.arange(1, SHINGLE_WORDS)).ravel()] = False
    hashes, starts = hashes[inside], np.r_[0, ends[:-1]] - np.arange(len(texts)) * (SHINGLE_WORDS - 1)
    least = np.column_stack([np.minimum.reduceat(hashes * factor, starts) for factor in _FACTORS])
    keys = ((least >> np.uint64(17)).reshape(-1, BANDS, ROWS_PER_BAND) * _MIX).sum(axis=2, dtype=np.uint64)
    return (keys ^ (np.arange(BANDS, dtype=np.uint64) << np.uint64(60))).view(np.int64)


@F.arrow_udf(T.ArrayType(T.LongType()))
def bands(texts: pa.Array) -> pa.Array:
    keys = band_keys(texts.to_pylist()) if len(texts) else np.empty((0, BANDS), np.int64)
    return pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * BANDS, keys.ravel())


def links_of(ids: list[int], texts: list[str], sides: list[bool] | None = None) -> Iterator[tuple[int, int]]:
    """Similar pairs that join two parts not yet joined; with ``sides`` only across them."""
    sets = [shingles(t) for t in texts]
    part = list(range(len(ids)))
    where = defaultdict(list)

    def top(i: int) -> int:
        while part[i] != i:
            part[i] = i = part[part[i]]
        return i

    for i, own in enumerate(sets):
        shared = defaultdict(int)
        for s in own:
            for j in where[s]:
                shared[j] += 1
            where[s].append(i)
        for j, n in shared.items():
            if ((sides is None or sides[i] != sides[j]) and n >= SIMILARITY * (len(own) + len(sets[j]) - n)
                    and top(i) != top(j)):
                part[top(i)] = top(j)
                yield ids[i], ids[j]


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links within each run of equal (key, i, j); rows arrive sorted by these."""
    rest = None
    for batch in batches:
        rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = rest.iloc[-1]
        open_rows = (rest.key == last.key) & (rest.i == last.i) & (rest.j == last.j)
        yield _links(rest[~open_rows])
        rest = rest[open_rows]
    if rest is not None:
        yield _links(rest)


def _links(rows: pd.DataFrame) -> pd.DataFrame:
    found = []
    for (_, i, j), group in rows.groupby(["key", "i", "j"], sort=False):
        sides = None if i == j else (group.own == i).tolist()
        found += links_of(group.pid.tolist(), group.text.tolist(), sides)
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def similar_links(paragraphs: DataFrame, texts: DataFrame) -> DataFrame:
    """(a, b): links between distinct ``paragraphs`` (pid, row, line, bands); ``texts`` has the
    text of each (row, line)."""
    keyed = paragraphs.select("pid", "row", "line", F.explode("bands").alias("key"))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"),
                                     F.sum(F.xxhash64("pid").cast("decimal(38,0)")).alias("members"))
    buckets = sizes.where("n > 1").groupBy("n", "members").agg(F.min("key").alias("key"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    met = materialize(keyed.join(buckets.select("key", blocks.alias("blocks")), "key"), "buckets")
    free_shuffles(met.sparkSession)
    rows = met.join(texts, ["row", "line"]).select(
        "pid", "text", "key", "blocks", F.pmod(F.xxhash64("pid"), "blocks").cast("int").alias("own"))
    dealt = rows.select("pid", "text", "key", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    dealt = dealt.select("pid", "text", "key", "own", F.least("own", "other").alias("i"),
                         F.greatest("own", "other").alias("j"))
    return (dealt.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
                 .mapInPandas(_compare, "a long, b long"))


def _lines(rows: DataFrame) -> DataFrame:
    """(row, doc_id, line, text): the paragraphs of numbered documents; ``line`` counts from 0."""
    # The id is taken out of the struct first, or every line would carry its whole document along.
    return (rows.where("doc.doc_id is not null")
                .select("row", "doc.doc_id", F.split("doc.text", "\n").alias("lines"))
                .select("row", "doc_id", F.posexplode("lines").alias("line", "text"))
                .where(word_count(F.col("text")) >= MIN_WORDS))


def _repeated_paragraphs(rows: DataFrame) -> DataFrame:
    """``repeated_paragraphs`` of numbered documents, with their ``row``.

    Texts aren't stored again: only those that share a band are read once more.
    """
    table = materialize(_lines(rows).select(
        F.monotonically_increasing_id().alias("pid"), "row", "doc_id", "line", F.xxhash64("text").alias("h1"),
        F.xxhash64(F.lit(1), "text").alias("h2"), bands(F.col("text")).alias("bands")), "paragraphs")
    same = table.groupBy("h1", "h2").agg(F.min("pid").alias("pid"))
    distinct = table.join(same.select("pid").hint("merge"), "pid", "left_semi").select("pid", "row", "line", "bands")
    links = similar_links(distinct, _lines(rows).select("row", "line", "text"))
    roots = connected_components(links).withColumnRenamed("node", "pid")
    grouped = same.join(roots, "pid", "left").select("h1", "h2", F.coalesce("root", "pid").alias("group_id"))
    members = table.join(grouped, ["h1", "h2"]).select("row", "doc_id", "line", "group_id")
    place = F.struct("doc_id", "row", "line")
    groups = members.groupBy("group_id").agg(F.min(place).alias("first"), F.min("row").alias("lo"), F.max("row").alias("hi")) \
                    .where("lo < hi").select("group_id", "first")
    found = materialize(members.join(groups, "group_id").select(
        "row", "doc_id", "line", "group_id", F.col("first.doc_id").alias("first_doc_id"),
        (place != F.col("first")).alias("removed")), "repeated")
    discard(table)
    return found


def repeated_paragraphs(docs: DataFrame) -> DataFrame:
    """(doc_id, line, group_id, first_doc_id, removed) for every paragraph of ``docs``
    (doc_id, text) that is alike in at least two documents. ``line`` counts from 0."""
    return _repeated_paragraphs(numbered(docs.select("doc_id", "text"))).drop("row")


@F.arrow_udf(T.StringType())
def _without_lines(texts: pa.Array, lines: pa.Array) -> pa.Array:
    return pa.array([t and cut_text(t, set(cut.as_py()), []) for t, cut in zip(texts.to_pylist(), lines)], pa.string())


@F.arrow_udf(T.StringType())
def _without_runs(texts: pa.Array, runs: pa.Array) -> pa.Array:
    return pa.array([t and cut_text(t, set(), [(r["first_word"], r["n_words"]) for r in cut.as_py()])
                     for t, cut in zip(texts.to_pylist(), runs)], pa.string())


def _cut(rows: DataFrame, cuts: DataFrame, without) -> DataFrame:
    """``rows`` with the texts that have ``cuts`` (row, cuts) shortened; only these go to Python."""
    text, none = F.col("doc.text"), F.array()
    both = rows.join(cuts.hint("merge"), "row", "left")
    cut = without(F.when(F.col("cuts").isNotNull(), text), F.coalesce("cuts", none.cast(both.schema["cuts"].dataType)))
    return both.select("row", F.col("doc").withField("text", F.coalesce(cut, text)).alias("doc"))


def cut_text(text: str | None, lines: set[int], runs: list[tuple[int, int]]) -> str | None:
    """``text`` without some lines and without runs (first word, number of words); a line that
    loses all its words goes too."""
    if text is None:
        return None
    gone = {w for first, n in runs for w in range(first, first + n)}
    kept, at = [], 0
    for i, line in enumerate(text.split("\n")):
        words = list(WORD.finditer(line))
        stay = [w for n, w in enumerate(words, at) if n not in gone]
        at += len(words)
        if i in lines or (words and not stay):
            continue
        if len(stay) < len(words):
            ends = {w.start(): after.start() for w, after in zip(words, words[1:])}
            line = "".join(line[w.start():ends.get(w.start(), len(line))] for w in stay).rstrip(" ")
        kept.append(line)
    return "\n".join(kept)


def _passages(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(paragraphs, runs, left): the repeated paragraphs of ``docs``, the repeated runs of what is
    left without them, and that rest as numbered documents."""
    rows = numbered(docs)
    whole = _repeated_paragraphs(rows)
    lines = whole.where("removed").groupBy("row").agg(F.collect_set("line").alias("cuts"))
    left = materialize(_cut(rows, lines, _without_lines), "left", compression="zstd")
    discard(rows)
    return whole, repeated_runs(left.select("row", "doc.doc_id", "doc.text")), left


def drop_repeated_paragraphs(docs: DataFrame) -> DataFrame:
    """``docs`` with all but the first paragraph of each group, and all but the first of equal
    runs of words, cut out of ``text``."""
    _, runs, left = _passages(docs)
    cuts = runs.where("removed").groupBy("row").agg(F.collect_set(F.struct("first_word", "n_words")).alias("cuts"))
    return _cut(left, cuts, _without_runs).select("doc.*")


def repeated_passages_of(docs: DataFrame) -> DataFrame:
    """The repeated paragraphs of ``docs`` and, with ``first_word`` and ``n_words``, its repeated
    runs. Lines and words of a run count in the text that is left without the removed
    paragraphs; ``line`` is where it begins."""
    whole, runs, _ = _passages(docs.select("doc_id", "text"))
    none = F.lit(None).cast("int")
    return whole.withColumns({"first_word": none, "n_words": none}).unionByName(runs).drop("row")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of the documents table that repeats across documents."""
    return repeated_passages_of(spark.read.parquet(f"{folder}/documents.parquet"))
