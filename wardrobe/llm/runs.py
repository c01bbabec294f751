"""Runs of ``RUN_WORDS`` or more equal words that stand in several documents.

A run may begin and end anywhere, also inside lines, and may span lines. Case of A-Z does not
count. Each run stays in the document with the smallest id and is removed from all others.

Every stretch of ``RUN_WORDS`` words has one anchor: of the stretches of ``ANCHOR_WORDS`` words
in it, the one with the smallest hash. Equal stretches have equal anchors, so only stretches
whose anchor stands in two documents are compared, by a hash of all their words. All such
stretches are compared, so a run is found from its first word to its last.

Rows without an id or a text take no part. Rows are told apart by their number, so two rows may
share an id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardrobe.session import materialize

RUN_WORDS = 50
ANCHOR_WORDS = 25
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n - 1, base, np.uint64)], dtype=np.uint64)


def stretch_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` consecutive word hashes, whatever their place."""
    sums = np.r_[np.uint64(0), np.cumsum(words * _powers(BASE, len(words)), dtype=np.uint64)]
    mixed = (sums[length:] - sums[:-length]) * _powers(INVERSE, len(words))[:len(sums) - length]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def _stretches(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, the line of each word, and the anchor of each stretch."""
    lines = [line.split() for line in text.encode("utf-8", "surrogatepass").lower().split(b"\n")]
    words = np.array([xxhash.xxh3_64_intdigest(w) for line in lines for w in line], np.uint64)
    if len(words) < RUN_WORDS:
        return words, words, words[:0]
    anchors = stretch_hashes(words, ANCHOR_WORDS)
    least = np.lib.stride_tricks.sliding_window_view(anchors, RUN_WORDS - ANCHOR_WORDS + 1).min(axis=1)
    return words, np.repeat(np.arange(len(lines)), [len(line) for line in lines]), least


def _lists(parts: list[np.ndarray], values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, parts)]).astype(np.int32), values)


@F.arrow_udf(T.ArrayType(T.LongType()))
def _anchors(texts: pa.Array) -> pa.Array:
    parts = [np.unique(_stretches(t.as_py())[2]).view(np.int64) for t in texts]
    return _lists(parts, pa.array(np.concatenate([*parts, np.empty(0, np.int64)])))


@F.arrow_udf(T.ArrayType(T.StructType().add("hash", "long").add("place", "long")))
def _candidates(texts: pa.Array, shared: pa.Array) -> pa.Array:
    """Hash and place (line, then word) of the stretches with a shared anchor."""
    hashes, places = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for text, known in zip(texts, shared):
        words, lines, least = _stretches(text.as_py())
        at = np.flatnonzero(np.isin(least.view(np.int64), known.values.to_numpy()))
        hashes.append(stretch_hashes(words, RUN_WORDS)[at].view(np.int64) if len(at) else hashes[0])
        places.append(lines[at].astype(np.int64) << 32 | at)
    rows = pa.StructArray.from_arrays([pa.array(np.concatenate(hashes)), pa.array(np.concatenate(places))],
                                      ["hash", "place"])
    return _lists(places[1:], rows)


@F.arrow_udf(T.ArrayType(T.StructType().add("line", "integer").add("first_word", "integer").add("n_words", "integer")))
def _joined(places: pa.Array) -> pa.Array:
    """Overlapping and touching stretches as one run."""
    out = []
    for row in places:
        place = np.sort(row.values.to_numpy())
        at = place & 0xFFFFFFFF
        new = np.flatnonzero(np.r_[True, np.diff(at) > RUN_WORDS])
        last = np.r_[new[1:], len(at)] - 1
        out.append([{"line": int(place[i] >> 32), "first_word": int(at[i]), "n_words": int(at[j] - at[i] + RUN_WORDS)}
                    for i, j in zip(new, last)])
    return pa.array(out, pa.list_(pa.struct([("line", pa.int32()), ("first_word", pa.int32()), ("n_words", pa.int32())])))


def _in_several(rows: DataFrame) -> DataFrame:
    """The hashes of ``rows`` that stand in several documents, with the first of these."""
    place = F.struct("doc_id", "row")
    return rows.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")) \
               .where("first < last").drop("last")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """(row, doc_id, line, first_word, n_words, group_id, first_doc_id, removed) for every run of
    ``docs`` (row, doc_id, text) that stands in several rows. Words count from 0 in the whole
    text. A group is all that stands first in one document; its id is negative."""
    docs = docs.where("doc_id is not null and text is not null")
    anchors = materialize(docs.select("row", "doc_id", F.explode(_anchors("text")).alias("hash")), "anchors")
    shared = anchors.join(_in_several(anchors).select("hash").hint("merge"), "hash") \
                    .groupBy("row").agg(F.collect_set("hash").alias("shared"))
    stretches = materialize(docs.join(shared.hint("merge"), "row").select(
        "row", "doc_id", F.inline(_candidates("text", "shared"))), "stretches")
    runs = stretches.join(_in_several(stretches).hint("merge"), "hash") \
                    .groupBy("row", "doc_id", "first").agg(F.collect_set("place").alias("places"))
    group = F.xxhash64("first.doc_id").bitwiseOR(F.lit(-1 << 63))
    return runs.select("row", "doc_id", "first", F.inline(_joined("places"))).select(
        "row", "doc_id", "line", "first_word", "n_words", group.alias("group_id"),
        F.col("first.doc_id").alias("first_doc_id"), (F.col("row") != F.col("first.row")).alias("removed"))
