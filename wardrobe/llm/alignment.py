"""Which tokens of two tokenizers stand for the same bytes.

Each text, with a space before it, is encoded by a byte-level vocabulary (A) and by a
SentencePiece model (B). Both token sequences end at rising byte offsets. Merging the two lists
of ends yields everything: every distinct end closes one stretch that lies in one A token and
one B token, which is one link, and an end that both lists hold closes a group.

**Merge path.** The merge is laid over all texts of a batch at once and cut by its diagonals: a
binary search on each finds how many A and B ends come before it. The pieces between diagonals
hold equally many ends however the texts differ in length, are merged independently and need
little memory each. A cut never parts two equal ends; the groups that pieces leave open are
stitched by the positions of the closing ends.

**Corpus counts.** How often two ids are linked is counted over all documents. Pairs that make
up more than ``1 / HEAVY`` of all links are fewer than ``HEAVY``, so they alone are broadcast,
and no task has to take the rows of a very common pair. All others are joined by the pair.

Null and empty texts, and texts that either vocabulary cannot spell byte by byte, have no
tokens: zeros and an empty digest. Rows are told apart by a stored row number, so repeated rows
and null ids each keep their own result. An empty table gives an empty one; only ``doc_id`` and
``text`` are read, so other columns cannot clash.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe.llm import bpe, pieces
from wardrobe.session import materialize

BYTE_FILE = "byte_bpe_50k.json"
PIECE = 1 << 18  # ends merged at a time
BATCH_BYTES = 2_000_000
HEAVY = 1 << 16
ALIGNED = ("doc_id long, n_a int, n_b int, n_groups int, groups_sha256 string, "
           "links array<struct<a:int,b:int,n:int>>")


def byte_tokens(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The bytes of each entry of a byte-level vocabulary and its id.

    Its printable stand-ins for bytes: printable Latin-1 characters stand for themselves, the
    other bytes, in order, for the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    return {bytes(byte[c] for c in token): i for token, i in vocabulary.items()}


@lru_cache(maxsize=2)
def byte_encoding(file: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer of a byte-level vocabulary file without its special tokens, and the bytes
    of each id. Ids follow the order of merges, so they serve as ranks."""
    content = json.loads(file)
    special = {t["content"] for t in content["added_tokens"]}
    ranks = byte_tokens({t: i for t, i in content["model"]["vocab"].items() if t not in special})
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[[*ranks.values()]] = [*map(len, ranks)]
    return tiktoken.Encoding("bytes", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths


def diagonals(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Cuts of the merge of two sorted arrays into parts of about ``size`` values: how many
    values of ``a`` and of ``b`` come before each cut. Of equal values that of ``a`` is first."""
    at = np.arange(0, len(a) + len(b), size)
    low, high = np.maximum(at - len(b), 0), np.minimum(at, len(a))
    while (searched := low < high).any():
        i = (low + high) // 2
        after = a[np.minimum(i, len(a) - 1)] > b[np.maximum(at - i - 1, 0)]
        high = np.where(searched & after, i, high)
        low = np.where(searched & ~after, i + 1, low)
    j = at - low
    split = (low > 0) & (j < len(b)) & (a[np.maximum(low - 1, 0)] == b[np.minimum(j, len(b) - 1)])
    return np.r_[low, len(a)], np.r_[j + split, len(b)]


def overlaps(a: np.ndarray, b: np.ndarray, size: int = PIECE) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per piece of the merge: the tokens of A and of B in each link, and whether the link
    closes a group. ``a`` and ``b`` are the rising ends of the tokens and close together."""
    if not len(a):
        return
    cuts = np.transpose(diagonals(a, b, size)).tolist()
    for (i, j), (i_end, j_end) in zip(cuts, cuts[1:]):
        ends = np.concatenate([a[i:i_end], b[j:j_end]])
        if not len(ends):  # its only end went to the piece before
            continue
        order = np.argsort(ends, kind="stable")
        ends, from_b = ends[order], order >= i_end - i
        before_b = np.cumsum(from_b) - from_b
        again = np.r_[False, ends[1:] == ends[:-1]]
        both = np.r_[again[1:], False]
        keep = ~again
        yield (i + np.arange(len(ends)) - before_b)[keep], (j + before_b)[keep], both[keep]


def digits(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The decimal ids, each followed by its byte of ``ends``, and the length of each."""
    width = 1 + sum((ids >= 10 ** n).astype(np.int64) for n in range(1, 10))
    most = int(width.max(initial=1))
    grid = np.zeros((len(ids), most + 1), np.uint8)
    for n in range(most):
        grid[:, most - 1 - n] = np.where(n < width, ids // 10 ** n % 10 + 48, 0)
    grid[:, most] = ends
    return grid[grid != 0], width + 1


def group_digests(a_ids, b_ids, a_last, b_last, a_at, b_at) -> list[str]:
    """The digest of each text's groups, written ``a1,a2|b1;a3|b2,b3``. ``a_last`` and
    ``b_last`` are the tokens that close each group, ``a_at`` and ``b_at`` where texts begin."""
    n_a, n_b = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
    ids = np.empty(len(a_ids) + len(b_ids), np.int64)
    marks = np.full(len(ids), ord(","), np.uint8)
    a_place = np.arange(len(a_ids)) + np.repeat(b_last - n_b + 1, n_a)
    b_place = np.arange(len(b_ids)) + np.repeat(a_last + 1, n_b)
    ids[a_place], ids[b_place] = a_ids, b_ids
    marks[a_place[a_last]], marks[b_place[b_last]] = ord("|"), ord(";")
    written, width = digits(ids, marks)
    at = np.r_[0, np.cumsum(width)][a_at + b_at]
    return [hashlib.sha256(written[start:stop - 1]).hexdigest() if stop > start else ""
            for start, stop in zip(at, at[1:])]


class Aligner:
    """Both tokenizers, and the alignment of a batch of texts."""

    def __init__(self, byte_file: bytes, model: bytes) -> None:
        self.a, self.a_lengths = byte_encoding(byte_file)
        self.b = pieces.encoder(model)

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of A and B; none where either doesn't spell the text."""
        none = np.empty(0, np.int64)
        if not text:
            return none, none
        text = " " + text
        a = np.concatenate([self.a.encode_to_numpy(part, disallowed_special=()) for part in bpe.cut(text)]).astype(np.int64)
        b = self.b.merge(self.b.normalise(text[1:])[0]).astype(np.int64)
        source, spell = text.encode(), self.b.bytes
        if b"".join([spell[i] for i in b.tolist()]) != source or self.a.decode_bytes(a.tolist()) != source:
            return none, none
        return a, b

    def align(self, texts: list[str | None], size: int = PIECE) -> pa.StructArray:
        """n_a, n_b, n_groups, groups_sha256 and links of each text."""
        coded = [self.tokens(t) for t in texts]
        a_at, b_at = (np.cumsum([0, *(len(c[side]) for c in coded)]) for side in (0, 1))
        a_ids, b_ids = (np.concatenate([np.empty(0, np.int64), *(c[side] for c in coded)]) for side in (0, 1))
        found = [*overlaps(np.cumsum(self.a_lengths[a_ids]), np.cumsum(self.b.lengths[b_ids]), size)]
        i, j, last = (np.concatenate([np.empty(0, kind), *(f[n] for f in found)])
                      for n, kind in enumerate((np.int64, np.int64, bool)))
        # A text's links in order of the pair, each pair once with its number.
        text = np.searchsorted(a_at, i, "right") - 1
        keys = np.sort(text << 40 | a_ids[i] << 20 | b_ids[j])
        first = np.flatnonzero(np.r_[np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]])
        keys, times = keys[first], np.diff(first, append=len(keys))
        at = np.searchsorted(keys >> 40, np.arange(len(texts) + 1)).astype(np.int32)
        links = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (
            keys >> 20 & 0xFFFFF, keys & 0xFFFFF, times)], ["a", "b", "n"])
        groups = np.diff(np.searchsorted(i[last], a_at))
        digests = group_digests(a_ids, b_ids, i[last], j[last], a_at, b_at)
        return [*(pa.array(x.astype(np.int32)) for x in (np.diff(a_at), np.diff(b_at), groups)),
                pa.array(digests, pa.string()), pa.ListArray.from_arrays(at, links)]


@lru_cache(maxsize=1)
def aligner(byte_file: bytes, model: bytes) -> Aligner:
    return Aligner(byte_file, model)


def align_documents(docs: DataFrame, byte_path: str, model_path: str) -> DataFrame:
    """(row, doc_id, n_a, n_b, n_groups, groups_sha256, links) of every row of ``docs``, stored.

    ``links`` holds each linked id pair of the text and how many links have it.
    """
    spark = docs.sparkSession
    files = []
    for path in (byte_path, model_path):
        with open(path, "rb") as file:
            files.append(spark.sparkContext.broadcast(file.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(*(f.value for f in files))
        for batch in batches:
            start, size = 0, 0
            sizes = [len(t.as_buffer()) if t.is_valid else 0 for t in batch["text"]]
            for n, one in enumerate(sizes, 1):
                size += one
                if size >= BATCH_BYTES or n == len(sizes):
                    part = batch.slice(start, n - start)
                    columns = [part["doc_id"], *both.align(part["text"].to_pylist())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])
                    start, size = n, 0

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED)
    return materialize(rows.withColumn("row", F.monotonically_increasing_id()), "aligned")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, count, best): links of each id pair over all documents, and whether no other A
    id is linked more often with the B id. Read the best rows to carry one vocabulary's
    embeddings or statistics over to the other."""
    counts = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("n").alias("count"))
    counts = materialize(counts, "pair_counts")
    most = counts.groupBy("b").agg(F.max("count").alias("most"))  # a row per id of B at most
    return counts.join(F.broadcast(most), "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))


def alignment_report(aligned: DataFrame) -> DataFrame:
    """Totals per row of ``aligned``: ``n_links``, ``n_best`` (links of a best pair) and
    ``count_sum`` (corpus counts, summed over links)."""
    counts = materialize(pair_counts(aligned), "pairs")
    total = counts.agg(F.sum("count")).scalar()
    heavy = F.col("count") * HEAVY > total
    links = aligned.select("row", F.inline("links"))
    common = F.broadcast(counts.where(heavy))
    sums = [F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum")]
    known = links.join(common, ["a", "b"]).groupBy("row").agg(*sums)
    rare = links.join(common, ["a", "b"], "left_anti").join(counts.where(~heavy).hint("merge"), ["a", "b"]).groupBy("row").agg(*sums)
    per_row = known.unionByName(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    whole = aligned.drop("links").join(per_row.hint("merge"), "row", "left")
    n = {c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_a", "n_b", "n_groups", "n_best", "count_sum")}
    return whole.select("doc_id", n["n_a"], n["n_b"], n["n_groups"],
                        (F.col("n_a") + F.col("n_b") - F.col("n_groups")).cast("long").alias("n_links"),
                        n["n_best"], n["count_sum"], "groups_sha256")


def document_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the two public vocabularies cut every document, and how usual each cut is."""
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return alignment_report(align_documents(docs, os.path.join(files, BYTE_FILE), os.path.join(files, pieces.MODEL_FILE)))
