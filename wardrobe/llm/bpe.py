"""Byte-level BPE encoding and decoding with the tiktoken library.

The rank file is read once where the job starts and broadcast (a vocabulary file is about
a megabyte), so executors need no file of their own. Long texts are cut at safe boundaries
before encoding: between a word character and following white space no match of the split
pattern can span the cut, so the ids equal those of the uncut text and the regular
expression engine never works on one huge string.

Null and empty texts give an empty id list and decode to empty bytes. Repeated rows get the
same ids; other columns are untouched.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The split pattern that belongs to the public 50k byte-level rank files.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
           r"""|\s+(?!\S)|\s+""")
RANK_FILE = "byte_bpe_50k.tiktoken"
CUT_CHARS = 100_000
SAFE_CUT = re.compile(r"\w(?=[ \t\r\n])")


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content, built once per worker process."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})


def cut(text: str, size: int = CUT_CHARS) -> Iterator[str]:
    """``text`` in pieces of about ``size`` characters, cut only at safe boundaries."""
    start = 0
    while len(text) - start > size and (found := SAFE_CUT.search(text, start + size)):
        yield text[start:found.end()]
        start = found.end()
    yield text[start:]


def tokenizer(spark: SparkSession, rank_path: str) -> tuple[Callable[[Column], Column],
                                                            Callable[[Column], Column]]:
    """(encode, decode) column functions: text to an array of ids, ids to raw bytes."""
    with open(rank_path, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        bpe = encoding(ranks.value)
        ids = [np.array([i for piece in cut(t) for i in bpe.encode_ordinary(piece)], np.int32)
               if (t := x.as_py()) else np.empty(0, np.int32) for x in texts]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([*ids, np.empty(0, np.int32)]))

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        bpe = encoding(ranks.value)
        return pa.array([bpe.decode_bytes(x.values.to_numpy(zero_copy_only=False).tolist())
                         if x.is_valid else b"" for x in ids], pa.binary())

    # Marked so that Spark keeps one evaluation instead of encoding again inside ``decode``.
    return encode.asNondeterministic(), decode


def encode_documents(docs: DataFrame, rank_path: str) -> DataFrame:
    """``docs`` with a ``token_ids`` column (replacing one of that name)."""
    encode, _ = tokenizer(docs.sparkSession, rank_path)
    return docs.withColumn("token_ids", encode(F.col("text")))


def document_tokens(spark: SparkSession, folder: str, rank_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, per document."""
    path = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    encode, decode = tokenizer(spark, path)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    coded = docs.select("doc_id", encode(F.col("text")).alias("ids"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids")), 256).alias("decoded_sha256"))
