"""SimHash near-duplicate detection by meet-in-the-middle ball hashing.

A fingerprint bit is set where more than half of a text's shingle hashes have it. Two texts
are linked when their fingerprints differ in at most three of the 64 bits, and a document's
group is everything reachable over links. Equal fingerprints are one node from the start, so
a group of exact copies costs one node however large it is.

**Finding links without comparing all pairs.** Three differing bits leave at least one
16-bit block of the four with a difference; without that block at most two bits differ. So
every fingerprint emits, for each block left out, all variants within one bit - half of the
remaining radius - and two linked fingerprints meet at a common variant. A variant met by
two fingerprints is a pair, verified by its bit distance. One met by more (many near copies
of one text) is not expanded into pairs: its fingerprints go on to whole-fingerprint balls,
where every variant keeps one centre within one bit and each other fingerprint within two
bits is linked to it alone. Such a link spans at most three bits, so it is true, and any two
fingerprints within three bits share a variant with a centre, so none is lost. Odd distances
only occur between fingerprints of different parity, so only odd ones emit two-bit variants.

Joins are sorted and merged, so no table of fingerprints passes through the driver.

Null and blank texts have fingerprint zero and are linked like any other text.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardrobe.llm.components import connected_components
from wardrobe.llm.text import lower_words, numbered
from wardrobe.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
CHUNK = 1 << 16  # shingles unpacked at a time, so a very long text needs little memory


def simhash(words: list[bytes], shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint as a signed integer; zero for no words."""
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, CHUNK):
        digests = b"".join([xxhash.xxh64_digest(b" ".join(words[i:i + shingle]), SEED)
                            for i in range(start, min(n, start + CHUNK))])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


@F.arrow_udf(T.LongType())
def fingerprint(texts: pa.Array) -> pa.Array:
    return pa.array([simhash(lower_words(t.as_py())) for t in texts], pa.int64())


def _flips(bits: int, count: int) -> list[int]:
    """Masks that flip ``count`` of the low ``bits`` bits, as signed 64-bit integers."""
    masks = (sum(1 << b for b in chosen) for chosen in combinations(range(bits), count))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _explode(masks: list[int]):
    return F.explode(F.lit(np.array(masks, np.int64)))


def _distance(a: str, b: str):
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """(a, b): links between distinct fingerprints ``fp`` that connect exactly those which
    true links (at most three differing bits) connect."""
    low48 = (1 << 48) - 1
    # The block left out is rotated to the top, where its number takes its place.
    rotated = [F.shiftleft("fp", 48 - 16 * g).bitwiseOR(F.shiftrightunsigned("fp", 16 + 16 * g))
               if g < 3 else F.col("fp") for g in range(4)]
    keys = F.array(*[r.bitwiseAND(F.lit(low48)).bitwiseOR(F.lit(g << 48))
                     for g, r in enumerate(rotated)])
    balls = (prints.select("fp", F.explode(keys).alias("key"))
                   .select("fp", "key", _explode([0, *_flips(48, 1)]).alias("flip"))
                   .select("fp", F.col("key").bitwiseXOR(F.col("flip")).alias("key")))
    # At most 49 * 2**16 distinct fingerprints can share a variant.
    met = Window.partitionBy("key")
    near = balls.select("fp", F.count(F.lit(1)).over(met).alias("n"),
                        F.min("fp").over(met).alias("lo"), F.max("fp").over(met).alias("hi"))
    near = materialize(near.where((F.col("n") > 2) | (
        (F.col("n") == 2) & (F.col("fp") == F.col("hi")) & (_distance("lo", "hi") <= MAX_BITS)))
        .select("fp", F.when(F.col("n") == 2, F.col("lo")).alias("other")).distinct(), "near")
    pairs = near.where("other is not null").select(F.col("fp").alias("a"), F.col("other").alias("b"))
    return pairs.unionByName(_ball_links(near.where("other is null").select("fp")))


def _ball_links(prints: DataFrame) -> DataFrame:
    """Links to one centre per variant, over balls of whole fingerprints."""
    variant = F.col("fp").bitwiseXOR(F.col("flip")).alias("key")
    close = prints.select("fp", _explode([0, *_flips(64, 1)]).alias("flip")).select("fp", variant)
    odd = prints.where(F.bit_count("fp") % 2 == 1)
    wide = odd.select("fp", _explode(_flips(64, 2)).alias("flip")).select("fp", variant)
    centres = close.groupBy("key").agg(F.min("fp").alias("centre"))
    return (close.unionByName(wide).join(centres.hint("merge"), "key").where("fp <> centre")
                 .select(F.col("fp").alias("a"), F.col("centre").alias("b")).distinct())


def _groups(prints: DataFrame) -> DataFrame:
    """(fp, least, root): each distinct fingerprint with its smallest doc_id and its group."""
    nodes = prints.groupBy("fp").agg(F.min("doc_id").alias("least"))
    roots = connected_components(fingerprint_links(nodes.select("fp")))
    return (nodes.join(roots.withColumnRenamed("node", "fp").hint("merge"), "fp", "left")
                 .select("fp", "least", F.coalesce("root", "fp").alias("root")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, fp, component_id) per row of ``docs``; ``component_id`` is the smallest
    doc_id of the group. Repeated rows are copies of each other."""
    prints = materialize(docs.select("doc_id", fingerprint(F.col("text")).alias("fp")), "fingerprints")
    rooted = _groups(prints)
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(rooted.join(groups.hint("merge"), "root").select("fp", "component_id").hint("merge"), "fp")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of ``docs``: the one with the smallest id, or any if none has an id.

    Rows are told apart by a stored number, so of two rows that share an id a unique text
    stays, and of repeated rows one does.
    """
    rows = numbered(docs)
    prints = materialize(rows.select("row", F.col("doc.doc_id").alias("doc_id"),
                                     fingerprint(F.col("doc.text")).alias("fp")), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("row")
    kept = prints.join(_groups(prints).select("fp", "root").hint("merge"), "fp").groupBy("root").agg(first)
    return rows.join(kept.hint("merge"), "row", "left_semi").select("doc.*")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
