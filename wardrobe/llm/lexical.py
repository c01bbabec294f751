"""Ranked lexical search: the documents that share the rarest words with each item.

**Bag deduplication.** Only the items' words matter for a score, and the document's length
only as the rounded factor ``m``. Documents are therefore reduced to how often they hold each
word of the items' vocabulary. Those with the same counts and the same ``m`` form a class: they
are grouped by a hash and by the counts themselves, so a hash collision joins nothing. Each
class is scored once, however many documents are in it, and the best classes are expanded into
their members by rising doc_id. Since a list has ``k`` places, the ``k`` smallest ids of a class
are enough, and they are picked before the shuffle.

Items are taken in blocks of a bounded number of words. A block is broadcast, every task keeps
the best classes of the classes it reads, and these few are merged.

A score sums ``weight * ((10**9 * tf) div (1000 * tf + 8 * m))`` over the item's words, repeats
included, in 64-bit integers; ``weight`` falls with the number of documents that hold the word.

Null and empty texts have no words: as documents they match nothing, as items they have no
rows. Repeated documents are ranked one after the other, those without an id last. Repeated rows of
items count once. Empty tables give an empty result. Only the id and text columns are read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardrobe.session import materialize

K = 10
BLOCK_WORDS = 1 << 20  # distinct words of items scored together, summed over items
CHUNK = 1024           # classes scored together
LAST = np.iinfo(np.int64).max
# A-Z become a-z; ASCII characters other than letters and digits separate words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or re.match(rb"\w", bytes([b])) and b != 95 else 32
                 for b in range(256))


def word_counts(text: str | None) -> Counter[bytes]:
    return Counter(text.encode().translate(_LETTERS).split()) if text else Counter()


@F.arrow_udf(T.ArrayType(T.StructType().add("word", "string").add("tf", "long")))
def counted_words(texts: pa.Array) -> pa.Array:
    counts = [word_counts(t.as_py()) for t in texts]
    at = np.cumsum([0, *map(len, counts)], dtype=np.int32)
    words = pa.array([w for c in counts for w in c], pa.binary()).cast(pa.string())
    times = pa.array([n for c in counts for n in c.values()], pa.int64())
    return pa.ListArray.from_arrays(at, pa.StructArray.from_arrays([words, times], ["word", "tf"]))


class ItemBlock:
    """Items as rows of weights over their sorted word numbers."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by("item")
        self.items, start = np.unique(rows["item"].to_numpy(), return_index=True)
        self.vocabulary, self.places = np.unique(rows["word"].to_numpy(), return_inverse=True)
        self.weights, self.at = rows["weight"].to_numpy(), np.r_[start, rows.num_rows].tolist()

    def scores(self, words: np.ndarray, tf: np.ndarray, m: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The score of every item (row) and class (column). ``at`` is where each class begins in
        ``words`` and ``tf``."""
        of = np.repeat(np.arange(len(m)), np.diff(at))
        place = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = self.vocabulary[place] == words
        of, place, tf = of[known], place[known], tf[known]
        present, row = np.unique(place, return_inverse=True)
        gains = np.zeros((len(present) + 1, len(m)), np.int64)
        gains[row, of] = 10 ** 9 * tf // (1000 * tf + 8 * m[of])
        local = np.full(len(self.vocabulary), len(present))
        local[present] = np.arange(len(present))
        rows = local[self.places]
        return np.array([self.weights[i:j] @ gains[rows[i:j]] for i, j in zip(self.at, self.at[1:])])

    def best(self, batches: Iterator[pa.RecordBatch], k: int) -> pa.RecordBatch:
        """The ``k`` best classes of each item; of equal scores the one with the smallest id."""
        top = [np.empty((0, 3), np.int64)] * len(self.items)  # score, first id, class
        for batch in batches:
            for start in range(0, len(batch), CHUNK):
                part = batch.slice(start, CHUNK)
                counts = part["counts"]
                at, flat = counts.offsets.to_numpy(), counts.flatten()
                m, group = part["m"].to_numpy(), part["class"].to_numpy()
                first = part["first_id"].fill_null(LAST).to_numpy()
                scored = self.scores(flat.field("word").to_numpy(), flat.field("tf").to_numpy(), m, at - at[0])
                for i, row in enumerate(scored):
                    least = max(1, top[i][-1, 0] if len(top[i]) == k else 1)
                    if len(new := np.flatnonzero(row >= least)):
                        both = np.r_[top[i], np.transpose([row[new], first[new], group[new]])]
                        top[i] = both[np.lexsort((both[:, 2], both[:, 1], -both[:, 0]))[:k]]
        every = np.concatenate([np.empty((0, 3), np.int64), *top])
        item = np.repeat(self.items, [*map(len, top)])
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (item, every[:, 2], every[:, 0])], ["item", "class", "score"])


def document_classes(docs: DataFrame, vocabulary: DataFrame, k: int = K) -> tuple[DataFrame, DataFrame]:
    """(classes, weights): the classes (class, m, counts, first_id, ids) of ``docs`` over the
    words of ``vocabulary`` (word, text), and the weight of each of these words."""
    length = F.aggregate("words", F.lit(0).cast("long"), lambda n, w: n + w["tf"])
    bags = materialize(docs.select("doc_id", counted_words(F.col("text")).alias("words")).select(
        F.monotonically_increasing_id().alias("row"), "*", length.alias("n")), "bags")
    total = bags.where("n > 0").agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("n"), F.lit(0)).alias("l")).first()
    held = (bags.select("row", "doc_id", "n", F.inline("words"))
                .join(vocabulary.withColumnRenamed("word", "number"), F.col("word") == F.col("text")))
    m = F.expr(f"25 + (75 * n * {total.n}L) div {max(total.l, 1)}L")
    vectors = materialize(held.groupBy("row", "doc_id", m.alias("m")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("number").alias("word"), "tf"))).alias("counts")), "vectors")
    weight = F.floor(1000 * F.log((2 * F.lit(total.n) + 2) / (2 * F.count(F.lit(1)) + 1)))
    weights = vectors.select(F.explode("counts.word").alias("word")).groupBy("word").agg(weight.alias("weight"))
    same = ["hash", "m", "counts"]
    by_id = Window.partitionBy(*same).orderBy(F.col("doc_id").asc_nulls_last())
    kept = (vectors.select("doc_id", "m", "counts", F.xxhash64("m", "counts").alias("hash"))
                   .withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k))
    classes = kept.groupBy(*same).agg(F.collect_list(F.struct("place", "doc_id")).alias("ids"), F.min("doc_id").alias("first_id"))
    return materialize(classes.select(F.monotonically_increasing_id().alias("class"), "m", "counts", "first_id", "ids"),
                       "classes"), weights


def top_documents(items: DataFrame, docs: DataFrame, k: int = K) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents (doc_id, text) of every item
    (item_id, text) that score above 0, equal scores by rising doc_id."""
    asked = materialize(items.select("item_id", "text").distinct().select(
        F.monotonically_increasing_id().alias("item"), "item_id", counted_words(F.col("text")).alias("words")), "items")
    wanted = asked.select("item", F.inline("words"))
    vocabulary = materialize(wanted.groupBy(F.col("word").alias("text")).agg(F.count(F.lit(1)))
                             .select("text", F.monotonically_increasing_id().alias("word")), "vocabulary")
    classes, weights = document_classes(docs, vocabulary, k)
    numbered = wanted.withColumnRenamed("word", "text").join(vocabulary, "text").join(weights, "word")
    numbered = materialize(numbered.select("item", "word", (F.col("weight") * F.col("tf")).alias("weight")), "item_words")
    blocks = -(-numbered.count() // BLOCK_WORDS)
    found = [_best_classes(classes, numbered.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == n), k) for n in range(blocks)]
    best = found[0] if found else classes.select(F.lit(0).cast("long").alias("item"), "class", F.col("m").alias("score")).limit(0)
    for more in found[1:]:
        best = best.unionByName(more)
    # Of k classes each, at most k members count; both cuts keep k rows of an item per task.
    ranked = best.join(classes.select("class", "first_id", "ids"), "class")
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("first_id").asc_nulls_last(), "class")
    top = ranked.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k)
    members = top.select("item", "score", F.explode("ids").alias("id")).select("item", "score", "id.doc_id")
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    places = members.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return places.join(asked.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def _best_classes(classes: DataFrame, words: DataFrame, k: int) -> DataFrame:
    """(item, class, score): the ``k`` best classes that each task finds for a block of items."""
    block = classes.sparkSession.sparkContext.broadcast(ItemBlock(words.toArrow()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if len(block.value.items):
            yield block.value.best(batches, k)

    return classes.select("class", "m", "first_id", "counts").mapInArrow(search, "item long, class long, score long")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item: where its passage may have leaked."""
    return top_documents(spark.read.parquet(f"{folder}/benchmark.parquet"),
                         spark.read.parquet(f"{folder}/documents.parquet"))
