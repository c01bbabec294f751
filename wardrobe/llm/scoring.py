"""Language-model scores of texts by a subword lattice.

The pieces are those of an existing byte-level vocabulary; their unigram probabilities are
learned from the training texts. A text's score is the marginal probability over all ways to
cut it into pieces: a forward recursion in log space sums every segmentation. A piece holds a
space only in front, so a text factors into its words, and each distinct word of the corpus
is scored once. The probabilities of the pieces and the end of a text sum to 1.

Beside it stands a plain word model with add-one smoothing.

Texts are reduced to word counts where they are read. Frequent words - at most
``FREQUENT`` by definition, since each holds at least that fraction of all tokens - are
scored there from a broadcast table, which holds a digest in place of a long word; all others
meet their scores in a shuffled join, in which no word has more than that fraction of the rows.

A null or empty text is just its end. Repeated rows are scored apart. Without training texts
every count is 0 and all pieces are equally likely.
"""

from __future__ import annotations

import hashlib
import math
import os
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe.llm.bpe import RANK_FILE, encoding
from wardrobe.llm.text import lower_words
from wardrobe.session import materialize

FREQUENT = 1 << 19
FLUSH_WORDS = 300_000  # distinct words a task holds before it passes its counts on
SMOOTHING = 0.5
HELD_OUT = 2  # remainder modulo 7 of the crc32 of a document's id


def is_held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == HELD_OUT, F.lit(False))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    every, train = Counter(), Counter()

    def counts() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(every.keys(), pa.binary()), pa.array(every.values(), pa.int64()),
             pa.array([train[w] for w in every], pa.int64())], ["word", "n", "known"])

    for batch in batches:
        for held_out, text in zip(batch["held_out"].to_pylist(), batch["text"]):
            words = lower_words(text.as_py())
            every.update(words)
            if not held_out:
                train.update(words)
            if len(every) >= FLUSH_WORDS:
                yield counts()
                every.clear(), train.clear()
    yield counts()


def with_beginnings(pieces: dict[bytes, float]) -> dict[bytes, float | None]:
    """``pieces`` and, with no score, all beginnings of pieces that are none themselves."""
    return {p[:n]: None for p in pieces for n in range(1, len(p))} | pieces


def word_score(word: bytes, pieces: dict[bytes, float | None]) -> float:
    """Log probability of a space and ``word``, summed over all segmentations.

    ``pieces`` comes from ``with_beginnings``: from each place, pieces are looked up byte by
    byte until none goes on.
    """
    text = b" " + word
    terms = [[] for _ in range(len(text) + 1)]
    terms[0].append(0.0)
    for start, sums in enumerate(terms):
        if not sums:
            continue
        top = max(sums)
        way = top + math.log(sum([math.exp(t - top) for t in sums])) if len(sums) > 1 else top
        terms[start] = None
        for end in range(start + 1, len(text) + 1):
            piece = text[start:end]
            if piece not in pieces:
                break
            if (p := pieces[piece]) is not None:
                terms[end].append(way + p)
    return way if sums else -math.inf


def short_key(word: bytes) -> bytes:
    """``word`` itself up to 16 bytes, else its MD5 digest; ``SHORT_KEY`` is the same in Spark."""
    return word if len(word) <= 16 else hashlib.md5(word, usedforsecurity=False).digest()


SHORT_KEY = "if(octet_length(word) <= 16, word, unhex(md5(word)))"


def piece_scores(words: DataFrame, n_texts: int, ranks: bytes) -> tuple[dict[bytes, float], float]:
    """Log probability of every piece and of the end of a text, from word counts. The result
    has one entry per piece of the vocabulary."""
    sent = words.sparkSession.sparkContext.broadcast(ranks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, total = encoding(sent.value), Counter()
        for batch in batches:
            for word, known in zip(batch["word"].to_pylist(), batch["known"].to_pylist()):
                for i in bpe.encode_ordinary(" " + word.decode("utf-8", "replace")):
                    total[i] += known
        yield pa.RecordBatch.from_arrays(
            [pa.array(total.keys(), pa.int32()), pa.array(total.values(), pa.int64())], ["piece", "n"])

    seen = words.where("known > 0").select("word", "known").mapInArrow(count, "piece int, n long")
    counts = dict(map(tuple, seen.groupBy("piece").agg(F.sum("n")).collect()))
    bpe = encoding(ranks)
    usable = {i: p for i in range(bpe.n_vocab) if not (p := bpe.decode_single_token_bytes(i))[1:].split(b" ", 1)[1:]}
    total = math.log(sum(counts.get(i, 0) + SMOOTHING for i in usable) + n_texts + SMOOTHING)
    return ({p: math.log(counts.get(i, 0) + SMOOTHING) - total for i, p in usable.items()},
            math.log(n_texts + SMOOTHING) - total)


def _scorer(spark: SparkSession, pieces: dict[bytes, float]) -> Callable:
    sent = spark.sparkContext.broadcast(with_beginnings(pieces))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sent.value
        for batch in batches:
            scores = [word_score(w, table) / math.log(10) for w in batch["word"].to_pylist()]
            yield batch.append_column("lattice", pa.array(scores, pa.float64()))

    return score


def score_documents(docs: DataFrame, rank_path: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): held_out, n_tokens, n_known, train_tokens,
    base_score (word model) and score (subword lattice), both as log10 probabilities.

    Tokens are the lower-cased words and one end per text. Documents that ``is_held_out``
    selects are scored but not learned from.
    """
    spark = docs.sparkSession
    with open(rank_path, "rb") as file:
        ranks = file.read()
    rows = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "text")
    counts = rows.select("held_out", "text").mapInArrow(_count_words, "word binary, n long, known long")
    words = materialize(counts.groupBy("word").agg(F.sum("n").alias("n"), F.sum("known").alias("known")), "words")
    size = words.agg(F.sum("n"), F.sum("known"), F.count(F.when(F.col("known") > 0, 1))).first()
    n_all, n_known, n_distinct = (v or 0 for v in size)
    n_texts = rows.where(~F.col("held_out")).count()
    train_tokens, distinct = n_known + n_texts, n_distinct + (n_texts > 0)
    pieces, end = piece_scores(words, n_texts, ranks)
    scored = materialize(words.mapInArrow(_scorer(spark, pieces), "word binary, n long, known long, lattice double"), "scores")
    frequent = F.col("n") * FREQUENT >= n_all
    table = spark.sparkContext.broadcast({
        bytes(w): (known, math.log10(known + 1), lattice)
        for w, known, lattice in scored.where(frequent).select(F.expr(SHORT_KEY), "known", "lattice").toLocalIterator()})

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row of sums per text, under a key that no word can have, and a row per rare word."""
        common = table.value
        for batch in batches:
            word, row, times, sums = [], [], [], []
            for key, text in zip(batch["row"].to_pylist(), batch["text"]):
                tokens, known, base, lattice = 1, int(n_texts > 0), math.log10(n_texts + 1), end / math.log(10)
                for w, n in Counter(lower_words(text.as_py())).items():
                    tokens += n
                    if found := common.get(short_key(w)):
                        known += n * (found[0] > 0)
                        base += n * found[1]
                        lattice += n * found[2]
                    else:
                        word.append(w), row.append(key), times.append(n)
                word.append(b" %d" % key), row.append(key), times.append(0)
                sums.append((len(word) - 1, tokens, known, base, lattice))
            at = np.array([s[0] for s in sums], int)
            columns = []
            for i, kind in enumerate((np.int64, np.int64, np.float64, np.float64), 1):
                column = np.zeros(len(word), kind)
                column[at] = [s[i] for s in sums]
                columns.append(pa.array(column))
            # The text's id travels in its row of sums, so nothing has to be joined back.
            own = np.full(len(word), -1)
            own[at] = np.arange(len(at))
            own = pa.array(own, pa.int64(), mask=own < 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(word, pa.binary()), pa.array(row, pa.int64()), pa.array(times, pa.int64()), *columns,
                 batch["doc_id"].take(own), batch["held_out"].take(own)],
                ["word", "row", "times", "tokens", "sure", "base", "sum", "doc_id", "held_out"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    reduced = rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "text").mapInArrow(
        reduce, "word binary, row long, times long, tokens long, sure long, base double, sum double, "
                f"doc_id {kind}, held_out boolean")
    rare = scored.where(~frequent).select("word", "known", "lattice")
    times = F.col("times")
    joined = reduced.join(rare, "word", "left").select(
        "row", "doc_id", "held_out", "tokens", (F.col("sure") + F.when(F.col("known") > 0, times).otherwise(0)).alias("sure"),
        (F.col("base") + times * F.coalesce(F.log10(F.col("known") + 1), F.lit(0.0))).alias("base"),
        (F.col("sum") + times * F.coalesce("lattice", F.lit(0.0))).alias("sum"))
    totals = joined.groupBy("row").agg(*[F.max(c).alias(c) for c in ("doc_id", "held_out")],
                                       *[F.sum(c).alias(c) for c in ("tokens", "sure", "base", "sum")])
    per_token = math.log10(train_tokens + distinct + 1)
    return totals.select(
        "doc_id", "held_out", F.col("tokens").alias("n_tokens"), F.col("sure").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("tokens") * per_token).alias("base_score"), F.col("sum").alias("score"))


def document_scores(spark: SparkSession, folder: str, rank_path: str | None = None) -> DataFrame:
    """Word-model and lattice scores of every document."""
    path = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return score_documents(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), path)
