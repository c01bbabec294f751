"""License notices in texts by diagonal voting over word-gram hashes.

Every run of two and of four words in a text is hashed and joined to the places where the
same run stands in the templates. A hit votes for its diagonal, the text position minus the
template position: a notice quoted in a text puts many votes on one diagonal, and a word
added or left out moves the rest to a neighbouring one. Neighbouring diagonals are merged,
and a span counts when enough of its template's runs were met.

The templates are a short fixed list, so their side is broadcast. Votes are summed before
every shuffle, and a text's positions never leave its own group.

Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z lower-cased.
Null, empty and unlicensed texts have no spans and score 0. Repeated rows are scanned apart.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Short names by which texts state their license, and the label of each.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Sentences from the standard notices of public licenses, and the label of each.
NOTICES = {
    "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
    "except in compliance with the License.": "apache",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    "software and associated documentation files": "mit",
    "This program is free software: you can redistribute it and/or modify it under the terms "
    "of the GNU General Public License as published by the Free Software Foundation": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted": "isc",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This work is licensed under a Creative Commons Attribution": "cc-by",
}
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SHORT, LONG = 2, 4
MIN_SHARE = 0.6  # of a template's runs that a span must hold
END_MARK = 1  # closes the runs of a text; its place tells the number of words


def word_runs(text: str | None) -> np.ndarray:
    """Hashes of the two-word and four-word runs that start at each word, in turn, then
    ``END_MARK``. A run that the end of the text cuts off is 0."""
    words = WORD.findall(text.encode("utf-8", "surrogatepass").lower()) if text else []
    n = len(words)
    one = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, n)
    runs = np.zeros(2 * n + 1, np.uint64)
    two = one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:] if n > 1 else one[:0]
    runs[0:2 * len(two):2] = two
    if n >= LONG:
        runs[1:2 * (n - 3):2] = (two[:-2] ^ (two[:-2] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + two[2:]
    runs[-1] = END_MARK
    return runs.view(np.int64)


@F.arrow_udf(T.ArrayType(T.LongType()))
def run_hashes(texts: pa.Array) -> pa.Array:
    runs = [word_runs(t.as_py()) for t in texts]
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, runs)], dtype=np.int32),
                                    np.concatenate([*runs, np.empty(0, np.int64)]))


def template_runs(spark: SparkSession) -> DataFrame:
    """(hash, template, at, runs, label, base): where each run stands in the templates. A
    template of up to four words is one run; longer ones use their four-word runs."""
    rows = [(END_MARK, -1, 0, 1, None, False)]
    for i, (text, label) in enumerate([*PHRASES.items(), *NOTICES.items()]):
        runs = word_runs(text).tolist()
        n = len(runs) // 2
        picked = [runs[0]] if n == SHORT else runs[1:2 * (n - LONG + 1):2]
        rows += [(h, i, at, len(picked), label, text in PHRASES) for at, h in enumerate(picked)]
    return spark.createDataFrame(rows, "hash long, template int, at int, runs int, label string, base boolean")


def license_spans(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ``n_words``, and ``spans``, an array of
    (first_word, label, base, share) for every notice found, in text order."""
    numbered = docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                           run_hashes(F.col("text")).alias("hashes"))
    placed = numbered.select("doc_id", "row", F.posexplode("hashes").alias("place", "hash"))
    hits = placed.join(F.broadcast(template_runs(docs.sparkSession)), "hash").select(
        "doc_id", "row", "template", "at", "runs", "label", "base",
        F.floor(F.col("place") / 2).cast("long").alias("word"))
    votes = hits.groupBy("row", "doc_id", "template", "runs", "label", "base",
                         (F.col("word") - F.col("at")).alias("diagonal")).agg(F.count(F.lit(1)).alias("votes"))
    # A short phrase has one diagonal per place; a long notice may drift by an eighth.
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(along)
    starts = votes.withColumn("new", F.coalesce((gap > F.col("runs") / 8).cast("int"), F.lit(1)))
    spans = starts.withColumn("span", F.sum("new").over(along)).groupBy(
        "row", "doc_id", "template", "runs", "label", "base", "span").agg(
        F.min("diagonal").alias("first_word"), F.least(F.sum("votes") / F.col("runs"), F.lit(1.0)).alias("share"))
    found = F.when((F.col("template") >= 0) & (F.col("share") >= MIN_SHARE), F.struct(
        F.greatest("first_word", F.lit(0)).alias("first_word"), "label", "base", "share"))
    return spans.groupBy("row", "doc_id").agg(
        F.max(F.when(F.col("template") < 0, F.col("first_word"))).alias("n_words"),
        F.sort_array(F.collect_list(found)).alias("spans")).drop("row")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Places and labels of license notices in every document."""
    scanned = license_spans(spark.read.parquet(f"{folder}/documents.parquet"))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return scanned.withColumn("named", F.filter("spans", lambda s: s["base"])).select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min("named.first_word").alias("first_word"), F.array_max("named.first_word").alias("last_word"),
        labels(F.col("named")).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.share"), F.lit(0.0)).alias("score"))
