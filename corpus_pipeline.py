"""From raw documents to training tokens: five stages over the documents table.

Quality rules drop poor texts, SimHash keeps one document of each near-duplicate group,
repeated paragraphs are cut out of the rest, sources are mixed to their target weights, and
the mix is encoded to token ids. Every stage takes (spark, docs, folder) and works on all
documents that the stage before it kept; its result is stored and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe.llm import bpe, mixing, paragraphs, quality, simhash
from wardrobe.session import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def drop_repeated_paragraphs(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``n_chars`` follows the text that is left."""
    return paragraphs.drop_repeated_paragraphs(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.mix_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    rank_path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
    return bpe.encode_documents(docs.select("doc_id", "source", "text"), rank_path).drop("text")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("repeated paragraphs", drop_repeated_paragraphs),
    ("source mix", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of the mixed corpus made from ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
