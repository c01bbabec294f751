"""The corpus pipeline, stage by stage, over the smallest documents table."""

import os

import numpy as np
import pytest

import corpus_pipeline
from tests.conftest import SMALL
from wardrobe.llm import bpe, mixing, quality, simhash
from wardrobe.session import materialize


@pytest.fixture(scope="module")
def results(spark):
    docs = spark.read.parquet(f"{SMALL}/documents.parquet")
    tables = [docs]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(materialize(stage(spark, tables[-1], SMALL)))
    return tables


def test_stages_keep_the_columns_of_documents(results):
    assert all(t.columns == results[0].columns for t in results[:-1])
    assert results[-1].columns == ["doc_id", "source", "token_ids"]


def test_quality_stage_keeps_what_passes_the_rules(spark, results):
    good = {r.doc_id for r in quality.document_quality(spark, SMALL).collect() if r.kept}
    assert {r.doc_id for r in results[1].collect()} == good and good


def test_one_document_of_each_near_duplicate_group_stays(results):
    before, after = ({r.doc_id: r for r in t.collect()} for t in results[1:3])
    groups = {r.doc_id: (r.component_id, r.fp) for r in simhash.near_duplicates(results[1]).collect()}
    assert len(after) == len({c for c, _ in groups.values()}) < len(before)
    prints = np.array([groups[i][1] for i in after], np.int64)
    apart = np.bitwise_count((prints[:, None] ^ prints).view(np.uint64))
    assert (apart + 64 * np.eye(len(prints), dtype=int) > 3).all()


def test_passages_are_cut_out_of_texts_only(results):
    before, after = ({r.doc_id: r for r in t.collect()} for t in results[2:4])
    assert before.keys() == after.keys()
    assert all(r.n_chars == len(r.text) <= len(before[i].text) for i, r in after.items())


def test_mix_is_encoded_whole(results):
    plan = {r.group.source: r.target for r in mixing.mixing_plan(results[3]).collect()}
    taken = dict.fromkeys(plan, 0)
    mixed = results[4].collect()
    for r in mixed:
        taken[r.source] += len(r.text.split())
    largest = {s: max(len(r.text.split()) for r in results[3].collect() if r.source == s) for s in plan}
    assert all(abs(taken[s] - plan[s]) <= largest[s] for s in plan)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE), "rb") as file:
        library = bpe.encoding(file.read())
    assert sorted((r.doc_id, library.decode(r.token_ids)) for r in results[5].collect()) == \
        sorted((r.doc_id, r.text) for r in mixed)
