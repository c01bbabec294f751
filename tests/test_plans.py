"""Physical plan checks: no Python in the batch jobs, no pair-producing joins, columns
pruned and filters pushed to the scan."""

import pytest

from tests.conftest import SMALL
from wardrobe.jobs import JOBS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
JVM_ONLY = ["recent_purchases", "repurchase_candidates", "paired_candidates",
            "personal_candidates", "popular_articles", "recommend_top12", "recommend_deduped",
            "article_unit_counts", "also_bought_ranking", "best_sellers_per_week",
            "sales_by_product_group", "customer_activity_summary", "price_box_stats",
            "price_histogram", "age_histogram", "customer_key_collisions",
            "recommendation_holdout_map12", "approx_popular_articles"]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_batch_plan_has_no_python_or_cartesian(spark, name):
    text = plan(JOBS[name](spark, SMALL))
    assert not any(node in text for node in PYTHON_NODES)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_scan_is_pruned(spark):
    text = plan(JOBS["popular_articles"](spark, SMALL))
    assert "ReadSchema: struct<t_dat:date,customer_id:string,article_id:int>" in text
    assert "IsNotNull(customer_id)" in text


def test_pairs_shuffle_combined_scores(spark):
    text = plan(JOBS["paired_candidates"](spark, SMALL))
    assert "partial_sum(units" in text
