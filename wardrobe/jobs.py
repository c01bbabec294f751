"""Registry of the named jobs and reports, and a command line to run one.

    python -m wardrobe.jobs recommend_top12 /data/retail --out /data/out/top12
    python -m wardrobe.jobs price_box_stats /data/retail --show 5

Each job takes the folder holding the tables (``transactions.parquet``,
``customers.parquet``, ``articles.parquet``, ``targets.parquet``). Jobs that store their
own outputs (pair mining, cleaning, submission, streaming) write under the folder named
by ``spark.checkpoint.dir``; ``--out`` additionally stores the returned table.
"""

from __future__ import annotations

import argparse

from wardrobe.plans import (age_model, approximate, audiences, baskets, catalogue, cleaning,
                            customers, evaluation, exploration, journeys, learned, pair_updates,
                            pricing, purchases, recommendation, retention, sales)
from wardrobe.session import build_session
from wardrobe.streaming import daily_sales, repurchase, rolling_best_sellers

_MODULES = {
    recommendation: ["recent_purchases", "repurchase_candidates", "purchased_together",
                     "paired_candidates", "personal_candidates", "popular_articles",
                     "recommend_top12", "recommend_deduped", "recommendation_submission",
                     "recommendation_mix"],
    learned: ["learned_recommendations"],
    sales: ["article_unit_counts", "distinct_buyers_per_article", "also_bought_ranking",
            "best_sellers_per_week", "sales_by_product_group", "customer_activity_summary",
            "customer_recency_segments", "last_purchase_date", "purchase_counts"],
    catalogue: ["articles_profile", "articles_describe", "product_group_shares",
                "garment_group_shares", "index_group_shares", "product_type_shares",
                "product_group_by_index_group", "garment_group_by_index_group",
                "index_name_by_index_group", "top_product_types", "articles_head_tail"],
    customers: ["customers_profile", "customers_describe", "customer_missingness_patterns",
                "customer_attribute_counts", "club_status_means", "flag_correlation",
                "age_outliers", "age_box_stats", "age_histogram", "age_percentiles",
                "customers_head_tail"],
    purchases: ["transactions_profile", "transactions_describe", "transactions_head_tail",
                "counts_per_customer", "date_coverage", "sales_channel_shares",
                "price_skewness", "price_histogram", "price_outlier_fences",
                "price_has_outliers", "price_outliers_iqr", "price_outliers_1_99",
                "price_box_stats", "price_custom_box_stats"],
    cleaning: ["clean_transactions", "clean_customers", "clean_articles", "customer_key_map",
               "customer_key_collisions", "articles_csv_round_trip",
               "customers_csv_round_trip"],
    approximate: ["approx_price_percentiles", "approx_buyers_per_article",
                  "approx_popular_articles"],
    baskets: ["basket_rules", "frequent_article_sets"],
    journeys: ["purchase_sequences", "category_switching", "repurchase_survival_curve"],
    pricing: ["markdown_effect"],
    audiences: ["audience_overlap"],
    pair_updates: ["pairs_daily_update"],
    evaluation: ["recommendation_holdout_map12", "recommendation_holdout_by_segment",
                 "pair_score_stability"],
    retention: ["repurchase_intervals", "customer_cohort_retention"],
    age_model: ["customer_age_from_purchases"],
    exploration: ["articles_exploration", "transactions_exploration", "customers_exploration"],
    daily_sales: ["streaming_daily_channel_sales"],
    rolling_best_sellers: ["streaming_rolling_best_sellers"],
    repurchase: ["streaming_repurchase_candidates"],
}

JOBS = {name: getattr(mod, name) for mod, names in _MODULES.items() for name in names}

# Reference SQL (DuckDB, tables as views under their names) for the jobs whose result SQL
# states exactly.
REFERENCE_SQL = {name: getattr(mod, f"{name.upper()}_SQL")
                 for mod, names in _MODULES.items() for name in names
                 if hasattr(mod, f"{name.upper()}_SQL")}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wardrobe.jobs", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding the retail tables")
    parser.add_argument("--out", help="store the result here as Parquet, replacing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not storing")
    parser.add_argument("--pairs", help="score from the pairs stored here instead of mining them")
    parser.add_argument("--progress", help="shared folder in which a streaming job keeps its "
                                           "progress and result, to go on from there next time")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    given = {"pairs_path": args.pairs, "progress": args.progress}
    options = {name: value for name, value in given.items() if value}
    result = JOBS[args.job](spark, args.tables, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
