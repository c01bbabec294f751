"""The recommender: recent purchases, candidates, pairs, personal lists and the
twelve-article recommendation for every target customer."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe.functions.columns import render_ids
from wardrobe.operators import candidates as C
from wardrobe.operators import pairs as P
from wardrobe.operators.ranking import ordered_list
from wardrobe.session import new_run_dir
from wardrobe.sources import files, tables
from wardrobe.sources.schemas import PAIRS, SUBMISSION

K = 12      # articles per recommendation
DAYS = 7    # length of the personal and best-seller windows, in days


def recent_purchases(spark: SparkSession, path: str) -> DataFrame:
    """Each buyer's purchase rows from the seven days ending at their own last purchase."""
    return C.recent_purchases(tables.transactions(spark, path), DAYS)


def repurchase_candidates(spark: SparkSession, path: str) -> DataFrame:
    """Per buyer, the articles of their last purchase week ranked by units and recency."""
    return C.repurchase_candidates(tables.transactions(spark, path), DAYS).select(
        "customer_id", "article_id", "product_count", "last_dat", "rank")


def mine_pairs(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Mine every article's co-purchase partner over all history and store it at ``out``.

    The stored table is what scoring runs read; a rerun replaces it whole.
    """
    files.write_table(P.purchased_together(tables.transactions(spark, path)), out)
    return files.read_stored(spark, out, PAIRS)


def purchased_together(spark: SparkSession, path: str) -> DataFrame:
    """Pair mining into a fresh folder under the shared checkpoint folder."""
    return mine_pairs(spark, path, new_run_dir(spark, "pairs"))


def _pairs(spark: SparkSession, path: str, pairs_path: str | None) -> DataFrame:
    """The pairs stored by ``mine_pairs`` at ``pairs_path``, or newly mined ones."""
    if pairs_path is not None:
        return files.read_stored(spark, pairs_path, PAIRS)
    return P.purchased_together(tables.transactions(spark, path))


def paired_candidates(spark: SparkSession, path: str, pairs_path: str | None = None) -> DataFrame:
    """Partners of each buyer's recent articles, placed by the best seed rank."""
    tx = tables.transactions(spark, path)
    return C.paired_candidates(C.repurchase_candidates(tx, DAYS), _pairs(spark, path, pairs_path))


def personal_candidates(spark: SparkSession, path: str, pairs_path: str | None = None) -> DataFrame:
    """Per buyer, the uncut personal list: own recent articles, then new partners."""
    tx = tables.transactions(spark, path)
    return C.personal_lists(C.repurchase_candidates(tx, DAYS), _pairs(spark, path, pairs_path))


def popular_articles(spark: SparkSession, path: str, since: datetime.date | None = None) -> DataFrame:
    """The twelve best sellers of the table's last seven days, or from ``since`` on."""
    return C.popular_articles(tables.transactions(spark, path), DAYS, K, since)


def _scored(spark: SparkSession, path: str, dedupe: bool, pairs_path: str | None = None,
            since: datetime.date | None = None) -> DataFrame:
    tx = tables.transactions(spark, path)
    cands = C.repurchase_candidates(tx, DAYS)
    personal = C.personal_lists(cands, _pairs(spark, path, pairs_path), max_rank=K)
    popular = C.popular_articles(tx, DAYS, K, since)
    return C.recommend(tables.targets(spark, path), personal, popular, K, dedupe)


def recommend_top12(spark: SparkSession, path: str, pairs_path: str | None = None,
                    since: datetime.date | None = None) -> DataFrame:
    """Twelve article ids per target: personal list, then best sellers, repeats allowed.

    ``pairs_path`` names pairs stored by ``mine_pairs``, so that scoring need not mine them;
    ``since`` is the first day that counts for best sellers.
    """
    return _scored(spark, path, False, pairs_path, since)


def recommend_deduped(spark: SparkSession, path: str, pairs_path: str | None = None,
                      since: datetime.date | None = None) -> DataFrame:
    """As ``recommend_top12`` with every article at most once per customer."""
    return _scored(spark, path, True, pairs_path, since)


def write_submission(spark: SparkSession, path: str, out: str,
                     pairs_path: str | None = None) -> DataFrame:
    """The whole scoring job: mine (or load) the pairs, score every target, and write
    ``customer_id,prediction`` as a headered CSV folder at ``out``, replacing it.

    Pairs mined here are stored beside the submission first, which also cuts the plan's
    lineage: the scoring stage restarts from the stored table, not from pair mining.
    """
    if pairs_path is None:
        pairs_path = f"{out.rstrip('/')}_pairs"
        mine_pairs(spark, path, pairs_path)
    scored = _scored(spark, path, False, pairs_path)
    files.write_csv(scored.select("customer_id", render_ids(F.col("prediction")).alias("prediction")),
                    out)
    return files.read_csv(spark, out, SUBMISSION)


def recommendation_submission(spark: SparkSession, path: str) -> DataFrame:
    """The scoring job writing into a fresh folder under the shared checkpoint folder."""
    return write_submission(spark, path, new_run_dir(spark, "submission"))


# Reference SQL, for DuckDB with the tables registered as views under their names.

_BUYER_ROWS = """
buyer_rows AS (
  SELECT t_dat, lower(customer_id) AS customer_id, article_id
  FROM transactions WHERE customer_id IS NOT NULL),
last_day AS (
  SELECT customer_id, max(t_dat) AS last_dat FROM buyer_rows GROUP BY customer_id)"""

RECENT_PURCHASES_SQL = f"""
WITH {_BUYER_ROWS}
SELECT r.t_dat, r.customer_id, r.article_id, l.last_dat,
       CAST(date_diff('day', r.t_dat, l.last_dat) AS INTEGER) AS diff_dat
FROM buyer_rows r JOIN last_day l USING (customer_id)
WHERE date_diff('day', r.t_dat, l.last_dat) BETWEEN 0 AND 6
"""

_CANDIDATES = f"""{_BUYER_ROWS},
recent AS (
  SELECT r.* FROM buyer_rows r JOIN last_day l USING (customer_id)
  WHERE date_diff('day', r.t_dat, l.last_dat) BETWEEN 0 AND 6),
counted AS (
  SELECT customer_id, article_id, count(*) AS product_count, max(t_dat) AS last_dat
  FROM recent GROUP BY customer_id, article_id),
cands AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY customer_id
              ORDER BY product_count DESC, last_dat DESC, article_id) AS INTEGER) AS rank
  FROM counted)"""

REPURCHASE_CANDIDATES_SQL = f"""
WITH {_CANDIDATES}
SELECT customer_id, article_id, product_count, last_dat, rank FROM cands
"""

# Pairs straight from the definition: distinct buyers of a joined to every other row.
_PAIRS = """
pair_rows AS (
  SELECT lower(customer_id) AS c, article_id FROM transactions WHERE customer_id IS NOT NULL),
seed_buyers AS (SELECT DISTINCT c, article_id AS a FROM pair_rows),
pair_scores AS (
  SELECT s.a, r.article_id AS b, count(*) AS score
  FROM seed_buyers s JOIN pair_rows r ON r.c = s.c AND r.article_id <> s.a
  GROUP BY s.a, r.article_id),
pairs AS (
  SELECT a AS article_id, b AS paired_article_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY a ORDER BY score DESC, b) AS rn
    FROM pair_scores) WHERE rn = 1)"""

PURCHASED_TOGETHER_SQL = f"""
WITH {_PAIRS}
SELECT article_id, paired_article_id, score FROM pairs
"""

_PAIRED = f"""{_CANDIDATES},{_PAIRS},
paired AS (
  SELECT c.customer_id, p.paired_article_id AS article_id,
         CAST(min(c.rank) AS INTEGER) AS seed_rank
  FROM cands c JOIN pairs p USING (article_id)
  GROUP BY c.customer_id, p.paired_article_id)"""

PAIRED_CANDIDATES_SQL = f"""
WITH {_PAIRED}
SELECT customer_id, article_id, seed_rank FROM paired
"""

_PERSONAL = f"""{_PAIRED},
tiers AS (
  SELECT customer_id, article_id, 0 AS tier, rank AS pos FROM cands
  UNION ALL
  SELECT customer_id, article_id, 1 AS tier, seed_rank AS pos FROM paired),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, article_id ORDER BY tier, pos) AS rn
  FROM tiers),
personal AS (
  SELECT customer_id, list(article_id ORDER BY tier, pos) AS prediction
  FROM firsts WHERE rn = 1 GROUP BY customer_id)"""

PERSONAL_CANDIDATES_SQL = f"""
WITH {_PERSONAL}
SELECT customer_id, prediction FROM personal
"""

_POPULAR = """
pop_rows AS (SELECT t_dat, article_id FROM transactions WHERE customer_id IS NOT NULL),
pop_units AS (
  SELECT article_id, count(*) AS units FROM pop_rows
  WHERE t_dat >= (SELECT max(t_dat) - 6 FROM pop_rows) GROUP BY article_id),
popular AS (
  SELECT article_id, units,
         CAST(row_number() OVER (ORDER BY units DESC, article_id) AS INTEGER) AS rank
  FROM pop_units QUALIFY rank <= 12)"""

POPULAR_ARTICLES_SQL = f"""
WITH {_POPULAR}
SELECT article_id, units, rank FROM popular
"""

_FULL_LISTS = f"""{_PERSONAL},{_POPULAR},
pop_list AS (SELECT list(article_id ORDER BY rank) AS ids FROM popular),
full_lists AS (
  SELECT t.customer_id, coalesce(p.prediction, []::INTEGER[]) || coalesce(q.ids, []::INTEGER[]) AS l
  FROM targets t LEFT JOIN personal p ON p.customer_id = lower(t.customer_id)
  CROSS JOIN pop_list q)"""

RECOMMEND_TOP12_SQL = f"""
WITH {_FULL_LISTS}
SELECT customer_id, l[1:12] AS prediction FROM full_lists
"""

RECOMMEND_DEDUPED_SQL = f"""
WITH {_FULL_LISTS}
SELECT customer_id,
       list_filter(l, lambda x, i: list_position(l, x) = i)[1:12] AS prediction
FROM full_lists
"""

RECOMMENDATION_SUBMISSION_SQL = f"""
WITH {_FULL_LISTS}
SELECT customer_id,
       array_to_string(list_transform(l[1:12], lambda x: printf('%010d', x)), ' ') AS prediction
FROM full_lists
"""


def recommendation_mix(spark: SparkSession, path: str) -> DataFrame:
    """Where the twelve slots of every target's list come from: own recent articles,
    co-purchase partners, or best sellers, plus how many targets have no history.

    Own articles fill the first slots, partners the next ones and best sellers the rest,
    so the split follows from the number of own candidates and the personal list length,
    both taken from one aggregation of the personal entries.
    """
    tx = tables.transactions(spark, path)
    entries = C.personal_entries(C.repurchase_candidates(tx, DAYS), P.purchased_together(tx),
                                 max_rank=K)
    per_buyer = entries.groupBy("customer_id").agg(
        ordered_list("item", ["tier", "pos"], distinct=True).alias("prediction"),
        F.count_if(F.col("tier") == 0).alias("n_own"))
    listed = (tables.targets(spark, path)
              .select(F.lower("customer_id").alias("customer_id"))
              .join(per_buyer, "customer_id", "left"))
    own = F.least(F.coalesce(F.col("n_own"), F.lit(0)), F.lit(K))
    personal_len = F.least(F.coalesce(F.size("prediction"), F.lit(0)), F.lit(K))
    return listed.agg(
        F.count(F.lit(1)).alias("n_targets"),
        F.count_if(F.col("prediction").isNull()).alias("cold_start"),
        F.sum(own).alias("own_slots"),
        F.sum(personal_len - own).alias("partner_slots"),
        F.sum(F.lit(K) - personal_len).alias("popular_slots"))


RECOMMENDATION_MIX_SQL = f"""
WITH {_PERSONAL},
own_n AS (SELECT customer_id, count(*) AS n_own FROM cands GROUP BY customer_id),
listed AS (
  SELECT least(coalesce(o.n_own, 0), 12) AS own,
         least(coalesce(len(p.prediction), 0), 12) AS plen, p.prediction IS NULL AS cold
  FROM targets t LEFT JOIN personal p ON p.customer_id = lower(t.customer_id)
  LEFT JOIN own_n o ON o.customer_id = lower(t.customer_id))
SELECT count(*) AS n_targets, count(*) FILTER (WHERE cold) AS cold_start,
       CAST(sum(own) AS BIGINT) AS own_slots, CAST(sum(plen - own) AS BIGINT) AS partner_slots,
       CAST(sum(12 - plen) AS BIGINT) AS popular_slots
FROM listed
"""
