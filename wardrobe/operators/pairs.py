"""Co-purchase pair mining.

For articles a and b, ``score(a, b)`` is the number of units of b bought by customers
who bought a at least once, on any date. A buyer counts once as a buyer of a, however
often they bought it; units of b are all counted. "Together" means the same buyer, not
the same basket. Each article's pair is its highest-scoring other article, ties going
to the smallest id.

The plan aggregates rows to one row per (buyer, article) map-side first, so the self-join
sees distinct articles per buyer rather than units. The join emits, for each buyer, one
row per (seed article, other article); those rows feed a partial aggregation by pair in
the same task, so only combined pair scores are shuffled; the pair is packed into one
long key, which keeps the shuffled rows narrow.

**Most pairs are never built** when only the best partner is asked for. Popular articles are
tried first: one pass gives every article its exact score with each of the ``LEADERS`` best
sellers, and an upper bound for all other partners, since a buyer adds no more to any of them
than the most units they bought of one such article. Where the best leader beats the bound it
is the partner. Only the articles left over are joined with all other articles of their buyers.

In that join baskets are dealt into slices of about
``slice_size`` articles: the partner side is spread over the slices by article hash and the
seed side is copied to each slice, so no single task has to expand one huge basket. The
counts are stored once, and the number of pairs they will make sets the join's partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardrobe.functions.keys import buyer, compact_key
from wardrobe.session import materialize

LEADERS = 16
SLICE_SIZE = 512
PAIRS_PER_TASK = 4_000_000
BUYER = ["buyer", "unkeyed_id"]


def buyer_article_units(tx: DataFrame) -> DataFrame:
    """(buyer, unkeyed_id, article_id, units): units of each article per buyer over all
    history.

    The buyer is the compact 64-bit key of the customer id, which identifies the same
    buyer as the lower-cased id and makes the shuffled rows much narrower. An id without a
    key, such as one that is not hexadecimal, is kept in lower case as ``unkeyed_id``.
    """
    key = compact_key(F.col("customer_id"))
    return (tx.where(F.col("customer_id").isNotNull())
              .select(F.coalesce(key, F.lit(0)).alias("buyer"),
                      F.when(key.isNull(), buyer(F.col("customer_id"))).otherwise("").alias("unkeyed_id"),
                      "article_id")
              .groupBy(*BUYER, "article_id").agg(F.count(F.lit(1)).alias("units")))


def co_purchase_scores(units: DataFrame, seeds: DataFrame | None = None,
                       slice_size: int = SLICE_SIZE) -> DataFrame:
    """(article_id, paired_article_id, score) for every pair bought by a shared buyer.

    ``units`` has one row per buyer and article. With ``seeds`` (a frame with an
    ``article_id`` column) only those articles are scored as the first article, which is
    lossless for them, and only the baskets that hold one of them are read. The counts and
    basket sizes are stored, so both sides of the self-join read the stored table instead of the
    purchase log.
    """
    if seeds is not None:
        seeds = seeds.select("article_id").distinct()
        holders = units.join(seeds, "article_id", "left_semi").select(*BUYER).distinct()
        units = units.join(holders, BUYER, "left_semi")
    n_articles = F.count(F.lit(1)).over(Window.partitionBy(*BUYER))
    sliced = materialize(units.withColumn("n_articles", n_articles), "baskets").withColumn(
        "n_slices", F.ceil(F.col("n_articles") / slice_size).cast("int"))
    seed_side = sliced
    if seeds is not None:
        seed_side = sliced.join(seeds, "article_id", "left_semi")
    seed_side = seed_side.select(
        *BUYER, "article_id",
        F.explode(F.sequence(F.lit(0), F.col("n_slices") - 1)).alias("slice"))
    partner_side = sliced.select(
        *BUYER, F.col("article_id").alias("paired_article_id"), "units",
        F.pmod(F.xxhash64("article_id"), F.col("n_slices")).cast("int").alias("slice"))
    # The join multiplies its inputs by the basket sizes, which adaptive execution cannot
    # see when it sizes partitions from the (small) inputs; both sides are therefore hashed
    # into a number of partitions that follows from the pairs to come: each article of a
    # basket meets all of its articles.
    expected = sliced.agg(F.sum("n_articles")).first()[0] or 0
    configured = int(units.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = max(configured, -(-expected // PAIRS_PER_TASK))
    seed_side = seed_side.repartition(n, *BUYER, "slice")
    partner_side = partner_side.repartition(n, *BUYER, "slice")
    pairs = (seed_side.join(partner_side, [*BUYER, "slice"])
                      .where(F.col("article_id") != F.col("paired_article_id")))
    scores = pairs.groupBy(pair_key(F.col("article_id"), F.col("paired_article_id")).alias("pair")) \
        .agg(F.sum("units").alias("score"))
    seed, partner = split_pair_key(F.col("pair"))
    return scores.select(seed.alias("article_id"), partner.alias("paired_article_id"), "score")


LOW_32 = 0xFFFFFFFF


def pair_key(seed: Column, partner: Column) -> Column:
    """Both article ids packed into one long (seed in the high half), so the pair
    aggregation hashes and shuffles a single narrow key."""
    return F.shiftleft(seed.cast("long"), 32).bitwiseOR(partner.cast("long").bitwiseAND(F.lit(LOW_32)))


def split_pair_key(key: Column) -> tuple[Column, Column]:
    """The (seed, partner) ids of a packed pair key."""
    low = key.bitwiseAND(F.lit(LOW_32))
    partner = F.when(low >= 2 ** 31, low - 2 ** 32).otherwise(low).cast("int")
    return F.shiftright(key, 32).cast("int"), partner


def best_partner(scores: DataFrame) -> DataFrame:
    """Each article's top-scoring partner, ties to the smallest partner id.

    A max over (score, -partner) is an ordinary aggregate with map-side combine, so no
    sort of the pair scores is needed.
    """
    best = F.max(F.struct(F.col("score"),
                          (-F.col("paired_article_id").cast("long")).alias("neg_partner")))
    return (scores.groupBy("article_id").agg(best.alias("best"))
                  .select("article_id",
                          (-F.col("best.neg_partner")).cast("int").alias("paired_article_id"),
                          F.col("best.score").cast("long").alias("score")))


def best_partner_and_rest(scores: DataFrame) -> DataFrame:
    """``best_partner`` with one more column ``rest``: the second highest score, 0 without one."""
    order = Window.partitionBy("article_id").orderBy(F.desc("score"), "paired_article_id")
    top = scores.withColumn("place", F.row_number().over(order)).where(F.col("place") <= 2)
    first = F.col("place") == 1
    return top.groupBy("article_id").agg(
        F.max(F.when(first, F.col("paired_article_id"))).alias("paired_article_id"),
        F.max("score").alias("score"), F.coalesce(F.max(F.when(~first, F.col("score"))), F.lit(0)).alias("rest"))


def leader_scores(units: DataFrame, leaders: list[int]) -> DataFrame:
    """(article_id, best, second, bound): each article's best partner among ``leaders`` as a struct
    of ``score`` and ``neg_partner``, the next best, both null without one, and the most that any
    other article can score.

    A buyer's units of the leaders are spread over their rows by a window, so the rows stay as
    many as before and are summed by article at once.
    """
    basket = Window.partitionBy(*BUYER)
    n = F.col("units")
    shares = {f"u{i}": F.sum(F.when(F.col("article_id") == a, n)).over(basket) for i, a in enumerate(leaders)}
    others = F.max(F.when(~F.col("article_id").isin(leaders), n)).over(basket)
    summed = units.select("article_id", others.alias("rest"), *(c.alias(name) for name, c in shares.items())) \
        .groupBy("article_id").agg(F.coalesce(F.sum("rest"), F.lit(0)).alias("bound"), *(F.sum(name).alias(name) for name in shares))
    scored = [F.when((F.col("article_id") != a) & F.col(name).isNotNull(),
                     F.struct(F.col(name).alias("score"), F.lit(-a).cast("long").alias("neg_partner")))
              for name, a in zip(shares, leaders)]
    best = F.sort_array(F.array(*scored), asc=False)
    return summed.select("article_id", F.get(best, F.lit(0)).alias("best"), F.get(best, F.lit(1)).alias("second"), "bound")


def best_partners(units: DataFrame, seeds: DataFrame | None = None, slice_size: int = SLICE_SIZE,
                  n_leaders: int = LEADERS, with_rest: bool = False) -> DataFrame:
    """(article_id, paired_article_id, score) from the stored counts of ``buyer_article_units``;
    ``with_rest`` adds ``rest``, which no other partner's score exceeds."""
    pick = best_partner_and_rest if with_rest else best_partner
    top = units.groupBy("article_id").agg(F.sum("units").alias("n")).orderBy(F.desc("n"), "article_id").limit(n_leaders)
    leaders = [r.article_id for r in top.collect()]
    if not leaders:
        return pick(co_purchase_scores(units, seeds, slice_size))
    known = leader_scores(units, leaders)
    if seeds is not None:
        known = known.join(seeds.select("article_id").distinct(), "article_id", "left_semi")
    known = materialize(known, "leaders")
    # A tie goes to the smallest id, so only a leader above the bound is sure.
    sure = F.coalesce(F.col("best.score") > F.col("bound"), F.lit(False))
    settled = known.where(sure).select("article_id", (-F.col("best.neg_partner")).cast("int").alias("paired_article_id"),
                                       F.col("best.score").cast("long").alias("score"),
                                       *([F.greatest("bound", "second.score").alias("rest")] if with_rest else []))
    return settled.unionByName(pick(co_purchase_scores(units, known.where(~sure), slice_size)))


def purchased_together(tx: DataFrame, seeds: DataFrame | None = None,
                       slice_size: int = SLICE_SIZE) -> DataFrame:
    """The pairs table: one row per article whose buyers bought something else."""
    return best_partners(materialize(buyer_article_units(tx), "units"), seeds, slice_size)
