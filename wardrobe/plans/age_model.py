"""Learn customer age from purchase histories, to fill ages that are missing.

Features describe only what a buyer bought: the share of their units in each index
group, section and garment group of the catalogue, their mean log price, online share
and number of units. The share vectors are built with aggregates (units per buyer and
category), so a buyer with very many rows is reduced to one row
per category before anything is collected. A Spark ML regression learns age from the
customers whose age is plausible (16 to 99) and who are not held out; held-out
customers (id ending in 0 or 8) are scored like any other.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe.functions.keys import buyer_digest
from wardrobe.operators.ranking import rank_all
from wardrobe.session import materialize
from wardrobe.sources import tables

MIN_AGE, MAX_AGE = 16.0, 99.0
HELD_OUT_SUFFIXES = ("0", "8")
CATEGORIES = ("index_group_no", "section_no", "garment_group_no", "product_type_no")
REG_PARAM = 0.01
TOKENS, LOG_PRICE, PRICED, ONLINE, UNITS = range(-5, 0)


def held_out(customer_id) -> F.Column:
    return F.substring(customer_id, -1, 1).isin(*HELD_OUT_SUFFIXES)


def category_slots(articles: DataFrame) -> tuple[DataFrame, int]:
    """(article_id, slots): the places of an article's categories in the feature vector, from 0,
    and how many places there are."""
    token = F.inline(F.array(*[F.struct(F.lit(i).alias("kind"), F.col(c).alias("value"))
                                for i, c in enumerate(CATEGORIES)]))
    tokens = articles.select("article_id", token)
    vocab = materialize(rank_all(tokens.select("kind", "value").distinct(), [F.col("kind"), F.col("value")], "slot"), "slots")
    slots = tokens.join(vocab, ["kind", "value"]).groupBy("article_id").agg(F.collect_list(F.col("slot") - 1).alias("slots"))
    return materialize(slots, "article_slots"), vocab.count()


def purchase_sums(tx: DataFrame, slots: DataFrame) -> DataFrame:
    """(buyer, sums): per buyer a map from slot to units, and from the negative numbers ``TOKENS``
    to ``UNITS`` to what the other features are made of.

    Rows are combined by buyer and article before a buyer's rows meet, so a buyer with very many
    purchases brings at most one row for each article.
    """
    rows = tx.where(F.col("customer_id").isNotNull()).select(
        buyer_digest(F.col("customer_id")).alias("buyer"), "article_id", "price", "sales_channel_id")
    bought = rows.groupBy("buyer", "article_id").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(F.when(F.col("price") > 0, F.ln("price"))).alias("log_price"),
        F.count_if(F.col("price") > 0).cast("double").alias("priced"),
        F.count_if(F.col("sales_channel_id") == 2).cast("double").alias("online"))
    places = F.coalesce("slots", F.array().cast("array<int>"))
    others = {TOKENS: F.col("n") * F.size(places), LOG_PRICE: F.coalesce("log_price", F.lit(0.0)),
              PRICED: F.col("priced"), ONLINE: F.col("online"), UNITS: F.col("n")}
    entry = lambda slot, value: F.struct(slot.cast("int").alias("slot"), value.alias("value"))
    entries = F.concat(F.transform(places, lambda s: entry(s, F.col("n"))),
                       F.array(*[entry(F.lit(k), v) for k, v in others.items()]))
    # With all rows of a buyer in one partition, neither of the sums below needs another shuffle.
    return (bought.join(slots, "article_id", "left").select("buyer", entries.alias("entries")).repartition("buyer")
                  .select("buyer", F.inline("entries")).groupBy("buyer", "slot").agg(F.sum("value").alias("value"))
                  .groupBy("buyer").agg(F.map_from_entries(F.collect_list(F.struct("slot", "value"))).alias("sums")))


def features(sums: Column, size: int) -> Column:
    """The feature vector: an article's category of each kind counts alike, so a category's share
    of its kind is its units times the number of kinds over all categories counted."""
    shares = F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.coalesce(sums[i], F.lit(0.0))
                         * float(len(CATEGORIES)) / sums[TOKENS])
    log_price = F.when(sums[PRICED] > 0, sums[LOG_PRICE] / sums[PRICED]).otherwise(0.0)
    return array_to_vector(F.concat(shares, F.array(log_price, sums[ONLINE] / sums[UNITS], F.log1p(sums[UNITS]))))


def predict_age(customers: DataFrame, tx: DataFrame, articles: DataFrame) -> DataFrame:
    """(customer_id, predicted_age) for every customer row with at least one purchase.

    A regularised linear regression on the purchase-mix features; predictions are
    clipped to the plausible age range. The sums behind the features are stored once, since both
    the fit and the scoring read them; they are much smaller than the vectors.
    """
    slots, size = category_slots(articles)
    sums = materialize(purchase_sums(tx, slots), "age_sums").where(F.col("sums")[TOKENS] > 0)
    known = customers.where(F.col("customer_id") == F.lower("customer_id")).select(
        "customer_id", "age", buyer_digest(F.col("customer_id")).alias("buyer"))
    data = sums.join(known, "buyer").select("customer_id", "age", features(F.col("sums"), size).alias("features"))
    train = data.where(F.col("age").between(MIN_AGE, MAX_AGE) & ~held_out(F.col("customer_id")))
    model = LinearRegression(featuresCol="features", labelCol="age",
                             regParam=REG_PARAM).fit(train)
    return model.transform(data).select(
        "customer_id",
        F.least(F.greatest(F.col("prediction"), F.lit(MIN_AGE)), F.lit(MAX_AGE))
         .alias("predicted_age"))


def customer_age_from_purchases(spark: SparkSession, path: str) -> DataFrame:
    """Predicted age for every customer who bought something."""
    return predict_age(tables.customers(spark, path), tables.transactions(spark, path),
                       tables.articles(spark, path))


def holdout_error(customers: DataFrame, predicted: DataFrame) -> DataFrame:
    """(n, mae_model, mae_median): model error against the trained-on median, on held-out
    customers with a plausible age."""
    plausible = F.col("age").between(MIN_AGE, MAX_AGE)
    median = customers.where(plausible & ~held_out(F.col("customer_id"))) \
        .select(F.median("age")).scalar()
    held = customers.where(plausible & held_out(F.col("customer_id"))).join(
        predicted, "customer_id")
    return held.agg(F.count(F.lit(1)).alias("n"),
                    F.avg(F.abs(F.col("predicted_age") - F.col("age"))).alias("mae_model"),
                    F.avg(F.abs(median - F.col("age"))).alias("mae_median"))
