"""The age model beats the median age on held-out customers."""

from pyspark.sql import functions as F

from tests.conftest import MEDIUM
from wardrobe.plans import age_model as AM
from wardrobe.operators.candidates import buyer_rows
from wardrobe.sources import tables


def test_age_model_quality_and_coverage(spark):
    customers = tables.customers(spark, MEDIUM)
    predicted = AM.customer_age_from_purchases(spark, MEDIUM).cache()
    buyers = buyer_rows(tables.transactions(spark, MEDIUM)).select("customer_id").distinct()
    expected = customers.join(buyers, "customer_id", "left_semi").count()
    assert predicted.count() == expected
    assert predicted.where(~F.col("predicted_age").between(16, 99)).count() == 0
    err = AM.holdout_error(customers, predicted).collect()[0]
    assert err.n > 0 and err.mae_model <= 0.85 * err.mae_median


def test_purchase_sums_by_hand(spark):
    # Made-up purchases: one buyer in two spellings, an article without categories, a price of 0.
    tx = spark.createDataFrame([("a", 1, 1.0, 2), ("A", 1, 0.0, 1), ("a", 2, 1.0, 1), (None, 1, 1.0, 1)],
                               "customer_id string, article_id int, price double, sales_channel_id int")
    slots = spark.createDataFrame([(1, [0, 3])], "article_id int, slots array<int>")
    (row,) = AM.purchase_sums(tx, slots).collect()
    assert row.sums == {0: 2.0, 3: 2.0, AM.TOKENS: 4.0, AM.LOG_PRICE: 0.0, AM.PRICED: 2.0, AM.ONLINE: 1.0, AM.UNITS: 3.0}
