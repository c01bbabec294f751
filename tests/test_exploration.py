"""Exploration jobs gather every report of their table, cell for cell."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import SMALL
from wardrobe.plans import exploration as EX
from wardrobe.plans import purchases

JOBS = [(EX.articles_exploration, EX.ARTICLE_REPORTS),
        (EX.transactions_exploration, EX.TRANSACTION_REPORTS + EX.PRICE_REPORTS),
        (EX.customers_exploration, EX.CUSTOMER_REPORTS)]


@pytest.mark.parametrize("job,reports", JOBS, ids=["articles", "transactions", "customers"])
def test_every_report_is_gathered(spark, job, reports):
    out = job(spark, SMALL)
    assert out.columns == ["report", "key", "field", "value"]
    got = {r.report: r["count"] for r in out.groupBy("report").count().collect()}
    for name, build, keys in reports:
        df = build(spark, SMALL)
        cells = df.count() * (len(df.columns) - len(keys))
        assert got.get(name, 0) == cells, name


def test_long_form_cells_match_report(spark):
    box = purchases.price_box_stats(spark, SMALL).collect()[0].asDict()
    cells = {r.field: r.value for r in EX.transactions_exploration(spark, SMALL)
             .where(F.col("report") == "price_box_stats").collect()}
    assert set(cells) == set(box)
    assert all(float(cells[k]) == pytest.approx(float(v)) for k, v in box.items())
