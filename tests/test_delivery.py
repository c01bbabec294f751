"""Loading tables from CSV text."""

import os

from pyspark.sql import functions as F

from tests.conftest import ODD
from wardrobe.plans.delivery import load_delivery
from wardrobe.plans.recommendation import popular_articles
from wardrobe.sources import tables
from wardrobe.sources.files import read_stored, write_csv
from wardrobe.sources.schemas import SCHEMAS


def test_tables_survive_and_bad_lines_are_reported(spark, scratch):
    for name in SCHEMAS:
        write_csv(tables.read_table(spark, ODD, name), f"{scratch}/csv/{name}.csv")
    # Made up for the test: a date and an article id that do not fit their types.
    with open(os.path.join(scratch, "csv", "transactions.csv", "part-x.csv"), "w") as file:
        file.write("t_dat,customer_id,article_id,price,sales_channel_id\n"
                   "2024-13-45,a,0108775015,1.5,1\n2024-05-01,a,shirt,1.5,1\n")
    counts = dict(map(tuple, load_delivery(spark, f"{scratch}/csv", f"{scratch}/tables").collect()))
    assert counts == {"transactions": 2, "customers": 0, "articles": 0, "targets": 0}
    for name in SCHEMAS:
        old, new = (tables.read_table(spark, path, name) for path in (ODD, f"{scratch}/tables"))
        assert old.exceptAll(new).count() == new.exceptAll(old).count() == 0
    lines = read_stored(spark, f"{scratch}/tables/rejected/transactions.parquet")
    assert lines.where(F.col("rejected_line").contains("shirt")).count() == 1
    assert popular_articles(spark, f"{scratch}/tables").collect() == popular_articles(spark, ODD).collect()
