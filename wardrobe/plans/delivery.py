"""Loading of the retail tables from headered CSV text, the form they are delivered in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe.sources import files
from wardrobe.sources.schemas import SCHEMAS

BAD_LINE = "rejected_line"
WITH_LINE_BREAKS = ("articles",)  # descriptions may span lines


def load_delivery(spark: SparkSession, delivery: str, out: str) -> DataFrame:
    """Store the CSV tables in folder ``delivery`` as typed tables in ``out``.

    ``delivery`` holds ``transactions.csv``, ``customers.csv``, ``articles.csv`` and
    ``targets.csv``, each a file or a folder; every other job then takes ``out`` as its
    folder. Lines that do not fit the declared types are never turned into nulls: they are
    stored as they came in ``out/rejected`` and counted in the result (name, rejected).
    """
    counts = None
    for name, schema in SCHEMAS.items():
        lines = files.read_csv(spark, f"{delivery}/{name}.csv", schema, bad_line=BAD_LINE,
                               multi_line=name in WITH_LINE_BREAKS)
        files.write_table(lines.where(F.col(BAD_LINE).isNull()).drop(BAD_LINE), f"{out}/{name}.parquet")
        files.write_table(lines.where(F.col(BAD_LINE).isNotNull()), f"{out}/rejected/{name}.parquet")
        stored = files.read_stored(spark, f"{out}/rejected/{name}.parquet").agg(
            F.lit(name).alias("name"), F.count(F.lit(1)).alias("rejected"))
        counts = stored if counts is None else counts.unionByName(stored)
    return counts
