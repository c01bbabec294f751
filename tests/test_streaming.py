"""Streaming jobs over a purchase log that arrives in several files, newest days first,
so most files hold late rows; a second run after new files arrive must resume."""

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duckdb_result
from tests.conftest import ODD
from wardrobe.plans.recommendation import REPURCHASE_CANDIDATES_SQL
from wardrobe.sources import tables
from wardrobe.streaming import daily_sales

N_FILES = 4


def write_chunks(spark, folder, first, last):
    """Write chunks [first, last) of the odd purchase log into ``folder``, newest first."""
    tx = tables.transactions(spark, ODD).toPandas().sort_values("t_dat", ascending=False,
                                                                kind="stable")
    size = -(-len(tx) // N_FILES)
    os.makedirs(f"{folder}/transactions.parquet", exist_ok=True)
    for i in range(first, last):
        part = pa.Table.from_pandas(tx.iloc[i * size:(i + 1) * size], preserve_index=False)
        pq.write_table(part, f"{folder}/transactions.parquet/part-{i}.parquet")


def test_rerun_without_new_files_changes_nothing(spark, scratch):
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    write_chunks(spark, src, 0, N_FILES)
    first = daily_sales.run_daily_channel_sales(spark, src, out, ck, files_per_batch=2)
    again = daily_sales.run_daily_channel_sales(spark, src, out, ck, files_per_batch=2)
    assert first.exceptAll(again).count() == 0
    assert again.agg(F.sum("units")).collect()[0][0] == tables.transactions(spark, ODD).count()


def test_job_resumes_from_its_progress_folder(spark, scratch):
    for last in (2, N_FILES):
        write_chunks(spark, f"{scratch}/src", last - 2, last)
        result = daily_sales.streaming_daily_channel_sales(spark, f"{scratch}/src", f"{scratch}/progress")
    assert spark.read.parquet(f"{scratch}/progress/result").select("batch_id").distinct().count() == 2
    assert_same(result, duckdb_result(ODD, daily_sales.STREAMING_DAILY_CHANNEL_SALES_SQL))


class _State:
    """Holds one buyer's state as Spark does between batches."""

    exists = False

    def update(self, value):
        self.get, self.exists = value, True
