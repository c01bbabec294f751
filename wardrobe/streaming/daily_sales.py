"""Running units and revenue per day and sales channel over the purchase log stream.

Late rows land in their own day: there is no watermark, so every day keeps its state
(days times channels, a small table) and a late row updates that day's totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardrobe.session import new_run_dir
from wardrobe.streaming import io

KEYS = ["t_dat", "sales_channel_id"]


def daily_channel_totals(stream: DataFrame) -> DataFrame:
    """Units (all rows, guests included) and revenue per day and channel."""
    return stream.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("units"),
                                     F.sum("price").alias("revenue"))


def run_daily_channel_sales(spark: SparkSession, path: str, out: str, checkpoint: str,
                            files_per_batch: int | None = None,
                            continuous: str | None = None) -> DataFrame | StreamingQuery:
    """Run the stream and return the current totals read from the result log; with
    ``continuous`` the running query is returned instead."""
    totals = daily_channel_totals(io.purchase_stream(spark, path, files_per_batch))
    query = io.run_to_end(totals, lambda df, batch_id: io.append_batch(df, out, batch_id),
                  checkpoint, continuous=continuous)
    if continuous:
        return query
    return current_daily_channel_sales(spark, out)


def current_daily_channel_sales(spark: SparkSession, out: str, compacted: str | None = None
                                ) -> DataFrame:
    return io.latest(spark, out, KEYS, compacted).select("t_dat", "sales_channel_id", "units", "revenue")


def streaming_daily_channel_sales(spark: SparkSession, path: str, progress: str | None = None
                                  ) -> DataFrame:
    """The result after all purchases so far. A run that names the ``progress`` folder of an
    earlier one takes only what arrived since."""
    run = progress or new_run_dir(spark, "daily_channel_sales")
    return run_daily_channel_sales(spark, path, f"{run}/result", f"{run}/checkpoint")


# Reference SQL: the final result equals these totals over the whole table.
STREAMING_DAILY_CHANNEL_SALES_SQL = """
SELECT t_dat, sales_channel_id, count(*) AS units, sum(price) AS revenue
FROM transactions GROUP BY t_dat, sales_channel_id
"""
