"""Rolling seven-day best sellers for every purchase day, kept current over the stream.

The stream keeps units per (day, article) in its state. Each micro-batch appends the
changed day counts to a day-count log, then re-ranks only the windows those days fall
in (a changed day d touches the windows ending d .. d + 6 that are purchase days),
reading back only the days those windows cover, and appends the new rankings. A late row
therefore revises exactly the rankings it belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardrobe.operators.ranking import top_k_per_group
from wardrobe.session import new_run_dir
from wardrobe.streaming import io

DAYS = 7
K = 12


def day_article_units(stream: DataFrame) -> DataFrame:
    """Units per (day, article) over purchases with a buyer."""
    return (stream.where(F.col("customer_id").isNotNull())
                  .groupBy("t_dat", "article_id").agg(F.count(F.lit(1)).alias("units")))


def rank_windows(day_units: DataFrame, window_ends: DataFrame) -> DataFrame:
    """Top ``K`` articles of the ``DAYS``-day windows ending on each of ``window_ends``."""
    spread = day_units.select(
        F.explode(F.sequence(F.col("t_dat"), F.date_add(F.col("t_dat"), DAYS - 1)))
         .alias("window_end"), "article_id", "units")
    summed = (spread.join(window_ends, "window_end", "left_semi")
                    .groupBy("window_end", "article_id").agg(F.sum("units").alias("units")))
    return top_k_per_group(summed, ["window_end"],
                           [F.col("units").desc(), F.col("article_id").asc()], K) \
        .select("window_end", "rank", "article_id", "units")


def _sink(spark: SparkSession, out: str):
    days_log, ranks_log = f"{out}/day_units", f"{out}/rankings"

    def write(changed: DataFrame, batch_id: int) -> None:
        io.append_batch(changed, days_log, batch_id)
        log = spark.read.parquet(days_log)
        # Read back, since using the stream's frame again would run its state stage again.
        changed = log.where(F.col(io.BATCH) == batch_id)
        # Windows a changed day falls in end on it or on one of the next DAYS - 1 days;
        # only those that are purchase days are ranked.
        touched = changed.select(F.explode(F.sequence(
            F.col("t_dat"), F.date_add(F.col("t_dat"), DAYS - 1))).alias("window_end")).distinct()
        ends = touched.join(log.select(F.col("t_dat").alias("window_end")), "window_end",
                            "left_semi")
        # Only the days those windows cover are read back from the day-count log.
        needed = ends.select(F.explode(F.sequence(
            F.date_sub(F.col("window_end"), DAYS - 1), F.col("window_end"))).alias("t_dat")
        ).distinct()
        day_units = io.latest_rows(log.join(needed, "t_dat", "left_semi"), ["t_dat", "article_id"])
        io.append_batch(rank_windows(day_units, ends), ranks_log, batch_id)
    return write


def run_rolling_best_sellers(spark: SparkSession, path: str, out: str, checkpoint: str,
                             files_per_batch: int | None = None,
                             continuous: str | None = None) -> DataFrame | StreamingQuery:
    """Run the stream and return the current rankings read from the result log; with
    ``continuous`` the running query is returned instead."""
    units = day_article_units(io.purchase_stream(spark, path, files_per_batch))
    query = io.run_to_end(units, _sink(spark, out), checkpoint, continuous=continuous)
    if continuous:
        return query
    return current_rolling_best_sellers(spark, out)


def current_rolling_best_sellers(spark: SparkSession, out: str, compacted: str | None = None
                                 ) -> DataFrame:
    return io.latest(spark, f"{out}/rankings", ["window_end"], compacted).select(
        "window_end", "rank", "article_id", "units")


def streaming_rolling_best_sellers(spark: SparkSession, path: str, progress: str | None = None
                                   ) -> DataFrame:
    """The result after all purchases so far. A run that names the ``progress`` folder of an
    earlier one takes only what arrived since."""
    run = progress or new_run_dir(spark, "rolling_best_sellers")
    return run_rolling_best_sellers(spark, path, f"{run}/result", f"{run}/checkpoint")


# Reference SQL: the final result equals the rankings over the whole table.
STREAMING_ROLLING_BEST_SELLERS_SQL = """
WITH r AS (SELECT t_dat, article_id FROM transactions WHERE customer_id IS NOT NULL),
d AS (SELECT DISTINCT t_dat AS window_end FROM r),
u AS (SELECT d.window_end, r.article_id, count(*) AS units
      FROM d JOIN r ON r.t_dat BETWEEN d.window_end - 6 AND d.window_end
      GROUP BY d.window_end, r.article_id)
SELECT window_end,
       CAST(row_number() OVER (PARTITION BY window_end ORDER BY units DESC, article_id) AS INTEGER)
         AS rank, article_id, units
FROM u QUALIFY rank <= 12
"""
