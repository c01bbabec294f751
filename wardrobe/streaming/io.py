"""File stream source for the purchase log and the batch-partitioned result log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardrobe.sources.schemas import TRANSACTIONS

BATCH = "batch_id"


def _is_dir(spark: SparkSession, location: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(location)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def purchase_stream(spark: SparkSession, path: str, files_per_batch: int | None = None
                    ) -> DataFrame:
    """The purchase log under ``path`` read as a stream with the declared schema.

    ``path/transactions.parquet`` may be a folder that new files arrive in, or a single
    file; ``files_per_batch`` bounds how many new files one micro-batch takes.
    """
    reader = spark.readStream.schema(TRANSACTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    location = f"{path.rstrip('/')}/transactions.parquet"
    if _is_dir(spark, location):
        return reader.parquet(location)
    return reader.option("pathGlobFilter", "transactions.parquet").parquet(path)


def append_batch(df: DataFrame, out: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` of the log at ``out``.

    Only that partition is replaced, so replaying a batch after a failure is idempotent.
    """
    (df.withColumn(BATCH, F.lit(batch_id).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(BATCH).parquet(out))


def latest(spark: SparkSession, out: str, keys: Sequence[str], compacted: str | None = None
           ) -> DataFrame:
    """The current result: for each key, the rows of the latest batch that wrote it. With a
    table that ``compact`` wrote, only batches after it are read from the log."""
    return latest_rows(_log(spark, out, compacted), keys).drop(BATCH)


def latest_rows(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key of a result-log frame (possibly filtered), its latest batch's rows."""
    newest = F.max(BATCH).over(Window.partitionBy(*keys))
    return log.withColumn("_newest", newest).where(F.col(BATCH) == F.col("_newest")).drop("_newest")


def compact(spark: SparkSession, out: str, keys: Sequence[str], folder: str,
            compacted: str | None = None) -> None:
    """Store the current rows of the log at ``out`` in the new folder ``folder``, starting from
    an earlier ``compacted`` table if there is one. The log stays as it is; batches up to the
    latest one stored are no longer needed."""
    latest_rows(_log(spark, out, compacted), keys).write.parquet(folder)


def _log(spark: SparkSession, out: str, compacted: str | None) -> DataFrame:
    log = spark.read.parquet(out)
    if compacted is None:
        return log
    held = spark.read.parquet(compacted)
    newest = held.agg(F.max(BATCH)).first()[0]
    return held.unionByName(log.where(F.col(BATCH) > newest))


def run_to_end(stream: DataFrame, sink, checkpoint: str, output_mode: str = "update",
               continuous: str | None = None):
    """Start ``stream`` with ``sink`` as its micro-batch writer.

    By default it processes everything available and stops (a scheduled run); with
    ``continuous`` (a processing-time interval such as "1 minute") it keeps running and
    the started query is returned.
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
                    .option("checkpointLocation", checkpoint))
    if continuous:
        return writer.trigger(processingTime=continuous).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
