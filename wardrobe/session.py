"""Spark session defaults and shared-folder helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "wardrobe",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution on and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Jobs that materialise intermediate tables or keep streaming progress put them here,
    never in a machine-local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    return f"{shared_dir(spark)}/wardrobe/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "materialized", compression: str = "snappy") -> DataFrame:
    """Write ``df`` once as a Parquet table under the shared checkpoint folder and continue
    from the stored copy.

    For an intermediate that several later steps read (such as a model's training and
    scoring features): it is computed once, its lineage is cut, and a lost executor costs
    a re-read of the stored files rather than a recomputation from the source tables. (An
    eager ``checkpoint()`` of an uncached frame would compute it twice.) Tables that hold whole
    texts are much smaller with ``zstd`` as their ``compression``.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.mode("overwrite").parquet(path, compression=compression)
    stored = spark.read.parquet(path)
    stored.stored_at = path
    return stored


def free_shuffles(spark: SparkSession) -> None:
    """Free the shuffle files of finished steps.

    Spark deletes them when the driver collects its garbage. A long job that stores its steps
    has little garbage, so it would keep all of them until it ends unless asked.
    """
    spark._jvm.System.gc()


def discard(stored: DataFrame) -> None:
    """Delete a table that ``materialize`` returned, once nothing reads it any more."""
    spark = stored.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(stored.stored_at)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    free_shuffles(spark)
