"""CSV text and table sinks, and the CSV reader with a declared schema."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options that make Spark's CSV text lossless for the retail tables: doubled quotes
# inside quoted fields, no trimming of leading or trailing spaces, UTF-8 text, fields
# that may span lines, and a quoted "" for an empty string so that it differs from a
# missing value, which is written as nothing at all.
_CSV_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": '""',
}
_CSV_READ = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "nullValue": "",
}
# Spark's reader maps a quoted empty field to its empty-value text and then treats that
# text like the null token when both are "". A quoted empty field is therefore read as
# NUL, which no text field holds, and turned back into "" in text columns.
_EMPTY_MARK = "\u0000"


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as a headered CSV folder, replacing whatever was there.

    ``single_file`` funnels the rows through one task and is only for small outputs
    that a person downloads.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**_CSV_WRITE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             null_tokens: Sequence[str] = (), multi_line: bool = True,
             bad_line: str | None = None) -> DataFrame:
    """Read a headered CSV folder with a declared schema.

    The header must name the declared columns (checked, not assumed). An empty unquoted
    field is missing; each of ``null_tokens`` also marks a missing value in a text
    column. Other text, such as the string ``None``, is kept as it is.

    Without ``multi_line`` large files are split over tasks, for tables whose fields hold no
    line breaks. A line that does not fit the schema stops the read; with ``bad_line`` it is
    kept in a text column of that name instead, which is null for all other lines.
    """
    options = _CSV_READ | {"emptyValue": _EMPTY_MARK, "multiLine": str(multi_line).lower()}
    if bad_line:
        schema = T.StructType([*schema.fields, T.StructField(bad_line, T.StringType())])
        options |= {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": bad_line}
    df = spark.read.schema(schema).options(**options).csv(path)
    tokens = [t for t in null_tokens if t != ""]

    def text(name: str):
        c = F.col(name)
        restored = F.when(c == _EMPTY_MARK, F.lit("")).otherwise(c)
        if tokens:
            restored = F.when(c.isin(tokens), F.lit(None)).otherwise(restored)
        return restored.alias(name)

    return df.select([text(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
                      for f in schema.fields])


def _versions(spark: SparkSession, path: str) -> list[str]:
    """The completely written versions of the table at ``path``, oldest first."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    found = fs.globStatus(folder.suffix("/version-*/_SUCCESS")) or []
    return sorted(str(status.getPath().getParent().toString()) for status in found)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Store ``df`` as Parquet at ``path``; a rerun replaces the whole table.

    Every run writes a version of its own beside the earlier ones, and readers take the newest
    complete one. A run that fails therefore leaves the table as it was, and jobs that are
    reading it are not disturbed. Old versions stay until someone deletes them.
    """
    last = _versions(df.sparkSession, path)
    number = int(last[-1].rsplit("/", 1)[1].split("-")[1]) + 1 if last else 1
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/version-{number:08d}-{uuid.uuid4().hex[:8]}")


def read_stored(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The table that ``write_table`` stored at ``path``, or a plain Parquet folder."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet((_versions(spark, path) or [path])[-1])


def write_partition(df: DataFrame, path: str, by: str = "t_dat") -> None:
    """Store ``df`` in the partitions of ``path`` that its ``by`` values name, replacing these
    partitions and no others."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)


def read_partitions(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All partitions stored at ``path``; an empty table before the first."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
