"""Parquet and JSON writers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.sources.fs import qualified


def append_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a Parquet table."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def overwrite_parquet(df: DataFrame, path: str) -> None:
    """Replace a Parquet table."""
    df.write.mode("overwrite").parquet(path)


def overwrite_partitioned(df: DataFrame, path: str, by: str | Sequence[str],
                          dynamic: bool = False, rebalance: bool = False) -> None:
    """Write a table partitioned by ``by``.

    Without ``rebalance`` each task writes the partitions its rows fall in
    (Spark sorts locally by the partition columns), with no shuffle; input
    already clustered by the partition value (daily log files) then gives
    few files per partition.  ``rebalance=True`` first redistributes rows on
    the partition columns, trading a full shuffle for fewer, larger files;
    AQE still splits a hot value across several tasks.

    ``dynamic=False`` replaces the whole table; ``dynamic=True`` replaces only
    the partitions present in ``df`` and leaves the others untouched.
    """
    cols = [by] if isinstance(by, str) else list(by)
    if rebalance:
        df = df.hint("rebalance", *cols)
    w = df.write.mode("overwrite").partitionBy(*cols)
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.parquet(path)


def truncate_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Overwrite a table with zero rows; it keeps its schema."""
    empty = spark.createDataFrame([], schema)
    empty.write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)


def ledger_append(files: DataFrame, app_name: str, ledger_path: str,
                  stamp_ms, stamp_iso) -> None:
    """Record loaded files: one ledger row per path, partitioned by ``appName``."""
    rows = files.select(F.lit(app_name).alias("appName"),
                        F.col("path").alias("fileSourceName"),
                        stamp_ms.cast("bigint").alias("timestamp"),
                        stamp_iso.alias("dateTime"))
    rows.write.mode("append").partitionBy("appName").parquet(ledger_path)


def write_json_lines_by_file(df: DataFrame, path: str, key: str = "source_file",
                             value: str = "json") -> None:
    """Write ``value`` text as JSON Lines, one folder per distinct ``key``.

    Rows are rebalanced by ``key`` so each source file's lines go out together.
    """
    (df.select(key, value).hint("rebalance", key).write.mode("overwrite")
     .partitionBy(key).option("compression", "gzip").text(path))


def paths_overlap(spark: SparkSession, a: str, b: str) -> bool:
    """True when one path is the other or lies inside it."""
    qa, qb = qualified(spark, a), qualified(spark, b)
    return qa.startswith(qb) or qb.startswith(qa)
