"""Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table, discovering its partition columns."""
    return spark.read.parquet(path)



def sql_over(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Run SQL over DataFrames named in the text as ``{name}``.

    The frames are bound as query parameters, so no session-wide temporary
    view is created and two jobs in one session cannot collide on a name.
    Example: ``sql_over(spark, "SELECT c1, min(c12) FROM {t} GROUP BY c1", t=df)``.
    """
    return spark.sql(sql, **frames)
