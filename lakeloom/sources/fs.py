"""Storage metadata through Hadoop's FileSystem API: existence, folder
listings and qualified paths.  Works for any Hadoop-compatible URI and never
touches file contents."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def literal(path: str) -> str:
    """``path`` with the characters that readers take for patterns escaped."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, p = fs_path(spark, path)
    return bool(fs.exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder; empty when it is missing."""
    fs, p = fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified form of a path, ending with ``/``."""
    fs, p = fs_path(spark, path)
    return fs.makeQualified(p).toString().rstrip("/") + "/"
