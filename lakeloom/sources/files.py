"""Listings of the landing area.

A listing is a DataFrame of ``path, length, modified``.  It comes either from
the store itself (``file_manifest``, Spark's ``binaryFile`` source without
reading contents) or from a listing table kept by an upstream process; both go
through ``normalise_listing``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.text import file_name_of
from lakeloom.sources.fs import exists


def under_root(path_col, root: str):
    """Paths below ``root`` at any depth; ``root`` is a folder, so ``2024/1``
    never takes in ``2024/10``."""
    prefix = root if root.endswith("/") else root + "/"
    return F.startswith(path_col, F.lit(prefix))


def normalise_listing(listing: DataFrame, root: str | None = None) -> DataFrame:
    """One row per object under ``root``: folder markers (``.../``) and hidden or
    temporary names (last segment starting with ``_`` or ``.``) are dropped and
    duplicated listing rows appear once."""
    df = listing.select("path", "length", "modified")
    if root is not None:
        df = df.where(under_root(F.col("path"), root))
    name = file_name_of(F.col("path"))
    df = df.where(~F.endswith("path", F.lit("/"))
                  & ~F.startswith(name, F.lit("_")) & ~F.startswith(name, F.lit(".")))
    # Copies of one path are identical rows, so any representative will do;
    # a max keeps the aggregation partial (map-side) for large listings.
    return df.groupBy("path").agg(F.max("length").alias("length"),
                                  F.max("modified").alias("modified"))


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """List the objects under ``root`` recursively; a missing root gives no rows.

    Only file metadata is read (the ``content`` column is never selected).
    """
    if not exists(spark, root):
        return spark.createDataFrame([], "path string, length bigint, modified timestamp")
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
               .load(root).select("path", "length",
                                  F.col("modificationTime").alias("modified")))
    return normalise_listing(listing)


def filter_data_files(listing: DataFrame, prefix: str, suffix: str) -> DataFrame:
    """Distinct listed paths under ``prefix`` ending in ``suffix`` exactly.

    Selection is by name only; nothing is dropped by its position in the list.
    """
    return (listing.where(F.startswith("path", F.lit(prefix))
                          & F.endswith("path", F.lit(suffix)))
            .select("path").distinct())
