"""The last row of another table before each row, without a hot key in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_MS = 3_600_000


def last_before(rows: DataFrame, others: DataFrame, key: str, ts: str, value: str,
                bucket_ms: int = BUCKET_MS) -> DataFrame:
    """``rows`` with ``found``: ``ts`` and ``value`` of the latest of ``others`` not after them.

    Both tables have ``key`` and ``ts`` (milliseconds), and keys compare exactly;
    any distance in time counts.  Of several others at one time the smallest ``value`` is
    taken.  ``found`` is null where there is none, or where a row has no key or time.

    Rows are matched within buckets of a key and an hour, which spreads a key that
    very many rows share.  Only the last other of each bucket is carried on to later
    ones, in a window over one row per bucket.
    """
    at = others.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).groupBy(
        F.col(key).alias("k"), F.col(ts).alias("t")).agg(F.min(value).alias("v"))
    marks = at.select("k", "t", F.floor(F.col("t") / F.lit(bucket_ms)).alias("bucket"),
                      F.struct(F.col("t").alias(ts), F.col("v").alias(value)).alias("other"))
    asking = rows.select(F.col(key).alias("k"), F.col(ts).alias("t"), F.floor(F.col(ts) / F.lit(bucket_ms)).alias("bucket"),
                         F.struct("*").alias("row"))
    both = marks.unionByName(asking, allowMissingColumns=True)
    # Others come first among rows of the same time.
    so_far = Window.partitionBy("k", "bucket").orderBy("t", F.col("row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    inside = both.withColumn("own", F.last("other", ignorenulls=True).over(so_far)).where("row is not null")
    earlier = Window.partitionBy("k").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.where("k is not null and bucket is not null").groupBy("k", "bucket").agg(F.max("other").alias("last"))
               .select("k", "bucket", F.max("last").over(earlier).alias("carried")))
    return inside.join(carried, ["k", "bucket"], "left").select("row.*", F.coalesce("own", "carried").alias("found"))
