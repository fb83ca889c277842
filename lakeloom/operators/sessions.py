"""Gap-based sessions that do not put a hot key in one task.

Rows are first cut into pieces inside (key, hour) buckets, which spreads a
hot key over as many tasks as it has active hours.  A bucket of one hour
holds at most two pieces when the gap is 30 minutes or more, so the pieces of
a key are bounded by the time it spans, not by its row count.  Only one summary
row per piece enters the window that chains a key's pieces into sessions; the
values seen in a session are counted apart from it, in partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_MS = 3_600_000


def pieces(rows: DataFrame, key: str, ts: str, gap_ms: int, value: str | None = None,
           bucket_ms: int = BUCKET_MS) -> DataFrame:
    """``k, t, v, bucket, piece`` of every row.  A piece is a run of one key's rows in
    one bucket without a gap over ``gap_ms``; rows without a key or time are left out."""
    val = F.col(value) if value else F.lit(None).cast("string")
    b = rows.select(F.col(key).alias("k"), F.col(ts).alias("t"), val.alias("v"),
                    F.floor(F.col(ts) / F.lit(bucket_ms)).alias("bucket"))
    b = b.where(F.col("k").isNotNull() & F.col("bucket").isNotNull())
    w = Window.partitionBy("k", "bucket").orderBy("t")
    prev = F.lag("t").over(w)
    starts = (prev.isNull() | ((F.col("t") - prev) > F.lit(gap_ms))).cast("int")
    return b.withColumn("piece", F.sum(starts).over(w.rowsBetween(Window.unboundedPreceding, 0)))


def piece_values(rows: DataFrame, key: str, ts: str, gap_ms: int, value: str | None = None,
                 bucket_ms: int = BUCKET_MS) -> DataFrame:
    """``k, bucket, piece, v, t0, t1, n``: each value of each piece, with its first
    and last time and row count."""
    return pieces(rows, key, ts, gap_ms, value, bucket_ms).groupBy("k", "bucket", "piece", "v").agg(
        F.min("t").alias("t0"), F.max("t").alias("t1"), F.count(F.lit(1)).alias("n"))


def piece_summaries(values: DataFrame) -> DataFrame:
    """``k, bucket, piece, start, end``: one row per piece of ``piece_values``."""
    return values.groupBy("k", "bucket", "piece").agg(F.min("t0").alias("start"), F.max("t1").alias("end"))


def chained(summaries: DataFrame, gap_ms: int) -> DataFrame:
    """``k, bucket, piece, session_start``: the session that each piece belongs to."""
    w = Window.partitionBy("k").orderBy("start")  # pieces of one key never overlap in time
    prev_end = F.lag("end").over(w)
    opens = prev_end.isNull() | ((F.col("start") - prev_end) > F.lit(gap_ms))
    return (summaries.withColumn("opened", F.when(opens, F.col("start")))
            .withColumn("session_start", F.max("opened").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .select("k", "bucket", "piece", "session_start"))


def sessions(rows: DataFrame, key: str, ts: str, gap_ms: int, value: str | None = None,
             bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Sessions per ``key``: a new session starts when the gap to the previous
    row exceeds ``gap_ms`` (a gap of exactly ``gap_ms`` stays in session).

    Returns ``key, session_start, session_end, rows`` and ``values``: the number
    of distinct non-null, non-empty values of ``value`` (0 when none is given).
    Rows with a null ``key`` or ``ts`` belong to no session.
    """
    if bucket_ms < gap_ms:
        raise ValueError("bucket must be at least the gap")
    values = piece_values(rows, key, ts, gap_ms, value, bucket_ms)
    distinct_values = F.count_distinct(F.when(F.col("v") != "", F.col("v")))
    found = chained(piece_summaries(values), gap_ms)
    return values.join(found, ["k", "bucket", "piece"]).groupBy("k", "session_start").agg(
        F.max("t1").alias("session_end"), F.sum("n").cast("bigint").alias("rows"),
        distinct_values.cast("bigint").alias("values")) \
        .withColumnRenamed("k", key)


def neighbours(rows: DataFrame, key: str, ts: str, gap_ms: int, value: str,
               bucket_ms: int = BUCKET_MS) -> DataFrame:
    """``before, after``: each two values that follow one another within a session.

    Null and empty values are skipped, and equal values at one time count once;
    values at one time follow in code point order.  Pairs inside a (key, bucket)
    come from a window over that bucket.  Across buckets, only the first and last
    value of each bucket are compared, so a hot key is spread over its buckets.
    """
    every = pieces(rows, key, ts, gap_ms, value, bucket_ms)
    ends = every.groupBy("k", "bucket", "piece").agg(F.min("t").alias("start"), F.max("t").alias("end"))
    valued = (every.where("v != ''").select("k", "bucket", "piece", "t", "v").distinct()
              .join(chained(ends, gap_ms), ["k", "bucket", "piece"]))
    part = Window.partitionBy("k", "bucket", "session_start").orderBy("t", "v")
    inside = valued.select(F.lag("v").over(part).alias("before"), F.col("v").alias("after"))
    at = F.struct("t", "v")
    bounds = valued.groupBy("k", "session_start", "bucket").agg(F.min(at).alias("first"), F.max(at).alias("last"))
    chain = Window.partitionBy("k", "session_start").orderBy("bucket")
    across = bounds.select(F.lag("last.v").over(chain).alias("before"), F.col("first.v").alias("after"))
    return inside.unionByName(across).where("before is not null")


def longest_gaps(rows: DataFrame, key: str, ts: str, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Per key: the longest time between consecutive rows (``gap``, with its
    ``gap_start`` and ``gap_end``; the earliest on ties) and the row count.

    Gaps inside a (key, hour) bucket come from a window over that bucket;
    gaps across buckets from each bucket's first and last time, chained per
    key over bucket summaries (bounded by the hours a key is active).  A key
    with one row has a null gap.
    """
    b = rows.select(F.col(key).alias("k"), F.col(ts).alias("t"),
                    F.floor(F.col(ts) / F.lit(bucket_ms)).alias("bucket"))
    w = Window.partitionBy("k", "bucket").orderBy("t")
    inner = b.withColumn("prev", F.lag("t").over(w))
    # max over (gap, -start) = longest gap, earliest start on ties
    best = F.max(F.when(F.col("prev").isNotNull(), F.struct(
        (F.col("t") - F.col("prev")).alias("gap"), (-F.col("prev")).alias("neg_start"),
        F.col("t").alias("end"))))
    per_bucket = inner.groupBy("k", "bucket").agg(
        F.min("t").alias("first"), F.max("t").alias("last"), F.count(F.lit(1)).alias("n"),
        best.alias("inner"))
    wk = Window.partitionBy("k").orderBy("bucket")
    prev_last = F.lag("last").over(wk)
    across = F.when(prev_last.isNotNull(), F.struct(
        (F.col("first") - prev_last).alias("gap"), (-prev_last).alias("neg_start"),
        F.col("first").alias("end")))
    per_bucket = per_bucket.withColumn("across", across)
    out = per_bucket.groupBy("k").agg(
        F.greatest(F.max("inner"), F.max("across")).alias("g"),
        F.sum("n").cast("bigint").alias("rows"))
    return out.select(F.col("k").alias(key), F.col("g.gap").alias("gap"),
                      (-F.col("g.neg_start")).alias("gap_start"), F.col("g.end").alias("gap_end"),
                      "rows")
