"""Idempotent sinks for streaming aggregates.

``upsert_log`` writes each micro-batch's updated rows to its own
``batch=<id>`` folder with overwrite, so a batch replayed after a failure
replaces its own output instead of adding to it.  ``read_upserted`` returns
the latest row per key: the current state table.  Each batch costs a write
proportional to its updates, never a rewrite of the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.sources.fs import child_names, exists


def upsert_log(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function appending one idempotent batch folder."""
    base = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/batch={batch_id}")
    return write


def _snapshots(path: str) -> str:
    return path.rstrip("/") + ".snapshots"


def _latest_snapshot(spark: SparkSession, path: str) -> int | None:
    """Id of the newest complete snapshot (one with its ``_SUCCESS`` marker)."""
    base = _snapshots(path)
    ids = [int(n[len("id="):]) for n in child_names(spark, base)
           if n.startswith("id=") and exists(spark, f"{base}/{n}/_SUCCESS")]
    return max(ids) if ids else None


def _state(spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str],
           upto: int | None = None) -> DataFrame:
    """Latest row per key from the newest usable snapshot plus the batch
    folders after it (pruned on the ``batch`` partition column)."""
    others = [c for c in columns if c not in keys]
    log = spark.read.parquet(path)
    if upto is not None:
        log = log.where(F.col("batch") <= upto)
    snap_id = _latest_snapshot(spark, path)
    if snap_id is not None and (upto is None or snap_id <= upto):
        snap = spark.read.parquet(f"{_snapshots(path)}/id={snap_id}") \
            .withColumn("batch", F.lit(snap_id).cast(log.schema["batch"].dataType))
        log = log.where(F.col("batch") > snap_id).select(*snap.columns).unionByName(snap)
    best = log.groupBy(*keys).agg(F.max(F.struct("batch", *others)).alias("v"))
    return best.select(*[F.col(k) for k in keys], *[F.col(f"v.{c}").alias(c) for c in others]) \
        .select(*columns)


def read_upserted(spark: SparkSession, path: str, keys: Sequence[str],
                  columns: Sequence[str]) -> DataFrame:
    """Latest version of each key: the current state table."""
    return _state(spark, path, keys, columns)


def snapshot_upserted(spark: SparkSession, path: str, keys: Sequence[str],
                      columns: Sequence[str]) -> int | None:
    """Write the state up to the last finished batch as a snapshot tagged with
    that batch id.  Later reads start from it and scan only newer batch
    folders, so read cost stops growing with the stream's age; nothing is
    deleted.  Returns the snapshot id, or None when the log is empty.
    """
    ids = [int(n[len("batch="):]) for n in child_names(spark, path) if n.startswith("batch=")]
    if not ids:
        return None
    last = max(ids)
    if _latest_snapshot(spark, path) != last:
        _state(spark, path, keys, columns, upto=last).write.mode("overwrite") \
            .parquet(f"{_snapshots(path)}/id={last}")
    return last


def first_time_log(path: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function appending only rows whose key no earlier batch
    wrote: each key is emitted once.  Earlier means a smaller batch id, so a
    batch replayed after a failure sees the same history and rewrites the
    same folder."""
    base = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch
        if _has_batches(spark, base):
            seen = spark.read.parquet(base).where(F.col("batch") < batch_id).select(*keys)
            fresh = batch.join(seen.distinct(), list(keys), "left_anti")
        fresh.write.mode("overwrite").parquet(f"{base}/batch={batch_id}")
    return write


def _has_batches(spark: SparkSession, base: str) -> bool:
    return any(n.startswith("batch=") for n in child_names(spark, base))
