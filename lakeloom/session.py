"""Session helpers: checkpoint location and a local session for tests and tools."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and lineage-cutting tables.

    Read from ``spark.checkpoint.dir``; a cluster must set it to a shared,
    fault-tolerant store (HDFS, S3, ...).  Only a session whose tasks all run
    in this one process gets a temporary folder of its own where it is unset.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example hdfs:///tmp/checkpoints) before running this job")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df``, written once under the checkpoint root and read back.

    Later reads cost a scan and survive lost executors, and Spark knows the
    table's size when it chooses between broadcasting and shuffling it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def enable_checkpointing(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under ``spark.checkpoint.dir``."""
    spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def local_session(cores: int = 8, checkpoint_dir: str | None = None,
                  app: str = "lakeloom", extra: dict[str, str] | None = None) -> SparkSession:
    """A local session configured like the library expects a cluster to be.

    AQE on (runtime coalescing and skew-join splitting), UTC session zone,
    Arrow for pandas exchange, UI off.  ``checkpoint_dir`` is set only when
    given, so a cluster's own setting always wins; ``extra`` adds settings.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    return spark
