"""Log loads: landing JSON Lines envelopes -> flat Parquet log table.

* ``ingest_partitioned`` rebuilds the whole table partitioned by a column
  (``date`` by default, or ``logtype``); no ledger.
* ``ingest_incremental`` appends only files the load ledger has not recorded,
  then records them.  ``ingest_month`` and ``ingest_backfill`` are the same
  load over one month folder, one year, or the whole landing area.

Idempotency of the incremental load: data and ledger cannot commit together,
so the flat table is partitioned by ``source_id`` (a hash of the input path)
and written with dynamic partition overwrite.  A rerun after a stop between
the data write and the ledger write replaces the file's own folder instead of
duplicating it.  The table also stores ``date``: daily input files are
time-clustered, so Parquet statistics on ``date`` and ``ts`` let day filters
skip most files without a folder per (day, file) pair.  Readers of the table
select the flat columns.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.functions.time import load_stamp
from lakeloom.operators.filters import validate_year_month
from lakeloom.operators.flatten import flatten_envelope
from lakeloom.operators.ledger import pending_files
from lakeloom.schemas import (
    FLAT_COLUMNS, FLAT_DATED_COLUMNS, FLAT_DATED_SCHEMA, LEDGER_SCHEMA)
from lakeloom.sinks.writers import ledger_append, overwrite_partitioned
from lakeloom.sources.files import file_manifest
from lakeloom.sources.fs import child_names, exists, literal
from lakeloom.sources.logs import LOG_FILE_GLOB, read_envelopes

# Names of landed log files: JSON Lines, plain or gzip.
LOG_SUFFIXES = (".json", ".json.gz")


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts]) + "/"


def _is_log_file(path_col):
    cond = F.lit(False)
    for s in LOG_SUFFIXES:
        cond = cond | F.endswith(path_col, F.lit(s))
    return cond


def ingest_partitioned(spark: SparkSession, root: str, dest: str,
                       by: str = "date", rebalance: bool = True) -> DataFrame:
    """Rebuild the flat log table from every log file under ``root``.

    The table is written partitioned by ``by`` and replaces the whole
    destination.  A row lands in the partition of its own value (a late
    record goes to the day of its ``ts``, not of its file).  Rows are gathered
    by ``by`` first: a task reads log files of many days, and would otherwise
    write a small file for each.  ``rebalance=False`` saves that shuffle where
    each log file is large.  Without any log file under ``root`` the table
    stays as it is.  Returns the table with ``date`` after ``datetime``.
    """
    if by not in FLAT_DATED_COLUMNS:
        raise ValueError(f"unknown partition column {by!r}")
    if not file_manifest(spark, root).where(_is_log_file(F.col("path"))).limit(1).count():
        return read_flat_table(spark, dest) if exists(spark, dest) else \
            spark.createDataFrame([], FLAT_DATED_SCHEMA).select(*FLAT_DATED_COLUMNS)
    envelopes = read_envelopes(spark, root, recursive=True, glob=LOG_FILE_GLOB)
    flat = flatten_envelope(envelopes, with_date=True)
    overwrite_partitioned(flat, dest, by, rebalance=rebalance)
    return read_flat_table(spark, dest)


def read_flat_table(spark: SparkSession, path: str) -> DataFrame:
    """A flat log table written by this module, columns in table order.

    The fixed schema keeps partition values as text (a ``date`` partition is
    not re-typed) and null partitions read back as null.
    """
    return spark.read.schema(FLAT_DATED_SCHEMA).parquet(path).select(*FLAT_DATED_COLUMNS)


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The load ledger; a ledger that does not exist yet is empty.

    Any other failure (a corrupt ledger) propagates instead of silently
    reloading everything.
    """
    if not exists(spark, ledger_path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path) \
        .select(*LEDGER_SCHEMA.fieldNames())


def ingest_incremental(spark: SparkSession, root: str, dest: str, ledger_path: str,
                       app_name: str, now: _dt.datetime | None = None,
                       candidates: DataFrame | None = None) -> DataFrame:
    """Append flat rows of every log file under ``root`` that the ledger has
    not recorded (under any app), then record those files.

    ``candidates`` (``path`` column) replaces the listing of ``root`` when the
    caller already has one.  Returns the flat rows loaded by this run; an
    empty run changes nothing.
    """
    listing = candidates if candidates is not None else file_manifest(spark, root)
    listing = listing.where(_is_log_file(F.col("path")))
    if candidates is not None:
        folder = root if root.endswith("/") else root + "/"
        listing = listing.where(F.startswith("path", F.lit(folder)))
    pending = pending_files(listing.select("path").distinct(),
                            read_ledger(spark, ledger_path))
    # Only file paths reach the driver: the reader needs them as its input list.
    paths = sorted(r.path for r in pending.collect())
    if not paths:
        return spark.createDataFrame([], FLAT_DATED_SCHEMA).select(*FLAT_COLUMNS)
    envelopes = read_envelopes(spark, [literal(p) for p in paths])
    rows = flatten_envelope(envelopes, with_date=True, keep=("source_file",)) \
        .withColumn("source_id", source_id(F.col("source_file"))) \
        .drop("source_file")
    # No shuffle: a gzip file is read by one task, which writes its own folder.
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_id").parquet(dest))
    ms, iso = load_stamp(now)
    files = spark.createDataFrame([(p,) for p in paths], "path string")
    ledger_append(files, app_name, ledger_path, ms, iso)
    return read_loaded(spark, dest, {source_id_of(p) for p in paths}).select(*FLAT_COLUMNS)


def source_id(path_col):
    """Partition key of one input file: the first 16 hex digits of SHA-256 of its path."""
    return F.substring(F.sha2(path_col, 256), 1, 16)


def source_id_of(path: str) -> str:
    """``source_id`` of a path, computed on the driver for partition pruning."""
    return hashlib.sha256(path.encode("utf-8")).hexdigest()[:16]


def read_loaded(spark: SparkSession, dest: str, ids: set[str] | None = None) -> DataFrame:
    """The incrementally loaded flat table with ``date`` and its ``source_id``
    partition column.  With ``ids``, only those files' folders are listed and read."""
    full = T.StructType(FLAT_DATED_SCHEMA.fields + [T.StructField("source_id", T.StringType())])
    reader = spark.read.schema(full).option("basePath", dest)
    if ids is None:
        return reader.parquet(dest)
    # A file without rows has no folder.
    folders = [f"{dest.rstrip('/')}/{name}" for name in child_names(spark, dest) if name.removeprefix("source_id=") in ids]
    return reader.parquet(*folders) if folders else spark.createDataFrame([], full)


def ingest_month(spark: SparkSession, root: str, year, month, dest: str, ledger_path: str,
                 app_name: str, now: _dt.datetime | None = None) -> DataFrame:
    """Incremental load of the files in one ``<yyyy>/<MM>/`` folder.

    Year and month are validated before anything is read.  A record belongs
    to the month of its file's folder, so late records come with their file.
    """
    y, m = validate_year_month(year, month)
    return ingest_incremental(spark, _join(root, y, m), dest, ledger_path, app_name, now)


def ingest_backfill(spark: SparkSession, root: str, dest: str, ledger_path: str,
                    app_name: str, year=None, now: _dt.datetime | None = None) -> DataFrame:
    """Load every pending file of one year (nested months included), or of the
    whole landing area when ``year`` is None, in one run."""
    if year is not None:
        y = str(year).strip()
        if not (y.isdigit() and len(y) == 4):
            raise ValueError(f"year must have four digits, got {year!r}")
        root = _join(root, y)
    return ingest_incremental(spark, root, dest, ledger_path, app_name, now)

