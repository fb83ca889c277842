"""Landing-area bookkeeping: listings, pending and loaded files, ledger audit.

A listing is ``path, length, modified`` (see ``sources.files``).  Everything
here is a join or an aggregate over file metadata, which is tiny next to the
data, and stays distributed all the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.time import epoch_date
from lakeloom.operators import ledger as ledger_ops
from lakeloom.sources.files import filter_data_files, normalise_listing
from lakeloom.sources.tables import read_table

# Landing prefixes of the log objects and the card-order feed.
LOG_ROOT = "s3a://lake-landing-raw/logs/"
ORDERS_ROOT = "s3a://lake-landing-feeds/cards/orders/"


def log_candidates(listing: DataFrame, root: str = LOG_ROOT) -> DataFrame:
    """Distinct listed objects under ``root`` that can be log files."""
    return normalise_listing(listing, root).select("path")


def pending_log_files(listing: DataFrame, ledger: DataFrame, root: str = LOG_ROOT) -> DataFrame:
    """Listed log objects that no ledger row records."""
    return ledger_ops.pending_files(log_candidates(listing, root), ledger)


def loaded_log_files(listing: DataFrame, ledger: DataFrame, root: str = LOG_ROOT) -> DataFrame:
    """Listed log objects that some ledger row records."""
    return ledger_ops.loaded_files(log_candidates(listing, root), ledger)


def ledger_load_history(ledger: DataFrame) -> DataFrame:
    """Per bucket and UTC load day: ledger entries, distinct files, first and
    last load time (epoch ms).  Shows when loads ran and how much each took in."""
    return ledger.groupBy("appName", epoch_date(F.col("timestamp")).alias("load_day")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("fileSourceName").alias("files"),
        F.min("timestamp").alias("first_load"), F.max("timestamp").alias("last_load"))


def ledger_replay_report(runs: DataFrame, ledger: DataFrame, records: DataFrame) -> DataFrame:
    """What each load run did, from the journal of the files that runs wrote.

    A file counts as loaded by the run that wrote it first and as replayed by all
    others, which replace its rows and so append none.  Per ``run_id``: when it
    ``started``, ``files_loaded``, ``rows_appended`` by them, ``replays``, and
    its files that the load ledger never recorded (``unrecorded``).
    """
    wrote = runs.groupBy("run_id", "fileSourceName").agg(F.min("written").alias("written"))
    name = F.col("fileSourceName")
    first = (wrote.where(name.isNotNull()).groupBy(name).agg(F.min(F.struct("written", "run_id")).alias("first"))
             .join(records.groupBy(F.col("source_file").alias("fileSourceName")).agg(F.count(F.lit(1)).alias("n")),
                   "fileSourceName", "left")
             .join(ledger.select(name).distinct().withColumn("recorded", F.lit(True)), "fileSourceName", "left"))
    loaded = F.coalesce(F.col("first.run_id") == F.col("run_id"), F.lit(False))
    return wrote.join(first, "fileSourceName", "left").groupBy("run_id").agg(
        F.min("written").alias("started"), F.count_if(loaded).alias("files_loaded"),
        F.coalesce(F.sum(F.when(loaded, F.col("n"))), F.lit(0)).alias("rows_appended"),
        F.count_if(name.isNotNull() & ~loaded).alias("replays"),
        F.count_if(name.isNotNull() & F.col("recorded").isNull()).alias("unrecorded"))


def run_ledger_replay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_replay_report(*(read_table(spark, data_dir, name) for name in ("load_runs", "load_ledger", "log_records")))


def run_ledger_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_load_history(read_table(spark, data_dir, "load_ledger"))


def run_pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return pending_log_files(read_table(spark, data_dir, "landing_files"),
                             read_table(spark, data_dir, "load_ledger"))


def run_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded_log_files(read_table(spark, data_dir, "landing_files"),
                            read_table(spark, data_dir, "load_ledger"))


def run_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalise_listing(read_table(spark, data_dir, "landing_files"), LOG_ROOT)


def run_filter_data_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_data_files(read_table(spark, data_dir, "landing_files"), ORDERS_ROOT, ".csv")


def run_ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_ops.ledger_audit(read_table(spark, data_dir, "load_ledger"),
                                   read_table(spark, data_dir, "landing_files"))
