"""Reloads the order, returns and statement tables of a store in one run.

Every listed file is judged before anything is written.  The report of all files
is stored first; then the tables with files to load change together, in one step.
A table without any such file stays as it was, so a source that is missing or
holds only headers never empties it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.functions.text import blank_to_null
from lakeloom.plans.feeds import ORDER_SUFFIX, dated_orders, order_file_date, statement_rows
from lakeloom.plans.ingest import source_id
from lakeloom.schemas import ORDER_COLUMNS, ORDER_FILE_COLUMNS, RETURN_COLUMNS, STATEMENT_COLUMNS
from lakeloom.session import written
from lakeloom.sinks.store import Store
from lakeloom.sources.feeds import read_csv_header, read_csv_positional
from lakeloom.sources.files import file_manifest

#: Where each feed's files land, below the landing root.
FOLDERS = {"orders": "cards/orders/", "returns": "cards/returns/", "statement": "statements/"}
REPORT = T.StructType([*(T.StructField(c, T.StringType()) for c in ("path", "feed", "status", "reason")),
                       T.StructField("rows", T.LongType())])


def feed_files(listing: DataFrame, root: str) -> DataFrame:
    """``path, feed`` of every listed file that lies in a feed's folder."""
    feed = F.lit(None).cast("string")
    for name, folder in FOLDERS.items():
        feed = F.when(F.startswith("path", F.lit(root.rstrip("/") + "/" + folder)), name).otherwise(feed)
    return (listing.select("path").distinct().where(~F.endswith("path", F.lit("/")))
            .withColumn("feed", feed).where("feed is not null"))


def loadable(feed: str, raw: DataFrame) -> DataFrame:
    """A feed's rows as its table holds them, with their ``source_file``."""
    if feed == "orders":
        return dated_orders(raw).select("source_file", *ORDER_COLUMNS)
    if feed == "returns":
        return raw.select("source_file", *(blank_to_null(f"_c{i}").alias(c) for i, c in enumerate(RETURN_COLUMNS)))
    return statement_rows(raw).select("source_file", *STATEMENT_COLUMNS)


def rejection(bad_header: Column) -> Column:
    """Why a file cannot load; null if it can."""
    order = F.col("feed") == "orders"
    return (F.when(order & ~F.endswith("path", F.lit(ORDER_SUFFIX)), "not_csv")
            .when(order & order_file_date(F.col("path")).isNull(), "no_date").when(bad_header, "bad_header"))


def refresh_feeds(store: Store, listing: DataFrame, root: str, rows: dict[str, DataFrame],
                  bad_headers: DataFrame | None = None) -> DataFrame:
    """Reloads the tables ``orders``, ``returns`` and ``statement`` from the files listed under ``root``.

    ``rows`` has each feed's raw rows with their ``source_file``, as ``landed_feeds``
    reads them; ``bad_headers`` the ``path`` of files whose header lacks a needed
    column.  Returns the report, one row per file: ``status`` is ``loaded``,
    ``empty`` or ``rejected`` for a ``reason``; ``rows`` is what it adds to its table.
    """
    files = feed_files(listing, root)
    bad = files.select("path").where("false") if bad_headers is None else bad_headers.select("path").distinct()
    tables = {feed: loadable(feed, raw) for feed, raw in rows.items()}
    count = lambda df, feed, name: df.groupBy(F.col("source_file").alias("path")).agg(
        F.count(F.lit(1)).alias(name)).withColumn("feed", F.lit(feed))
    held = [count(raw, feed, "held") for feed, raw in rows.items()] + [count(df, feed, "added") for feed, df in tables.items()]
    counts = files.sparkSession.createDataFrame([], "path string, feed string, held long, added long")
    for part in held:
        counts = counts.unionByName(part, True)
    counts = counts.groupBy("path", "feed").agg(F.max("held").alias("held"), F.max("added").alias("added"))
    judged = (files.join(counts, ["path", "feed"], "left").join(bad.withColumn("bad", F.lit(True)), "path", "left")
              .withColumn("reason", rejection(F.coalesce("bad", F.lit(False)))))
    status = F.when(F.col("reason").isNotNull(), "rejected").when(F.col("held").isNull(), "empty").otherwise("loaded")
    report = judged.select("path", "feed", status.alias("status"), "reason",
                           F.when(status == "loaded", F.coalesce("added", F.lit(0))).otherwise(0).cast("long").alias("rows"))
    store.replace("report", report, "feed")
    report = store.table("report", REPORT)
    before, changes = store.version(), {}
    for feed in [r.feed for r in report.where("status = 'loaded'").select("feed").distinct().collect()]:
        loaded = report.where((F.col("feed") == feed) & (F.col("status") == "loaded")).select(F.col("path").alias("source_file"))
        new = tables[feed].join(loaded, "source_file", "left_semi").withColumn("source_id", source_id(F.col("source_file")))
        changes[feed] = store.write(new.drop("source_file"), "source_id")
    if changes:
        store.commit(before, changes)
    return report


def landed_feeds(spark: SparkSession, root: str) -> tuple[DataFrame, dict[str, DataFrame], DataFrame]:
    """``listing, rows, bad_headers`` for ``refresh_feeds``, from the files under ``root``.

    Spark lists no files of zero bytes, so these are not reported.
    """
    listing = written(file_manifest(spark, root), "listing")
    files = {feed: [] for feed in FOLDERS}
    for path, feed in sorted(feed_files(listing, root).collect()):
        files[feed].append(path)
    rows, bad = {}, []
    for feed, columns in (("orders", ORDER_FILE_COLUMNS), ("statement", STATEMENT_COLUMNS)):
        if files[feed]:
            rows[feed], headers = read_csv_header(spark, files[feed], columns)
            bad += sorted(set(files[feed]) - {r.source_file for r in headers.collect()})
    if files["returns"]:
        rows["returns"] = read_csv_positional(spark, files["returns"], len(RETURN_COLUMNS))
    return listing, rows, spark.createDataFrame([(path,) for path in bad], "path string")
