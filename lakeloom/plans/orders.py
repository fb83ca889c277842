"""How card orders change over time, and how many come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.functions.time import file_day
from lakeloom.plans.feeds import LoadResult, dated_orders, order_file_date
from lakeloom.schemas import ORDER_FILE_COLUMNS
from lakeloom.sinks.writers import overwrite_parquet
from lakeloom.sources.tables import read_table

QUANTITIES = ["flex", "food", "life", "go"]
#: What a new version of an order differs in.
DETAILS = ORDER_FILE_COLUMNS[1:]


def whole_number(text: str) -> Column:
    """A trimmed text of ASCII digits as an int; null if it is none or does not fit."""
    trimmed = F.trim(F.col(text))
    return F.when(F.regexp_like(trimmed, F.lit(r"^[0-9]+\z")), trimmed.try_cast("int"))


def dated_by_day(raw: DataFrame) -> DataFrame:
    """Order rows with a trimmed ``order_key`` and the real ``day`` of their file; all others go."""
    return (dated_orders(raw).withColumn("order_key", F.trim("orderId")).withColumn("day", file_day(F.col("date")))
            .where("order_key != '' and day is not null"))


def order_versions(raw: DataFrame) -> DataFrame:
    """Every version of each order with the days on which it was valid.

    An order has one row per day, the last in file order.  A day whose details
    differ from the day before starts a new ``version``, valid from that day to
    the next version's first (null for the current one).
    """
    typed = [whole_number(c).alias(c) if c in QUANTITIES else F.col(c) for c in DETAILS]
    daily = (dated_by_day(raw).groupBy("order_key", "day")
             .agg(F.max(F.struct("source_file", "pos", "orderId", *typed)).alias("row"))
             .select("order_key", "day", "row.orderId", F.struct(*(f"row.{c}" for c in DETAILS)).alias("details")))
    order = Window.partitionBy("order_key").orderBy("day")
    changed = ~F.col("details").eqNullSafe(F.lag("details").over(order))
    versions = (daily.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(order).cast("int"))
                .groupBy("order_key", "version")
                .agg(F.min("day").alias("valid_from"), F.max(F.struct("day", "orderId", "details")).alias("last")))
    later = F.lead("valid_from").over(Window.partitionBy("order_key").orderBy("version"))
    return versions.select("last.orderId", "version", "valid_from", later.alias("valid_to"), "last.details.*")


def write_order_history(raw: DataFrame, dest: str) -> LoadResult:
    """Writes ``order_versions`` to ``dest``.

    ``rejected`` lists the files without a real day in their name; ``metrics``
    counts, per quantity column, the texts that are neither empty nor a number.
    """
    spark = raw.sparkSession
    files = raw.select(F.col("source_file").alias("path")).distinct()
    rejected = files.where(file_day(order_file_date(F.col("path"))).isNull() | ~F.endswith("path", F.lit(".csv")))
    bad = [F.count_if((F.trim(F.col(c)) != "") & whole_number(c).isNull()).alias(f"bad_{c}") for c in QUANTITIES]
    overwrite_parquet(order_versions(raw), dest)
    return LoadResult(spark.read.parquet(dest), rejected.withColumn("reason", F.lit("no real day in file name")),
                      dated_by_day(raw).agg(*bad).first().asDict())


def return_cohorts(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Per month of first order and week after it: the orders that came back by then.

    An order counts once, with its first return on or after its first day.
    """
    ordered = dated_by_day(orders).groupBy("order_key").agg(F.min("day").alias("ordered"))
    day = F.trim("_c0")
    slashed = F.when(F.regexp_like(day, F.lit(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z")), F.try_to_date(day, "dd/MM/yyyy"))
    back = returns.select(F.trim("_c1").alias("order_key"), F.coalesce(file_day(day), slashed).alias("day")).distinct()
    first = (ordered.join(back, "order_key").where("day >= ordered")
             .groupBy("order_key", "ordered").agg(F.min("day").alias("returned_on")))
    cohort = F.date_format("ordered", "yyyyMM").alias("cohort")
    week = F.floor(F.date_diff("returned_on", "ordered") / 7).cast("int").alias("week")
    so_far = F.sum("returned").over(Window.partitionBy("cohort").orderBy("week"))
    return (first.groupBy(cohort, week).agg(F.count(F.lit(1)).alias("returned"))
            .withColumn("returned_so_far", so_far)
            .join(ordered.groupBy(cohort).agg(F.count(F.lit(1)).alias("orders")), "cohort")
            .select("cohort", "week", "orders", "returned", "returned_so_far", (F.col("returned_so_far") / F.col("orders")).alias("share")))


def run_return_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return return_cohorts(read_table(spark, data_dir, "card_orders"), read_table(spark, data_dir, "order_returns"))
