"""Which account a log line belongs to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.requests import ERRO, account_from_text, request_fields
from lakeloom.schemas import FLAT_DATED_SCHEMA
from lakeloom.sinks.store import Store


def with_accounts(flat: DataFrame) -> DataFrame:
    """Flat log rows with ``account`` filled, from the line or from its request's other lines.

    A line that names an account, quoted or in a webhook body, belongs to that one.  Any
    other belongs to the account of its request, where all lines of that request, in
    whatever file or day, name the same one; else its account is null.  Only lines that
    name none themselves are shuffled: to meet one row per request, then to gather them by
    ``date``, so that a table partitioned by it gets few files.
    """
    request = request_fields(F.col("line"))[0]
    own = account_from_text(F.col("line"))
    rows = flat.withColumns({"account": F.when(own != "", own), "__request": request})
    part_of_request = F.coalesce(~F.col("__request").isin(ERRO, ""), F.lit(False))
    open_ = F.col("account").isNull() & part_of_request
    named = (rows.where(F.col("account").isNotNull() & part_of_request).groupBy(F.col("__request").alias("__named"))
             .agg(F.min("account").alias("__account"), F.max("account").alias("__other"))
             .where("__account = __other").select("__named", "__account"))
    filled = (rows.where(open_).join(named, F.col("__request") == F.col("__named"), "left")
              .withColumn("account", F.col("__account")).hint("rebalance", "date"))
    return rows.where(~open_).select(*flat.columns).unionByName(filled.select(*flat.columns))


def fill_accounts(store: Store, logs: str = "logs") -> DataFrame:
    """Fills ``account`` throughout the by-date log table of ``store``, in one step; returns the table.

    Running it again, after more lines have arrived, brings all accounts up to date.
    """
    store.replace(logs, with_accounts(store.table(logs, FLAT_DATED_SCHEMA)), "date")
    return store.table(logs, FLAT_DATED_SCHEMA)
