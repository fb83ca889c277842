"""Erases an account's rows from the log and statement tables of a store.

An index lists, for every number in the log text, the partitions that hold it.
So an erasure reads and rewrites only partitions in which the account occurs,
however large the table; all others keep their files.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.functions.time import file_day
from lakeloom.schemas import FLAT_DATED_SCHEMA, STATEMENT_SCHEMA
from lakeloom.sinks.store import Store, partition_value

#: A number that is no part of a longer word or number.
ALONE = r"(?<![A-Za-z0-9]){}(?![A-Za-z0-9])"
INDEX_SCHEMA = T.StructType().add("number", "string").add("held_in", "string").add("bucket", "integer")
INDEX_BUCKETS = 256
#: The statement table with the month that it is partitioned by.
MONTHLY_STATEMENT = T.StructType([*STATEMENT_SCHEMA.fields, T.StructField("month", T.StringType())])


def with_month(statement: DataFrame) -> DataFrame:
    """The statement table as a store keeps it."""
    return statement.withColumn("month", F.substring("Data_Cod", 1, 6))


def bucket_of(number: Column) -> Column:
    return F.pmod(F.xxhash64(number), F.lit(INDEX_BUCKETS)).cast("int")


def index_numbers(store: Store, logs: str = "logs", index: str = "numbers") -> None:
    """Adds the partitions of ``logs`` that are new since the last time to its index."""
    before = store.version()
    known = set(before.notes.get(index, []))
    live = before.tables.get(logs, [])
    new = [folder for folder in live if folder not in known]
    if not new:
        return
    lines = store.read(new, T.StructType([FLAT_DATED_SCHEMA["line"]]), with_folder=True)
    numbers = F.explode(F.regexp_extract_all("line", F.lit(ALONE.format("[0-9]+")), F.lit(0)))
    rows = lines.select(numbers.alias("number"), F.col("folder").alias("held_in")).distinct().withColumn("bucket", bucket_of(F.col("number")))
    folders = store.write(rows.repartition("bucket"), "bucket")
    store.commit(before, {index: before.tables.get(index, []) + folders}, {index: live})


def folders_with(rows: DataFrame, condition: Column) -> set[str]:
    """The folders that hold a row for which ``condition`` is true."""
    return {r.folder for r in rows.where(condition).select("folder").distinct().collect()}


def erase_account(store: Store, account: str, logs: str = "logs", statement: str = "statement",
                  index: str = "numbers") -> DataFrame:
    """Removes every row of ``account`` from both tables and the index, in one step.

    A log row is the account's if its line has the number standing alone; a
    statement row if its trimmed ``Id_Conta`` equals it.  Returns the rows
    ``erased`` and ``kept`` per ``dataset`` and ``day`` that was there before.
    Another run erases nothing.
    """
    if not re.fullmatch("[0-9]+", account):
        raise ValueError(f"an account has only digits, got {account!r}")
    index_numbers(store, logs, index)
    before = store.version()
    bucket = str(store.spark.range(1).select(bucket_of(F.lit(account))).first()[0])
    in_line = F.coalesce(F.regexp_like("line", F.lit(ALONE.format(account))), F.lit(False))
    in_row = F.coalesce(F.trim("Id_Conta") == account, F.lit(False))
    listed = [f for f in before.tables.get(index, []) if partition_value(f) == bucket]
    entries = store.read(listed, INDEX_SCHEMA, with_folder=True).where(F.col("number") == account)
    holding_logs = {r.held_in for r in entries.select("held_in").distinct().collect()}
    jobs = [  # table, its schema and partitions, whose rows go, the folders that hold such rows, and a row's day
        (logs, FLAT_DATED_SCHEMA, "date", in_line, holding_logs, F.to_date("date")),
        (statement, MONTHLY_STATEMENT, "month", in_row,
         folders_with(store.read(before.tables.get(statement, []), MONTHLY_STATEMENT, True), in_row),
         file_day(F.col("Data_Cod")))]
    changes, reports = {}, []
    for table, schema, by, gone, holding, of_day in jobs:
        folders = before.tables.get(table, [])
        affected = [f for f in folders if f in holding]
        others = [f for f in folders if f not in holding]
        if affected:
            changes[table] = others + store.write(store.read(affected, schema).where(~gone), by)
        counts = store.read(affected, schema).select(of_day.alias("day"), gone.alias("gone")).unionByName(
            store.read(others, schema).select(of_day.alias("day"), F.lit(False).alias("gone")))
        reports.append(counts.groupBy(F.lit("logs" if table == logs else "statement").alias("dataset"), "day")
                       .agg(F.count_if("gone").alias("erased"), F.count_if(~F.col("gone")).alias("kept")))
    if changes:
        stale = folders_with(entries, F.lit(True))
        rest = store.read(sorted(stale), INDEX_SCHEMA).where(F.col("number") != account)
        changes[index] = [f for f in before.tables.get(index, []) if f not in stale] + (store.write(rest, "bucket") if stale else [])
        store.commit(before, changes)
    return reports[0].unionByName(reports[1])
