"""Search of the log text by words, through an index of the days that hold them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.schemas import FLAT_DATED_SCHEMA
from lakeloom.sinks.store import NULL_PARTITION, Store, partition_value

#: Letters, combining marks and decimal digits of any script.
WORD = r"[\p{L}\p{M}\p{Nd}]+"
INDEX_SCHEMA = T.StructType().add("word", "string").add("date", "string").add("rows", "long").add("bucket", "integer")
INDEX_BUCKETS = 256


def words(text: Column) -> Column:
    """The distinct words of a text, in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower))


def bucket_of(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(INDEX_BUCKETS)).cast("int")


def index_words(store: Store, logs: str = "logs", index: str = "words") -> DataFrame:
    """Indexes the by-date table ``logs``: per ``word`` and ``date``, the ``rows`` that hold it.

    Rows are counted before they are shuffled, so a word in every line costs a task one row a day.
    """
    before = store.version()
    live = before.tables.get(logs, [])
    rows = store.read(live, FLAT_DATED_SCHEMA).select("date", F.explode(words(F.col("line"))).alias("word"))
    found = rows.groupBy("word", "date").agg(F.count(F.lit(1)).alias("rows")).withColumn("bucket", bucket_of(F.col("word")))
    store.commit(before, {index: store.write(found.hint("rebalance", "bucket"), "bucket")}, {index: live})
    return store.table(index, INDEX_SCHEMA).drop("bucket")


def search(store: Store, text: str, logs: str = "logs", index: str = "words") -> DataFrame:
    """The log rows that hold all words of ``text``, whatever their case; none for a text without words.

    Reads the index's buckets of these words, then only days that hold them all, and
    partitions written since the last indexing.  Day names reach the driver.
    """
    version, spark = store.version(), store.spark
    asked = spark.range(1).select(F.transform(words(F.lit(text)), lambda w: F.struct(w.alias("word"), bucket_of(w).alias("bucket")))).first()[0]
    if not asked:
        return spark.createDataFrame([], FLAT_DATED_SCHEMA)
    buckets = {str(a.bucket) for a in asked}
    entries = store.read([f for f in version.tables.get(index, []) if partition_value(f) in buckets], INDEX_SCHEMA)
    days = entries.where(F.col("word").isin([a.word for a in asked])).groupBy("date").count().where(F.col("count") == len(asked))
    held = {NULL_PARTITION if day.date is None else day.date for day in days.collect()}
    indexed = set(version.notes.get(index, []))
    read = [f for f in version.tables.get(logs, []) if f not in indexed or partition_value(f) in held]
    holds = [F.array_contains(words(F.col("line")), a.word) for a in asked]
    return store.read(read, FLAT_DATED_SCHEMA).where(reduce(Column.__and__, holds))
