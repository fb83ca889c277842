"""lakeloom: a Spark-native log and business-feed lake.

Loads nested JSON log envelopes (batch, incremental or streaming), flattens and
partitions them, extracts request fields from the log text, purges months,
loads card-order, return and account-statement CSV feeds, and answers grouped
reports over the results.  Every job is a DataFrame / SQL / Structured
Streaming plan; only file paths and summary counts ever reach the Spark driver.

Layout:
    functions/  Column -> Column expressions (parsing, time, amounts, JSON)
    sources/    readers: landing listings, JSON envelopes, CSV feeds, Parquet
    sinks/      writers: append, overwrite, partitioned, ledger, truncate
    operators/  DataFrame -> DataFrame transforms (flatten, joins, top-k, ...)
    plans/      end-to-end jobs and the reports built on them
    streaming/  Structured Streaming versions of the loads and stateful reports
"""

__version__ = "0.1.0"
