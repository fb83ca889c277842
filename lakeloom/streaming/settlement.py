"""Webhook events that no account-statement line has settled yet, kept from two streams.

Log files and statement files may arrive in any order, years apart.  So every
event reference that either stream mentions is kept for good, in a table split by
a hash of the reference: a batch reads and rewrites only the parts that its own
references fall into.  What is kept per reference is a minimum and a maximum, so
neither the order of arrival nor repeats change it, and each batch is stored in
one step together with its number, so a restart neither loses nor repeats one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakeloom.functions.webhooks_match import statement_event_ref
from lakeloom.operators.webhooks import webhook_candidates
from lakeloom.plans.feeds import statement_rows
from lakeloom.schemas import AMOUNT_TYPE, STATEMENT_COLUMNS
from lakeloom.sinks.store import BUCKETS, Store
from lakeloom.sources.feeds import read_csv_header
from lakeloom.streaming.jobs import envelope_stream, file_stream, start

TABLE = "references"
#: An event's delivery; the smallest is the one that counts.
DELIVERY = T.StructType([
    T.StructField("undated", T.BooleanType()), T.StructField("ts", T.LongType()), T.StructField("source_file", T.StringType()),
    T.StructField("account", T.StringType()), T.StructField("amount", AMOUNT_TYPE),
    T.StructField("direction", T.StringType()), T.StructField("kind", T.StringType())])
REFERENCES = T.StructType([T.StructField("event_ref", T.LongType()), T.StructField("delivery", DELIVERY),
                           T.StructField("settled", T.BooleanType())])


def known_references(rows: DataFrame) -> DataFrame:
    """One row per ``event_ref``: its first delivery (null before any) and whether it is ``settled``."""
    return rows.groupBy("event_ref").agg(F.min("delivery").alias("delivery"), F.max("settled").alias("settled"))


def stream_unsettled_events(spark: SparkSession, logs: str, statements: str, path: str, checkpoint: str,
                            buckets: int = BUCKETS, max_files: int | None = None,
                            processing_time: str | None = None) -> StreamingQuery:
    """Follows the log files under ``logs`` and the statement files under ``statements``.

    The references go to the store at ``path``; read the current list with
    ``unsettled_events``.  A statement line settles an event if its trimmed
    ``Cod_Transacao``, read as a whole number, equals the event's reference.
    """
    events = webhook_candidates(envelope_stream(spark, logs, max_files)).withColumn("undated", F.col("ts").isNull())
    events = events.select("event_ref", F.struct(*DELIVERY.names).cast(DELIVERY).alias("delivery"), F.lit(None).cast("string").alias("path"))
    files = file_stream(spark, statements, max_files).select(
        F.lit(None).cast("bigint").alias("event_ref"), F.lit(None).cast(DELIVERY).alias("delivery"), "path")
    store = Store(spark, path)

    def settle(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.version().notes.get(checkpoint, -1):
            return
        batch.persist()
        landed = sorted(r.path for r in batch.where("path is not null").select("path").collect())
        rows = batch.where("path is null").select("event_ref", "delivery", F.lit(False).alias("settled"))
        if landed:
            lines, _ = read_csv_header(spark, landed, STATEMENT_COLUMNS)
            settled = statement_rows(lines).select(statement_event_ref(F.col("Cod_Transacao")).alias("event_ref"))
            rows = rows.unionByName(settled.where("event_ref is not null").withColumn("settled", F.lit(True)), True)
        store.merge(TABLE, rows, ["event_ref"], known_references, buckets, {checkpoint: batch_id})
        batch.unpersist()

    return start(events.unionByName(files), checkpoint, processing_time, batch_fn=settle)


def unsettled_events(store: Store) -> DataFrame:
    """The events that no statement line has settled so far."""
    return (store.table(TABLE, REFERENCES).where("not settled and delivery is not null")
            .select("event_ref", "delivery.account", "delivery.amount", "delivery.direction", "delivery.kind", "delivery.ts"))
