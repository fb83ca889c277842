"""What accounts and applications do: routes, message templates and account profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.functions.time import epoch_date
from lakeloom.operators.asof import last_before
from lakeloom.operators.sessions import neighbours
from lakeloom.operators.webhooks import webhook_events
from lakeloom.plans.feeds import statement_rows
from lakeloom.plans.reports import SESSION_GAP_MS, request_rows
from lakeloom.sources.tables import read_table


def route(uri: Column) -> Column:
    """A URI without its query, with ``{id}`` for each path segment that is a number."""
    return F.regexp_replace(F.substring_index(uri, "?", 1), r"(?<![^/])[0-9]+(?![^/])", "{id}")


def uri_transitions(envelopes: DataFrame) -> DataFrame:
    """How often one route follows another within a session, and its ``share`` of all that follow it."""
    rows = request_rows(envelopes).where(F.col("ts").isNotNull())
    pairs = neighbours(rows, "account_id", "ts", SESSION_GAP_MS, "uri")
    counts = pairs.groupBy(route(F.col("before")).alias("from_route"), route(F.col("after")).alias("to_route")).agg(
        F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("from_route")))


def event_origins(envelopes: DataFrame) -> DataFrame:
    """Each webhook event with its account's last request before it: when that was, and its ``route``."""
    events = webhook_events(envelopes).select("event_ref", "account", "amount", "ts")
    requests = request_rows(envelopes).where("uri != ''").select(F.col("account_id").alias("account"), "ts", "uri")
    return last_before(events, requests, "account", "ts", "uri").select(
        "event_ref", "account", "amount", "ts", F.col("found.ts").alias("request_ts"),
        route(F.col("found.uri")).alias("route"), (F.col("ts") - F.col("found.ts")).alias("lag_ms"))


def template(line: Column) -> Column:
    """A message's first line, with ``#`` for each run of letters and digits that has a digit."""
    first = F.btrim(F.substring_index(line, "\n", 1), F.lit(" \t\r"))
    return F.regexp_replace(first, r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+", "#")


def log_templates(envelopes: DataFrame) -> DataFrame:
    """All log lines grouped by ``template``, with their errors, applications, times and an example."""
    source = envelopes.select("_source.*").where("_line is not null")
    error = F.coalesce(F.lower(F.trim("level")) == "error", F.lit(False))
    return source.groupBy(template(F.col("_line")).alias("template")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(error).alias("errors"),
        F.size(F.collect_set("_app")).cast("long").alias("apps"),
        F.min("_ts").alias("first_ts"), F.max("_ts").alias("last_ts"), F.min("_line").alias("example"))


def account_profile(envelopes: DataFrame, statement: DataFrame) -> DataFrame:
    """One row per account found in requests, webhook events or the statement.

    Each source is summed per account before they are put together, so none
    multiplies another's rows.
    """
    money = "decimal(38,2)"
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    requests = (request_rows(envelopes).groupBy(F.trim("account_id").alias("account"), epoch_date(F.col("ts")).alias("day"))
                .agg(F.count(F.lit(1)).alias("n"), F.max("ts").alias("last"))
                .groupBy("account").agg(F.sum("n").alias("requests"), F.count("day").alias("active_days"),
                                        F.max("last").alias("last_request")))
    signed = F.when(F.col("direction") == "Credit", F.col("amount")).when(F.col("direction") == "Debit", -F.col("amount"))
    events = webhook_events(envelopes).groupBy(F.trim("account").alias("account")).agg(
        F.count(F.lit(1)).alias("events"), total(signed).cast(money).alias("event_net"))
    lines = statement_rows(statement).groupBy(F.trim("Id_Conta").alias("account")).agg(
        F.count(F.lit(1)).alias("statement_lines"),
        (total("ValorCredito") - total("ValorDebito")).cast(money).alias("statement_net"))
    every = requests.unionByName(events, True).unionByName(lines, True).where("account != ''")
    counts = ["requests", "active_days", "events", "statement_lines"]
    return every.groupBy("account").agg(
        *(total(c).cast("long").alias(c) for c in counts), F.max("last_request").alias("last_request"),
        *(total(c).cast(money).alias(c) for c in ("event_net", "statement_net"))).select(
            "account", "requests", "active_days", "last_request", "events", "event_net", "statement_lines", "statement_net")


def run_uri_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return uri_transitions(read_table(spark, data_dir, "log_records"))


def run_event_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_origins(read_table(spark, data_dir, "log_records"))


def run_log_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_templates(read_table(spark, data_dir, "log_records"))


def run_account_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_profile(read_table(spark, data_dir, "log_records"), read_table(spark, data_dir, "account_statement"))
