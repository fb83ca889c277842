"""Reports over the log envelope table (``source_file, _source``).

Each report is a function of the envelope DataFrame.  The envelope table is
what ``sources.read_envelopes`` returns from landed JSON files, or a Parquet
archive of the same rows; ``run_*`` functions read that archive from a folder
holding ``log_records.parquet``.  All grouping is partial per task before the
shuffle; windows run only over already-aggregated rows or with a group limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.functions.requests import (
    account_from_text, extract_account_id, extract_request_id, extract_uri, is_parseable)
from lakeloom.functions.time import epoch_date, epoch_day, epoch_hour
from lakeloom.operators.flatten import flatten_envelope
from lakeloom.operators.sessions import longest_gaps, sessions
from lakeloom.operators.topk import top_k_per_group
from lakeloom.operators.webhooks import net_flow_daily, webhook_events
from lakeloom.plans import requests as req
from lakeloom.sources.tables import read_table

# Idle time that ends a request session.
SESSION_GAP_MS = 30 * 60 * 1000


def _line() -> F.Column:
    return F.col("_source._line")


def _ts() -> F.Column:
    return F.col("_source._ts")


def _is_error(level) -> F.Column:
    return F.coalesce(F.lower(F.trim(level)) == "error", F.lit(False))


def _count_if(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def envelopes_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The envelope archive ``log_records`` under ``data_dir``."""
    return read_table(spark, data_dir, "log_records")


# ---- flat views ---------------------------------------------------------------

def flat_view(envelopes: DataFrame) -> DataFrame:
    """Flat rows with their UTC day, without writing; repeats kept."""
    return flatten_envelope(envelopes, with_date=True)


def dedup_by_lid(envelopes: DataFrame) -> DataFrame:
    """One flat row per ``lid`` (from its smallest ``source_file``); rows with
    a null ``lid`` are deduplicated on the whole row."""
    flat = flatten_envelope(envelopes, with_date=True, keep=("source_file",))
    cols = [c for c in flat.columns if c != "source_file"]
    rest = [c for c in cols if c != "lid"]
    unkeyed = F.when(F.col("lid").isNull(), F.struct(*rest))
    kept = flat.groupBy("lid", unkeyed.alias("unkeyed")).agg(F.min(F.struct("source_file", *rest)).alias("m"))
    return kept.select(*[F.col("lid") if c == "lid" else F.col(f"m.{c}").alias(c) for c in cols])


def sample_by_logtype(envelopes: DataFrame, fraction: float | dict, seed: int = 7) -> DataFrame:
    """Bernoulli sample of flat rows with a fraction per log type.

    ``fraction`` is one rate for every type, or a dict from type to rate with
    an optional ``None`` entry for rows without a type (missing types keep
    nothing).  Each row is kept independently, so every stratum is sampled at
    its rate without counting it first.  A row's draw depends on the
    seed and its place in its Parquet file alone, so the same files give the
    same rows however a job splits them, and repeated rows are drawn apart.
    """
    row = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    flat = flatten_envelope(envelopes.withColumn("__draw", F.pmod(row, F.lit(1 << 53)) / F.lit(float(1 << 53))),
                            with_date=True, keep=("__draw",))
    if isinstance(fraction, dict):
        rate = F.lit(0.0)
        for k, v in fraction.items():
            cond = F.col("logtype").isNull() if k is None else (F.col("logtype") == F.lit(k))
            rate = F.when(cond, F.lit(float(v))).otherwise(rate)
    else:
        rate = F.lit(float(fraction))
    return flat.where(F.col("__draw") < rate).drop("__draw")


# ---- counts -------------------------------------------------------------------

def daily_log_counts(envelopes: DataFrame) -> DataFrame:
    """Rows, errors and unparseable lines per (UTC day, log type)."""
    return (envelopes.select(epoch_day(_ts()).alias("date"), F.col("_source._logtype").alias("logtype"),
                             F.col("_source.level").alias("level"), _line().alias("line"))
            .groupBy("date", "logtype")
            .agg(F.count(F.lit(1)).alias("n"),
                 _count_if(F.lower(F.col("level")) == "error").alias("errors"),
                 _count_if(~is_parseable(F.col("line"))).alias("erro")))


def error_rate_by_app_hour(envelopes: DataFrame) -> DataFrame:
    """Share of error rows per (app, UTC hour)."""
    out = (envelopes.where(_ts().isNotNull())
           .select(F.col("_source._app").alias("app"), epoch_hour(_ts()).alias("hour"),
                   _is_error(F.col("_source.level")).alias("err"))
           .groupBy("app", "hour")
           .agg(F.count(F.lit(1)).alias("rows"), F.count_if("err").alias("errors")))
    return out.withColumn("rate", F.col("errors").cast("double") / F.col("rows"))


def host_hourly_volume(envelopes: DataFrame) -> DataFrame:
    """Rows, characters of log text and multi-line rows per (host, UTC hour)."""
    return (envelopes.where(_ts().isNotNull())
            .select(F.col("_source._host").alias("host"), epoch_hour(_ts()).alias("hour"),
                    F.length(_line()).alias("chars"), F.col("_source._multiline").alias("ml"))
            .groupBy("host", "hour")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum("chars"), F.lit(0)).cast("bigint").alias("chars"),
                 _count_if(F.col("ml")).alias("multiline")))


def volume_spikes_by_host(envelopes: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Hours in which a host logs more than mean + ``sigmas`` population
    standard deviations of its hourly row counts.

    The per-host statistics are computed over the hourly aggregate (one row
    per active hour), never over raw rows.
    """
    hourly = host_hourly_volume(envelopes).select("host", "hour", "rows")
    w = Window.partitionBy("host")
    stats = hourly.withColumn("mean", F.avg("rows").over(w)) \
        .withColumn("sd", F.stddev_pop("rows").over(w))
    return stats.where(F.col("rows") > F.col("mean") + F.lit(sigmas) * F.col("sd")) \
        .select("host", "hour", "rows", "mean", "sd")


def log_tag_counts(envelopes: DataFrame) -> DataFrame:
    """Rows per (tag, app), one per element of ``_tag``."""
    return (envelopes.select(F.explode(F.col("_source._tag")).alias("tag"),
                             F.col("_source._app").alias("app"))
            .groupBy("tag", "app").agg(F.count(F.lit(1)).alias("rows")))


def late_records_report(envelopes: DataFrame) -> DataFrame:
    """Records whose file is dated after their own UTC day, by file day and lag."""
    rows = envelopes.where(_ts().isNotNull()).select(
        F.try_to_date(F.nullif(F.regexp_extract("source_file", r"logs\.(\d{4}-\d{2}-\d{2})", 1),
                               F.lit("")), "yyyy-MM-dd").alias("file_day"),
        epoch_date(_ts()).alias("event_day"))
    lag = F.datediff("file_day", "event_day")
    return (rows.where(lag >= 1).groupBy("file_day", lag.alias("lag_days"))
            .agg(F.count(F.lit(1)).alias("rows")))


def unparseable_lines_report(envelopes: DataFrame) -> DataFrame:
    """Per input file: rows, unparseable rows, null lines, lines with no request id."""
    ok = is_parseable(_line())
    return envelopes.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~ok).alias("erro"),
        F.count_if(_line().isNull()).alias("null_line"),
        F.count_if(ok & ~F.contains(_line(), F.lit("request_id="))).alias("no_request"))


def request_id_reuse(envelopes: DataFrame) -> DataFrame:
    """Request ids seen on two or more rows, with accounts and time span."""
    rid = F.when(is_parseable(_line()), extract_request_id(_line()))
    acct = extract_account_id(_line())
    rows = envelopes.select(rid.alias("request_id"), F.nullif(acct, F.lit("")).alias("acct"),
                            _ts().alias("ts")) \
        .where((F.col("request_id") != "") & (F.col("request_id") != "ERRO"))
    out = rows.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("acct").alias("accounts"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return out.where(F.col("lines") >= 2)


# ---- rankings -----------------------------------------------------------------

def top_uris_per_day(envelopes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested URIs of each UTC day (ties by URI)."""
    counts = (envelopes.select(epoch_date(_ts()).alias("day"), extract_uri(_line()).alias("uri"))
              .where(is_parseable(_line()) & (F.col("uri") != ""))
              .groupBy("day", "uri").agg(F.count(F.lit(1)).alias("n")))
    top = top_k_per_group(counts, ["day"], [F.col("n").desc(), F.col("uri").asc()], k)
    return top.select("day", F.col("rank").cast("int"), "uri", "n")


def busiest_accounts_per_day(envelopes: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` accounts with most rows per UTC day, hot account included."""
    counts = (envelopes.select(epoch_date(_ts()).alias("day"), account_from_text(_line()).alias("account"))
              .where(F.col("account").isNotNull() & (F.col("account") != ""))
              .groupBy("day", "account").agg(F.count(F.lit(1)).alias("n")))
    top = top_k_per_group(counts, ["day"], [F.col("n").desc(), F.col("account").asc()], k)
    return top.select("day", F.col("rank").cast("int"), "account", "n")


def newest_lines(envelopes: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` newest rows of each host: ts descending, then lid, then file."""
    rows = envelopes.select(F.col("_source._host").alias("host"), _ts().alias("ts"),
                            F.col("_source._lid").alias("lid"), _line().alias("line"), "source_file")
    order = [F.col("ts").desc_nulls_last(), F.col("lid").asc_nulls_last(),
             F.col("source_file").asc_nulls_last()]
    return top_k_per_group(rows, ["host"], order, k) \
        .select("host", F.col("rank").cast("int"), "ts", "lid", "line")


# ---- accounts -----------------------------------------------------------------

def request_rows(envelopes: DataFrame) -> DataFrame:
    """``account_id, ts, uri, ipremote`` of rows with a non-empty quoted account."""
    return (envelopes.select(extract_account_id(_line()).alias("account_id"), _ts().alias("ts"),
                             extract_uri(_line()).alias("uri"),
                             F.col("_source._ipremote").alias("ipremote"))
            .where(F.col("account_id") != ""))


def account_sessions(envelopes: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions of each account's requests separated by more than ``gap_ms`` idle."""
    rows = request_rows(envelopes).where(F.col("ts").isNotNull())
    out = sessions(rows, "account_id", "ts", gap_ms, value="uri")
    return out.select("account_id", "session_start", "session_end",
                      F.col("rows").alias("requests"), F.col("values").alias("uris"))


def account_activity_gaps(envelopes: DataFrame) -> DataFrame:
    """Per requesting account: its longest silence between consecutive
    requests (ms, with start and end time) and its request count."""
    rows = request_rows(envelopes).where(F.col("ts").isNotNull())
    return longest_gaps(rows, "account_id", "ts").withColumnRenamed("rows", "requests")


def account_pairs(envelopes: DataFrame) -> DataFrame:
    """Distinct (account, remote IP) edges of request rows."""
    return request_rows(envelopes).where(F.col("ipremote").isNotNull()) \
        .select("account_id", "ipremote").distinct()


# ---- sketches -----------------------------------------------------------------

# log2 of the HLL sketch's register count: relative standard error about 0.8%.
HLL_LG_K = 14


def distinct_estimate(col: str, lg_k: int = HLL_LG_K) -> F.Column:
    """Distinct-count estimate from a mergeable HLL sketch.

    The sketch keeps exact coupon lists while a group is small and switches
    to registers as it grows, so small groups stay exact and large ones cost
    a bounded few kilobytes per task however many rows they hold.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("bigint")


def approx_distinct_accounts_daily(envelopes: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct requesting accounts per UTC day."""
    return (request_rows(envelopes).where(F.col("ts").isNotNull())
            .select(epoch_date(F.col("ts")).alias("day"), "account_id")
            .groupBy("day").agg(distinct_estimate("account_id", lg_k).alias("accounts")))


def approx_distinct_remote_ips(envelopes: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct remote IPs per (host, UTC day)."""
    return (envelopes.where(_ts().isNotNull())
            .select(F.col("_source._host").alias("host"), epoch_date(_ts()).alias("day"),
                    F.col("_source._ipremote").alias("ip"))
            .groupBy("host", "day").agg(distinct_estimate("ip", lg_k).alias("ips")))


def approx_top_uris(envelopes: DataFrame, share: float = 0.01) -> DataFrame:
    """URIs holding at least ``share`` of all request rows with a URI.

    Counts are combined map-side per task, so each URI costs one row per task
    before the shuffle; the threshold is a scalar subquery over the same
    counts.  Counts are exact, which meets any error bound.
    """
    counts = (envelopes.select(extract_uri(_line()).alias("uri"))
              .where(is_parseable(_line()) & (F.col("uri") != ""))
              .groupBy("uri").agg(F.count(F.lit(1)).alias("est")))
    total = counts.agg(F.sum("est")).scalar()
    return counts.where(F.col("est") >= F.lit(share) * total)


def approx_amount_quantiles(envelopes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of webhook amounts per kind (rank error 1/accuracy)."""
    ev = webhook_events(envelopes).where(F.col("kind").isNotNull() & F.col("amount").isNotNull())
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return ev.groupBy("kind").agg(q.alias("q")).select(
        "kind", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


# ---- runners over a folder holding log_records.parquet ----------------------------

def run_flatten_envelope(spark, data_dir):
    return flat_view(envelopes_of(spark, data_dir))


def run_dedup_logs_by_lid(spark, data_dir):
    return dedup_by_lid(envelopes_of(spark, data_dir))


def run_sample_logs_by_logtype(spark, data_dir):
    return sample_by_logtype(envelopes_of(spark, data_dir), 0.01, seed=7)


def run_daily_log_counts(spark, data_dir):
    return daily_log_counts(envelopes_of(spark, data_dir))


def run_error_rate_by_app_hour(spark, data_dir):
    return error_rate_by_app_hour(envelopes_of(spark, data_dir))


def run_host_hourly_volume(spark, data_dir):
    return host_hourly_volume(envelopes_of(spark, data_dir))


def run_volume_spikes_by_host(spark, data_dir):
    return volume_spikes_by_host(envelopes_of(spark, data_dir))


def run_log_tag_counts(spark, data_dir):
    return log_tag_counts(envelopes_of(spark, data_dir))


def run_late_records_report(spark, data_dir):
    return late_records_report(envelopes_of(spark, data_dir))


def run_unparseable_lines_report(spark, data_dir):
    return unparseable_lines_report(envelopes_of(spark, data_dir))


def run_request_id_reuse(spark, data_dir):
    return request_id_reuse(envelopes_of(spark, data_dir))


def run_top_uris_per_day(spark, data_dir):
    return top_uris_per_day(envelopes_of(spark, data_dir), 10)


def run_busiest_accounts_per_day(spark, data_dir):
    return busiest_accounts_per_day(envelopes_of(spark, data_dir), 5)


def run_newest_lines(spark, data_dir):
    return newest_lines(envelopes_of(spark, data_dir), 5)


def run_account_sessions(spark, data_dir):
    return account_sessions(envelopes_of(spark, data_dir))


def run_approx_distinct_accounts_daily(spark, data_dir):
    return approx_distinct_accounts_daily(envelopes_of(spark, data_dir))


def run_approx_distinct_remote_ips(spark, data_dir):
    return approx_distinct_remote_ips(envelopes_of(spark, data_dir))


def run_approx_top_uris(spark, data_dir):
    return approx_top_uris(envelopes_of(spark, data_dir))


def run_approx_amount_quantiles(spark, data_dir):
    return approx_amount_quantiles(envelopes_of(spark, data_dir))


def run_webhook_events(spark, data_dir):
    return webhook_events(envelopes_of(spark, data_dir))


def run_webhook_net_flow_daily(spark, data_dir):
    return net_flow_daily(webhook_events(envelopes_of(spark, data_dir)))


def run_lines_in_range(spark, data_dir):
    return req.lines_in_range(flatten_envelope(envelopes_of(spark, data_dir)),
                              "2024-03-01", "2024-03-07")


def run_account_lookup(spark, data_dir):
    return req.account_lookup(flatten_envelope(envelopes_of(spark, data_dir)), "7000007")


def run_account_breakdown(spark, data_dir):
    return req.account_breakdown(flatten_envelope(envelopes_of(spark, data_dir)), "app")


def run_account_breakdown_json(spark, data_dir):
    return req.account_breakdown_json(flatten_envelope(envelopes_of(spark, data_dir)), "app")


def run_account_activity_gaps(spark, data_dir):
    return account_activity_gaps(envelopes_of(spark, data_dir))
