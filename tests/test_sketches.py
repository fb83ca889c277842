"""Approximate reports within their error bounds, sampling and learned labels."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from lakeloom.plans import classify, reports
from tests.helpers import duck

ACCOUNT = """regexp_extract(_source._line, 'account_id" => "([^"]*)"', 1)"""
URI = """regexp_extract(_source._line, '\\{"URI", "([^"]*)"', 1)"""


def test_approx_distinct_accounts_within_5_percent(spark, sf01):
    got = {r.day: r.accounts for r in reports.run_approx_distinct_accounts_daily(spark, sf01).collect()}
    exact = dict(duck(sf01).sql(f"""SELECT CAST(epoch_ms(_source._ts) AS DATE), count(DISTINCT a)
        FROM (SELECT *, {ACCOUNT} AS a FROM log_records) WHERE a <> '' AND _source._ts IS NOT NULL
        GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_distinct_ips_within_5_percent(spark, sf01):
    got = {(r.host, r.day): r.ips for r in reports.run_approx_distinct_remote_ips(spark, sf01).collect()}
    exact = {(h, d): n for h, d, n in duck(sf01).sql("""SELECT _source._host,
        CAST(epoch_ms(_source._ts) AS DATE), count(DISTINCT _source._ipremote) FROM log_records
        WHERE _source._ts IS NOT NULL GROUP BY 1, 2""").fetchall()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_heavy_hitter_uris(spark, sf01):
    got = {r.uri: r.est for r in reports.run_approx_top_uris(spark, sf01).collect()}
    rows = duck(sf01).sql(f"""SELECT u, count(*) FROM (SELECT {URI} AS u FROM log_records
        WHERE length(_source._line) >= 12) WHERE u <> '' GROUP BY 1""").fetchall()
    n = sum(c for _, c in rows)
    true = dict(rows)
    assert all(u in got for u, c in rows if c >= 0.01 * n)
    assert all(true[u] >= 0.005 * n and abs(got[u] - true[u]) <= 0.001 * n for u in got)


def test_amount_quantiles_rank_error(spark, sf01):
    got = {r.kind: r for r in reports.run_approx_amount_quantiles(spark, sf01).collect()}
    amounts = {}
    for r in reports.run_webhook_events(spark, sf01).where(
            F.col("kind").isNotNull() & F.col("amount").isNotNull()).collect():
        amounts.setdefault(r.kind, []).append(float(r.amount))
    assert set(got) == set(amounts)
    for kind, vals in amounts.items():
        vals.sort()
        n = len(vals)
        for q, v in ((0.5, got[kind].p50), (0.9, got[kind].p90), (0.99, got[kind].p99)):
            lo = vals[max(0, math.ceil((q - 0.01) * n) - 1)]
            hi = vals[min(n - 1, math.ceil((q + 0.01) * n) - 1)]
            assert lo <= v <= hi, (kind, q, lo, v, hi)


def test_stratified_sample_bounds_and_repeatable(spark, sf01):
    env = spark.read.parquet(f"{sf01}/log_records.parquet")
    a = reports.sample_by_logtype(env, 0.2, seed=3)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    b = reports.sample_by_logtype(spark.read.parquet(f"{sf01}/log_records.parquet"), 0.2, seed=3).cache()
    b.count()
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    kept = {r.logtype: r["count"] for r in a.groupBy("logtype").count().collect()}
    for r in env.groupBy(F.col("_source._logtype").alias("t")).count().collect():
        mean = 0.2 * r["count"]
        assert abs(kept.get(r.t, 0) - mean) <= 4 * math.sqrt(mean) + 1


def test_error_classifier_held_out_quality(spark, sf01):
    res = classify.error_line_classifier(spark.read.parquet(f"{sf01}/log_records.parquet"))
    assert res.quality["precision"] >= 0.95 and res.quality["recall"] >= 0.95
    rows = res.rows
    assert rows.count() == spark.read.parquet(f"{sf01}/log_records.parquet") \
        .where("_source._lid IS NOT NULL").count()
    assert rows.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_logtype_fill_fills_every_null(spark, sf001):
    res = classify.logtype_fill(spark.read.parquet(f"{sf001}/log_records.parquet"))
    out = res.rows
    assert out.where(F.col("logtype").isNull()).count() == 0
    assert out.count() == spark.read.parquet(f"{sf001}/log_records.parquet").count()


def test_sample_with_per_type_fractions(spark, sf01):
    env = spark.read.parquet(f"{sf01}/log_records.parquet")
    out = reports.sample_by_logtype(env, {"k8s": 1.0, None: 1.0, "nginx": 0.5}, seed=11)
    kept = {r.logtype: r["count"] for r in out.groupBy("logtype").count().collect()}
    total = {r.t: r["count"] for r in
             env.groupBy(F.col("_source._logtype").alias("t")).count().collect()}
    assert kept["k8s"] == total["k8s"] and kept[None] == total[None]
    assert "customapp" not in kept and "syslog" not in kept
    assert abs(kept["nginx"] - 0.5 * total["nginx"]) <= 4 * math.sqrt(0.5 * total["nginx"]) + 1
