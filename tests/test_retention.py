"""Purge, compaction, typed-sample load and the connected components."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from lakeloom.operators.components import connected_components


def test_components_against_union_find(spark):
    edges = [("a", 1), ("b", 1), ("b", 2), ("c", 2), ("d", 3), ("e", 4), ("e", 4),
             ("f", 5), ("g", 5), ("g", 6), ("h", 6), ("a", 7)]
    df = spark.createDataFrame(edges, "acct string, ip int")
    got = {r.acct: (r.component, r.size) for r in connected_components(df, "acct", "ip").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for a, ip in edges:
        ra, rb = find(("a", a)), find(("i", ip))
        if ra != rb:
            parent[ra] = rb
    groups = {}
    for a, _ in edges:
        groups.setdefault(find(("a", a)), set()).add(a)
    want = {a: (min(g), len(g)) for g in groups.values() for a in g}
    assert got == want


def test_sql_over_binds_frames_without_views(spark, sf001):
    from lakeloom.sources.tables import sql_over
    df = spark.read.parquet(f"{sf001}/typed_sample.parquet")
    out = sql_over(spark, "SELECT c1, count(*) AS n FROM {t} GROUP BY c1", t=df)
    assert sum(r.n for r in out.collect()) == df.count()
    assert "t" not in [v.name for v in spark.catalog.listTables()]


def test_one_busy_account_sends_few_rows_to_its_window(spark):
    from lakeloom.operators.sessions import piece_summaries, piece_values, sessions
    minute = 60_000
    # 6000 requests in three hours, nearly all to different URIs, with one break of 40 minutes
    times = [t + (40 * minute if t > 90 * minute else 0) for t in range(0, 180 * minute, 1800)]
    rows = [("busy", t, f"/item/{i // 2 * 2 if i < 10 else i}") for i, t in enumerate(times)]
    df = spark.createDataFrame([*rows, (None, 5, "/x"), ("busy", None, "/x")], "acct string, ts long, uri string")
    got = sorted(tuple(r) for r in sessions(df, "acct", "ts", 30 * minute, value="uri").collect())
    first = [r for r in rows if r[1] <= 90 * minute]
    assert got == [("busy", 0, 90 * minute, len(first), len(first) - 5),
                   ("busy", 130 * minute + 1800, times[-1], len(rows) - len(first), len(rows) - len(first))]
    summaries = piece_summaries(piece_values(df, "acct", "ts", 30 * minute, "uri"))
    assert summaries.count() <= 5


def test_sessions_against_brute_force(spark):
    import random
    from lakeloom.operators.sessions import sessions
    rnd = random.Random(5)
    rows = []
    for acct in ["a", "b", "hot"]:
        t = 0
        for _ in range(300 if acct == "hot" else 40):
            t += rnd.choice([1, 1000, 1_800_000, 1_800_001, 3_600_000, 7_300_000, 60_000])
            rows.append((acct, t, rnd.choice(["", "/x", "/y", None])))
    rows.append(("a", rows[0][1], "/z"))
    df = spark.createDataFrame(rows, "acct string, ts long, uri string")
    got = sorted(tuple(r) for r in sessions(df, "acct", "ts", 1_800_000, value="uri").collect())
    flat = []
    for acct in sorted({r[0] for r in rows}):
        pts = sorted(((r[1], r[2]) for r in rows if r[0] == acct), key=lambda p: p[0])
        cur = [pts[0]]
        for p in pts[1:]:
            if p[0] - cur[-1][0] > 1_800_000:
                flat.append((acct, cur))
                cur = []
            cur.append(p)
        flat.append((acct, cur))
    expect = sorted((a, s[0][0], s[-1][0], len(s), len({u for _, u in s if u})) for a, s in flat)
    assert got == expect


def test_account_components_against_union_find(spark, sf001):
    from lakeloom.plans import reports
    pairs = reports.account_pairs(spark.read.parquet(f"{sf001}/log_records.parquet"))
    edges = [(r.account_id, r.ipremote) for r in pairs.collect()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, ip in edges:
        ra, rb = find(("a", a)), find(("i", ip))
        if ra != rb:
            parent[ra] = rb
    groups = {}
    for a, _ in edges:
        groups.setdefault(find(("a", a)), set()).add(a)
    want = {a: (min(g), len(g)) for g in groups.values() for a in g}
    got = {r.account_id: (r.component, r.size)
           for r in connected_components(pairs, "account_id", "ipremote").collect()}
    assert got == want and len(got) > 10


def test_longest_gaps_against_brute_force(spark):
    import random
    from lakeloom.operators.sessions import longest_gaps
    rnd = random.Random(9)
    rows = []
    for acct in ["a", "b", "hot", "single"]:
        t = rnd.randrange(0, 10_000_000)
        for _ in range(1 if acct == "single" else (400 if acct == "hot" else 30)):
            t += rnd.choice([0, 5, 1000, 3_599_999, 3_600_000, 7_200_001, 60_000])
            rows.append((acct, t))
    df = spark.createDataFrame(rows, "acct string, ts long")
    got = {r.acct: (r.gap, r.gap_start, r.gap_end, r.rows)
           for r in longest_gaps(df, "acct", "ts").collect()}
    want = {}
    for acct in {r[0] for r in rows}:
        ts = sorted(t for a, t in rows if a == acct)
        best = None
        for prev, cur in zip(ts, ts[1:]):
            if best is None or cur - prev > best[0]:
                best = (cur - prev, prev, cur)
        want[acct] = (*(best or (None, None, None)), len(ts))
    assert got == want
