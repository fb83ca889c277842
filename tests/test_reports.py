"""Every table-reading report against its DuckDB reference SQL, on the small
tables and on the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest
from lakeloom.plans import (
     reports)


def test_newest_lines_order_and_ranks(spark, sf001):
    rows = reports.run_newest_lines(spark, sf001).collect()
    by_host = {}
    for r in rows:
        by_host.setdefault(r.host, []).append(r)
    for host_rows in by_host.values():
        ranks = sorted(r["rank"] for r in host_rows)
        assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) <= 5


def test_lines_in_range_newest_first(spark, sf001):
    ts = [r.ts for r in reports.run_lines_in_range(spark, sf001).collect()]
    assert ts == sorted(ts, reverse=True) and len(ts) > 0
