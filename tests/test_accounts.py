"""Accounts of log lines, last requests and nightly runs; all log lines are made up for the tests."""

from __future__ import annotations

import json
import os

import pytest

from lakeloom.operators.asof import last_before
from lakeloom.plans.accounts import with_accounts
from lakeloom.schemas import FLAT_DATED_SCHEMA


def flat(spark, lines):
    rows = [{"line": line, "date": date, "lid": str(i)} for i, (line, date) in enumerate(lines)]
    return spark.createDataFrame([tuple(r.get(c) for c in FLAT_DATED_SCHEMA.names) for r in rows], FLAT_DATED_SCHEMA)


LINES = [
    ('10:00:00.000 request_id=a line=1 %{"account_id" => "7"}', "2024-01-01"),
    ("10:00:00.001 request_id=a line=2 done", "2024-01-02"),
    ('10:00:00.000 request_id=b line=1 %{"account_id" => "7"}', None),
    ('10:00:00.000 request_id=b line=1 %{"account_id" => "8"}', None),
    ("10:00:00.001 request_id=b line=2 done", None),
    ('10:00:00.000 body:%{\n  "account" => 9,\n  "amount" => 1.00}', "2024-01-01"),
    ("10:00:00.001 request_id= line=2 done", "2024-01-01"),
    ("short", "2024-01-01"), (None, "2024-01-01"),
    ('10:00:00.001 request_id=a %{"account_id" => ""}', "2024-01-01"),
]
ACCOUNTS = ["7", "7", "7", "8", None, "9", None, None, None, "7"]


def test_accounts_come_from_the_line_or_its_request(spark):
    got = {int(r.lid): r.account for r in with_accounts(flat(spark, LINES)).collect()}
    assert [got[i] for i in range(len(LINES))] == ACCOUNTS
    assert with_accounts(flat(spark, [])).collect() == []


@pytest.mark.parametrize("bucket", [1, 10, 1000])
def test_last_before(spark, bucket):
    others = spark.createDataFrame([("a", 5, "y"), ("a", 5, "x"), ("a", 40, "z"), ("b", 1, "b"), (None, 1, "n"), ("a", None, "n")],
                                   "key string, ts long, value string")
    rows = [(1, "a", 4), (2, "a", 5), (3, "a", 39), (4, "a", 40), (5, "a", 999), (6, "b", 999), (7, "c", 9), (8, None, 9), (9, "a", None)]
    got = last_before(spark.createDataFrame(rows, "id int, key string, ts long"), others, "key", "ts", "value", bucket)
    assert {r.id: r.found and tuple(r.found) for r in got.collect()} == {
        1: None, 2: (5, "x"), 3: (5, "x"), 4: (40, "z"), 5: (40, "z"), 6: (1, "b"), 7: None, 8: None, 9: None}
    assert got.columns == ["id", "key", "ts", "found"]


def land(folder: str, name: str, *records: tuple[int | None, str]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as f:
        f.writelines(json.dumps({"_source": {"_ts": ts, "_line": line}}) + "\n" for ts, line in records)
