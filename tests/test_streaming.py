"""Streaming jobs across restarts, over small made-up landing folders."""

from __future__ import annotations

import gzip
import json
import os
import time
from lakeloom.streaming.sinks import read_upserted

HOUR = 3_600_000
T0 = 1706745600000


def rec(ts, lid, line, level=None, app="a"):
    return {"_source": {"_host": "h", "_logtype": "t", "_line": line, "_ts": ts, "_app": app,
                        "_lid": lid, "level": level, "_ipremote": "r"}}


def land(src, rel, records, stamp):
    path = os.path.join(src, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt") as f:
        f.write("".join(json.dumps(r) + "\n" for r in records))
    os.utime(path, (stamp, stamp))


def req(acct, uri="/u"):
    return f'10:00:00.000 request_id=x %{{"account_id" => "{acct}"}} [{{"URI", "{uri}"}}]'


def test_snapshot_keeps_state_and_later_batches(spark, tmp):
    from lakeloom.streaming.sinks import snapshot_upserted, upsert_log
    path = "file:" + tmp + "/log"
    write = upsert_log(path)
    write(spark.createDataFrame([("a", 1), ("b", 1)], "k string, n long"), 0)
    write(spark.createDataFrame([("a", 2)], "k string, n long"), 1)
    assert snapshot_upserted(spark, path, ["k"], ["k", "n"]) == 1
    write(spark.createDataFrame([("b", 5), ("c", 1)], "k string, n long"), 2)
    got = sorted(tuple(r) for r in read_upserted(spark, path, ["k"], ["k", "n"]).collect())
    assert got == [("a", 2), ("b", 5), ("c", 1)]
    assert snapshot_upserted(spark, path, ["k"], ["k", "n"]) == 2
    again = sorted(tuple(r) for r in read_upserted(spark, path, ["k"], ["k", "n"]).collect())
    assert again == got
