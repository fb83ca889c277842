"""Log loads over small landing folders the tests write themselves.

The envelopes below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os

import pytest

from lakeloom.plans import ingest

CLOCK = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def env(ts, line, lid, logtype="app", **extra):
    src = {"_host": "h1", "_logtype": logtype, "_mac": "m", "_tag": ["t"], "_file": "/f",
           "_line": line, "_ts": ts, "_app": "a", "_ip": "1.1.1.1", "_ipremote": "2.2.2.2",
           "level": None, "_lid": lid}
    src.update(extra)
    return {"_source": src}


def write(root, rel, records, gz=True, raw_lines=()):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    text = "".join(json.dumps(r) + "\n" for r in records) + "".join(l + "\n" for l in raw_lines)
    opener = gzip.open if gz else open
    with opener(path, "wt") as f:
        f.write(text)
    return "file:" + path


@pytest.fixture()
def landing(tmp):
    root = os.path.join(tmp, "logs")
    feb1 = 1706745600000
    write(root, "2024/02/logs.2024-02-01.json.gz", [
        env(feb1 + 1000, "10:00:00.000 request_id=r1 line=1", "1"),
        env(feb1 + 1000, "10:00:00.000 request_id=r1 line=1", "1"),
        env(None, None, None, logtype=None)])
    write(root, "2024/02/logs.2024-02-02.json", [
        env(feb1 + 86400000, 'x "account_id" => "7"', "2", logtype="App")], gz=False,
        raw_lines=["{not json"])
    write(root, "2024/10/logs 2024-10-01.json.gz", [env(feb1 - 86400000, "late row", "3")])
    write(root, "2024/01/logs.2024-01-05.json.gz", [env(feb1 - 5 * 86400000, "jan", "4")])
    # An unfinished upload and a marker are not log files.
    write(root, "2024/01/logs.2024-01-06.json.gz.tmp", [env(feb1, "partial", "5")])
    write(root, "2024/01/_SUCCESS", [], gz=False)
    return "file:" + root + "/"


def test_partitioned_load_by_date(spark, landing, tmp):
    out = ingest.ingest_partitioned(spark, landing, "file:" + tmp + "/by_date", by="date")
    rows = out.collect()
    assert len(rows) == 7
    dates = sorted((r.date or "") for r in rows)
    assert dates.count("2024-02-01") == 2 and dates.count("") == 2
    late = [r for r in rows if r.line == "late row"][0]
    assert late.date == "2024-01-31"
    assert late.datetime == "2024-01-31 00:00:00.0000"
    folders = set(os.listdir(tmp + "/by_date"))
    assert "date=__HIVE_DEFAULT_PARTITION__" in folders and "date=2024-01-31" in folders


def test_partitioned_load_by_logtype_keeps_case(spark, landing, tmp):
    out = ingest.ingest_partitioned(spark, landing, "file:" + tmp + "/by_type", by="logtype")
    types = sorted((r.logtype or "~null") for r in out.collect())
    assert "App" in types and "app" in types and "~null" in types


def test_incremental_load_is_idempotent(spark, landing, tmp):
    dest, ledger = "file:" + tmp + "/flat", "file:" + tmp + "/ledger"
    first = ingest.ingest_incremental(spark, landing, dest, ledger, "bucket", CLOCK)
    assert first.count() == 7
    again = ingest.ingest_incremental(spark, landing, dest, ledger, "bucket", CLOCK)
    assert again.count() == 0
    assert ingest.read_loaded(spark, dest).count() == 7
    led = spark.read.parquet(ledger).collect()
    assert len(led) == 4 and {r.appName for r in led} == {"bucket"}
    assert {r.dateTime for r in led} == {"2024-04-01T00:00:00.000Z"}
    assert any(" " in r.fileSourceName for r in led)


def test_replay_after_stop_before_ledger_adds_nothing(spark, landing, tmp):
    dest = "file:" + tmp + "/flat"
    ingest.ingest_incremental(spark, landing, dest, "file:" + tmp + "/ledger1", "b", CLOCK)
    # The second ledger is empty, as if the first run stopped before recording.
    ingest.ingest_incremental(spark, landing, dest, "file:" + tmp + "/ledger2", "b", CLOCK)
    assert ingest.read_loaded(spark, dest).count() == 7


def test_month_load_takes_the_whole_folder_only(spark, landing, tmp):
    dest, ledger = "file:" + tmp + "/flat", "file:" + tmp + "/ledger"
    jan = ingest.ingest_month(spark, landing, 2024, 1, dest, ledger, "b", CLOCK)
    assert [r.line for r in jan.collect()] == ["jan"]
    with pytest.raises(ValueError):
        ingest.ingest_month(spark, landing, 2024, 13, dest, ledger, "b", CLOCK)
    with pytest.raises(ValueError):
        ingest.ingest_month(spark, landing, "24", 1, dest, ledger, "b", CLOCK)


def test_backfill_of_a_year_equals_union_of_months(spark, landing, tmp):
    dest, ledger = "file:" + tmp + "/flat", "file:" + tmp + "/ledger"
    months = sum(ingest.ingest_month(spark, landing, 2024, m, dest, ledger, "b", CLOCK).count()
                 for m in (10, 2, 1))
    d2, l2 = "file:" + tmp + "/flat2", "file:" + tmp + "/ledger2"
    year = ingest.ingest_backfill(spark, landing, d2, l2, "b", 2024, CLOCK).count()
    assert months == year == 7


def test_missing_root_is_a_no_op(spark, tmp):
    out = ingest.ingest_incremental(spark, "file:" + tmp + "/nothing/", "file:" + tmp + "/f",
                                    "file:" + tmp + "/l", "b", CLOCK)
    assert out.count() == 0


def test_partitioned_load_writes_few_files_for_a_day(spark, tmp):
    days = [1706745600000 + i * 86_400_000 for i in range(3)]
    for i in range(6):
        write(tmp, f"logs/{i}.json", [env(ts, f"line {i}", None) for ts in days], gz=False)
    out = ingest.ingest_partitioned(spark, "file:" + tmp + "/logs", "file:" + tmp + "/by_date")
    assert sorted((r.ts, r.line) for r in out.collect()) == [(ts, f"line {i}") for ts in days for i in range(6)]
    assert len(out.inputFiles()) == 3


def test_corrupt_ledger_raises(spark, landing, tmp):
    ledger = tmp + "/ledger"
    os.makedirs(ledger + "/appName=b")
    with open(ledger + "/appName=b/part-0.parquet", "w") as f:
        f.write("this is not parquet")  # a deliberately corrupted ledger file
    with pytest.raises(Exception):
        ingest.ingest_incremental(spark, landing, "file:" + tmp + "/flat", "file:" + ledger,
                                  "b", CLOCK)


def test_file_manifest_lists_the_store(spark, tmp):
    from lakeloom.sources.files import file_manifest
    root = os.path.join(tmp, "land")
    for rel in ["a/x.json", "a/b/y.json.gz", "a/_SUCCESS", "a/.hidden", "z.csv"]:
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "w") as f:
            f.write("{}\n")
    got = sorted(r.path.rsplit("/land/", 1)[1] for r in file_manifest(spark, "file:" + root)
                 .collect())
    assert got == ["a/b/y.json.gz", "a/x.json", "z.csv"]
    assert file_manifest(spark, "file:" + tmp + "/missing").count() == 0


def test_load_returns_only_its_own_rows(spark, landing, tmp):
    out = ingest.ingest_incremental(spark, landing, "file:" + tmp + "/flat",
                                    "file:" + tmp + "/ledger", "b", CLOCK)
    assert out.count() == 7


def test_load_reads_back_only_the_folders_it_wrote(spark, landing, tmp):
    dest, ledger = "file:" + tmp + "/flat", "file:" + tmp + "/ledger"
    ingest.ingest_month(spark, landing, 2024, 2, dest, ledger, "bucket", CLOCK)
    out = ingest.ingest_month(spark, landing, 2024, 1, dest, ledger, "bucket", CLOCK)
    folders = {os.path.basename(os.path.dirname(f)) for f in out.inputFiles()}
    assert len(folders) == 1 and len([f for f in os.listdir(tmp + "/flat") if f.startswith("source_id=")]) == 3
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
