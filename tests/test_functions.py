"""Column expressions: request fields, UTC time text, amounts, file dates."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from lakeloom.functions import (
    epoch_datetime, epoch_day, request_fields, webhook_fields)
from lakeloom.plans.feeds import order_file_date

# (input line, request_id, datetime, account_id, uri, line token)
REQUEST_CASES = [
    ('10:00:00.123 request_id=a1 line=7 "account_id" => "42" {"URI", "/v1/x"}',
     "a1", "10:00:00.123", "42", "/v1/x", "line=7"),
    ("10:00:00.123", "", "10:00:00.123", "", "", "0"),
    ("10:00:00.123 request_id=a request_id=b", "a", "10:00:00.123", "", "", "0"),
    ("10:00:00.123 request_id=request_id=a", "a", "10:00:00.123", "", "", "0"),
    ("10:00:00.123 deadline=5 line=9", "", "10:00:00.123", "", "", "line=5"),
    ('10:00:00.123 "account_id" => 42', "", "10:00:00.123", "", "", "0"),
    ("10:00:00.12", "ERRO", "", "", "", ""),
    (None, "ERRO", "", "", "", ""),
    ("10:00:00.123 request_id=x\ty line=3\rz", "x", "10:00:00.123", "", "", "line=3"),
    ('10:00:00.123 %{"account_id" => ""} account_id" => "9"', "", "10:00:00.123", "", "", "0"),
]


def test_request_fields(spark):
    df = spark.createDataFrame([(c[0],) for c in REQUEST_CASES], "line string")
    got = [tuple(r) for r in df.select(*request_fields(F.col("line"))).collect()]
    assert got == [c[1:] for c in REQUEST_CASES]


def test_epoch_text_is_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([(1706745600123,), (0,), (None,), (-1,)], "ts long")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        rows = df.select(epoch_datetime("ts"), epoch_day("ts")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [tuple(r) for r in rows] == [
        ("2024-02-01 00:00:00.1230", "2024-02-01"),
        ("1970-01-01 00:00:00.0000", "1970-01-01"),
        (None, None),
        ("1969-12-31 23:59:59.9990", "1969-12-31")]


def test_webhook_fields(spark):
    body = ('12:00:00.000 x body:%{\n  "account" => 7000007,\n  "amount" => 10.5,\n'
            '  "direction" => "Credit",\n  "event_ref" => 5000000001,\n  "kind" => "Fee"\n}')
    df = spark.createDataFrame([(body,), ("12:00:00.000 plain",), (None,)], "l string")
    f = webhook_fields(F.col("l"))
    got = [tuple(r) for r in df.select(f["event_ref"], f["account"], f["amount"],
                                       f["direction"], f["kind"]).collect()]
    assert got[0] == (5000000001, "7000007", Decimal("10.50"), "Credit", "Fee")
    assert got[1] == (None,) * 5 and got[2] == (None,) * 5


def test_order_file_date(spark):
    names = ["s3a://b/orders/2023/orders_20240105.csv", "s3a://b/x/orders 20231229.csv",
             "s3a://b/9/orders_latest.csv", "s3a://b/o/orders_v2_20240119.csv",
             "s3a://b/o/a%2020240101.csv"]
    df = spark.createDataFrame([(n,) for n in names], "p string")
    got = [r[0] for r in df.select(order_file_date(F.col("p"))).collect()]
    assert got == ["20240105", "20231229", None, "20240119", "20240101"]


def test_cast_column_keeps_place_and_nulls_what_does_not_fit(spark):
    from lakeloom.operators.filters import cast_column
    df = spark.createDataFrame([("7", "a"), ("x", "b"), (None, "c")], "n string, other string")
    out = cast_column(df, "n", "int")
    assert out.dtypes == [("n", "int"), ("other", "string")]
    assert [r.n for r in out.orderBy("other").collect()] == [7, None, None]
