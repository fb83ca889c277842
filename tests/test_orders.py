"""Order versions and return cohorts; all orders are made up."""

from __future__ import annotations

import datetime

from lakeloom.plans import orders, orders_sql
from lakeloom.schemas import ORDER_FILE_COLUMNS
from tests.helpers import assert_same


def raw(spark, *rows):
    """Order rows of ``file date, order id, flex, estado``, in file order."""
    blank = dict.fromkeys(ORDER_FILE_COLUMNS)
    return spark.createDataFrame(
        [(f"s3a://x/orders_{d}.csv", (0, i), *(blank | {"orderId": k, "flex": q, "estado": e}).values()) for i, (d, k, q, e) in enumerate(rows)],
        "source_file string, pos struct<block: bigint, row: bigint>, " + ", ".join(f"{c} string" for c in ORDER_FILE_COLUMNS))


def day(text):
    return datetime.datetime.strptime(text, "%Y%m%d").date() if text else None


def test_versions_follow_changes(spark, tmp):
    rows = raw(spark, ("20240105", "1", "5", "SP"), ("20240105", "1", "6", "SP"), ("20240112", "1", " 06 ", "SP"),
               ("20240119", " 1", "7x", "SP"), ("20240126", "1", "6", "SP"), ("20240230", "1", "9", "RJ"), ("20240105", "2", "", None),
               ("20240202", "2", "99999999999", None), ("latest", "3", "1", "SP"), ("20240105", " ", "1", "SP"))
    result = orders.write_order_history(rows, "file:" + tmp + "/history")
    got = sorted((r.orderId.strip(), r.version, r.valid_from, r.valid_to, r.flex) for r in result.table.collect())
    assert got == [("1", 1, day("20240105"), day("20240119"), 6), ("1", 2, day("20240119"), day("20240126"), None),
                   ("1", 3, day("20240126"), None, 6), ("2", 1, day("20240105"), None, None)]
    assert sorted(r.path[-12:-4] for r in result.rejected.collect()) == ["20240230", "s_latest"]
    assert result.metrics == {"bad_flex": 2, "bad_food": 0, "bad_life": 0, "bad_go": 0}
    again = orders.order_versions(rows.unionByName(rows))
    assert sorted(map(str, again.collect())) == sorted(map(str, result.table.collect()))


def test_versions_equal_the_reference_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(orders.order_versions(spark.read.parquet(f"{folder}/card_orders.parquet")), orders_sql.ORDER_VERSIONS, folder)


def test_early_and_repeated_returns(spark):
    back = spark.createDataFrame(
        [("20240104", "1"), ("20240112", "1"), ("05/01/2024", "2"), ("20240126", "2"), ("20240301", "9"), ("x", "3"), (None, None)],
        "_c0 string, _c1 string")
    made = raw(spark, ("20240105", "1", "5", "SP"), ("20240112", "1", "6", "SP"), ("20240105", "2", "5", "SP"), ("20240119", "3", "", ""))
    got = sorted(map(tuple, orders.return_cohorts(made, back).collect()))
    assert got == [("202401", 0, 3, 1, 1, 1 / 3), ("202401", 1, 3, 1, 2, 2 / 3)]
