"""Feed loads and merges over small CSV folders the tests write themselves.

Company names, tax numbers and amounts below are made up for the tests.
"""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from lakeloom.plans import feeds
from lakeloom.schemas import ORDER_COLUMNS, STATEMENT_COLUMNS

HEADER = "orderId;companyId;empresa;cnpj;flex;food;life;go;endereco;bairro;cep;cidade;estado;destinatario"


def put(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


@pytest.fixture()
def orders(tmp):
    d = os.path.join(tmp, "orders")
    put(d, "orders_20240105.csv", HEADER + "\n"
        '1;100001;ACME;11.222.333/0001-81;1;2;;4;"Rua A; 10, ""fundos""";B;01000-000;C;sp;Ana\n'
        "2;100001;ACME;11222333000181;0;0;0;0;R;B;01000000;C;SP;\n")
    # Reordered, upper-cased header with an extra column.
    cols = HEADER.upper().split(";")
    put(d, "orders 20240112.csv", ";".join(["EXTRA"] + cols[::-1]) + "\n"
        + ";".join(["x"] + ["Bob", "RJ", "C", "0100", "B", "R", "9", "9", "9", "9", "123",
                            "ACME", "100001", "1"]) + "\n")
    put(d, "orders_latest.csv", HEADER + "\n3;1;N;1;1;1;1;1;R;B;1;C;SP;D\n")
    # A spreadsheet export starting with a byte-order mark.
    put(d, "orders_20240202.csv", "\ufeff" + HEADER + "\n6;1;N;1;1;1;1;1;R;B;1;C;SP;D\n")
    put(d, "orders_20240119.cvs", HEADER + "\n4;1;N;1;1;1;1;1;R;B;1;C;SP;D\n")
    put(d, "orders_20240126.csv", "orderId;companyId\n5;1\n")
    return "file:" + d


def test_load_card_orders(spark, orders, tmp):
    res = feeds.load_card_orders(spark, orders, "file:" + tmp + "/table")
    rows = {(r.orderId, r.date): r for r in res.table.collect()}
    assert sorted(rows) == [("1", "20240105"), ("1", "20240112"), ("2", "20240105"),
                            ("6", "20240202")]
    assert res.table.columns == ORDER_COLUMNS
    assert rows[("1", "20240112")].destinatario == "Bob"
    assert rows[("1", "20240112")].estado == "RJ" and rows[("1", "20240112")].cnpj == "123"
    assert rows[("2", "20240105")].destinatario is None
    first = [r for r in res.table.collect() if r.date == "20240105" and r.orderId == "1"][0]
    assert first.endereco == 'Rua A; 10, "fundos"' and first.life is None
    rejected = {os.path.basename(r.path): r.reason for r in res.rejected.collect()}
    assert set(rejected) == {"orders_latest.csv", "orders_20240126.csv"}


def test_reset_keeps_schema(spark, orders, tmp):
    dest = "file:" + tmp + "/table"
    feeds.load_card_orders(spark, orders, dest)
    empty = feeds.reset_card_orders(spark, dest)
    assert empty.count() == 0 and empty.columns == ORDER_COLUMNS
    assert spark.read.parquet(dest).columns == ORDER_COLUMNS


def test_load_returns_single_file_folder(spark, tmp):
    d = os.path.join(tmp, "returns")
    put(d, "returns_20240105.csv", "20240105,1,100001,ACME,0100001,devolvido,TR1\n"
        ",,,,,,\n20240105,1,100001,ACME,0100001,devolvido,TR1\n")
    out = feeds.load_order_returns(spark, "file:" + d, "file:" + tmp + "/rt")
    rows = out.collect()
    assert len(rows) == 3 and sum(all(v is None for v in r) for r in rows) == 1


STATEMENT_HEADER = ";".join(STATEMENT_COLUMNS)


def test_load_statement(spark, tmp):
    d = os.path.join(tmp, "st")
    put(d, "extrato_cc01_202401.csv", STATEMENT_HEADER + "\n"
        "CC01;20240101;01/01/2024;7;51;COMPRA;Compra;m;0,00;1.234,56;-1.234,56;1.234,56\n"
        "CC01;20240102;02/01/2024;;52;COMPRA;Compra;m;1;1;0;1\n"
        "CC01;20240102;02/01/2024;total geral;53;TARIFA;x;m;n/d;;2.5;7\n"
        "CC01;;;Total Geral;;;;;1,00;1.234,56;;\n")
    put(d, "extrato_short.csv", "Centro_Custo;Id_Conta\nCC02;9\n")
    res = feeds.load_account_statement(spark, "file:" + d, "file:" + tmp + "/t")
    assert [os.path.basename(r.path) for r in res.rejected.collect()] == ["extrato_short.csv"]
    rows = sorted(res.table.collect(), key=lambda r: r.Cod_Transacao)
    assert [r.Cod_Transacao for r in rows] == ["51", "53"]
    assert rows[0].ValorDebito == Decimal("1234.56") and rows[0].ValorSaldo == Decimal("-1234.56")
    assert rows[1].ValorCredito is None and rows[1].ValorDebito is None
    assert res.metrics["bad_ValorCredito"] == 1 and res.metrics["bad_ValorDebito"] == 0


def test_wide_files_line_breaks_and_odd_names(spark, tmp):
    d = os.path.join(tmp, "orders")
    wide = ";".join([f"x{i}" for i in range(70)] + HEADER.split(";"))
    put(d, "wide [1] 20240105.csv", wide + "\n" + ";" * 70 + '7;1;N;1;1;1;1;1;"Rua A\nfundos";B;1;C;SP;D\n')
    put(d, "100%_20240106.csv", HEADER + "\n8;1;N;1;1;1;1;1;R;B;1;C;SP;D\n")
    rows = {r.orderId: r for r in feeds.load_card_orders(spark, "file:" + d, "file:" + tmp + "/t").table.collect()}
    assert set(rows) == {"7", "8"}
    assert rows["7"].endereco == "Rua A\nfundos" and rows["8"].date == "20240106"


def test_empty_sources_leave_tables_alone(spark, orders, tmp):
    from lakeloom.plans.ingest import ingest_partitioned
    empty, dest = "file:" + tmp + "/none", "file:" + tmp + "/t"
    before = feeds.load_card_orders(spark, orders, dest).table.count()
    assert feeds.load_card_orders(spark, empty, dest).table.count() == before > 0
    put(tmp + "/bad", "orders_20240105.csv", "a;b\n1;2\n")
    assert feeds.load_card_orders(spark, "file:" + tmp + "/bad", dest).table.count() == before
    assert [r.reason for r in spark.read.parquet(dest + "_rejected").collect()] == ["header does not name every column"]
    for load in (feeds.load_order_returns, lambda *a: feeds.load_account_statement(*a).table, ingest_partitioned):
        assert load(spark, empty, "file:" + tmp + "/new").count() == 0
        assert not os.path.exists(tmp + "/new")
