"""Business feeds: card orders, order returns and account statements.

Raw feed rows carry ``source_file`` and ``pos`` (their place in the file)
next to the text columns; they come from the CSV readers in
``sources.feeds`` or from a Parquet archive of the same rows.  Loads replace
their table in one overwrite; merges keep the latest version per key and are
idempotent because the ordering keys travel with the stored rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.functions.amounts import amount_is_bad, amount_is_empty, parse_amount
from lakeloom.functions.text import blank_to_null, decoded_name
from lakeloom.functions.webhooks_match import statement_event_ref
from lakeloom.operators.filters import drop_total_rows
from lakeloom.operators.webhooks import webhook_events
from lakeloom.schemas import (
    AMOUNT_COLUMNS, AMOUNT_TYPE, ORDER_COLUMNS, ORDER_FILE_COLUMNS, ORDER_SCHEMA, RETURN_COLUMNS,
    STATEMENT_COLUMNS, STATEMENT_TEXT_COLUMNS)
from lakeloom.sinks.store import Store
from lakeloom.sinks.writers import overwrite_parquet, truncate_table
from lakeloom.sources.feeds import read_csv_header, read_csv_positional
from lakeloom.sources.files import file_manifest
from lakeloom.sources.fs import exists
from lakeloom.sources.tables import read_table

# Marker of a statement file's grand-total row.
TOTAL_MARKER = "Total Geral"
STATEMENT_SCHEMA = T.StructType([
    T.StructField(c, AMOUNT_TYPE if c in AMOUNT_COLUMNS else T.StringType()) for c in STATEMENT_COLUMNS])
# Name suffix of order data files.
ORDER_SUFFIX = ".csv"


#: Files a load could not take.
REJECTED = "path string, reason string"


@dataclass
class LoadResult:
    """A load's written table and what it rejected or could not parse."""

    table: DataFrame
    rejected: DataFrame | None = None
    metrics: dict | None = None


def _with_pos(df: DataFrame) -> DataFrame:
    """Raw table rows without a ``pos``: number them in storage order."""
    if "pos" in df.columns:
        return df
    pos = F.struct(F.lit(0).cast("bigint").alias("block"),
                   F.col("_metadata.row_index").alias("row"))
    return df.select("*", pos.alias("pos"))


# ---- card orders --------------------------------------------------------------

def order_file_date(source_file: Column) -> Column:
    """Last run of digits in the URL-decoded file name; null when it has none."""
    return F.nullif(F.regexp_extract(decoded_name(source_file), r"(\d+)\D*$", 1), F.lit(""))


def dated_orders(raw: DataFrame) -> DataFrame:
    """Order rows of ``.csv`` files with their file date; files with no digit
    in their name are left out.  Text is kept verbatim, empty reads as null."""
    rows = _with_pos(raw).where(F.endswith("source_file", F.lit(ORDER_SUFFIX)))
    rows = rows.withColumn("date", order_file_date(F.col("source_file"))) \
        .where(F.col("date").isNotNull())
    return rows.select("source_file", "pos", "date",
                       *[blank_to_null(F.col(c)).alias(c) for c in ORDER_FILE_COLUMNS])


def rejected_order_files(files: DataFrame) -> DataFrame:
    """``.csv`` order files that cannot load: no digit in the name, or no header
    naming every order column.  ``files`` has ``path`` and ``has_header``."""
    csv = files.where(F.endswith("path", F.lit(ORDER_SUFFIX)))
    no_date = order_file_date(F.col("path")).isNull()
    reason = F.when(no_date, F.lit("no date in file name")) \
        .when(~F.col("has_header"), F.lit("header does not name every column"))
    return csv.select("path", reason.alias("reason")).where(F.col("reason").isNotNull())


def load_card_orders(spark: SparkSession, src: str, dest: str) -> LoadResult:
    """Replace the order table with every ``.csv`` order file under ``src``.

    File names and headers decide which files load: a file with no digit in
    its name, or without a header naming every order column, contributes no
    rows and is listed in ``rejected``, which is written to ``<dest>_rejected``
    before the table is touched.  All other rows are written in a single
    overwrite.  Without any file to load, the table stays as it is.
    """
    paths = sorted(r.path for r in file_manifest(spark, src).select("path").where(F.endswith("path", F.lit(ORDER_SUFFIX)))
                   .collect())
    if not paths:
        return LoadResult(_existing(spark, dest, ORDER_SCHEMA), spark.createDataFrame([], REJECTED))
    rows, headers = read_csv_header(spark, paths, ORDER_FILE_COLUMNS, sep=";")
    with_header = {r.source_file for r in headers.collect()}
    files = spark.createDataFrame([(p, p in with_header) for p in paths], "path string, has_header boolean")
    refused = rejected_order_files(files).collect()
    rejected = _report(spark, refused, dest)
    if len(refused) < len(paths):
        overwrite_parquet(dated_orders(rows).select(*ORDER_COLUMNS), dest)
    return LoadResult(_existing(spark, dest, ORDER_SCHEMA), rejected)


def _existing(spark: SparkSession, dest: str, schema: T.StructType) -> DataFrame:
    """The table at ``dest`` as it is; empty if there is none yet."""
    return spark.read.schema(schema).parquet(dest) if exists(spark, dest) else spark.createDataFrame([], schema)


def _report(spark: SparkSession, rejected: list, dest: str) -> DataFrame:
    """Writes the rejected files of a load, ``path`` and ``reason``, beside its table."""
    path = dest.rstrip("/") + "_rejected"
    overwrite_parquet(spark.createDataFrame(rejected, REJECTED).coalesce(1), path)
    return spark.read.schema(REJECTED).parquet(path)


def reset_card_orders(spark: SparkSession, dest: str) -> DataFrame:
    """Empty the order table, keeping its 15 text columns."""
    return truncate_table(spark, dest, ORDER_SCHEMA)


def _date_order(c: str = "date") -> list[Column]:
    return [F.col(c).try_cast("decimal(38,0)"), F.col(c)]


def latest_orders(dated: DataFrame) -> DataFrame:
    """Latest version per trimmed ``orderId``: latest date, then last in file
    order (``source_file``, then position).  Rows with a null or empty key are
    out.  A max over a struct combines map-side."""
    key = F.trim(F.col("orderId"))
    rows = dated.withColumn("order_key", key).where(F.col("order_key").isNotNull()
                                                    & (F.col("order_key") != ""))
    version = F.struct(*[x.alias(f"_o{i}") for i, x in enumerate(_date_order())],
                       F.col("source_file").alias("_sf"), F.col("pos").alias("_pos"),
                       *[F.col(c) for c in ORDER_COLUMNS])
    best = rows.groupBy("order_key").agg(F.max(version).alias("v"))
    return best.select("order_key", F.col("v._sf").alias("source_file"),
                       F.col("v._pos").alias("pos"),
                       *[F.col(f"v.{c}").alias(c) for c in ORDER_COLUMNS])


def merge_card_orders(spark: SparkSession, path: str, raw: DataFrame) -> DataFrame:
    """Upsert order rows by trimmed order id into the table ``orders`` of the store at ``path``.

    The stored rows keep ``source_file`` and ``pos``, which order versions, so
    merging files one at a time in date order equals one merge of all, and
    merging a file again changes nothing.  Only the parts of the table that the
    rows fall into are rewritten.
    """
    store = Store(spark, path)
    rows = dated_orders(raw).withColumn("order_key", F.trim("orderId"))
    store.merge("orders", rows, ["order_key"], latest_orders)
    return store.table("orders", ORDER_SCHEMA)


# ---- order returns ------------------------------------------------------------

def returns_of(raw: DataFrame) -> DataFrame:
    """Returns named by position; text verbatim, empty reads as null."""
    return raw.select(*[blank_to_null(F.col(f"_c{i}")).alias(name)
                        for i, name in enumerate(RETURN_COLUMNS)])


def load_order_returns(spark: SparkSession, src: str, dest: str) -> DataFrame:
    """Replace the returns table from every headerless CSV file under ``src``
    (a folder holding a single file included).  Without any file, the table
    stays as it is."""
    if not file_manifest(spark, src).limit(1).count():
        return _existing(spark, dest, T.StructType([T.StructField(c, T.StringType()) for c in RETURN_COLUMNS]))
    raw = read_csv_positional(spark, src, len(RETURN_COLUMNS), sep=",")
    overwrite_parquet(returns_of(raw), dest)
    return spark.read.parquet(dest).select(*RETURN_COLUMNS)


def distinct_returns(raw: DataFrame) -> DataFrame:
    """Distinct raw return rows (``source_file, _c0 .. _c6``) with a trimmed key."""
    cols = ["source_file"] + [f"_c{i}" for i in range(len(RETURN_COLUMNS))]
    return raw.select(*cols).distinct().withColumn("return_key", F.trim(F.col("_c1")))


def orders_with_returns(orders_raw: DataFrame, returns_raw: DataFrame) -> DataFrame:
    """Each distinct return row joined with the latest version of its order."""
    latest = latest_orders(dated_orders(orders_raw))
    rets = distinct_returns(returns_raw).where(F.col("_c1").isNotNull())
    j = rets.join(latest, rets.return_key == latest.order_key)
    return j.select(latest.order_key.alias("orderId"), F.col("_c0").alias("return_date"),
                    F.upper(F.col("_c5")).alias("return_type"), F.col("date").alias("order_date"),
                    "companyId", F.upper(F.trim(F.col("estado"))).alias("estado"),
                    F.col("_c6").alias("trackcode"))


def orphan_returns(orders_raw: DataFrame, returns_raw: DataFrame) -> DataFrame:
    """Distinct return rows whose trimmed order id is null, empty, or matches no
    trimmed ``orderId`` of any order row."""
    keys = orders_raw.select(F.trim(F.col("orderId")).alias("return_key")) \
        .where("return_key != ''").distinct()
    rets = distinct_returns(returns_raw)
    unmatched = rets.join(keys, "return_key", "left_anti")
    return unmatched.select("source_file", *[f"_c{i}" for i in range(len(RETURN_COLUMNS))])


def return_rate_by_state(orders_raw: DataFrame, returns_raw: DataFrame) -> DataFrame:
    """Orders, returned orders and their share per upper-cased state."""
    latest = latest_orders(dated_orders(orders_raw))
    returned = returns_raw.select(F.trim(F.col("_c1")).alias("order_key")).distinct() \
        .withColumn("returned", F.lit(True))
    j = latest.join(returned, "order_key", "left")
    out = j.groupBy(F.upper(F.trim(F.col("estado"))).alias("estado")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.coalesce("returned", F.lit(False))).alias("returned"))
    return out.withColumn("rate", F.col("returned").cast("double") / F.col("orders"))


def _quantity(c: str) -> Column:
    t = F.trim(F.col(c))
    return F.when(F.regexp_like(t, F.lit(r"^\d+$")), t.try_cast("bigint")).otherwise(F.lit(0))


def orders_by_company_month(orders_raw: DataFrame) -> DataFrame:
    """Orders and card quantities per trimmed company and ``yyyyMM`` of the
    order's latest version."""
    latest = latest_orders(dated_orders(orders_raw))
    rows = latest.select(F.trim("companyId").alias("companyId"),
                         F.substring("date", 1, 6).alias("month"),
                         *[F.coalesce(_quantity(c), F.lit(0)).alias(c)
                           for c in ("flex", "food", "life", "go")])
    return rows.groupBy("companyId", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("flex", "food", "life", "go")])


def cnpj_checked(orders_raw: DataFrame) -> DataFrame:
    """Every order row with its cleaned tax number and postcode and a reason
    (``bad_cnpj``, ``bad_cep``) when either is malformed; null when valid."""
    cnpj = F.translate(F.col("cnpj"), "./-", "")
    cep = F.translate(F.col("cep"), "-", "")
    ok_cnpj = F.coalesce(F.regexp_like(cnpj, F.lit(r"^\d{14}\z")), F.lit(False))
    ok_cep = F.coalesce(F.regexp_like(cep, F.lit(r"^\d{8}\z")), F.lit(False))
    reason = F.when(~ok_cnpj, F.lit("bad_cnpj")).when(~ok_cep, F.lit("bad_cep"))
    return orders_raw.select("source_file", "orderId", cnpj.alias("cnpj_digits"),
                             cep.alias("cep_digits"), reason.alias("reason"))


def split_by_cnpj(orders_raw: DataFrame, clean_dest: str, quarantine_dest: str) -> DataFrame:
    """Write valid order rows to ``clean_dest`` and the others, with their
    reason, to ``quarantine_dest``; returns the checked rows."""
    checked = cnpj_checked(orders_raw)
    overwrite_parquet(checked.where(F.col("reason").isNull()), clean_dest)
    overwrite_parquet(checked.where(F.col("reason").isNotNull()), quarantine_dest)
    return checked


# ---- account statement -----------------------------------------------------------

def statement_rows(raw: DataFrame) -> DataFrame:
    """Statement rows without total rows or empty accounts, amounts typed.

    Keeps ``source_file`` (and ``pos`` when the input has it); text columns
    verbatim with empty as null.
    """
    carried = ["source_file"] + (["pos"] if "pos" in raw.columns else [])
    rows = raw.select(
        *carried,
        *[blank_to_null(F.col(c)).alias(c) for c in STATEMENT_TEXT_COLUMNS],
        *[F.col(c).alias(f"_{c}_text") for c in AMOUNT_COLUMNS])
    rows = drop_total_rows(rows, "Id_Conta", TOTAL_MARKER)
    return rows.select("*", *[parse_amount(F.col(f"_{c}_text")).alias(c) for c in AMOUNT_COLUMNS])


def amount_error_counts() -> list[Column]:
    """Per amount column: count of non-empty text that is not an amount."""
    return [F.count_if(amount_is_bad(F.col(f"_{c}_text"))).alias(f"bad_{c}")
            for c in AMOUNT_COLUMNS]


def load_account_statement(spark: SparkSession, src: str, dest: str) -> LoadResult:
    """Replace the statement table from the semicolon CSV extracts under ``src``.

    Total rows are dropped and the four amounts typed; values that do not
    parse become null and are counted per amount column (one aggregate over
    the same rows, returned in ``metrics``).  Files without a matching header
    are written to ``<dest>_rejected`` first; if no file has one, the table
    stays as it is.
    """
    paths = sorted(r.path for r in file_manifest(spark, src).select("path").collect())
    if not paths:
        return LoadResult(_existing(spark, dest, STATEMENT_SCHEMA), spark.createDataFrame([], REJECTED), {})
    rows, headers = read_csv_header(spark, paths, STATEMENT_COLUMNS, sep=";")
    with_header = {r.source_file for r in headers.collect()}
    refused = [(p, "header does not name every column") for p in paths if p not in with_header]
    rejected = _report(spark, refused, dest)
    typed = statement_rows(rows)
    if len(refused) < len(paths):
        overwrite_parquet(typed.select(*STATEMENT_COLUMNS), dest)
    counts = typed.agg(*amount_error_counts()).first().asDict()
    return LoadResult(_existing(spark, dest, STATEMENT_SCHEMA), rejected, counts)


def statement_amount_errors(raw: DataFrame) -> DataFrame:
    """Per (file, amount column) with bad values: bad and empty counts."""
    rows = statement_rows(raw)
    stacked = rows.select("source_file", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"_{c}_text").alias("text"))
        for c in AMOUNT_COLUMNS])).alias("a"))
    out = stacked.groupBy("source_file", F.col("a.column").alias("column")).agg(
        F.count_if(amount_is_bad(F.col("a.text"))).alias("bad"),
        F.count_if(amount_is_empty(F.col("a.text"))).alias("empty"))
    return out.where(F.col("bad") > 0)


def statement_total_check(raw: DataFrame) -> DataFrame:
    """Each file's grand-total row (the last, if several) against the sums of
    its detail rows."""
    account, dec = F.col("Id_Conta"), "decimal(18,2)"

    def detail_sum(column: str) -> Column:
        detail = F.when((account != "") & (account != TOTAL_MARKER), parse_amount(F.col(column)))
        return F.coalesce(F.sum(detail), F.lit(0)).cast(dec)

    total_row = F.when(account == TOTAL_MARKER, F.struct("pos", "ValorCredito", "ValorDebito"))
    j = (_with_pos(raw).groupBy("source_file")
         .agg(F.max(total_row).alias("t"), detail_sum("ValorCredito").alias("sum_credit"),
              detail_sum("ValorDebito").alias("sum_debit"))
         .select("source_file", parse_amount(F.col("t.ValorCredito")).alias("total_credit"), "sum_credit",
                 parse_amount(F.col("t.ValorDebito")).alias("total_debit"), "sum_debit"))
    matches = F.coalesce((F.col("total_credit") == F.col("sum_credit"))
                         & (F.col("total_debit") == F.col("sum_debit")), F.lit(False))
    return j.withColumn("matches", matches)


def statement_balance_by_account(raw: DataFrame) -> DataFrame:
    """Credit, debit, net and line count per (account, ``yyyyMM``)."""
    dec = "decimal(38,2)"
    rows = statement_rows(raw)
    out = rows.groupBy("Id_Conta", F.substring("Data_Cod", 1, 6).alias("month")).agg(
        F.coalesce(F.sum("ValorCredito"), F.lit(0)).cast(dec).alias("credit"),
        F.coalesce(F.sum("ValorDebito"), F.lit(0)).cast(dec).alias("debit"),
        F.count(F.lit(1)).alias("lines"))
    return out.select("Id_Conta", "month", "credit", "debit",
                      (F.col("credit") - F.col("debit")).cast(dec).alias("net"), "lines")


def statement_daily_by_cost_centre(raw: DataFrame) -> DataFrame:
    """Lines and destination amount per (cost centre, day code, transaction type)."""
    rows = statement_rows(raw)
    return rows.groupBy("Centro_Custo", "Data_Cod", "Tipo_Transacao").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("ValorDestino"), F.lit(0)).cast("decimal(38,2)").alias("destino"))


def statement_running_balance(raw: DataFrame) -> DataFrame:
    """Per account and day code: the day's net movement (credit - debit, null
    amounts add nothing) and the running balance up to that day.

    Rows are summed per (account, day) first, so the running window per
    account spans days, not statement lines; a hot account stays cheap.
    """
    dec = "decimal(38,2)"
    daily = statement_rows(raw).groupBy("Id_Conta", "Data_Cod").agg(
        (F.coalesce(F.sum("ValorCredito"), F.lit(0))
         - F.coalesce(F.sum("ValorDebito"), F.lit(0))).cast(dec).alias("day_net"),
        F.count(F.lit(1)).alias("lines"))
    w = Window.partitionBy("Id_Conta").orderBy(F.col("Data_Cod").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("balance", F.sum("day_net").over(w).cast(dec)) \
        .select("Id_Conta", "Data_Cod", "day_net", "lines", "balance")


def statement_webhook_match(raw: DataFrame, events: DataFrame) -> DataFrame:
    """Each statement row against the webhook event of its transaction code:
    ``unmatched``, ``account_mismatch``, ``amount_mismatch`` or ``ok``."""
    rows = statement_rows(raw).withColumn("event_ref", statement_event_ref(F.col("Cod_Transacao")))
    ev = events.select(F.col("event_ref").alias("ev_ref"), F.col("account").alias("ev_account"),
                       F.col("amount").alias("ev_amount"))
    j = rows.join(ev, rows.event_ref == ev.ev_ref, "left")
    status = (F.when(F.col("ev_ref").isNull(), F.lit("unmatched"))
              .when(~F.trim(F.col("Id_Conta")).eqNullSafe(F.col("ev_account")),
                    F.lit("account_mismatch"))
              .when(~F.col("ValorDestino").eqNullSafe(F.col("ev_amount")), F.lit("amount_mismatch"))
              .otherwise(F.lit("ok")))
    return j.select("Cod_Transacao", "Id_Conta", F.col("ev_ref").alias("event_ref"),
                    status.alias("status"))


def latest_lines(rows: DataFrame) -> DataFrame:
    """The last line, by file name and position, per trimmed account and transaction code."""
    keyed = rows.withColumn("account_key", F.trim("Id_Conta")).withColumn("code_key", F.trim("Cod_Transacao"))
    best = keyed.where("account_key != '' and code_key != ''").groupBy("account_key", "code_key").agg(
        F.max(F.struct("source_file", "pos", *STATEMENT_COLUMNS)).alias("v"))
    return best.select("account_key", "code_key", "v.*")


def merge_account_statement(spark: SparkSession, path: str, raw: DataFrame) -> DataFrame:
    """Upsert statement lines by trimmed account and transaction code into the
    table ``statement`` of the store at ``path``.

    Files apply in name order and the last row of a key within a file wins.
    Applying a file again leaves the table unchanged.  Only the parts of the
    table that the lines fall into are rewritten.
    """
    store = Store(spark, path)
    rows = statement_rows(raw).select("source_file", "pos", *STATEMENT_COLUMNS)
    store.merge("statement", rows, ["account_key", "code_key"], latest_lines)
    return store.table("statement", STATEMENT_SCHEMA)


# ---- runners over a folder holding the feed tables --------------------------------

def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def run_orders_with_returns(spark, data_dir):
    return orders_with_returns(_t(spark, data_dir, "card_orders"),
                               _t(spark, data_dir, "order_returns"))


def run_orphan_returns(spark, data_dir):
    return orphan_returns(_t(spark, data_dir, "card_orders"), _t(spark, data_dir, "order_returns"))


def run_return_rate_by_state(spark, data_dir):
    return return_rate_by_state(_t(spark, data_dir, "card_orders"),
                                _t(spark, data_dir, "order_returns"))


def run_orders_by_company_month(spark, data_dir):
    return orders_by_company_month(_t(spark, data_dir, "card_orders"))


def run_statement_amount_errors(spark, data_dir):
    return statement_amount_errors(_t(spark, data_dir, "account_statement"))


def run_statement_total_check(spark, data_dir):
    return statement_total_check(_t(spark, data_dir, "account_statement"))


def run_statement_balance_by_account(spark, data_dir):
    return statement_balance_by_account(_t(spark, data_dir, "account_statement"))


def run_statement_daily_by_cost_centre(spark, data_dir):
    return statement_daily_by_cost_centre(_t(spark, data_dir, "account_statement"))


def run_statement_webhook_match(spark, data_dir):
    return statement_webhook_match(_t(spark, data_dir, "account_statement"),
                                   webhook_events(_t(spark, data_dir, "log_records")))


def run_statement_running_balance(spark, data_dir):
    return statement_running_balance(_t(spark, data_dir, "account_statement"))
