"""DuckDB reference SQL for the feed reports in ``feeds``."""

_ORDER_COLS = ["orderId", "companyId", "empresa", "cnpj", "flex", "food", "life", "go",
               "endereco", "bairro", "cep", "cidade", "estado", "destinatario"]
_AMOUNTS = ["ValorCredito", "ValorDebito", "ValorSaldo", "ValorDestino"]
_TEXT = ["Centro_Custo", "Data_Cod", "Data_Orig", "Id_Conta", "Cod_Transacao",
         "Tipo_Transacao", "Descricao", "Historico"]

# File date: last digit run of the file name.
_DATE = "nullif(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '(\\d+)\\D*$', 1), '')"


def amount(col: str) -> str:
    """Amount text to DECIMAL(18,2): comma as decimal mark when present."""
    n = (f"CASE WHEN contains(trim({col}), ',') THEN replace(replace(trim({col}), '.', ''), ',', '.') "
         f"ELSE trim({col}) END")
    return (f"CASE WHEN regexp_matches({n}, '^[+-]?(\\d+\\.?\\d*|\\.\\d+)$') "
            f"THEN TRY_CAST({n} AS DECIMAL(18,2)) END")


def _bad(col: str) -> str:
    return f"({col} IS NOT NULL AND trim({col}) <> '' AND {amount(col)} IS NULL)"


# Order rows of dated .csv files with their position in the file.
DATED_ORDERS = f"""
SELECT source_file, pos, {_DATE} AS date, {', '.join(f"nullif({c}, '') AS {c}" for c in _ORDER_COLS)}
FROM (SELECT *, row_number() OVER () AS pos FROM card_orders)
WHERE ends_with(source_file, '.csv') AND {_DATE} IS NOT NULL
"""

# Latest version per trimmed order id.
LATEST_ORDERS = f"""
SELECT * FROM (
  SELECT *, trim(orderId) AS order_key, row_number() OVER (PARTITION BY trim(orderId)
    ORDER BY TRY_CAST(date AS DECIMAL(38,0)) DESC, date DESC, source_file DESC, pos DESC) AS rn
  FROM ({DATED_ORDERS}) WHERE trim(orderId) <> '') WHERE rn = 1
"""

# Statement rows kept by the load, amounts typed.
STATEMENT_ROWS = f"""
SELECT source_file, {', '.join(f"nullif({c}, '') AS {c}" for c in _TEXT)},
  {', '.join(f"{amount(c)} AS {c}" for c in _AMOUNTS)},
  {', '.join(f"{c} AS _{c}_text" for c in _AMOUNTS)}
FROM account_statement
WHERE Id_Conta IS NOT NULL AND Id_Conta <> '' AND Id_Conta <> 'Total Geral'
"""

# Each distinct return row with its latest order.
ORDERS_WITH_RETURNS = f"""
WITH o AS ({LATEST_ORDERS}),
r AS (SELECT DISTINCT * FROM order_returns WHERE _c1 IS NOT NULL)
SELECT o.order_key AS orderId, r._c0 AS return_date, upper(r._c5) AS return_type,
  o.date AS order_date, o.companyId, upper(trim(o.estado)) AS estado, r._c6 AS trackcode
FROM r JOIN o ON trim(r._c1) = o.order_key
"""

# Distinct returns matching no order id.
ORPHAN_RETURNS = """
SELECT DISTINCT * FROM order_returns
WHERE _c1 IS NULL OR trim(_c1) = ''
   OR trim(_c1) NOT IN (SELECT trim(orderId) FROM card_orders WHERE orderId IS NOT NULL)
"""

# Orders, returned orders and their share per state.
RETURN_RATE_BY_STATE = f"""
WITH o AS ({LATEST_ORDERS}),
r AS (SELECT DISTINCT trim(_c1) AS k FROM order_returns WHERE _c1 IS NOT NULL)
SELECT upper(trim(estado)) AS estado, count(*) AS orders,
  count(*) FILTER (WHERE order_key IN (SELECT k FROM r)) AS returned,
  (count(*) FILTER (WHERE order_key IN (SELECT k FROM r)))::DOUBLE / count(*) AS rate
FROM o GROUP BY 1
"""


def _qty(c: str) -> str:
    return f"CASE WHEN regexp_matches(trim({c}), '^\\d+$') THEN CAST(trim({c}) AS BIGINT) ELSE 0 END"


# Orders and card quantities per company and month.
ORDERS_BY_COMPANY_MONTH = f"""
SELECT trim(companyId) AS companyId, substring(date, 1, 6) AS month, count(*) AS orders,
  {', '.join(f"sum({_qty(c)}) AS {c}" for c in ("flex", "food", "life", "go"))}
FROM ({LATEST_ORDERS}) GROUP BY 1, 2
"""

# Per file and amount column with bad values: bad and empty counts.
STATEMENT_AMOUNT_ERRORS = f"""
WITH s AS ({STATEMENT_ROWS}),
u AS ({' UNION ALL '.join(f"SELECT source_file, '{c}' AS \"column\", _{c}_text AS t FROM s" for c in _AMOUNTS)})
SELECT source_file, "column", count(*) FILTER (WHERE {_bad('t')}) AS bad,
  count(*) FILTER (WHERE t IS NULL OR trim(t) = '') AS empty
FROM u GROUP BY 1, 2 HAVING count(*) FILTER (WHERE {_bad('t')}) > 0
"""

# Grand-total row of each file against the sums of its detail rows.
STATEMENT_TOTAL_CHECK = f"""
WITH raw AS (SELECT *, row_number() OVER () AS pos FROM account_statement),
t AS (SELECT source_file, {amount('ValorCredito')} AS total_credit,
             {amount('ValorDebito')} AS total_debit FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY pos DESC) AS rn
        FROM raw WHERE Id_Conta = 'Total Geral') WHERE rn = 1),
d AS (SELECT source_file, CAST(coalesce(sum(ValorCredito), 0) AS DECIMAL(18,2)) AS sum_credit,
             CAST(coalesce(sum(ValorDebito), 0) AS DECIMAL(18,2)) AS sum_debit
      FROM ({STATEMENT_ROWS}) GROUP BY 1),
f AS (SELECT DISTINCT source_file FROM account_statement)
SELECT f.source_file, t.total_credit, coalesce(d.sum_credit, 0)::DECIMAL(18,2) AS sum_credit,
  t.total_debit, coalesce(d.sum_debit, 0)::DECIMAL(18,2) AS sum_debit,
  coalesce(t.total_credit = coalesce(d.sum_credit, 0) AND t.total_debit = coalesce(d.sum_debit, 0), false) AS matches
FROM f LEFT JOIN t USING (source_file) LEFT JOIN d USING (source_file)
"""

# Credit, debit, net and lines per account and month.
STATEMENT_BALANCE_BY_ACCOUNT = f"""
SELECT Id_Conta, substring(Data_Cod, 1, 6) AS month,
  CAST(coalesce(sum(ValorCredito), 0) AS DECIMAL(38,2)) AS credit,
  CAST(coalesce(sum(ValorDebito), 0) AS DECIMAL(38,2)) AS debit,
  CAST(coalesce(sum(ValorCredito), 0) - coalesce(sum(ValorDebito), 0) AS DECIMAL(38,2)) AS net,
  count(*) AS lines
FROM ({STATEMENT_ROWS}) GROUP BY 1, 2
"""

# Lines and destination amount per cost centre, day code and type.
STATEMENT_DAILY_BY_COST_CENTRE = f"""
SELECT Centro_Custo, Data_Cod, Tipo_Transacao, count(*) AS lines,
  CAST(coalesce(sum(ValorDestino), 0) AS DECIMAL(38,2)) AS destino
FROM ({STATEMENT_ROWS}) GROUP BY 1, 2, 3
"""


# Day net and running balance per account.
STATEMENT_RUNNING_BALANCE = f"""
WITH d AS (SELECT Id_Conta, Data_Cod,
    CAST(coalesce(sum(ValorCredito), 0) - coalesce(sum(ValorDebito), 0) AS DECIMAL(38,2)) AS day_net,
    count(*) AS lines
  FROM ({STATEMENT_ROWS}) GROUP BY 1, 2)
SELECT Id_Conta, Data_Cod, day_net, lines,
  CAST(sum(day_net) OVER (PARTITION BY Id_Conta ORDER BY Data_Cod ASC NULLS FIRST
                          ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) AS balance
FROM d
"""


def statement_webhook_match(webhook_events_sql: str) -> str:
    """Statement rows against webhook events by transaction code."""
    return f"""
WITH s AS ({STATEMENT_ROWS}),
e AS ({webhook_events_sql})
SELECT s.Cod_Transacao, s.Id_Conta, e.event_ref,
  CASE WHEN e.event_ref IS NULL THEN 'unmatched'
       WHEN trim(s.Id_Conta) IS DISTINCT FROM e.account THEN 'account_mismatch'
       WHEN s.ValorDestino IS DISTINCT FROM e.amount THEN 'amount_mismatch'
       ELSE 'ok' END AS status
FROM s LEFT JOIN e ON (CASE WHEN regexp_matches(trim(s.Cod_Transacao), '^[+-]?\\d+$')
                            THEN TRY_CAST(trim(s.Cod_Transacao) AS BIGINT) END) = e.event_ref
"""


# Every order row with cleaned tax number and postcode and its reason.
CNPJ_VALIDATION = """
SELECT source_file, orderId, translate(cnpj, './-', '') AS cnpj_digits,
  translate(cep, '-', '') AS cep_digits,
  CASE WHEN NOT coalesce(regexp_full_match(translate(cnpj, './-', ''), '\\d{14}'), false) THEN 'bad_cnpj'
       WHEN NOT coalesce(regexp_full_match(translate(cep, '-', ''), '\\d{8}'), false) THEN 'bad_cep' END AS reason
FROM card_orders
"""
