"""DuckDB reference SQL for ``orders``."""

from lakeloom.plans.feeds_sql import DATED_ORDERS

_DETAILS = ["companyId", "empresa", "cnpj", "flex", "food", "life", "go", "endereco", "bairro", "cep", "cidade", "estado", "destinatario"]


def _typed(column: str) -> str:
    if column not in ("flex", "food", "life", "go"):
        return column
    return f"CASE WHEN regexp_full_match(trim({column}), '[0-9]+') THEN TRY_CAST(trim({column}) AS INT) END AS {column}"


_DAY = "CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN TRY_CAST(try_strptime(date, '%Y%m%d') AS DATE) END"
_DAILY = f"""SELECT * FROM (SELECT trim(orderId) AS k, {_DAY} AS day, orderId, {', '.join(map(_typed, _DETAILS))},
  row_number() OVER (PARTITION BY trim(orderId), date ORDER BY source_file DESC, pos DESC) AS nth
  FROM ({DATED_ORDERS}) WHERE trim(orderId) <> '') WHERE nth = 1 AND day IS NOT NULL"""

# Every version of each order with its validity.
ORDER_VERSIONS = f"""
WITH d AS ({_DAILY}),
c AS (SELECT *, row({', '.join(_DETAILS)}) AS details, lag(row({', '.join(_DETAILS)})) OVER w AS old, row_number() OVER w AS n
  FROM d WINDOW w AS (PARTITION BY k ORDER BY day)),
v AS (SELECT *, sum(CASE WHEN n = 1 OR details IS DISTINCT FROM old THEN 1 ELSE 0 END)
  OVER (PARTITION BY k ORDER BY day ROWS UNBOUNDED PRECEDING) AS version FROM c),
g AS (SELECT k, version, min(day) AS valid_from, max_by(orderId, day) AS orderId, {', '.join(f"arg_max_null({c}, day) AS {c}" for c in _DETAILS)}
  FROM v GROUP BY k, version)
SELECT orderId, CAST(version AS INT) AS version, valid_from, lead(valid_from) OVER (PARTITION BY k ORDER BY version) AS valid_to,
  {', '.join(_DETAILS)} FROM g
"""

# Orders returned per month of first order and week after it.
RETURN_COHORTS = f"""
WITH o AS (SELECT k, min(day) AS ordered FROM ({_DAILY}) GROUP BY k),
b AS (SELECT trim(_c1) AS k, CASE WHEN regexp_full_match(trim(_c0), '[0-9]{{8}}') THEN try_strptime(trim(_c0), '%Y%m%d')
  WHEN regexp_full_match(trim(_c0), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime(trim(_c0), '%d/%m/%Y') END::DATE AS day FROM order_returns),
f AS (SELECT k, ordered, min(day) AS back FROM o JOIN b USING (k) WHERE day >= ordered GROUP BY ALL),
w AS (SELECT strftime(ordered, '%Y%m') AS cohort, CAST((back - ordered) // 7 AS INT) AS week, count(*) AS returned FROM f GROUP BY ALL),
t AS (SELECT strftime(ordered, '%Y%m') AS cohort, count(*) AS orders FROM o GROUP BY ALL),
s AS (SELECT *, CAST(sum(returned) OVER (PARTITION BY cohort ORDER BY week) AS BIGINT) AS so_far FROM w)
SELECT cohort, week, orders, returned, so_far AS returned_so_far, so_far / orders AS share FROM s JOIN t USING (cohort)
"""
