"""DuckDB reference SQL for ``activity``."""

from lakeloom.plans.feeds_sql import STATEMENT_ROWS
from lakeloom.plans.reports_sql import WEBHOOK_EVENTS

_REQUESTS = """SELECT regexp_extract(_source._line, 'account_id" => "([^"]*)"', 1) AS account, _source._ts AS ts,
  regexp_extract(_source._line, '\\{"URI", "([^"]*)"', 1) AS uri FROM log_records"""


def _route(uri: str) -> str:
    segments = f"string_split(string_split({uri}, '?')[1], '/')"
    return f"array_to_string(list_transform({segments}, lambda x: CASE WHEN regexp_full_match(x, '[0-9]+') THEN '{{id}}' ELSE x END), '/')"


# Routes that follow one another within a session.
URI_TRANSITIONS = f"""
WITH r AS (SELECT * FROM ({_REQUESTS}) WHERE account <> '' AND ts IS NOT NULL),
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY account ORDER BY ts) <= 1800000 THEN 0 ELSE 1 END AS opens FROM r),
s AS (SELECT *, sum(opens) OVER (PARTITION BY account ORDER BY ts RANGE UNBOUNDED PRECEDING) AS session FROM g),
d AS (SELECT DISTINCT account, session, ts, uri FROM s WHERE uri <> ''),
p AS (SELECT uri AS a, lead(uri) OVER (PARTITION BY account, session ORDER BY ts, uri) AS b FROM d),
c AS (SELECT {_route('a')} AS from_route, {_route('b')} AS to_route, count(*) AS n FROM p WHERE b IS NOT NULL GROUP BY ALL)
SELECT from_route, to_route, n, n / sum(n) OVER (PARTITION BY from_route) AS share FROM c
"""

# Each webhook event with its account's last request before it.
EVENT_ORIGINS = f"""
WITH r AS (SELECT account, ts, min(uri) AS uri FROM ({_REQUESTS}) WHERE account <> '' AND uri <> '' AND ts IS NOT NULL GROUP BY 1, 2),
e AS ({WEBHOOK_EVENTS})
SELECT event_ref, e.account, amount, e.ts, r.ts, {_route('uri')}, e.ts - r.ts
FROM e ASOF LEFT JOIN r ON e.account = r.account AND e.ts >= r.ts
"""

# Log lines by message template; the example is the smallest line.
LOG_TEMPLATES = """
SELECT regexp_replace(trim(string_split(_source._line, chr(10))[1], ' ' || chr(9) || chr(13)),
    '[A-Za-z]*[0-9][A-Za-z0-9]*', '#', 'g') AS template,
  count(*) AS rows, count(*) FILTER (lower(trim(_source.level)) = 'error') AS errors, count(DISTINCT _source._app) AS apps,
  min(_source._ts) AS first_ts, max(_source._ts) AS last_ts, min(_source._line) AS example
FROM log_records WHERE _source._line IS NOT NULL GROUP BY 1
"""

# Activity and money per account, each source summed on its own.
ACCOUNT_PROFILE = f"""
WITH r AS (SELECT trim(account) AS account, count(*) AS requests, count(DISTINCT CAST(epoch_ms(ts) AS DATE)) AS active_days,
  max(ts) AS last_request FROM ({_REQUESTS}) GROUP BY 1),
e AS (SELECT trim(account) AS account, count(*) AS events, coalesce(sum(amount) FILTER (direction = 'Credit'), 0)
  - coalesce(sum(amount) FILTER (direction = 'Debit'), 0) AS event_net FROM ({WEBHOOK_EVENTS}) GROUP BY 1),
s AS (SELECT trim(Id_Conta) AS account, count(*) AS statement_lines,
  coalesce(sum(ValorCredito), 0) - coalesce(sum(ValorDebito), 0) AS statement_net FROM ({STATEMENT_ROWS}) GROUP BY 1),
k AS (SELECT account FROM r UNION SELECT account FROM e UNION SELECT account FROM s)
SELECT account, coalesce(requests, 0), coalesce(active_days, 0), last_request, coalesce(events, 0), coalesce(event_net, 0),
  coalesce(statement_lines, 0), coalesce(statement_net, 0)
FROM k LEFT JOIN r USING (account) LEFT JOIN e USING (account) LEFT JOIN s USING (account) WHERE account <> ''
"""
