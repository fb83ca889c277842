"""DuckDB reference SQL for the reports in ``reports``, over ``log_records``.

Patterns spell out Java's whitespace class (space, tab, newline, vertical
tab, form feed, carriage return), which differs from RE2's ``\\s``.
"""

_WS = r" \t\n\x0B\f\r"
_ACCOUNT = """regexp_extract(L, 'account_id" => "([^"]*)"', 1)"""
_URI = """regexp_extract(L, '\\{"URI", "([^"]*)"', 1)"""
_RID = f"""CASE WHEN L IS NULL OR length(L) < 12 THEN 'ERRO'
  ELSE replace(regexp_extract(L, 'request_id=([^{_WS}]*)', 1), 'request_id=', '') END"""
_DATETIME = "strftime(epoch_ms(ts), '%Y-%m-%d %H:%M:%S.%g') || '0'"
_DAY = "CAST(epoch_ms(ts) AS DATE)"
_HOUR = "date_trunc('hour', epoch_ms(ts))"
_BASE = """(SELECT source_file, _source._line AS L, _source._ts AS ts, _source._host AS host,
  _source._app AS app, _source._logtype AS logtype, _source.level AS level,
  _source._lid AS lid, _source._ipremote AS ipremote, _source._multiline AS ml,
  _source._tag AS tag FROM log_records)"""
_FLAT_DATED = f"""host, logtype, _source._mac AS mac, _source._file AS file, L AS line, ts,
  {_DATETIME} AS datetime, strftime(epoch_ms(ts), '%Y-%m-%d') AS date, app,
  _source._ip AS ip, ipremote, level, lid, CAST(NULL AS VARCHAR) AS account"""
_FLAT_BASE = """(SELECT source_file, _source, _source._line AS L, _source._ts AS ts,
  _source._host AS host, _source._app AS app, _source._logtype AS logtype,
  _source.level AS level, _source._lid AS lid, _source._ipremote AS ipremote FROM log_records)"""
_WEBHOOK = f"""(SELECT
  TRY_CAST(nullif(regexp_extract(L, '"event_ref" => "?([^",{_WS}}}]+)', 1), '') AS BIGINT) AS event_ref,
  nullif(regexp_extract(L, '"account" => "?([^",{_WS}}}]+)', 1), '') AS account,
  TRY_CAST(nullif(regexp_extract(L, '"amount" => "?([^",{_WS}}}]+)', 1), '') AS DECIMAL(18,2)) AS amount,
  nullif(regexp_extract(L, '"direction" => "([^"]*)"', 1), '') AS direction,
  nullif(regexp_extract(L, '"kind" => "([^"]*)"', 1), '') AS kind,
  ts, host, source_file
  FROM {_BASE} WHERE contains(L, 'body:%{{'))"""

# Flat rows with their UTC day.
FLATTEN_ENVELOPE = f"SELECT {_FLAT_DATED} FROM {_FLAT_BASE}"

# One flat row per lid from its smallest source file; null lids deduplicated whole.
DEDUP_LOGS_BY_LID = f"""
WITH f AS (SELECT {_FLAT_DATED}, source_file FROM {_FLAT_BASE})
SELECT host, logtype, mac, file, line, ts, datetime, date, app, ip, ipremote, level, lid, account
FROM (SELECT *, row_number() OVER (PARTITION BY lid ORDER BY source_file) AS rn
      FROM f WHERE lid IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT DISTINCT host, logtype, mac, file, line, ts, datetime, date, app, ip, ipremote, level,
  lid, account FROM f WHERE lid IS NULL
"""

# Rows, errors and unparseable lines per day and log type.
DAILY_LOG_COUNTS = f"""
SELECT strftime(epoch_ms(ts), '%Y-%m-%d') AS date, logtype, count(*) AS n,
  count(*) FILTER (WHERE lower(level) = 'error') AS errors,
  count(*) FILTER (WHERE L IS NULL OR length(L) < 12) AS erro
FROM {_BASE} GROUP BY ALL
"""

# Hourly error share per application.
ERROR_RATE_BY_APP_HOUR = f"""
SELECT app, {_HOUR} AS hour, count(*) AS rows,
  count(*) FILTER (WHERE lower(trim(level)) = 'error') AS errors,
  (count(*) FILTER (WHERE lower(trim(level)) = 'error'))::DOUBLE / count(*) AS rate
FROM {_BASE} WHERE ts IS NOT NULL GROUP BY ALL
"""

# Rows, characters and multi-line rows per host and hour.
HOST_HOURLY_VOLUME = f"""
SELECT host, {_HOUR} AS hour, count(*) AS rows, coalesce(sum(length(L)), 0) AS chars,
  count(*) FILTER (WHERE ml) AS multiline
FROM {_BASE} WHERE ts IS NOT NULL GROUP BY ALL
"""

# Host hours above mean + 3 population standard deviations of the host's hourly rows.
VOLUME_SPIKES_BY_HOST = f"""
WITH h AS (SELECT host, {_HOUR} AS hour, count(*) AS rows FROM {_BASE}
           WHERE ts IS NOT NULL GROUP BY ALL),
s AS (SELECT *, avg(rows) OVER (PARTITION BY host) AS mean,
             stddev_pop(rows) OVER (PARTITION BY host) AS sd FROM h)
SELECT host, hour, rows, mean, sd FROM s WHERE rows > mean + 3 * sd
"""

# Rows per tag element and app.
LOG_TAG_COUNTS = f"""
SELECT t AS tag, app, count(*) AS rows FROM (SELECT unnest(tag) AS t, app FROM {_BASE}) GROUP BY ALL
"""

# Records in a file dated after their own day, by file day and lag.
LATE_RECORDS_REPORT = f"""
WITH r AS (SELECT TRY_CAST(nullif(regexp_extract(source_file, 'logs\\.(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1), '') AS DATE) AS file_day,
                  {_DAY} AS event_day FROM {_BASE} WHERE ts IS NOT NULL)
SELECT file_day, CAST(file_day - event_day AS INTEGER) AS lag_days, count(*) AS rows
FROM r WHERE file_day - event_day >= 1 GROUP BY ALL
"""

# Per file: rows, unparseable, null and request-less lines.
UNPARSEABLE_LINES_REPORT = f"""
SELECT source_file, count(*) AS rows,
  count(*) FILTER (WHERE L IS NULL OR length(L) < 12) AS erro,
  count(*) FILTER (WHERE L IS NULL) AS null_line,
  count(*) FILTER (WHERE length(L) >= 12 AND NOT contains(L, 'request_id=')) AS no_request
FROM {_BASE} GROUP BY source_file
"""

# Request ids on two or more rows.
REQUEST_ID_REUSE = f"""
WITH r AS (SELECT {_RID} AS request_id, nullif({_ACCOUNT}, '') AS acct, ts FROM {_BASE})
SELECT request_id, count(*) AS lines, count(DISTINCT acct) AS accounts,
  min(ts) AS first_ts, max(ts) AS last_ts
FROM r WHERE request_id NOT IN ('ERRO', '') GROUP BY request_id HAVING count(*) >= 2
"""

# Ten most requested URIs per day.
TOP_URIS_PER_DAY = f"""
WITH u AS (SELECT {_DAY} AS day, {_URI} AS uri FROM {_BASE} WHERE length(L) >= 12),
c AS (SELECT day, uri, count(*) AS n FROM u WHERE uri <> '' GROUP BY day, uri)
SELECT day, CAST(rank AS INTEGER) AS rank, uri, n FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, uri ASC) AS rank FROM c)
WHERE rank <= 10
"""

# Five accounts with most rows per day.
BUSIEST_ACCOUNTS_PER_DAY = f"""
WITH a AS (SELECT {_DAY} AS day,
  coalesce(nullif({_ACCOUNT}, ''),
           CASE WHEN contains(L, 'body:%{{') THEN
             nullif(regexp_extract(L, '"account" => "?([^",{_WS}}}]+)', 1), '') END) AS account
  FROM {_BASE}),
c AS (SELECT day, account, count(*) AS n FROM a WHERE account IS NOT NULL AND account <> ''
      GROUP BY ALL)
SELECT day, CAST(rank AS INTEGER) AS rank, account, n FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, account ASC) AS rank FROM c)
WHERE rank <= 5
"""

# Five newest rows per host.
NEWEST_LINES = f"""
SELECT host, CAST(rank AS INTEGER) AS rank, ts, lid, L AS line FROM (
  SELECT *, row_number() OVER (PARTITION BY host ORDER BY ts DESC NULLS LAST,
    lid ASC NULLS LAST, source_file ASC NULLS LAST) AS rank FROM {_BASE})
WHERE rank <= 5
"""

# Sessions of each account's requests split by gaps over 30 minutes.
ACCOUNT_SESSIONS = f"""
WITH r AS (SELECT {_ACCOUNT} AS account_id, ts, {_URI} AS uri FROM {_BASE} WHERE ts IS NOT NULL),
r2 AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800000
                      THEN 1 ELSE 0 END AS new
       FROM r WHERE account_id <> '' WINDOW w AS (PARTITION BY account_id ORDER BY ts)),
r3 AS (SELECT *, sum(new) OVER (PARTITION BY account_id ORDER BY ts
                                ROWS UNBOUNDED PRECEDING) AS sid FROM r2)
SELECT account_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests,
  count(DISTINCT nullif(uri, '')) AS uris FROM r3 GROUP BY account_id, sid
"""

# Distinct webhook events from their first delivery.
WEBHOOK_EVENTS = f"""
SELECT event_ref, account, amount, direction, kind, ts, host FROM (
  SELECT *, row_number() OVER (PARTITION BY event_ref ORDER BY ts ASC NULLS LAST, source_file) AS rn
  FROM {_WEBHOOK} WHERE event_ref IS NOT NULL) WHERE rn = 1
"""

# Net webhook flow per account and day.
WEBHOOK_NET_FLOW_DAILY = f"""
WITH e AS ({WEBHOOK_EVENTS}),
d AS (SELECT account, {_DAY} AS day,
  CAST(coalesce(sum(amount) FILTER (WHERE direction = 'Credit'), 0) AS DECIMAL(38,2)) AS credit,
  CAST(coalesce(sum(amount) FILTER (WHERE direction = 'Debit'), 0) AS DECIMAL(38,2)) AS debit,
  count(*) AS events FROM e GROUP BY ALL)
SELECT account, day, credit, debit, credit - debit AS net, events FROM d
"""

# Log lines of 2024-03-01 .. 2024-03-07 with their day.
LINES_IN_RANGE = f"""
SELECT {_DAY} AS dateX, L AS line, ts FROM {_BASE}
WHERE {_DAY} BETWEEN DATE '2024-03-01' AND DATE '2024-03-07'
"""

# Rows of account 7000007.
ACCOUNT_LOOKUP = f"""
SELECT ts, {_DATETIME} AS datetime, host, app, level, lid, L AS line, {_ACCOUNT} AS account
FROM {_BASE} WHERE {_ACCOUNT} = '7000007'
"""

# Rows per account and app.
ACCOUNT_BREAKDOWN = f"""
SELECT account, value, count(*) AS n FROM (SELECT {_ACCOUNT} AS account, app AS value FROM {_BASE})
WHERE account <> '' GROUP BY ALL
"""

# Per account, its app counts as a JSON array ordered by app.
ACCOUNT_BREAKDOWN_JSON = f"""
WITH b AS ({ACCOUNT_BREAKDOWN})
SELECT account, '[' || coalesce(string_agg(json_object(value, n)::VARCHAR, ',' ORDER BY value)
                               FILTER (WHERE value IS NOT NULL), '') || ']' AS counts
FROM b GROUP BY account
"""

# Longest gap between consecutive requests per account (earliest on ties).
ACCOUNT_ACTIVITY_GAPS = f"""
WITH r AS (SELECT {_ACCOUNT} AS account_id, ts FROM {_BASE} WHERE ts IS NOT NULL),
g AS (SELECT account_id, ts, ts - lag(ts) OVER (PARTITION BY account_id ORDER BY ts) AS gap,
             lag(ts) OVER (PARTITION BY account_id ORDER BY ts) AS prev
      FROM r WHERE account_id <> ''),
best AS (SELECT account_id, gap, prev AS gap_start, ts AS gap_end,
                row_number() OVER (PARTITION BY account_id ORDER BY gap DESC NULLS LAST, prev) AS rn
         FROM g)
SELECT b.account_id, CASE WHEN c.n > 1 THEN b.gap END AS gap,
  CASE WHEN c.n > 1 THEN b.gap_start END AS gap_start,
  CASE WHEN c.n > 1 THEN b.gap_end END AS gap_end, c.n AS requests
FROM best b JOIN (SELECT account_id, count(*) AS n FROM g GROUP BY 1) c USING (account_id)
WHERE b.rn = 1
"""
