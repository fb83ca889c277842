"""DuckDB reference SQL for the landing queries in ``landing``."""

_CANDIDATES = """(SELECT DISTINCT path FROM landing_files
  WHERE starts_with(path, 's3a://lake-landing-raw/logs/') AND NOT ends_with(path, '/')
    AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '_')
    AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.'))"""

# Listed log objects that no ledger row records.
PENDING_FILES = f"""
SELECT path FROM {_CANDIDATES} WHERE path NOT IN (SELECT fileSourceName FROM load_ledger)
"""

# Listed log objects that some ledger row records.
LOADED_FILES = f"""
SELECT path FROM {_CANDIDATES} WHERE path IN (SELECT fileSourceName FROM load_ledger)
"""

# Objects under the log root with size and modification time.
FILE_MANIFEST = f"""
SELECT path, max(length) AS length, max(modified) AS modified FROM landing_files
WHERE path IN {_CANDIDATES} GROUP BY path
"""

# Order-feed objects ending in .csv.
FILTER_DATA_FILES = """
SELECT DISTINCT path FROM landing_files
WHERE starts_with(path, 's3a://lake-landing-feeds/cards/orders/') AND ends_with(path, '.csv')
"""

# Ledger names recorded twice, under several apps, or not listed.
LEDGER_AUDIT = """
SELECT fileSourceName, count(*) AS entries, count(DISTINCT appName) AS apps,
  min(timestamp) AS first_load, max(timestamp) AS last_load,
  fileSourceName IN (SELECT path FROM landing_files) AS listed
FROM load_ledger GROUP BY fileSourceName
HAVING count(*) > 1 OR count(DISTINCT appName) > 1 OR NOT listed
"""

# Ledger entries, distinct files and first/last load per bucket and load day.
LEDGER_LOAD_HISTORY = """
SELECT appName, CAST(epoch_ms(timestamp) AS DATE) AS load_day, count(*) AS entries,
  count(DISTINCT fileSourceName) AS files, min(timestamp) AS first_load,
  max(timestamp) AS last_load
FROM load_ledger GROUP BY 1, 2
"""

# What each load run loaded, appended, replayed and left unrecorded.
LEDGER_REPLAY_REPORT = """
WITH w AS (SELECT run_id, fileSourceName AS f, min(written) AS written FROM load_runs GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY f ORDER BY written, run_id) AS nth,
        (SELECT count(*) FROM log_records l WHERE l.source_file = w.f) AS n,
        f NOT IN (SELECT fileSourceName FROM load_ledger) AS missing FROM w)
SELECT run_id, min(written) AS started, count(*) FILTER (f IS NOT NULL AND nth = 1) AS files_loaded,
  coalesce(sum(n) FILTER (f IS NOT NULL AND nth = 1), 0) AS rows_appended,
  count(*) FILTER (f IS NOT NULL AND nth > 1) AS replays, count(*) FILTER (f IS NOT NULL AND missing) AS unrecorded
FROM r GROUP BY run_id
"""
