"""Writers.  Paths are any Hadoop-compatible URI."""

from lakeloom.sinks.writers import (
    append_parquet, ledger_append, overwrite_parquet, overwrite_partitioned,
    paths_overlap, truncate_table, write_json_lines_by_file)

__all__ = ["append_parquet", "ledger_append", "overwrite_parquet", "overwrite_partitioned",
           "paths_overlap", "truncate_table", "write_json_lines_by_file"]
