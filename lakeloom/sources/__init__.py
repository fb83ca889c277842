"""Readers.  Each returns a DataFrame; none pulls rows to the driver."""
from lakeloom.sources.files import file_manifest, filter_data_files, normalise_listing
from lakeloom.sources.logs import read_envelopes
from lakeloom.sources.tables import read_parquet, read_table, sql_over

__all__ = [
    "file_manifest", "filter_data_files", "normalise_listing",
     "read_envelopes", "read_parquet",
    "read_table", "sql_over",
]
