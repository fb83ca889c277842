"""JSON Lines log envelopes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeloom.functions.text import decoded_file_path
from lakeloom.schemas import ENVELOPE_SCHEMA


# Names of landed log files: JSON Lines, plain or gzip (skips .tmp uploads).
LOG_FILE_GLOB = "{*.json,*.json.gz}"


def read_envelopes(spark: SparkSession, paths: str | Sequence[str],
                   recursive: bool = False, glob: str | None = None) -> DataFrame:
    """Envelopes ``{"_source": {...}}`` from plain or gzip JSON Lines files.

    The fixed schema avoids an inference pass over every input and keeps a
    batch missing some field from failing.  Malformed lines read as rows with
    a null ``_source`` (permissive mode).  Returns ``source_file`` (the path as
    the store lists it) and ``_source``.
    """
    if isinstance(paths, str):
        paths = [paths]
    reader = spark.read.schema(ENVELOPE_SCHEMA).option("mode", "PERMISSIVE")
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.json(list(paths))
    return df.select(decoded_file_path().alias("source_file"), "_source")
