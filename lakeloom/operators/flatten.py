"""Envelope -> flat log row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.time import epoch_datetime, epoch_day
from lakeloom.schemas import FLAT_COLUMNS, FLAT_DATED_COLUMNS

# Flat column -> envelope field it is lifted from.
LIFTED = {"host": "_host", "logtype": "_logtype", "mac": "_mac", "file": "_file",
          "line": "_line", "ts": "_ts", "app": "_app", "ip": "_ip",
          "ipremote": "_ipremote", "level": "level", "lid": "_lid"}


def flat_columns(with_date: bool = False, source: str = "_source") -> list[Column]:
    """Column expressions of the flat row over an envelope struct column.

    Eleven ``_source`` fields lose their leading underscore; ``datetime`` is
    the UTC text of ``ts``; ``date`` (optional) is its UTC day; ``account`` is
    always null in the flat table (it is taken from the text by the request
    jobs).  ``_tag``, ``logsource``, ``program``, ``message`` and
    ``_multiline`` are not kept.
    """
    ts = F.col(f"{source}._ts")
    exprs = {name: F.col(f"{source}.{field}").alias(name) for name, field in LIFTED.items()}
    exprs["datetime"] = epoch_datetime(ts).alias("datetime")
    exprs["date"] = epoch_day(ts).alias("date")
    exprs["account"] = F.lit(None).cast("string").alias("account")
    order = FLAT_DATED_COLUMNS if with_date else FLAT_COLUMNS
    return [exprs[c] for c in order]


def flatten_envelope(envelopes: DataFrame, with_date: bool = False,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """One flat row per envelope; ``keep`` carries extra input columns along
    (for example ``source_file``) after the flat ones."""
    return envelopes.select(*flat_columns(with_date), *keep)
