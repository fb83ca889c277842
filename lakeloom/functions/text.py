"""Small text helpers for feed files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """An empty CSV field reads as null; everything else is kept verbatim."""
    c = _col(c)
    return F.when(c != "", c)



def decoded_file_path() -> Column:
    """The path of the file a row was read from, as the store lists it.

    ``_metadata.file_path`` is URI-encoded (a space is ``%20``); listings and
    ledgers hold the decoded form.  A literal ``+`` is protected before
    decoding so it is not turned into a space.
    """
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def decoded_name(path) -> Column:
    """Last path segment, URL-decoded; as it stands if it isn't URL-encoded."""
    name = file_name_of(path)
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)


def file_name_of(path) -> Column:
    """Last path segment."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)
