"""Matching statement lines to webhook events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def statement_event_ref(code: Column) -> Column:
    """A transaction code read as a whole number (after trimming); null otherwise."""
    t = F.trim(code)
    return F.when(F.regexp_like(t, F.lit(r"^[+-]?\d+$")), t.try_cast("bigint"))
