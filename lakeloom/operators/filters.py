"""Row filters and column shaping."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def validate_year_month(year: int | str, month: int | str) -> tuple[str, str]:
    """Check a year (4 digits) and month (1-12); return them as ``yyyy``, ``MM``."""
    y, m = str(year).strip(), str(month).strip()
    if not (y.isdigit() and len(y) == 4):
        raise ValueError(f"year must have four digits, got {year!r}")
    if not (m.isdigit() and 1 <= int(m) <= 12):
        raise ValueError(f"month must be 1 to 12, got {month!r}")
    return y, f"{int(m):02d}"


def validate_day(day: str | _dt.date) -> str:
    """A ``yyyy-MM-dd`` day, checked."""
    if isinstance(day, _dt.date):
        return day.isoformat()
    return _dt.date.fromisoformat(str(day)).isoformat()



def filter_date_range(df: DataFrame, start, end, column: str = "date") -> DataFrame:
    """Rows whose stored day lies in ``[start, end]``; works as a partition filter."""
    lo, hi = validate_day(start), validate_day(end)
    if lo > hi:
        raise ValueError(f"empty range {lo} .. {hi}")
    return df.where(F.col(column).between(F.lit(lo), F.lit(hi)))


def exclude_month(df: DataFrame, year, month, column: str = "datetime") -> DataFrame:
    """Drop rows whose ``column`` text starts with ``yyyy-MM``; null stays."""
    y, m = validate_year_month(year, month)
    prefix = f"{y}-{m}"
    return df.where(~F.coalesce(F.startswith(F.col(column), F.lit(prefix)), F.lit(False)))


def drop_total_rows(df: DataFrame, column: str, marker: str) -> DataFrame:
    """Drop rows whose ``column`` equals ``marker`` exactly, or is null or empty."""
    c = F.col(column)
    return df.where(c.isNotNull() & (c != "") & (c != F.lit(marker)))


def filter_open_range(df: DataFrame, column: str, lo: float, hi: float) -> DataFrame:
    """``lo < column < hi`` with the column widened to double."""
    c = F.col(column).cast("double")
    return df.where((c > F.lit(float(lo))) & (c < F.lit(float(hi))))




def cast_column(df: DataFrame, name: str, dtype: str) -> DataFrame:
    """Cast a column in place; text that does not fit becomes null."""
    return df.withColumn(name, F.col(name).try_cast(dtype))
