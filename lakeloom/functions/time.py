"""Epoch-millisecond helpers that are exact in UTC whatever the session zone.

Days and hours are computed by integer arithmetic on the epoch value, so the
result does not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_date(ms) -> Column:
    """UTC calendar date of an epoch-millisecond value (DateType); null stays null."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(MS_PER_DAY)).cast("int"))


def epoch_day(ms) -> Column:
    """UTC day as ``yyyy-MM-dd`` text."""
    return epoch_date(ms).cast("string")


def epoch_hour(ms) -> Column:
    """Start of the UTC hour as a timestamp."""
    m = _col(ms)
    return F.timestamp_millis(m - F.pmod(m, F.lit(MS_PER_HOUR)))


def epoch_datetime(ms) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` in UTC followed by a fourth fraction digit ``0``.

    The flat log table keeps a four-digit fraction; the fourth digit is always
    zero because the source clock has millisecond resolution.
    """
    m = _col(ms)
    tod = F.pmod(m, F.lit(MS_PER_DAY))

    def two(x):
        return F.lpad(x.cast("string"), 2, "0")

    text = F.concat(
        epoch_day(m), F.lit(" "),
        two(F.floor(tod / MS_PER_HOUR)), F.lit(":"),
        two(F.floor(F.pmod(tod, F.lit(MS_PER_HOUR)) / 60_000)), F.lit(":"),
        two(F.floor(F.pmod(tod, F.lit(60_000)) / 1000)), F.lit("."),
        F.lpad(F.pmod(tod, F.lit(1000)).cast("string"), 3, "0"), F.lit("0"))
    return F.when(m.isNotNull(), text)


def load_stamp(now: _dt.datetime | None = None) -> tuple[Column, Column]:
    """Load time as (epoch ms, ISO-8601 text with ``Z``).

    ``now`` pins the clock for reproducible runs; otherwise one
    ``current_timestamp()`` feeds both columns.
    """
    if now is None:
        ms = F.unix_millis(F.current_timestamp())
    else:
        if now.tzinfo is None:
            now = now.replace(tzinfo=_dt.timezone.utc)
        ms = F.lit(int(now.timestamp() * 1000))
    iso = F.concat(
        epoch_day(ms), F.lit("T"),
        F.substring(epoch_datetime(ms), 12, 12), F.lit("Z"))
    return ms, iso


def file_day(text):
    """A ``yyyyMMdd`` text as a date; null unless it is a real day in exactly that form."""
    return F.when(F.regexp_like(text, F.lit(r"^[0-9]{8}\z")), F.try_to_date(text, "yyyyMMdd"))
