"""Column expressions against plain-Python versions over generated inputs."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakeloom.functions import epoch_datetime, epoch_day

EPOCH = dt.datetime(1970, 1, 1)


def py_datetime(ms):
    if ms is None:
        return None
    t = EPOCH + dt.timedelta(milliseconds=ms)
    return t.strftime("%Y-%m-%d %H:%M:%S.") + f"{t.microsecond // 1000:03d}0"


def py_amount(text):
    if text is None:
        return None
    t = text.strip(" ")
    if "," in t:
        t = t.replace(".", "").replace(",", ".")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", t):
        return None
    try:
        v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 16 else None


SETTINGS = settings(max_examples=5, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-2_000_000_000_000, 4_000_000_000_000)),
                min_size=1, max_size=200))
def test_epoch_text_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "ms long")
    got = [tuple(r) for r in df.select(epoch_datetime("ms"), epoch_day("ms")).collect()]
    want = [(py_datetime(v), None if v is None else py_datetime(v)[:10]) for v in values]
    assert got == want


amount_text = st.one_of(
    st.none(),
    st.from_regex(r"\A ?[+-]?\d{1,3}(\.\d{3}){0,3},\d{1,3} ?\Z"),
    st.from_regex(r"\A[+-]?\d{0,17}(\.\d{0,3})?\Z"),
    st.text(alphabet="0123456789.,-+ n/dx", max_size=12))
