"""Request and webhook fields taken from the raw log text.

Every pattern is unanchored and takes its first match.  ``\\S`` is Java's
non-whitespace class, so tab, carriage return and newline end a token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker written in request_id for a line too short to parse.
ERRO = "ERRO"
# Lines shorter than this cannot hold the leading HH:mm:ss.SSS clock.
MIN_LINE_LENGTH = 12

# Patterns of the request fields.
REQUEST_ID_PATTERN = r"request_id=(\S*)"
LINE_TOKEN_PATTERN = r"line=\S*"
ACCOUNT_ID_PATTERN = r'account_id" => "([^"]*)"'
URI_PATTERN = r'\{"URI", "([^"]*)"'
# Marker and patterns of a multi-line webhook body.
WEBHOOK_MARKER = "body:%{"
WEBHOOK_ACCOUNT_PATTERN = r'"account" => "?([^",\s}]+)'
WEBHOOK_AMOUNT_PATTERN = r'"amount" => "?([^",\s}]+)'
WEBHOOK_DIRECTION_PATTERN = r'"direction" => "([^"]*)"'
WEBHOOK_EVENT_REF_PATTERN = r'"event_ref" => "?([^",\s}]+)'
WEBHOOK_KIND_PATTERN = r'"kind" => "([^"]*)"'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_clock(line) -> Column:
    """First 12 characters: the ``HH:mm:ss.SSS`` clock of the line."""
    return F.substring(_col(line), 1, MIN_LINE_LENGTH)


def _if_contains(line, literal: str, value: Column, otherwise: Column) -> Column:
    """``value`` when the line contains ``literal``; the cheap substring test
    spares the regular expression on the many lines that cannot match.
    Null lines stay null."""
    line = _col(line)
    return F.when(line.isNull(), F.lit(None)) \
        .when(F.contains(line, F.lit(literal)), value).otherwise(otherwise)


def extract_request_id(line) -> Column:
    """Token after the first ``request_id=``, with any repeated prefix removed."""
    token = F.regexp_extract(_col(line), REQUEST_ID_PATTERN, 1)
    return _if_contains(line, "request_id=", F.replace(token, F.lit("request_id="), F.lit("")),
                        F.lit(""))


def extract_line_token(line) -> Column:
    """Whole first ``line=...`` token (also inside ``deadline=``), else ``0``."""
    token = F.coalesce(F.regexp_substr(_col(line), F.lit(LINE_TOKEN_PATTERN)), F.lit("0"))
    return _if_contains(line, "line=", token, F.lit("0"))


def extract_account_id(line) -> Column:
    """Quoted value after ``account_id" => ``; empty if absent or unquoted."""
    return _if_contains(line, 'account_id" => "',
                        F.regexp_extract(_col(line), ACCOUNT_ID_PATTERN, 1), F.lit(""))


def extract_uri(line) -> Column:
    """Path inside ``{"URI", "..."}``; empty if absent."""
    return _if_contains(line, '{"URI", "', F.regexp_extract(_col(line), URI_PATTERN, 1),
                        F.lit(""))


def is_parseable(line) -> Column:
    """A line long enough to carry the clock; null lines are not."""
    line = _col(line)
    return line.isNotNull() & (F.length(line) >= MIN_LINE_LENGTH)


def request_fields(line) -> list[Column]:
    """The five request columns of a log line, in table order.

    A null or too-short line gives ``ERRO`` and four empty strings.
    """
    ok = is_parseable(line)

    def guard(value, bad):
        return F.when(ok, value).otherwise(F.lit(bad))

    return [
        guard(extract_request_id(line), ERRO).alias("request_id"),
        guard(extract_clock(line), "").alias("datetime"),
        guard(extract_account_id(line), "").alias("account_id"),
        guard(extract_uri(line), "").alias("uri"),
        guard(extract_line_token(line), "").alias("line"),
    ]


def _first(line, pattern) -> Column:
    value = F.regexp_extract(_col(line), pattern, 1)
    return F.when(value != "", value)


def webhook_fields(line) -> dict[str, Column]:
    """Typed fields of a webhook body line; every field is null on other lines."""
    body = F.contains(_col(line), F.lit(WEBHOOK_MARKER))

    def on_body(c):
        return F.when(body, c)

    return {
        "event_ref": on_body(_first(line, WEBHOOK_EVENT_REF_PATTERN).try_cast("bigint")),
        "account": on_body(_first(line, WEBHOOK_ACCOUNT_PATTERN)),
        "amount": on_body(_first(line, WEBHOOK_AMOUNT_PATTERN).try_cast("decimal(18,2)")),
        "direction": on_body(_first(line, WEBHOOK_DIRECTION_PATTERN)),
        "kind": on_body(_first(line, WEBHOOK_KIND_PATTERN)),
    }


def account_from_text(line) -> Column:
    """Account of a log line: the quoted ``account_id``, else a webhook body's account.

    Null when neither is present.
    """
    quoted = extract_account_id(line)
    return F.coalesce(F.when(quoted != "", quoted), webhook_fields(line)["account"])
