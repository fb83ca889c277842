"""Column -> Column expressions.  All built-in Spark functions, so every one
runs inside whole-stage codegen with no Python worker."""
from lakeloom.functions.requests import (
    ERRO, account_from_text, extract_account_id, extract_clock, extract_line_token,
    extract_request_id, extract_uri, request_fields, webhook_fields)
from lakeloom.functions.text import blank_to_null
from lakeloom.functions.time import (
    epoch_date, epoch_datetime, epoch_day, epoch_hour, load_stamp)

__all__ = [
    "ERRO", "account_from_text", "blank_to_null",
    "epoch_date", "epoch_datetime", "epoch_day", "epoch_hour",
    "extract_account_id", "extract_clock", "extract_line_token", "extract_request_id",
    "extract_uri", "load_stamp", "request_fields",
    "webhook_fields",
]
