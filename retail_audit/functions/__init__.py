"""Column expressions shared by the jobs: text cleanup, money, dates, hashing."""

from retail_audit.functions.dates import parse_event_ts, parse_strict_dmy
from retail_audit.functions.fingerprint import fingerprint
from retail_audit.functions.money import parse_amount
from retail_audit.functions.numeric import pct_half_up, ratio_half_up
from retail_audit.functions.text import (
    MISSING_TOKENS,
    TEXT_REPAIRS,
    WHITESPACE_CLASS,
    clean_text,
    repair_text_expr,
    strip_space,
)

__all__ = [
    "MISSING_TOKENS",
    "TEXT_REPAIRS",
    "WHITESPACE_CLASS",
    "clean_text",
    "fingerprint",
    "parse_amount",
    "parse_event_ts",
    "parse_strict_dmy",
    "pct_half_up",
    "ratio_half_up",
    "repair_text_expr",
    "strip_space",
]
