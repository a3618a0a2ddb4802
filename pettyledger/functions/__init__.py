"""Column expressions shared by the operators. None of them needs a Python UDF."""

from pettyledger.functions.text import clean_text, contains_any, match_key, or_blank, null_if_blank
from pettyledger.functions.dates import canonical_date_text, parse_date_text, month_name, utc_date
from pettyledger.functions.amounts import (
    is_numeral, parse_amount, parse_money, or_zero, format_money, round_half_even,
)

__all__ = [
    "clean_text", "contains_any", "match_key", "or_blank", "null_if_blank",
    "canonical_date_text", "parse_date_text", "month_name", "utc_date",
    "is_numeral", "parse_amount", "parse_money", "or_zero", "format_money", "round_half_even",
]
