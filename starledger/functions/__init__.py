"""Column expressions used by the operators: date parsing, blanks, labels, names."""

from starledger.functions.dates import (
    century_fix,
    coerce_date,
    parse_date_lenient,
    parse_date_strict,
)
from starledger.functions.labels import calendar_month_start, first_number
from starledger.functions.text import normalize_blanks, normalize_name, strip_white_space

__all__ = [
    "calendar_month_start",
    "century_fix",
    "coerce_date",
    "first_number",
    "normalize_blanks",
    "normalize_name",
    "parse_date_lenient",
    "parse_date_strict",
    "strip_white_space",
]
