"""Date parsing for raw order-date text, as Spark column expressions.

Raw order dates arrive as free text in several layouts. Every parser here is
built from JVM-side built-ins (``rlike``, ``try_to_date``, ``try_cast``), so
parsing stays inside whole-stage code generation and never calls Python.

Each layout is guarded by an anchored regular expression before it is parsed,
so the shape is checked exactly (for example, a four-digit year) and
``try_to_date`` then checks that the date is a real calendar day. The first
layout whose shape matches and whose value is a real date wins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.functions.text import normalize_blanks, strip_white_space

# Layouts accepted by the strict parser of the extract step, in order.
# Each entry is (name, anchored shape, Spark datetime pattern).
STRICT_LAYOUTS = (
    ("D-M-YYYY", r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z", "d-M-yyyy"),
    ("D/M/YYYY", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z", "d/M/yyyy"),
    ("YYYY-M-D", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z", "yyyy-M-d"),
)

# Extra layouts of the lenient parser, tried after the strict ones, in order.
# Two-digit years are marked so the century rule can be applied.
LENIENT_EXTRA_LAYOUTS = (
    ("M/D/YYYY", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z", "M/d/yyyy", False),
    ("Mon-YY", r"^[A-Za-z]{3}-[0-9]{2}\z", "MMM-yy", True),
    ("Month-YY", r"^[A-Za-z]+-[0-9]{2}\z", "MMMM-yy", True),
    ("Mon YYYY", r"^[A-Za-z]{3} [0-9]{4}\z", "MMM yyyy", False),
    ("D Mon YYYY", r"^[0-9]{1,2} [A-Za-z]{3} [0-9]{4}\z", "d MMM yyyy", False),
)

# An ISO date followed by a time of day, such as '2018-12-04 00:00:00'.
ISO_DATE_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?\z"

# Two-digit years below this value mean 20YY, the rest 19YY.
TWO_DIGIT_YEAR_PIVOT = 69


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def century_fix(d: Column) -> Column:
    """Map a date parsed from a two-digit year into 1969..2068.

    Spark reads ``yy`` as 2000..2099; years from 20<pivot> on belong to the
    previous century.
    """
    return F.when(F.year(d) >= 2000 + TWO_DIGIT_YEAR_PIVOT, F.add_months(d, -1200)).otherwise(d)


def _layout_date(text: Column, shape: str, pattern: str) -> Column:
    return F.when(text.rlike(shape), F.try_to_date(text, pattern))


def parse_date_strict(c: Column | str) -> Column:
    """Strict order-date parser of the extract step.

    The whole text, untrimmed, must be D-M-YYYY, D/M/YYYY or YYYY-M-D (D and M
    with one or two digits, YYYY with exactly four) and a real calendar date.
    Anything else, including padded text, month names and trailing times,
    gives null. Day-first layouts read the day first: '02/04/2016' is 2 April.
    """
    text = _col(c)
    return F.coalesce(*[_layout_date(text, shape, pattern) for _, shape, pattern in STRICT_LAYOUTS])


def parse_date_lenient(c: Column | str) -> Column:
    """Lenient order-date parser of the in-memory transform step.

    The text is cleaned with :func:`normalize_blanks`, then the strict layouts
    are tried, then M/D/YYYY, Mon-YY, Month-YY, Mon YYYY, D Mon YYYY and an
    ISO date with a time of day. Month names match in any case; layouts
    without a day give the first of the month; two-digit years below 69 mean
    20YY, otherwise 19YY. Day-first wins an ambiguous date.
    """
    text = normalize_blanks(_col(c))
    attempts = [_layout_date(text, shape, pattern) for _, shape, pattern in STRICT_LAYOUTS]
    for _, shape, pattern, two_digit_year in LENIENT_EXTRA_LAYOUTS:
        parsed = _layout_date(text, shape, pattern)
        attempts.append(century_fix(parsed) if two_digit_year else parsed)
    attempts.append(
        F.when(
            text.rlike(ISO_DATE_TIME_SHAPE),
            F.to_date(F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz")),
        )
    )
    return F.coalesce(*attempts)


def coerce_date(
    c: Column | str, data_type: T.DataType, parser: Callable[[Column], Column] = parse_date_lenient
) -> Column:
    """Coerce a column of ``data_type`` to a date: dates pass, timestamps lose their time, text is parsed."""
    col = _col(c)
    if isinstance(data_type, T.DateType):
        return col
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(col)
    return parser(col)


__all__ = [
    "STRICT_LAYOUTS",
    "LENIENT_EXTRA_LAYOUTS",
    "century_fix",
    "coerce_date",
    "parse_date_lenient",
    "parse_date_strict",
    "strip_white_space",
]
