"""Reading sales-target month labels such as 'Apr-16' or '2016-04'.

Two readings exist. ``first_number`` is the historical rule: the value of the
first run of ASCII digits, so 'Apr-18' reads as 18. ``calendar_month`` reads
recognised calendar layouts as a real (year, month).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starledger.functions.dates import century_fix
from starledger.functions.text import strip_white_space

# Recognised calendar layouts of a month label, tried in order:
# (name, anchored shape, Spark datetime pattern, two-digit year).
CALENDAR_LABEL_LAYOUTS = (
    ("Mon-YY", r"^[A-Za-z]{3}-[0-9]{2}\z", "MMM-yy", True),
    ("Month-YY", r"^[A-Za-z]+-[0-9]{2}\z", "MMMM-yy", True),
    ("Mon YYYY", r"^[A-Za-z]{3} [0-9]{4}\z", "MMM yyyy", False),
    ("YYYY-MM", r"^[0-9]{4}-[0-9]{2}\z", "yyyy-MM", False),
    ("MM/YYYY", r"^[0-9]{2}/[0-9]{4}\z", "MM/yyyy", False),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_number(c: Column | str) -> Column:
    """Integer value of the first run of ASCII digits; null when there is none."""
    digits = F.regexp_extract(_col(c), r"([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def calendar_month_start(c: Column | str) -> Column:
    """First day of the month a label names, or null when no calendar layout matches.

    The label is trimmed; month names match in any case; a two-digit year
    below 69 means 20YY, otherwise 19YY.
    """
    text = strip_white_space(_col(c))
    attempts = []
    for _, shape, pattern, two_digit_year in CALENDAR_LABEL_LAYOUTS:
        parsed = F.when(text.rlike(shape), F.try_to_date(text, pattern))
        attempts.append(century_fix(parsed) if two_digit_year else parsed)
    return F.coalesce(*attempts)
