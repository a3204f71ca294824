"""Text cleaning column expressions.

Raw text is kept exactly as delivered; these helpers clean it only where a
rule asks for it. White space means every Unicode white-space character
(tabs, no-break spaces, ideographic spaces and so on) plus the ASCII
separator controls that Python's ``str.strip`` also removes.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql import types as T

# Java regular-expression class of characters removed by trimming.
WHITE_SPACE_CLASS = r"[\p{IsWhite_Space}\x1c-\x1f]"

# Text values that mean "missing" before date parsing (exact, case-sensitive).
BLANK_TOKENS = ("", "nan")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, interior characters untouched."""
    return F.regexp_replace(_col(c), rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+\z", "")


def normalize_blanks(c: Column | str) -> Column:
    """Null for null, '' or 'nan'; otherwise the value with surrounding white space removed.

    A value made only of white space becomes ''. Applying it twice equals
    applying it once, except that '' then becomes null.
    """
    col = _col(c)
    return F.when(col.isNull() | col.isin(*BLANK_TOKENS), F.lit(None).cast("string")).otherwise(
        strip_white_space(col)
    )


def normalize_name_py(value: str | None) -> str | None:
    """Unicode NFC form, surrounding white space removed, lower-cased by Unicode rules."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip().lower()


@pandas_udf(T.StringType())
def normalize_name(names: pd.Series) -> pd.Series:
    """Vectorised :func:`normalize_name_py`.

    Spark has no Unicode normalisation built-in, so this is an Arrow-batched
    pandas UDF. Callers apply it to distinct names only, after aggregation,
    so the Python cost scales with the number of distinct spellings rather
    than with the number of rows.
    """
    return names.map(normalize_name_py, na_action="ignore")
