"""Value tests and tolerant conversions."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Optional sign and digits, optionally followed by '.' and zeros only.
_WHOLE_NUMBER_TEXT = r"^([+-]?\d+)(\.0*)?\z"
_UNSIGNED_NUMBER_TEXT = r"^(\d+)(\.0*)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_one_of(c: Column | str, values: Iterable[str]) -> Column:
    """Exact, case-sensitive equality with any of the values; NULL for a NULL input."""
    return _col(c).isin(*list(values))


def label_if(condition: Column, when_true: object = True, when_false: object = False) -> Column:
    """Two-way conditional in which an unknown (NULL) condition takes the else branch."""
    return F.when(condition, F.lit(when_true)).otherwise(F.lit(when_false))


def parse_int_text(text: Column | str, signed: bool = True) -> Column:
    """32-bit integer from text, or NULL when the text is not a whole number that fits.

    Leading and trailing blanks are ignored, and a trailing '.' with zeros is
    allowed ('12.0'). Anything else, including empty text, 'N/A', other
    fractions and numbers outside the int range, gives NULL and never an error.
    Without ``signed``, so does a number with a sign.
    """
    trimmed = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    # No match extracts '', which try_cast also turns into NULL.
    return F.regexp_extract(trimmed, _WHOLE_NUMBER_TEXT if signed else _UNSIGNED_NUMBER_TEXT, 1).try_cast("int")


@F.pandas_udf(StringType())
def plain_text(values: pd.Series) -> pd.Series:
    """Lower case, composed accents and single plain spaces inside; blank text is NULL.

    Spark has no function that composes accents, so this runs in Python. Group
    rows first, as there are far fewer spellings than rows.
    """
    plain = {text: " ".join(unicodedata.normalize("NFC", text.lower()).split()) or None for text in values.unique() if text is not None}
    return pd.Series([plain.get(text) for text in values], dtype=object)
