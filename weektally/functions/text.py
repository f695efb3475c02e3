"""Strict parsing of manually entered text. Whitespace means U+0009 to U+000D and U+0020."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_or_null(text: Column | str) -> Column:
    """Parse a signed 32-bit integer from ASCII digits, or return null if the text is invalid.

    Leading and trailing whitespace is allowed.
    """
    return F.regexp_extract(text, r"\A\s*+([+-]?[0-9]++)\s*+\z", 1).try_cast("int")


def int_or_zero(text: Column | str) -> Column:
    """Parse like ``int_or_null``, but return 0 for null or invalid input."""
    return F.coalesce(int_or_null(text), F.lit(0))


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(r"\S")


def null_if_empty(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only A to Z, so non-ASCII letters are never case-folded to ASCII."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
