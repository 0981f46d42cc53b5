"""Flag text to boolean."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings after trimming and lower-casing.
TRUE_TEXT = ("1", "true")
FALSE_TEXT = ("0", "false")


def strip_space(c) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def flag(c) -> Column:
    """``1``/``true`` → true, ``0``/``false`` → false, in any case and padding; else NULL."""
    text = F.lower(strip_space(c))
    return F.when(text.isin(*TRUE_TEXT), F.lit(True)).when(text.isin(*FALSE_TEXT), F.lit(False))
