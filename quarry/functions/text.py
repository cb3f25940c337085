"""Text comparison helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(c: Column | str) -> Column:
    """Key for comparing text ignoring case and trailing blanks, but not accents
    or leading blanks; it is also the form reports print (lower-cased, right-trimmed)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.rtrim(c))


def trim_fold(c: Column | str) -> Column:
    """Key ignoring case and blanks at both ends, used for short codes such as payment types."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))
