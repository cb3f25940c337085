"""Column masks for publishing data to restricted readers.

Each mask keeps the column's name and type and leaves NULL as NULL.  Masking is
a projection over the stored data: the stored values never change.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replacement for a fully hidden text value.
DEFAULT_TEXT_MASK = "xxxx"
# Suffix that replaces everything after an e-mail's first character.
EMAIL_MASK_SUFFIX = "XXX@XXXX.com"


def mask_default(c: Column | str) -> Column:
    """Hide a whole text value."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNotNull(), F.lit(DEFAULT_TEXT_MASK))


def mask_email(c: Column | str) -> Column:
    """Keep the first character (a whole Unicode character) and hide the rest."""
    c = F.col(c) if isinstance(c, str) else c
    return F.concat(F.substring(c, 1, 1), F.lit(EMAIL_MASK_SUFFIX))


def mask_random(c: Column | str, low: int = 50000, high: int = 75000, seed: int | None = None,
                data_type: str = "bigint") -> Column:
    """Replace a number by one drawn uniformly from ``low`` to ``high``, both included."""
    c = F.col(c) if isinstance(c, str) else c
    r = F.rand(seed) if seed is not None else F.rand()
    drawn = (F.lit(low) + F.floor(r * F.lit(high - low + 1))).cast(data_type)
    return F.when(c.isNotNull(), drawn)
