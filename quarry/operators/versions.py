"""Attribute version histories (type-2 slowly changing dimensions)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_runs(points: DataFrame, key: str, ts: str, attributes: Sequence[str]) -> DataFrame:
    """Collapse time-ordered attribute observations into versions with validity bounds.

    ``points`` holds one observation per (key, ts).  A version is a maximal run
    of consecutive observations of a key with equal attributes (NULL equal to
    NULL).  ``valid_from`` is the run's first time and ``valid_to`` the next
    version's ``valid_from`` (NULL for the newest).  The windows partition by
    key, so each key's history is handled by one task.
    """
    w = Window.partitionBy(key).orderBy(ts)
    same = F.lit(True)
    for a in attributes:
        same = same & F.col(a).eqNullSafe(F.lag(a).over(w))
    flagged = points.withColumn("_start", (F.row_number().over(w) == 1) | ~same)
    starts = flagged.filter(F.col("_start"))
    return (starts.withColumn("valid_to", F.lead(ts).over(w))
                  .select(key, *attributes, F.col(ts).alias("valid_from"), "valid_to"))
