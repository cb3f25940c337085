"""As-of joins: each row meets the last known values at its time.

Only the distinct times of the left side are matched; the result is joined back by equality, so a wide fact
table is neither sorted nor mixed with the other side.  Time is cut into slices that separate tasks work on, and
each slice starts with the last values of the slices before it, so a key with many times is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(left: DataFrame, right: DataFrame, at: str, values: Sequence[str], by: Sequence[str] = (),
               known_at: str = "known_at", slice_by: str = "month") -> DataFrame:
    """Add to each row of ``left`` the ``values`` of the latest row of ``right`` that is not later than it.

    Both sides have the time column ``at`` (dates or timestamps) and the key columns ``by``.  Returns all rows and
    columns of ``left``, then ``known_at`` (the time of the matched row) and ``values``.  Rows before the first
    time of their key, and rows whose time or key is NULL, keep NULLs.  Of right rows with equal key and time the one with the largest
    values counts.  ``slice_by`` is a unit of ``date_trunc``: the span of time that one task matches for one key.
    """
    by = list(by)
    part = F.date_trunc(slice_by, F.col(at)).alias("_slice")
    known = F.struct(F.col(at).alias(known_at), *values)
    usable = F.col(at).isNotNull()
    moments = left.where(usable).select(*by, at).distinct().select(*by, part, at)
    points = right.where(usable).groupBy(*by, at).agg(F.max(known).alias("_known")).select(*by, part, at, "_known")

    closing = points.groupBy(*by, "_slice").agg(F.max("_known").alias("_known"))
    slices = moments.select(*by, "_slice", F.lit(None).cast(points.schema["_known"].dataType).alias("_known")).union(closing)
    slices = slices.groupBy(*by, "_slice").agg(F.max("_known").alias("_known"))
    before = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    opening = slices.select(*by, "_slice", F.lit(None).cast(left.schema[at].dataType).alias(at), F.last("_known", ignorenulls=True).over(before).alias("_known"))

    # At one time, known values come before the moments that look for them; a slice's opening comes first.
    rows = moments.withColumn("_known", F.lit(None).cast(points.schema["_known"].dataType)).withColumn("_asks", F.lit(True))
    rows = rows.union(points.union(opening).withColumn("_asks", F.lit(False)))
    so_far = Window.partitionBy(*by, "_slice").orderBy(F.asc_nulls_first(at), "_asks").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("_known", F.last("_known", ignorenulls=True).over(so_far)).where("_asks").select(*by, at, "_known.*")
    return left.join(found, [*by, at], "left").select(*[left[c] for c in left.columns], known_at, *values)
