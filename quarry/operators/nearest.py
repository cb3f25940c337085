"""Nearest neighbours on the globe, by equality joins on a grid that is refined only where an answer can lie.

Positions are points on a sphere, so cells behave alike at the poles and at the date line.  Every cell names two of its candidates.
The nearest one named so far bounds a place's answer, which leaves a few cells around the place; only these are split further, until
they hold few candidates each, whose distances are measured.  The work for a place thus hardly depends on how crowded its surroundings are.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.workspace import shared_root

EARTH_KM = 6371.0
SMALLEST_KM = 1e-6  # cells this small are split into their single candidates
ROUNDING_KM = 1e-6
FEW = 100  # another split costs about as much as measuring so many distances for each place and cell left
MOST = 10_000  # candidates of one cell that are measured together


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance of two places given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _axes() -> list[Column]:
    lat, lon = F.radians("lat"), F.radians("lon")
    return [axis * EARTH_KM for axis in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def nearest(places: DataFrame, candidates: DataFrame, by: Sequence[str], split: int = 4) -> DataFrame:
    """The nearest other candidate of each place among those with equal ``by``.

    Both sides have ``id``, ``lat`` and ``lon`` (degrees) and the columns ``by``; id and ``by`` identify a place.  Returns
    ``by``, id, nearest_id and distance_km for the places that have one; of equally near candidates the smallest id
    counts.  Rows with a NULL position or key take no part.  Each grid's cells are ``split``
    times (a power of two) narrower than the last one's.
    """
    shared_root(places.sparkSession)
    by = list(by)
    known = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    at, cell, parent = ["_ax", "_ay", "_az"], ["_x", "_y", "_z"], ["_px", "_py", "_pz"]
    # Of candidates at one spot only the smallest id counts, or the next one for the candidate itself.
    spot = Window.partitionBy(*by, "lat", "lon").orderBy("id")
    ranks = {"_nth": F.dense_rank().over(spot), "_row": F.row_number().over(spot), "_rank": F.rank().over(spot)}
    candidates = (candidates.where(known).select(*by, "id", "lat", "lon").withColumns(ranks)
                  .where("_nth <= 2 AND _row = _rank")  # the first of rows with the same id
                  .select(*by, "id", "lat", "lon").checkpoint())
    asking = places.where(known).select(*by, "id", "lat", "lon", F.lit(None).cast("double").alias("_reach"), *[F.lit(0).cast("long").alias(p) for p in parent])
    one = F.struct(F.col("id"), F.col("lat"), F.col("lon"))
    widest = candidates.select(F.greatest(*[F.max(axis) - F.min(axis) for axis in _axes()])).first()[0] or 0.0
    first = 2 * EARTH_KM
    while first / split > max(widest, SMALLEST_KM):  # start with the few cells that hold all candidates
        first /= split
    answers, km = [], first
    while True:
        cells = candidates.select("*", *[F.floor(axis / km).alias(c) for axis, c in zip(_axes(), cell, strict=True)])
        cells = (cells.groupBy(*by, *cell, *(["id", "lat", "lon"] if km < SMALLEST_KM else []))
                 .agg(F.count("*").alias("_n"), F.min(one).alias("_first"), F.max(one).alias("_last"))
                 .select(*by, *cell, "_n", "_first", "_last",
                         *[(F.lit(0).cast("long") if km == first else F.floor(F.col(c) / split)).alias(p) for c, p in zip(cell, parent, strict=True)]))
        here = asking.select("*", *[axis.alias(a) for axis, a in zip(_axes(), at, strict=True)])
        gaps = [F.greatest(F.col(c) * km - F.col(a), F.col(a) - (F.col(c) + 1) * km, F.lit(0.0)) for a, c in zip(at, cell, strict=True)]
        gap = F.sqrt(sum(g * g for g in gaps))  # a straight line, so never longer than the way on the globe
        near = here.join(cells, [*by, *parent]).withColumn("_gap", gap).where(F.col("_reach").isNull() | (F.col("_gap") <= F.col("_reach") + ROUNDING_KM))
        named = [F.when(F.col(f"{c}.id") != F.col("id"), F.struct(distance_km(F.col("lat"), F.col("lon"), F.col(f"{c}.lat"), F.col(f"{c}.lon")).alias("distance_km"),
                                                                  F.col(f"{c}.id").alias("nearest_id"))) for c in ("_first", "_last")]
        met = near.select(*by, "id", "lat", "lon", *cell, "_n", "_gap", F.least(*named).alias("_best"))
        reach = F.min("_best.distance_km").over(Window.partitionBy(*by, "id"))
        met = met.withColumn("_reach", reach).where(F.col("_best").isNotNull() & (F.col("_gap") <= F.col("_reach") + ROUNDING_KM)).checkpoint()
        answers.append(met.where("_n <= 2").select(*by, "id", "_best"))
        left = met.where("_n > 2")
        asking = left.select(*by, "id", "lat", "lon", "_reach", *[F.col(c).alias(p) for c, p in zip(cell, parent, strict=True)])
        mean, most = left.agg(F.avg("_n"), F.max("_n")).first()
        if most is None or (mean <= FEW and most <= MOST):
            if most is not None:
                inside = candidates.select(*by, F.col("id").alias("nearest_id"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon"),
                                           *[F.floor(axis / km).alias(p) for axis, p in zip(_axes(), parent, strict=True)])
                measured = (asking.join(inside, [*by, *parent]).where("id <> nearest_id")
                            .withColumn("distance_km", distance_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon"))))
                answers.append(measured.where(F.col("distance_km") <= F.col("_reach") + ROUNDING_KM)
                               .select(*by, "id", F.struct("distance_km", "nearest_id").alias("_best")).checkpoint())
            return (reduce(DataFrame.union, answers).groupBy(*by, "id").agg(F.min("_best").alias("_n"))
                    .select(*by, "id", "_n.nearest_id", "_n.distance_km"))
        km /= split
