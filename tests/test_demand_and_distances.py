import math
import random

import pytest
from pyspark.sql import functions as F

from compare import diff
from quarry.operators import nearest as grid
from quarry.operators.nearest import nearest


@pytest.mark.parametrize("few", [0, 5, grid.FEW])
def test_nearest_equals_all_pairs(spark, monkeypatch, few):
    monkeypatch.setattr(grid, "FEW", few)
    rng = random.Random(4)
    spots = [(n, rng.choice("ab"), rng.uniform(-90, 90), rng.uniform(-180, 180)) for n in range(60)]
    spots += [(n, "a", 48.8 + rng.random() / 50, 2.3 + rng.random() / 50) for n in range(60, 120)]
    spots += [(120, "a", 10.0, 179.99), (121, "a", 10.0, -179.99), (122, "a", 90.0, 0.0), (123, "a", 89.99, 120.0),  # date line, pole
              (124, "b", 1.0, 1.0), (125, "b", 1.0, 1.0), (126, "b", 1.0, 1.0), (127, "b", None, 1.0), (128, "alone", 1.0, 1.0)]
    df = spark.createDataFrame(spots, "id int, area string, lat double, lon double")

    def km(a, b):
        (p, q), (r, s) = [[math.radians(x) for x in row[2:]] for row in (a, b)]
        return 2 * 6371 * math.asin(math.sqrt(min(1, math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2)))

    placed = [s for s in spots if s[2] is not None]
    want = {a[0]: min((km(a, b), b[0]) for b in placed if a[1] == b[1] and a[0] != b[0]) for a in placed if a[1] != "alone"}
    found = {r["id"]: (r["distance_km"], r["nearest_id"]) for r in nearest(df, df, ["area"]).collect()}
    assert {k: v[1] for k, v in found.items()} == {k: v[1] for k, v in want.items()}
    assert all(math.isclose(found[k][0], want[k][0], rel_tol=1e-9, abs_tol=1e-6) for k in want)
    assert nearest(df.where("false"), df, ["area"]).collect() == []


def test_small_cells_are_measured_without_another_split(spark, monkeypatch):
    named, km = [], grid.distance_km
    monkeypatch.setattr(grid, "distance_km", lambda *at: named.append(1) or km(*at))
    rows = [(n, "a", 48.8 + n / 1000, 2.3) for n in range(50)]
    rows += [rows[7], rows[7], (60, None, 48.8, 2.3), (61, "a", 48.8 + 7 / 1000, 2.3)]  # repeated, without an area, at a taken spot
    df = spark.createDataFrame(rows, "id int, area string, lat double, lon double")
    found = {r["id"]: r["nearest_id"] for r in nearest(df.where("id IN (0, 7, 30, 49, 60, 61)"), df, ["area"]).collect()}
    assert found.pop(30) in (29, 31) and found == {0: 1, 7: 61, 49: 48, 61: 7}
    assert len(named) == 3  # two candidates named by each cell of one grid, then all in the cells left


def test_nearest_measures_few_distances_in_a_crowd(spark, monkeypatch):
    measured = spark.sparkContext.accumulator(0)

    def km(*degrees):
        measured.add(1)
        lat, lon, other_lat, other_lon = map(math.radians, degrees)
        half = math.sin((other_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(other_lat) * math.sin((other_lon - lon) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(half))

    monkeypatch.setattr(grid, "distance_km", F.udf(km, "double"))
    rng = random.Random(5)
    spots = [(n, "a", 48.8 + rng.random() / 200, 2.3 + rng.random() / 200) for n in range(1200)]
    spots += [(n, "a", 48.802, 2.302) for n in range(1200, 1600)]  # many at one spot
    df = spark.createDataFrame(spots, "id int, area string, lat double, lon double")
    found = {r["id"]: r["nearest_id"] for r in nearest(df.where("id % 2 = 0"), df, ["area"]).collect()}
    assert len(found) == 800 and found[1200] == 1201 and all(found[n] == 1200 for n in range(1202, 1600, 2))
    assert measured.value < 100 * 800
