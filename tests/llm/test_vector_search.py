import math
import random

import numpy as np
import pytest

from quarry.llm.vector_search import _keyed, search_shard, top_k, whole_numbers


def brute_force(rows, asked, k):
    pad = lambda a, b: sum(x * y for x, y in zip(a, b, strict=False))
    found = {}
    for q in asked:
        vector = next(v for i, v in rows if i == q)
        found[q] = sorted((-pad(vector, v), i) for i, v in rows if i != q)[:k]
    return {(q, n + 1, i, -s) for q, best in found.items() for n, (s, i) in enumerate(best)}


@pytest.mark.parametrize("size", [100, 1 << 30])
def test_equals_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr("quarry.llm.vector_search.SHARD", 150)
    monkeypatch.setattr("quarry.llm.vector_search.BLOCK", 7)
    monkeypatch.setattr("quarry.llm.vector_search.RING", 10)
    rng = random.Random(9)
    rows = [(i, [rng.randint(-size, size) for _ in range(rng.choice([6, 6, 6, 3, 0]))]) for i in range(500)]
    rows += [(i, [size] * 6) for i in range(500, 700)]  # one very common vector
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = top_k(df, df.where("vec_id % 50 = 0"), 5)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert {tuple(r) for r in found.collect()} == brute_force(rows, range(0, 700, 50), 5)


def test_few_rows_and_unusable_vectors(spark):
    rows = [(0, [0.5, -0.001]), (1, [1.0, 1.0]), (2, None), (3, [None, 1.0]), (4, [math.nan, 1.0]), (5, [math.inf, 1.0]), (None, [1.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, e array<float>").withColumn("vector", whole_numbers("e"))
    assert {r["vec_id"]: r["vector"] for r in df.collect()} == {0: [128, -1], 1: [256, 256], 2: None, 3: None, 4: None, 5: None, None: [256, 256]}
    assert [tuple(r) for r in top_k(df, df.where("vec_id % 50 = 0")).collect()] == [(0, 1, 1, 127 * 256)]
    assert top_k(df.where("false"), df).collect() == [] == top_k(df, df.where("false")).collect()


def test_rings_save_products_on_clustered_vectors():
    import pyarrow as pa

    rng = np.random.default_rng(1)
    centres = rng.integers(-300, 300, (16, 8))
    v = centres[rng.integers(0, 16, 8000)] + rng.integers(-3, 4, (8000, 8))
    longest = float((v ** 2).sum(axis=1).max())
    batch = pa.RecordBatch.from_arrays([pa.array(range(8000)), pa.array(v.tolist())], ["vec_id", "vector"])
    index = next(_keyed(centres, longest)([batch]))
    ids, best, computed = search_shard((np.arange(50), v[:50]), (np.arange(8000), v, index["pivot"].to_numpy(), index["distance"].to_numpy()), centres, longest, 5)
    scores = v[:50] @ v.T
    scores[np.arange(50), np.arange(50)] = -(1 << 40)
    assert (best == -np.sort(-scores, axis=1)[:, :5]).all()
    assert computed < 0.5 * 50 * 8000
