"""Exact top-k search by inner product with a pivot-distance index.

One more component makes all indexed vectors equally long, so the largest inner product is the
smallest distance.  The index keys every vector by its nearest pivot and its distance to it.  A search
starts in the ring of distances that can hold the nearest vectors and expands to further rings as
long as the triangle inequality lets them hold a better one.

Vectors are dealt to shards and queries to blocks; a task searches one shard for one block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.scratch import stored
from quarry.session import ship_quarry

PIVOTS = 16  # chosen by a hash of their id; any choice gives exact results
SHARD, BLOCK = 16384, 2048  # vectors searched and queries asked in one task
RING = 256  # vectors in a ring
_EXACT = float(1 << 53)


def whole_numbers(vector: Column | str, scale: int = 256) -> Column:
    """floor(scale * x) for every component; null for vectors that are null or hold null or non-finite components."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def matrix(vectors: pa.ChunkedArray | pa.Array, width: int = 0) -> np.ndarray:
    """Rows of equal length; shorter vectors are filled up with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    ends = np.cumsum([0, *vectors.value_lengths().to_numpy(zero_copy_only=False)])
    sizes, values = np.diff(ends), vectors.flatten().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(sizes), max([width, *sizes.tolist()])), np.int64)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = values
    return rows


def _products(a: np.ndarray, b: np.ndarray, longest: float) -> np.ndarray:
    """Integer inner products, exact within the range of long and cut off at its ends."""
    if longest < _EXACT:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return np.clip(a.astype(object) @ b.astype(object).T, -(1 << 63), (1 << 63) - 1).astype(np.int64)


def _keyed(pivots: np.ndarray, longest: float):
    """Add each vector's nearest pivot and its distance; ``longest`` is the largest squared length."""
    extra = np.sqrt(np.maximum(0, longest - (pivots.astype(np.float64) ** 2).sum(axis=1)))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                v = matrix(batch["vector"], pivots.shape[1]).astype(np.float64)
                own = np.sqrt(np.maximum(0, longest - (v ** 2).sum(axis=1)))
                away = np.sqrt(np.maximum(0, 2 * longest - 2 * (v @ pivots.astype(np.float64).T + own[:, None] * extra)))
                near = away.argmin(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near, pa.int32()), pa.array(away[np.arange(len(near)), near])],
                                                 ["vec_id", "vector", "pivot", "distance"])
    return keyed


def search_shard(queries: tuple[np.ndarray, np.ndarray], shard: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray],
                 pivots: np.ndarray, longest: float, k: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Ids and scores of each query's best ``k`` in the shard (id -1 where there are fewer), and the products computed."""
    (asked, q), (ids, v, pivot, distance) = queries, shard
    order = np.lexsort((distance, pivot))
    starts = np.flatnonzero(np.concatenate(([True], np.diff(pivot[order]) != 0)))
    rings = [order[a:b][i:i + RING] for a, b in zip(starts, [*starts[1:], len(order)], strict=True) for i in range(0, b - a, RING)]
    rings = [r[np.argsort(ids[r], kind="stable")] for r in rings]

    # The best score that a ring can hold for a query, from the distance between the query and the ring.
    length = (q.astype(np.float64) ** 2).sum(axis=1)[:, None]
    to_pivot = np.sqrt(np.maximum(0, length + longest - 2 * (q.astype(np.float64) @ pivots.astype(np.float64).T)))
    near = np.stack([to_pivot[:, pivot[r[0]]] for r in rings], axis=1)
    low, high = np.array([distance[r].min() for r in rings]), np.array([distance[r].max() for r in rings])
    gap = np.maximum(0, np.maximum(near - high, low - near) - 1e-6 * (1 + near))
    bound = (length + longest - gap ** 2) / 2 + 1e-6 * (1 + longest)
    if longest >= _EXACT:
        bound[:] = np.inf

    best_ids, best = np.full((len(asked), k), -1, np.int64), np.full((len(asked), k), -(1 << 63), np.int64)
    done, computed = np.zeros(bound.shape, bool), 0

    def expand(r: int, who: np.ndarray) -> None:
        found = np.broadcast_to(ids[rings[r]], (len(who), len(rings[r])))
        own = found == asked[who, None]
        all_ids = np.concatenate((best_ids[who], np.where(own, -1, found)), axis=1)
        scores = np.concatenate((best[who], np.where(own, -(1 << 63), _products(q[who], v[rings[r]], longest))), axis=1)
        cut = np.partition(scores, -k, axis=1)[:, -k]
        for row, (query, least) in enumerate(zip(who, cut, strict=True)):
            some = np.flatnonzero((scores[row] >= least) & (all_ids[row] != -1))
            some = some[np.lexsort((all_ids[row, some], -scores[row, some].astype(np.float64) if longest < _EXACT else ~scores[row, some]))][:k]
            best_ids[query, :len(some)], best[query, :len(some)] = all_ids[row, some], scores[row, some]
        done[who, r] = True

    first = bound.argmax(axis=1)
    for r in np.unique(first):
        who = np.flatnonzero(first == r)
        expand(r, who)
        computed += len(who) * len(rings[r])
    for r in np.argsort(-bound.max(axis=0), kind="stable"):
        who = np.flatnonzero(~done[:, r] & ((bound[:, r] >= best[:, -1]) | (best_ids[:, -1] == -1)))
        if len(who):
            expand(r, who)
            computed += len(who) * len(rings[r])
    return best_ids, best, computed


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query.

    Both tables have ``vec_id`` (long) and ``vector`` (array of long); other columns are ignored, and so are
    rows with a null in either.  Shorter vectors count as filled up with zeros.  A query never finds its own
    vec_id.  Returns query_id, rank (from 1), vec_id and score, all if there are fewer than ``k``; ties go to the
    smaller vec_id.  Rows that repeat a vec_id are candidates each; repeated queries are asked once.
    """
    ship_quarry(vectors.sparkSession)
    usable = "vec_id is not null and vector is not null"
    vectors = stored(vectors.select("vec_id", "vector").where(usable), "vectors")
    queries = stored(queries.select("vec_id", "vector").where(usable).dropDuplicates(["vec_id"]), "queries")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    longest = float(vectors.agg(F.max(square)).first()[0] or 0.0)
    widest = vectors.union(queries).agg(F.max(F.size("vector"))).first()[0] or 0
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("vector").toArrow()
    pivots = matrix(chosen["vector"], widest) if chosen.num_rows else np.zeros((1, widest), np.int64)
    shards, blocks = -(-vectors.count() // SHARD) or 1, -(-queries.count() // BLOCK) or 1

    index = vectors.mapInArrow(_keyed(pivots, longest), "vec_id long, vector array<long>, pivot int, distance double")
    spread = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # A stated query set against all rows, in blocks: each shard meets each block of queries once.
    index = index.withColumn("shard", F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int")).withColumn("block", every(blocks))
    asked = queries.withColumn("block", spread(blocks, 1)).withColumn("shard", every(shards))

    def search(own: pa.Table, block: pa.Table) -> pa.Table:
        columns = {"query_id": [], "vec_id": [], "score": []}
        if own.num_rows and block.num_rows:
            ids = block["vec_id"].to_numpy()
            best_ids, best, _ = search_shard((ids, matrix(block["vector"], widest)), (own["vec_id"].to_numpy(), matrix(own["vector"], widest), own["pivot"].to_numpy(),
                                             own["distance"].to_numpy()), pivots, longest, k)
            some = best_ids != -1
            columns = {"query_id": np.broadcast_to(ids[:, None], some.shape)[some], "vec_id": best_ids[some], "score": best[some]}
        return pa.table({c: pa.array(x, pa.int64()) for c, x in columns.items()})

    found = index.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
