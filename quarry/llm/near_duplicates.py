"""Near-duplicate documents by MinHash.

1. One pass over the texts gives each document the number of its shingles, a digest of its
   shingle set, and a key for each band of its universal hash minima.
2. Documents with equal sets collapse into their smallest id.
3. Documents that share a band key are joined to the smallest id under that key; the components of
   these links are candidate groups, which hold every pair that shares a band.
4. Within a candidate group, pairs whose signatures are alike are confirmed on the full shingle
   sets.  Large groups are dealt out as pairs of blocks, so no task holds a whole group, and each
   task returns a spanning forest of the links it found, never all of them.
5. The components of the confirmed links label the documents.

A pair with similarity s shares one of b bands of r minima with probability 1 - (1 - s^r)^b.
``banding`` takes r and b so that a pair at the threshold is missed once in a million times; for 0.85
these are 8 and 44, and pairs below 0.25 hardly ever meet.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.scratch import broadcast_if_few, stored
from quarry.llm.words import mixed, shingle_set
from quarry.session import ship_quarry

MISSED = 1e-6
HASHES = 360  # most minima taken of a document
BLOCK = 600_000  # shingles, and 1,000 more per document, in a block of a large candidate group
_COLUMNS = 1 << 13  # shingles compared at a time

SIGNED = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()), ("keys", pa.list_(pa.int64()))])
MEMBERS = pa.schema([("doc_id", pa.int64()), ("candidate", pa.int64()), ("blocks", pa.int32()),
                     ("signature", pa.binary()), ("shingles", pa.binary())])


def banding(percent: int) -> tuple[int, int]:
    """Minima in a band, and bands, for a threshold: as many minima as HASHES allows."""
    bands = lambda rows: math.ceil(math.log(MISSED) / math.log1p(-min(0.999, percent / 100) ** rows))
    rows = max([1, *(r for r in range(1, 17) if r * bands(r) <= HASHES)])
    return rows, bands(rows)


def minima(shingles: np.ndarray, count: int) -> np.ndarray:
    """The least value of ``count`` universal hash functions a * x + b over the shingles."""
    seeds = mixed(np.arange(1, 2 * count + 1, dtype=np.uint64)).astype(np.uint32)
    a, b = (seeds[:count] | np.uint32(1))[:, None], seeds[count:][:, None]
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(count, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(x), 1024):
        values = a * x[None, at: at + 1024]
        values += b
        np.minimum(least, values.min(axis=1), out=least)
    return least


def _sliced(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _signed(size: int, rows: int, bands: int):
    def row(doc_id: int | None, text: str | None) -> tuple:
        shingles = shingle_set(text, size)
        if not len(shingles) or doc_id is None:
            return doc_id, len(shingles), None, None
        keys = np.arange(1, bands + 1, dtype=np.uint64)
        for column in minima(shingles, bands * rows).reshape(bands, rows).T:
            keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
        return doc_id, len(shingles), hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), keys.view(np.int64)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _sliced(batches, 2000):
            yield _batch([row(*x) for x in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True)], SIGNED)
    return signed


def _with_sets(size: int, hashes: int):
    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _sliced(batches, 500):
            rows = []
            for doc_id, candidate, blocks, text in zip(*(part[c].to_pylist() for c in ("doc_id", "candidate", "blocks", "text")), strict=True):
                shingles = shingle_set(text, size)
                if len(shingles):
                    signature = minima(shingles, hashes).astype(np.uint8)  # the low bytes; the high ones of large sets are all 0
                    rows.append((doc_id, candidate, blocks, signature.tobytes(), shingles.tobytes()))
            if rows:
                yield _batch(rows, MEMBERS)
    return added


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sorted sets share."""
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.concatenate(([True], values[1:] != values[:-1]))
    column = np.cumsum(new) - 1
    several = np.bincount(column) > 1  # an element of one set alone is shared with none
    owner, column = owner[several[column]], (np.cumsum(several) - 1)[column[several[column]]]
    total = np.zeros((len(sets), len(sets)), np.float64)
    for first in range(0, int(several.sum()), _COLUMNS):
        low, high = np.searchsorted(column, (first, first + _COLUMNS))
        has = np.zeros((len(sets), min(_COLUMNS, int(several.sum()) - first)), np.float32)
        has[owner[low:high], column[low:high] - first] = 1
        total += has @ has.T
    return total


def confirmed_links(ids: np.ndarray, signatures: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For documents linked with others, directly or through others here: (id, smallest id reached).

    Pairs are tried on the full sets if their signatures are within six standard errors of the threshold.
    """
    order = np.argsort(ids, kind="stable")
    ids, signatures, sets = ids[order], signatures[order], [sets[i] for i in order]
    share, width = percent / 100, signatures.shape[1]
    alike = np.zeros((len(ids), len(ids)), np.int32)
    for i in range(len(ids)):
        alike[i] = (signatures == signatures[i]).sum(axis=1)
    tried = alike >= width * (share - 6 * np.sqrt(share * (1 - share) / width))
    some = np.flatnonzero(tried.sum(axis=1) > 1)
    if not len(some):
        return np.empty((0, 2), np.int64)
    shared = shared_counts([sets[i] for i in some])
    sizes = np.array([len(sets[i]) for i in some], np.float64)
    linked = tried[np.ix_(some, some)] & (100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared))
    label = np.arange(len(some))
    while True:
        least = np.where(linked, label[None, :], len(some)).min(axis=1, initial=len(some))
        least = np.minimum(label, least)
        least = least[least]
        if (least == label).all():
            break
        label = least
    moved = np.flatnonzero(label != np.arange(len(some)))
    return np.stack([ids[some[moved]], ids[some[label[moved]]]], axis=1)


def _confirm(percent: int):
    def confirmed(group: pa.Table) -> pa.Table:
        signatures = np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint8).reshape(group.num_rows, -1)
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
        links = confirmed_links(group["doc_id"].to_numpy(), signatures, sets, percent)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})
    return confirmed


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` percent of their union.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  Returns a row per
    row of ``docs``: doc_id, n_shingles, component_id (smallest doc_id reachable over links) and
    kept (true for one doc_id of each component).  Null, empty and blank texts have no shingles and
    link with nothing.  Rows that repeat a doc_id count as one document if their texts are equal
    and are linked through the shared id otherwise.  Rows without a doc_id stand alone: their
    component_id is null and they are kept.  An empty table gives an empty result.
    """
    ship_quarry(docs.sparkSession)
    rows, bands = banding(percent)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(docs.mapInArrow(_signed(shingle_words, rows, bands),
                                    "doc_id long, n_shingles long, digest binary, keys array<long>"), "signatures")
    # Stored, these tables are broadcast while they are few; beyond that the planner can split hot keys of the joins.
    several = stored(signed.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                     .where("first < last").select("digest", "first"), "equal-sets")
    copies = stored(signed.select("doc_id", "digest").join(broadcast_if_few(several), "digest").where("doc_id > first"), "copies")

    single = signed.join(broadcast_if_few(copies.select("doc_id", "digest")), ["doc_id", "digest"], "left_anti")
    keyed = single.select("doc_id", F.explode("keys").alias("key"))
    buckets = stored(keyed.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                     .where("first < last").select("key", "first"), "buckets")
    met = connected_components(keyed.join(broadcast_if_few(buckets), "key").select("doc_id", "first"))
    members = met.union(met.select("component", "component").distinct())
    sizes = (members.join(signed.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
             .groupBy("component").agg(F.ceil(F.sum(F.col("n_shingles") + 1000) / BLOCK).cast("int").alias("blocks")))
    members = stored(members.join(sizes, "component").toDF("candidate", "doc_id", "blocks"), "candidates")

    mine = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = (docs.join(broadcast_if_few(members), "doc_id")
             .mapInArrow(_with_sets(shingle_words, rows * bands),
                         "doc_id long, candidate long, blocks int, signature binary, shingles binary")
             .withColumn("mine", mine).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("doc_id", "signature", "shingles", "candidate",
                     F.least("mine", "other").alias("left"), F.greatest("mine", "other").alias("right")))
    links = dealt.groupBy("candidate", "left", "right").applyInArrow(_confirm(percent), "a long, b long")
    labels = connected_components(links.union(copies.select("doc_id", "first")))

    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (signed.select("doc_id", "n_shingles").join(broadcast_if_few(labels.withColumnRenamed("node", "doc_id")), "doc_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with one document of each group of near duplicates: that with the smallest doc_id.

    Of rows that repeat a kept doc_id one stays; rows without a doc_id all stay.
    """
    found = near_duplicates(docs, shingle_words, percent)
    counts = stored(found.where("doc_id is not null").groupBy("doc_id").agg(F.first("kept").alias("kept"), F.count("*").alias("n"))
                    .where("not kept or n > 1"), "dropped")
    rest = docs.join(broadcast_if_few(counts.select("doc_id")), "doc_id", "left_anti").select(*docs.columns)
    repeated = counts.where("kept").select("doc_id")
    if repeated.isEmpty():
        return rest
    return rest.union(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns))
