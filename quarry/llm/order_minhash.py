"""Document fingerprints by order MinHash.

A text's k-mers are numbered by occurrence, so repeats count.  Each of several hash functions picks
the two k-mers with the least values and hashes them in text order.  The share of equal picks
between two fingerprints falls with the texts' edit distance: unlike plain MinHash it also falls
when passages are moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from quarry.llm.words import mixed
from quarry.session import ship_quarry

K = 8  # code points in a k-mer; a power of two
PICKS = 64
_PART = 4096  # k-mers hashed at a time

_SEEDS = mixed(np.arange(1, 2 * PICKS + 1, dtype=np.uint64)).astype(np.uint32)
_A, _B = (_SEEDS[:PICKS] | np.uint32(1))[:, None], _SEEDS[PICKS:][:, None]
_ROWS = np.arange(PICKS)


def numbered_kmers(text: str) -> np.ndarray:
    """A 32-bit hash for the k-mer that ends at each code point, together with its occurrence number."""
    values = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    values = np.concatenate((np.zeros(K - 1, np.uint64), values))
    step = 1
    while step < K:
        values = (values[:-step] * np.uint64(0x9E3779B97F4A7C15)) ^ values[step:]
        values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        step *= 2
    bits = np.uint64(len(values).bit_length())
    order = np.sort((values >> bits << bits) | np.arange(len(values), dtype=np.uint64))
    same = np.concatenate(([False], order[1:] >> bits == order[:-1] >> bits))
    if same.any():
        at = np.arange(len(order))
        number = at - np.maximum.accumulate(np.where(same, 0, at))
        values[order[same] & ((np.uint64(1) << bits) - np.uint64(1))] += number[same].astype(np.uint64) * np.uint64(0x94D049BB133111EB)
    return (mixed(values) >> np.uint64(32)).astype(np.uint32)


@lru_cache(maxsize=4)
def fingerprint(text: str | None) -> str:
    """The fingerprint as 8 hexadecimal digits per pick; zeros for null and empty texts."""
    if not text:
        return "0" * 8 * PICKS
    kmers = numbered_kmers(text)
    value, place = np.empty((PICKS, 0), np.uint32), np.empty((PICKS, 0), np.int64)
    for first in range(0, len(kmers), _PART):
        hashed = _A * kmers[None, first:first + _PART]
        hashed += _B
        for _ in range(2):
            least = hashed.argmin(axis=1)
            value = np.column_stack((value, hashed[_ROWS, least]))
            place = np.column_stack((place, least + first))
            hashed[_ROWS, least] = 0xFFFFFFFF
        if value.shape[1] > 2:
            two = np.argsort(value, axis=1, kind="stable")[:, :2]
            value, place = np.take_along_axis(value, two, axis=1), np.take_along_axis(place, two, axis=1)
    pair = kmers[np.sort(place, axis=1)].astype(np.uint64)
    picks = mixed((pair[:, 0] << np.uint64(32)) + pair[:, 1] + np.uint64(1)) >> np.uint64(32)
    return picks.astype(">u4").tobytes().hex()


@F.pandas_udf(DoubleType())
def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    def equal(x: str | None, y: str | None) -> float | None:
        if x is None or y is None:
            return None
        return float((np.frombuffer(bytes.fromhex(x), np.uint32) == np.frombuffer(bytes.fromhex(y), np.uint32)).mean())
    return pd.Series([equal(x, y) for x, y in zip(a, b, strict=True)], dtype="float64")


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of equal picks of two fingerprints, from 0 to 1; null if either is null."""
    return _likeness(a, b)


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add a fingerprint for each text column: ``columns`` maps text columns to new column names.

    The texts themselves are left out of the result; other columns are kept, but for columns with a
    new column's name, which are replaced.  Equal texts have equal fingerprints; null counts as empty.
    """
    ship_quarry(docs.sparkSession)
    texts, kept = list(columns), [c for c in docs.columns if c not in columns and c not in columns.values()]

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = zip(*(part[len(kept) + i].to_pylist() for i in range(len(texts))), strict=True)
                prints = zip(*([fingerprint(t) for t in row] for row in rows), strict=True)
                yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], *(pa.array(p, pa.string()) for p in prints)],
                                                 [*kept, *columns.values()])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema] + [f"`{c}` string" for c in columns.values()]
    return docs.select(*kept, *texts).mapInArrow(added, ", ".join(fields))
