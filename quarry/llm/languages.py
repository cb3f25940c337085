"""Language identification by multilingual mixtures.

Every language has a letter n-gram model, counted over all labelled documents.  A document is taken
as a mixture: expectation maximisation finds the share of each language in it, and a language joins
the document's set only if that raises the log-likelihood by more than a penalty (BIC).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import mixed
from quarry.session import ship_quarry

BUCKETS = 1 << 15  # n-gram hashes; bounds the model whatever the corpus
UNKNOWN = "und"
_N = 3
_LETTER = np.char.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))  # of every code point


def ngrams(text: str | None) -> np.ndarray:
    """Buckets of the text's lower-cased letter trigrams, where any run of other characters is one gap; empty without letters."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)
    letter = _LETTER[points]
    if not letter.any():
        return np.empty(0, np.int64)
    points = np.where(letter, points, 0)
    points = points[letter | np.concatenate(([False], letter[:-1]))].astype(np.uint64)
    points = np.concatenate(([0], points, np.zeros(int(points[-1] != 0)))).astype(np.uint64)
    total = points[:-_N + 1].copy()
    for k in range(1, _N):
        total = (total << np.uint64(21)) + points[k:len(points) - _N + 1 + k]
    return (mixed(total) % np.uint64(BUCKETS)).astype(np.int64)


def with_letters(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` has a letter."""
    ship_quarry(docs.sparkSession)

    def lettered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([len(ngrams(text)) > 0 for text in batch["text"].to_pylist()], pa.bool_()))

    return docs.mapInArrow(lettered, docs.schema)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            counts[lang] += np.bincount(ngrams(text), minlength=BUCKETS)
    for lang, n in counts.items():
        some = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(some), pa.string()), pa.array(some), pa.array(n[some])], ["lang", "bucket", "n"])


def fit_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Count the n-grams of every labelled text; returns the languages and their n-gram log probabilities.

    ``labelled`` needs ``text`` and ``lang``; rows without a lang are left out.  The counts, at most
    BUCKETS per language, are summed by Spark before the driver takes them.
    """
    ship_quarry(labelled.sparkSession)
    counts = (labelled.where("lang is not null").select("lang", "text").mapInArrow(_counted, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(counts["lang"].to_pylist()))
    n = np.full((len(names), BUCKETS), 0.05)
    if names:
        np.add.at(n, (np.searchsorted(names, counts["lang"].to_pylist()), counts["bucket"].to_numpy()), counts["n"].to_numpy())
    return names, np.log(n / n.sum(axis=1, keepdims=True)) if names else n


def shares(likelihood: np.ndarray, n: np.ndarray, rounds: int = 25) -> tuple[np.ndarray, float]:
    """Expectation maximisation of mixture shares: likelihood has a row per n-gram, a column per language."""
    share = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    for _ in range(rounds):
        joint = likelihood * share
        new = n @ (joint / joint.sum(axis=1, keepdims=True)) / n.sum()
        close = np.abs(new - share).max() < 1e-3
        share = new
        if close:
            break
    return share, float(n @ np.log(likelihood @ share))


def mixture(buckets: np.ndarray, model: np.ndarray) -> dict[int, float]:
    """The languages of a text, by their row in the model, and their shares, largest first."""
    values, n = np.unique(buckets, return_counts=True)
    logs = model[:, values].T
    top = logs.max(axis=1, keepdims=True)
    likelihood, base = np.exp(logs - top), float(n @ top[:, 0])
    penalty = 0.5 * np.log(n.sum()) + 3
    chosen = [int((n @ logs).argmax())]
    share, best = np.ones(1), float(n @ logs[:, chosen[0]]) - base
    while len(chosen) < model.shape[0]:
        # The language that explains most of what the chosen ones explain badly.
        mixed_now = likelihood[:, chosen] @ share
        gain = n @ np.log(0.9 * mixed_now[:, None] + 0.1 * likelihood)
        gain[chosen] = -np.inf
        tried = [*chosen, int(gain.argmax())]
        new, value = shares(likelihood[:, tried], n)
        if value < best + penalty:
            break
        chosen, share, best = tried, new, value
    return {chosen[i]: float(share[i]) for i in np.argsort(-share, kind="stable")}


def identify_languages(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """Add lang_pred, score and languages to every row of ``docs``, from its ``text`` alone.

    ``languages`` maps the chosen languages to their shares; lang_pred is the one with the largest
    share and score that share.  Texts that are null or have no letter get ``und`` with score 0, and so
    do all if no language was learned.  Columns of ``docs`` named as the new ones are replaced.
    """
    spark = docs.sparkSession
    ship_quarry(spark)
    names, logs = model
    shared = spark.sparkContext.broadcast(logs.astype(np.float32))

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch["text"].to_pylist():
                buckets = ngrams(text)
                found.append([(names[k], s) for k, s in mixture(buckets, shared.value).items()] if len(buckets) and names else [])
            first = [f[0] if f else (UNKNOWN, 0.0) for f in found]
            new = [pa.array([f[0] for f in first], pa.string()), pa.array([min(1.0, f[1]) for f in first], pa.float64()),
                   pa.array(found, pa.map_(pa.string(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *new], [*kept, "lang_pred", "score", "languages"])

    docs = docs.drop("lang_pred", "score", "languages")
    kept = docs.columns
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return docs.mapInArrow(identified, ", ".join([*fields, "lang_pred string", "score double", "languages map<string, double>"]))
