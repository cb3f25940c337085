"""Phrases whose words keep company, mined from a prefix-free parse of the corpus.

1. A window of ``OVERLAP`` words whose hash is 0 modulo ``SPACING`` is a trigger.  A chunk runs from the start of one
   trigger to the end of the next, so neighbours overlap by one trigger, and equal passages give equal chunks
   wherever they stand.  The distinct chunks with their frequencies form the dictionary.
2. Phrases are counted inside distinct chunks, weighted with the frequency.  A phrase belongs to the chunk in
   which it starts before the last trigger, so those in overlaps count once.
3. Lengths are counted in turn.  A phrase can only be frequent if the two phrases without its first and its last
   word are; a bitmap of fixed size says which ones may be.  It lets some rare phrases pass, never stops a frequent one.
4. Spark joins frequent phrases to their parts, scores them and ranks them.

Words stand in pieces between punctuation, and phrases don't cross pieces.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.scratch import stored
from quarry.llm.words import mixed
from quarry.session import ship_quarry

LONGEST = 4  # words in a phrase
OVERLAP = LONGEST - 1
SPACING = 32  # mean words from one trigger to the next
PART = 1 << 20  # bytes of a text parsed at a time, up to the next end of a piece
BATCH = 1 << 22  # bytes of chunks counted at a time
SLOTS = 1 << 26  # bits of the bitmap: 8 MB, whatever the corpus

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BREAK = re.compile(rb"[.,;:!?\n-\r]")
_KIND = np.zeros(256, np.uint8)  # 0 in a word, 1 between words, 2 between pieces
_KIND[list(b" \t")] = 1
_KIND[list(b".,;:!?\n\v\f\r")] = 2
_VALUE = np.where(_KIND == 0, mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)), np.uint64(0))

COUNTS = "lang string, phrase string, key long, n long"


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def words_of(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends, numbers of the pieces and 64-bit hashes of all words."""
    data = np.frombuffer(raw, np.uint8)
    kind = _KIND[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], kind == 0, [False]))))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, ends, starts, starts.astype(np.uint64)
    size = 1 << max(16, (len(data) - 1).bit_length())
    sums = np.add.reduceat(_VALUE[data] * _powers(_BASE, size)[: len(data)], starts)
    return starts, ends, np.cumsum(kind == 2, dtype=np.int64)[starts], mixed(sums * _powers(_INVERSE, size)[starts])


def _longer(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Keys of phrases that go on with one more word."""
    return mixed(keys * np.uint64(_BASE) + words)


def _parts(text: bytes) -> Iterator[bytes]:
    """Cut a long text at ends of pieces, which no phrase crosses."""
    at = 0
    while stop := _BREAK.search(text, at + PART):
        yield text[at: stop.start()]
        at = stop.start()
    yield text[at:]


def chunks_of(text: str | None) -> Iterator[tuple[bytes, int]]:
    """The chunks of a text, A-Z lower-cased, and how many words at their end begin phrases of the next chunk only."""
    for part in _parts((text or "").encode().lower()):
        starts, ends, _, hashes = words_of(part)
        if not len(hashes):
            continue
        windows = max(0, len(hashes) - OVERLAP + 1)
        trigger = reduce(lambda key, k: _longer(key, hashes[k: k + windows]), range(1, OVERLAP), hashes[:windows])
        cuts = np.flatnonzero(trigger % np.uint64(SPACING) == 0)
        cuts = cuts[cuts > 0]
        first = starts[np.append(0, cuts)].tolist()
        last = ends[np.append(cuts + OVERLAP - 1, len(hashes) - 1)].tolist()
        for n, (start, end) in enumerate(zip(first, last, strict=True)):
            yield part[start:end], OVERLAP if n < len(cuts) else 0


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch(rows: list[tuple]) -> pa.RecordBatch:
        langs, chunks, shared = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(langs), pa.array(chunks, pa.binary()).cast(pa.string()), pa.array(shared, pa.int32())],
                                          ["lang", "chunk", "shared"])
    rows, size = [], 0
    for langs, texts in ((b["lang"], b["text"]) for b in batches):
        for lang, text in zip(langs, texts, strict=True):
            lang = lang.as_py()
            for chunk, shared in chunks_of(text.as_py()):
                rows.append((lang, chunk, shared))
                size += len(chunk)
                if size > BATCH:
                    yield batch(rows)
                    rows, size = [], 0
    if rows:
        yield batch(rows)


def phrase_counts(lang: str, chunks: list[bytes], shared: np.ndarray, times: np.ndarray, length: int, frequent: np.ndarray | None) -> pa.RecordBatch:
    """Occurrences of the phrases of ``length`` words in chunks that stand ``times`` times in the corpus.

    ``frequent`` is the bitmap of phrases one word shorter; phrases with a part outside it are left out.
    """
    raw = b"\n".join(chunks)
    starts, ends, pieces, hashes = words_of(raw)
    chunk = np.searchsorted(np.cumsum([len(c) + 1 for c in chunks]), starts, side="right")
    next_chunk = np.searchsorted(chunk, np.arange(len(chunks)), side="right")
    own = np.arange(len(starts)) < (next_chunk - shared)[chunk]
    lang_key = np.uint64(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()))
    keys = mixed(hashes ^ lang_key)
    for n in range(2, length + 1):
        if n == length:
            slots = keys & np.uint64(SLOTS - 1)
            may = (frequent[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) > 0
            own = own[: 1 - n or None] & may[:-1] & may[1:] & (pieces[n - 1:] == pieces[: 1 - n])
        keys = _longer(keys[:-1], hashes[n - 1:])
    at = np.flatnonzero(own)
    at = at[np.argsort(keys[at], kind="stable")]
    new = np.flatnonzero(np.concatenate(([True], keys[at[1:]] != keys[at[:-1]]))[: len(at)])
    first = at[new]
    phrases = [raw[s:e] for s, e in zip(starts[first].tolist(), ends[first + length - 1].tolist(), strict=True)]
    if length > 1:
        phrases = [b" ".join(p.split()) for p in phrases]
    sums = np.add.reduceat(times[chunk[at]], new) if len(at) else at
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(first), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()),
                                       pa.array(keys[first].view(np.int64)), pa.array(sums)], ["lang", "phrase", "key", "n"])


def _counted(length: int, frequent):
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = frequent.value if frequent else None
        held: dict[str, list[tuple]] = {}
        size = 0

        def counts() -> Iterator[pa.RecordBatch]:
            for lang, rows in held.items():
                chunks, shared, times = zip(*rows, strict=True)
                yield phrase_counts(lang, list(chunks), np.array(shared), np.array(times), length, bits)
            held.clear()

        for batch in batches:
            for lang, chunk, shared, times in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held.setdefault(lang, []).append((chunk.encode(), shared, times))
                size += len(chunk)
                if size > BATCH:
                    yield from counts()
                    size = 0
        yield from counts()
    return counted


def _bitmap(phrases: DataFrame):
    """A bit for each key of ``phrases``, sent to every executor; at most SLOTS / 64 numbers pass through the driver."""
    found = (phrases.select(F.expr(f"cast((key & {SLOTS - 1}L) / 64 as int)").alias("at"), F.expr("shiftleft(1L, cast(key & 63L as int))").alias("bit"))
             .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow())
    bits = np.zeros(SLOTS // 64, np.uint64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return phrases.sparkSession.sparkContext.broadcast(bits)


def count_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to LONGEST words that occur ``least`` times or more in their language, and the words of each language.

    The first table has lang, phrase, length and n, the second lang and n.
    """
    parsed = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(_parsed, "lang string, chunk string, shared int")
    chunks = stored(parsed.groupBy("lang", "chunk", "shared").agg(F.count("*").alias("times")), "chunks")
    levels, bitmap, totals = [], None, None
    for length in range(1, LONGEST + 1):
        counts = (chunks.mapInArrow(_counted(length, bitmap), COUNTS)
                  .groupBy("lang", "phrase").agg(F.first("key").alias("key"), F.sum("n").alias("n")))
        if length == 1:
            counts = stored(counts, "words")
            totals = counts.groupBy("lang").agg(F.sum("n").alias("n"))
        levels.append(stored(counts.where(F.col("n") >= least).withColumn("length", F.lit(length)), "phrases"))
        if length < LONGEST:
            bitmap = _bitmap(levels[-1])
    return reduce(DataFrame.union, levels).select("lang", "phrase", "length", "n"), totals


def mine_collocations(docs: DataFrame, least: int = 30, top: int = 2000, cover: int = 80) -> DataFrame:
    """The phrases of two to four words that hold together best, for each language.

    ``docs`` needs ``lang`` (null counts as "und") and ``text``; other columns are ignored.  Texts have A-Z
    lower-cased and are split into pieces at ``.,;:!?`` and line ends, and pieces into words at spaces and tabs.
    A phrase with ``least`` occurrences a is cut after each word into parts with l and r occurrences; its
    score is the least of 2,000,000 * a / (l + r), rounded down, over the cuts (of equal ones the first).  It is
    dropped if a longer phrase around it occurs at least ``cover`` percent as often.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score for the first ``top`` phrases of
    each language by score, then a (both descending), then phrase.  Repeated rows count each time.  Null, empty
    and blank texts count nothing, and tables without frequent phrases give an empty result.
    """
    ship_quarry(docs.sparkSession)
    phrases, totals = count_phrases(docs, least)
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    words = F.split("phrase", " ")
    joined = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    found = phrases.where("length > 1").withColumnRenamed("n", "a").withColumn("words", words)

    part = lambda name, n: phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    cuts = (found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
            .withColumn("head", joined(F.lit(1), F.col("k"))).withColumn("rest", joined(F.col("k") + 1, F.col("length")))
            .join(part("head", "l"), ["lang", "head"]).join(part("rest", "r"), ["lang", "rest"])
            .withColumn("score", F.expr("(cast(a as decimal(19,0)) * 2000000) div (cast(l as decimal(19,0)) + r)"))
            .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    around = (found.where("length > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("length") - 1)))
              .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)))
              .groupBy("lang", joined(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer")))
    kept = (cuts.join(around, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (exact("longer") * 100 < exact("a") * cover))
            .select("lang", "phrase", "a", "cut.*"))

    # First the best of each share of a language, so that no task ranks all of its phrases.
    best = [F.desc("score"), F.desc("a"), "phrase"]
    share = F.pmod(F.xxhash64("phrase"), F.lit(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    kept = (kept.withColumn("share", share).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*best)))
            .where(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
            .where(F.col("rank") <= top))
    return kept.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
