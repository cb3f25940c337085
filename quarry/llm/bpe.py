"""BPE encoding and decoding with a vocabulary file of the tokenizers library.

Spark counts the words of the corpus.  The frequent ones are encoded once and compiled into a lexicon
(``lexicon.py``) that Spark ships to every machine.  Workers look words up there and merge the words
it doesn't hold by the vocabulary's merge rules, many words at a time.
"""

from __future__ import annotations

import heapq
import json
import os
import tempfile
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.lexicon import Lexicon, build
from quarry.session import ship_quarry

SHARE = 200_000  # a word is frequent if it fills at least one in so many characters; the lexicon has no more words than this
_CACHE = 400_000  # words whose ids a worker keeps at hand
_LONG = 60  # most bytes of words in the lexicon and of parts that are merged together
_SPACE = regex.compile(r"\s+")


class WordBpe:
    """Encode and decode as a ``tokenizers`` file with a Split pattern, byte-level words, BPE and no decoder.

    A word here is what stands between white space; the pattern splits it into parts that are merged apart.
    """

    def __init__(self, config: str):
        from tokenizers import Tokenizer

        spec = json.loads(config)
        library = Tokenizer.from_str(config)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.part = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        end, ids = spec["model"]["end_of_word_suffix"] or "", spec["model"]["vocab"]
        self.pieces = {i: piece for piece, i in [*ids.items(), *self.special.items()]}
        self.sizes = np.zeros(max(self.pieces) + 1, np.int64)
        self.sizes[list(self.pieces)] = list(map(len, self.pieces.values()))
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in the vocabulary
        others = [b for b in range(256) if b not in set(printable)]
        letters = {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}
        self.byte_of = {c: b for b, c in letters.items()}
        self.inner = np.array([ids[letters[b]] for b in range(256)])
        self.last = np.array([ids[letters[b] + end] for b in range(256)])
        self.rules = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(spec["model"]["merges"])}
        self.joined = np.array([new for _, new in self.rules.values()])
        pairs = np.array([a << 32 | b for a, b in self.rules])
        self.rank_of = np.argsort(pairs)
        self.pairs = pairs[self.rank_of]

    def runs(self, text: str | None) -> Iterator[tuple[int | None, list[str]]]:
        """The text's words, in runs that end with a special token's id or the text's end."""
        pieces = self.specials.split(text or "") if self.specials else [text or ""]
        for k in range(0, len(pieces), 2):
            yield self.special.get(pieces[k + 1]) if k + 1 < len(pieces) else None, self.words(pieces[k])

    def words(self, text: str) -> list[str]:
        """Normalized text between white space."""
        try:
            plain = text.encode("latin-1")
        except UnicodeEncodeError:
            return [w for w in _SPACE.split(self.normalizer.normalize_str(text)) if w]
        # These characters are already composed.  str.split() also parts at four separators that aren't white space here.
        if len(plain.translate(None, b"\x1c\x1d\x1e\x1f")) < len(plain):
            return [w for w in _SPACE.split(text.lower()) if w]
        return text.lower().split()

    def parts(self, word: str) -> list[str]:
        if word.isascii() and word.isalpha():
            return [word]
        try:
            word.encode("latin-1")
        except UnicodeEncodeError:  # the library's own table says which other characters are letters
            return [bytes(self.byte_of[c] for c in w).decode() for w, _ in self.splitter.pre_tokenize_str(word)]
        return self.part.findall(word)

    def encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and where each word's ids end."""
        parts = list(map(self.parts, words))
        ids, ends = self._merged([p.encode() for p in chain.from_iterable(parts)])
        return ids, np.append(0, ends)[np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merge rule; the number of rules if it has none."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.rank_of[at], len(self.pairs))

    def _merged(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """In every part, merge the pair of lowest rank, the leftmost first, until none is left."""
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        ends, letters = np.cumsum(sizes), np.frombuffer(b"".join(parts), np.uint8)
        ids = self.inner[letters]
        ids[ends - 1] = self.last[letters[ends - 1]]
        for k in np.flatnonzero(sizes > _LONG):
            merged = self._merged_by_heap(ids[ends[k] - sizes[k]:ends[k]].tolist())
            ids[ends[k] - sizes[k]:ends[k]] = merged + [-1] * (sizes[k] - len(merged))
        none = len(self.pairs)
        at = np.flatnonzero(np.repeat(sizes <= _LONG, sizes))  # ids that may still be merged, and the part of each
        part = np.repeat(np.arange(len(parts)), sizes)[at]
        rank = np.full(len(at), none)
        inside = np.flatnonzero(part[1:] == part[:-1])
        rank[inside] = self._ranks(ids[at[inside]], ids[at[inside + 1]])
        while at.size:
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(at))))
            live = best < none
            here = np.flatnonzero(live & (rank == best))
            here = here[np.append(True, part[here[1:]] != part[here[:-1]])[:len(here)]]
            ids[at[here]], ids[at[here + 1]] = self.joined[rank[here]], -1
            live[here + 1] = False
            rank[here] = none
            before = here[(here > 0) & (part[here - 1] == part[here])] - 1
            rank[before] = self._ranks(ids[at[before]], ids[at[before + 1]])
            after = here[here + 2 < len(at)]
            after = after[part[after + 2] == part[after]]
            rank[after] = self._ranks(ids[at[after]], ids[at[after + 2]])
            at, part, rank = at[live], part[live], rank[live]
        left = ids >= 0
        return ids[left], np.append(0, np.cumsum(left))[ends]

    def _merged_by_heap(self, ids: list[int]) -> list[int]:
        """The same for one long part, in time n log n."""
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        heap = [(self.rules[pair][0], i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.rules]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j < 0 or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j], after[i] = self.rules[pair][1], -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] >= 0 and (new := (ids[k], ids[after[k]])) in self.rules:
                    heapq.heappush(heap, (self.rules[new][0], k, new))
        return [i for i in ids if i >= 0]

    def decoded(self, ids: np.ndarray) -> str:
        """The pieces joined by spaces, as the library decodes without a decoder."""
        return " ".join(map(self.pieces.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _tokenizer(config: str) -> WordBpe:
    return WordBpe(config)


class _Encoder:
    """Ids (as bytes of 32-bit numbers) and decoded text of words; a worker keeps it between tasks."""

    def __init__(self, config: str, lexicon: str):
        self.bpe, self.lexicon = _tokenizer(config), Lexicon(SparkFiles.get(lexicon))
        self.known: dict[str, tuple[bytes, str]] = {}

    def learn(self, words: set[str]) -> None:
        """Look the new ones among ``words`` up in the lexicon and merge those that it doesn't hold."""
        new = list(words - self.known.keys())
        if len(self.known) + len(new) > _CACHE:
            self.known.clear()
            new = list(words)
        numbers = self.lexicon.numbers(new)
        for k in np.flatnonzero(numbers >= 0).tolist():
            ids = self.lexicon.ids_of(numbers[k])
            self.known[new[k]] = ids.astype(np.int32).tobytes(), self.bpe.decoded(ids)
        unseen = [new[k] for k in np.flatnonzero(numbers < 0).tolist()]
        ids, ends = self.bpe.encoded(unseen)
        coded, text = ids.astype(np.int32).tobytes(), self.bpe.decoded(ids)
        letters = np.append(0, np.cumsum(self.bpe.sizes[ids] + 1))[ends].tolist()
        start = begin = 0
        for word, end, stop in zip(unseen, ends.tolist(), letters):
            self.known[word] = coded[4 * start:4 * end], text[begin:stop - 1]
            start, begin = end, stop


@lru_cache(maxsize=1)  # a worker that goes on with another corpus drops the words of the last one
def _encoder(config: str, lexicon: str) -> _Encoder:
    return _Encoder(config, lexicon)


def frequent_words(docs: DataFrame, share: int) -> list[str]:
    """The lower-case words that fill at least one in ``share`` characters of all texts, so at most ``share`` words.

    Words of more than _LONG bytes are left out: in texts without white space they would be whole texts.
    """
    total = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    counts = docs.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("word"))
    counts = counts.where(F.octet_length("word").between(1, _LONG)).groupBy("word").count()
    return [r["word"] for r in counts.where(F.col("count") * F.length("word") * share >= total).select("word").collect()]


def _encoded(config, lexicon: str, schema: pa.Schema):
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(config.value, lexicon)
        bpe = encoder.bpe
        special = {i: (np.int32(i).tobytes(), bpe.pieces[i]) for i in bpe.special.values()}
        for batch in batches:
            for at in range(0, batch.num_rows, 250):
                part = batch.slice(at, 250)
                rows = part["text"].to_pylist()
                place = {text: k for k, text in enumerate(dict.fromkeys(rows))}  # repeated texts are encoded once
                runs = [list(bpe.runs(text)) for text in place]
                encoder.learn({word for own in runs for _, words in own for word in words})
                ids, texts = [], []
                for own in runs:
                    found: list[tuple[bytes, str]] = []
                    for end, words in own:
                        found.extend(map(encoder.known.__getitem__, words))
                        if end is not None:
                            found.append(special[end])
                    ids.append(b"".join([x[0] for x in found]))
                    texts.append(" ".join([x[1] for x in found]))
                if len(place) < len(rows):
                    ids, texts = ([done[place[text]] for text in rows] for done in (ids, texts))
                ends = np.cumsum([0, *map(len, ids)]) // 4
                tokens = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns, tokens, pa.array(texts, pa.string())], schema=schema)
    return encoded


def encode_documents(docs: DataFrame, tokenizer_file: str, share: int = SHARE) -> DataFrame:
    """Add ``token_ids`` (array of int) and ``decoded`` (their decoded text) to every row of ``docs``.

    ``docs`` needs a string column ``text``; its other columns are kept, but for columns named as the
    two new ones, which are replaced.  Null and empty texts have no tokens and decode to an empty text.
    ``tokenizer_file`` is a file on the driver's machine.  Special tokens' strings in a text give their ids.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    spark = docs.sparkSession
    ship_quarry(spark)
    docs = docs.drop("token_ids", "decoded")
    with open(tokenizer_file, encoding="utf-8") as f:
        config = spark.sparkContext.broadcast(f.read())
    words = frequent_words(docs, share)
    ids, ends = _tokenizer(config.value).encoded(words)
    folder = tempfile.mkdtemp(prefix="lexicon-")
    path = os.path.join(folder, os.path.basename(folder) + ".bin")
    with open(path, "wb") as f:
        f.write(build(zip(words, np.split(ids, ends[:-1]))))
    spark.sparkContext.addFile(path)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    schema = f"{fields}, token_ids array<int>, decoded string"
    return docs.mapInArrow(_encoded(config, os.path.basename(path), to_arrow_schema(spark.createDataFrame([], schema).schema)), schema)
