"""Token counts under a unigram vocabulary.

A text's words are split into the pieces with the largest total log probability.  Each worker walks
its distinct words in sorted order, which visits them as a trie: the forward scores of a prefix are
computed once for all words that share it, and each word's count is stored at its end.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.session import ship_quarry

WORD_START = "▁"  # stands before each word, as in SentencePiece vocabularies
_HELD = 400_000  # words whose counts a worker keeps


def zipf_scores(pieces: Iterable[str]) -> dict[str, float]:
    """Log probabilities of pieces listed by falling frequency, by the Zipf-Mandelbrot law p ~ 1 / (rank + 2.7)."""
    pieces = list(pieces)
    total = math.log(sum(1 / (rank + 2.7) for rank in range(1, len(pieces) + 1)) or 1)
    return {piece: -math.log(rank + 2.7) - total for rank, piece in enumerate(pieces, start=1)}


def read_pieces(model_file: str) -> list[str]:
    """The text pieces of a SentencePiece model in the order of their ids, which follows their frequency."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


def count_words(words: Iterable[str], scores: dict[str, float], longest: int, byte_score: float) -> Iterator[tuple[str, int]]:
    """Yield each distinct word with the number of its pieces.

    Equal scores go to fewer pieces.  A character that is no piece itself may also count as one
    piece per UTF-8 byte, with ``byte_score`` each.
    """
    before, best, pieces = "", [0.0], [0]
    get = scores.get
    for word in sorted(words):
        shared = 0
        for a, b in zip(word, before):
            if a != b:
                break
            shared += 1
        del best[shared + 1:], pieces[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            letter = word[end - 1]
            if letter in scores:
                top, n = -math.inf, 0
            else:
                size = len(letter.encode())
                top, n = best[end - 1] + size * byte_score, pieces[end - 1] + size
            for start in range(max(0, end - longest), end):
                score = get(word[start:end])
                if score is not None:
                    score += best[start]
                    if score > top or score == top and pieces[start] < n - 1:
                        top, n = score, pieces[start] + 1
            best.append(top)
            pieces.append(n)
        before = word
        yield word, pieces[-1]


def count_tokens(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """Add ``n_words`` and ``n_tokens`` (long) to every row of ``docs`` in place of its ``text``.

    Words are what white space separates.  ``scores`` maps pieces, where WORD_START marks a word's start,
    to log probabilities.  Null and blank texts have no tokens.  Columns named as the new ones are replaced.
    """
    spark = docs.sparkSession
    ship_quarry(spark)
    shared = spark.sparkContext.broadcast((scores, max(map(len, scores), default=1), min(scores.values(), default=-10.0)))
    kept = [c for c in docs.columns if c not in ("text", "n_words", "n_tokens")]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = [(t or "").split() for t in part["text"].to_pylist()]
                if len(known) > _HELD:
                    known.clear()
                new = {WORD_START + w for w in set(chain.from_iterable(texts)).difference(known)}
                known.update((w[1:], n) for w, n in count_words(new, *shared.value))
                totals = [sum(map(known.__getitem__, words)) for words in texts]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), pa.array(map(len, texts), pa.int64()), pa.array(totals, pa.int64())],
                                                 [*kept, "n_words", "n_tokens"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema]
    return docs.select(*kept, "text").mapInArrow(counted, ", ".join([*fields, "n_words long", "n_tokens long"]))
