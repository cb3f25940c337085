"""Personal data in whole texts: patterns propose spans, checks confirm them, words nearby adjust the score.

Each kind of data has a pattern, a check (digit counts, Luhn, mod 97) and a prior score.  Words that name the
kind within ``NEAR`` characters before a span raise its score, words that name something else lower it.
Kinds with a prior of 1 need no such words.  Patterns begin with the characters that they look
for, which are rare in prose, and stay linear on long runs.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quarry.session import ship_quarry

#: Characters before a span whose words count as its context.
NEAR = 40
#: Added for a word that names the kind, taken off for one that names another number.
CONTEXT = 0.4
#: Spans with at least this score are reported.
LEAST = 0.6

_MAIL_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_MAIL_NAME = frozenset(string.ascii_letters + string.digits + "._%+-")
_OTHER = re.compile(r"\b(?:version|order|invoice|isbn|issn|part|serial|model|item|sku|commit|checksum|page|build)\b", re.I)


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an international bank account number has the remainder 1."""
    account = re.sub("[ -]", "", account).upper()
    return 15 <= len(account) <= 34 and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str, most: int) -> str:
    """The digits of a span, or one more than ``most`` of them."""
    return re.sub("[^0-9]", "", text)[: most + 1]


def _address(text: str) -> bool:
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in text.split(".")))


def _social_number(text: str) -> bool:
    area, group, serial = text.split(text[3])
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


class Kind(NamedTuple):
    name: str
    pattern: re.Pattern[str]
    valid: Callable[[str], bool]
    prior: float
    words: re.Pattern[str] | None = None


#: Kinds reported wherever they stand, in the order of the result.  A pattern without a group matches runs to skip.
PLAIN = (
    Kind("ip", re.compile(r"[0-9]++((?:\.[0-9]++){3})?"), _address, 1.0),
    Kind("card", re.compile(r"[0-9]((?:[ -]?[0-9])++)"), lambda s: 16 <= len(d := _digits(s, 19)) <= 19 and luhn(d), 1.0),
    Kind("phone", re.compile(r"\+[0-9]([ ().0-9-]+[0-9])"), lambda s: 8 <= len(_digits(s, 15)) <= 15, 1.0),
)

#: Kinds that look like other numbers: a check or words nearby must speak for them.
DOUBTFUL = (
    Kind("iban", re.compile(r"([A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b", re.S), mod_97, 0.8, re.compile(r"\b(?:iban|account|konto|compte|cuenta)\b", re.I)),
    Kind("short_card", re.compile(r"(3(?<![0-9+.-].)(?:[ -]?[0-9]){13,14})(?![ -]?[0-9])", re.S), lambda s: luhn(_digits(s, 15)), 0.4,
         re.compile(r"\b(?:card|amex|american express|diners|karte|carte|tarjeta)\b", re.I)),
    Kind("local_phone", re.compile(r"([(0-9](?<![0-9+.)(-].)[0-9]{1,5}\)?(?:[ ./-][0-9]{2,8}){1,4})(?![ .-]?[0-9])", re.S), lambda s: 7 <= len(_digits(s, 12)) <= 12, 0.2,
         re.compile(r"\b(?:phone|tel|telephone|telefon|call|mobile|fax|cell|téléphone|teléfono|handy)\b", re.I)),
    Kind("social_number", re.compile(r"([0-9](?<![0-9-].)[0-9]{2}([ -])[0-9]{2}\2[0-9]{4})(?![ -]?[0-9])", re.S), _social_number, 0.3, re.compile(r"\b(?:ssn|social security)\b", re.I)),
)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost mail addresses that don't overlap, found from their @ signs."""
    last, at = 0, text.find("@")
    while at >= 0:
        start, host = at, _MAIL_HOST.match(text, at + 1)
        if host:
            while start > last and text[start - 1] in _MAIL_NAME:
                start -= 1
            if start < at:
                yield start, host.end()
                last = host.end()
        at = text.find("@", max(at + 1, last))


def personal_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """Kind, start, end (exclusive) and score of each span, in code points, by kind and start."""
    if not text:
        return []
    found = [("email", start, end, 1.0) for start, end in emails(text)]
    for kind in PLAIN:
        found += [(kind.name, *m.span(), 1.0) for m in kind.pattern.finditer(text) if m[1] and kind.valid(m[0])]
    taken = sorted((start, end) for _, start, end, _ in found)
    for kind in DOUBTFUL:
        for m in kind.pattern.finditer(text):
            if not kind.valid(m[1]):
                continue
            before = text[max(0, m.start() - NEAR): m.start()]
            score = kind.prior + CONTEXT * bool(kind.words.search(before)) - CONTEXT * bool(_OTHER.search(before))
            if score >= LEAST and not any(start < m.end() and m.start() < end for start, end in taken):
                found.append((kind.name, *m.span(), min(1.0, round(score, 2))))
    return found


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def find_personal_data(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Add ``spans``: array of (kind, start, end, score) of the personal data in the column ``text``.

    Kinds come in a fixed order (email, ip, card, phone, then iban, short_card, local_phone, social_number),
    each by start; end is exclusive and both count code points.  Spans of email, ip, card and phone are those
    of their patterns; others are left out where they overlap one of these.  All other columns stay, nulls
    and repeated rows included; a column named like ``spans`` is replaced.  Null and empty texts have no
    spans, and an empty table stays empty.  A text is searched whole, in time linear in its length.
    """
    ship_quarry(docs.sparkSession)
    docs = docs.drop(spans) if spans in docs.columns else docs
    place = docs.columns.index(text)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = [[dict(zip(("kind", "start", "end", "score"), span, strict=True)) for span in personal_spans(t)]
                        for t in part.column(place).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(rows, _SPANS)], [*part.schema.names, spans])

    added = StructType.fromDDL(f"`{spans}` array<struct<kind:string,start:bigint,end:bigint,score:double>>")
    return docs.mapInArrow(searched, StructType([*docs.schema, *added]))
