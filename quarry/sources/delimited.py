"""Typed parsing of delimited text lines with per-field validation.

A line is split on its separator (quotes are ordinary characters).  Empty
fields are NULL.  Every non-empty field must parse as its declared type and fit
its declared length, and NOT NULL fields must be present; a line with the
wrong number of fields is rejected as a whole.  Parsing never fails the job:
each line comes back with its typed values and the list of broken rules, and
the caller decides whether to quarantine the line or refuse the load.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INT = r"^[+-]?[0-9]+$"
_DOUBLE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TS7 = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\.([0-9]{6})[0-9]$"


@dataclass(frozen=True)
class Field:
    """One declared column: ``kind`` is string, int, bigint, smallint, double, decimal(p,s),
    timestamp7 (yyyy-MM-dd HH:mm:ss.fffffff, the seventh digit truncated) or date (yyyy-MM-dd)."""
    name: str
    kind: str
    max_length: int | None = None
    nullable: bool = True


def _parse(raw: Column, f: Field) -> tuple[Column, Column]:
    """(typed value, ok) for a non-NULL raw field."""
    kind = f.kind.lower()
    if kind == "string":
        ok = F.lit(True) if f.max_length is None else F.char_length(raw) <= f.max_length
        return raw, ok
    if kind in ("int", "bigint", "smallint"):
        val = raw.try_cast(kind)
        return val, raw.rlike(_INT) & val.isNotNull()
    if kind == "double":
        val = raw.try_cast("double")
        return val, raw.rlike(_DOUBLE) & val.isNotNull()
    m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", kind)
    if m:
        scale = int(m.group(2))
        pattern = rf"^[+-]?([0-9]+(\.[0-9]{{0,{scale}}})?|\.[0-9]{{1,{scale}}})$"
        val = raw.try_cast(kind)
        return val, raw.rlike(pattern) & val.isNotNull()
    if kind == "timestamp7":
        parts = [F.regexp_extract(raw, _TS7, i) for i in range(1, 8)]
        seconds = F.concat(parts[5], F.lit("."), parts[6]).try_cast("decimal(8,6)")
        val = F.when(raw.rlike(_TS7), F.try_make_timestamp_ntz(
            parts[0].cast("int"), parts[1].cast("int"), parts[2].cast("int"),
            parts[3].cast("int"), parts[4].cast("int"), seconds))
        return val, val.isNotNull()
    if kind == "date":
        val = F.when(raw.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(raw, "yyyy-MM-dd"))
        return val, val.isNotNull()
    raise ValueError(f"unsupported field kind {f.kind}")


def parse_lines(lines: DataFrame, line: str, fields: Sequence[Field], sep: str,
                keep: Sequence[str] = ()) -> DataFrame:
    """Split and type each line.  Returns ``keep`` columns, the typed fields, and
    ``violations``: a sorted array of broken rules (``field_count``, ``<name>_type``,
    ``<name>_null``, ``<name>_length``), empty when the line is valid."""
    parts = F.split(F.col(line), re.escape(sep), -1)
    staged = lines.select(*keep, F.col(line).alias("_line"), parts.alias("_parts"))
    typed, rules = [], []
    count_ok = F.size("_parts") == len(fields)
    rules.append(F.when(~count_ok, F.lit("field_count")))
    for i, f in enumerate(fields):
        raw = F.try_element_at(F.col("_parts"), F.lit(i + 1))
        raw = F.when(raw != "", raw)
        val, ok = _parse(raw, f)
        typed.append(F.when(count_ok, val).alias(f.name))
        if f.kind.lower() == "string" and f.max_length is not None:
            rules.append(F.when(count_ok & raw.isNotNull() & ~ok, F.lit(f"{f.name}_length")))
        elif f.kind.lower() != "string":
            rules.append(F.when(count_ok & raw.isNotNull() & ~ok, F.lit(f"{f.name}_type")))
        if not f.nullable:
            rules.append(F.when(count_ok & raw.isNull(), F.lit(f"{f.name}_null")))
    violations = F.array_sort(F.array_compact(F.array(*rules)))
    return staged.select(*keep, "_line", *typed, violations.alias("violations"))
