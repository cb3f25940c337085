"""Guarded JSON access.

Text is parsed once into a VARIANT (``try_parse_json``), so malformed or
truncated documents give NULL instead of a partial answer.  Scalar access
returns NULL for objects and arrays; integer access accepts a number, or a
number held as text, that reads as a whole integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column | str) -> Column:
    """Parse JSON text into a VARIANT, NULL when the text is NULL or not one valid JSON value.

    Spark's parser stops after the first value, so the text is read as the first element of an array; a hash of the
    text must follow as the second, which shows that nothing else stood behind the value.
    """
    text = F.col(text) if isinstance(text, str) else text
    end = F.xxhash64(text).cast("string")
    read = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), end, F.lit('"]')))
    return F.when(F.try_variant_get(read, "$[1]", "string") == end, F.try_variant_get(read, "$[0]", "variant"))


def scalar_text(variant: Column, path: str) -> Column:
    """The scalar at ``path`` as text; NULL when missing, JSON null, an object or an array."""
    node = F.try_variant_get(variant, path, "variant")
    kind = F.schema_of_variant(node)
    is_container = kind.startswith("OBJECT") | kind.startswith("ARRAY")
    return F.when(~is_container, F.try_variant_get(variant, path, "string"))


def scalar_int(variant: Column, path: str) -> Column:
    """The value at ``path`` as an integer when it reads as one (``7`` or ``"7"``), else NULL."""
    text = scalar_text(variant, path)
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def is_valid(text: Column | str) -> Column:
    """True when the text is valid JSON, false when it is not, NULL for NULL text."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.isNotNull(), parse(t).isNotNull())


def fragment(variant: Column, path: str) -> Column:
    """The object or array at ``path`` as JSON text; NULL when missing or a scalar."""
    node = F.try_variant_get(variant, path, "variant")
    kind = F.schema_of_variant(node)
    is_container = kind.startswith("OBJECT") | kind.startswith("ARRAY")
    return F.when(is_container, F.to_json(node))


# A character for private use, which marks numbers while a fragment is cut out.
_MARK = "\uE000"


def array_fragment(text: Column | str, index: int) -> Column:
    """The object or array at ``index`` of a JSON array, as compact JSON text with its keys, order and numbers as written; else NULL."""
    text = F.col(text) if isinstance(text, str) else text
    kind = F.schema_of_variant(F.try_variant_get(parse(text), f"$[{index}]", "variant"))
    # Numbers would be written in another form; as marked strings they stay.
    marked = F.regexp_replace(text, r'("(?:[^"\\]|\\.)*+")|(-?[0-9][0-9.eE+-]*+)', f'$1"{_MARK}$2{_MARK}"')
    cut = F.get_json_object(F.replace(marked, F.lit(f'"{_MARK}{_MARK}"'), F.lit("")), f"$[{index}]")
    return F.when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.regexp_replace(cut, f'"{_MARK}([^{_MARK}]*){_MARK}"', "$1"))
