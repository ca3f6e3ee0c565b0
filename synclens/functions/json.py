"""JSON extraction as native Column expressions.

Documents are parsed once per column with ``from_json`` and a declared schema whose leaves
are text; fields are then read from the parsed struct.  A document that is not valid JSON
fills the corrupt-record field, and every value read from it is NULL ("counts as
missing").
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from synclens.sources.schemas import CORRUPT

# Parse options: keep unreadable documents as corrupt records, and accept only standard
# JSON (no single-quoted strings, no NaN or Infinity).
PERMISSIVE = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
              "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A JSON integer, or a quoted string of decimal digits, as read into text.
INTEGER_TEXT = r"\A-?[0-9]+\z"


def parse(col: Column | str, schema: T.StructType) -> Column:
    """Parse JSON text into a struct; invalid documents give a struct with only the
    corrupt-record field set, NULL text gives NULL."""
    return F.from_json(F.col(col) if isinstance(col, str) else col, schema, PERMISSIVE)


def is_unparseable(parsed: Column) -> Column:
    """True when the parsed document was not valid JSON."""
    return parsed[CORRUPT].isNotNull()


def field(parsed: Column, *path: str) -> Column:
    """A field of a parsed document, NULL when the document was unparseable."""
    value = parsed
    for key in path:
        value = value[key]
    return F.when(parsed[CORRUPT].isNull(), value)


def json_text(col: Column | str, *path: str | int) -> Column:
    """Text at a key path: strings unquoted, objects and arrays as JSON text, a missing key
    or JSON null as NULL.  Integer path parts index arrays."""
    expr = "$" + "".join(f"[{p}]" if isinstance(p, int) else f"['{p}']" for p in path)
    return F.get_json_object(F.col(col) if isinstance(col, str) else col, expr)


def to_long(text: Column) -> Column:
    """Integer text (a JSON integer or quoted digits) as a 64-bit integer, else NULL."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(T.LongType()))


def to_int(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(T.IntegerType()))


def to_double(text: Column) -> Column:
    return text.try_cast(T.DoubleType())


def is_integer_text(text: Column) -> Column:
    return text.rlike(INTEGER_TEXT)


def not_json(text: Column) -> Column:
    """True when non-NULL text is not one JSON document, of any shape.

    Inside brackets a document is an array of one value, so text after it shows.
    """
    options = {k: v for k, v in PERMISSIVE.items() if k.startswith("allow")}
    held = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", options)
    one = F.get_json_object(text, "$").isNotNull() & (F.size(held) == 1)
    return text.isNotNull() & ~F.coalesce(one, F.lit(False))


def json_value(col: Column | str, path: str | list[str | int], dtype: T.DataType | str,
               strict: bool = True) -> Column:
    """Text at a key path cast to ``dtype``.  With ``strict`` a value that does not cast
    fails the query (ANSI cast); otherwise it becomes NULL."""
    parts = [path] if isinstance(path, (str, int)) else list(path)
    text = json_text(col, *parts)
    return text.cast(dtype) if strict else text.try_cast(dtype)


def json_subtree(col: Column | str, *path: str | int) -> Column:
    """A sub-document at a key path as JSON text (objects and arrays keep their braces)."""
    return json_text(col, *path)
