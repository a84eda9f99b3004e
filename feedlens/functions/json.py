"""Reading fields out of parsed JSON (VARIANT) values.

Feed bodies and subscription lists are parsed once with ``strict_json``; fields
are then read by path. A text field accepts a JSON string (its value), a JSON number
(its text) or a JSON null (SQL NULL); any other JSON type, or a missing key, makes
the field unusable. ``json_kind`` tells these cases apart: it is the variant type
name, ``VOID`` for a JSON null and SQL NULL for a missing path.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# JSON allows a key to repeat in an object; Spark takes such objects only under this setting.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def strict_json(text: Column | str) -> Column:
    """``text`` parsed as exactly one JSON value; NULL when anything else stands in it.

    The parser stops after the first complete value. So the text is parsed as the first of
    two array elements, and the second, a hash of the text, must come out unharmed. Of a key
    that repeats in an object, the last value counts; the session is set to accept that.
    """
    SparkSession.active().conf.set(REPEATED_KEYS, "true")
    text = F.col(text) if isinstance(text, str) else text
    mark = F.hex(F.xxhash64(text))
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    whole = F.filter(
        F.array(F.try_variant_get(both, "$", "array<variant>")),
        lambda x: (F.size(x) == 2) & (F.try_variant_get(F.get(x, F.lit(1)), "$", "string") == mark),
    )
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def json_kind(v: Column, path: str) -> Column:
    """Type name of the value at ``path`` (``STRING``, ``BIGINT``, ``VOID``...), NULL if absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def text_like(kind: Column) -> Column:
    """True for kinds a text field accepts: string, number or null."""
    return kind.isin("STRING", "BIGINT", "DOUBLE", "VOID") | kind.startswith("DECIMAL")


def json_text(v: Column, path: str) -> Column:
    """The value at ``path`` as text: a string's value, a number's text, NULL otherwise."""
    return F.try_variant_get(v, path, "string")


def json_string(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else NULL."""
    return F.when(json_kind(v, path) == "STRING", json_text(v, path))
