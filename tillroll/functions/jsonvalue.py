"""Helpers over parsed JSON held as Spark VARIANT values.

Payloads are parsed once with ``try_parse_json``; every later question (is it
an object, which keys does it hold, is a field a string, an integer, a number)
is answered by cheap navigation of the binary variant, all JVM-side.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# schema_of_variant names for JSON scalars.
INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
NULL_KIND = "VOID"
STRING_KIND = "STRING"


def field(v: Column, key: str) -> Column:
    """The variant at top-level ``key``; SQL null when the key is missing."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def member(obj: Column, key: str) -> Column:
    """Value of ``key`` in an object held as map<string, variant>; null when missing."""
    return F.try_element_at(obj, F.lit(key))


def kind(v: Column) -> Column:
    """JSON kind of a variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE, VOID, OBJECT<..>, ARRAY<..>."""
    return F.schema_of_variant(v)


def as_object(v: Column) -> Column:
    """The variant as map<string, variant> when it is a JSON object, else null."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def object_keys(v: Column) -> Column:
    """Keys of a JSON object, or null when the value is not an object."""
    return F.map_keys(as_object(v))


def is_object(v: Column) -> Column:
    return as_object(v).isNotNull()


def is_text_or_null(v: Column) -> Column:
    """True for a JSON string or a JSON null (a missing key is not allowed here)."""
    return F.coalesce(kind(v).isin(STRING_KIND, NULL_KIND), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(kind(v) == STRING_KIND, F.lit(False))


def is_integer(v: Column) -> Column:
    return F.coalesce(kind(v).isin(*INTEGER_KINDS), F.lit(False))


def is_number(v: Column) -> Column:
    k = kind(v)
    return F.coalesce(k.isin(*INTEGER_KINDS) | (k == "DOUBLE") | (k == "FLOAT") | k.startswith("DECIMAL"), F.lit(False))


def is_json_null(v: Column) -> Column:
    return F.coalesce(kind(v) == NULL_KIND, F.lit(False))


def text(v: Column) -> Column:
    """The JSON string value, or null for any other kind."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def has_exact_keys(keys: Column, expected: Iterable[str]) -> Column:
    """True when an object's key array equals ``expected`` as a set (keys are unique)."""
    want = sorted(expected)
    return F.coalesce(F.array_sort(keys) == F.array(*[F.lit(k) for k in want]), F.lit(False))


def has_keys(keys: Column, required: Iterable[str]) -> Column:
    """True when an object's key array holds every required key."""
    checks = [F.array_contains(keys, k) for k in required]
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return F.coalesce(out, F.lit(False))
