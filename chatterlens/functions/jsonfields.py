"""Strict JSON typing on Spark's VARIANT type.

A record is parsed once with ``try_parse_json``; fields are then typed with
``schema_of_variant`` so that a number is never taken for a string (which
``from_json`` would do) and JSON null differs from an absent key: an absent
key gives SQL NULL, JSON null gives ``VOID``. Of a repeated key the last value
counts (see ``session.configure``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# schema_of_variant type names used in the checks.
STRING = "STRING"
VOID = "VOID"
NUMBER_PATTERN = r"^(BIGINT|DOUBLE|DECIMAL)"
OBJECT_PREFIX = "OBJECT<"


def parse(raw: Column) -> Column:
    """The record as VARIANT, or NULL when it is not exactly one JSON value.

    The parser stops after the first value and ignores what follows. So the
    record is parsed as the first of two array items, the other being the
    record's own hash: text after the value breaks the array or moves the hash.
    """
    mark = F.xxhash64(raw)
    pair = F.try_parse_json(F.concat(F.lit("["), raw, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = F.transform(F.array(pair), lambda p: F.when(
        F.try_variant_get(p, "$[1]", "bigint") == mark, F.variant_get(p, "$[0]", "variant")))
    return F.get(whole, F.lit(0))


def looks_like_object(raw: Column) -> Column:
    """True when the text opens with ``{`` after JSON white space."""
    return raw.rlike(r"^[ \t\r\n]*\{")


def is_object_record(raw: Column, parsed: Column) -> Column:
    """The raw text is one JSON object (cheap: no schema walk of the record)."""
    return F.coalesce(looks_like_object(raw) & parsed.isNotNull(), F.lit(False))


def field(parsed: Column, path: str) -> Column:
    """The VARIANT at ``path`` (``$.a.b``, ``$['@x']``); SQL NULL when absent."""
    return F.variant_get(parsed, path, "variant")


def type_of(value: Column) -> Column:
    """The JSON type name of a VARIANT value; NULL when the value is absent."""
    return F.schema_of_variant(value)


def is_string(value: Column) -> Column:
    return F.coalesce(type_of(value) == F.lit(STRING), F.lit(False))


def is_number(value: Column) -> Column:
    return F.coalesce(type_of(value).rlike(NUMBER_PATTERN), F.lit(False))


def is_object(value: Column) -> Column:
    return F.coalesce(type_of(value).startswith(OBJECT_PREFIX), F.lit(False))


def string_or_null(value: Column) -> Column:
    """The string when the value is a JSON string, else NULL."""
    return F.when(is_string(value), F.variant_get(value, "$", "string"))


def long_or_null(value: Column) -> Column:
    """The 64-bit integer when the value is a JSON number that fits, else NULL."""
    return F.when(is_number(value), F.try_variant_get(value, "$", "bigint"))


def double_or_null(value: Column) -> Column:
    return F.when(is_number(value), F.try_variant_get(value, "$", "double"))
