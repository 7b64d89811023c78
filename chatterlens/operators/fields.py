"""Every field that JSON records hold, whether or not anybody declared it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlens.functions import jsonfields as J

# Levels of nesting that are opened at first; deeper records take another pass.
LEVELS = 8
NESTED = "nested"


def _opened(entries: Column) -> Column:
    """Entries ``(field, v)`` with each object or list replaced by what it holds, one level down."""
    def inner(e: Column) -> Column:
        members = F.transform(F.map_entries(F.try_variant_get(e["v"], "$", "map<string,variant>")), lambda m: F.struct(
            F.concat_ws(".", e["field"], m["key"]).alias("field"), m["value"].alias("v")))
        elements = F.transform(F.try_variant_get(e["v"], "$", "array<variant>"), lambda v: F.struct(e["field"].alias("field"), v.alias("v")))
        return F.coalesce(members, elements, F.array(e))
    return F.flatten(F.transform(entries, inner))


def _kind(v: Column) -> Column:
    """``string``, ``number``, ``boolean`` or ``nested``; NULL for JSON null and for what is empty."""
    name = J.type_of(v)
    return (F.when(name == J.STRING, "string").when(name == "BOOLEAN", "boolean").when(name.rlike(J.NUMBER_PATTERN), "number")
            .when(name.rlike("^(OBJECT|ARRAY)<"), NESTED))


def count_fields(records: DataFrame, levels: int) -> DataFrame:
    """``field, type, records`` of the parsed records ``_v``, opened ``levels`` deep.

    A field is the path of keys to a value, joined with dots; list elements have
    their list's path. Each record counts once per field and type. What lies
    deeper shows as type ``nested``.
    """
    rows = records.select(F.array(F.struct(F.lit(None).cast("string").alias("field"), F.col("_v").alias("v"))).alias("entries"))
    for _ in range(levels):
        rows = rows.select(_opened(F.col("entries")).alias("entries"))
    found = F.array_distinct(F.transform("entries", lambda e: F.struct(e["field"].alias("field"), _kind(e["v"]).alias("type"))))
    return rows.select(F.inline(found)).where("type is not null").groupBy("field", "type").agg(F.count(F.lit(1)).alias("records"))
