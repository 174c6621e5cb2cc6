"""Typed access to parsed JSON text through Spark's VARIANT type.

``from_json`` coerces numbers into string fields and cannot tell ``7`` from
``"7"`` or ``1.0``; VARIANT keeps the JSON type of every value, so checks read
it with ``schema_of_variant``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

END_MARK = "end of the text a0c61f2e"


def parse_strict(text: Column) -> Column:
    """Parse text holding exactly one JSON value; null otherwise.

    ``try_parse_json`` stops after the first value and ignores the rest, so the
    text is parsed as the first element of an array with an end mark behind it.
    The mark is the second and last element only if the text is one value and
    nothing else: a closing bracket in the text would end the array before it, and
    further values would stand between. Text with duplicate object keys is
    rejected by the parser."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')))
    one, third = (F.try_variant_get(wrapped, path, "variant") for path in ("$[0]", "$[2]"))
    return F.when((F.try_variant_get(wrapped, "$[1]", "string") == END_MARK) & third.isNull(), one)


def field(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def is_type(v: Column, name: str) -> Column:
    """Whether ``v`` holds a JSON value of type ``name`` (false when absent)."""
    schema = F.schema_of_variant(v)
    test = schema.startswith(name + "<") if name in ("OBJECT", "ARRAY") else schema == name
    return F.coalesce(test, F.lit(False))


def string_or_empty(v: Column) -> Column:
    """The string value, or empty text when absent, null or not a string."""
    return F.when(is_type(v, "STRING"), F.try_variant_get(v, "$", "string")).otherwise(F.lit(""))


def json_string(v: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(is_type(v, "STRING"), F.try_variant_get(v, "$", "string"))


def json_long(v: Column) -> Column:
    """The value when it is a JSON integer within 64 bits, else null."""
    return F.when(is_type(v, "BIGINT"), F.try_variant_get(v, "$", "bigint"))
