"""Strict JSON checks on text columns, built on Spark's VARIANT type.

``try_parse_json`` accepts a valid prefix followed by junk; wrapping the text in ``[...]`` makes
trailing text a syntax error, so "exactly one JSON object" is: the wrapped text parses, holds one
element, and that element is an object. A text that closes the brackets itself, such as ``{}] x``, must
also be a valid field of an object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .once import bound


def strict_object(text: Column) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON object, else null."""
    is_obj = text.rlike("^[ \\t\\r\\n]*\\{")  # as the text parses, its first character tells its type
    closed = text.rlike("\\}\\s*\\]")
    as_field = F.try_parse_json(F.concat(F.lit('{"x":'), text, F.lit("}"))).isNotNull()

    def only_element(wrapped: Column) -> Column:
        first = F.try_variant_get(wrapped, "$[0]", "variant")
        single = F.try_variant_get(wrapped, "$[1]", "variant").isNull()
        return F.when(single & is_obj & F.when(closed, as_field).otherwise(F.lit(True)), first)
    return bound(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), only_element)


def is_strict_object(text: Column) -> Column:
    return strict_object(text).isNotNull()


def field_type(obj: Column, key: str) -> Column:
    """Variant type name of a top-level field: BIGINT, STRING, DECIMAL(..), DOUBLE, OBJECT.., VOID."""
    return F.schema_of_variant(F.try_variant_get(obj, _path(key), "variant"))


def _path(key: str) -> str:
    return f"$['{key}']"


def get_string(obj: Column, key: str) -> Column:
    """Field as text (numbers rendered as their JSON text); missing gives null."""
    return F.try_variant_get(obj, _path(key), "string")


def get_int_lenient(obj: Column, key: str, target: str = "int") -> Column:
    """Integer value of a field that may be a JSON integer or integer text; else null."""
    s = F.trim(get_string(obj, key))
    t = field_type(obj, key)
    ok = (t == "BIGINT") | ((t == "STRING") & s.rlike("^[+-]?[0-9]+$"))
    return F.when(ok, s.try_cast(target))


def object_keys(text: Column) -> Column:
    return F.json_object_keys(text)
