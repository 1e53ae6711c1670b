"""Typed access to parsed JSON held as Spark VARIANT values.

A typed ``from_json`` returns the same null for an absent key, a JSON null,
the wrong JSON type and a fraction in an integer field, and it coerces numbers
to text.  Validation must tell these apart, so messages are parsed once into a
VARIANT and each field's JSON type is read with ``schema_of_variant``:
``NULL`` (SQL) means the key is absent, ``VOID`` means JSON null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -2147483648
INT32_MAX = 2147483647

# JSON type names reported by schema_of_variant for numbers.
_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def decode_text(value: Column) -> Column:
    """Binary message value to text, replacing invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def parse_alone(text: Column) -> Column:
    """Parse JSON text as the first of two items, the second being 0; malformed text
    gives SQL NULL.  The parser ignores text behind a complete value, but not between
    items, so :func:`alone` can tell whether there was any."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))


def alone(items: Column) -> Column:
    """The value that ``parse_alone`` has read, NULL if text followed it."""
    second = F.try_variant_get(items, "$[1]", "int")
    third = F.variant_get(items, "$[2]", "variant")
    return F.when((second == 0) & third.isNull(), field(items, "$[0]"))


def looks_like_object(text: Column) -> Column:
    """Cheap test that JSON text starts an object (used with a successful parse)."""
    return text.rlike(r"^[ \t\r\n]*\{")


def field(v: Column, path: str) -> Column:
    """Sub-value at a JSON path, as VARIANT; SQL NULL when any step is absent."""
    return F.variant_get(v, path, "variant")


def object_fields(v: Column, *names: str) -> Column:
    """Struct of an object's values under these keys, as VARIANT, each NULL when absent;
    NULL when ``v`` is no object."""
    return F.try_variant_get(v, "$", f"struct<{', '.join(f'`{n}`: variant' for n in names)}>")


def json_type(v: Column) -> Column:
    """JSON type name of a VARIANT: BIGINT, DECIMAL(p,s), DOUBLE, STRING,
    BOOLEAN, VOID (JSON null), OBJECT<...>, ARRAY<...>; NULL when absent."""
    return F.schema_of_variant(v)


def is_number_type(t: Column) -> Column:
    return t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")


def is_object_type(t: Column) -> Column:
    return t.startswith("OBJECT")


def as_double(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")


def as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def truncate_to_int(x: Column) -> Column:
    """Double to int toward zero, saturating at the int32 bounds; null stays null."""
    return F.when(x.isNotNull(), F.greatest(F.least(x, F.lit(float(INT32_MAX))), F.lit(float(INT32_MIN)))).cast("int")


def truncate_to_long(x: Column) -> Column:
    """Double to bigint toward zero, saturating at the int64 bounds; null stays null."""
    return F.when(x.isNotNull(), F.greatest(F.least(x, F.lit(9.2e18)), F.lit(-9.2e18))).cast("bigint")


def number_or_null(v: Column) -> Column:
    """A JSON number as double; anything else (absent, null, text) gives NULL."""
    return F.when(is_number_type(json_type(v)), as_double(v))


def station_array(v: Column, path: str) -> Column:
    """The station list at ``path`` as ``array<variant>``; NULL when it is
    absent, JSON null or not an array."""
    return F.try_variant_get(v, path, "array<variant>")
