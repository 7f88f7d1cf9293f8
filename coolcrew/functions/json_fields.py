"""Reading fields out of JSON request bodies without leaving the JVM.

A body is parsed once into ``map<string,string>``: each top-level key maps to
its value as text (strings unquoted, numbers normalised, objects and arrays as
raw JSON).  Nested objects and arrays are parsed again on demand.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT_MAP = T.MapType(T.StringType(), T.StringType())
TEXT_ARRAY = T.ArrayType(T.StringType())
# Strict JSON: no single quotes and no NaN/Infinity literals.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: Column) -> Column:
    """``map<string,string>`` of a JSON object; null when not a strict JSON object.

    The parser stops after the first complete value, so the text must also be the only element of an
    array and the only value of an object that are put around it.
    """
    element = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), TEXT_ARRAY, STRICT_JSON)) == 1
    value = F.size(F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), TEXT_MAP, STRICT_JSON)) == 1
    return F.when(text.rlike(r"\}\s*\z") & element & value, F.from_json(text, TEXT_MAP, STRICT_JSON))


def parse_array(text: Column) -> Column:
    """``array<string>`` of a JSON array (elements as text); null otherwise."""
    return F.from_json(text, TEXT_ARRAY, STRICT_JSON)


def get(fields: Column, key: str) -> Column:
    """Value of ``key`` (exact case) or null."""
    return F.try_element_at(fields, F.lit(key))


def get_ci(fields: Column, key: str) -> Column:
    """Value of the first key equal to ``key`` ignoring case, or null."""
    hits = F.filter(F.map_entries(fields), lambda e: F.lower(e["key"]) == F.lit(key.lower()))
    return F.try_element_at(hits, F.lit(1))["value"]


def has_ci(fields: Column, key: str) -> Column:
    return F.exists(F.map_keys(fields), lambda k: F.lower(k) == F.lit(key.lower()))


def blank(value: Column) -> Column:
    """Absent, null or empty text (what a form treats as missing)."""
    return value.isNull() | (value == F.lit(""))


def as_long(value: Column) -> Column:
    """An integral id from a JSON number or digit string, else null."""
    return F.when(value.rlike(r"\A-?[0-9]+\z"), value.try_cast("bigint"))


def as_int(value: Column) -> Column:
    """A 32-bit integer from a JSON number or digit string, else null."""
    return F.when(value.rlike(r"\A-?[0-9]+\z"), value.try_cast("int"))


def positive_int(value: Column) -> Column:
    """A positive integer from a JSON number or digit string, else null."""
    n = F.when(value.rlike(r"\A[0-9]+\z"), value.try_cast("int"))
    return F.when(n > 0, n)
