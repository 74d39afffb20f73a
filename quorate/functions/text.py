"""Text helpers for pipe-separated messages, tagged fields, numbers and JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number as the feeds write it: optional sign, digits with an optional
# point, optional exponent, or the words NaN and Infinity.
DECIMAL_PATTERN = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$"

# What may stand around a JSON object.
_WHITE_SPACE = " \t\n\x0b\f\r"


def pipe_fields(value: Column) -> Column:
    """Split on '|' and drop trailing empty fields, as a message splitter does."""
    return F.split(F.regexp_replace(value, r"\|+$", ""), r"\|", -1)


def third_colon_part(field: Column) -> Column:
    """Text after the second ':' of a ``tag:type:value`` field, or null if it has fewer colons."""
    return F.get(F.split(field, ":", 3), 2)


def decimal_or_null(text: Column) -> Column:
    """The number written in ``text``, or null when it is not a plain decimal number."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def is_json_object(text: Column, parsed_map: Column) -> Column:
    """True when ``text`` is a single JSON object; ``parsed_map`` is its ``from_json`` map."""
    bare = F.btrim(text, F.lit(_WHITE_SPACE))
    return F.coalesce(bare.startswith("{") & bare.endswith("}") & parsed_map.isNotNull(), F.lit(False))


def json_map(text: Column) -> Column:
    """Top-level keys of a JSON object as text: strings unquoted, other values as JSON.

    Null unless ``text`` is exactly one object: inside brackets, trailing text or a
    second object breaks the array or makes it longer.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    objects = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", strict)
    return F.get(F.filter(F.array(objects), lambda o: F.size(o) == 1), 0)[0]


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, for deliveries whose repeats are exact copies.

    In batch a distinct over all columns does it as a hash aggregate, through
    which filters on any column still reach the scan; a stream keeps the keys it
    has seen in its state store, so a repeat landing later is dropped too.
    """
    return df.dropDuplicates(keys) if df.isStreaming else df.distinct()
