"""Strict JSON parsing on top of ``from_json``."""

import secrets
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, StructField, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# Randomized so that input data cannot spoof this key.
_SENTINEL = f"seal_{secrets.token_hex(8)}"

# The first character of a JSON value identifies its type; any other character starts a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    '"': "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

# Cheap pre-check for negative, very large, very small or exponent values; allows false positives.
_REFORMATTED_NUMBER_PATTERN = r":\s*+(?:-|\d{8,}+\.|0\.000|[\d.]++[eE])"

# Group 1 matches up to the next unquoted number after a colon, skipping strings; group 2 captures it.
_UNQUOTED_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^":]++|:(?!\s*+-?\d))*+:\s*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)"
)


def parse_json(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as exactly one well-formed JSON value of ``data_type``, or return null.

    On its own, ``from_json`` ignores trailing content, returns partial results for corrupt records,
    and accepts an object as a single-element array. Parsing the text as the first of two entries in
    an envelope turns all of these into null. Random sentinel keys open and close the envelope, so
    input that closes it early is rejected.
    """
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL}":{{"value":'), text, F.lit(f',"{_SENTINEL}":null}}}}')
    )
    schema = StructType(
        [
            StructField(_SENTINEL, MapType(StringType(), data_type)),
            StructField("damage", StringType()),
        ]
    )

    def unwrap(parsed: Column) -> Column:
        is_intact = F.map_keys(parsed[_SENTINEL]) == F.lit(["value", _SENTINEL])
        return F.when(parsed["damage"].isNull() & is_intact, parsed[_SENTINEL]["value"])

    # Bind the result to a lambda variable so from_json runs once, however often it is referenced.
    return F.transform(
        F.array(F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)), unwrap
    )[0]


def quote_numbers(text: Column) -> Column:
    """Quote the numeric literals in JSON text if parsing could change their notation.

    The parser reformats ``0.0001`` as ``1.0E-4`` and ``1e3`` as ``1000.0``. Quoted numbers keep
    their original notation and can be validated like any other string.
    """
    quoted = F.regexp_replace(text, _UNQUOTED_NUMBER_PATTERN, '$1"$2"')
    return F.when(text.rlike(_REFORMATTED_NUMBER_PATTERN), quoted).otherwise(text)


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, object, array or null."""
    first_char = F.to_json(value).substr(1, 1)
    type_name = F.try_element_at(
        F.create_map(*map(F.lit, chain(*_JSON_TYPE_BY_FIRST_CHAR.items()))), first_char
    )
    return F.when(value.isNull(), "null").otherwise(
        F.coalesce(type_name, F.lit("number"))
    )
