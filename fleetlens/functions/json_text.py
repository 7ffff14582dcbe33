"""Strict parsing helpers for JSON whose values may have any type."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    is_variant_null,
    lower,
    regexp_replace,
    schema_of_variant,
    substring_index,
    to_json,
    when,
)

# JSON token patterns. Possessive quantifiers keep matching linear and avoid stack overflows on long input.
SPACE = r"[ \t\r\n]*+"
STRING = r'"(?:[^"\\]++|\\[\s\S])*+"'
NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"

_NEXT_NUMBER_VALUE = rf'\G((?:[^"0-9-]++|{STRING})*+)({NUMBER})(?!{SPACE}:)'


def quote_numbers(text: Column) -> Column:
    """Quote every JSON number to preserve its formatting, since parsing would normalize 4.80 to 4.8.

    Valid JSON stays valid and invalid JSON stays invalid.
    """
    return regexp_replace(text, _NEXT_NUMBER_VALUE, '$1"$2"')


def to_json_skeleton(text: Column) -> Column:
    """Strip whitespace from valid JSON and replace numbers with 0 and strings with "", preserving the keys."""
    zeroed = regexp_replace(text, _NEXT_NUMBER_VALUE, "$1 0")
    return regexp_replace(
        zeroed, rf'({STRING})(?={SPACE}:)|(?=(")){STRING}|[ \t\r\n]++', "$1$2$2"
    )


def json_type(variant: Column) -> Column:
    """Return the JSON type of a variant: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    type_name = lower(substring_index(schema_of_variant(variant), "<", 1))
    non_numeric_type = when(
        type_name.isin("object", "array", "string", "boolean"), type_name
    )
    return non_numeric_type.when(type_name != "void", "number").otherwise("null")


def string_value(variant: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(variant) == "STRING", variant.try_cast("string"))


def number_value(variant: Column) -> Column:
    """Return a JSON number as a double, or null for any other type, including numeric strings."""
    return when(
        ~schema_of_variant(variant).isin("STRING", "BOOLEAN"),
        variant.try_cast("double"),
    )


def json_value(variant: Column) -> Column:
    """Serialize a variant to JSON, mapping JSON null to SQL null."""
    return when(~is_variant_null(variant), to_json(variant))
