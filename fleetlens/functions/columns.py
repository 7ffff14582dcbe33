"""General-purpose column helpers."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    from_json,
    get,
    lit,
    regexp_extract_all,
    translate,
)


def evaluated_once(expression: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its result instead of recomputing it.

    Catalyst inlines the projected expression when it pushes a predicate below a projection, but a generator blocks
    that pushdown. This generator yields exactly one row per input row.
    """
    return explode(array(expression))


def is_finite(number: Column) -> Column:
    """Check that a number is not null, NaN or infinite. Never returns null."""
    return coalesce(F.abs(number) < float("inf"), lit(False))


def is_non_empty(text: Column) -> Column:
    """Check that a string is not null or empty. Never returns null."""
    return coalesce(text != "", lit(False))


def descending_sort_key(text: Column) -> Column:
    """Build a sort key whose ascending order is the descending code point order of the text."""
    return concat(
        translate(F.hex(text), "0123456789ABCDEF", "FEDCBA9876543210"), lit("~")
    )


def regexp_extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match. Unlike ``regexp_extract``, return null if nothing matches."""
    return get(regexp_extract_all(text, lit(pattern), group), 0)


def complex_literal(value: list | dict, schema: str) -> Column:
    """Build an array or map as a single literal, since ``lit`` would create one expression per element."""
    return from_json(lit(json.dumps(value)), schema)
