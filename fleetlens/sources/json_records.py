"""Validate a column of JSON strings and parse it with a declared schema."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    lit,
    raise_error,
    struct,
    substring,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from fleetlens.functions.columns import evaluated_once
from fleetlens.functions.json_text import SPACE

REPEATED_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

_UNLIMITED_PARSER_OPTIONS = {
    **dict.fromkeys(["allowSingleQuotes", "allowNonNumericNumbers"], "false"),
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}
_PARSER_LIMIT_ERROR = "Valid JSON is beyond the parser's limits: one record or wanted value has over 128 MiB. It begins: "


def is_json(text: Column) -> Column:
    """Check that the text is exactly one JSON value, of any size or depth, without deserializing it."""
    sentinel = xxhash64(text)

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        parts = [
            lit(f'{{"text":{prefix}'),
            text,
            lit(f'{suffix},"mark":'),
            sentinel.cast("string"),
            lit("}"),
        ]
        return from_json(concat(*parts), "mark BIGINT", _UNLIMITED_PARSER_OPTIONS)[
            "mark"
        ].eqNullSafe(sentinel)

    # Only a single JSON value is valid both after an object key and inside an array.
    return parses_when_wrapped("", "") & parses_when_wrapped("[", "]")


def matches_root_type(text: Column, data_type: DataType) -> Column:
    """Check that the root of valid JSON is an array for an ``ArrayType``, or an object for any other type."""
    return text.rlike(
        rf"\A{SPACE}" + (r"\[" if isinstance(data_type, ArrayType) else r"\{")
    )


def parse_valid_json(text: Column, data_type: DataType) -> Column:
    """Parse valid JSON into a struct of its ``value`` and, on a type mismatch, the corrupt record text in ``unread``.

    Fields that are not in ``data_type`` are skipped without being parsed.
    """
    schema = StructType(
        [StructField("value", data_type), StructField("unread", StringType())]
    )
    wrapped = concat(lit('{"value":'), text, lit("}"))
    return from_json(
        wrapped,
        schema,
        {**_UNLIMITED_PARSER_OPTIONS, "columnNameOfCorruptRecord": "unread"},
    )


def _relax_schema(data_type: DataType, depth: float) -> DataType:
    """Replace array elements, leaves and anything nested ``depth`` levels deep with ``VariantType``."""
    if depth and isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _relax_schema(field.dataType, depth - 1))
                for field in data_type
            ]
        )
    return (
        ArrayType(VariantType())
        if depth and isinstance(data_type, ArrayType)
        else VariantType()
    )


def _parse_in_parts(text: Column, data_type: DataType) -> Column:
    """Parse valid JSON that exceeds the size, nesting depth or number length limit of a single variant."""
    value = raise_error(concat(lit(_PARSER_LIMIT_ERROR), substring(text, 1, 80)))
    for relaxed_type in dict.fromkeys(
        _relax_schema(data_type, depth) for depth in (1, math.inf)
    ):
        parsed = parse_valid_json(text, relaxed_type)
        value = when(
            parsed["unread"].isNull(), parsed["value"].try_cast(data_type)
        ).otherwise(value)
    return when(matches_root_type(text, data_type), value)


def with_json(rows: DataFrame, text: Column, schema: str) -> DataFrame:
    """Add ``value``, the text parsed with the schema, and ``reason``, which is null unless parsing failed.

    The reason is ``bad_json`` when the text is not exactly one JSON value, and ``wrong_shape`` when the root is not the
    object or array that the schema expects. Nested values of the wrong shape become null. Declare leaves as ``VARIANT``
    to preserve their JSON type. An array of records can be any size, and undeclared keys can hold anything. A single
    record or declared value over 128 MiB fails the job, to prevent silent data loss.

    For duplicate keys, the last value wins. Spark supports this only through the session setting
    ``REPEATED_KEYS_SETTING``, which this function enables.
    """
    rows.sparkSession.conf.set(REPEATED_KEYS_SETTING, "true")
    json_text = col("_text")
    # The parser ignores anything after the first value, so parse "[text,sentinel]": the second element is the sentinel
    # only if the text is one complete value. The sentinel is a hash of the text, so the text cannot spoof it.
    sentinel = xxhash64(json_text)
    document = try_parse_json(
        concat(lit("["), json_text, lit(","), sentinel.cast("string"), lit("]"))
    )
    sentinel_matches = try_variant_get("_document", "$[1]", "bigint").eqNullSafe(
        sentinel
    )
    parsed = when(
        sentinel_matches,
        struct(try_variant_get("_document", "$[0]", schema).alias("value")),
    ).when(
        is_json(json_text),
        struct(_parse_in_parts(json_text, DataType.fromDDL(schema)).alias("value")),
    )
    return (
        rows.withColumn("_text", text)
        .withColumn("_document", document)
        .select(*rows.columns, evaluated_once(parsed).alias("_parsed"))
        .select(
            *rows.columns,
            "_parsed.value",
            when(col("_parsed").isNull(), "bad_json")
            .when(col("_parsed.value").isNull(), "wrong_shape")
            .alias("reason"),
        )
    )


def rejects_of(
    checked: DataFrame, source: str, record_id: str, received_at: str
) -> DataFrame:
    """Return the rows with a rejection ``reason``, including their ``raw`` text, in the quarantine table schema."""
    return checked.where(col("reason").isNotNull()).selectExpr(
        f"'{source}' AS source",
        f"{record_id} AS record_id",
        "reason",
        "raw",
        f"{received_at} AS received_at",
    )
