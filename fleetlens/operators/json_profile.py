"""Profile the paths and types in JSON documents of any size and depth, using built-in SQL functions.

Documents are first normalized to *skeletons*, in which every string value is empty and every number is 0. Billions of
messages share only a few skeletons, so each distinct skeleton is traversed once and weighted by its document count.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    inline_outer,
    left,
    lit,
    map_entries,
    max_by,
    md5,
    octet_length,
    posexplode,
    raise_error,
    right,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, VariantType

from fleetlens.functions.columns import evaluated_once
from fleetlens.functions.json_text import json_type, to_json_skeleton
from fleetlens.sources.json_records import (
    REPEATED_KEYS_SETTING,
    is_json,
    parse_valid_json,
)
from fleetlens.sources.scratch import materialize_and_count

# Larger skeletons are split as text first, which spreads their members across tasks and avoids the variant size limit.
LARGE_DOCUMENT_BYTES = 1 << 20
LEVELS_PER_PASS = 6

# Each node carries its ``source``, its skeleton's hash (``shape``) and that skeleton's document count (``documents``).
_DOCUMENT_COLUMNS = ["source", "shape", "documents"]


def _extract_members(as_map: Column, as_array: Column) -> Column:
    """Return the path segment (``step``) and ``value`` of each object or array member, or null for other types."""

    def make_member(segment: Column, value: Column) -> Column:
        return struct(segment.alias("step"), value.alias("value"))

    return coalesce(
        transform(
            map_entries(as_map),
            lambda entry: make_member(concat(lit("."), entry["key"]), entry["value"]),
        ),
        transform(as_array, lambda element: make_member(lit("[]"), element)),
    )


def _split_large_nodes(large_nodes: DataFrame) -> DataFrame:
    """Split each skeleton into an empty container of the same type and its members, counting duplicates in ``times``."""
    text = col("text")
    segment = col("member.step")
    parse_results = (
        parse_valid_json(text, schema)
        for schema in (MapType(StringType(), StringType()), ArrayType(StringType()))
    )
    as_map, as_array = (
        when(result["unread"].isNull(), result["value"]) for result in parse_results
    )
    parent_json = when(col("members").isNull(), text).otherwise(
        concat(left(text, lit(1)), right(text, lit(1)))
    )
    # The parser returns members as JSON text, but decodes nulls and strings, so re-encode those.
    member_json = when(col("member.value") == "", '""').otherwise(
        coalesce("member.value", lit("null"))
    )
    parent_entry = array(struct(lit("").alias("step"), parent_json.alias("value")))
    return (
        large_nodes.select(
            "*",
            md5(text).alias("parent"),
            evaluated_once(_extract_members(as_map, as_array)).alias("members"),
        )
        .select(
            "*",
            posexplode(concat(parent_entry, coalesce("members", array()))).alias(
                "place", "member"
            ),
        )
        .groupBy(
            *_DOCUMENT_COLUMNS,
            "path",
            "times",
            "parent",
            segment.alias("step"),
            when(segment == "[]", member_json).alias("element")
        )
        .agg(max_by(member_json, "place").alias("text"), count("*").alias("repeats"))
        .groupBy(
            *_DOCUMENT_COLUMNS,
            concat("path", "step").alias("path"),
            "text",
            (col("step") == "").alias("is_settled")
        )
        .agg(
            F.sum(
                col("times") * when(col("step") == "[]", col("repeats")).otherwise(1)
            ).alias("times")
        )
    )


def _split_into_small_nodes(nodes: DataFrame, large_bytes: int) -> Iterator[DataFrame]:
    is_large = (
        (octet_length("text") > large_bytes)
        & col("text").rlike(r"\A[\[{]")
        & ~col("is_settled")
    )
    nodes, large_count = materialize_and_count(
        nodes.withColumn("is_settled", lit(False)), is_large
    )
    while large_count:
        yield nodes.where(~is_large)
        nodes, large_count = materialize_and_count(
            _split_large_nodes(nodes.where(is_large)), is_large
        )
    yield nodes


def _make_node(path: Column, node_type: Column, value: Column) -> Column:
    return struct(
        path.alias("path"), node_type.alias("json_type"), value.alias("value")
    )


def _expand_one_level(nodes: DataFrame) -> DataFrame:
    """Add a row for each child of an unexpanded container, and set ``value`` to null on all input nodes."""
    value = col("value")
    node_type = col("json_type")
    path = col("path")
    as_map = when(node_type == "object", value.cast("MAP<STRING, VARIANT>"))
    members = _extract_members(
        as_map, when(node_type == "array", value.cast("ARRAY<VARIANT>"))
    )
    children = transform(
        members,
        lambda x: _make_node(
            concat(path, x["step"]), json_type(x["value"]), x["value"]
        ),
    )
    parent = array(_make_node(path, node_type, lit(None).cast("variant")))
    return nodes.select(
        *_DOCUMENT_COLUMNS,
        "times",
        inline_outer(coalesce(concat(parent, children), parent))
    )


def _traverse_nodes(fragments: DataFrame) -> Iterator[DataFrame]:
    """Yield the ``path`` and ``json_type`` of every value, expanding several levels per pass until none remain."""
    depth_error = raise_error(
        lit(
            "JSON of over 128 MiB cannot be profiled if it is also nested over 1000 deep."
        )
    )
    value = coalesce(parse_valid_json(col("text"), VariantType())["value"], depth_error)
    nodes = fragments.withColumn("value", evaluated_once(value)).withColumn(
        "json_type", json_type(col("value"))
    )
    is_unexpanded = col("value").isNotNull() & col("json_type").isin("object", "array")
    unexpanded_count = True
    while unexpanded_count:
        for _ in range(LEVELS_PER_PASS):
            nodes = _expand_one_level(nodes)
        nodes, unexpanded_count = materialize_and_count(nodes, is_unexpanded)
        yield nodes.where(~is_unexpanded).drop("value")
        nodes = nodes.where(is_unexpanded)


def profile_json(
    documents: DataFrame, large_bytes: int = LARGE_DOCUMENT_BYTES
) -> DataFrame:
    """Count ``occurrences`` and ``documents`` per ``source``, ``path`` and ``json_type``, and flag ``mixed`` paths.

    Each input row has a ``source``, a ``record`` that identifies the document within it, and a ``text``. Duplicate rows
    count once, and text that is not exactly one JSON value is ignored. A path starts with ``$`` and appends ``.key`` or
    ``[]`` per level. For duplicate keys, the last value is used. A path is mixed if it has several non-null types.
    """
    documents.sparkSession.conf.set(REPEATED_KEYS_SETTING, "true")
    skeletons = (
        documents.withColumn(
            "text",
            evaluated_once(when(is_json(col("text")), to_json_skeleton(col("text")))),
        )
        .where(col("text").isNotNull())
        .groupBy("source", "text")
        .agg(count_distinct("record").alias("documents"))
        .withColumns(
            {"shape": md5("text"), "path": lit("$"), "times": lit(1).cast("long")}
        )
    )
    fragments = reduce(
        DataFrame.unionByName, _split_into_small_nodes(skeletons, large_bytes)
    )
    group_keys = ["source", "path", "json_type"]
    return (
        reduce(DataFrame.unionByName, _traverse_nodes(fragments))
        .groupBy(*group_keys, "shape", "documents")
        .agg(F.sum("times").alias("times"))
        .groupBy(*group_keys)
        .agg(
            F.sum(col("times") * col("documents")).alias("occurrences"),
            F.sum("documents").alias("documents"),
        )
        .withColumn(
            "mixed",
            count_if(col("json_type") != "null").over(
                Window.partitionBy("source", "path")
            )
            > 1,
        )
    )
