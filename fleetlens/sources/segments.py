"""A sorted, indexed copy of the payload store, optimized for key lookups.

Messages are sorted by ``STORE_ORDER`` and split into *segments* of one Parquet file each. The ``index`` table maps
each sensor-device pair to its segments, and ``catalog`` numbers the segments. All three are committed atomically as
one version.
"""

import math
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    lit,
    max_by,
    min_by,
    struct,
)

from fleetlens.operators import messages as msg
from fleetlens.operators.joins import lookup_join, filter_by_keys
from fleetlens.operators.ordered import count_before, over_groups
from fleetlens.sources.scratch import materialize
from fleetlens.sources.versions import Versions

STORE_ORDER = ("id", "human_name", "time_stamp", "seq")

_PAIR_KEYS = ["id", "human_name"]


def _store_sort_key() -> Column:
    """Return a struct sort key equivalent to ``STORE_ORDER`` with nulls last."""
    return struct(
        *(part for name in STORE_ORDER for part in (col(name).isNull(), col(name)))
    )


class SegmentStore:
    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = Versions(spark, path)

    def rewrite(self, payloads: DataFrame, message_count: int, capacity: int) -> None:
        """Overwrite the store with the ``message_count`` distinct messages, at most ``capacity`` per segment.

        The number of range partitions equals the minimum segment count. Each partition writes at most one partial
        segment, so the total stays below twice that minimum. Partitioning on the full sort key spreads a skewed pair
        across tasks, and each task sorts about ``capacity`` messages regardless of the store's size.
        """
        sort_cols = [asc_nulls_last(name) for name in STORE_ORDER]
        deduped_df = msg.deduplicate_messages(payloads)
        sorted_df = deduped_df.repartitionByRange(
            math.ceil(message_count / capacity) or 1, *sort_cols
        ).sortWithinPartitions(*sort_cols)
        with self._versions.bundle() as version_dir:
            sorted_df.write.option("maxRecordsPerFile", capacity).parquet(
                f"{version_dir}/segments"
            )
            # An empty table provides the schema for reads that match no segment.
            deduped_df.limit(0).write.parquet(f"{version_dir}/layout")
            self._write_index(version_dir)

    def _write_index(self, version_dir: str) -> None:
        """Build the catalog and index from the written segment files, reading only their key columns."""
        messages_df = self._spark.read.parquet(f"{version_dir}/segments")
        file_col = col("_metadata.file_name").alias("file")
        pair_counts_df = materialize(
            messages_df.groupBy(file_col, *_PAIR_KEYS).agg(
                count("*").alias("messages"), count("time_stamp").alias("dated")
            )
        )
        # Files are sorted, so the first row has the minimum key. A min aggregate would sort all messages again.
        min_keys_df = messages_df.where(col("_metadata.row_index") == 0).select(
            file_col, _store_sort_key().alias("first")
        )
        file_counts_df = pair_counts_df.groupBy("file").agg(
            lit(0).alias("store"), F.sum("messages").alias("messages")
        )
        running_counts = {
            "segment": count_before(),
            "first_position": count_before(col("messages")),
        }
        (
            materialize(file_counts_df.join(min_keys_df, "file"))
            .transform(over_groups, ["store"], ["first"], **running_counts)
            .select("file", col("segment").cast("int"), "first_position", "messages")
            .write.parquet(f"{version_dir}/catalog")
        )
        catalog_df = self._spark.read.parquet(f"{version_dir}/catalog").select(
            "file", "segment"
        )
        pair_counts_df.drop("first").join(catalog_df, "file").orderBy(
            *_PAIR_KEYS, "segment"
        ).write.parquet(f"{version_dir}/index")

    def read(self) -> DataFrame:
        """Return all messages with their ``segment`` number and global ``position``, both zero-based."""
        version_dir = self._versions.require_live()[0].path
        messages_df = self._spark.read.parquet(f"{version_dir}/segments")
        with_metadata_df = messages_df.selectExpr(
            "*", "_metadata.file_name AS file", "_metadata.row_index AS place"
        )
        joined_df = lookup_join(
            with_metadata_df,
            self._spark.read.parquet(f"{version_dir}/catalog"),
            ["file"],
            "inner",
            "seq",
        )
        return joined_df.selectExpr(
            *messages_df.columns, "segment", "first_position + place AS position"
        )

    def payloads_of(
        self, pairs: DataFrame, only: Literal["first", "last"] | None = None
    ) -> DataFrame:
        """Return the messages for the given (``human_name``, ``prod_name``) pairs.

        Set ``only`` to return just the first or last message with a non-null timestamp for each pair. The index prunes
        the scan to matching segments: none for an unknown pair, and one per pair for a first or last lookup.
        """
        version_dir = self._versions.require_live()[0].path
        keys_df = msg.to_payloads(pairs)
        agg_func = {None: None, "first": min_by, "last": max_by}[only]
        index_df = filter_by_keys(
            self._spark.read.parquet(f"{version_dir}/index"),
            keys_df,
            _PAIR_KEYS,
            "segment",
        )
        if agg_func:
            index_df = (
                index_df.where("dated > 0")
                .groupBy(*_PAIR_KEYS)
                .agg(agg_func("file", "segment").alias("file"))
            )
        # Collects only one name per file to read, which the driver would list for any scan anyway.
        paths = [
            f"{version_dir}/segments/{row.file}"
            for row in index_df.select("file").distinct().collect()
        ]
        segments_df = self._spark.read.parquet(*paths or [f"{version_dir}/layout"])
        matched_df = filter_by_keys(segments_df, keys_df, _PAIR_KEYS, "seq")
        if not agg_func:
            return matched_df
        message_col = agg_func(
            struct(*matched_df.columns), struct("time_stamp", "seq")
        ).alias("message")
        return (
            matched_df.where(col("time_stamp").isNotNull())
            .groupBy(*_PAIR_KEYS)
            .agg(message_col)
            .select("message.*")
        )
