"""Append-only tables that deduplicate records on insert."""

import uuid
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, struct, to_json, xxhash64
from pyspark.sql.types import StructType

from fleetlens.functions.times import truncate_to_week
from fleetlens.operators.joins import build_range_filter
from fleetlens.sources import files
from fleetlens.sources.schemas import INPUT_SCHEMAS
from fleetlens.sources.tables import empty_table


class Ledger:
    """A partitioned Parquet table with insert-if-not-exists semantics.

    Records are identified by their partition and a numeric key, and tagged with the ``load_id`` that inserted them.
    Loads are idempotent, so an interrupted load can be completed by rerunning it. A load reads only the stored keys
    in its own partitions and key ranges, so its cost does not grow with the table.

    If keys can be reused, a hash of the ``content`` columns distinguishes records that share a key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        partition: str,
        partition_value: Column,
        content: Sequence[str] = (),
    ):
        self._spark = spark
        self.path = path
        self._key = key
        self._partition = partition
        self._partition_value = partition_value
        self._digest = (
            {"digest": xxhash64(to_json(struct(*content)))} if content else {}
        )
        struct_type = StructType.fromDDL(schema)
        self._columns = struct_type.names
        self._empty = self._partitioned(empty_table(spark, struct_type)).withColumn(
            "load_id", lit(None).cast("string")
        )

    def _partitioned(self, df: DataFrame) -> DataFrame:
        return df.select(*self._columns).withColumns(
            {**self._digest, self._partition: self._partition_value}
        )

    def exists(self) -> bool:
        """Return whether at least one load has completed."""
        return files.exists(self._spark, f"{self.path}/{files.SUCCESS_MARKER}")

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read stored rows with their partition and ``load_id``. Unselected partitions are pruned before file listing."""
        entries = set(files.list_folder(self._spark, self.path))
        if partitions is None:
            paths = [self.path] if entries else []
        else:
            paths = [
                f"{self.path}/{name}"
                for name in entries
                & {f"{self._partition}={value}" for value in partitions}
            ]
        if not paths:
            return self._empty
        return (
            self._spark.read.schema(self._empty.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def records(self) -> DataFrame:
        """Return all records with only their declared columns."""
        return self.read().select(*self._columns)

    def around(self, df: DataFrame, column: str) -> DataFrame:
        """Return the stored rows within the partitions of ``df`` and its min/max range of ``column``."""
        stats_df = df.agg(
            F.min(column), F.max(column), collect_set(self._partition_value)
        )
        min_value, max_value, partitions = stats_df.first()
        data_type = stats_df.schema[0].dataType
        # Bounds are passed as strings because a datetime literal would be interpreted in the local time zone.
        bounds = (
            lit(None if bound is None else str(bound)).cast(data_type)
            for bound in (min_value, max_value)
        )
        return self.read(partitions).where(col(column).between(*bounds))

    def _near(self, df: DataFrame, in_any_partition: bool = False) -> DataFrame:
        """Return the stored rows that may match ``df``, pruned by key range and, by default, by partition."""
        partitions = (
            None
            if in_any_partition
            else df.agg(collect_set(self._partition_value)).first()[0]
        )
        return self.read(partitions).where(build_range_filter(df, self._key))

    def add_and_list(self, df: DataFrame, load_id: str) -> DataFrame:
        """Insert new records and return all that this load inserted, including in earlier interrupted attempts.

        ``load_id`` must be unique to this batch. Each file holds a single load, so the scan skips other loads' files.
        """
        is_initial_load = not files.exists(self._spark, self.path)
        self.add(df, load_id)
        partitions = (
            None
            if is_initial_load
            else df.agg(collect_set(self._partition_value)).first()[0]
        )
        return (
            self.read(partitions)
            .where(col("load_id") == load_id)
            .select(*self._columns)
        )

    def add(
        self,
        df: DataFrame,
        load_id: str | None = None,
        *,
        by_key_alone: bool = False,
        has_copies: bool = True,
        tasks: int | None = None,
    ) -> str:
        """Deduplicate the records, insert those not yet stored, and return the load ID.

        ``by_key_alone`` matches on the key only, for sources that may assign a stored record to another partition.
        ``has_copies=False`` skips deduplication of input that is already unique.
        ``tasks`` range-partitions a large load into that many even partitions, each sorted and written by one task.
        """
        load_id = load_id or uuid.uuid4().hex
        dedup_keys = (
            [self._key] if by_key_alone else [self._key, *self._digest, self._partition]
        )
        new_df = self._partitioned(df)
        if has_copies:
            new_df = new_df.dropDuplicates(dedup_keys)
        if files.exists(self._spark, self.path):
            # Avoid an anti-join, which Catalyst could push down below the deduplication.
            existing_df = self._near(df, in_any_partition=by_key_alone).select(
                *dedup_keys, "load_id"
            )
            new_df = new_df.join(existing_df, dedup_keys, "left").where(
                col("load_id").isNull()
            )
        new_df = new_df.withColumn("load_id", lit(load_id)).select(self._empty.columns)
        if tasks:
            new_df = new_df.repartitionByRange(tasks, self._partition, self._key)
        files.append_parquet(
            new_df.sortWithinPartitions(self._partition, self._key),
            self.path,
            self._partition,
        )
        return load_id


def message_ledger(
    spark: SparkSession, path: str, schema: str, time_column: str = "received_at"
) -> Ledger:
    """Return a message ledger keyed by ``seq`` and partitioned by the ``week`` of ``time_column``."""
    return Ledger(
        spark, path, schema, "seq", "week", truncate_to_week(col(time_column))
    )


def open_loaded_messages(spark: SparkSession, output_dir: str) -> Ledger:
    """Open the ledger of messages loaded from raw lines, which includes their network operator."""
    schema = INPUT_SCHEMAS["payloads"].replace(
        "qnwinfo STRING", "qnwinfo STRING, operator STRING"
    )
    return message_ledger(spark, f"{output_dir}/loaded_messages", schema)


class Quarantine:
    """Stores rejected records with their raw text, rejection reason and resolution.

    Rejected records are immutable. Resolutions are appended to a second ledger, so resolving is also idempotent and
    the raw text is retained for auditing. Record IDs may be reused across exports.
    """

    def __init__(self, spark: SparkSession, path: str):
        make_ledger = partial(
            Ledger,
            spark,
            key="record_id",
            partition="source",
            partition_value=col("source"),
        )
        key_ddl = "source STRING, record_id BIGINT"
        detail_ddl = "reason STRING, raw STRING, received_at TIMESTAMP_NTZ"
        self._rejects = make_ledger(
            path, f"{key_ddl}, {detail_ddl}", content=["reason", "raw"]
        )
        self._resolved = make_ledger(
            f"{path}_resolved",
            f"{key_ddl}, reject BIGINT, resolution STRING",
            content=["reject"],
        )

    def add(self, rejected_df: DataFrame) -> None:
        self._rejects.add(rejected_df)

    def history(self, source: str | None = None) -> DataFrame:
        """Return all rejected records, optionally for one source, with their ``resolution`` (null if unresolved)."""
        sources = None if source is None else [source]
        join_keys = ["source", "record_id", "reject"]
        rejected_df = (
            self._rejects.read(sources)
            .withColumnRenamed("digest", "reject")
            .drop("load_id")
        )
        return rejected_df.join(
            self._resolved.read(sources).select(*join_keys, "resolution"),
            join_keys,
            "left",
        )

    def records(self) -> DataFrame:
        """Return the unresolved rejected records."""
        return (
            self.history()
            .where(col("resolution").isNull())
            .select("source", "record_id", "reason", "raw")
        )

    def resolve(self, resolved_df: DataFrame) -> None:
        """Record the ``resolution`` set on rows from ``history``. Existing resolutions are never overwritten."""
        self._resolved.add(resolved_df)


def open_quarantine(spark: SparkSession, output_dir: str) -> Quarantine:
    return Quarantine(spark, f"{output_dir}/quarantine")
