"""A message store with an archive table and crash-safe archival.

Writes are not atomic across tables, so a move has two steps. First, the messages are appended idempotently to the
archive. Then the store is atomically replaced with the retained messages. A failure between the steps leaves messages
in both tables but loses none, and the next move completes the operation even if it has nothing to archive itself.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from fleetlens.operators import messages as msg
from fleetlens.sources.ledger import message_ledger
from fleetlens.sources.tables import empty_table
from fleetlens.sources.versions import Versions

# Approximate limit on the messages that one task sorts when writing to the archive, to avoid spilling.
MESSAGES_PER_TASK = 1_000_000


class ArchivedStore:
    """Manages the ``payload_store`` and ``payload_archive`` tables in a folder."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._store = Versions(spark, f"{folder}/payload_store")
        self._archive = message_ledger(spark, f"{folder}/payload_archive", schema)

    def stored(self) -> DataFrame:
        paths = [version.path for version in self._store.live()]
        if not paths:
            return empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def archived(self) -> DataFrame:
        return self._archive.records()

    def admit(self, payloads: DataFrame) -> None:
        """Append messages that are in neither table to the store, without rewriting it."""
        is_initial_load = not self._store.live()
        new_df = (
            payloads
            if is_initial_load
            else msg.exclude_stored(payloads, self.stored().union(self.archived()))
        )
        if is_initial_load or not new_df.isEmpty():
            deduplicated_df = msg.deduplicate_messages(new_df).select(
                self._schema.names
            )
            self._store.write(
                deduplicated_df.write.format("parquet"),
                since=0 if is_initial_load else None,
            )

    def move(
        self, leaving: DataFrame, staying: DataFrame, messages: int | None = None
    ) -> None:
        """Archive the ``leaving`` rows of ``stored`` and retain the ``staying`` rows.

        The store is not rewritten if nothing is archived. Pass its row count as ``messages``, if known, to avoid
        recounting.
        """
        # Archived rows are tagged with their source version, which isolates an interrupted move from earlier ones.
        version = str(self._store.require_live()[0].number)
        was_interrupted = not self._moved_from(version).isEmpty()
        messages = self.stored().count() if messages is None else messages
        num_tasks = max(
            math.ceil(messages / MESSAGES_PER_TASK),
            self._spark.sparkContext.defaultParallelism,
        )
        self._archive.add(leaving, load_id=version, has_copies=False, tasks=num_tasks)
        archived_keys_df = self._moved_from(version)
        if not archived_keys_df.isEmpty():
            # Rows in ``staying`` can already be in the archive only if a previous move was interrupted.
            retained_df = (
                staying.join(archived_keys_df, "seq", "left_anti")
                if was_interrupted
                else staying
            )
            self._store.write(
                retained_df.select(self._schema.names).write.format("parquet")
            )

    def _moved_from(self, version: str) -> DataFrame:
        return self._archive.read().where(col("load_id") == version).select("seq")
