"""Run streaming queries with ``foreachBatch`` sinks."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators import devices, messages
from fleetlens.sources.scratch import materialize, output_folder, scratch_scope
from fleetlens.sources.tables import stream_input


@dataclass(frozen=True)
class Pace:
    """Maximum files per micro-batch and trigger interval. Without ``every``, the job runs with ``availableNow``."""

    files_per_batch: int = 1000
    every: str | None = None


@dataclass(frozen=True)
class StreamFlow:
    """A streaming DataFrame and the idempotent function that writes each micro-batch of new or changed rows."""

    name: str
    rows: DataFrame
    store: Callable[[DataFrame, int], None]


class StreamJob:
    """The inputs and the output folder of one streaming job. Its tables and checkpoints belong together."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None, pace: Pace
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._pace = pace
        self.folder = output_folder(spark, output_dir)

    def stream(self, table: str) -> DataFrame:
        return stream_input(
            self._spark, self._data_dir, table, self._pace.files_per_batch
        )

    @property
    def messages(self) -> DataFrame:
        return messages.from_payloads(self.stream("payloads"))

    @property
    def updates(self) -> DataFrame:
        return devices.flatten_updates(self.stream("thing_updates"))

    def run(self, *flows: StreamFlow) -> None:
        """Run the flows concurrently until all terminate. If one fails, the others are stopped."""
        queries: list[StreamingQuery] = []
        try:
            queries.extend(map(self._start, flows))
            active_queries = queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in queries:
                query.stop()

    def _start(self, flow: StreamFlow) -> StreamingQuery:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # Materializing the batch runs its stateful operators exactly once and rebinds it to the caller's session,
            # where adaptive query execution is enabled.
            with scratch_scope(self._spark):
                flow.store(materialize(batch, self._spark), batch_id)

        trigger = (
            {"processingTime": self._pace.every}
            if self._pace.every
            else {"availableNow": True}
        )
        return (
            flow.rows.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoints/{flow.name}")
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )
