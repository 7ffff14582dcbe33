"""Ingest raw payload lines as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import messages
from fleetlens.sources import payload_export
from fleetlens.sources.ledger import message_ledger, open_quarantine
from fleetlens.streaming.runner import StreamFlow, Pace, StreamJob

INGESTED_SCHEMA = """
    seq BIGINT, id STRING, human_name STRING, time_stamp TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ,
    plmn_code STRING, operator STRING"""


def stream_payload_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Validate and decode raw lines, append deduplicated messages to ``ingested_messages`` and quarantine bad lines."""
    job = StreamJob(spark, data_dir, output_dir, pace)
    table = message_ledger(spark, f"{job.folder}/ingested_messages", INGESTED_SCHEMA)
    quarantine = open_quarantine(spark, job.folder)

    def process_batch(batch: DataFrame, _: int) -> None:
        quarantine.add(payload_export.rejected_lines(batch))
        table.add(messages.with_operator(payload_export.accepted_lines(batch)))

    job.run(
        StreamFlow(
            "ingest",
            payload_export.check_lines(job.stream("payload_lines")),
            process_batch,
        )
    )
    return table.records()
