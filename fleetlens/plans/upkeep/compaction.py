"""Compact the payload store for lookups by key."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from fleetlens.sources.scratch import output_folder
from fleetlens.sources.segments import SegmentStore
from fleetlens.sources.tables import read_input

DEFAULT_SEGMENTS = 20
MAX_DEFAULT_CAPACITY = 1_000_000


def payload_store_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    capacity: int = 0,
) -> DataFrame:
    """Deduplicate the payloads, sort them by device and sensor, and write them as the indexed ``payload_segments``.

    Messages arrive in time order, so each pair is spread across all files. Compaction clusters them by pair, so
    ``filter_pair_payloads``, ``first_payload`` and ``last_payload`` can fetch them without a full scan.
    A segment holds at most ``capacity`` messages (default: 5 percent of the total, capped at one million).
    """
    if capacity < 0:
        raise ValueError(f"The capacity must not be negative; got {capacity}.")
    payloads = read_input(spark, data_dir, "payloads")
    (n_messages,) = payloads.agg(count_distinct("seq")).first()
    capacity = (
        capacity
        or min(math.ceil(n_messages / DEFAULT_SEGMENTS), MAX_DEFAULT_CAPACITY)
        or 1
    )
    store = SegmentStore(spark, f"{output_folder(spark, output_dir)}/payload_segments")
    store.rewrite(payloads, n_messages, capacity)
    return store.read()
