"""Maintain a table of device-to-sensor assignments across registry snapshots.

An *assignment* is a sensor-device pair whose ``kind`` is either ``active`` (the sensor's current device) or ``history``
(any device that has been assigned to it). The registry does not report deletes, so they are inferred when an
assignment is missing, but only if the snapshot was complete enough to have included it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64

from fleetlens.operators import sensors as sensor_ops
from fleetlens.operators.joins import balanced_join
from fleetlens.operators.sensors import PAIR_KEYS
from fleetlens.plans.fleet import FleetTables
from fleetlens.sources import registry_export
from fleetlens.sources.ledger import open_quarantine
from fleetlens.sources.scratch import materialize, output_folder
from fleetlens.sources.versions import Versions, publish_table, read_table

ASSIGNMENT_KEYS = ["kind", *PAIR_KEYS]
STATE_COLUMN_TYPES = {
    "action": "string",
    "added_at": "timestamp_ntz",
    "removed_at": "timestamp_ntz",
}
# Every row records the last merged snapshot, so this metadata is committed atomically with the data.
SNAPSHOT_COLUMN_TYPES = {"read_at": "timestamp_ntz", "reading_id": "bigint"}


def extract_assignments(sensors: DataFrame, history: DataFrame) -> DataFrame:
    active = sensor_ops.get_active_pairs(sensors).select(
        lit("active").alias("kind"), *PAIR_KEYS
    )
    return active.union(
        sensor_ops.get_distinct_pairs(sensors, history).select(
            lit("history"), *PAIR_KEYS
        )
    )


def get_snapshot_metadata(responses: DataFrame) -> DataFrame:
    """Return one row with the snapshot's timestamp and a content hash that identifies it."""
    checksum = F.sum(xxhash64(*responses.columns).cast("decimal(38,0)"))
    return responses.agg(
        F.max("fetched_at").alias("read_at"), xxhash64(checksum).alias("reading_id")
    )


def merge_assignments(
    stored: DataFrame, checked_responses: DataFrame, snapshot_metadata: DataFrame
) -> DataFrame:
    """Merge a registry snapshot into the stored assignments and record the ``action`` applied to each.

    An assignment in the snapshot is ``added`` if it is new or was closed, and ``confirmed`` otherwise. One missing from
    the snapshot is ``removed``, unless it is in the history of a listed sensor with no usable detail record, in which
    case it stays open as ``unverified``. ``added_at`` and ``removed_at``, once set, are preserved until the assignment
    is added again.
    """
    listed_sensors = registry_export.extract_sensors(checked_responses)
    incoming = extract_assignments(
        listed_sensors, registry_export.extract_history(checked_responses)
    )
    fetched_sensors = sensor_ops.names(
        registry_export.accepted_responses(checked_responses, "sensor")
    )
    missing_details = sensor_ops.names(listed_sensors).join(
        fetched_sensors, "human_name", "left_anti"
    )
    was_open = col("was_open")
    in_snapshot = col("is_read")
    action = col("action")
    new_action = (
        when(in_snapshot, when(was_open, "confirmed").otherwise("added"))
        .when(
            was_open & col("is_unanswered") & (col("kind") == "history"), "unverified"
        )
        .otherwise("removed")
    )
    timestamp_columns = {
        "added_at": when(action == "added", col("read_at")).otherwise(col("added_at")),
        "removed_at": when(action == "removed", coalesce("removed_at", "read_at")),
    }
    return (
        stored.withColumn("was_open", ~action.eqNullSafe("removed"))
        .join(incoming.withColumn("is_read", lit(True)), ASSIGNMENT_KEYS, "full")
        .transform(
            balanced_join,
            missing_details.withColumn("is_unanswered", lit(True)),
            ["human_name"],
            "left",
        )
        .withColumns(
            {
                "action": new_action,
                **{
                    name: snapshot_metadata.select(name).scalar()
                    for name in SNAPSHOT_COLUMN_TYPES
                },
            }
        )
        .withColumns(timestamp_columns)
        .select(*ASSIGNMENT_KEYS, *STATE_COLUMN_TYPES, *SNAPSHOT_COLUMN_TYPES)
    )


def registry_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a full registry snapshot into the ``assignments`` table, closing assignments that are no longer present.

    The first run initializes the table from the input tables. Closed rows are soft-deleted, and a later snapshot can
    reopen them. Replaying the last merged snapshot or an older one leaves the table unchanged.
    """
    fleet = FleetTables(spark, data_dir)
    output_dir = output_folder(spark, output_dir)
    responses = fleet.table("registry_responses")
    path = f"{output_dir}/assignments"
    if not Versions(spark, path).live():
        null_columns = {
            name: lit(None).cast(data_type)
            for name, data_type in (STATE_COLUMN_TYPES | SNAPSHOT_COLUMN_TYPES).items()
        }
        publish_table(
            extract_assignments(fleet.sensors, fleet.history).withColumns(null_columns),
            path,
        )
    checked_responses = materialize(registry_export.check_responses(responses))
    snapshot_metadata = materialize(get_snapshot_metadata(responses))
    open_quarantine(spark, output_dir).add(
        registry_export.rejected_responses(checked_responses)
    )
    stored = read_table(spark, path)
    read_at, snapshot_id = (
        snapshot_metadata.select(name).scalar() for name in SNAPSHOT_COLUMN_TYPES
    )
    if stored.where(
        (col("reading_id") == snapshot_id) | (col("read_at") > read_at)
    ).isEmpty():
        stored = publish_table(
            merge_assignments(stored, checked_responses, snapshot_metadata), path
        )
    return stored.select(*ASSIGNMENT_KEYS, *STATE_COLUMN_TYPES)
