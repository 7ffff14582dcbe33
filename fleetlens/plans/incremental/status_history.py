"""Derive each device's status history from the registry's change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from fleetlens.operators import devices
from fleetlens.operators import messages as msg
from fleetlens.operators.ordered import (
    count_before,
    count_in_group,
    last_before,
    over_groups,
)
from fleetlens.plans.fleet import FleetTables
from fleetlens.sources.scratch import materialize, output_folder
from fleetlens.sources.versions import publish_table


def _extract_states(updates: DataFrame) -> DataFrame:
    keyed_updates = updates.where(col("prod_name").isNotNull())
    return devices.with_version(keyed_updates).select(
        "update_id", "prod_name", "changed_at", "status", "version"
    )


def build_status_periods(updates: DataFrame) -> DataFrame:
    """Collapse each device's consecutive updates with the same status and version into one period (SCD Type 2)."""
    state = struct("status", "version")
    numbered_updates = over_groups(
        _extract_states(updates),
        ["prod_name"],
        ["changed_at", "update_id"],
        drop_copies=True,
        previous=last_before(state),
        place=count_before(),
        changes=count_in_group(),
    )
    period_starts = materialize(
        numbered_updates.where(~state.eqNullSafe(col("previous"))).drop(
            "previous", "update_id"
        )
    )
    periods = over_groups(
        period_starts, ["prod_name"], ["place"], earlier=count_before()
    )
    period_ends = periods.selectExpr(
        "prod_name", "earlier AS period", "changed_at AS valid_to", "place AS end"
    )
    return (
        periods.withColumn("period", col("earlier") + 1)
        .join(period_ends, ["prod_name", "period"], "left")
        .select(
            "prod_name",
            col("period").cast("int"),
            "status",
            "version",
            col("changed_at").alias("valid_from"),
            "valid_to",
            (coalesce("end", "changes") - col("place")).alias("updates"),
        )
    )


def thing_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build contiguous status and version periods from the change feed and publish the ``status_history`` table."""
    output_dir = output_folder(spark, output_dir)
    return publish_table(
        build_status_periods(FleetTables(spark, data_dir).updates),
        f"{output_dir}/status_history",
    )


def join_status_as_of(messages: DataFrame, updates: DataFrame) -> DataFrame:
    """As-of join each message to the latest update of its device at or before its ``time_stamp``.

    Messages and updates are unioned and ordered by time per device, which avoids comparing each message with every
    update. Messages with a null timestamp sort first and therefore match no update.
    """
    changes = _extract_states(updates).select(
        col("update_id").alias("seq"),
        "prod_name",
        col("changed_at").alias("time_stamp"),
        lit(False).alias("is_message"),
        "status",
        "version",
    )
    effective_state = last_before(
        when(
            ~col("is_message"),
            struct(col("seq").alias("update_id"), "status", "version"),
        )
    )
    return (
        messages.select("seq", "prod_name", "time_stamp", lit(True).alias("is_message"))
        .unionByName(changes, allowMissingColumns=True)
        .transform(
            over_groups,
            ["prod_name"],
            ["time_stamp", "is_message", "seq"],
            drop_copies=True,
            state=effective_state,
        )
        .where("is_message")
        .select("seq", "prod_name", "time_stamp", "state.*")
    )


def status_at_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each message with its device's registry status and version as of the measurement time."""
    fleet = FleetTables(spark, data_dir)
    return msg.to_payloads(join_status_as_of(fleet.messages, fleet.updates))
