"""Merge a new export into a stored table.

The first run against an output directory initializes the table. Every merge is idempotent: an interrupted run either
leaves the old or the new contents, or is repaired by rerunning the merge.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from fleetlens.functions.times import truncate_to_day
from fleetlens.operators import devices, links, messages
from fleetlens.operators.sensors import PAIR_KEYS
from fleetlens.plans.fleet import FleetTables
from fleetlens.sources import payload_export
from fleetlens.sources.ledger import message_ledger, open_quarantine
from fleetlens.sources.schemas import INPUT_SCHEMAS
from fleetlens.sources.scratch import output_folder
from fleetlens.sources.versions import KeyedTable

CATALOG_SCHEMA = """
    prod_name STRING, serial_number STRING, version STRING, hauteur STRING, temperature STRING, image STRING,
    status STRING, updated_at STRING, action STRING"""
LINKS_SCHEMA = (
    f"{links.LINK_SCHEMA}, first_seq BIGINT, change STRING, changed_by BIGINT"
)


def compute_catalog_upserts(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the catalog records to insert or replace, ignoring updates that are not newer than the stored record."""
    # Inside a struct, null compares as the lowest value instead of making the comparison return null.
    freshness = struct("updated_at")
    is_new = col("stored_freshness").isNull()
    return (
        devices.get_latest_updates(updates)
        .join(
            stored.select("prod_name", freshness.alias("stored_freshness")),
            "prod_name",
            "left",
        )
        .where(is_new | (freshness > col("stored_freshness")))
        .withColumn("action", when(is_new, "inserted").otherwise("updated"))
        .transform(devices.with_version)
        .transform(devices.with_capabilities)
        .drop("stored_freshness")
    )


def catalog_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the registry's change feed into the ``catalog`` table, ignoring stale updates.

    ``action`` is ``kept`` for a record unchanged since the initial load, or ``inserted`` or ``updated`` for one
    written by a merge.
    """
    fleet = FleetTables(spark, data_dir)
    updates = fleet.updates
    table = KeyedTable(
        spark,
        f"{output_folder(spark, output_dir)}/catalog",
        CATALOG_SCHEMA,
        ["prod_name"],
    )
    if not table.exists():
        table.upsert(
            devices.with_capabilities(fleet.devices).withColumn("action", lit("kept"))
        )
    table.upsert(compute_catalog_upserts(table.read(), updates))
    return table.read()


def compute_link_upserts(stored: DataFrame, new_messages: DataFrame) -> DataFrame:
    """Return the links updated by new messages. A late-arriving message can change a link's start date and operator."""
    state = struct(*links.LINK_VALUE_COLUMNS, "first_seq")
    old, new = col("old"), col("new")
    had_no_link_date = old["link_date"].isNull()
    starts_earlier = struct("new.link_date", "new.first_seq") < struct(
        "old.link_date", "old.first_seq"
    )
    values_differ = struct(*links.LINK_VALUE_COLUMNS) != old.dropFields("first_seq")
    return (
        stored.select(*PAIR_KEYS, state.alias("old"))
        .join(
            links.get_observed_links(new_messages).select(
                *PAIR_KEYS, state.alias("new")
            ),
            PAIR_KEYS,
        )
        .withColumn(
            "start", when(had_no_link_date | starts_earlier, new).otherwise(old)
        )
        .withColumn("unlink_date", greatest("old.unlink_date", "new.unlink_date"))
        .select(
            *PAIR_KEYS,
            "start.link_date",
            "start.link_operator",
            "unlink_date",
            "start.first_seq",
            "old",
        )
        .where(state != old)
        .withColumn(
            "change",
            when(had_no_link_date, "opened")
            .when(values_differ, "changed")
            .otherwise("same"),
        )
        .drop("old")
    )


def link_history_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the ``links`` table from a new payload export, without rescanning old messages.

    ``change`` gives this export's effect on each link: ``opened``, ``changed`` or ``same``. An export is identified by
    its content hash, so merging it again (e.g. after an interrupted run) returns the same result.
    """
    fleet = FleetTables(spark, data_dir)
    lines = fleet.table("payload_lines")
    (export_id,) = lines.agg(
        xxhash64(F.sum(xxhash64("seq", "line").cast("decimal(38,0)")))
    ).first()
    batch = messages.from_payloads(
        payload_export.accepted_lines(payload_export.check_lines(lines))
    )
    table = KeyedTable(
        spark, f"{output_folder(spark, output_dir)}/links", LINKS_SCHEMA, PAIR_KEYS
    )
    if not table.exists():
        change_defaults = {"change": lit("same"), "changed_by": lit(None).cast("long")}
        table.upsert(
            fleet.pairs.join(
                links.get_observed_links(fleet.messages), PAIR_KEYS, "left"
            ).withColumns(change_defaults)
        )
    table.upsert(
        compute_link_upserts(table.read(), batch).withColumn(
            "changed_by", lit(export_id).cast("long")
        )
    )
    change = when(col("changed_by") == export_id, col("change")).otherwise("same")
    return table.read().select(*links.LINK_COLUMNS, change.alias("change"))


def summarize_daily_load(stored: DataFrame, load_id: str) -> DataFrame:
    """Summarize a message table by arrival day, counting the messages inserted by ``load_id`` separately."""
    is_new = col("load_id") == load_id
    return stored.groupBy(truncate_to_day(col("received_at")).alias("day")).agg(
        count_if(~is_new).alias("stored"),
        count_if(is_new).alias("inserted"),
        count("*").alias("messages"),
        count_distinct("id").alias("things"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def payload_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge an overlapping raw export into the ``messages`` table without duplicates and return a daily summary."""
    fleet = FleetTables(spark, data_dir)
    lines = fleet.table("payload_lines")
    output_dir = output_folder(spark, output_dir)
    table = message_ledger(spark, f"{output_dir}/messages", INPUT_SCHEMAS["payloads"])
    if not table.exists():
        table.add(fleet.table("payloads"))
    checked_lines = payload_export.check_and_materialize_lines(lines)
    open_quarantine(spark, output_dir).add(payload_export.rejected_lines(checked_lines))
    load_id = table.add(payload_export.accepted_lines(checked_lines), by_key_alone=True)
    return summarize_daily_load(table.read(), load_id)
