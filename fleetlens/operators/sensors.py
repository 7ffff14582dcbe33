"""Transformations for sensor records and the sensor-device pairs listed in their histories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bool_or,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    max_by,
    size,
)

from fleetlens.operators.joins import balanced_join, filter_by_keys

PAIR_KEYS = ["human_name", "prod_name"]
ACTIVE, ANY_STATUS = "active", "all"
# Maps each selectable field of a sensor list to its output column.
FIELD_COLUMNS = {"human_name": "human_name", "thing": "prod_name", "status": "status"}
LISTING_SCHEMA = (
    "human_name STRING, prod_name STRING, edition BIGINT, is_listed BOOLEAN"
)


def flatten(records: DataFrame) -> DataFrame:
    """Flatten nested registry records into the *sensors* table. ``prod_name`` is the active device, if any."""
    return records.select(
        col("thing_active.id").alias("prod_name"), "human_name", "status"
    )


def explode_history(details: DataFrame) -> DataFrame:
    """Explode each sensor's device list into the *history* table, dropping entries with null keys."""
    return details.select(
        "human_name", explode("sensor.all_things.id").alias("prod_name")
    ).dropna(subset=PAIR_KEYS)


def select_by_status(
    sensors: DataFrame,
    status: str = ANY_STATUS,
    fields: Sequence[str] = tuple(FIELD_COLUMNS),
) -> DataFrame:
    """Filter sensors by exact status, unless it is ``ANY_STATUS``, and select the requested fields."""
    if not fields or not set(fields) <= set(FIELD_COLUMNS):
        raise ValueError(
            f"Choose fields among {', '.join(FIELD_COLUMNS)}; got {list(fields)}."
        )
    if status != ANY_STATUS:
        sensors = sensors.where(col("status") == status)
    return sensors.select(
        *(column for field, column in FIELD_COLUMNS.items() if field in fields)
    )


def names(sensors: DataFrame) -> DataFrame:
    """Return the distinct, non-null ``human_name`` values."""
    return sensors.select("human_name").dropna().distinct()


def look_up(details: DataFrame, requested: DataFrame) -> DataFrame:
    """Return one row per requested ``human_name``, showing whether a detail record exists and which devices it lists.

    An outer join cannot broadcast its preserved side, so the details are first filtered to the requested names.
    """
    device_ids = coalesce(array_compact("sensor.all_things.id"), array())
    matched_details = filter_by_keys(
        details, requested, ["human_name"], "human_name"
    ).select(
        "human_name",
        size(device_ids).cast("long").alias("entries"),
        array_join(device_ids, ",").alias("thing_ids"),
    )
    return (
        names(requested)
        .join(matched_details, "human_name", "left")
        .select(
            "human_name",
            col("entries").isNotNull().alias("found"),
            "entries",
            "thing_ids",
        )
    )


def get_listed_pairs(sensors: DataFrame, history: DataFrame) -> DataFrame:
    """Join sensor records to their history entries on ``human_name``. Duplicates on either side cause fan-out."""
    return balanced_join(
        sensors.select("human_name").dropna(),
        history.select(*PAIR_KEYS),
        ["human_name"],
    )


def get_distinct_pairs(sensors: DataFrame, history: DataFrame) -> DataFrame:
    """Return the distinct listed pairs, using a semi join so that duplicates cannot fan out."""
    return balanced_join(
        history.select(*PAIR_KEYS), names(sensors), ["human_name"], "left_semi"
    ).distinct()


def compute_listing_changes(change_log: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the rows to append to ``change_log`` so that exactly ``pairs`` are listed. Empty if nothing changed.

    A pair's current ``is_listed`` value comes from its highest ``edition``. This holds even after a partial append.
    """
    next_edition = (change_log.agg(F.max("edition")).first()[0] or 0) + 1
    was_listed = coalesce(max_by("is_listed", "edition"), lit(False))
    return (
        change_log.unionByName(pairs.select(*PAIR_KEYS), allowMissingColumns=True)
        .groupBy(*PAIR_KEYS)
        .agg(
            was_listed.alias("was_listed"),
            bool_or(isnull("edition")).alias("is_wanted"),
        )
        .where("is_wanted != was_listed")
        .select(
            *PAIR_KEYS,
            lit(next_edition).cast("long").alias("edition"),
            col("is_wanted").alias("is_listed"),
        )
    )


def get_active_pairs(sensors: DataFrame) -> DataFrame:
    """Return the distinct pairs of a sensor and its currently registered device."""
    return sensors.select(*PAIR_KEYS).dropna().distinct()
