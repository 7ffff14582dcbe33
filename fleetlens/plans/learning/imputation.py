"""Impute a device's missing hardware version or operator from the devices for which it is known.

Devices produced on every fifth day of a month are held out as a test set and also scored, so accuracy can be measured.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    collect_set,
    dayofmonth,
    explode,
    greatest,
    lit,
    ltrim,
    percentile,
    sort_array,
    struct,
    unix_date,
    when,
)

from fleetlens.functions import geo
from fleetlens.functions.times import truncate_to_day
from fleetlens.operators import messages as msg
from fleetlens.operators.devices import get_located_devices
from fleetlens.operators.joins import balanced_join
from fleetlens.plans.fleet import FleetTables
from fleetlens.plans.learning.classifier import fit_logits, ramp
from fleetlens.sources.scratch import materialize

TRAINING_SPLIT = "training"
# Cell sizes of the grids that vote on an operator, from continent to village scale. The first grid is a single cell.
VOTING_CELL_SIDES_KM = (1e9, 2000, 700, 250, 120, 80, 55, 40, 28, 20, 14, 10, 5, 2)
# Pseudocount: a cell's vote is discounted as if it contained this many more devices on other operators.
VOTE_SMOOTHING = 3


def _assign_split(label_col: str) -> Column:
    is_held_out = dayofmonth("production_day") % 5 == 0
    return (
        when(F.col(label_col).isNull(), "unknown")
        .when(is_held_out, "test")
        .otherwise(TRAINING_SPLIT)
        .alias("role")
    )


def _argmax(weight: Column, value_col: str) -> Column:
    """Aggregate to the ``value_col`` value with the highest weight, breaking ties by the smallest value."""
    return F.min(struct(-weight, F.col(value_col).alias("name")))["name"]


def predict_versions(devices: DataFrame, messages: DataFrame) -> DataFrame:
    """Predict versions by multinomial regression on production date and message content. The serial is not a feature."""
    message_features = {
        **msg.delivered(),
        "sends_lists": coalesce(ltrim("qnwinfo").startswith("["), lit(False)),
    }
    profiles = (
        msg.filter_with_device_id(messages)
        .transform(
            msg.without_copies,
            "prod_name",
            "received_at",
            *(col.alias(name) for name, col in message_features.items()),
        )
        .groupBy("prod_name")
        .agg(
            truncate_to_day(F.min("received_at")).alias("first_day"),
            *(avg(F.col(name).cast("int")).alias(name) for name in message_features),
        )
    )
    features_df = materialize(
        devices.join(profiles, "prod_name").select(
            "prod_name",
            _assign_split("version"),
            "version",
            unix_date(coalesce("production_day", "first_day")).alias("day"),
            F.col("production_day").isNull().cast("double").alias("undated"),
            *message_features,
        )
    )
    is_training = F.col("role") == TRAINING_SPLIT
    # Safe to collect: versions have two digits, so there are at most 100.
    versions, knots = (
        features_df.where(is_training)
        .agg(
            sort_array(collect_set("version")),
            percentile("day", [0.01, 0.25, 0.5, 0.75, 0.99]),
        )
        .first()
    )
    prediction = lit(versions[0] if versions else None).cast("string")
    if len(versions) > 1:
        date_features = {
            f"era_{i}": ramp(F.col("day"), knots[i], knots[i + 1] + 1)
            for i in range(len(knots) - 1)
        }
        features_df = features_df.withColumns(date_features)
        label = array_position(lit(versions), F.col("version")) - 1
        logits = fit_logits(
            features_df.where(is_training),
            [*date_features, "undated", *message_features],
            label,
            "multinomial",
        )
        class_scores = (
            struct(logit.alias("logit"), lit(name).alias("name"))
            for logit, name in zip(logits, versions)
        )
        prediction = greatest(*class_scores)["name"]
    return features_df.where(~is_training).select(
        "prod_name", "role", "version", prediction.alias("predicted_version")
    )


def version_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the hardware version from production date and message content when the serial does not provide it."""
    fleet = FleetTables(spark, data_dir)
    return predict_versions(fleet.devices, fleet.messages)


def _explode_voting_cells(points: DataFrame) -> DataFrame:
    """Emit one row per ``point`` and grid, with its cell. The origin is outside the Earth so cell boundaries differ."""
    shifted_point = struct(
        *(
            (F.col("point")[axis] + 2 * geo.EARTH_RADIUS_M).alias(axis)
            for axis in geo.AXES
        )
    )
    cell_sizes_m = lit([1000.0 * size_km for size_km in VOTING_CELL_SIDES_KM])
    return points.withColumn("side", explode(cell_sizes_m)).withColumn(
        "cell", geo.to_grid_cell(shifted_point, F.col("side"))
    )


def predict_operators(devices: DataFrame, messages: DataFrame) -> DataFrame:
    """Predict operators by a multi-resolution grid vote: each cell picks its most common one, weighted by agreement.

    Coarse cells dominate where the fleet is sparse and fine ones where it is dense. No pairwise comparison is needed.
    """
    primary_operators = (
        msg.without_copies(
            msg.filter_known_network(msg.filter_with_device_id(messages)),
            "prod_name",
            "operator",
        )
        .groupBy("prod_name", "operator")
        .count()
        .groupBy("prod_name")
        .agg(_argmax(F.col("count"), "operator").alias("operator"))
    )
    features_df = materialize(
        get_located_devices(devices)
        .join(primary_operators, "prod_name", "left")
        .select("prod_name", _assign_split("operator"), "operator", "point")
    )
    is_training = F.col("role") == TRAINING_SPLIT
    # Weights are cast to decimal so that sums are order-independent and ties break deterministically.
    vote_weight = (F.max("count") / (F.sum("count") + VOTE_SMOOTHING)) ** 2
    votes = (
        _explode_voting_cells(features_df.where(is_training))
        .groupBy("side", "cell", "operator")
        .count()
        .groupBy("side", "cell")
        .agg(
            _argmax(F.col("count"), "operator").alias("choice"),
            vote_weight.cast("decimal(8,7)").alias("weight"),
        )
    )
    device_cols = ["prod_name", "role", "operator"]
    return (
        balanced_join(
            _explode_voting_cells(features_df.where(~is_training)),
            votes,
            ["side", "cell"],
            "left",
        )
        .groupBy(*device_cols, "choice")
        .agg(coalesce(F.sum("weight"), lit(-1)).alias("weight"))
        .groupBy(*device_cols)
        .agg(_argmax(F.col("weight"), "choice").alias("predicted_operator"))
    )


def operator_from_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the operator from location for devices that never reported one."""
    fleet = FleetTables(spark, data_dir)
    return predict_operators(fleet.devices, fleet.messages)
