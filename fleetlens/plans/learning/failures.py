"""Predict device failures.

The model is trained on earlier snapshots whose outcome was already known at the cutoff. Features describe each device
as of the snapshot date, and the label is whether it was marked out of order within the prediction horizon.
"""

from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    lit,
    min_by,
    regr_slope,
    when,
)

from fleetlens.functions.hardware import is_out_of_order
from fleetlens.functions.times import truncate_to_day
from fleetlens.operators import messages as msg
from fleetlens.plans.fleet import FleetTables
from fleetlens.plans.learning.classifier import fit_logits, ramp
from fleetlens.sources.scratch import materialize

HORIZON_DAYS = 30
# A device is scored if it reported within the last week; its features use a three-week lookback window.
REPORTING_DAYS = 7
LOOKBACK_DAYS = 21
TRAINING_DAYS_BEFORE_CUTOFF = (30, 45, 60)
# Readings outside this range are measurement errors. The knots define a piecewise-linear response to voltage.
PLAUSIBLE_VOLTAGE_RANGE = (2.0, 5.0)
VOLTAGE_KNOTS = (3.0, 3.2, 3.3, 3.4, 3.5, 3.6, 3.8, 4.2)


def _midnight(day: date) -> Column:
    return lit(day).cast("timestamp_ntz")


def _features() -> dict[str, Column]:
    voltages = {
        "now": col("volts"),
        "ahead": col("volts") + coalesce("drift", lit(0.0)) * HORIZON_DAYS,
    }
    return {
        **{
            f"volts_{horizon}_{segment}": ramp(value, high, low)
            for horizon, value in voltages.items()
            for segment, (low, high) in enumerate(pairwise(VOLTAGE_KNOTS))
        },
        "slow_drain": ramp(col("drift"), 0, -0.004),
        "fast_drain": ramp(col("drift"), -0.004, -0.03),
        "silence": ramp(col("silent_days"), 1, REPORTING_DAYS),
        "activity": ramp(col("active_days"), 0, LOOKBACK_DAYS),
        "failed_before": col("failed_before").cast("double"),
    }


def build_feature_snapshots(
    messages: DataFrame, updates: DataFrame, snapshot_dates: list[date]
) -> DataFrame:
    """Build point-in-time features and the ``failed`` label for each snapshot date and recently active device."""
    as_of = explode(lit(snapshot_dates)).alias("as_of")
    received_at = col("received_at")
    battery = col("battery")
    age_days = datediff("as_of", "day")
    device_stats = (
        msg.filter_with_device_id(messages)
        .where(
            (received_at >= _midnight(min(snapshot_dates) - timedelta(LOOKBACK_DAYS)))
            & (received_at < _midnight(max(snapshot_dates)))
        )
        .groupBy("prod_name", truncate_to_day(received_at).alias("day"))
        .agg(
            F.min(when(battery.between(*PLAUSIBLE_VOLTAGE_RANGE), battery)).alias(
                "volts"
            )
        )
        .select("*", as_of)
        .where(age_days.between(1, LOOKBACK_DAYS))
        .groupBy("prod_name", "as_of")
        .agg(
            min_by("volts", when(col("volts").isNotNull(), age_days)).alias("volts"),
            F.round(regr_slope("volts", -age_days), 9).alias("drift"),
            F.min(age_days).alias("silent_days"),
            count("*").alias("active_days"),
        )
        .where(col("silent_days") <= REPORTING_DAYS)
    )
    failure_flags = (
        updates.where(is_out_of_order(col("status")))
        .select("prod_name", truncate_to_day(col("changed_at")).alias("day"), as_of)
        .groupBy("prod_name", "as_of")
        .agg(
            F.max(age_days > 0).alias("failed_before"),
            F.max(age_days.between(1 - HORIZON_DAYS, 0)).alias("failed"),
        )
    )
    return (
        device_stats.join(failure_flags, ["prod_name", "as_of"], "left")
        .fillna({"failed_before": False, "failed": False})
        .select(
            "prod_name",
            "failed",
            *(value.alias(name) for name, value in _features().items()),
        )
    )


def predict_failure_risks(
    messages: DataFrame, updates: DataFrame, cutoff: date
) -> DataFrame:
    """Return each active device's ``risk``, predicted from data before the cutoff, along with the actual outcome."""
    training_dates = [cutoff - timedelta(days) for days in TRAINING_DAYS_BEFORE_CUTOFF]
    training_df = materialize(
        build_feature_snapshots(messages, updates, training_dates)
    )
    total_count, failure_count = training_df.agg(count("*"), count_if("failed")).first()
    if 0 < failure_count < total_count:
        (log_odds,) = fit_logits(
            training_df, list(_features()), col("failed"), "binomial"
        )
        risk = F.round(1 / (1 + exp(-log_odds)), 6)
    else:
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate for all devices.
        risk = lit((failure_count + 1) / (total_count + 2))
    return build_feature_snapshots(messages, updates, [cutoff]).select(
        "prod_name", risk.alias("risk"), "failed"
    )


def failure_prediction(
    spark: SparkSession, data_dir: str, *, cutoff: date = date(2025, 4, 1)
) -> DataFrame:
    """Predict which active devices will be marked out of order in the 30 days from the cutoff."""
    fleet = FleetTables(spark, data_dir)
    return predict_failure_risks(fleet.messages, fleet.updates, cutoff)
