"""Time series and trends of sensor readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    regr_slope,
    when,
)

from fleetlens.functions.columns import is_finite
from fleetlens.functions.hardware import get_capabilities
from fleetlens.functions.times import (
    SECONDS_PER_DAY,
    truncate_to_day,
    seconds,
    interval_since_epoch,
)
from fleetlens.operators import messages as msg
from fleetlens.operators.joins import balanced_join, lookup_join
from fleetlens.operators.ordered import with_median_flag
from fleetlens.operators.sensors import PAIR_KEYS
from fleetlens.plans.fleet import FleetTables
from fleetlens.sources.scratch import materialize, output_folder
from fleetlens.sources.versions import publish_table

EMPTY_BATTERY_VOLTS = 3.3
# A fit with fewer readings or a flatter slope cannot reliably predict remaining battery life.
MIN_BATTERY_READINGS = 10
MIN_DRAIN_PER_DAY = 0.0001


def build_daily_series(
    messages: DataFrame, pairs: DataFrame, devices: DataFrame
) -> DataFrame:
    """Aggregate readings per sensor and measurement day, ignoring values the device's version cannot measure."""
    is_valid = {
        name: col(f"can_{name}") & has_value
        for name, has_value in msg.delivered().items()
    }
    pair_capabilities = balanced_join(
        pairs, devices.select("prod_name", "version"), ["prod_name"], "left"
    ).select(
        *PAIR_KEYS,
        *(
            capable.alias(f"can_{name}")
            for name, capable in get_capabilities(col("version")).items()
        ),
    )
    readings = materialize(
        lookup_join(
            msg.filter_plausible_timestamps(messages),
            pair_capabilities,
            PAIR_KEYS,
            "inner",
            "seq",
        )
        .withColumns(
            {
                name: when(is_valid[name], col(name))
                for name in ("hauteur", "temperature")
            }
        )
        .withColumn("has_image", is_valid["image"])
        .transform(msg.without_resends, "hauteur", "temperature", "has_image")
    ).withColumn("day", truncate_to_day(col("time_stamp")))
    return (
        with_median_flag(
            readings, ["human_name", "day"], "hauteur", ["time_stamp", "prod_name"]
        )
        .groupBy("human_name", "day")
        .agg(
            count("*").alias("messages"),
            count_distinct("prod_name").alias("things"),
            count_if("has_image").alias("images"),
            F.max(when(col("is_median"), col("hauteur"))).alias("hauteur_median"),
            F.min("temperature").alias("temperature_min"),
            F.max("temperature").alias("temperature_max"),
        )
    )


def sensor_daily_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one daily time series per sensor across its devices and publish the ``daily_readings`` table."""
    fleet = FleetTables(spark, data_dir)
    output_dir = output_folder(spark, output_dir)
    return publish_table(
        build_daily_series(fleet.messages, fleet.pairs, fleet.devices),
        f"{output_dir}/daily_readings",
    )


def fit_battery_drain(
    messages: DataFrame, empty_volts: float = EMPTY_BATTERY_VOLTS
) -> DataFrame:
    """Fit a linear regression of voltage on time for each pair and return the pairs whose battery is draining."""
    slope = col("volts_per_day")
    return (
        msg.without_resends(
            msg.filter_plausible_timestamps(messages).where(is_finite(col("battery"))),
            "battery",
        )
        .withColumn(
            "day", seconds(interval_since_epoch(col("time_stamp"))) / SECONDS_PER_DAY
        )
        .groupBy(*PAIR_KEYS)
        .agg(
            count("*").alias("readings"),
            F.max("time_stamp").alias("last_time"),
            regr_slope("battery", "day").alias("volts_per_day"),
            avg("battery").alias("mean_volts"),
            (F.max("day") - avg("day")).alias("days_past_mean"),
        )
        .where((col("readings") >= MIN_BATTERY_READINGS) & (slope < -MIN_DRAIN_PER_DAY))
        .withColumn("fitted_volts", col("mean_volts") + slope * col("days_past_mean"))
        .withColumn(
            "days_left",
            greatest((col("fitted_volts") - empty_volts) / -slope, lit(0.0)),
        )
        .drop("mean_volts", "days_past_mean")
    )


def battery_trend(
    spark: SparkSession, data_dir: str, *, empty_volts: float = EMPTY_BATTERY_VOLTS
) -> DataFrame:
    """Fit each pair's battery drain and estimate the remaining battery life in days."""
    return fit_battery_drain(FleetTables(spark, data_dir).messages, empty_volts)
