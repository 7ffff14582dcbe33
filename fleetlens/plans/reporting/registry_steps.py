"""Views of the registry: report steps that do not depend on messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetlens.functions.hardware import CAPABILITIES
from fleetlens.operators import devices, report, sensors
from fleetlens.plans.fleet import FleetTables


def flatten_things(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested device records without parsing their values."""
    return FleetTables(spark, data_dir).things.select(*devices.RECORD_COLUMNS)


def hardware_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the hardware version from the serial number of every device record."""
    return devices.with_version(FleetTables(spark, data_dir).things).select(
        "prod_name", "serial_number", "version"
    )


def feature_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the capability flags of each device record's hardware version."""
    return devices.catalog(FleetTables(spark, data_dir).things).select(
        "prod_name", "version", *CAPABILITIES
    )


def deactivation_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the deactivation date of each out-of-order device record from its last update."""
    return devices.with_deactivation_date(
        FleetTables(spark, data_dir).things.select("prod_name", "status", "updated_at")
    )


def flatten_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every sensor record with its active device, if it has one."""
    return FleetTables(spark, data_dir).sensors.select("prod_name", "human_name")


def filter_sensors(
    spark: SparkSession,
    data_dir: str,
    *,
    status: str = sensors.ACTIVE,
    fields: Sequence[str] = ("thing", "human_name")
) -> DataFrame:
    """Filter sensors by status (``all`` disables the filter) and select the requested fields."""
    return sensors.select_by_status(
        FleetTables(spark, data_dir).sensors, status, fields
    )


def lookup_sensor(
    spark: SparkSession, data_dir: str, *, names: DataFrame | None = None
) -> DataFrame:
    """Look up detail records for the given sensor names (default: sensors with no active device)."""
    fleet = FleetTables(spark, data_dir)
    if names is None:
        names = fleet.sensors.where(col("prod_name").isNull())
    return sensors.look_up(fleet.table("sensor_details"), names)


def explode_sensor_things(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each detail record into one row per device, including sensors missing from the sensor list."""
    return FleetTables(spark, data_dir).history


def sensor_thing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair every sensor record with every device in its history."""
    fleet = FleetTables(spark, data_dir)
    return sensors.get_listed_pairs(fleet.sensors, fleet.history)


def attach_sensor_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the device catalog with the sensors on which each device is active."""
    fleet = FleetTables(spark, data_dir)
    return report.with_sensor_name(devices.catalog(fleet.things), fleet.sensors)
