"""Flatten device records, derive their hardware attributes, and deduplicate them to one row per device."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from fleetlens.functions import hardware
from fleetlens.functions.geo import is_valid_position, parse_decimal, to_cartesian
from fleetlens.functions.times import leading_day

RECORD_COLUMNS = (
    "prod_name",
    "serial_number",
    "production_date",
    "updated_at",
    "latitude",
    "longitude",
)
CATALOG_COLUMNS = (*RECORD_COLUMNS, "version", *hardware.CAPABILITIES)


def flatten(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten nested registry records into the ``things`` schema, without parsing or trimming values."""
    reported = col("current_value.reported")
    return records.select(
        col("id").alias("prod_name"),
        reported["SERIAL_NUMBER"].alias("serial_number"),
        col("created_at").alias("production_date"),
        "updated_at",
        reported["COORDINATES_LAT"].alias("latitude"),
        reported["COORDINATES_LON"].alias("longitude"),
        "status",
        *extra_columns,
    )


def flatten_updates(changes: DataFrame) -> DataFrame:
    """Flatten the change feed into ``updates``, where each row is the full record after a change."""
    return flatten(changes, "update_id", "changed_at")


def with_version(
    things: DataFrame, pattern: str = hardware.SERIAL_PATTERN
) -> DataFrame:
    return things.withColumn(
        "version", hardware.version_of(col("serial_number"), pattern)
    )


def with_capabilities(
    things: DataFrame, temperature_since: float = hardware.MIN_TEMPERATURE_VERSION
) -> DataFrame:
    """Add a yes/no column for each capability, derived from ``version``."""
    capabilities = hardware.get_capabilities(col("version"), temperature_since)
    return things.withColumns(
        {name: hardware.to_yes_no(flag) for name, flag in capabilities.items()}
    )


def with_deactivation_date(things: DataFrame) -> DataFrame:
    """Add ``deactivation_date``: the last update time for out-of-order devices, and null otherwise."""
    is_out_of_order = hardware.is_out_of_order(col("status"))
    return things.withColumn(
        "deactivation_date", when(is_out_of_order, col("updated_at"))
    )


def catalog(things: DataFrame) -> DataFrame:
    """Return every record with its hardware version and capabilities. Requires no shuffle."""
    return (
        things.transform(with_version)
        .transform(with_capabilities)
        .select(*CATALOG_COLUMNS)
    )


def get_current_devices(things: DataFrame) -> DataFrame:
    """Return the latest record for each device with typed columns, dropping rows with a null ``prod_name``.

    The other fields break ties, so the result does not depend on row order. Invalid dates and positions become null.
    """
    record = struct(
        "updated_at",
        "status",
        "serial_number",
        "production_date",
        "latitude",
        "longitude",
    )
    position_cols = ("latitude", "longitude")
    return (
        things.where(col("prod_name").isNotNull())
        .groupBy("prod_name")
        .agg(F.max(record).alias("record"))
        .select("prod_name", "record.*")
        .transform(with_version)
        .withColumns({name: parse_decimal(col(name)) for name in position_cols})
        .select(
            "prod_name",
            "serial_number",
            "version",
            "status",
            "updated_at",
            leading_day(col("production_date")).alias("production_day"),
            *(
                when(is_valid_position(*map(col, position_cols)), col(name)).alias(name)
                for name in position_cols
            ),
        )
    )


def get_located_devices(devices: DataFrame) -> DataFrame:
    """Return the devices that have a position, adding its Cartesian coordinates as ``point``."""
    point = to_cartesian(col("latitude"), col("longitude"))
    return devices.where(col("latitude").isNotNull()).withColumn("point", point)


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each non-null ``prod_name``. Also supports streaming DataFrames."""
    change = struct("changed_at", "update_id", "status", "serial_number", "updated_at")
    return (
        updates.where(col("prod_name").isNotNull())
        .groupBy("prod_name")
        .agg(F.max(change).alias("change"))
        .select("prod_name", "change.*")
    )
