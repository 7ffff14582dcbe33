"""Column expressions for device hardware version, capabilities and status."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, isnan, regexp_extract, when

# Matches the model code in a serial number. Its last two digits are the major and minor hardware version.
SERIAL_PATTERN = r"muvtx_[0-9]([0-9])([0-9])_"
# Earliest hardware version with a thermometer.
MIN_TEMPERATURE_VERSION = 2.1
# Measurement capabilities ("hauteur" is French for height) and the catalog's boolean labels.
CAPABILITIES = ("hauteur", "temperature", "image")
YES, NO = "Oui", "Non"
# Device statuses in the registry.
IN_SERVICE = "In service"
IN_STOCK = "In stock"
OUT_OF_ORDER = "Out of order"


def version_of(serial: Column, pattern: str = SERIAL_PATTERN) -> Column:
    """Extract ``major.minor`` from the first model code anywhere in the serial number, or null if there is none."""
    major, minor = (regexp_extract(serial, pattern, group) for group in (1, 2))
    return when(serial.rlike(pattern), concat_ws(".", major, minor))


def get_capabilities(
    version: Column, min_temperature_version: float = MIN_TEMPERATURE_VERSION
) -> dict[str, Column]:
    """Return a boolean column per capability. All are false for a null or non-numeric version."""
    version_number = version.try_cast("double")
    is_known = version_number.isNotNull()
    return {
        "hauteur": is_known,
        "temperature": is_known
        & ~isnan(version_number)
        & (version_number >= min_temperature_version),
        "image": is_known,
    }


def to_yes_no(flag: Column) -> Column:
    return when(flag, YES).otherwise(NO)


def is_out_of_order(status: Column) -> Column:
    return status.eqNullSafe(OUT_OF_ORDER)
