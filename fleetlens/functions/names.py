"""Normalize sensor names and serial numbers for comparison."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, reflect, translate, trim


def folded_name(name: Column) -> Column:
    """Normalize a non-null sensor name: apply Unicode NFC, lowercase, replace underscores with hyphens, and trim."""
    # Spark has no built-in NFC function, but calling its bundled ICU library avoids starting Python workers.
    nfc_name = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), name, lit(False)
    )
    return trim(translate(lower(nfc_name), "_", "-"))


def folded_serial(serial: Column) -> Column:
    """Normalize a serial number by trimming spaces and lowercasing ASCII letters."""
    return translate(trim(serial), string.ascii_uppercase, string.ascii_lowercase)
