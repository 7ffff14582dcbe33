"""Parse device timestamps sent in non-standard formats. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    length,
    lit,
    make_dt_interval,
    regexp_extract,
    regexp_replace,
    rpad,
    when,
)

from fleetlens.functions.times import (
    DATE_PATTERN,
    EPOCH_UNITS,
    TIME_PATTERN,
    epoch_to_timestamp,
)

MISSING = "missing"
UNREADABLE = "unreadable"
ISO = "iso"
DAY_FIRST = "day_first"
# An epoch value with more integer digits than this would fall after the year 5000 if interpreted as seconds.
MAX_EPOCH_SECONDS_DIGITS = 11

_UTC_OFFSET_PATTERN = "(?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00)"
_ISO_PATTERN = rf"\A({DATE_PATTERN}T{TIME_PATTERN}(?:\.[0-9]{{1,6}}+)?)(?:(?<=\.[0-9]{{6}})[0-9]*+)?(?:Z|([+-]{_UTC_OFFSET_PATTERN}))?\z"
_DAY_FIRST_PATTERN = (
    r"\A([0-9]{2})/([0-9]{2})/([0-9]{4}) ((?:[01][0-9]|2[0-3]):[0-5][0-9])\z"
)


def _significant_digits(number: Column) -> Column:
    return regexp_replace(number, r"\A[-0.]++|\.|[eE].*+", "")


def _count_integer_digits(number: Column) -> Column:
    """Count the significant digits before the decimal point of a JSON number, after applying its exponent."""
    exponent = coalesce(
        regexp_extract(number, "[eE](.*+)", 1).try_cast("double"), lit(0)
    )
    n_digits = length(_significant_digits(number))
    n_decimals = length(regexp_extract(number, r"\.([0-9]++)", 1))
    return when(n_digits > 0, n_digits - n_decimals + exponent).otherwise(0)


def _parse_epoch(number: Column, scale: Column) -> Column:
    """Parse an epoch value whose unit is ``10**scale`` microseconds. Extra digits are truncated, never rounded."""
    digits = _significant_digits(number)
    width = _count_integer_digits(number) + scale
    micros = concat(lit("0"), rpad(digits, greatest(width, lit(0)).cast("int"), "0"))
    is_negative = number.startswith("-") & (digits != "")
    return epoch_to_timestamp(when(~is_negative & (width < 19), micros), "microseconds")


def _parse_iso(text: Column) -> Column:
    offset = coalesce(
        regexp_extract(text, _ISO_PATTERN, 2).try_cast("INTERVAL HOUR TO MINUTE"),
        make_dt_interval(),
    )
    return regexp_extract(text, _ISO_PATTERN, 1).try_cast("timestamp_ntz") - offset


def detect_timestamp_format(
    text: Column, is_number: Column, unit: str = "auto"
) -> Column:
    """Detect the format of a string or JSON number literal: ``iso``, ``day_first``, an epoch unit, or null."""
    inferred_unit = when(
        _count_integer_digits(text) <= MAX_EPOCH_SECONDS_DIGITS, "seconds"
    ).otherwise("milliseconds")
    epoch_unit = inferred_unit if unit == "auto" else lit(unit)
    return (
        when(is_number, epoch_unit)
        .when(text.rlike(_ISO_PATTERN), ISO)
        .when(text.rlike(_DAY_FIRST_PATTERN), DAY_FIRST)
    )


def parse_timestamp_with_format(text: Column, fmt: Column) -> Column:
    """Parse a UTC timestamp truncated to microseconds, or null for an invalid date. The time zone defaults to UTC."""
    scale = coalesce(
        *(
            when(fmt == unit, len(str(micros)) - 1)
            for unit, micros in EPOCH_UNITS.items()
        )
    )
    return (
        when(fmt == ISO, _parse_iso(text))
        .when(
            fmt == DAY_FIRST,
            regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1 $4:00").try_cast(
                "timestamp_ntz"
            ),
        )
        .when(scale.isNotNull(), _parse_epoch(text, scale))
    )
