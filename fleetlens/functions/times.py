"""Date and time helpers for ``timestamp_ntz`` columns.

Many built-ins first convert ``timestamp_ntz`` to the session time zone, which shifts values around daylight saving
transitions. These helpers avoid that conversion, so results are independent of the session time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    hour,
    lit,
    make_dt_interval,
    substring,
    trunc,
    unix_micros,
    when,
)

# A device timestamp is trusted if it is at most MAX_DELAY before, or MAX_CLOCK_LEAD after, the arrival time.
MAX_DELAY = timedelta(days=45)
MAX_CLOCK_LEAD = timedelta(hours=1)
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
# Microseconds per supported epoch unit.
EPOCH_UNITS = {"seconds": 10**6, "milliseconds": 10**3, "microseconds": 1}

_MAX_EPOCH_MICROS = (datetime.max - datetime(1970, 1, 1)) // timedelta(microseconds=1)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def interval_since_epoch(moment: Column) -> Column:
    return moment - expr(_EPOCH)


def _from_epoch_micros(micros: Column) -> Column:
    return expr(_EPOCH) + micros * expr("INTERVAL '0.000001' SECOND")


def epoch_to_timestamp(epoch_value: Column, unit: str = "auto") -> Column:
    """Convert a Unix epoch value to a timestamp truncated to microseconds; return null outside the years 1970-9999.

    ``unit`` is a key of ``EPOCH_UNITS`` or ``auto``, which assumes milliseconds if the value would fall after the
    year 5000 when interpreted as seconds.
    """
    epoch_value = epoch_value.try_cast("decimal(28,9)")
    micros_per_unit = (
        when(epoch_value < 10**11, 10**6).otherwise(10**3)
        if unit == "auto"
        else lit(EPOCH_UNITS[unit])
    )
    micros = floor(epoch_value * micros_per_unit.cast("decimal(7,0)"))
    return _from_epoch_micros(
        when(micros.between(0, _MAX_EPOCH_MICROS), micros).cast("long")
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO date, or a datetime with an optional offset, as a UTC timestamp; return null if invalid."""
    has_zone = text.rlike(r":[0-9.]+ ?(?:[A-Za-z]|[+-][0-9])")
    utc_timestamp = _from_epoch_micros(unix_micros(text.try_cast("timestamp_ltz")))
    return when(
        text.rlike(rf"\A{DATE_PATTERN}"),
        when(has_zone, utc_timestamp).otherwise(text.try_cast("timestamp_ntz")),
    )


def seconds(interval: Column) -> Column:
    """Convert an interval to fractional seconds."""
    return interval.cast("decimal(20,6)").cast("double")


def hour_of(moment: Column) -> Column:
    return moment.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(moment)
    )


def day_literal(day: date) -> Column:
    """Build a date literal from a string, because ``lit`` fails on dates before the year 1000."""
    return lit(day.isoformat()).cast("date")


def truncate_to_day(moment: Column) -> Column:
    return moment.cast("date")


def truncate_to_week(moment: Column) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return trunc(truncate_to_day(moment), "week")


def truncate_to_month(moment: Column) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(truncate_to_day(moment), "month")


def leading_day(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` prefix as a date; return null if it is missing or invalid."""
    return when(
        text.rlike(rf"\A{DATE_PATTERN}"), substring(text, 1, 10).try_cast("date")
    )


def utc_moment(text: Column) -> Column:
    """A real moment written exactly like 2025-01-31T23:59:59Z; otherwise null."""
    return when(
        text.rlike(rf"\A{DATE_PATTERN}T{TIME_PATTERN}Z\z"),
        substring(text, 1, 19).try_cast("timestamp_ntz"),
    )


def has_plausible_timestamp(max_delay: timedelta = MAX_DELAY) -> Column:
    """Check that a message's ``time_stamp`` is within tolerance of ``received_at``. Return null if either is null."""
    # Comparing against the midpoint of the allowed range takes one expensive timestamp subtraction instead of two.
    midpoint = (max_delay - MAX_CLOCK_LEAD) / 2
    tolerance = (max_delay + MAX_CLOCK_LEAD) / 2
    return F.abs(col("received_at") - col("time_stamp") - lit(midpoint)) <= lit(
        tolerance
    )
