"""Forecast the number of messages per operator."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    collect_list,
    date_sub,
    datediff,
    explode,
    greatest,
    lit,
    map_from_entries,
    map_keys,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from fleetlens.functions.times import truncate_to_day
from fleetlens.operators import messages as msg
from fleetlens.plans.fleet import FleetTables

DAYS_PER_WEEK = 7
# The trend compares the last week with the one TREND_WEEKS earlier, and decays by a factor of TREND_DAMPING per day.
TREND_WEEKS = 4
TREND_DAMPING = 0.9


def _weekly_level(counts: Column, start_offset: int) -> Column:
    """Return a week's mean daily count, excluding days below half its median: outages are not expected to recur."""
    day_offsets = sequence(lit(start_offset), lit(start_offset + DAYS_PER_WEEK - 1))
    week_counts = sort_array(
        transform(
            day_offsets, lambda offset: coalesce(try_element_at(counts, offset), lit(0))
        )
    )
    non_outage_counts = F.filter(
        week_counts, lambda count: 2 * count >= week_counts[DAYS_PER_WEEK // 2]
    )
    return aggregate(
        non_outage_counts, lit(0.0), lambda acc, count: acc + count
    ) / size(non_outage_counts)


def forecast_messages(messages: DataFrame, days: int) -> DataFrame:
    """Forecast the table's last ``days`` days from the preceding history, and include the actual counts.

    The forecast is the recent level plus a damped trend. Changes consistent with Poisson noise are shrunk towards zero.
    """
    counts = col("counts")
    level = col("level")
    previous_level = col("earlier")
    days_ahead = col("ahead")
    change = level - previous_level
    shrinkage_factor = when(
        previous_level > 0, change**2 / (change**2 + level + previous_level)
    ).otherwise(0.0)
    trend = shrinkage_factor * change / (TREND_WEEKS * DAYS_PER_WEEK)
    # The level is centred on the middle of the last week, so extrapolate the trend by an extra half week.
    trend_days = (1 - F.pow(lit(TREND_DAMPING), days_ahead + DAYS_PER_WEEK // 2)) / (
        1 - TREND_DAMPING
    )
    return (
        msg.without_copies(
            msg.filter_known_network(messages),
            "operator",
            truncate_to_day(col("received_at")).alias("day"),
        )
        .groupBy("operator", "day")
        .count()
        .withColumn("today", truncate_to_day(msg.max_received_at(messages)))
        .groupBy("operator", "today")
        .agg(
            map_from_entries(
                collect_list(struct(datediff("today", "day"), "count"))
            ).alias("counts")
        )
        .where(array_max(map_keys(counts)) >= days)
        .withColumns(
            {
                "level": _weekly_level(counts, days),
                "earlier": _weekly_level(counts, days + TREND_WEEKS * DAYS_PER_WEEK),
            }
        )
        .withColumn("ahead", explode(sequence(lit(1), lit(days))))
        .select(
            "operator",
            date_sub("today", days - days_ahead).alias("day"),
            coalesce(try_element_at(counts, days - days_ahead), lit(0)).alias(
                "messages"
            ),
            greatest(level + trend * trend_days, lit(0.0)).alias("forecast"),
        )
    )


def traffic_forecast(
    spark: SparkSession, data_dir: str, *, days: int = 14
) -> DataFrame:
    """Forecast each operator's daily messages two weeks ahead, to size data plans."""
    return forecast_messages(FleetTables(spark, data_dir).messages, days)
