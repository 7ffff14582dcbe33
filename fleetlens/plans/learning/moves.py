"""Detect devices that were moved but still report under their old sensor name.

A move appears as a change point in height, temperature, network or country. Water levels and weather drift naturally
and networks have day-long outages, so a change counts only to the extent that it is both abrupt and sustained. Every
day of a link is a candidate change point. Windows run over daily aggregates, regardless of how often a device reports.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    count,
    datediff,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    mode,
    percentile,
    sqrt,
    struct,
    when,
)

from fleetlens.functions import modem
from fleetlens.functions.columns import is_finite
from fleetlens.functions.times import truncate_to_day
from fleetlens.operators import messages as msg
from fleetlens.operators.sensors import PAIR_KEYS
from fleetlens.plans.fleet import FleetTables

# Maximum and default minimum number of reporting days compared on each side of a candidate day.
COMPARED_DAYS, MIN_DAYS = 14, 4
# A link's drift rate is estimated by comparing its changes over this many reporting days with its one-day changes.
DRIFT_DAYS = 4
# Minimum assumed day-to-day noise: two percent of the height, and half a degree.
NOISE_FLOORS = {"height": 0.02, "temperature": 0.5}
# A complete network change scores 5.3, so a SIM swap alone stays below the threshold. A country change exceeds it.
CHANGE_WEIGHTS = {"network": 1, "country": 2}
MOVE_SCORE_THRESHOLD = 7.0
# Country codes outside this range belong to test, private and worldwide networks, and carry no location information.
GEOGRAPHIC_MCC_RANGE = (200, 799)


def aggregate_daily_signals(messages: DataFrame) -> DataFrame:
    """Return the minimum height, temperature, network code and country code per pair and day.

    Minima are unaffected by duplicates and by upward spikes in height. Heights are log-scaled above roughly a
    decimetre, because their natural variation grows with their magnitude.
    """
    height, temperature = (
        F.min(when(is_finite(col(name)), col(name)))
        for name in ("hauteur", "temperature")
    )
    country = modem.extract_country_code(col("plmn_code")).cast("int")
    return (
        msg.with_operator(msg.filter_plausible_timestamps(messages))
        .groupBy(*PAIR_KEYS, truncate_to_day(col("time_stamp")).alias("day"))
        .agg(
            asinh(10 * height).alias("height"),
            temperature.alias("temperature"),
            F.min(col("plmn_code").cast("int")).alias("network"),
            F.min(when(country.between(*GEOGRAPHIC_MCC_RANGE), country)).alias(
                "country"
            ),
        )
    )


def with_change_scores(daily_signals: DataFrame, min_days: int) -> DataFrame:
    """Score each day that has enough history on both sides, per signal, in multiples of the link's noise level."""
    link_window = Window.partitionBy(*PAIR_KEYS).orderBy("day")
    full_window = link_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    before = link_window.rowsBetween(-COMPARED_DAYS, -1)
    after = link_window.rowsBetween(0, COMPARED_DAYS - 1)

    def median_filter(name: str) -> Column:
        """Return the three-day rolling median, which removes isolated outliers and preserves step changes."""
        previous = lag(name).over(link_window)
        following = lead(name).over(link_window)
        median = least(
            greatest(name, least(previous, following)), greatest(previous, following)
        )
        return when(col(name).isNotNull(), median)

    def compute_sustained_shift(name: str) -> Column:
        """Return the margin by which all days on each side clear the other side's mean; zero for a transient change."""
        mean_before = avg(name).over(before)
        mean_after = avg(name).over(after)
        increase = least(
            F.min(name).over(after) - mean_before, mean_after - F.max(name).over(before)
        )
        decrease = least(
            mean_before - F.max(name).over(after), F.min(name).over(before) - mean_after
        )
        return greatest(increase, lit(0.0)) - greatest(decrease, lit(0.0))

    def score_reading_change(name: str) -> Column:
        step = col(f"{name}_step")
        sustained_shift = col(f"{name}_shift")
        noise, drift = (
            greatest(
                percentile(F.abs(f"{name}_{suffix}"), 0.5).over(full_window),
                lit(NOISE_FLOORS[name]),
            )
            for suffix in ("step", "drift")
        )
        # Variation grows as a power of the reporting gap, with exponent 0 for pure noise and 1 for a steady trend.
        exponent = least(
            greatest(log(float(DRIFT_DAYS), drift / noise), lit(0.0)), lit(1.0)
        )
        gap_ratio = greatest(
            col("elapsed") / percentile("elapsed", 0.5).over(full_window), lit(1.0)
        )
        magnitude = when(
            step * sustained_shift > 0,
            least(F.abs(step) / gap_ratio**exponent, F.abs(sustained_shift)),
        )
        return coalesce(magnitude / noise, lit(0.0))

    # Two-proportion z-test on the fraction of days with the link's most common code, using the worst-case variance.
    std_error = 0.5 * sqrt(1 / col("days_before") + 1 / col("days_after"))
    matches_mode = {
        name: (col(name) == mode(name, True).over(full_window)).cast("int")
        for name in CHANGE_WEIGHTS
    }
    return (
        daily_signals.withColumns(
            {**matches_mode, **{name: median_filter(name) for name in NOISE_FLOORS}}
        )
        .select(
            *PAIR_KEYS,
            "day",
            datediff("day", lag("day").over(link_window)).alias("elapsed"),
            count("*").over(before).alias("days_before"),
            count("*").over(after).alias("days_after"),
            *(
                (col(name) - lag(name).over(link_window)).alias(f"{name}_step")
                for name in NOISE_FLOORS
            ),
            *(
                (col(name) - lag(name, DRIFT_DAYS).over(link_window)).alias(
                    f"{name}_drift"
                )
                for name in NOISE_FLOORS
            ),
            *(
                compute_sustained_shift(name).alias(f"{name}_shift")
                for name in NOISE_FLOORS
            ),
            *(
                (avg(name).over(after) - avg(name).over(before)).alias(f"{name}_shift")
                for name in CHANGE_WEIGHTS
            ),
        )
        .withColumns(
            {f"{name}_score": score_reading_change(name) for name in NOISE_FLOORS}
        )
        .where(least("days_before", "days_after") >= min_days)
        .withColumns(
            {
                f"{name}_score": coalesce(
                    weight * F.abs(f"{name}_shift") / std_error, lit(0.0)
                )
                for name, weight in CHANGE_WEIGHTS.items()
            }
        )
    )


def find_move_candidates(
    messages: DataFrame,
    pairs: DataFrame,
    threshold: float = MOVE_SCORE_THRESHOLD,
    min_days: int = MIN_DAYS,
) -> DataFrame:
    """Return every listed link with its most likely move date and its ``status``."""
    if not 1 <= min_days <= COMPARED_DAYS:
        raise ValueError(f"min_days must be from 1 to {COMPARED_DAYS}; got {min_days}.")
    score_cols = [f"{name}_score" for name in (*NOISE_FLOORS, *CHANGE_WEIGHTS)]
    combined_score = sqrt(sum(col(name) ** 2 for name in score_cols))
    is_suspected = col("best.score") >= threshold
    status = (
        when(is_suspected, "suspected")
        .when(~is_suspected, "steady")
        .otherwise("too_little_history")
    )
    return (
        with_change_scores(aggregate_daily_signals(messages), min_days)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.max(
                struct(
                    combined_score.alias("score"),
                    col("day").alias("shift_day"),
                    *score_cols,
                )
            ).alias("best")
        )
        .join(pairs, PAIR_KEYS, "right")
        .select(
            *PAIR_KEYS,
            (status == "suspected").alias("suspected"),
            status.alias("status"),
            "best.*",
        )
    )


def undeclared_moves(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = MOVE_SCORE_THRESHOLD,
    min_days: int = MIN_DAYS,
) -> DataFrame:
    """Detect devices that were moved without being renamed, based on sustained shifts in readings and network.

    A day is scored if the link has ``min_days`` reporting days before it, and as many from that day on. A link without
    such a day has the status ``too_little_history`` and no score; the others are ``suspected`` or ``steady``.
    """
    fleet = FleetTables(spark, data_dir)
    return find_move_candidates(fleet.messages, fleet.pairs, threshold, min_days)
