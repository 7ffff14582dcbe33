"""Event timeline for each sensor-device link."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, sequence, when

from fleetlens.functions.times import has_plausible_timestamp, truncate_to_week
from fleetlens.operators import links
from fleetlens.operators import messages as msg
from fleetlens.operators.joins import balanced_join, filter_by_keys
from fleetlens.operators.ordered import hot_key_row_id, count_before, over_groups
from fleetlens.operators.sensors import PAIR_KEYS
from fleetlens.plans.fleet import FleetTables
from fleetlens.plans.health.contact import find_unusual_gaps
from fleetlens.plans.incremental.status_history import build_status_periods
from fleetlens.plans.network.usage import network_changes
from fleetlens.session import run_concurrently
from fleetlens.sources.scratch import materialize

# Listed in tie-break order for events with the same timestamp.
EVENT_TYPES = ["linked", "resumed", "network", "status", "silent", "last_seen"]
GAP_FACTOR, SHORTEST_GAP = 3, timedelta(hours=1)


def _to_events(
    df: DataFrame,
    event_type: str,
    time_col: str,
    detail: str = "NULL",
    tie_breaker: str = "0",
) -> DataFrame:
    exprs = [
        f"'{event_type}' AS event",
        f"{time_col} AS event_time",
        f"string({detail}) AS detail",
    ]
    return df.selectExpr(
        *PAIR_KEYS,
        *exprs,
        f"{EVENT_TYPES.index(event_type)} AS turn",
        f"bigint({tie_breaker}) AS number",
    )


def find_status_changes_while_linked(
    links_df: DataFrame, periods: DataFrame
) -> DataFrame:
    """Join each status period to the device's links that were active at its start, using a range join binned by week."""
    weeks = sequence(
        truncate_to_week(col("link_date")),
        truncate_to_week(col("unlink_date")),
        expr("INTERVAL 7 DAYS"),
    )
    links_by_week = links_df.withColumn("week", explode(weeks))
    joined = balanced_join(
        periods.withColumn("week", truncate_to_week(col("valid_from"))),
        links_by_week,
        ["prod_name", "week"],
    )
    return joined.where(col("valid_from").between(col("link_date"), col("unlink_date")))


def _materialize_decoded_messages(messages: DataFrame) -> DataFrame:
    """Materialize the columns needed for links, gaps and network changes, with hot keys in a separate partition."""
    timestamped = msg.filter_with_device_id(messages).where(
        col("time_stamp").isNotNull()
    )
    decoded = (
        msg.with_operator(timestamped)
        .select("seq", *PAIR_KEYS, "time_stamp", "received_at", "plmn_code")
        .withColumn("busy_row", hot_key_row_id(timestamped, "prod_name"))
        .withColumn("is_busy", col("busy_row").isNotNull())
    )
    return materialize(decoded, partition_by=["is_busy"])


def build_timeline(
    pairs: DataFrame, messages: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return numbered events for the distinct ``pairs``. Requires all messages and updates of their devices."""
    decoded = _materialize_decoded_messages(messages)
    # Null out the sensor name for implausible timestamps: such a message can precede a network change,
    # but must not produce an event for its own pair.
    masked_messages = decoded.withColumn(
        "human_name", when(has_plausible_timestamp(), col("human_name"))
    )
    links_df, gaps, network_switches, periods = run_concurrently(
        pairs.sparkSession,
        lambda: materialize(
            links.corrected(pairs, decoded).select(*links.LINK_COLUMNS)
        ),
        lambda: materialize(
            find_unusual_gaps(decoded, GAP_FACTOR, SHORTEST_GAP, busy="busy_row")
        ),
        lambda: msg.filter_with_pair_keys(
            network_changes(masked_messages, "human_name", busy="busy_row")
        ),
        lambda: build_status_periods(updates),
    )
    events = [
        _to_events(links_df, "linked", "link_date", "link_operator"),
        _to_events(gaps, "resumed", "gap_end"),
        _to_events(network_switches, "network", "switched_at", "to_operator", "seq"),
        _to_events(
            find_status_changes_while_linked(links_df, periods),
            "status",
            "valid_from",
            "status",
            "period",
        ),
        _to_events(gaps, "silent", "gap_start"),
        _to_events(links_df, "last_seen", "unlink_date"),
    ]
    link_events = materialize(
        balanced_join(
            reduce(DataFrame.union, events), links_df.select(*PAIR_KEYS), PAIR_KEYS
        )
    )
    numbered = over_groups(
        link_events, PAIR_KEYS, ["event_time", "turn", "number"], earlier=count_before()
    )
    return numbered.selectExpr(
        *PAIR_KEYS, "earlier + 1 AS position", "event", "event_time", "detail"
    )


def sensor_timeline(
    spark: SparkSession,
    data_dir: str,
    *,
    names: DataFrame | None = None,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """List link, network, status and reporting-gap events for the given sensors or pairs (default: all).

    A filtered run reads only its devices' messages and updates, and returns exactly the matching rows of a full run.
    """
    fleet = FleetTables(spark, data_dir)
    filters = [
        (filter_df, keys)
        for filter_df, keys in ((names, ["human_name"]), (pairs, PAIR_KEYS))
        if filter_df is not None
    ]
    if not filters:
        return build_timeline(fleet.pairs, fleet.messages, fleet.updates)
    matched_pairs = (
        filter_by_keys(fleet.pairs, filter_df, keys, "prod_name")
        for filter_df, keys in filters
    )
    selected_pairs = materialize(reduce(DataFrame.union, matched_pairs).distinct())
    # Filter by device only: network changes are detected against its previous message, regardless of sensor name.
    messages = filter_by_keys(fleet.messages, selected_pairs, ["prod_name"], "seq")
    return build_timeline(
        selected_pairs,
        messages,
        filter_by_keys(fleet.updates, selected_pairs, ["prod_name"], "update_id"),
    )
