"""Fleet size, age and composition metrics.

Window functions here run over daily or weekly aggregates, so their partitions do not grow with the fleet.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    grouping,
    lit,
    map_from_entries,
    product,
    sequence,
    struct,
    try_element_at,
    when,
)

from fleetlens.functions.hardware import get_capabilities, is_out_of_order
from fleetlens.functions.times import (
    truncate_to_day,
    truncate_to_month,
    truncate_to_week,
)
from fleetlens.operators import links, report
from fleetlens.operators import messages as msg
from fleetlens.operators.joins import balanced_join
from fleetlens.operators.ordered import max_before, over_groups
from fleetlens.plans.fleet import FleetTables
from fleetlens.sources.scratch import materialize


def _clip_overlapping_spans(
    spans: DataFrame, key_col: str, tie_breaker: str
) -> DataFrame:
    """Trim days already covered by earlier spans of the same key and version, to avoid double counting."""
    return (
        over_groups(
            spans,
            [key_col, "version"],
            ["first_day", tie_breaker],
            covered=max_before(col("last_day")),
        )
        .select(
            "version",
            greatest("first_day", date_add("covered", 1)).alias("first_day"),
            "last_day",
        )
        .where(col("first_day") <= col("last_day"))
    )


def count_installed_base(periods: DataFrame, devices: DataFrame) -> DataFrame:
    """Count devices and sensors per day and version. Identical spans are aggregated before exploding into days."""
    spans = materialize(
        balanced_join(
            periods, devices.select("prod_name", "version"), ["prod_name"], "left"
        )
        .withColumns(
            {
                "first_day": truncate_to_day(col("link_date")),
                "last_day": truncate_to_day(col("unlink_date")),
            }
        )
        .drop("link_date", "unlink_date")
    )
    lifetimes = spans.groupBy("prod_name", "version").agg(
        F.min("first_day").alias("first"), F.max("last_day").alias("last")
    )
    measure_spans = {
        "things": _clip_overlapping_spans(spans, "prod_name", "human_name"),
        "sensors": _clip_overlapping_spans(spans, "human_name", "prod_name"),
        "first_installed": lifetimes.selectExpr(
            "version", "first AS first_day", "first AS last_day"
        ),
        "last_seen": lifetimes.selectExpr(
            "version", "last AS first_day", "last AS last_day"
        ),
    }
    return (
        reduce(
            DataFrame.unionByName,
            (df.withColumn("measure", lit(name)) for name, df in measure_spans.items()),
        )
        .groupBy("measure", "version", "first_day", "last_day")
        .count()
        .withColumn("day", explode(sequence("first_day", "last_day")))
        .groupBy("day", "version")
        .agg(
            *(
                F.sum(when(col("measure") == name, col("count")).otherwise(0)).alias(
                    name
                )
                for name in measure_spans
            )
        )
    )


def installed_base_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count installed devices per day and hardware version."""
    fleet = FleetTables(spark, data_dir)
    return count_installed_base(fleet.periods, fleet.devices)


def compute_first_link_quantiles(periods: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute exact quantiles of the days from production to first link, using a cumulative histogram."""
    batch_keys = ["production_month", "version"]
    batch_window = Window.partitionBy(*batch_keys)

    def quantile(decile: int) -> Column:
        return F.min(
            when(
                col("linked_so_far") * 10 >= col("linked_in_all") * decile, col("wait")
            )
        )

    return (
        devices.where(col("production_day").isNotNull())
        .join(links.get_link_span_per_device(periods), "prod_name", "left")
        .withColumn("production_month", truncate_to_month(col("production_day")))
        .groupBy(
            *batch_keys,
            datediff(truncate_to_day(col("first_link_date")), "production_day").alias(
                "wait"
            )
        )
        .agg(count("*").alias("things"), count("first_link_date").alias("linked"))
        .withColumn("linked_so_far", F.sum("linked").over(batch_window.orderBy("wait")))
        .withColumn("linked_in_all", F.sum("linked").over(batch_window))
        .groupBy(*batch_keys)
        .agg(
            F.sum("things").alias("things"),
            F.sum("linked").alias("linked"),
            quantile(5).alias("median_days"),
            quantile(9).alias("p90_days"),
            F.max("wait").alias("max_days"),
        )
    )


def time_to_first_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time from device production to first link, per production month and version."""
    fleet = FleetTables(spark, data_dir)
    return compute_first_link_quantiles(fleet.periods, fleet.devices)


def estimate_survival_curves(periods: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate per version. Devices not out of order are right-censored at their age."""
    age = datediff(
        truncate_to_day(col("last_unlink_date")),
        truncate_to_day(col("first_link_date")),
    )
    version_window = Window.partitionBy("version")
    conditional_survival = (col("at_risk") - col("failures")) / col("at_risk")
    return (
        devices.join(links.get_link_span_per_device(periods), "prod_name")
        .groupBy("version", age.alias("age_days"))
        .agg(
            count("*").alias("things"),
            count_if(is_out_of_order(col("status"))).alias("failures"),
        )
        .withColumn(
            "at_risk", F.sum("things").over(version_window.orderBy(desc("age_days")))
        )
        .where(col("failures") > 0)
        .withColumn(
            "survival",
            product(conditional_survival).over(version_window.orderBy("age_days")),
        )
        .select("version", "age_days", "at_risk", "failures", "survival")
    )


def device_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per hardware version, the share of devices that survive a given number of days in the field."""
    fleet = FleetTables(spark, data_dir)
    return estimate_survival_curves(fleet.periods, fleet.devices)


def compute_weekly_retention(messages: DataFrame) -> DataFrame:
    """Group devices into cohorts by first-seen week and count those reporting in that week and each later one."""
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int")
    weeks_to_now = (
        datediff(truncate_to_week(msg.max_received_at(messages)), "cohort_week") / 7
    ).cast("int")
    return (
        msg.filter_with_device_id(messages)
        .select("prod_name", truncate_to_week(col("received_at")).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("prod_name")))
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .count()
        .groupBy("cohort_week")
        .agg(
            map_from_entries(collect_list(struct("weeks_since", "count"))).alias(
                "counts"
            )
        )
        .withColumn("weeks_to_now", weeks_to_now)
        .withColumn("weeks_since", explode(sequence(lit(0), "weeks_to_now")))
        .select(
            "cohort_week",
            "weeks_since",
            col("counts")[0].alias("cohort_size"),
            coalesce(try_element_at("counts", "weeks_since"), lit(0)).alias(
                "reporting"
            ),
        )
        .withColumn("retention", col("reporting") / col("cohort_size"))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each weekly cohort of new devices that still reports in each later week."""
    return compute_weekly_retention(FleetTables(spark, data_dir).messages)


def build_fleet_cube(summary: DataFrame) -> DataFrame:
    """Build a cube over version, status and operator. All eight grouping sets are derived from the finest grain."""
    dimensions = ("version", "status", "operator")
    measures = {
        "things": count("*"),
        "assigned": count("human_name"),
        "ever_linked": count("first_link_date"),
        "with_temperature": count_if(get_capabilities(col("version"))["temperature"]),
    }
    grouped_by = concat_ws(
        ",", *(when(grouping(name) == 0, name) for name in dimensions)
    )
    return (
        summary.withColumnRenamed("last_link_operator", "operator")
        .groupBy(*dimensions)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .cube(*dimensions)
        .agg(
            grouped_by.alias("grouped_by"),
            *(F.sum(name).alias(name) for name in measures)
        )
        .replace("", "all", "grouped_by")
        .select("grouped_by", *dimensions, *measures)
    )


def fleet_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices by hardware version, status and operator, with every subtotal and the grand total."""
    fleet = FleetTables(spark, data_dir)
    return build_fleet_cube(report.summary(fleet.devices, fleet.sensors, fleet.links))
