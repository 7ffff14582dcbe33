"""Profile the JSON fields of the raw exports."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators.json_profile import profile_json
from fleetlens.plans.fleet import FleetTables
from fleetlens.sources.scratch import output_folder
from fleetlens.sources.versions import publish_table


def export_field_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every field of the raw exports, with its JSON types and frequency, as the ``field_profile`` table.

    The load jobs read only declared fields and convert values of an unexpected type to null. A new path in the profile,
    or one that has become ``mixed``, reveals schema drift before it causes data loss.
    """
    fleet = FleetTables(spark, data_dir)
    lines = fleet.table("payload_lines").selectExpr(
        "'payload_lines' AS source", "(0, seq) AS record", "line AS text"
    )
    successful_responses = fleet.table("registry_responses").where("http_status < 400")
    bodies = successful_responses.selectExpr(
        "endpoint", "(1, response_id AS seq)", "body"
    )
    return publish_table(
        profile_json(lines.union(bodies)),
        f"{output_folder(spark, output_dir)}/field_profile",
    )
