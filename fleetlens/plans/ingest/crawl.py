"""Crawl the live registry into ``registry_responses.parquet``, the raw export that the other jobs load.

The stored responses also act as a checkpoint: a rerun in the same directory requests only what is still missing.
"""

import math
import os
from datetime import datetime, timezone
from http import HTTPStatus
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.types import StructType

from fleetlens.errors import MissingInputError, MissingSettingError, RegistryError
from fleetlens.operators import links, sensors
from fleetlens.operators.joins import balanced_join
from fleetlens.plans.fleet import FleetTables
from fleetlens.plans.ingest.next_run import read_registry
from fleetlens.plans.reporting.reports import publish_report
from fleetlens.sources import files, registry_export
from fleetlens.sources.registry_api import LIST_PATHS, HttpRegistry, Registry, fetch
from fleetlens.sources.schemas import INPUT_SCHEMAS
from fleetlens.sources.scratch import materialize, materialize_and_count, output_folder
from fleetlens.sources.tables import empty_table, read_input

URL_VARIABLE = "FLEET_REGISTRY_URL"
TOKEN_VARIABLE = "FLEET_REGISTRY_TOKEN"
DEFAULT_TASKS, MAX_TASKS = 8, 1024
NAMES_PER_BATCH = 1_000_000
# The low 43 bits of a response ID hold the partition and row, and the high bits hold the batch number,
# so later batches get larger IDs.
_BATCH_ID_SHIFT = 43


def registry_from_environment() -> HttpRegistry:
    for variable in (URL_VARIABLE, TOKEN_VARIABLE):
        if not os.environ.get(variable):
            raise MissingSettingError(
                f"Set the environment variable {variable} to reach the registry."
            )
    if urlsplit(os.environ[URL_VARIABLE]).scheme not in ("http", "https"):
        raise MissingSettingError(
            f"{URL_VARIABLE} must start with https:// or http://."
        )
    return HttpRegistry(os.environ[URL_VARIABLE], os.environ[TOKEN_VARIABLE])


class RegistryCrawl:
    """A resumable crawl that stores one registry snapshot in a directory."""

    def __init__(self, spark: SparkSession, crawl_dir: str, registry: Registry):
        self._spark = spark
        self._folder = crawl_dir
        self._registry = registry

    def responses(self) -> DataFrame:
        try:
            return read_input(self._spark, self._folder, "registry_responses")
        except MissingInputError:
            return empty_table(
                self._spark, StructType.fromDDL(INPUT_SCHEMAS["registry_responses"])
            )

    def _store(self, new_responses: DataFrame) -> None:
        (last_id,) = self.responses().agg(F.max("response_id")).first()
        first_id = (((last_id or 0) >> _BATCH_ID_SHIFT) + 1) << _BATCH_ID_SHIFT
        responses_with_ids = new_responses.select(
            (monotonically_increasing_id() + first_id).alias("response_id"), "*"
        )
        files.append_parquet(
            responses_with_ids, f"{self._folder}/registry_responses.parquet"
        )

    def fetch_lists(self) -> None:
        """Fetch each missing list and store it only if all pages are valid; a lost page would silently drop devices."""
        stored_endpoints = {
            row.endpoint
            for row in self.responses().select("endpoint").distinct().collect()
        }
        for endpoint in (name for name in LIST_PATHS if name not in stored_endpoints):
            request = self._spark.range(0, 1, 1, 1).select(
                lit(endpoint).alias("endpoint"),
                lit(None).cast("string").alias("human_name"),
            )
            pages = materialize(fetch(request, self._registry))
            rejected = registry_export.check_responses(pages).where(
                col("reason").isNotNull()
            )
            if page := rejected.select("reason", "http_status").first():
                raise RegistryError(
                    f"The list '{endpoint}' is unusable: {page.reason}, status {page.http_status}."
                )
            self._store(pages.coalesce(MAX_TASKS))

    def _unanswered(self) -> DataFrame:
        """Return the listed sensors that have no usable detail record."""
        responses = registry_export.check_responses(self.responses())
        fetched_sensors = sensors.names(
            registry_export.accepted_responses(responses, "sensor")
        )
        listed_sensors = sensors.names(registry_export.extract_sensors(responses))
        return balanced_join(
            listed_sensors, fetched_sensors, ["human_name"], "left_anti"
        )

    def require_complete(self) -> None:
        """Raise ``RegistryError`` unless every listed sensor has a detail record or a 404 response."""
        not_found = sensors.names(
            self.responses().where(col("http_status") == HTTPStatus.NOT_FOUND.value)
        )
        if failed_count := balanced_join(
            self._unanswered(), not_found, ["human_name"], "left_anti"
        ).count():
            raise RegistryError(
                f"The detail records of {failed_count} sensors could not be fetched. Run again to resume."
            )

    def fetch_details(self, tasks: int, names_per_wave: int = NAMES_PER_BATCH) -> None:
        """Fetch the missing detail records in batches. An interruption loses at most the current batch."""
        if not 1 <= tasks <= MAX_TASKS:
            raise ValueError(f"Use between 1 and {MAX_TASKS} tasks; got {tasks}.")
        missing, missing_count = materialize_and_count(self._unanswered())
        num_batches = math.ceil(missing_count / names_per_wave)
        for batch_index in range(num_batches):
            requests = (
                missing.where(pmod(xxhash64("human_name"), num_batches) == batch_index)
                .repartition(tasks, "human_name")
                .sortWithinPartitions("human_name")
                .withColumn("endpoint", lit("sensor"))
            )
            self._store(fetch(requests, self._registry))


def crawl_registry(
    spark: SparkSession,
    output_dir: str | None = None,
    *,
    registry: Registry | None = None,
    tasks: int = DEFAULT_TASKS,
    names_per_wave: int = NAMES_PER_BATCH,
) -> DataFrame:
    """Fetch the registry's lists and one detail record per listed sensor, resuming where an earlier run stopped.

    ``tasks`` caps concurrency to limit the load on the registry. A detail request that keeps failing is stored as a
    failed response, which ``export_rejects`` reports and the next run retries.
    """
    crawl = RegistryCrawl(
        spark, output_folder(spark, output_dir), registry or registry_from_environment()
    )
    crawl.fetch_lists()
    crawl.fetch_details(tasks, names_per_wave)
    return crawl.responses()


def fleet_report_from_registry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    registry: Registry | None = None,
    reading: str = "",
    tasks: int = DEFAULT_TASKS,
) -> DataFrame:
    """Crawl the live registry, derive link dates from the stored payloads, and publish both CSV outputs.

    The crawl is stored in ``crawls/<reading>``, where ``reading`` defaults to the current UTC date. Rerunning with the
    same value resumes the crawl. Nothing is published while a request keeps failing.
    """
    observed_links = links.get_observed_links(FleetTables(spark, data_dir).messages)
    output_dir = output_folder(spark, output_dir)
    crawl_dir = f"{output_dir}/crawls/{reading or datetime.now(timezone.utc).date()}"
    crawl = RegistryCrawl(spark, crawl_dir, registry or registry_from_environment())
    crawl.fetch_lists()
    crawl.fetch_details(tasks)
    crawl.require_complete()
    checked_responses = materialize(registry_export.check_responses(crawl.responses()))
    return publish_report(read_registry(checked_responses), observed_links, output_dir)
