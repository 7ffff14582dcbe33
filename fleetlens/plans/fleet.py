"""The input tables of a data directory, flattened to the schemas that the operators expect."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import devices, links, messages, sensors
from fleetlens.sources.tables import read_input


@dataclass(frozen=True)
class RegistrySnapshot:
    """A point-in-time snapshot of the registry tables."""

    things: DataFrame
    sensors: DataFrame
    history: DataFrame


@dataclass(frozen=True)
class FleetTables:
    """Lazy access to the input tables, so a job requires only the inputs that it reads."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)

    @property
    def things(self) -> DataFrame:
        """All device records, including duplicates and records with a null ID."""
        return devices.flatten(self.table("things"))

    @property
    def devices(self) -> DataFrame:
        """One validated record per device."""
        return devices.get_current_devices(self.things)

    @property
    def updates(self) -> DataFrame:
        """The registry's change feed, with the full record after each change."""
        return devices.flatten_updates(self.table("thing_updates"))

    @property
    def sensors(self) -> DataFrame:
        """All sensor records, each with its active device."""
        return sensors.flatten(self.table("sensors"))

    @property
    def history(self) -> DataFrame:
        """One row per entry in each sensor's device list."""
        return sensors.explode_history(self.table("sensor_details"))

    @property
    def registry(self) -> RegistrySnapshot:
        return RegistrySnapshot(self.things, self.sensors, self.history)

    @property
    def pairs(self) -> DataFrame:
        """The distinct sensor-device pairs in the histories of listed sensors."""
        return sensors.get_distinct_pairs(self.sensors, self.history)

    @property
    def messages(self) -> DataFrame:
        """All rows of the payload store."""
        return messages.from_payloads(self.table("payloads"))

    @property
    def link_history(self) -> DataFrame:
        """The listed pairs with their link dates, preserving duplicates from the registry."""
        return links.attach_link_dates(
            sensors.get_listed_pairs(self.sensors, self.history),
            links.get_observed_links(self.messages),
        )

    @property
    def links(self) -> DataFrame:
        """The deduplicated link history."""
        return links.attach_link_dates(
            self.pairs, links.get_observed_links(self.messages)
        )

    @property
    def periods(self) -> DataFrame:
        """The link periods, derived from plausible timestamps only."""
        return links.get_trusted_periods(self.pairs, self.messages)
