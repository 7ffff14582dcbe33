"""Versioned outputs with atomic commits.

Each write goes to a new version directory, such as ``<output>/v00000007``, and is committed once Spark writes its
``_SUCCESS`` marker. Readers use the latest committed version, so they never see a partial write, even on object
stores without atomic rename. Each output supports a single writer at a time.

A ``Release`` commits several outputs atomically. Their version directories, such as ``v00000007-release3f2a``, all
become visible when the shared commit marker ``_releases/3f2a`` is written next to the outputs.

External tools can ignore this protocol and read ``<output>/_manifest``, which lists the current files, one per line.

A run deletes only the versions it wrote. Versions from earlier runs are left to the storage retention policy;
``Versions.superseded`` lists them.
"""

import logging
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank, split_part
from pyspark.sql.types import StructType

from fleetlens.errors import MissingInputError
from fleetlens.functions.times import day_literal
from fleetlens.sources import files
from fleetlens.sources.tables import empty_table

logger = logging.getLogger(__name__)

MANIFEST = "_manifest"

_FOLDER_NAME = re.compile(
    r"v(?P<number>[0-9]{8})(?:-batch(?P<batch>[0-9]+))?(?P<changes>-changes(?:-since(?P<since>[0-9]+))?)?"
    r"(?:-release(?P<release>[0-9a-f]+))?"
)


@dataclass(frozen=True)
class Version:
    """A version that supersedes those numbered ``since`` onward (0 for a full snapshot) once its ``marker`` exists."""

    path: str
    number: int
    batch_id: int | None
    since: int
    marker: str


def _release_marker(base_dir: str, release: str) -> str:
    return posixpath.join(base_dir, "_releases", release)


class Versions:
    """Manage the version directories of a single output."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path.rstrip("/")
        self._own = files.FolderTracker(spark)

    def _all(self) -> list[Version]:
        matches = filter(
            None, map(_FOLDER_NAME.fullmatch, files.list_folder(self._spark, self.path))
        )
        return [
            Version(
                path=f"{self.path}/{match[0]}",
                number=int(match["number"]),
                batch_id=int(match["batch"]) if match["batch"] else None,
                since=int(match["since"] or match["number"]) if match["changes"] else 0,
                marker=(
                    _release_marker(posixpath.dirname(self.path), match["release"])
                    if match["release"]
                    else f"{self.path}/{match[0]}/{files.SUCCESS_MARKER}"
                ),
            )
            for match in matches
        ]

    def live(self) -> list[Version]:
        """Return the latest committed snapshot, followed by the committed change sets that apply on top of it."""
        live_versions = []
        for version in reversed(self._all()):
            is_superseded = live_versions and version.number >= live_versions[0].since
            if not is_superseded and files.exists(self._spark, version.marker):
                live_versions.insert(0, version)
        return live_versions

    def require_live(self) -> list[Version]:
        live_versions = self.live()
        if not live_versions:
            raise MissingInputError(f"Nothing has been published at {self.path}.")
        return live_versions

    def superseded(self) -> list[str]:
        """Return the paths of obsolete versions, which new readers no longer use."""
        live_versions = self.live()
        older_versions = (
            version
            for version in self._all()
            if live_versions and version.number < live_versions[-1].number
        )
        return [
            version.path for version in older_versions if version not in live_versions
        ]

    def claim(
        self, *, since: int | None = 0, batch_id: int | None = None, release: str = ""
    ) -> str:
        """Allocate the path of the next version, which supersedes those numbered ``since`` onward (none if None)."""
        next_number = max((version.number for version in self._all()), default=0) + 1
        suffix = "" if batch_id is None else f"-batch{batch_id}"
        suffix += {0: "", None: "-changes"}.get(since, f"-changes-since{since}")
        return self._own.claim(
            f"{self.path}/v{next_number:08d}{suffix}{release and f'-release{release}'}"
        )

    def write(
        self,
        writer: DataFrameWriter,
        *,
        since: int | None = 0,
        batch_id: int | None = None,
    ) -> str:
        """Write the next version and return its path. The version it supersedes is retained for active readers."""
        expired_paths = [] if since is None else self.superseded()
        path = self.claim(since=since, batch_id=batch_id)
        writer.options(**files.MARK_SUCCESS).save(path)
        logger.info("Published %s", path)
        for expired_path in expired_paths:
            self._own.remove_if_own(expired_path)
        return path

    @contextmanager
    def bundle(self, *, since: int | None = 0) -> Iterator[str]:
        """Yield a version directory for multiple writes, one per subdirectory, and commit it on successful exit."""
        path = self.claim(since=since)
        yield path
        files.write_text(self._spark, f"{path}/{files.SUCCESS_MARKER}", "")
        logger.info("Published %s", path)

    def list_in_manifest(self, version_path: str) -> list[str]:
        """Write a version's file paths to the manifest, relative to the output directory, and return them."""
        file_names = (
            name
            for name in files.list_folder(self._spark, version_path)
            if not name.startswith(("_", "."))
        )
        relative_paths = [
            f"{posixpath.basename(version_path)}/{name}" for name in file_names
        ]
        files.write_text(
            self._spark,
            f"{self.path}/{MANIFEST}",
            "".join(f"{name}\n" for name in relative_paths),
        )
        return relative_paths

    def publish(self, writer: DataFrameWriter) -> str:
        """Write a new full snapshot, then update the manifest."""
        path = self.write(writer)
        self.list_in_manifest(path)
        if self.is_in_releases():
            update_release_manifest(self._spark, posixpath.dirname(self.path))
        return path

    def is_in_releases(self) -> bool:
        return any(
            not version.marker.endswith(files.SUCCESS_MARKER) for version in self._all()
        )


def update_release_manifest(spark: SparkSession, base_dir: str) -> None:
    """Refresh the manifest of each released output and write a combined manifest to ``base_dir``."""
    lines = []
    for output in files.list_folder(spark, base_dir):
        versions = Versions(spark, f"{base_dir}/{output}")
        if versions.is_in_releases() and (live_versions := versions.live()):
            lines += (
                f"{output}/{name}\n"
                for name in versions.list_in_manifest(live_versions[0].path)
            )
    files.write_text(spark, f"{base_dir}/{MANIFEST}", "".join(lines))


class Release:
    """Stage new versions of several outputs under one directory and commit them atomically.

    If the release is never published, its ``staged`` directories are retained for inspection.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._folder = base_dir
        self._name = uuid.uuid4().hex[:16]
        self.staged: dict[str, str] = {}

    def stage(self, output: str, writer: DataFrameWriter) -> None:
        path = Versions(self._spark, f"{self._folder}/{output}").claim(
            release=self._name
        )
        writer.save(path)
        self.staged[output] = path

    def publish(self) -> None:
        files.write_text(self._spark, _release_marker(self._folder, self._name), "")
        logger.info("Published %s", ", ".join(self.staged.values()))
        update_release_manifest(self._spark, self._folder)


def publish_table(rows: DataFrame, path: str) -> DataFrame:
    """Atomically overwrite the Parquet table at ``path`` and return a DataFrame over the written data."""
    spark = rows.sparkSession
    return spark.read.schema(rows.schema).parquet(
        Versions(spark, path).publish(rows.write.format("parquet"))
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot written to ``path`` by ``publish_table``."""
    snapshot, *change_sets = Versions(spark, path).require_live()
    if change_sets:
        raise ValueError(f"{path} takes upserts; read it through KeyedTable.")
    return spark.read.parquet(snapshot.path)


class KeyedTable:
    """A merge-on-read Parquet table that supports upserts. Keys must be non-null; a key may have multiple rows.

    An upsert writes a change set containing only the changed keys. Once there are ``max_change_sets`` of them, the
    next upsert compacts the most recent versions of similar size. This bounds read amplification, and the full table
    is rewritten only when the accumulated changes are about as large as the snapshot.

    ``period`` is a date expression that must never change for a key. The table is partitioned by it, so that reads
    can prune historical partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        max_change_sets: int = 16,
        period: Column | None = None,
    ):
        self._spark = spark
        self._versions = Versions(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._key = list(key)
        self._max_change_sets = max_change_sets
        self._partition = {} if period is None else {"of": period}

    def exists(self) -> bool:
        return bool(self._versions.live())

    def last_batch_id(self) -> int | None:
        """Return the ID of the last committed micro-batch, used to detect replays."""
        live_versions = self._versions.live()
        return live_versions[-1].batch_id if live_versions else None

    def read(self, partition_filter: Callable[[date], bool] | None = None) -> DataFrame:
        """Return the current rows, optionally pruned by ``partition_filter``. Empty before the first upsert."""
        return self._read(self._versions.live(), partition_filter)

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Replace all existing rows for matching keys and insert rows with new keys."""
        rows = rows.select(self._schema.names)
        live_versions = self._versions.live()
        since = None if live_versions else 0
        if len(live_versions) > self._max_change_sets:
            versions_to_compact = self._smallest_tail(live_versions)
            rows = self._apply(self._read(versions_to_compact), rows)
            since = versions_to_compact[0].since
        writer = (
            rows.withColumns(self._partition)
            .write.partitionBy(*self._partition)
            .format("parquet")
        )
        self._versions.write(writer, since=since, batch_id=batch_id)

    def _smallest_tail(self, live_versions: list[Version]) -> list[Version]:
        """Select versions to compact: the last two, extended backward while the previous one is at most their total size."""
        sizes = [
            files.get_folder_size(self._spark, version.path)
            for version in live_versions
        ]
        start_index = max(len(live_versions) - 2, 0)
        while start_index and sizes[start_index - 1] <= sum(sizes[start_index:]):
            start_index -= 1
        return live_versions[start_index:]

    def _read(
        self,
        versions: list[Version],
        partition_filter: Callable[[date], bool] | None = None,
    ) -> DataFrame:
        def get_read_paths(version: Version) -> list[str]:
            if partition_filter is None:
                return [version.path]
            periods = filter(
                None,
                (
                    name.partition("=")[2]
                    for name in files.list_folder(self._spark, version.path)
                ),
            )
            return [
                f"{version.path}/of={period}"
                for period in periods
                if partition_filter(date.fromisoformat(period))
            ]

        base_paths, *change_set_paths = list(
            filter(None, map(get_read_paths, versions))
        ) or [[]]
        if not base_paths:
            return empty_table(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        rows = reader.parquet(*base_paths)
        return (
            self._apply(rows, self._newest(reader.parquet(*sum(change_set_paths, []))))
            if change_set_paths
            else rows
        )

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        """Return each key's rows from the latest change set containing it. Directory names sort in write order."""
        version_dir = split_part(
            "_metadata.file_path", lit("/"), lit(-2 - len(self._partition))
        )
        version_rank = rank().over(
            Window.partitionBy(*self._key).orderBy(desc("_folder"))
        )
        return (
            changes_df.withColumn("_folder", version_dir)
            .withColumn("_age", version_rank)
            .where("_age = 1")
        )

    def _apply(self, rows: DataFrame, changes_df: DataFrame) -> DataFrame:
        return (
            rows.join(changes_df, self._key, "left_anti")
            .select(rows.columns)
            .union(changes_df.select(rows.columns))
        )


class DatedTable:
    """A date-partitioned Parquet table that supports atomic overwrites of any date range.

    Each version records its date range, so it also overwrites dates in that range for which it has no rows. Reads
    take each partition from the latest version that covers its date, without a shuffle.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, column: str):
        self._spark = spark
        self._versions = Versions(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._column = column

    def replace(
        self, rows: DataFrame, start_date: date = date.min, end_date: date = date.max
    ) -> None:
        """Overwrite the partitions from ``start_date`` to ``end_date``, inclusive, with the rows in that range."""
        date_col = col(self._column)
        in_range_df = rows.select(*self._schema.names, date_col.alias("of")).where(
            date_col.between(*map(day_literal, (start_date, end_date)))
        )
        with self._versions.bundle(
            since=0 if (start_date, end_date) == (date.min, date.max) else None
        ) as version_dir:
            in_range_df.write.partitionBy("of").parquet(
                f"{version_dir}/{start_date}..{end_date}"
            )

    def read(self) -> DataFrame:
        partition_paths, covered_ranges = [], []
        for version in reversed(self._versions.live()):
            (range_dir,) = (
                name
                for name in files.list_folder(self._spark, version.path)
                if ".." in name
            )
            for name in files.list_folder(self._spark, f"{version.path}/{range_dir}"):
                partition_date = name.partition("=")[2]
                if partition_date and not any(
                    start <= partition_date <= end for start, end in covered_ranges
                ):
                    partition_paths.append(f"{version.path}/{range_dir}/{name}")
            covered_ranges.append(range_dir.split(".."))
        if not partition_paths:
            return empty_table(self._spark, self._schema)
        return (
            self._spark.read.schema(self._schema)
            .option("recursiveFileLookup", True)
            .parquet(*partition_paths)
        )
