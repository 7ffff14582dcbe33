"""Archive web pages as indexed WARC files, and use the index to read back any subset.

An archive is a directory with the WARC files in ``records`` and a Parquet ``index`` of each record's file, offset,
length, URL and payload digest. Readers filter the index first and fetch only the byte ranges they need.
"""

from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    make_valid_utf8,
    sha1,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fleetlens.llm import warc_records
from fleetlens.llm.batches import SLICE_BYTES, split_by_size
from fleetlens.llm.corpus import get_shuffle_partitions
from fleetlens.llm.storage import (
    create_file,
    file_name,
    prepare_output_dir,
    open_random_access_file,
)
from fleetlens.operators.joins import balanced_join, lookup_join
from fleetlens.sources.files import get_qualified_uri

# Approximate size of the file chunk whose selected records a task reads together, and of the payload it buffers.
READ_CHUNK_BYTES = 8 << 20

_INDEX_BATCH_ROWS = 10_000
_PAGE_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload_digest": pa.string(),
}
_LOCATION_FIELDS = {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
_INDEX_SCHEMA = pa.schema(
    {**_PAGE_FIELDS, "payload_bytes": pa.int64(), **_LOCATION_FIELDS}
)
_READ_SCHEMA = pa.schema({**_PAGE_FIELDS, "payload": pa.binary()})


class RecordLocation(NamedTuple):
    file: str
    offset: int
    length: int


def _with_record_types(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Mark pages as responses or revisits. Only digests are shuffled to find duplicates, which are then joined back."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    hashed_pages = pages.select(
        col("page_id").cast("long").alias("page_id"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        unhex(sha1(payload)).alias("sha1"),
    )
    duplicate_digests = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .where("copies > 1 AND original IS NOT NULL")
    )
    is_revisit = expr("original IS NOT NULL AND page_id IS DISTINCT FROM original")
    return lookup_join(
        hashed_pages,
        duplicate_digests.drop("copies"),
        ["sha1"],
        "left",
        spread_by="page_id",
    ).select(
        "page_id",
        "url",
        "payload",
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        when(is_revisit, col("original")).alias("refers_to"),
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], uri: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for start, stop in split_by_size(
            pc.binary_length(batch["payload"]).to_numpy(), SLICE_BYTES
        )
        for page in batch[start:stop].to_pylist()
    )
    for file_index, first_page in enumerate(pages):
        name = file_name(file_index, "warc.gz")
        entries = []
        offset = 0
        with create_file(uri, name) as file:
            for page in chain([first_page], pages):
                digest = warc_records.compute_digest(page["payload"])
                length = file.write(warc_records.encode(page, digest, date))
                page |= {
                    "payload_digest": digest,
                    "payload_bytes": len(page.pop("payload")),
                }
                entries.append(page | RecordLocation(name, offset, length)._asdict())
                offset += length
                if offset >= file_bytes:
                    break
                if len(entries) == _INDEX_BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)
                    entries = []
        yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)


def write_archive(
    pages: DataFrame,
    output_dir: str | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> str:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return the archive directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is stored as a
    ``response`` and the others as ``revisit`` records that refer to it. Rows tied for that id are all responses, and
    null ids rank lowest. Null HTML becomes an empty payload. A null URL is written as ``about:blank``, but the index
    keeps every original URL. Other columns are ignored, and empty input produces an archive with an empty index.
    """
    spark = pages.sparkSession
    folder = prepare_output_dir(spark, output_dir)
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    write_partition = partial(
        _write_files,
        uri=get_qualified_uri(spark, f"{folder}/records"),
        date=date,
        file_bytes=file_bytes,
    )
    index = _with_record_types(pages, min_revisit_bytes).mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    )
    index.write.parquet(f"{folder}/index")
    return folder


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def coalesce_ranges(
    locations: Iterable[RecordLocation], max_gap: int
) -> list[list[RecordLocation]]:
    """Deduplicate, sort and group locations into range reads. Reading through a small gap is cheaper than seeking."""
    groups = []
    for location in sorted(set(locations)):
        previous = groups[-1][-1] if groups else None
        if (
            previous
            and previous.file == location.file
            and location.offset - previous.offset - previous.length <= max_gap
        ):
            groups[-1].append(location)
        else:
            groups.append([location])
    return [
        list(chunk)
        for group in groups
        for _, chunk in groupby(
            group, lambda location: location.offset // READ_CHUNK_BYTES
        )
    ]


def _fetch_records(
    uri: str, locations: Iterable[RecordLocation], max_gap: int
) -> dict[RecordLocation, tuple[dict[str, str], bytes]]:
    records = {}
    for name, groups in groupby(
        coalesce_ranges(locations, max_gap), lambda group: group[0].file
    ):
        with open_random_access_file(uri, name) as file:
            for group in groups:
                start = group[0].offset
                data = memoryview(
                    file.read_at(group[-1].offset + group[-1].length - start, start)
                )
                for location in group:
                    records[location] = warc_records.decode(
                        data[location.offset - start :][: location.length]
                    )
    return records


def _read_records(
    batches: Iterator[pa.RecordBatch], uri: str, max_gap: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in split_by_size(
            batch["payload_bytes"].to_numpy(), READ_CHUNK_BYTES
        ):
            pages = batch[start:stop].to_pylist()
            locations = [
                (
                    RecordLocation(**page["place"]),
                    RecordLocation(**page["payload_place"]),
                )
                for page in pages
            ]
            records = _fetch_records(uri, chain.from_iterable(locations), max_gap)
            for page, (location, payload_location) in zip(pages, locations):
                headers = records[location][0]
                payload = records[payload_location][1]
                digest = warc_records.compute_digest(payload)
                if (
                    digest != page["payload_digest"]
                    or headers["WARC-Payload-Digest"] != f"sha1:{digest}"
                ):
                    raise ValueError(
                        f"The record at {location} does not match its digest."
                    )
                page |= {"record_type": headers["WARC-Type"], "payload": payload}
            yield pa.RecordBatch.from_pylist(pages, _READ_SCHEMA)


def read_pages(
    spark: SparkSession,
    folder: str,
    where: Column | str = "true",
    max_gap: int = 64 << 10,
) -> DataFrame:
    """Read the pages whose index rows match ``where``, verifying each full ``payload`` against its digest.

    A revisit gets its payload from its response record, even if that record is filtered out. Records up to ``max_gap``
    bytes apart are fetched in a single read. Rows are partitioned by file chunk, so many revisits of one page do not
    cause skew.
    """
    index = (
        read_index(spark, folder)
        .withColumn("place", struct(*RecordLocation._fields))
        .drop(*RecordLocation._fields)
    )
    is_response = col("record_type") == "response"
    payload_locations = (
        index.where(is_response)
        .groupBy("payload_digest")
        .agg(F.min("place").alias("payload_place"))
    )
    selected = index.where(where)
    return (
        balanced_join(
            selected.where(~is_response), payload_locations, ["payload_digest"]
        )
        .unionByName(
            selected.where(is_response).withColumn("payload_place", col("place"))
        )
        .repartition(
            get_shuffle_partitions(spark),
            "place.file",
            expr(f"place.offset DIV {READ_CHUNK_BYTES}"),
        )
        .sortWithinPartitions("place")
        .mapInArrow(
            partial(
                _read_records,
                uri=get_qualified_uri(spark, f"{folder}/records"),
                max_gap=max_gap,
            ),
            from_arrow_schema(_READ_SCHEMA),
        )
    )
