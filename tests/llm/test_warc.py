import base64
import gzip
import hashlib

import pytest

from fleetlens.llm import queries, warc, warc_records
from fleetlens.llm.warc import RecordLocation
from tests.llm.corpora import (
    documents,
    sorted_rows,
    random_text,
    with_conflicting_columns,
)

SCHEMA = "page_id BIGINT, url STRING, html STRING"
PAGES = [
    (1, "https://a.example/é x\r\nForged: 1", "<p>same</p>"),
    (2, None, "<p>same</p>"),
    (2, None, "<p>same</p>"),
    (None, "https://a.example/", "<p>same</p>"),
    (3, "https://b.example/", None),
    (4, "", ""),
    (5, "https://c.example/", "😀\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (None, "https://d.example/", random_text(0, 500_000)),
]


def test_round_trips_edge_case_pages(spark, tmp_path, as_if_huge):
    archive_dir = warc.write_archive(
        with_conflicting_columns(documents(spark, PAGES, SCHEMA)),
        f"{tmp_path}/an archive",
    )
    rows = (
        warc.read_pages(spark, archive_dir)
        .select("page_id", "url", "payload", "record_type", "refers_to")
        .collect()
    )
    original_ids = [2, None, None, 2, 4, None, None, None]
    assert sorted_rows(rows) == sorted_rows(
        (
            page_id,
            url,
            (html or "").encode(),
            "revisit" if original_id else "response",
            original_id,
        )
        for (page_id, url, html), original_id in zip(PAGES, original_ids)
    )
    assert [
        row.payload
        for row in warc.read_pages(spark, archive_dir, "page_id = 1").collect()
    ] == [b"<p>same</p>"]
    with pytest.raises(FileExistsError):
        warc.write_archive(documents(spark, PAGES, SCHEMA), archive_dir)


def test_index_covers_all_gzip_members(spark, tmp_path):
    archive_dir = warc.write_archive(
        documents(spark, PAGES, SCHEMA).coalesce(1), str(tmp_path), 1, file_bytes=700
    )
    index = warc.read_index(spark, archive_dir).orderBy("file", "offset").collect()
    file_contents = {
        path.name: path.read_bytes()
        for path in sorted((tmp_path / "records").iterdir())
    }
    members = [
        file_contents[row.file][row.offset : row.offset + row.length] for row in index
    ]
    assert len(file_contents) > 1 and b"".join(members) == b"".join(
        file_contents.values()
    )
    assert all(
        gzip.decompress(member).startswith(b"WARC/1.1\r\n") for member in members
    )
    headers = {
        row.page_id: warc_records.decode(member)[0]
        for row, member in zip(index, members)
    }
    assert (
        headers[1]["WARC-Refers-To"] == headers[2]["WARC-Record-ID"]
        and "Forged" not in headers[1]
    )
    assert headers[3]["WARC-Type"] == "response"


def test_coalesces_nearby_byte_ranges():
    a = RecordLocation("x", 0, 10)
    b = RecordLocation("x", 15, 10)
    c = RecordLocation("x", 31, 10)
    d = RecordLocation("y", 41, 10)
    assert warc.coalesce_ranges([d, c, b, a, a], max_gap=5) == [[a, b], [c], [d]]
    half_chunks = [
        RecordLocation("x", n * warc.READ_CHUNK_BYTES // 2, warc.READ_CHUNK_BYTES // 2)
        for n in range(4)
    ]
    assert warc.coalesce_ranges(half_chunks, max_gap=0) == [
        half_chunks[:2],
        half_chunks[2:],
    ]


def test_round_trips_empty_input(spark):
    assert (
        warc.read_pages(
            spark, warc.write_archive(documents(spark, [], SCHEMA))
        ).collect()
        == []
    )


def test_archived_pages_returns_payload_lengths_and_digests(
    spark, sample_fleet, sample_table
):
    payloads = {
        row.page_id: row.html.encode() for row in sample_table("pages").collect()
    }
    expected = [
        (n, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode())
        for n, p in payloads.items()
    ]
    assert sorted_rows(
        row[:3] for row in queries.archived_pages(spark, sample_fleet).collect()
    ) == sorted_rows(expected)
