"""Encode and decode WARC 1.1 records (ISO 28500). Each is a separate gzip member, so it can be read by byte range."""

import gzip
import hashlib
import uuid
from base64 import b32encode
from collections.abc import Mapping
from string import punctuation
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"


def compute_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, the conventional format in web archives."""
    return b32encode(hashlib.sha1(payload).digest()).decode()


def _head(start_line: str, headers: Mapping[str, object]) -> bytes:
    return (
        "\r\n".join(
            [start_line, *(f"{name}: {value}" for name, value in headers.items())]
        ).encode()
        + _BLANK_LINE
    )


def _make_response_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def encode(page: Mapping, digest: str, date: str) -> bytes:
    """Serialize a page (``page_id``, ``url``, ``payload``, ``record_type``, ``refers_to``) as a gzipped WARC record."""
    warc_headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _make_response_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _head("HTTP/1.1 200 OK", http_headers)
    if page["record_type"] == "revisit":
        warc_headers["WARC-Record-ID"] = f"<{uuid.uuid4().urn}>"
        warc_headers["WARC-Profile"] = REVISIT_PROFILE
        warc_headers["WARC-Refers-To"] = _make_response_id(page["refers_to"], digest)
    else:
        block += page["payload"]
    record = (
        _head("WARC/1.1", {**warc_headers, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    return gzip.compress(record, compresslevel=1, mtime=0)


def decode(gzip_member: bytes) -> tuple[dict[str, str], bytes]:
    """Return a record's WARC headers and payload. The payload is empty for revisit records."""
    raw_headers, _, body = gzip.decompress(gzip_member).partition(_BLANK_LINE)
    version, *lines = raw_headers.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("The byte range does not hold a WARC record.")
    warc_headers = dict(line.split(": ", 1) for line in lines)
    return (
        warc_headers,
        body[: int(warc_headers["Content-Length"])].partition(_BLANK_LINE)[2],
    )
