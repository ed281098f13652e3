"""Serialize and parse individual WARC 1.1 (ISO 28500) records. Serialization is deterministic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

# Constants defined by the WARC specification.
_VERSION = b"WARC/1.1\r\n"
_RECORD_END = b"\r\n\r\n"
_HTTP_RESPONSE = "application/http;msgtype=response"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_DEFAULT_URL = "about:blank"
_COMPRESSION_LEVEL = 6


class CaptureKey(NamedTuple):
    """Unique key of a page record. ``repeat`` is a sequence number for otherwise identical rows."""

    url: str | None
    page_id: int | None
    sha1: bytes
    repeat: int = 0

    @property
    def record_id(self) -> str:
        return _make_record_id(
            f"{self.page_id} {self.repeat} {self.sha1.hex()} {self.url!a}"
        )

    @property
    def target(self) -> str:
        """The URL, with spaces and control characters percent-encoded so it cannot corrupt the header."""
        return re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: f"%{ord(match[0]):02X}",
            self.url or _DEFAULT_URL,
        )


def _make_record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _compute_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _build_gzip_member(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member, so readers can seek to any record."""
    fields = {
        **fields,
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return gzip.compress(
        _VERSION + header.encode() + b"\r\n" + block + _RECORD_END,
        _COMPRESSION_LEVEL,
        mtime=0,
    )


def build_info_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(f"{file_name} {date}"),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: trackledger\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    capture: CaptureKey, payload: bytes, date: str, original: CaptureKey | None
) -> bytes:
    """Build a response record, or a revisit record without the payload if ``original`` already stores it."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": _compute_digest(payload),
        "Page-ID": capture.page_id,
        "Content-Type": _HTTP_RESPONSE,
    }
    if not original:
        return _build_gzip_member(fields, http_header.encode() + payload)
    fields |= {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": date,
    }
    return _build_gzip_member(fields, http_header.encode())


def read_pages(stream: BinaryIO) -> Iterator[dict[str, object]]:
    """The responses and revisits of a compressed file, one at a time. A damaged record raises ``ValueError``."""
    with gzip.GzipFile(fileobj=stream) as reader:
        while version := reader.readline():
            fields = {}
            while line := reader.readline().removesuffix(b"\r\n"):
                name, _, value = line.decode().partition(": ")
                fields[name] = value
            block = reader.read(int(fields.get("Content-Length", 0)))
            has_valid_framing = (
                version == _VERSION and reader.read(len(_RECORD_END)) == _RECORD_END
            )
            if not has_valid_framing or fields.get(
                "WARC-Block-Digest"
            ) != _compute_digest(block):
                raise ValueError(f"damaged record {fields.get('WARC-Record-ID')}")
            if fields["WARC-Type"] != "warcinfo":
                yield _page(fields, block)


def _page(fields: Mapping[str, str], block: bytes) -> dict[str, object]:
    payload = (
        block.partition(b"\r\n\r\n")[2] if fields["WARC-Type"] == "response" else None
    )
    if payload is not None and fields["WARC-Payload-Digest"] != _compute_digest(
        payload
    ):
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    return {
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "original_record_id": fields.get("WARC-Refers-To"),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": payload,
    }
