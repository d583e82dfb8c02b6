"""Encode and decode WARC 1.1 (ISO 28500) `response` records, and `revisit` records for duplicate payloads."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

VERSION_LINE = b"WARC/1.1\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


class CorruptArchiveError(ValueError):
    """Raised when an archive's contents do not match its headers or manifest."""


class Capture(NamedTuple):
    """The fields that identify a record. `repeat` distinguishes exact duplicate rows."""

    page_id: int | None
    url: str | None
    digest: str
    repeat: int = 0

    @property
    def record_id(self) -> str:
        """A deterministic, name-based UUID."""
        name = (
            f"{self.page_id} {self.url is None} {self.digest} {self.repeat} {self.url}"
        )
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    @property
    def target(self) -> str:
        """The URL with spaces and control characters percent-encoded to prevent header injection."""
        return _UNSAFE_IN_HEADER.sub(
            lambda match: f"%{ord(match[0]):02X}", self.url or NO_URL
        )


class Record(NamedTuple):
    """A decoded record. The length and digest describe the full payload, even for revisit records, which omit it."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def sha1_base32(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest conventionally used in WARC, without the `sha1:` prefix."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(
    capture: Capture, payload: bytes, length: int, original: Capture | None, date: str
) -> bytes:
    """Encode a response record with its payload or, if `original` is given, a revisit with only the HTTP header."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % length
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": capture.target,
        "WARC-Page-ID": capture.page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original.page_id,
        }
    else:
        block += payload
    fields |= {
        "WARC-Payload-Digest": f"sha1:{capture.digest}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join((VERSION_LINE, header.encode(), _BLANK_LINE, block, _BLANK_LINE))


def decode_records(stream: BinaryIO) -> Iterator[Record]:
    """Decode records written by `encode_record` one at a time, verifying every length and digest."""
    while version := stream.readline():
        if version != VERSION_LINE:
            raise CorruptArchiveError(f"a record begins with {version[:20]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields.get("Content-Length", 0)))
        if (
            stream.read(4) != _BLANK_LINE
            or fields.get("WARC-Block-Digest") != f"sha1:{sha1_base32(block)}"
        ):
            raise CorruptArchiveError(
                f"record {fields.get('WARC-Record-ID')} is cut off or altered"
            )
        yield _parse_record(fields, block)


def _parse_record(fields: dict[str, str], block: bytes) -> Record:
    http_header, _, payload = block.partition(_BLANK_LINE)
    length = int(http_header.rpartition(b"Content-Length: ")[2])
    record_type = fields["WARC-Type"]
    url = fields["WARC-Target-URI"]
    digest = fields["WARC-Payload-Digest"][len("sha1:") :]
    if record_type == "response" and (len(payload), sha1_base32(payload)) != (
        length,
        digest,
    ):
        raise CorruptArchiveError(
            f"the payload of record {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    stored_payload = payload if record_type == "response" else None
    return Record(
        page_id,
        None if url == NO_URL else url,
        record_type,
        refers_to,
        length,
        digest,
        stored_payload,
    )
