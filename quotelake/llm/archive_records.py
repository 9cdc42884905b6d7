"""Web archive records: read ARC versions 1 and 2, and read and write WARC 1.1."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote

# ARC header line patterns by version. Legacy crawlers left spaces in URLs and content types, and truncated dates.
_COMMON_FIELDS = (
    rb"(?P<url>[A-Za-z][\w+.-]*:.*?) (?P<ip>[\w.:-]+) (?P<date>\d{8,17}) (?P<mime>.*?)"
)
_VERSION_2_FIELDS = rb" (?P<status>[\d-]+) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>[\d-]+) (?P<filename>\S+)"
ARC_HEADERS = {
    1: re.compile(_COMMON_FIELDS + rb" (?P<length>\d{1,15})\r?\n"),
    2: re.compile(_COMMON_FIELDS + _VERSION_2_FIELDS + rb" (?P<length>\d{1,15})\r?\n"),
}
# ARC version 2 fields with no WARC equivalent are preserved under these extension headers.
ARC_EXTRA_HEADERS = {
    "status": "ARC-Result-Code",
    "checksum": "ARC-Checksum",
    "location": "ARC-Location",
}
HTTP_HEAD = re.compile(rb"HTTP/\d.*?(?:\r?\n\r?\n|\Z)", re.DOTALL)
HTTP_TYPE = "application/http; msgtype=response"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MAX_LINE_BYTES = 2**16
READ_BYTES = 2**24


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the ``sha1:<base32>`` format used in WARC headers."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def escape_uri(url: str | bytes) -> str:
    """Percent-encode the characters in ``url`` that are not allowed in a header line."""
    return quote(url, safe="!#$%&'()*+,/:;=?@[]~")


@dataclass(frozen=True)
class ArcRecord:
    """A parsed ARC record. ``fields`` holds the header fields, and ``date`` is the timestamp in WARC format."""

    fields: dict[str, bytes]
    date: str
    content: bytes

    @property
    def uri(self) -> str:
        return escape_uri(self.fields["url"])

    @property
    def is_truncated(self) -> bool:
        return len(self.content) < int(self.fields["length"])

    @property
    def http_head(self) -> bytes:
        """The HTTP status line and headers; empty for other protocols and for responses without them."""
        match = self.fields["url"].lower().startswith(
            (b"http:", b"https:")
        ) and HTTP_HEAD.match(self.content)
        return match[0] if match else b""

    @property
    def warc_type(self) -> str:
        if self.fields["url"].startswith(b"filedesc:"):
            return "metadata"
        return "response" if self.http_head else "resource"

    def warc_id(self, file: str, record_index: int) -> str:
        """Return a deterministic record ID that is stable across conversions of the same file."""
        return record_id(f"arc:{file}#{record_index} {self.date} {self.uri}")

    def as_warc(
        self, extra_fields: Mapping[str, str], original: Mapping[str, str] | None = None
    ) -> bytes:
        """Serialize as a WARC record, or as a revisit record with no payload if the ``original`` capture is given."""
        http_head, block = self.http_head, self.content
        mime = self.fields["mime"].decode("latin-1")
        mime = (
            mime
            if re.fullmatch(r"[\w.+-]+/[ -~]+", mime)
            else "application/octet-stream"
        )
        fields = {
            "WARC-Type": self.warc_type,
            **extra_fields,
            "WARC-Date": self.date,
            "WARC-Target-URI": self.uri,
        }
        fields |= {
            "Content-Type": HTTP_TYPE if http_head else mime,
            "WARC-Payload-Digest": digest(block[len(http_head) :]),
        }
        for name, header in {"ip": "WARC-IP-Address", **ARC_EXTRA_HEADERS}.items():
            if self.fields.get(name, b"-") not in (b"-", b"0", b"0.0.0.0"):
                fields[header] = escape_uri(self.fields[name])
        if self.is_truncated:
            fields["WARC-Truncated"] = "unspecified"
        if original:
            fields |= {
                "WARC-Type": "revisit",
                "WARC-Profile": REVISIT_PROFILE,
                "WARC-Refers-To": original["record_id"],
                "WARC-Refers-To-Target-URI": original["target_uri"],
                "WARC-Refers-To-Date": original["date"],
            }
        return build_warc_record(fields, http_head if original else block)


class ArcReader:
    """Iterate over the records in an ARC stream. The version block determines the format of subsequent headers.

    Content is read by its declared length. Invalid lines where a header is expected are skipped and counted,
    so only the corrupt region is lost. If the stream ends early, its last record is truncated.
    If the version block is missing, the version is inferred from the first header.
    """

    def __init__(self, stream: BinaryIO) -> None:
        self.stream = stream
        self.version = None
        self.skipped_bytes = 0

    def __iter__(self) -> Iterator[ArcRecord]:
        while line := self.stream.readline(MAX_LINE_BYTES):
            is_version_block = line.startswith(b"filedesc:")
            candidate_versions = (
                (2, 1) if is_version_block or not self.version else (self.version,)
            )
            header = next(
                filter(
                    None,
                    (
                        ARC_HEADERS[version].fullmatch(line)
                        for version in candidate_versions
                    ),
                ),
                None,
            )
            if not header or not (date := _iso_date(header["date"].decode())):
                self.skipped_bytes += len(line) if line.strip() else 0
                continue
            content = _read(self.stream, int(header["length"]))
            if is_version_block:
                self.version = 2 if content.startswith(b"2") else 1
            elif not self.version:
                self.version = 2 if header.re is ARC_HEADERS[2] else 1
            yield ArcRecord(header.groupdict(), date, content)


def _iso_date(digits: str) -> str | None:
    try:
        return (
            f"{datetime.fromisoformat(f'{digits[:8]}T{digits[8:14]:0<6}').isoformat()}Z"
        )
    except ValueError:
        return None


def _read(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt header's length can't trigger a huge preallocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def build_warc_record(fields: Mapping[str, str], block: bytes) -> bytes:
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"".join([b"WARC/1.1\r\n", header.encode(), b"\r\n", block, b"\r\n\r\n"])


def read_warc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields (keyed by lowercase name) and content block of each record in a WARC stream."""
    while line := stream.readline(MAX_LINE_BYTES):
        if line.startswith(b"WARC/"):
            headers = iter(
                lambda: stream.readline().decode(errors="replace").strip(), ""
            )
            fields = {
                name.lower(): value.strip()
                for name, _, value in (header.partition(":") for header in headers)
            }
            yield fields, _read(stream, int(fields.get("content-length", 0)))
