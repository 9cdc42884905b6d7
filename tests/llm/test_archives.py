"""Tests for ARC-to-WARC conversion and WARC reading. All archives, including the corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
import io
import zlib
from random import Random

import pytest
from pyspark.sql.functions import col, when

from quotelake.llm.archive_files import READ_CHUNK_BYTES, read_valid_gzip_members
from quotelake.llm.archive_records import ArcReader, digest, read_warc_records
from quotelake.llm.archives import COUNT_COLUMNS, convert_arcs, read_warcs
from tests.tables import collect_rows

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# This payload mimics ARC and WARC headers, so it only parses correctly if the reader uses the declared length.
BODY_WITH_RECORD_MARKERS = b"<p>\xff\n\nhttp://inner.example/ 192.0.2.9 19990101000000 text/html 5\nWARC/1.1\r\n\r\n"
LARGE_BODY = Random(1).randbytes(3_000_000)


def make_arc_record(version, url, date, content, mime="text/html"):
    v2_fields = " 200 c0ffee - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {mime}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def make_arc_records(version, *captures):
    version_block = (
        "filedesc://old.arc",
        "19960923142103",
        f"{version} 0 Made Up\nURL IP-address\n".encode(),
        "text/plain",
    )
    return [
        make_arc_record(version, *capture) for capture in (version_block, *captures)
    ]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("old crawl")
    v1_records = make_arc_records(
        1,
        (
            "http://a.example/a page",
            "19970101120000",
            HTTP_HEADERS + BODY_WITH_RECORD_MARKERS,
            "text/html; charset=x",
        ),
        ("http://a.example/large", "199701011200", HTTP_HEADERS + LARGE_BODY),
        ("dns:a.example", "19970101120001", b"192.0.2.1", "text/dns"),
        *[("http://a.example/empty", "19970101120002", HTTP_HEADERS)] * 2,
    )
    v2_records = make_arc_records(
        2,
        (
            "http://b.example/",
            "19961231235959",
            HTTP_HEADERS + BODY_WITH_RECORD_MARKERS,
        ),
    )
    records_to_truncate = make_arc_records(
        2, ("http://c.example/cut", "19980101000000", HTTP_HEADERS + LARGE_BODY)
    )
    (source_dir / "sub 1%").mkdir()
    (source_dir / "one.arc").write_bytes(
        b"".join([*v1_records[:2], b"damaged stretch\n", *v1_records[2:]])
    )
    (source_dir / "sub 1%" / "one.arc.gz").write_bytes(
        b"".join(map(gzip.compress, v2_records))
    )
    (source_dir / "cut.arc.gz").write_bytes(
        b"".join(map(gzip.compress, records_to_truncate))[:100_000]
    )
    (source_dir / "notes.txt").write_text("no archive")
    return source_dir


@pytest.fixture(scope="module")
def converted(spark, source, tmp_path_factory):
    target_dir = tmp_path_factory.mktemp("new crawl")
    return target_dir, convert_arcs(spark, str(source), str(target_dir))


def test_digest_is_base32_sha1():
    assert digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_version_block_determines_header_format():
    capture = "http://a.example/", "19970101120000", HTTP_HEADERS
    records = list(
        ArcReader(
            io.BytesIO(
                b"".join(make_arc_records(2, capture) + make_arc_records(1, capture))
            )
        )
    )
    assert [record.fields.get("checksum") for record in records] == [
        b"c0ffee",
        b"c0ffee",
        None,
        None,
    ]
    assert [record.fields["mime"] for record in records] == [
        b"text/plain",
        b"text/html",
    ] * 2


def test_conversion_report_counts_every_record(converted):
    assert sorted(collect_rows(converted[1], "file", *COUNT_COLUMNS)) == [
        ("cut.arc.gz", 1, 0, 0, 1, 1, 0),
        ("one.arc", 2, 2, 1, 1, 0, 16),
        ("sub%201%25/one.arc.gz", 1, 0, 0, 1, 0, 0),
    ]


def test_payloads_round_trip_and_duplicates_reference_earliest_capture(
    spark, converted
):
    rows = read_warcs(spark, str(converted[0])).collect()
    assert all(row.is_intact for row in rows)
    assert len({row.record_id for row in rows}) == len(rows) == 13
    records = {row.target_uri: row for row in rows}
    earliest = records["http://b.example/"]
    duplicate = records["http://a.example/a%20page"]
    assert (earliest.record_type, earliest.date, earliest.payload) == (
        "response",
        "1996-12-31T23:59:59Z",
        BODY_WITH_RECORD_MARKERS,
    )
    assert (duplicate.record_type, duplicate.refers_to, duplicate.payload) == (
        "revisit",
        earliest.record_id,
        b"",
    )
    assert (duplicate.payload_digest, duplicate.http_head) == (
        digest(BODY_WITH_RECORD_MARKERS),
        HTTP_HEADERS.decode(),
    )
    assert (
        records["http://a.example/large"].payload,
        records["dns:a.example"].payload,
    ) == (LARGE_BODY, b"192.0.2.1")


def test_each_record_is_a_gzip_member_with_required_fields(converted):
    remaining = (converted[0] / "sub 1%" / "one.arc.gz.warc.gz").read_bytes()
    record_types = []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        record_bytes = decompressor.decompress(remaining)
        remaining = decompressor.unused_data
        ((fields, _),) = read_warc_records(io.BytesIO(record_bytes))
        assert record_bytes.startswith(b"WARC/1.1\r\n") and record_bytes.endswith(
            b"\r\n\r\n"
        )
        assert fields["warc-record-id"].startswith("<urn:uuid:") and fields[
            "warc-date"
        ].endswith("Z")
        record_types.append(fields["warc-type"])
    assert record_types == ["warcinfo", "metadata", "response"]
    assert (fields["warc-ip-address"], fields["arc-checksum"]) == (
        "192.0.2.1",
        "c0ffee",
    )


def test_conversion_is_deterministic_and_does_not_overwrite(
    spark, source, converted, tmp_path
):
    convert_arcs(spark, str(source), str(tmp_path))
    assert (tmp_path / "one.arc.warc.gz").read_bytes() == (
        converted[0] / "one.arc.warc.gz"
    ).read_bytes()
    with pytest.raises(FileExistsError):
        convert_arcs(spark, str(source), str(tmp_path))


def test_precedence_selects_response_record_with_nulls_last(spark, source, tmp_path):
    convert_arcs(
        spark,
        str(source),
        str(tmp_path),
        when(col("target_uri").contains("a.example"), 1),
    )
    records_df = read_warcs(spark, str(tmp_path), with_payloads=False).filter(
        col("payload_digest") == digest(BODY_WITH_RECORD_MARKERS)
    )
    assert (
        dict(collect_rows(records_df, "record_type", "target_uri"))["revisit"]
        == "http://b.example/"
    )


def test_modified_block_fails_integrity_check(spark, converted, tmp_path):
    warc_bytes = gzip.decompress(
        (converted[0] / "sub 1%" / "one.arc.gz.warc.gz").read_bytes()
    )
    (tmp_path / "changed.warc").write_bytes(warc_bytes.replace(b"<p>", b"<q>"))
    assert collect_rows(
        read_warcs(spark, str(tmp_path)).filter("NOT is_intact"), "record_type"
    ) == [("response",)]


def flip_byte(content, offset):
    return content[:offset] + bytes([content[offset] ^ 0xFF]) + content[offset + 1 :]


def test_gzip_member_with_any_byte_flipped_is_read_correctly_or_skipped_entirely():
    before = gzip.compress(b"before")
    member = gzip.compress(BODY_WITH_RECORD_MARKERS)
    after = gzip.compress(LARGE_BODY[:70_000])
    for offset in range(len(member)):
        skipped = []
        decompressed = b"".join(
            read_valid_gzip_members(
                io.BytesIO(before + flip_byte(member, offset) + after), skipped.append
            )
        )
        assert (
            decompressed
            == b"before"
            + (b"" if skipped else BODY_WITH_RECORD_MARKERS)
            + LARGE_BODY[:70_000]
        )
        assert sum(skipped) in (0, len(member))


@pytest.mark.parametrize(
    "size",
    [1, *range(READ_CHUNK_BYTES - 3, READ_CHUNK_BYTES + 5), 5 * READ_CHUNK_BYTES],
)
def test_gzip_reader_resyncs_after_invalid_data_of_any_length(size):
    skipped = []
    compressed = (b"?" * size + gzip.compress(b"sound")) * 2 + b"?" * 9
    assert (
        b"".join(read_valid_gzip_members(io.BytesIO(compressed), skipped.append))
        == b"soundsound"
    )
    assert skipped == [size, size, 9]


def test_gzip_member_too_large_to_buffer_is_streamed_and_raises_if_corrupt():
    member = gzip.compress(LARGE_BODY)
    assert (
        b"".join(
            read_valid_gzip_members(
                io.BytesIO(member * 2), pytest.fail, held_bytes=10_000
            )
        )
        == LARGE_BODY * 2
    )
    with pytest.raises(zlib.error):
        list(
            read_valid_gzip_members(
                io.BytesIO(flip_byte(member, 50_000)), pytest.fail, held_bytes=10_000
            )
        )


def test_conversion_skips_only_corrupt_members_even_if_version_block_is_corrupt(
    spark, tmp_path
):
    captures = [
        (f"http://a.example/{name}", "19970101120000", HTTP_HEADERS + name.encode())
        for name in "abc"
    ]
    members = list(map(gzip.compress, make_arc_records(2, *captures)))
    members[0], members[2] = flip_byte(members[0], 30), flip_byte(members[2], 30)
    source_dir = tmp_path / "old"
    target_dir = tmp_path / "new"
    source_dir.mkdir()
    (source_dir / "worn.arc.gz").write_bytes(b"".join(members))
    (source_dir / "junk.arc.gz").write_bytes(b"no gzip")
    assert sorted(
        collect_rows(
            convert_arcs(spark, str(source_dir), str(target_dir)),
            "file",
            "response",
            "skipped_bytes",
        )
    ) == [
        ("junk.arc.gz", 0, 7),
        ("worn.arc.gz", 2, len(members[0]) + len(members[2])),
    ]
    _, *records = read_warc_records(
        io.BytesIO(gzip.decompress((target_dir / "worn.arc.gz.warc.gz").read_bytes()))
    )
    assert [block for _, block in records] == [HTTP_HEADERS + b"a", HTTP_HEADERS + b"c"]
    assert {fields["arc-checksum"] for fields, _ in records} == {"c0ffee"}


def test_warc_reader_reports_corrupt_member_and_reads_valid_members(
    spark, converted, tmp_path
):
    compressed = (converted[0] / "sub 1%" / "one.arc.gz.warc.gz").read_bytes()
    (tmp_path / "worn.warc.gz").write_bytes(flip_byte(compressed, 40))
    actual = collect_rows(read_warcs(spark, str(tmp_path)), "record_type", "is_intact")
    assert actual == [("metadata", True), ("response", True), (None, False)]


def test_empty_directory_returns_no_rows(spark, tmp_path):
    (tmp_path / "old").mkdir()
    assert (
        convert_arcs(spark, str(tmp_path / "old"), str(tmp_path / "new")).collect()
        == []
    )
    assert read_warcs(spark, str(tmp_path / "new")).collect() == []
