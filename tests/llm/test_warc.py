"""Tests for WARC archives: on-disk format, seek table, and write/read round trips."""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from datetime import datetime, timezone

import pyarrow as pa
import pytest
import zstandard

from tallyweave.llm.bundles import (
    read_frame_offsets,
    read_bundles,
    read_index,
    write_bundles,
)
from tallyweave.llm.tables import SCHEMAS
from tallyweave.llm.warc import read_warc, write_warc
from tests.llm.support import random_text, with_colliding_columns
from tests.support import LARGE_INPUT_CONF, assert_rows_equal, frame, settings

# Synthetic pages, including a header injection attempt (URL) and a record injection attempt (HTML).
PAGES = [
    (1, "http://a.test/", "<p>sämé</p>"),
    (7, "http://b.test/", "<p>sämé</p>"),
    (-3, "http://c.test/é", "<p>sämé</p>"),
    (4, None, None),
    (5, "", ""),
    (
        6,
        "http://d.test/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ),
    (8, "http://long.test/", random_text(0, 100_000)),
    (None, "http://e.test/", "<p>sämé</p>"),
    (9, "http://twice.test/", "twice"),
    (9, "http://twice.test/", "twice"),
]
REVISITS = {1: 7, -3: 7, 4: 5}


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def parse_warc_records(archive):
    """Yield each record's headers and content block, reading sequentially like any WARC tool."""
    for path in (archive / "bundles").glob("*.warc.zst"):
        decompressor = zstandard.ZstdDecompressor()
        reader = decompressor.stream_reader(path.read_bytes(), read_across_frames=True)
        stream = io.BytesIO(reader.read())
        while version := stream.readline():
            assert version == b"WARC/1.1\r\n"
            lines = iter(stream.readline, b"\r\n")
            headers = dict(line.decode()[:-2].split(": ", 1) for line in lines)
            yield headers, stream.read(int(headers["Content-Length"]))
            assert stream.read(4) == b"\r\n\r\n"


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "with space"
    pages = with_colliding_columns(
        frame(spark, PAGES, SCHEMAS["pages"]), "digest", "payload", "id"
    )
    write_warc(pages, str(path), captured_at=datetime(2021, 4, 1, tzinfo=timezone.utc))
    return path


def test_round_trip_deduplicates_payloads(spark, archive):
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        refers_to = REVISITS.get(page_id)
        record_type, stored_payload = (
            ("revisit", None) if refers_to else ("response", payload)
        )
        expected.append(
            (
                page_id,
                record_type,
                stored_payload,
                len(payload),
                digest(payload),
                refers_to,
            )
        )
    assert_rows_equal(
        read_warc(spark, str(archive)).drop("record_id", "url", "captured_at"), expected
    )


def test_bundles_decompress_to_standard_warc(archive):
    records = list(parse_warc_records(archive))
    assert len(records) == len(PAGES)
    by_id = {headers["WARC-Record-ID"]: (headers, block) for headers, block in records}
    revisit, block = by_id["<urn:pages:1>"]
    assert revisit["WARC-Refers-To"] == "<urn:pages:7>" and block.endswith(b"\r\n\r\n")
    assert revisit["WARC-Date"] == "2021-04-01T00:00:00Z"
    assert by_id["<urn:pages:7>"][1].endswith("\r\n\r\n<p>sämé</p>".encode())
    assert by_id["<urn:pages:4>"][0]["WARC-Target-URI"] == "about:blank"
    assert by_id["<urn:pages:6>"][0]["WARC-Target-URI"].endswith(
        "a%20b%0D%0AWARC-Type:%20revisit"
    )


def test_deduplicates_hot_payload_but_not_small_payloads(spark, tmp_path):
    pages = spark.range(9_000).selectExpr(
        "id AS page_id",
        "'http://a' AS url",
        "elt(int(id % 3) + 1, 'hot page', 'x', id) AS html",
    )
    with settings(spark, LARGE_INPUT_CONF):
        write_warc(pages, str(tmp_path), min_revisit_bytes=2)
        type_counts = (
            read_warc(spark, str(tmp_path)).groupBy("record_type", "refers_to").count()
        )
        assert_rows_equal(
            type_counts, [("revisit", 8_997, 2_999), ("response", None, 6_001)]
        )


def test_lookup_reads_only_the_frame_containing_the_record(spark, tmp_path):
    records = [(f"r{i}", random_text(i, 20).encode()) for i in range(200)]
    records_df = frame(spark, records, "record_id string, record binary").coalesce(1)
    write_bundles(records_df, str(tmp_path), frame_bytes=1_000, bundle_bytes=10_000)
    index = {row.record_id: row for row in read_index(spark, str(tmp_path)).collect()}
    assert len({row.bundle for row in index.values()}) == 3
    assert max(row.offset for row in index.values()) < 1_000

    entry = index["r100"]
    path = tmp_path / "bundles" / entry.bundle
    data = bytearray(path.read_bytes())
    offsets = read_frame_offsets(pa.BufferReader(bytes(data)))
    assert struct.unpack_from("<II", data, offsets[-1]) == (
        0x184D2A5E,
        len(data) - offsets[-1] - 8,
    )
    # Zero out all other frames to prove that the lookup does not need them.
    for start, end in [
        (0, offsets[entry.frame]),
        (offsets[entry.frame + 1], offsets[-1]),
    ]:
        data[start:end] = bytes(int(end - start))
    path.write_bytes(data)
    lookup_ids = frame(spark, [("r100",), ("unknown",)], "record_id string")
    assert_rows_equal(read_bundles(spark, str(tmp_path), lookup_ids), [records[100]])
    with pytest.raises(ValueError, match="seek table"):
        read_frame_offsets(pa.BufferReader(bytes(data[:-1])))


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    write_warc(frame(spark, [], SCHEMAS["pages"]), str(tmp_path))
    with pytest.raises(Exception, match="already exists"):
        write_warc(frame(spark, PAGES[:1], SCHEMAS["pages"]), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).collect() == []
    assert not list((tmp_path / "bundles").iterdir())
