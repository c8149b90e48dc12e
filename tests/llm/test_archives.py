"""Round-trip tests for WARC archives. All pages and corrupt files are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import json

import pyarrow as pa
import pytest

from tests.comparing import to_multiset
from tests.llm.corpus import table
from tillbook.llm.archives import (
    extract_pages,
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)


def record(record_type: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nNote: two\r\n lines\r\nCONTENT-LENGTH: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


RECORDS = [
    record("warcinfo", b""),
    record("resource", record("inner", b"looks like a record")),
    record("resource", bytes(range(256)) * 10_000),
]


def round_trip(spark, base_dir, rows):
    write_archives(
        table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string()),
        f"{base_dir}/written",
    )
    target = f"{base_dir}/with space"
    assert (
        normalise_archives(spark, f"{base_dir}/written", target)
        .where("error IS NOT NULL")
        .isEmpty()
    )
    return read_records(read_index(spark, target), target)


def test_pages_round_trip_with_revisit_records_for_large_duplicate_payloads(
    spark, tmp_path
):
    large = "é" * 50
    small = "x" * 99
    warc_like = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00🙂" * 40_000
    refers_to = {
        (7, "https://example.org/7", large): 3,
        (3, "https://example.org/3", large): None,
        (None, "https://example.org/", large): 3,
        (4, "https://example.org/4", small): None,
        (5, "https://example.org/5", small): None,
        (6, "https://example.org/a b\r\nWARC-Type: x", warc_like): None,
        (8, None, None): None,
        (9, "", ""): None,
    }
    rows = [
        *refers_to,
        (3, "https://example.org/3", large),
        (7, "https://example.org/7", large),
    ]
    normalised_urls = {
        6: "https://example.org/a%20b%0D%0AWARC-Type:%20x",
        8: "about:blank",
    }

    def build_expected_row(row):
        page_id, url, html = row
        payload = (html or "").encode()
        original_id = refers_to[row]
        metadata = (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            "revisit" if original_id else "response",
        )
        return (
            *metadata,
            original_id,
            normalised_urls.get(page_id, url),
            b"" if original_id else payload,
        )

    records = round_trip(spark, tmp_path, rows)

    assert to_multiset(extract_pages(records)) == to_multiset(
        [build_expected_row(row) for row in rows]
    )
    fields = {
        row.fields.get("page-id"): row.fields
        for row in records.select("fields").collect()
    }
    assert (
        fields["7"]["warc-refers-to"]
        == fields["3"]["warc-record-id"]
        != fields["7"]["warc-record-id"]
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert round_trip(spark, tmp_path, []).collect() == []


def test_each_record_is_a_gzip_member_at_its_indexed_offset(spark, tmp_path):
    warc_bytes = b"".join(RECORDS)
    source_files = {
        "whole": gzip.compress(warc_bytes),
        "uneven": gzip.compress(warc_bytes[:50]) + gzip.compress(warc_bytes[50:]),
        "cut": gzip.compress(warc_bytes)[:-500],
        "other": b"not gzip at all",
    }
    (source := tmp_path / "source").mkdir()
    for name, data in source_files.items():
        (source / f"{name}.warc.gz").write_bytes(data)
    target = tmp_path / "target"

    manifest = {
        row.archive.split("-")[0]: row
        for row in normalise_archives(spark, str(source), str(target)).collect()
    }

    outcomes = {
        name: (row.n_records, row.error is None) for name, row in manifest.items()
    }
    assert outcomes == {
        "whole": (3, True),
        "uneven": (3, True),
        "cut": (2, False),
        "other": (0, False),
    }
    for row in manifest.values():
        data = (target / row.archive).read_bytes()
        index = [
            json.loads(line)
            for line in (target / f"{row.archive}.idx").read_text().splitlines()
        ]
        members = [data[entry["offset"] :][: entry["length"]] for entry in index]
        assert [gzip.decompress(member) for member in members] == RECORDS[
            : row.n_records
        ]
        assert b"".join(members) == data
    warcinfo_df = read_records(
        read_index(spark, str(target)).where("record_type = 'warcinfo'"), str(target)
    )
    assert [(row.fields["note"], row.payload) for row in warcinfo_df.collect()] == [
        ("two lines", b"")
    ] * 3
    with pytest.raises(FileExistsError):
        normalise_archives(spark, str(source), str(target))
