"""Tests that WARC normalisation preserves records byte for byte and allows random access to each one."""

import base64
import gzip
import hashlib
import json
import os
from pathlib import Path

import pytest

from fiberbooks.llm import warc
from tests.builders import to_multiset, make_df, to_dict

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(record_id: int, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test:{record_id}>\r\nContent-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def round_trip(pages, work_dir: Path, min_revisit_bytes=0):
    raw_archives = warc.write_archives(
        warc.plan_records(pages, min_revisit_bytes),
        f"{work_dir}/raw 100%",
        archive_bytes=900,
    )
    assert (
        warc.normalise_archives(raw_archives, f"{work_dir}/by record")
        .filter("error is not null")
        .isEmpty()
    )
    return warc.resolve_revisits(
        warc.read_records(warc.read_index(pages.sparkSession, f"{work_dir}/by record"))
    )


def test_pages_round_trip_and_duplicate_payloads_become_revisits(
    tmp_path, no_broadcast
):
    # Synthetic pages that stress the parser with embedded record boundaries, headers and line breaks.
    adversarial_html = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        (7, "http://a.example/ü x", adversarial_html),
        (-3, "http://b.example/\r\nWARC-Type: revisit", adversarial_html),
        (5, None, None),
    ]
    rows += [
        (6, "", ""),
        (8, "http://c.example/", "<p>long</p>" * 300_000),
        *((page_id, "u", "same") for page_id in range(10, 40)),
    ]
    first_ids = {html or "": page_id for page_id, _, html in sorted(rows, reverse=True)}
    expected = {}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        first_id = first_ids[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[page_id] = (
            payload,
            len(payload),
            digest,
            *(("response", None) if first_id == page_id else ("revisit", first_id)),
        )
    result = round_trip(make_df(PAGES_SCHEMA, *rows), tmp_path)
    assert (
        to_dict(
            result,
            "page_id",
            "payload",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
        )
        == expected
    )


def test_handles_small_payloads_duplicate_rows_null_ids_and_column_collisions(tmp_path):
    rows = [
        (1, "u", "ab", 0),
        (2, "u", "ab", 0),
        (3, "u", "abc", 0),
        (3, "u", "abc", 0),
        (4, "u", "abc", 0),
        (None, "u", "x", 0),
    ]
    result = round_trip(
        make_df(f"{PAGES_SCHEMA}, payload int", *rows), tmp_path, min_revisit_bytes=3
    )
    assert to_multiset(result, "page_id", "refers_to") == to_multiset(
        [(1, None), (2, None), (3, None), (3, None), (4, 3), (None, None)]
    )


def test_empty_input_returns_no_records(tmp_path):
    assert round_trip(make_df(PAGES_SCHEMA), tmp_path).collect() == []


def test_normalisation_writes_one_indexed_gzip_member_per_record_and_is_idempotent(
    spark, tmp_path
):
    records = [
        record(0, b""),
        record(1, os.urandom(3 << 20)),
        record(2, b"text\r\n\r\n"),
    ]
    (tmp_path / "in put").mkdir()
    (tmp_path / "in put/crawl.warc.gz").write_bytes(gzip.compress(b"".join(records), 1))
    outputs = []
    for _ in range(2):
        report = warc.normalise_archives(
            warc.list_archives(spark, f"{tmp_path}/in put"), f"{tmp_path}/out"
        )
        assert to_multiset(report, "records", "error") == {(3, None): 1}
        outputs.append(
            [path.read_bytes() for path in sorted((tmp_path / "out").iterdir())]
        )
    assert outputs[0] == outputs[1]
    archive, index = outputs[0]
    entries = [json.loads(line) for line in index.splitlines()]
    assert [
        gzip.decompress(archive[entry["offset"] :][: entry["length"]])
        for entry in entries
    ] == records
    assert gzip.decompress(archive) == b"".join(records)
    filtered_index = warc.read_index(spark, f"{tmp_path}/out").filter(
        "record_id = '<urn:test:2>'"
    )
    assert [row.payload for row in warc.read_records(filtered_index).collect()] == [
        b"text\r\n\r\n"
    ]


def test_recovers_leading_valid_records_from_corrupt_archives(spark, tmp_path):
    # Simulate truncated downloads, an incorrect Content-Length and a non-archive file.
    valid_record = record(0, b"sound")
    corrupt_archives = {
        "cut": gzip.compress(valid_record + record(1, os.urandom(500_000)))[:300_000],
        "cut_large": gzip.compress(valid_record + record(1, os.urandom(6 << 20)), 1)[
            : 5 << 20
        ],
        "length": gzip.compress(
            valid_record + record(1, b"12345").replace(b": 5", b": 3")
        ),
        "plain": b"not an archive",
    }
    for name, content in corrupt_archives.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(content)
    report = warc.normalise_archives(
        warc.list_archives(spark, str(tmp_path)), f"{tmp_path}/out"
    ).collect()
    assert [(row.records, bool(row.error)) for row in sorted(report)] == [
        *[(1, True)] * 3,
        (0, True),
    ]
    assert [
        gzip.decompress(path.read_bytes()) for path in sorted(tmp_path.glob("out/*.gz"))
    ] == [*[valid_record] * 3, b""]
    assert len(list(tmp_path.glob("out/*"))) == 2 * len(corrupt_archives)
    with pytest.raises(ValueError, match="warc.gz"):
        warc.build_catalogue(
            warc.list_archives(spark, str(tmp_path)), f"{tmp_path}/again"
        )


def test_catalogue_contains_metadata_for_every_page(spark, small_data, tmp_path):
    pages = spark.read.parquet(f"{small_data}/pages.parquet")
    payloads = {
        page_id: html.encode()
        for page_id, html in to_dict(pages, "page_id", "html").items()
    }
    first_ids = {
        payload: page_id for page_id, payload in sorted(payloads.items(), reverse=True)
    }
    expected = {}
    for page_id, payload in payloads.items():
        type_and_reference = (
            ("response", None)
            if first_ids[payload] == page_id
            else ("revisit", first_ids[payload])
        )
        expected[page_id] = (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_reference,
        )
    result = warc.build_catalogue(
        warc.write_archives(warc.plan_records(pages), f"{tmp_path}/raw"),
        f"{tmp_path}/out",
    )
    assert to_dict(result, *result.columns) == expected
