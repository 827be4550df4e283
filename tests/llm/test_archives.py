"""Round-trip tests for web archives. All pages and corrupt inputs are synthetic."""

import gzip
import hashlib
import json
import zipfile

import pyarrow as pa
import pytest

from spokeflow.llm import archive_reader, zip_directory
from spokeflow.llm.archive_reader import list_archives, read_index, read_records
from spokeflow.llm.archive_writer import write_archives
from tests.llm.corpus import random_text, same_rows, table

SCHEMA = "page_id long, url string, html string"
PAGES = [
    (1, "http://a.example/1", "same é"),
    (3, "http://a.example/3", "same é"),
    (3, "http://a.example/3", "same é"),
    (None, "http://a.example/none", "same é"),
    (4, None, None),
    (5, "http://a.example/x y\r\nWARC-Type: revisit", ""),
    (6, "http://é.example/\u2028", "\r\n\r\nWARC/1.1\r\n\r\nPK\x05\x06"),
    (None, "", "alone"),
    (7, "http://a.example/long", random_text(1, 100_000)),
]


def collect_page_records(records) -> list[tuple]:
    return [
        (headers.get("page-id"), record_type, headers.get("refers-to-page-id"), size)
        for headers, record_type, size in records[
            "headers", "record_type", "payload_bytes"
        ].collect()
    ]


@pytest.mark.parametrize("package_bytes", [1, 1 << 30])
def test_round_trip_preserves_edge_case_pages(spark, tmp_path, package_bytes):
    output_dir = tmp_path / "with space"
    archives = write_archives(
        table(spark, PAGES, SCHEMA), str(output_dir), package_bytes=package_bytes
    )
    for path in output_dir.glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                digest = hashlib.sha256(package.read(resource["path"])).hexdigest()
                assert resource["hash"] == f"sha256:{digest}"
    assert (archives.count() == len(PAGES)) == (package_bytes == 1)

    (output_dir / "left-by-a-lost-task.wacz").write_bytes(b"PK")
    index = read_index(list_archives(spark, str(output_dir)))
    records = read_records(index, split_bytes=500).checkpoint()
    responses = PAGES[1:3] + PAGES[5:]
    expected = [
        *(
            ("1", "revisit", "3", 7),
            (None, "revisit", "3", 7),
            ("4", "revisit", "5", 0),
        ),
        *(
            (page_id and str(page_id), "response", None, len(html.encode()))
            for page_id, _, html in responses
        ),
    ]
    assert same_rows(collect_page_records(records), expected)
    resolved = archive_reader.resolve_revisit_payloads(records).collect()
    assert sorted(row.payload.decode() for row in resolved) == sorted(
        html or "" for *_, html in PAGES
    )
    assert all(
        row.payload_digest == archive_reader.payload_digest(row.payload)
        for row in resolved
    )
    known_ids = {None, *(row.headers["warc-record-id"] for row in resolved)}
    assert all(row.headers.get("warc-refers-to") in known_ids for row in resolved)
    urls = {row.url for row in resolved}
    assert {"about:blank", "http://a.example/x%20y%0D%0AWARC-Type:%20revisit"} < urls


def test_small_payloads_are_not_deduplicated(spark, folder):
    archives = write_archives(
        table(spark, PAGES[:6], SCHEMA), folder, min_revisit_bytes=7
    )
    revisits = read_records(read_index(archives).filter("mime = 'warc/revisit'"))
    assert same_rows(
        collect_page_records(revisits),
        [("1", "revisit", "3", 7), (None, "revisit", "3", 7)],
    )


def test_empty_input_produces_no_records(spark, folder):
    archives = write_archives(table(spark, [], SCHEMA), folder)
    assert read_records(read_index(archives)).collect() == []


def test_reads_third_party_zip64_package_by_byte_range(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    record = (
        b"WARC/1.0\r\nwarc-type:\r\n resource\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    )
    warcs = {"plain.warc": record, "packed.warc.gz": gzip.compress(record)}
    with zipfile.ZipFile(tmp_path / "a b.wacz", "w") as package:
        package.comment, index_lines = b"PK\x05\x06" + b"-" * 30, [b"!meta 0 {}\n"]
        for name, data in warcs.items():
            package.writestr(f"archive/{name}", b"never read" + data)
            entry = {
                "url": name,
                "filename": name,
                "offset": "10",
                "length": str(len(data)),
            }
            index_lines.append(f"key 20250101000000 {json.dumps(entry)}\n".encode())
        package.writestr(
            "indexes/index.cdx.gz", b"".join(map(gzip.compress, index_lines))
        )
    assert b"PK\x06\x06" in (tmp_path / "a b.wacz").read_bytes()
    records = read_records(read_index(list_archives(spark, str(tmp_path))))
    assert (
        records.select("record_type", "payload").collect()
        == [("resource", b"hello")] * 2
    )


def test_streams_zip_members_and_rejects_corrupt_archives(tmp_path):
    text = random_text(1, 500).encode() * 1000
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as package:
        package.writestr("é.txt", text, zipfile.ZIP_DEFLATED)
        package.writestr("stored.txt", text)
    with zip_directory.open_archive((tmp_path / "a.zip").as_uri()) as file:
        members = zip_directory.iter_members(file)
        contents = {
            member.name: b"".join(zip_directory.content(file, member))
            for member in members
        }
    assert contents == {"é.txt": text, "stored.txt": text}
    data = (tmp_path / "a.zip").read_bytes()
    for corrupt_data in (b"", data[:-1], data[:100], data[1:]):
        with pytest.raises(zip_directory.InvalidArchiveError):
            list(zip_directory.iter_members(pa.BufferReader(corrupt_data)))
