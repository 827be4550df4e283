"""Write web pages as WARC records in ZIP packages (WACZ), deduplicating payloads.

Each task attempt writes uniquely named packages, and Spark commits the list of completed packages
as the folder's manifest. Orphaned files from a lost executor are therefore never read.
"""

import gzip
import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.archive_reader import MANIFEST, list_archives, payload_digest
from spokeflow.llm.arrays import slice_batches
from spokeflow.llm.corpus import sanitize_text
from spokeflow.llm.zip_directory import resolve_file_system
from spokeflow.operators.joins import lookup_join
from spokeflow.runtime.files import HadoopFiles

# WARC headers for a record's page id and for the id of the page that a revisit refers to.
PAGE_FIELD = "Page-ID"
ORIGINAL_PAGE_FIELD = "Refers-To-Page-ID"

# Roll over to a new package when the records or the index (sorted in memory) reach these sizes.
PACKAGE_BYTES = 1 << 30
INDEX_BYTES = 32 << 20

GZIP_LEVEL = 3

_WARC_NAME = "data.warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    package_bytes: int = PACKAGE_BYTES,
) -> DataFrame:
    """Write one record per (page_id, url, html) row and return the manifest (archive, records).
    The folder must not already contain a manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest
    id is written as a response and the others as revisits of it. Rows tied for the largest id are
    all responses, and a null id sorts lowest. Null html becomes an empty payload, and long html is
    never split across records. A null URL is written as ``about:blank``, and spaces and control
    characters in URLs are percent-encoded. Empty input produces no packages. Other columns are
    ignored.
    """
    spark = pages.sparkSession
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    payload = sanitize_text("html").cast("binary")
    rows = pages.select(
        F.col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    originals = (
        rows.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
        .drop("copies")
    )
    is_revisit = ~F.col("original.page_id").eqNullSafe(F.col("page_id"))
    rows = lookup_join(rows, originals, ["content"]).select(
        "page_id",
        "url",
        "payload",
        F.when(is_revisit, F.col("original")).alias("original"),
    )
    files = HadoopFiles(spark)
    files.make_folder(folder)
    folder_uri = files.uri(folder)

    def write_packages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_iter = (
            page
            for batch in slice_batches(batches, "payload")
            for page in batch.to_pylist()
        )
        for first_page in page_iter:
            uri = f"{folder_uri}/{uuid.uuid4().hex}.wacz"
            count = _write_package(
                uri, chain([first_page], page_iter), capture_time, package_bytes
            )
            yield pa.record_batch({"archive": [uri], "records": [count]})

    manifest = rows.mapInArrow(write_packages, "archive string, records long")
    manifest.write.parquet(f"{folder}/{MANIFEST}")
    return list_archives(spark, folder)


def _write_package(
    uri: str, pages: Iterator[dict], capture_time: datetime, package_bytes: int
) -> int:
    """Write pages until the package is full and return the number of records written."""
    file_system, path = resolve_file_system(uri)
    index_lines = []
    size = 0
    index_size = 0
    digest = hashlib.sha256()
    date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{capture_time:%Y%m%d%H%M%S}"
    with (
        file_system.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        ) as output,
        zipfile.ZipFile(output, "w", zipfile.ZIP_STORED) as package,
    ):
        with package.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as warc:
            for page in pages:
                record, entry = _build_warc_record(page, date)
                compressed = gzip.compress(record, GZIP_LEVEL, mtime=0)
                entry |= {
                    "offset": size,
                    "length": len(compressed),
                    "filename": _WARC_NAME,
                }
                line = f"{_surt_key(entry['url'])} {timestamp} {json.dumps(entry)}\n"
                index_lines.append(line.encode())
                warc.write(compressed)
                digest.update(compressed)
                size, index_size = size + len(compressed), index_size + len(
                    index_lines[-1]
                )
                if size >= package_bytes or index_size >= INDEX_BYTES:
                    break
        resources = [
            _resource_descriptor(f"archive/{_WARC_NAME}", size, digest.hexdigest())
        ]
        entry_pages = {
            "format": "json-pages-1.0",
            "id": "pages",
            "title": "Entry pages",
        }
        for name, data in (
            ("indexes/index.cdxj", b"".join(sorted(index_lines))),
            ("pages/pages.jsonl", f"{json.dumps(entry_pages)}\n".encode()),
        ):
            package.writestr(name, data, zipfile.ZIP_DEFLATED, GZIP_LEVEL)
            resources.append(
                _resource_descriptor(name, len(data), hashlib.sha256(data).hexdigest())
            )
        metadata = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(metadata))
    return len(index_lines)


def _resource_descriptor(path: str, size: int, digest: str) -> dict:
    name = path.rpartition("/")[2]
    return {"name": name, "path": path, "bytes": size, "hash": f"sha256:{digest}"}


def _escape_target_uri(url: str) -> str:
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url) or "about:blank"
    )


def _surt_key(url: str) -> str:
    """Return the URL's SURT key (host labels reversed), used to sort web archive indexes."""
    host, _, path = url.lower().split("://", 1)[-1].partition("#")[0].partition("/")
    labels = reversed(host.removeprefix("www.").split("."))
    return f"{quote(','.join(labels), safe=',:')})/{path}"


def _record_id(page: dict, digest: str, date: str) -> str:
    name = f"{page['url']} {page['page_id']} {date} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _build_warc_record(page: dict, date: str) -> tuple[bytes, dict]:
    """Return a page's serialized WARC record and the fields for its CDXJ index entry."""
    payload = page["payload"]
    original = page["original"]
    url = _escape_target_uri(page["url"])
    digest = payload_digest(payload)
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block += b"Content-Length: %d\r\n\r\n%b" % (
        len(payload),
        b"" if original else payload,
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            ORIGINAL_PAGE_FIELD: original["page_id"],
        }
    head = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    mime = "warc/revisit" if original else "text/html"
    entry = {"url": url, "mime": mime, "status": 200, "digest": f"sha1:{digest}"}
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (head.encode(), block), entry
