"""Read WARC records from ZIP packages (WACZ) without extracting them.

The first step reads each package's directory and CDXJ indexes into a DataFrame that callers can
filter. The second distributes the remaining byte ranges across tasks, so a large package is read in
parallel and a lookup reads only the matching records.
"""

import base64
import gzip
import hashlib
import json
import posixpath
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spokeflow.llm import zip_directory
from spokeflow.llm.zip_directory import InvalidArchiveError, open_archive
from spokeflow.operators.joins import lookup_join
from spokeflow.runtime.files import HadoopFiles
from spokeflow.runtime.settings import get_shuffle_partitions

# The table that lists the completed packages in a folder written by this library.
MANIFEST = "manifest"

# Size of an input split: the byte range of a package that one task reads.
SPLIT_BYTES = 2 << 20

# Records at most this far apart are coalesced into a single read.
MAX_GAP_BYTES = 64 << 10

_BATCH_ROWS = 10_000
_BATCH_BYTES = 8 << 20
_INDEX_NAME = re.compile(r"indexes/.*\.cdxj?(\.gz)?")

_INDEX_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "timestamp": pa.string(),
        "mime": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in upper-case base32, as used in WARC files."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder's ``archive`` URIs from its manifest, falling back to its ``.wacz`` files."""
    if HadoopFiles(spark).exists(f"{folder}/{MANIFEST}"):
        return spark.read.parquet(f"{folder}/{MANIFEST}")
    listing = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.wacz").load(folder)
    )
    return listing.select(F.col("_metadata.file_path").alias("archive"))


def read_index(archives: DataFrame) -> DataFrame:
    """Return one row per indexed record: its ``archive``, its ``offset`` and ``length`` in that
    file, and its ``url``, ``timestamp`` and ``mime`` type.

    Null archive URIs are skipped and duplicates are read once. Reading fails if a package is
    corrupt. It also fails if a package has no index or has ZIP-compressed WARC members, since
    neither supports range reads.
    """

    def read_index_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        uris = (uri for batch in batches for uri in batch["archive"].to_pylist())
        entries = (entry for uri in uris for entry in _read_index_entries(uri))
        while rows := list(islice(entries, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(rows, _INDEX_SCHEMA)

    uris = _repartition_for_parallelism(
        archives.select("archive").dropna(), "archive"
    ).distinct()
    return uris.mapInArrow(read_index_partition, from_arrow_schema(_INDEX_SCHEMA))


def read_records(index: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the WARC records referenced by rows from :func:`read_index`.

    The output columns are ``archive``, ``offset``, ``record_type``, ``url``, the WARC ``headers``
    keyed by lower-case name, ``payload``, ``payload_bytes`` and ``payload_digest``.

    Revisit records have a null payload and take the original's size and digest from their headers.
    For all other records, both are computed from the payload. A truncated record raises an error.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        entries = (
            entry for batch in batches for entry in zip(*batch.to_pydict().values())
        )
        for uri, group in groupby(entries, itemgetter(0)):
            for offset, raw in _fetch_byte_ranges(
                uri, (entry[1:] for entry in group), split_bytes
            ):
                rows.append(
                    {"archive": uri, "offset": offset, **_parse_warc_record(raw)}
                )
                size += len(raw) + len(rows[-1]["payload"] or b"")
                if size >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    split_id = F.floor(F.col("offset") / split_bytes)
    return (
        _repartition_for_parallelism(
            index.select("archive", "offset", "length"), "archive", split_id
        )
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def resolve_revisit_payloads(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from a record with the same digest, if one exists."""
    revisits = records.where("payload IS NULL")
    full = records.where("payload IS NOT NULL")
    originals = full.join(
        revisits.select("payload_digest").distinct(), "payload_digest"
    )
    originals = originals.groupBy("payload_digest").agg(
        F.first("payload").alias("payload")
    )
    return full.unionByName(
        lookup_join(revisits.drop("payload"), originals, ["payload_digest"])
    )


def _repartition_for_parallelism(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition small but expensive rows with an explicit count to prevent AQE coalescing.

    The core count alone gives too few tasks for a large input or a cluster that is scaling up.
    """
    spark = df.sparkSession
    num_partitions = max(
        2 * spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return df.repartition(num_partitions, *keys)


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def _read_index_entries(uri: str) -> Iterator[dict]:
    with open_archive(uri) as file:
        members = list(zip_directory.iter_members(file))
        indexes = [member for member in members if _INDEX_NAME.fullmatch(member.name)]
        if not indexes:
            raise InvalidArchiveError(f"{uri} has no index")
        warc_ranges = {
            posixpath.basename(member.name): (
                zip_directory.read_data_offset(file, member),
                member.size,
            )
            for member in members
            if member.name.startswith("archive/")
            and member.method == zip_directory.STORED
        }
        for index in indexes:
            chunks = zip_directory.content(file, index)
            if index.name.endswith(".gz"):
                chunks = zip_directory.decompress_chunks(chunks, 16 + zlib.MAX_WBITS)
            for line in _iter_lines(chunks):
                if line.strip() and not line.startswith(b"!"):
                    yield _parse_index_entry(uri, line, warc_ranges)


def _parse_index_entry(
    uri: str, line: bytes, warc_ranges: dict[str, tuple[int, int]]
) -> dict:
    _, timestamp, fields = line.decode().split(" ", 2)
    fields = json.loads(fields)
    offset = int(fields["offset"])
    length = int(fields["length"])
    start, size = warc_ranges.get(posixpath.basename(fields["filename"]), (0, -1))
    if offset + length > size:
        raise InvalidArchiveError(
            f"{uri} has no stored bytes at {offset} of {fields['filename']}"
        )
    entry = {"archive": uri, "offset": start + offset, "length": length}
    return {
        **entry,
        "url": fields.get("url"),
        "timestamp": timestamp,
        "mime": fields.get("mime"),
    }


def _fetch_byte_ranges(
    uri: str, ranges: Iterable[tuple[int, int]], read_bytes: int
) -> Iterator[tuple[int, bytes]]:
    """Yield (offset, bytes) for ascending (offset, length) ranges, coalescing nearby reads."""

    def read(
        file: pa.NativeFile, group: list[tuple[int, int]]
    ) -> Iterator[tuple[int, bytes]]:
        start = group[0][0]
        data = file.read_at(max(map(sum, group)) - start, start)
        return (
            (pos, data[pos - start : pos - start + length]) for pos, length in group
        )

    with open_archive(uri) as file:
        group = []
        for pos, length in ranges:
            if group and (
                pos - sum(group[-1]) > MAX_GAP_BYTES or pos - group[0][0] > read_bytes
            ):
                yield from read(file, group)
                group = []
            group.append((pos, length))
        yield from read(file, group)


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its headers and body, skipping the start line."""
    head, _, body = message.partition(b"\r\n\r\n")
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")[1:]
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def _parse_warc_record(raw: bytes) -> dict:
    record = gzip.decompress(raw) if raw.startswith(b"\x1f\x8b") else raw
    headers, block = _split_headers_and_body(record)
    length = headers.get("content-length", "")
    if (
        not record.startswith(b"WARC/")
        or not length.isdecimal()
        or len(block) < int(length)
    ):
        raise InvalidArchiveError(f"no whole WARC record in {record[:40]!r}")
    http_headers, payload = {}, block[: int(length)]
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, payload = _split_headers_and_body(payload)
    if headers.get("warc-type") == "revisit":
        declared_length = http_headers.get("content-length", "")
        payload = None
        size = int(declared_length) if declared_length.isdecimal() else None
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        size = len(payload)
        digest = payload_digest(payload)
    return {
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }
