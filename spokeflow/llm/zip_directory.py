"""Locate the members of a ZIP or ZIP64 archive with range reads, on any Arrow file system."""

import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem

STORED, DEFLATED = 0, 8

# Signature and struct layout of each ZIP record type. Unused fields are skipped.
_EOCD = b"PK\x05\x06", "<12xIIH"
_ZIP64_LOCATOR = b"PK\x06\x07", "<8xQ4x"
_ZIP64_EOCD = b"PK\x06\x06", "<40xQQ"
_DIRECTORY_ENTRY = b"PK\x01\x02", "<8xHH8xIIHHH8xI"
_LOCAL_HEADER = b"PK\x03\x04", "<26xHH"

_ZIP64_EXTRA_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11
_MAX_COMMENT_BYTES = 0xFFFF

_READ_BYTES = 1 << 20


class InvalidArchiveError(ValueError):
    """Raised when an archive is truncated, corrupt or unsupported by the range reader."""


@dataclass(frozen=True)
class ZipMember:
    """A file in an archive. ``size`` is its compressed size in bytes."""

    name: str
    method: int
    size: int
    header_offset: int


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-style URI."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def open_archive(uri: str) -> pa.NativeFile:
    """Open an archive for range reads."""
    fs, path = resolve_file_system(uri)
    return fs.open_input_file(path)


def _record_size(record: tuple[bytes, str]) -> int:
    return struct.calcsize(record[1])


def _unpack_record(record: tuple[bytes, str], data: bytes, offset: int = 0) -> tuple:
    signature, layout = record
    if not data.startswith(signature, offset) or offset + _record_size(record) > len(
        data
    ):
        raise InvalidArchiveError(f"no whole record {signature!r} where one should be")
    return struct.unpack_from(layout, data, offset)


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory."""
    tail_size = min(
        file.size(),
        _record_size(_ZIP64_LOCATOR) + _record_size(_EOCD) + _MAX_COMMENT_BYTES,
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    pos = tail_size - _record_size(_EOCD) + 1
    # The archive comment may also contain the signature. The real EOCD's comment ends at EOF.
    while pos > 0 and (pos := tail.rfind(_EOCD[0], 0, pos + len(_EOCD[0]) - 1)) >= 0:
        size, offset, comment_size = _unpack_record(_EOCD, tail, pos)
        if pos + _record_size(_EOCD) + comment_size == tail_size:
            locator_pos = pos - _record_size(_ZIP64_LOCATOR)
            if locator_pos < 0 or not tail.startswith(_ZIP64_LOCATOR[0], locator_pos):
                return size, offset
            (zip64_eocd_offset,) = _unpack_record(_ZIP64_LOCATOR, tail, locator_pos)
            return _unpack_record(
                _ZIP64_EOCD, file.read_at(_record_size(_ZIP64_EOCD), zip64_eocd_offset)
            )
    raise InvalidArchiveError("no end of a central directory")


def _parse_zip64_extra(extra: bytes) -> Iterator[int]:
    while len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA_ID:
            yield from struct.unpack_from(f"<{size // 8}Q", extra, 4)
        extra = extra[4 + size :]
    raise InvalidArchiveError("a ZIP64 value is missing")


def iter_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the members listed in the central directory."""
    directory = file.read_at(*_locate_central_directory(file))
    pos = 0
    while pos < len(directory):
        entry = _unpack_record(_DIRECTORY_ENTRY, directory, pos)
        (
            flags,
            method,
            size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            offset,
        ) = entry
        pos += _record_size(_DIRECTORY_ENTRY)
        name = directory[pos : pos + name_size].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise InvalidArchiveError(f"{name} is encrypted")
        values64 = _parse_zip64_extra(
            directory[pos + name_size : pos + name_size + extra_size]
        )
        values32 = (uncompressed_size, size, offset)
        _, size, offset = [
            next(values64) if value == _ZIP64_SENTINEL else value for value in values32
        ]
        yield ZipMember(name, method, size, offset)
        pos += name_size + extra_size + comment_size


def read_data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return a member's data offset. Its local header and directory entry may differ in length."""
    header = file.read_at(_record_size(_LOCAL_HEADER), member.header_offset)
    return (
        member.header_offset + len(header) + sum(_unpack_record(_LOCAL_HEADER, header))
    )


def content(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Stream the uncompressed content of a stored or deflated member in chunks of bounded size."""
    if member.method not in (STORED, DEFLATED):
        raise InvalidArchiveError(
            f"{member.name} is packed by the unknown method {member.method}"
        )
    start = read_data_offset(file, member)
    offsets = range(0, member.size, _READ_BYTES)
    chunks = (
        file.read_at(min(_READ_BYTES, member.size - pos), start + pos)
        for pos in offsets
    )
    return (
        chunks
        if member.method == STORED
        else decompress_chunks(chunks, -zlib.MAX_WBITS)
    )


def decompress_chunks(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress concatenated deflate or gzip streams, yielding chunks of bounded size."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk, _READ_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    yield decompressor.flush()
    if not decompressor.eof:
        raise InvalidArchiveError("a compressed stream is cut short")
