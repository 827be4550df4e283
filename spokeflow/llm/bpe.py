"""Byte-level BPE encoding and decoding. Text duplicated across documents is encoded only once.

Content-defined chunking with a rolling hash splits a duplicated passage into the same chunks
regardless of its position. Each duplicate chunk is encoded once and joined back to its documents.
Chunk boundaries can fall inside words, so the text around each boundary is re-encoded in a window
that expands until its tokens match the chunks' tokens at a word boundary on both sides.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokeflow.llm.arrays import (
    to_binary_array,
    byte_view,
    gather_slices,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    run_start_mask,
    slice_batches,
)
from spokeflow.llm.corpus import sanitize_text
from spokeflow.llm.word_encoder import ID_TYPE, get_encoder, broadcast_tokenizer
from spokeflow.operators.joins import lookup_join
from spokeflow.runtime.workspace import step_tables, stored

CHUNK_BYTES = 512

# Rolling hash window size. A window's hash decides whether a chunk starts at its first byte.
HASHED_BYTES = 32

# Approximate amount of text encoded at once. Its tokens and offsets use many times more memory.
ENCODED_BYTES = 1 << 20


def encode(
    documents: DataFrame,
    tokenizer: str,
    chunk_bytes: int = CHUNK_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, packed as little-endian uint32 values.

    The ids match the ``tokenizers`` library's output without added special tokens. A special token
    string in the text is encoded as that token. ``chunk_bytes`` is the target chunk size and does
    not affect the ids. With ``round_trip``, the same pass also decodes the ids into a ``decoded``
    column.

    Null or empty text produces no ids, and long text is never truncated. Every row is returned,
    including duplicates and rows with a null id. Empty input produces no rows. Other columns are
    ignored.
    """
    tokenizer_bc = broadcast_tokenizer(documents.sparkSession, tokenizer)
    # Join key collisions are harmless because documents look up chunks by digest.
    key = F.xxhash64("doc_id", "text").alias("key")
    texts = documents.select(
        "doc_id", key, sanitize_text().cast("binary").alias("text")
    )
    duplicate_chunks = _find_duplicate_chunks(texts, tokenizer_bc, chunk_bytes)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _get_codec(tokenizer_bc)
        for batch in _decompress_batches(batches):
            ids = codec.encode_texts(
                batch["text"], batch["chunks"].flatten(), chunk_bytes
            )
            decoded = {"decoded": codec.decode(ids)} if round_trip else {}
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **decoded})

    output_ddl = "ids binary, decoded string" if round_trip else "ids binary"
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(output_ddl)])
    return (
        _compress_texts(texts)
        .join(duplicate_chunks.hint("merge"), "key", "left")
        .mapInArrow(encode_partition, schema)
    )


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Decode (doc_id, ids) rows into ``doc_id`` and ``text``, keeping special tokens.

    Null ids decode to an empty string. As in the ``tokenizers`` library, out-of-vocabulary ids are
    skipped and invalid UTF-8 bytes become replacement characters. Other columns are ignored.
    """
    tokenizer_bc = broadcast_tokenizer(encoded.sparkSession, tokenizer)

    @F.arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            (pa.record_batch({"ids": ids}) for ids in batches), "ids"
        ):
            yield _get_codec(tokenizer_bc).decode(batch["ids"])

    return encoded.select(
        "doc_id", decode_ids(F.coalesce("ids", F.lit(b""))).alias("text")
    )


def _find_duplicate_chunks(
    texts: DataFrame, tokenizer_bc: Broadcast, chunk_bytes: int
) -> DataFrame:
    """Return the ``chunks`` (digest, ids) duplicated in the corpus, grouped by document ``key``."""

    def list_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            data, offsets = byte_view(batch["text"])
            boundaries = chunk_offsets(data, offsets, chunk_bytes)
            row_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
            columns = {
                "key": batch["key"].take(row_indices),
                "start": boundaries[:-1] - offsets[row_indices],
                "end": boundaries[1:] - offsets[row_indices],
                "digest": pa.array(_chunk_digests(data, boundaries), pa.binary()),
            }
            yield pa.record_batch(columns)

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _decompress_batches(batches):
            data, offsets = byte_view(batch["text"])
            text_starts = offsets[batch["chunks"].value_parent_indices().to_numpy()]
            digests, starts, ends = batch["chunks"].flatten().flatten()
            chunks = gather_slices(
                data, text_starts + starts.to_numpy(), text_starts + ends.to_numpy()
            )
            ids = _get_codec(tokenizer_bc).encode_chunks(*chunks)
            yield pa.record_batch({"digest": digests, "ids": ids})

    with step_tables(texts.sparkSession) as materialize_step:
        occurrences = materialize_step(
            texts.mapInArrow(
                list_chunks, "key long, start long, end long, digest binary"
            )
        )
        canonical_chunks = materialize_step(
            occurrences.groupBy("digest")
            .agg(
                F.min(F.struct("key", "start", "end")).alias("first"),
                F.count("*").alias("uses"),
            )
            .filter("uses > 1")
            .select("digest", "first.*")
        )
        chunks_to_encode = canonical_chunks.groupBy("key").agg(
            F.collect_list(F.struct("digest", "start", "end")).alias("chunks")
        )
        source_docs = _compress_texts(texts).join(chunks_to_encode.hint("merge"), "key")
        encoded = stored(
            source_docs.mapInArrow(encode_chunks, "digest binary, ids binary")
        )
        chunk_refs = lookup_join(
            occurrences, canonical_chunks.select("digest"), ["digest"], "left_semi"
        )
        chunk_refs = stored(chunk_refs.select("key", "digest").distinct())
    chunks = F.collect_list(F.struct("digest", "ids")).alias("chunks")
    return chunk_refs.join(encoded, "digest").groupBy("key").agg(chunks)


def _compress_texts(texts: DataFrame) -> DataFrame:
    """Compress each text with zstd, which shuffles far less data than the default codec alone."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor()
        for batch in slice_batches(batches, "text"):
            yield _replace_text_column(
                batch, list(map(compressor.compress, batch["text"].to_pylist()))
            )

    return texts.mapInArrow(compress, texts.schema.toNullable())


def _decompress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decompress the output of :func:`_compress_texts` in slices to bound memory use."""
    decompressor = zstandard.ZstdDecompressor()
    for batch in slice_batches(batches, "text"):
        frames = batch["text"].to_pylist()
        offsets = lengths_to_offsets(
            np.array([zstandard.frame_content_size(frame) for frame in frames])
        )
        slice_starts = np.flatnonzero(
            run_start_mask(offsets[:-1] // ENCODED_BYTES)
        ).tolist()
        for start, end in pairwise([*slice_starts, len(batch)]):
            texts = list(map(decompressor.decompress, frames[start:end]))
            yield _replace_text_column(batch.slice(start, end - start), texts)


def _replace_text_column(batch: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch:
    column_index = batch.schema.get_field_index("text")
    return batch.set_column(column_index, "text", pa.array(texts, pa.binary()))


def chunk_offsets(
    data: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Return the start offset of each content-defined chunk, followed by the final end offset.

    A chunk starts at a UTF-8 character boundary where the rolling hash is at or below a threshold,
    unless the previous candidate position is too close.
    """
    threshold = np.uint64(((1 << 64) - 1) // chunk_bytes)
    blocks = rolling_hashes(data, HASHED_BYTES)
    candidates = np.concatenate(
        [
            [0],
            *(start + np.flatnonzero(hashes <= threshold) for start, hashes in blocks),
        ]
    )
    text_ends = offsets.take(np.searchsorted(offsets, candidates, "right"), mode="clip")
    candidates = candidates[candidates + HASHED_BYTES <= text_ends]
    candidates = candidates[
        np.diff(candidates, prepend=-chunk_bytes) > chunk_bytes // 8
    ]
    return np.union1d(candidates[data[candidates] & 0xC0 != 0x80], offsets)


def _chunk_digests(data: np.ndarray, boundaries: np.ndarray) -> list[bytes]:
    view = memoryview(data)
    return [
        sha256(view[start:end]).digest()[:16]
        for start, end in pairwise(boundaries.tolist())
    ]


def _unicode_to_byte_map() -> dict[int, int]:
    """Map a byte-level vocabulary's placeholder code points (U+0100 and up) back to bytes.

    Printable bytes other than space represent themselves and need no entry.
    """
    escaped_bytes = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    return dict(enumerate(escaped_bytes, start=0x100))


def _get_codec(tokenizer_bc: Broadcast) -> "_Codec":
    if "codec" not in tokenizer_bc.value:
        tokenizer_bc.value["codec"] = _Codec(tokenizer_bc)
    return tokenizer_bc.value["codec"]


class _Codec:
    """Per-worker encoder and decoder, with a lookup table from token id to bytes."""

    def __init__(self, tokenizer_bc: Broadcast):
        self._encoder = get_encoder(tokenizer_bc)
        tokenizer = self._encoder.tokenizer
        unicode_to_byte = _unicode_to_byte_map()
        if (
            tokenizer.normalizer is not None
            or type(tokenizer.decoder).__name__ != "ByteLevel"
        ):
            raise ValueError(
                "chunk reuse needs a byte-level tokenizer without a normalizer"
            )
        vocabulary = tokenizer.get_vocab()
        added_tokens = tokenizer.get_added_tokens_decoder()
        # All out-of-range ids map to an extra empty entry at the end.
        token_bytes = [b""] * (max(vocabulary.values()) + 2)
        for token, token_id in vocabulary.items():
            if token_id in added_tokens:
                token_bytes[token_id] = token.encode()
            else:
                token_bytes[token_id] = token.translate(unicode_to_byte).encode(
                    "latin-1"
                )
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self._lengths = np.array([len(value) for value in token_bytes])
        self._narrow = np.min_scalar_type(len(token_bytes))

    def decode(self, encoded: pa.Array) -> pa.Array:
        raw, offsets = byte_view(encoded)
        ids = np.minimum(raw.view(ID_TYPE), len(self._spellings) - 1)
        data, token_offsets = byte_view(self._spellings.take(ids))
        texts = to_binary_array(
            data, token_offsets[offsets // ID_TYPE.itemsize]
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def encode_chunks(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Encode each chunk independently, using the smallest dtype that fits the vocabulary."""
        ids, id_offsets = self._encoder.encode(data, offsets)
        return to_binary_array(ids.astype(self._narrow), id_offsets)

    def encode_texts(
        self, texts: pa.Array, cached_chunks: pa.StructArray, chunk_bytes: int
    ) -> pa.Array:
        """Return each text's token ids, encoding only uncached chunks and boundary windows."""
        data, offsets = byte_view(texts)
        boundaries = chunk_offsets(data, offsets, chunk_bytes)
        digests, cached_ids = cached_chunks.flatten()
        index_by_digest = {
            digest: index for index, digest in enumerate(digests.to_pylist())
        }
        indices = np.array(
            [
                index_by_digest.get(digest, -1)
                for digest in _chunk_digests(data, boundaries)
            ],
            np.int64,
        )
        is_uncached = indices < 0
        new_ids = self.encode_chunks(
            *byte_view(to_binary_array(data, boundaries).filter(is_uncached))
        )
        indices[is_uncached] = len(cached_ids) + np.arange(len(new_ids))
        chunk_ids = pa.concat_arrays([cached_ids.cast(pa.binary()), new_ids]).take(
            indices
        )
        ids = self._repaired(
            byte_view(chunk_ids)[0].view(self._narrow), data, offsets, boundaries
        )
        id_offsets = np.searchsorted(lengths_to_offsets(self._lengths[ids]), offsets)
        return to_binary_array(ids.astype(ID_TYPE), id_offsets)

    def _repaired(
        self,
        ids: np.ndarray,
        data: np.ndarray,
        offsets: np.ndarray,
        boundaries: np.ndarray,
    ) -> np.ndarray:
        """Re-encode the text around chunk boundaries and return the corrected token ids.

        Each window starts as a word split by a chunk boundary. It expands by one word on each side
        where its outermost token differs from the chunk's token at the same offset.
        """
        word_offsets = self._encoder.word_offsets(data, offsets)
        token_offsets = lengths_to_offsets(self._lengths[ids])
        is_text_boundary = np.zeros(len(word_offsets), bool)
        needs_reencode = np.zeros(len(word_offsets) - 1, bool)
        is_text_boundary[np.searchsorted(word_offsets, offsets)] = True
        boundary_words = np.searchsorted(word_offsets, boundaries, "right") - 1
        needs_reencode[boundary_words[word_offsets[boundary_words] != boundaries]] = (
            True
        )
        while True:
            edges = np.flatnonzero(np.diff(needs_reencode, prepend=False, append=False))
            window_starts = edges[::2]
            window_ends = edges[1::2]
            word_indices = np.flatnonzero(needs_reencode)
            new_ids, id_offsets = self._encoder.encode(
                *gather_slices(
                    data, word_offsets[word_indices], word_offsets[word_indices + 1]
                )
            )
            id_offsets = id_offsets[lengths_to_offsets(window_ends - window_starts)]
            token_starts = (
                np.searchsorted(token_offsets, word_offsets[window_starts], "right") - 1
            )
            token_ends = np.searchsorted(token_offsets, word_offsets[window_ends])
            first_ids = new_ids[id_offsets[:-1]]
            last_ids = new_ids[id_offsets[1:] - 1]
            left_matches = (
                token_offsets[token_starts] == word_offsets[window_starts]
            ) & (ids[token_starts] == first_ids)
            right_matches = (token_offsets[token_ends] == word_offsets[window_ends]) & (
                ids[token_ends - 1] == last_ids
            )
            words_to_add = np.append(
                window_starts[~(left_matches | is_text_boundary[window_starts])] - 1,
                window_ends[~(right_matches | is_text_boundary[window_ends])],
            )
            if not len(words_to_add):
                break
            needs_reencode[words_to_add] = True
        insert_at = np.repeat(
            token_starts - lengths_to_offsets(token_ends - token_starts)[:-1],
            np.diff(id_offsets),
        )
        return np.insert(
            np.delete(ids, concat_ranges(token_starts, token_ends)), insert_at, new_ids
        )
