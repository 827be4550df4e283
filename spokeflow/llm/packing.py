"""Order-preserving packing of documents into training sequences using dynamic programming.

Documents are concatenated in id order. A sequence may end at a document or sentence boundary, and
cuts are chosen to minimize padding plus truncation penalties. The input is split into segments of a
few megabytes, each solved exactly and independently. Segmentation depends only on the data, so the
output is deterministic across runs and clusters.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokeflow.llm.arrays import (
    to_binary_array,
    byte_view,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    slice_batches,
)
from spokeflow.llm.corpus import sanitize_text
from spokeflow.llm.word_encoder import ID_TYPE, get_encoder, broadcast_tokenizer
from spokeflow.operators.hot_keys import SLICE, slice_hot_keys

SEGMENT_BYTES = 8 << 20

# Matches tokens ending in a period, question mark, exclamation mark or byte-level line feed.
_SENTENCE_END = re.compile(r"""[.!?Ċ]["')\]]*(</w>)?$""")

_PIECES_SCHEMA = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and penalties for splitting a document, measured in padding tokens.

    Sentences longer than ``long_sentence`` tokens may also be split at any token boundary.
    """

    length: int = 2048
    sentence_penalty: int = 16
    inner_penalty: int = 64
    long_sentence: int = 128


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
    stretch_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece.

    Each document is tokenized and terminated with ``eos_id``. A piece has a ``doc_id``, a ``start``
    and ``length`` within the document's ``doc_tokens`` tokens, its token ``ids`` as little-endian
    uint32, and a ``sequence_id`` and ``offset`` within that sequence. Sequence ids increase in
    document order but are not consecutive.

    Null or empty text produces only the EOS token, and long text spans as many sequences as needed.
    Null ids sort first, equal ids are ordered by text hash, and rows are not deduplicated. Ties
    between equal-cost cuts resolve to the later one. Empty input returns no rows. Other columns
    are ignored.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer)
    texts = documents.select("doc_id", sanitize_text().alias("text"))

    def pack_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = 0
        for (slice_id, _), chunks in groupby(
            _iter_segments(batches, stretch_bytes), itemgetter(0)
        ):
            doc_ids, token_ids, offsets = _tokenize_documents(
                [chunk for _, chunk in chunks], tokenizer_broadcast, eos_id
            )
            ends_sentence = _sentence_end_mask(tokenizer_broadcast).take(
                token_ids, mode="clip"
            )
            cuts = find_optimal_cuts(
                *_find_candidate_boundaries(ends_sentence, offsets, config),
                config.length
            )
            next_sequence_id = max(next_sequence_id, slice_id << 32)
            yield _build_piece_batch(
                doc_ids, token_ids, offsets, cuts, next_sequence_id
            )
            next_sequence_id += len(cuts) - 1

    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(_PIECES_SCHEMA)])
    return _partition_by_id_range(texts, stretch_bytes // 2).mapInArrow(
        pack_slices, schema
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, length: int = PackingConfig.length
) -> DataFrame:
    """Combine pieces into one row per sequence: ``sequence_id``, padded ``ids`` and ``piece_lengths``.

    Each sequence is padded to ``length`` unless its token count is already a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("parts")
    num_tokens = F.col("used")
    pad_length = (
        F.when(F.bit_count(num_tokens) == 1, 0)
        .otherwise(length - num_tokens)
        .cast("int")
    )
    padding = F.array_repeat(F.lit(np.array(pad_id, ID_TYPE).tobytes()), pad_length)
    token_ids = F.unhex(
        F.array_join(
            F.transform(F.concat("parts.ids", padding), lambda x: F.hex(x)), ""
        )
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("used")
    )
    lengths = F.col("parts.length").alias("piece_lengths")
    return sequences.select("sequence_id", token_ids.alias("ids"), lengths)


def find_optimal_cuts(
    boundaries: np.ndarray, penalties: np.ndarray, length: int
) -> np.ndarray:
    """Select the minimum-cost cuts from ascending ``boundaries``, always including the first and last.

    Ending a sequence at j costs ``cost[i] + length - (j - i) + penalty[j]``, where i is a previous
    cut at most ``length`` tokens back. The best predecessor is therefore the last i that minimizes
    ``cost[i] + i``. The DP table stores that sum because j cancels out of its recurrence. The sum
    grows with every sequence, so the best i remains optimal for all boundaries within its range,
    and they are updated in one step.
    """
    costs, predecessors = np.zeros((2, len(boundaries)), np.int64)
    num_solved = 1
    while num_solved < len(boundaries):
        start = boundaries.searchsorted(boundaries[num_solved] - length)
        best = num_solved - 1 - costs[start:num_solved][::-1].argmin()
        end = boundaries.searchsorted(boundaries[best] + length, "right")
        costs[num_solved:end] = costs[best] + length + penalties[num_solved:end]
        predecessors[num_solved:end], num_solved = best, end
    cut_indices = [len(boundaries) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return boundaries[cut_indices[::-1]]


def _partition_by_id_range(texts: DataFrame, slice_bytes: int) -> DataFrame:
    """Range-partition texts by id into numbered slices and sort within each, using one shuffle."""
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    sort_cols = ["doc_id", "text_hash"]
    mean_bytes = texts.agg(F.avg(F.octet_length("text"))).first()[0] or 0
    rows_per_slice = max(1, int(slice_bytes / (mean_bytes + 1)))
    slices = slice_hot_keys(
        texts, [], sort_cols, min_rows=rows_per_slice, max_rows=rows_per_slice
    )
    if slices is None:
        partitioned = texts.repartition(1).withColumn(SLICE, F.lit(0))
    else:
        partitioned = slices.rows.repartitionById(slices.count, SLICE)
    return partitioned.sortWithinPartitions(SLICE, *sort_cols)


def _iter_segments(
    batches: Iterator[pa.RecordBatch], stretch_bytes: int
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Split a slice's batches into chunks keyed by (slice id, segment id)."""
    byte_offset = 0
    for batch in slice_batches(batches, "text"):
        offsets = byte_offset + lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + 1
        )
        slice_ids = batch[SLICE].to_numpy()
        segment_ids = offsets[:-1] // stretch_bytes
        byte_offset = offsets[-1]
        run_starts = np.flatnonzero(run_start_mask(slice_ids, segment_ids)).tolist()
        for start, end in pairwise([*run_starts, len(batch)]):
            yield (int(slice_ids[start]), int(segment_ids[start])), batch.slice(
                start, end - start
            )


def _tokenize_documents(
    chunks: list[pa.RecordBatch], tokenizer_broadcast: Broadcast, eos_id: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the document ids, the concatenated token ids and each document's token offset."""
    token_ids, lengths = [], []
    for chunk in chunks:
        chunk_token_ids, offsets = get_encoder(tokenizer_broadcast).encode(
            *byte_view(chunk["text"])
        )
        token_ids.append(np.insert(chunk_token_ids, offsets[1:], eos_id))
        lengths.append(np.diff(offsets) + 1)
    doc_ids = pa.concat_arrays([chunk["doc_id"] for chunk in chunks])
    return (
        doc_ids,
        np.concatenate(token_ids),
        lengths_to_offsets(np.concatenate(lengths)),
    )


def _sentence_end_mask(tokenizer_broadcast: Broadcast) -> np.ndarray:
    """Return a cached mask of sentence-ending token ids, with one extra entry for out-of-range ids."""
    if "sentence_ends" not in tokenizer_broadcast.value:
        vocabulary = get_encoder(tokenizer_broadcast).tokenizer.get_vocab()
        ends_sentence = np.zeros(max(vocabulary.values()) + 2, bool)
        for token, token_id in vocabulary.items():
            ends_sentence[token_id] = _SENTENCE_END.search(token) is not None
        tokenizer_broadcast.value["sentence_ends"] = ends_sentence
    return tokenizer_broadcast.value["sentence_ends"]


def _find_candidate_boundaries(
    ends_sentence: np.ndarray, offsets: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token positions where a sequence may end and the penalty for each."""
    penalties = np.full(len(ends_sentence) + 1, -1, np.int32)
    penalties[1:][ends_sentence] = config.sentence_penalty
    # Keep the EOS token with the document's last sentence.
    penalties[offsets[1:] - 1] = -1
    penalties[offsets] = 0
    boundaries = np.flatnonzero(penalties >= 0)
    long_sentences = np.flatnonzero(
        np.diff(boundaries) > min(config.long_sentence, config.length)
    )
    penalties[
        concat_ranges(boundaries[long_sentences] + 1, boundaries[long_sentences + 1])
    ] = config.inner_penalty
    boundaries = np.flatnonzero(penalties >= 0)
    return boundaries, penalties[boundaries]


def _build_piece_batch(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    cuts: np.ndarray,
    first_sequence_id: int,
) -> pa.RecordBatch:
    bounds = np.union1d(offsets, cuts)
    starts = bounds[:-1]
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    sequence_indices = np.searchsorted(cuts, starts, "right") - 1
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "start": starts - offsets[doc_indices],
        "length": np.diff(bounds),
        "ids": to_binary_array(token_ids, bounds),
        "doc_tokens": np.diff(offsets)[doc_indices],
        "sequence_id": first_sequence_id + sequence_indices,
        "offset": starts - cuts[sequence_indices],
    }
    return pa.record_batch(columns)
