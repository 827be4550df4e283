"""Suffix-array deduplication: remove every long substring that occurs more than once in a corpus.

Suffixes that share their first ``length`` bytes have the same *anchor* (minimizer): the substring
of those bytes with the smallest hash. Anchors therefore partition the suffixes into buckets that
can be sorted independently, and singleton buckets can be skipped. Consecutive suffixes usually
share an anchor, so they are shuffled together as one text *segment* (``piece`` in column and
constant names), and identical segments are deduplicated and counted. Tasks build the suffix arrays
of whole buckets with :mod:`suffix_sort`, which makes duplicates adjacent, after pruning suffixes
that cannot match. A bucket too large for one task is repartitioned recursively with longer anchors.

The same algorithm finds duplicate word sequences, using one symbol per word instead of per byte.
"""

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokeflow.llm.arrays import (
    gather_slices,
    concat_ranges,
    rolling_hashes,
    run_start_mask,
    slice_batches,
)
from spokeflow.llm.corpus import document_key, with_document_key, sanitize_text
from spokeflow.llm.suffix_sort import SuffixSorter
from spokeflow.llm.symbols import ByteSequence, Unit, WordSequence
from spokeflow.operators.joins import prefilter_by_keys
from spokeflow.runtime.workspace import (
    Materializer,
    materialize_with_metrics,
    step_tables,
    stored,
)

REPEAT_BYTES = 400

# This many typical words span only about 300 bytes, so the byte-level search misses them.
REPEAT_WORDS = 50

# Target number of distinct segments per sort block, and the most that one bucket may contribute.
BLOCK_PIECES = 4096

# The anchor never changes in periodic text, so segments are capped at about this many suffixes.
PIECE_SUFFIXES = 1024

# Word length is unbounded, so a segment's weight in its block grows by one per this many bytes.
PIECE_BYTES = 2048

# The low bits of an anchor's hash are replaced by its position, so ties resolve to the leftmost.
_POSITION_MASK = np.uint64((1 << 20) - 1)

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def extract_duplicate_spans(
    documents: DataFrame,
    length: int = REPEAT_BYTES,
    block_size: int = BLOCK_PIECES,
    marked_words: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed byte ``spans`` and the ``kept`` bytes per row.

    A byte is removed if it is part of ``length`` consecutive UTF-8 bytes that also occur at another
    position, in the same document or a different one. All occurrences are removed. Spans
    (start, end) are merged and sorted.

    Setting ``marked_words`` appends a ``passages`` column with the byte spans of duplicate
    sequences of that many words, which :func:`deduplicate_substrings` can remove. These spans do
    not affect ``kept``.

    Null text is treated as empty, text shorter than ``length`` is unchanged, and long text is never
    truncated. Each row is a separate document regardless of its id, so duplicate rows count as
    duplicate text. Empty input returns no rows. Other columns are ignored.
    """
    spans_df = _with_duplicate_spans(
        documents.select("doc_id", "text"), length, marked_words, block_size
    )
    deduped = _remove_duplicate_spans(spans_df, whole_characters=False)
    n_bytes = F.octet_length(sanitize_text("row.text")).cast("long")

    @F.arrow_udf("array<struct<start: int, end: int>>")
    def merge(spans: pa.Array) -> pa.Array:
        return pa.array(map(_merge_spans, spans.to_pylist()), _SPANS_TYPE)

    passage_cols = [] if marked_words is None else [merge("passages").alias("passages")]
    return deduped.select(
        "row.doc_id", n_bytes.alias("n_bytes"), "spans", "kept", *passage_cols
    )


def deduplicate_substrings(
    documents: DataFrame, length: int = REPEAT_BYTES, words: int | None = None
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`extract_duplicate_spans`, preserving all other columns.

    Setting ``words`` also removes every duplicate sequence of that many words, regardless of its
    byte length or the ASCII whitespace between the words. Both searches run on the original text.

    Partially removed characters are dropped entirely. Null text stays null.
    """
    spans_df = _with_duplicate_spans(documents, length, words, BLOCK_PIECES)
    if words is not None:
        spans_df = spans_df.withColumn(
            "spans", F.sort_array(F.concat("spans", "passages"))
        )
    deduped = _remove_duplicate_spans(spans_df, whole_characters=True)
    text = F.when(F.col("row.text").isNotNull(), F.col("kept").cast("string"))
    return deduped.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _with_duplicate_spans(
    documents: DataFrame, length: int, words: int | None, block_size: int
) -> DataFrame:
    """Return each document ``row`` with duplicate byte ``spans`` and optional word ``passages``."""

    def join_spans(
        df: DataFrame, col_name: str, unit: Unit, min_length: int
    ) -> DataFrame:
        spans_df = _find_duplicate_spans(documents, unit, min_length, block_size).toDF(
            "key", col_name
        )
        df = df.join(spans_df.hint("merge"), "key", "left")
        return df.withColumn(col_name, F.coalesce(col_name, F.array()))

    df = join_spans(with_document_key(documents), "spans", ByteSequence, length)
    return df if words is None else join_spans(df, "passages", WordSequence, words)


def _find_duplicate_spans(
    documents: DataFrame, unit: Unit, length: int, block_size: int
) -> DataFrame:
    """Return the ``key`` and sorted duplicate byte ``spans`` of each document that has any."""
    if not 0 < length <= _POSITION_MASK // 2:
        raise ValueError(f"length must be from 1 to {_POSITION_MASK // 2}")
    texts = documents.select(
        document_key().alias("key"),
        sanitize_text().cast("binary").alias("text"),
        F.lit(1).cast("long").alias("copies"),
    )
    with step_tables(documents.sparkSession) as keep:
        spans_df = _find_repeated_spans(
            texts, unit, length, max(1, 2 * length // 3), block_size, keep
        )
        span = F.struct("start", "end")
        return stored(
            spans_df.groupBy("key").agg(
                F.sort_array(F.collect_set(span)).alias("spans")
            )
        )


def _remove_duplicate_spans(spans_df: DataFrame, whole_characters: bool) -> DataFrame:
    @F.arrow_udf("struct<spans: array<struct<start: int, end: int>>, kept: binary>")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts, spans.to_pylist())
        results = [
            (
                _remove_spans_from_text(x.as_py(), row_spans, whole_characters)
                if row_spans
                else None
            )
            for x, row_spans in rows
        ]
        return pa.array(results, pa.struct({"spans": _SPANS_TYPE, "kept": pa.binary()}))

    text = sanitize_text("row.text").cast("binary")
    # Mark the UDF nondeterministic so that predicate pushdown does not evaluate it a second time.
    result = remove_spans.asNondeterministic()(
        F.when(F.size("spans") > 0, text), "spans"
    )
    return spans_df.withColumn("result", result).withColumns(
        {
            "spans": F.coalesce("result.spans", F.array()),
            "kept": F.coalesce("result.kept", text),
        }
    )


def _merge_spans(spans: list[dict]) -> list[dict]:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    merged, max_end = [], 0
    for span in spans:
        if not merged or span["start"] > max_end:
            merged.append(span)
        merged[-1]["end"] = max_end = max(max_end, span["end"])
    return merged


def _remove_spans_from_text(
    text: bytes, spans: list[dict], whole_characters: bool
) -> dict:
    """Merge sorted spans and concatenate the text outside them."""
    merged, parts, prev_end = _merge_spans(spans), [], 0
    for span in merged:
        parts.append(text[prev_end : span["start"]])
        prev_end = span["end"]
    parts.append(text[prev_end:])
    if whole_characters:
        parts = [part.decode(errors="ignore").encode() for part in parts]
    return {"spans": merged, "kept": b"".join(parts)}


def _find_repeated_spans(
    texts: DataFrame,
    unit: Unit,
    length: int,
    choices: int,
    block_size: int,
    keep: Materializer,
) -> DataFrame:
    """Return spans (key, start, end) covering the duplicates in ``texts`` (key, text, copies).

    Each suffix selects its anchor from ``choices`` positions. Fewer choices give longer anchors,
    and with a single choice all suffixes in a bucket are duplicates of each other.
    """
    segments = keep(_select_candidate_segments(texts, unit, length, choices, keep))
    weights = segments.select("bucket", "piece", "weight").distinct()
    sizes = weights.groupBy("bucket").agg(F.sum("weight").alias("size"))
    sizes, (total_size, max_size) = materialize_with_metrics(
        sizes, F.sum("size"), F.max("size"), keep=keep
    )
    unique_segments = segments.groupBy(
        F.col("piece").alias("key"), "bucket", "text"
    ).agg(F.sum("copies").alias("copies"))
    num_blocks = 1 + (total_size or 0) // block_size
    if choices == 1 or (max_size or 0) <= block_size:
        spans = _find_repeats_in_blocks(unique_segments, unit, length, num_blocks)
    else:
        skewed_buckets = sizes.filter(F.col("size") > block_size)
        skewed_df = keep(
            unique_segments.join(skewed_buckets, "bucket", "left_semi").drop("bucket")
        )
        non_skewed_df = unique_segments.join(skewed_buckets, "bucket", "left_anti")
        spans = _find_repeats_in_blocks(non_skewed_df, unit, length, num_blocks).union(
            keep(
                _find_repeated_spans(
                    skewed_df, unit, length, max(1, choices // 4), block_size, keep
                )
            )
        )
    return (
        segments.select("key", "piece", "offset")
        .join(spans.withColumnRenamed("key", "piece"), "piece")
        .selectExpr("key", "offset + start AS start", "offset + end AS end")
    )


def _select_candidate_segments(
    texts: DataFrame, unit: Unit, length: int, choices: int, keep: Materializer
) -> DataFrame:
    """Return the segments whose anchor occurs more than once, so only their bytes are shuffled."""

    def build_keyed_schema(ddl: str) -> StructType:
        return StructType([texts.schema["key"], *StructType.fromDDL(ddl)]).toNullable()

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _compute_anchor_runs(batch, unit, length, choices)
            for batch in slice_batches(batches, "text")
        )

    long_texts = texts.filter(F.octet_length("text") >= length)
    schema = build_keyed_schema("start int, end int, bucket long, uses long")
    runs = keep(long_texts.mapInArrow(find_runs, schema))
    shared_buckets = (
        runs.groupBy("bucket").agg(F.sum("uses").alias("uses")).filter("uses > 1")
    )
    candidate_runs = keep(
        runs.join(keep(shared_buckets.select("bucket")), "bucket", "left_semi")
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "end", "bucket"))).alias(
                "runs"
            )
        )
    )
    schema = build_keyed_schema(
        "copies long, offset int, bucket long, piece binary, text binary, weight int"
    )
    candidate_texts = prefilter_by_keys(long_texts, candidate_runs, ["key"])
    return candidate_texts.join(candidate_runs.hint("merge"), "key").mapInArrow(
        _extract_segments, schema
    )


def _compute_anchor_runs(
    batch: pa.RecordBatch, unit: Unit, length: int, choices: int
) -> pa.RecordBatch:
    """Return the byte range and anchor occurrence count of each run of same-anchor suffixes."""
    symbols = unit(batch["text"])
    data = symbols.portable()
    offsets = symbols.offsets
    changes, buckets = _find_anchor_changes(data, length, choices)
    starts = np.sort(np.concatenate([changes, offsets[offsets < len(data)]]))
    rows = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], len(data)), offsets[rows + 1] - length + 1)
    starts, ends, rows = (column[starts < ends] for column in (starts, ends, rows))
    buckets = buckets[np.searchsorted(changes, starts, "right") - 1]

    run_starts = np.flatnonzero(
        run_start_mask(rows, buckets, (starts - offsets[rows]) // PIECE_SUFFIXES)
    )
    anchor_counts = np.diff(run_starts, append=len(starts))
    columns = {
        "key": batch["key"].take(rows[run_starts]),
        **symbols.byte_spans(
            rows[run_starts],
            starts[run_starts],
            ends[run_starts + anchor_counts - 1] + length - 1,
        ),
        "bucket": buckets[run_starts].view(np.int64),
        "uses": anchor_counts * batch["copies"].to_numpy()[rows[run_starts]],
    }
    return pa.record_batch(columns)


def _find_anchor_changes(
    data: np.ndarray, length: int, choices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix offsets where the anchor position changes, and each new anchor's hash."""
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    parts = []
    for chunk_start, hashes in rolling_hashes(
        data, length - choices + 1, overlap=choices - 1
    ):
        minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < choices:
            step = min(width, choices - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        changes = np.flatnonzero(run_start_mask(minima))
        positions = (minima[changes] & _POSITION_MASK).astype(np.int64)
        parts.append(
            (chunk_start + changes, chunk_start + positions, hashes[positions])
        )
    changes, positions, hashes = map(np.concatenate, zip(*parts))
    is_new_anchor = run_start_mask(positions)
    return changes[is_new_anchor], hashes[is_new_anchor]


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        texts, rows = batch["text"].to_pylist(), batch["runs"].value_parent_indices()
        starts, ends, buckets = batch["runs"].flatten().flatten()
        ranges = zip(*(column.to_numpy().tolist() for column in (rows, starts, ends)))
        segments = [texts[row][start:end] for row, start, end in ranges]
        columns = {
            "key": batch["key"].take(rows),
            "copies": batch["copies"].take(rows),
            "offset": starts,
            "bucket": buckets,
            "piece": pa.array(
                [sha256(segment).digest()[:16] for segment in segments], pa.binary()
            ),
            "text": pa.array(segments, pa.binary()),
            "weight": 1 + (ends.to_numpy() - starts.to_numpy()) // PIECE_BYTES,
        }
        yield pa.record_batch(columns)


def _find_unresolved_suffixes(
    data: np.ndarray, starts: np.ndarray, is_duplicate: np.ndarray, length: int
) -> np.ndarray:
    """Return the suffixes that need sorting, based on a hash of their first ``length`` bytes.

    A suffix with a unique hash has no match, and a hash group containing only known duplicates is
    already resolved. Hash collisions add sorting work but do not affect the result.
    """
    hashes = np.concatenate([chunk for _, chunk in rolling_hashes(data, length)])[
        starts
    ]
    position_mask = np.uint64((1 << len(data).bit_length()) - 1)
    entries = np.sort(hashes & ~position_mask | starts.astype(np.uint64))
    positions = (entries & position_mask).astype(np.int64)
    group_ids = np.cumsum(run_start_mask(entries & ~position_mask))
    is_unresolved = np.zeros(group_ids[-1] + 1, bool)
    is_unresolved[group_ids[~is_duplicate[positions]]] = True
    is_unresolved &= np.bincount(group_ids) > 1
    return np.sort(positions[is_unresolved[group_ids]])


def _shares_prefix_with_neighbor(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Flag the suffixes that share their first ``length`` symbols with a suffix-array neighbor.

    ``starts`` must be in ascending order.
    """
    run_starts = np.flatnonzero(np.append(True, np.diff(starts) > length))
    counts = np.diff(run_starts, append=len(starts))
    compacted, offsets = gather_slices(
        data, starts[run_starts], starts[run_starts + counts - 1] + length
    )
    starts = starts + np.repeat(offsets[:-1] - starts[run_starts], counts)
    compacted = compacted.view(np.uint8)
    starts = starts * data.itemsize
    length = length * data.itemsize

    sorter = SuffixSorter(compacted)
    suffixes = np.empty(0, np.int64)
    is_duplicate = np.zeros(len(compacted), bool)
    for bucket in sorter.sorted_buckets(starts):
        suffixes = np.concatenate([suffixes[-1:], bucket])
        matches = np.flatnonzero(
            sorter.share_prefix(suffixes[:-1], suffixes[1:], length)
        )
        is_duplicate[suffixes[matches]] = is_duplicate[suffixes[matches + 1]] = True
    return is_duplicate[starts]


def _find_repeats_in_blocks(
    segments: DataFrame, unit: Unit, length: int, num_blocks: int
) -> DataFrame:
    def find_duplicates(block: pa.Table) -> pa.Table:
        symbols = unit(block["text"])
        data, offsets = symbols.data, symbols.offsets
        range_starts = offsets[:-1]
        range_ends = offsets[1:] - length + 1
        has_copies = block["copies"].to_numpy() > 1
        is_duplicate = np.zeros(len(data), bool)
        is_duplicate[
            concat_ranges(range_starts[has_copies], range_ends[has_copies])
        ] = True

        starts = _find_unresolved_suffixes(
            data, concat_ranges(range_starts, range_ends), is_duplicate, length
        )
        if len(starts):
            is_duplicate[starts] |= _shares_prefix_with_neighbor(data, starts, length)

        bounds = np.union1d(np.flatnonzero(run_start_mask(is_duplicate)), offsets)
        runs = np.flatnonzero(is_duplicate[bounds[:-1]])
        rows = np.searchsorted(offsets, bounds[runs], "right") - 1
        spans = symbols.byte_spans(rows, bounds[runs], bounds[runs + 1] + length - 1)
        return pa.table({"key": block["key"].take(rows), **spans})

    blocks_df = segments.select(
        F.pmod("bucket", F.lit(num_blocks)).alias("block"), "key", "text", "copies"
    )
    return blocks_df.groupBy("block").applyInArrow(
        find_duplicates, "key binary, start int, end int"
    )
