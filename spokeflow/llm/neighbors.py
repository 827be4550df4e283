"""Approximate nearest neighbor search by inner product, using multiprobe p-stable LSH.

Every row is indexed in every hash table. Buckets are hash-partitioned into cells, and each query is
routed only to the cells containing the buckets it probes. Candidates from all tables are merged and
ranked by exact inner product. The hash tables are tuned on a bounded sample of queries, using a
brute-force search over all rows as ground truth.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokeflow.llm.arrays import (
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from spokeflow.llm.search_tiles import Hits, is_finite, search_in_tiles
from spokeflow.llm.stable_hashing import (
    HashTables,
    augment_queries,
    augment_rows,
    tune_hash_tables,
)
from spokeflow.runtime.workspace import stored

NUM_HASH_TABLES = 8
DEFAULT_TARGET_RECALL = 0.95

# Number of vectors sampled from each input to tune the hash tables.
SAMPLE_SIZE = 256

# Approximate number of vector components on each side of a tile.
TILE_COMPONENTS = 1 << 21

# Number of vectors hashed per batch.
_HASH_BATCH_ROWS = 256


def nearest_neighbors(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    recall: float = DEFAULT_TARGET_RECALL,
    tables: int = NUM_HASH_TABLES,
    sample_size: int = SAMPLE_SIZE,
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbors as (query_id, rank, vec_id, score).

    Both inputs need ``vec_id`` and ``embedding`` columns. The score is the inner product in double
    precision. Queries with fewer than ``k`` candidates fall back to brute force, so fewer than ``k``
    neighbors are returned only when ``rows`` is too small.

    A query's own id is excluded, ties resolve to the smaller id, and duplicate ids keep only their
    best score. Shorter vectors are zero-padded. Rows are skipped if the id is null or the vector is
    null, all zeros or has a null or non-finite component. If either input is empty, no rows are
    returned. Other columns are ignored.
    """
    queries, rows = _filter_valid_vectors(queries), _filter_valid_vectors(rows)
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    stats = rows.agg(
        F.count("*"), F.max(F.size("embedding")), F.sqrt(F.max(squared_norm))
    ).first()
    num_rows, dimensions, max_norm = (stat or 1 for stat in stats)
    tile_rows = max(1, tile_components // dimensions)

    def search(queries: DataFrame, rows: DataFrame) -> DataFrame:
        return search_in_tiles(
            queries,
            rows,
            lambda *tile: _search_tile(*tile, dimensions),
            k,
            tile_rows,
            "double",
        )

    def search_brute_force(queries: DataFrame) -> DataFrame:
        single_bucket = {"buckets": F.array(F.lit(0))}
        return search(
            queries.withColumns(single_bucket), rows.withColumns(single_bucket)
        )

    query_sample = stored(_sample(queries, sample_size))
    ground_truth = stored(search_brute_force(query_sample))
    # Collects at most sample_size * k rows to the driver.
    neighbors = (
        rows.join(F.broadcast(ground_truth), "vec_id")
        .select("query_id", "embedding")
        .toArrow()
    )
    if not len(neighbors):
        return search_brute_force(queries)
    index = _tune_hash_tables(
        query_sample.toArrow(),
        neighbors,
        _sample(rows, sample_size).toArrow(),
        (num_rows, dimensions, max_norm),
        tables,
        recall,
    )
    num_cells = 1 + 5 * num_rows * len(index.salts) // (4 * tile_rows)
    probes = _assign_to_cells(
        queries,
        lambda x: index.probed_buckets(augment_queries(x)),
        dimensions,
        num_cells,
    )
    entries = _assign_to_cells(
        rows, lambda x: index.buckets(augment_rows(x, max_norm)), dimensions, num_cells
    )
    results = stored(search(probes, entries))

    complete_ids = results.filter(F.col("rank") == k).select("query_id")
    incomplete_queries = stored(
        queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
    )
    if incomplete_queries.isEmpty():
        return results
    return results.join(complete_ids, "query_id", "left_semi").unionByName(
        search_brute_force(incomplete_queries)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = is_finite("embedding") & F.exists(
        "embedding", lambda component: component != 0
    )
    return (
        vectors.select(F.col("vec_id").cast("long"), "embedding")
        .dropna()
        .filter(is_valid)
    )


def _sample(vectors: DataFrame, size: int) -> DataFrame:
    return vectors.orderBy(F.xxhash64("vec_id", "embedding")).limit(size)


def _to_matrix(vectors: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix, zero-padded or truncated to ``dimensions``.

    Truncation does not affect scores because all indexed rows are zero beyond that length.
    """
    values, row_indices = flatten_lists(vectors["embedding"])
    lengths = np.bincount(row_indices, minlength=len(vectors))
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return np.ascontiguousarray(matrix[:, :dimensions])


def _tune_hash_tables(
    queries: pa.Table,
    neighbors: pa.Table,
    rows: pa.Table,
    stats: tuple[int, int, float],
    tables: int,
    recall: float,
) -> HashTables:
    num_rows, dimensions, max_norm = stats
    neighbor_vectors, row_vectors = (
        augment_rows(_to_matrix(table, dimensions), max_norm)
        for table in (neighbors, rows)
    )
    neighbor_query_ids = neighbors["query_id"].to_numpy()
    neighbor_vectors = [
        neighbor_vectors[neighbor_query_ids == query_id]
        for query_id in queries["vec_id"].to_numpy()
    ]
    query_vectors = augment_queries(_to_matrix(queries, dimensions))
    return tune_hash_tables(
        query_vectors, neighbor_vectors, row_vectors, num_rows, tables, recall
    )


def _assign_to_cells(
    vectors: DataFrame,
    bucket_fn: Callable[[np.ndarray], np.ndarray],
    dimensions: int,
    num_cells: int,
) -> DataFrame:
    """Emit one row per vector and ``cell`` it hashes to, with its ``buckets`` in that cell."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _HASH_BATCH_ROWS):
                chunk = batch.slice(start, _HASH_BATCH_ROWS)
                buckets = bucket_fn(_to_matrix(chunk, dimensions))
                row_indices = np.repeat(np.arange(len(chunk)), buckets.shape[1])
                buckets = np.take_along_axis(
                    buckets, np.argsort(buckets % num_cells), axis=1
                ).ravel()
                run_starts = np.flatnonzero(
                    run_start_mask(row_indices, buckets % num_cells)
                )
                offsets = np.append(run_starts, len(buckets)).astype(np.int32)
                yield (
                    chunk.take(row_indices[run_starts])
                    .append_column("cell", pa.array(buckets[run_starts] % num_cells))
                    .append_column(
                        "buckets", pa.ListArray.from_arrays(offsets, buckets)
                    )
                )

    routing_fields = StructType.fromDDL("cell long, buckets array<long>")
    return vectors.mapInArrow(route, StructType([*vectors.schema, *routing_fields]))


def _search_tile(
    queries: pa.Table, rows: pa.Table, max_hits: int, dimensions: int
) -> Iterator[Hits]:
    ids = rows["vec_id"].to_numpy()
    vectors = _to_matrix(rows, dimensions)
    buckets, row_indices = flatten_lists(rows["buckets"])
    order = np.argsort(buckets)
    buckets = buckets[order]
    row_indices = row_indices[order]

    probes, query_indices = flatten_lists(queries["buckets"])
    starts = np.searchsorted(buckets, probes)
    ends = np.searchsorted(buckets, probes, "right")
    offsets = lengths_to_offsets(np.bincount(query_indices))
    query_ids = queries["vec_id"].to_numpy()
    for i, query in enumerate(_to_matrix(queries, dimensions)):
        probe_slice = slice(offsets[i], offsets[i + 1])
        candidates = np.sort(
            row_indices[concat_ranges(starts[probe_slice], ends[probe_slice])]
        )
        candidates = candidates[run_start_mask(candidates)]
        # Unlike matmul, einsum sums in a fixed order, so identical vectors get identical scores.
        scores = np.einsum("ij,j->i", vectors.take(candidates, axis=0), query)
        if len(scores) > max_hits:
            meets_cutoff = scores >= np.partition(scores, -max_hits)[-max_hits]
            candidates = candidates[meets_cutoff]
            scores = scores[meets_cutoff]
            top_indices = np.lexsort((ids[candidates], -scores))[:max_hits]
            candidates = candidates[top_indices]
            scores = scores[top_indices]
        yield np.full(len(scores), query_ids[i]), ids[candidates], scores
