"""Shared vector search helpers: split queries and rows into bounded tiles and merge the hits."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from spokeflow.llm.arrays import flatten_lists, run_start_mask
from spokeflow.operators.joins import lookup_join
from spokeflow.runtime.workspace import materialize

# Parallel arrays of query ids, row ids and scores.
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]

# Takes a tile's queries, its rows and k. Yields hits that include each query's top k, or all of
# its hits if it has fewer.
TileSearch = Callable[[pa.Table, pa.Table, int], Iterator[Hits]]

# A task prunes its buffer to the top k per query after accumulating this many hits.
_MAX_BUFFERED_HITS = 1 << 19


def is_finite(vector: Column | str) -> Column:
    """Return true if the vector is non-null and has no null, infinite or NaN components."""
    return F.forall(vector, lambda component: F.abs(component) < float("inf"))


def search_in_tiles(
    queries: DataFrame,
    rows: DataFrame,
    search_fn: TileSearch,
    k: int,
    tile_rows: int,
    score_type: str,
) -> DataFrame:
    """Return each query's top ``k`` hits (query_id, rank, vec_id, score) within its cells.

    Both inputs need a ``vec_id`` and may have a ``cell``. Without cells, every query is compared
    with every row. Each side of a cell is salted into groups of about ``tile_rows``, and a tile
    pairs one query group with one row group, which spreads a skewed cell over many tasks. Each tile
    emits one row per query. Self-matches are excluded, duplicate ids keep their highest score, and
    ties are broken by the smaller id.
    """
    cell_cols = [name for name in rows.columns if name == "cell"]
    with_salt_counts = _make_salt_counter(queries, rows, cell_cols, tile_rows)

    def group_by_tile(df: DataFrame, salt_col: str, other_salt_col: str) -> GroupedData:
        return (
            with_salt_counts(df)
            .withColumn(salt_col, F.pmod(F.xxhash64("vec_id"), f"{salt_col}s"))
            .withColumn(
                other_salt_col,
                F.explode(F.sequence(F.lit(0), F.col(f"{other_salt_col}s") - 1)),
            )
            .select(
                *df.columns,
                F.col(salt_col).cast("int"),
                F.col(other_salt_col).cast("int"),
            )
            # Re-alias the columns to avoid ambiguity when both sides come from the same table.
            .toDF(*df.columns, salt_col, other_salt_col)
            .groupBy(*cell_cols, "query_lane", "row_lane")
        )

    def search_tile(queries: pa.Table, rows: pa.Table) -> pa.Table:
        buffer = [
            (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, score_type))
        ]
        count = 0
        if len(queries) and len(rows):
            # Over-fetch, since self-matches and duplicate ids may occupy some of the top k.
            extra_hits = 1 + len(rows) - len(rows["vec_id"].unique())
            for hits in search_fn(queries, rows, k + extra_hits):
                buffer.append(hits)
                count += len(hits[0])
                if count > _MAX_BUFFERED_HITS:
                    buffer, count = [_top_k_hits(buffer, k)], 0
        query_ids, ids, scores = _top_k_hits(buffer, k)
        offsets = np.append(np.flatnonzero(run_start_mask(query_ids)), len(ids)).astype(
            np.int32
        )
        ids, scores = (
            pa.ListArray.from_arrays(offsets, values) for values in (ids, scores)
        )
        return pa.table(
            {"query_id": query_ids[offsets[:-1]], "ids": ids, "scores": scores}
        )

    output_schema = f"query_id long, rank int, vec_id long, score {score_type}"
    return (
        group_by_tile(queries, "query_lane", "row_lane")
        .cogroup(group_by_tile(rows, "row_lane", "query_lane"))
        .applyInArrow(
            search_tile, f"query_id long, ids array<long>, scores array<{score_type}>"
        )
        .repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(lambda batches: _merge_sorted_hits(batches, k), output_schema)
    )


def _make_salt_counter(
    queries: DataFrame, rows: DataFrame, cell_cols: list[str], tile_rows: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds the per-cell salt counts ``row_lanes`` and ``query_lanes``."""
    combined = rows.selectExpr(*cell_cols, "true AS is_row").union(
        queries.selectExpr(*cell_cols, "false")
    )
    salt_counts = combined.groupBy(*cell_cols).agg(
        F.ceil(F.count_if("is_row") / tile_rows).alias("row_lanes"),
        F.ceil(F.count_if(~F.col("is_row")) / tile_rows).alias("query_lanes"),
    )
    if not cell_cols:
        count_cols = {
            name: F.lit(max(1, count))
            for name, count in salt_counts.first().asDict().items()
        }
        return lambda df: df.withColumns(count_cols)
    salt_counts = materialize(salt_counts.filter("row_lanes > 0 AND query_lanes > 0"))
    return lambda df: lookup_join(df, salt_counts, cell_cols, "inner")


def _ranks(query_ids: np.ndarray) -> np.ndarray:
    positions = np.arange(len(query_ids), dtype=np.int32)
    return 1 + positions - np.maximum.accumulate(positions * run_start_mask(query_ids))


def _top_k_hits(hit_batches: list[Hits], k: int) -> Hits:
    """Return the top ``k`` hits for each query, sorted by query and rank."""
    query_ids, ids, scores = map(np.concatenate, zip(*hit_batches))
    order = np.lexsort((-scores, ids, query_ids))
    order = order[
        run_start_mask(query_ids[order], ids[order]) & (query_ids[order] != ids[order])
    ]
    order = order[np.lexsort((-scores[order], query_ids[order]))]
    order = order[_ranks(query_ids[order]) <= k]
    return query_ids[order], ids[order], scores[order]


def _merge_sorted_hits(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Merge hit lists sorted by query, carrying only the last query's hits across batches."""

    def to_ranked_batch(
        query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> pa.RecordBatch:
        columns = [query_ids, _ranks(query_ids), ids, scores]
        return pa.record_batch(columns, ["query_id", "rank", "vec_id", "score"])

    pending = []
    for batch in batches:
        (ids, parent_indices), (scores, _) = flatten_lists(batch["ids"]), flatten_lists(
            batch["scores"]
        )
        hits = _top_k_hits(
            [*pending, (batch["query_id"].to_numpy()[parent_indices], ids, scores)], k
        )
        last_query_start = np.searchsorted(hits[0], hits[0][-1])
        yield to_ranked_batch(*(column[:last_query_start] for column in hits))
        pending = [tuple(column[last_query_start:] for column in hits)]
    for hits in pending:
        yield to_ranked_batch(*hits)
