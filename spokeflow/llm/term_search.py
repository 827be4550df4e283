"""Exact top-k search by integer inner product, using term-at-a-time scoring.

Each tile builds an inverted index of its rows. For a block of queries, each term's postings are
weighted and scattered into a dense score matrix, and the top scores are selected by partitioning.
There is no pruning, so negative weights are supported, and rows with no term in common score 0.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.arrays import flatten_lists, run_start_mask
from spokeflow.llm.search_tiles import Hits, is_finite, search_in_tiles

TILE_ROWS = 4096

# Number of queries per score matrix.
BLOCK_QUERIES = 64

_MAX_WEIGHT = 1 << 62
_MAX_SCORE = (1 << 63) - 1


def quantize_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """Quantize ``embedding`` to sparse rows (vec_id, terms, weights), mapping each component x to
    ``floor(scale * x)`` clamped to ±2**62.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. Other
    columns are ignored.
    """

    def to_entry(component: Column, index: Column) -> Column:
        scaled = F.least(component.cast("double") * scale, F.lit(float(_MAX_WEIGHT)))
        weight = F.floor(F.greatest(scaled, F.lit(-float(_MAX_WEIGHT))))
        return F.struct(index.alias("term"), weight.alias("weight"))

    entries = F.filter(
        F.transform("embedding", to_entry), lambda entry: entry["weight"] != 0
    )
    return (
        vectors.filter(F.col("vec_id").isNotNull() & is_finite("embedding"))
        .select("vec_id", entries.alias("entries"))
        .selectExpr("vec_id", "entries.term AS terms", "entries.weight AS weights")
    )


def search_top_k(
    queries: DataFrame, rows: DataFrame, k: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return up to ``k`` top-scoring matches per query as (query_id, rank, vec_id, score).

    Both inputs are sparse rows (vec_id, terms, weights) with unique terms per row, so vectors of
    different lengths are treated as zero-padded. Self-matches are excluded, ties are broken by the
    smaller id, and duplicate ids are deduplicated to their highest score. Scores saturate at the
    limits of a long. Rows with a null in these columns are dropped, and the result is empty if
    either input is empty.
    """
    columns = [
        F.col("vec_id").cast("long"),
        "terms",
        F.col("weights").cast("array<long>"),
    ]
    queries, rows = (df.select(*columns).dropna() for df in (queries, rows))
    return search_in_tiles(queries, rows, _search_tile, k, tile_rows, "long")


def _build_inverted_index(
    rows: pa.Table, dtype: type
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each term to its postings: the indices of the rows containing it and their weights."""
    (terms, row_idx), (weights, _) = flatten_lists(rows["terms"]), flatten_lists(
        rows["weights"]
    )
    order = np.argsort(terms, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(terms[order]))
    row_idx, weights = (
        np.split(x[order], run_starts[1:]) for x in (row_idx, weights.astype(dtype))
    )
    return dict(zip(terms[order[run_starts]].tolist(), zip(row_idx, weights)))


def _max_norm(rows: pa.Table) -> float:
    weights, row_idx = flatten_lists(rows["weights"])
    return (
        np.bincount(row_idx, np.square(weights, dtype=np.float64)).max(initial=1) ** 0.5
    )


def _search_tile(queries: pa.Table, rows: pa.Table, count: int) -> Iterator[Hits]:
    # The product of the norms bounds every partial sum, so use it to pick the narrowest safe dtype.
    bound = _max_norm(queries) * _max_norm(rows)
    dtype = np.int32 if bound < 1 << 30 else np.int64 if bound < 1 << 62 else object
    postings = _build_inverted_index(rows, dtype)
    ids = rows["vec_id"].to_numpy()
    for start in range(0, len(queries), BLOCK_QUERIES):
        block = queries.slice(start, BLOCK_QUERIES)
        scores = np.zeros((len(rows), len(block)), dtype)
        for term, (query_idx, query_weights) in _build_inverted_index(
            block, dtype
        ).items():
            if term in postings:
                _accumulate_scores(scores, *postings[term], query_idx, query_weights)
        if dtype is object:
            scores = scores.clip(-_MAX_SCORE, _MAX_SCORE)
        scores = scores.T.astype(np.int64, order="C")
        kth = max(0, len(rows) - count)
        query_idx, row_idx = np.nonzero(scores >= np.partition(scores, kth)[:, [kth]])
        yield block["vec_id"].to_numpy()[query_idx], ids[row_idx], scores[
            query_idx, row_idx
        ]


def _accumulate_scores(
    scores: np.ndarray,
    rows: np.ndarray,
    weights: np.ndarray,
    queries: np.ndarray,
    query_weights: np.ndarray,
) -> None:
    """Add one term's scores in place. Dense row updates are faster if many queries have the term."""
    if 8 * len(queries) < scores.shape[1]:
        scores[np.ix_(rows, queries)] += np.outer(weights, query_weights)
    else:
        dense_query_weights = np.zeros(scores.shape[1], scores.dtype)
        dense_query_weights[queries] = query_weights
        scores[rows] += np.outer(weights, dense_query_weights)
