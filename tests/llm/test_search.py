"""Test exact and approximate vector search against brute force."""

import math
from collections import Counter

import numpy as np
import pytest

from spokeflow.llm import queries, term_search
from spokeflow.llm.neighbors import nearest_neighbors
from spokeflow.llm.stable_hashing import HashTables, augment_queries, tune_hash_tables
from tests.llm.corpus import same_rows, read_sample_rows, table

SCHEMA = "vec_id long, embedding array<double>"
INVALID_ROWS = [
    (900, None),
    (920, [1.0, None]),
    (940, [math.nan]),
    (960, [math.inf]),
    (None, [1.0]),
]


def generate_vector_rows(
    count: int, dimensions: int, density: float = 1.0
) -> list[tuple]:
    """Generate vectors of varying length, a third of them identical, with a duplicate row and ID."""
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(count, dimensions)) * rng.uniform(0.5, 2, (count, 1))
    vectors *= rng.random(vectors.shape) < density
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    return [
        *rows,
        rows[3],
        (6, rows[7][1]),
        (-20, [3.0]),
        (901, [0.5] * (dimensions + 1)),
    ]


def brute_force(rows: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in (row for row in rows if row[0] % 20 == 0):
        candidates = (row for row in rows if row[0] != query_id)
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), n) for n, vector in candidates
        )
        best_scores = {}
        for score, vec_id in scored:
            best_scores.setdefault(vec_id, -score)
        results += [
            (query_id, rank, *hit)
            for rank, hit in enumerate(list(best_scores.items())[:k], 1)
        ]
    return results


def exact_search(spark, rows: list[tuple], *args) -> list:
    sparse_df = term_search.quantize_vectors(table(spark, rows, SCHEMA), 64)
    return term_search.search_top_k(
        sparse_df.filter("vec_id % 20 = 0"), sparse_df, *args
    ).collect()


def approximate_search(spark, rows: list[tuple], k: int, **kwargs) -> list:
    vectors_df = table(spark, rows, SCHEMA)
    return nearest_neighbors(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, k, **kwargs
    ).collect()


def compute_recall(actual: list, rows: list[tuple], k: int) -> float:
    """Return recall@k, asserting that result lists are complete, correctly scored and sorted."""
    scores = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force(rows, len(rows))
    }
    ground_truth, actual = brute_force(rows, k), sorted(actual)
    assert [row[:2] for row in actual] == sorted(row[:2] for row in ground_truth)
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert [x.score for x in actual] == pytest.approx(
        [scores[x.query_id, x.vec_id] for x in actual]
    )
    pair_counts = Counter((row.query_id, row.vec_id) for row in actual)
    assert max(pair_counts.values()) == 1
    return sum(
        (query_id, vec_id) in pair_counts for query_id, _, vec_id, _ in ground_truth
    ) / len(ground_truth)


@pytest.mark.parametrize(
    ("density", "k", "tile_rows"), [(1, 5, 7), (0.05, 20, 64), (1, 500, 4096)]
)
def test_exact_search_handles_ties_and_edge_cases(spark, density, k, tile_rows):
    rows = [*generate_vector_rows(200, 30, density), (880, [0.0]), (860, [])]
    quantized_rows = [(n, [math.floor(64 * x) for x in vector]) for n, vector in rows]
    assert same_rows(
        exact_search(spark, rows + INVALID_ROWS, k, tile_rows),
        brute_force(quantized_rows, k),
    )


def test_large_scores_are_exact_until_int64_saturation(spark):
    rows = [(0, [1e7, 0.1]), (1, [1e7, 0.1]), (2, [1e300]), (3, [-1e300])]
    expected = [
        (0, 1, 2, 2**63 - 1),
        (0, 2, 1, (64 * 10**7) ** 2 + 36),
        (0, 3, 3, 1 - 2**63),
    ]
    assert same_rows(exact_search(spark, rows, 5), expected)


def test_probes_query_bucket_then_nearest_adjacent_bucket():
    tables = HashTables.drawn(1, 1, 1, width=1.0)
    point = np.array([[0.3]])
    steps = np.linspace(0, 1 / abs(tables.directions.item()), 1000)
    nearby_points = point + np.column_stack([steps, -steps]).reshape(-1, 1)
    expected = list(dict.fromkeys(tables.buckets(nearby_points)[:, 0]))
    assert tables.probed_buckets(point)[0].tolist() == expected


def test_fitted_shifts_reduce_candidates_and_preserve_held_out_recall(monkeypatch):
    points = augment_queries(np.random.default_rng(2).normal(size=(30_000, 48)))
    query_vectors = points[:140]
    vectors = points[140:]
    true_neighbors = np.argpartition(-query_vectors @ vectors.T, 10)[:, :10]

    def build_candidate_mask() -> np.ndarray:
        tables = tune_hash_tables(
            query_vectors[:100],
            vectors[true_neighbors[:100]],
            vectors[:256],
            len(vectors),
            8,
            0.95,
        )
        buckets = tables.buckets(vectors)
        probed = tables.probed_buckets(query_vectors[100:])
        return np.array(
            [np.isin(buckets, query_buckets).any(axis=1) for query_buckets in probed]
        )

    fitted_mask = build_candidate_mask()
    assert np.take_along_axis(fitted_mask, true_neighbors[100:], axis=1).mean() >= 0.9
    monkeypatch.setattr(HashTables, "centered", lambda tables, rows: tables)
    assert fitted_mask.sum() < 0.8 * build_candidate_mask().sum()


def test_approximate_search_handles_identical_vectors(spark):
    rows = [(vec_id, [0.3, -0.7, 0.1]) for vec_id in range(300)]
    assert compute_recall(approximate_search(spark, rows, 5), rows, 5) == 1


def test_approximate_search_handles_hot_bucket_and_edge_cases(spark):
    rows = generate_vector_rows(800, 12)
    actual = approximate_search(
        spark, [*rows, *INVALID_ROWS, (880, [0.0])], 10, tile_components=2000
    )
    assert compute_recall(actual, rows, 10) >= 0.9


def test_falls_back_to_exact_search_with_too_few_candidates(spark):
    rows = generate_vector_rows(30, 12)
    assert (
        compute_recall(approximate_search(spark, rows, 50, recall=0.2), rows, 50) == 1
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_and_single_row_tables_return_no_neighbors(spark, rows):
    assert exact_search(spark, rows, 5) == approximate_search(spark, rows, 5) == []


def test_recall_on_sample_embeddings(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding")
    assert (
        compute_recall(
            queries.approximate_neighbors(spark, sample_dir).collect(), rows, 20
        )
        >= 0.9
    )
