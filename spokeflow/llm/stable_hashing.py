"""Multi-probe locality-sensitive hashing (LSH) with Gaussian random projections.

Uses the p-stable hashes of Datar et al. (2004) and the probing sequence of Lv et al.,
"Multi-probe LSH" (2007). Inner product search is reduced to nearest neighbor search by adding a
coordinate that gives all rows the same norm (Bachrach et al., 2014). The hash shifts are either
random or fitted to a sample of the rows, whichever reaches the target recall at lower cost.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

# Maximum buckets a query probes per table. If recall is still too low, larger buckets are used.
PROBES_PER_TABLE = 256

MAX_HASHES = 32

# Hash slot width, as a multiple of the 90th-percentile query-to-neighbor distance.
SLOT_WIDTH = 3.0

# Cost of one probe, relative to scoring one candidate.
PROBE_COST = 8


def augment_rows(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Map rows onto the unit sphere by scaling them and appending one coordinate.

    The row nearest to an augmented query is then the one with the largest inner product.
    """
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(axis=1)))]
    )


def augment_queries(vectors: np.ndarray) -> np.ndarray:
    """Normalize queries to unit length and append a zero coordinate."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.column_stack(
        [vectors / np.where(norms > 0, norms, 1), np.zeros(len(vectors))]
    )


def _generate_perturbations(num_hashes: int) -> np.ndarray:
    """Generate the most likely perturbations for hashes sorted by distance to a slot boundary.

    Each row flags the hashes that cross their nearer boundary, then those that cross the farther.
    """
    perturbations = np.zeros((1, 2 * num_hashes), np.int64)
    costs = np.zeros(1)
    for rank in range(num_hashes):
        mean = (rank + 1) / (2 * (num_hashes + 1))
        mean_square = mean * (rank + 2) / (2 * (num_hashes + 2))
        nearer = perturbations.copy()
        farther = perturbations.copy()
        nearer[:, rank] = farther[:, num_hashes + rank] = 1
        perturbations = np.concatenate([perturbations, nearer, farther])
        costs = np.concatenate(
            [costs, costs + mean_square, costs + 1 - 2 * mean + mean_square]
        )
        best = np.argsort(costs, kind="stable")[:PROBES_PER_TABLE]
        perturbations = perturbations[best]
        costs = costs[best]
    return perturbations


@dataclass(frozen=True)
class HashTables:
    """Hash functions for all LSH tables, and the total number of probes per query."""

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    salts: np.ndarray
    perturbations: np.ndarray
    probes: int

    @classmethod
    def drawn(
        cls, dimensions: int, num_tables: int, num_hashes: int, width: float
    ) -> "HashTables":
        rng = np.random.default_rng(0)
        perturbations = _generate_perturbations(num_hashes)
        return cls(
            directions=rng.standard_normal((dimensions, num_tables * num_hashes))
            / width,
            shifts=rng.random((num_tables, num_hashes)),
            multipliers=rng.integers(1 << 63, size=(num_tables, num_hashes)),
            salts=rng.integers(1 << 63, size=num_tables),
            perturbations=perturbations,
            probes=num_tables * len(perturbations),
        )

    def centered(self, rows: np.ndarray) -> "HashTables":
        """Return a copy with each hash shifted to put a slot boundary at the mean of ``rows``.

        When neighbors are far apart, slots are wide and a random shift puts most rows in one slot.
        """
        projected_mean = (rows.mean(axis=0) @ self.directions).reshape(
            self.shifts.shape
        )
        return replace(self, shifts=-projected_mean % 1)

    def _placed(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's bucket per table and its fractional slot offset per hash."""
        projections = (points @ self.directions).reshape(
            len(points), *self.shifts.shape
        ) + self.shifts
        slots = np.floor(projections)
        return (slots.astype(np.int64) * self.multipliers).sum(
            axis=2
        ) + self.salts, projections - slots

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return each point's bucket in each table."""
        return self._placed(points)[0]

    def probed_buckets(self, points: np.ndarray) -> np.ndarray:
        """Return each point's probes across all tables, by ascending squared boundary distance."""
        base_buckets, slot_offsets = self._placed(points)
        margins = np.minimum(slot_offsets, 1 - slot_offsets)
        steps = np.where(slot_offsets < 0.5, -self.multipliers, self.multipliers)
        order = np.argsort(margins, axis=2)
        margins, steps = (
            np.take_along_axis(values, order, axis=2) for values in (margins, steps)
        )
        costs = (
            np.square(np.concatenate([margins, 1 - margins], axis=2))
            @ self.perturbations.T
        )
        buckets = (
            base_buckets[:, :, None]
            + np.concatenate([steps, -steps], axis=2) @ self.perturbations.T
        )
        order = np.argsort(costs.reshape(len(points), -1), kind="stable")[
            :, : self.probes
        ]
        return np.take_along_axis(buckets.reshape(len(points), -1), order, axis=1)


def tune_hash_tables(
    queries: np.ndarray,
    neighbors: list[np.ndarray],
    sample_rows: np.ndarray,
    row_count: int,
    num_tables: int,
    target_recall: float,
) -> HashTables:
    """Return the cheapest tables and probe count that meet ``target_recall`` on the sample queries.

    ``sample_rows`` is a sample of all ``row_count`` rows, used to estimate the candidate count. If
    no number of hashes meets the target, fall back to a single bucket (exhaustive search).
    """
    distances = np.concatenate(
        [np.linalg.norm(x - q, axis=1) for q, x in zip(queries, neighbors)]
    )
    width = SLOT_WIDTH * max(np.quantile(distances, 0.9), 1e-6)

    def run_trials(is_centered: bool) -> Iterator[tuple[float, HashTables]]:
        """Yield (cost per query, tables) for increasing hash counts while the target is met."""
        for num_hashes in range(2, MAX_HASHES + 1, 2):
            trial = HashTables.drawn(queries.shape[1], num_tables, num_hashes, width)
            trial = trial.centered(sample_rows) if is_centered else trial
            probes = trial.probed_buckets(queries)
            required_probes = [
                _count_required_probes(query_probes, trial.buckets(x))
                for query_probes, x in zip(probes, neighbors)
            ]
            num_probes = max(
                num_tables,
                int(
                    np.quantile(
                        np.concatenate(required_probes), target_recall, method="higher"
                    )
                ),
            )
            if num_probes > trial.probes:
                return
            collision_rate = (
                _count_collisions(probes[:, :num_probes], trial.buckets(sample_rows))
                / len(queries)
                / len(sample_rows)
            )
            yield PROBE_COST * num_probes + collision_rate * row_count, replace(
                trial, probes=num_probes
            )

    fallback = np.inf, HashTables.drawn(queries.shape[1], 1, 0, width)
    return min(
        [*run_trials(False), *run_trials(True), fallback], key=lambda trial: trial[0]
    )[1]


def _count_collisions(probes: np.ndarray, buckets: np.ndarray) -> int:
    """Count the (probe, point) pairs that share a bucket, across all tables."""
    probes = np.sort(probes, axis=None)
    buckets = np.sort(buckets, axis=None)
    return (
        np.searchsorted(probes, buckets, "right") - np.searchsorted(probes, buckets)
    ).sum()


def _count_required_probes(probes: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Count the probes needed to find each point in any table, or ``len(probes) + 1`` on a miss."""
    order = np.argsort(probes)
    positions = order.take(np.searchsorted(probes[order], buckets), mode="clip")
    return 1 + np.where(probes[positions] == buckets, positions, len(probes)).min(
        axis=1
    )
