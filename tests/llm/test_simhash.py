"""Test SimHash fingerprints, covering masks and near-duplicate groups against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from spokeflow.llm import queries, simhash
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    same_rows,
    read_sample_rows,
)


def fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingle_starts = range(max(len(words) - 3, min(len(words), 1)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42)
        for i in shingle_starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def group_by_hamming_distance(
    fingerprints: set[int], radius: int
) -> dict[int, frozenset]:
    groups = {value: frozenset([value]) for value in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (left ^ right).bit_count() <= radius:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def brute_force(rows: list[tuple]) -> list[tuple]:
    fingerprint_rows = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    groups = group_by_hamming_distance({value for _, value in fingerprint_rows}, 4)
    rows_with_id = [
        (doc_id, value) for doc_id, value in fingerprint_rows if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (n for n, other in rows_with_id if other in groups[value]), default=None
            ),
        )
        for doc_id, value in fingerprint_rows
    ]


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_masks_cover_all_bit_differences_within_radius(radius):
    bit_combinations = combinations([1 << bit for bit in range(64)], radius)
    uncovered = np.fromiter(map(sum, bit_combinations), np.uint64)
    masks = np.array(simhash.build_covering_masks(radius)).view(np.uint64)
    for mask in masks:
        uncovered = uncovered[uncovered & mask != 0]
    assert not len(uncovered) and np.bitwise_count(masks).min() >= 32


@pytest.mark.parametrize("lane_size", [simhash.FINGERPRINTS_PER_SALT, 8])
def test_clustering_matches_brute_force_for_chains_and_dense_clusters(spark, lane_size):
    rng = random.Random(1)

    def flip_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(63), num_bits))

    chain = [rng.getrandbits(63)]
    for step in range(60):
        chain.append(flip_bits(chain[-1], 5 if step == 40 else 4))
    fingerprints = {*chain, *(flip_bits(12345, rng.randint(0, 6)) for _ in range(300))}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    ).checkpoint()
    expected = [
        (x, min(group))
        for x, group in group_by_hamming_distance(fingerprints, 4).items()
        if len(group) > 1
    ]
    assert same_rows(
        simhash.cluster_fingerprints(fingerprints_df, 4, lane_size).collect(), expected
    )


def test_groups_duplicates_near_duplicates_and_edge_cases(spark):
    text = random_text(1, 3000)
    rows = [
        *((50 - n, text.replace(" ", f" {n} ", 1 + n % 2)) for n in range(8)),
        *(
            (60, "One Two"),
            (61, " one\t\x0btwo "),
            (62, "ÉTÉ"),
            (63, "été"),
            (64, "a b c d e"),
        ),
        *edge_case_rows(),
    ]
    actual = simhash.find_near_duplicate_groups(documents(spark, rows)).collect()
    assert same_rows([(a, b % (1 << 64), c) for a, b, c in actual], brute_force(rows))
    component_ids = {row.doc_id: row.component_id for row in actual}
    assert [component_ids[n] for n in (50, 61, 63, 9002)] == [43, 60, 63, 9000]


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = documents(
        spark, [(2, random_text(1, 50)), (1, random_text(1, 50)), *edge_case_rows()]
    )
    deduplicated_df = simhash.without_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [1, 9000, None, 9004, 9004, 9006, -9007, 9008]
    assert same_rows(deduplicated_df.select("doc_id").collect(), zip(expected))


def test_handles_empty_table(spark):
    assert simhash.without_near_duplicates(documents(spark, [])).collect() == []


def test_report_matches_brute_force_on_sample_documents(spark, sample_dir):
    expected = brute_force(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    actual = queries.near_duplicate_report(spark, sample_dir).collect()
    assert same_rows(actual, [(a, f"{b:016x}", c) for a, b, c in expected])
