"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (LSH).

The masks follow Pagh, "Locality-sensitive hashing without false negatives" (2016): any two
fingerprints within the Hamming radius are equal under at least one mask. Fingerprints are
deduplicated before the search. Each task compares the members of its buckets and emits only a
spanning forest of the matches, so a duplicate group is never expanded into all of its pairs.
"""

import random
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.arrays import run_start_mask
from spokeflow.llm.corpus import document_key, with_document_key, sanitize_text
from spokeflow.operators.graph import connected_components
from spokeflow.operators.joins import lookup_join
from spokeflow.operators.ordered import top_per_key
from spokeflow.runtime.workspace import (
    Materializer,
    materialize_with_metrics,
    step_tables,
    stored,
)

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHINGLE_SEED = 42
BITS = 64

# Buckets larger than this are salted, and each pair of salts is compared independently.
FINGERPRINTS_PER_SALT = 1024

# Approximate number of bucket entries that a task compares at once.
BLOCK_ENTRIES = 1 << 15

# Long texts are processed in chunks of at most this many shingles.
_MAX_SHINGLES_PER_CHUNK = (1 << 16) - 1


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the row's connected component, where edges join
    fingerprints within Hamming distance ``max_distance``.

    Text shorter than a shingle forms a single shingle, and long text is never truncated. Null or
    blank text has fingerprint 0, and tied bits are 0. Duplicate rows are all returned. Rows with a
    null id are clustered normally but never supply a group's id. Empty input returns no rows. Other
    columns are ignored.
    """
    groups = _assign_duplicate_groups(documents, shingle_words, max_distance)
    return groups.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def without_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept. Ties are broken by a hash of the row contents.
    """
    groups = _assign_duplicate_groups(documents, shingle_words, max_distance)
    duplicate_keys = (
        groups.groupBy("key", (F.col("key") == F.col("leader")).alias("leads"))
        .count()
        .filter("count > 1 OR NOT leads")
        .drop("count")
    )
    duplicate_keys, (num_duplicate_leaders,) = materialize_with_metrics(
        duplicate_keys, F.count_if("leads"), keep=stored
    )
    flagged = lookup_join(with_document_key(documents), duplicate_keys, ["key"])
    deduped = flagged.filter("leads IS NULL").select("row")
    if num_duplicate_leaders:
        order = [F.xxhash64(F.to_json("row"))]
        deduped = deduped.union(
            top_per_key(flagged.filter("leads"), ["key"], order, 1, "n").select("row")
        )
    return deduped.select("row.*")


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader`` (its group's canonical key)."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprinted = stored(documents.select(document_key().alias("key"), fingerprint))
    min_key = F.min(F.struct(F.col("key.doc_id").isNull().alias("is_unnamed"), "key"))
    exact_groups = fingerprinted.groupBy("fingerprint").agg(
        min_key.alias("first"), F.count("*").alias("copies")
    )
    exact_groups = stored(exact_groups)
    components = cluster_fingerprints(exact_groups.select("fingerprint"), max_distance)

    component = F.coalesce("component", "fingerprint")
    members = exact_groups.join(components, "fingerprint", "left")
    members = members.filter("copies > 1 OR component IS NOT NULL")
    members = stored(
        members.select("fingerprint", "first", component.alias("component"))
    )
    leaders = members.groupBy("component").agg(F.min("first")["key"].alias("leader"))
    leader_lookup = lookup_join(members, leaders, ["component"]).select(
        "fingerprint", "leader"
    )
    leader = F.coalesce("leader", "key")
    return lookup_join(fingerprinted, leader_lookup, ["fingerprint"]).withColumn(
        "leader", leader
    )


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long: the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = b"".join(
            _compute_fingerprint(text.as_py(), shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(values, np.int64))

    return compute_fingerprints(sanitize_text(text).cast("binary"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SHINGLE_SEED)
    )
    votes = np.zeros(BITS, np.int64)
    while len(chunk := np.fromiter(islice(hashes, _MAX_SHINGLES_PER_CHUNK), np.uint64)):
        bit_counts = (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        votes += 2 * bit_counts.astype(np.int64) - len(chunk)
    return np.packbits(votes > 0).tobytes()


def build_covering_masks(radius: int) -> list[int]:
    """Build masks, as signed longs, such that any ``radius`` bits are all cleared by some mask.

    Each bit position is assigned a vector of ``radius + 1`` bits. Mask v keeps the positions whose
    vector has an odd inner product with v. For any ``radius`` vectors, some v is orthogonal to all.
    """
    vectors = range(1, 2 << radius)
    shuffled = random.Random(0).sample(vectors, len(vectors))
    position_vectors = np.resize(shuffled, BITS)
    mask_bits = np.bitwise_count(np.bitwise_and.outer(vectors, position_vectors)) & 1
    return np.packbits(mask_bits).view(np.int64).tolist()


def cluster_fingerprints(
    fingerprints: DataFrame, radius: int, rows_per_salt: int = FINGERPRINTS_PER_SALT
) -> DataFrame:
    """Return the ``component`` of each distinct ``fingerprint`` with a neighbor in the radius."""
    with step_tables(fingerprints.sparkSession) as keep:
        entries, num_entries = _build_bucket_entries(
            fingerprints, radius, rows_per_salt, keep
        )
        edges = (
            entries.withColumn(
                "block", F.pmod("bucket", F.lit(1 + num_entries // BLOCK_ENTRIES))
            )
            .groupBy("block")
            .applyInArrow(
                lambda block: _find_spanning_edges(block, radius), "src long, dst long"
            )
        )
        components = connected_components(keep(edges))
    fingerprint = F.explode(F.array("node", "component")).alias("fingerprint")
    return components.select(fingerprint, "component").distinct()


def _build_bucket_entries(
    fingerprints: DataFrame, radius: int, rows_per_salt: int, keep: Materializer
) -> tuple[DataFrame, int]:
    """Return (bucket, fingerprint) rows and their count, splitting skewed buckets by salt pair."""
    masks = F.array(
        *(F.lit(mask).cast("long") for mask in build_covering_masks(radius))
    )
    bucket = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    entries = fingerprints.withColumn("mask", F.explode(masks))
    entries = entries.select(bucket.alias("bucket"), "fingerprint")

    sizes = entries.groupBy("bucket").count()
    sizes = sizes.withColumn("lanes", F.ceil(F.col("count") / rows_per_salt))
    skewed_buckets, (num_entries, max_salts) = materialize_with_metrics(
        sizes,
        F.sum(F.col("count") * F.col("lanes")),
        F.max("lanes"),
        keep=lambda df: keep(df.filter("lanes > 1").drop("count")),
    )
    if (max_salts or 1) == 1:
        return entries, num_entries or 0
    num_salts = F.coalesce("lanes", F.lit(1))
    salt = F.pmod(F.xxhash64("fingerprint"), num_salts)
    other_salt = F.col("other")
    salted_bucket = F.xxhash64(
        "bucket", F.least(salt, other_salt), F.greatest(salt, other_salt)
    )
    entries = lookup_join(entries, skewed_buckets, ["bucket"])
    entries = entries.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return entries.select(salted_bucket.alias("bucket"), "fingerprint"), num_entries


def _find_spanning_edges(block: pa.Table, radius: int) -> pa.Table:
    """Link each fingerprint to the smallest one in its connected component within this block."""
    order = np.argsort(block["bucket"].to_numpy())
    buckets = block["bucket"].to_numpy()[order]
    values = block["fingerprint"].to_numpy()[order]
    nodes, node_indices = np.unique(values, return_inverse=True)
    roots = np.arange(len(nodes))
    for left, right in _find_near_pairs(buckets, values.view(np.uint64), radius):
        roots = _union_components(roots, node_indices[left], node_indices[right])
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"src": nodes[non_roots], "dst": nodes[roots[non_roots]]})


def _find_near_pairs(
    buckets: np.ndarray, values: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield same-bucket index pairs within the Hamming radius, in order of increasing index gap."""
    is_start = np.append(run_start_mask(buckets), True)
    left, gap = np.flatnonzero(~is_start[1:]), 1
    while len(left):
        matches = left[np.bitwise_count(values[left] ^ values[left + gap]) <= radius]
        yield matches, matches + gap
        gap += 1
        left = left[~is_start[left + gap]]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
