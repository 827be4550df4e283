"""Test that sequence packing cuts match brute force and packed pieces round-trip exactly."""

import random
import zlib
from itertools import combinations, groupby, pairwise
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from spokeflow.llm import packing, queries
from spokeflow.llm.arrays import to_binary_array, byte_view
from spokeflow.llm.word_encoder import WordEncoder, resolve_tokenizer_path
from spokeflow.runtime.files import HadoopFiles
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    same_rows,
    read_sample_rows,
)


@pytest.fixture(scope="module")
def location():
    return resolve_tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(spark, location):
    tokenizer = Tokenizer.from_str(HadoopFiles(spark).read_text(location))

    def encode(text: str | None) -> bytes:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return np.array([*ids, 1], "<u4").tobytes()

    return encode


def validate_and_sort_pieces(pieces, max_length: int) -> list:
    """Return pieces sorted by position, asserting each sequence is contiguous and fits ``max_length``."""
    pieces = pieces.orderBy("sequence_id", "offset").collect()
    for _, sequence_pieces in groupby(pieces, lambda piece: piece.sequence_id):
        token_count = 0
        for piece in sequence_pieces:
            assert piece.offset == token_count and piece.length > 0
            token_count += piece.length
        assert token_count <= max_length
    return pieces


@pytest.mark.parametrize("seed", range(20))
def test_optimal_cuts_minimize_cost(seed):
    rng = random.Random(seed)
    positions = np.cumsum([0, *(rng.randint(1, 10) for _ in range(11))])
    penalties = dict(zip(positions.tolist(), rng.choices([0, 3, 14], k=12)))

    def compute_cost(cuts) -> float:
        padding = [10 - (b - a) for a, b in pairwise(cuts)]
        return (
            sum(padding) + sum(map(penalties.get, cuts[1:]))
            if min(padding) >= 0
            else np.inf
        )

    actual = packing.find_optimal_cuts(
        positions, np.array(list(penalties.values())), 10
    )
    interior_cuts = (
        cuts for size in range(11) for cuts in combinations(positions[1:-1], size)
    )
    assert (actual[0], actual[-1]) == (0, positions[-1])
    assert compute_cost(actual) == min(
        compute_cost([0, *cuts, positions[-1]]) for cuts in interior_cuts
    )


@pytest.mark.parametrize("choices", [[0], [0, 16, 16, 16, 64], range(200)])
def test_breaks_ties_by_latest_cut(choices):
    rng = random.Random(0)
    positions = np.cumsum([0, *(rng.randint(1, 12) for _ in range(2000))])
    penalties = rng.choices(choices, k=len(positions))
    costs = [0]
    paths = [[0]]
    for i in range(1, len(positions)):
        candidates = np.flatnonzero(positions[:i] >= positions[i] - 100)
        best = min(reversed(candidates), key=costs.__getitem__)
        costs.append(costs[best] + 100 + penalties[i])
        paths.append([*paths[best], positions[i]])
    assert (
        packing.find_optimal_cuts(positions, np.array(penalties), 100).tolist()
        == paths[-1]
    )


def test_batches_uncached_words_into_few_tokenizer_inputs(spark, location, ids_of):
    encoder = WordEncoder(HadoopFiles(spark).read_text(location))
    text = random_text(1, 5000)
    encoder.tokenizer = tokenizer_spy = Mock(wraps=encoder.tokenizer)
    ids, _ = encoder.encode(*byte_view(pa.array([text])))
    assert ids.tobytes() == ids_of(text)[:-4]
    assert (
        sum(
            len(call.args[0]) for call in tokenizer_spy.encode_batch_fast.call_args_list
        )
        < 50
    )


def test_letters_split_by_normalization_match_reference_ids(spark, location, ids_of):
    # Normalization decomposes U+0958 into a letter and a combining mark, which are encoded separately.
    texts = ["one", "a\u0958b", " İz", "\nΟΔΟΣ", "", " ", "two"]
    encoder = WordEncoder(HadoopFiles(spark).read_text(location))
    actual = to_binary_array(*encoder.encode(*byte_view(pa.array(texts))))
    assert actual.to_pylist() == [ids_of(text)[:-4] for text in texts]


def test_cuts_prefer_document_then_sentence_boundaries(spark, location):
    rows = [(1, "a a a a"), (2, "b . b b ."), (3, "c c c c . c c c c .")]
    pieces_df = packing.pack_documents(
        documents(spark, rows), location, 1, packing.PackingConfig(length=8)
    )
    actual = [
        (x.doc_id, x.start, x.length, x.offset)
        for x in validate_and_sort_pieces(pieces_df, 8)
    ]
    assert actual == [(1, 0, 5, 0), (2, 0, 6, 0), (3, 0, 5, 0), (3, 5, 6, 0)]


def test_edge_cases_round_trip_in_order_regardless_of_partitioning(
    spark, location, ids_of
):
    rows = [
        *((n * n, random_text(n, 5 * (n % 40))) for n in range(400)),
        (7, "x " * 900),
        *edge_case_rows(),
    ]
    docs_df = documents(spark, rows)
    config = packing.PackingConfig(length=256)
    pieces = validate_and_sort_pieces(
        packing.pack_documents(docs_df, location, 1, config, stretch_bytes=150_000), 256
    )
    reassembled = []
    for piece in pieces:
        if piece.start == 0:
            reassembled.append([piece.doc_id, 4 * piece.doc_tokens, b""])
        assert (piece.doc_id, 4 * piece.start) == (
            reassembled[-1][0],
            len(reassembled[-1][2]),
        )
        reassembled[-1][2] += piece.ids
    assert same_rows(
        reassembled, [(n, len(ids_of(text)), ids_of(text)) for n, text in rows]
    )
    doc_ids = [doc_id for doc_id, _, _ in reassembled]
    assert doc_ids[:2] == [None, None] and doc_ids[2:] == sorted(doc_ids[2:])
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 3
    assert pieces == validate_and_sort_pieces(
        packing.pack_documents(docs_df.repartition(5), location, 1, config, 150_000),
        256,
    )


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [(0, 1, 2, b"bbbbcccc"), (0, 0, 1, b"aaaa"), (1, 0, 2, b"ddddeeee")]
    pieces_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    expected = [(0, b"aaaabbbbcccc\x07\0\0\0", [1, 2]), (1, b"ddddeeee", [2])]
    assert (
        sorted(packing.assemble_sequences(pieces_df, pad_id=7, length=4).collect())
        == expected
    )


def test_handles_empty_table(spark, location):
    assert packing.pack_documents(documents(spark, []), location, 1).collect() == []


def test_sample_documents_pack_with_low_padding_overhead(spark, sample_dir, ids_of):
    ids_by_doc = {
        n: ids_of(text)
        for n, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    }
    pieces = validate_and_sort_pieces(queries.packed_pieces(spark, sample_dir), 2048)
    for doc_id, start, length, checksum, *_ in pieces:
        assert checksum == zlib.crc32(
            ids_by_doc[doc_id][4 * start : 4 * (start + length)]
        )
    token_count = sum(piece.length for piece in pieces)
    assert 4 * token_count == sum(map(len, ids_by_doc.values()))
    assert token_count > 0.985 * 2048 * len({piece.sequence_id for piece in pieces})
