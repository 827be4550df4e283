"""Test BPE encoding with chunk reuse, and decoding, against the tokenizers library."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from spokeflow.llm import bpe, queries, word_encoder
from spokeflow.llm.arrays import to_binary_array, byte_view
from spokeflow.runtime.files import HadoopFiles
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    same_rows,
    read_sample_rows,
)

TEXT_FRAGMENTS = [
    *(
        "a",
        "The",
        "hello",
        "J",
        "\u030c",
        "é",
        "日本",
        "🚲",
        "Σ",
        "12",
        "'",
        "'s",
        "'ll",
        "t",
    ),
    *(
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\r\n",
        "\t",
        "\u00a0",
        "\u0085",
        "\u2003",
        "\u3000",
    ),
    *(
        ".",
        ",",
        "!?",
        "...",
        "<",
        "<|endoftext|>",
        "<|startoftext|>",
        "\x00",
        "\x1c",
        "\x7f",
    ),
]


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(1)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 150)))
        for _ in range(count)
    ]


def read_tokenizer_definition(spark, name: str) -> str:
    return HadoopFiles(spark).read_text(word_encoder.resolve_tokenizer_path(name))


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> bytes:
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


@pytest.fixture(scope="module")
def location():
    return word_encoder.resolve_tokenizer_path(queries.ENCODING_TOKENIZER)


@pytest.fixture(scope="module")
def library(spark):
    return Tokenizer.from_str(
        read_tokenizer_definition(spark, queries.ENCODING_TOKENIZER)
    )


@pytest.mark.parametrize(
    "name", [queries.ENCODING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def test_word_encoder_matches_full_text_encoding(spark, name, monkeypatch):
    monkeypatch.setattr(word_encoder, "KEPT_WORDS", 500)
    encoder = word_encoder.WordEncoder(read_tokenizer_definition(spark, name))
    texts = generate_edge_case_texts(1200)
    for batch in (texts[:600], texts[600:], [""], []):
        actual = to_binary_array(
            *encoder.encode(*byte_view(pa.array(batch, pa.string())))
        )
        assert actual.to_pylist() == [
            reference_token_ids(encoder.tokenizer, text) for text in batch
        ]


def test_chunk_boundaries_are_shift_invariant():
    def split_chunks(text: str) -> list[bytes]:
        data, offsets = byte_view(pa.array([text]))
        return to_binary_array(
            data, bpe.chunk_offsets(data, offsets, bpe.CHUNK_BYTES)
        ).to_pylist()

    chunks = split_chunks(random_text(1, 9000))
    assert len(chunks) > 50 and set(chunks[2:-2]) <= set(
        split_chunks(f"x {random_text(1, 9000)} y")
    )


@pytest.mark.parametrize("chunk_bytes", [3, 40, bpe.CHUNK_BYTES])
def test_encoding_matches_reference_across_chunk_boundaries(
    spark, location, library, chunk_bytes
):
    texts = generate_edge_case_texts(300)
    texts += [a + b for a, b in zip(texts, texts[100:])] + [
        random_text(2, 4000).replace(" ", "")
    ]
    rows = [*enumerate([*texts, "a" * 20_000, " \n" * 5000 + "x"]), *edge_case_rows()]
    encoded_df = bpe.encode(
        documents(spark, rows), location, chunk_bytes, round_trip=True
    )
    actual = [(doc_id, bytes(ids), text) for doc_id, ids, text in encoded_df.collect()]
    assert same_rows(
        actual,
        [(n, reference_token_ids(library, text), text or "") for n, text in rows],
    )


def test_decoding_arbitrary_ids_matches_reference(spark, location, library):
    rng = random.Random(2)
    id_lists = [rng.choices([*range(300), 50256, 70_000], k=30) for _ in range(200)]
    id_lists += [list(range(50_257)), []]
    rows = [(n, np.array(ids, "<u4").tobytes()) for n, ids in enumerate(id_lists)]
    encoded_df = spark.createDataFrame([*rows, (None, None)], "doc_id long, ids binary")
    expected = enumerate(
        library.decode(ids, skip_special_tokens=False) for ids in id_lists
    )
    assert same_rows(
        bpe.decode(encoded_df, location).collect(), [*expected, (None, "")]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, location, rows):
    assert bpe.encode(documents(spark, rows), location).collect() == [
        (n, b"") for n, _ in rows
    ]


def test_round_trip_report_matches_reference_on_sample_documents(
    spark, sample_dir, library
):
    expected = []
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        ids = reference_token_ids(library, text)
        digests = [
            hashlib.sha256(data).hexdigest() for data in (ids, (text or "").encode())
        ]
        expected.append((doc_id, len(ids) // 4, *digests))
    assert same_rows(queries.token_round_trip(spark, sample_dir).collect(), expected)
