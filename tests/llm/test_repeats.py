"""Test suffix sorting and substring deduplication against brute force."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from spokeflow.llm import queries, repeats, suffix_sort
from spokeflow.llm.repeats import extract_duplicate_spans, deduplicate_substrings
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    same_rows,
    read_sample_rows,
)


def brute_force(rows: list[tuple], min_length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [hash(x[i : i + min_length]) for i in range(len(x) - min_length + 1)]
        for x in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        is_duplicate = np.zeros(len(text), bool)
        for i, window in enumerate(doc_windows):
            if counts[window] > 1:
                is_duplicate[i : i + min_length] = True
        boundaries = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).tolist()
        retained_bytes = np.frombuffer(text, np.uint8)[~is_duplicate].tobytes()
        results.append(
            (
                doc_id,
                len(text),
                list(zip(boundaries[::2], boundaries[1::2])),
                retained_bytes,
            )
        )
    return results


def repeated_words_mask(rows: list[tuple], ngram_size: int) -> list[np.ndarray]:
    """Return a mask per text marking the bytes covered by word n-grams that occur more than once."""
    texts = [(text or "").encode() for _, text in rows]
    words = [text.split() for text in texts]
    ngrams = [
        [b" ".join(x[i : i + ngram_size]) for i in range(len(x) - ngram_size + 1)]
        for x in words
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    masks = []
    for text, doc_ngrams in zip(texts, ngrams):
        word_spans = [word.span() for word in re.finditer(rb"\S+", text)]
        masks.append(np.zeros(len(text), bool))
        for i, ngram in enumerate(doc_ngrams):
            if counts[ngram] > 1:
                masks[-1][word_spans[i][0] : word_spans[i + ngram_size - 1][1]] = True
    return masks


def repeated_passage_rows() -> list[tuple]:
    passage = random_text(1, 50, "abcdé")
    short_passage = random_text(2, 49, "abcde")
    split_words = random_text(3, 60).split()
    long_words = [word * 40 for word in random_text(4, 55).split()]
    return [
        *((1, f"X {passage} Y"), (2, "Z\t" + passage.replace(" ", "\r\n", 9))),
        *(
            (3, f"U {short_passage} V"),
            (4, f"W {short_passage}"),
            (5, "q " * 50),
            (6, "r " * 51),
        ),
        *(
            (7, " ".join(split_words[:30])),
            (8, " ".join(split_words[30:])),
            (9, " ".join(split_words)),
        ),
        *(
            (10, f"x{passage}"),
            (11, " ".join(long_words)),
            (12, "\n".join(long_words)),
            (13, "s t " * 9000),
        ),
        *((14, "u" * 500 + " v"), (15, " " * 70)),
        *edge_case_rows(),
    ]


def cut(spark, rows: list[tuple], *args) -> list[tuple]:
    results = extract_duplicate_spans(documents(spark, rows), *args).collect()
    return [
        (x.doc_id, x.n_bytes, list(map(tuple, x.spans)), bytes(x.kept)) for x in results
    ]


def test_difference_cover_generates_all_residues():
    cover = suffix_sort.COVER
    period = suffix_sort.PERIOD
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("seed", range(6))
def test_suffix_array_and_prefix_comparisons_match_brute_force(seed, monkeypatch):
    monkeypatch.setattr(suffix_sort, "BUCKET_SUFFIXES", 300)
    rng = random.Random(seed)
    binary_motif = bytes(rng.choices(b"\0\xff", k=700))
    motifs = [rng.randbytes(700), b"\0" * 700, b"ab" * 350, binary_motif]
    text = b"".join(rng.choice(motifs)[: rng.randint(1, 700)] for _ in range(14))
    sorter = suffix_sort.SuffixSorter(np.frombuffer(text, np.uint8))
    buckets = list(sorter.sorted_buckets(np.arange(len(text))))
    suffix_array = np.concatenate(buckets)
    assert len(buckets) > 1 and suffix_array.tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )
    for length in (1, 63, 64, 128, 129, 190, 191, 192, 318, 319, 400, 574, 575):
        valid_starts = suffix_array[suffix_array + length <= len(text)]
        for left, right in (
            (valid_starts[1:], valid_starts[:-1]),
            (valid_starts[3:], valid_starts[:-3]),
        ):
            expected = [
                text[a : a + length] == text[b : b + length]
                for a, b in zip(left, right)
            ]
            assert sorter.share_prefix(left, right, length).tolist() == expected


def test_prefix_comparison_detects_single_byte_difference_at_any_offset():
    text = random.Random(0).randbytes(400)
    variants = [
        text[:i] + bytes([text[i] ^ 1]) + text[i + 1 :] + b"-" for i in range(400)
    ]
    sorter = suffix_sort.SuffixSorter(
        np.frombuffer(b"".join([text, *variants]), np.uint8)
    )
    assert not sorter.share_prefix(
        np.zeros(400, int), 400 + 401 * np.arange(400), 400
    ).any()


def test_spans_match_brute_force_for_duplicates_overlaps_and_edge_cases(spark):
    passage = random_text(1, 200, "abcdef")[:400]
    short_passage = random_text(2, 200, "abcdef")[:399]
    rows = [
        *(
            (1, f"X{passage}Y"),
            (2, f"Z{passage}"),
            (3, f"X{short_passage}Y"),
            (4, f"Z{short_passage}W"),
        ),
        *(
            (5, "q" * 400),
            (6, "r" * 401),
            (7, "st" * 40_000),
            (8, random_text(3, 70) * 2),
        ),
        *(
            (9, random_text(4, 150)[:300]),
            (10, random_text(4, 150)[300:600]),
            (11, random_text(4, 150)[:600]),
        ),
        *(
            (
                100 + n,
                random_text(n, 40 + n) + random_text(50, 100) + random_text(60 + n, 30),
            )
            for n in range(10, 30)
        ),
        *edge_case_rows(),
    ]
    actual = cut(spark, rows)
    assert same_rows(actual, brute_force(rows, 400))
    spans_by_doc = {doc_id: spans for doc_id, _, spans, _ in actual}
    assert [spans_by_doc[n] for n in (1, 3, 5, 6, 11)] == [
        [(1, 401)],
        [],
        [],
        [(0, 401)],
        [],
    ]


def test_splits_oversized_buckets_until_within_limit(spark):
    shared = random_text(1, 12)
    rows = [
        (n, random_text(n % 50, 9, "ab") + shared[n % 7 :] + random_text(n, 9, "ab"))
        for n in range(120)
    ]
    assert same_rows(cut(spark, rows, 30, 16), brute_force(rows, 30))


def test_selects_only_unresolved_suffixes_for_sorting():
    rng = random.Random(0)
    line = rng.randbytes(399)
    passage = rng.randbytes(402)
    text = b"a" + line + b"b" + line + b"c" + passage + b"d" + passage + b"e"
    data = np.frombuffer(text, np.uint8)
    starts = np.arange(len(text) - 399)
    is_repeat = np.zeros(len(text), bool)
    for known_repeats in ([], [801, 802, 803]):
        is_repeat[known_repeats] = True
        unresolved = repeats._find_unresolved_suffixes(data, starts, is_repeat, 400)
        assert unresolved.tolist() == [801, 802, 803, 1204, 1205, 1206]
    is_repeat[1204:1206] = True
    assert repeats._find_unresolved_suffixes(data, starts, is_repeat, 400).tolist() == [
        803,
        1206,
    ]


def test_distinguishes_suffixes_with_hash_collisions():
    # The halves of a Thue-Morse sequence have the same polynomial hash.
    data = np.bitwise_count(np.arange(4096)) & 1
    starts = np.array([0, 2048])
    assert repeats._find_unresolved_suffixes(
        data, starts, np.zeros(4096, bool), 2048
    ).tolist() == [0, 2048]
    assert not repeats._shares_prefix_with_neighbor(data, starts, 2048).any()


def test_preserves_short_common_line_unless_in_duplicate_passage(spark, either_limits):
    line = random_text(1, 50)
    rows = [(n, f"{random_text(10 + n % 28, 40)}{line}") for n in range(30)]
    rows += [(n, random_text(100 + n, 100)) for n in range(30, 40)]
    actual = cut(spark, rows)
    assert same_rows(actual, brute_force(rows, 400))
    assert sorted(doc_id for doc_id, _, spans, _ in actual if spans) == [0, 1, 28, 29]


def test_deduplication_preserves_columns_and_utf8_boundaries(spark):
    passage = random_text(1, 100)
    docs_df = documents(
        spark, [(1, f"a{passage}é!"), (2, f"b{passage}è?"), (3, None), (4, "short")]
    )
    deduplicated_df = deduplicate_substrings(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(1, "a!"), (2, "b?"), (3, None), (4, "short")]
    assert same_rows(deduplicated_df.select("doc_id", "text").collect(), expected)


def assert_repeats_removed_by_bytes_and_words(
    spark, rows: list[tuple], ngram_size: int
) -> None:
    expected = []
    reference_results = zip(
        rows, brute_force(rows, 400), repeated_words_mask(rows, ngram_size)
    )
    for (doc_id, text), (_, _, spans, _), is_duplicate in reference_results:
        for start, end in spans:
            is_duplicate[start:end] = True
        retained_text = (
            text
            and np.frombuffer(text.encode(), np.uint8)[~is_duplicate].tobytes().decode()
        )
        expected.append((doc_id, retained_text))
    deduplicated_df = deduplicate_substrings(documents(spark, rows), words=ngram_size)
    assert same_rows(deduplicated_df.select("doc_id", "text").collect(), expected)


def test_removes_repeated_ngrams_regardless_of_byte_length_and_whitespace(spark):
    assert_repeats_removed_by_bytes_and_words(spark, repeated_passage_rows(), 50)


def test_preserves_texts_below_word_threshold(spark):
    assert_repeats_removed_by_bytes_and_words(
        spark, [(1, " " * 70), (2, random_text(1, 30)), (3, "\n" * 70)], 50
    )


def test_splits_oversized_word_buckets(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_PIECES", 16)
    shared = random_text(1, 9)
    rows = [
        (n, f"{random_text(2 + n % 70, 5)} {shared} {random_text(100 + n, 9)}")
        for n in range(100)
    ]
    assert_repeats_removed_by_bytes_and_words(spark, rows, 10)


def test_marks_repeated_ngrams_without_removing_them(spark):
    rows, expected = repeated_passage_rows(), []
    for (doc_id, _, _, retained_bytes), is_marked in zip(
        brute_force(rows, 400), repeated_words_mask(rows, 50)
    ):
        boundaries = np.flatnonzero(
            np.diff(is_marked, prepend=False, append=False)
        ).tolist()
        expected.append(
            (doc_id, retained_bytes, list(zip(boundaries[::2], boundaries[1::2])))
        )
    marked_rows = extract_duplicate_spans(
        documents(spark, rows), marked_words=50
    ).collect()
    actual = [
        (x.doc_id, bytes(x.kept), list(map(tuple, x.passages))) for x in marked_rows
    ]
    assert same_rows(actual, expected)
    assert (6, b"r " * 51, [(0, 101)]) in actual


def test_handles_empty_table(spark):
    assert cut(spark, []) == []


def test_report_matches_brute_force_on_sample_documents(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    marked_byte_counts = [
        int(is_marked.sum()) for is_marked in repeated_words_mask(rows, 50)
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
            marked_count,
        )
        for (doc_id, size, spans, retained_bytes), marked_count in zip(
            brute_force(rows, 400), marked_byte_counts
        )
    ]
    assert same_rows(
        queries.repeated_text_report(spark, sample_dir).collect(), expected
    )
