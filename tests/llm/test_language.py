"""Test language identification against a reference scorer and on held-out documents."""

import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import regex

from spokeflow.llm import language, queries
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    read_sample_rows,
    table,
)

SCHEMA = "doc_id long, text string, lang string"
TRAINING_ROWS = [
    (1, random_text(1, 400, "abcdef") + " Shared", "aa"),
    (2, random_text(2, 400, "defghé") + " shared, shared", "bb"),
    (3, random_text(3, 400, "абвгд"), "cc"),
    (3, random_text(3, 400, "абвгд"), "cc"),
    (4, "unlabelled xyz", None),
    (None, None, "aa"),
]


def words_of(text: str | None) -> list[str]:
    matches = regex.findall(r"[\p{L}\p{M}]+", (text or "").replace("İ", "i").lower())
    return [word for word in matches if regex.search(r"\p{L}", word)]


def extract_features(word: str, level: int) -> list[str]:
    padded = f" {word} " if level > 1 else word
    return (
        [padded[i : i + level] for i in range(len(padded) - level + 1)]
        if level
        else [word]
    )


def build_reference_scorer(rows: list[tuple]):
    counts = defaultdict(Counter)
    weights = defaultdict(dict)
    languages = ["aa", "bb", "cc"]
    for _, text, lang in rows:
        for level in range(6) if lang else ():
            for word in words_of(text):
                counts[lang, level].update(extract_features(word, level))
    for (lang, level), feature_counts in counts.items():
        total = feature_counts.total()
        for feature, count in feature_counts.items():
            weights[level, feature][lang] = math.log(
                count / total / language.UNSEEN_RELATIVE_FREQUENCY
            )

    def identify(text: str | None) -> tuple:
        words = words_of(text)
        totals = Counter()
        known_count = 0
        for word in words:
            for level in (0, 5, 4, 3, 2, 1):
                keys = [(level, feature) for feature in extract_features(word, level)]
                if hits := [weights[key] for key in keys if key in weights]:
                    for label in languages:
                        totals[label] += sum(hit.get(label, 0) for hit in hits) / len(
                            hits
                        )
                    known_count += 1
                    break
        if not words:
            return "und", 0.0
        odds = [math.exp(totals[label] / len(words)) for label in languages]
        return languages[odds.index(max(odds))], max(odds) / sum(
            odds
        ) * known_count / len(words)

    return identify


@pytest.fixture(scope="module")
def model(spark):
    return language.fit_language_model(table(spark, TRAINING_ROWS, SCHEMA))


@pytest.mark.parametrize("broadcast_features", [language.MAX_BROADCAST_FEATURES, 10])
def test_matches_reference_for_known_words_backoff_and_edge_cases(
    spark, model, broadcast_features
):
    texts = [
        "SHARED",
        "abcabcabcabc",
        "ГД-ВБ",
        "12 ?!",
        "\u0301",
        "xyz",
        "漢字",
        "a" * 100_000,
    ]
    docs_df = documents(spark, [*enumerate(texts), *edge_case_rows()])
    predictions_df = language.identify_languages(docs_df, model, broadcast_features)
    actual = predictions_df.selectExpr("row.text", "struct(lang, score)").collect()
    identify = build_reference_scorer(TRAINING_ROWS)
    assert len(actual) == docs_df.count()
    for text, (lang, score) in actual:
        assert (lang, score) == pytest.approx(identify(text))
    predictions = dict(actual)
    assert [predictions[text].lang for text in texts[:5]] == [
        "bb",
        "aa",
        "cc",
        "und",
        "und",
    ]
    assert predictions["漢字"] == predictions["xyz"] == ("aa", 0.0)


def test_filter_drops_low_confidence_documents_and_sets_language(spark, model):
    rows = [(1, random_text(7, 30, "абвгд"), "aa"), (2, "漢字", "aa"), (3, None, "aa")]
    docs_df = table(spark, rows, SCHEMA)
    filtered_df = language.filter_known_languages(docs_df, model, 0.65)
    assert filtered_df.columns == docs_df.columns
    assert filtered_df.select("doc_id", "lang").collect() == [(1, "cc")]


def test_model_trained_on_empty_table_predicts_undetermined(spark):
    model = language.fit_language_model(table(spark, [], SCHEMA))
    predictions_df = language.identify_languages(
        documents(spark, [(1, "words")]), model
    )
    assert predictions_df.select("lang", "score").collect() == [("und", 0.0)]
    assert language.identify_languages(documents(spark, []), model).collect() == []


def test_join_based_scoring_handles_empty_table(spark, model):
    assert language.identify_languages(documents(spark, []), model, 10).collect() == []


def test_preaggregation_emits_one_row_per_word():
    words = pa.array(map(str, range(100_000)))
    counts = language._build_count_table(
        pa.repeat("aa", len(words)), 0, words, [1] * len(words)
    )
    totals = pa.Table.from_batches(language._preaggregate_counts([counts] * 20))
    assert totals["feature"].sort().to_pylist() == words.sort().to_pylist()
    assert totals["count"].unique().to_pylist() == [20]


def test_splits_words_on_non_letter_characters():
    texts = ["", *(f"Ab{chr(code)}Éd" for code in (*range(256), 0x301, 0x2019))]
    batch = pa.record_batch({"lang": ["aa"] * len(texts), "text": texts})
    totals = pa.Table.from_batches(
        language._preaggregate_counts(language._count_words([batch]))
    ).to_pydict()
    assert dict(zip(totals["feature"], totals["count"])) == Counter(
        words_of(" ".join(texts))
    )


def test_dictionary_encoding_deduplicates_words_per_block():
    texts = ["One, two. ONE", "", "12", "two three’s"] * 50
    encoded = language._dictionary_encode_words(
        pa.record_batch({"key": range(200), "text": texts})
    )
    words = encoded["words"].flatten().to_pylist()
    assert sorted(words) == ["one", "s", "three", "two"]
    indices_by_text = [
        memoryview(buffer).cast("i") for buffer in encoded["uses"].to_pylist()
    ]
    assert [[words[i] for i in indices] for indices in indices_by_text] == list(
        map(words_of, texts)
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = queries.document_languages(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert 0.15 < len(is_correct) / len(predictions) < 0.25 and sum(
        is_correct
    ) >= 0.97 * len(is_correct)
