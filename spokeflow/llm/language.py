"""Word-based language identification with backoff to progressively shorter character n-grams.

Based on Jauhiainen et al., "HeLI, a word-based backoff method for language identification" (2016).
A word in the model is scored by its log frequency in each language. An out-of-vocabulary word gets
the mean score of its longest n-grams in the model. A text's score is the mean over its words.

Small models are broadcast to avoid shuffling the texts. Large models are joined with the distinct
words of each block of texts. Both strategies produce the same scores.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.arrays import (
    to_binary_array,
    byte_view,
    gather_slices,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from spokeflow.llm.corpus import text_digest, sanitize_text
from spokeflow.operators.joins import lookup_join
from spokeflow.runtime.workspace import Materializer, step_tables, stored

UNDETERMINED = "und"

# Model level 0 holds whole words. Level n holds the n-grams of words padded with a space on each side.
MAX_NGRAM_SIZE = 5

# Minimum relative frequency, per language and level, for a feature to be included in the model.
MIN_RELATIVE_FREQUENCY = 1e-6

# Relative frequency assumed for a feature that the model only has for other languages.
UNSEEN_RELATIVE_FREQUENCY = 1e-7

# Longer words are scored by their n-grams.
MAX_WORD_CHARACTERS = 40

# Broadcast threshold, in model rows.
MAX_BROADCAST_FEATURES = 2_000_000

# Lookup order: whole words first, then n-grams from longest to shortest.
_BACKOFF_LEVELS = (0, *range(MAX_NGRAM_SIZE, 0, -1))

# Approximate amount of text tokenized at a time.
_SPLIT_BYTES = 256 << 10

# Target size of a block of texts sharing one word dictionary, and the cap on size * language count.
_BLOCK_BYTES = 12 << 20
_SCORING_BUDGET_BYTES = 64 << 20

# Translation table that lowercases ASCII letters and maps all other ASCII characters to spaces.
_ASCII_FOLDING = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
).lower()

# A task flushes its partial counts once they reach this many rows after aggregation.
_MAX_BUFFERED_COUNTS = 250_000
_COUNTS_SCHEMA = "lang string, level int, feature string, count long"


def fit_language_model(documents: DataFrame) -> DataFrame:
    """Fit a model (lang, level, feature, share) on all ``text`` with a non-null ``lang``.

    Null and empty texts contribute nothing, long texts are not truncated, and rows are not
    deduplicated. Empty input produces an empty model. Other columns are ignored.
    """
    labelled = documents.filter("lang IS NOT NULL").select(
        "lang", sanitize_text().alias("text")
    )

    def sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
        return counts.groupBy("lang", "level", *keys).agg(F.sum("count").alias("count"))

    with step_tables(documents.sparkSession) as materialize:
        words = labelled.mapInArrow(
            lambda batches: _preaggregate_counts(_count_words(batches)), _COUNTS_SCHEMA
        )
        words = materialize(sum_counts(words, "feature"))
        ngrams = words.mapInArrow(
            lambda batches: _preaggregate_counts(_count_ngrams(batches)), _COUNTS_SCHEMA
        )
        counts = words.union(materialize(sum_counts(ngrams, "feature")))
        level_totals = sum_counts(counts).withColumnRenamed("count", "total")
        frequencies = lookup_join(counts, level_totals, ["lang", "level"]).selectExpr(
            "lang", "level", "feature", "count / total AS share"
        )
        in_vocabulary = (F.col("share") >= MIN_RELATIVE_FREQUENCY) & (
            F.length("feature") <= MAX_WORD_CHARACTERS
        )
        return stored(frequencies.filter(in_vocabulary))


def identify_languages(
    documents: DataFrame,
    model: DataFrame,
    broadcast_features: int = MAX_BROADCAST_FEATURES,
) -> DataFrame:
    """Return each document as a ``row`` struct with its predicted ``lang`` and a ``score`` in [0, 1].

    The full text is scored. The score is the language's probability for an average word, times the
    fraction of words that match the model at any level. Text in an unseen script therefore gets one
    of the model's languages with score 0. Ties resolve to the first language in byte order. The
    result is ``und`` with score 0 if the text is null or has no letters, or if the model is empty.

    Rows are scored independently, including duplicates and rows with null ids. Empty input returns
    no rows. Other columns may have any name.
    """
    rows = documents.select(F.struct("*").alias("row"), "text")
    if model.count() <= broadcast_features:
        return rows.withColumn("found", _score_with_broadcast("text", model)).select(
            "row", "found.*"
        )
    rows = rows.withColumn("key", text_digest("text"))
    predictions = _score_with_join(
        rows.select("key", sanitize_text().alias("text")), model
    )
    scored = lookup_join(rows, predictions, ["key"]).select("row", "lang", "score")
    return scored.fillna({"lang": UNDETERMINED, "score": 0.0})


def filter_known_languages(
    documents: DataFrame, model: DataFrame, min_score: float
) -> DataFrame:
    """Keep documents that score at least ``min_score`` and set ``lang`` to the predicted language.

    Documents classified as ``und`` are always dropped. Rows are scored independently, including
    duplicates and rows with null ids. Empty input returns no rows. All other columns are preserved,
    regardless of name.
    """
    lang, score = F.col("lang"), F.col("score")
    filtered = identify_languages(documents, model).filter(
        (lang != UNDETERMINED) & (score >= min_score)
    )
    return filtered.select(F.col("row").withField("lang", lang).alias("row")).select(
        "row.*"
    )


def _score_with_broadcast(text_col: str, model: DataFrame) -> Column:
    broadcast_model = model.sparkSession.sparkContext.broadcast(
        model.toArrow().combine_chunks()
    )

    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _Scorer(broadcast_model.value)
        batches = (pa.record_batch({"text": texts}) for texts in batches)
        for batch in _iter_scoring_blocks(batches, scorer.languages):
            yield scorer.identify(batch["text"])

    # Mark the UDF nondeterministic so that filter pushdown does not evaluate it twice.
    return identify.asNondeterministic()(sanitize_text(text_col))


def _score_with_join(texts: DataFrame, model: DataFrame) -> DataFrame:
    """Compute ``lang`` and ``score`` for each distinct (key, text) by joining with the model.

    Each text is shuffled as a single row of indices into its block's word dictionary. A word is
    therefore joined once per block, regardless of how many texts in the block contain it.
    """
    languages = _get_model_languages(model.select("lang").distinct().toArrow())

    def score_block(block: pa.Table, words: pa.Table) -> pa.Table:
        gain_lists = words["gains"].combine_chunks()
        langs, values = gain_lists.flatten().flatten()
        positions = words["place"].to_numpy()[
            gain_lists.value_parent_indices().to_numpy()
        ]
        data, offsets = byte_view(block["uses"])
        word_indices = data.view(np.int32)
        gains = np.zeros((len(languages), word_indices.max(initial=0) + 1))
        gains[pc.index_in(langs, languages).to_numpy(), positions] = values.to_numpy()
        predictions = _predict_languages(
            _word_contributions(gains),
            word_indices,
            offsets // word_indices.itemsize,
            languages,
        )
        return pa.table(
            [block["key"], *predictions.flatten()], ["key", "lang", "score"]
        )

    with step_tables(texts.sparkSession) as materialize:
        encoded = texts.mapInArrow(
            lambda batches: map(
                _dictionary_encode_words, _iter_scoring_blocks(batches, languages)
            ),
            "block binary, key binary, uses binary, first int, words array<string>",
        )
        encoded = materialize(encoded)
        words = encoded.select(
            "block", "first", F.posexplode("words").alias("place", "word")
        )
        words = words.withColumn("digest", text_digest("word"))
        gains = _join_word_gains(
            words.select("digest", "word").distinct(), model, materialize
        )
        gains = words.join(gains.hint("merge"), "digest").selectExpr(
            "block AS wanted_by", "first + place AS place", "gains"
        )
        blocks = encoded.select("block", "key", "uses").groupBy("block")
        predictions = blocks.cogroup(gains.groupBy("wanted_by")).applyInArrow(
            score_block, "key binary, lang string, score double"
        )
        return stored(predictions.dropDuplicates(["key"]))


def _join_word_gains(
    words: DataFrame, model: DataFrame, materialize: Materializer
) -> DataFrame:
    """Look up the ``gains`` for each (digest, word) at the first backoff level with a match."""
    entry = F.struct(
        "lang", F.log(F.col("share") / UNSEEN_RELATIVE_FREQUENCY).alias("gain")
    )
    unmatched, matched = materialize(words), []
    for level in _BACKOFF_LEVELS:
        level_gains = model.filter(F.col("level") == level).groupBy("feature")
        level_gains = level_gains.agg(F.collect_list(entry).alias("gains"))
        features = unmatched.mapInArrow(
            partial(_extract_features, level), "digest binary, feature string"
        )
        matched.append(
            materialize(
                _mean_gains(lookup_join(features, level_gains, ["feature"], "inner"))
            )
        )
        unmatched = materialize(
            unmatched.join(matched[-1].hint("merge"), "digest", "left_anti")
        )
        if unmatched.isEmpty():
            break
    return reduce(DataFrame.union, matched)


def _mean_gains(matches: DataFrame) -> DataFrame:
    """Average the ``gains`` lists of (lang, gain) per digest, treating a missing language as 0."""
    # Count only position 0 so that each list is counted once.
    by_language = (
        matches.select("digest", F.posexplode("gains"))
        .groupBy("digest", "col.lang")
        .agg(
            F.sum("col.gain").alias("gain"),
            F.count_if(F.col("pos") == 0).alias("count"),
        )
    )
    sums = by_language.groupBy("digest").agg(
        F.collect_list(F.struct("lang", "gain")).alias("gains"),
        F.sum("count").alias("count"),
    )
    count = F.col("count")
    means = F.transform(
        "gains", lambda entry: entry.withField("gain", entry["gain"] / count)
    )
    return sums.select("digest", means.alias("gains"))


def _get_model_languages(model: pa.Table) -> pa.Array:
    return model["lang"].unique().sort().cast(pa.string())


def _iter_scoring_blocks(
    batches: Iterable[pa.RecordBatch], languages: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Slice batches into blocks. More languages mean more gains per word, so blocks get smaller."""
    return slice_batches(
        batches,
        "text",
        min(_BLOCK_BYTES, _SCORING_BUDGET_BYTES // max(1, len(languages))),
    )


def _slice_texts(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    return (
        chunk[0]
        for chunk in slice_batches(
            [pa.record_batch({"text": texts})], "text", chunk_bytes
        )
    )


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Lowercase ASCII letters and split on all other ASCII characters."""
    data, offsets = byte_view(texts)
    folded = np.frombuffer(data.tobytes().translate(_ASCII_FOLDING), np.uint8)
    return pc.ascii_split_whitespace(to_binary_array(folded, offsets).view(pa.string()))


class _TokenizedTexts:
    """Dictionary-encoded tokens and their lowercased words. Each distinct token is split only once.

    ``offsets`` marks where each text's token occurrences start. Even an empty text has one token.
    """

    def __init__(self, texts: pa.Array):
        tokens = pa.chunked_array(map(_tokenize, _slice_texts(texts, _SPLIT_BYTES)))
        encoded = pc.list_flatten(tokens).dictionary_encode().chunks
        self.offsets = lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
        self.token_of_use = np.concatenate(
            [chunk.indices for chunk in encoded], dtype=np.int64
        )
        self.token_count = len(encoded[-1].dictionary)

        lowercased = pc.utf8_lower(encoded[-1].dictionary)
        is_word = pc.utf8_is_alpha(lowercased).to_numpy(zero_copy_only=False)
        parts = pc.split_pattern_regex(lowercased.filter(~is_word), r"[^\p{L}\p{M}]+")
        has_letter = pc.match_substring_regex(parts.flatten(), r"\p{L}")
        parent_indices = parts.value_parent_indices().filter(has_letter).to_numpy()
        self.words = pa.concat_arrays(
            [lowercased.filter(is_word), parts.flatten().filter(has_letter)]
        )
        self.token_of_word = np.append(
            np.flatnonzero(is_word), np.flatnonzero(~is_word)[parent_indices]
        )


def _extract_ngrams(words: pa.Array, size: int) -> tuple[pa.Array, np.ndarray]:
    """Return all n-grams of the given size and their source word indices. Unigrams are not padded."""
    padding = " " if size > 1 else ""
    padded = pc.binary_join_element_wise(padding, words.cast(pa.string()), padding, "")
    ngrams, counts = [], []
    for chunk in _slice_texts(padded, _SPLIT_BYTES // (2 * size)):
        data, offsets = byte_view(chunk)
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        bounds = np.searchsorted(char_offsets, offsets)
        counts.append(np.maximum(np.diff(bounds) - size + 1, 0))
        starts = concat_ranges(bounds[:-1], bounds[:-1] + counts[-1])
        ngrams.append(
            to_binary_array(
                *gather_slices(data, char_offsets[starts], char_offsets[starts + size])
            )
        )
    word_indices = np.repeat(np.arange(len(words)), np.concatenate(counts))
    return pa.concat_arrays(ngrams).view(pa.string()), word_indices


def _build_count_table(
    langs: pa.Array, level: int, features: pa.Array, counts: np.ndarray
) -> pa.Table:
    levels = np.full(len(features), level, np.int32)
    return pa.table(
        {"lang": langs, "level": levels, "feature": features, "count": counts}
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        for lang in batch["lang"].unique():
            lang_batch = batch.filter(pc.equal(batch["lang"], lang))
            for texts in _slice_texts(lang_batch["text"], _BLOCK_BYTES):
                tokenized = _TokenizedTexts(texts)
                counts = np.bincount(tokenized.token_of_use)[tokenized.token_of_word]
                yield _build_count_table(
                    pa.repeat(lang, len(counts)), 0, tokenized.words, counts
                )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in slice_batches(batches, "feature", 1 << 20):
        for lang in batch["lang"].unique():
            words = batch.filter(pc.equal(batch["lang"], lang))
            for size in range(1, MAX_NGRAM_SIZE + 1):
                ngrams, word_indices = _extract_ngrams(words["feature"], size)
                ngrams = ngrams.dictionary_encode()
                counts = np.bincount(
                    ngrams.indices.to_numpy(), words["count"].to_numpy()[word_indices]
                )
                langs = pa.repeat(lang, len(counts))
                yield _build_count_table(
                    langs, size, ngrams.dictionary, counts.astype(np.int64)
                )


def _dictionary_encode_words(block: pa.RecordBatch) -> pa.RecordBatch:
    """Encode each text as indices (``uses``) into the block's word dictionary.

    The dictionary is split evenly across rows. Each row's ``words`` slice starts at index ``first``.
    """
    tokenized = _TokenizedTexts(block["text"])
    offsets = lengths_to_offsets(
        np.bincount(tokenized.token_of_word, minlength=tokenized.token_count)
    )
    starts = offsets[tokenized.token_of_use]
    ends = offsets[tokenized.token_of_use + 1]
    word_indices = np.argsort(tokenized.token_of_word).astype(np.int32)[
        concat_ranges(starts, ends)
    ]
    bounds = np.linspace(0, len(tokenized.words), len(block) + 1).astype(np.int32)
    columns = {
        "block": pa.repeat(uuid.uuid4().bytes, len(block)),
        "key": block["key"],
        "uses": to_binary_array(
            word_indices, lengths_to_offsets(ends - starts)[tokenized.offsets]
        ),
        "first": bounds[:-1],
        "words": pa.ListArray.from_arrays(bounds, tokenized.words),
    }
    return pa.record_batch(columns)


def _extract_features(
    level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "word", 1 << 20):
        words = batch["word"]
        features, word_indices = (
            _extract_ngrams(words, level) if level else (words, np.arange(len(words)))
        )
        yield pa.record_batch(
            {"digest": batch["digest"].take(word_indices), "feature": features}
        )


def _preaggregate_counts(tables: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Combine counts map-side in bounded memory to reduce shuffle size."""

    def sum_counts(partial_counts: list[pa.Table]) -> pa.Table:
        keys = ["lang", "level", "feature"]
        groups = pa.concat_tables(partial_counts).group_by(keys, use_threads=False)
        return groups.aggregate([("count", "sum")]).rename_columns([*keys, "count"])

    buffer, buffered_rows = [], 0
    for table in tables:
        buffer.append(table)
        buffered_rows += len(table)
        if buffered_rows >= 3 * _MAX_BUFFERED_COUNTS:
            buffer = [sum_counts(buffer)]
            if len(buffer[0]) >= _MAX_BUFFERED_COUNTS:
                yield from buffer.pop().to_batches()
            buffered_rows = sum(map(len, buffer))
    if buffer:
        yield from sum_counts(buffer).to_batches()


def _word_contributions(gains: np.ndarray) -> list[np.ndarray]:
    """Return the per-word values summed for a text: a count of 1, a match flag and each language's gain."""
    return [np.ones(gains.shape[1]), gains.any(axis=0).astype(np.float64), *gains]


def _predict_languages(
    contributions: Iterable[np.ndarray],
    indices: np.ndarray,
    offsets: np.ndarray,
    languages: pa.Array,
) -> pa.StructArray:
    """Predict each text's (lang, score) from its indices into the :func:`_word_contributions` arrays."""
    num_texts = len(offsets) - 1
    non_empty = np.flatnonzero(np.diff(offsets))
    word_counts, known_counts, *gain_sums = (
        np.add.reduceat(row.take(indices), offsets[non_empty]) for row in contributions
    )

    best_langs = np.full(num_texts, len(languages))
    scores = np.zeros(num_texts)
    if gain_sums:
        scorable = np.flatnonzero(word_counts)
        means = np.array(gain_sums)[:, scorable] / word_counts[scorable]
        best_langs[non_empty[scorable]] = means.argmax(axis=0)
        softmax_denominator = np.exp(means - means.max(axis=0)).sum(axis=0)
        scores[non_empty[scorable]] = (
            known_counts[scorable] / word_counts[scorable] / softmax_denominator
        )
    labels = pa.concat_arrays([languages, pa.array([UNDETERMINED])])
    return pa.StructArray.from_arrays(
        [labels.take(best_langs), scores], ["lang", "score"]
    )


class _Scorer:
    """A model indexed for in-memory scoring. A *gain* is log(feature frequency / unseen frequency)."""

    def __init__(self, model: pa.Table):
        self.languages = _get_model_languages(model)
        self._levels = []
        for level in range(MAX_NGRAM_SIZE + 1):
            rows = model.filter(pc.equal(model["level"], level))
            features = rows["feature"].combine_chunks().dictionary_encode()
            feature_ids = features.indices.to_numpy()
            order = np.argsort(feature_ids)
            lang_indices = pc.index_in(rows["lang"], self.languages).to_numpy()[order]
            gains = np.log(rows["share"].to_numpy()[order] / UNSEEN_RELATIVE_FREQUENCY)
            offsets = lengths_to_offsets(np.bincount(feature_ids))
            self._levels.append((features.dictionary, offsets, lang_indices, gains))

    def identify(self, texts: pa.Array) -> pa.StructArray:
        tokenized = _TokenizedTexts(texts)
        by_word = _word_contributions(self._word_gains(tokenized.words))
        by_token = (
            np.bincount(tokenized.token_of_word, row, tokenized.token_count)
            for row in by_word
        )
        return _predict_languages(
            by_token, tokenized.token_of_use, tokenized.offsets, self.languages
        )

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        """Build the (language, word) gain matrix from each word's first backoff level with a match."""
        gains = np.zeros((len(self.languages), len(words)))
        unmatched = np.arange(len(words))
        for level in _BACKOFF_LEVELS:
            if not len(unmatched):
                break
            vocabulary, offsets, lang_indices, level_gains = self._levels[level]
            features, word_indices = (
                _extract_ngrams(words.take(unmatched), level)
                if level
                else (words, unmatched)
            )
            feature_ids = pc.index_in(features, vocabulary).fill_null(-1).to_numpy()
            feature_ids, word_indices = (
                feature_ids[feature_ids >= 0],
                unmatched[word_indices[feature_ids >= 0]],
            )
            match_counts = np.bincount(word_indices, minlength=len(words))
            entries = concat_ranges(offsets[feature_ids], offsets[feature_ids + 1])
            word_indices = np.repeat(
                word_indices, offsets[feature_ids + 1] - offsets[feature_ids]
            )
            flat_indices = (
                lang_indices[entries].astype(np.int64) * len(words) + word_indices
            )
            np.add.at(
                gains.ravel(),
                flat_indices,
                level_gains[entries] / match_counts[word_indices],
            )
            unmatched = unmatched[match_counts[unmatched] == 0]
        return gains
