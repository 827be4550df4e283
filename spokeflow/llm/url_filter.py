"""Rule-based URL filtering, falling back to the likelihood ratio of two character language models.

One variable-order Markov model is trained on the accepted URLs and one on the rejected URLs, each
with Witten-Bell smoothing. A URL's score is the difference of their per-character log-likelihoods.
Platt scaling on held-out URLs converts the score to the probability that the URL is acceptable.

Model size grows with the training data. Small models are broadcast to the executors and large ones
are joined with the URLs' n-grams. Both strategies produce the same scores.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.llm.arrays import (
    HASH_BASE,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from spokeflow.llm.corpus import text_digest, sanitize_text
from spokeflow.operators.joins import lookup_join
from spokeflow.runtime.workspace import (
    Materializer,
    materialize_with_metrics,
    step_tables,
    stored,
)

ALLOW, BLOCK = "allow", "block"

# Maximum context length, in characters.
MAX_ORDER = 5

# N-grams below this count are pruned, which is what makes the models variable-order. Their
# probability mass backs off to shorter contexts.
MIN_GRAM_COUNT = 2

# Maximum number of n-grams to broadcast to the executors.
BROADCAST_GRAMS = 1_000_000

# One in this many distinct URLs is held out for calibration.
CALIBRATION_FOLDS = 5

# Uniform prior probability of a character.
_BASE_PROBABILITY = 1 / 256

# Start-of-URL and end-of-URL sentinels, outside the Unicode range.
_START, _END = 0x110000, 0x110001

_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule that matches a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """The two character models and the linear calibration from their log ratio to log-odds.

    ``grams`` has columns (accepted, context, gram, share). ``tables`` holds the same data as
    broadcast lookup tables if it is small enough.
    """

    grams: DataFrame
    tables: Broadcast | None
    slope: float = 0.0
    intercept: float = 0.0

    def with_ratios(self, df: DataFrame) -> DataFrame:
        """Add ``log_ratio``: the accepted/rejected log-likelihood ratio per character of ``url``."""
        if self.tables is not None:
            return df.withColumn(
                "log_ratio", _log_ratio_via_broadcast("url", self.tables)
            )
        keyed = df.select(text_digest("url").alias("key"), F.struct("*").alias("row"))
        urls = keyed.select("key", sanitize_text("row.url").alias("url"))
        scored = lookup_join(keyed, _log_ratios_via_join(urls, self.grams), ["key"])
        row = F.col("row").withField("log_ratio", F.col("log_ratio"))
        return scored.select(row.alias("row")).select("row.*")

    def probability(self, log_ratio: Column) -> Column:
        """Return the calibrated probability that a URL with this log ratio is acceptable."""
        return 1 / (1 + F.exp(-(self.slope * log_ratio + self.intercept)))


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], min_probability: float = 0.5
) -> DataFrame:
    """Classify each URL, returning ``page_id``, ``host``, ``path``, the matching ``rule`` (if any),
    the ``verdict``, and the model's ``log_ratio`` and ``probability``.

    The model is trained on the URLs labeled by the rules and classifies the rest. If the rules
    produce fewer than two classes, there is nothing to compare and the probability is 0.5. The
    ``min_probability`` threshold for allowing a URL is inclusive.

    Null URLs are scored as empty strings, and long URLs are not truncated. Every row is returned
    and counted, including duplicates and rows with a null id. Empty input produces an empty result.
    Other columns are ignored.
    """
    labeled = apply_rules(pages, rules)
    model = fit_url_model(
        labeled.select("url", (F.col("verdict") == ALLOW).alias("accepted"))
    )
    prediction = F.when(F.col("probability") >= min_probability, ALLOW).otherwise(BLOCK)
    return (
        model.with_ratios(labeled)
        .withColumn("probability", model.probability(F.col("log_ratio")))
        .withColumn("verdict", F.coalesce("verdict", prediction))
        .drop("url")
    )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, and any matching ``rule`` and ``verdict``.

    Host and path are empty if the URL is null or has no ``://``. The longest matching rule takes
    precedence, and ties are resolved in favor of block rules.
    """
    url = sanitize_text("url")
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path"))

    def match_rule(rule: UrlRule) -> Column:
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        values = F.struct(
            F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        return F.when(host_matches & F.col("path").startswith(rule.path), values)

    ranked = sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK, str(rule))
    )
    best_match = F.coalesce(
        *map(match_rule, ranked), F.lit(None).cast("struct<rule:string,verdict:string>")
    )
    return parsed.withColumn("fit", best_match).select(*parsed.columns, "fit.*")


def fit_url_model(
    examples: DataFrame, broadcast_threshold: int = BROADCAST_GRAMS
) -> UrlModel:
    """Train and calibrate a model on all (url, accepted) rows where ``accepted`` is not null."""
    examples = examples.select("accepted", sanitize_text("url").alias("url")).dropna()
    is_held_out = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_FOLDS)) == 0
    # Each window partition has at most one row per character.
    context_window = Window.partitionBy("accepted", "context")
    ngrams = (
        examples.filter(~is_held_out)
        .mapInArrow(
            _count_ngrams, "accepted boolean, context long, gram long, count long"
        )
        .groupBy("accepted", "context", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "share", F.col("count") / F.sum(F.col("count") + 1).over(context_window)
        )
        .filter(F.col("count") >= MIN_GRAM_COUNT)
        .drop("count")
    )
    ngrams, (total, num_accepted) = materialize_with_metrics(
        ngrams, F.count("*"), F.count_if("accepted"), keep=stored
    )
    model = UrlModel(
        ngrams,
        _broadcast_lookup_tables(ngrams) if total <= broadcast_threshold else None,
    )
    if not 0 < num_accepted < total:
        return model
    # Smoothing keeps log ratios within a few hundred of zero, which bounds the number of bins.
    scored = model.with_ratios(examples.filter(is_held_out))
    bins = scored.groupBy(F.round("log_ratio", 2), "accepted").count().toArrow()
    slope, intercept = _fit_platt_scaling(
        *(column.to_numpy() for column in bins.columns)
    )
    return replace(model, slope=slope, intercept=intercept)


def _broadcast_lookup_tables(ngrams: DataFrame) -> Broadcast:
    rows = ngrams.toArrow().sort_by("gram")
    is_accepted = rows["accepted"].to_numpy()
    tables = [
        _build_lookup_tables(rows.filter(mask)) for mask in (is_accepted, ~is_accepted)
    ]
    return ngrams.sparkSession.sparkContext.broadcast(tables)


def _log_ratio_via_broadcast(url_col: str, tables: Broadcast) -> Column:
    @F.arrow_udf("double")
    def score_urls(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch({"url": urls}) for urls in batches)
        for batch in slice_batches(batches, "url", _SLICE_BYTES):
            yield pa.array(_compute_log_ratios(batch["url"], tables.value))

    return score_urls(sanitize_text(url_col))


def _log_ratios_via_join(urls: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Compute ``log_ratio`` for each distinct (key, url).

    A symbol's probability depends only on its *window*, the symbol plus its longest context, so
    each distinct window is scored once regardless of how many URLs contain it.
    """
    with step_tables(urls.sparkSession) as materialize:
        urls = materialize(urls.distinct())
        steps = urls.mapInArrow(
            _extract_window_ngrams, "window long, order int, context long, gram long"
        )
        occurrences = materialize(
            urls.mapInArrow(_extract_window_occurrences, "key binary, window long")
        )
        scored = lookup_join(
            occurrences,
            _compute_window_ratios(materialize(steps.distinct()), ngrams, materialize),
            ["window"],
        )
        return stored(scored.groupBy("key").agg(F.avg("log_ratio").alias("log_ratio")))


def _compute_window_ratios(
    steps: DataFrame, ngrams: DataFrame, materialize: Materializer
) -> DataFrame:
    class_masses = [
        F.sum(F.when(F.col("accepted") == label, F.col("share")))
        for label in (True, False)
    ]
    for join_key in ("context", "gram"):
        lookup = ngrams.groupBy(join_key).agg(
            F.array(*class_masses).alias(f"{join_key}_shares")
        )
        steps = materialize(lookup_join(steps, lookup, [join_key]).drop(join_key))

    def log_probability(class_idx: int) -> Column:
        def interpolate(lower_order_prob: Column, step: Column) -> Column:
            context_mass, ngram_mass = (
                F.zeroifnull(step[f"{name}_shares"][class_idx])
                for name in ("context", "gram")
            )
            return lower_order_prob * (1 - context_mass) + ngram_mass

        return F.log(F.aggregate("steps", F.lit(_BASE_PROBABILITY), interpolate))

    sorted_steps = F.sort_array(
        F.collect_list(F.struct("order", "context_shares", "gram_shares"))
    )
    windows = steps.groupBy("window").agg(sorted_steps.alias("steps"))
    return windows.select(
        "window", (log_probability(0) - log_probability(1)).alias("log_ratio")
    )


def _hash_ngrams(
    urls: pa.Array,
) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Return each URL's symbol count, including the end sentinel, and an iterator that yields the
    context and n-gram hashes of every symbol for each order, starting at 0."""
    texts = urls.to_pylist()
    counts = np.array([len(text) + 1 for text in texts], np.int64)
    padded = "".join(f"{' ' * MAX_ORDER}{text} " for text in texts)
    symbols = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
    offsets = lengths_to_offsets(counts + MAX_ORDER)
    symbols[concat_ranges(offsets[:-1], offsets[:-1] + MAX_ORDER)] = _START
    symbols[offsets[1:] - 1] = _END
    positions = concat_ranges(offsets[:-1] + MAX_ORDER, offsets[1:])

    def extend_hashes(hashes: np.ndarray, lag: int) -> np.ndarray:
        mixed = (hashes ^ symbols[positions - lag]) * np.uint64(HASH_BASE)
        return mixed ^ mixed >> np.uint64(29)

    def iter_hashes_by_order() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        contexts = np.full(len(positions), HASH_BASE, np.uint64)
        for order in range(MAX_ORDER + 1):
            contexts = extend_hashes(contexts, order) if order else contexts
            yield contexts.view(np.int64), extend_hashes(contexts, 0).view(np.int64)

    return counts, iter_hashes_by_order()


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "url", _SLICE_BYTES):
        labels = batch["accepted"].to_numpy(zero_copy_only=False)
        for label in np.unique(labels):
            for contexts, ngrams in _hash_ngrams(batch["url"].filter(labels == label))[
                1
            ]:
                ngrams, first_idx, counts = np.unique(
                    ngrams, return_index=True, return_counts=True
                )
                columns = [
                    np.full(len(ngrams), label),
                    contexts[first_idx],
                    ngrams,
                    counts,
                ]
                yield pa.record_batch(columns, ["accepted", "context", "gram", "count"])


def _extract_window_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "url", _SLICE_BYTES):
        hashes_by_order = list(_hash_ngrams(batch["url"])[1])
        windows, first_idx = np.unique(hashes_by_order[-1][1], return_index=True)
        for order, (contexts, ngrams) in enumerate(hashes_by_order):
            columns = [
                np.full(len(windows), order, np.int32),
                contexts[first_idx],
                ngrams[first_idx],
            ]
            yield pa.record_batch(
                [windows, *columns], ["window", "order", "context", "gram"]
            )


def _extract_window_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "url", _SLICE_BYTES):
        counts, hashes_by_order = _hash_ngrams(batch["url"])
        *_, (_, windows) = hashes_by_order
        keys = batch["key"].take(np.repeat(np.arange(len(batch)), counts))
        yield pa.record_batch({"key": keys, "window": windows})


def _build_lookup_tables(ngrams: pa.Table) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
    """Build (sorted hashes, probability mass) tables of the retained n-grams, by n-gram and by context."""
    tables = []
    for key_col in ("gram", "context"):
        keys, inverse = np.unique(ngrams[key_col].to_numpy(), return_inverse=True)
        tables.append((keys, np.bincount(inverse, ngrams["share"].to_numpy())))
    return tuple(tables)


def _shares(
    table: tuple[np.ndarray, np.ndarray], lookup_keys: np.ndarray
) -> np.ndarray:
    keys, masses = table
    if not len(keys):
        return np.zeros(len(lookup_keys))
    positions = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
    return np.where(keys[positions] == lookup_keys, masses[positions], 0.0)


def _compute_log_ratios(urls: pa.Array, models: list) -> np.ndarray:
    counts, hashes_by_order = _hash_ngrams(urls)
    probabilities = np.full((len(models), counts.sum()), _BASE_PROBABILITY)
    for contexts, ngrams in hashes_by_order:
        for model_probs, (ngram_table, context_table) in zip(probabilities, models):
            model_probs *= 1 - _shares(context_table, contexts)
            model_probs += _shares(ngram_table, ngrams)
    accepted, rejected = np.log(probabilities)
    return (
        np.add.reduceat(accepted - rejected, lengths_to_offsets(counts)[:-1]) / counts
    )


def _fit_platt_scaling(
    ratios: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit a count-weighted logistic regression by damped Newton steps and return (slope, intercept).

    Platt's smoothed targets keep the coefficients finite for separable classes. If either class is
    missing from the held-out URLs, the log ratio is used directly as the log-odds.
    """
    positives = counts[labels].sum()
    negatives = counts[~labels].sum()
    if not positives or not negatives:
        return 1.0, 0.0
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    features, coefs = np.column_stack([ratios, np.ones(len(ratios))]), np.zeros(2)

    def loss(coefs: np.ndarray) -> float:
        return counts @ (
            np.logaddexp(0, features @ coefs) - targets * (features @ coefs)
        )

    while True:
        fitted = np.exp(-np.logaddexp(0, -features @ coefs))
        hessian = features.T * (counts * fitted * (1 - fitted)) @ features
        step = np.linalg.lstsq(hessian, features.T @ (counts * (targets - fitted)))[0]
        while loss(coefs + step) > loss(coefs):
            step /= 2
        if loss(coefs) - loss(coefs + step) <= 1e-10 * loss(coefs):
            return float(coefs[0]), float(coefs[1])
        coefs += step
