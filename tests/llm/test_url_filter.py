"""Tests for URL rules and character n-gram models. All URLs in this file are synthetic."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from spokeflow.llm import queries, url_filter
from spokeflow.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tests.llm.corpus import random_text, same_rows, read_sample_rows, table

SCHEMA = "page_id long, url string"


def random_url(host: str, seed: int, alphabet: str) -> str:
    return f"https://{host}/{random_text(seed, 12, alphabet).replace(' ', '/')}"


def reference_log_likelihood(training_urls: list[str], url: str) -> float:
    order = url_filter.MAX_ORDER

    def extract_ngrams(text: str) -> list[list[tuple]]:
        symbols = (*["start"] * order, *text, "end")
        positions = range(order, len(symbols))
        return [
            [(symbols[i - n : i], symbols[i]) for n in range(order + 1)]
            for i in positions
        ]

    counts, total = defaultdict(Counter), 0.0
    for context, symbol in (
        ngram
        for text in training_urls
        for ngrams in extract_ngrams(text)
        for ngram in ngrams
    ):
        counts[context][symbol] += 1
    for ngrams in extract_ngrams(url):
        probability = 1 / 256
        for context, symbol in ngrams:
            freqs = counts[context]
            probs = {
                x: n / (freqs.total() + len(freqs)) for x, n in freqs.items() if n > 1
            }
            probability = probs.get(symbol, 0) + (1 - sum(probs.values())) * probability
        total += math.log(probability)
    return total / (len(url) + 1)


def test_longest_matching_rule_applies_and_malformed_rows_are_kept(spark):
    cases = {
        "http://WWW.Example.ORG/es/1?x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
        ),
        "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/"),
        "http://example.org?/": ("example.org", "", None),
        "x://com/de/a://b": ("com", "/de/a://b", "com/de/"),
        "http://É.com:80/fr/": ("É.com:80", "/fr/", None),
        "http://a.net/" + "b" * 200_000: ("a.net", "/" + "b" * 200_000, None),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    rows = [*enumerate(cases), (0, next(iter(cases))), (None, None)]
    actual = classify_urls(table(spark, rows, SCHEMA), queries.URL_RULES).collect()
    assert same_rows([row[:4] for row in actual], [(n, *cases[url]) for n, url in rows])
    verdicts = {str(rule): rule.verdict for rule in queries.URL_RULES}
    for row in actual:
        assert row.verdict == verdicts.get(
            row.rule, ALLOW if row.probability >= 0.5 else BLOCK
        )


@pytest.mark.parametrize("broadcast_grams", [url_filter.BROADCAST_GRAMS, 10])
def test_log_ratios_match_reference_model(spark, broadcast_grams, tiny_limits):
    rows = [
        (random_url("a.org", n, "abcé" if n % 2 else "cdxy"), n % 2 == 1)
        for n in range(60)
    ]
    labeled_df = spark.createDataFrame(
        rows, "url string, accepted boolean"
    ).checkpoint()
    train_df = labeled_df.filter(
        F.pmod(F.xxhash64("url"), F.lit(url_filter.CALIBRATION_FOLDS)) != 0
    )
    urls_by_class = [
        [url for url, label in train_df.collect() if label == target]
        for target in (True, False)
    ]
    model = url_filter.fit_url_model(labeled_df, broadcast_grams)
    assert (model.tables is None) == (broadcast_grams == 10) and model.slope > 0
    cases = [
        rows[0][0],
        rows[0][0],
        random_url("b.net", 99, "abxz🚲"),
        "",
        None,
        "ab" * 20_000,
    ]
    urls_df = table(spark, list(enumerate(cases)), SCHEMA)
    scored_df = model.with_ratios(urls_df)
    actual = scored_df.select("url", "log_ratio").collect()
    assert scored_df.columns == [*urls_df.columns, "log_ratio"] and len(actual) == len(
        cases
    )
    for url, ratio in actual:
        accepted, rejected = (
            reference_log_likelihood(urls, url or "") for urls in urls_by_class
        )
        assert ratio == pytest.approx(accepted - rejected)


def test_model_generalizes_rules_to_unmatched_hosts(spark):
    hosts = ["a.org", "b.com", "c.net", "c.net"]
    alphabets = ["abcdefgh", "efghxyz9"]
    rows = [(n, random_url(hosts[n % 4], n, alphabets[n % 2])) for n in range(1200)]
    result_df = classify_urls(
        table(spark, rows, SCHEMA), [UrlRule(ALLOW, "org"), UrlRule(BLOCK, "com")]
    )
    correct = [
        x.verdict == (ALLOW, BLOCK)[x.page_id % 2]
        for x in result_df.collect()
        if not x.rule
    ]
    assert len(correct) == 600 and sum(correct) >= 0.97 * len(correct)


def test_unmatched_urls_are_allowed_without_examples_of_both_classes(spark):
    pages_df = table(spark, [(1, "http://a.com/aa"), (2, "http://a.net/aa")], SCHEMA)
    result_df = classify_urls(pages_df, [UrlRule(ALLOW, "com"), UrlRule(BLOCK, "com")])
    assert same_rows(
        result_df["verdict", "probability"].collect(), [(BLOCK, 0.5), (ALLOW, 0.5)]
    )
    assert classify_urls(table(spark, [], SCHEMA), []).collect() == []


def test_model_agrees_with_rules_on_sample_pages(spark, sample_dir):
    actual = queries.url_verdicts(spark, sample_dir).collect()
    agrees = [
        (row.probability >= 0.5) == (row.verdict == ALLOW) for row in actual if row.rule
    ]
    assert len(actual) == len(read_sample_rows(sample_dir, "pages", "page_id"))
    assert sum(agrees) >= 0.85 * len(agrees) > 0
