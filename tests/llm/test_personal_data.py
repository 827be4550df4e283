"""Test personal data (PII) detection and masking. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from spokeflow.llm import queries
from spokeflow.llm.personal_data import find_personal_data, mask_personal_data
from tests.llm.corpus import documents, edge_case_rows, same_rows, read_sample_rows


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match: str) -> bool:
    digits = extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans_by_text(spark, texts: list[str]) -> list[list]:
    spans_df = find_personal_data(documents(spark, list(enumerate(texts))))
    return [row.spans for row in sorted(spans_df.collect())]


def test_matches_reference_patterns_on_random_text_and_edge_cases(spark):
    rng = random.Random(1)
    fragments = [
        *"..@@+-_ ()é🚲\n",
        "a",
        "b.c",
        "1",
        "007",
        "255",
        "256",
        "1.2.",
        "5550100",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "+1 ",
        "x@y.z",
        "99999999999999999999",
        "0000000000001",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=40))) for n in range(1500)
    ] + edge_case_rows()
    actual = [
        (doc_id, [span[:3] for span in spans if span.kind in REFERENCE_RULES])
        for doc_id, spans in find_personal_data(documents(spark, rows)).collect()
    ]
    assert same_rows(actual, [(doc_id, reference_spans(text)) for doc_id, text in rows])
    assert {kind for _, spans in actual for kind, _, _ in spans} == set(REFERENCE_RULES)


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    cases = {
        "GB82 WEST 1234 5698 7654 32": [("iban", 0, 27, 0.85)],
        "IBAN: GB83 WEST 1234 5698 7654 32": [],
        "4111111111111111": [("card", 0, 16, 0.8)],
        "4111111111111111 is my VISA": [("card", 0, 16, 1.0)],
        "order 4111111111111111": [("card", 6, 22, 0.6)],
        "visa 4111111111111112": [],
        "123-45-6789": [],
        "SSN 123-45-6789": [("ssn", 4, 15, 0.65)],
        "SSN 000-45-6789": [],
        "SSN" + " " * 50 + "123-45-6789": [],
        "Téléphone (212) 555-0100": [("local_phone", 10, 24, 0.65)],
        "call for order 212-555-0100": [],
        "call +1 (212) 555-0100": [("phone", 5, 22, 1.0)],
    }
    assert collect_spans_by_text(spark, list(cases)) == list(cases.values())


def test_scales_to_long_runs_and_many_matches(spark):
    texts = [
        "a" * 300_000 + " @",
        "1" * 300_000 + ".1",
        "1 " * 150_000,
        "a@" + "b." * 150_000,
    ]
    actual = collect_spans_by_text(spark, [*texts, "é a@b.c " * 20_000])
    assert [len(spans) for spans in actual] == [0, 0, 0, 1, 20_000]
    assert actual[-1][-1][1:3] == (159_994, 159_999)


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        "é a@b.c 🚲 10.0.0.1, x@y.z": "é <EMAIL> 🚲 <IP>, <EMAIL>",
        "me@10.0.0.1.org!": "<EMAIL>!",
        "a@b.4111 1111 1111 1111 end": "<EMAIL> end",
        "nothing 123": "nothing 123",
        "": "",
        None: None,
    }
    docs_df = documents(spark, list(enumerate(cases)))
    masked_df = mask_personal_data(docs_df)
    assert masked_df.columns == docs_df.columns
    assert same_rows(
        masked_df.select("doc_id", "text").collect(), enumerate(cases.values())
    )


def test_handles_empty_table(spark):
    assert find_personal_data(mask_personal_data(documents(spark, []))).collect() == []


def test_sample_report_matches_reference_without_python_udfs_or_shuffle(
    spark, sample_dir, capsys
):
    expected = []
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        spans = reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    report_df = queries.personal_data_report(spark, sample_dir)
    assert same_rows(report_df.drop("spans").collect(), expected)
    report_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
