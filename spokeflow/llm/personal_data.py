"""Personal data (PII) detection and masking using only built-in Spark functions, with no shuffle.

A regex finds candidate spans, a validator such as a checksum confirms them, and nearby context words
adjust their scores. Possessive quantifiers and lookbehinds keep matching time linear and stack depth
constant on long runs of letters or digits.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.corpus import sanitize_text

MIN_SCORE = 0.5

# Context window on each side of a match. It stops early at the next candidate of the same kind.
CONTEXT_CHARACTERS = 40
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.2

# Context words that suggest a number is not personal data.
NEGATIVE_CONTEXT_WORDS = ("invoice", "isbn", "order", "serial", "sku", "version")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    ``score`` is the base score of a valid match before context adjustments. ``clue`` is a cheap
    prefilter regex: ``pattern`` only runs on texts that match it.
    """

    kind: str
    clue: str
    pattern: str
    score: float
    context_words: tuple[str, ...]
    is_valid: Callable[[Column], Column] = lambda match: F.lit(True)


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(10, 15)


def _is_card(match: Column) -> Column:
    """Check that the match has 14 to 19 digits and a valid Luhn checksum."""

    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(_extract_digits(match)), ""), weight_digit)
    has_valid_checksum = (
        F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    )
    return F.length(_extract_digits(match)).between(14, 19) & has_valid_checksum


def _is_iban(match: Column) -> Column:
    """Check that the match has 15 to 34 characters and a valid ISO 13616 mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rotated = F.regexp_replace(F.replace(match, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    has_valid_checksum = (
        F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
    )
    return F.length(rotated).between(15, 34) & has_valid_checksum


def _is_social_security_number(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000")


_PHONE_CONTEXT_WORDS = (
    "call",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "téléphone",
)

# The first five recognizers meet MIN_SCORE in any context. The last two require a context word.
RECOGNIZERS = (
    Recognizer(
        kind="email",
        clue="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
        r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.9,
        context_words=("contact", "correo", "courriel", "e-mail", "email", "mailto"),
    ),
    Recognizer(
        kind="ip",
        clue=r"\.[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        score=0.75,
        context_words=("address", "client", "host", "ip", "server"),
        is_valid=_is_ip,
    ),
    Recognizer(
        kind="card",
        clue="[0-9]",
        pattern=r"[0-9](?:[ -]?[0-9]){13,}+",
        score=0.8,
        context_words=(
            "amex",
            "card",
            "carte",
            "credit",
            "debit",
            "karte",
            "tarjeta",
            "visa",
        ),
        is_valid=_is_card,
    ),
    Recognizer(
        kind="phone",
        clue=r"\+",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.75,
        context_words=_PHONE_CONTEXT_WORDS,
        is_valid=_is_phone,
    ),
    Recognizer(
        kind="iban",
        clue="[0-9]{2}",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        score=0.85,
        context_words=("account", "bank", "compte", "cuenta", "iban", "konto"),
        is_valid=_is_iban,
    ),
    Recognizer(
        kind="ssn",
        clue="-[0-9]",
        pattern=r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        score=0.3,
        context_words=("social security", "ssn", "taxpayer"),
        is_valid=_is_social_security_number,
    ),
    Recognizer(
        kind="local_phone",
        clue="[0-9]{4}",
        pattern=r"(?<![0-9+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])"
        r"[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        score=0.3,
        context_words=_PHONE_CONTEXT_WORDS,
    ),
)


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans`` (kind, start, end, score) for each row.

    Offsets are zero-based code point positions with exclusive ends. Spans are sorted by start, then
    by recognizer order. Only spans of different kinds can overlap. A match that fails validation is
    dropped without retrying a shorter match.

    Null or empty text has no spans, and long text is not truncated. Rows are processed independently,
    including duplicates and rows with null ids. Empty input returns no rows. Other columns are
    ignored.
    """
    spans = _evaluate_once(
        sanitize_text(), lambda text: _detect_spans(text, recognizers, min_score)
    )
    fields = ("kind", "start", "end", "score")
    spans = F.transform(
        spans, lambda span: F.struct(*(span[name].alias(name) for name in fields))
    )
    return documents.select("doc_id", spans.alias("spans"))


def mask_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each detected span in ``text`` with a tag such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's tag. Null text stays null, and all other
    columns are unchanged.
    """

    def mask_text(text: Column) -> Column:
        return _evaluate_once(
            _detect_spans(text, recognizers, min_score),
            lambda spans: F.when(
                F.size(spans) > 0, _replace_spans_with_tags(text, spans)
            ),
        )

    return documents.withColumn(
        "text", F.coalesce(_evaluate_once(sanitize_text(), mask_text), "text")
    )


def _evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``fn``, avoiding per-element recomputation in lambdas."""
    return F.transform(F.array(value), lambda x: fn(x))[0]


def _prefix_scan(
    values: Column, count: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute running sums or maxima of ``count`` values in O(log count) passes."""

    def scan_step(acc: Column, bit: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), bit)
        return F.transform(
            acc,
            lambda value, index: F.coalesce(
                combine(F.get(acc, index - stride), value), value
            ),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.length(F.bin(count)) - 1), values, scan_step
    )


def _detect_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    candidates = [
        F.when(
            text.rlike(recognizer.clue), _find_candidate_spans(text, recognizer, order)
        )
        for order, recognizer in enumerate(recognizers)
    ]
    candidates = F.flatten(
        F.filter(F.array(*candidates), lambda spans: spans.isNotNull())
    )
    return F.sort_array(F.filter(candidates, lambda span: span["score"] >= min_score))


def _find_candidate_spans(text: Column, recognizer: Recognizer, order: int) -> Column:
    """Return regex matches as spans, or null if there are none. Invalid matches get a null score.

    Spark does not return match positions, so offsets are computed from the cumulative lengths of
    the matches and the gaps between them.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def compute_ends(length_fn: Callable[[Column], Column]) -> Column:
            lengths = F.transform(
                matches, lambda match, index: length_fn(gaps[index]) + length_fn(match)
            )
            return _prefix_scan(lengths, F.size(matches), operator.add)

        def build_span(ends: Column, index: Column) -> Column:
            match = matches[index]
            score = F.when(
                recognizer.is_valid(match),
                _score_with_context(recognizer, gaps[index], gaps[index + 1]),
            )
            return F.struct(
                (ends[0] - F.length(match)).alias("start"),
                F.lit(order).alias("order"),
                F.lit(recognizer.kind).alias("kind"),
                ends[0].alias("end"),
                score.alias("score"),
                (ends[1] - F.octet_length(match)).alias("start_byte"),
                ends[1].alias("end_byte"),
            )

        ends = F.zip_with(
            compute_ends(F.length),
            compute_ends(F.octet_length),
            lambda a, b: F.array(a, b),
        )
        return F.transform(ends, build_span)

    def locate_matches(matches: Column) -> Column:
        spans = _evaluate_once(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans)

    return _evaluate_once(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), locate_matches
    )


def _score_with_context(
    recognizer: Recognizer, text_before: Column, text_after: Column
) -> Column:
    window_size = F.lit(CONTEXT_CHARACTERS)
    context = F.concat_ws(
        " ", F.right(text_before, window_size), F.left(text_after, window_size)
    )

    def contains_any(words: Sequence[str]) -> Column:
        alternation = "|".join(rf"\Q{word}\E" for word in words) or "(?!)"
        return context.rlike(rf"(?iU)\b(?:{alternation})\b").cast("int")

    adjustment = CONTEXT_BOOST * contains_any(
        recognizer.context_words
    ) - CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS)
    return F.round(F.least(recognizer.score + adjustment, F.lit(1.0)), 2)


def _replace_spans_with_tags(text: Column, spans: Column) -> Column:
    """Replace spans with tags by byte offset, since character offsets would rescan the text per span."""

    def build_masked_text(data: Column, running_max_ends: Column) -> Column:
        def render_span(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(running_max_ends, index - 1), F.lit(0))
            gap = F.substring(data, prev_end + 1, span["start_byte"] - prev_end).cast(
                "string"
            )
            tag = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(span["start_byte"] >= prev_end, F.concat(gap, tag))

        suffix = F.substr(data, F.element_at(running_max_ends, -1) + 1).cast("string")
        return F.concat(F.array_join(F.transform(spans, render_span), ""), suffix)

    running_max_ends = _prefix_scan(spans["end_byte"], F.size(spans), F.greatest)
    text_bytes = text.cast("binary")
    return _evaluate_once(
        text_bytes,
        lambda data: _evaluate_once(
            running_max_ends, lambda ends: build_masked_text(data, ends)
        ),
    )
