"""Tests for PII detection and redaction. All addresses, numbers and credentials here are synthetic."""

import re
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm.pii.examples import generate_synthetic_examples
from landfall.llm.pii.model import (
    sample_annotated_examples,
    fit_span_model,
    default_span_model,
)
from landfall.llm.pii.patterns import Span, find_base_spans
from landfall.llm.pii.redaction import (
    find_personal_data,
    redact_personal_data,
    redact_text,
)
from tests.building import rows, table
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus


def digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value: str) -> bool:
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits(value)[-2::-2]]
    return (sum(digits(value)[::-2]) + sum(doubled)) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}
TEXT_FRAGMENTS = [
    *"@.-+_ (é\n07",
    "ab",
    "a@b.c",
    "256",
    "1.2",
    "10.0.0.1",
    "4111 1111 1111 1111",
    "+1 555",
    "0000",
]


@pytest.fixture(scope="module")
def model():
    return default_span_model()


@settings(deadline=None, max_examples=400)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_rules_and_are_always_retained(model, text):
    expected = [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert find_base_spans(text) == sorted(expected, key=lambda span: span.start)
    assert [
        span for span, probability in model.find(text).items() if probability is None
    ] == find_base_spans(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("write to jo [at] example [dot] com soon", "write to [EMAIL] soon"),
        ("call (415) 555-0134 today", "call [PHONE] today"),
        ("my mobile is 4155550134", "my mobile is [PHONE]"),
        ("ssn: 219-09-9999", "ssn: [SSN]"),
        ("pay DE89 3704 0044 0532 0130 00 now", "pay [ACCOUNT] now"),
        (
            "first line\nlogin from 2001:db8:85a3::8a2e:73",
            "first line\nlogin from [IP]",
        ),
        ('token = "3f7a9c1e5b2d8046af31c97e5d20b684e1c3a957"', 'token = "[SECRET]"'),
        ('token = "3f7a9c4111111111111111e5d20b684e1c3a957f"', 'token = "[SECRET]"'),
        ("see +1 (415) 555-0134 4111111111111111 too", "see [PHONE] [CARD] too"),
        ("😀 1.2.3.4@example.com", "😀 [EMAIL]"),
    ],
)
def test_model_detects_pii_missed_by_patterns(model, text, expected):
    assert redact_text(text, model.find(text)) == expected


@pytest.mark.parametrize(
    "text",
    [
        "Licensed under the Apache License, Version 2.0.",
        "your order 4155550134 has shipped",
        "commit 3f7a9c1e5b2d8046af31c97e5d20b684e1c3a957",
        "on 2024-03-08 at 12:30:45 the total was 1,234,567.89",
        "serial 4111111111111112",
    ],
)
def test_no_false_positives_on_pii_like_text(model, text):
    assert model.find(text) == {}


def test_precision_and_recall_on_unseen_examples(model):
    outcomes = Counter()
    for text, spans in generate_synthetic_examples(1500, seed=1):
        detected = model.find(text)
        predicted = {
            span for span, probability in detected.items() if probability is not None
        }
        outcomes.update(
            right=len(predicted & {*spans}),
            wrong=len(predicted - {*spans}),
            missed=len({*spans} - {*detected}),
        )
    assert (
        outcomes["right"] >= 19 * outcomes["wrong"]
        and outcomes["right"] >= 9 * outcomes["missed"]
    )


@pytest.mark.parametrize("unit", ["a", "7", "a.", "1 ", "+1(", "a@", "key", "a at "])
def test_detection_takes_linear_time_on_repetitive_input(model, unit):
    start_time = time.process_time()
    model.find(unit * 100_000 + " @ 1")
    assert time.process_time() - start_time < 5


def test_fits_model_on_annotated_rows(spark):
    records = [
        (text, [span._asdict() for span in spans])
        for text, spans in generate_synthetic_examples(1200, seed=2)
    ]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    sample = sample_annotated_examples(
        table(spark, schema, [*records, (None, None)]), max_rows=1000
    )
    assert len(sample) == 1000
    assert list(fit_span_model(sample).find("call (415) 555-0134")) == [
        Span("phone", 5, 19)
    ]
    assert fit_span_model([]).find("call (415) 555-0134 or a@b.c") == {
        Span("email", 23, 28): None
    }


def test_detection_and_redaction_preserve_rows_and_columns(spark, model):
    long_text = EDGE_CASE_ROWS[-3][1]
    pii_rows = [(1, "é😀 a@b.co"), (1, "é😀 a@b.co"), (None, f"{long_text} 10.0.0.1")]
    docs = make_corpus(spark, [*EDGE_CASE_ROWS, *pii_rows])
    actual = rows(find_personal_data(docs, model), "doc_id", "spans")
    email_span = {"kind": "email", "start": 3, "end": 9, "probability": None}
    ip_span = {
        "kind": "ip",
        "start": len(long_text) + 1,
        "end": len(long_text) + 9,
        "probability": None,
    }
    assert [row for row in actual if row[1] != []] == [
        (None, [ip_span]),
        (1, [email_span]),
        (1, [email_span]),
    ]
    assert len(actual) == len(EDGE_CASE_ROWS) + 3

    redacted_df = redact_personal_data(docs, model)
    expected = [
        *EDGE_CASE_ROWS,
        (1, "é😀 [EMAIL]"),
        (1, "é😀 [EMAIL]"),
        (None, f"{long_text} [IP]"),
    ]
    assert redacted_df.columns == docs.columns
    assert Counter(rows(redacted_df, "doc_id", "text")) == Counter(expected)


def test_empty_corpus_has_no_personal_data(spark, model):
    assert rows(find_personal_data(make_corpus(spark, []), model), "spans") == []
    assert rows(redact_personal_data(make_corpus(spark, []), model), "text") == []
