"""Tests for PII detection and masking. All addresses, numbers and credentials here are synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.llm import queries
from gleanery.llm.personal_data import find_pii_spans, mask_personal_data
from tests.llm import plain
from tests.support.compare import assert_rows_equal

FRAGMENTS = [
    *"a@@..-+ (1é",
    "b.c",
    "255.",
    "256.",
    "007",
    "1.2.3.4",
    "4111 1111 1111 1111",
    "+12345678",
    " version ",
]


def test_pii_audit_matches_reference(spark, corpus):
    audit_df = queries.personal_data_audit(spark, corpus.path)
    assert_rows_equal(
        audit_df.drop("spans", "top_score"),
        plain.expected_personal_data_rows(corpus.docs),
    )


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_base_spans_are_returned_first_regardless_of_context(text):
    spans = [span[:3] for span in find_pii_spans(text)]
    base_spans = plain.find_base_pii_spans(text)
    assert spans[: len(base_spans)] == base_spans
    assert not any(
        pii_type in queries.BASE_PII_TYPES
        for pii_type, _, _ in spans[len(base_spans) :]
    )


@pytest.mark.parametrize(
    "text, finds",
    [
        (
            "to GB82 WEST 1234 5698 7654 32 today",
            {"iban": "GB82 WEST 1234 5698 7654 32"},
        ),
        ("GB83WEST12345698765432", {}),
        ("4111111111111112", {}),
        ("4111 1111 1111 1111 12 29", {"adjoined_card": "4111 1111 1111 1111"}),
        ("+1 (555) 010-0199 2024 2025", {"adjoined_phone": "+1 (555) 010-0199"}),
        ("from 2001:db8::8a2e:7334.", {"ipv6": "2001:db8::8a2e:7334"}),
        ("at 12:30:45 in std::add", {}),
        ("Call (555) 010-0199", {"local_phone": "(555) 010-0199"}),
        ("part 555-010-0199", {}),
        ("it is 123-45-6789", {"ssn": "123-45-6789"}),
        ("order 123-45-6789", {}),
        ("ssn 000-45-6789", {}),
        (
            'api_token="0a1b2c3d4e5f6a7b8c9d0e1f"',
            {"credential": "0a1b2c3d4e5f6a7b8c9d0e1f"},
        ),
        ("see 0a1b2c3d4e5f6a7b8c9d0e1f", {}),
    ],
)
def test_filters_matches_by_validator_and_context(text, finds):
    assert {
        span.kind: text[span.start : span.end] for span in find_pii_spans(text)
    } == finds


def test_context_words_adjust_confidence_score():
    assert [
        find_pii_spans(f"{word} 192.0.2.1")[0].score
        for word in ("version", "the", "host")
    ] == [0.55, 0.75, 1.0]


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "+1 ", "@a.", "a@", "1:", "AB12 "]
)
def test_scans_long_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    find_pii_spans(unit * 100_000 + " @ 1")
    assert time.process_time() - start_time < 5


def test_masking_merges_overlapping_spans_and_preserves_text_without_pii(spark):
    rows = [
        ("é +4222222222222, a@b.example", 0),
        ("clean 12", 99),
        ("", 0),
        (None, None),
    ]
    masked_df = mask_personal_data(
        spark.createDataFrame(rows, "text string, n_chars bigint")
    )
    assert_rows_equal(masked_df, [("é [PHONE], [EMAIL]", 18), *rows[1:]])
