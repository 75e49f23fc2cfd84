"""All addresses, numbers and keys in this file are synthetic test data."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagferry.llm import pii, queries
from tagferry.llm.documents import read_table
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import create_documents_df, get_physical_plan, table


def passes_luhn(digits: str) -> bool:
    values = [
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    ]
    return sum(value - 9 * (value > 9) for value in values) % 10 == 0


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 8 <= len(digits) <= 15),
}


def find_expected_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def detect_pii_spans(text: str) -> list[pii.Span]:
    return pii._spans_by_text(pa.array([text]), pii.RECOGNIZERS, pii.MIN_SCORE)[0]


FRAGMENTS = [*"a@.+- (é😀0", "1.", "255.", "256", "b.c"]
FRAGMENTS += ["4111 1111 ", "1111 1111", "order ", "+49 30"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_core_spans_match_reference_rules(text):
    assert [
        span[:3] for span in detect_pii_spans(text) if span.kind in REFERENCE_RULES
    ] == find_expected_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "to DE89 3704 0044 0532 0130 00 EUR",
            [("iban", "DE89 3704 0044 0532 0130 00")],
        ),
        ("to BE68 5390 0754 7034 EUR", [("iban", "BE68 5390 0754 7034")]),
        ("IBAN BE68 5390 0754 7034 2024", [("iban", "BE68 5390 0754 7034")]),
        ("GB82WEST12345698765432 15", [("iban", "GB82WEST12345698765432")]),
        ("TL38 0080 0123 4567 8910 157.", [("iban", "TL38 0080 0123 4567 8910 157")]),
        ("to DE88 3704 0044 0532 0130 00", []),
        ("3782 822463 10005", [("other_card", "3782 822463 10005")]),
        ("order 3782 822463 10005", []),
        ("4111111111111111", [("card", "4111111111111111")]),
        ("4111111111111112", []),
        ("4111111111111111 2031", [("other_card", "4111111111111111")]),
        ("1 84 12 76 451 089 46", [("french_nir", "1 84 12 76 451 089 46")]),
        ("12345678Z and 12345678A", [("spanish_dni", "12345678Z")]),
        ("123-45-6789 and 666-45-6789", [("ssn", "123-45-6789")]),
        ("call (555) 555-0134", [("national_phone", "(555) 555-0134")]),
        ("rooms 555 555-0134", []),
        ("at 2001:db8::8a2e:7334, 12:30:45", [("ipv6", "2001:db8::8a2e:7334")]),
        ('token = "0f1e2d3c4b5a69788796"', [("secret", "0f1e2d3c4b5a69788796")]),
        ('colour = "0f1e2d3c4b5a69788796"', []),
        ("In 1999, version 2.0 sold 1,200 copies.", []),
    ],
)
def test_filters_matches_by_validators_and_context(text, expected):
    assert [
        (span.kind, text[span.start : span.end]) for span in detect_pii_spans(text)
    ] == expected


def test_context_words_adjust_score():
    scores = [
        detect_pii_spans(f"{word} 10.0.0.1")[0].score
        for word in ("version", "at", "server")
    ]
    assert scores == [0.5, 0.8, 1.0]


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "a@", "+1", "a:", "=a", "a.", "0", "A1"]
)
def test_large_repetitive_input_scans_in_linear_time(unit):
    text = f"1.2.3.4 token=0f1e2d3c4b5a69788796 ::\n{unit * 200_000}\nme@example.org"
    assert ("email", len(text) - 14, len(text)) in [
        span[:3] for span in detect_pii_spans(text)
    ]


def test_sample_matches_reference_rules(spark, sample_corpus):
    texts = dict(
        read_table(spark, sample_corpus, "documents").select("doc_id", "text").collect()
    )
    rows = queries.personal_data(spark, sample_corpus).collect()
    assert len(rows) == len(texts) and all(
        any(row[n] for row in rows) for n in range(1, 5)
    )
    for row in rows:
        spans = find_expected_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row.spans.startswith(",".join(serialized_spans))


def test_detects_and_redacts_pii_in_edge_case_rows(spark):
    duplicate_row = (3, "😀 a@1.2.3.4, +49 30 1234567!", "x", "y")
    rows = [(None, None, "x", "y"), (2, "", "x", "y"), duplicate_row, duplicate_row]
    corpus_df = table(
        spark, rows, "doc_id bigint, text string, pii string, _result string"
    )
    pii_df = pii.find_pii(corpus_df)
    assert collect_sorted_rows(pii_df.selectExpr("doc_id", "pii.start", "_result")) == [
        (None, [], "y"),
        (2, [], "y"),
        *[(3, [2, 4, 13], "y")] * 2,
    ]
    redacted = [
        text for (text,) in collect_sorted_rows(pii.redact_pii(corpus_df), "text")
    ]
    assert redacted == [None, "", *["😀 <EMAIL>, <PHONE>!"] * 2]
    assert pii.find_pii(create_documents_df(spark)).collect() == []
    assert "Exchange" not in get_physical_plan(pii_df)
