"""Edge-case and property-based tests for the column expressions."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat, length, lit, repeat, transform

from tagferry.functions import classifications, paths
from tagferry.functions.quoting import quote_literal, quote_name
from tagferry.functions.text import ascii_lower, normalize_tag_name, strip_html, words

# Each example is a batch of strings to amortize Spark's per-query overhead.
edge_case_texts = st.lists(
    st.text("<<>>'\"`\\${}%_;- \t\n\r\x00\x1c\x85\xa0́ aZunt09é½漢😀", max_size=12),
    min_size=100,
    max_size=100,
)
fast_settings = settings(max_examples=5, deadline=None, derandomize=True, database=None)


def evaluate(spark, column_fn, texts: list) -> list:
    results = spark.range(1).select(transform(lit(texts), lambda text: column_fn(text)))
    return results.first()[0]


@fast_settings
@given(edge_case_texts)
def test_text_cleaning_matches_python_reference(spark, texts):
    def expected_tag_name(text: str) -> str:
        sanitized = "".join(c for c in text if c.isalnum() or c.isspace() or c == "_")
        return "_".join(re.split(r"\s+", sanitized))

    assert evaluate(spark, strip_html, texts) == [
        "".join(re.split("<[^>]+>", t)) for t in texts
    ]
    assert evaluate(spark, normalize_tag_name, texts) == [
        expected_tag_name(text) for text in texts
    ]


@fast_settings
@given(edge_case_texts)
def test_quoted_text_round_trips_through_sql_parser(spark, texts):
    texts = [*texts, "${env:HOME}", r"A"]
    literals = evaluate(spark, quote_literal, texts)
    assert spark.sql(f"SELECT array({', '.join(literals)})").first()[0] == texts

    names = [text for text in texts if "${" not in text]
    aliases = ", ".join(f"1 AS {name}" for name in evaluate(spark, quote_name, names))
    assert spark.sql(f"SELECT {aliases}").columns == names


def test_strip_html_avoids_quadratic_scan_on_unclosed_tags(spark):
    text = concat(lit("<b>"), repeat(lit("<"), 2_000_000))
    assert spark.range(1).select(length(strip_html(text))).first()[0] == 2_000_000


def test_root_matches_whole_path_segments_only(spark):
    candidates = ["a/st_", "a/st_/t", "a/st_old", "a/stg/t", "A/st_", "a", None]
    matches = evaluate(spark, lambda path: paths.is_under(path, "a/st_"), candidates)
    assert matches == [True, True, False, False, False, False, None]


@pytest.mark.parametrize(
    ("names", "expected"),
    [
        ([], ""),
        (["A", "A"], "A, A"),
        (["", "A"], "A"),
        (["A", ""], "A, "),
        ([None, "A"], None),
    ],
)
def test_classifications_tag_value(spark, names, expected):
    entries = [(True, "Endorsement"), *((False, name) for name in names)]
    schema = "entries array<struct<is_endorsement boolean, display_name string>>"
    tag_value_df = spark.createDataFrame([(entries,)], schema).select(
        classifications.classifications_tag_value("entries")
    )
    assert tag_value_df.first()[0] == expected
