"""Tests for behaviour shared by all batched text analysis operators."""

from functools import partial
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tagferry.llm.batches import annotate
from tagferry.llm.html_extraction import extract_main_text
from tagferry.llm.language import identify_languages, train_language_model
from tagferry.llm.licenses import scan_licenses
from tagferry.llm.minhash import SimilarityConfig, with_shingles, with_sketches
from tagferry.llm.pii import find_pii, redact_pii
from tagferry.llm.quality import measure_texts
from tagferry.llm.words import Words
from tests.llm.corpus import table


@pytest.fixture(scope="module")
def operators(spark) -> list:
    training_df = table(
        spark, [("the and", "en"), ("der und", "de")], "text string, lang string"
    )
    return [
        *(extract_main_text, scan_licenses, find_pii, redact_pii, measure_texts),
        *(
            partial(op, similarity=SimilarityConfig())
            for op in (with_sketches, with_shingles)
        ),
        partial(identify_languages, model=train_language_model(training_df)),
    ]


@given(st.lists(st.text("ab-é \t\x0b\x1c\xa0\0😀"), min_size=2))
def test_tokenization_matches_bytes_split(texts):
    words = Words.split(pa.array(texts)[1:], b"-")
    tokens = [word.encode() for word in words.vocabulary.take(words.ids).to_pylist()]
    expected = [text.encode().replace(b"-", b" ").split() for text in texts[1:]]
    assert [tokens[start:end] for start, end in pairwise(words.bounds)] == expected


def test_annotate_preserves_row_alignment_across_small_batches(spark):
    def analyse_batch(texts: pa.Array) -> dict:
        return {"echo": texts, "batch_rows": [len(texts)] * len(texts)}

    df = spark.range(0, 25_000, numPartitions=2).selectExpr("string(id) AS text")
    annotated_df = annotate(
        df, "text", analyse_batch, "echo string, batch_rows int", batch_bytes=1000
    )
    assert annotated_df.filter("echo = text AND batch_rows < 400").count() == 25_000


# The last input is deliberately invalid UTF-8.
@pytest.mark.parametrize("text", ["string(NULL)", "' '", "'a'", "string(X'61FF20C3')"])
def test_operators_handle_single_row_edge_cases(spark, operators, text):
    df = spark.range(1).selectExpr(f"{text} AS text", f"{text} AS html")
    for operator in operators:
        assert len(operator(df).selectExpr("hash(*)").collect()) == 1
