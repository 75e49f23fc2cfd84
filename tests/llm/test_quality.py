import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from tagferry.llm import queries
from tagferry.llm.documents import read_table
from tagferry.llm.quality import (
    DEFAULT_VOCABULARIES,
    evaluate_quality,
    fit_quality_bands,
    measure_texts,
)
from tagferry.llm.vocabularies import read_vocabulary
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import assert_matches_sql, create_documents_df, table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"


def test_sample_matches_sql_and_retains_high_quality_documents(spark, sample_corpus):
    verdicts_df = queries.quality_verdicts(spark, sample_corpus)
    assert_matches_sql(verdicts_df, "repetition_counts", sample_corpus)
    assert verdicts_df.filter("base_failed AND kept").isEmpty()
    labelled_df = verdicts_df.join(read_table(spark, sample_corpus, "labels"), "doc_id")
    base_passed_df = labelled_df.filter("NOT base_failed").selectExpr(
        "quality", "int(kept)"
    )
    retention_rates = dict(base_passed_df.groupBy("quality").avg("kept").collect())
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.8


def test_fertility_metrics_match_tokenizer_output(spark):
    text = "The naïve fox 🦊 meets the other fox; 𒀀 is a sign."
    row = measure_texts(create_documents_df(spark, text)).first()
    for path, metrics in zip(DEFAULT_VOCABULARIES, row.by_vocabulary, strict=True):
        tokenizer = read_vocabulary(path)
        tokens = tokenizer.encode(text if path.endswith(".model") else f" {text}")
        probabilities = [count / len(tokens) for count in Counter(tokens).values()]
        assert metrics.n_tokens == len(tokens)
        assert metrics.chars_per_token == pytest.approx(
            len(text.replace(" ", "")) / len(tokens)
        )
        assert (
            0
            < metrics.byte_share
            == pytest.approx(tokenizer.byte_tokens()[tokens].mean())
        )
        assert metrics.token_entropy == pytest.approx(
            -sum(p * math.log2(p) for p in probabilities)
        )


def test_detects_dominant_script(spark):
    texts = (
        "plain words",
        "это русский text",
        "日本語のテキスト ok",
        "12 + 3",
        "ქართული",
    )
    scripts = [
        row.script
        for row in measure_texts(create_documents_df(spark, *texts)).collect()
    ]
    assert scripts == ["Latin", "Cyrillic", "Han", "None", "Other"]


def test_noise_falls_outside_language_quality_bands(spark, sample_corpus):
    docs_df = read_table(spark, sample_corpus, "documents")
    bands_df = fit_quality_bands(measure_texts(docs_df))
    rng = random.Random(0)

    def generate_noise(alphabet: str) -> str:
        return " ".join("".join(rng.choices(alphabet, k=9)) for _ in range(100))

    # Synthetic corrupt texts, plus prose in a script that encodes to many byte tokens.
    prose = (
        docs_df.filter("lang = 'en' AND n_chars > 3000 AND text NOT RLIKE '[|#!]'")
        .first()
        .text
    )
    garbled = prose.replace("d", "𒀀")
    repetitive = " ".join(rng.choices(["the", "of", "a"], k=200))
    texts = [
        prose,
        generate_noise("0123456789abcdef"),
        garbled,
        repetitive,
        generate_noise("აბგდევზთიკლმნ"),
    ]
    rows = [(n, text, "ka" if n == 4 else "en") for n, text in enumerate(texts)]
    verdicts = (
        evaluate_quality(table(spark, rows, DOCUMENTS_SCHEMA), bands=bands_df)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in verdicts] == [True, False, False, False, True]
    reasons = "chars_per_token", "byte_share", "token_variety"
    assert all(
        metric in row.out_of_band
        for metric, row in zip(reasons, verdicts[1:4], strict=True)
    )


def test_verdicts_match_python_reference_bands(spark, sample_corpus):
    rows = evaluate_quality(read_table(spark, sample_corpus, "documents")).collect()
    eligible_rows = [
        row
        for row in rows
        if row.n_words >= 50 and 2 * row.n_repeat_words <= row.n_words
    ]
    limits = {
        "chars_per_token": (1.25, 8),
        "byte_share": (0, 0.25),
        "token_variety": (0.5, 1),
    }
    expected_ids = {row.doc_id for row in eligible_rows}
    for lang in {row.lang for row in eligible_rows}:
        group = [row for row in eligible_rows if row.lang == lang]
        for metric, (min_value, max_value) in limits.items():
            values = [round(row[metric], 3) for row in group]
            q1, median, q3 = statistics.quantiles(values, method="inclusive")
            min_half_width = {"byte_share": 0.05, "token_variety": 0.12}.get(
                metric, median / 10
            )
            half_width = max(4 * (q3 - q1) / 1.349, min_half_width) * (
                1 + 4 / len(group)
            )
            for row in group:
                is_outlier = abs(row[metric] - median) > half_width * math.sqrt(
                    1 + 100 / row.n_words
                )
                if is_outlier or not min_value <= row[metric] <= max_value:
                    expected_ids.discard(row.doc_id)
    assert {row.script for row in eligible_rows} == {"Latin"} and len(
        expected_ids
    ) < len(eligible_rows)
    assert {row.doc_id for row in rows if row.kept} == expected_ids


def test_band_boundaries_are_inclusive(spark):
    rows = [
        (n, "The quick brown fox jumps over it.", lang)
        for n, lang in enumerate(["on", "off"])
    ]
    docs_df = table(spark, rows, DOCUMENTS_SCHEMA)
    metric_names = "chars_per_token", "byte_share", "token_variety"
    medians = (
        expr(f"{name} + if(lang = 'off', 1e-9, 0) AS median_{name}")
        for name in metric_names
    )
    half_widths = (lit(0.0).alias(f"reach_{name}") for name in metric_names)
    bands_df = measure_texts(docs_df).select("lang", "script", *medians, *half_widths)
    verdicts_df = evaluate_quality(docs_df, bands=bands_df)
    assert collect_sorted_rows(verdicts_df, "doc_id", "out_of_band") == [
        (0, []),
        (1, [*metric_names]),
    ]


def test_handles_edge_case_rows(spark):
    duplicate_row = (3, "a b c\n \na b c\n \n#|\x0bd", None)
    rows = [
        (None, None, None),
        (1, "", "en"),
        (2, "ab " * 500_000, "en"),
        duplicate_row,
        duplicate_row,
    ]
    docs_df = table(spark, [(*row, 1) for row in rows], f"{DOCUMENTS_SCHEMA}, kept int")
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert collect_sorted_rows(evaluate_quality(docs_df), *columns, "kept") == [
        (None, 0, 0, 0, 0, 0, False),
        (1, 0, 0, 0, 0, 0, False),
        (2, 500_000, 1_000_000, 0, 0, 500_000, False),
        *[(3, 8, 9, 2, 1, 6, False)] * 2,
    ]
    assert evaluate_quality(table(spark, [], DOCUMENTS_SCHEMA)).collect() == []
