import math
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagferry.llm import queries
from tagferry.llm.license_templates import COMMON_NAMES, NOTICES, LicenseTemplate
from tagferry.llm.licenses import _TemplateIndex, scan_licenses
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    assert_matches_sql,
    create_documents_df,
    get_physical_plan,
    table,
)

NAME_INDEX = _TemplateIndex(COMMON_NAMES)
NOTICE_INDEX = _TemplateIndex(NOTICES)
MIT_NOTICE = " ".join(
    next(notice.text for notice in NOTICES if notice.label == "mit").split()
)


def detect_license_labels(*texts: str) -> list[list[str]]:
    return [
        [match.label for match in row]
        for row in NOTICE_INDEX.scan(pa.array(texts))["licenses"]
    ]


@pytest.mark.parametrize("notice", NOTICES, ids=lambda notice: notice.label)
def test_distinguishes_similar_notices(notice):
    commented = "\n".join(f" * {line.upper()}" for line in notice.text.splitlines())
    assert detect_license_labels(f"/* Widget\n{commented} */ int main() {{}}") == [
        [notice.label]
    ]


def test_edited_notice_matches_with_lower_score():
    edited = MIT_NOTICE.replace("any person", "any natural or legal person").replace(
        "merge, publish,", ""
    )
    (exact_match,), (fuzzy_match,) = NOTICE_INDEX.scan(
        pa.array([MIT_NOTICE, edited[14:]])
    )["licenses"]
    assert (
        fuzzy_match.label == "mit"
        and fuzzy_match.start == 0
        and 0.8 < fuzzy_match.score < exact_match.score
    )


def test_match_requires_key_phrases_and_word_order_within_one_document():
    words = MIT_NOTICE.split()
    missing_key_phrase = MIT_NOTICE.replace("free of charge", "for a charge")
    reordered = " ".join([*sorted(words), "free of charge without restriction"])
    assert (
        detect_license_labels(
            missing_key_phrase, reordered, " ".join(words[:35]), " ".join(words[35:])
        )
        == [[]] * 4
    )


def find_notices_brute_force(words: list[str]) -> list[tuple]:
    """Try every notice at every offset and return sorted (-score, start, template index) matches."""

    def occurs_near(phrase: list[str], position: int) -> bool:
        starts = range(max(position - 6, 0), position + 7)
        return any(words[n : n + len(phrase)] == phrase for n in starts)

    templates = [words_of(notice.text) for notice in NOTICES]
    matches = []
    for template_index, (notice, tokens) in enumerate(
        zip(NOTICES, templates, strict=True)
    ):
        weights = [
            math.log1p(len(templates) / sum(word in template for template in templates))
            for word in tokens
        ]
        key_phrases = [*map(words_of, notice.key_phrases)]
        offsets = [
            [tokens[n : n + len(phrase)] for n in range(len(tokens))].index(phrase)
            for phrase in key_phrases
        ]
        for start in range(-len(tokens), len(words)):
            if all(
                occurs_near(phrase, start + n)
                for phrase, n in zip(key_phrases, offsets, strict=True)
            ):
                matched_weights = [
                    weights[n]
                    for n, word in enumerate(tokens)
                    if occurs_near([word], start + n)
                ]
                if (
                    coverage := sum(matched_weights) / sum(weights)
                ) >= notice.min_coverage:
                    matches.append(
                        (
                            -round(coverage * len(tokens) / (len(tokens) + 2), 4),
                            start,
                            template_index,
                        )
                    )
    return sorted(matches)


def words_of(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


@pytest.mark.parametrize("seed", range(30))
def test_edited_notice_scan_matches_brute_force(seed):
    rng = random.Random(seed)
    words = ["some", "code"] * 5 + words_of(rng.choice(NOTICES).text)
    for _ in range(rng.choice([1, 2, 4, 12])):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice(
            [[], ["xx"], [words[position], "xx"]]
        )
    expected = find_notices_brute_force(words)
    (matches,) = NOTICE_INDEX.scan(pa.array([" ".join(words)]))["licenses"]
    # A match's start is inferred from one of its rare words, so it may not be the top-scoring offset.
    assert [match.template for match in matches] == [
        template_index for *_, template_index in expected[:1]
    ]
    assert all(
        (-match.score, match.start, match.template) in expected for match in matches
    )


def test_duplicate_templates_report_only_the_first():
    duplicate_templates = [
        LicenseTemplate(label, MIT_NOTICE, ("free of charge",)) for label in ("z", "a")
    ]
    ((match,),) = _TemplateIndex(duplicate_templates).scan(pa.array([MIT_NOTICE]))[
        "licenses"
    ]
    assert match.label == "z"


FRAGMENTS = "GNU general public license apache cc by MIT é - _ mit_license".split()


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map(" ".join), min_size=1
    )
)
def test_license_name_scan_matches_brute_force(texts):
    results = NAME_INDEX.scan(pa.array(texts))
    for text, n_words, matches in zip(texts, *results.values(), strict=True):
        words = re.findall("[a-zé]+", text.lower())
        assert n_words == len(words)
        assert [(match.start, match.label) for match in matches] == [
            (start, name.label)
            for start in range(len(words))
            for name in COMMON_NAMES
            if words[start : start + len(name.text.split())]
            == name.text.lower().split()
        ]


def test_sample_matches_reference_sql_with_additional_labels(spark, sample_corpus):
    result_df = queries.license_labels(spark, sample_corpus).cache()
    assert_matches_sql(result_df, "common_license_names", sample_corpus)
    labels = set(collect_sorted_rows(result_df, "base_labels", "labels"))
    assert {
        ("cc-by", "cc-by,cc-by-nc"),
        ("", "all-rights-reserved"),
        ("", ""),
    } <= labels
    assert result_df.filter(
        "score NOT BETWEEN 0 AND 1 OR (score = 0) != (labels = '')"
    ).isEmpty()


def test_handles_edge_case_rows(spark):
    rows = [(None, None, "x"), (1, "", "x"), (2, "mit " * 300_000 + "License", "x")]
    rows += [(3, "cc by cc-by", "x")] * 2
    scanned_df = scan_licenses(
        table(spark, rows, "doc_id bigint, text string, n_words string")
    )
    assert collect_sorted_rows(
        scanned_df.select("doc_id", "n_words", "licenses.start")
    ) == [
        (None, 0, []),
        (1, 0, []),
        (2, 300_001, [299_999]),
        *[(3, 4, [0, 2])] * 2,
    ]
    assert scan_licenses(create_documents_df(spark)).collect() == []
    assert "Exchange" not in get_physical_plan(scanned_df)
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            create_documents_df(spark),
            [LicenseTemplate("own", "use it freely", ("no warranty",))],
        )
