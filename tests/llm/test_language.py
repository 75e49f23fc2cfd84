import math
import pickle
import random
import re
from collections import Counter
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tagferry.llm import queries
from tagferry.llm.crf import Crf, Features
from tagferry.llm.documents import read_table
from tagferry.llm.language import identify_languages, train_language_model
from tagferry.llm.word_features import extract_word_features
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    generate_random_words,
    get_physical_plan,
    table,
)

FEATURES = Features(np.array([0, 0, 1, 2, 2]), np.array([0, 1, 2, 3, 0]), 3)
IDS = np.array([0, 1, 2, 1, 1, 0, 2])
BOUNDS = np.array([0, 2, 2, 6, 7])


def make_random_crf() -> Crf:
    rng = np.random.default_rng(0)
    return Crf(
        *(rng.normal(size=shape).astype(np.float32) for shape in ((3, 4), (3, 3)))
    )


def compute_labelling_probabilities(
    crf: Crf, word_ids: np.ndarray
) -> dict[tuple, float]:
    """Return the probability of every possible labelling of a sequence."""
    scores = {}
    for labels in product(range(3), repeat=len(word_ids)):
        labelled_words = zip(labels, word_ids, strict=True)
        emission_score = sum(
            crf.weights[y, FEATURES.ids[FEATURES.owners == word]].sum()
            for y, word in labelled_words
        )
        transition_score = sum(
            crf.transitions[transition] for transition in pairwise(labels)
        )
        scores[labels] = np.exp(float(emission_score + transition_score))
    return {labels: score / sum(scores.values()) for labels, score in scores.items()}


def test_forward_backward_matches_brute_force_marginals():
    crf = make_random_crf()
    expected = np.zeros((len(IDS), 3))
    for start, end in pairwise(BOUNDS):
        for labels, probability in compute_labelling_probabilities(
            crf, IDS[start:end]
        ).items():
            expected[range(start, end), labels] += probability
    np.testing.assert_allclose(
        crf.marginals(FEATURES, IDS, BOUNDS), expected, atol=1e-5
    )


@pytest.mark.parametrize("stretch_words", [1, 7, 128])
@pytest.mark.parametrize("stickiness", [0, 8])
def test_chunked_forward_backward_matches_unchunked(
    monkeypatch, stretch_words, stickiness
):
    crf = make_random_crf()
    crf.weights[:] /= 50
    crf.transitions[np.diag_indices(3)] += stickiness
    word_ids = np.random.default_rng(1).integers(3, size=3000)
    bounds = np.array([0, 0, 128, 129, 3000])
    monkeypatch.setattr("tagferry.llm.crf.STRETCH_WORDS", len(word_ids))
    expected = crf.marginals(FEATURES, word_ids, bounds)
    monkeypatch.setattr("tagferry.llm.crf.STRETCH_WORDS", stretch_words)
    np.testing.assert_allclose(
        crf.marginals(FEATURES, word_ids, bounds), expected, atol=1e-4
    )


@pytest.mark.parametrize("name", ["weights", "transitions"])
def test_gradient_matches_finite_differences(name):
    labels = np.array([0, 1, 2, 2, 0, 1, 1])

    def compute_log_likelihood(index: tuple, delta: float) -> float:
        crf = make_random_crf()
        getattr(crf, name)[index] += delta
        probabilities = [
            compute_labelling_probabilities(crf, IDS[a:b])[tuple(labels[a:b])]
            for a, b in pairwise(BOUNDS)
        ]
        return np.log(probabilities).sum()

    gradient = getattr(make_random_crf().gradient(FEATURES, IDS, BOUNDS, labels), name)
    for index, analytic_grad in np.ndenumerate(gradient):
        numeric_grad = (
            compute_log_likelihood(index, 0.01) - compute_log_likelihood(index, -0.01)
        ) / 0.02
        assert analytic_grad == pytest.approx(numeric_grad, abs=1e-3)


@pytest.fixture(scope="module")
def model(spark, sample_corpus):
    corpus_df = read_table(spark, sample_corpus, "documents")
    return train_language_model(corpus_df.filter("doc_id >= 200"))


def test_held_out_accuracy(spark, sample_corpus):
    labels_df = read_table(spark, sample_corpus, "documents")
    rows = (
        queries.predicted_languages(spark, sample_corpus)
        .join(labels_df, "doc_id")
        .collect()
    )
    held_out_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert (
        len(rows) == 1000
        and 280 < len(held_out_correct) < 390
        and np.mean(held_out_correct) > 0.97
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_labels_words_in_unseen_code_switched_text(spark, sample_corpus, model):
    held_out_rows = (
        read_table(spark, sample_corpus, "documents").filter("doc_id < 200").collect()
    )
    segments = [
        (row.lang, [*filter(str.isalpha, row.text.split())][20:28])
        for row in held_out_rows
    ]
    expected = [lang for lang, words in segments for _ in words]
    text = " ".join(word for _, words in segments for word in words)
    result = identify_languages(
        create_documents_df(spark, text), pickle.loads(pickle.dumps(model))
    ).first()
    predicted = [
        span.lang for span in result.language_spans for _ in range(span.n_words)
    ]
    assert np.mean(np.array(predicted) == np.array(expected)) > 0.95
    assert result.lang_pred == "en" and result.score < 0.8
    assert (model.crf.transitions.argmax(axis=1) == range(4)).all()


def test_hashed_feature_overlap_matches_unhashed_reference(model):
    def extract_reference_features(word: str) -> Counter:
        ngrams = [
            word[n : n + size]
            for size in (1, 2, 3)
            for n in range(len(word) - size + 1)
        ]
        sizes = range(1, min(len(word), 4) + 1)
        affixes = [
            affix for size in sizes for affix in (f"^{word[:size]}", f"{word[-size:]}$")
        ]
        lexicon_features = [
            (entry["label"], entry["band"])
            for entry in entries
            if entry["word"] == word
        ]
        return Counter([*ngrams, *affixes, *lexicon_features])

    entries = model.lexicon.entries.to_pylist()
    words = ["a", "the", "other", "theother", "und", "dunkel", "é", "été", "de", "aaaa"]
    features = extract_word_features(pa.array(words), model.lexicon)
    hashed = [
        Counter(features.ids[features.owners == n].tolist()) for n in range(len(words))
    ]
    unhashed = [*map(extract_reference_features, words)]
    for a, b in product(range(len(words)), repeat=2):
        assert (hashed[a] & hashed[b]).total() == (unhashed[a] & unhashed[b]).total()


def test_labels_and_scores_match_brute_force(spark, model):
    texts = ["The UND, der", "de la 42 the", "zzz qqq", "nicht of the a", "l'été y el"]
    for row in identify_languages(create_documents_df(spark, *texts), model).collect():
        words = re.findall(r"[^\W\d_]+", row.text.lower())
        feature_ids = [
            extract_word_features(pa.array([word]), model.lexicon).ids for word in words
        ]
        language_scores = [0.0] * 4
        for labels in product(range(4), repeat=len(words)):
            score = sum(
                model.crf.weights[y, ids].sum()
                for y, ids in zip(labels, feature_ids, strict=True)
            )
            score += sum(
                model.crf.transitions[transition] for transition in pairwise(labels)
            )
            for label, word in zip(labels, words, strict=True):
                language_scores[label] += math.exp(score) * len(word)
        assert (
            row.lang_pred
            == model.languages[language_scores.index(max(language_scores))]
        )
        assert row.score == pytest.approx(
            max(language_scores) / sum(language_scores), abs=1e-3
        )


def test_breaks_language_ties_alphabetically(spark, model):
    untrained_model = replace(model, crf=Crf.untrained(*model.crf.weights.shape))
    predictions_df = identify_languages(
        create_documents_df(spark, "the and of"), untrained_model
    )
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("de", 0.25)]


def test_unsegmented_script_outweighs_short_suffix_and_lexicon_is_uncapped(spark):
    def generate_han_text(n_chars: int, seed: int) -> str:
        return "".join(
            chr(0x4E00 + n) for n in random.Random(seed).choices(range(99), k=n_chars)
        )

    rows = [(" ".join(generate_random_words(30, n) * 2), "en") for n in range(800)]
    rows += [
        ("，".join(generate_han_text(9, 9 * n + part) for part in range(9)), "zh")
        for n in range(800)
    ]
    corpus_df = table(spark, rows, "text string, lang string")
    model = train_language_model(corpus_df)
    mixed_df = create_documents_df(
        spark, " ".join([generate_han_text(200, -1), *generate_random_words(10, 0)])
    )
    assert collect_sorted_rows(identify_languages(mixed_df, model), "lang_pred") == [
        ("zh",)
    ]
    assert len(model.lexicon.entries) == len(
        {*" ".join(text for text, _ in rows[:800]).split()}
    )
    with pytest.raises(ValueError, match="max_languages"):
        train_language_model(corpus_df, max_languages=1)


def test_handles_edge_case_rows(spark, model):
    mostly_german = "the of and " * 5000 + "der die und " * 20_000
    texts = [
        None,
        "",
        "12 € ́",
        mostly_german,
        "the and of",
        "the and of",
        "x" * 100_000,
    ]
    rows_with_score = [(None, text, "fr") for text in texts]
    corpus_df = table(spark, rows_with_score, "doc_id int, text string, score string")
    predictions_df = identify_languages(corpus_df, model)
    rows = predictions_df.collect()
    assert [row.lang_pred for row in rows[:6]] == [
        "und",
        "und",
        "und",
        "de",
        "en",
        "en",
    ]
    assert [round(row.score, 2) for row in rows[:4]] == [
        0,
        0,
        0,
        round(180_000 / 220_000, 2),
    ]
    assert rows[6].lang_pred in model.languages
    assert identify_languages(create_documents_df(spark), model).collect() == []
    assert "Exchange" not in get_physical_plan(predictions_df)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], "und"),
        ([("a", None), (None, "xx"), ("1", "yy")], "und"),
        ([("a", "xx")] * 2, "xx"),
    ],
)
def test_trains_on_empty_or_minimal_data(spark, rows, expected):
    model = train_language_model(table(spark, rows, "text string, lang string"))
    assert collect_sorted_rows(
        identify_languages(create_documents_df(spark, "b"), model), "lang_pred"
    ) == [(expected,)]
