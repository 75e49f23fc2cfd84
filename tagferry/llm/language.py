"""Word-level and document-level language identification with a linear-chain CRF.

A word's features are its affixes, its character n-grams and its frequency in each language's
lexicon. Learned transitions between adjacent words use context to disambiguate short words and
words shared by several languages. Forward-backward computes per-word marginal probabilities, which
supports code-switching within a text.

Labels are only available per document, so the model is trained on synthetic code-switched text
built by concatenating short word spans from those documents.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, get, lit, pmod, xxhash64

from tagferry.llm.batches import (
    BATCH_BYTES,
    annotate,
    build_struct_lists,
    concat_ranges,
)
from tagferry.llm.crf import AdaGrad, Crf
from tagferry.llm.word_features import (
    FEATURE_BITS,
    Lexicon,
    tokenize_alphabetic,
    extract_word_features,
)
from tagferry.runtime.scratch import materialize

UNDETERMINED = "und"

# Synthetic training text sizes, in words: mean span length, sequence length and mini-batch size.
_RUN_WORDS = 12
_SEQUENCE_WORDS = 64
_STEP_WORDS = 4096
_MIN_STEPS = 40

_RESULT_SCHEMA = """
    lang_pred string, score double,
    language_spans array<struct<lang: string, first_word: bigint, n_words: bigint, score: double>>
"""


@dataclass(frozen=True)
class LanguageModel:
    """A trained, picklable language identification model."""

    languages: tuple[str, ...]
    lexicon: Lexicon
    crf: Crf


def train_language_model(
    documents: DataFrame,
    sample_passages: int = 4000,
    passage_chars: int = 600,
    seed: int = 0,
    lexicon_passages: int = 20_000,
    max_languages: int = 256,
) -> LanguageModel:
    """Train on a bounded sample of `(text, lang)` rows that have a label and at least one letter.

    The sample consists of distinct passages of `passage_chars` characters, balanced across
    languages and selected by text hash. Only the sample limits bound the model size. If no rows
    qualify, the model's only language is `und`.

    Args:
        sample_passages: maximum number of passages used to fit the weights.
        lexicon_passages: maximum number of passages whose recurring words form the lexicon.
        max_languages: maximum number of distinct `lang` values. More is assumed to be a mistake and
            raises `ValueError`. Each language adds a megabyte of weights.
    """
    labelled = documents.select("lang", "text").filter(
        r"lang IS NOT NULL AND text RLIKE r'\p{L}'"
    )
    lang_counts = dict(sorted(labelled.groupBy("lang").count().take(max_languages + 1)))
    if len(lang_counts) > max_languages:
        raise ValueError(
            f"The column lang has more than max_languages={max_languages} values."
        )
    lang_counts = lang_counts or {UNDETERMINED: 1}
    label = (array_position(lit(list(lang_counts)), col("lang")) - 1).cast("int")
    texts = labelled.select(label.alias("label"), "text")

    sample_size = max(sample_passages, lexicon_passages)
    sampled = _sample_passages(
        texts, list(lang_counts.values()), sample_size, passage_chars
    )
    lexicon = Lexicon.count(sampled.limit(lexicon_passages))
    passages = sampled.limit(sample_passages).toArrow()
    crf = _fit(passages, lexicon, len(lang_counts), np.random.default_rng(seed))
    return LanguageModel(tuple(lang_counts), lexicon, crf)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every word, using only the `text` column and no shuffle.

    Adds `lang_pred`, the language with the largest expected fraction of letters; `score`, that
    fraction; and `language_spans`, the runs of words with the same predicted language. Words are
    weighted by length because scripts without spaces tokenize a whole clause as one word. Ties go
    to the language that sorts first. Null texts and texts without letters get `und`, a score of 0
    and no spans. All rows are preserved, including duplicates, empty input returns no rows, and
    existing columns with those three names are overwritten.
    """
    # Memory per word grows with the number of languages, so scale the batch size down to match.
    batch_bytes = BATCH_BYTES * 4 // (len(model.languages) + 8)
    return annotate(
        documents,
        "text",
        partial(_predict_languages, model),
        _RESULT_SCHEMA,
        batch_bytes,
    )


def _sample_passages(
    texts: DataFrame, lang_counts: list[int], limit: int, n_chars: int
) -> DataFrame:
    """Return a stratified sample of about `limit` passages, lowest hash-based rank first."""
    hashed = texts.withColumn("draw", xxhash64("text"))
    ranked = hashed.withColumn(
        "rank", pmod("draw", get(lit(lang_counts), col("label")))
    )
    start = f"1 + int(pmod(shiftright(draw, 32), greatest(length(text) - {n_chars}, 0) + 1))"
    passages = ranked.filter(col("rank") < limit / len(lang_counts)).withColumn(
        "text", expr(f"make_valid_utf8(substr(text, {start}, {n_chars}))")
    )
    return materialize(passages.distinct(), "passages").orderBy("rank", "label", "draw")


def _fit(
    passages: pa.Table, lexicon: Lexicon, n_labels: int, rng: np.random.Generator
) -> Crf:
    """Fit the CRF by maximum likelihood on synthetic code-switched text for about one epoch."""
    crf = Crf.untrained(n_labels, 1 << FEATURE_BITS)
    words = tokenize_alphabetic(passages["text"].combine_chunks())
    if not len(words.ids):
        return crf
    labels = passages["label"].to_numpy()[words.owners]
    optimiser = AdaGrad(crf)
    for _ in range(max(len(labels) // _STEP_WORDS, _MIN_STEPS)):
        n_spans = _STEP_WORDS // _RUN_WORDS
        starts = rng.integers(len(labels), size=n_spans)
        word_indices = concat_ranges(
            starts, rng.geometric(1 / _RUN_WORDS, n_spans)
        ) % len(labels)
        vocab_ids, ids = np.unique(words.ids[word_indices], return_inverse=True)
        offsets = np.append(np.arange(0, len(ids), _SEQUENCE_WORDS), len(ids))
        features = extract_word_features(words.vocabulary.take(vocab_ids), lexicon)
        optimiser.step(crf.gradient(features, ids, offsets, labels[word_indices]))
    return crf


def _predict_languages(model: LanguageModel, texts: pa.Array) -> dict:
    words = tokenize_alphabetic(
        pc.if_else(pc.match_substring_regex(texts, r"\p{L}"), texts, "")
    )
    features = extract_word_features(words.vocabulary, model.lexicon)
    marginals = model.crf.marginals(features, words.ids, words.bounds)
    languages = np.array([*model.languages, UNDETERMINED], object)

    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    weights = word_lengths[words.ids]
    expected_letters = np.array(
        [
            np.bincount(words.owners, probs * weights, len(texts))
            for probs in marginals.T
        ]
    )
    doc_labels = np.where(words.counts > 0, expected_letters.argmax(axis=0), -1)
    scores = np.minimum(
        expected_letters.max(axis=0) / np.maximum(words.total(word_lengths), 1), 1
    )

    labels = marginals.argmax(axis=1)
    span_starts = np.flatnonzero(
        np.diff(words.owners * len(languages) + labels, prepend=-1)
    )
    row_indices = words.owners[span_starts]
    n_words = np.diff(span_starts, append=len(labels))
    confidence = np.take_along_axis(marginals, labels[:, None], axis=1)[:, 0].astype(
        float
    )
    spans = build_struct_lists(
        row_indices,
        len(texts),
        lang=pa.array(languages[labels[span_starts]], pa.string()),
        first_word=span_starts - words.bounds[row_indices],
        n_words=n_words,
        score=(np.add.reduceat(confidence, span_starts) / n_words).round(4),
    )
    return {
        "lang_pred": languages[doc_labels],
        "score": scores.round(4),
        "language_spans": spans,
    }
