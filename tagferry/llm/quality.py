"""Document quality filtering based on metrics from public tokenizers.

Prose in one language has a narrow range of characters per token, needs few raw byte tokens, and
uses varied tokens. Garbled encodings, symbol noise, numeric dumps and repetitive generated text
fall outside these ranges. The ranges (bands) are fitted on the whole corpus, per language and
script, within fixed limits for each script.

The texts are read once. Only their metrics are materialized, aggregated and joined.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    percentile,
    when,
)

from tagferry.llm.batches import annotate, build_struct_lists
from tagferry.llm.text_measures import (
    compute_token_fertility,
    detect_dominant_scripts,
    repetition_counts,
)
from tagferry.llm.vocabularies import Vocabulary, read_vocabulary
from tagferry.llm.words import Words
from tagferry.operators.joins import lookup_join
from tagferry.runtime.scratch import materialize

DEFAULT_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


class QualityLimits(NamedTuple):
    """Fixed metric limits for prose in one script, independent of the corpus."""

    min_chars_per_token: float
    max_byte_share: float
    max_chars_per_token: float = 8.0
    min_token_variety: float = 0.5


# The vocabularies cover these scripts well. For the others, bytes and short tokens are normal.
SCRIPT_LIMITS = {
    "None": QualityLimits(min_chars_per_token=1.5, max_byte_share=0.1),
    "Latin": QualityLimits(min_chars_per_token=1.25, max_byte_share=0.25),
    "Cyrillic": QualityLimits(min_chars_per_token=1.0, max_byte_share=0.25),
}
FALLBACK_LIMITS = QualityLimits(
    min_chars_per_token=0.25, max_byte_share=1.0, min_token_variety=0.3
)

# Minimum band half-width for each metric. A corpus that is mostly duplicates has no spread, so
# its bands would otherwise reject every document that differs from them.
_MIN_BAND_HALF_WIDTH = {
    "chars_per_token": "0.1 * median",
    "byte_share": "0.05",
    "token_variety": "0.12",
}

# Metrics are noisier for short texts. At this word count their variance is doubled.
_NOISY_WORDS = 100

_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    script string, chars_per_token double, byte_share double, token_variety double,
    by_vocabulary array<struct<
        vocabulary: string, n_tokens: bigint, chars_per_token: double, byte_share: double,
        token_entropy: double, token_variety: double
    >>
"""


def measure_texts(
    documents: DataFrame, vocabularies: Sequence[str] = DEFAULT_VOCABULARIES
) -> DataFrame:
    """Add quality metrics computed on the full `text`, replacing input columns of the same names.

    Words are separated by ASCII whitespace. A null text has no words, and all its metrics are 0.

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (any of `#*$%&|<>`).
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: the number of words in trigrams that occur more than once.
    - `script`, plus `chars_per_token`, `byte_share` (fraction of byte tokens) and `token_variety`
      (token entropy, normalized to 0-1), each averaged over the vocabularies. `by_vocabulary`
      holds the per-vocabulary values.
    """
    tokenizers = [read_vocabulary(path) for path in vocabularies]
    return annotate(
        documents, "text", partial(_compute_metrics, tokenizers), _METRICS_SCHEMA
    )


def fit_quality_bands(metrics: DataFrame, tolerance: float = 4.0) -> DataFrame:
    """Compute each tokenizer metric's `median_` and `reach_` (half-width) per `lang` and `script`.

    A band is centered on the median of all documents that pass the basic rules. Its half-width is
    `tolerance` robust standard deviations, widened for small groups. The metrics are rounded first,
    so each partition shuffles a small histogram however many documents a language has.
    """
    quartiles = (
        percentile(F.round(metric, 3), [0.25, 0.5, 0.75]).alias(metric)
        for metric in _MIN_BAND_HALF_WIDTH
    )
    groups = metrics.filter(~_fails_basic_rules()).groupBy("lang", "script")
    bands = groups.agg(count("*").alias("n_documents"), *quartiles)
    for metric, min_half_width in _MIN_BAND_HALF_WIDTH.items():
        robust_std = f"({metric}[2] - {metric}[0]) / 1.349"
        half_width = expr(
            f"greatest({tolerance} * {robust_std}, {min_half_width}) * (1 + 4 / n_documents)"
        )
        bands = bands.withColumn("median", col(metric)[1]).withColumn(
            f"reach_{metric}", half_width
        )
        bands = bands.withColumnRenamed("median", f"median_{metric}").drop(metric)
    return bands


def evaluate_quality(
    documents: DataFrame,
    vocabularies: Sequence[str] = DEFAULT_VOCABULARIES,
    bands: DataFrame | None = None,
    limits: Mapping[str, QualityLimits] = SCRIPT_LIMITS,
) -> DataFrame:
    """Compute quality metrics for documents `(doc_id, text, lang)` and flag which to keep.

    Returns one row per input row, including duplicates. Other columns are ignored. Documents with a
    null `lang` get their own bands for each script. A null or empty text fails as too short. Band
    boundaries are inclusive. Empty input returns no rows.

    Args:
        bands: the result of `fit_quality_bands` on another corpus, used instead of fitting this
            one. Documents whose language or script has no band are checked only against the limits.
        limits: fixed limits by script; `FALLBACK_LIMITS` applies to unlisted scripts.

    Returns:
        `doc_id`, `lang`, the columns of `measure_texts`, `base_failed` (too few words, or too many
        repeated ones), `out_of_band` (names of out-of-range metrics), and `kept` if neither applies.
    """
    texts = documents.select("doc_id", "lang", "text")
    metrics = materialize(measure_texts(texts, vocabularies).drop("text"), "measures")
    bands = materialize(fit_quality_bands(metrics), "bands") if bands is None else bands
    violations = [
        when(_is_out_of_range(metric, limits), metric)
        for metric in _MIN_BAND_HALF_WIDTH
    ]
    evaluated = lookup_join(metrics, bands, ["lang", "script"]).select(
        *metrics.columns,
        _fails_basic_rules().alias("base_failed"),
        array_compact(array(*violations)).alias("out_of_band"),
    )
    return evaluated.withColumn(
        "kept", expr("NOT base_failed AND size(out_of_band) = 0")
    )


def _fails_basic_rules() -> Column:
    is_repetitive = f"100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return expr(f"n_words < {MIN_WORDS} OR {is_repetitive}")


def _is_out_of_range(metric: str, limits: Mapping[str, QualityLimits]) -> Column:
    median = col(f"median_{metric}")
    half_width = col(f"reach_{metric}") * expr(
        f"sqrt(1 + {_NOISY_WORDS} / greatest(n_words, 1))"
    )
    lower_bound = greatest(median - half_width, _script_limit(limits, f"min_{metric}"))
    upper_bound = least(median + half_width, _script_limit(limits, f"max_{metric}"))
    return (col(metric) < lower_bound) | (col(metric) > upper_bound)


def _script_limit(limits: Mapping[str, QualityLimits], limit_name: str) -> Column:
    """Return the named fixed limit for the row's script, or null if no such limit exists."""
    limit = lit(getattr(FALLBACK_LIMITS, limit_name, None))
    for script, script_limits in limits.items():
        limit = when(
            col("script") == script, getattr(script_limits, limit_name, None)
        ).otherwise(limit)
    return limit


def _compute_metrics(tokenizers: list[Vocabulary], texts: pa.Array) -> dict:
    words = Words.split(texts)
    counts = repetition_counts(texts, words)
    results = [
        compute_token_fertility(words, counts["word_chars"], tokenizer)
        for tokenizer in tokenizers
    ]
    matrices = {
        metric: np.column_stack([result[metric] for result in results])
        for metric in results[0]
    }
    by_vocabulary = build_struct_lists(
        np.repeat(np.arange(len(texts)), len(tokenizers)),
        len(texts),
        vocabulary=[tokenizer.name for tokenizer in tokenizers] * len(texts),
        **{metric: matrix.ravel() for metric, matrix in matrices.items()},
    )
    means = {metric: matrices[metric].mean(axis=1) for metric in _MIN_BAND_HALF_WIDTH}
    return {
        **counts,
        **means,
        "script": detect_dominant_scripts(words),
        "by_vocabulary": by_vocabulary,
    }
