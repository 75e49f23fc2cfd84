"""Detect and collapse periodic runs (loops): word sequences that repeat consecutively in a text.

In a text's self-similarity matrix, a run of period q appears as a contiguous diagonal of words that
match the word q positions earlier. The text is scanned once, from left to right. Previous
occurrences of each word extend the diagonals at their lags, and only active diagonals are tracked.
A diagonal is emitted as a run as soon as it ends, provided it is long enough.

Tracking every pair of equal words would take quadratic time on exactly the texts that contain
loops. Two pruning rules avoid this without missing any runs: multiples of an active period are
skipped, and long lags are picked up only at sparse positions that any run of that period must span.

Texts are processed independently, so no shuffle is required.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tagferry.functions.names import unique_column_name
from tagferry.llm.batches import annotate, lengths_to_offsets
from tagferry.llm.words import Words

# Diagonals up to this lag are tracked from their first match.
NEAR_LAG = 16

# Appended after the last word. It matches no word id, so it terminates all active diagonals.
_END_SENTINEL = -1

# Matches a word with its leading whitespace, or the trailing whitespace of a text.
_SPACED_WORD = re.compile(r"\s*\S*", re.ASCII)

_RESULT_SCHEMA = """
    n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>,
    n_dropped bigint, collapsed string
"""


class PeriodicRun(NamedTuple):
    """A maximal periodic span of words and its smallest period."""

    start: int
    length: int
    period: int


@dataclass(frozen=True)
class RunRule:
    """Minimum length for a periodic span to count as a run, in full periods and in words."""

    min_repeats: int = 4
    min_words: int = 6

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ValueError("A run needs at least three repeats.")

    def admits(self, length: int, period: int) -> bool:
        """Return whether a span with this length and period meets both thresholds."""
        return length >= self.min_words and length >= self.min_repeats * period


DEFAULT_RULE = RunRule()


def find_periodic_runs(documents: DataFrame, rule: RunRule = DEFAULT_RULE) -> DataFrame:
    """Annotate each row with the periodic runs in `text` and the text with repeats collapsed.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. All runs are reported,
    including overlapping and nested ones. Texts are never truncated. A null text or one with no
    words has no runs and collapses to ''. All rows are preserved, including duplicates, and empty
    input produces empty output. Result columns overwrite input columns of the same name.

    Returns:
        The input with `n_words`, `runs` (sorted by start, then period), `collapsed` (the
        space-joined words left after dropping everything past the first period of each run), and
        `n_dropped` (the number of words dropped).
    """
    return annotate(documents, "text", partial(_analyse_runs, rule), _RESULT_SCHEMA)


def remove_loops(documents: DataFrame, rule: RunRule = DEFAULT_RULE) -> DataFrame:
    """Remove the repeats of every periodic run from `text`, leaving everything else unchanged.

    Retains the same words as `collapsed` in `find_periodic_runs`. Each word is removed with its
    leading whitespace, which preserves the remaining lines and indentation. Texts without runs,
    including nulls, are unchanged. All rows are preserved, including duplicates, empty input
    produces empty output, and no columns are added.
    """
    temp_col = unique_column_name(documents, "cut")
    annotated = annotate(
        documents,
        "text",
        partial(_remove_repeats, rule, temp_col),
        f"{temp_col} string",
    )
    return annotated.withColumn("text", coalesce(temp_col, "text")).drop(temp_col)


def scan_runs(
    word_ids: np.ndarray, rule: RunRule = DEFAULT_RULE
) -> Iterator[PeriodicRun]:
    """Scan one text's non-negative word ids, yielding each run once the word after it is read."""
    words = [*word_ids.tolist(), _END_SENTINEL]
    id_bytes = word_ids.tobytes()
    last_seen: dict[int, int] = {}
    prev_occurrence: list[int] = []
    active: dict[int, int] = {}

    def count_long_lag_matches(position: int, lag: int) -> int:
        """Return the length of a long-lag diagonal, or 0 if it does not yet span a full period."""
        end_byte = (position + 1) * word_ids.itemsize
        period_bytes = lag * word_ids.itemsize
        if not id_bytes.startswith(
            memoryview(id_bytes)[end_byte - period_bytes : end_byte],
            end_byte - 2 * period_bytes,
        ):
            return 0
        cursor = position - lag
        while cursor >= lag and words[cursor] == words[cursor - lag]:
            cursor -= 1
        return position - cursor

    for position, lookback_start in enumerate(
        _compute_lookback_bounds(len(word_ids), rule)
    ):
        word = words[position]
        prev_position = last_seen.get(word, -1)
        prev_occurrence.append(prev_position)
        last_seen[word] = position
        if prev_position < lookback_start and not active:
            continue

        next_active: dict[int, int] = {}
        while prev_position >= lookback_start:
            lag, prev_position = (
                position - prev_position,
                prev_occurrence[prev_position],
            )
            if lag in active:
                next_active[lag] = active.pop(lag) + 1
            elif not _repeats_shorter_period(lag, next_active):
                if n_matches := (
                    1 if lag <= NEAR_LAG else count_long_lag_matches(position, lag)
                ):
                    next_active[lag] = n_matches
        for lag, n_matches in active.items():
            if words[position - lag] == word:
                next_active[lag] = n_matches + 1
            elif rule.admits(lag + n_matches, lag):
                yield PeriodicRun(position - lag - n_matches, lag + n_matches, lag)
        active = next_active


def _compute_lookback_bounds(n_words: int, rule: RunRule) -> list[int]:
    """Return, for each position, the earliest position to check when starting a new diagonal.

    A run of period q continues for at least (min_repeats - 2) * q words after its second period.
    Any range of that length contains a multiple of the largest power of two not exceeding the
    length, so it is sufficient to look back q words from those multiples.
    """
    positions = np.arange(n_words + 1)
    power_of_two = positions & -positions
    long_lag_limit = np.minimum(
        (2 * power_of_two - 2) // (rule.min_repeats - 2), (positions + 1) // 2
    )
    max_lag = np.minimum(
        np.maximum(long_lag_limit, NEAR_LAG), n_words // rule.min_repeats
    )
    return np.maximum(positions - max_lag, 0).tolist()


def _repeats_shorter_period(lag: int, diagonals: dict[int, int]) -> bool:
    """Return whether the last `lag` words repeat a shorter period that is already tracked."""
    for period, n_matches in diagonals.items():
        if lag % period == 0 and period + n_matches >= lag:
            return True
    return False


def _remove_repeats(rule: RunRule, name: str, texts: pa.Array) -> dict:
    """Return column `name` with repeats removed from each text, or None for texts without runs."""

    def collapse_runs(text: str, runs: list[PeriodicRun]) -> str:
        spaced_words = _SPACED_WORD.findall(text)
        keep_mask = np.ones(len(spaced_words), bool)
        for start, length, period in runs:
            keep_mask[start + period : start + length] = False
        return "".join(compress(spaced_words, keep_mask))

    text_runs = zip(texts, _analyse_runs(rule, texts)["runs"], strict=True)
    return {
        name: [
            collapse_runs(text.as_py(), runs) if runs else None
            for text, runs in text_runs
        ]
    }


def _analyse_runs(rule: RunRule, texts: pa.Array) -> dict:
    words = Words.split(texts)
    keep_mask = np.ones(len(words.ids), bool)
    runs = []
    for doc_start, doc_end in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        doc_runs = sorted(
            scan_runs(words.ids[doc_start:doc_end], rule),
            key=lambda run: (run.start, run.period),
        )
        for start, length, period in doc_runs:
            keep_mask[doc_start + start + period : doc_start + start + length] = False
        runs.append(doc_runs)

    retained_offsets = lengths_to_offsets(keep_mask)[words.bounds]
    retained_words = words.vocabulary.cast(pa.string()).take(words.ids[keep_mask])
    retained_by_doc = pa.ListArray.from_arrays(
        retained_offsets.astype(np.int32), retained_words
    )
    return {
        "n_words": words.counts,
        "runs": runs,
        "n_dropped": words.counts - np.diff(retained_offsets),
        "collapsed": pc.binary_join(retained_by_doc, " "),
    }
