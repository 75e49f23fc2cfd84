"""Detect licence names and notices using a positional index of their rare words.

The index records the template and offset of the words with the highest inverse document frequency
(IDF) across templates. Each occurrence of such a word in a text yields a candidate start position.
Candidates are intersected with the postings of the template's other words, rarest first, and pruned
once they cannot reach the minimum coverage. The remaining candidates must contain the template's
key phrases verbatim.

The index is only as large as its templates and is serialized with each task, so there is no shuffle.
"""

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tagferry.llm.batches import annotate
from tagferry.llm.license_templates import TEMPLATES, LicenseTemplate
from tagferry.llm.words import Words

# Maximum distance, in words, by which an edit may shift the rest of a notice.
SLACK = 6

# A full match of this many words scores 0.5, and longer ones approach 1.
_HALF_SCORE_WORDS = 2

_SEPARATORS = bytes(
    set(range(128)) - set((string.ascii_lowercase + string.digits).encode())
)
_RESULT_SCHEMA = """
    n_words bigint,
    licenses array<struct<start: bigint, template: int, label: string, end: bigint, score: double>>
"""


class Match(NamedTuple):
    """A template match, with zero-based word offsets and an exclusive `end`."""

    start: int
    template: int
    label: str
    end: int
    score: float


def scan_licenses(
    documents: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Add `n_words` and `licenses`, the matches in the full `text` sorted by start, then template.

    A word is a run of digits, ASCII letters and non-ASCII characters. A match refers to its
    template by index in `templates`, and its score increases with length and coverage. Every
    occurrence of an exact name is reported. When notices mostly overlap, only the highest-scoring
    one is reported, or the first on a tie. Null and empty texts have no words. All rows are
    preserved, including duplicates, empty input returns no rows, and existing columns with the
    output names are overwritten.
    """
    return annotate(documents, "text", _TemplateIndex(templates).scan, _RESULT_SCHEMA)


class _Postings:
    """Positional postings for the template vocabulary in a batch of texts.

    Positions are global to the batch, with gaps between texts so that no match can span two texts.
    """

    def __init__(self, words: Words, vocabulary: pa.Array, gap: int) -> None:
        word_ids = (
            pc.index_in(words.vocabulary, vocabulary)
            .fill_null(-1)
            .to_numpy()[words.ids]
        )
        positions = np.flatnonzero(word_ids >= 0)
        positions = positions[np.argsort(word_ids[positions], kind="stable")]
        self._bounds = np.searchsorted(
            word_ids[positions], np.arange(len(vocabulary) + 1)
        )
        self._positions = positions + words.owners[positions] * gap
        self.text_starts = words.bounds[:-1] + np.arange(len(words.counts)) * gap

    def of(self, word_id: int) -> np.ndarray:
        """Return the positions of a word in ascending order."""
        return self._positions[self._bounds[word_id] : self._bounds[word_id + 1]]

    def of_phrase(self, phrase: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the start positions of an exact phrase in ascending order."""
        rarest_offset, *other_offsets = np.argsort(-weights[phrase], kind="stable")
        starts = self.of(phrase[rarest_offset]) - rarest_offset
        for offset in other_offsets:
            starts = starts[_is_near(self.of(phrase[offset]), starts + offset, 0)]
        return starts


@dataclass(frozen=True)
class _EncodedTemplate:
    """A template and its key phrases encoded as word IDs, with the offset of each phrase."""

    template: LicenseTemplate
    words: np.ndarray
    key_phrases: list[tuple[int, np.ndarray]]


class _TemplateIndex:
    def __init__(self, templates: Sequence[LicenseTemplate]) -> None:
        words = _split(pa.array([template.text for template in templates], pa.string()))
        if not templates or not words.counts.all():
            raise ValueError(
                "A scan needs templates, and each of them at least one word."
            )
        self.vocabulary = words.vocabulary
        encoded_texts = np.split(words.ids, words.bounds[1:-1])
        doc_freqs = np.bincount(
            np.concatenate([np.unique(ids) for ids in encoded_texts])
        )
        self.weights = np.log1p(len(templates) / doc_freqs)
        self.entries = [
            _EncodedTemplate(
                template,
                ids,
                [self._locate(phrase, ids) for phrase in template.key_phrases],
            )
            for template, ids in zip(templates, encoded_texts, strict=True)
        ]
        self.gap = 2 * (int(words.counts.max()) + SLACK)

    def scan(self, texts: pa.Array) -> dict:
        """Compute the `scan_licenses` output columns for one batch."""
        words = _split(texts)
        postings = _Postings(words, self.vocabulary, self.gap)
        names = defaultdict(list)
        notices = defaultdict(list)
        for template_id, entry in enumerate(self.entries):
            length = len(entry.words)
            for position, coverage in zip(*self._find(entry, postings), strict=True):
                row = (
                    np.searchsorted(
                        postings.text_starts, position + self.gap // 2, "right"
                    )
                    - 1
                )
                start = int(position - postings.text_starts[row])
                score = round(
                    float(coverage) * length / (length + _HALF_SCORE_WORDS), 4
                )
                end = min(start + length, int(words.counts[row]))
                match = Match(
                    max(start, 0), template_id, entry.template.label, end, score
                )
                (notices if entry.key_phrases else names)[row].append(match)
        matches = [
            sorted([*names[row], *_suppress_overlapping_matches(notices[row])])
            for row in range(len(texts))
        ]
        return {"n_words": words.counts, "licenses": matches}

    def _find(
        self, entry: _EncodedTemplate, postings: _Postings
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and coverage of each match of a template."""
        if not entry.key_phrases:
            starts = postings.of_phrase(entry.words, self.weights)
            return starts, np.ones(len(starts))
        norm_weights = self.weights[entry.words] / self.weights[entry.words].sum()
        rarest_first = np.argsort(-norm_weights, kind="stable")
        # Every match contains an anchor, since their total weight exceeds the missing weight allowed.
        max_missing = 1 - entry.template.min_coverage
        anchors = rarest_first[
            : np.searchsorted(np.cumsum(norm_weights[rarest_first]), max_missing) + 1
        ]
        starts = np.unique(
            np.concatenate([postings.of(entry.words[i]) - i for i in anchors])
        )
        missing = np.zeros(len(starts))
        for offset in rarest_first:
            is_found = _is_near(
                postings.of(entry.words[offset]), starts + offset, SLACK
            )
            missing += norm_weights[offset] * ~is_found
            starts = starts[missing <= max_missing]
            missing = missing[missing <= max_missing]
        for offset, phrase in entry.key_phrases:
            is_found = _is_near(
                postings.of_phrase(phrase, self.weights), starts + offset, SLACK
            )
            starts = starts[is_found]
            missing = missing[is_found]
        return starts, 1 - missing

    def _locate(self, key_phrase: str, word_ids: np.ndarray) -> tuple[int, np.ndarray]:
        words = _split(pa.array([key_phrase]))
        phrase = (
            pc.index_in(words.vocabulary, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.ids]
        )
        if 0 < len(phrase) <= len(word_ids):
            for offset in np.flatnonzero(
                (sliding_window_view(word_ids, len(phrase)) == phrase).all(1)
            ):
                return int(offset), phrase
        raise ValueError(f"The key phrase {key_phrase!r} is no part of its template.")


def _split(texts: pa.Array) -> Words:
    return Words.split(pc.ascii_lower(texts), _SEPARATORS)


def _is_near(positions: np.ndarray, targets: np.ndarray, slack: int) -> np.ndarray:
    """Return whether each target is within `slack` of any of the sorted `positions`."""
    return positions.searchsorted(targets - slack) < positions.searchsorted(
        targets + slack + 1
    )


def _suppress_overlapping_matches(matches: list[Match]) -> Iterator[Match]:
    """Drop matches that are at least half covered by higher-ranked retained matches."""
    covered: set[int] = set()
    for match in sorted(matches, key=lambda match: (-match.score, match)):
        span = range(match.start, match.end)
        if 2 * len(covered.intersection(span)) < len(span):
            covered.update(span)
            yield match
