"""Word features for language identification: affixes, character n-grams and lexicon entries."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2

from tagferry.llm.batches import (
    lengths_to_offsets,
    split_by_bytes,
    lengths_to_parent_indices,
    prepare_workers,
    release_memory,
    mix64,
)
from tagferry.llm.crf import Features
from tagferry.llm.words import Words, to_code_points

FEATURE_BITS = 18
MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4

_ASCII_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def tokenize_alphabetic(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase runs of letters and combining marks."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\p{L}\p{M}]", " ")
    return Words.split(pc.utf8_lower(cleaned), _ASCII_NON_LETTERS)


@dataclass(frozen=True)
class Lexicon:
    """Per-language vocabulary with bucketed word frequencies.

    Attributes:
        entries: rows of `word`, language `label` and frequency `band`. The band increases by one
            each time the word's relative frequency in that language halves.
    """

    entries: pa.Table

    @classmethod
    def count(cls, passages: DataFrame) -> "Lexicon":
        """Build a lexicon from a bounded sample of `(label, text)` rows.

        Words seen only once in a language are dropped, as they would leak their passage's label.
        """
        prepare_workers(passages.sparkSession)
        partial_counts = passages.mapInArrow(
            _count_words, "label int, word string, n bigint"
        )
        counts = partial_counts.groupBy("label", "word").agg(F.sum("n").alias("n"))
        label_total = F.sum("n").over(Window.partitionBy("label"))
        banded = counts.withColumn("band", floor(log2(label_total / col("n"))))
        entries = banded.filter("n > 1").select("word", "label", "band")
        return cls(
            entries.toArrow().sort_by([("word", "ascending"), ("label", "ascending")])
        )

    def look_up(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary index and feature hash of each matching lexicon entry."""
        word_indices = pc.index_in(
            self.entries["word"].cast(vocabulary.type), vocabulary
        )
        matched = self.entries.filter(word_indices.is_valid())
        codes = matched["label"].to_numpy() * 64 + matched["band"].to_numpy() + 1
        return word_indices.drop_null().to_numpy(), mix64(codes.astype(np.uint64))


def extract_word_features(vocabulary: pa.Array, lexicon: Lexicon) -> Features:
    """Extract hashed features for each word in the vocabulary."""
    feature_groups = [
        lexicon.look_up(vocabulary),
        *_extract_subword_features(vocabulary),
    ]
    word_indices, hashes = (
        np.concatenate(column) for column in zip(*feature_groups, strict=True)
    )
    return Features(
        word_indices, (hashes >> (64 - FEATURE_BITS)).view(np.int64), len(vocabulary)
    )


def _extract_subword_features(vocabulary: pa.Array) -> Iterator[Sequence[np.ndarray]]:
    """Yield word indices and hashes for the n-grams, prefixes and suffixes of each length."""
    code_points, lengths = to_code_points(vocabulary)
    word_indices = lengths_to_parent_indices(lengths)
    offsets = lengths_to_offsets(lengths)
    remaining_chars = offsets[1:][word_indices] - np.arange(len(code_points))
    ngram_hashes = np.zeros(len(code_points), np.uint64)
    for size in range(1, MAX_AFFIX_LENGTH + 1):
        ngram_hashes = (
            (ngram_hashes >> 7) + np.roll(code_points, 1 - size)
        ) * _HASH_MULTIPLIER
        if size <= MAX_NGRAM_LENGTH:
            yield word_indices[remaining_chars >= size], ngram_hashes[
                remaining_chars >= size
            ]
        eligible_indices = np.flatnonzero(lengths >= size)
        yield eligible_indices, mix64(ngram_hashes[offsets[eligible_indices]])
        yield eligible_indices, mix64(
            ~ngram_hashes[offsets[eligible_indices + 1] - size]
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in batch["label"].unique():
            for texts in split_by_bytes(
                batch["text"].filter(pc.equal(batch["label"], label))
            ):
                words = tokenize_alphabetic(texts)
                counts = np.bincount(words.ids)
                labels = pa.repeat(label, len(counts))
                yield pa.record_batch(
                    {"label": labels, "word": words.vocabulary, "n": counts}
                )
    release_memory()
