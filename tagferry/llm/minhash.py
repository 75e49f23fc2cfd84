"""Compute word shingle sets and encode their MinHash signatures as LSH forest paths."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tagferry.llm.batches import annotate, lengths_to_offsets, build_struct_lists, mix64
from tagferry.llm.words import Words, to_python_list

# Number of one-byte levels in a path below its region (LSH bucket).
BRANCH_LEVELS = 8
_MAX_REGION_DEPTH = 16

# Size of a shingle set's parity bitmap, in 64-bit words.
PARITY_WORDS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and recall settings for near-duplicate detection.

    Text is ASCII-lowercased and split on ASCII whitespace. Its shingle set holds the distinct
    n-grams of `shingle_words` words, as 64-bit hashes. A shorter text yields one shingle, and a text
    without words yields an empty set.

    Attributes:
        threshold: minimum Jaccard similarity for two sets to be near-duplicates.
        trees: number of LSH trees, each with an independent signature.
        miss_rate: maximum probability that a pair exactly at the threshold shares no region.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    trees: int = 25
    miss_rate: float = 5e-5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie in (0, 1]."
            )
        if not self.region_depth:
            raise ValueError("This threshold and miss rate need more trees.")

    @property
    def region_depth(self) -> int:
        """The number of leading MinHash values in a region key: the most `miss_rate` allows."""
        depths = range(1, _MAX_REGION_DEPTH + 1)
        return sum(
            (1 - self.threshold**depth) ** self.trees <= self.miss_rate
            for depth in depths
        )

    def is_reached(self, overlap: str, size: str, other_size: str) -> Column:
        """Return a predicate that tests the Jaccard threshold using exact integer arithmetic."""
        num, denom = Fraction(str(self.threshold)).as_integer_ratio()
        return expr(
            f"{denom + num}L * ({overlap}) >= {num}L * (({size}) + ({other_size}))"
        )


def with_sketches(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add `n_shingles`, a `fingerprint` of the shingle set, and `paths` with one path per tree.

    A path consists of a `region`, the hash of the leading MinHash values, and a `branch` with one
    byte per remaining value. An empty set has a null fingerprint and no paths.
    """

    def process_batch(texts: pa.Array) -> dict:
        sets = _shingle_sets(texts, similarity.shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        regions, branches = _compute_tree_paths(
            np.concatenate(sets), sizes[sizes > 0], similarity
        )
        row_indices = np.repeat(np.flatnonzero(sizes), similarity.trees)
        return {
            "n_shingles": sizes,
            "fingerprint": [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in sets
            ],
            "paths": build_struct_lists(
                row_indices, len(texts), region=regions, branch=branches
            ),
        }

    paths_ddl = "paths array<struct<region: bigint, branch: bigint>>"
    return annotate(
        documents,
        "text",
        process_batch,
        f"n_shingles bigint, fingerprint binary, {paths_ddl}",
    )


def with_shingles(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add `shingles`, the full shingle set of each text, and its `parity` bitmap.

    Each shingle flips one bit, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
    """

    def process_batch(texts: pa.Array) -> dict:
        sets = _shingle_sets(texts, similarity.shingle_words)
        return {
            "shingles": [shingles.view(np.int64) for shingles in sets],
            "parity": [_parity_sketch(shingles) for shingles in sets],
        }

    return annotate(
        documents, "text", process_batch, "shingles array<bigint>, parity array<bigint>"
    )


def _parity_sketch(shingles: np.ndarray) -> np.ndarray:
    n_bits = 64 * PARITY_WORDS
    flip_counts = np.bincount((shingles % n_bits).view(np.int64), minlength=n_bits)
    return np.packbits(flip_counts % 2).view(np.int64)


def _shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words = Words.split(pc.ascii_lower(texts))
    vocab_bytes = to_python_list(words.vocabulary.cast(pa.large_binary()))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
        words.ids
    ]
    remaining_words = np.repeat(words.bounds[1:], words.counts) - np.arange(len(hashes))
    shingles = mix64(hashes)
    for offset in range(1, shingle_words):
        shingles = mix64(
            shingles + np.roll(hashes, -offset) * (remaining_words > offset)
        )
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = words.bounds[:-1]
    return [
        _distinct(shingles[start:end])
        for start, end in zip(starts, starts + counts, strict=True)
    ]


def _distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _compute_tree_paths(
    shingles: np.ndarray, sizes: np.ndarray, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the regions and branches of concatenated non-empty sets, ordered by set, then tree."""
    n_trees = similarity.trees
    depth = similarity.region_depth
    n_levels = depth + BRANCH_LEVELS
    multipliers = (
        mix64(np.arange(1, n_levels * n_trees + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    values = shingles.astype(np.uint32)
    starts = lengths_to_offsets(sizes)[:-1]
    buffer = np.empty_like(values)
    minhashes = np.array(
        [
            np.minimum.reduceat(np.multiply(values, multiplier, out=buffer), starts)
            for multiplier in multipliers
        ],
        np.uint64,
    ).reshape(n_levels, n_trees, len(sizes))

    regions = mix64(np.arange(1, n_trees + 1, dtype=np.uint64))[:, None]
    for level in minhashes[:depth]:
        regions = mix64(regions + level)
    branches = np.zeros_like(regions)
    for level in minhashes[depth:]:
        branches = (branches << 8) | (mix64(level) & 255)
    return regions.T.ravel().view(np.int64), branches.T.ravel().view(np.int64)
