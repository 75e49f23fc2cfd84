"""Pack documents into training sequences of several allowed lengths.

Uses best-fit decreasing bin packing with variable bin sizes. Each piece (document chunk) goes into
the open sequence, of any length, with the least remaining capacity that fits it. If none fits, a
new sequence is opened at the length with the lowest cost per token. Finally, each sequence is
resized to the cheapest length that fits its contents.

Only token counts are shuffled. Pieces are hash-partitioned into shards of roughly equal size,
regardless of source or length, and each shard is packed independently. This wastes less than one
sequence per shard and makes the result independent of the input partitioning.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    expr,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tagferry.llm.batches import annotate
from tagferry.llm.documents import row_key
from tagferry.llm.vocabularies import Vocabulary, read_vocabulary
from tagferry.llm.words import to_python_list
from tagferry.operators.grouping import latest_per_key
from tagferry.runtime.scratch import materialize

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Training step cost per allowed length: fixed overhead + per-token cost + quadratic attention cost.
DEFAULT_COSTS = {
    length: 128 + length + length**2 / 32768 for length in (512, 1024, 2048, 4096, 8192)
}

_PLACEMENT_COLUMNS = ("sequence_id", "sequence_length", "sequence_offset")


@dataclass
class Bin:
    """A packed sequence with its length and the index and offset of each piece."""

    length: int
    used: int = 0
    pieces: list[tuple[int, int]] = field(default_factory=list)


def pack_documents(
    documents: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    vocabulary: str = DEFAULT_VOCABULARY,
    shard_pieces: int = 4096,
) -> DataFrame:
    """Assign every token in the documents `(doc_id, text)` to a position in a training sequence.

    An end-of-text token is appended to each document. Only documents that exceed the maximum length
    are split, into pieces of that length plus a remainder. A null or empty text has no tokens and
    produces one row with no sequence. Rows with the same id and text are deduplicated, null ids are
    treated like any other id, and equal-sized pieces are placed in id order. Other columns are
    ignored, and empty input produces empty output.

    Args:
        costs: mapping from each allowed sequence length to the cost of one such sequence.
        vocabulary: the tokenizer file; see `read_vocabulary`.
        shard_pieces: approximate number of pieces per shard.

    Returns:
        One row per piece: `doc_id`, `text_hash`, its range in the document (`token_start`,
        `n_tokens`), and its placement (`sequence_id`, `sequence_length`, `sequence_offset`).
    """
    if not costs or min(costs) < 1:
        raise ValueError("Give at least one sequence length, and only positive ones.")
    max_length = max(costs)
    count_tokens = partial(_count_tokens, read_vocabulary(vocabulary))
    texts = documents.select(row_key().alias("row"), "text")
    token_counts = annotate(texts, "text", count_tokens, "total bigint").select(
        "row.*", "total"
    )
    starts_expr = (
        f"explode(sequence(0, greatest(total - 1, 0), {max_length})) AS token_start"
    )
    pieces = materialize(
        token_counts.distinct()
        .selectExpr("*", starts_expr)
        .withColumn("n_tokens", expr(f"least(total - token_start, {max_length})"))
        .drop("total"),
        "pieces",
    )

    n_shards = max(math.ceil(pieces.count() / shard_pieces), 1)
    unplaced = pieces.withColumns(
        {"shard": pmod(xxhash64(*pieces.columns), n_shards)}
        | dict.fromkeys(_PLACEMENT_COLUMNS, lit(None).cast("long"))
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, costs)

    shards = unplaced.filter("n_tokens > 0").groupBy("shard")
    placed = shards.applyInArrow(pack_shard, unplaced.schema)
    return placed.union(unplaced.filter("n_tokens = 0")).drop("shard")


def build_sequences(
    documents: DataFrame, placements: DataFrame, vocabulary: str = DEFAULT_VOCABULARY
) -> DataFrame:
    """Build the sequences planned by `pack_documents` for the same documents and vocabulary.

    Returns:
        `sequence_id`, `input_ids` padded to the sequence length with end-of-text tokens, and the
        ordered `doc_ids` and `piece_lengths`, from which an attention mask can be derived.
    """
    tokenizer = read_vocabulary(vocabulary)
    plans = (
        placements.filter("n_tokens > 0")
        .groupBy(struct("doc_id", "text_hash").alias("row"))
        .agg(
            collect_list(struct("token_start", "n_tokens", *_PLACEMENT_COLUMNS)).alias(
                "pieces"
            )
        )
    )
    texts = latest_per_key(
        documents.select(row_key().alias("row"), "text"), ["row"], ["row"]
    )
    tokenized = annotate(
        texts.join(plans, "row"),
        "text",
        partial(_encode_batch, tokenizer),
        "tokens array<int>",
    )
    piece_expr = """struct(
        sequence_offset, row.doc_id, n_tokens, slice(tokens, token_start + 1, n_tokens) AS tokens
    )"""
    sequences = (
        tokenized.select("row", "tokens", inline("pieces"))
        .select("sequence_id", "sequence_length", expr(piece_expr).alias("piece"))
        .groupBy("sequence_id", "sequence_length")
        .agg(
            sort_array(collect_list("piece")).alias("pieces"),
            F.sum("piece.n_tokens").alias("used"),
        )
    )
    padding_expr = (
        f"array_repeat({tokenizer.end_of_text()}, int(sequence_length - used))"
    )
    return sequences.selectExpr(
        "sequence_id",
        f"concat(flatten(pieces.tokens), {padding_expr}) AS input_ids",
        "pieces.doc_id AS doc_ids",
        "pieces.n_tokens AS piece_lengths",
    )


def pack_best_fit(sizes: Sequence[int], costs: Mapping[int, float]) -> list[Bin]:
    """Pack pieces by best fit in input order. `sizes` should be sorted in descending order."""
    lengths_by_unit_cost = sorted(
        costs, key=lambda length: (costs[length] / length, -length)
    )
    lengths_by_cost = sorted(costs, key=lambda length: (costs[length], length))
    bins: list[Bin] = []
    bins_by_free_space: list[tuple[int, int]] = []
    for piece_idx, size in enumerate(sizes):
        best_fit_idx = bisect_left(bins_by_free_space, (size, 0))
        if best_fit_idx < len(bins_by_free_space):
            bin_idx = bins_by_free_space.pop(best_fit_idx)[1]
        else:
            bin_idx = len(bins)
            bins.append(
                Bin(next(length for length in lengths_by_unit_cost if length >= size))
            )
        target_bin = bins[bin_idx]
        target_bin.pieces.append((piece_idx, target_bin.used))
        target_bin.used += size
        insort(bins_by_free_space, (target_bin.length - target_bin.used, bin_idx))
    for packed_bin in bins:
        packed_bin.length = next(
            length for length in lengths_by_cost if length >= packed_bin.used
        )
    return bins


def _pack_shard(shard: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    tie_breakers = [
        (name, "ascending") for name in ("doc_id", "text_hash", "token_start")
    ]
    pieces = shard.sort_by([("n_tokens", "descending"), *tie_breakers])
    first_sequence_id = pieces["shard"][0].as_py() << 32
    placements = sorted(
        (piece_idx, sequence_id, packed_bin.length, offset)
        for sequence_id, packed_bin in enumerate(
            pack_best_fit(pieces["n_tokens"].to_pylist(), costs), first_sequence_id
        )
        for piece_idx, offset in packed_bin.pieces
    )
    _, *columns = zip(*placements, strict=True)
    placed = pieces.drop_columns(_PLACEMENT_COLUMNS)
    for name, values in zip(_PLACEMENT_COLUMNS, columns, strict=True):
        placed = placed.append_column(name, pa.array(values, pa.int64()))
    return placed


def _encode_document(tokenizer: Vocabulary, text: str) -> list[int]:
    return [*tokenizer.encode(text), tokenizer.end_of_text()] if text else []


def _count_tokens(tokenizer: Vocabulary, texts: pa.Array) -> dict:
    return {
        "total": [
            len(_encode_document(tokenizer, text)) for text in to_python_list(texts)
        ]
    }


def _encode_batch(tokenizer: Vocabulary, texts: pa.Array) -> dict:
    return {
        "tokens": [_encode_document(tokenizer, text) for text in to_python_list(texts)]
    }
