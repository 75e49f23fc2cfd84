"""A blocked Bloom filter that is sized by its keys, made and probed with built-in functions only.

A key chooses one block of 512 bits and sets one bit in each of the block's eight words. A block is
one row of a table, so a probe is a single look-up in a broadcast hash join, and rows that the
filter rules out are never shuffled.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import DataType

from tagferry.functions.names import unique_column_name
from tagferry.runtime.scratch import materialize

_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK


@dataclass(frozen=True)
class BloomFilterSize:
    """How large a filter is made.

    Attributes:
        bits_per_key: the aim. Twelve let about 0.4% of the other keys through.
        min_bytes: a short list gets this much, and so lets hardly any other key through.
        max_bytes: the bound on what is broadcast. The default holds 179 million keys at the aim.
        min_bits_per_key: a list that would get fewer gets no filter, as it would pass most rows.
    """

    bits_per_key: float = 12
    min_bytes: int = 1 << 20
    max_bytes: int = 256 << 20
    min_bits_per_key: float = 3

    def blocks_for(self, n_keys: int) -> int:
        """The number of blocks for so many keys; 0 if no filter is worth having."""
        n_bytes = min(
            max(n_keys * self.bits_per_key / 8, self.min_bytes), self.max_bytes
        )
        is_useful = 8 * n_bytes >= n_keys * self.min_bits_per_key
        return math.ceil(n_bytes / _BLOCK_BYTES) if is_useful else 0


DEFAULT_FILTER_SIZE = BloomFilterSize()


@dataclass(frozen=True)
class BlockedBloom:
    """The written blocks of a filter, as far as they are not empty. Without any, all rows pass."""

    blocks: DataFrame | None
    n_blocks: int
    key_type: DataType

    @classmethod
    def build(
        cls, keys: DataFrame, size: BloomFilterSize = DEFAULT_FILTER_SIZE
    ) -> "BlockedBloom":
        """Fold the one column of a written table into a filter. Null is a key like any other."""
        n_blocks = size.blocks_for(keys.count())
        key_type = keys.schema[0].dataType
        if not n_blocks:
            return cls(None, 0, key_type)
        block, bits = _block_and_bits(xxhash64("key"), n_blocks)
        words = (bit_or(bit).alias(f"word{number}") for number, bit in enumerate(bits))
        blocks = keys.toDF("key").groupBy(block.alias("block")).agg(*words)
        return cls(materialize(blocks, "bloom-filter"), n_blocks, key_type)

    def possible(self, rows: DataFrame, key: Column) -> DataFrame:
        """All rows whose key is listed, and a few others."""
        return rows if self.blocks is None else self._probe(rows, key, "semi")

    def ruled_out(self, rows: DataFrame, key: Column) -> DataFrame:
        """The rows that are not `possible`."""
        return (
            rows.filter("false")
            if self.blocks is None
            else self._probe(rows, key, "anti")
        )

    def _probe(self, rows: DataFrame, key: Column, how: str) -> DataFrame:
        hashed, *names = (
            unique_column_name(rows, name) for name in ("hashed", *self.blocks.columns)
        )
        number, *words = map(col, names)
        # Equal values of different types have different hashes.
        keyed = rows.withColumn(
            hashed, xxhash64(key.cast(self.key_type.simpleString()))
        )
        block, bits = _block_and_bits(col(hashed), self.n_blocks)
        are_set = (
            word.bitwiseAND(bit) != 0 for word, bit in zip(words, bits, strict=True)
        )
        passes = reduce(and_, are_set, block == number)
        return keyed.join(broadcast(self.blocks.toDF(*names)), passes, how).drop(hashed)


def bloom_anti_join(
    rows: DataFrame,
    key: Column,
    keys: DataFrame,
    size: BloomFilterSize = DEFAULT_FILTER_SIZE,
) -> DataFrame:
    """Exactly the rows whose key is not in the one column of a written table.

    Only the rows that pass the filter are shuffled, and none of them more than once.
    """
    bloom = BlockedBloom.build(keys, size)
    listed = unique_column_name(rows, "listed")
    is_listed = key.eqNullSafe(col(listed))
    strays = bloom.possible(rows, key).join(keys.toDF(listed), is_listed, "anti")
    return bloom.ruled_out(rows, key).union(strays)


def _block_and_bits(hashed: Column, n_blocks: int) -> tuple[Column, list[Column]]:
    """The block of a hashed key, and its bit for each word."""
    rehashed = xxhash64(hashed)
    one = lit(1).cast("long")
    shifts = (
        shiftright(rehashed, 6 * word).bitwiseAND(63).cast("int")
        for word in range(_WORDS_PER_BLOCK)
    )
    return pmod(hashed, n_blocks), [
        call_function("shiftleft", one, shift) for shift in shifts
    ]
