"""Filter wide rows by a list of keys, using a Bloom filter to avoid shuffling non-matching rows.

The keys are hashed into a blocked Bloom filter, stored as a table of at most `FILTER_ROWS` rows of
64-bit words. The width (words per row) is sized from the distinct key count for a false positive
rate of about 1.5%. It is capped at `MAX_WIDTH`, so the filter is always safe to broadcast: its
words take at most 256 MiB, which is enough for 179 million keys and still useful up to 715 million.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bitwise_not,
    broadcast,
    call_function,
    col,
    expr,
    get,
    lit,
    pmod,
    shiftright,
    size,
    xxhash64,
)

from tagferry.functions.names import unique_column_name

FILTER_ROWS = 1 << 20
MAX_WIDTH = 32

# Target bits per key, and the minimum at which a wide filter is still worth broadcasting.
BITS_PER_KEY = 12
MIN_BITS_PER_KEY = 3


def build_bloom_filter(listed: DataFrame) -> DataFrame:
    """Build a Bloom filter from the single column of `listed`. Cache it if several actions use it.

    The keys are counted first, so they should be cheap to read.
    """
    hashes = listed.toDF("key").selectExpr("xxhash64(key) AS hashed")
    n_keys = listed.count()
    if n_keys * BITS_PER_KEY > 64 * FILTER_ROWS:
        (n_keys,) = hashes.agg(approx_count_distinct("hashed")).first()
    width = bloom_filter_width(n_keys)
    row_index, word_index, mask = _bloom_position(col("hashed"), lit(width))
    positions = hashes.select(
        row_index.alias("row"), word_index.alias("word"), mask.alias("bits")
    )
    word_exprs = ", ".join(f"bit_or(if(word = {i}, bits, 0))" for i in range(width))
    return positions.groupBy("row").agg(expr(f"array({word_exprs}) AS words"))


def bloom_filter_width(n_keys: int) -> int:
    """Return the words per filter row, or 1 if there are too many keys for any width to help."""
    keys_per_bit = n_keys / (64 * FILTER_ROWS)
    if keys_per_bit * MIN_BITS_PER_KEY > MAX_WIDTH:
        return 1
    return min(max(math.ceil(keys_per_bit * BITS_PER_KEY), 1), MAX_WIDTH)


def bloom_prefilter(rows: DataFrame, key: Column, listed: DataFrame) -> DataFrame:
    """Return the rows whose key is in the single column of `listed`, plus some false positives.

    `rows` is not shuffled.
    """
    return _probe(rows, key, _build_filter_for_key(rows, key, listed), "semi")[0]


def split_by_bloom_filter(
    rows: DataFrame, key: Column, bloom_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches.

    `bloom_filter` must come from `build_bloom_filter` on keys of the same data type as `key`.
    """
    return _probe(rows, key, bloom_filter, "semi", "anti")


def bloom_semi_join(rows: DataFrame, key: Column, listed: DataFrame) -> DataFrame:
    """Return exactly the rows whose key is in `listed`, using null-safe equality."""
    return _null_safe_join(bloom_prefilter(rows, key, listed), key, listed, "semi")


def bloom_anti_join(rows: DataFrame, key: Column, listed: DataFrame) -> DataFrame:
    """Return exactly the rows whose key is not in `listed`. Both inputs are read more than once."""
    candidates, unmatched = split_by_bloom_filter(
        rows, key, _build_filter_for_key(rows, key, listed)
    )
    return unmatched.union(_null_safe_join(candidates, key, listed, "anti"))


def _null_safe_join(
    rows: DataFrame, key: Column, listed: DataFrame, how: str
) -> DataFrame:
    key_alias = unique_column_name(rows, "listed")
    return rows.join(listed.toDF(key_alias), key.eqNullSafe(col(key_alias)), how)


def _build_filter_for_key(rows: DataFrame, key: Column, listed: DataFrame) -> DataFrame:
    """Build a Bloom filter from `listed` cast to the key's type, since hashes depend on the type."""
    key_type = rows.select(key).schema[0].dataType.simpleString()
    return build_bloom_filter(listed.toDF("key").select(col("key").cast(key_type)))


def _probe(
    rows: DataFrame, key: Column, bloom_filter: DataFrame, *join_types: str
) -> tuple[DataFrame, ...]:
    aliases = unique_column_name(rows, "row"), unique_column_name(rows, "words")
    filter_row, filter_words = map(col, aliases)
    row_index, word_index, mask = _bloom_position(xxhash64(key), size(filter_words))
    might_contain = (row_index == filter_row) & (
        mask.bitwiseAND(bitwise_not(get(filter_words, word_index))) == 0
    )
    return tuple(
        rows.join(broadcast(bloom_filter.toDF(*aliases)), might_contain, how)
        for how in join_types
    )


def _bloom_position(key_hash: Column, width: Column) -> tuple[Column, Column, Column]:
    """Map a key hash to its filter row index, word index and mask of up to three bits."""
    word_index = pmod(shiftright(key_hash, 20), width).cast("int")
    one = lit(1).cast("long")
    bit_1, bit_2, bit_3 = (
        call_function(
            "shiftleft", one, shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (40, 48, 56)
    )
    return (
        pmod(key_hash, FILTER_ROWS),
        word_index,
        bit_1.bitwiseOR(bit_2).bitwiseOR(bit_3),
    )
