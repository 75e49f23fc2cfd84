"""Array and map helpers that treat null as empty."""

import json
import zlib
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    crc32,
    from_json,
    get,
    greatest,
    lit,
    size,
    try_element_at,
    when,
)


def size_or_zero(collection: Column | str) -> Column:
    """Return the size of an array or map, or 0 for null regardless of ANSI mode."""
    return greatest(size(collection), lit(0))


def count_where(
    array_col: Column | str, predicate: Callable[[Column], Column]
) -> Column:
    """Count the array elements that match the predicate."""
    return size_or_zero(F.filter(array_col, predicate))


def concat_arrays(*array_cols: Column | str) -> Column:
    """Concatenate arrays in order, treating null arrays as empty."""
    return concat(*(coalesce(array_col, array()) for array_col in array_cols))


def deduplicate_by_field(array_col: str, field: str) -> Column:
    """Deduplicate an array of structs by a non-null field, keeping the first occurrence.

    Finding first occurrences takes quadratic time, so it only runs on the few arrays that contain
    duplicates.
    """
    keys = col(array_col)[field]
    deduped = F.filter(
        array_col, lambda item, i: array_position(keys, item[field]) == i + 1
    )
    return when(size(array_distinct(keys)) < size(keys), deduped).otherwise(
        col(array_col)
    )


def constant_map(mapping: Mapping[str, object], value_type: str) -> Column:
    """Build a small map as a single query plan literal instead of one expression per entry."""
    return from_json(lit(json.dumps(mapping)), f"map<string, {value_type}>")


def constant_lookup(mapping: Mapping[str, str | None], key: Column) -> Column:
    """Look up a key in a large constant mapping, returning null if it has no value.

    Spark map lookups are linear scans, so the entries are bucketed into small maps by CRC32.
    """
    buckets: list[dict] = [{} for _ in range(len(mapping) // 2 + 1)]
    for entry_key, value in mapping.items():
        buckets[zlib.crc32(entry_key.encode()) % len(buckets)][entry_key] = value
    buckets_col = from_json(lit(json.dumps(buckets)), "array<map<string, string>>")
    bucket_index = (crc32(key.cast("binary")) % len(buckets)).cast("int")
    return try_element_at(get(buckets_col, bucket_index), key)
