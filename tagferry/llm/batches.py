"""Helpers for running vectorized Python functions over text in batches of bounded byte size."""

import ctypes
import sys
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tagferry.functions.names import unique_column_name
from tagferry.runtime.shipping import distribute_package

# Analyzers use tens of bytes of memory per byte of text, so the batch size bounds worker memory.
BATCH_BYTES = 3 << 20
_ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Takes an array of non-null texts and returns result columns of the same length, keyed by name.
BatchAnalyzer = Callable[[pa.Array], Mapping[str, Any]]


def annotate(
    df: DataFrame,
    text_col: str,
    analyzer: BatchAnalyzer,
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `analyzer` to a text column, without a shuffle.

    Only the text column is sent to Python workers. Null text is treated as empty, and a text larger
    than `batch_bytes` is not split. Result columns overwrite input columns with the same name.
    """
    prepare_workers(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def analyze_batch(texts: pa.Array) -> pa.Array:
        results = analyzer(texts)
        columns = [pa.array(results[field.name], field.type) for field in fields]
        return pa.StructArray.from_arrays(columns, fields=fields)

    def analyze_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(analyze_batch, split_by_bytes(texts, batch_bytes))
            del texts
        release_memory()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    analyze_udf = arrow_udf(analyze_partition, result_type).asNondeterministic()
    result_col = unique_column_name(df, "result")
    analyzed_df = df.withColumn(
        result_col, analyze_udf(make_valid_utf8(coalesce(text_col, lit(""))))
    )
    output_columns = {name: col(result_col)[name] for name in result_type.names}
    return analyzed_df.withColumns(output_columns).drop(result_col)


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the package to workers and cap the Arrow batch size unless already configured."""
    distribute_package(spark)
    spark.conf.set(
        _ARROW_BYTES_SETTING, spark.conf.get(_ARROW_BYTES_SETTING, str(BATCH_BYTES))
    )


def release_memory() -> None:
    """Release freed memory to the operating system at the end of a task.

    Spark keeps idle Python workers alive, and their allocators would otherwise retain their peak
    allocation while later stages need that memory.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def split_by_bytes(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Split an array into batches that exceed `batch_bytes` by at most one text."""
    batch_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // batch_bytes
    )
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(texts)]
    ):
        yield texts[start:end]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def build_struct_lists(
    parent_indices: np.ndarray, n_rows: int, **fields: Any
) -> pa.Array:
    """Build a list-of-structs array from flat field arrays.

    `parent_indices` holds the row index of each struct and must be sorted in ascending order.
    """
    structs = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    offsets = lengths_to_offsets(np.bincount(parent_indices, minlength=n_rows))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), structs)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 finalizer, a bijective mixing function."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
