"""Compress embeddings into codes of a few bytes using product quantisation.

Each vector is split into equal-length subvectors, and each subvector is replaced by the index of
the nearest centroid in its subspace's codebook. Codebooks are trained with k-means over all
vectors. Nearest-centroid search is exact and uses the bitmasks of a `SliceIndex`.

All arithmetic uses integers, so results do not depend on partitioning or task retries. Vectors are
never shuffled: in each iteration, a task emits only its partial sums per centroid.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    desc,
    forall,
    lit,
    size,
    when,
)

from tagferry.functions.names import unique_column_name
from tagferry.llm.batches import lengths_to_offsets, prepare_workers
from tagferry.llm.slice_index import SliceIndex
from tagferry.runtime.scratch import materialize

# Each centroid index must fit in one byte of the code.
MAX_ENTRIES = 256

_CODEBOOK_SCHEMA = "scale bigint, shape array<bigint>, components array<bigint>"


@dataclass(frozen=True)
class Codebooks:
    """A trained product quantiser. Picklable, and no larger than 256 vectors.

    Attributes:
        entries: integer centroids with shape (n_parts, n_entries, subvector_dim).
        scale: fixed-point scale factor; a component x is stored as floor(scale * x).
    """

    entries: np.ndarray
    scale: int

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Codebooks":
        """Load codebooks written by `save`."""
        scale, shape, components = (
            spark.read.schema(_CODEBOOK_SCHEMA).parquet(path).first()
        )
        return cls(np.array(components, np.int64).reshape(shape), scale)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks to a new directory as one Parquet row. Decoding requires them."""
        shape = list(self.entries.shape)
        components = self.entries.ravel()
        table = pa.table(
            {"scale": [self.scale], "shape": [shape], "components": [components]}
        )
        spark.createDataFrame(table, _CODEBOOK_SCHEMA).write.parquet(path)

    @property
    def dimension(self) -> int:
        """The dimension of the vectors these codebooks encode."""
        return self.entries.shape[0] * self.entries.shape[2]

    def cut(self, vectors: pa.Array) -> np.ndarray:
        """Split non-null vectors into a fixed-point (n_parts, n_vectors, subvector_dim) array."""
        n_parts, _, subvector_dim = self.entries.shape
        limit = math.isqrt(2**60 // self.dimension) / self.scale
        components = vectors.flatten().to_numpy().astype(np.float64).clip(-limit, limit)
        fixed_point = np.floor(components * self.scale).astype(np.int64)
        return fixed_point.reshape(-1, n_parts, subvector_dim).swapaxes(0, 1)

    def assign(self, subvectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest centroid index and squared distance for each subvector from `cut`."""
        matches = [
            index.nearest(part)
            for index, part in zip(self._indexes, subvectors, strict=True)
        ]
        centroid_ids, distances = np.stack(matches, axis=1)
        return centroid_ids, distances

    def decode(self, code: bytes) -> np.ndarray:
        """Reconstruct the approximate vector for a code."""
        return (
            self.entries[range(len(self.entries)), list(code)].ravel() + 0.5
        ) / self.scale

    @cached_property
    def _indexes(self) -> list[SliceIndex]:
        return [SliceIndex(centroids) for centroids in self.entries]


def is_finite_vector(vector: Column | str) -> Column:
    """Return true if the vector is non-null and has no null, infinite or NaN components."""
    return forall(vector, lambda component: F.abs(component) < math.inf).eqNullSafe(
        True
    )


def train_codebooks(
    vectors: DataFrame,
    n_parts: int = 8,
    n_entries: int = 16,
    n_rounds: int = 6,
    scale: int = 4096,
) -> Codebooks:
    """Train codebooks on all finite vectors in a `(vec_id, embedding)` DataFrame.

    Centroids are initialised from the vectors with the lowest ids, with null ids last and ties
    broken by embedding. Each iteration assigns every subvector to its nearest centroid (the first
    on ties) and sets each centroid to its cluster's floored mean. Unused centroids are unchanged.

    The dimension is the most common length divisible by `n_parts` (the smallest on ties); vectors
    of other lengths are excluded. Rows are not deduplicated, and extra columns are ignored. With
    fewer than `n_entries` vectors the codebooks are smaller, and with none they are empty.
    Components are clipped so that distances fit in 64 bits. The limit is 32,768 for 64 dimensions
    at the default scale.
    """
    if min(n_parts, scale) < 1 or not 1 <= n_entries <= MAX_ENTRIES:
        raise ValueError(
            f"Give a positive scale and n_parts, and 1 to {MAX_ENTRIES} entries."
        )
    prepare_workers(vectors.sparkSession)
    length = size("embedding")
    is_valid = is_finite_vector("embedding") & (length > 0) & (length % n_parts == 0)
    valid_df = vectors.filter(is_valid).select(
        "vec_id", "embedding", length.alias("length")
    )
    valid_df = materialize(valid_df, "vectors")
    mode_row = (
        valid_df.groupBy("length").count().orderBy(desc("count"), "length").first()
    )
    if mode_row is None:
        return Codebooks(np.zeros((n_parts, 0, 0), np.int64), scale)

    train_df = valid_df.filter(col("length") == mode_row["length"])
    seeds = (
        train_df.orderBy(asc_nulls_last("vec_id"), "embedding")
        .limit(n_entries)
        .toArrow()
    )
    untrained = Codebooks(
        np.zeros((n_parts, 0, mode_row["length"] // n_parts), np.int64), scale
    )
    codebooks = replace(
        untrained, entries=untrained.cut(seeds["embedding"].combine_chunks())
    )
    for _ in range(n_rounds):
        codebooks = _update_centroids(codebooks, train_df.select("embedding"))
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Encode each `embedding`, adding its `code` (one byte per subvector) and quantisation `error`.

    The error is the fixed-point squared distance to the assigned centroids. Both columns are null
    if the vector is not finite or does not match the codebooks' dimension. All rows are preserved,
    including duplicates; empty input yields no rows. Existing columns of those names are replaced.
    """
    prepare_workers(vectors.sparkSession)
    if not codebooks.entries.size:
        null_columns = {
            "code": lit(None).cast("binary"),
            "error": lit(None).cast("long"),
        }
        return vectors.withColumns(null_columns)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            centroid_ids, distances = codebooks.assign(codebooks.cut(batch))
            codes = pa.array(
                [ids.tobytes() for ids in centroid_ids.T.astype(np.uint8)], pa.binary()
            )
            results = pa.StructArray.from_arrays(
                [codes, distances.sum(axis=0)], ["code", "error"]
            )
            not_null = batch.is_valid().to_numpy(zero_copy_only=False)
            yield results.take(pa.array(not_null.cumsum() - 1, mask=~not_null))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on the result.
    encode_udf = arrow_udf(encode, "code binary, error bigint").asNondeterministic()
    is_encodable = is_finite_vector("embedding") & (
        size("embedding") == codebooks.dimension
    )
    result_col = unique_column_name(vectors, "result")
    encoded_df = vectors.withColumn(
        result_col, encode_udf(when(is_encodable, col("embedding")))
    )
    output_columns = {name: col(result_col)[name] for name in ("code", "error")}
    return encoded_df.withColumns(output_columns).drop(result_col)


def decode_vectors(codes: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add the `embedding` reconstructed from each `code`, matching `Codebooks.decode`.

    The embedding is null if the code is null, has the wrong length or contains an out-of-range
    centroid index. All rows are preserved, including duplicates; empty input yields no rows. An
    existing `embedding` column is replaced. No shuffle is required.
    """
    prepare_workers(codes.sparkSession)
    n_parts, n_entries, _ = codebooks.entries.shape
    centroids = (codebooks.entries + 0.5) / codebooks.scale

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            code_bytes = b"".join(batch.drop_null().to_pylist())
            centroid_ids = np.frombuffer(code_bytes, np.uint8).reshape(-1, n_parts)
            in_range = centroid_ids.max(axis=1).astype(int) < n_entries
            has_vector = np.zeros(len(batch), bool)
            has_vector[batch.is_valid().to_numpy(zero_copy_only=False)] = in_range
            offsets = lengths_to_offsets(has_vector * codebooks.dimension).astype(
                np.int32
            )
            components = centroids[np.arange(n_parts), centroid_ids[in_range]].ravel()
            yield pa.ListArray.from_arrays(
                offsets, components, mask=pa.array(~has_vector)
            )

    decode_udf = arrow_udf(decode, "array<double>").asNondeterministic()
    return codes.withColumn(
        "embedding", decode_udf(when(F.length("code") == n_parts, col("code")))
    )


def _update_centroids(codebooks: Codebooks, vectors: DataFrame) -> Codebooks:
    """Run one k-means iteration. The driver collects at most one value per centroid component."""
    sums_df = vectors.mapInArrow(
        partial(_sum_by_centroid, codebooks), "cell long, n long, total long"
    )
    totals_df = sums_df.groupBy("cell").agg(
        F.sum("n").alias("n"), F.sum(col("total").cast("decimal(20)")).alias("total")
    )
    means = totals_df.selectExpr(
        "cell", "(total - pmod(total, n)) div n AS mean"
    ).toArrow()
    centroids = codebooks.entries.copy()
    centroids.flat[means["cell"].to_numpy()] = means["mean"].to_numpy()
    return replace(codebooks, entries=centroids)


def _sum_by_centroid(
    codebooks: Codebooks, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's count and sum per centroid component, skipping unused centroids."""
    n_parts, n_entries, subvector_dim = codebooks.entries.shape
    counts = np.zeros((n_parts, n_entries), np.int64)
    totals = np.zeros((n_parts, n_entries, subvector_dim), np.int64)
    for batch in batches:
        subvectors = codebooks.cut(batch["embedding"])
        assignments = np.arange(n_parts)[:, None], codebooks.assign(subvectors)[0]
        np.add.at(counts, assignments, 1)
        np.add.at(totals, assignments, subvectors)
    counts = counts.repeat(subvector_dim)
    used = np.flatnonzero(counts)
    yield pa.record_batch(
        {"cell": used, "n": counts[used], "total": totals.ravel()[used]}
    )
