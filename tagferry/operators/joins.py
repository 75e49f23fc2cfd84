"""Skew-resistant joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tagferry.operators.grouping import repartition_by_keys
from tagferry.runtime.scratch import materialize
from tagferry.runtime.session import get_shuffle_partitions

_SALT_COUNT_COLUMNS = ("_left_pieces", "_right_pieces")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join `df` to a lookup table that is unique on `keys`.

    The join is on the keys' hash and a struct of the keys, so it never inherits the partitioning of
    an aggregation. This lets adaptive query execution (AQE) broadcast the lookup table if it turns
    out to be small, and split skewed partitions otherwise.
    """
    join_keys = xxhash64(*keys).alias("_hash"), struct(*keys).alias("_key")
    left, right = (side.select(*join_keys, "*").drop(*keys) for side in (df, lookup_df))
    joined = left.join(right, ["_hash", "_key"], how)
    left_columns = [f"_key.{name}" if name in keys else name for name in df.columns]
    return joined.selectExpr(*left_columns, *joined.columns[len(left.columns) :])


def with_presence_flag(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    partition_keys: Sequence[str],
) -> DataFrame:
    """Add `is_present`, which is true if the row's key exists in a large lookup table (null-safe).

    Both inputs are repartitioned by `partition_keys`, a subset of `keys`, so they should be cheap
    to read; see `repartition_by_keys`. Falls back to a join if there is a hot key. The lookup table
    is never broadcast, however small its files are.
    """
    lookup_keys = lookup_df.selectExpr(*keys, "true AS _is_listed")
    combined = df.unionByName(lookup_keys, allowMissingColumns=True)
    partitioned = repartition_by_keys(combined, partition_keys)
    if partitioned is combined:
        joined = lookup_join(df, lookup_keys.distinct().hint("merge"), keys)
        return joined.withColumn("is_present", isnotnull("_is_listed")).drop(
            "_is_listed"
        )
    key_window = Window.partitionBy(xxhash64(*partition_keys), *keys)
    flagged = partitioned.withColumn(
        "is_present", count("_is_listed").over(key_window) > 0
    )
    return flagged.filter("_is_listed IS NULL").drop("_is_listed")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    *,
    split_left_by: str,
    split_right_by: str | None = None,
    how: str = "inner",
    piece_rows: int = 20_000,
    strategy: str = "merge",
) -> DataFrame:
    """Equi-join with hot keys salted, for joins whose output can be far larger than their inputs.

    AQE detects skew from input bytes, so it misses such joins. This counts the rows per key first,
    then splits each hot key's rows into salt buckets and replicates the other side's rows to every
    bucket. Each matching pair is still emitted exactly once. Nothing is replicated if no key is hot.

    Args:
        split_left_by: column hashed to salt the left rows. It should vary within a key.
        split_right_by: the same for the right rows. Omit it if there are few right rows per key;
            the right side is then neither counted nor split.
        how: 'inner', or 'left' if the right side is not split.
        piece_rows: a key is hot if the product of its row counts exceeds this threshold.
        strategy: join strategy hint, 'merge' or 'shuffle_hash'.
    """
    if how != "inner" and (how != "left" or split_right_by):
        raise ValueError(
            "A salted join is inner, or left with a right side that is not split."
        )
    salt_counts = _compute_salt_counts(
        left, right if split_right_by else None, key, piece_rows
    )
    if salt_counts.isEmpty():
        # Spark underestimates exploded and nested rows, and might broadcast them without the hint.
        return left.join(right.hint(strategy), key, how)

    salt_counts = materialize(salt_counts, "hot-keys")
    left, right = (_with_salt_counts(side, key, salt_counts) for side in (left, right))
    left, right = _add_salt(left, right, "_left_piece", split_left_by)
    combined_salt = col("_left_piece")
    if split_right_by:
        right, left = _add_salt(right, left, "_right_piece", split_right_by)
        combined_salt += col("_left_pieces") * col("_right_piece")

    # A key never has more salt combinations than partitions, so each gets a separate partition.
    n_partitions = get_shuffle_partitions(left.sparkSession)
    partition_id = pmod(F.hash(key).cast("long") + combined_salt, n_partitions).cast(
        "int"
    )
    left, right = (
        side.withColumn("_task", partition_id).repartitionById(n_partitions, "_task")
        for side in (left, right)
    )
    joined = left.join(right.hint(strategy), [key, "_task"], how)
    return joined.drop("_task", "_left_piece", "_right_piece", *_SALT_COUNT_COLUMNS)


def _compute_salt_counts(
    left: DataFrame, right: DataFrame | None, key: str, piece_rows: int
) -> DataFrame:
    """Return the number of left and right salt buckets for each hot key's hash."""
    key_hashes = left.selectExpr(f"xxhash64({key}) AS _hashed", "true AS is_left")
    if right is not None:
        key_hashes = key_hashes.union(right.selectExpr(f"xxhash64({key})", "false"))
    counts = key_hashes.groupBy("_hashed").agg(
        expr("greatest(count_if(is_left), 1D) AS n_left"),
        expr("greatest(count_if(NOT is_left), 1D) AS n_right"),
    )
    n_partitions = get_shuffle_partitions(left.sparkSession)
    n_combinations = f"least(ceil(n_left * n_right / {piece_rows}), {n_partitions})"
    # Equal bucket sizes on both sides minimize replication.
    ideal_right_buckets = (
        f"greatest(round(sqrt({n_combinations} * n_right / n_left)), 1)"
    )
    n_right_buckets = f"int(least({ideal_right_buckets}, {n_combinations}))"
    return counts.filter(f"n_left * n_right > {piece_rows}").selectExpr(
        "_hashed",
        f"int({n_combinations} DIV {n_right_buckets}) AS _left_pieces",
        f"{n_right_buckets} AS _right_pieces",
    )


def _with_salt_counts(df: DataFrame, key: str, salt_counts: DataFrame) -> DataFrame:
    """Add the salt bucket counts of each row's key, defaulting to 1.

    This join adds no rows, so AQE can handle its skew if it is not a broadcast join.
    """
    joined = lookup_join(
        df.withColumn("_hashed", xxhash64(key)), salt_counts, ["_hashed"]
    )
    return joined.drop("_hashed").fillna(1, _SALT_COUNT_COLUMNS)


def _add_salt(
    split_df: DataFrame, replicated_df: DataFrame, salt_column: str, split_by: str
) -> tuple[DataFrame, DataFrame]:
    """Assign each `split_df` row to one salt bucket, and copy each `replicated_df` row to all."""
    n_buckets = col(f"{salt_column}s")
    return (
        split_df.withColumn(salt_column, pmod(F.hash(split_by), n_buckets)),
        replicated_df.withColumn(salt_column, explode(sequence(lit(0), n_buckets - 1))),
    )
