"""Skew-tolerant aggregations that reduce hot keys within each partition before the shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, row_number, xxhash64

# Partitions should be small enough to sort in memory but large enough to justify the task overhead.
MAX_TASK_ROWS = 200_000
MIN_TASK_ROWS = 20_000


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run `groupBy(keys).agg(aggregates)`, optimized for long keys such as addresses.

    Spark uses sort-based aggregation for string aggregates, and addresses sort slowly because most
    share a prefix. Grouping by the key's hash first makes nearly every comparison numeric.
    """
    return (
        rows.groupBy(xxhash64(*keys).alias("_hash"), *keys)
        .agg(*aggregates)
        .drop("_hash")
    )


def repartition_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition so that aggregations and windows whose keys include `keys` share one shuffle.

    Every column row repeats its table's long name. Partitioning by table keeps those rows adjacent,
    so they compress much better than when shuffled by their individual addresses.

    This eagerly counts rows per key, so the input should be cheap to scan. If any key exceeds
    `MAX_TASK_ROWS`, the input is returned unchanged and downstream steps shuffle by their own keys.
    """
    key_counts = rows.groupBy(xxhash64(*keys)).count()
    n_rows, max_key_rows = key_counts.agg(F.sum("count"), F.max("count")).first()
    if not n_rows or max_key_rows > MAX_TASK_ROWS:
        return rows
    parallelism = min(
        rows.sparkSession.sparkContext.defaultParallelism, n_rows / MIN_TASK_ROWS
    )
    return rows.repartition(math.ceil(max(n_rows / MAX_TASK_ROWS, parallelism)), *keys)


def rollup_by(rows: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Run `rollup(keys).agg(aggregates)`, ensuring that a null key always denotes a total.

    Input rows with a null key contribute only to higher-level totals. An all-null row is added so
    that the grand total exists even for empty input; the aggregates must ignore that row.
    """
    null_row = rows.sparkSession.range(0, 1, numPartitions=1).drop("id")
    padded = rows.unionByName(null_row, allowMissingColumns=True)
    has_valid_keys = " AND ".join(
        f"(grouping({key}) = 1 OR {key} IS NOT NULL)" for key in keys
    )
    rolled_up = padded.rollup(*keys).agg(
        expr(has_valid_keys).alias("_is_named"), *aggregates
    )
    return rolled_up.filter("_is_named").drop("_is_named")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order`, with nulls oldest. Tied rows must be duplicates.

    Hot keys do not overload a single task: Spark plans the rank filter as a partial limit, so each
    input partition shuffles at most one row per key.
    """
    # See `aggregate_by` for the hash. Skip it for a single key so a join can reuse the shuffle.
    partition_keys = keys if len(keys) == 1 else [xxhash64(*keys), *keys]
    window = Window.partitionBy(*partition_keys).orderBy(*map(desc, order))
    ranked = rows.withColumn("_rank", row_number().over(window))
    return ranked.filter("_rank = 1").drop("_rank")
