"""Compute crawl metrics from dump headers. Inputs may be batch or streaming DataFrames."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from tagferry.model import FETCH_ORDER
from tagferry.operators.grouping import latest_per_key

# A dump matches a hit if it was fetched within this interval after the hit was found.
MATCH_WINDOW_MICROS = 3600 * 1_000_000

# Number of salt buckets for hits with the same id and period. Dumps are replicated to every bucket.
MATCH_SALT_BUCKETS = 8

_HEADER_COLUMNS = ("type_name", "name", "qualified_name", "n_references")
_OBSERVATION_COLUMNS = (
    "guid",
    "dump_seq",
    "fetched_at",
    "first_fetched_at",
    *_HEADER_COLUMNS,
)


def extract_observations(headers: DataFrame) -> DataFrame:
    """Return one entity observation for each dump that has a guid."""
    entities = headers.filter("guid IS NOT NULL").withColumnRenamed(
        "own_type", "type_name"
    )
    return entities.withColumn("first_fetched_at", col("fetched_at")).select(
        *_OBSERVATION_COLUMNS
    )


def newest_sightings(seen: DataFrame) -> DataFrame:
    """Return the latest observation per guid, with its earliest `first_fetched_at`.

    Previous results can be re-aggregated with new rows from `extract_observations`.
    """
    aggregated = seen.groupBy("guid").agg(
        F.max(struct(*FETCH_ORDER, *_HEADER_COLUMNS)).alias("newest"),
        F.min("first_fetched_at").alias("first_fetched_at"),
    )
    return aggregated.select("*", "newest.*").select(*_OBSERVATION_COLUMNS)


def find_empty_dumps(headers: DataFrame) -> DataFrame:
    """Return the dumps that have no guid, with a quarantine `reason`."""
    return headers.filter("guid IS NULL").selectExpr(
        "dump_seq", "fetched_at", "crawl_root", "'no_entity' AS reason"
    )


def count_dumps_by_hour(headers: DataFrame) -> DataFrame:
    """Count distinct dumps per crawl root and hour."""
    # Avoid date_trunc: it converts through the session time zone, which may have DST gaps.
    hour_expr = (
        "timestampadd(HOUR, hour(fetched_at), cast(date(fetched_at) AS timestamp_ntz))"
    )
    dumps = headers.selectExpr(
        "dump_seq",
        "crawl_root",
        f"{hour_expr} AS hour_start",
        "guid IS NULL AS is_empty",
        "guid IS NOT NULL AND own_level <=> 'table' AS is_table",
        "n_references",
    )
    return (
        _deduplicate_dumps(dumps)
        .groupBy("crawl_root", "hour_start")
        .agg(
            expr("count(*) AS n_dumps"),
            expr("count_if(is_empty) AS n_empty"),
            expr("count_if(is_table) AS n_tables"),
            expr("sum(if(is_table, n_references, 0)) AS n_references"),
        )
    )


def latest_counts(counts: DataFrame) -> DataFrame:
    """Keep the latest update of each `count_dumps_by_hour` row, i.e. the one with the most dumps."""
    return latest_per_key(counts, ["crawl_root", "hour_start"], ["n_dumps"])


def compute_fetch_lags(routed_hits: DataFrame, headers: DataFrame) -> DataFrame:
    """Join each hit to its distinct matching dumps and compute the fetch lag.

    The join key includes the fetch time bucket, which spreads a hot id across tasks and compares
    each hit only with dumps in its own bucket and the next. Skewed keys cannot be detected up front
    in a stream, so every id is also salted, at the cost of replicating the narrow dump rows.
    """
    hits = (
        routed_hits.selectExpr(
            "hit_seq", "id", f"{_to_epoch_micros('found_at')} AS found"
        )
        .selectExpr("*", f"found DIV {MATCH_WINDOW_MICROS} AS own")
        .selectExpr("hit_seq", "id", "found", "explode(array(own, own + 1)) AS period")
        .selectExpr("*", f"pmod(hash(hit_seq), {MATCH_SALT_BUCKETS}) AS salt")
    )
    fetches = headers.selectExpr(
        "dump_seq", "guid AS id", f"{_to_epoch_micros('fetched_at')} AS fetched"
    )
    dumps = _deduplicate_dumps(fetches.filter("id IS NOT NULL")).selectExpr(
        "*",
        f"fetched DIV {MATCH_WINDOW_MICROS} AS period",
        f"explode(sequence(0, {MATCH_SALT_BUCKETS - 1})) AS salt",
    )
    return (
        hits.join(dumps, ["id", "period", "salt"])
        .selectExpr("hit_seq", "dump_seq", "id", "fetched - found AS lag_micros")
        .filter(f"lag_micros BETWEEN 0 AND {MATCH_WINDOW_MICROS}")
    )


def _deduplicate_dumps(dumps: DataFrame) -> DataFrame:
    """Keep one row per `dump_seq`.

    In streaming, Spark shuffles every duplicate to the task that holds its key's state. Deduplicating
    within each Arrow batch first cuts a heavily duplicated key to about one row in ten thousand.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["dump_seq"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    prefiltered = (
        dumps.mapInArrow(deduplicate_batches, dumps.schema)
        if dumps.isStreaming
        else dumps
    )
    return prefiltered.dropDuplicates(["dump_seq"])


def _to_epoch_micros(column: str) -> str:
    """Return SQL that converts a TIMESTAMP_NTZ column to epoch microseconds.

    Avoids `timestampdiff`, which would apply the session time zone.
    """
    return (
        f"({column} - TIMESTAMP_NTZ '1970-01-01 00:00:00') DIV INTERVAL 1 MICROSECOND"
    )
