"""Streaming jobs that monitor a running crawl of the source catalog."""

from pyspark.sql import DataFrame, SparkSession

from tagferry.operators import crawls
from tagferry.operators.entities import extract_dump_headers
from tagferry.operators.hits import routed_hits
from tagferry.registry import job
from tagferry.sources.inputs import Source
from tagferry.sources.schemas import DUMP_HEADER_SCHEMA
from tagferry.streaming.streams import StreamJob
from tagferry.streaming.tables import UpsertTable


@job
def stream_current_entities(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Track the latest dump of each entity, tolerating out-of-order and duplicate deliveries.

    Writes: the entities, upserted in each micro-batch, and `quarantine` for dumps with no entity.
    Returns: one row per guid with its latest dump, the entity's main fields and
    `first_fetched_at`.
    """
    stream = StreamJob(spark, source, output_dir)
    entities_table = UpsertTable(stream.log, crawls.newest_sightings)

    def upsert_batch(headers: DataFrame, batch_id: int) -> None:
        entities_table.upsert(
            batch_id,
            crawls.extract_observations(headers),
            quarantine=crawls.find_empty_dumps(headers),
        )

    stream.for_each_batch(_read_headers(stream), upsert_batch)
    return entities_table.read()


@job
def stream_crawl_progress(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Count dumps per crawl root and hour to detect stalled or failing crawls.

    Redelivered dumps are counted once, and late dumps are counted in the hour they were fetched.

    Writes: the counts, upserted in each micro-batch.
    Returns: one row per `crawl_root` and `hour_start`, with counts of all dumps, empty dumps, table
    dumps and their column references.
    """
    stream = StreamJob(spark, source, output_dir)
    progress_table = UpsertTable(stream.log, crawls.latest_counts)
    hourly_counts = crawls.count_dumps_by_hour(_read_headers(stream))
    stream.for_each_batch(
        hourly_counts,
        lambda batch_df, batch_id: progress_table.upsert(batch_id, batch_df),
    )
    return progress_table.read()


@job
def stream_hit_fetch_match(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Join hits to the dumps fetched for them within an hour, to measure crawler lag.

    Writes: `pairs`, appended to in each micro-batch.
    Returns: one row per matched hit and dump, with the `lag_micros` between them.
    """
    stream = StreamJob(spark, source, output_dir)
    hits = routed_hits(stream.read("search_hits"), types=stream.inputs.types)
    return stream.append_to_table(
        crawls.compute_fetch_lags(hits, _read_headers(stream)), "pairs"
    )


def _read_headers(stream: StreamJob) -> DataFrame:
    return extract_dump_headers(
        stream.read("entity_dumps", DUMP_HEADER_SCHEMA), stream.inputs.types
    )
