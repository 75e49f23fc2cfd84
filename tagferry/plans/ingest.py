"""Jobs that fetch and ingest raw JSON from the source catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tagferry.functions.ddl import COMPAT
from tagferry.model import PLAN_ORDER
from tagferry.operators import ingest
from tagferry.operators.deliveries import Delivery
from tagferry.operators.deltas import Delta
from tagferry.operators.dictionary import flatten_definitions
from tagferry.operators.fetching import SourceFactory, build_fetch_backlog, fetch_lines
from tagferry.operators.statements import script, filter_unquotable
from tagferry.plans.exports import PLAN_DETAILS, Exports
from tagferry.plans.migration import Migration, write_migration
from tagferry.registry import job
from tagferry.runtime.caching import cached, warm_cache
from tagferry.runtime.session import run_in_parallel
from tagferry.sources.inputs import Inputs, Source
from tagferry.sources.json_files import stage_as_json
from tagferry.sources.outputs import OutputVersion, latest_version, publish


@job
def load_type_definitions(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Stage each type system export as a JSON document and list its classifications.

    Writes: `landing`, with one file per export.
    Returns: one row per export and definition, in order, with `name`, `description`,
    `has_options`, and the display name from the options as `option_name`.
    """
    type_exports = Exports(spark, source).table("type_definitions")
    with publish(spark, output_dir) as results:
        documents = stage_as_json(
            type_exports, results.path("landing"), rows_per_file=1
        )
    return flatten_definitions(documents).drop("super_types")


@job
def collect_export_files(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load raw crawler files into `export_lines`, assigning each line an id.

    Files are read from `hit/` and `entity/` in the input folder and may be compressed. Files
    ingested by previous runs with the same output folder are skipped. The rest are processed in
    path order, with ids continuing from the previous run. A rewritten file is ingested again. All
    lines are kept, even malformed ones, with invalid UTF-8 bytes replaced by U+FFFD.

    Writes: the new lines as `export_lines`, and the `ledger` of all ingested files.
    Returns: one row per new line with its `line_id`, `kind` and `body`, the file timestamp as
    `written_at`, and `file` and `line_no` for tracing quarantined lines to their source.
    """
    input_dir = Inputs.of(source).folder
    if input_dir is None:
        raise ValueError(
            "This job reads the raw files of an input folder, but none is given."
        )
    previous = latest_version(spark, output_dir) if output_dir else None
    delivery = Delivery.collect(
        spark, input_dir, previous.read("ledger") if previous else None
    )
    with publish(spark, output_dir) as results:
        lines, _ = results.write_tables(
            export_lines=delivery.lines, ledger=delivery.ledger
        )
    return lines


@job
def ingest_hit_lines(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load raw JSON search hits into a typed table and quarantine invalid records.

    Writes: the raw lines as `landing`, `search_hits`, `quarantine` with the raw text, and
    `load_report`.
    Returns: one row per line with its fields and a `status`: 'ok', 'incomplete' or 'corrupt'.
    """
    with publish(spark, output_dir) as results:
        with cached(
            ingest.parse_hit_lines(_write_landing_files(source, results, "hit"))
        ) as lines:
            warm_cache(lines)
            results.write_tables(
                search_hits=ingest.as_search_hits(lines.filter("status = 'ok'")),
                quarantine=ingest.filter_invalid_lines(lines),
                load_report=ingest.describe_hit_lines(lines),
            )
    return results.read("load_report")


@job
def ingest_entity_lines(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load raw JSON fetch responses into a typed table and quarantine invalid records.

    Writes: the raw lines as `landing`, `entity_dumps`, `quarantine` with the raw text, and
    `load_report`.
    Returns: one row per line with a `status`: 'ok', 'no_entity' or 'corrupt'. Rows with status
    'ok' also include the entity's main fields and array sizes.
    """
    with publish(spark, output_dir) as results:
        with cached(
            ingest.parse_entity_lines(_write_landing_files(source, results, "entity"))
        ) as lines:
            warm_cache(lines)
            dumps = ingest.as_entity_dumps(lines)
            results.write_tables(
                entity_dumps=dumps.withColumn("entities", F.slice("entities", 1, 1)),
                quarantine=ingest.filter_invalid_lines(lines),
                load_report=ingest.describe_entity_lines(lines),
            )
    return results.read("load_report")


@job
def export_field_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Detect schema drift in a raw export, which reading with a fixed schema would hide.

    Returns: one row per entity type and JSON `field`, including unknown fields, with counts of the
    lines where it is populated, null or missing.
    """
    return ingest.profile_fields(Exports(spark, source).table("export_lines"))


@job
def upsert_entity_store(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert a raw export into the stored dumps, keeping the latest dump per entity.

    Writes: `entity_dumps`, which can serve as the store for the next upsert, and `quarantine`.
    Returns: one row per guid with the `action` ('inserted', 'updated', 'stale' or 'kept') and the
    timestamp and main fields of the retained dump.
    """
    exports = Exports(spark, source)
    lines = ingest.parse_entity_lines(exports.table("export_lines"))
    with publish(spark, output_dir) as results, cached(lines):
        merged = ingest.merge_dumps(
            exports.table("entity_dumps"), ingest.as_entity_dumps(lines)
        )
        results.write_tables(
            entity_dumps=merged, quarantine=ingest.filter_invalid_lines(lines)
        )
    return ingest.describe_merge(results.read("entity_dumps"))


@job
def entity_fetch_backlog(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    open_source: SourceFactory | None = None,
    connections: int = 8,
) -> DataFrame:
    """List the entities to fetch before migrating, deduplicated by id.

    If `open_source` is given, they are also fetched, and `upsert_entity_store` can merge the
    responses. `open_source` authenticates and returns a function that takes an id, path and type.

    Writes: `backlog` and, with `open_source`, the responses as `export_lines`.
    Returns: one row per `id` with its latest hit, `n_hits` and the `reason`: 'never_fetched',
    or 'other_type' or 'moved' if that hit is newer than the dump and conflicts with it.
    """
    exports = Exports(spark, source)
    pending_fetches = build_fetch_backlog(exports.routed_hits(), exports.entities())
    with publish(spark, output_dir) as results:
        backlog = results.write_table("backlog", pending_fetches)
        if open_source:
            results.write_table(
                "export_lines", fetch_lines(backlog, open_source, connections)
            )
    return backlog


@job
def migrate_json_export(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Generate a compat-style script directly from a raw JSON export that is already scoped.

    Writes: the raw lines as `landing`, invalid lines as `quarantine`, the rest as
    `search_hits` and `entity_dumps`, then `script`, `statements`, `unsupported`, and `rejects`,
    which includes hits with no matching dump.
    Returns: one row per `statement`, with the script's sort keys.
    """
    with publish(spark, output_dir) as results:
        staged = _write_landing_files(source, results, "hit", "entity")
        hit_lines = ingest.parse_hit_lines(staged)
        entity_lines = ingest.parse_entity_lines(staged)
        with cached(hit_lines), cached(entity_lines):
            results.write_tables(
                search_hits=ingest.as_search_hits(hit_lines),
                entity_dumps=ingest.as_entity_dumps(entity_lines),
            )
            exports = Exports(spark, Inputs.of(source).updated_by(results))
            corrupt_hits = ingest.filter_invalid_lines(
                hit_lines.filter("status = 'corrupt'")
            )
            quarantine = corrupt_hits.union(ingest.filter_invalid_lines(entity_lines))
            run_in_parallel(
                spark,
                lambda: write_migration(exports, Migration(style=COMPAT), results),
                lambda: results.write_table("quarantine", quarantine),
            )
    return results.read("statements")


@job
def migrate_changed_entities(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Plan an incremental migration of the entities added or changed in a newer raw export.

    Search hits are ignored. An entity has changed if its newer dump produces different tags or
    comments than the stored one. Stored dumps of other entities are neither shuffled nor planned.
    After running the script, merge the export with `upsert_entity_store`; reprocessing the same
    lines then produces no changes.

    Writes: the `plan`, its safe-style `script` and `statements`, the `unsafe` changes, the
    `rejects` from the newer dumps, and invalid lines as `quarantine`.
    Returns: all writes for each changed entity, as in `change_plan` but with the line id as
    `hit_seq`, plus the entity's `guid` and `action` ('inserted' or 'updated').
    """
    exports = Exports(spark, source)
    lines = ingest.parse_entity_lines(exports.table("export_lines"))
    with publish(spark, output_dir) as results:
        with cached(lines):
            results.write_table("quarantine", ingest.filter_invalid_lines(lines))
            stored = exports.dumps(*PLAN_DETAILS)
            incoming = ingest.as_entity_dumps(lines)
            delta = Delta.between(stored, incoming, exports.dictionary, exports.types)
        changes = delta.changes()
        plan, statements, *_ = results.write_tables(
            plan=delta.writes(),
            statements=script(changes),
            unsafe=filter_unquotable(changes),
            rejects=delta.rejects(),
        )
        results.write_script(statements, PLAN_ORDER)
    return plan


def _write_landing_files(
    source: Source, results: OutputVersion, *kinds: str
) -> DataFrame:
    lines = (
        Exports(results.spark, source)
        .table("export_lines")
        .filter(col("kind").isin(*kinds))
    )
    return stage_as_json(lines, results.path("landing"), folders_by="kind")
