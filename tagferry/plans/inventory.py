"""Jobs that expose each intermediate step from search hits to assets as a table for inspection."""

from pyspark.sql import DataFrame, SparkSession

from tagferry.operators import hits, inventory
from tagferry.operators.dictionary import get_latest_definitions
from tagferry.operators.entities import extract_dump_headers
from tagferry.operators.hits import AllowedTypes
from tagferry.operators.rejects import find_rejects
from tagferry.plans.exports import PLAN_DETAILS, TAG_DETAILS, Exports
from tagferry.plans.migration import resolve_allowed_types
from tagferry.registry import job
from tagferry.sources.inputs import Source
from tagferry.sources.outputs import publish


@job
def classification_dictionary(spark: SparkSession, source: Source) -> DataFrame:
    """Map each classification to its display name in the target.

    The latest definition of each name is used. Names missing from later exports remain valid.

    Returns: one row per `name` with its `display_name`, the export and position of its latest
    definition, and its definition count.
    """
    definitions = get_latest_definitions(
        Exports(spark, source).table("type_definitions")
    )
    return definitions.select(
        "name", "display_name", "export_id", "def_pos", "n_definitions"
    )


@job
def route_hits(
    spark: SparkSession, source: Source, allowed_types: AllowedTypes = None
) -> DataFrame:
    """Report how a migration routes each search hit.

    Returns: one row per hit. Its `outcome` is 'routed' to a `level`, 'unsupported' if its type is
    allowed but has no handler, or 'dropped'.
    """
    exports = Exports(
        spark, source, allowed_types=resolve_allowed_types(allowed_types, source)
    )
    outcomes = exports.hit_outcomes()
    return outcomes.selectExpr(
        "hit_seq", "entityType AS entity_type", "outcome", "level"
    )


@job
def parse_qualified_names(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the target catalog and schema from the path of each table hit.

    They are the third-to-last and second-to-last segments, so a trailing slash shifts both.

    Returns: one row per table hit with the names and a `status`: 'ok' or 'bad_qualified_name'.
    """
    return hits.parse_table_paths(
        Exports.of_level(spark, source, "table").routed_hits()
    )


@job
def resolve_hit_entities(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Join routed hits to their dumps to reconcile search results with fetched entities.

    Writes: `resolved_hits`, and the hits that need refetching as `rejects`.
    Returns: one row per routed hit with a `status` ('ok', 'other_type' or 'missing'), the matched
    dump, the dump count for its id, and whether the entity's path differs from the hit's.
    """
    exports = Exports(spark, source)
    report = hits.build_match_report(
        exports.routed_hits(), extract_dump_headers(exports.dumps(), exports.types)
    )
    with publish(spark, output_dir) as results:
        resolved_hits = results.write_table("resolved_hits", report)
        unmatched_hits = resolved_hits.filter("status = 'missing'")
        rejects = unmatched_hits.selectExpr(
            "hit_seq", "id", "'missing_entity' AS reason"
        )
        results.write_table("rejects", rejects)
    return resolved_hits.drop("id")


@job
def asset_inventory(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write a flat table of all catalogs, schemas, tables and columns resolved from search hits.

    Writes: `assets`, with their label and classification arrays.
    Returns: one row per hit and object with its address, cleaned `description`, column type and the
    sizes of those arrays.
    """
    assets = Exports(spark, source).assets(
        *PLAN_DETAILS, "data_type", "length", column_guids=True
    )
    with publish(spark, output_dir) as results:
        return inventory.with_array_counts(
            results.write_table("assets", inventory.build_asset_table(assets))
        )


@job
def asset_classifications(spark: SparkSession, source: Source) -> DataFrame:
    """List every asset's endorsements and ordinary classifications.

    Returns: one row per asset and array element with its `type_name`, and either its
    `endorsement` tag or its `display_name`.
    """
    assets, dictionary = Exports(spark, source).assets_and_dictionary(*TAG_DETAILS)
    return inventory.explode_classifications(assets, dictionary)


@job
def classification_summaries(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the value of each asset's classifications tag, or report that the tag is skipped.

    The value lists the display names in order. If any is unknown, the tag is skipped so that a
    partial list never overwrites a complete one.

    Returns: one row per asset eligible for the tag, with `n_ordinary`, `has_unknown` and `summary`.
    """
    assets, dictionary = Exports(spark, source).assets_and_dictionary(*TAG_DETAILS)
    return inventory.summarize_classifications(assets, dictionary)


@job
def input_rejects(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid export records that cause the migration to skip an asset or a tag.

    Writes: `rejects`.
    Returns: one row per validation error with its hit, location and `reason`: 'missing_entity',
    'null_name', 'bad_qualified_name', 'missing_column', 'null_label', 'null_endorsement' or
    'unknown_classification' (with the classification name in `detail`).
    """
    exports = Exports(spark, source)
    rejects = find_rejects(exports.resolved_hits(*TAG_DETAILS), exports.dictionary)
    with publish(spark, output_dir) as results:
        return results.write_table("rejects", rejects)
