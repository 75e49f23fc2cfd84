"""Data governance reports that highlight catalog issues for data stewards."""

from pyspark.sql import DataFrame, SparkSession

from tagferry.operators import governance
from tagferry.plans.exports import Exports
from tagferry.registry import job
from tagferry.runtime.scratch import materialize
from tagferry.runtime.session import run_in_parallel
from tagferry.sources.inputs import Source


@job
def governance_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Compute description, classification, endorsement and label coverage for each schema.

    Returns: one row per catalog, schema and level with `n_objects`, the four counts, and
    `described_share` and `classified_share`.
    """
    objects = Exports(spark, source).source_objects(
        "raw_description", "labels", "classifications"
    )
    return governance.compute_coverage(objects)


@job
def classification_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Report usage of each classification, to help clean up definitions before migrating.

    Returns: one row per defined or used `type_name`, with its object, column and catalog counts
    and a `status`: 'ok', 'unused', 'undefined' or 'no_display_name'.
    """
    exports = Exports(spark, source)
    return governance.compute_classification_usage(
        exports.source_objects("classifications"),
        exports.table("type_definitions"),
        exports.types,
    )


@job
def table_classification_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find tables that are missing classifications assigned to their columns.

    A tag-based search for sensitive tables would miss these.

    Returns: one row per table and missing `type_name`, with the number of columns that have the
    classification (`n_columns`) and the first of them (`first_column`).
    """
    exports = Exports(spark, source)
    tables = exports.source_tables("classifications")
    return governance.find_classification_gaps(
        tables, exports.table("type_definitions")
    )


@job
def top_classified_tables(
    spark: SparkSession, source: Source, per_catalog: int = 10
) -> DataFrame:
    """Rank each catalog's tables by classified column count, to prioritize review.

    Returns: up to `per_catalog` rows per catalog with the `table_rank` and counts of classified
    columns, distinct classifications and total columns.
    """
    tables = Exports(spark, source).source_tables("classifications")
    return governance.rank_classified_tables(tables, per_catalog)


@job
def dictionary_rename_impact(spark: SparkSession, source: Source) -> DataFrame:
    """List the objects that need retagging because the latest type export changed a display name.

    Their entities are unchanged, so an incremental migration would miss them.

    Returns: one row per source object and renamed `type_name`, with `old_display` and
    `new_display`.
    """
    exports = Exports(spark, source)
    objects = exports.source_objects("classifications")
    return governance.compute_rename_impact(objects, exports.table("type_definitions"))


@job
def classification_family_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up each catalog's classified object counts through the classification hierarchy.

    Supertypes are resolved transitively, so an email address also counts as personal data.

    Returns: one row per catalog and `family` with `n_objects`, the number classified directly with
    the family (`n_direct`), and the `min_distance` from any of the objects' classifications.
    """
    exports = Exports(spark, source)
    objects = exports.source_objects("classifications")
    profiles, ancestors = run_in_parallel(
        spark,
        lambda: materialize(
            governance.build_classification_profiles(objects), "profiles"
        ),
        lambda: governance.find_classification_ancestors(
            exports.table("type_definitions")
        ),
    )
    return governance.rollup_by_family(profiles, ancestors)
