"""Jobs that validate a migration and estimate its size before it runs."""

from pyspark.sql import DataFrame, SparkSession

from tagferry.model import DETAIL_COLUMNS
from tagferry.operators import audits, estimates
from tagferry.operators.statements import audit_text
from tagferry.plans.exports import Exports
from tagferry.registry import job
from tagferry.sources.inputs import Source


@job
def address_collisions(spark: SparkSession, source: Source) -> DataFrame:
    """Find distinct entities that map to the same target address and would overwrite each other.

    Collisions come from mirrored hosts, since an address omits the host name, and from names that
    differ only in case.

    Returns: one row per colliding address, lowercased, with counts of its guids, spellings and
    descriptions, and the most recently fetched guid as `latest_guid`.
    """
    return audits.find_address_collisions(Exports(spark, source).source_containers())


@job
def hierarchy_orphans(spark: SparkSession, source: Source) -> DataFrame:
    """Find schemas and tables whose parents are missing from the export.

    Each level reads its parent names from a different field, so the names can be inconsistent.

    Returns: one row per orphan with its address, `missing_catalog` and `missing_schema`.
    """
    return audits.find_hierarchy_orphans(Exports(spark, source).source_containers())


@job
def unsafe_text_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find writes whose names or text could break the plain script or allow SQL injection.

    If any are found, run the safe script instead.

    Returns: one row per unsafe write with its order and the flags `bad_name`, `has_quote`,
    `has_backslash`, `has_variable` and `has_line_break`.
    """
    return audit_text(Exports(spark, source).writes())


@job
def lost_metadata_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count, per schema, the metadata that a migration drops or alters without recording a reject.

    Returns: one row per schema that has tables, with counts of column labels, column endorsements
    converted to 'Certified', references that resolve to no column, markup-only descriptions, and
    dropped `varchar` lengths.
    """
    return audits.count_lost_metadata(
        Exports(spark, source).source_objects(*DETAIL_COLUMNS)
    )


@job
def plan_size_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Count the plan's statements to estimate its runtime on the target and where to split it.

    Returns: one row per schema, one per catalog and a grand total, identified by `grain`, with the
    statement count for each kind, their sum and the number of addresses written.
    """
    return audits.compute_plan_sizes(Exports(spark, source).changes())


@job
def approx_catalog_cardinalities(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct column names and descriptions that stewards must review.

    Returns: one row per catalog, plus an overall row with a null name, with the exact `n_columns`
    and the estimates `approx_names` and `approx_descriptions`.
    """
    return estimates.estimate_catalog_cardinalities(
        Exports(spark, source).source_objects("raw_description")
    )


@job
def approx_table_width_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quantiles of the column count per table, for sizing migration batches.

    Returns: one row per catalog, plus an overall row with a null name, with the estimates `p50`,
    `p90` and `p99` and the exact `n_tables` and `max_width`.
    """
    return estimates.estimate_width_quantiles(Exports(spark, source).source_tables())


@job
def approx_frequent_labels(
    spark: SparkSession, source: Source, min_share: float = 0.01
) -> DataFrame:
    """Find the most frequent labels as candidates for a governed tag vocabulary.

    Returns: every `label` with at least `min_share` of all occurrences, with its `approx_uses` and
    the exact `total_uses`. Labels below half of `min_share` are never included.
    """
    return estimates.find_frequent_labels(
        Exports(spark, source).source_containers(), min_share
    )
