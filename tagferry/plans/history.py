"""Jobs that track changes to the source catalog over time."""

from pyspark.sql import DataFrame, SparkSession

from tagferry.operators import history
from tagferry.plans.exports import Exports
from tagferry.registry import job
from tagferry.sources.inputs import Source
from tagferry.sources.outputs import publish


@job
def entity_version_history(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write each entity's metadata version history with validity intervals (SCD Type 2).

    A fetch starts a new version if its name, path, description, labels or classifications differ
    from the previous fetch.

    Writes: `history`.
    Returns: one row per guid and `version` with `valid_from`, `valid_to` (null for the current
    version), the version's first dump and `n_dumps`.
    """
    versions = history.build_version_history(Exports(spark, source).flat_dumps())
    with publish(spark, output_dir) as results:
        return results.write_table("history", versions)


@job
def column_classification_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Audit column classifications added or removed between fetches of a table.

    Removing a classification may also remove the column's protection.

    Returns: one row per fetch, column and `type_name`, whose `change` is 'added' or 'removed'.
    """
    return history.detect_classification_changes(
        Exports(spark, source).flat_dumps("classifications")
    )


@job
def asset_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve asset identity across renames and re-registrations by linking ids that shared a path.

    A rename preserves the id and a re-registration preserves the path, so transitively linked ids
    represent the same asset.

    Returns: one row per `id` with its `group_id`, the group's `n_ids` and `n_paths`, and the
    `latest_id` under which the asset was found.
    """
    return history.find_identity_groups(Exports(spark, source).routed_hits())
