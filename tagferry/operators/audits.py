"""Pre-migration audits: address collisions, orphaned objects, metadata loss and plan size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lit,
    sha2,
    struct,
    when,
)

from tagferry.functions.addresses import case_folded_names
from tagferry.functions.classifications import filter_endorsements
from tagferry.functions.collections import count_where
from tagferry.functions.datatypes import target_type
from tagferry.functions.text import strip_html
from tagferry.model import (
    ADDRESS_COLUMNS,
    COLUMN_ENDORSEMENT,
    FETCH_ORDER,
    TABLE_NAME_COLUMNS,
)
from tagferry.operators.grouping import aggregate_by, rollup_by
from tagferry.operators.joins import lookup_join

_COUNT_COLUMN_BY_KIND = {
    "labels": "n_labels",
    "endorsement": "n_endorsements",
    "classifications": "n_classifications",
    "comment": "n_comments",
}


def find_address_collisions(containers: DataFrame) -> DataFrame:
    """Return the lowercased addresses that more than one entity maps to."""
    # Hash the descriptions, since they can be long and are only needed for a distinct count.
    normalized = containers.select(
        "level",
        *case_folded_names(TABLE_NAME_COLUMNS),
        struct(*TABLE_NAME_COLUMNS).alias("spelling"),
        sha2(strip_html("raw_description"), 256).alias("description"),
        struct(*FETCH_ORDER, "guid").alias("fetch"),
    )
    address_stats = aggregate_by(
        normalized,
        ["level", *TABLE_NAME_COLUMNS],
        count("*").alias("n_guids"),
        count_distinct("spelling").alias("n_spellings"),
        count_distinct("description").alias("n_descriptions"),
        F.max("fetch")["guid"].alias("latest_guid"),
    )
    return address_stats.filter("n_guids > 1")


def find_hierarchy_orphans(containers: DataFrame) -> DataFrame:
    """Return the schemas and tables whose parent names match no exported catalog or schema."""
    children = containers.filter("level != 'catalog'").select(
        "guid", "level", *TABLE_NAME_COLUMNS
    )
    for level, join_keys in (
        ("catalog", TABLE_NAME_COLUMNS[:1]),
        ("schema", TABLE_NAME_COLUMNS[:2]),
    ):
        parents = containers.filter(col("level") == level).select(*join_keys).distinct()
        children = lookup_join(
            children, parents.withColumn(f"has_{level}", lit(True)), join_keys
        )
    return children.selectExpr(
        "guid",
        "level",
        *TABLE_NAME_COLUMNS,
        "has_catalog IS NULL AS missing_catalog",
        "has_schema IS NULL AND level = 'table' AS missing_schema",
    ).filter("missing_catalog OR missing_schema")


def count_lost_metadata(objects: DataFrame) -> DataFrame:
    """Count, per schema, the metadata the migration drops or alters without reporting a reject."""
    is_column = col("level") == "column"
    forced_certified_count = count_where(
        filter_endorsements("classifications")["endorsement"],
        lambda value: ~value.eqNullSafe(COLUMN_ENDORSEMENT),
    )
    type_changed = target_type("data_type") != col("data_type")
    loss_metrics = {
        "n_column_labels": when(is_column, count_where("labels", isnotnull)),
        "n_forced_certified": when(is_column, forced_certified_count),
        # Each table adds its reference count, and each reference resolved to a column subtracts one.
        "n_skipped_references": when(is_column, -1).otherwise(col("n_references")),
        "n_emptied_descriptions": expr(
            "int(raw_description != '' AND description = '')"
        ),
        "n_dropped_lengths": (type_changed & (col("length") > 0)).cast("int"),
    }
    return (
        objects.filter("level IN ('table', 'column')")
        .withColumns(loss_metrics)
        .groupBy("catalog_name", "schema_name")
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in loss_metrics))
    )


def compute_plan_sizes(changes: DataFrame) -> DataFrame:
    """Count statements by kind and distinct target addresses per schema, per catalog and in total."""
    counts = {
        name: count_if(col("kind") == kind)
        for kind, name in _COUNT_COLUMN_BY_KIND.items()
    }
    counts |= {"n_statements": count("*"), "n_addresses": lit(1)}
    address_stats = changes.groupBy(*ADDRESS_COLUMNS).agg(
        *(counts[name].alias(name) for name in counts)
    )
    sums = (expr(f"coalesce(sum({name}), 0) AS {name}") for name in counts)
    grain = """
        CASE
            WHEN catalog_name IS NULL THEN 'total'
            WHEN schema_name IS NULL THEN 'catalog'
            ELSE 'schema'
        END AS grain
    """
    return rollup_by(address_stats, ["catalog_name", "schema_name"], *sums).selectExpr(
        grain, "*"
    )
