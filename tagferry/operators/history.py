"""Track entity changes between fetches and resolve asset identity across renames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    coalesce,
    count,
    explode,
    expr,
    map_from_entries,
    map_values,
    map_zip_with,
    min_by,
    struct,
    transform,
    when,
)

from tagferry.functions.classifications import distinct_types
from tagferry.functions.collections import deduplicate_by_field
from tagferry.model import FETCH_ORDER
from tagferry.operators.entities import deduplicate_fetches
from tagferry.operators.graphs import connected_components
from tagferry.operators.grouping import aggregate_by
from tagferry.operators.joins import lookup_join
from tagferry.operators.lists import explode_non_null
from tagferry.operators.windows import prepare_ordered_groups
from tagferry.runtime.scratch import materialize

# Hash the fields that define a version to avoid shuffling long descriptions.
_CONTENT_HASH = """
    unhex(sha2(to_json(struct(
        name,
        qualified_name,
        raw_description,
        coalesce(labels, array()) AS labels,
        coalesce(classifications, array()) AS classifications
    )), 256)) AS content
"""


def build_version_history(flat_dumps: DataFrame) -> DataFrame:
    """Build SCD Type 2 history with one row per guid and run of fetches with unchanged content."""
    hashed = flat_dumps.selectExpr(
        "guid", *FETCH_ORDER, "name", "qualified_name", _CONTENT_HASH
    )
    fetches, window = prepare_ordered_groups(
        deduplicate_fetches(hashed), ["guid"], FETCH_ORDER
    )
    lagged = window.with_previous(fetches, "content", "previous")
    flagged = lagged.selectExpr("*", "int(NOT content <=> previous) AS opens")
    versioned = window.with_running_total(flagged, "opens", "version")

    value_columns = [
        name for name in fetches.columns if name not in ("guid", "content")
    ]
    versions = (
        versioned.groupBy("guid", "version")
        .agg(
            min_by(struct(*value_columns), struct(*FETCH_ORDER)).alias("opening"),
            count("*").alias("n_dumps"),
        )
        .select("guid", "version", "n_dumps", "opening.*")
    )
    return window.with_next(versions, "fetched_at", "valid_to").selectExpr(
        "guid",
        "int(version) AS version",
        "dump_seq",
        "fetched_at AS valid_from",
        "valid_to",
        "name",
        "qualified_name",
        "n_dumps",
    )


def detect_classification_changes(flat_dumps: DataFrame) -> DataFrame:
    """Find column classifications added or removed between consecutive fetches of a table."""

    def build_state_entry(column: Column) -> Column:
        types = distinct_types(column["classifications"]).alias("types")
        state = struct(column["column_name"].alias("column_name"), types)
        return when(
            ~column["is_missing"], struct(column["column_guid"].alias("key"), state)
        )

    def diff_states(guid: Column, current: Column, previous: Column) -> Column:
        fields = struct(
            guid.alias("column_guid"),
            current["column_name"].alias("column_name"),
            array_except(current["types"], previous["types"]).alias("added"),
            array_except(previous["types"], current["types"]).alias("removed"),
        )
        # The comparison is null for a column that is present in only one of the two fetches.
        return when(current["types"] != previous["types"], fields)

    states = array_compact(transform("columns", build_state_entry)).alias("states")
    tables = flat_dumps.filter("own_level = 'table'").select(
        "guid", *FETCH_ORDER, states
    )
    fetches, window = prepare_ordered_groups(
        deduplicate_fetches(tables), ["guid"], FETCH_ORDER
    )
    changed = window.with_previous(fetches, "states", "earlier").filter(
        "states != earlier"
    )

    current, previous = (
        map_from_entries(deduplicate_by_field(name, "key"))
        for name in ("states", "earlier")
    )
    differences = map_values(map_zip_with(current, previous, diff_states))
    id_columns = ["guid", "dump_seq", "changed_at", "column_guid", "column_name"]
    return (
        explode_non_null(changed, differences, "difference")
        .selectExpr("guid", "dump_seq", "fetched_at AS changed_at", "difference.*")
        .unpivot(id_columns, ["added", "removed"], "change", "types")
        .select(*id_columns, explode("types").alias("type_name"), "change")
    )


def find_identity_groups(routed_hits: DataFrame) -> DataFrame:
    """Group ids into connected components, linking ids that were found at the same path."""
    hits = routed_hits.filter("id IS NOT NULL").selectExpr(
        "id", "qualifiedName AS path", "struct(found_at, hit_seq, id) AS sighting"
    )
    # Link each id to its path's minimum id (the hub) to avoid generating all pairwise edges.
    id_paths = hits.groupBy("id", "path").agg(F.max("sighting").alias("sighting"))
    hubs = aggregate_by(
        hits.filter("path IS NOT NULL"), ["path"], F.min("id").alias("hub")
    )
    edges = materialize(lookup_join(id_paths, hubs, ["path"]).drop("path"), "links")
    components = connected_components(edges.selectExpr("id AS source", "hub AS target"))

    # Each path belongs to exactly one group and is counted once, on its hub id.
    ids = (
        edges.groupBy("id")
        .agg(expr("count_if(id = hub) AS n_paths"), F.max("sighting").alias("sighting"))
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("component", coalesce("component", "id"))
    )
    groups = ids.groupBy("component").agg(
        F.min("id").alias("group_id"),
        count("*").alias("n_ids"),
        F.sum("n_paths").alias("n_paths"),
        F.max("sighting")["id"].alias("latest_id"),
    )
    return lookup_join(ids.select("id", "component"), groups, ["component"]).drop(
        "component"
    )
