"""Flatten nested fetch responses (dumps) into one row per entity.

A dump describes the first element of `entities`. A table entity lists references to its columns,
and the column entities are stored in the dump's `referredEntities` map. The flattened schema is:

    guid, fetched_at, dump_seq    entity and fetch identifiers
    own_type, own_level           the entity's type, and the level of that type if it has one
    name, qualified_name, database_name, raw_description, labels, classifications
    n_references                  number of column references
    columns                       structs of col_pos, is_missing, column_guid and column_name, plus
                                  the `DETAIL_COLUMNS` available in the dumps' read schema

A reference with no entry in the map produces a column with `is_missing` set and a null name. A
reference whose entry has a different type or guid is dropped.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    get,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from tagferry.functions.addresses import level_for_type
from tagferry.functions.collections import size_or_zero
from tagferry.model import DEFAULT_TYPES, FETCH_ORDER, SourceTypes
from tagferry.operators.grouping import latest_per_key
from tagferry.sources.schemas import DETAIL_FIELDS, DUMP_SCHEMA, get_available_details

# SQL expression for a dump's guid; null if the dump has no entity.
DUMP_GUID = "get(entities, 0).guid"

# Detail columns that also apply to entities above column level.
ENTITY_DETAILS = ("raw_description", "labels", "classifications")

# Above this many column references, a hash lookup is faster than a linear search per reference.
_WIDE_TABLE_THRESHOLD = 64


def get_latest_dumps(dumps: DataFrame) -> DataFrame:
    """Return the latest dump per guid by `fetched_at`, breaking ties by highest `dump_seq`."""
    return latest_per_key(
        with_guid(dumps).filter("guid IS NOT NULL"), ["guid"], FETCH_ORDER
    )


def with_guid(dumps: DataFrame) -> DataFrame:
    """Add each dump's `guid` as a column if it is not already present."""
    return (
        dumps
        if "guid" in dumps.columns
        else dumps.selectExpr(f"{DUMP_GUID} AS guid", "*")
    )


def flatten_dumps(
    dumps: DataFrame, types: SourceTypes = DEFAULT_TYPES, column_guids: bool = True
) -> DataFrame:
    """Flatten each dump into one entity row, with null fields if the dump has no entity.

    Column references are resolved within the table's row, which avoids a shuffle. Input columns
    other than the nested response pass through. Guids do not compress, so disabling `column_guids`
    makes the output much smaller.
    """
    columns = _resolve_columns(get_available_details(dumps), types, column_guids)
    fields = *_header_fields(types), *_content_fields(types), columns
    return with_guid(dumps).select("*", *fields).drop(*DUMP_SCHEMA.fieldNames())


def extract_dump_headers(
    dumps: DataFrame, types: SourceTypes = DEFAULT_TYPES
) -> DataFrame:
    """Like `flatten_dumps`, but extract only the identifying fields and `n_references`."""
    return (
        with_guid(dumps)
        .select("*", *_header_fields(types))
        .drop(*DUMP_SCHEMA.fieldNames())
    )


def deduplicate_fetches(flat_dumps: DataFrame) -> DataFrame:
    """Drop dumps with a null guid and deduplicate repeated deliveries of the same fetch."""
    return flat_dumps.filter("guid IS NOT NULL").dropDuplicates(
        ["dump_seq", "fetched_at", "guid"]
    )


# Building an expression takes many JVM calls, so the larger expressions are cached.
@cache
def _header_fields(types: SourceTypes) -> list[Column]:
    entity = get("entities", 0)
    return [
        entity["typeName"].alias("own_type"),
        level_for_type(entity["typeName"], types).alias("own_level"),
        entity["attributes"]["name"].alias("name"),
        entity["attributes"]["qualifiedName"].alias("qualified_name"),
        size_or_zero(_column_references()).alias("n_references"),
    ]


@cache
def _content_fields(types: SourceTypes) -> list[Column]:
    entity = get("entities", 0)
    return [
        entity["relationshipAttributes"]["db"]["displayText"].alias("database_name"),
        *(_extract_detail(entity, name, types) for name in ENTITY_DETAILS),
    ]


@cache
def _resolve_columns(
    details: tuple[str, ...], types: SourceTypes, column_guids: bool
) -> Column:
    def build_column_struct(entry: Column, position: Column) -> Column:
        guid_matches = entry["guid"] == get(_column_references(), position)["guid"]
        fields = struct(
            position.alias("col_pos"),
            entry.isNull().alias("is_missing"),
            *([entry["guid"].alias("column_guid")] if column_guids else []),
            entry["attributes"]["name"].alias("column_name"),
            *(_extract_detail(entry, name, types) for name in details),
        )
        is_column = guid_matches & (entry["typeName"] == types.column)
        return when(entry.isNull() | is_column, fields)

    columns = array_compact(transform(_referred_entries(), build_column_struct))
    return coalesce(columns, array()).alias("columns")


@cache
def _column_references() -> Column:
    return get("entities", 0)["relationshipAttributes"]["columns"]


@cache
def _referred_entries() -> Column:
    """Look up each column reference in `referredEntities`, preserving reference order.

    Spark map lookups are linear scans, so the total cost is quadratic for a wide table.
    `map_zip_with` uses a hash table and preserves the first map's order, but requires the
    references to be valid map keys (unique and non-null).
    """
    guids = _column_references()["guid"]
    linear_lookup = transform(
        guids, lambda guid: try_element_at("referredEntities", guid)
    )
    zipped = map_zip_with(
        map_from_arrays(guids, guids), "referredEntities", lambda guid, _, entry: entry
    )
    width = size(guids)
    are_valid_keys = size(array_except(guids, array(lit(None)))) == width
    hash_lookup = when(
        (width > _WIDE_TABLE_THRESHOLD) & are_valid_keys,
        F.slice(map_values(zipped), 1, width),
    )
    return coalesce(hash_lookup, linear_lookup)


def _extract_detail(entity: Column, name: str, types: SourceTypes) -> Column:
    value = entity
    for field in DETAIL_FIELDS[name]:
        value = value[field]
    if name == "classifications":
        value = transform(value, lambda entry: _parse_classification(entry, types))
    return value.alias(name)


def _parse_classification(entry: Column, types: SourceTypes) -> Column:
    return struct(
        entry["typeName"].alias("type_name"),
        entry["typeName"].eqNullSafe(types.endorsement).alias("is_endorsement"),
        entry["attributes"]["endorsement"].alias("endorsement"),
    )
