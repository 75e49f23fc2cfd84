"""Explicit schemas for the input tables.

Schemas are never inferred: inference would require an extra scan of the export and turn every guid
in a `referredEntities` map into a separate struct field.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tagferry.model import ADDRESS_COLUMNS

TEXT = StringType()
NUMBER = LongType()
TIME = TimestampNTZType()


def build_struct(*bases: StructType, **fields: DataType) -> StructType:
    """Build a struct from the base schemas and `fields`, which override fields of the same name."""
    base_fields = {field.name: field.dataType for base in bases for field in base}
    return StructType([StructField(*field) for field in (base_fields | fields).items()])


ENTITY_SCHEMA = build_struct(
    guid=TEXT,
    typeName=TEXT,
    attributes=build_struct(
        name=TEXT,
        qualifiedName=TEXT,
        userDescription=TEXT,
        data_type=TEXT,
        length=NUMBER,
    ),
    labels=ArrayType(TEXT),
    classifications=ArrayType(
        build_struct(typeName=TEXT, attributes=build_struct(endorsement=TEXT))
    ),
    relationshipAttributes=build_struct(
        db=build_struct(displayText=TEXT), columns=ArrayType(build_struct(guid=TEXT))
    ),
)
CLASSIFICATION_DEFINITION_SCHEMA = build_struct(
    name=TEXT,
    description=TEXT,
    options=build_struct(displayName=TEXT),
    superTypes=ArrayType(TEXT),
)

# Schemas of the source catalog's search and fetch responses.
HIT = build_struct(id=TEXT, qualifiedName=TEXT, entityType=TEXT)
DUMP_SCHEMA = build_struct(
    entities=ArrayType(ENTITY_SCHEMA), referredEntities=MapType(TEXT, ENTITY_SCHEMA)
)

_ADDRESS_SCHEMA = build_struct(**dict.fromkeys(ADDRESS_COLUMNS, TEXT))
_CRAWL_SCHEMA = build_struct(
    DUMP_SCHEMA, dump_seq=NUMBER, fetched_at=TIME, crawl_root=TEXT
)

TABLE_SCHEMAS = {
    "type_definitions": build_struct(
        export_id=NUMBER,
        exported_at=TIME,
        classificationDefs=ArrayType(CLASSIFICATION_DEFINITION_SCHEMA),
    ),
    "search_hits": build_struct(HIT, hit_seq=NUMBER, found_at=TIME),
    "entity_dumps": _CRAWL_SCHEMA,
    "recrawl_dumps": _CRAWL_SCHEMA,
    "export_lines": build_struct(line_id=NUMBER, written_at=TIME, kind=TEXT, body=TEXT),
    "run_requests": build_struct(
        run_id=NUMBER,
        root=TEXT,
        supported_types=ArrayType(TEXT),
        supported_text=TEXT,
        run_mode=TEXT,
        statements_done=NUMBER,
    ),
    "target_objects": build_struct(_ADDRESS_SCHEMA, data_type=TEXT),
    "target_tags": build_struct(_ADDRESS_SCHEMA, tag_key=TEXT, tag_value=TEXT),
    "target_comments": build_struct(_ADDRESS_SCHEMA, comment=TEXT),
    "target_tag_log": build_struct(
        _ADDRESS_SCHEMA, tag_key=TEXT, write_id=NUMBER, set_at=TIME, set_by=TEXT
    ),
}

# Tables of raw source catalog responses, which may contain arbitrary extra keys.
DOCUMENT_TABLES = ("type_definitions", "search_hits", "entity_dumps", "recrawl_dumps")

# The subset of `entity_dumps` that identifies what was fetched, for streams that only need headers.
DUMP_HEADER_SCHEMA = build_struct(
    dump_seq=NUMBER,
    fetched_at=TIME,
    crawl_root=TEXT,
    entities=ArrayType(
        build_struct(
            guid=TEXT,
            typeName=TEXT,
            attributes=build_struct(name=TEXT, qualifiedName=TEXT),
            relationshipAttributes=build_struct(
                columns=ArrayType(build_struct(guid=TEXT))
            ),
        )
    ),
)

# Maps each of the `DETAIL_COLUMNS` to its field path within an entity.
DETAIL_FIELDS = {
    "raw_description": ("attributes", "userDescription"),
    "labels": ("labels",),
    "classifications": ("classifications",),
    "data_type": ("attributes", "data_type"),
    "length": ("attributes", "length"),
}


def prune_dump_schema(detail_columns: Collection[str]) -> StructType:
    """Return the `entity_dumps` schema with only the given detail columns in referred entities.

    Referred entities make up most of an export's size, and Spark cannot prune fields in map values.
    """
    required_fields = {
        "guid",
        "typeName",
        "name",
        *(DETAIL_FIELDS[column][-1] for column in detail_columns),
    }
    attributes_schema = _select_fields(
        ENTITY_SCHEMA["attributes"].dataType, required_fields
    )
    referred_schema = build_struct(
        _select_fields(ENTITY_SCHEMA, required_fields), attributes=attributes_schema
    )
    return build_struct(
        TABLE_SCHEMAS["entity_dumps"], referredEntities=MapType(TEXT, referred_schema)
    )


def get_available_details(dumps: DataFrame) -> tuple[str, ...]:
    """Return the detail columns available in the schema of the dumps' referred entities."""
    referred_schema = dumps.schema["referredEntities"].dataType.valueType
    available_fields = {
        *referred_schema.fieldNames(),
        *referred_schema["attributes"].dataType.fieldNames(),
    }
    return tuple(
        column for column, path in DETAIL_FIELDS.items() if path[-1] in available_fields
    )


def _select_fields(schema: StructType, names: Collection[str]) -> StructType:
    return StructType([field for field in schema if field.name in names])
