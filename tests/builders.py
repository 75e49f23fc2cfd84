"""Builders for small test input tables."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tagferry.model import DEFAULT_TYPES, LEVELS, NAME_COLUMNS
from tagferry.sources.schemas import TABLE_SCHEMAS

DATABASE, SCHEMA, TABLE = DEFAULT_TYPES.levels
COLUMN = DEFAULT_TYPES.column
ENDORSEMENT = DEFAULT_TYPES.endorsement
HOST = "mssql://dw1.example"
START = datetime(2024, 3, 30, 12)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to `data_dir`. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_file(data_dir / f"{name}.parquet", name, tables.pop(name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def write_file(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table])), path
    )


def timestamp_at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def make_type_export(*definitions: dict | None, export_id: int = 1) -> dict:
    return {
        "export_id": export_id,
        "exported_at": START,
        "classificationDefs": list(definitions),
    }


def make_definition(
    name: str | None, display_name: str | None, supertypes: list | None = None
) -> dict:
    return {
        "name": name,
        "options": {"displayName": display_name},
        "superTypes": supertypes,
    }


def classified(type_name: str | None) -> dict:
    return {"typeName": type_name}


def endorsed(value: str | None) -> dict:
    return {"typeName": ENDORSEMENT, "attributes": {"endorsement": value}}


def make_entity(
    guid: str | None,
    type_name: str | None,
    name: str | None,
    *,
    path: str | None = None,
    description: str | None = None,
    labels: list | None = None,
    classes: list | None = None,
    database: str | None = None,
    references: list | None = None,
    data_type: str | None = None,
    length: int | None = None,
) -> dict:
    return {
        "guid": guid,
        "typeName": type_name,
        "attributes": {
            "name": name,
            "qualifiedName": path,
            "userDescription": description,
            "data_type": data_type,
            "length": length,
        },
        "labels": labels,
        "classifications": classes,
        "relationshipAttributes": {
            "db": {"displayText": database},
            "columns": references
            and [{"guid": column_guid} for column_guid in references],
        },
    }


def column(name: str, **details) -> dict:
    return make_entity(f"column-{name}", COLUMN, name, **details)


def make_dump(
    seq: int, entity: dict | None, referred: dict | None = None, minute: float = 0
) -> dict:
    return {
        "dump_seq": seq,
        "fetched_at": timestamp_at(minute),
        "crawl_root": f"{HOST}/db",
        "entities": [entity] if entity else [],
        "referredEntities": referred,
    }


def make_table_dump(
    seq: int,
    guid: str,
    columns: list[dict] = (),
    minute: float = 0,
    name: str = "",
    **details,
) -> dict:
    """Build a dump for a valid table in schema `db.s`. The table name defaults to its GUID."""
    columns_by_guid = {entity["guid"]: entity for entity in columns}
    details = {
        "path": f"{HOST}/db/s/{name or guid}",
        "references": list(columns_by_guid),
        **details,
    }
    return make_dump(
        seq, make_entity(guid, TABLE, name or guid, **details), columns_by_guid, minute
    )


def make_hit(
    seq: int,
    guid: str | None,
    type_name: str | None = TABLE,
    path: str = "",
    minute: float = 0,
) -> dict:
    return {
        "hit_seq": seq,
        "id": guid,
        "entityType": type_name,
        "qualifiedName": f"{HOST}/db/s/{guid}" if path == "" else path,
        "found_at": timestamp_at(minute),
    }


def make_line(line_id: int, kind: str, body: str | None, minute: float = 0) -> dict:
    return {
        "line_id": line_id,
        "written_at": timestamp_at(minute),
        "kind": kind,
        "body": body,
    }


def make_request(
    run_id: int, root: str, mode: str | None = None, n_done: int | None = None
) -> dict:
    return {
        "run_id": run_id,
        "root": root,
        "supported_types": [DATABASE, SCHEMA, TABLE, "sql_view"],
        "run_mode": mode,
        "statements_done": n_done,
    }


def make_address(*names: str, **columns) -> dict:
    """Build a target table row, inferring its level from the number of name parts."""
    return {
        "level": LEVELS[len(names) - 1],
        **dict(zip(NAME_COLUMNS, names, strict=False)),
        **columns,
    }
