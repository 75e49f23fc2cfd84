"""Reading results, and comparing them with DuckDB's."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tagferry.sources.outputs import OutputVersion
from tagferry.sources.schemas import TABLE_SCHEMAS
from tagferry.specs import build_spec_sql


def run_spec(name: str, folder: str) -> pa.Table:
    """The result of a job's or view's SQL on the tables in a folder."""
    with duckdb.connect() as database:
        for table in TABLE_SCHEMAS:
            path = Path(folder, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            database.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(database.sql(build_spec_sql(name)))


def assert_matches_spec(result: DataFrame, name: str, folder: str) -> int:
    """Require the same columns, types and rows, in any order of rows. Returns their number."""
    actual = result.toArrow()
    expected = run_spec(name, folder)
    assert _column_types(actual) == _column_types(expected)
    actual_rows = _count_rows(actual)
    expected_rows = _count_rows(expected)
    surplus = actual_rows - expected_rows
    lacking = expected_rows - actual_rows
    assert not surplus and not lacking, (
        f"{len(surplus)} surplus rows, such as {sorted(surplus, key=str)[:3]}; "
        f"{len(lacking)} lacking rows, such as {sorted(lacking, key=str)[:3]}"
    )
    return actual.num_rows


def collect_sorted_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """A small result as tuples, sorted by the chosen columns with nulls first."""
    columns = columns or result.columns
    return [tuple(row) for row in result.select(*columns).orderBy(*columns).collect()]


def read_script(results: OutputVersion) -> str:
    """The text of a written script: its part files in the order of their names."""
    parts = sorted(Path(results.path("script").removeprefix("file://")).glob("part-*"))
    return "".join(part.read_bytes().decode() for part in parts)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _count_rows(table: pa.Table) -> Counter:
    return Counter(zip(*(column.to_pylist() for column in table.columns), strict=True))
