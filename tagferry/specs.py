"""Reference implementations of the jobs in DuckDB SQL, over the same input tables.

The queries are in the `sql` directories next to the jobs, one file per job or shared view. They
favor clarity over speed and share no code with the jobs, so tests can cross-check the results.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/**/*.sql")}
_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_TABLE_OVERRIDE_PATTERN = re.compile(r"^-- read (\w+) as (\w+)$", re.MULTILINE)


def has_spec(name: str) -> bool:
    """Return whether a job has a SQL spec. Approximate and model-based jobs cannot have one."""
    return name in _SQL_FILES


def build_spec_sql(name: str) -> str:
    """Build a self-contained query for the named spec, with its dependencies as CTEs.

    A `-- read VIEW as TABLE` directive in the spec's file overrides an input table with a view.
    """
    table_overrides = {
        table: view for view, table in _TABLE_OVERRIDE_PATTERN.findall(_read_sql(name))
    }
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        if relation in ctes or not (
            relation in table_overrides or relation in _SQL_FILES
        ):
            return
        query = (
            f"SELECT * FROM {table_overrides[relation]}"
            if relation in table_overrides
            else _read_sql(relation)
        )
        for dependency in _RELATION_PATTERN.findall(query):
            add_cte(dependency)
        ctes[relation] = query

    add_cte(name)
    definitions = ",\n".join(
        f"{relation} AS (\n{query}\n)" for relation, query in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8").strip()
