"""Helpers for reconciling a target in DuckDB by running each stage's SQL on real tables in order."""

import duckdb

TARGET_TABLES = ("target_objects", "target_tags", "target_comments", "target_tag_log")
TABLE_KEY_COLUMNS = "catalog_name, schema_name, table_name"
ADDRESS_COLUMNS = f"level, {TABLE_KEY_COLUMNS}, column_name"
SIMPLE_TYPE_PATTERN = r"[A-Za-z][A-Za-z0-9_]*(\([0-9]+(,[0-9]+)?\))?"


def build_join_condition(target_keys: str, source_keys: str | None = None) -> str:
    """Build a null-safe equality condition on the join keys of table aliases `t` and `s`."""
    key_pairs = zip(
        target_keys.split(", "), (source_keys or target_keys).split(", "), strict=True
    )
    return " AND ".join(
        f"t.{target_key} IS NOT DISTINCT FROM s.{source_key}"
        for target_key, source_key in key_pairs
    )
