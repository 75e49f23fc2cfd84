"""Column expressions for parsing source paths such as `mssql://host/database/schema/table`."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, split, try_element_at


def split_path(path: Column | str) -> Column:
    """Split a path on slashes, keeping empty segments."""
    return split(path, "/", -1)


def catalog_segment(table_path: Column | str) -> Column:
    """Return the catalog name (third-to-last segment), or null if the path is too short."""
    return try_element_at(split_path(table_path), lit(-3))


def schema_segment(table_path: Column | str) -> Column:
    """Return the schema name (second-to-last segment), or null if the path is too short."""
    return try_element_at(split_path(table_path), lit(-2))


def leading_segments(path: Column | str, n_segments: Column | str) -> Column:
    """Truncate a path to its first `n_segments` segments."""
    return call_function("substring_index", path, lit("/"), n_segments)


def is_under(path: Column, root: str) -> Column:
    """Check whether the path is `root` or a descendant of it. `/stg_old` is not under `/stg`."""
    return (path == root) | path.startswith(f"{root}/")
