"""Column expressions for the hierarchy levels and addresses of target objects."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, get, lit, struct, try_element_at

from tagferry.functions.collections import constant_map
from tagferry.functions.text import ascii_lower
from tagferry.model import LEVELS, NAME_COLUMNS, SourceTypes


def level_for_type(type_name: Column | str, source_types: SourceTypes) -> Column:
    """Return the target level for a source type, or null if the type is unsupported."""
    return try_element_at(constant_map(source_types.levels, "string"), type_name)


def level_at_depth(depth: Column) -> Column:
    """Return the level at the given hierarchy depth, where catalogs are at depth 0."""
    return get(lit(list(LEVELS)), depth)


def cut_to(level: str) -> Column:
    """Truncate the row's address to `level`, returning that ancestor's address as a struct."""
    depth = LEVELS.index(level) + 1
    null_columns = (
        lit(None).cast("string").alias(name) for name in NAME_COLUMNS[depth:]
    )
    return struct(lit(level).alias("level"), *NAME_COLUMNS[:depth], *null_columns)


def ancestor_addresses(levels: Sequence[str] = LEVELS) -> Column:
    """Return an array of the row's address truncated to each of the given levels."""
    return array(*map(cut_to, levels))


def case_folded_names(name_columns: Sequence[str] = NAME_COLUMNS) -> list[Column]:
    """Lowercase ASCII letters in the name columns to match a case-insensitive target."""
    return [ascii_lower(name).alias(name) for name in name_columns]
