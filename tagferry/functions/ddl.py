"""Column expressions that build DDL statements from a row's address columns.

Two styles are supported. `safe` quotes every identifier and escapes every literal. `compat` is the
format used for comparison with existing scripts: it interpolates metadata verbatim, so it must not
be run on untrusted input.
"""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    concat,
    concat_ws,
    lit,
    transform,
    try_element_at,
    when,
)

from tagferry.functions.collections import constant_map
from tagferry.functions.datatypes import target_type
from tagferry.functions.quoting import enclose, escape_quotes, quote_literal, quote_name
from tagferry.model import TABLE_NAME_COLUMNS

SAFE = "safe"
COMPAT = "compat"
STYLES = (SAFE, COMPAT)

# Statement templates for the target's SQL dialect.
SET_TAGS = "ALTER {} SET TAGS ({}){}"
UNSET_TAGS = "ALTER {} UNSET TAGS ({});"
COMMENT_ON_OBJECT = "COMMENT ON {} IS {};"
COMMENT_ON_COLUMN = "ALTER {} COMMENT {};"
CREATE_TABLE = "CREATE TABLE IF NOT EXISTS {} ({});"
CREATE_NAMESPACE = "CREATE {} IF NOT EXISTS {};"
ADD_COLUMNS = "ALTER TABLE {} ADD COLUMNS ({});"
RENAME_TABLE = "ALTER TABLE {} RENAME TO {};"
RENAME_COLUMN = "ALTER TABLE {} RENAME COLUMN {} TO {};"
COLUMN_CLAUSE = "ALTER COLUMN {}"
KEYWORDS = {
    "catalog": "CATALOG",
    "schema": "SCHEMA",
    "table": "TABLE",
    "column": "TABLE",
}

NameFormatter = Callable[[Column], Column]


def validate_style(style: str) -> None:
    """Raise ValueError for an unknown style, so a typo cannot disable quoting."""
    if style not in STYLES:
        raise ValueError(f"Unknown style {style!r}; choose from {', '.join(STYLES)}.")


def change_statement(style: str) -> Column:
    """Build the statement that applies one row of a change plan."""
    validate_style(style)
    return _safe_change_statement() if style == SAFE else _compat_change_statement()


def tag_entry(key: Column | str, value: Column | str) -> Column:
    """Format a safely quoted tag as `'key' = 'value'`, or just `'key'` if the value is null."""
    return concat_ws(" = ", quote_literal(key), quote_literal(value))


def set_tags(entries: Column | str) -> Column:
    """Build a safe-style SET TAGS statement from an array of `tag_entry` strings."""
    return _format_template(
        SET_TAGS, _safe_object_clause(), array_join(entries, ","), lit(";")
    )


def unset_tags(keys: Column | str) -> Column:
    """Build a safe-style UNSET TAGS statement from an array of tag keys."""
    return _format_template(
        UNSET_TAGS,
        _safe_object_clause(),
        array_join(transform(keys, quote_literal), ","),
    )


def set_comment(comment: Column | str) -> Column:
    """Build a safe-style statement that sets a comment."""
    return _comment_statement(_safe_object_clause(), quote_literal(comment))


def create_table(columns: Column | str, style: str) -> Column:
    """Build a CREATE TABLE statement. Only the safe style uses a fully qualified table name."""
    validate_style(style)
    format_name = quote_name if style == SAFE else _verbatim
    table_name = _qualified_name(format_name) if style == SAFE else col("table_name")
    return _format_template(
        CREATE_TABLE, table_name, _column_list(columns, format_name)
    )


def create_namespace() -> Column:
    """Build a safe-style CREATE CATALOG or CREATE SCHEMA statement."""
    return _format_template(
        CREATE_NAMESPACE, _object_keyword(), _qualified_name(quote_name)
    )


def add_columns(columns: Column | str) -> Column:
    """Build a safe-style ADD COLUMNS statement."""
    return _format_template(
        ADD_COLUMNS, _qualified_name(quote_name), _column_list(columns, quote_name)
    )


def rename_table(old_name_columns: Sequence[str]) -> Column:
    """Build a safe-style statement renaming the table in `old_name_columns` to the row's address."""
    old_name = concat_ws(".", *map(quote_name, old_name_columns))
    return _format_template(RENAME_TABLE, old_name, _qualified_name(quote_name))


def rename_column(old_name: Column | str) -> Column:
    """Build a safe-style statement renaming column `old_name` to the row's `column_name`."""
    table_name = _qualified_name(quote_name)
    return _format_template(
        RENAME_COLUMN, table_name, quote_name(old_name), quote_name("column_name")
    )


@cache
def _safe_change_statement() -> Column:
    entries = transform(array_compact("tag_keys"), lambda key: tag_entry(key, "value"))
    return when(col("kind") == "comment", set_comment("value")).otherwise(
        set_tags(entries)
    )


@cache
def _compat_change_statement() -> Column:
    """Build a compat-style statement, reproducing its inconsistent quotes, spaces and semicolons."""
    level, kind = col("level"), col("kind")
    padding = when(kind == "classifications", " ").otherwise("")
    target = _object_clause(_qualified_name(_verbatim), concat(padding, "column_name"))

    comment_literal = when(level.isin("schema", "table"), enclose("value", '"'))
    comment_sql = _comment_statement(
        target, comment_literal.otherwise(enclose("value", "'"))
    )

    keys = enclose(array_join("tag_keys", "','"), "'")
    entries = concat_ws(" = ", keys, enclose(escape_quotes("value"), "'"))
    terminator = when((level == "schema") & (kind != "endorsement"), "").otherwise(";")
    return when(kind == "comment", comment_sql).otherwise(
        _format_template(SET_TAGS, target, entries, terminator)
    )


@cache
def _safe_object_clause() -> Column:
    return _object_clause(_qualified_name(quote_name), quote_name("column_name"))


def _object_clause(qualified_name: Column, column_name: Column) -> Column:
    return concat_ws(
        " ",
        _object_keyword(),
        qualified_name,
        _format_template(COLUMN_CLAUSE, column_name),
    )


def _object_keyword() -> Column:
    return try_element_at(constant_map(KEYWORDS, "string"), "level")


def _column_list(columns: Column | str, format_name: NameFormatter) -> Column:
    def format_column_definition(column: Column) -> Column:
        return concat_ws(
            " ", format_name(column["column_name"]), target_type(column["data_type"])
        )

    return array_join(transform(columns, format_column_definition), ", ")


def _comment_statement(target: Column, literal: Column) -> Column:
    column_comment_sql = when(
        col("level") == "column", _format_template(COMMENT_ON_COLUMN, target, literal)
    )
    return column_comment_sql.otherwise(
        _format_template(COMMENT_ON_OBJECT, target, literal)
    )


def _qualified_name(format_name: NameFormatter) -> Column:
    return concat_ws(".", *(format_name(col(name)) for name in TABLE_NAME_COLUMNS))


def _verbatim(name: Column) -> Column:
    return name


def _format_template(template: str, *values: Column) -> Column:
    """Fill the template's placeholders using `concat`, which is much faster than `format_string`."""
    prefix, *literals = map(lit, template.split("{}"))
    return concat(
        prefix, *(part for pair in zip(values, literals, strict=True) for part in pair)
    )
