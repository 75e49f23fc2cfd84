"""Render a change plan as SQL, and detect names and text that are unsafe to embed in it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from tagferry.functions import ddl
from tagferry.functions.quoting import has_variable
from tagferry.functions.text import is_full_match
from tagferry.model import NAME_COLUMNS, PLAN_ORDER

# Matches identifiers that need no quoting.
UNQUOTED_IDENTIFIER_PATTERN = "[A-Za-z_][A-Za-z0-9_]*"


def render(changes: DataFrame, style: str = ddl.SAFE) -> DataFrame:
    """Add each change's `statement`. The safe style drops the rows `filter_unquotable` returns."""
    renderable = filter_quotable(changes) if style == ddl.SAFE else changes
    return renderable.withColumn("statement", ddl.change_statement(style))


def script(changes: DataFrame, style: str = ddl.SAFE) -> DataFrame:
    """Render the changes and return only the statements and their ordering columns."""
    return render(changes, style).select(*PLAN_ORDER, "statement")


def filter_quotable(df: DataFrame) -> DataFrame:
    """Return the rows whose address can be safely quoted."""
    return df.filter(~has_variable(*NAME_COLUMNS))


def filter_unquotable(df: DataFrame) -> DataFrame:
    """Return the rows whose address cannot be safely quoted, with a quarantine `reason`."""
    return df.filter(has_variable(*NAME_COLUMNS)).withColumn(
        "reason", lit("unsafe_text")
    )


def audit_text(writes: DataFrame) -> DataFrame:
    """Flag writes whose names or text would break a plain-style statement or allow SQL injection."""
    kind = col("kind")
    text = coalesce("value", "tag_key")
    is_double_quoted = (kind == "comment") & col("level").isin("schema", "table")
    delimiter = when(is_double_quoted, '"').otherwise("'")
    flags = {
        "bad_name": ~least(
            *(is_full_match(name, UNQUOTED_IDENTIFIER_PATTERN) for name in NAME_COLUMNS)
        ),
        "has_quote": (kind != "classifications") & text.contains(delimiter),
        "has_backslash": text.contains("\\"),
        "has_variable": has_variable(text),
        "has_line_break": text.contains("\n") | text.contains("\r"),
    }
    flagged = writes.withColumns(flags).filter(greatest(*flags))
    return flagged.select(*PLAN_ORDER, "level", "kind", *flags)
