"""Quoting and escaping for embedding untrusted metadata in SQL."""

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, concat, concat_ws, lit, replace

# This prefix triggers variable substitution in SQL front ends, even inside quotes and backticks.
VARIABLE_OPENER = "${"

# Replacements, applied in order, that make any string safe inside a single-quoted literal.
LITERAL_ESCAPES = (
    ("\\", r"\\"),
    ("'", r"\'"),
    (VARIABLE_OPENER, r"$\{"),
    ("\n", r"\n"),
    ("\r", r"\r"),
)


def escape_quotes(text: Column | str) -> Column:
    """Backslash-escape single quotes, leaving all other characters unchanged."""
    return replace(text, lit("'"), lit(r"\'"))


def escape_literal(text: Column | str) -> Column:
    """Escape text so that it round-trips through a SQL parser and stays on one line."""
    for raw, escaped in LITERAL_ESCAPES:
        text = replace(text, lit(raw), lit(escaped))
    return text


def enclose(text: Column | str, quote_char: str) -> Column:
    """Wrap text in `quote_char`, returning null for null input."""
    return concat(lit(quote_char), text, lit(quote_char))


def quote_literal(text: Column | str) -> Column:
    """Escape and quote text as a SQL string literal."""
    return enclose(escape_literal(text), "'")


def quote_name(name: Column | str) -> Column:
    """Backtick-quote an identifier. Variable substitution still applies; see `has_variable`."""
    return enclose(replace(name, lit("`"), lit("``")), "`")


def has_variable(*columns: Column | str) -> Column:
    """Check whether any of the strings or string arrays would trigger variable substitution."""
    return concat_ws(" ", *columns).contains(VARIABLE_OPENER)


def has_unusable_name(names: Column) -> Column:
    """Check an array for invalid identifiers: names that are empty or contain a variable."""
    return has_variable(names) | array_contains(names, "").eqNullSafe(True)
