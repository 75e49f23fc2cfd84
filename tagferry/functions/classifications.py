"""Helpers for the `(type_name, is_endorsement, endorsement)` struct arrays in flattened dumps."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat,
    exists,
    lit,
    when,
)

from tagferry.model import COLUMN_ENDORSEMENT


def exclude_endorsements(classifications: Column | str) -> Column:
    """Return the non-endorsement entries, preserving order."""
    return F.filter(classifications, lambda entry: ~entry["is_endorsement"])


def filter_endorsements(classifications: Column | str) -> Column:
    """Return the endorsement entries, preserving order."""
    return F.filter(classifications, lambda entry: entry["is_endorsement"])


def is_classified(classifications: Column | str) -> Column:
    """Check for any non-endorsement entry, even an unnamed one. Return null for a null array."""
    return exists(classifications, lambda entry: ~entry["is_endorsement"])


def distinct_types(classifications: Column | str) -> Column:
    """Return the distinct non-null type names of non-endorsement entries, in first-seen order."""
    type_names = array_compact(exclude_endorsements(classifications)["type_name"])
    return coalesce(array_distinct(type_names), array())


def endorsement_tag(entry: Column, level: Column) -> Column:
    """Return the tag for an endorsement entry, or null for any other entry.

    Columns always get `COLUMN_ENDORSEMENT`; their source value is not migrated.
    """
    tag = when(level == "column", COLUMN_ENDORSEMENT).otherwise(entry["endorsement"])
    return when(entry["is_endorsement"], tag)


def classifications_tag_value(classifications: Column | str) -> Column:
    """Build the classifications tag value from each non-endorsement entry's `display_name`.

    Names are comma-separated in order, skipping leading empty strings. Any null name makes the
    result null, so a partial list never overwrites a complete one in the target.
    """
    display_names = coalesce(
        exclude_endorsements(classifications)["display_name"], array()
    )
    return aggregate(
        display_names,
        lit(""),
        lambda acc, name: when(acc == "", name).otherwise(concat(acc, lit(", "), name)),
    )
