"""Build the change plan: typed rows describing what a migration applies to the target.

A *change* is one statement: its plan order, address, `kind`, the `tag_keys` it sets (null for a
comment) and their `value`. A *write* is a single tag or comment, so an asset's labels are one
change but several writes. Strings stay unescaped until SQL is rendered in the final step.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    exists,
    expr,
    flatten,
    isnotnull,
    lit,
    struct,
    transform,
    when,
)

from tagferry.functions import classifications
from tagferry.functions.collections import concat_arrays, constant_map
from tagferry.model import ADDRESS_COLUMNS, CLASSIFICATIONS_TAG, PLAN_ORDER
from tagferry.operators.dictionary import ClassificationDictionary
from tagferry.operators.lists import explode_non_null

# Order of changes within a hit. Column changes follow their table's: all tags, then all comments.
STEPS = {
    "catalog": {"labels": 1, "comment": 2, "endorsement": 3, "classifications": 4},
    "schema": {"endorsement": 1, "classifications": 2, "comment": 3, "labels": 4},
    "table": {"labels": 1, "endorsement": 2, "classifications": 3, "comment": 4},
    "column": {"endorsement": 5, "classifications": 5, "comment": 6},
}

# Above column level the tag is always set, even to ''. Columns need at least one classification.
NEEDS_CLASSIFICATIONS_TAG = "(level != 'column' OR size(classifications) > 0)"


def plan_changes(assets: DataFrame, dictionary: ClassificationDictionary) -> DataFrame:
    """Plan all changes for the assets in a single pass, without a shuffle."""
    candidates = assets.filter(
        f"{NEEDS_CLASSIFICATIONS_TAG} OR raw_description IS NOT NULL"
    )
    return _explode_changes(with_summary(candidates, dictionary), _all_changes())


def plan_tag_changes(
    assets: DataFrame, dictionary: ClassificationDictionary
) -> DataFrame:
    """Plan only label, endorsement and classification changes. Descriptions are not required."""
    candidates = assets.filter(NEEDS_CLASSIFICATIONS_TAG)
    return _explode_changes(with_summary(candidates, dictionary), _tag_changes())


def plan_comment_changes(assets: DataFrame) -> DataFrame:
    """Plan only comment changes. Descriptions are the only metadata required."""
    return _explode_changes(assets, _comment_change())


def to_writes(changes: DataFrame) -> DataFrame:
    """Explode changes into one row per tag or comment. A label's `item_pos` is its array index."""
    exploded = changes.selectExpr(
        "*", "posexplode_outer(tag_keys) AS (key_pos, tag_key)"
    )
    return (
        exploded.filter("tag_key IS NOT NULL OR kind = 'comment'")
        .withColumn("item_pos", expr("if(kind = 'labels', key_pos, item_pos)"))
        .select(*PLAN_ORDER, *ADDRESS_COLUMNS, "kind", "tag_key", "value")
    )


def with_summary(assets: DataFrame, dictionary: ClassificationDictionary) -> DataFrame:
    """Add `summary`, the value of the classifications tag; null if a name cannot be resolved."""
    return dictionary.resolve(assets).withColumn("summary", _summary())


def written_tag_keys() -> Column:
    """Return all tag keys written for an asset. Requires the column added by `with_summary`."""
    return flatten(array_compact(_tag_changes()["tag_keys"]))


def _explode_changes(assets: DataFrame, changes: Column) -> DataFrame:
    exploded = explode_non_null(assets, changes, "change").select(
        "hit_seq", "col_pos", *ADDRESS_COLUMNS, "change.*"
    )
    return exploded.select(
        *_plan_order_columns(), *ADDRESS_COLUMNS, "kind", "tag_keys", "value"
    )


@cache
def _all_changes() -> Column:
    return concat(_tag_changes(), _comment_change())


@cache
def _summary() -> Column:
    return classifications.classifications_tag_value("classifications")


@cache
def _tag_changes() -> Column:
    level = col("level")

    def build_endorsement(entry: Column, position: Column) -> Column:
        tag = classifications.endorsement_tag(entry, level)
        return _build_change(
            "endorsement", tag.isNotNull(), keys=array(tag), position=position
        )

    needs_labels = (level != "column") & exists("labels", isnotnull)
    labels = _build_change("labels", needs_labels, keys=col("labels"))
    summary = _build_change(
        "classifications",
        expr(f"{NEEDS_CLASSIFICATIONS_TAG} AND summary IS NOT NULL"),
        keys=array(lit(CLASSIFICATIONS_TAG)),
        value=col("summary"),
    )
    return concat_arrays(
        array(labels, summary), transform("classifications", build_endorsement)
    )


@cache
def _comment_change() -> Column:
    """Build the comment change. An empty description clears the target comment, except on columns."""
    condition = expr("level != 'column' OR description != ''")
    return array(_build_change("comment", condition, value=col("description")))


def _build_change(
    kind: str,
    condition: Column,
    keys: Column | None = None,
    value: Column | None = None,
    position: Column | int = 0,
) -> Column:
    change = struct(
        lit(kind).alias("kind"),
        lit(position).alias("item_pos"),
        lit(keys).cast("array<string>").alias("tag_keys"),
        lit(value).cast("string").alias("value"),
    )
    return when(condition, change)


@cache
def _plan_order_columns() -> list[Column | str]:
    """Return the plan's sort columns. Schema comments and labels precede all other changes in a run."""
    return [
        expr("if(level = 'schema' AND kind IN ('comment', 'labels'), 0, 1)").alias(
            "phase"
        ),
        "hit_seq",
        constant_map(STEPS, "map<string, int>")[col("level")][col("kind")].alias(
            "step"
        ),
        "col_pos",
        expr("if(level = 'column' AND kind = 'classifications', 1, 0)").alias(
            "sub_step"
        ),
        "item_pos",
    ]
