"""Upsert writes into the target's tags and comments, and compute the resulting changes.

The target's state is a table of *items*: an address, a `tag_key` (null for the address's comment)
and a `value`. Merges are last-write-wins, even for null or empty values; nothing is deleted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tagferry.functions import ddl
from tagferry.model import ADDRESS_COLUMNS, ITEM_KEY, PLAN_ORDER, TABLE_NAME_COLUMNS
from tagferry.operators.grouping import aggregate_by, repartition_by_keys
from tagferry.operators.membership import split_by_bloom_filter
from tagferry.runtime.scratch import materialize

ITEM_KIND = "if(tag_key IS NULL, 'comment', 'tag') AS kind"


def tag_items(target_tags: DataFrame) -> DataFrame:
    """Convert the target's tags to the item schema."""
    return target_tags.withColumnRenamed("tag_value", "value")


def comment_items(target_comments: DataFrame) -> DataFrame:
    """Convert the target's comments to the item schema."""
    with_null_key = target_comments.selectExpr("*", "cast(NULL AS string) AS tag_key")
    return with_null_key.withColumnRenamed("comment", "value")


def all_items(target_tags: DataFrame, target_comments: DataFrame) -> DataFrame:
    """Union the target's tags and comments into one table of items."""
    return tag_items(target_tags).unionByName(comment_items(target_comments))


def table_key() -> Column:
    """Hash a row's catalog, schema and table names. A table and its columns share the same key."""
    return xxhash64(*TABLE_NAME_COLUMNS)


def materialize_by_table(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` with each partition sorted by table key, so `repartition_by_keys` is cheap."""
    return materialize(df.sortWithinPartitions(table_key()), purpose)


def merge_writes(
    items: DataFrame,
    writes: DataFrame,
    order: Sequence[str] = PLAN_ORDER,
    tables: DataFrame | None = None,
    by_table: bool = False,
) -> DataFrame:
    """Upsert writes into items. Return one row per item in either input, with:

        value                 the value after the merge
        existed, old_value    the state before the merge
        n_writes, last_hit_seq

    This uses one aggregation rather than a join, so writes to a hot key are reduced before the
    shuffle. If `tables` is a Bloom filter of every write's `table_key` (see `build_bloom_filter`),
    items of nearly all other tables bypass the merge, so a small run shuffles little of the target.
    If both inputs are cheap to read, `by_table` reduces the shuffle size; see `repartition_by_keys`.
    """
    if tables is not None:
        candidates, unmatched = split_by_bloom_filter(items, table_key(), tables)
        unchanged = unmatched.selectExpr(
            *ITEM_KEY, "value", "true", "value", "0", "NULL"
        )
        return merge_writes(candidates, writes, order, by_table=by_table).union(
            unchanged
        )
    sequenced_writes = writes.select(*ITEM_KEY, "value", struct(*order).alias("write"))
    combined = items.select(*ITEM_KEY, "value").unionByName(
        sequenced_writes, allowMissingColumns=True
    )
    merged = aggregate_by(
        repartition_by_keys(combined, TABLE_NAME_COLUMNS) if by_table else combined,
        ITEM_KEY,
        # Existing items have a null `write`, which sorts first, so any write overrides them.
        expr("max(struct(write, value)) AS last"),
        expr("bool_or(write IS NULL) AS existed"),
        expr("max(value) FILTER (WHERE write IS NULL) AS old_value"),
        expr("count(write) AS n_writes"),
    )
    last_hit_seq = "last.write.hit_seq AS last_hit_seq"
    return merged.selectExpr(
        *ITEM_KEY, "last.value", "existed", "old_value", "n_writes", last_hit_seq
    )


def merge_tags(target_tags: DataFrame, writes: DataFrame, **options) -> DataFrame:
    """Upsert only the tag writes; see `merge_writes`."""
    return merge_writes(
        tag_items(target_tags), writes.filter("kind != 'comment'"), **options
    )


def merge_comments(
    target_comments: DataFrame, writes: DataFrame, **options
) -> DataFrame:
    """Upsert only the comment writes; see `merge_writes`."""
    return merge_writes(
        comment_items(target_comments), writes.filter("kind = 'comment'"), **options
    )


def new_tag_table(merged_tags: DataFrame) -> DataFrame:
    """Return the updated `target_tags`, with audit columns `last_hit_seq` and `n_writes`."""
    return merged_tags.selectExpr(
        *ITEM_KEY, "value AS tag_value", "last_hit_seq", "n_writes"
    )


def new_comment_table(merged_comments: DataFrame) -> DataFrame:
    """Return the updated `target_comments`, with audit columns `last_hit_seq` and `n_writes`."""
    return merged_comments.selectExpr(
        *ADDRESS_COLUMNS, "value AS comment", "last_hit_seq", "n_writes"
    )


def detect_drift(merged: DataFrame) -> DataFrame:
    """Keep the items that were written to and classify each one's net change as an `action`.

    A tag without a value differs from a missing tag, but an empty comment counts as no comment.
    """
    tag_action = """
        CASE
            WHEN NOT existed THEN 'insert'
            WHEN value <=> old_value THEN 'unchanged'
            ELSE 'update'
        END
    """
    comment_action = """
        CASE
            WHEN value = coalesce(old_value, '') THEN 'unchanged'
            WHEN value = '' THEN 'erase'
            WHEN old_value != '' THEN 'replace'
            ELSE 'add'
        END
    """
    action = f"if(tag_key IS NULL, {comment_action}, {tag_action}) AS action"
    return merged.filter("n_writes > 0").selectExpr("*", action)


def filter_changed_items(merged: DataFrame) -> DataFrame:
    """Return the items changed by the writes, with their new values."""
    return (
        detect_drift(merged).filter("action != 'unchanged'").select(*ITEM_KEY, "value")
    )


def build_sync_statements(merged: DataFrame) -> DataFrame:
    """Build the minimal set of safe statements that applies the writes, at most two per address."""
    return build_set_statements(filter_changed_items(merged))


def build_set_statements(items: DataFrame, *passthrough_columns: str) -> DataFrame:
    """For each address, build one safe statement to set all its tags and one to set its comment.

    Items are distinct, so the list collected per address holds only what goes into its statement.
    `passthrough_columns` are kept in the output and must be constant within an address.
    """
    grouped = aggregate_by(
        items.selectExpr("*", "if(tag_key IS NULL, 'comment', 'tags') AS kind"),
        [*ADDRESS_COLUMNS, "kind", *passthrough_columns],
        count("*").alias("n_changes"),
        sort_array(collect_list(struct("tag_key", "value"))).alias("items"),
    )
    tags = transform(
        "items", lambda item: ddl.tag_entry(item["tag_key"], item["value"])
    )
    comment = when(col("kind") == "comment", ddl.set_comment(get("items", 0)["value"]))
    return grouped.withColumn("statement", comment.otherwise(ddl.set_tags(tags))).drop(
        "items"
    )


def plan_rollback_steps(items: DataFrame, writes: DataFrame) -> DataFrame:
    """Plan the remove and restore steps that roll back the writes, wherever execution stopped.

    An item needs a step if any of its writes, not just the last, differs from its original state.
    This takes two aggregations, which share one shuffle by table.
    """
    combined = items.select(*ITEM_KEY, "value").unionByName(
        writes.select(*ITEM_KEY, "value", "hit_seq"), allowMissingColumns=True
    )
    partitioned = repartition_by_keys(
        materialize(combined, "writes"), TABLE_NAME_COLUMNS
    )
    distinct_values = partitioned.groupBy(*ITEM_KEY, "value").agg(
        expr("bool_or(hit_seq IS NULL) AS was_held"), F.min("hit_seq").alias("hit_seq")
    )
    steps = aggregate_by(
        distinct_values,
        ITEM_KEY,
        expr("if(bool_or(was_held), 'restore', 'remove') AS action"),
        expr("max(value) FILTER (WHERE was_held) AS restore_value"),
        expr("min(hit_seq) FILTER (WHERE NOT was_held) AS first_hit_seq"),
    )
    return steps.filter("first_hit_seq IS NOT NULL").selectExpr(
        *ADDRESS_COLUMNS,
        ITEM_KIND,
        "tag_key",
        "action",
        "restore_value",
        "first_hit_seq",
    )


def render_rollback(steps: DataFrame) -> DataFrame:
    """Add the safe `statement` for each rollback step. A comment is removed by setting it to ''."""
    statement = (
        when(isnull("tag_key"), ddl.set_comment(coalesce("restore_value", lit(""))))
        .when(col("action") == "remove", ddl.unset_tags(array("tag_key")))
        .otherwise(ddl.set_tags(array(ddl.tag_entry("tag_key", "restore_value"))))
    )
    return steps.withColumn("statement", statement)
