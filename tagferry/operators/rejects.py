"""Find the input validation errors that make the migration drop an asset or a tag."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from tagferry.functions.collections import concat_arrays
from tagferry.operators.dictionary import ClassificationDictionary
from tagferry.operators.lists import explode_non_null
from tagferry.operators.objects import LEVELS_MATCH, explode_columns, with_address

# Errors that reject an entire hit. No other errors are reported for that hit.
_HIT_REJECT_REASON = """
    CASE
        WHEN guid IS NULL THEN 'missing_entity'
        WHEN name IS NULL OR (level = 'schema' AND catalog_name IS NULL) THEN 'null_name'
        WHEN catalog_name IS NULL THEN 'bad_qualified_name'
    END
"""


def find_rejects(
    resolved_hits: DataFrame, dictionary: ClassificationDictionary
) -> DataFrame:
    """Return one row per error: `hit_seq`, `id`, `col_pos`, `item_pos`, `reason` and `detail`.

    Positions are null where they do not apply. Entities must include labels and classifications.
    """
    addressed_hits = with_address(
        resolved_hits.filter(f"guid IS NULL OR {LEVELS_MATCH}")
    )
    exploded = explode_columns(
        addressed_hits.withColumn("hit_fault", expr(_HIT_REJECT_REASON))
    )
    column_needs_check = (
        "hit_fault IS NULL AND (column_name IS NULL OR size(classifications) > 0)"
    )
    candidates = dictionary.resolve(
        exploded.filter(f"level != 'column' OR {column_needs_check}")
    )
    return explode_non_null(candidates, _validation_errors(), "fault").selectExpr(
        "hit_seq", "id", "if(level = 'column', col_pos, NULL) AS col_pos", "fault.*"
    )


@cache
def _validation_errors() -> Column:
    is_column = col("level") == "column"

    def validate_classification(entry: Column, position: Column) -> Column:
        is_unknown = ~entry["is_endorsement"] & entry["display_name"].isNull()
        is_null_endorsement = (
            entry["is_endorsement"] & entry["endorsement"].isNull() & ~is_column
        )
        return coalesce(
            when(
                is_unknown,
                _build_error("unknown_classification", position, entry["type_name"]),
            ),
            when(is_null_endorsement, _build_error("null_endorsement", position)),
        )

    def validate_label(label: Column, position: Column) -> Column:
        return when(label.isNull() & ~is_column, _build_error("null_label", position))

    item_errors = concat_arrays(
        transform("classifications", validate_classification),
        transform("labels", validate_label),
    )
    return (
        when(isnotnull("hit_fault"), array(_build_error(col("hit_fault"))))
        .when(col("is_missing"), array(_build_error("missing_column")))
        .when(is_column & isnull("column_name"), array(_build_error("null_name")))
        .otherwise(item_errors)
    )


def _build_error(
    reason: Column | str, item_pos: Column | None = None, detail: Column | None = None
) -> Column:
    return struct(
        lit(item_pos).cast("int").alias("item_pos"),
        lit(reason).alias("reason"),
        lit(detail).cast("string").alias("detail"),
    )
