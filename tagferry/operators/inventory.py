"""Flat views of assets and their classifications, for inspecting a plan's inputs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull

from tagferry.functions.classifications import endorsement_tag, exclude_endorsements
from tagferry.functions.collections import count_where, size_or_zero
from tagferry.model import ADDRESS_COLUMNS, ASSET_KEY
from tagferry.operators.changes import NEEDS_CLASSIFICATIONS_TAG, with_summary
from tagferry.operators.dictionary import ClassificationDictionary


def build_asset_table(assets: DataFrame) -> DataFrame:
    """Select the asset fields a migration uses. Column assets get their own guid and null labels."""
    return assets.selectExpr(
        "hit_seq",
        "col_pos",
        "coalesce(column_guid, guid) AS guid",
        *ADDRESS_COLUMNS,
        "description",
        "data_type",
        "length",
        "if(level = 'column', NULL, labels) AS labels",
        "classifications",
    )


def with_array_counts(assets: DataFrame) -> DataFrame:
    """Replace the arrays with counts: `n_labels` (excluding nulls) and `n_classifications`."""
    counts = {
        "n_labels": count_where("labels", isnotnull),
        "n_classifications": size_or_zero("classifications"),
    }
    return assets.withColumns(counts).drop("labels", "classifications")


def explode_classifications(
    assets: DataFrame, dictionary: ClassificationDictionary
) -> DataFrame:
    """Return one row per asset classification, with its `endorsement` or `display_name`."""
    classified = dictionary.resolve(assets.filter("size(classifications) > 0"))
    entries = classified.selectExpr(
        *ASSET_KEY, "posexplode_outer(classifications) AS (item_pos, entry)"
    )
    return entries.select(
        *ASSET_KEY,
        "item_pos",
        "entry.type_name",
        "entry.is_endorsement",
        endorsement_tag(col("entry"), col("level")).alias("endorsement"),
        expr("if(entry.is_endorsement, NULL, entry.display_name) AS display_name"),
    )


def summarize_classifications(
    assets: DataFrame, dictionary: ClassificationDictionary
) -> DataFrame:
    """Return a `summary` per asset that needs the classifications tag; null if `has_unknown`."""
    return with_summary(assets.filter(NEEDS_CLASSIFICATIONS_TAG), dictionary).select(
        *ASSET_KEY,
        size_or_zero(exclude_endorsements("classifications")).alias("n_ordinary"),
        isnull("summary").alias("has_unknown"),
        "summary",
    )
