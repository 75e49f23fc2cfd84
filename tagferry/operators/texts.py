"""Catalog-wide text processing for the labels, display names and descriptions of source objects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    struct,
    transform,
    when,
)

from tagferry.functions.collections import concat_arrays
from tagferry.functions.text import ascii_lower, count_character, normalize_tag_name
from tagferry.model import OBJECT_KEY
from tagferry.operators.dictionary import ClassificationDictionary
from tagferry.operators.joins import lookup_join
from tagferry.operators.lists import explode_non_null


def measure_markup_removal(objects: DataFrame) -> DataFrame:
    """Return each object's plain-text description with counts of tags and characters removed."""
    raw_description = coalesce("raw_description", lit(""))
    # Each HTML tag contains exactly one ">", so counting those avoids matching the tags again.
    n_tags = count_character(raw_description, ">") - count_character("description", ">")
    return objects.select(
        *OBJECT_KEY,
        col("description").alias("plain_text"),
        n_tags.alias("n_tags"),
        (length(raw_description) - length("description")).alias("n_removed"),
    )


def extract_object_texts(
    objects: DataFrame, dictionary: ClassificationDictionary, *origins: str
) -> DataFrame:
    """Return one row per object and non-null `raw_text`, with its `origin` and `item_pos`.

    Supported origins are 'label', 'classification' (display names) and 'description' (including
    markup).
    """

    def build_text_struct(origin: str, position: Column, value: Column) -> Column:
        return struct(
            lit(origin).alias("origin"),
            position.alias("item_pos"),
            value.alias("raw_text"),
        )

    def extract_display_name(entry: Column, position: Column) -> Column:
        name = when(~entry["is_endorsement"], entry["display_name"])
        return build_text_struct("classification", position, name)

    texts = {
        "label": transform(
            "labels",
            lambda label, position: build_text_struct("label", position, label),
        ),
        "classification": transform("classifications", extract_display_name),
        "description": array(
            build_text_struct("description", lit(0), col("raw_description"))
        ),
    }
    exploded = explode_non_null(
        dictionary.resolve(objects), concat_arrays(*map(texts.get, origins)), "text"
    )
    return exploded.select(*OBJECT_KEY, "text.*").filter("raw_text IS NOT NULL")


def explode_labels(containers: DataFrame) -> DataFrame:
    """Return one row per non-null `label` occurrence."""
    return containers.select(explode("labels").alias("label")).filter(
        "label IS NOT NULL"
    )


def find_spelling_variants(containers: DataFrame) -> DataFrame:
    """Find labels differing only in case, spacing or punctuation, with the most common spelling."""
    label_counts = (
        explode_labels(containers)
        .groupBy("label")
        .agg(count("*").alias("n_uses"))
        .withColumn("label_key", ascii_lower(normalize_tag_name("label")))
    )
    key_stats = label_counts.groupBy("label_key").agg(
        expr("int(count(*)) AS n_spellings"),
        expr("min_by(label, struct(-n_uses, label)) AS preferred"),
    )
    keys_with_variants = key_stats.filter("n_spellings > 1 AND label_key != ''")
    return lookup_join(label_counts, keys_with_variants, ["label_key"], "inner").select(
        "label", "label_key", "n_uses", "n_spellings", "preferred"
    )
