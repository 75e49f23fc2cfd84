"""Jobs that preview the effect of cleaning and escaping on the catalog's text values."""

from pyspark.sql import DataFrame, SparkSession

from tagferry.functions.quoting import escape_literal, escape_quotes
from tagferry.functions.text import normalize_tag_name
from tagferry.operators.texts import (
    measure_markup_removal,
    extract_object_texts,
    find_spelling_variants,
)
from tagferry.plans.exports import Exports
from tagferry.registry import job
from tagferry.sources.inputs import Source


@job
def strip_description_html(spark: SparkSession, source: Source) -> DataFrame:
    """Strip HTML from every description, as a migration does for comments.

    Everything from a `<` to the next `>` is removed, even in plain text, so review large removals.

    Returns: one row per source object with its `plain_text`, `n_tags` and `n_removed` characters.
    """
    return measure_markup_removal(
        Exports(spark, source).source_objects("raw_description")
    )


@job
def normalize_tag_names(spark: SparkSession, source: Source) -> DataFrame:
    """Normalize every label and display name to a tag name containing only word characters.

    Useful for targets that disallow punctuation and spaces in tags: "U.S. Pilot's License" becomes
    `US_Pilots_License`.

    Returns: one row per source object and text, with its `origin`, `raw_text` and `tag_name`.
    """
    exports = Exports(spark, source)
    objects = exports.source_objects("labels", "classifications")
    texts = extract_object_texts(objects, exports.dictionary, "label", "classification")
    return texts.withColumn("tag_name", normalize_tag_name("raw_text"))


@job
def escape_tag_values(spark: SparkSession, source: Source) -> DataFrame:
    """Escape every label, display name and description for SQL literals, in compat and safe styles.

    Returns: one row per source object and text. `compat_text` has only single quotes escaped;
    `safe_text` round-trips through a SQL parser and stays on one line.
    """
    exports = Exports(spark, source)
    objects = exports.source_objects("labels", "classifications", "raw_description")
    texts = extract_object_texts(
        objects, exports.dictionary, "label", "classification", "description"
    )
    escaped_columns = {
        "compat_text": escape_quotes("raw_text"),
        "safe_text": escape_literal("raw_text"),
    }
    return texts.withColumns(escaped_columns).drop("raw_text")


@job
def label_spelling_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Find labels that differ only in case or punctuation and would become separate tags.

    Returns: one row per variant `label` with its `n_uses`, the shared `label_key`, the number of
    variants for that key (`n_spellings`) and the most frequent variant (`preferred`).
    """
    return find_spelling_variants(Exports(spark, source).source_containers())
