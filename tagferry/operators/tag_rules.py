"""Validate planned tags against the target catalog's constraints."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    length,
    lit,
    nullif,
    translate,
    when,
)

from tagferry.functions.text import normalize_tag_name, strip_whitespace
from tagferry.model import ADDRESS_COLUMNS, ITEM_KEY
from tagferry.operators.joins import lookup_join


@dataclass(frozen=True)
class TagRules:
    """Tag constraints of a target catalog. Lengths are measured in characters."""

    max_tags: int = 50
    max_key_length: int = 255
    max_value_length: int = 255
    forbidden_characters: str = ".,-=/:"


def find_rule_violations(merged_tags: DataFrame, rules: TagRules) -> DataFrame:
    """Return one row per written tag and violated `rule`, with a `suggested_key` where applicable.

    `merged_tags` is the output of `tagferry.operators.state.merge_tags` and is read twice. An
    object's existing tags count towards its limit.
    """
    over_limit = (
        merged_tags.groupBy(*ADDRESS_COLUMNS)
        .count()
        .filter(col("count") > rules.max_tags)
    )
    written_tags = lookup_join(
        merged_tags.filter("n_writes > 0"), over_limit, ADDRESS_COLUMNS
    )

    key = col("tag_key")
    stripped_key = strip_whitespace("tag_key")
    conditions = {
        "blank_key": stripped_key == "",
        "padded_key": (stripped_key != key) & (stripped_key != ""),
        "forbidden_character": translate(key, rules.forbidden_characters, "") != key,
        "long_key": length(key) > rules.max_key_length,
        "long_value": length("value") > rules.max_value_length,
        "too_many_tags": isnotnull("count") & ~col("existed"),
    }
    violations = array(
        *(when(is_violated, rule) for rule, is_violated in conditions.items())
    )
    is_malformed = col("rule").isin("padded_key", "forbidden_character")
    suggested_key = when(
        is_malformed, nullif(normalize_tag_name(stripped_key), lit(""))
    )
    return (
        written_tags.withColumn("rule", explode(violations))
        .filter("rule IS NOT NULL")
        .select(*ITEM_KEY, "rule", suggested_key.alias("suggested_key"), "last_hit_seq")
    )
