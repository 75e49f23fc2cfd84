"""Detect duplicate and near-duplicate tables by the Jaccard similarity of their column names.

A table's *name set* holds its distinct column names in lower case.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    col,
    count,
    count_distinct,
    desc,
    explode,
    explode_outer,
    expr,
    first,
    least,
    row_number,
    size,
    sort_array,
    transform,
    xxhash64,
)

from tagferry.functions.classifications import distinct_types, is_classified
from tagferry.functions.text import ascii_lower
from tagferry.model import NAME_COLUMNS, TABLE_NAME_COLUMNS
from tagferry.operators.grouping import aggregate_by
from tagferry.operators.joins import lookup_join, salted_join
from tagferry.operators.lists import explode_non_null
from tagferry.runtime.scratch import materialize

# Near-duplicate thresholds: minimum similarity, and minimum distinct column names per table.
MIN_JACCARD_SIMILARITY = Fraction(4, 5)
MIN_NAMES = 8

# MinHash LSH misses a pair at MIN_JACCARD_SIMILARITY with probability (1 - 0.8**3) ** 12, or 0.02%.
BANDS = 12
HASHES_PER_BAND = 3


def find_similar_tables(tables: DataFrame) -> DataFrame:
    """Find near-duplicate table pairs and count the shared columns classified on only one side.

    Identical name sets are deduplicated before the search, so exact duplicates add no cost until
    their pairs are expanded, which is spread over many tasks. All reported counts are exact.
    """
    classified = F.filter(
        "columns", lambda column: is_classified(column["classifications"])
    )
    profiles = materialize(
        _with_name_sets(tables, MIN_NAMES).select(
            "guid", "names", _name_set(classified).alias("classified"), "set_id"
        ),
        "profiles",
    )
    pairs = materialize(_find_similar_sets(profiles), "set-pairs")
    for side, split_by in (("a", "set_b"), ("b", "guid_a")):
        side_profiles = profiles.toDF(
            *(f"{name}_{side}" for name in ("guid", "names", "classified", "set"))
        )
        pairs = salted_join(
            pairs,
            side_profiles,
            f"set_{side}",
            split_left_by=split_by,
            split_right_by=f"guid_{side}",
        )
    symmetric_difference = """
        array_except(
            array_union(classified_a, classified_b), array_intersect(classified_a, classified_b)
        )
    """
    return _filter_similar_pairs(
        pairs.filter("set_a != set_b OR guid_a < guid_b")
    ).selectExpr(
        "least(guid_a, guid_b) AS guid_a",
        "greatest(guid_a, guid_b) AS guid_b",
        "n_shared",
        "n_union",
        f"size(array_intersect(shared, {symmetric_difference})) AS n_conflicts",
    )


def find_gaps_in_duplicate_tables(tables: DataFrame) -> DataFrame:
    """Find columns that lack a named classification but have one in tables with the same name set.

    Duplicates are never compared pairwise: the most frequent classification is computed for each
    name set and column name, then joined back.
    """
    columns = materialize(
        explode_non_null(
            _with_name_sets(tables, min_names=1), col("columns"), "entry"
        ).select(
            "guid",
            "entry.col_pos",
            *TABLE_NAME_COLUMNS,
            "entry.column_name",
            "set_id",
            ascii_lower("entry.column_name").alias("folded_name"),
            distinct_types("entry.classifications").alias("types"),
        ),
        "columns",
    )
    column_keys = ["set_id", "folded_name"]
    type_counts = (
        columns.withColumn("type_name", explode("types"))
        .groupBy(*column_keys, "type_name")
        .agg(count_distinct("guid").alias("n"))
    )
    top_types = aggregate_by(
        type_counts,
        column_keys,
        expr("min_by(type_name, struct(-n, type_name)) AS type_name"),
        F.max("n").alias("n_agreeing"),
    )
    table_counts = columns.groupBy("set_id").agg(
        count_distinct("guid").alias("n_copies")
    )
    suggestions = lookup_join(
        top_types, table_counts.filter("n_copies > 1"), ["set_id"], "inner"
    )
    return lookup_join(
        columns.filter("size(types) = 0"), suggestions, column_keys, "inner"
    ).select("guid", "col_pos", *NAME_COLUMNS, "type_name", "n_agreeing", "n_copies")


def find_candidate_pairs(name_sets: DataFrame) -> DataFrame:
    """Return the pairs of sets that share both one of their rarest names and a MinHash band.

    Sets that meet the threshold always share one of their rarest names (the prefix filter of Xiao
    et al., "Efficient similarity joins for near duplicate detection", 2008). This prunes pairs that
    share only boilerplate columns, and the LSH bands prune those that share little else.
    """
    signatures = materialize(_compute_signatures(name_sets), "signatures")
    # The smaller set of a pair must share a larger fraction of its names, so its prefix is shorter.
    # This keeps large groups of tables just below the threshold from matching in the join.
    short_prefixes = signatures.filter(
        _may_meet_threshold(col("remaining"), col("size"), col("size"))
    )
    left, right = (
        df.toDF("signature", f"set_{side}", f"size_{side}", f"remaining_{side}")
        for side, df in (("a", short_prefixes), ("b", signatures))
    )
    max_overlap = least("remaining_a", "remaining_b")
    return (
        salted_join(
            left, right, "signature", split_left_by="set_a", split_right_by="set_b"
        )
        .filter("size_a < size_b OR (size_a = size_b AND set_a < set_b)")
        .filter(_may_meet_threshold(max_overlap, col("size_a"), col("size_b")))
        .select("set_a", "set_b")
        .distinct()
    )


def _with_name_sets(tables: DataFrame, min_names: int) -> DataFrame:
    """Add `names` and its hash `set_id`, keeping tables with at least `min_names` distinct names."""
    # A plain filter would be pushed below the projections, and the columns resolved a second time.
    eligible_sets = F.filter(
        array(_name_set(col("columns"))), lambda s: size(s) >= min_names
    )
    with_names = explode_non_null(
        tables.filter(f"n_references >= {min_names}"), eligible_sets, "names"
    )
    return with_names.withColumn("set_id", xxhash64("names"))


def _name_set(columns: Column) -> Column:
    return sort_array(array_distinct(transform(columns["column_name"], ascii_lower)))


def _find_similar_sets(profiles: DataFrame) -> DataFrame:
    """Return similar (`set_a`, `set_b`) pairs, with a self-pair for each set of several tables."""
    name_sets = profiles.groupBy("set_id").agg(
        first("names").alias("names"), count("*").alias("n_tables")
    )
    candidates = find_candidate_pairs(name_sets)
    for side in "ab":
        names = name_sets.selectExpr(f"set_id AS set_{side}", f"names AS names_{side}")
        candidates = lookup_join(candidates, names, [f"set_{side}"], "inner")
    self_pairs = name_sets.filter("n_tables > 1").select("set_id", "set_id")
    return _filter_similar_pairs(candidates).select("set_a", "set_b").union(self_pairs)


def _compute_signatures(name_sets: DataFrame) -> DataFrame:
    """Hash each name in a set's prefix (its rarest names) with each of the set's MinHash bands.

    `remaining` counts the set's names from that name onwards, in rarest-first order.
    """
    min_hash = "array_min(transform(names, name -> xxhash64(band, seed, name)))"
    band_hash = (
        f"xxhash64(transform(sequence(1, {HASHES_PER_BAND}), seed -> {min_hash}))"
    )
    bands = name_sets.selectExpr(
        "set_id", f"transform(sequence(1, {BANDS}), band -> {band_hash}) AS bands"
    )

    members = name_sets.selectExpr(
        "set_id", "size(names) AS size", "explode(names) AS name"
    )
    with_frequency = lookup_join(members, members.groupBy("name").count(), ["name"])
    frequency_window = Window.partitionBy("set_id").orderBy(desc("count"), "name")
    ranked = with_frequency.withColumn("remaining", row_number().over(frequency_window))
    # A name can be a pair's rarest shared name only if enough names remain to meet the threshold.
    is_shared_prefix = _meets_threshold(col("remaining"), col("size")) & (
        col("count") > 1
    )
    return (
        ranked.filter(is_shared_prefix)
        .join(bands, "set_id")
        .withColumn("band", explode_outer("bands"))
        .selectExpr("xxhash64(name, band) AS signature", "set_id", "size", "remaining")
    )


def _may_meet_threshold(n_shared: Column, size_a: Column, size_b: Column) -> Column:
    return _meets_threshold(n_shared, size_a + size_b - n_shared)


def _filter_similar_pairs(pairs: DataFrame) -> DataFrame:
    with_overlap = pairs.withColumn(
        "shared", array_intersect("names_a", "names_b")
    ).selectExpr(
        "*",
        "size(shared) AS n_shared",
        "size(names_a) + size(names_b) - size(shared) AS n_union",
    )
    return with_overlap.filter(_meets_threshold(col("n_shared"), col("n_union")))


def _meets_threshold(n_shared: Column, n_union: Column) -> Column:
    return (
        n_shared * MIN_JACCARD_SIMILARITY.denominator
        >= n_union * MIN_JACCARD_SIMILARITY.numerator
    )
