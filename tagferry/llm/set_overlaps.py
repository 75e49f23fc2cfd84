"""Exact shingle set comparison: verify candidate pairs and find remaining ones in large buckets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, sort_array, struct, when

from tagferry.llm.minhash import PARITY_WORDS, SimilarityConfig
from tagferry.operators.joins import lookup_join, salted_join
from tagferry.runtime.scratch import materialize

# A shingle that needs more comparisons than this is salted across several tasks.
COMPARISONS_PER_TASK = 2_000_000


def verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs `(source, target)` whose full sets `(node, shingles)` meet the threshold."""
    sets = sets.select("node", "shingles")
    with_source = lookup_join(pairs, sets.toDF("source", "ours"), ["source"], "inner")
    with_both = lookup_join(
        with_source, sets.toDF("target", "theirs"), ["target"], "inner"
    )
    overlap = "size(array_intersect(ours, theirs))"
    verified = with_both.filter(
        similarity.is_reached(overlap, "size(ours)", "size(theirs)")
    )
    return verified.select(*pairs.columns)


def find_cross_component_pairs(
    sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find all pairs of sets `(node, component, shingles, parity)` that could link two components.

    With shingles sorted rarest first, the first one that two similar sets share must be followed by
    enough shingles in both to reach the required overlap (prefix and position filtering; Xiao et
    al., "Efficient similarity joins for near duplicate detection", 2008). Shingles introduced by an
    edit are rare, so a heavily edited copy has no such shingle and is never compared. Sets in a
    shingle's largest component are never paired with each other. If a large group of copies lacks
    its original, its members may still be joined, and the parity filter then prunes all but the
    near misses.

    Returns:
        `source`, `target`, `source_component` and `target_component`.
    """
    prefixes = materialize(_prefixes(sets, similarity), "prefixes")
    by_component = prefixes.groupBy("shingle", "component").agg(
        count("*").alias("n_sets"), F.min("size").alias("least_size")
    )
    shingle_stats = by_component.groupBy("shingle").agg(
        F.max(struct("n_sets", "component"))["component"].alias("largest"),
        F.min("least_size").alias("least_size"),
        count("*").alias("n_components"),
    )
    eligible = lookup_join(
        prefixes, shingle_stats.filter("n_components > 1"), ["shingle"], "inner"
    ).filter(similarity.is_reached("room", "size", "least_size"))
    entries = eligible.join(sets.select("node", "parity"), "node").selectExpr(
        "shingle",
        "struct(node, component, size, room, parity) AS entry",
        "component != largest AS is_outsider",
    )
    postings = materialize(entries, "postings")

    joined = salted_join(
        postings.selectExpr("shingle", "entry AS ours", "is_outsider"),
        postings.filter("is_outsider").selectExpr("shingle", "entry AS theirs"),
        "shingle",
        split_left_by="ours.node",
        split_right_by="theirs.node",
        piece_rows=COMPARISONS_PER_TASK,
    )
    hamming_terms = (
        f"bit_count(ours.parity[{n}] ^ theirs.parity[{n}])" for n in range(PARITY_WORDS)
    )
    parity_bound = f"(ours.size + theirs.size - {' - '.join(hamming_terms)}) div 2"
    max_overlap = f"least(ours.room, theirs.room, {parity_bound})"
    # Two sets outside the largest component are joined in both orders, so compare only one order.
    should_compare = "ours.component != theirs.component AND (NOT is_outsider OR ours.node < theirs.node)"
    may_match = similarity.is_reached(max_overlap, "ours.size", "theirs.size")
    candidates = joined.filter(when(expr(should_compare), may_match))
    ordered_pairs = candidates.selectExpr(
        "least(ours, theirs) AS low", "greatest(ours, theirs) AS high"
    )
    return ordered_pairs.selectExpr(
        "low.node AS source",
        "high.node AS target",
        "low.component AS source_component",
        "high.component AS target_component",
    ).distinct()


def _prefixes(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each set's rarest shared shingles; `room` counts shared ones from that position on."""
    postings = sets.selectExpr(
        "node", "component", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    counts = postings.groupBy("shingle").agg(
        count("*").alias("n_sets"),
        (F.min("component") != F.max("component")).alias("is_shared"),
    )
    shared = lookup_join(postings, counts.filter("is_shared"), ["shingle"], "inner")
    rarest_first = sort_array(collect_list(struct("n_sets", "shingle")))["shingle"]
    ordered = shared.groupBy("node", "component", "size").agg(
        rarest_first.alias("shared")
    )
    exploded = ordered.selectExpr("*", "posexplode(shared) AS (place, shingle)")
    overlap_bounds = exploded.selectExpr("*", "size(shared) - place AS room").drop(
        "shared", "place"
    )
    return overlap_bounds.filter(similarity.is_reached("room", "size", "room"))
