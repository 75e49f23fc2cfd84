"""Exact and near-duplicate document detection using MinHash and an LSH forest.

1. Compute a fingerprint and a sketch of about 400 bytes for each text in a single pass.
2. Collapse documents with identical shingle sets into one node, so a group of exact duplicates
   costs no more than a single document.
3. Generate a few candidates per node from the forest, verify them against the full shingle sets,
   and compute connected components. Full sets are built only for nodes with potential duplicates.
4. Compare nodes exactly in dense regions that still contain multiple components.

No step generates all pairs in a group or collects a group into one task. Each step is materialized
to shared scratch storage, so losing an executor requires recomputing at most the current step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    max_by,
    monotonically_increasing_id,
    struct,
)

from tagferry.llm.bloom import DEFAULT_FILTER_SIZE, BlockedBloom, BloomFilterSize
from tagferry.llm.documents import row_key
from tagferry.llm.lsh_forest import Forest
from tagferry.llm.minhash import SimilarityConfig, with_shingles, with_sketches
from tagferry.llm.set_overlaps import verify_candidate_pairs, find_cross_component_pairs
from tagferry.operators.graphs import connected_components, relabel
from tagferry.operators.grouping import aggregate_by, latest_per_key
from tagferry.operators.joins import lookup_join
from tagferry.runtime.scratch import materialize
from tagferry.runtime.session import run_in_parallel

DEFAULT_SIMILARITY = SimilarityConfig()


def group_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Group documents `(doc_id, text)` into connected components of near-duplicates.

    Texts are compared without truncation. Null texts and texts with no words never match. The
    output has one row per input row, including duplicates, and rows that share an id are evaluated
    independently by text. A null id is used as the component id only if the group has no other id.
    Other columns are ignored, and empty input produces empty output. The input is scanned twice.

    Returns:
        `doc_id`, `n_shingles`, `component_id` (the minimum id in the group), `kept` (whether
        `doc_id` equals `component_id`), and `component_size` (the group's row count).
    """
    return _assign_duplicate_groups(documents, similarity).selectExpr(
        "row.doc_id",
        "n_shingles",
        "coalesce(least_id, row.doc_id) AS component_id",
        "row.doc_id <=> coalesce(least_id, row.doc_id) AS kept",
        "coalesce(group_rows, 1) AS component_size",
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    filter_size: BloomFilterSize = DEFAULT_FILTER_SIZE,
) -> DataFrame:
    """Deduplicate to one row per `group_near_duplicates` group, preserving all columns.

    Keeps the row with the minimum id, or one such row if there is a tie. Rows with the same id and
    text are deduplicated even if they have no words. Only the keys of dropped or repeated rows are
    added to a Bloom filter, which is sized for those keys. Rows that match the filter are shuffled
    once; all other rows bypass the shuffle.
    """
    row_counts = aggregate_by(
        _assign_duplicate_groups(documents, similarity),
        ["row", "component", "least_id"],
        count("*").alias("n_rows"),
    )
    duplicates = materialize(
        row_counts.filter("component IS NOT NULL OR n_rows > 1"), "copies"
    )
    min_id_rows = duplicates.filter(
        "component IS NOT NULL AND row.doc_id <=> least_id"
    ).groupBy("component")
    flagged = lookup_join(
        duplicates, min_id_rows.agg(F.min("row").alias("winner")), ["component"]
    ).selectExpr("row", "n_rows", "coalesce(row != winner, false) AS goes")
    dedup_keys = materialize(flagged.filter("goes OR n_rows > 1"), "listed")

    bloom = BlockedBloom.build(dedup_keys.select("row"), filter_size)
    keyed = documents.select(row_key().alias("row"), struct("*").alias("document"))
    deduplicated = _deduplicate_and_join(
        bloom.possible(keyed, col("row")), dedup_keys, "left"
    )
    retained = deduplicated.filter("goes IS NOT TRUE").select(*keyed.columns)
    return bloom.ruled_out(keyed, col("row")).union(retained).select("document.*")


def _assign_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each `row` with `n_shingles`, plus `component` and group stats for duplicates."""
    texts = documents.select(row_key().alias("row"), "text")
    sketched = with_sketches(texts, similarity).drop("text")
    sketches = materialize(
        sketched.withColumn("node", monotonically_increasing_id()), "sketches"
    )

    non_empty = sketches.filter("n_shingles > 0")
    fingerprint_groups = non_empty.groupBy("fingerprint").agg(
        F.max("node").alias("node"),
        max_by("row", "node").alias("row"),
        F.min("row.doc_id").alias("first_id"),
        count("*").alias("n_rows"),
    )
    nodes, forest = run_in_parallel(
        documents.sparkSession,
        lambda: materialize(fingerprint_groups, "nodes"),
        lambda: Forest.grow(latest_per_key(non_empty, ["fingerprint"], ["node"])),
    )
    shingle_sets = _build_shingle_sets(
        texts, nodes.join(forest.nodes, "node", "semi"), similarity
    )
    components = _find_components(forest, shingle_sets, similarity)

    members = relabel(
        nodes.withColumnRenamed("node", "component"), "component", components
    )
    group_stats = members.groupBy("component").agg(
        F.min("first_id").alias("least_id"), F.sum("n_rows").alias("group_rows")
    )
    duplicates = lookup_join(
        members, group_stats.filter("group_rows > 1"), ["component"], "inner"
    )
    assignments = duplicates.select("fingerprint", *group_stats.columns)
    return lookup_join(
        sketches.select("row", "n_shingles", "fingerprint"),
        assignments,
        ["fingerprint"],
    )


def _build_shingle_sets(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `node`, `shingles` and `parity` for the given nodes.

    A Bloom filter drops most other texts before the shuffle.
    """
    nodes = materialize(nodes.select("row", "node"), "compared")
    prefiltered = BlockedBloom.build(nodes.select("row")).possible(texts, col("row"))
    node_texts = _deduplicate_and_join(prefiltered, nodes, "inner")
    return materialize(
        with_shingles(node_texts, similarity).drop("row", "text"), "sets"
    )


def _deduplicate_and_join(
    texts: DataFrame, materialized: DataFrame, how: str
) -> DataFrame:
    """Deduplicate texts by `row` and join them to a materialized table in a single shuffle.

    All fields of a join key become nullable when it is read back from storage. Without aligning
    the types first, Spark would cast the other key for the join and shuffle the texts again.
    """
    aligned = texts.withColumn(
        "row", col("row").cast(materialized.schema["row"].dataType)
    )
    return latest_per_key(aligned, ["row"], ["row"]).join(materialized, "row", how)


def _find_components(
    forest: Forest, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `node` and `component` for every node in the forest."""
    edges = materialize(
        verify_candidate_pairs(forest.candidates(), shingle_sets, similarity), "links"
    )
    singletons = forest.nodes.selectExpr("node", "node AS component")
    components = materialize(
        relabel(singletons, "component", connected_components(edges)), "components"
    )

    undecided = materialize(
        shingle_sets.join(forest.undecided_nodes(components), "node"), "undecided"
    )
    cross_pairs = verify_candidate_pairs(
        find_cross_component_pairs(undecided, similarity), shingle_sets, similarity
    )
    cross_edges = cross_pairs.selectExpr(
        "source_component AS source", "target_component AS target"
    )
    merged = connected_components(materialize(cross_edges.distinct(), "bridges"))
    return relabel(components, "component", merged)
