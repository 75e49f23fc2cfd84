import random
from itertools import combinations

import pytest

from tagferry.llm import queries
from tagferry.llm.bloom import BloomFilterSize
from tagferry.llm.lsh_forest import NEIGHBOURS, Forest
from tagferry.llm.minhash import SimilarityConfig, with_shingles, with_sketches
from tagferry.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tagferry.llm.set_overlaps import find_cross_component_pairs
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    assert_matches_sql,
    create_documents_df,
    generate_random_words,
    get_physical_plan,
    table,
)

STRICT_SIMILARITY = SimilarityConfig(shingle_words=3, threshold=0.85)


def apply_random_edits(words: list[str], n_edits: int, seed: int) -> list[str]:
    positions = random.Random(seed).sample(range(len(words)), n_edits)
    return [
        f"{word}{seed}" if position in positions else word
        for position, word in enumerate(words)
    ]


def generate_near_duplicates(n_texts: int) -> list[str]:
    """Return an original text, then copies with 1-7 edits; those with up to 3 still match it."""
    original = generate_random_words(130, 0)
    return [
        " ".join(apply_random_edits(original, n and n % 7 + 1, n))
        for n in range(n_texts)
    ]


def find_similar_pairs_brute_force(texts: list[str]) -> set[tuple[int, int]]:
    word_lists = [text.split() for text in texts]
    shingles = [
        {tuple(words[n : n + 3]) for n in range(len(words) - 2)} for words in word_lists
    ]
    pairs = combinations(range(len(texts)), 2)
    return {
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b]) >= 85 * len(shingles[a] | shingles[b])
    }


def find_connected_components(n_nodes: int, edges: set[tuple[int, int]]) -> list[int]:
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def test_sample_matches_exact_reference_sql(spark, sample_corpus):
    groups_df = queries.near_duplicate_groups(spark, sample_corpus)
    assert_matches_sql(groups_df, "near_duplicate_groups", sample_corpus)


def test_clusters_chains_and_pairs_match_brute_force(spark):
    rng = random.Random(1)
    texts = generate_near_duplicates(200)[1:]
    chained_variants = [generate_random_words(100, 1)]
    for seed in range(1000, 1150):
        chained_variants.append(
            apply_random_edits(rng.choice(chained_variants), rng.randint(1, 3), seed)
        )
    # Two dense clusters joined by one edge, whose endpoints both have nearer neighbours than each other.
    bridge_endpoints = [
        generate_random_words(90, 2),
        apply_random_edits(generate_random_words(90, 2), 2, 5),
    ]
    cluster_members = [
        apply_random_edits(bridge_endpoints[n % 2], n > 1, 2000 + n) for n in range(40)
    ]
    texts += [" ".join(words) for words in chained_variants + cluster_members]
    groups_df = group_near_duplicates(
        create_documents_df(spark, *texts), STRICT_SIMILARITY
    )
    expected = find_connected_components(
        len(texts), find_similar_pairs_brute_force(texts)
    )
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == list(
        enumerate(expected)
    )


def test_lsh_forest_alone_connects_cluster_with_few_candidates(spark):
    texts = generate_near_duplicates(400)
    nodes_df = create_documents_df(spark, *texts).withColumnRenamed("doc_id", "node")
    candidates = set(
        collect_sorted_rows(
            Forest.grow(with_sketches(nodes_df, STRICT_SIMILARITY)).candidates()
        )
    )
    edges = find_similar_pairs_brute_force(texts)
    assert len(candidates) <= (NEIGHBOURS + 1) * len(texts) < len(edges)
    assert find_connected_components(
        400, candidates & edges
    ) == find_connected_components(400, edges)


def test_exact_pass_finds_all_edges_and_skips_merged_components(spark):
    texts = generate_near_duplicates(120)
    edges = find_similar_pairs_brute_force(texts)

    def find_candidate_pairs(components: list[int]) -> set[tuple]:
        rows = list(zip(range(120), components, texts, strict=True))
        nodes_df = table(spark, rows, "node bigint, component bigint, text string")
        shingles_df = with_shingles(nodes_df, STRICT_SIMILARITY)
        return set(
            collect_sorted_rows(
                find_cross_component_pairs(shingles_df, STRICT_SIMILARITY),
                "source",
                "target",
            )
        )

    assert find_candidate_pairs(list(range(120))) >= edges
    assert find_candidate_pairs(find_connected_components(120, edges)) == set()


def test_variants_without_original_yield_few_candidates(spark):
    texts = [
        " ".join(apply_random_edits(generate_random_words(130, 0), 3, seed))
        for seed in range(500)
    ]
    nodes_df = create_documents_df(spark, *texts).selectExpr(
        "doc_id AS node", "doc_id AS component", "text"
    )
    pairs_df = find_cross_component_pairs(
        with_shingles(nodes_df, STRICT_SIMILARITY), STRICT_SIMILARITY
    )
    candidates = set(collect_sorted_rows(pairs_df, "source", "target"))
    edges = find_similar_pairs_brute_force(texts)
    assert edges <= candidates and len(candidates) < 3 * len(edges)


def test_handles_edge_case_rows(spark):
    long_doc = generate_random_words(200_000, 3)
    threshold_doc = generate_random_words(22, 4)
    texts = [None, "", " \t", "Two  WORDS", "two\nwords", "É", "é"]
    texts += map(
        " ".join,
        [
            long_doc,
            long_doc[:-1000],
            long_doc[:100_000],
            threshold_doc,
            threshold_doc[:19],
            threshold_doc[4:],
        ],
    )
    rows = [*enumerate(texts), (4, "two\nwords"), (None, "é"), (5, "two words")]
    corpus_df = table(
        spark, [(*row, "x") for row in rows], "doc_id bigint, text string, node string"
    )
    assert collect_sorted_rows(
        group_near_duplicates(corpus_df, STRICT_SIMILARITY).drop("text_hash")
    ) == [
        (None, 1, 6, False, 2),
        *[(n, 0, n, True, 1) for n in range(3)],
        (3, 1, 3, True, 4),
        *[(n, 1, 3, False, 4) for n in (4, 4, 5)],
        (5, 1, 5, True, 1),
        (6, 1, 6, True, 2),
        (7, 199_998, 7, True, 2),
        (8, 198_998, 7, False, 2),
        (9, 99_998, 9, True, 1),
        (10, 20, 10, True, 2),
        (11, 17, 10, False, 2),
        (12, 16, 12, True, 1),
    ]


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    rows = [
        (2, "a b", 1),
        (1, "A B", 2),
        (1, "A B", 2),
        (3, None, 3),
        (4, None, 4),
        (5, "c", 5),
    ]
    null_id_rows = [(None, "d", 6), (None, "e", 7)]
    corpus_df = table(
        spark, rows + null_id_rows * 2, "doc_id int, text string, row int"
    )
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.dtypes == corpus_df.dtypes
    assert collect_sorted_rows(deduplicated_df) == [
        *null_id_rows,
        (1, "A B", 2),
        (3, None, 3),
        (4, None, 4),
        (5, "c", 5),
    ]


def test_saturated_bloom_filter_shuffles_texts_once(spark, configure):
    rows = [(n, f"text {n % 300}") for n in range(900)] + [
        (0, "text 0"),
        *[(-1, None)] * 2,
    ]
    saturated_size = BloomFilterSize(max_bytes=64, min_bits_per_key=0)
    deduplicated_df = drop_near_duplicates(
        table(spark, rows, "doc_id int, text string"), STRICT_SIMILARITY, saturated_size
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    # One shuffle is for the texts; the other is for the keys they are joined against.
    assert get_physical_plan(deduplicated_df).count("Exchange hashpartitioning") == 2
    assert collect_sorted_rows(deduplicated_df) == [(-1, None), *rows[:300]]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark)).collect() == []


def test_region_depth_is_maximum_allowed_by_miss_rate():
    assert (SimilarityConfig().region_depth, STRICT_SIMILARITY.region_depth) == (5, 6)
    with pytest.raises(ValueError, match="more trees"):
        SimilarityConfig(threshold=0.2)
