import random

import pytest
from pyspark.sql.functions import spark_partition_id

from tagferry.llm import decontamination, phrase_index, queries
from tagferry.llm.decontamination import drop_contaminated, find_contamination
from tagferry.llm.phrase_index import PhraseIndex
from tagferry.runtime.scratch import materialize
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    assert_matches_sql,
    assert_native_plan,
    create_documents_df,
    generate_random_words,
    table,
)

PHRASES_SCHEMA = "phrase_id bigint, words array<string>"
ITEMS_SCHEMA = "item_id bigint, text string"


def test_sample_overlap_matches_sql_spec_with_native_plan(
    spark, sample_corpus, monkeypatch
):
    def materialize_with_plan_check(df, purpose):
        assert_native_plan(df)
        return materialize(df, purpose)

    for module in (phrase_index, decontamination):
        monkeypatch.setattr(module, "materialize", materialize_with_plan_check)
    overlap_df = queries.benchmark_overlap(spark, sample_corpus)
    assert_native_plan(overlap_df)
    assert_matches_sql(overlap_df, "benchmark_overlap", sample_corpus)
    assert overlap_df.filter("contaminated").count() > 5


@pytest.mark.parametrize("max_broadcast", [1_000_000, 0])
def test_exact_matches_equal_brute_force_search(spark, monkeypatch, max_broadcast):
    monkeypatch.setattr(phrase_index, "MAX_BROADCAST_WORDS", max_broadcast)
    rng = random.Random(0)
    texts = [rng.choices("aaabbc", k=rng.randrange(200)) for _ in range(20)]
    phrases = [rng.choices("abcabcx", k=rng.randint(1, 6)) for _ in range(30)]
    index = PhraseIndex.build(create_documents_df(spark, *map(" ".join, texts)))
    matches_df = index.search(
        table(spark, list(enumerate(phrases)), PHRASES_SCHEMA), slop=1
    )
    assert collect_sorted_rows(
        matches_df.filter("displacement = 0"), "doc_id", "phrase_id", "start"
    ) == [
        (doc_id, phrase_id, start)
        for doc_id, text in enumerate(texts)
        for phrase_id, phrase in enumerate(phrases)
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]


def test_persisted_index_finds_matches_within_slop(spark, output_dir):
    texts = [
        "a b rare c d",
        "a b rare x c d",
        "a b rare d x c",
        "a b rare x x x c d",
        "a b c d",
    ]
    PhraseIndex.build(
        create_documents_df(spark, *texts, "x " * 61 + "a b rare x x c d"), output_dir
    )
    phrases_df = table(spark, [(0, texts[0].split())], PHRASES_SCHEMA)
    matches_df = PhraseIndex.open(spark, output_dir).search(phrases_df, slop=2)
    assert collect_sorted_rows(matches_df, "doc_id", "start", "displacement") == [
        (0, 0, 0),
        (1, 0, 1),
        (2, 0, 2),
        (5, 61, 2),
    ]


def test_shared_instruction_joins_each_document_item_pair_once(spark, monkeypatch):
    def spy_quoted_items(*args):
        joined_dfs.append(original_quoted_items(*args))
        return joined_dfs[0]

    joined_dfs = []
    original_quoted_items = decontamination._quoted_items
    monkeypatch.setattr(decontamination, "_quoted_items", spy_quoted_items)
    instruction = " ".join(generate_random_words(60, 0))
    items_df = table(
        spark, [(n, f"{instruction} question{n}") for n in range(1000)], ITEMS_SCHEMA
    )
    texts = [f"{instruction} answer{n} {instruction}" for n in range(200)]
    overlap_df = find_contamination(
        PhraseIndex.build(create_documents_df(spark, *texts)), items_df, slop=0
    )

    assert (
        collect_sorted_rows(overlap_df.selectExpr("n_hit", "size(item_ids) AS n"))
        == [(120, 1000)] * 200
    )
    partition_sizes = [
        n
        for (n,) in collect_sorted_rows(
            joined_dfs[0].groupBy(spark_partition_id()).count(), "count"
        )
    ]
    assert (
        sum(partition_sizes) == 200 * 1000
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_decontaminates_edge_case_documents(spark):
    words = generate_random_words(12, 0)
    quote = " ".join(words)
    near_match = " ".join([*words[:6], "um", *words[6:]])
    long_text = " ".join(generate_random_words(100_000, 1))
    rows = [
        (1, None),
        (2, ""),
        (3, f"{long_text} {quote.upper()}!"),
        (4, near_match),
        (None, "Short-item"),
    ]
    rows += [(5, f"short item {quote}")] * 2 + [(6, "É nameless"), (7, "é nameless")]
    corpus_df = table(
        spark, [(*row, 0) for row in rows], "doc_id bigint, text string, position int"
    )
    items = [(9, quote), (9, quote), (10, "short item"), (11, None), (12, "?")]
    benchmark_df = table(spark, [*items, (None, "É nameless")], ITEMS_SCHEMA)
    overlap_df = find_contamination(PhraseIndex.build(corpus_df), benchmark_df)
    assert collect_sorted_rows(
        overlap_df, "doc_id", "n_words", "n_hit", "item_ids", "near_item_ids"
    ) == [
        (None, 2, 2, ["10"], []),
        (1, 0, 0, [], []),
        (2, 0, 0, [], []),
        (3, 100_012, 12, ["9"], []),
        (4, 13, 0, [], ["9"]),
        (5, 14, 14, ["10", "9"], []),
        (6, 2, 2, [], []),
        (7, 2, 0, [], []),
    ]
    clean_df = drop_contaminated(corpus_df, benchmark_df)
    assert clean_df.columns == corpus_df.columns and collect_sorted_rows(
        clean_df, "doc_id"
    ) == [(1,), (2,), (4,), (7,)]


def test_handles_empty_benchmark_or_corpus(spark):
    index = PhraseIndex.build(create_documents_df(spark, "a b"))
    overlap_df = find_contamination(index, table(spark, [], ITEMS_SCHEMA))
    assert collect_sorted_rows(overlap_df, "n_words", "contaminated") == [(2, False)]
    empty_index = PhraseIndex.build(create_documents_df(spark))
    assert (
        find_contamination(
            empty_index, table(spark, [(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
