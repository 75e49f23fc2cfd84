"""Tests for the classification, clustering and similarity search jobs."""

import random
from collections import Counter, defaultdict

import pytest

from tagferry import latest_version
from tagferry.operators.similarity import find_candidate_pairs
from tagferry.operators.subjects import NO_SUBJECT, assign_subjects
from tagferry.plans import discovery
from tests import builders as b
from tests.comparing import assert_matches_spec, collect_sorted_rows, run_spec

TOPICS = {
    "clinic": ["patient", "ward", "diagnosis", "dose", "nurse", "visit"],
    "ledger": ["invoice", "budget", "payment", "accrual", "tax", "journal"],
    "depot": ["parcel", "route", "carrier", "pallet", "dock", "manifest"],
}


def test_suggestions_are_at_least_as_accurate_as_baseline(
    spark, sample_catalog, output_dir
):
    rows = discovery.suggest_column_classifications(
        spark, sample_catalog, output_dir
    ).collect()
    results = latest_version(spark, output_dir)

    class_counts = defaultdict(Counter)
    for row in rows:
        if row.fold == "train":
            class_counts[row.column_name][row.actual] += 1
    majority_class = {
        name: min(class_counts[name], key=lambda c, n=name: (-class_counts[n][c], c))
        for name in class_counts
    }
    test_rows = [row for row in rows if row.fold == "test"]
    accuracy = sum(row.predicted == row.actual for row in test_rows) / len(test_rows)
    baseline = sum(
        majority_class.get(r.column_name, "none") == r.actual for r in test_rows
    ) / len(test_rows)

    assert accuracy >= baseline > 0.8
    assert collect_sorted_rows(results.read("accuracy")) == [
        pytest.approx((len(test_rows), accuracy, baseline))
    ]
    suggested = [row for row in rows if row.actual == "none" != row.predicted]
    assert suggested and sorted(results.read("suggestions").collect()) == sorted(
        suggested
    )


def test_every_dirty_column_gets_a_deterministic_prediction(
    spark, configure, dirty_catalog
):
    rows = discovery.suggest_column_classifications(spark, dirty_catalog).collect()
    configure({"spark.sql.shuffle.partitions": "3"})
    rerun_rows = discovery.suggest_column_classifications(
        spark, dirty_catalog
    ).collect()

    classes = {row.actual for row in rows if row.fold == "train"}
    assert len(rows) == run_spec("map_column_types", dirty_catalog).num_rows
    assert all(row.predicted in classes and 0 <= row.confidence <= 1 for row in rows)
    assert sorted(rows) == sorted(rerun_rows)


def test_model_generalizes_from_tokens_without_test_fold_leakage(spark, tmp_path):
    def make_column(name: str, *classes: str) -> dict:
        return b.column(name, classes=[*map(b.classified, classes)])

    train_columns = [
        make_column("home_email", "EMAIL"),
        make_column("total"),
        make_column("size"),
    ]
    test_columns = [make_column("BillingEmail2"), make_column("secret", "SECRET")]
    dumps = [b.make_table_dump(n, f"a{n}", train_columns) for n in range(9)]
    dumps += [b.make_table_dump(10 + n, f"0{n}", test_columns) for n in range(9)]
    source = b.write_tables(tmp_path, entity_dumps=dumps)
    predictions = discovery.suggest_column_classifications(spark, source).filter(
        "fold = 'test'"
    )

    predicted = dict(collect_sorted_rows(predictions, "column_name", "predicted"))
    assert predicted == {"BillingEmail2": "EMAIL", "secret": "none"}


def test_predicts_class_from_description_alone(spark, tmp_path):
    descriptions = {
        "PASSPORT": "the <b>passport</b>",
        "IBAN": "the bank",
        "TAX": "the tax",
        None: "the",
    }

    def make_columns(table_index: int) -> list[dict]:
        return [
            b.column(
                f"field{table_index}_{n}",
                description=descriptions[name],
                classes=[b.classified(name)],
            )
            for n, name in enumerate([*descriptions, None, None, None, None])
        ]

    dumps = [
        b.make_table_dump(n, f"{'a0'[n == 0]}{n}", make_columns(n)) for n in range(20)
    ]
    source = b.write_tables(tmp_path, entity_dumps=dumps)
    predictions = discovery.suggest_column_classifications(spark, source).filter(
        "fold = 'test'"
    )

    predicted = [
        name for _, name in collect_sorted_rows(predictions, "col_pos", "predicted")
    ]
    assert predicted == ["PASSPORT", "IBAN", "TAX", *["none"] * 5]


def test_separates_rare_subjects_despite_many_frequent_terms(spark):
    common_words_expr = "transform(sequence(1, 10500), n -> 'common' || n)"
    rare_words_expr = "transform(sequence(1, 6), n -> 'rare' || topic || n)"
    topics = spark.range(0, 20, numPartitions=2).selectExpr(
        "least(id DIV 5, 2) AS topic"
    )
    tables = topics.selectExpr(
        "*", f"if(topic = 2, {common_words_expr}, {rare_words_expr}) AS words"
    )
    assigned = assign_subjects(tables, n_subjects=3)

    groups = set(collect_sorted_rows(assigned, "topic", "subject"))
    assert len(groups) == len({subject for _, subject in groups}) == 3


def test_clustering_recovers_synthetic_subjects(spark, tmp_path):
    rng = random.Random(0)
    dumps = [b.make_table_dump(0, "wordless", name="42", path="host/none/s/42")]
    for topic, names in TOPICS.items():
        classes = [b.classified("HEALTH")] if topic == "clinic" else []
        for n in range(30):
            columns = [
                b.column(name, classes=classes)
                for name in ["id", *rng.sample(names, 5)]
            ]
            path = f"host/{topic}/s/t{n}"
            dumps.append(
                b.make_table_dump(len(dumps), path, columns, name=f"t{n}", path=path)
            )
    source = b.write_tables(tmp_path, entity_dumps=dumps)
    tables = discovery.cluster_tables_by_subject(spark, source, n_subjects=3)

    groups = (
        tables.groupBy("catalog_name", "subject", "proposed_label", "wave")
        .count()
        .collect()
    )
    by_topic = {group.catalog_name: group for group in groups}
    assert len(groups) == len({group.subject for group in groups}) == 4
    assert by_topic["none"].subject == NO_SUBJECT
    assert by_topic["clinic"].wave == 4
    for topic, names in TOPICS.items():
        assert by_topic[topic]["count"] == 30
        assert set(by_topic[topic].proposed_label.split("_")) <= set(names)


@pytest.mark.parametrize("catalog", ["dirty_catalog", "small_catalog", "empty_catalog"])
def test_every_table_gets_one_subject(spark, request, catalog):
    catalog_dir = request.getfixturevalue(catalog)
    objects = run_spec("source_objects", catalog_dir).to_pylist()
    tables = discovery.cluster_tables_by_subject(spark, catalog_dir).filter(
        "wave IS NOT NULL"
    )

    assert collect_sorted_rows(tables, "guid") == sorted(
        (o["guid"],) for o in objects if o["level"] == "table"
    )


def test_finds_near_duplicates_at_threshold_despite_boilerplate_columns(
    spark, tmp_path
):
    boilerplate = [f"audit_{n}" for n in range(7)]
    name_sets = []
    for group_id in range(40):
        group_columns = [f"own_{group_id}_{n}" for n in range(4)]
        name_sets += [boilerplate + group_columns[:size] for size in (0, 1, 3, 4)]
    name_sets += [name_sets[1]] * 30
    dumps = [
        b.make_table_dump(n, f"t{n}", [*map(b.column, names)])
        for n, names in enumerate(name_sets)
    ]
    source = b.write_tables(tmp_path, entity_dumps=dumps)

    pairs = discovery.similar_table_definitions(spark, source)
    assert_matches_spec(pairs, "similar_table_definitions", source)
    assert set(collect_sorted_rows(pairs, "n_shared", "n_union")) == {
        (8, 8),
        (8, 10),
        (10, 11),
    }


def test_prunes_candidate_pairs_just_below_similarity_threshold(spark):
    """All sets share ten names. Only set 0 has no extra names, so every similar pair includes it."""
    shared_names_expr = "transform(sequence(1, 10), n -> 'core' || n)"
    unique_names_expr = "if(id = 0, array(), array('a' || id, 'b' || id))"
    name_sets = spark.range(500).selectExpr(
        "id AS set_id", f"concat({shared_names_expr}, {unique_names_expr}) AS names"
    )

    assert collect_sorted_rows(find_candidate_pairs(name_sets)) == [
        (0, set_id) for set_id in range(1, 500)
    ]
