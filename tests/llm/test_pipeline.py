from collections import Counter
from itertools import accumulate, pairwise

import pytest

import corpus_pipeline
from tagferry import latest_version
from tagferry.llm.documents import read_table
from tagferry.llm.packing import DEFAULT_VOCABULARY
from tagferry.llm.vocabularies import read_vocabulary
from tagferry.runtime.scratch import materialize
from tests.llm.corpus import table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def generate_text(words: list[str], seed: int) -> str:
    return " ".join(f"{words[n % 3]} {seed}x{n}" for n in range(150))


def test_each_stage_affects_only_targeted_documents(spark, sample_corpus):
    benchmark_text = read_table(spark, sample_corpus, "benchmark").first().text
    english = [generate_text(["the", "with", "that"], seed) for seed in range(4)]
    german = [generate_text(["und", "nicht", "sich"], seed) for seed in range(4)]
    rows = [
        (n, text, "en" if n < 3 else "de")
        for n, text in enumerate(english[:3] + german[:3])
    ]
    # The email address is synthetic.
    rows += [
        (6, f"{german[3]} kim@example.org", None),
        (None, "that with the " * 40_000, "en"),
    ]
    rows += [(10, None, "en"), (11, "", None), (12, "12 + 34", "de")]
    rows += [
        rows[0],
        (20, english[1].upper(), "en"),
        (21, f"{german[0]} und nicht", "de"),
    ]
    rows += [(30, f"{english[3]} {benchmark_text}", "en")]
    docs_df = table(
        spark,
        [(*row, None, None, "x") for row in rows],
        f"{DOCUMENTS_SCHEMA}, score string",
    )

    rows_by_stage, dtypes = {}, docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == dtypes
        docs_df = materialize(stage(spark, docs_df, sample_corpus), name)
        rows_by_stage[name] = docs_df.orderBy("doc_id").collect()
    ids = {
        name: [row.doc_id for row in stage_rows]
        for name, stage_rows in rows_by_stage.items()
    }
    assert ids["language_id"] == [None, 0, *range(7), 20, 21, 30]
    assert ids["near_dedup"] == [None, *range(7), 30]
    assert ids["decontamination"] == ids["pii"] == [None, *range(7)]
    assert set(ids["packing"]) == set(ids["pii"])
    assert [row.text for row in rows_by_stage["pii"][1:7]] == english[:3] + german[:3]
    redacted = f"{german[3]} <EMAIL>"
    assert rows_by_stage["pii"][7] == (6, redacted, "de", None, len(redacted), "x")


def test_training_sequences_are_rebuilt_from_published_output(
    spark, sample_corpus, output_dir
):
    placements_df = corpus_pipeline.run(spark, sample_corpus, output_dir)
    assert 700 < placements_df.select("doc_id").distinct().count() < 950
    assert placements_df.filter("sequence_id IS NULL").isEmpty()

    actual = Counter()
    for sequence in corpus_pipeline.read_training_sequences(
        spark, output_dir
    ).collect():
        bounds = pairwise(accumulate(sequence.piece_lengths, initial=0))
        chunks = (tuple(sequence.input_ids[start:end]) for start, end in bounds)
        actual.update(zip(sequence.doc_ids, chunks, strict=True))
    tokenizer = read_vocabulary(DEFAULT_VOCABULARY)
    expected = Counter()
    cleaned_docs = latest_version(spark, output_dir).read("documents").collect()
    for document in cleaned_docs:
        token_ids = (*tokenizer.encode(document.text), tokenizer.end_of_text())
        expected.update(
            (document.doc_id, token_ids[n : n + 8192])
            for n in range(0, len(token_ids), 8192)
        )
    assert actual == expected and any(
        "<EMAIL>" in document.text for document in cleaned_docs
    )


def test_language_imputation_breaks_ties_alphabetically(
    spark, sample_corpus, monkeypatch
):
    monkeypatch.setattr(
        "tagferry.llm.crf.AdaGrad.step", lambda optimiser, gradient: None
    )
    rows = [(0, "same", "fr"), (1, "same", "de"), (2, "same", None)]
    docs_df = table(spark, rows, "doc_id int, text string, lang string")
    identified_df = corpus_pipeline.keep_identified(spark, docs_df, sample_corpus)
    assert [row.lang for row in identified_df.orderBy("doc_id").collect()] == [
        "fr",
        "de",
        "de",
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, sample_corpus, name, stage):
    assert (
        stage(spark, table(spark, [], DOCUMENTS_SCHEMA), sample_corpus).collect() == []
    )
