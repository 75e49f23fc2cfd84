import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tagferry.llm import queries, vocabularies
from tagferry.llm.documents import read_table
from tagferry.llm.packing import (
    DEFAULT_VOCABULARY,
    pack_best_fit,
    build_sequences,
    pack_documents,
)
from tagferry.llm.vocabularies import _load_tiktoken, read_vocabulary
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import create_documents_df, generate_random_words, table

COSTS = {8: 12.0, 16: 18.0, 32: 40.0}


def test_best_fit_opens_cheapest_bin_per_token_fills_tightest_and_shrinks_last():
    bins = pack_best_fit([20, 13, 9, 5, 3, 3], COSTS)
    assert [(bin_.length, bin_.pieces) for bin_ in bins] == [
        (32, [(0, 0), (2, 20), (4, 29)]),
        (16, [(1, 0), (5, 13)]),
        (8, [(3, 0)]),
    ]


@given(st.lists(st.integers(1, 32), max_size=60))
def test_best_fit_matches_brute_force(sizes):
    sizes.sort(reverse=True)
    free_space, contents = [], []
    for chunk_index, size in enumerate(sizes):
        candidate_bins = [
            bin_index
            for bin_index, remaining in enumerate(free_space)
            if remaining >= size
        ]
        if not candidate_bins:
            candidate_bins = [len(free_space)]
            free_space.append(16 if size <= 16 else 32)
            contents.append([])
        best_bin = min(candidate_bins, key=free_space.__getitem__)
        free_space[best_bin] -= size
        contents[best_bin].append(chunk_index)
    bins = pack_best_fit(sizes, COSTS)
    assert [
        [chunk_index for chunk_index, _ in bin_.pieces] for bin_ in bins
    ] == contents
    assert all(bin_.length == min(n for n in COSTS if n >= bin_.used) for bin_ in bins)


def test_sequences_contain_every_token_exactly_once(spark):
    texts = [" ".join(generate_random_words(n % 23 + 1, n)) for n in range(60)]
    corpus_df = create_documents_df(spark, *texts)
    placements_df = pack_documents(corpus_df, COSTS, shard_pieces=30).cache()
    sequences = {
        row.sequence_id: row
        for row in build_sequences(corpus_df, placements_df).collect()
    }
    restored_tokens = [[] for _ in texts]
    for placement in placements_df.orderBy("token_start").collect():
        input_ids = sequences[placement.sequence_id].input_ids
        assert len(input_ids) == placement.sequence_length
        restored_tokens[placement.doc_id] += input_ids[placement.sequence_offset :][
            : placement.n_tokens
        ]
    tokenizer = read_vocabulary(DEFAULT_VOCABULARY)
    assert restored_tokens == [
        [*tokenizer.encode(text), tokenizer.end_of_text()] for text in texts
    ]
    assert collect_sorted_rows(
        pack_documents(corpus_df.repartition(5), COSTS, shard_pieces=30)
    ) == collect_sorted_rows(placements_df)


def test_sample_padding_is_below_one_percent(spark, sample_corpus):
    placements_df = queries.packed_sequences(spark, sample_corpus)
    sequences = (
        placements_df.groupBy("sequence_id", "sequence_length")
        .sum("n_tokens")
        .collect()
    )
    assert all(used <= length for _, length, used in sequences)
    assert len({length for _, length, _ in sequences}) > 2
    assert sum(row[2] for row in sequences) > 0.99 * sum(row[1] for row in sequences)


def test_sample_shards_match_reference_packing(spark, sample_corpus):
    corpus_df = read_table(spark, sample_corpus, "documents")
    encoding = _load_tiktoken(read_vocabulary(DEFAULT_VOCABULARY).content)[0]
    chunks = []
    for doc_id, text in collect_sorted_rows(corpus_df, "doc_id", "text"):
        n_tokens = len(encoding.encode_ordinary(text)) + 1
        chunks += [
            (doc_id, start, min(n_tokens - start, 2048))
            for start in range(0, n_tokens, 2048)
        ]
    placements_df = pack_documents(
        corpus_df, {512: 6.0, 1024: 10.0, 2048: 21.0}, shard_pieces=300
    )
    actual = {
        row[:3]: row[3:] for row in collect_sorted_rows(placements_df.drop("text_hash"))
    }
    assert list(actual) == chunks

    shards = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: -chunk[2]):
        bins = shards[actual[chunk][0] >> 32]
        if not any(bin_["room"] >= chunk[2] for bin_ in bins):
            bins.append(
                {"room": 1024 if chunk[2] <= 1024 else 2048, "used": 0, "offsets": {}}
            )
        best_bin = min(
            (bin_ for bin_ in bins if bin_["room"] >= chunk[2]),
            key=lambda bin_: bin_["room"],
        )
        best_bin["offsets"][chunk] = best_bin["used"]
        best_bin.update(
            room=best_bin["room"] - chunk[2], used=best_bin["used"] + chunk[2]
        )
    assert len(shards) > 3 and actual == {
        chunk: (
            (shard << 32) + n,
            min(x for x in (512, 1024, 2048) if x >= bin_["used"]),
            offset,
        )
        for shard, bins in shards.items()
        for n, bin_ in enumerate(bins)
        for chunk, offset in bin_["offsets"].items()
    }


def test_handles_edge_case_rows(spark):
    rows = [(1, None, 7), (2, "", 7), (3, "a", 7), (3, "a", 8), (None, "a", 7)]
    rows += [(4, "a " * 20_000, 7)]
    placements_df = pack_documents(
        table(spark, rows, "doc_id bigint, text string, n_tokens int")
    )
    assert collect_sorted_rows(
        placements_df, "doc_id", "token_start", "n_tokens", "sequence_length"
    ) == [
        (None, 0, 2, 4096),
        (1, 0, 0, None),
        (2, 0, 0, None),
        (3, 0, 2, 4096),
        (4, 0, 8192, 8192),
        (4, 8192, 8192, 8192),
        (4, 16384, 3618, 4096),
    ]
    assert pack_documents(create_documents_df(spark)).collect() == []
    with pytest.raises(ValueError):
        pack_documents(create_documents_df(spark), {})


def test_long_text_tokenization_matches_unchunked_encoding():
    tokenizer = read_vocabulary(DEFAULT_VOCABULARY)
    encoding = _load_tiktoken(tokenizer.content)[0]
    text = "".join(
        word + "  \n "[n % 4 :] for n, word in enumerate(generate_random_words(9000, 1))
    )
    assert tokenizer.encode(text) == encoding.encode_ordinary(text)
    assert (
        encoding.decode(tokenizer.encode(" " * 2_000_000 + "x"))
        == " " * 2_000_000 + "x"
    )
    for separator in ("\t", ",", ""):
        text = separator.join(generate_random_words(7000, 2))
        assert tokenizer.encode(text) == encoding.encode_ordinary(text)


@pytest.mark.parametrize(("stretch_chars", "window_bytes"), [(1, 1), (5, 3), (30, 16)])
def test_chunk_boundaries_do_not_change_tokens(
    monkeypatch, stretch_chars, window_bytes
):
    monkeypatch.setattr(vocabularies, "STRETCH_CHARS", stretch_chars)
    monkeypatch.setattr(vocabularies, "WINDOW_BYTES", window_bytes)
    tokenizer = read_vocabulary(DEFAULT_VOCABULARY)
    rng = random.Random(0)
    encoding = _load_tiktoken(tokenizer.content)[0]
    fragments = [*"a0 \t\n\x1c\xa0'=-.é語😀", "'s", "'ll", "the", "ing", "12", "ÃÂ"]
    for _ in range(300):
        sampled = rng.choices(fragments, k=12)
        text = "".join(fragment * rng.choice([1, 1, 2, 7, 90]) for fragment in sampled)
        assert tokenizer.encode(text) == encoding.encode_ordinary(text)
