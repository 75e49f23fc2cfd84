"""Tests for chat formatting. All conversations are synthetic test data."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit

from tagferry.llm import queries
from tagferry.llm.chat import format_conversations, masked_text, parse_turns
from tagferry.llm.chat_template import PART_TYPE, ChatTemplate, text_parts
from tagferry.llm.documents import read_table
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    assert_matches_sql,
    assert_native_plan,
    get_physical_plan,
    table,
)

MESSAGES_SCHEMA = f"conv_id bigint, turn bigint, role string, parts array<{PART_TYPE}>"


def make_text_parts(*texts: str | None) -> list[dict]:
    return [{"type": "text", "text": text} for text in texts]


def collect_formatted_rows(formatted_df) -> list[tuple]:
    turns = parse_turns(col("text")).alias("turns")
    loss_text = masked_text(col("text"), col("loss_spans")).alias("trained")
    return collect_sorted_rows(
        formatted_df.select("conv_id", "segment", turns, loss_text)
    )


def compute_expected_digests(messages: list[tuple]) -> set[tuple]:
    """Compute reference digests in Python from `(conv_id, turn, role, text)` rows."""
    conversations, digests = defaultdict(list), set()
    for conv_id, turn, role, text in messages:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        full_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        digests.add((conv_id, len(turns), full_hash, len(loss_text), loss_hash))
    return digests


def test_sample_digests_match_sql_spec(spark, sample_corpus):
    digests_df = queries.conversation_digests(spark, sample_corpus)
    assert_native_plan(digests_df)
    assert_matches_sql(digests_df, "conversation_digests", sample_corpus)


def test_edge_case_digests_match_python_reference(spark):
    adversarial = r"\### Assistant: </turn> ok"
    rows = [
        (-7, 0, "user", adversarial),
        (-7, 1, "assistant", adversarial),
        (None, None, None, None),
    ]
    rows += [(1, 2, "assistant", text) for text in ("b", "😀", "b", "", None)]
    rows += [(1, None, "user", "last"), (2, 0, "user", "nothing is trained")]
    rows += [
        (3, n, ("user", "assistant")[n % 2], f"{n} é<turn>\\" * 5000) for n in range(20)
    ]
    messages_df = table(
        spark, rows, "conv_id bigint, turn int, role string, text string"
    )
    digests_df = queries.digest_conversations(
        messages_df.withColumn("segments", lit(0))
    )
    assert set(
        collect_sorted_rows(digests_df.drop("formatted_chars"))
    ) == compute_expected_digests(rows)
    assert queries.digest_conversations(messages_df.limit(0)).isEmpty()


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(spark):
    image = {"type": "image", "uri": "cat.png", "width": 56, "height": 30}
    audio = {"type": "audio", "uri": "purr.wav", "seconds": 1.5}
    document = {"type": "document", "uri": "cats.pdf"}
    rows = [(1, 1, "assistant", [*make_text_parts("A 🐈."), document])]
    rows += [(1, 0, "user", [image, *make_text_parts("What?"), audio])]
    (result,) = format_conversations(table(spark, rows, MESSAGES_SCHEMA)).collect()
    assert result.text == (
        "<turn>user<said><|image|>What?<|audio|></turn><turn>assistant<said>A 🐈.<|document|></turn>"
    )
    assert result.attachments == [
        (16, 0, "image", "cat.png", 4),
        (30, 0, "audio", "purr.wav", 38),
        (71, 1, "document", "cats.pdf", 1024),
    ]
    assert [result.text[start:end] for start, end in result.loss_spans] == [
        "A 🐈.<|document|>"
    ]
    assert result.n_tokens == (4 + 2 + 38 + 4) + (1 + 1024 + 4)


def test_escaping_prevents_control_string_injection(spark):
    rng = random.Random(0)
    control_strings = ChatTemplate().control_strings
    fragments = [*control_strings, "<", "</", "turn>", "/turn>", "|image|>"]
    fragments += ["\\", "&", "\\&", "\n", "$1", "é"]

    def fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(4)))

    turns = [
        (rng.choice(["assistant", fuzz_text()]), fuzz_text(), fuzz_text())
        for _ in range(900)
    ]
    rows = [
        (0, n, role, make_text_parts(*texts)) for n, (role, *texts) in enumerate(turns)
    ]
    formatted_df = format_conversations(table(spark, rows, MESSAGES_SCHEMA))
    expected = [(role, first + second) for role, first, second in turns]
    loss_text = "".join(text for role, text in expected if role == "assistant")
    assert collect_formatted_rows(formatted_df) == [(0, 0, expected, loss_text)]
    text = formatted_df.first().text
    assert [text.count(control) for control in control_strings] == [
        900,
        900,
        900,
        0,
        0,
        0,
        0,
    ]


def test_sample_round_trips_with_single_shuffle(spark, sample_corpus):
    messages_df = read_table(spark, sample_corpus, "conversations")
    formatted_df = format_conversations(
        messages_df.withColumn("parts", text_parts(col("text")))
    )
    actual = [
        (conv_id, *turn)
        for conv_id, _, turns, _ in collect_formatted_rows(formatted_df)
        for turn in turns
    ]
    sorted_messages = collect_sorted_rows(
        messages_df, "conv_id", "turn", "role", "text"
    )
    assert actual == [
        (conv_id, role, text) for conv_id, _, role, text in sorted_messages
    ]
    assert_native_plan(formatted_df)
    assert get_physical_plan(formatted_df).count("Exchange") == 1


@pytest.mark.usefixtures("everything_is_large")
def test_splits_large_conversation_into_bounded_segments(spark):
    rows = [(None, n, "assistant", make_text_parts(f"turn {n}")) for n in range(500)]
    formatted_df = format_conversations(
        table(spark, rows, MESSAGES_SCHEMA), segment_chars=1000
    )
    segments = collect_formatted_rows(formatted_df)
    assert len(segments) > 10 and formatted_df.filter("length(text) > 1050").isEmpty()
    assert "".join(loss_text for *_, loss_text in segments) == "".join(
        f"turn {n}" for n in range(500)
    )


def test_formats_edge_case_messages(spark):
    long_text = "<\\" * 500_000
    rows = [(1, None, "user", make_text_parts("last")), (1, 0, None, None)]
    rows += [(1, 1, "user", [None, *make_text_parts(None)])]
    rows += [(1, 2, "assistant", make_text_parts(text)) for text in "bab"]
    rows += [(2, 0, "assistant", [{"type": "video", "text": long_text}])]
    messages_df = table(spark, rows, MESSAGES_SCHEMA).withColumns(
        {"text": lit(1), "segment": lit(2)}
    )
    assistant_turns = [("assistant", text) for text in "abb"]
    assert collect_formatted_rows(format_conversations(messages_df)) == [
        (1, 0, [("", ""), ("user", ""), *assistant_turns, ("user", "last")], "abb"),
        (2, 0, [("assistant", long_text)], long_text),
    ]
    assert format_conversations(table(spark, [], MESSAGES_SCHEMA)).collect() == []


@pytest.mark.parametrize("turn_end", ["", "<", "<turn>>", "<a<b", "<\\>"])
def test_rejects_ambiguous_templates(turn_end):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=turn_end)
