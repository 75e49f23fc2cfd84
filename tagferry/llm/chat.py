"""Formatting conversations of typed content parts for training, with built-in functions only.

Each message is rendered in its own row and then joined with the others of its conversation. A long
conversation comes out as several consecutive segments, which are found by a running total over
range slices, so no conversation has to fit one row or one task.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    collect_list,
    concat,
    expr,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
)

from tagferry.llm.chat_template import ChatTemplate, PartVisitor
from tagferry.operators.windows import prepare_ordered_groups

DEFAULT_TEMPLATE = ChatTemplate()
DEFAULT_VISITOR = PartVisitor(DEFAULT_TEMPLATE)

# The attachments among a turn's rendered parts, each with its offset in the turn.
_ATTACHMENTS_SQL = """
    array_compact(transform(rendered, (part, index) -> if(part.type IS NULL, NULL, struct(
        aggregate(slice(lengths, 1, index), head_chars, (sum, length) -> sum + length) AS offset,
        turn, part.type, part.uri, part.n_tokens
    ))))
"""
_LOSS_SPANS_SQL = """
    transform(filter(turns, turn -> turn.is_trained), turn -> struct(
        turn.start - start + turn.head_chars AS start,
        turn.start - start + turn.head_chars + turn.content_chars AS end
    ))
"""
_SHIFTED_ATTACHMENTS_SQL = """
    flatten(transform(turns, turn -> transform(turn.attachments, own -> struct(
        turn.start - start + own.offset AS offset, own.turn, own.type, own.uri, own.n_tokens
    ))))
"""


def format_conversations(
    messages: DataFrame,
    visitor: PartVisitor = DEFAULT_VISITOR,
    trained_roles: Sequence[str] = ("assistant",),
    segment_chars: int = 1 << 18,
) -> DataFrame:
    """Render messages `(conv_id, turn, role, parts)`; see `PART_TYPE` and `text_parts`.

    Every row becomes a turn, repeated ones too. Turns are in the order of `turn`, null last, and
    ties in the order of their role and content. A null role, text, part or list of parts is empty,
    and rows with a null `conv_id` form one conversation. Other columns are ignored, and an empty
    table gives no rows.

    Args:
        trained_roles: the roles whose content, and nothing else, is under the loss mask.
        segment_chars: the turns that start within the same so many characters form a segment. A
            turn is never cut, however long it is.

    Returns:
        `conv_id`, the rising `segment`, its `n_turns`, `text` and `loss_spans`, its `attachments`
        in the order of their placeholders, and `n_tokens` with all of them expanded. Offsets count
        code points from the start of the segment.
    """
    turns = _render_turns(messages, visitor, trained_roles)
    order = ["is_unnumbered", "turn", "role", "content", "attachments"]
    turns, conversations = prepare_ordered_groups(turns, ["conv_id"], order)
    placed = conversations.with_running_total(turns, "n_chars", "end")

    turn = struct(
        expr("end - n_chars AS start"),
        concat("head", "content", lit(visitor.template.turn_end)).alias("text"),
        *("head_chars", "content_chars", "is_trained", "attachments"),
    )
    segment = expr(f"(end - n_chars) div {segment_chars} AS segment")
    segments = placed.groupBy("conv_id", segment).agg(
        sort_array(collect_list(turn)).alias("turns"),
        expr("min(end - n_chars) AS start"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    return segments.selectExpr(
        "conv_id",
        "segment",
        "bigint(size(turns)) AS n_turns",
        "array_join(turns.text, '') AS text",
        f"{_LOSS_SPANS_SQL} AS loss_spans",
        f"{_SHIFTED_ATTACHMENTS_SQL} AS attachments",
        "n_tokens",
    )


def parse_turns(text: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Read formatted text back into a list of `role` and `content`. Placeholders stay in it."""
    pattern = f"(?s){re.escape(template.turn_start)}(.*?){re.escape(template.turn_end)}"

    def parse(turn: Column) -> Column:
        role, content = (
            substring_index(turn, template.role_end, side) for side in (1, -1)
        )
        return struct(
            template.unescape(role).alias("role"),
            template.unescape(content).alias("content"),
        )

    return transform(regexp_extract_all(text, lit(pattern), 1), parse)


def masked_text(
    text: Column, loss_spans: Column, template: ChatTemplate = DEFAULT_TEMPLATE
) -> Column:
    """All of a formatted text that is under its loss mask, unescaped."""
    pieces = transform(
        loss_spans,
        lambda span: substr(text, span["start"] + 1, span["end"] - span["start"]),
    )
    return template.unescape(array_join(pieces, ""))


def _render_turns(
    messages: DataFrame, visitor: PartVisitor, trained_roles: Sequence[str]
) -> DataFrame:
    template = visitor.template
    role = coalesce("role", lit(""))
    head = concat(
        lit(template.turn_start), template.escape(role), lit(template.role_end)
    )
    visited = messages.select(
        "conv_id",
        "turn",
        role.alias("role"),
        role.isin(*trained_roles).alias("is_trained"),
        head.alias("head"),
        transform(coalesce("parts", array()), visitor.visit).alias("rendered"),
    )
    measured = visited.selectExpr(
        "*",
        "array_join(rendered.text, '') AS content",
        "transform(rendered, part -> length(part.text)) AS lengths",
        "bigint(length(head)) AS head_chars",
    )
    # Each of a turn's three markers and its role count as one token.
    return measured.selectExpr(
        *("conv_id", "turn", "role", "is_trained", "head", "content", "head_chars"),
        "turn IS NULL AS is_unnumbered",
        "length(content) AS content_chars",
        f"head_chars + length(content) + {len(template.turn_end)} AS n_chars",
        "aggregate(rendered.n_tokens, 4L, (sum, own) -> sum + own) AS n_tokens",
        f"{_ATTACHMENTS_SQL} AS attachments",
    )
