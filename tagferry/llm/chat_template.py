"""Chat template markers and a visitor that renders typed content parts."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    length,
    lit,
    regexp_replace,
    replace,
    struct,
    when,
)

# Schema of a message part. `type` (text, image, audio or document) determines which fields apply.
PART_TYPE = """struct<
    type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int
>"""

_PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format that renders each turn as `turn_start`, role, `role_end`, content, `turn_end`.

    Text is escaped to prevent marker injection: backslashes are doubled, and `\\&` is inserted
    after the first character of each control string. A partial control string at the end of the
    text is also escaped, because the next part could complete it.

    Attributes:
        placeholders: placeholder string for each attachment type.
        reserved: additional control strings, such as a tokenizer's special tokens.
    """

    turn_start: str = "<turn>"
    role_end: str = "<said>"
    turn_end: str = "</turn>"
    placeholders: Mapping[str, str] = field(default_factory=_PLACEHOLDERS.copy)
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self) -> None:
        controls = self.control_strings
        forbidden = {"\\", "&", *(control[:1] for control in controls)}
        for control in controls:
            is_prefix = sum(other.startswith(control) for other in controls) > 1
            if (
                len(control) < 2
                or is_prefix
                or control[0] in "\\&"
                or forbidden & {*control[1:]}
            ):
                raise ValueError(
                    f"{control!r} could not be told from other control strings."
                )

    @property
    def control_strings(self) -> tuple[str, ...]:
        """All markers, placeholders and reserved strings, which only the template may emit."""
        markers = self.turn_start, self.role_end, self.turn_end
        return *markers, *self.placeholders.values(), *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings. Null becomes an empty string."""
        escaped = replace(coalesce(text, lit("")), lit("\\"), lit("\\\\"))
        return regexp_replace(
            escaped,
            "|".join(map(_control_start_pattern, self.control_strings)),
            r"$0\\&",
        )

    def unescape(self, text: Column) -> Column:
        """Undo `escape`."""
        return regexp_replace(text, r"\\(?:&|(\\))", "$1")


@dataclass(frozen=True)
class PartVisitor:
    """Renders each type of content part and estimates its token count.

    Subclass to customise token counting. Parts with an unknown or null type are treated as text.

    Attributes:
        chars_per_token: average characters per token, used to estimate text token counts.
        patch_pixels: side length of a square image patch. Each patch is one token.
        default_pixels, default_seconds, default_pages: fallbacks for missing or invalid sizes.
    """

    template: ChatTemplate = field(default_factory=ChatTemplate)
    chars_per_token: float = 4.0
    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 1024
    default_pixels: int = 448
    default_seconds: float = 30.0
    default_pages: int = 1

    def visit(self, part: Column) -> Column:
        """Render a part as a struct of `text`, `n_tokens` and (for attachments) `type`, `uri`."""
        return (
            when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Render escaped text, estimating its token count from its length."""
        n_tokens = ceil(coalesce(length(part["text"]), lit(0)) / self.chars_per_token)
        return _rendered_part(
            self.template.escape(part["text"]), n_tokens, lit(None), lit(None)
        )

    def visit_image(self, part: Column) -> Column:
        """Render an image placeholder, counting one token per patch."""
        n_patch_cols, n_patch_rows = (
            ceil(
                _size_or_default(part[dimension], self.default_pixels)
                / self.patch_pixels
            )
            for dimension in ("width", "height")
        )
        return self._attachment("image", part, n_patch_cols * n_patch_rows)

    def visit_audio(self, part: Column) -> Column:
        """Render an audio placeholder, counting one token per frame."""
        seconds = _size_or_default(part["seconds"], self.default_seconds)
        return self._attachment("audio", part, ceil(seconds * self.tokens_per_second))

    def visit_document(self, part: Column) -> Column:
        """Render a document placeholder, counting a fixed number of tokens per page."""
        pages = _size_or_default(part["pages"], self.default_pages).cast("long")
        return self._attachment("document", part, pages * self.tokens_per_page)

    def _attachment(self, part_type: str, part: Column, n_tokens: Column) -> Column:
        placeholder = lit(self.template.placeholders[part_type])
        return _rendered_part(placeholder, n_tokens, lit(part_type), part["uri"])


def text_parts(text: Column) -> Column:
    """Build the `parts` array for a text-only message."""
    return array(struct(lit("text"), text, *[lit(None)] * 5).cast(PART_TYPE))


def _control_start_pattern(control: str) -> str:
    """Build a regex for the first character of `control`, or of a prefix of it ending the text."""
    prefixes = "|".join(re.escape(control[1:end]) for end in range(1, len(control)))
    return rf"{re.escape(control[0])}(?={re.escape(control[1:])}|(?:{prefixes})\z)"


def _size_or_default(size: Column, default: float) -> Column:
    return when((size > 0) & (size < 2**31), size).otherwise(default)


def _rendered_part(
    text: Column, n_tokens: Column, part_type: Column, uri: Column
) -> Column:
    fields = struct(text, n_tokens, part_type, uri)
    return fields.cast(
        "struct<text: string, n_tokens: bigint, type: string, uri: string>"
    )
