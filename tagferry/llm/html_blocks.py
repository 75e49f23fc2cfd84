"""Parse an HTML page into text blocks, each linked to its containing element."""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import Enum, auto
from functools import lru_cache
from html import unescape
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Container tags group blocks; the other block-level tags only break the text flow.
CONTAINER_TAGS = frozenset(
    "article aside center div fieldset footer form header main nav section td".split()
)
_BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        """address blockquote caption dd details dl dt figcaption figure hgroup legend li menu ol p pre
    summary table th tr ul""".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    """audio button canvas dialog iframe label noscript object script select style svg template
    textarea title video""".split()
)

# Implicitly closed elements: leaf tags by any block-level tag, the rest by specific start tags.
_LEAF_TAGS = HEADING_TAGS | {"p"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Text score multipliers for definite, likely and possible boilerplate.
SURE_WEIGHT = 0.001
LIKELY_WEIGHT = 0.02
DOUBTFUL_WEIGHT = 0.7

BOILERPLATE_TAGS = frozenset("aside footer menu nav".split())

# Keywords in a class, id or role that indicate an element's purpose. Ambiguous words are also
# common in section titles, and neutral words only describe position or layout.
_DEFINITE_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts comentarios comment commentaires
    commentlist comments consent cookie cookies disqus gdpr kommentare publicidad publicite replies
    reply respond werbung""".split()
)
_LIKELY_BOILERPLATE_WORDS = frozenset(
    """aside banner breadcrumb breadcrumbs complementary contentinfo copyright disclaimer footer
    menu modal nav navbar newsletter notice pager popup promo sidebar signup sponsor sponsored
    subscribe toolbar topbar""".split()
)
_AMBIGUOUS_WORDS = frozenset(
    """alert dialog foot legal login navigation pagination recommended related responses search
    share sharing side skip social widget""".split()
)
_HEADER_WORDS = frozenset("header masthead".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
_MAIN_WORDS = frozenset("content main".split())
_NEUTRAL_WORDS = (
    _HEADER_WORDS
    | _ARTICLE_WORDS
    | _MAIN_WORDS
    | frozenset(
        """area articles bar block body bottom box button buttons column container form global icons
    inner item items js left link links list media outer page panel posts primary reader right
    secondary section site slot stories text thread tools top user wrap wrapper""".split()
    )
)
_BOILERPLATE_WORDS = (
    _DEFINITE_BOILERPLATE_WORDS | _LIKELY_BOILERPLATE_WORDS | _AMBIGUOUS_WORDS
)

_HINT_WORD = re.compile("ad.hoc|[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS = re.compile(
    r"\b(?:category|has|no|tag|with)-|-(?:closed|disabled|enabled|open)\Z"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMERIC_CHAR_REF = re.compile("&#0*([0-9]{1,8})[0-9]*")

# As in a browser, unclosed markup extends to the end of the page. This prevents a match from
# failing after a long scan, so parsing takes linear time on any input.
_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
        | (?P<raw>script|style)(?=[\s/>])(?:[^>]*/>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*>?|\Z))
        | (?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
        | [!?/][^>]*>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_SELF_CLOSING = re.compile(r"""(?:^|[\s"'])/\Z""")


class ContentRole(Enum):
    """An element's role in the main content, as inferred from its markup."""

    UNKNOWN = auto()
    ARTICLE = auto()
    MAIN = auto()
    HEADER = auto()
    ARTICLE_HEADER = auto()


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element, or an inline element marked as boilerplate.

    Attributes:
        name: the element's classes or id, with digits removed.
        weight: score multiplier, below 1 if the tag, classes, id or role suggest boilerplate.
    """

    tag: str
    name: str
    purpose: ContentRole
    weight: float
    parent: "Element | None"
    has_children: bool = False


class TextBlock(NamedTuple):
    """A run of text within one element, with its start offset and link character count."""

    start: int
    element: Element
    text: str
    link_chars: int


def parse_page(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Return a page's elements (root first) and visible text blocks, both in document order."""
    builder, position = _BlockBuilder(), 0
    for match in _MARKUP.finditer(html):
        builder.add_text(html[position : match.start()], position)
        position = match.end()
        is_end_tag, tag, raw_attributes = match.group("end", "tag", "rest")
        if tag and not is_end_tag:
            builder.start_tag(tag.lower(), _parse_attributes(raw_attributes))
        if tag and (is_end_tag or _SELF_CLOSING.search(raw_attributes)):
            builder.end_tag(tag.lower())
    builder.add_text(html[position:], position)
    builder.finish()
    return builder.elements, sorted(builder.blocks)


@dataclass(slots=True)
class _TextBuffer:
    """Text accumulated for the current block."""

    start: int = 0
    pieces: list[str] = field(default_factory=list)
    link_chars: int = 0


class _OpenTag(NamedTuple):
    """An open tag, the element that owns its text, and its text buffer (None if hidden)."""

    tag: str
    element: Element
    flow: _TextBuffer | None


class _BlockBuilder:
    def __init__(self) -> None:
        self.elements = [Element("body", "", ContentRole.UNKNOWN, 1.0, None)]
        self.blocks: list[TextBlock] = []
        self._stack = [_OpenTag("", self.elements[0], _TextBuffer())]
        self._open_tags: Counter[str] = Counter()
        self._link_holder: _OpenTag | None = None
        self._in_code = False

    def start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "body"):
            self.add_text(" " if tag in ("br", "hr") else "", 0)
            return
        if tag == "a":
            is_anchor = re.match("#.", attributes.get("href", "#none"))
            self._link_holder = None if is_anchor else self._stack[-1]
        self._in_code = tag == "code" or (self._in_code and tag not in _BLOCK_TAGS)
        if tag in _BLOCK_TAGS:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                self._stack[-1].tag in _LEAF_TAGS
                or self._stack[-1].tag in tags_to_close
            ):
                self._close()

        _, parent, buffer = self._stack[-1]
        if buffer is None or tag in _INVISIBLE_TAGS or _is_hidden(attributes):
            self._push(tag, parent, None)
            return
        # Ignore hints inside code, where classes such as `comment` are for syntax highlighting.
        hints = {} if self._in_code or self._open_tags["pre"] else attributes
        classification = _classify_element(
            tag, *(hints.get(key, "") for key in ("class", "id", "role"))
        )
        element = Element(tag, *classification, parent)
        if tag in _BLOCK_TAGS:
            self._end_block()
            parent.has_children = True
            self._open(element, buffer)
        elif element.weight <= LIKELY_WEIGHT:
            # Buffer inline boilerplate separately so the surrounding text stays in one block.
            self._open(element, _TextBuffer())
        elif self._open_tags[tag]:
            self._push(tag, parent, buffer)

    def end_tag(self, tag: str) -> None:
        if tag == "a":
            self._link_holder = None
        self._in_code &= tag != "code"
        if self._open_tags[tag]:
            while self._close() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._end_block()

    def add_text(self, raw_text: str, position: int) -> None:
        buffer = self._stack[-1].flow
        if buffer and raw_text and (buffer.pieces or not raw_text.isspace()):
            # Truncate numeric character references, since Python rejects very long integer strings.
            text = unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", raw_text))
            buffer.start = buffer.start if buffer.pieces else position
            buffer.pieces.append(text)
            buffer.link_chars += len(text.strip()) if self._link_holder else 0

    def finish(self) -> None:
        while self._stack[-1].tag:
            self._close()
        self._end_block()

    def _open(self, element: Element, buffer: _TextBuffer) -> None:
        self.elements.append(element)
        self._push(element.tag, element, buffer)

    def _push(self, tag: str, element: Element, buffer: _TextBuffer | None) -> None:
        self._stack.append(_OpenTag(tag, element, buffer))
        self._open_tags[tag] += 1

    def _close(self) -> str:
        if self._stack[-1].element is not self._stack[-2].element:
            self._end_block()
        closed = self._stack.pop()
        if closed is self._link_holder:
            self._link_holder = None
        self._open_tags[closed.tag] -= 1
        return closed.tag

    def _end_block(self) -> None:
        _, element, buffer = self._stack[-1]
        if buffer and buffer.pieces:
            if text := " ".join("".join(buffer.pieces).split()):
                link_chars = min(buffer.link_chars, len(text))
                self.blocks.append(TextBlock(buffer.start, element, text, link_chars))
            buffer.pieces, buffer.link_chars = [], 0


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(source)
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )


@lru_cache(maxsize=4096)
def _classify_element(
    tag: str, classes: str, identifier: str, role: str
) -> tuple[str, ContentRole, float]:
    """Return an element's normalised name, content role and weight."""
    is_custom = "-" in tag
    hints = f"{classes} {role} {tag * is_custom}".split()
    word_sets = [
        _tokenize_hint(hint) for hint in hints if not _STATE_CLASS.search(hint)
    ]
    if tag not in _BLOCK_TAGS and not is_custom:
        # On an inline element, an ambiguous class such as `legal` is probably just styling.
        word_sets = [words for words in word_sets if not words <= _AMBIGUOUS_WORDS]
    # Ignore heading ids, which are anchors generated from the heading text.
    id_words = _tokenize_hint("" if tag in HEADING_TAGS else identifier)
    weight = min([_id_weight(tag, id_words), *map(_class_weight, word_sets)])
    if tag in BOILERPLATE_TAGS or tag == "form":
        weight = SURE_WEIGHT
    elif tag in ("article", "main") and weight > SURE_WEIGHT:
        weight = 1.0
    purpose = (
        _infer_content_role(tag, id_words.union(*word_sets))
        if weight > LIKELY_WEIGHT
        else ContentRole.UNKNOWN
    )
    return re.sub("[0-9]+", "", classes or identifier), purpose, weight


def _tokenize_hint(hint: str) -> set[str]:
    return {word.lower() for word in _HINT_WORD.findall(hint)}


def _class_weight(words: set[str]) -> float:
    if not words & _BOILERPLATE_WORDS:
        return 1.0
    if words & _DEFINITE_BOILERPLATE_WORDS:
        return SURE_WEIGHT
    return (
        LIKELY_WEIGHT
        if words & _LIKELY_BOILERPLATE_WORDS or not _has_topic(words)
        else DOUBTFUL_WEIGHT
    )


def _id_weight(tag: str, words: set[str]) -> float:
    """Weight an id more leniently than a class, as it may come from a title like 'Related work'."""
    may_be_title = _has_topic(words) or (tag == "section" and words <= _AMBIGUOUS_WORDS)
    return max(_class_weight(words), DOUBTFUL_WEIGHT if may_be_title else 0)


def _has_topic(words: set[str]) -> bool:
    return bool(words - _BOILERPLATE_WORDS - _NEUTRAL_WORDS)


def _infer_content_role(tag: str, words: set[str]) -> ContentRole:
    if tag in ("article", "main"):
        return ContentRole.ARTICLE if tag == "article" else ContentRole.MAIN
    if tag == "header" or (words & _HEADER_WORDS and tag in CONTAINER_TAGS):
        return (
            ContentRole.ARTICLE_HEADER if words & _ARTICLE_WORDS else ContentRole.HEADER
        )
    if tag in CONTAINER_TAGS and words & _ARTICLE_WORDS:
        return ContentRole.ARTICLE
    return (
        ContentRole.MAIN
        if tag in CONTAINER_TAGS and words & _MAIN_WORDS
        else ContentRole.UNKNOWN
    )
