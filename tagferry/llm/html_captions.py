"""Detect comment sections and ads from their visible captions.

Generated class names carry no signal, but these sections are still labelled for the reader. Like a
class hint, a caption only lowers a weight; the tag path ratios determine what is kept.
"""

import re
from collections import Counter

from tagferry.llm.html_blocks import (
    HEADING_TAGS,
    LIKELY_WEIGHT,
    SURE_WEIGHT,
    TextBlock,
    Element,
)

# Containers with more characters than this are not ads, even if they start with an ad caption.
ADVERT_CHARS = 200

# Common captions in English, French, German and Spanish.
_COMMENTS = "comments?|commentaires?|kommentare?|comentarios?"
_CAPTION = re.compile(
    rf"""(?:
        (?P<advert>advertisement|sponsored|publicité|anzeige|werbung|publicidad)
        | (?:(?:\d+|readers?'?|user)\s)?(?:{_COMMENTS})(?:\s\(\d+\))?
        | \d+\sreplies | leave\sa\s(?:comment|reply)
    ):?""",
    re.IGNORECASE | re.VERBOSE,
)


def apply_caption_weights(elements: list[Element], blocks: list[TextBlock]) -> None:
    """Lower the weight of captioned adverts, and of all that follows a heading of comments."""
    captions = {
        block: match for block in blocks if (match := _CAPTION.fullmatch(block.text))
    }
    if not captions:
        return
    n_chars, start_offsets = _compute_text_extents(elements, blocks)

    def find_container(caption: TextBlock) -> Element:
        element = caption.element
        while element.parent and n_chars[element.parent] == len(caption.text):
            element = element.parent
        return element

    for caption in (block for block, match in captions.items() if match["advert"]):
        caption_container = find_container(caption)
        is_caption_only = n_chars[caption_container] == len(caption.text)
        ad_container = (
            caption_container.parent if is_caption_only else caption_container
        )
        if caption.element.tag not in ("div", "p", "section") or not ad_container:
            continue
        is_small = n_chars[ad_container] <= min(ADVERT_CHARS, n_chars[elements[0]] / 4)
        if is_small and start_offsets[ad_container] == caption.start:
            ad_container.weight = SURE_WEIGHT
        elif is_caption_only:
            caption_container.weight = SURE_WEIGHT

    comment_headings = set(
        map(find_container, _find_comment_headings(elements, blocks, captions))
    )
    thread_parents = set()
    for element in elements[1:]:
        if element in comment_headings or element.parent in thread_parents:
            element.weight = SURE_WEIGHT
            thread_parents.add(element.parent)


def _find_comment_headings(
    elements: list[Element],
    blocks: list[TextBlock],
    captions: dict[TextBlock, re.Match],
) -> list[TextBlock]:
    """Return the headings that start a reader comment section.

    A heading qualifies if it follows body text and no later non-comment heading has equal or
    higher rank. Otherwise it starts an article section that is about comments.
    """
    boilerplate: set[Element] = set()
    for element in elements[1:]:
        if element.weight <= LIKELY_WEIGHT or element.parent in boilerplate:
            boilerplate.add(element)

    headings, has_body_text = [], False
    for block in (block for block in blocks if block.element not in boilerplate):
        tag = block.element.tag
        if tag not in HEADING_TAGS:
            has_body_text |= block.link_chars < len(block.text) / 2
        elif block in captions and not captions[block]["advert"]:
            headings += [block] * (has_body_text and tag != "h1")
        else:
            while headings and headings[-1].element.tag >= tag:
                headings.pop()
    return headings


def _compute_text_extents(
    elements: list[Element], blocks: list[TextBlock]
) -> tuple[Counter, dict[Element, int]]:
    """Return each element's character count and first text offset, including descendants."""
    n_chars: Counter[Element] = Counter()
    start_offsets: dict[Element, int] = {}
    for block in blocks:
        element = block.element
        n_chars[element] += len(block.text)
        while element and element not in start_offsets:
            start_offsets[element], element = block.start, element.parent
    for element in reversed(elements[1:]):
        n_chars[element.parent] += n_chars[element]
    return n_chars, start_offsets
