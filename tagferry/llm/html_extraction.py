"""Extract the main text of web pages using tag path ratios.

The paragraphs of an article share a tag path from the root, and that path holds long, punctuated
text, unlike the paths of menus and notices (based on Wu et al., "Web news extraction via path
ratios", 2013). Text length and punctuation are aggregated per path, fused into one score, smoothed
over the path tree, and thresholded relative to the page's highest score. Selection is per path, so
even a one-word paragraph is kept with its article.

Tags, classes, ids and captions only weight the ratios. They never act as hard filters on visible
text, so a long article in an unusually named element is still found.

Pages are processed independently, so there is no shuffle and a large site cannot become a hot key.
"""

import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from tagferry.llm.batches import annotate
from tagferry.llm.html_blocks import (
    CONTAINER_TAGS,
    DOUBTFUL_WEIGHT,
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    LIKELY_WEIGHT,
    TextBlock,
    Element,
    ContentRole,
    parse_page,
)
from tagferry.llm.html_captions import apply_caption_weights
from tagferry.llm.words import to_python_list

# Score multipliers based on a path's enclosing markup.
ARTICLE_WEIGHT = 8.0
MAIN_WEIGHT = 3.0
TITLE_WEIGHT = 4.0

# Fractions of a container's score that propagate to a child container and to its parent container.
INWARD_SHARE, OUTWARD_SHARE = 0.7, 0.35

# Path ratio of a notice a few sentences long. It is subtracted from boilerplate ratios so that a
# page without an article does not return its longest notice.
NOTICE_RATIO = 500.0

# Minimum entry count of a menu, and upper bounds on the mean length of menu entries and bylines.
MENU_ENTRIES, MENU_CHARS, BYLINE_CHARS = 4, 25, 80

# Inside an article, these tags count as prose even when their link density is high.
_PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)

# Prevents a product of many weights from underflowing to zero.
_MIN_WEIGHT = 1e-100

_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؟।]")
_SENTENCE_ENDS = tuple(".!?…。！？؟।")
_CLOSING_MARKS = "\"')]»”’"


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add a `blocks` column with the article's plain-text blocks from `html`, in document order.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and
    boilerplate-only pages have no blocks. Malformed markup is parsed on a best-effort basis, in
    linear time and with no length or depth limit. Tied paths are all selected. All rows are
    preserved, including duplicates, empty input returns no rows, and an existing `blocks` column is
    overwritten.

    Args:
        threshold: minimum smoothed score of a selected path, as a fraction of the highest score.
    """

    def process_batch(htmls: pa.Array) -> dict:
        return {
            "blocks": [
                _extract_main_blocks(html, threshold) for html in to_python_list(htmls)
            ]
        }

    return annotate(pages, "html", process_batch, "blocks array<string>")


@dataclass(eq=False, slots=True)
class _Path:
    """A tag path from the root, with aggregate statistics for the text blocks directly under it.

    `weight` is the product of the element weights along the path.
    """

    tag: str
    parent: "_Path | None"
    weight: float = 1.0
    in_article: bool = False
    in_main: bool = False
    in_header: bool = False
    is_rival: bool = False
    has_title: bool = False
    n_children: int = 0
    n_elements: int = 0
    n_blocks: int = 0
    n_sentences: int = 0
    n_chars: int = 0
    link_chars: int = 0
    punctuation: int = 0
    article: "_Path | None" = None
    box: "_Path | None" = None
    box_score: float = 0.0

    @property
    def is_furniture(self) -> bool:
        """Whether the markup indicates that this path is likely boilerplate."""
        return self.weight <= LIKELY_WEIGHT

    @property
    def plain_share(self) -> float:
        """The fraction of text outside links. Always 1 for `h1`, which may link to its own page."""
        return 1.0 if self.tag == "h1" else 1 - self.link_chars / self.n_chars

    @property
    def is_prose(self) -> bool:
        """Whether the path's statistics indicate prose rather than a menu or a byline."""
        mean_length = self.n_chars / self.n_blocks
        if self.in_header and self.tag not in HEADING_TAGS:
            return self.n_sentences > 0 or mean_length >= BYLINE_CHARS
        is_menu = (
            self.n_blocks >= MENU_ENTRIES
            and mean_length < MENU_CHARS
            and not self.plain_share
        )
        in_content = self.in_article or self.in_main or self.box.has_title
        allows_links = (
            in_content
            and self.tag in _PROSE_TAGS
            and not (is_menu and self.tag == "li")
        )
        return allows_links or self.plain_share >= 0.5


def _extract_main_blocks(html: str, threshold: float) -> list[str]:
    elements, blocks = parse_page(html)
    path_by_element = _aggregate_by_path(elements, blocks)
    paths = list(dict.fromkeys(path_by_element.values()))
    _assign_containers(paths)
    _mark_competing_articles(paths)
    scores = {path: _fuse(path) for path in paths if path.n_blocks}
    cutoff = threshold * max(scores.values(), default=0)
    selected = {
        path
        for path, score in _smooth_scores(paths, scores).items()
        if score >= cutoff > 0
    }
    return [
        block.text for block in blocks if path_by_element[block.element] in selected
    ]


def _aggregate_by_path(
    elements: list[Element], blocks: list[TextBlock]
) -> dict[Element, _Path]:
    """Map each element to its tag path and aggregate block statistics per path."""
    _correct_markup_hints(elements, blocks)
    apply_caption_weights(elements, blocks)
    path_by_element = {elements[0]: _Path("body", None, n_elements=1)}
    path_by_key: dict[tuple, _Path] = {}
    for element in elements[1:]:
        parent = path_by_element[element.parent]
        # Give multi-block containers their own paths, or a page of plain divs would have only one.
        needs_own_path = (
            element.tag in CONTAINER_TAGS
            and element.has_children
            and element.tag != "section"
        )
        signature = element.tag, element.name, element.purpose, element.weight
        key = parent, element if needs_own_path else signature
        if key not in path_by_key:
            path_by_key[key] = _extend_path(parent, element)
        path = path_by_element[element] = path_by_key[key]
        path.n_elements += 1
    for block in blocks:
        path = path_by_element[block.element]
        path.n_blocks += 1
        path.n_sentences += block.text.rstrip(_CLOSING_MARKS).endswith(_SENTENCE_ENDS)
        path.n_chars += len(block.text)
        path.link_chars += block.link_chars
        path.punctuation += len(_PUNCTUATION.findall(block.text))
    return path_by_element


def _extend_path(parent: _Path, element: Element) -> _Path:
    """Create a child path. `DOUBTFUL_WEIGHT` does not compound, because sections can be nested."""
    weight = (
        1.0
        if element.weight == DOUBTFUL_WEIGHT and parent.weight < 1
        else element.weight
    )
    if element.purpose is ContentRole.HEADER and not (
        parent.in_article or parent.tag == "main"
    ):
        weight = LIKELY_WEIGHT
    parent.n_children += 1
    return _Path(
        element.tag,
        parent,
        max(parent.weight * weight, _MIN_WEIGHT),
        in_article=parent.in_article or element.purpose is ContentRole.ARTICLE,
        in_main=parent.in_main or element.purpose is ContentRole.MAIN,
        in_header=parent.in_header
        or element.purpose in (ContentRole.HEADER, ContentRole.ARTICLE_HEADER),
    )


def _correct_markup_hints(elements: list[Element], blocks: list[TextBlock]) -> None:
    """Override markup-derived weights and roles based on each element's content.

    An element containing the title and most of the text is a page wrapper, even if its name
    suggests boilerplate. If the title falls back to the first `h2`, the element must contain nearly
    all the text and some boilerplate too. A `main` element with no nested article is treated as the
    article.
    """
    titled = {element for element in elements if element.tag in ("h1", "main")}
    articles = {element for element in elements if element.tag == "article"}
    titled = _with_ancestors(
        articles if not titled and len(articles) == 1 else titled, elements
    )
    wrapper_candidates, min_fraction = titled, 0.5
    if not titled:
        titled = _with_ancestors(
            set([elem for elem in elements if elem.tag == "h2"][:1]), elements
        )
        boilerplate_parents = {
            element.parent for element in elements if element.weight <= LIKELY_WEIGHT
        }
        wrapper_candidates = _with_ancestors(boilerplate_parents, elements)
        min_fraction = 0.9
    n_chars: Counter[Element] = Counter()
    for block in blocks:
        n_chars[block.element] += len(block.text) - block.link_chars
    for element in reversed(elements[1:]):
        if element in titled or element.weight > LIKELY_WEIGHT:
            n_chars[element.parent] += n_chars[element]

    marked_articles = {
        element for element in elements if element.purpose is ContentRole.ARTICLE
    }
    article_containers = _with_ancestors(marked_articles, elements)
    for element in titled:
        is_wrapper = (
            element in wrapper_candidates
            and n_chars[element] > min_fraction * n_chars[elements[0]]
        )
        if is_wrapper and element.tag not in BOILERPLATE_TAGS:
            element.weight = 1.0
        is_implicit_article = (
            element.tag == "main" and element not in article_containers
        )
        if element.weight == 1 and (is_implicit_article or element.tag == "article"):
            element.purpose = ContentRole.ARTICLE


def _with_ancestors(selected: set[Element], elements: list[Element]) -> set[Element]:
    result = set(selected)
    for element in reversed(elements[1:]):
        if element in result:
            result.add(element.parent)
    return result


def _assign_containers(paths: list[_Path]) -> None:
    """Set each path's innermost container and article. Repeated plain divs count as paragraphs."""
    for path in paths:
        is_container = path.tag in CONTAINER_TAGS and (
            path.n_elements == 1 or path.tag == "section"
        )
        path.box = path if is_container or not path.parent else path.parent.box
        path.box.has_title |= (
            path.tag == "h1" and path.n_blocks > 0 and not path.is_furniture
        )
        path.article = (
            path if path.tag == "article" else path.parent and path.parent.article
        )


def _mark_competing_articles(paths: list[_Path]) -> None:
    """Flag paths outside the main article so they are down-weighted like likely boilerplate.

    Comments and teasers can outscore a short article and often have no markup hints. If exactly one
    `article` has a title and also has body text, flag other articles and all non-article content.
    """
    content_paths = [path for path in paths if path.n_blocks and not path.is_furniture]
    titled = {
        path.article for path in content_paths if path.tag == "h1" and path.article
    }
    if len(titled) == 1 and any(
        p.article in titled and p.tag not in HEADING_TAGS for p in content_paths
    ):
        for path in paths:
            path.is_rival = not path.in_article or path.article not in (*titled, None)


def _fuse(path: _Path) -> float:
    """Score a path on length and punctuation, each a geometric mean of total and per-block mean."""
    length = path.n_chars / path.n_blocks**0.5
    punctuation = (
        (1 + path.punctuation) * (1 + path.punctuation / path.n_blocks)
    ) ** 0.25
    ratio = length * punctuation * path.plain_share**2
    weight = path.weight * LIKELY_WEIGHT**path.is_rival
    if path.is_furniture:
        return max(ratio - NOTICE_RATIO, 0) * weight
    outer = path.box.parent.box if path.box.parent else path.box
    has_title = path.box.has_title or (outer.has_title and outer.parent is not None)
    boost = (
        ARTICLE_WEIGHT**path.in_article
        * MAIN_WEIGHT**path.in_main
        * TITLE_WEIGHT**has_title
    )
    return ratio * weight * boost


def _smooth_scores(
    paths: list[_Path], scores: dict[_Path, float]
) -> dict[_Path, float]:
    """Propagate high scores to nearby paths so headings and lists are selected with their text.

    A score is scaled by the weight of each element it enters. Menus and bylines are not boosted.
    """
    for path, score in scores.items():
        path.box.box_score = max(path.box.box_score, score)
    container_edges = [
        (path, path.parent.box) for path in paths[1:] if path.box is path
    ]
    for inner, outer in reversed(container_edges):
        outer.box_score = max(
            outer.box_score, _propagation_factors(inner, outer)[1] * inner.box_score
        )
    for inner, outer in container_edges:
        factor = _propagation_factors(inner, outer)[0] * inner.weight / outer.weight
        inner.box_score = max(inner.box_score, factor * outer.box_score)

    smoothed = {}
    for path, score in scores.items():
        factor = (
            path.weight / path.box.weight * LIKELY_WEIGHT**path.is_rival * path.is_prose
        )
        # A title is often just outside the container that holds its body text.
        propagated = (
            factor * path.box.box_score / (OUTWARD_SHARE if path.tag == "h1" else 1)
        )
        smoothed[path] = max(score, propagated)
    return smoothed


def _propagation_factors(inner: _Path, outer: _Path) -> tuple[float, float]:
    """Return the inward and outward score propagation factors between nested containers.

    Scores propagate fully within an article, between sections and through plain wrappers. They do
    not propagate between other top-level parts of the page body.
    """
    is_wrapper = inner.parent is outer and outer.n_children == 1 and not outer.n_blocks
    if outer.in_article or (
        not inner.in_article and (is_wrapper or inner.tag == "section")
    ):
        return 1.0, 1.0
    if not outer.parent:
        return 0.0, 0.0
    return 1.0 if outer.in_main else INWARD_SHARE, OUTWARD_SHARE
