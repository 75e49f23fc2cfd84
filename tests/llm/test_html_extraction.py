"""All HTML pages in this file are synthetic test data."""

import html
import random
import re
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagferry.llm import html_extraction, queries
from tagferry.llm.documents import read_table
from tagferry.llm.html_extraction import _extract_main_blocks, extract_main_text
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import get_physical_plan, table

FIRST_PARAGRAPH = "The river rose overnight, and by morning, the lower town was cut off from the bridge."
SECOND_PARAGRAPH = "Engineers, who had warned of this for years, now expect repairs to last until spring."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
TEXT = f"Flood {FIRST_PARAGRAPH} Yes. {SECOND_PARAGRAPH}"
MENU_HTML = "".join(
    f'<li><a href="/{n}">Section number {n}</a></li>' for n in range(12)
)
COOKIE_NOTICE_HTML = (
    "<p>We use cookies, and we would like you to know it. Accept them, or leave.</p>"
)
COMMENT_HTML = (
    f"<p>I was there, and honestly, it was worse. {'It went on, and on. ' * 4}</p>"
)


def main_text(page: str) -> str:
    return " ".join(_extract_main_blocks(page, 0.5))


LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{COOKIE_NOTICE_HTML}</header><nav>{MENU_HTML}</nav><main><article>
        <header><h1>Flood</h1><p>By a reporter</p></header>{ARTICLE_HTML}<aside>{COOKIE_NOTICE_HTML}</aside>
        <form>{COOKIE_NOTICE_HTML}</form></article><section id=comments>{f"<article>{COMMENT_HTML}</article>" * 30}
        </section></main><footer>{COOKIE_NOTICE_HTML}</footer>""",
    "classes": f"""<div class=cookieBar>{COOKIE_NOTICE_HTML * 5}</div><div class="page has-sidebar">
        <div class=post><h1>Flood</h1><div class=post-body>{ARTICLE_HTML}<div class=ad-slot>{COOKIE_NOTICE_HTML}</div>
        </div></div><div class=sidebar>{COOKIE_NOTICE_HTML * 9}</div></div>""",
    "meaningless classes": f"""<div class=q><ul>{MENU_HTML}</ul></div><div class=w><div class=e>
        <h1>Flood</h1>{ARTICLE_HTML}</div><div class=r><h3>More</h3>{COOKIE_NOTICE_HTML * 2}</div>
        <div class=t>{f"<div class=z>{COMMENT_HTML}</div>" * 20}</div></div><div class=u>{FIRST_PARAGRAPH}</div>""",
    "bare divs": f"""<div><ul>{MENU_HTML}</ul></div><div><h1>Flood</h1><div>{ARTICLE_HTML}</div></div>
        <div>{COOKIE_NOTICE_HTML}</div>""",
    "divs as paragraphs": f"""<div>{MENU_HTML}</div><div><h1>Flood</h1>{ARTICLE_HTML.replace("p>", "div>")}
        </div><div>Small print.</div>""",
    "table": f"""<table><tr><td>{MENU_HTML}<td><h1>Flood</h1>{ARTICLE_HTML}<td>{COOKIE_NOTICE_HTML}
        <tr><td>Small print.</table>""",
    "page in a form": f"<form><nav>{MENU_HTML}</nav><div><h1>Flood</h1>{ARTICLE_HTML}</div></form>",
    "misleading wrapper": f"""<div class=sidebar-left><h1>Flood<ins class=ad>Buy!</ins></h1>{ARTICLE_HTML}
        </div><div class=comments>{COMMENT_HTML * 9}</div>""",
    "form without an h1": f"<form><nav>{MENU_HTML}</nav><div><h2>Flood</h2>{ARTICLE_HTML}</div></form>",
    "misleading wrapper without an h1": f"""<div class=layout-sidebar><nav>{MENU_HTML}</nav><div>
        <h2>Flood</h2>{ARTICLE_HTML}</div><footer>{COOKIE_NOTICE_HTML}</footer></div><div class=cookies>{COOKIE_NOTICE_HTML}""",
    "captioned comments in the article": f"""<article><h1>Flood</h1>{ARTICLE_HTML}<section>
        <div><h2>30 Comments</h2></div>{f"<div><h4>Kim</h4>{COMMENT_HTML}</div>" * 30}</section>""",
    "captioned comments without a box": f"<h1>Flood</h1>{ARTICLE_HTML}<h3>Kommentare (9)</h3>{COMMENT_HTML * 9}",
    "captioned comments beside the text": f"""<main><div><h1>Flood</h1>{ARTICLE_HTML}</div>
        <div><h3>Comments</h3>{COMMENT_HTML * 90}</div></main><footer><h2>About</h2>{COOKIE_NOTICE_HTML}</footer>""",
    "captioned advert": f"""<article><h1>Flood</h1><div><small>Advertisement</small>
        <p>Buy boots, and save!</p></div>{ARTICLE_HTML}</article>""",
    "caption of an unseen advert": f"""<article><h1>Flood</h1><div><p>Advertisement</p>
        <iframe></iframe>{ARTICLE_HTML}</div></article>""",
    "no box": f"<ul>{MENU_HTML}</ul><h1>Flood</h1>{ARTICLE_HTML}<div>Small print.</div>",
    "sections": f"""<article><h1>Flood</h1><section><p>{FIRST_PARAGRAPH}</section><section><ul><li>Yes.</ul>
        </section><div><div><blockquote>{SECOND_PARAGRAPH}</blockquote></div></div><ul>{MENU_HTML}</ul>
        </article>""",
    "unmarked comments": f"<div><article><h1>Flood</h1>{ARTICLE_HTML}</article>{COMMENT_HTML * 900}</div>",
    "nested comments": f"<article><h1>Flood</h1>{ARTICLE_HTML}<article>{COMMENT_HTML}</article></article>",
    "teasers": f"""<main><article><h1>Flood</h1>{ARTICLE_HTML}</article>
        <article><h2>Drought</h2>{COMMENT_HTML * 9}</article></main>""",
    "comment list": f"<div class=post><h1>Flood</h1>{ARTICLE_HTML}<ol class=commentlist><li>{COMMENT_HTML}",
    "text beside its title": f"""<div><article><h1>Flood</h1></article>
        <div class=story>{ARTICLE_HTML}</div></div>""",
    "wrapper without a title": f"""<div class=sidebar-right><article><h2>Flood</h2>{ARTICLE_HTML}
        </article><div class=sidebar>{COOKIE_NOTICE_HTML}</div></div>""",
    "unclosed link": f"<nav><a href=/>Home</nav><div><h1>Flood</h1>{ARTICLE_HTML}</div>",
    "linked heading": f"<article><h2><a href=/flood>Flood</a></h2>{ARTICLE_HTML}</article>",
    "table header": f"<article><table><tr class=header><th>Flood</table>{ARTICLE_HTML}</article>",
    "section named like a widget": f"<main><section id=binary-search><h2>Flood</h2>{ARTICLE_HTML}",
    "state in a class": f'<article class="post comments-open"><h2>Flood</h2>{ARTICLE_HTML}</article>',
    "article named like comments": f"<article class=comment><h1>Flood</h1>{ARTICLE_HTML}</article>{COOKIE_NOTICE_HTML}",
    "sections named like furniture": f"""<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<section id=related-work>
        <section id=side-effects><p>Yes.</section></section><section id=social-impact><p>{SECOND_PARAGRAPH}
        </section><section id=related-posts>{COOKIE_NOTICE_HTML}</section></article>""",
    "sections of the body": f"""<h1>Flood</h1><section><p>{FIRST_PARAGRAPH}</section><section id=search>
        <p>Yes.</section><section id=end><p>{SECOND_PARAGRAPH}</section><div>Small print.</div>""",
    "lead in the header": f"""<article><header><h1>Flood</h1><p class=by>By Kim, 3 May</p>
        <p>{FIRST_PARAGRAPH}</header><p>Yes.<p>{SECOND_PARAGRAPH}</article>""",
    "linked item": f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<ul><li><a href=/y>Yes</a>.</ul><p>{SECOND_PARAGRAPH}",
    "linked cell": f"<main><h1>Flood</h1><p>{FIRST_PARAGRAPH}<table><td><a href=/y>Yes.</table><p>{SECOND_PARAGRAPH}",
    "deep listing": f"""<main><h1>Flood</h1><p>{FIRST_PARAGRAPH}<div><div><pre><i class=comment>Yes.</i></pre>
        </div></div><p>{SECOND_PARAGRAPH}</main>""",
    "deep listing in a div": f"""<div><h1>Flood</h1><p>{FIRST_PARAGRAPH}<div><div><div><pre>Yes.</pre></div>
        </div></div><p>{SECOND_PARAGRAPH}</div>""",
    "inline notice": f"""<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>Yes<span class=cookie-notice>
        <span>We</span> use cookies.</span>.<p>{SECOND_PARAGRAPH}</article>""",
    "custom comments": f"<article><h1>Flood</h1>{ARTICLE_HTML}<x-talk class=comments>{COMMENT_HTML * 90}",
    "telling custom tags": f"<article><h1>Flood</h1>{ARTICLE_HTML}<x-ad>Buy!</x-ad><comment-list>{COMMENT_HTML}",
    "styled term": f"""<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<p><span class=legal>Yes</span>.
        <p class=ad-hoc>{SECOND_PARAGRAPH}""",
    "header of main": f"<main><header><h1>Flood</h1></header><article>{ARTICLE_HTML}</article></main>",
    "header of an entry": f"""<div><div class=entry-header><h1>Flood</h1><p>By Kim</div>
        <div class=entry-content>{ARTICLE_HTML}</div></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        main_text(f"<html><head><title>Site</title></head><body>{LAYOUTS[layout]}")
        == TEXT
    )


def test_strips_markup_and_decodes_entities():
    page = """<style>p{}</style><script>let end = "</p>";</script><p>Fish &amp; <b>chi</b>ps<br>
        cost&nbsp;&#163;5<!-- net --><span hidden>.99</span>,\t&lt;b&gt;
        <a href=/x>here</a>.<p>Next."""
    assert _extract_main_blocks(page, 0.5) == [
        "Fish & chips cost £5, <b> here.",
        "Next.",
    ]


def test_tag_boundaries_match_browser_parsing():
    page = """<P title="a > b" data-x='<p>'>One, 1 < 2.<svg/><SCRIPT>x = "<!--"</Script ><!-->
        <a href=/x/>Two</a>.<?php echo ?><![CDATA[x]]><p>Three.<!-- <p>Never closed."""
    assert _extract_main_blocks(page, 0.5) == ["One, 1 < 2. Two.", "Three."]


@pytest.mark.parametrize(
    "unit", ["<a ", "<!--", "<a b='", "<a b=", "</", "<?", "<script "]
)
def test_large_unclosed_markup_parses_in_linear_time(unit):
    assert main_text(f"<p>{FIRST_PARAGRAPH}</p>{unit * 200_000}") == FIRST_PARAGRAPH


def test_boilerplate_only_page_returns_empty_text():
    assert (
        main_text(
            f"<ul>{MENU_HTML}</ul><div class=ad>{COOKIE_NOTICE_HTML}</div><footer>{COOKIE_NOTICE_HTML}</footer>"
        )
        == ""
    )


def test_ignores_cookie_notice_with_heading():
    assert (
        main_text(
            f"<nav>{MENU_HTML}</nav><div class=cookies><h2>Cookies</h2>{COOKIE_NOTICE_HTML}</div>"
        )
        == ""
    )


@pytest.mark.parametrize(
    "sections",
    [
        f"<h2>Comments</h2>{ARTICLE_HTML}",
        f"{ARTICLE_HTML}<h2>Comments</h2>{ARTICLE_HTML}<h2>Names</h2>{ARTICLE_HTML}",
        f"{ARTICLE_HTML}<h2>Advertisement</h2>{ARTICLE_HTML}<ul><li>Sponsored</li></ul>",
    ],
)
def test_keeps_article_sections_about_comments_and_ads(sections):
    page = f"<article><h1>Syntax</h1>{sections}</article>"
    assert main_text(page) == extract_article_text(page)


def test_ratio_scores_can_override_boilerplate_class():
    page = f"<div class=sidebar>{ARTICLE_HTML * 40}</div><footer>{COOKIE_NOTICE_HTML}</footer><div>Top</div>"
    assert main_text(page) == " ".join([FIRST_PARAGRAPH, "Yes.", SECOND_PARAGRAPH] * 40)


def test_sample_extraction_relies_on_ratio_scores(sample_corpus, monkeypatch):
    pages = pq.read_table(f"{sample_corpus}/pages.parquet")["html"].to_pylist()
    div_pages = [
        re.sub(r"(</?)(article|nav|footer|div)\b[^>]*", r"\1div", page)
        for page in pages
    ]
    pairs = zip(pages, div_pages, strict=True)
    assert sum(
        main_text(div_page) == extract_article_text(page) for page, div_page in pairs
    ) > 0.95 * len(pages)
    monkeypatch.setattr(html_extraction, "_fuse", lambda path: 1.0)
    assert not any(main_text(page) == extract_article_text(page) for page in pages)


class ArticleTextParser(HTMLParser):
    """Collect the text of the `article` element, excluding elements marked `data-skip`."""

    def __init__(self):
        super().__init__()
        self.open, self.text = [], ""

    def handle_starttag(self, tag, attributes):
        self.text += "" if tag in ("a", "b", "em", "span") else " "
        self.open.append((tag, "data-skip" in dict(attributes)))

    def handle_endtag(self, tag):
        self.text += "" if tag in ("a", "b", "em", "span") else " "
        while tag in dict(self.open) and self.open.pop()[0] != tag:
            pass

    def handle_data(self, data):
        if "article" in dict(self.open) and not any(
            skipped for _, skipped in self.open
        ):
            self.text += data


def extract_article_text(page: str) -> str:
    parser = ArticleTextParser()
    parser.feed(page)
    return " ".join(parser.text.split())


CONTENT_BLOCKS = [
    f"<p>{FIRST_PARAGRAPH}</p>",
    "<p>Fi<b>sh</b> &amp; <em>chips</em></p>",
    "<h2>Why</h2>",
]
CONTENT_BLOCKS += [
    "<ul><li>One</li><li>See <a href=/r>the report</a></li></ul>",
    "<pre>a &lt;\n b</pre>",
]
CONTENT_BLOCKS += ["<table><tr><th>Year</th><td><a href=/y>1953</a></td></tr></table>"]
CONTENT_BLOCKS += ["<p>Cut<span class=ad data-skip>Buy!</span>.</p>"]
WRAPPER_TAGS = (
    "div",
    "section",
    "section id=legal-history",
    "blockquote",
    "div class=note",
)
BOILERPLATE_TAGS = (
    "nav",
    "aside",
    "footer",
    "form",
    "div class=share-bar",
    "section id=comments",
)


@pytest.mark.parametrize("seed", range(3))
def test_random_pages_match_reference_parser(seed):
    rng = random.Random(seed)

    def build_element(start_tag: str, content: str) -> str:
        return f"<{start_tag}>{content}</{start_tag.split()[0]}>"

    def generate_boilerplate() -> str:
        content = rng.choice(
            [f"<ul>{MENU_HTML}</ul>", COOKIE_NOTICE_HTML, COMMENT_HTML * 20]
        )
        return build_element(f"{rng.choice(BOILERPLATE_TAGS)} data-skip", content)

    def generate_content(depth: int) -> str:
        parts = [
            *rng.choices(CONTENT_BLOCKS, k=2),
            generate_boilerplate() * rng.randrange(2),
        ]
        parts += [
            build_element(rng.choice(WRAPPER_TAGS), generate_content(depth - 1))
            for _ in range(depth)
        ]
        return "".join(rng.sample(parts, len(parts)))

    for _ in range(100):
        article = build_element(
            "article", f"<h1>Flood</h1><p>A</p>{generate_content(rng.randrange(4))}"
        )
        page = (
            generate_boilerplate()
            + build_element("div", f"{article}{COMMENT_HTML}{generate_boilerplate()}")
            + generate_boilerplate()
        )
        assert main_text(page) == extract_article_text(page)


FRAGMENTS = "<p> </p> <div> </div> <a> <svg> <![ <!-- <td> <li hidden> &# 9999 ; < > text. <h1/>"
INLINE_TAGS = "<i class=ad>", "<i>", "</i>"


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from([*FRAGMENTS.split(), *INLINE_TAGS]), max_size=30).map(
        "".join
    )
)
def test_handles_malformed_markup(page):
    assert all(
        block == " ".join(block.split()) != ""
        for block in _extract_main_blocks(page, 0.5)
    )


def test_extracts_exact_article_text_from_sample(spark, sample_corpus):
    expected = []
    for page_id, url, page in collect_sorted_rows(
        read_table(spark, sample_corpus, "pages")
    ):
        article = re.search("(?s)<article>(.*)</article>", page)[1]
        text = " ".join(html.unescape(re.sub("<[^>]+>", " ", article)).split())
        assert text == extract_article_text(page)
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(queries.page_texts(spark, sample_corpus)) == expected


def test_handles_edge_case_rows(spark):
    nested_page = "<div>" * 50_000 + "Deep."
    long_page = f"<p>{FIRST_PARAGRAPH}" * 50_000
    rows = [
        (None, None),
        (1, ""),
        (2, nested_page),
        (3, long_page),
        (4, "Plain"),
        (4, "Plain"),
    ]
    rows += [(5, "<div><p>Tie a.</div><div><p>Tie b.</div>"), (6, f"&#{'9' * 5000};")]
    schema = "page_id bigint, html string, blocks int"
    extracted_df = extract_main_text(table(spark, [(*row, 0) for row in rows], schema))
    summary_df = extracted_df.selectExpr(
        "page_id", "size(blocks) AS n", "get(blocks, 0) AS first"
    )
    assert collect_sorted_rows(summary_df) == [
        (None, 0, None),
        (1, 0, None),
        (2, 1, "Deep."),
        (3, 50_000, FIRST_PARAGRAPH),
        *[(4, 1, "Plain")] * 2,
        (5, 2, "Tie a."),
        (6, 1, "�"),
    ]
    assert extract_main_text(table(spark, [], schema)).collect() == []
    assert "Exchange" not in get_physical_plan(extracted_df)
