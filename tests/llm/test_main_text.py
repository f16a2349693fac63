"""Tests for main text extraction from HTML pages. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import values, with_conflicting_columns
from tests.support import make_df, collect_tuples
from tillbook.llm.html_blocks import parse_blocks
from tillbook.llm.main_text import BlockRules, BlockLabel, extract_main_text
from tillbook.llm.queries import page_texts, read_corpus_table

SENTENCE = "The keeper of the lighthouse wrote in his log that the storm had come from the west."
PROSE = " ".join([SENTENCE] * 3)
KEYWORDS = " ".join(["lighthouse tours tickets souvenirs harbour parking"] * 3)
LINKS = '<ul><li><a href="/">Home</a><li><a href="/news">All the news</a></ul>'
HTML_FRAGMENTS = re.findall(
    r"</?\w+>|.", "<p></p><a><li><tr><td><svg></div><main><h1><br><>![]-&#x1; /"
)

main_blocks = BlockRules().main_blocks


def test_first_pass_classifies_by_length_links_and_stop_words():
    link = f'<a href="/">{PROSE}</a>'
    notice = f"&copy; {SENTENCE}"
    page = "<p>".join([PROSE, SENTENCE, "Brief.", KEYWORDS, link, notice])
    labels = [
        BlockRules().first_pass(block, in_article=False) for block in parse_blocks(page)
    ]
    assert labels == [
        BlockLabel.GOOD,
        BlockLabel.NEAR_GOOD,
        BlockLabel.SHORT,
        BlockLabel.BAD,
        BlockLabel.BAD,
        BlockLabel.BAD,
    ]


def test_short_blocks_inherit_neighbour_labels_without_markup_hints():
    page = (
        f"<div>Welcome</div>{LINKS}<div>Log in</div>{LINKS}<div>Buy now</div>"
        f"<div><h2>Storm</h2><p>{PROSE}<p>It passed.<p>{PROSE}<p>The end.<h3>See also</h3></div>"
        f"{LINKS}<div>{SENTENCE}</div>{LINKS}<div>Imprint</div>"
    )
    assert main_blocks(page) == ["Storm", PROSE, "It passed.", PROSE, "The end."]


def test_selects_element_with_title_and_most_prose_as_article():
    page = (
        f"<div><h1>Site</h1>Since 1999</div><div><h1>Storm</h1><p>{KEYWORDS}<p>{PROSE}<p>Yes."
        f"{LINKS}<div><p>Imprint</div></div><div><p>{PROSE}</div>"
    )
    assert main_blocks(page) == ["Storm", KEYWORDS, PROSE, "Yes.", PROSE]


def test_keeps_good_prose_outside_article_element():
    head = '<div class="article-head"><h1>Storm</h1><p>By X</p></div>'
    assert main_blocks(f'{head}<div class="body"><p>{PROSE}</p></div>') == [
        "Storm",
        "By X",
        PROSE,
    ]
    page = (
        f"<div>Log in</div><article><h1>Storm</h1><p>{PROSE}<p>{PROSE}</article>"
        f"<div><h2>Later</h2><p>{PROSE}<p>It passed.</div><div>{KEYWORDS}</div>{LINKS}<p>Imprint"
    )
    assert main_blocks(page) == ["Storm", PROSE, PROSE, "Later", PROSE, "It passed."]


def test_removes_boilerplate_elements_even_with_good_prose():
    page = (
        '<body class="has-sidebar"><header><h1>Site</h1></header>'
        f'<div id="cookieNotice">{PROSE}</div>'
        '<article><header><h1><a href="/">Storm</a></h1></header>'
        f'<p>Yes.<div class="ad">{PROSE}</div>'
        f'<p>No.<p class="share-bar">Share<p>{KEYWORDS}<h2>Related</h2>{LINKS}'
        f'<section class="comments"><article>{PROSE}</article></section></article>'
        f"<div>{SENTENCE}</div><aside>{PROSE}</aside>"
        f"<form><p>{PROSE}</form><footer>{PROSE}</footer>"
    )
    assert main_blocks(page) == ["Storm", "Yes.", "No.", KEYWORDS]


@pytest.mark.parametrize(
    "page",
    [
        f"<form>{LINKS}<h1>Storm</h1><p>{PROSE}</form>",
        f'<div class="sidebar-layout"><article><h1>Storm</h1>{PROSE}</article><aside>Ads',
        f'<h1>Storm</h1><div class="entry-content">{PROSE}</div><div>{SENTENCE}</div>',
        f"<div><h1>Storm</h1><p>{PROSE}</div><div><article>A teaser</article></div>",
    ],
)
def test_extracts_article_despite_misleading_markup(page):
    assert main_blocks(page) == ["Storm", PROSE]


def test_entity_decoding_and_whitespace_match_browser_rendering():
    page = (
        '<title>T</title><article><script>"</p><p>x"</script><style>p{}</style><!-- <p>y -->'
        "<p> a&amp;b &lt;i&gt; &#233;&nbsp;\n c<b>d<br>e<br> <br>f<span hidden>g</span>"
        '<button><div>h</div></button>i<div style="display: none">j</div><![if x]>k'
        '<pre><span class="comment"># l</span></pre><table><tr><td>m<td>n</table>'
    )
    assert main_blocks(page) == ["a&b <i> é cd e", "fi", "k", "# l", "m", "n"]


@pytest.mark.parametrize(
    "end", ["<!-- cut off <p>x", '<a href="/cut', "<a " * 50_000], ids=len
)
def test_ignores_truncated_trailing_markup(end):
    assert main_blocks(f"<article>R&D{end}") == main_blocks("<article>R&D") == ["R&D"]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_arbitrary_malformed_html(fragments):
    assert all(
        block == " ".join(block.split()) != ""
        for block in main_blocks("".join(fragments))
    )


def test_handles_null_long_and_duplicate_pages_conflicting_columns_and_empty_input(
    session,
):
    long_page = "<article>" + f"<div><b>{SENTENCE}" * 20_000
    oversized_char_ref = f"<article>&#{'9' * 5000};"
    pages = make_df(
        session,
        "html string",
        zip([None, "", LINKS, long_page, long_page, oversized_char_ref]),
    )
    result = extract_main_text(with_conflicting_columns(pages, "text", "N_CHARS"))
    text = "\n\n".join([SENTENCE] * 20_000)
    expected = [("", 0)] * 3 + [(text, len(text))] * 2 + [("\ufffd", 1)]
    assert collect_tuples(result, "text", "n_chars", "doc") == [
        (*row, "mine") for row in expected
    ]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_page_texts_extracts_articles_from_sample_corpus(session, corpus_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<p>|</h1>", page[page.index("<article>") : page.index("</article>")]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = values(read_corpus_table(session, corpus_dir, "pages"), "html", ["page_id"])
    assert values(page_texts(session, corpus_dir), "text", ["page_id"]) == list(
        map(extract_article, pages)
    )
