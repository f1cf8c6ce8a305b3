"""Tests for main-text extraction from HTML. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterloom.llm import jobs
from meterloom.llm.html_extraction import extract_main_text, main_text
from tests.llm.corpus import table, with_conflicting_columns

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower town, its market and its mill stood in water."
SECOND_PARAGRAPH = "Nobody was hurt, the council said, but the bridge stays closed until engineers have seen it."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>Short.</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"{FIRST_PARAGRAPH}\n\nShort.\n\n{SECOND_PARAGRAPH}"
COMMENTS_HTML = (
    "<p>I was there, too, and I say, frankly, that this report is wrong in every way one can think of.</p>"
    * 9
)
LINKS_HTML = "".join(
    f'<li><a href="/{n}">Another story, number {n}, with a long and tempting headline</a>'
    for n in range(9)
)


@pytest.mark.parametrize(
    "html",
    [
        f"<nav><ul>{LINKS_HTML}</ul></nav><div class=ad>Buy, buy, buy now</div><article>{ARTICLE_HTML}</article><footer>c</footer>",
        f"<header><h1>Site</h1></header><div><ul>{LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div>Imprint</div>",
        f"<div>{ARTICLE_HTML}</div><section id='userComments'><article>{COMMENTS_HTML}</article></section>",
        f"<main>{ARTICLE_HTML}<div class='comment-list'>{COMMENTS_HTML}</div></main><aside>{COMMENTS_HTML}</aside>",
        f"<article>{ARTICLE_HTML}<ul>{LINKS_HTML}</ul><form><label>Your name, please</label></form><p hidden>x</p></article>",
        f"<form><div class='page sidebar-left'><main>{ARTICLE_HTML}</main><div class=sidebar>Tags</div></div></form>",
        f"<div class=part><p>{FIRST_PARAGRAPH}</div><div class=promo>Sale</div><div class=part><p>Short.<p>{SECOND_PARAGRAPH}</div>",
        f"<article><section><p>{FIRST_PARAGRAPH}</p></section><div>Short.</div><div><div><p>{SECOND_PARAGRAPH}</p></div></div></article>",
        f"<table><tr><td><a href=/>Home</a><td>{FIRST_PARAGRAPH}<br><br>Short.<br> <br/>{SECOND_PARAGRAPH}</table>",
        f"<title>t</title><script>'</p><p>x'</script><style>p{{}}</style><!-- <p>y</p> --><body data-x='>'>{ARTICLE_HTML}",
        f"<div>{ARTICLE_HTML}</div><div>{'<div><p>Kim</p><p>Fine, thanks.</p></div>' * 5}</div>",
        f"<div class=left-side><div class=content>{ARTICLE_HTML}</div></div><div class=sidebar-text>Tags, and more</div>",
        f"<div role=dialog>{COMMENTS_HTML}</div><div style='display: none'>{COMMENTS_HTML}</div><div>{ARTICLE_HTML}</div>",
        f"<header><h1>Site</h1></header><div class=content-sidebar-wrap><div class=content>{ARTICLE_HTML}</div></div>",
        f"<div id=header><h1>Site</h1></div><div class=widget><div class=post>{ARTICLE_HTML}</div></div><p class=widget>Me",
        f"<body><form><nav>Home</nav><div>{ARTICLE_HTML}<label>Search</label><input></div></form>",
        f"<div class='story share-enabled'>{ARTICLE_HTML}</div><div>Imprint</div>",
        f"<div data-url=/flood/>{ARTICLE_HTML}<script src=/js/>a = '<p>b, c</p>'</script></div><div>Imprint</div>",
        f"<div>{FIRST_PARAGRAPH}</p>Short.<script src='a.js'/><p>{SECOND_PARAGRAPH}</div>",
    ],
)
def test_extracts_only_article_text(html):
    assert main_text(html) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "html",
    [
        f"<div class=post><header><h1>Flood</h1></header><div class=entry-content>{ARTICLE_HTML}</div></div>",
        f"<main><div class=entry-header><h1>Flood</h1></div><div class=entry-content>{ARTICLE_HTML}</div></main>",
    ],
)
def test_keeps_article_headline_and_drops_site_header(html):
    assert (
        main_text(f"<body class=single-post><header><h1>Site</h1></header>{html}")
        == f"Flood\n\n{ARTICLE_TEXT}"
    )


@pytest.mark.parametrize(
    "html",
    [
        f"<form><p>{FIRST_PARAGRAPH}</p><input></form>",
        f"<header><h1>Site</h1></header><div class=sidebar><div>{ARTICLE_HTML}</div></div>",
        f"<header><h1>Site</h1></header><div class=comments><div class=text>{COMMENTS_HTML}</div></div>",
    ],
)
def test_boilerplate_only_page_returns_empty_text(html):
    assert main_text(html) == ""


def test_unlabeled_containers_are_ranked_by_commas_and_length():
    assert (
        main_text(
            f"<div><p>A notice of some length without any commas</p><p>OK</p></div><div>{ARTICLE_HTML}</div>"
        )
        == ARTICLE_TEXT
    )


def test_excludes_unlabeled_comment_thread():
    thread = f"<div><p>Kim</p><p>{FIRST_PARAGRAPH}</p></div>" * 20
    assert (
        main_text(f"<div><h1>Flood</h1>{ARTICLE_HTML * 4}</div><div>{thread}</div>")
        == "Flood" + f"\n\n{ARTICLE_TEXT}" * 4
    )


def test_decodes_entities_and_collapses_whitespace():
    html = "<article><h1> A &amp;\n B </h1><p><b>un</b>broken &lt;p&gt; &#233;&#x1F600; 1 < 2<br>next<p>&#000065;"
    assert main_text(html) == "A & B\n\nunbroken <p> é😀 1 < 2 next\n\nA"


def test_parses_long_deeply_nested_and_malformed_pages_without_truncation():
    assert main_text("<div>" * 20_000 + ARTICLE_HTML) == ARTICLE_TEXT
    assert main_text(f"<article>{ARTICLE_HTML * 5_000}") == "\n\n".join(
        [ARTICLE_TEXT] * 5_000
    )
    assert main_text("<p>&#" + "9" * 5_000 + ";" + '<a b="' * 20_000) == "�"


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> <tr> <a href=x> </a> <div> </div> <!-- < > <svg/> &# x".split(
                " "
            )
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(parts):
    assert all(
        block == " ".join(block.split())
        for block in main_text("".join(parts)).split("\n\n")
    )


def test_returns_one_row_per_input_page(spark, corpus_dir):
    pages = [
        (1, "u", ARTICLE_HTML),
        (1, "u", ARTICLE_HTML),
        (2, None, None),
        (3, "u", ""),
        (None, "u", f"<ul>{LINKS_HTML}</ul>"),
    ]
    actual = (
        jobs.page_texts(spark, corpus_dir(pages=pages)).orderBy("page_id").collect()
    )
    article_row = (1, "u", ARTICLE_TEXT, len(ARTICLE_TEXT))
    assert actual == [
        (None, "u", "", 0),
        article_row,
        article_row,
        (2, None, "", 0),
        (3, "u", "", 0),
    ]


def test_other_columns_pass_through(spark):
    pages = with_conflicting_columns(table(spark, "pages", [(1, "u", ARTICLE_HTML)]))
    assert extract_main_text(pages).first() == (*pages.first(), ARTICLE_TEXT)
