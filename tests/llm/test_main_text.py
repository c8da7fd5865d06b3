"""Tests for main text extraction on synthetic pages outside the decision tree's training set."""

import html
import random
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cropstar.llm import queries
from cropstar.llm.decision_tree import Split, fit_tree
from cropstar.llm.html_blocks import text_blocks
from cropstar.llm.main_text import extract_main_text, labelled_pages, train_block_tree
from cropstar.llm.tables import read_table
from tests.llm.support import generate_prose, with_conflicting_columns
from tests.support import make_df, get_executed_plan, collect_sorted_rows

PAGES_DDL = "page_id long, html string"
LINKS = "".join(f'<li><a href="/{n}">Topic {n}</a>' for n in range(4))
LAYOUTS = [
    "<header><h1>Site</h1>{noise}</header><nav><ul>{links}</ul></nav><article>{article}</article>"
    "<footer>{noise}</footer>",
    '<body class="has-sidebar"><div class="cookieBanner">{noise}</div><main>{article}<div id="comments">'
    "<article><p>{noise}</article></div></main><aside><p>{noise}</aside>",
    '<div id="menu"><ul>{links}</ul></div><div class="entry-content tag-cookies">{article}</div><div>{noise}</div>',
    '<form action="/"><p>{noise}<article>{article}<form><p>{noise}<input></form><p class=ad>{noise}</article></form>',
    "<ul>{links}</ul>{article}<ul>{links}</ul><p>Hosted at home",
    # Misleading hints: boilerplate markup around the article or in its class name, and teasers marked up as articles.
    '<div class="layout sidebar-left"><article>{article}</article><div>{noise}</div></div>',
    '<ul>{links}</ul><article class="post comments-open">{article}</article><footer>{noise}</footer>',
    '<nav><ul>{links}</ul><div class="content">{article}</div><footer>{noise}</footer>',
    '<div class="post">{article}</div><article><a href="/1">Next story</a></article><aside><article><h1>Teaser',
    '<form action="/"><ul>{links}</ul>{article}<form><p>{noise}</form></form>',
    # No semantic tags or class hints.
    '<p><a href="/">Home</a> | <a href="/a">About</a> | <a href="/c">Contact</a></p>{article}',
    "<div><ul>{links}</ul></div><div>{noise}</div><div>{article}</div><div>{noise}</div>",
    "<table><tr><td><ul>{links}</ul><td>{article}<td>{noise}<tr><td>{noise}</table>",
    "{article}<h3>12 <b>Comments</b></h3><div><h4>Ann</h4><p>{noise}</div><p>{noise}<p>{noise}<p>{noise}",
]


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(labelled_pages(spark))


def extract_block_texts(page: str) -> list[str]:
    return [block.text for block in text_blocks(page)]


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<p>a<b>b</b> \n c&nbsp;&amp;lt; &#x41;&#66; &am<p>d<br>e",
            ["ab c &lt; AB &am", "d", "e"],
        ),
        (
            '<title>t</title><SCRIPT>x="</p>"</script><style>p{}</style><!-- <p>c --><p title="a>b">x < y',
            ["x < y"],
        ),
        (
            '<p hidden>a<p style="display: none">b</p><svg/><noscript>c</noscript><p>d <span class="ad">e</span> f',
            ["d f"],
        ),
        (
            '<p style="DISPLAY : None">a<p style="color:red;visibility:hidden">b<p>c',
            ["c"],
        ),
        ("</div></p>a<![bogus[b]]>c<?x?><script>never closed", ["ac"]),
        ("&#" + "9" * 5000 + "; &#0000000000065;", ["� A"]),
    ],
)
def test_text_blocks_contain_only_visible_text(page, expected):
    assert extract_block_texts(page) == expected


def test_link_density_ignores_separators():
    page = '<p><a href="/">a</a> » <a href="/">b</a><p><a href="/">»</a><p>a - b c <a href="/">d</a><p>* * *'
    assert [block.link_density for block in text_blocks(page)] == [1, 1, 0.25, 0]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' &;#x1\n",
                "<p",
                "<a href",
                "<li>",
                "</a>",
                "<!--",
                "<script",
                "</p>",
            ]
        )
    )
)
def test_arbitrary_markup_yields_non_empty_normalized_blocks(fragments):
    assert all(
        text and text == " ".join(text.split())
        for text in extract_block_texts("".join(fragments))
    )


@pytest.mark.parametrize(
    "fragment",
    ["<div>", "<b></i>", '<a x="', "<a x=' ", "<!--", "<", "&#", "<p a=b ", "<h2>x"],
)
def test_malformed_html_parses_in_linear_time(fragment):
    start = time.process_time()
    text_blocks(fragment * 100_000)
    assert time.process_time() - start < 10


def test_fit_tree_learns_two_feature_rule():
    x, y = np.mgrid[:8, :8].reshape(2, -1).astype(float)
    assert fit_tree({"x": x, "y": y}, (x > 5) & (y <= 3), 5, 1) == Split(
        "x", 5.5, False, Split("y", 3.5, True, False)
    )


def test_block_tree_learns_adjacent_block_features_from_custom_labels(spark):
    page = '<p>one<p><a href="/">link</a><p>two<p>three<p>four'
    trained_tree = train_block_tree(
        make_df(
            spark, "html string, main_text string", [(page, "two")] * 2 + [(None, None)]
        )
    )
    assert trained_tree == Split("previous_link_density", 0.5, False, True)
    assert (
        train_block_tree(make_df(spark, "html string, main_text string", [])) is False
    )


def test_extracts_articles_from_unseen_layouts(spark, tree):
    rng, pages, expected = random.Random(1), [], []
    for layout in LAYOUTS * 10:
        title, *paragraphs = (
            generate_prose(rng, length)
            for length in (3, 40, rng.choice([1, 5, 90]), rng.choice([2, 20]))
        )
        article = f"<h1>{title}</h1>" + "".join(
            f"<p>{paragraph}</p>" for paragraph in paragraphs
        )
        pages.append(
            layout.format(article=article, links=LINKS, noise=generate_prose(rng, 30))
        )
        expected.append("\n".join([title, *paragraphs]))
    extracted_df = extract_main_text(make_df(spark, PAGES_DDL, enumerate(pages)), tree)
    assert collect_sorted_rows(extracted_df, "page_id", "text") == list(
        enumerate(expected)
    )


def test_markup_hints_do_not_drop_article_content(spark, tree):
    text = generate_prose(random.Random(2), 40)
    expected_by_page = {
        f"<main><h1>Title</h1><p>Buy now<article><p>{text}</article></main>": [
            "Title",
            text,
        ],
        f'<div class="entry-header"><h1>Title</h1></div><div class="entry-content">{text}</div>': [
            "Title",
            text,
        ],
        f'<div class="post"><h1>Title</h1>{text}</div><article>More soon</article>': [
            "Title",
            text,
            "More soon",
        ],
        f"<h1>Title</h1><div><p>{text}<p>{text}</div><div>Hosted at home</div>": [
            "Title",
            text,
            text,
        ],
        f"<div><div>{text} {text} {text}</div><div>{text}</div></div>": [
            f"{text} {text} {text}",
            text,
        ],
        f'<article><p>{text}<p>See <a href="/">the old map</a> too</article>': [
            text,
            "See the old map too",
        ],
        f"<article><p>{text}<h2>Comments</h2><p>First!<h2>Notes</h2><p>{text}": [
            text,
            "Notes",
            text,
        ],
        f"<article><h2>Comments <i>in code</i></h2><p>{text}": [
            "Comments in code",
            text,
        ],
        f"<header><h1>Site</h1></header><footer>{text}</footer>": [],
    }
    extracted_df = extract_main_text(
        make_df(spark, PAGES_DDL, enumerate(expected_by_page)), tree
    )
    assert collect_sorted_rows(extracted_df, "page_id", "text") == list(
        enumerate(map("\n".join, expected_by_page.values()))
    )


def test_handles_edge_case_rows(spark, tree):
    rows = [
        (None, "<article>x"),
        (1, None),
        (2, ""),
        (3, "<nav>Only a menu</nav>"),
        (4, "<article>" + "<p>same" * 50_000),
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(
            make_df(spark, PAGES_DDL, [*rows, rows[1]]), "text", "blocks"
        ),
        tree,
    )
    assert extracted_df.columns == ["page_id", "html", "text", "blocks"]
    assert [
        text for _, text in collect_sorted_rows(extracted_df, "page_id", "text")
    ] == ["x", *[""] * 4, "\n".join(["same"] * 50_000)]
    assert extract_main_text(make_df(spark, PAGES_DDL, []), tree).isEmpty()


def test_query_extracts_each_article_without_shuffle(spark, tables):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = collect_sorted_rows(read_table(spark, tables, "pages"))
    result_df = queries.page_main_text(spark, tables)
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("over_slices") == 1
    )
    assert collect_sorted_rows(result_df) == [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    ]
