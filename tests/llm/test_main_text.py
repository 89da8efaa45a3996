"""Tests for main text extraction from HTML pages with and without semantic markup."""

import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from wagescope.llm.main_text import (
    max_sum_region,
    extract_main_text,
    fit_token_weights,
    main_text,
)
from wagescope.llm.page_examples import example_pages
from wagescope.llm.queries import page_texts
from wagescope.runtime.bounded import create_local_df

SENTENCE = "The river rose all night and by morning it had reached the lowest houses of the old town."
ARTICLE_HTML = f"<h1>Flood</h1><p>{SENTENCE}</p><p>{SENTENCE}</p><p>End.</p>"
ARTICLE_TEXT = f"Flood\n{SENTENCE}\n{SENTENCE}\nEnd."
LINKS_HTML = "<ul>" + "<li><a href='/x'>More news</a></li>" * 5 + "</ul>"
COMMENT_HTML = f"<p>{'A reader goes on and on. ' * 40}</p>"


@pytest.fixture(scope="module")
def weights(spark):
    return fit_token_weights(example_pages(spark))


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_max_sum_region_matches_brute_force(scores):
    sums = [
        sum(scores[start:stop])
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    ]
    assert sum(scores[max_sum_region(scores)]) == max(sums)


@pytest.mark.parametrize(
    "page",
    [
        f"<nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><div>{COMMENT_HTML}</div><footer>All rights reserved</footer>",
        f"<header>Site</header><main>{ARTICLE_HTML}<section id=comments><article>{COMMENT_HTML}</article></section></main>",
        f"<div class='cookie-bar'>{COMMENT_HTML}</div><div class='has-sidebar'>{ARTICLE_HTML}</div><div id='sidebar'>{COMMENT_HTML}</div>",
        f"<div>Daily Paper</div><div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{LINKS_HTML}</div><div>Imprint and terms</div>",
        f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td>{LINKS_HTML}</table>",
        f"<body class=nav-open><form><article>{ARTICLE_HTML}<form><label>Your name</label></form></article></form>",
        f"<article>{ARTICLE_HTML.replace('<p>End', f'<div class=ad>{COMMENT_HTML}</div><p hidden>secret<p>End')}</article>",
        f"<div class=content-sidebar><article>{ARTICLE_HTML}</article><div id=comments><article>{COMMENT_HTML}</article></div>",
        f"<main><article class='post comments-open'>{ARTICLE_HTML}<div class=share>{LINKS_HTML}</div></article></main>",
        f"<nav>{LINKS_HTML}<div class=ad>Never closed<article>{ARTICLE_HTML}</article><footer>Imprint</footer>",
        f"<aside><article><h1>Teaser</h1>{COMMENT_HTML}</article></aside><article>{ARTICLE_HTML}</article>",
        f"<aside><article><h1>Teaser</h1></article></aside><div>{ARTICLE_HTML}</div>",
        f"<main><div>{LINKS_HTML}</div><article>{ARTICLE_HTML}</article><div><h3>More</h3>{LINKS_HTML}</div></main>",
        f"<main><h1>Flood</h1><p>{SENTENCE}<div class=entry-content><p>{SENTENCE}</div><p>End.</main>",
        f"<div class=mainMenu>{COMMENT_HTML}</div><div>{ARTICLE_HTML}</div><div ID=commentList>{COMMENT_HTML}</div><p id=sidebar2>Hi",
    ],
)
def test_extracts_article_across_layouts(weights, page):
    assert main_text(page, weights) == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;lt; b&nbsp;&#x1F600;\n\t c &copy", "a &lt; b 😀 c ©"),
        (
            "<article><p>un<b>broken</b> <i>words</i><br>next<P>last <b>open",
            "unbroken words\nnext\nlast open",
        ),
        ("<title>no</title><script>x = '</p>no'</script><p>yes<style>no", "yes"),
        ("<p title='a > b'>1 < 2<!-- <p>no --> yes", "1 < 2 yes"),
        (
            "<article><header><h1>Head</h1></header>text</article><a href='cut",
            "Head\ntext",
        ),
        ("only text", "only text"),
        (
            "<article><h2 id=related-work>Related work</h2>text<h2 id=comments>3 replies</h2>",
            "Related work\ntext",
        ),
        (
            "<article><pre>x = 1 <span class='token comment'># why</span></pre>",
            "x = 1 # why",
        ),
        pytest.param(
            f"<p>&#{'9' * 5000}; &#{'0' * 5000}65; &#{'0' * 5000};",
            "\ufffd A \ufffd",
            id="long references",
        ),
        (
            "<section id=comments><article><p>Only a reader's remark</article></section>",
            "",
        ),
        (f"<nav>{LINKS_HTML}</nav><footer>nothing else</footer>", ""),
    ],
)
def test_handles_markup_edge_cases(weights, page, text):
    assert main_text(page, weights) == text


@pytest.mark.parametrize(
    "soup", ["<", "<a ", '<a b="', "<!--", "<div>", "</p>", "<script>", "&", "&#0"]
)
def test_parses_long_malformed_html_in_linear_time(weights, soup):
    assert isinstance(main_text(soup * 100_000, weights), str)


def test_accuracy_on_held_out_pages(spark, weights):
    rows = extract_main_text(
        example_pages(spark, 300, seed=5), weights, output="found"
    ).collect()
    line_sets = [
        (set(row.text.split("\n")), set(row.found.split("\n"))) for row in rows
    ]
    assert (
        np.mean(
            [
                len(expected & actual) / len(expected | actual)
                for expected, actual in line_sets
            ]
        )
        > 0.95
    )


def test_learns_token_weights_from_labels(spark):
    page = "<p>one two three four five six</p><div>seven</div>"
    for text in ("one two three four five six", "one two three four five six\nseven"):
        train_df = create_local_df(
            spark,
            [(page, text)] * 20 + [(None, "x"), (page, None)],
            "html string, text string",
        )
        assert main_text(page, fit_token_weights(train_df)) == text


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            (None, ""),
            ("", ""),
            (ARTICLE_HTML, ARTICLE_TEXT),
            (ARTICLE_HTML, ARTICLE_TEXT),
        ],
    ],
)
def test_handles_edge_case_rows_and_overwrites_output_column(spark, weights, rows):
    pages_df = create_local_df(
        spark, [(page, "old") for page, _ in rows], "html string, text string"
    )
    assert extract_main_text(pages_df, weights).collect() == rows


def test_corpus_text_matches_article_elements(spark, data_root):
    expected = set()
    for row in pq.read_table(data_root / "sf0.1" / "pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.add((row["page_id"], row["url"], text, len(text)))
    assert set(page_texts(spark, str(data_root / "sf0.1")).collect()) == expected
