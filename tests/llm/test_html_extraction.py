"""Tests for main text extraction on synthetic page layouts, with and without training data."""

import time
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitrank.llm import html_extraction
from fitrank.llm.html_extraction import (
    extract_main_text,
    fit_weights,
    label_by_markup,
    extract_page_text,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import create_pages_df, generate_text

HEAD = '<!DOCTYPE html><head><title>Title</title><script>var a="</p><article>";</script></head>'
MENU = "<ul>" + '<li><a href="/x?a>b">menu item</a>' * 6 + "</ul>"
ADVERT = f'<div class="box ad-slot"><p>{generate_text("advert", 30)}</p></div>'
COMMENTS = f'<section id="comments"><h3>Replies</h3><p>{generate_text("reply", 400)}</p></section>'

LAYOUTS = {
    "article": f"<nav>{MENU}</nav>{ADVERT}<article>@</article><footer>&copy; site</footer>",
    "main": f"<header><h1>Site</h1></header><main>@</main><div><p>{generate_text(2, 200)}</p></div>",
    "nested": f"<form><main><article>@{COMMENTS}</article><article>teaser</article></main></form>",
    "wrapped": f'<div id="content-sidebar"><article class="comments-open">@</article>{ADVERT}',
    "plain": f'<body class="has-sidebar"><div>{MENU}</div><div>@</div>{COMMENTS}<div>{MENU}</div>',
}

FIRST = generate_text(3, 60)
SECOND = generate_text(4, 40)
BODY = f"""<h1>Go</h1>\n<P>{FIRST} <b>bo</b>ld &amp;amp; <a href=x>a&nbsp;link</a><!-- <p>no -->
    <p>1 < 2\t&#x41;<br>{ADVERT}<ul><li>{SECOND}<li>item</ul><style>p{{}}</style><p>The end."""
EXPECTED_TEXT = f"Go\n{FIRST} bold &amp; a\xa0link\n1 < 2 A\n{SECOND}\nitem\nThe end."


@pytest.fixture(scope="module", params=[40, 0])
def weights(spark, request):
    bodies = [
        f"<h1>{generate_text(n, 5)}</h1><p>{generate_text(n, 80)}</p>"
        for n in range(request.param)
    ]
    htmls = [LAYOUTS["article"].replace("@", body) for body in bodies]
    return fit_weights(
        label_by_markup(create_pages_df(spark, [None] * len(htmls), htmls))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(weights, layout):
    assert (
        extract_page_text(HEAD + LAYOUTS[layout].replace("@", BODY), weights)
        == EXPECTED_TEXT
    )


def test_words_score_positive_and_tags_negative(weights):
    assert all(
        (weight > 0) == (kind == "words") for (_, kind, _), weight in weights.items()
    )


def test_training_labels_change_extracted_region(spark):
    html = f"<table><td>{FIRST}</td></table><p>{SECOND}</p>"
    rows = [(n, html, html.index(FIRST), html.index("</td>")) for n in range(300)]
    schema = "page_id long, html string, content_start int, content_end int"
    labelled_df = spark.createDataFrame([*rows, (None, None, None, None)], schema)
    assert (
        extract_page_text(html, fit_weights(labelled_df.limit(0)))
        == f"{FIRST}\n{SECOND}"
    )
    assert extract_page_text(html, fit_weights(labelled_df)) == FIRST


def test_handles_edge_case_and_duplicate_rows(spark, weights):
    long_text = generate_text(5, 50_000)
    expected = {
        None: "",
        "": "",
        "<nav>menu</nav>": "",
        "bare 😀": "bare 😀",
        f"<p>{long_text}": long_text,
    }
    expected["<p>a &#" + "9" * 5000 + "; <b"] = "a \ufffd"
    ids = [*range(len(expected)), 3, None]
    htmls = [*expected, "bare 😀", None]
    actual_df = extract_main_text(
        create_pages_df(spark, [None] * len(ids), htmls, ids), weights
    )
    assert_same_rows(
        actual_df,
        [(n, None, expected[h], len(expected[h])) for n, h in zip(ids, htmls)],
    )
    assert extract_main_text(create_pages_df(spark, []), weights).isEmpty()


def test_parses_malformed_html_in_linear_time(weights):
    start_time = time.process_time()
    for fragment in (
        "<a ",
        "<div>",
        "</x>",
        "<!--",
        "<script>",
        '<a b="',
        "<a =",
        "<",
        "&",
        "<b><li>",
    ):
        extract_page_text(fragment * 20_000, weights)
    assert time.process_time() - start_time < 5


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_best_region_is_maximum_sum_subarray(scores):
    sums = [sum(scores[a:b]) for a, b in combinations(range(len(scores) + 1), 2)]
    assert sum(scores[html_extraction.find_best_region(scores)]) == max([0, *sums])
