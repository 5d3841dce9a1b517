"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabclock.llm import main_text, queries
from cabclock.sources.dataset import read_table
from tests.llm.corpus import (
    collect_sorted_by_id,
    generate_text,
    with_conflicting_columns,
)
from tests.support import parametrize_data_dirs, collect_rows, sample_dir

PRIOR_WEIGHTS = main_text.weights_from_counts(Counter())
TITLE = generate_text(1, 6)
FIRST = generate_text(2, 70)
SECOND = generate_text(3, 50)
OTHER = generate_text(4, 12)
BODY = f"<h1>{TITLE}</h1>\n<p>{FIRST}</p>\n<p>{SECOND}</p><p>End.</p>"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(7))
    + "</ul>"
)
LAYOUTS = {
    "semantic": f"""<header>{OTHER}</header><nav>{LINKS}</nav><main><article>{BODY}</article>
        <section><p>{generate_text(5, 300)}</p></section></main><footer>{OTHER}</footer>""",
    "named": f"""<div id="topNav">{LINKS}</div><div class="page has-sidebar"><div>{BODY}</div>
        <div class="comment-list"><article><p>{generate_text(5, 300)}</article></div>
        <div class=sidebar>{FIRST}</div></div><p class="cookie_notice">{OTHER}</p>""",
    "bare": f"""<div>{OTHER}</div><div>{LINKS}</div><div><div>{BODY}</div></div>
        <div>{LINKS}</div><div>{OTHER}</div>""",
    "teaser": f"<div>{BODY}</div><div>{LINKS}<article><p>{OTHER}</article></div>",
    "long reply": f"<article>{BODY}</article><article><p>{generate_text(5, 300)}</article>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>{LINKS}<td>Since 1999</table>",
    "interrupted": f"""<article><header><h1>{TITLE}</h1></header><div><p>{FIRST}
        <div class="ad"><div>{OTHER}</div>{OTHER}</div><script>if (a<b) s="</p>"</script>
        <aside>{OTHER}</aside><p hidden>{OTHER}<p>{SECOND}<!-- <p>{OTHER} --><p>End.</div>
        <form><input name=q>{OTHER}</form></article>""",
}


@pytest.fixture(scope="module", params=["assumed", "learnt"])
def weights(request, spark):
    if request.param == "assumed":
        return PRIOR_WEIGHTS
    pages_df = read_table(spark, sample_dir("sf0.01"), "pages")
    return main_text.fit_weights(main_text.label_by_markup(pages_df))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(weights, layout):
    page = f"<!DOCTYPE html><html><head><title>{OTHER}</title></head><body>{LAYOUTS[layout]}"

    assert main_text.main_text(page, weights) == f"{TITLE}\n{FIRST}\n{SECOND}\nEnd."


def test_only_word_tokens_have_positive_weights(weights):
    assert all(
        (weight > 0) == token_type.endswith("word")
        for (token_type, _), weight in weights.items()
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;amp; &lt;b&gt; &#233;&#xE9; 1 < 2</p>", "a &amp; <b> éé 1 < 2"),
        (
            "<P>  un<B>bro</B>ken \n\t <i>and</i> <i>apart</i> </P>",
            "unbroken and apart",
        ),
        (
            '<p title="a > b"><a href=/x/>Linked</a> start of a text</p>',
            "Linked start of a text",
        ),
        ("<p>one two<br>three four", "one two\nthree four"),
        ("no markup at all", "no markup at all"),
        ("<p>cut off in a tag <a href='", "cut off in a tag"),
        ("<p>open script</p><script>a b c d e", "open script"),
        (
            f"<form id=page><div>{BODY}</div></form>",
            f"{TITLE}\n{FIRST}\n{SECOND}\nEnd.",
        ),
        ("<nav>only a menu</nav><p> </p>", ""),
        (f"<p>&#{'0' * 5000}65; &#{'9' * 5000};", "A \N{REPLACEMENT CHARACTER}"),
    ],
    ids=range(10),
)
def test_decodes_entities_and_normalizes_whitespace(page, text):
    assert main_text.main_text(page, PRIOR_WEIGHTS) == text


@pytest.mark.parametrize(
    "part", ["<", "<a ", "<div>", "</div>", "<!--", "<script ", '<a b="', "&"]
)
def test_parses_pathological_markup_in_linear_time(part):
    assert main_text.main_text(
        f"<p>{FIRST}</p>" + part * 100_000, PRIOR_WEIGHTS
    ).startswith(FIRST)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_find_best_region_returns_maximum_subarray(scores):
    start, end = main_text.find_best_region(scores)

    bounds = range(len(scores) + 1)
    assert sum(scores[start:end]) == max(
        sum(scores[a:b]) for a in bounds for b in bounds
    )


def test_find_best_region_returns_first_region_on_tie():
    assert main_text.find_best_region([2, -9, 2]) == (0, 1)


def test_weights_fitted_on_manual_labels_succeed_where_prior_weights_fail(spark):
    boilerplate = "<p>Sale now on</p><p>Buy one today</p><p></p>"
    content = "".join(f"<div>verse {i}</div>" for i in range(6))
    rows = [
        (boilerplate + content, len(boilerplate), len(boilerplate + content))
    ] * 100 + [(None, 0, None)]
    labelled_df = spark.createDataFrame(
        rows, "html string, content_start long, content_end long"
    )
    expected = "\n".join(f"verse {i}" for i in range(6))

    assert main_text.main_text(boilerplate + content, PRIOR_WEIGHTS) != expected
    assert (
        main_text.main_text(boilerplate + content, main_text.fit_weights(labelled_df))
        == expected
    )


def test_preserves_edge_case_rows(spark):
    long_text = generate_text(6, 100_000)
    rows = [
        (1, "<p>a b"),
        (1, "<p>a b"),
        (None, None),
        (2, ""),
        (3, f"<main>{long_text}"),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, html string").coalesce(2)
    pages_df = with_conflicting_columns(pages_df, "text", "content_start")

    fitted_weights = main_text.fit_weights(main_text.label_by_markup(pages_df))
    extracted_df = main_text.with_main_text(pages_df, fitted_weights)

    expected = {(1, "a b"): 2, (None, ""): 1, (2, ""): 1, (3, long_text): 1}
    assert collect_rows(extracted_df, "page_id", "text") == expected
    assert (
        main_text.fit_weights(main_text.label_by_markup(pages_df.limit(0)))
        == PRIOR_WEIGHTS
    )
    assert main_text.with_main_text(pages_df.limit(0), PRIOR_WEIGHTS).collect() == []


@parametrize_data_dirs("sf0.1")
def test_query_extracts_full_article_text(spark, data_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = [
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        ]
        return "\n".join(filter(None, lines))

    expected_texts = map(
        extract_article,
        collect_sorted_by_id(read_table(spark, data_dir, "pages"), "html"),
    )

    actual = collect_sorted_by_id(
        queries.page_texts(spark, data_dir), "text", "n_chars"
    )
    assert actual == [(text, len(text)) for text in expected_texts]
