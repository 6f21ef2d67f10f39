"""Tests for main text extraction. All pages defined here are synthetic."""

from __future__ import annotations

import html
import re
from itertools import product

import numpy as np
import pytest

from carestrata.llm import jobs
from carestrata.llm.extraction.dom import parse
from carestrata.llm.extraction.layouts import generate_labelled_pages
from carestrata.llm.extraction.main_text import (
    extract_main_text,
    node_states,
    train_extractor,
)
from carestrata.llm.extraction.tree_model import (
    BOILERPLATE,
    CONTENT,
    FRAME,
    STATES,
    Forest,
    TreeModel,
)
from tests.llm.corpus import documents, generate_text, table
from tests.support import collect_records, collect_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
ONE, TWO, THREE, OTHER = (
    generate_text(seed, n_words).capitalize() + "."
    for seed, n_words in enumerate([40, 25, 60, 45])
)
MENU_HTML = "<ul>" + "<li><a href='/a'>Section</a>" * 5 + "</ul>"
ARTICLE_HTML = f"<h1>The title</h1><p>{ONE}<p>{TWO}<h2>More</h2><p>Yes.<p>{THREE}</p>"
MAIN_TEXT = "\n\n".join(["The title", ONE, TWO, "More", "Yes.", THREE])
SAMPLE_PAGES = {
    "semantic": f"<header><h1>Site</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments><h2>3 comments</h2>{f'<article><p>{OTHER}</p></article>' * 9}</section></main>"
    f"<aside><p>{OTHER}</p></aside><footer><p>{OTHER}</p></footer>",
    "named boxes": f"<body class='single has-sidebar'><div id=cookieNotice><p>{OTHER}</p></div><div id=wrap>"
    f"<div class='top-menu'>{MENU_HTML}</div><div class='post entry-content'>{ARTICLE_HTML}"
    f"<div class='ad-slot'>{OTHER}</div></div>"
    f"<div class=comment-list><div class=comment><b>Reader</b><p>{OTHER}</p></div></div>"
    f"<div class='sidebar'><h3>About</h3><p>{OTHER}</p></div></div><div class=site-footer>{OTHER}</div>",
    "nameless boxes": f"<div class=x1>{MENU_HTML}</div><div class=x2><div class=x3>{ARTICLE_HTML}</div>"
    f"<div class=x4><h3>Popular</h3>{MENU_HTML}</div></div><div class=x5>&copy; 2020 Site. <a href=/>Terms</a></div>",
    "table": f"<table><tr><td colspan=2><a href=/>Home</a> | <a href=/b>News</a><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}"
    "<tr><td colspan=2>&copy; Site</table>",
    "inside the article": f"<form id=all><article>{ARTICLE_HTML}<form><p>Sign up today.</p><input><button>Go</button></form>"
    f"<div hidden>{OTHER}</div><aside>{OTHER}</aside><div class=comments><p>{OTHER}</p></div></article></form>",
    "more comments than article": f"<article>{ARTICLE_HTML}</article><div id=comments>{f'<p>{OTHER}' * 200}</div>",
    "nameless comments": f"<article>{ARTICLE_HTML}</article><div>{f'<div><b>Reader</b><p>{OTHER}</div>' * 4}</div>",
    "nothing else": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def model(spark) -> TreeModel:
    return train_extractor(generate_labelled_pages(spark))


def extract_texts(spark, model, html_pages) -> list[str]:
    pages_df = documents(
        spark,
        [(page_id, None, markup) for page_id, markup in enumerate(html_pages)],
        PAGES_SCHEMA,
    )
    return [
        text for _, _, text in collect_sorted_tuples(extract_main_text(pages_df, model))
    ]


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a <b>bo</b>ld\n\t&amp;lt; &#233;&nbsp;x<p>next",
            ["a bold &lt; é x", "next"],
        ),
        (
            "<script>'</p><p>no'</script><style>p{}</style><!-- <p>no --><title>no</title>yes",
            ["yes"],
        ),
        (
            "<p title='a>b' x=\"<\">1 < 2 > 0<br>same<br> <br>new",
            ["1 < 2 > 0 same", "new"],
        ),
        (
            "</div>before<DIV>in</div>after<svg/> it<p class='never closed",
            ["before", "in", "after it"],
        ),
    ],
)
def test_parse_decodes_entities_and_collapses_whitespace(markup, blocks):
    assert [node.text for node in parse(markup) if node.text] == blocks


def test_node_states_label_article_as_content_and_ancestors_as_frame():
    tree = parse(
        "<body><nav>menu</nav><div><p>one</p><i></i><aside>ad</aside>two</div>"
    )
    expected = [
        FRAME,
        FRAME,
        BOILERPLATE,
        BOILERPLATE,
        CONTENT,
        CONTENT,
        CONTENT,
        BOILERPLATE,
        BOILERPLATE,
        CONTENT,
    ]
    assert node_states(tree, "one\n\ntwo").tolist() == expected


def test_message_passing_matches_brute_force_marginals():
    tree = parse("<div><p>a</p>b</div><nav>c</nav>")
    rng = np.random.default_rng(0)
    model = TreeModel.fit([tree], [node_states(tree, "a")], steps=0)
    for weights in (model.node_weights, model.edge_weights, model.tag_edge_weights):
        weights += rng.normal(0, 0.5, weights.shape)
    forest = Forest.of([tree], model.feature_numbers)
    unary_scores = np.add.reduceat(
        model.node_weights[forest.features], forest.feature_bounds[:-1]
    )
    edge_scores = model.edge_weights + model.tag_edge_weights[forest.tags]
    nodes = np.arange(len(tree))
    expected = np.zeros_like(unary_scores)
    for states in map(np.array, product(STATES, repeat=len(tree))):
        pairwise_scores = edge_scores[nodes[1:], states[forest.parents[1:]], states[1:]]
        expected[nodes, states] += np.exp(
            unary_scores[nodes, states].sum() + pairwise_scores.sum()
        )
    batched_marginals = model.marginals(
        Forest.of([parse("<p>x"), tree], model.feature_numbers)
    )[0][-len(tree) :]
    assert batched_marginals == pytest.approx(expected / expected[0].sum())


def test_extracts_article_from_handwritten_layouts(spark, model):
    actual = dict(
        zip(
            SAMPLE_PAGES,
            extract_texts(spark, model, SAMPLE_PAGES.values()),
            strict=True,
        )
    )
    assert actual == dict.fromkeys(SAMPLE_PAGES, MAIN_TEXT)


def test_precision_and_recall_on_held_out_layouts(spark, model):
    held_out_pages = collect_records(generate_labelled_pages(spark, 1200))[800:]
    actual = [
        set(text.split())
        for text in extract_texts(
            spark, model, [page["html"] for page in held_out_pages]
        )
    ]
    expected = [set(page["main_text"].split()) for page in held_out_pages]
    true_positives = sum(
        len(words & expected_words)
        for words, expected_words in zip(actual, expected, strict=True)
    )
    assert (
        true_positives / sum(map(len, actual)) >= 0.97
        and true_positives / sum(map(len, expected)) >= 0.97
    )


def test_training_labels_determine_extracted_content(spark):
    pages = [
        (
            f"<article><p>{generate_text(n, 30)}</p></article><aside>note {n}</aside>",
            f"note {n}",
        )
        for n in range(30)
    ]
    inverted_model = train_extractor(
        spark.createDataFrame(
            [*pages, (None, "a"), ("a", None)], "html string, main_text string"
        )
    )
    assert extract_texts(
        spark, inverted_model, [f"<article><p>{ONE}</p></article><aside>wanted</aside>"]
    ) == ["wanted"]


def test_handles_edge_case_rows(spark, model):
    long_html = f"<article>{f'<p>{ONE}' * 5000}</article>"
    nested_html = "<div>" * 3000 + f"<article>{ARTICLE_HTML}"
    assert extract_texts(
        spark, model, [None, "", "<", f"<nav>{MENU_HTML}</nav>", long_html]
    )[:2] == ["", ""]
    assert extract_texts(
        spark, model, [f"<nav>{MENU_HTML}</nav>", long_html, nested_html]
    ) == ["", "\n\n".join([ONE] * 5000), MAIN_TEXT]
    duplicates_df = documents(
        spark, [(None, None, ARTICLE_HTML)] * 2, PAGES_SCHEMA
    ).withColumnRenamed("content", "text")
    assert (
        collect_sorted_tuples(extract_main_text(duplicates_df, model))
        == [(None, None, MAIN_TEXT)] * 2
    )
    assert extract_texts(spark, model, []) == []


def test_job_extracts_article_from_each_page(spark, sample_dir):
    def extract_article_text(markup: str) -> str:
        blocks = re.search("(?s)<article>(.*)</article>", markup)[1].split("<p>")
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = [
        (row["page_id"], row["url"], extract_article_text(row["html"]))
        for row in table(sample_dir, "pages")
    ]
    assert collect_sorted_tuples(jobs.page_main_texts(spark, sample_dir)) == sorted(
        (*row, len(row[2])) for row in expected
    )
