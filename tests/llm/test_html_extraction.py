"""Tests for HTML main text extraction. All pages in this file are synthetic."""

import re
from html import unescape
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallymill.llm import queries
from tallymill.llm.crf import ChainModel, compute_marginals
from tallymill.llm.html_blocks import leaf_blocks
from tallymill.llm.html_extraction import extract_main_text, fit_extractor
from tests.llm.support import read_parquet_rows, with_conflicting_columns
from tests.support import assert_rows, physical_plan, rows, make_df

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower meadow had become a lake with a gate in it."
SECOND_PARAGRAPH = "Nobody in the village could remember the water standing so high, not even the ferryman's aunt."
BODY = f"<h1>High water</h1><p>{FIRST_PARAGRAPH}<p>It rained.<h2>The next day</h2><p>{SECOND_PARAGRAPH}</p>"
ARTICLE = f"High water\n{FIRST_PARAGRAPH}\nIt rained.\nThe next day\n{SECOND_PARAGRAPH}"
BOILERPLATE_TEXT = "I read this twice and must say that the second reading was even better than the first one was."
LINKS = "<ul><li><a href='/'>Home</a></li><li><a href='/a'>World news</a></li></ul>"
LAYOUTS = [
    f"<header><h1>Gazette</h1></header><nav>{LINKS}</nav><main>{BODY}</main><aside><p>{BOILERPLATE_TEXT}</aside>",
    f"<body class='has-sidebar'><article>{BODY}<div class='ad-slot'>{BOILERPLATE_TEXT}</div></article><footer>{BOILERPLATE_TEXT}",
    f"<article>{BODY}<section id=comments><article><p>{BOILERPLATE_TEXT}</p></article></section></article>",
    f"<div role=dialog>{BOILERPLATE_TEXT}</div><DIV CLASS='entry-content'>{BODY}</DIV><form><p>{BOILERPLATE_TEXT}<input></form>",
    f"<div id=content><div class=post>{BODY}</div><div class='post-comments'><p>{BOILERPLATE_TEXT}<p>{BOILERPLATE_TEXT}</div></div>",
    f"<div class=x1>{LINKS}</div><div class=x2>{BODY}</div><div class=x3>&copy; The Gazette</div>",
    f"<div class=x1><p>{BOILERPLATE_TEXT}</p></div><article>{BODY}</article><div class=x3><p>{BOILERPLATE_TEXT}</p></div>",
    f"<form><div class=sidebar-layout><main><article>{BODY}</article></main><p>{BOILERPLATE_TEXT}</div></form>",
    f"<body><nav>{LINKS}</nav>{BODY}<footer>{BOILERPLATE_TEXT}</footer>",
    f"<div class=x1>{BODY}</div><div class=x2><h3>Letters</h3><div><b>Ann</b><p>{BOILERPLATE_TEXT}</p></div></div>",
    f"<table><tr><td>The Gazette.<tr><td>{LINKS}<td>{BODY}<tr><td>Printed weekly.</table>",
    f"<div><h1>High water</h1><div class=post-body>{BODY.partition('</h1>')[2]}</div></div><div>{BOILERPLATE_TEXT}</div>",
    f"<article><header><h1>High water</h1></header>{BODY.partition('</h1>')[2]}<footer>{LINKS}</footer></article>",
    f"<nav>{LINKS}</nav><article class='post tag-social category-legal comments-open'>{BODY}</article>",
    f"<article>{BODY.replace('<h2>', '<h2 id=related-work>')}</article>",
    f"<article><div class=adSlot>{BOILERPLATE_TEXT}</div>{BODY}<div class=readerComments><p>{BOILERPLATE_TEXT}</div></article>",
    f"<main><cookie-banner>{BOILERPLATE_TEXT}</cookie-banner>{BODY}<comment-list><p>{BOILERPLATE_TEXT}</comment-list></main>",
    f"<article>{BODY}<span class=sponsored><p>{BOILERPLATE_TEXT}</p></span></article>",
    f"<article>{BODY.replace('It rained.', 'It <x-mark>rained</x-mark><span class=comment>.')}</article>",
]


def make_pages_df(spark, htmls):
    return make_df(spark, enumerate(htmls), "page_id bigint, html string")


@pytest.fixture(scope="module")
def model(spark, small):
    pages = queries.read_corpus_table(spark, small, "pages")
    return fit_extractor(pages.withColumn("main_text", lit(None).cast("string")))


def test_report_extracts_all_articles_with_small_training_sample(spark, large):
    expected = []
    for page in read_parquet_rows(large, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(part).split())
                    for part in re.split("<[^>]*>", article)
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.page_texts(spark, large), expected)


def test_generalizes_to_unseen_layouts(spark, model):
    extracted = extract_main_text(make_pages_df(spark, LAYOUTS), model)
    assert_rows(
        extracted.select("page_id", "text"), enumerate([ARTICLE] * len(LAYOUTS))
    )


def test_handles_edge_case_pages_duplicates_and_extra_columns(spark, model):
    long_page = f"<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}"
    pages = with_conflicting_columns(
        make_pages_df(
            spark,
            [
                None,
                "",
                f"<nav>{LINKS}</nav>",
                long_page,
                FIRST_PARAGRAPH,
                FIRST_PARAGRAPH,
            ],
        ),
        "text blocks",
    )
    extracted = extract_main_text(pages, model).select("page_id", "text", "blocks")
    assert "Exchange" not in physical_plan(extracted)
    expected_texts = [
        "",
        "",
        "",
        "\n".join([FIRST_PARAGRAPH] * 20_000),
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
    ]
    assert_rows(
        extracted,
        [(page_id, text, "blocks") for page_id, text in enumerate(expected_texts)],
    )


def test_handles_empty_input(spark):
    assert rows(extract_main_text(make_pages_df(spark, []))) == []


def test_trains_on_provided_labels(spark):
    labelled = [
        (f"<article>{BODY}</article><aside>Note {n}</aside>", f"Note {n}")
        for n in range(20)
    ]
    pages = make_df(spark, labelled, "html string, main_text string")
    assert (
        extract_main_text(pages, fit_extractor(pages, layouts=0))
        .filter("text = main_text")
        .count()
        == 20
    )


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<p>a<b>b</b>\n c&amp;d&#33;&nbsp;<br>e<br> <br>f", ["ab c&d! e", "f"]),
        (
            "<title>t</title><script>x='</p>'</script><!-- <p>c -->a<style>p{}</style>b<svg/>c",
            ["abc"],
        ),
        (
            "<p title='a>b'>1 < 2 &lt;p&gt;</p><?x?><div>x</span></div>y<!-- open",
            ["1 < 2 <p>", "x", "y"],
        ),
        ("<b><p>one</b> block<p>&#" + "9" * 5000 + ";", ["one block", "�"]),
        ("<div>" * 50_000 + "deep" + "</b>" * 50_000 + "<a x='" * 50_000, ["deep"]),
    ],
    ids=["inline", "not text", "stray signs", "misnested", "hostile"],
)
def test_leaf_blocks(html, texts):
    assert [block.text for block in leaf_blocks(html)] == texts


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    labellings = np.array(list(product((0, 1), repeat=7)))
    for _ in range(30):
        scores, transitions, edges = (
            rng.normal(size=7),
            rng.normal(size=(2, 2, 2)),
            rng.integers(0, 2, 7),
        )
        path_scores = labellings @ scores + transitions[
            edges[1:], labellings[:, :-1], labellings[:, 1:]
        ].sum(axis=1)
        crf = ChainModel(
            {str(i): score for i, score in enumerate(scores.tolist())},
            transitions.tolist(),
        )
        assert (
            crf.decode([[str(i)] for i in range(7)], edges)
            == labellings[path_scores.argmax()].tolist()
        )
        node_marginals, _ = compute_marginals(scores[None], transitions[edges][None])
        assert node_marginals[0] == pytest.approx(
            np.exp(path_scores) @ labellings / np.exp(path_scores).sum()
        )


def test_crf_learns_transitions():
    sequences = [
        [(["x" if i else f"start={first}"], False, first ^ i % 2) for i in range(6)]
        for first in (False, True)
    ]
    crf = ChainModel.fit(sequences * 10)
    assert crf.decode([["start=True"], *[["x"]] * 7], [False] * 8) == [True, False] * 4
