from __future__ import annotations

import re
from html import unescape

import numpy as np
import pytest

from quotelake.llm import inputs
from quotelake.llm.block_lstm import BlockLabeller, PageVectors
from quotelake.llm.html_blocks import leaves
from quotelake.llm.main_text import TrainingConfig, extract_text, fit_labeller
from quotelake.llm.page_examples import LayoutGenerator
from tests.llm.corpus import generate_text, add_conflicting_columns
from tests.tables import make_df, collect_rows

ARTICLE = [
    "A new bridge opens",
    *(f"{generate_text(n_words, n_words)}." for n_words in (60, 45, 8, 70)),
]
PARAGRAPHS = "".join(f"<p>{text}</p>" for text in ARTICLE[1:])
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ("Home", "News", "Sport", "Contact")
)
# Handwritten pages with layouts that do not appear in the sample data.
OTHER_LAYOUTS = [
    f"""<div id="cookieBanner">This site stores cookies. {generate_text(15, 1)}.</div><div class="site-header"><ul>{LINKS}</ul>
    </div><div class="wrap"><div class="entry-content"><h1>{ARTICLE[0]}</h1>{PARAGRAPHS}</div><div id="comments">
    <h3>2 comments</h3><div class="comment"><p>{generate_text(50, 2)}.</p></div></div><div class="sidebar"><p>{generate_text(40, 3)}.
    </p></div></div><div class="footer">Imprint of a made-up paper</div>""",
    f"""<header><h1><a href="/">The Paper</a></h1><nav><ul>{LINKS}</ul></nav></header><main><article><h1>{ARTICLE[0]}
    </h1><div class="ad-slot">{generate_text(20, 4)}.</div>{PARAGRAPHS}<section class="comments"><p>{generate_text(60, 5)}.</p>
    </section></article><aside><p>{generate_text(50, 6)}.</p></aside><form><label>Your address</label><button>Send</button>
    </form></main><footer><p>{generate_text(30, 7)}.</p></footer>""",
    f"""<table><tr><td><ul>{LINKS}</ul><td><h1>{ARTICLE[0]}</h1>{PARAGRAPHS}</table>
    <div><a href="/a">About</a> <a href="/b">Terms</a></div>""",
    f"""<form><div class="topnav"><ul>{LINKS}</ul></div><div class="layout with-sidebar"><div class="story no-ads">
    <div class="story-header"><h1>{ARTICLE[0]}</h1></div>{PARAGRAPHS}</div><div class="sidebar"><h3>More</h3>
    <p>{generate_text(30, 8)}.</p></div></div><p class="copyright">{generate_text(9, 9)}.</p></form>""",
]


@pytest.fixture(scope="module")
def labeller(spark, sample_root):
    return fit_labeller(inputs.pages(spark, str(sample_root / "sf0.001")))


def extract_texts(spark, labeller, pages):
    pages_df = add_conflicting_columns(
        make_df(spark, "html string", [(html,) for html in pages]), ["text", "labels"]
    )
    extracted_df = extract_text(pages_df, labeller)
    assert extracted_df.columns == pages_df.columns
    return [text for (text,) in collect_rows(extracted_df, "text")]


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<P>one<b>two</B> <i>three<br>four<p>five &amp;lt; &#233;&nbsp;\n x",
            ["onetwo three four", "five &lt; é x"],
        ),
        (
            '<title>t</title><script>a="</p>"</script ><style>p{}</style>a<!-- <p> -->b',
            ["ab"],
        ),
        ("""<div title="a > b" id=it's>x</div></div></p>1 < 2""", ["x", "1 < 2"]),
        ("<div>a<div>b</div>c</div><svg/>d<script>never closed", ["a", "b", "c", "d"]),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"]),
        ("<div>" * 50_000 + "deep<a href='", ["deep"]),
    ],
    ids=lambda value: str(value)[:12],
)
def test_extracts_leaves_from_malformed_html(html, texts):
    assert [leaf.text for leaf in leaves(html)] == texts


def test_leaf_includes_dom_path_and_link_stats():
    _, second_leaf = leaves(
        '<ul class="mainNav x1"><li>first<li>go <a href="/">there</a></ul>'
    )
    assert second_leaf == (
        "go there",
        "li",
        {"body", "ul", "li", ".main", ".nav", ".x"},
        5,
        1,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    generator = LayoutGenerator(generate_text(300, 1).split(), 1)
    pages, labels = zip(
        *[
            (PageVectors.of(page), np.array(page_labels))
            for page, page_labels in (generator.page(), generator.page())
        ]
    )
    weights = {
        name: rng.normal(0, 0.2, values.shape)
        for name, values in BlockLabeller.untrained().weights.items()
    }
    _, gradients = BlockLabeller(weights).loss_and_gradients(pages, labels)
    for name, values in weights.items():
        step = rng.normal(0, 1e-6, values.shape)
        model_plus, model_minus = (
            BlockLabeller(weights | {name: values + delta}) for delta in (step, -step)
        )
        loss_diff = (
            model_plus.loss_and_gradients(pages, labels)[0]
            - model_minus.loss_and_gradients(pages, labels)[0]
        )
        assert loss_diff == pytest.approx(2 * np.sum(gradients[name] * step), rel=1e-4)


def test_extracts_article_from_held_out_pages(spark, sample_dir, labeller):
    def get_expected_text(html):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        texts = [
            " ".join(unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        ]
        return "\n\n".join(filter(None, texts))

    rows = collect_rows(
        extract_text(inputs.pages(spark, sample_dir), labeller), "html", "text"
    )
    assert np.mean([text == get_expected_text(html) for html, text in rows]) >= 0.99


def test_extracts_article_from_unseen_layouts(spark, labeller):
    assert extract_texts(spark, labeller, OTHER_LAYOUTS) == [
        "\n\n".join(ARTICLE)
    ] * len(OTHER_LAYOUTS)


def test_batched_labels_match_single_page_labels(labeller):
    generator = LayoutGenerator(generate_text(300, 2).split(), 99)
    pages = [PageVectors.of(generator.page()[0]) for _ in range(20)]
    assert all(
        (page_labels == labeller.label([page])[0]).all()
        for page, page_labels in zip(pages, labeller.label(pages))
    )


def test_handles_null_empty_duplicate_and_very_long_pages(spark, labeller):
    menu = f"<nav><ul>{LINKS}</ul></nav>"
    long_article = f"<article>{PARAGRAPHS * 5000}</article>"
    expected = ["", "", "", "", "\n\n".join(ARTICLE[1:] * 5000)]
    assert (
        extract_texts(spark, labeller, [None, "", menu, menu, menu + long_article])
        == expected
    )


def test_training_and_extraction_handle_empty_input(spark):
    pages_df = make_df(spark, "html string", [])
    assert (
        extract_text(
            pages_df, fit_labeller(pages_df, TrainingConfig(layouts=5, steps=2))
        ).collect()
        == []
    )
