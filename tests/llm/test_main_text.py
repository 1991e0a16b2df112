"""Tests for main text extraction. The pages are synthetic, and some are deliberately malformed."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from funnelhouse.llm.main_text import (
    CONTENT,
    default_page_model,
    extract_main_text,
    train_page_model,
)
from funnelhouse.llm.page_features import extract_node_features
from funnelhouse.llm.page_layouts import CONTENT_LABEL, generate_labelled_pages
from funnelhouse.llm.page_tree import Forest
from funnelhouse.llm.tree_model import TreeModel, Trees, group_by_depth
from tests.llm.corpus import generate_text, collect_tuples

ONE, TWO, THREE, ASIDE = (
    " ".join(generate_text(seed, 60).split()) + "." for seed in range(4)
)
MENU = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About us")
)
PAGES = {
    None: "",
    "": "",
    f"<nav><ul>{MENU}</ul></nav><footer>&copy; Nobody</footer>": "",
    f"""<html><head><title>Site</title><style>p {{}}</style><script>x = "</p><p>no";</script></head>
    <body><header><h1><a href="/">Site</a></h1><nav><ul>{MENU}</ul></nav></header><!-- <p>no</p> -->
    <div id="cookieBanner">We use cookies. <button>OK</button></div>
    <main><article><h1>Fish &amp; chips</h1><p>{ONE}<div class="ad-slot">Buy now.</div>
    <p title="a > b">Un<b>bro</b>ken &lt;b&gt;\n\t caf&eacute;&#x21;<br>Next line</p><p>{TWO}</p>
    </article><section class="comments"><p>{ASIDE}</p><p>{ASIDE}</p><p>{ASIDE}</p></section></main>
    <aside><p>{ASIDE}</p></aside><form><label>Your mail</label><input><button>Go</button></form>
    <footer>All rights reserved.</footer>
    """: f"Fish & chips {ONE} Unbroken <b> café! Next line {TWO}",
    f"""<div class="x1"><ul>{MENU}</ul></div><div class="x2"><div class="x3"><h1>Plain boxes</h1>
    <p>{ONE}</p><h2>More</h2><p>{TWO}</p>
    <ul><li>First point.<li>Second point.</ul><p>{THREE}</p></div>
    <div class="x4"><h3>Elsewhere</h3><ul>{MENU}</ul></div></div><div class="x5">&copy; Nobody</div>
    """: f"Plain boxes {ONE} More {TWO} First point. Second point. {THREE}",
    f"""<header><h1>Site</h1></header><div><article><a href="/">Teaser</a><p>Read on.</p></article>
    <article><a href="/">Teaser</a><p>And on.</p></article></div><main><h2>Title</h2><p>{ONE}</p>
    <form><p>Leave us your address.</p><input></form><p>{TWO}</p></main>""": f"Title {ONE} {TWO}",
    f"Nothing but text: {ONE}": f"Nothing but text: {ONE}",
    "<article>" + f"<p>{ONE}" * 3000: " ".join([ONE] * 3000),
    "<div>" * 3000 + f"<article><p>{ONE}<p>1 < 2 {TWO}<a href='": f"{ONE} 1 < 2 {TWO}",
}


def test_message_passing_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 0, 2, 2, -1, 5])
    depths = np.array([0, 1, 1, 2, 2, 0, 1])
    trees = Trees(
        parents, group_by_depth(depths), rng.normal(size=(7, 4)), rng.integers(0, 2, 7)
    )
    model = TreeModel(rng.normal(size=(4, 3)), rng.normal(size=(2, 3, 3)))
    nodes = np.arange(7)
    unnormalized_marginals = np.zeros((7, 3))
    for states in map(np.array, product(range(3), repeat=7)):
        edge_scores = model.edge_weights[trees.edge_types, states[parents], states][
            parents >= 0
        ]
        node_scores = (trees.features @ model.node_weights)[nodes, states]
        unnormalized_marginals[nodes, states] += np.exp(
            node_scores.sum() + edge_scores.sum()
        )
    marginals, _, log_partition = model.infer(trees)
    assert marginals == pytest.approx(
        unnormalized_marginals / unnormalized_marginals[0].sum()
    )
    assert log_partition == pytest.approx(np.log(unnormalized_marginals[0].sum()))


def test_model_generalizes_to_unseen_layouts():
    forest = Forest(generate_labelled_pages(300, first_seed=100_000))
    labels = []
    for parent, label in zip(forest.parents, forest.labels):
        labels.append(label or parent >= 0 and labels[parent])
    is_content = np.array([label == CONTENT_LABEL for label in labels])
    is_predicted_content = (
        default_page_model().infer(extract_node_features(forest))[0][:, CONTENT] > 0.5
    )
    char_counts = np.array(list(map(len, forest.texts)))
    assert char_counts @ (is_content & is_predicted_content) > 0.97 * max(
        char_counts @ is_content, char_counts @ is_predicted_content
    )


def test_extracts_main_text_from_handwritten_pages(spark):
    rows = [(i, f"https://example.org/{i}", html) for i, html in enumerate(PAGES)]
    rows += [rows[3], (None, None, rows[4][2])]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    actual = collect_tuples(
        extract_main_text(pages_df.selectExpr("*", "1 AS text")),
        "page_id",
        "url",
        "text",
    )
    assert Counter(actual) == Counter(
        (page_id, url, PAGES[html]) for page_id, url, html in rows
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_training_on_custom_labels_changes_extracted_text(spark):
    def make_page(seed, label_attr=""):
        return f"<article><p>{generate_text(seed, 50)}</p></article><aside {label_attr}><p>Note {seed}.</aside>"

    train_rows = [[make_page(seed, 'data-label="content"')] for seed in range(40)]
    model = train_page_model(
        spark.createDataFrame(train_rows, "html string"), max_pages=30
    )
    pages_df = spark.createDataFrame(
        [(1, "", make_page(99))], "page_id long, url string, html string"
    )
    assert collect_tuples(extract_main_text(pages_df, model), "text") == [("Note 99.",)]


@pytest.mark.parametrize(
    "html, text",
    [
        ('<p>See (<a class="legal">the act</a>), too.</p>', "See (the act), too."),
        (
            '<p>up<span class="side">si<span>d</span></span>e</p><p>down</p>',
            "upside down",
        ),
        (
            '<p>a <b class="side">b</b> <b class="side">c</b><b class="side"> d</b></p>',
            "a b c d",
        ),
        ('a<b class="side"><div>b</div></b>c<b class="side"><br>d</b>', "a b c d"),
    ],
)
def test_inline_element_nodes_do_not_add_whitespace(html, text):
    forest = Forest([html, html])
    assert forest.text_of(range(len(forest.tags))) == f"{text} {text}"
