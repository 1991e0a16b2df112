"""Extract the main text of web pages with a graphical model over each page's DOM tree.

A node is *content*, *boilerplate*, or a *wrapper* around both. Parent-child potentials propagate
evidence through the tree: a paragraph is classified as boilerplate because it is in a comment
section, and an unnamed element as content because of the paragraphs it contains. A text run is
kept if its marginal probability of being content exceeds 0.5.
"""

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.llm.batches import rebatch_by_bytes
from funnelhouse.llm.page_features import NUM_EDGE_TYPES, extract_node_features
from funnelhouse.llm.page_layouts import CONTENT_LABEL, generate_labelled_pages
from funnelhouse.llm.page_tree import Forest
from funnelhouse.llm.runtime import Batches, map_batches
from funnelhouse.llm.tree_model import TreeModel, fit_tree_model

_STATES = BOILERPLATE, WRAPPER, CONTENT = range(3)
_BATCH_BYTES = 1 << 20
_DEFAULT_LAYOUTS = 1200


def _propagate_labels(forest: Forest) -> np.ndarray:
    """Derive node states from labels. Descendants inherit a label until another overrides it."""
    states = [BOILERPLATE] * len(forest.parents)
    for node, (parent, label) in enumerate(zip(forest.parents, forest.labels)):
        inherits_content = label is None and parent >= 0 and states[parent] == CONTENT
        if inherits_content or label == CONTENT_LABEL:
            states[node] = CONTENT
            while parent >= 0 and states[parent] == BOILERPLATE:
                states[parent], parent = WRAPPER, forest.parents[parent]
    return np.array(states)


def _fit(labelled_pages: list[str]) -> TreeModel:
    forest = Forest(labelled_pages)
    trees = extract_node_features(forest)
    states = _propagate_labels(forest)
    return fit_tree_model(
        trees, states, len(_STATES), NUM_EDGE_TYPES, ridge=1.0, steps=150
    )


def train_page_model(labelled_pages: DataFrame, max_pages: int = 2000) -> TreeModel:
    """Train on at most `max_pages` rows, sampled deterministically by a hash of `html`.

    Mark the article element with data-label="content", and any non-article elements inside it
    with data-label="boilerplate". Everything outside the article is also treated as boilerplate.
    """
    pages = labelled_pages.select("html").dropna()
    sample = [
        row["html"]
        for row in pages.orderBy(F.xxhash64("html")).limit(max_pages).collect()
    ]
    if not sample:
        raise ValueError("there are no labelled pages to learn from")
    return _fit(sample)


@cache
def default_page_model() -> TreeModel:
    """Return a model trained on the common layouts in `page_layouts`."""
    return _fit(generate_labelled_pages(_DEFAULT_LAYOUTS))


def _predict_main_texts(pages: list[str], model: TreeModel) -> list[str]:
    forest = Forest(pages)
    trees = extract_node_features(forest)
    marginals, _, _ = model.infer(trees)
    content_nodes = np.flatnonzero(marginals[:, CONTENT] > 0.5)
    page_starts = np.searchsorted(content_nodes, np.flatnonzero(trees.parents < 0))
    return [
        forest.text_of(nodes.tolist())
        for nodes in np.split(content_nodes, page_starts[1:])
    ]


def extract_main_text(pages: DataFrame, model: TreeModel | None = None) -> DataFrame:
    """Return `page_id`, `url` and the main `text` extracted from each row's full `html`.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single
    space in document order. The headline is included. A null page, or one without main text,
    yields an empty string; nodes with a marginal of exactly 0.5 are dropped. Null `page_id` and
    `url` values are passed through, and duplicate rows are preserved. Empty input returns no rows.
    """
    model = model or default_page_model()

    def extract_partition(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "html", _BATCH_BYTES):
            texts = pa.array(
                _predict_main_texts(batch["html"].to_pylist(), model), pa.string()
            )
            yield batch.drop_columns("html").append_column("text", texts)

    normalized_pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "make_valid_utf8(coalesce(html, '')) AS html",
    )
    return map_batches(
        normalized_pages, extract_partition, "page_id long, url string, text string"
    )
