"""Extract markup, text and positional features for each DOM node of a page."""

import re

import numpy as np

from funnelhouse.llm.page_tree import HINT_BITS, HINTS, TEXT_TAG, Forest
from funnelhouse.llm.tree_model import Trees, group_by_depth

# Tags in the same group are treated as equivalent. Unlisted tags form one additional group.
_TAG_GROUPS = (
    TEXT_TAG,
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "#page",
    "article",
    "main",
    "header",
    "aside dialog footer menu nav",
    "fieldset form",
    "audio button canvas label object option select svg video",
    "dd dl dt li ol ul",
    "caption table tbody td tfoot th thead tr",
    "blockquote figcaption figure pre",
)
_GROUP_BY_TAG = {
    tag: group for group, tags in enumerate(_TAG_GROUPS) for tag in tags.split()
}
# Edges are typed by their child: a text node, a paragraph or heading, or anything else.
NUM_EDGE_TYPES = 3

_SHORT_TEXT_CHARS = 300
_SENTENCE_ENDS = tuple(".!?…。")
# Phrases typical of notices, footers and comment sections.
_BOILERPLATE_PHRASE = re.compile(
    "©|advertisement|all rights reserved|comment|cookie|newsletter|privacy|reply|sign in|sponsored"
    "|subscribe"
)


def _has_boilerplate_phrase(text: str) -> bool:
    return 0 < len(text) < _SHORT_TEXT_CHARS and bool(
        _BOILERPLATE_PHRASE.search(text.lower())
    )


class _ForestTopology:
    """Aggregates values and propagates boolean masks along the edges of a forest."""

    def __init__(self, parents: np.ndarray, levels: list[np.ndarray]):
        self.parents, self.levels = parents, levels
        self.pages = np.cumsum(parents < 0) - 1
        self.roots = levels[0][self.pages]
        self.parent_or_self = np.where(parents < 0, self.roots, parents)

    def in_subtree(self, values: np.ndarray) -> np.ndarray:
        sums = values.astype(float)
        for nodes in self.levels[:0:-1]:
            np.add.at(sums, self.parents[nodes], sums[nodes])
        return sums

    def holds(self, mask: np.ndarray) -> np.ndarray:
        return self.in_subtree(mask) > 0

    def lies_in(self, mask: np.ndarray) -> np.ndarray:
        """Return whether `mask` is set for each node or any of its ancestors."""
        is_within = mask.copy()
        for nodes in self.levels[1:]:
            is_within[nodes] |= is_within[self.parents[nodes]]
        return is_within

    def of_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.parents + 1, values, len(values) + 1)[1:]

    def best_in_page(self, scores: np.ndarray) -> np.ndarray:
        """Return a mask of the first top-scoring node in each page, if its score is positive."""
        is_best = (scores > 0) & (scores == self.page_maximum(scores))
        return is_best & (self.so_far(is_best) == 1)

    def so_far(self, values: np.ndarray) -> np.ndarray:
        """Return the inclusive cumulative sum within each page."""
        sums = np.cumsum(values)
        return sums - (sums - values)[self.roots]

    def page_maximum(self, values: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(values, self.levels[0])[self.pages]

    def relative_to(self, is_landmark: np.ndarray) -> list[np.ndarray]:
        """Return masks for the position of each node relative to its page's landmark.

        In order: self, ancestor, descendant, child, sibling, preceding and following.
        """
        has_landmark = self.holds(is_landmark)
        is_within = self.lies_in(is_landmark)
        is_disjoint = has_landmark[self.roots] & ~has_landmark & ~is_within
        is_at_or_after = self.so_far(is_landmark) > 0
        is_sibling = is_disjoint & (
            self.of_children(is_landmark)[self.parent_or_self] > 0
        )
        is_child = is_landmark[self.parent_or_self] & ~is_landmark
        relations = [
            has_landmark & ~is_landmark,
            is_within & ~is_landmark,
            is_child,
            is_sibling,
        ]
        return [
            is_landmark,
            *relations,
            is_disjoint & ~is_at_or_after,
            is_disjoint & is_at_or_after,
        ]


class _NodeFeatures(_ForestTopology):
    """Computes the markup, text and positional features of a forest's nodes."""

    def __init__(self, forest: Forest):
        super().__init__(
            np.array(forest.parents), group_by_depth(np.array(forest.depths))
        )
        self.groups = np.array(
            [_GROUP_BY_TAG.get(tag, len(_TAG_GROUPS)) for tag in forest.tags]
        )
        self._hints = np.array(forest.hints)
        self._texts = forest.texts
        self._runs = self.in_subtree(self._are(TEXT_TAG))
        self._chars = self.in_subtree(np.array(list(map(len, forest.texts))))
        self._prose = self._chars - self.in_subtree(np.array(forest.link_chars))
        self._is_marked, self._is_aside = self._asides()
        self._is_core = self._core()

    def _are(self, *tags: str) -> np.ndarray:
        return np.isin(self.groups, [_GROUP_BY_TAG[tag] for tag in tags])

    def _asides(self) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of elements with boilerplate markup and of nodes in boilerplate subtrees."""
        is_most_of_page = self._prose > 0.5 * self._prose[self.roots]
        is_boilerplate = (self._hints > HINT_BITS["content"]) | self._are(
            "nav", "button"
        )
        is_boilerplate |= self._are("header") & ~self.lies_in(
            self._are("main", "article")
        )
        # Some pages wrap all of their content in a single form.
        is_boilerplate |= self._are("form") & ~is_most_of_page
        # A layout wrapper may have a boilerplate-like class name, such as "sidebar-left".
        is_wrapper = is_most_of_page & self.holds(self._are("h1", "main"))
        return is_boilerplate, self.lies_in(is_boilerplate & ~is_wrapper)

    def _core(self) -> np.ndarray:
        """Select the element in each page whose child paragraphs have the most non-link text.

        Elements in boilerplate subtrees are heavily down-weighted.
        """
        is_paragraph = self._runs == 1
        is_container = ~(is_paragraph & self._are(TEXT_TAG, "p", "h1", "h2"))
        paragraph_chars = self.of_children(self._prose * is_paragraph) * is_container
        return self.best_in_page(paragraph_chars * np.where(self._is_aside, 0.05, 1))

    def by_markup(self) -> list[np.ndarray]:
        has_main_content = self.holds(self._are("h1") | self._is_core)
        return [
            *(self.groups == group for group in range(len(_TAG_GROUPS) + 1)),
            *(self._hints >> bit & 1 for bit in range(len(HINTS) + 1)),
            self._is_marked,
            self._is_aside,
            self.lies_in(self._is_marked & ~has_main_content),
            self.lies_in(self._are("form") & ~has_main_content),
            self.lies_in(
                (self._hints & HINT_BITS["comment"] > 0) & ~self.holds(self._are("h1"))
            ),
            self.holds(self._are("h1")),
        ]

    def by_text(self) -> list[np.ndarray]:
        def mean_per_text_node(values: list | np.ndarray) -> np.ndarray:
            return self.in_subtree(np.asarray(values)) / np.maximum(text_counts, 1)

        chars = self._chars
        non_link_chars = self._prose
        text_counts = self._runs
        # Comments and teasers appear as repeated sibling blocks with a few text nodes each.
        num_blocks = self.of_children((text_counts > 1) & (text_counts < 5))
        num_children = self.of_children(text_counts > 0)
        return [
            chars == 0,
            # Clip size features so that very large pages do not become outliers.
            np.log1p(chars.clip(max=2000)) / 4,
            np.log1p((non_link_chars / np.maximum(text_counts, 1)).clip(20, 400)) / 4,
            np.log1p(text_counts.clip(max=12)) / 2,
            (chars - non_link_chars) / np.maximum(chars, 1),
            non_link_chars < 0.3 * chars,
            non_link_chars / np.maximum(non_link_chars[self.roots], 1),
            non_link_chars / np.maximum(non_link_chars[self.parent_or_self], 1),
            mean_per_text_node([text.endswith(_SENTENCE_ENDS) for text in self._texts]),
            mean_per_text_node(list(map(_has_boilerplate_phrase, self._texts))),
            mean_per_text_node(self._are("button")) > 0.2,
            num_blocks / np.maximum(num_children, 1),
            self.lies_in(
                (num_blocks > 1)
                & (2 * num_blocks > num_children)
                & ~self.holds(self._is_core)
            ),
        ]

    def by_place(self) -> list[np.ndarray]:
        # The title container is the smallest element with the first top heading and further text.
        heading_scores = (2 * self._are("h1") + self._are("h2")) * (self._prose > 0)
        is_title = self.best_in_page(heading_scores * ~self._is_aside)
        has_h1 = self.page_maximum(is_title & self._are("h1"))
        is_longer_than_title = self._prose > self.page_maximum(self._chars * is_title)
        has_title_and_body = self.holds(is_title) & is_longer_than_title
        is_title_container = has_title_and_body & (
            self.of_children(has_title_and_body) == 0
        )
        # Teasers and comments can use <article> too, but repeat as siblings and lack the title.
        is_in_article_list = (
            self.of_children(self._are("article"))[self.parent_or_self] > 1
        )
        weights = np.where(
            self.holds(is_title) & has_h1, 100, np.where(is_in_article_list, 0.1, 1)
        )
        is_article = self._are("article") & ~self._is_aside
        landmarks = (
            self._is_core,
            is_title_container & has_h1,
            is_title_container & ~has_h1,
            self.best_in_page(is_article * self._prose * weights),
            self.best_in_page(self._are("main")),
        )
        text_nodes_before = self.so_far(self._are(TEXT_TAG)) - self._are(TEXT_TAG)
        is_section = (
            ~self._are(TEXT_TAG, "p")
            & (self._runs > 0)
            & (self._runs < self._runs[self.roots])
        )
        return [
            *(mask for landmark in landmarks for mask in self.relative_to(landmark)),
            is_section & (text_nodes_before == 0),
            is_section & (text_nodes_before + self._runs == self._runs[self.roots]),
        ]


def extract_node_features(forest: Forest) -> Trees:
    """Extract features for all nodes. Each page's features are independent of the other pages."""
    nodes = _NodeFeatures(forest)
    features = np.array(nodes.by_markup() + nodes.by_text() + nodes.by_place(), float).T
    edge_types = np.digitize(nodes.groups, [_GROUP_BY_TAG["p"], _GROUP_BY_TAG["#page"]])
    return Trees(nodes.parents, nodes.levels, features, edge_types)
