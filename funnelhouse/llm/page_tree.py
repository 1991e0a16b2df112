"""Parse possibly malformed HTML into a tree of block elements with text runs as leaves."""

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape
from itertools import groupby

TEXT_TAG = "#text"
LABEL_ATTRIBUTE = "data-label"

# Tag names, grouped by HTML parsing behavior.
_RAW_TEXT_TAGS = (
    "iframe noembed noframes noscript script style template textarea title".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby
    s samp small span strike strong sub sup time tt u var""".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
_PHRASING_TAGS = _INLINE_TAGS | {"button", "label", "select", "svg"}
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "option": ("option",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in an element's class, id or role, grouped by hint category.
HINTS = {
    "content": "article body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination toolbar",
    "frame": "banner colophon contentinfo copyright foot footer header legal masthead topbar",
    "side": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": "alert consent cookie cookies dialog gdpr modal notice overlay popup",
    "advert": "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored",
    "action": "login newsletter search share sharing signup social subscribe tags",
    "comment": "comment comments discussion disqus replies reply respond responses",
}
HIDDEN_BIT = 1 << len(HINTS)
HINT_BITS = {
    word: 1 << bit for bit, words in enumerate(HINTS.values()) for word in words.split()
}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}\b[^>]*+>?|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HINT_ATTRIBUTE = re.compile(
    rf"(?:class|id|role|hidden|style|{LABEL_ATTRIBUTE})\b", re.IGNORECASE
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier and taxonomy classes (e.g. has-sidebar, tag-social) do not describe the element's role.
_MODIFIER = re.compile(r"(?<![^\s_-])(?:category|has|no|tag|with)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Numeric character references far outside the Unicode range and too long to convert to an int.
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{1000,}+;?")


def _parse_attributes(attributes: str) -> tuple[int, str | None]:
    """Return an element's hint bitmask and its label, or None for the label if it has none."""
    hints, label = 0, None
    for name, *value_groups in (
        _ATTRIBUTE.findall(attributes) if _HINT_ATTRIBUTE.search(attributes) else ()
    ):
        name, value = name.lower(), "".join(value_groups)
        if name in ("class", "id", "role"):
            for word in _NAME_WORD.findall(_MODIFIER.sub("", value)):
                hints |= HINT_BITS.get(word.lower(), 0)
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value):
            hints |= HIDDEN_BIT
        elif name == LABEL_ATTRIBUTE:
            label = value
    return hints, label


class Forest:
    """Parse trees of multiple pages, stored as parallel lists in document order (parents first).

    Scripts, styles, comments and the title are skipped because they contain no visible text.
    """

    def __init__(self, pages: list[str]):
        self.parents: list[int] = []  # -1 for the root of a page
        self.depths: list[int] = []
        self.tags: list[str] = []
        self.hints: list[int] = []
        self.labels: list[str | None] = []
        self.texts: list[str] = []
        self.link_chars: list[int] = []
        # Text runs separated only by inline tags, with no whitespace, share a phrase ID.
        self._phrases: list[int] = []
        self._phrase, self._is_in_word = 0, False
        for page in pages:
            self._read(page)

    def text_of(self, nodes: Iterable[int]) -> str:
        """Join the text of `nodes` with spaces between phrases. Node indices must be ascending."""
        phrases = groupby(
            filter(self.texts.__getitem__, nodes), self._phrases.__getitem__
        )
        return " ".join("".join(self.texts[run] for run in runs) for _, runs in phrases)

    def _add(
        self, tag: str, hints: int = 0, label: str | None = None, text: str = ""
    ) -> None:
        self.parents.append(self._open[-1] if self._open else -1)
        self.depths.append(len(self._open))
        self.tags.append(tag)
        self.hints.append(hints)
        self.labels.append(label)
        self.texts.append(text)
        self.link_chars.append(min(self._run_link_chars, len(text)))
        self._phrases.append(self._phrase)

    def _end_run(self) -> None:
        if raw_text := "".join(self._run):
            if text := " ".join(raw_text.split()):
                self._phrase += raw_text[0].isspace() or not self._is_in_word
                self._add(TEXT_TAG, text=text)
            self._is_in_word = not raw_text[-1].isspace()
            self._run, self._run_link_chars = [], 0

    def _enter(self, tag: str, hints: int = 0, label: str | None = None) -> None:
        self._end_run()
        self._is_in_word &= tag in _INLINE_TAGS
        self._add(tag, hints, label)
        self._open.append(len(self.tags) - 1)
        self._open_tags[tag] += 1

    def _leave(self) -> str:
        self._end_run()
        tag = self.tags[self._open.pop()]
        self._open_tags[tag] -= 1
        self._is_in_word &= tag in _INLINE_TAGS
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag

    def _text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_CHAR_REFERENCE.sub("�", text))
        self._run.append(text)
        if self._link_depth:
            self._run_link_chars += len(text)

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._run.append(" ")
            return
        hints, label = _parse_attributes(attributes) if attributes else (0, None)
        if tag in _DOCUMENT_TAGS:
            self.labels[self._open[0]] = label
            return
        if tag == "a":
            self._link_depth = len(self._open)
        # Only create a node for an inline element if it has a non-content hint.
        if (
            tag in _INLINE_TAGS
            and hints <= HINT_BITS["content"]
            and not self._open_tags[tag]
        ):
            return
        if tag not in _PHRASING_TAGS:
            self._end_tag("p", breaks_run=False)
        while self.tags[self._open[-1]] in _IMPLIED_END_TAGS.get(tag, ()):
            self._leave()
        self._enter(tag, hints, label)
        if attributes.endswith("/") and self._open_tags["svg"]:
            self._leave()

    def _end_tag(self, tag: str, breaks_run: bool = True) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._open_tags[tag]:
            while self._leave() != tag:
                pass
        elif breaks_run and tag not in _INLINE_TAGS:
            self._run.append(" ")

    def _read(self, page: str) -> None:
        self._open, self._open_tags = [], Counter()
        self._run, self._run_link_chars, self._link_depth = [], 0, 0
        self._enter("#page")
        offset = 0
        while markup := _MARKUP.search(page, offset):
            if markup.start() > offset:
                self._text(page[offset : markup.start()])
            offset = markup.end()
            is_end_tag, tag, attributes = markup.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if is_end_tag:
                self._end_tag(tag)
            elif tag in _RAW_TEXT_END:
                if not attributes.endswith("/"):
                    offset = _RAW_TEXT_END[tag].search(page, offset).end()
            else:
                self._start_tag(tag, attributes)
        self._text(page[offset:])
        self._end_run()
