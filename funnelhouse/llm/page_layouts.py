"""Generate synthetic labelled pages in common layouts to train the default main-text model.

Layouts are sampled at random and use placeholder text, since the model relies on lengths, links
and markup and barely on the words. Sections are identified by semantic elements, by descriptive
class names, or not at all, so that the model learns to use each signal independently.
"""

from random import Random

from funnelhouse.llm.page_tree import HINTS, LABEL_ATTRIBUTE

CONTENT_LABEL = "content"
BOILERPLATE_LABEL = "boilerplate"
_FILLER = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor ut".split()
_STYLES = ("semantic", "classes", "plain")


class _LayoutGenerator:
    def __init__(self, seed: int):
        self._random = Random(seed)
        self._styles = self._random.sample(_STYLES, self._random.choice((1, 1, 2)))
        self._paragraph_tag = "div" if self._chance(0.15) else "p"

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _maybe(self, probability: float, render) -> str:
        return render() if self._chance(probability) else ""

    def _several(self, min_count: int, max_count: int, render) -> str:
        return "".join(
            render() for _ in range(self._random.randint(min_count, max_count))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(_FILLER, k=self._random.randint(min_words, max_words))
        )

    def _prose(self, max_words: int = 150) -> str:
        words = self._words(1, self._random.choice((8, max_words // 3, max_words)))
        link = self._maybe(0.15, lambda: f" {self._link(3)} {self._words(3, 20)}")
        return words + link + "." * self._chance(0.9)

    def _link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _links(self, max_words: int = 2) -> str:
        if self._chance(0.4):
            return self._several(2, 7, lambda: self._link(max_words) + " | ")
        return f"<ul>{self._several(2, 7, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"

    def _part(
        self, tag: str, hint: str, inner_html: str, label: str = "", style: str = ""
    ) -> str:
        style = style or self._random.choice(self._styles)
        has_class = (
            style == "classes"
            or style == "semantic"
            and tag in ("div", "section", "span")
        )
        class_attr = (
            f' class="{self._random.choice(HINTS[hint].split())}"' if has_class else ""
        )
        tag = tag if style == "semantic" or tag in ("form", "span") else "div"
        label = f' {LABEL_ATTRIBUTE}="{label}"' if label else ""
        return f"<{tag}{class_attr}{label}>{inner_html}</{tag}>"

    def _aside(self, tag: str, hint: str, inner_html: str, style: str = "") -> str:
        return self._part(tag, hint, inner_html, BOILERPLATE_LABEL, style)

    def _blurb(self, prefix: str = "") -> str:
        text = self._maybe(0.5, lambda: prefix) + self._prose(40)
        return f"<p>{text}</p>" if self._chance(0.5) else text

    def _menu(self, style: str = "") -> str:
        return self._aside("nav", "menu", self._links(), style)

    def _header(self) -> str:
        tag = self._random.choice(("div", "div", "h1", "h2", "p"))
        site_name = self._link(3) if self._chance(0.6) else self._words(1, 3)
        extra_html = self._maybe(0.3, self._blurb) + self._maybe(0.7, self._menu)
        return self._aside("header", "frame", f"<{tag}>{site_name}</{tag}>{extra_html}")

    def _footer(self, style: str = "") -> str:
        inner_html = self._blurb("© ") + self._maybe(0.3, self._links)
        return self._aside("footer", "frame", inner_html, style)

    def _notice(self, style: str = "") -> str:
        button = self._maybe(0.5, lambda: f"<button>{self._words(1, 2)}</button>")
        return self._aside(
            "div", "notice", self._blurb("We use cookies. ") + button, style
        )

    def _advert(self, style: str = "") -> str:
        inner_html = self._blurb("Sponsored: ") + self._maybe(0.4, self._link)
        return self._aside("div", "advert", inner_html, style)

    def _form(self, style: str = "") -> str:
        fields = self._several(
            0, 3, lambda: f"<label>{self._words(1, 4)}</label><input>"
        )
        button = self._maybe(0.7, lambda: f"<button>{self._words(1, 2)}</button>")
        inner_html = (
            self._maybe(0.6, lambda: self._blurb("Subscribe: ")) + fields + button
        )
        return self._aside("form", "action", inner_html, style)

    def _sharing(self, style: str = "") -> str:
        return self._aside("div", "action", self._words(0, 2) + self._links(), style)

    def _hidden(self, style: str = "") -> str:
        return (
            f'<div hidden {LABEL_ATTRIBUTE}="{BOILERPLATE_LABEL}">{self._blurb()}</div>'
        )

    def _sidebar(self, style: str = "") -> str:
        def render_widget() -> str:
            body = (
                self._links(8)
                if self._chance(0.6)
                else self._several(1, 2, self._blurb)
            )
            inner_html = (
                self._maybe(0.7, lambda: f"<h3>{self._words(1, 3)}</h3>") + body
            )
            return f"<div>{inner_html}</div>" if self._chance(0.5) else inner_html

        return self._aside("aside", "side", self._several(1, 3, render_widget), style)

    def _comments(self, style: str = "") -> str:
        tag = self._random.choice(("div", "div", "li", "article", "p"))
        author_template = self._random.choice(
            ("<b>{}</b> ", '<a href="/">{}</a> ', "<div>{}</div>", "")
        )

        def render_comment() -> str:
            if tag == "p":
                return f"<p>{self._prose(90)}</p>"
            text = self._several(1, 2, lambda: f"<p>{self._prose(90)}</p>")
            return f"<{tag}>{author_template.format(self._words(1, 3))}{text}</{tag}>"

        title = self._random.choice(
            ("<h2>Comments</h2>", f"<h3>{self._words(1, 3)}</h3>", "")
        )
        inner_html = (
            title + self._several(1, 6, render_comment) + self._maybe(0.3, self._form)
        )
        return self._aside("section", "comment", inner_html, style)

    def _teasers(self) -> str:
        tag = self._random.choice(("article", "div"))
        teasers = self._several(
            1, 5, lambda: f"<{tag}><h3>{self._link(8)}</h3>{self._blurb()}</{tag}>"
        )
        return self._aside("section", "side", teasers, self._random.choice(_STYLES))

    def _paragraph(self) -> str:
        return f"<{self._paragraph_tag}>{self._prose()}</{self._paragraph_tag}>"

    def _block(self) -> str:
        """Generate one block of an article body: either content or inline boilerplate."""
        if self._chance(0.68):
            return self._paragraph()
        if self._chance(0.4):
            boilerplate_renderers = (
                self._advert,
                self._notice,
                self._sidebar,
                self._hidden,
                self._menu,
            )
            style = self._random.choice(_STYLES[:2])
            return self._random.choice(
                (*boilerplate_renderers, self._form, self._sharing)
            )(style)
        row = f"<tr>{self._several(2, 3, lambda: f'<td>{self._words(1, 4)}</td>')}</tr>"
        heading = f"<h2>{self._words(1, 9)}</h2>"
        blocks = (
            heading,
            f"<ul>{self._several(2, 4, lambda: f'<li>{self._prose(30)}</li>')}</ul>",
            f"<blockquote>{self._blurb()}</blockquote>",
            f"<pre>{self._words(3, 40)}</pre>",
            f"<figure><img><figcaption>{self._prose(20)}</figcaption></figure>",
            f"<table>{row * 2}</table>",
            f"<section>{heading}{self._several(1, 4, self._paragraph)}</section>",
            f"<div>{self._several(1, 3, self._paragraph)}</div>",
            self._prose(),
            self._sharing("plain"),
        )
        return self._random.choice(blocks)

    def _article(self) -> str:
        tag = "h1" if self._chance(0.8) else self._random.choice(("h2", "h2", "div"))
        label = f'{LABEL_ATTRIBUTE}="{CONTENT_LABEL}"'
        title = self._maybe(0.9, lambda: f"<{tag} {label}>{self._words(1, 14)}</{tag}>")
        if title and self._chance(0.15):
            title = self._part("header", "frame", title, CONTENT_LABEL)
        body = self._paragraph() + self._several(
            0, self._random.choice((1, 5, 12)), self._block
        )
        if self._chance(0.05):
            body = f"<p>{self._prose(6)}</p>" * 20
        elif self._chance(0.08):
            body = self._several(1, 8, lambda: self._prose() + "<br>")
        if self._chance(0.3):
            body = self._part("div", "content", body)
        for render_section in (self._footer, self._comments):
            if self._chance(0.12):
                body += render_section(self._random.choice(_STYLES[:2]))
        if self._chance(0.1):
            return title + self._part("article", "content", body, CONTENT_LABEL)
        if self._chance(0.08):
            return title + self._several(
                1, 8, lambda: f"<p {label}>{self._prose()}</p>"
            )
        tag = self._random.choices(("article", "main", "div"), (75, 15, 10))[0]
        article = self._part(tag, "content", title + body, CONTENT_LABEL)
        if self._chance(0.15) and article.startswith("<div class"):
            continuation = self._several(1, 6, self._paragraph)
            article += self._advert("classes")
            article += self._part(
                "div", "content", continuation, CONTENT_LABEL, "classes"
            )
        return article

    def page(self) -> str:
        main_html = self._maybe(0.2, self._menu) + self._maybe(0.3, self._advert)
        main_html += self._maybe(0.1, self._teasers) + self._maybe(0.96, self._article)
        for render_section in (self._sharing, self._advert, self._teasers):
            main_html += self._maybe(0.2, render_section)
        main_html += self._maybe(0.4, self._comments)
        if self._chance(0.5) and "<main" not in main_html:
            main_html = self._part("main", "content", main_html)
        columns = [
            self._maybe(0.2, self._sidebar),
            main_html,
            self._maybe(0.45, self._sidebar),
        ]
        if self._chance(0.1):
            cells = "".join(f"<td>{column or self._blurb()}</td>" for column in columns)
            main_html = f"<table><tr><td>{self._links()}<tr>{cells}<tr><td>{self._blurb('© ')}</table>"
        else:
            # A layout wrapper may have a boilerplate-like class name.
            class_attr = ' class="sidebar-left"' * self._chance(0.1)
            main_html = "".join(columns)
            main_html = (
                f"<div{class_attr}>{main_html}</div>"
                if self._chance(0.5)
                else main_html
            )
        top = self._maybe(0.25, self._notice) + self._maybe(0.7, self._header)
        bottom = self._maybe(0.2, self._form) + self._maybe(0.85, self._footer)
        body = (
            top
            + self._maybe(0.4, self._menu)
            + main_html
            + bottom
            + self._maybe(0.1, self._notice)
        )
        if self._chance(0.04):
            content = self._several(
                1, 4, self._random.choice((self._prose, self._paragraph))
            )
            return f'<body {LABEL_ATTRIBUTE}="{CONTENT_LABEL}">{content}'
        wrapper = self._random.choices(("body", "div", "form"), (70, 26, 4))[0]
        return f"<{wrapper}>{body}</{wrapper}>"


def generate_labelled_pages(count: int, first_seed: int = 0) -> list[str]:
    """Generate `count` labelled pages. The output is deterministic for the given seeds."""
    return [
        _LayoutGenerator(seed).page() for seed in range(first_seed, first_seed + count)
    ]
