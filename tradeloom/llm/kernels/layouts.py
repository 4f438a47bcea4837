"""Synthetic training pages with known article text, built from crawl words in random layouts.

Crawled pages only provide labels when they have semantic markup, and those need a model least.
Generating the same components with full, partial or no semantic markup teaches the model to
recognize them by content and position.
"""

from collections.abc import Callable, Sequence
from html import escape
from random import Random
from string import ascii_lowercase

from tradeloom.llm.kernels.block_vectors import ROLE_WORDS
from tradeloom.llm.kernels.html_blocks import BLOCK_TAGS

# Prefixes each block of article text. This Unicode noncharacter is reserved for internal use.
ARTICLE_MARKER = chr(0xFDD0)


def _tag(name: str, content: str) -> str:
    return f"<{name}>{content}</{name}>"


class RandomLayout:
    """Generator for one random page. A fraction of its components get semantic tags or classes."""

    def __init__(self, words: Sequence[str], rng: Random):
        self.words, self.chance = words, rng
        self.named_share = rng.choice([0, 0, 0.6, 1, 1])
        self.prefers_tags = self._odds(0.5)
        self.box_tags = rng.choice([["div"]] * 4 + [["div", "section"]] * 2 + [["td"]])
        self.paragraph_tag = rng.choice(["p"] * 7 + ["div", "div", "br"])

    def _odds(self, probability: float) -> bool:
        return self.chance.random() < probability

    def _maybe(self, probability: float, builder: Callable[[], str]) -> str:
        return builder() if self._odds(probability) else ""

    def _several(
        self,
        min_count: int,
        max_count: int,
        builder: Callable[[], str],
        separator: str = "",
    ) -> str:
        return separator.join(
            builder() for _ in range(self.chance.randint(min_count, max_count))
        )

    def _one_of(self, tags: str, content: str) -> str:
        return _tag(self.chance.choice(tags.split()), content)

    def _say(self, min_words: int, max_words: int) -> str:
        n_words = round(min_words * (max_words / min_words) ** self.chance.random())
        text = escape(" ".join(self.chance.choices(self.words, k=n_words)))
        return text + "." * (max_words > 12 and self._odds(0.85))

    def _box(self, role: str | None, content: str, always_named: bool = False) -> str:
        tag = self.chance.choice(self.box_tags)
        class_name = "".join(
            self.chance.choices(ascii_lowercase, k=self.chance.choice([0, 6, 6]))
        )
        if role and (always_named or self._odds(self.named_share)):
            words = ROLE_WORDS[role].split()
            semantic_tags = [word for word in words if word in BLOCK_TAGS]
            if semantic_tags and self.prefers_tags:
                tag = self.chance.choice(semantic_tags)
            else:
                class_name += f" {self.chance.choice(words)}"
        container = f'<{tag} class="{class_name}">{content}</{tag}>'
        return _tag("table", _tag("tr", container)) if tag == "td" else container

    def _link(self, max_words: int = 3) -> str:
        return _tag("a", self._say(1, max_words))

    def _links(self, max_words: int = 3) -> str:
        if self._odds(0.3):
            return self._several(
                2, 7, lambda: self._link(max_words), self.chance.choice([" ", " | "])
            )
        list_tag, item_tag = self.chance.choice(
            [("ul", "li"), ("ul", "li"), ("div", "div"), ("div", "p")]
        )
        items = self._several(2, 6, lambda: _tag(item_tag, self._link(max_words)))
        return _tag(list_tag, items) if item_tag == "li" or self._odds(0.5) else items

    def _title(self) -> str:
        return self._one_of("h2 h3 h3 h4 div", self._say(1, 4))

    def _remark(self, max_words: int = 40) -> str:
        return self._one_of(
            "p p div span", self._say(5, max_words) + self._maybe(0.3, self._link)
        )

    def _menu(self) -> str:
        return self._box("menu", self._links())

    def _header(self) -> str:
        site_name = self._one_of(
            "h1 h2 div p", self._link() if self._odds(0.5) else self._say(1, 4)
        )
        tagline = self._maybe(0.4, lambda: self._remark(14))
        return self._box("header", site_name + tagline + self._maybe(0.5, self._menu))

    def _notice(self) -> str:
        button = self._maybe(0.6, lambda: self._one_of("button a", self._say(1, 2)))
        return self._box("notice", self._remark(50) + button)

    def _advert(self) -> str:
        content = _tag("a", self._say(3, 20)) if self._odds(0.5) else self._remark()
        return self._box("advert", content)

    def _form(self) -> str:
        fields = self._several(0, 2, lambda: _tag("label", self._say(1, 6)))
        intro = self._maybe(0.3, self._title) + self._maybe(0.5, self._remark)
        return _tag("form", intro + fields + _tag("button", self._say(1, 2)))

    def _related(self) -> str:
        role = self.chance.choice(["sidebar", "extras"])
        return self._box(role, self._maybe(0.6, self._title) + self._links(10))

    def _sidebar(self) -> str:
        def build_teaser() -> str:
            heading = self._one_of("h3 h4 div span", self._link(8))
            return self._one_of("div div li article", f"{heading} {self._remark(30)}")

        def build_widget() -> str:
            builders = [
                lambda: self._links(10),
                lambda: self._several(2, 3, build_teaser),
            ]
            builders += [lambda: self._remark(70), self._advert]
            return self._maybe(0.7, self._title) + self.chance.choice(builders)()

        return self._box("sidebar", self._several(1, 2, build_widget))

    def _comments(self) -> str:
        wrapper_tag = self.chance.choice(["div", "div", "li", "article", "span"])
        use_list = self._odds(0.25)
        author_tag = self.chance.choice(["b", "span", "div", "h4", "p", "a"])
        has_author = self._odds(0.55)
        has_reply_link = self._odds(0.3)

        def build_comment() -> str:
            body = self._several(
                1, 1 + self._odds(0.3), lambda: _tag("p", self._say(5, 110))
            )
            author = has_author * _tag(author_tag, self._say(1, 4))
            if use_list:
                return _tag("li", _tag("article", author + self._box("comment", body)))
            return _tag(wrapper_tag, author + body + has_reply_link * self._link(1))

        thread = self._several(1, 5, build_comment)
        thread = self._maybe(0.7, self._title) + (
            _tag("ol", thread) if use_list else thread
        )
        return self._box("comment", thread + self._maybe(0.3, self._form))

    def _footer(self) -> str:
        copyright_notice = self._one_of(
            "p div span", "© " * self._odds(0.6) + self._say(3, 40)
        )
        parts = [
            copyright_notice,
            self._maybe(0.5, self._links),
            self._maybe(0.2, self._remark),
        ]
        return self._box("footer", "".join(self.chance.sample(parts, len(parts))))

    def _own(self, min_words: int, max_words: int) -> str:
        return ARTICLE_MARKER + self._say(min_words, max_words)

    def _paragraph(self) -> str:
        text = self._own(15, 130) if self._odds(0.75) else self._own(1, 15)
        if self._odds(0.2):
            text += self._several(1, 3, lambda: f" {self._link(6)} {self._say(1, 15)}")
        return (
            f"{text}<br><br>"
            if self.paragraph_tag == "br"
            else _tag(self.paragraph_tag, text)
        )

    def _inset(self) -> str:
        def build_items(tags: str, max_words: int) -> str:
            return self._several(
                2, 4, lambda: self._one_of(tags, self._own(1, max_words))
            )

        builders = [
            lambda: self._one_of("h2 h2 h3 h4 h5 h6", self._own(1, 9)),
            lambda: self._one_of("h2 h3", self._own(1, 9)),
            lambda: self._one_of("p p h2", _tag("a", self._own(1, 12))),
            lambda: self._one_of("ul ol", build_items("li", 25)),
            lambda: self._one_of(
                "blockquote pre", self._one_of("p span", self._own(4, 60))
            ),
            lambda: _tag(
                "table",
                self._one_of("tbody span", 2 * _tag("tr", build_items("td th", 5))),
            ),
            lambda: _tag("figure", _tag("figcaption", self._own(2, 15))),
            lambda: _tag("dl", build_items("dt dd", 20)),
        ]
        return self.chance.choice(builders)()

    def _interruption(self) -> str:
        if self._odds(0.5):
            role = self.chance.choice(
                ["advert", "advert", "notice", "sidebar", "extras"]
            )
            return self._box(role, self._remark(), always_named=True)
        if self._odds(0.4):
            return self._box("advert", _tag("a", self._say(3, 20)))
        return self._related() if self._odds(0.7) else self._form()

    def _section(self) -> str:
        def build_passage() -> str:
            return self._maybe(0.22, self._inset) + self._paragraph()

        suffix = self._maybe(0.1, self._inset) + self._maybe(0.25, self._interruption)
        return self._several(1, 4, build_passage) + suffix

    def _article(self, trailing_html: str) -> str:
        wrap_sections = self._odds(0.25)
        is_named = self._odds(self.named_share)
        sections = [self._section() for _ in range(self.chance.randint(1, 3))]
        body = "".join(
            self._box(None, section) if wrap_sections else section
            for section in sections
        )
        if self._odds(0.25):
            body = self._several(1, 2, self._paragraph)
        if self._odds(0.3):
            body = self._box("article" if is_named else None, body)
        title = self._one_of("span span span span a", self._own(2, 12))
        headline = self._maybe(0.85, lambda: self._one_of("h1 h1 h1 h1 h2", title))
        if is_named and self._odds(0.25):
            headline = self._box("header", headline + self._maybe(0.4, self._related))
        if is_named and self._odds(0.15):
            body += self._box("footer", self._say(3, 40), always_named=True)
        if self._odds(0.1):
            return (
                headline
                + self._box("article" if is_named else None, body, is_named)
                + trailing_html
            )
        if self._odds(0.25):
            body, trailing_html = body + trailing_html, ""
        role = self.chance.choice(["article", "article", "main"]) if is_named else None
        return self._box(role, headline + body, is_named) + trailing_html

    def _old_page(self) -> str:
        """Generate a legacy page with no containers, using a flat or single-table layout."""
        text = _tag("h1", self._own(2, 12)) + self._several(1, 5, self._paragraph)
        copyright_notice = f"© {self._say(3, 40)}"
        if self._odds(0.5):
            return self._links() + text + _tag("p", copyright_notice)
        rows = [
            [self._say(1, 4)],
            [self._links(), text, self._say(5, 50)],
            [copyright_notice],
        ]
        rendered_rows = ("".join(_tag("td", cell) for cell in row) for row in rows)
        return _tag("table", "".join(_tag("tr", row) for row in rendered_rows))

    def page(self) -> str:
        """Generate the page HTML. Some pages have no article, and some have no boilerplate."""
        if self._odds(0.15):
            text = self._section() if self._odds(0.4) else self._paragraph()
            variants = [
                self._article(""),
                self._box("article", text),
                text,
                self._own(1, 130),
            ]
            return self.chance.choice(variants)
        if self._odds(0.1):
            return self._old_page()
        trailing_html = self._maybe(0.25, self._related) + self._maybe(
            0.6, self._comments
        )
        main_html = self._maybe(0.15, self._menu) + self._maybe(
            0.94, lambda: self._article(trailing_html)
        )
        columns = [self._box("main", main_html) if self._odds(0.5) else main_html]
        columns.insert(self._odds(0.6), self._maybe(0.6, self._sidebar))
        if self._odds(0.1):
            columns = [
                _tag(
                    "table",
                    _tag("tr", "".join(_tag("td", column) for column in columns)),
                )
            ]
        parts = [self._maybe(0.7, self._header), self._maybe(0.6, self._menu)]
        parts += [self._box(None, "".join(columns))] if self._odds(0.4) else columns
        parts.append(self._maybe(0.9, self._footer))
        for probability, builder in (
            (0.4, self._notice),
            (0.4, self._advert),
            (0.2, self._form),
        ):
            parts.insert(
                self.chance.randint(0, len(parts)), self._maybe(probability, builder)
            )
        return self._box(None, "".join(parts)) if self._odds(0.3) else "".join(parts)
