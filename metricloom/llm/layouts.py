"""Generate synthetic training pages with ground-truth main text.

Words from real pages fill an article and its surrounding boilerplate, using a random layout for
each page. The markup that distinguishes the two may be informative, neutral or misleading.
"""

import random
from collections.abc import Sequence
from html import escape

# Maps each boilerplate type to its semantic tag and common class/id names.
_BOILERPLATE_SECTIONS = {
    "menu": (
        "nav",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination toolbar",
    ),
    "header": ("header", "header masthead banner topbar"),
    "footer": ("footer", "footer contentinfo copyright legal"),
    "sidebar": ("aside", "sidebar widget complementary aside"),
    "notice": ("dialog", "cookie cookies consent notice alert modal popup gdpr"),
    "advert": ("aside", "ad ads advert advertisement sponsor sponsored promo"),
    "form": ("form", "newsletter signup subscribe search login"),
    "share": ("nav", "share sharing social"),
    "related": ("aside", "related recommended trending popular"),
    "comments": ("aside", "comments comment replies reply discussion disqus respond"),
}
# Class/id names for articles, neutral names, and boilerplate names that are also ordinary topics.
_ARTICLE_NAMES = "article content entry main post story text body".split()
_NEUTRAL_NAMES = (
    """site page top bottom box list area wrap wrapper container inner section block
    slot bar links item row col posts form user reader""".split()
)
_TOPICS = "social share related header banner menu search popular legal cookies discussion".split()

# Appended to each main text block so that it never equals a boilerplate block.
_MAIN_TEXT_MARKER = "\N{INVISIBLE SEPARATOR}"
# Longer tokens are not real words and would bloat the pages that repeat them.
_MAX_WORD_LENGTH = 40


class SyntheticPageBuilder:
    """Builds one page from the given words and records its article text in ``main_blocks``."""

    def __init__(self, words: Sequence[str], seed: int):
        self._words = [word for word in words if len(word) <= _MAX_WORD_LENGTH] or [
            "word"
        ]
        self._draw = random.Random(seed)
        self.main_blocks: list[str] = []

    def page(self) -> str:
        """Generate the page HTML. A small fraction of pages contain only boilerplate."""
        if self._chance(0.03):
            return self._extras(4, marked=1)
        is_unwrapped = self._chance(0.08)
        (title_tag,) = self._draw.choices(["h1", "h2", ""], [16, 3, 1])
        marked = 1 if is_unwrapped or not title_tag else self._pick(1, 0.7, 0)
        html = self._article(title_tag)
        if not is_unwrapped:
            html = self._container(html, marked=self._chance(max(marked, 0.4) * 0.9))
        for level in range(self._pick(1, 1, 2, 2, 3, 5)):
            html = self._wrapper(html) if level else html
            html = self._extras(3, marked, before=True) + html + self._extras(4, marked)
        return html

    def _article(self, title_tag: str) -> str:
        parts = self._body(self._amount(1, self._pick(3, 8, 40)))
        if self._chance(0.25):
            intro = parts[: self._pick(0, 1, 3)]
            parts = intro + [self._section() for _ in range(self._amount(1, 5))]
        parts += self._body(1) if self._chance(0.2) else []
        for _ in range(self._pick(0, 0, 1, 2, 3)):
            kind = self._pick(
                *(kind for kind in _BOILERPLATE_SECTIONS if kind != "header")
            )
            position = self._pick(len(parts), self._draw.randint(0, len(parts)))
            parts.insert(position, self._extra(kind, marked=True))
        body = "".join(parts)
        for _ in range(self._pick(0, 0, 0, 1, 1, 2)):
            boilerplate = self._extras(2, marked=1) if self._chance(0.3) else ""
            body = self._container(body, marked=self._chance(0.7)) + boilerplate
        return self._title(title_tag) + body

    def _title(self, tag: str) -> str:
        if not tag:
            return ""
        attrs = self._pick("", "", self._name("title", "headline", "header"))
        html = _render_element(tag, self._main(1, 20, linked=0.05), attrs)
        if self._chance(0.2):
            attrs = self._name("byline", "author", "subtitle", "lead", "date")
            html += _render_element(
                self._pick("p", "div"), self._main(2, 25), self._pick("", attrs)
            )
        if self._chance(0.65):
            return html
        attrs = self._pick("", self._name("header", "title", "hero"))
        return _render_element(self._pick("header", "header", "div"), html, attrs)

    def _section(self) -> str:
        heading = self._heading()
        heading = _render_element("header", heading) if self._chance(0.3) else heading
        html = self._pick(heading, heading, "") + "".join(
            self._body(self._amount(1, 5))
        )
        return _render_element(
            self._pick("section", "section", "div"), html, self._topic(0.6)
        )

    def _body(self, n_blocks: int) -> list[str]:
        template = self._draw.choices(
            ["<p>{}</p>", "<div><p>{}</div>", "<div>{}</div>"], [8, 1, 1]
        )[0]
        other_block_prob = self._pick(0, 0.3, 0.6)
        return [
            (
                self._other_block()
                if self._chance(other_block_prob)
                else template.format(self._main(1, 300, 0.15))
            )
            for _ in range(n_blocks)
        ]

    def _other_block(self) -> str:
        def render_items(tag: str, linked: float = 0.15) -> str:
            items = range(self._amount(1, 6))
            return "".join(
                _render_element(tag, self._main(1, 25, linked)) for _ in items
            )

        match self._pick(
            "heading", "heading", "list", "table", "code", "quote", "loose", "named"
        ):
            case "heading":
                return self._heading()
            case "list":
                return self._pick(
                    _render_element("ul", render_items("li", 0.4)),
                    _render_element("dl", render_items("dd")),
                )
            case "table":
                header_row = _render_element(
                    "tr", render_items("th"), self._pick("", self._name("header"))
                )
                rows = [
                    _render_element("tr", render_items("td"))
                    for _ in range(self._amount(1, 4))
                ]
                return _render_element(
                    "table", header_row + "".join(rows), self._topic(0.2)
                )
            case "code":
                line = _render_element(
                    "span", self._main(1, 40), self._name("comment", "keyword")
                )
                return _render_element("pre", self._pick(line, self._main(1, 80)))
            case "quote":
                figure = _render_element(
                    "figure", _render_element("figcaption", self._main(2, 30))
                )
                return self._pick(
                    figure, _render_element("blockquote", render_items("p"))
                )
            case "loose":
                return f"<hr>{self._main(1, 200, 0.15)}<hr>"
        return _render_element(
            self._pick("p", "p", "div"), self._main(3, 200, 0.15), self._noise()
        )

    def _heading(self) -> str:
        return _render_element(
            self._pick("h2", "h3"), self._main(1, 10, 0.05), self._topic(0.5)
        )

    def _container(self, html: str, marked: bool) -> str:
        class_template = self._pick(
            "tag-{}", "category-{}", "has-{}", "with-{}", "no-{}", "{}-enabled"
        )
        misleading_class = class_template.format(
            self._pick(*self._pick(*_BOILERPLATE_SECTIONS.values())[1].split())
        )
        if not marked:
            attrs = self._pick("", "", self._noise(), f'class="{misleading_class}"')
            return _render_element(
                self._pick("div", "div", "section", "td"), html, attrs
            )
        mixed_attrs = f'class="{self._pick(*_ARTICLE_NAMES)} {misleading_class}"'
        attrs = self._pick(
            mixed_attrs, *(self._name(*_ARTICLE_NAMES) for _ in range(3))
        )
        if self._chance(0.6):
            return _render_element(
                self._pick("article", "article", "main"), html, self._pick("", attrs)
            )
        return _render_element(self._pick("div", "div", "section"), html, attrs)

    def _wrapper(self, html: str) -> str:
        if self._chance(0.4):
            return self._container(html, marked=self._chance(0.5))
        tag = self._pick("div", "div", "main", "form", "tr", "table")
        return _render_element(tag, html, self._pick("", self._name(*_NEUTRAL_NAMES)))

    def _extras(self, max_sections: int, marked: float, before: bool = False) -> str:
        kinds = [
            kind
            for kind in _BOILERPLATE_SECTIONS
            if kind != ("comments" if before else "header")
        ]
        sampled_kinds = self._draw.choices(kinds, k=self._draw.randint(0, max_sections))
        return "".join(
            self._extra(kind, self._chance(marked)) for kind in sampled_kinds
        )

    def _extra(self, kind: str, marked: bool) -> str:
        html, (semantic_tag, names) = self._filling(kind), _BOILERPLATE_SECTIONS[kind]
        semantic_attrs = self._name(*names.split())
        if not marked:
            tag = self._pick("div", "div", "div", "section", "td", "tr")
            html = _render_element("td", html) if tag == "tr" else html
            return _render_element(tag, html, self._pick("", "", self._noise()))
        if self._chance(
            0.5 if kind in ("menu", "header", "footer", "sidebar", "form") else 0.1
        ):
            return _render_element(
                semantic_tag, html, self._pick("", "", self._noise(), semantic_attrs)
            )
        extra_tags = (
            ["p", "p", "span"]
            if "<" not in html
            else ["ol"] if html[:3] == "<li" else []
        )
        return _render_element(
            self._pick("div", "div", "section", *extra_tags), html, semantic_attrs
        )

    def _filling(self, kind: str) -> str:
        def repeat_template(
            template: str, max_items: int, *length_ranges: tuple[int, int]
        ) -> str:
            items = range(self._amount(1, max_items))
            return "".join(
                template.format(*(self._text(*bounds) for bounds in length_ranges))
                for _ in items
            )

        links = repeat_template(
            self._pick("<li><a href=/>{}</a></li>", "<a href=/>{}</a> | "), 12, (1, 4)
        )
        menu = (
            _render_element("ul", links)
            if links.startswith("<li") and self._chance(0.8)
            else links
        )
        heading = self._pick(
            "", _render_element(self._pick("h2", "h3"), self._text(1, 4))
        )
        body = self._pick(self._text(1, 80), repeat_template("<p>{}</p>", 3, (2, 60)))
        match kind:
            case "menu":
                return menu
            case "advert" | "notice" if self._chance(0.5):
                return self._text(1, 60)
            case "share":
                return self._pick(
                    menu, heading + menu, self._text(1, 6), self._text(5, 20)
                )
            case "header":
                title_template = self._pick(
                    "<h1><a href=/>{}</a></h1>", "<h1>{}</h1>", "<div>{}</div>", "{}"
                )
                return title_template.format(self._text(1, 10)) + self._pick(
                    menu, f"<nav>{menu}</nav>", ""
                )
            case "related":
                tag = self._pick("article", "div", "li")
                teaser = _render_element(tag, "<h2><a href=/>{}</a></h2><p>{}</p>")
                return heading + self._pick(
                    menu, repeat_template(teaser, 5, (2, 12), (3, 30))
                )
            case "comments":
                comment = self._pick(
                    "<p>{0}</p>", "<p>{0}<p>{0}</p>", "<b>{1}</b><p>{0}</p>", "{0}"
                )
                tag = self._pick("div", "article", "li")
                attrs = self._pick("", 'class="comment"')
                item = self._pick(
                    _render_element(tag, comment, attrs),
                    _render_element(tag, comment),
                    "<p>{0}</p>",
                )
                return heading + repeat_template(item, 15, (3, 150), (1, 2))
        return self._pick(
            body, body, heading + body, body + menu, menu + body, heading + menu
        )

    def _name(self, *words: str) -> str:
        """Return a class or id attribute containing one of ``words``, alone or in a compound."""
        word = self._pick(*words)
        affix = self._pick(*_NEUTRAL_NAMES, *_ARTICLE_NAMES)
        affix = self._pick(affix, affix, self._made_up())
        compounds = (
            f"{word}-{affix}",
            f"{affix}-{word}",
            f"{affix} {word}",
            word + affix,
        )
        return f'{self._pick("class", "class", "id")}="{self._pick(word, word, word, *compounds)}"'

    def _topic(self, probability: float) -> str:
        """Return a topic-like id attribute with the given probability, or else an empty string."""
        words = [self._pick(self._pick(*_TOPICS), self._made_up()), self._made_up()]
        return (
            f'id="{"-".join(self._draw.sample(words, 2))}"'
            if self._chance(probability)
            else ""
        )

    def _noise(self) -> str:
        return self._name(self._made_up(), self._pick(*_NEUTRAL_NAMES))

    def _made_up(self) -> str:
        return "".join(
            self._draw.choices("bdgklmnprstaeiou", k=self._draw.randint(4, 9))
        )

    def _main(self, min_words: int, max_words: int, linked: float = 0) -> str:
        words = self._some_words(min_words, max_words)
        self.main_blocks.append(" ".join(words) + _MAIN_TEXT_MARKER)
        n_linked = self._amount(1, min(len(words), 10)) if self._chance(linked) else 0
        link, rest = (
            escape(" ".join(part)) for part in (words[:n_linked], words[n_linked:])
        )
        return (
            f"<a href=/>{link}</a> {rest}".rstrip() if link else rest
        ) + _MAIN_TEXT_MARKER

    def _text(self, min_words: int, max_words: int) -> str:
        return escape(" ".join(self._some_words(min_words, max_words)))

    def _some_words(self, min_words: int, max_words: int) -> list[str]:
        return self._draw.choices(self._words, k=self._amount(min_words, max_words))

    def _amount(self, low: int, high: int) -> int:
        """Sample an integer log-uniformly between ``low`` and ``high``."""
        return round(low * (high / low) ** self._draw.random())

    def _chance(self, probability: float) -> bool:
        return self._draw.random() < probability

    def _pick(self, *options):
        return self._draw.choice(options)


def _render_element(tag: str, html: str, attributes: str = "") -> str:
    return f"<{tag} {attributes}>{html}</{tag}>"
