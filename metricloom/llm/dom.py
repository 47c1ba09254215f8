"""Parse HTML, including malformed HTML, into a flattened tree of elements and text blocks."""

import re
from collections.abc import Iterable, Mapping
from functools import cache, cached_property, lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

from metricloom.llm.arrays import expand_runs, lengths_to_offsets, find_runs


def _tag_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML elements grouped by parsing and rendering behaviour.
_VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_TEXT_TAGS = _tag_set(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg"
    " template textarea title video"
)
_INLINE_TAGS = _tag_set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt"
    " ruby s samp small span strike strong sub sup time tt u var"
)
_IMPLIED_TAGS = _tag_set("html head body")
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLICIT_CLOSE_RULES = {
    "li": (_tag_set("li"), _tag_set("menu ol ul")),
    "dd": (_tag_set("dd dt"), _tag_set("dl")),
    "dt": (_tag_set("dd dt"), _tag_set("dl")),
    "td": (_tag_set("td th"), _tag_set("table")),
    "th": (_tag_set("td th"), _tag_set("table")),
    "tr": (_tag_set("tr"), _tag_set("table")),
}

_ATTRIBUTE_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_UNTERMINATED_MARKUP_PATTERN = re.compile(r"<!--|<[A-Za-z/!?][^>]*\Z")
# Truncate to eight digits: no valid code point is that long, and int() rejects very long inputs.
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

TEXT_TAG = "#text"
# Attribute words are often concatenated, e.g. 'commentlist', so prefixes are also used as tokens.
_STEM_LENGTHS = (3, 6)


class Markup(NamedTuple):
    """An element's tag and the words in its class, id and role attributes.

    A text block inherits the words of an inline element that fully encloses it.
    """

    tag: str
    words: tuple[str, ...] = ()
    has_class: bool = False

    def tokens(self, shape: int) -> tuple[list[str], ...]:
        """Return the tag, word, stem and shape-qualified word tokens as separate lists."""
        stems = [f"{word[:size]}*" for word in self.words for size in _STEM_LENGTHS]
        return (
            [f"<{self.tag}>"],
            list(self.words),
            stems,
            [f"{w}/{shape}" for w in self.words],
        )


class Node(NamedTuple):
    """An element or text block. Nodes are stored in document order; the root's parent is -1."""

    parent: int
    depth: int
    markup: Markup
    text: str = ""
    link_chars: int = 0


def parse_html(html: str) -> list[Node]:
    """Parse a page into nodes, dropping scripts, styles, controls, comments and hidden elements.

    Character references are decoded. Within a block, inline tags are stripped and consecutive
    whitespace or line breaks are collapsed to a single space.
    """
    builder = _TreeBuilder()
    builder.feed(
        _NUMERIC_CHARREF_PATTERN.sub(r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}"))
    )
    # Any buffered input is either text or, on a truncated page, an unterminated tag or comment.
    if not _UNTERMINATED_MARKUP_PATTERN.match(builder.rawdata):
        builder.close()
    builder.end_block()
    return builder.nodes


@lru_cache(maxsize=2**12)
def _build_markup(tag: str, description: str, has_class: bool) -> Markup:
    return Markup(
        tag,
        tuple(map(str.lower, _ATTRIBUTE_WORD_PATTERN.findall(description))),
        has_class,
    )


class _OpenElement(NamedTuple):
    tag: str
    node: int
    is_hidden: bool
    inline_names: str = ""


class _TreeBuilder(HTMLParser):
    """Builds the node list, indexing open elements by tag to avoid a stack scan on each event."""

    def __init__(self):
        super().__init__()
        self.nodes = [Node(-1, 0, Markup("html"))]
        self._stack = [_OpenElement("html", 0, False)]
        self._places: dict[str, list[int]] = {}
        self._parts: list[str] = []
        self._inline_names: set[str] = set()
        self._in_link, self._link_chars = False, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in _IMPLIED_TAGS:
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self.end_block()
            return
        values = {name: value or "" for name, value in attrs}
        description = " ".join(
            values[key] for key in ("class", "id", "role") if key in values
        )
        hidden_by_attr = (
            "hidden" in values
            or "style" in values
            and _HIDDEN_STYLE_PATTERN.search(values["style"])
        )
        self._in_link |= tag == "a" and "href" in values
        if tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS:
            self._end_implied(tag)
        _, node, is_hidden, inline_names = self._stack[-1]
        is_hidden = bool(is_hidden or hidden_by_attr or tag in _NON_TEXT_TAGS)
        inline_names = (description or inline_names) if tag in _INLINE_TAGS else ""
        if not is_hidden and tag not in _INLINE_TAGS:
            self.end_block()
            markup = _build_markup(tag, description, "class" in values)
            self.nodes.append(Node(node, self.nodes[node].depth + 1, markup))
            node = len(self.nodes) - 1
        self._places.setdefault(tag, []).append(len(self._stack))
        self._stack.append(_OpenElement(tag, node, is_hidden, inline_names))

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        index = self._place_of(tag)
        # An inline end tag never closes a block opened inside the inline element.
        if index and (
            tag not in _INLINE_TAGS or self._stack[index].node == self._stack[-1].node
        ):
            self._close_from(index)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_hidden:
            self._parts.append(data)
            self._link_chars += len(data) * self._in_link
            if not data.isspace():
                self._inline_names.add(self._stack[-1].inline_names)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat '<![...>' as a comment, as browsers do; the base class would raise an error."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush the text buffered since the last block boundary to a node, skipping blank text."""
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                parent = self._stack[-1].node
                link_chars = min(self._link_chars, len(text))
                depth = self.nodes[parent].depth + 1
                names = min(self._inline_names) if len(self._inline_names) == 1 else ""
                self.nodes.append(
                    Node(
                        parent,
                        depth,
                        _build_markup(TEXT_TAG, names, False),
                        text,
                        link_chars,
                    )
                )
            self._parts, self._inline_names, self._link_chars = [], set(), 0

    def _place_of(self, tag: str) -> int:
        indices = self._places.get(tag)
        return indices[-1] if indices else 0

    def _end_implied(self, tag: str) -> None:
        """Close open elements whose end tag is optional before this block."""
        indices = [self._place_of("p")]
        if tag in _IMPLICIT_CLOSE_RULES:
            target, boundary = (
                max(map(self._place_of, tags)) for tags in _IMPLICIT_CLOSE_RULES[tag]
            )
            indices.append(target if target > boundary else 0)
        stack = self._stack
        for index in indices:
            if 0 < index < len(stack) and stack[index].is_hidden == stack[-1].is_hidden:
                self._close_from(index)

    def _close_from(self, index: int) -> None:
        if self._stack[index - 1].node != self._stack[-1].node:
            self.end_block()
        while len(self._stack) > index:
            self._places[self._stack.pop().tag].pop()


# Vectorized node feature extraction for a batch of pages.

_TAG_GROUPS = (
    (TEXT_TAG,),
    ("p",),
    ("h1", "h2", "h3", "h4", "h5", "h6"),
    ("pre", "blockquote", "figure", "figcaption"),
    ("ul", "ol", "dl"),
    ("li", "dt", "dd"),
    ("table", "thead", "tbody", "tfoot", "tr", "th", "caption"),
    ("article",),
    ("main",),
    ("header",),
    ("section",),
)
_TAG_TO_GROUP = {
    tag: group_id for group_id, tags in enumerate(_TAG_GROUPS) for tag in tags
}
_SHORT_TEXT_CHARS = 60


class Forest:
    """The nodes of a batch of pages in document order. Traversals process one level at a time."""

    def __init__(self, pages: Iterable[str]):
        trees = [parse_html(html) for html in pages]
        parents, depths, self._markups, self.texts, link_chars = zip(
            *(n for t in trees for n in t)
        )
        sizes = [len(tree) for tree in trees]
        self.page = expand_runs(sizes)[0]
        self.roots = lengths_to_offsets(sizes)[:-1]
        self.parent = np.maximum(parents, 0) + self.roots[self.page]
        self.depth = np.array(depths)
        self.chars = np.array(list(map(len, self.texts)))
        self._link_chars = np.array(link_chars)
        self._is_h1 = np.array([markup.tag == "h1" for markup in self._markups])
        self._group = np.array(
            [_TAG_TO_GROUP.get(markup.tag, -1) for markup in self._markups]
        )
        by_depth = np.argsort(self.depth, kind="stable")
        self.levels = np.split(by_depth, find_runs(self.depth[by_depth])[0])[2:]

    def below(self, values: np.ndarray, combine: np.ufunc = np.add) -> np.ndarray:
        """Aggregate ``values`` over each node's subtree."""
        totals = values.astype(float)
        for nodes in reversed(self.levels):
            combine.at(totals, self.parent[nodes], totals[nodes])
        return totals

    def above(self, values: np.ndarray, combine: np.ufunc = np.add) -> np.ndarray:
        """Aggregate ``values`` over each node and its ancestors."""
        totals = values.astype(float)
        for nodes in self.levels:
            totals[nodes] = combine(totals[nodes], totals[self.parent[nodes]])
        return totals

    def best_sibling(self, *scores: np.ndarray) -> np.ndarray:
        """Return the index of each node's top-scoring sibling, which may be the node itself.

        ``scores`` are compared lexicographically, and ties are broken by document order.
        """
        sibling_group = 2 * self.parent + (self.depth > 0)
        order = np.lexsort((*(-score for score in reversed(scores)), sibling_group))
        starts, n_children = find_runs(sibling_group[order])
        best = np.empty_like(order)
        best[order] = np.repeat(order[starts], n_children)
        return best

    def tokens(self, node: int) -> list[str]:
        """Return all markup tokens for a node."""
        return [
            token
            for group in self._markups[node].tokens(self._shapes[node])
            for token in group
        ]

    def features(self, token_odds: Mapping[str, float]) -> np.ndarray:
        """Build a matrix of node, parent, top-sibling and position features, one row per feature.

        Tags and attribute words are encoded with ``token_odds``, learnt from training examples.
        """
        parent = self.parent
        indices = np.arange(len(self.parent))
        markup = self._name_features(token_odds)
        content = self._content_features()
        prose, headline, has_article = content[:3]
        n_siblings = np.bincount(parent, self.depth > 0, len(parent))[parent]
        n_paragraphs = np.bincount(parent, self._is("p"), len(parent))
        in_article = self.above(self._is("article"))
        min_odds = np.minimum(markup[0], markup[1])
        headline_paragraphs = self.below(n_paragraphs * (headline > 1), np.maximum)
        summary = [
            *markup[:3],
            self._group,
            *content[:6],
            n_paragraphs,
            headline_paragraphs,
        ]
        # The sibling containing the headline is usually the article or its header, and the one
        # with the most prose is usually its body.
        title_node = self.best_sibling(headline, has_article, prose)
        body_node = self.best_sibling(np.log1p(prose) + np.minimum(min_odds, 0))
        prose_offset = np.cumsum(self.chars - self._link_chars) - (
            self.chars - self._link_chars
        )
        features = [
            *markup,
            *content,
            *(self._group == group_id for group_id in range(len(_TAG_GROUPS))),
            n_paragraphs,
            *(
                values[other]
                for other in (parent, title_node, body_node)
                for values in summary
            ),
            *(np.sign(indices - other) for other in (title_node, body_node)),
            *(
                (prose + 1) / (prose[other] + 1)
                for other in (parent, title_node, body_node)
            ),
            (prose[parent] + 1) / (prose[self.roots[self.page]] + 1),
            (prose_offset - prose_offset[parent]) / (prose[parent] + 1),
            headline - headline[parent],
            in_article[parent],
            n_siblings,
            self.depth,
        ]
        return np.array(features, np.float32)

    def _name_features(self, token_odds: Mapping[str, float]) -> np.ndarray:
        @cache
        def encode_markup(markup: Markup, shape: int) -> tuple[float, ...]:
            (tag_odds,), *group_odds = (
                [token_odds.get(t, 0) for t in group] for group in markup.tokens(shape)
            )
            extremes = (
                agg(odds, default=0) for odds in group_odds for agg in (min, max)
            )
            return (
                tag_odds,
                *extremes,
                len(markup.words),
                group_odds[0].count(0),
                markup.has_class,
            )

        return np.array(list(map(encode_markup, self._markups, self._shapes))).T

    def _content_features(self) -> list[np.ndarray]:
        """Compute content features per subtree. Headline scores favour h1 and non-link text."""
        chars, prose = self._sizes
        n_blocks = self.below(self.chars > 0)
        in_heading = self._is("h1")[self.parent]
        is_unlinked = 2 * self._link_chars < self.chars
        headline_score = in_heading * is_unlinked * (1 + self._is_h1[self.parent])
        headline_depths = np.where(self._is_h1, self.depth, np.inf)
        return [
            prose,
            self.below(headline_score, np.maximum),
            self.below(self._is("article") | self._is("main"), np.maximum),
            n_blocks,
            self.below(self.chars * self._is("p")[self.parent]) / (chars + 1),
            np.minimum(self.below(headline_depths, np.minimum) - self.depth, 9),
            1 - (prose + 1) / (chars + 1),
            self.below(self.chars * in_heading) / (chars + 1),
            chars / self.below(np.ones(len(chars))),
            self.below(self.chars, np.maximum),
        ]

    @cached_property
    def _sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """Total and non-link character counts for each subtree."""
        return self.below(self.chars), self.below(self.chars - self._link_chars)

    @cached_property
    def _shapes(self) -> list[int]:
        """Coarse category of each node: heading, table element, link-heavy, short text or prose."""
        chars, prose = self._sizes
        conditions = [
            self._is("h1"),
            self._is("table"),
            4 * prose < 3 * chars,
            prose < _SHORT_TEXT_CHARS,
        ]
        return np.select(conditions, range(len(conditions)), len(conditions)).tolist()

    def _is(self, tag: str) -> np.ndarray:
        return self._group == _TAG_TO_GROUP[tag]
