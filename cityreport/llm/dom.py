"""HTML pages as flat lists of nodes: elements and runs of text, with what a classifier sees of each."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Their content is never text of the page.
HIDDEN = frozenset("script style noscript template head title svg math iframe object canvas select textarea button datalist".split())
# What a head can hold; anything else ends it.
HEAD = frozenset("base basefont bgsound link meta title noscript noframes style script template".split())
# Start tags that end an open drawing or formula, unless it is at a place that holds HTML.
NOT_DRAWN = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 hr i img li listing menu meta nobr ol p pre ruby s small span strike strong sub sup table tt u ul var".split()
)
HOLDS_HTML = frozenset("foreignobject desc title annotation-xml mi mo mn ms mtext".split())
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
# A start tag on the left ends an open element on the right.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table article section main div body aside nav footer header form".split())

# Words in class, id and role attributes, and element names, that tell what a part of a page is for.
PURPOSES = {
    "article": "article content post entry main story body text blog page prose copy",
    "menu": "nav menu navigation navbar breadcrumb breadcrumbs pagination pager toc tabs skip",
    "header": "header masthead topbar branding logo banner hero",
    "footer": "footer foot copyright legal colophon bottom imprint",
    "side": "aside sidebar side widget rail related recommended more popular trending tags archive complementary",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion promoted adsense teaser commercial",
    "notice": "notice cookie cookies consent gdpr alert popup modal overlay dialog message warning toast privacy",
    "form": "form newsletter subscribe signup login search contact register",
    "comment": "comment comments reply replies respond disqus discussion thread reactions feedback",
    "share": "share sharing social follow author byline meta info date",
}
PURPOSE_OF = {word: i for i, words in enumerate(PURPOSES.values()) for word in words.split()}
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACE = re.compile(r"\s+")
_CUT_TAG = re.compile(r"<[a-zA-Z/!?]")  # a tag that the page breaks off in


@dataclass
class Page:
    """Nodes in page order. A node's parent comes before it; text nodes have the tag '#text'."""

    tags: list[str] = field(default_factory=lambda: ["#page"])
    parents: list[int] = field(default_factory=lambda: [-1])
    names: list[str] = field(default_factory=lambda: [""])
    texts: list[str] = field(default_factory=lambda: [""])
    linked: list[int] = field(default_factory=lambda: [0])


class _Reader(HTMLParser):
    """Builds a Page; text between two block boundaries is one text node."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Page()
        self.open = [0]
        self.inline: list[str] = []
        self.hidden: list[str] = []  # the open hidden element and those open in it
        self.run: list[str] = []
        self.run_linked = 0

    def add(self, tag: str, name: str = "", text: str = "", linked: int = 0) -> int:
        for values, value in zip(vars(self.page).values(), (tag, self.open[-1], name, text, linked), strict=True):
            values.append(value)
        return len(self.page.tags) - 1

    def end_run(self) -> None:
        text = _SPACE.sub(" ", "".join(self.run)).strip()
        if text:
            self.add("#text", text=text, linked=self.run_linked)
        self.run, self.run_linked = [], 0

    def close(self) -> None:
        if _CUT_TAG.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self.end_run()

    def end_open(self, tags: set[str] | frozenset[str]) -> None:
        """Close the innermost open element of these tags, unless a scope lies between."""
        for place in range(len(self.open) - 1, 0, -1):
            tag = self.page.tags[self.open[place]]
            if tag in tags:
                del self.open[place:]
                return
            if tag in SCOPES:
                return

    def ends_hidden(self, tag: str) -> bool:
        """Whether a start tag can't stand in the open hidden element, which then ends without an end tag."""
        outer = self.hidden[0]
        if outer == "head":
            return tag == "body" or (len(self.hidden) == 1 and tag not in HEAD)
        if outer in ("svg", "math") and tag in NOT_DRAWN:
            return HOLDS_HTML.isdisjoint(self.hidden)
        if tag in ENDS and outer != "template" and SCOPES.isdisjoint(self.hidden):
            # The next item or cell ends the one around the hidden element.
            for node in reversed(self.open):
                if self.page.tags[node] in ENDS[tag]:
                    return True
                if self.page.tags[node] in SCOPES:
                    break
        return False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden and self.ends_hidden(tag):
            self.hidden.clear()
        if tag in ("button", "select") and tag in self.hidden:  # they can't hold their like
            del self.hidden[self.hidden.index(tag) :]
        if self.hidden or tag in HIDDEN:
            if tag not in VOID:
                self.hidden.append(tag)
            return
        if tag in INLINE:
            if tag == "br":
                self.run.append(" ")
            elif tag not in VOID:
                self.inline.append(tag)
            return
        self.end_run()
        self.inline.clear()
        self.end_open({"p"})
        if tag in ENDS:
            self.end_open(ENDS[tag])
        if tag not in VOID:
            name = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop"))
            self.open.append(self.add(tag, name))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.hidden[-1:] == [tag]:
            self.hidden.pop()

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag in self.hidden:
                while self.hidden.pop() != tag:
                    pass
                return
            if tag not in self.inline and all(self.page.tags[node] != tag for node in self.open):
                return
            self.hidden.clear()  # an element around it ends
        if tag in INLINE:
            if tag in self.inline:
                del self.inline[len(self.inline) - 1 - self.inline[::-1].index(tag)]
        elif tag not in HIDDEN:
            self.end_run()
            self.inline.clear()
            for place in range(len(self.open) - 1, 0, -1):
                if self.page.tags[self.open[place]] == tag:
                    del self.open[place:]
                    break

    def handle_data(self, data: str) -> None:
        if self.hidden == ["head"] and data.strip():
            self.hidden.clear()
        if not self.hidden:
            self.run.append(data)
            if "a" in self.inline:
                self.run_linked += len(data)


def read_page(html: str) -> Page:
    reader = _Reader()
    reader.feed(html)
    reader.close()
    return reader.page


_purposes: dict[tuple[str, str], int] = {}


def _purpose(tag: str, name: str) -> int:
    """A bit for each purpose that the element's name or attributes mention."""
    key = (tag, name)
    if key not in _purposes:
        if len(_purposes) > 100_000:
            _purposes.clear()
        words = [tag, *(w.lower() for w in _TOKEN.findall(name))]
        _purposes[key] = sum({1 << PURPOSE_OF[w] for w in words if w in PURPOSE_OF})
    return _purposes[key]


FEATURES = 18 + 3 * len(PURPOSES)


def features(page: Page) -> np.ndarray:
    """A row per node: size, density and links of its subtree, depth, place among siblings, and purposes of it, its parents and its children."""
    n = len(page.tags)
    parents = page.parents
    chars = [len(t) for t in page.texts]
    links = list(page.linked)
    stops = [t.count(".") + t.count(",") for t in page.texts]
    runs = [int(t == "#text") for t in page.tags]
    nodes = [1] * n
    own = [_purpose(t, name) for t, name in zip(page.tags, page.names, strict=True)]
    above, below, depth = [0] * n, [0] * n, [0] * n
    children, place, paragraphs = [0] * n, [0] * n, [int(t == "p") for t in page.tags]
    for i in range(1, n):
        p = parents[i]
        above[i] = above[p] | own[p]
        depth[i] = depth[p] + 1
        place[i] = children[p]
        children[p] += 1
    for i in range(n - 1, 0, -1):
        p = parents[i]
        for total in (chars, links, stops, runs, nodes, paragraphs):
            total[p] += total[i]
        below[p] |= below[i] | own[i]
    up = np.maximum(np.array(parents), 0)
    c, l, s, r, m, k, g = (np.array(v, np.float64) for v in (chars, links, stops, runs, nodes, children, paragraphs))
    order, d, at = np.arange(n) / n, np.array(depth, np.float64), np.array(place, np.float64)
    text = np.array([t == "#text" for t in page.tags], np.float64)
    heading = np.array([len(t) == 2 and t[0] == "h" and t[1].isdigit() for t in page.tags], np.float64)
    items = np.array([t in ("li", "ul", "ol", "td", "table") for t in page.tags], np.float64)
    before = np.concatenate([[0], c[:-1]])
    after = np.concatenate([c[1:], [0]])
    numbers = [
        np.log1p(c), l / (c + 1), s / (c + 1), np.log1p(r), c / (m + 1), np.log1p(g), d, order, at, k[up] - at, k[up], c / (c[up] + 1), c / (c[0] + 1),
        np.log1p(c[up]), l[up] / (c[up] + 1), text + 2 * items + 4 * heading, np.log1p(before), np.log1p(after),
    ]
    bits = [(np.array(v)[:, None] >> np.arange(len(PURPOSES))) & 1 for v in (own, above, below)]
    return np.column_stack([*numbers, *bits]).astype(np.float32)
