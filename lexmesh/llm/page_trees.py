"""Reads a web page as a tree of its structural elements and their texts.

Elements that only style a text, such as ``b`` or ``a``, are no part of the
structure; their text belongs to the element around them. Missing end tags are
implied as browsers do, so cut-off and badly nested pages have a tree too.
"""

from __future__ import annotations

import re
from html import unescape
from zlib import crc32

_STRUCTURE = set(
    "html body main article section nav aside header footer div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody "
    "tfoot tr td th form fieldset blockquote pre figure figcaption address details summary dialog center hgroup search menu hr".split()
)
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# elements whose content holds no tags, or none that matter
_RAW = "script|style|svg|iframe|math|textarea|title"
# elements that are never part of an article's own text
_ASIDE = set("nav aside footer form dialog menu search button select noscript template object canvas".split())
# words that name such parts in the class, id or role of an element
_ASIDE_WORDS = set(
    "ad ads advert advertisement adverts advertising sponsor sponsored sponsors promo promotion banner nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar complementary footer contentinfo cookie cookies consent notice notices alert gdpr popup modal overlay "
    "comment comments respond discussion disqus share sharing social related recommended newsletter subscribe subscription signup login "
    "search pagination pager skip toolbar widget widgets".split()
)
_HEADER_WORDS = {"header", "masthead"}
_MAIN_WORDS = {"main", "content"}
_ARTICLE_WORDS = {"article", "articlebody", "post", "entry", "story"}
# an open element ends where one of the first set begins, unless one of the second lies between
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z) | <(?P<raw>{_RAW})(?=[\s/>])[^>]*+>.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>|\Z) | <[!?][^>]*+>
    | <(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<more>(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_NAMED = re.compile(r"""(?<![^\s"'/])(?:class|id|role|itemprop)\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]++)""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?<![^\s"'/])hidden(?![\w-])|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)


class Node:
    """An element with its child elements and figures of the text right in it."""

    __slots__ = ("label", "kids", "kinds", "holds_article", "optional", "back", "seen", "chars", "linked", "text", "page", "pages")

    def __init__(self, label: str):
        self.label = label
        self.kids: list[Node] = []
        self.kinds: set[str] = set()  # labels of the children, and # for text
        self.holds_article = False
        self.optional = False
        self.back: Node | None = None  # the sibling that may follow again
        self.seen = 1
        self.chars = self.linked = 0  # length of the text, and of its part in links
        self.text: int | None = None  # checksum of the text, None if it differs
        self.page: int | None = None  # checksum of the last page with a text here
        self.pages = 0  # how often that page changed


def label_of(name: str, attributes: str) -> str:
    """The element's name, marked ``-`` if it lies beside the article, ``+`` if it is
    one and ``=`` if it is the main part of a page."""
    if name in _ASIDE:
        return f"{name}-"
    if name in ("html", "body"):
        return name
    words = {w for value in _NAMED.findall(attributes) for w in re.split(r"[^a-z]+", value.lower())} if attributes else set()
    if words & _ASIDE_WORDS or (attributes and _HIDDEN.search(attributes)):
        return f"{name}-"
    if words & _HEADER_WORDS:
        return "header"
    if name == "article" or (name in ("div", "section") and words & _ARTICLE_WORDS):
        return f"{name}+"
    if name == "main" or (name in ("div", "section") and words & _MAIN_WORDS):
        return f"{name}="
    return name


def read_page(html: str | None) -> tuple[Node, list[tuple[Node, str]]]:
    """The page's tree and its blocks of text, each with the element that holds it."""
    html = html or ""
    root = Node("page")
    open_nodes, names = [root], ["page"]
    blocks: list[tuple[Node, str]] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            node = open_nodes[-1]
            node.kinds.add("#")
            node.chars += len(text)
            node.linked += min(linked, len(text))
            blocks.append((node, text))
        linked = 0

    def close_to(depth: int) -> None:
        close_block()
        del open_nodes[depth:], names[depth:]

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            parts.append(html[at : token.start()])
            linked += in_link * (token.start() - at)
        at = token.end()
        if token["name"] is None:
            continue
        name = token["name"].lower()
        if name == "a":
            in_link = not token["end"]
        elif name == "br":
            parts.append(" ")
        if token["end"]:
            if name in names:  # an end tag without its start has no meaning
                close_to(len(names) - 1 - names[::-1].index(name))
            continue
        label = label_of(name, token["more"])
        if name not in _STRUCTURE and (label[-1] != "-" or name in _EMPTY):
            continue
        close_block()
        if name in _STRUCTURE and "p" in names:  # no structure fits into a paragraph
            close_to(names.index("p"))
        ends, walls = _ENDS.get(name, ((), ()))
        for depth in range(len(names) - 1, 0, -1) if ends else ():
            if names[depth] in ends:
                close_to(depth)
            if names[depth:] and names[depth] in walls:
                break
        if name in ("html", "body") and name in names:
            continue
        node = Node(label)
        open_nodes[-1].kids.append(node)
        open_nodes[-1].kinds.add(label)
        if label.endswith("+") and not root.holds_article:  # the first article is the page's own
            for outer in open_nodes:
                outer.holds_article = True
        if name != "hr":
            open_nodes.append(node)
            names.append(name)
    parts.append(html[at:])
    close_block()
    whole = crc32("\n".join(text for _, text in blocks).encode())
    for node, text in blocks:
        node.text = crc32(text.encode(), node.text or 0)
        node.page, node.pages = whole, 1
    return root, blocks
