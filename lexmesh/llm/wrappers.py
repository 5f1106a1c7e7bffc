"""Extracts the article text of web pages with one wrapper per host.

The pages of a host come from few templates. Their wrapper is a regular
expression without alternatives over the elements of a page, learned by aligning
one page after the other with what is known so far. Where the two differ, an
element that comes again makes everything since its first place a repeated group,
and one that is missing or new becomes optional. Texts that differ make a slot;
a text that is the same on all of many different pages belongs to the template.

Wrappers align with each other like pages do. So every task learns from its own
pages, and the wrappers of a host are merged ``FAN_IN`` at a time, however many
pages it has. To extract, each page is aligned with its host's wrapper.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmesh import storage
from lexmesh.llm.page_trees import Node, read_page
from lexmesh.llm.url_filter import split_url

FAN_IN = 32
HELD_HOSTS = 2000
TEMPLATE_PAGES = 20
ALIKE = 0.5

WRAPPERS = "host string, part long, wrapper string"


def new_wrapper() -> Node:
    """Fits nothing yet."""
    wrapper = Node("page")
    wrapper.seen = 0
    return wrapper


def _place(kids: list[Node], wanted: Node, after: int) -> int | None:
    """The place of an element with the same name that holds about the same kinds
    of elements: the next one from ``after`` on, otherwise the last one before."""
    for at in chain(range(after, len(kids)), range(after - 1, -1, -1)):
        kid = kids[at]
        if kid.label == wanted.label and (
            kid.kinds == wanted.kinds or len(kid.kinds & wanted.kinds) > ALIKE * len(kid.kinds | wanted.kinds)
        ):
            return at
    return None


def learn(wrapper: Node, other: Node) -> None:
    """Widens ``wrapper`` so that it also fits ``other``, a page or a wrapper."""
    pairs = [(wrapper, other)]
    for known, new in pairs:
        if new.pages:
            known.text = new.text if not known.pages or known.text == new.text else None
            known.pages += new.pages - (known.page == new.page)  # a repeated page tells nothing new
            known.page = new.page
        known.chars += new.chars
        known.linked += new.linked
        known.kinds |= new.kinds
        twins: dict[int, Node] = {}
        after = 0
        for kid in new.kids:
            at = _place(known.kids, kid, after)
            if at is None:
                at = after
                known.kids.insert(at, new_kid := Node(kid.label))
                new_kid.seen, new_kid.optional = 0, known.seen > 0
            elif at < after:  # it comes again, after all that followed it
                known.kids[after - 1].back = known.kids[at]
            twin = twins[id(kid)] = known.kids[at]
            twin.optional |= kid.optional
            twin.kinds |= kid.kinds
            pairs.append((twin, kid))
            after = at + 1
        for kid in new.kids:
            if kid.back is not None:
                twins[id(kid)].back = twins[id(kid.back)]
        met = {id(twin) for twin in twins.values()}
        for kid in known.kids:
            kid.optional |= id(kid) not in met
        known.seen += new.seen


def expression(node: Node) -> str:
    """The wrapper as a regular expression; ``#`` stands for text."""
    places = {id(kid): at for at, kid in enumerate(node.kids)}
    parts = [expression(kid) + "?" * kid.optional for kid in node.kids]
    for at, kid in enumerate(node.kids):
        start = places.get(id(kid.back), len(parts))
        if start <= at:
            parts[start] = f"({parts[start]}"
            parts[at] = f"{parts[at]})+"
    inside = ["#"] * ("#" in node.kinds) + parts
    return node.label + (f"[{' '.join(inside)}]" if inside else "")


def dump(wrapper: Node) -> str:
    nodes, parents = [wrapper], [None]
    for at, node in enumerate(nodes):
        nodes += node.kids
        parents += [at] * len(node.kids)
    numbers = {id(node): at for at, node in enumerate(nodes)}
    return json.dumps([
        [p, n.label, "#" in n.kinds, n.optional, numbers.get(id(n.back)), n.seen, n.chars, n.linked, n.text, n.page, n.pages]
        for p, n in zip(parents, nodes, strict=True)
    ])


def load(stored: str) -> Node:
    nodes, rows = [], json.loads(stored)
    for parent, label, has_text, optional, _, *figures in rows:
        node = Node(label)
        node.kinds = {"#"} if has_text else set()
        node.optional = optional
        node.seen, node.chars, node.linked, node.text, node.page, node.pages = figures
        if parent is not None:
            nodes[parent].kids.append(node)
            nodes[parent].kinds.add(label)
        nodes.append(node)
    for node, (*_, back, _, _, _, _, _, _) in zip(nodes, rows, strict=True):
        node.back = None if back is None else nodes[back]
    return nodes[0]


@lru_cache(maxsize=HELD_HOSTS)
def _loaded(stored: str) -> Node:
    """One copy per Python worker; extracting does not change it."""
    return load(stored)


def _region(element: Node, around: int) -> int:
    """2 in an article, 1 in the main part of a page, 0 elsewhere and -1 beside
    the article."""
    mark = element.label[-1]
    beside = mark == "-" or (element.label == "header" and around < 2)
    if around < 0 or (beside and not element.holds_article):
        return -1
    return max(around, {"+": 2, "=": 1}.get(mark, 0))


def article_text(wrapper: Node, html: str | None) -> str:
    """The blocks of text of a page's article, one per line.

    Parts beside the article (menus, adverts, comments and the like) and template
    texts are left out. Of a page without an article element the main part
    counts, and without that every slot that is not mostly links.
    """
    root, blocks = read_page(html)
    slots = {id(root): (wrapper, 0)}
    elements = [root]
    for element in elements:
        known, around = slots[id(element)]
        after = 0
        for kid in element.kids:
            at = _place(known.kids, kid, after)
            after = after if at is None else at + 1
            slots[id(kid)] = (kid if at is None else known.kids[at], _region(kid, around))
        elements += element.kids
    kept = []
    for element, text in blocks:
        slot, region = slots[id(element)]
        of_template = slot.pages >= TEMPLATE_PAGES and slot.text is not None
        if region >= 0 and not of_template and (region > 0 or 2 * slot.linked < slot.chars):
            kept.append((region, text))
    main = max((region for region, _ in kept), default=0)
    return "\n".join(text for region, text in kept if region == main)


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """``host, wrapper`` from ``host, html``, one row per host."""

    def of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        known: dict[str, Node] = {}

        def rows() -> pd.DataFrame:
            return pd.DataFrame({"host": list(known), "part": TaskContext.get().partitionId(), "wrapper": [*map(dump, known.values())]})

        for batch in batches:
            for host, html in zip(batch["host"], batch["html"], strict=True):
                learn(known.setdefault(host, new_wrapper()), read_page(html)[0])
                if len(known) > HELD_HOSTS:
                    yield rows()
                    known.clear()
        if known:  # a task may have no pages
            yield rows()

    def merge(same_host: pd.DataFrame) -> pd.DataFrame:
        wrapper = new_wrapper()
        for stored in same_host["wrapper"]:
            learn(wrapper, load(stored))
        return same_host[["host", "part"]].head(1).assign(wrapper=dump(wrapper))

    found = storage.materialize(pages.select("host", "html").mapInPandas(of_task, WRAPPERS), "wrappers")
    last = found.agg(F.max("part")).first()[0] or 0
    while True:  # until one row is left of each host
        found = found.withColumn("part", F.floor(F.col("part") / FAN_IN)).groupBy("host", "part").applyInPandas(merge, WRAPPERS)
        found, last = storage.materialize(found, "wrappers"), last // FAN_IN
        if not last:
            return found.select("host", "wrapper")


def extract(pages: DataFrame) -> DataFrame:
    """``row`` (all columns of ``pages``) and ``text``, the page's article.

    Character references are decoded, white space inside a block is one space,
    and blocks follow each other as on the page. A null or empty ``html`` gives an
    empty text. Pages without a host (no ``://`` in the url, or null) are taken as
    one more host. Repeated rows are returned as often as they come and do not
    change what is learned; pages are read whole, however long; an empty table
    gives an empty result; other columns may have any name.
    """
    rows = pages.select(F.struct("*").alias("row"), split_url(F.col("url"))[0].alias("host"), "html")
    wrappers = learn_wrappers(rows).withColumnRenamed("host", "of_host")

    @F.pandas_udf("string")
    def text(wrapper: pd.Series, html: pd.Series) -> pd.Series:
        return pd.Series([article_text(_loaded(w), h) for w, h in zip(wrapper, html, strict=True)], dtype="object")

    # Spark broadcasts the wrappers only where their stored size is small
    return rows.join(wrappers, F.col("host") == F.col("of_host")).select("row", text("wrapper", "row.html").alias("text"))
