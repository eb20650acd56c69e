"""Main text of web pages, by wrappers induced from the pages of each host."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from packwatch.plans.broadcast import small_side

PAGES_PER_WRAPPER = 256
#: With fewer pages than this, equal text does not show what belongs to the template.
LEAST_PAGES = 3
#: The share of a container's varying text that one part must hold to be the article.
MAIN_SHARE = 0.8
#: With a smaller share of varying text, the pages are copies of each other but for a date or a counter.
LEAST_VARYING = 0.2
#: Prose of this length, if it is most of a page, is no clutter whatever the name of its container.
LEAST_PROSE = 200

#: A comment, a tag with its name and attributes, or a declaration.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^=>]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>|<[!?/][^>]*+>""", re.DOTALL
)
ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")

#: Elements whose content is no markup.
RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "template", "xmp", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that begin and end a block of text.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "dir", "div",
    "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head",
    "header", "hgroup", "html", "li", "main", "menu", "nav", "ol", "option", "p", "pre", "search", "section", "select",
    "summary", "table", "tbody", "tfoot", "thead", "tr", "ul",
}
#: Which open elements the start of an element ends, and what it does not look beyond.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "option": ({"option"}, {"select"}), "body": ({"head"}, set()),
}
#: Elements that hold no article text.
CLUTTER_TAGS = {"head", "nav", "footer", "aside", "form", "menu", "dialog", "select", "button", "search", "svg"}
#: Parts of class names, ids and roles of the same.
CLUTTER_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "masthead", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pager", "pagination", "popup", "promo", "related",
    "replies", "respond", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe",
    "toolbar", "widget",
}
#: First parts of names that tell what stands beside or in an element, not what it is.
BESIDE = {"has", "have", "no", "not", "with", "without", "hide", "show"}
HEADER_NAMES = {"header"}
COMMENT_NAMES = {"comment", "comments", "disqus", "replies", "respond"}
ARTICLES = {"article", "main"}
CONTAINERS = {"html", "body", "div", "section", "table", "tbody", "tr", "center", "figure", "details"} | ARTICLES
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "blockquote", "pre", "dt", "dd"}


class Node:
    """An element that holds blocks.  Siblings of one kind are one node: the
    number of paragraphs or list items is content, not structure."""

    __slots__ = ("children", "label", "pages", "parent", "size", "texts")

    def __init__(self, label: tuple[str, ...], parent: Node | None):
        self.label, self.parent = label, parent
        self.children: dict[tuple[str, ...], Node] = {}
        self.texts: set[int] = set()
        self.pages = self.size = 0

    def child(self, label: tuple[str, ...]) -> Node:
        if label not in self.children:
            self.children[label] = Node(label, self)
        return self.children[label]


class Suspect:
    """An element that looks like clutter, and what it holds."""

    __slots__ = ("articles", "node", "prose", "wraps")

    def __init__(self, node: Node, wraps: bool):
        self.node, self.wraps = node, wraps
        self.articles = self.prose = 0


def names_of(value: str) -> set[str]:
    """Parts of the names in an attribute that name the element itself."""
    found = set()
    for name in value.split():
        parts = [part.lower() for part in NAME_PARTS.findall(name)]
        if BESIDE.isdisjoint(parts):
            found.update(parts)
    return found


def is_clutter(tag: str, names: set[str], in_article: bool) -> bool:
    if tag in {"html", "body"}:
        return False
    if tag in ARTICLES:
        return bool(names & COMMENT_NAMES)
    if not in_article and (tag == "header" or names & HEADER_NAMES):
        return True
    return tag in CLUTTER_TAGS or bool(names & CLUTTER_NAMES)


def parse(html: str) -> tuple[Node, list[tuple[Node, str]]]:
    """The tree of a page's elements and its blocks of text in page order,
    without clutter.

    Names show what may be clutter.  An element that holds all articles of a
    page is none, nor is one with most of the prose of a page without articles,
    unless it holds comments or is a menu, footer or aside by its tag."""
    root = Node(("", ""), None)
    blocks: list[tuple[Node, str, tuple[Suspect, ...]]] = []
    stack: list[tuple[str, Node, tuple[Suspect, ...]]] = [("", root, ())]
    page = Suspect(root, True)
    suspects: list[Suspect] = []
    text: list[str] = []
    opened: Counter[str] = Counter()

    def cut(depth: int) -> None:
        opened.subtract(tag for tag, _, _ in stack[depth:])
        del stack[depth:]

    def close() -> None:
        if text and (block := " ".join(unescape("".join(text)).split())):
            tag, node, within = stack[-1]
            blocks.append((node, block, within))
            if tag in PROSE and tag != "li":
                for holder in (page, *within):
                    holder.prose += len(block)
        text.clear()

    at = 0
    while found := MARKUP.search(html, at):
        text.append(html[at : found.start()])
        at = found.end()
        end, tag, attributes = found[1], (found[2] or "").lower(), found[3]
        if not tag:
            continue
        if tag in RAW and not end:
            stop = re.compile(f"</{re.escape(tag)}(?=[\\s/>])[^>]*>|\\Z", re.IGNORECASE).search(html, at)
            at = stop.end()
        elif tag in {"br", "td", "th", "hr", "img"}:
            text.append(" ")
        elif tag not in BLOCKS and tag not in CLUTTER_TAGS or tag in VOID:
            continue
        elif end:
            depth = next((d for d in range(len(stack) - 1, 0, -1) if stack[d][0] == tag), 0) if opened[tag] else 0
            if depth or tag == "p":
                close()
                cut(depth or len(stack))
        else:
            close()
            ended, beyond = ENDS.get(tag, ({"p"}, {"table", "button"}))
            for depth in range(len(stack) - 1, 0, -1) if any(opened[name] for name in ended) else ():
                if stack[depth][0] in ended:
                    cut(depth)
                    break
                if stack[depth][0] in beyond:
                    break
            if tag in ENDS and stack[-1][0] == "p":
                cut(len(stack) - 1)
            opened[tag] += 1
            values = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(attributes)} if "=" in attributes else {}
            names = {name for value in values.values() for name in names_of(value)}
            _, parent, within = stack[-1]
            label = (tag, values.get("class", ""))
            if is_clutter(tag, names, any(opened[name] for name in ARTICLES if name != tag or opened[tag] > 1)):
                wraps = tag not in CLUTTER_TAGS - {"form"} and not names & COMMENT_NAMES
                suspects.append(Suspect(parent.child((*label, "suspect")), wraps))
                within = (*within, suspects[-1])
                stack.append((tag, suspects[-1].node, within))
            else:
                if tag in ARTICLES:
                    for holder in (page, *within):
                        holder.articles += 1
                stack.append((tag, parent.child(label), within))
    text.append(html[at:])
    close()
    clutter = {suspect for suspect in suspects if not _is_wrapper(suspect, page)}
    kept = {id(suspect.node) for suspect in suspects if suspect not in clutter}
    for suspect in clutter:
        if id(suspect.node) not in kept:
            suspect.node.parent.children.pop(suspect.node.label, None)
    return root, [(node, block) for node, block, within in blocks if clutter.isdisjoint(within)]


def _is_wrapper(suspect: Suspect, page: Suspect) -> bool:
    if page.articles:
        return suspect.articles == page.articles
    return suspect.wraps and suspect.prose >= max(LEAST_PROSE, page.prose / 2)


def match_trees(one: Node, other: Node) -> list[tuple[Node, Node]]:
    """Simple tree matching: the largest set of node pairs with equal labels
    that keeps parents and the order of siblings.

    Siblings have different labels, so each node has at most one partner, and
    only the order remains to be settled.  Pairs are visited from the leaves up,
    without recursion: pages may be nested to any depth.
    """
    pairs = [(one, other)]
    for a, b in pairs:
        pairs += [(child, b.children[label]) for label, child in a.children.items() if label in b.children]
    sizes: dict[int, int] = {}
    chosen: dict[int, list[tuple[Node, Node]]] = {}
    for a, b in reversed(pairs):
        place = {label: at for at, label in enumerate(b.children)}
        common = [(child, b.children[label], place[label]) for label, child in a.children.items() if label in place]
        # The heaviest run of common children that stands in the same order on both sides.
        best: list[tuple[int, int]] = []
        for i, (child, _, at) in enumerate(common):
            before = max(((best[j][0], j) for j in range(i) if common[j][2] < at), default=(0, -1))
            best.append((before[0] + sizes[id(child)], before[1]))
        total, i = max(((size, i) for i, (size, _) in enumerate(best)), default=(0, -1))
        sizes[id(a)], chosen[id(a)] = total + 1, []
        while i >= 0:
            chosen[id(a)].append(common[i][:2])
            i = best[i][1]
    matched = [(one, other)]
    for a, _ in matched:
        matched += chosen[id(a)]
    return matched


def extract_all(pages: list[str]) -> Iterator[str]:
    """Main texts of pages of one host.

    Every page is aligned with the template made of those before it.  A node
    whose text is the same on all pages is part of the template, one whose text
    varies is a slot.  Copies of a page count once.  The article's core is the
    innermost container with nearly all text of the slots, or with nearly all
    text if hardly any varies.  Of the core all is kept but what belongs to the
    template: blocks that stand there on every page, and elements that are no
    prose and never vary.  Headings and prose around the core are kept if they vary.
    """
    template = Node(("", ""), None)
    parsed = []
    seen: set[int] = set()
    on_pages: Counter[tuple[int, str]] = Counter()
    for html in pages:
        root, blocks = parse(html)
        places = {id(node): slot for slot, node in match_trees(template, root)}
        whole: dict[int, tuple[Node, list[str]]] = {}
        found = []
        for node, text in blocks:
            slot = _place(node, places)
            whole.setdefault(id(slot), (slot, []))[1].append(text)
            found.append((slot, text))
        content = hash(tuple(text for _, text in blocks))
        if content not in seen:
            for slot, texts in whole.values():
                slot.pages += 1
                slot.size += sum(map(len, texts))
                slot.texts.add(hash(tuple(texts)))
            on_pages.update({(id(slot), text) for slot, text in found})
        seen.add(content)
        parsed.append((found, root))
    varying = _totals(template, lambda node: 0 if _is_constant(node) else node.size)
    everything = _totals(template, lambda node: node.size)
    alike = varying[id(template)] < LEAST_VARYING * everything[id(template)]
    core = _article(template, everything if alike else varying)

    def is_content(slot: Node, text: str) -> bool:
        if alike:
            return _within(slot, core) or slot.label[0] in PROSE and not _is_constant(slot)
        if len(seen) >= LEAST_PAGES and on_pages[id(slot), text] == len(seen):
            return False
        prose, varies = slot.label[0] in PROSE, not _is_constant(slot)
        return prose or varies if _within(slot, core) else prose and varies

    for found, _ in parsed:
        yield "\n".join(text for slot, text in found if is_content(slot, text))


def _place(node: Node, places: dict[int, Node]) -> Node:
    """The template's node for a page's node, made if none was matched."""
    missing = []
    while id(node) not in places:
        missing.append(node)
        node = node.parent
    slot = places[id(node)]
    for node in reversed(missing):
        slot = places[id(node)] = slot.child(node.label)
    return slot


def _is_constant(slot: Node) -> bool:
    return slot.pages >= LEAST_PAGES and len(slot.texts) == 1


def _totals(root: Node, size: Callable[[Node], int]) -> dict[int, int]:
    """The summed ``size`` of every node and all below it."""
    nodes = [root]
    for node in nodes:
        nodes += node.children.values()
    totals: dict[int, int] = {}
    for node in reversed(nodes):
        totals[id(node)] = size(node) + sum(totals[id(child)] for child in node.children.values())
    return totals


def _article(node: Node, sizes: dict[int, int]) -> Node:
    """Go down to the container that holds the article by the ``sizes`` of parts."""
    while True:
        parts = [child for child in node.children.values() if child.label[0] in CONTAINERS]
        named = [child for child in parts if child.label[0] in ARTICLES]
        part = max(named or parts, key=lambda child: sizes[id(child)], default=None)
        if part is None or node.label[0] == "article" or sizes[id(part)] < MAIN_SHARE * sizes[id(node)] and len(named) != 1:
            return node
        node = part


def _within(node: Node | None, ancestor: Node) -> bool:
    while node is not None and node is not ancestor:
        node = node.parent
    return node is not None


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` of ``html`` and its ``n_chars``.

    Blocks are joined by line ends in page order; white space within a block is
    one space.  NULL, empty and clutter-only pages give an empty text.  Pages
    are grouped by the host in their URL; a host with many pages is dealt over
    groups of about ``PAGES_PER_WRAPPER``, each of which learns its own
    wrapper, so no host is too large for a task and no page is left out.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:/?#]*:?//([^/?#]*)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    large = pages.groupBy("host").count().where(F.col("count") > PAGES_PER_WRAPPER)
    groups = small_side(large.select("host", F.ceil(F.col("count") / PAGES_PER_WRAPPER).alias("groups")))
    schema = T.StructType([*pages.select("page_id", "url").schema, T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])

    def run(table: pa.Table) -> pa.Table:
        texts = list(extract_all([html or "" for html in table.column("html").to_pylist()]))
        columns = [table.column("page_id"), table.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
        return pa.table(columns, schema.names)

    return (
        pages.join(groups, "host", "left")
        .withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.coalesce("groups", F.lit(1))))
        .repartition("host", "part")  # a join on hosts would leave all parts of one in a task
        .groupBy("host", "part")
        .applyInArrow(run, schema)
    )
