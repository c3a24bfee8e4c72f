"""Main text of web pages, found by comparing the pages of a site.

The pages of a host are merged into one style tree: nodes are the places of
block elements, named by tags and class names from the root. A page's own words
differ from page to page, while menus and notices repeat. So each node gets an
importance from two entropies, that of its texts over the pages (content) and
that of the layouts which its parent takes (presentation); branches of low
importance are removed from every page of the host.

Some nodes declare what they are. Elements such as ``nav`` or ``form``, and
class names such as ``cookie-notice``, have no importance on any site, so pages
of small hosts lose them too. Where a page has an ``article`` or ``main``
element, only text inside it counts.

A null or empty page, or one without text, gives an empty text. Pages without a
host in their address are compared with each other. Equal pages of a host count
once, so a page that is copied often isn't mistaken for a menu; if nothing else
of a page would stay, its repeated text does. Every input row gives a row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from selleratlas.llm.storage import if_small, stored

#: Elements that run inside a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr input link meta param source track".split())
#: Elements that hold no article text on any site.
BOILERPLATE = frozenset("head script style noscript template svg math iframe object canvas audio video nav aside footer form button select textarea dialog menu".split())
MAIN = frozenset(("article", "main"))
#: Words of class names, ids and roles that tell menus, notices, adverts and comments.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies copyright disqus footer gdpr "
    "login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo recommended related respond search share sharing shoutbox "
    "sidebar signup social sponsor sponsored subscribe teaser toolbar widget".split()
)
#: First words of class names that tell what surrounds an element, not what it is.
STATES = frozenset("has no with without".split())
#: Opening one of these ends an open element of the same kind.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}

LOWEST_IMPORTANCE = 0.5
PRESENTATION_SHARE = 0.1
FEWEST_PAGES = 8

PAGE = "row struct<page_id: bigint, url: string>, host string, content bigint, blocks array<struct<node: bigint, parent: bigint, main: boolean, text: string>>, shapes array<struct<node: bigint, shape: bigint>>"


def _node(parent: int, label: str) -> int:
    return int.from_bytes(blake2b(f"{parent} {label}".encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def _is_boilerplate(tag: str, names: list[str], in_main: bool) -> bool:
    if tag in BOILERPLATE or (tag == "header" and not in_main):  # an article's own header holds its title
        return True
    words = [re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()) for name in names]
    return any(w and w[0] not in STATES and not BOILERPLATE_WORDS.isdisjoint(w) for w in words)


class PageTree(HTMLParser):
    """The text blocks of one page, each with its place in the style tree.

    Elements left open are closed as browsers do; an end tag that opens nothing is ignored.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, int, bool, str]] = []
        self.shapes: dict[int, int] = {0: 0}
        self._last: dict[int, str] = {}
        self._open: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]  # tag, node, inside main, inside boilerplate
        self._count: dict[str, int] = {}
        self._line: list[str] = []
        cut = max(0, html.rfind("<"))
        if ">" not in html[cut:] and re.match(r"</?[A-Za-z]", html[cut : cut + 3]):
            html = html[:cut]  # the page ends inside a tag
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        if self._line:
            text = " ".join("".join(self._line).split())
            self._line.clear()
            _, node, in_main, dropped = self._open[-1]
            if text and not dropped:
                self.blocks.append((node, self._open[-2][1] if len(self._open) > 1 else 0, in_main, text))

    def _close(self, tag: str) -> None:
        if self._count.get(tag):
            self._end_block()
            closed = ""
            while closed != tag:
                closed = self._open.pop()[0]
                self._count[closed] -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            if tag in ("br", "img"):
                self._line.append(" ")
            return
        self._end_block()
        if tag in VOID:
            return
        if tag not in BOILERPLATE or tag in ("nav", "aside", "footer", "form"):
            self._close("p")
        for sibling in SIBLINGS.get(tag, ()):
            self._close(sibling)
        _, parent, in_main, dropped = self._open[-1]
        names = [] if tag in ("html", "body") else [v for k, value in attrs if k in ("class", "id", "role") and value for v in value.split()]
        label = tag + "".join(sorted({"." + re.sub(r"\d+", "0", name) for name in names}))
        node = _node(parent, label)
        if not dropped:
            dropped = _is_boilerplate(tag, names, in_main)
            if self._last.get(parent) != label:  # a run of equal elements is one
                self._last[parent], self.shapes[parent] = label, _node(self.shapes[parent], label)
            self.shapes.setdefault(node, 0)
        self._open.append((tag, node, in_main or tag in MAIN or "main" in names, dropped))
        self._count[tag] = self._count.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # only void elements close themselves in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1][3]:
            self._line.append(data)


def _parsed(pages: DataFrame) -> DataFrame:
    blocks = pa.list_(pa.struct([("node", pa.int64()), ("parent", pa.int64()), ("main", pa.bool_()), ("text", pa.string())]))
    shapes = pa.list_(pa.struct([("node", pa.int64()), ("shape", pa.int64())]))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                trees = [PageTree(html.as_py() or "") for html in part.column("html")]
                columns = [
                    pa.array([[dict(zip(("node", "parent", "main", "text"), b)) for b in t.blocks] for t in trees], blocks),
                    pa.array([[{"node": node, "shape": shape} for node, shape in t.shapes.items()] for t in trees], shapes),
                ]
                yield pa.RecordBatch.from_arrays([part.column("row"), part.column("host"), part.column("content"), *columns], ["row", "host", "content", "blocks", "shapes"])

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    row = F.struct(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"))
    return pages.select(row.alias("row"), host.alias("host"), F.xxhash64("html").alias("content"), F.col("html").cast("string").alias("html")).mapInArrow(parse, PAGE)


def unimportant_nodes(pages: DataFrame) -> DataFrame:
    """``host`` and ``node`` of the style tree's text nodes whose importance is low. Takes parsed pages."""
    texts = F.array_distinct(F.transform("blocks", lambda b: F.struct(b["node"].alias("node"), b["parent"].alias("parent"), F.xxhash64(b["text"]).alias("text"))))
    # Hashes alone are shuffled, not the texts.
    seen = pages.select("host", "content", "shapes", texts.alias("texts")).dropDuplicates(["host", "content"])
    taken = seen.select("host", F.explode("shapes").alias("s")).groupBy("host", "s.node", "s.shape").agg(F.count("*").alias("n"))
    nodes = taken.groupBy("host", "node").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.ln("n")).alias("shared"))
    # An entropy to the base of the number of pages: 0 if all look alike, 1 if no two do.
    spread = F.when(F.col("pages") > 1, 1 - F.col("shared") / (F.col("pages") * F.ln("pages"))).otherwise(1.0)
    nodes = stored(nodes.select("host", "node", "pages", spread.alias("presentation")), "style-nodes")

    used = seen.select("host", F.explode("texts").alias("t")).groupBy("host", "t.node", "t.parent", "t.text").agg(F.count("*").alias("n"))
    leaves = used.groupBy("host", "node", "parent").agg(F.avg(F.ln("n")).alias("repeated"))
    leaves = leaves.join(nodes.select("host", "node", "pages"), ["host", "node"]).where(F.col("pages") >= FEWEST_PAGES)
    above = nodes.select("host", F.col("node").alias("parent"), "presentation")
    content = 1 - F.col("repeated") / F.ln("pages")
    importance = (1 - PRESENTATION_SHARE) * content + PRESENTATION_SHARE * F.col("presentation")
    return leaves.join(above, ["host", "parent"]).where(importance < LOWEST_IMPORTANCE).select("host", "node").distinct()


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Blocks stand in page order, one a line, their white space turned into single spaces.
    """
    layout = F.xxhash64("host", F.array_sort("shapes.node"))
    parsed = stored(_parsed(pages), "parsed-pages").withColumn("layout", layout)
    low = if_small(stored(unimportant_nodes(parsed), "unimportant-nodes"))
    # Pages of a host with the same nodes lose the same ones, so the search runs once for each layout.
    layouts = parsed.groupBy("layout").agg(F.first("host").alias("host"), F.first("shapes.node").alias("nodes"))
    cut = layouts.select("layout", "host", F.explode("nodes").alias("node")).join(low, ["host", "node"]).groupBy("layout").agg(F.collect_set("node").alias("cut"))
    found = parsed.join(if_small(stored(cut, "cut-branches")), "layout", "left")

    inside = F.filter("blocks", lambda b: b["main"])
    found = found.select("row", F.coalesce("cut", F.array().cast("array<bigint>")).alias("cut"), F.when(F.size(inside) > 0, inside).otherwise(F.col("blocks")).alias("blocks"))
    kept = F.filter("blocks", lambda b: ~F.array_contains(F.col("cut"), b["node"]))
    text = F.array_join(F.when(F.size(kept) > 0, kept).otherwise(F.col("blocks"))["text"], "\n")
    return found.select("row.*", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
