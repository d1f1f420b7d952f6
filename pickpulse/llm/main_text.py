"""Main text of web pages by site style trees.

All pages of a host are merged into one tree of elements. A node's importance joins how much its
make-up varies between pages (presentation) with how rarely its words repeat (content), both as
entropies over the host (Yi, Liu and Li, 2003, "Eliminating Noisy Information in Web Pages for Data
Mining"), measured against the host's own texts. Branches of low importance are the site's frame: nodes are
cut from each page, alone or with the branch that they stand in. A text that nearly all pages have at the same place
is cut alone, as a notice may stand in the same kind of element as the article; what stands in an
`article` element is spared that. With fewer than five pages of a host the tree knows too little to cut.

A branch can also say itself that it's no article: by its element (`nav`, `footer`, `form`) or by a
word of its class, id or role ("sidebar", "advert"). Such branches are left out at once, however long they are and whatever the tree
says, since rotating adverts and related links vary as much as articles do. Only an element around
the article is no frame despite its name: one that holds an `article` or `main` element, or, on a page whose
every text lies in a frame, a form, a widget or what has the page's own header or footer in it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Elements whose content is no text of the page.
TEXTLESS = {
    "audio", "canvas", "embed", "iframe", "input", "option", "script", "select", "style", "svg", "template", "textarea", "title", "video",
}
#: Elements that mark frames.
FRAME_ELEMENTS = {"aside", "button", "dialog", "footer", "form", "label", "map", "menu", "nav", "noscript", "object"}
#: Frames that may hold articles which aren't the page's own, such as comments and teasers.
OTHERS = {"aside", "comment", "comments", "disqus", "hidden", "recommended", "related", "replies", "respond"}
#: Frames that are often put around a whole page or its article.
WRAPPERS = {"form", "widget"}
#: Words of a class, id or role that mark frames, notices, adverts and comments.
FRAME_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "form", "gdpr", "login", "masthead", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "pagination", "popup", "promo", "promotion", "recommended", "related", "replies", "respond",
    "search", "share", "sharing", "sidebar", "signup", "skip", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Elements that only format text inside a block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "picture", "q", "rp",
    "rt", "ruby", "s", "samp", "small", "source", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: An element that opens ends open ones of these kinds, up to the nearest element in BARRIERS.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "tbody": {"thead", "tbody", "tr", "td", "th"}, "tfoot": {"tbody", "tr", "td", "th"}, "option": {"option"},
}
BARRIERS = {"ul", "ol", "dl", "table", "article", "section", "div", "main", "body", "blockquote"}
#: Between the words of a class name such as "side-bar_top" or "shareButtons".
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Class names such as "has-sidebar" tell what is inside or beside an element.
_HAS = re.compile(r"(has|with|no)[-_]")
#: The name of one comment, such as "comment" or "comment-17", which may be an article element.
_COMMENT = re.compile(r"comment([-_]?\d+)?")
#: A branch is cut below this share of the host's mean importance. Each branch starts with this many pages' worth of
#: full importance, so that one alike on all pages is cut from the fifth page on.
LEAST_IMPORTANCE, PRIOR_PAGES = 0.2, 1
#: Words are told apart by a hash with so many values, which bounds what each task hands on about a node.
FEATURES = 4096
#: A text is cut if it stands on this share of a host's pages, and on so many.
COMMON_SHARE, COMMON_PAGES = 0.9, 5


def _frame_names(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> set[str]:
    """By which names the element declares itself as part of the page's frame."""
    names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).split()
    if tag in ("article", "main"):
        return {"comment"} if any(_COMMENT.fullmatch(name) for name in names) else set()
    if tag in ("html", "body"):
        return set()
    found = {tag} if tag in FRAME_ELEMENTS or tag == "header" and not in_article else set()
    if any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs):
        found.add("hidden")
    return found | FRAME_WORDS.intersection(word.lower() for name in names if not _HAS.match(name) for word in _NAME.findall(name))


class _Frame:
    """A declared frame; `wrapper` if it may be put around the article, `free` if all around it are such, too."""

    def __init__(self, names: set[str], around: _Frame | None):
        self.around, self.wrapper, self.free = around, names <= WRAPPERS, False
        self.others = not OTHERS.isdisjoint(names) or around is not None and around.others
        self.holds_page = self.others


class _Open(NamedTuple):
    """An open element: its node in the style tree, the frame around it, whether it may hold text, and whether it stands in an article."""

    tag: str
    node: int
    parent: int
    frame: _Frame | None
    text: bool
    article: bool
    main: bool


_TOP = _Open("", 0, 0, None, True, False, False)


class _Page(HTMLParser):
    """Text blocks of a page with their nodes and frames."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[_Open] = []
        self.tags: Counter[str] = Counter()
        self.frames: list[_Frame] = []
        self.blocks: list[tuple[_Open, str]] = []
        self.text: list[str] = []

    def close_block(self) -> None:
        text, at = " ".join("".join(self.text).split()), self.open[-1] if self.open else _TOP
        if text and at.text:
            self.blocks.append((at, text))
        self.text = []

    def end(self, at: int) -> None:
        """Close the open elements from number `at` on."""
        if any(element.tag not in INLINE for element in self.open[at:]):
            self.close_block()
        self.tags.subtract(element.tag for element in self.open[at:])
        del self.open[at:]

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.text.append(" ")
        if tag in INLINE and (tag in VOID or not _frame_names(tag, attrs, True)):
            return
        self.close_block()
        if tag in VOID:
            return
        if tag not in INLINE and self.tags["p"]:
            self.end(next(at for at, element in enumerate(self.open) if element.tag == "p"))
        for at in range(len(self.open) - 1, -1, -1) if tag in ENDS else ():
            if self.open[at].tag in ENDS[tag]:
                self.end(at)
            elif self.open[at].tag in BARRIERS:
                break
        above = self.open[-1] if self.open else _TOP
        frame = around = above.frame
        if tag in ("article", "main") and frame is not None and not frame.others:
            frame = None  # what holds the article is no frame
        if tag in ("header", "footer") and not above.main:
            while around is not None and not around.holds_page:
                around.wrapper = around.holds_page = True
                around = around.around
        names = _frame_names(tag, attrs, above.main)
        if names:
            frame = _Frame(names, frame)
            self.frames.append(frame)
        style = next((value for name, value in attrs if name == "class" and value), "")
        self.open.append(_Open(
            tag, xxhash.xxh64_intdigest(f"{tag} {style}", above.node), above.node, frame, above.text and tag not in TEXTLESS,
            above.article or tag == "article", above.main or tag in ("article", "main")))
        self.tags[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # in HTML only void elements close themselves

    def handle_endtag(self, tag):
        if self.tags[tag]:
            self.end(next(at for at in range(len(self.open) - 1, -1, -1) if self.open[at].tag == tag))

    def handle_data(self, data):
        self.text.append(data)


def _signed(code: int) -> int:
    return code - (1 << 64) if code >> 63 else code


def page_blocks(html: str | None) -> dict:
    """The text blocks outside declared frames in page order, with their nodes in the style tree, and how many blocks each node has."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page.close_block()
    free = [(at, text) for at, text in page.blocks if at.frame is None]
    if not free:
        for frame in page.frames:  # outer ones come first
            frame.free = frame.wrapper and (frame.around is None or frame.around.free)
        free = [(at, text) for at, text in page.blocks if at.frame.free]
    shapes = Counter(at.node for at, _ in free)
    return {
        "blocks": [{"node": _signed(at.node), "parent": _signed(at.parent), "text": text, "article": at.article} for at, text in free],
        "shapes": [{"node": _signed(node), "n": n} for node, n in shapes.items()],
    }


def _place(block: Column) -> Column:
    """A text at its node, as a number."""
    return F.xxhash64(block["node"], block["text"])


def _mean(nodes: DataFrame, *by: str, into: str) -> DataFrame:
    """The importance of all nodes below one together, each weighing as much as its words."""
    return nodes.groupBy(*by).agg(F.try_divide(F.sum(F.col("own") * F.col("words")), F.sum("words")).alias(into))


def _weighed_nodes(parsed: DataFrame) -> DataFrame:
    """(host, node, parent, pages, words, own): the importance of each node of the hosts' style trees."""
    pages = parsed.groupBy("host").agg(F.count("*").alias("pages"))
    node, n = ["host", "node"], F.col("count").cast("double")
    room = lambda count: F.log(F.greatest(F.col(count), F.lit(2)).cast("double"))
    # content: 1 where every word stands in one text only, 0 where all texts have the same words
    at = F.xxhash64(*node).alias("at")  # short keys, as there is a row per node and feature
    blocks = parsed.select("host", F.explode("page.blocks").alias("b")).select("host", "b.node", "b.parent", "b.text")
    texts = blocks.groupBy(*node).agg(F.count("*").alias("texts"), F.first("parent").alias("parent")).withColumn("at", at)
    features = F.array_distinct(F.transform(F.split("text", " "), lambda w: F.pmod(F.xxhash64(w), F.lit(FEATURES)).cast("int")))
    words = blocks.select(at, F.explode(features).alias("feature")).groupBy("at", "feature").count()
    content = words.groupBy("at").agg(F.sum("count").alias("words"), F.sum(n * F.log(n)).alias("repeats"))
    # presentation: 1 where no two pages have equally many texts at the node, 0 where all have
    shapes = parsed.select("host", F.explode("page.shapes").alias("s")).groupBy("host", "s.node", "s.n").count()
    shape = shapes.groupBy(*node).agg(F.sum("count").alias("shapes"), F.sum(n * F.log(n)).alias("alike"))
    own = (1 - F.col("repeats") / F.col("words") / room("texts")) + (F.log(F.col("shapes").cast("double")) - F.col("alike") / F.col("shapes")) / room("shapes")
    return content.join(texts, "at").join(shape, node).join(pages, "host").select(*node, "parent", "pages", "words", (own / 2).alias("own"))


def _frames_of_hosts(parsed: DataFrame, nodes: DataFrame) -> DataFrame:
    """(host, cut, common): nodes of low importance in the host's style tree, and texts that nearly all its pages have."""
    weighed = nodes.join(_mean(nodes, "host", "parent", into="branch"), ["host", "parent"]).join(_mean(nodes, "host", into="mean"), "host")

    def low(importance: str) -> Column:
        share = F.least(F.coalesce(F.try_divide(importance, "mean"), F.lit(1.0)), F.lit(1.0))
        return (share * F.col("pages") + PRIOR_PAGES) / (F.col("pages") + PRIOR_PAGES) < LEAST_IMPORTANCE

    cut = weighed.where(low("own") | low("branch")).groupBy("host").agg(F.collect_set("node").alias("cut"))
    loose = F.array_distinct(F.transform(F.filter("page.blocks", lambda b: ~b["article"]), _place))
    counts = parsed.select("host", F.explode(loose).alias("value")).groupBy("host", "value").count().where(F.col("count") >= COMMON_PAGES)
    often = counts.join(parsed.groupBy("host").agg(F.count("*").alias("pages")), "host").where(F.col("count") >= COMMON_SHARE * F.col("pages"))
    common = often.groupBy("host").agg(F.collect_set("value").alias("common"))
    none = F.array().cast("array<long>")
    return cut.join(common, "host", "full").select("host", F.coalesce("cut", none).alias("cut"), F.coalesce("common", none).alias("common"))


def main_text(pages: DataFrame, store: str, url: str = "url", html: str = "html", into: str = "text") -> DataFrame:
    """`pages` without `html`, with the column `into`: the article's blocks in page order, one per line.

    White space within a block becomes one space. A page without text, or with null html, gets an
    empty text; a page of which the tree would cut everything keeps its blocks. Pages without a
    host share one tree. Repeated rows stay, and count as pages each. An empty table gives an empty result. Each page is parsed once;
    its blocks and the trees are kept at `store`, a new folder that all executors reach.
    """
    block = pa.struct([("node", pa.int64()), ("parent", pa.int64()), ("text", pa.string()), ("article", pa.bool_())])
    kind = pa.struct([("blocks", pa.list_(block)), ("shapes", pa.list_(pa.struct([("node", pa.int64()), ("n", pa.int32())])))])

    @F.arrow_udf("blocks array<struct<node: bigint, parent: bigint, text: string, article: boolean>>, shapes array<struct<node: bigint, n: int>>")
    def parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([page_blocks(source.as_py()) for source in batch], kind)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{store}/{name}")
        return pages.sparkSession.read.parquet(f"{store}/{name}")

    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rest = [c for c in pages.columns if c not in (html, into)]
    row = F.struct(*(F.col(f"`{c}`") for c in rest)) if rest else F.struct(F.lit(None).cast("int"))
    parsed = stored(pages.select(row.alias("row"), host.alias("host"), parse(F.col(html)).alias("page")), "blocks")
    nodes = stored(_weighed_nodes(parsed), "nodes")
    # read from a file, its size is known before the join, so a small one doesn't make Spark shuffle the pages
    frame = stored(_frames_of_hosts(parsed, nodes), "frames")

    out = lambda b: F.coalesce(F.array_contains("cut", b["node"]) | (~b["article"] & F.array_contains("common", _place(b))), F.lit(False))
    left = F.filter("page.blocks", lambda b: ~out(b))
    texts = F.transform(F.when(F.size(left) > 0, left).otherwise(F.col("page.blocks")), lambda b: b["text"])
    return parsed.join(frame, "host", "left").select(*(F.col(f"row.`{c}`") for c in rest), F.array_join(texts, "\n").alias(into))
