"""Main text of web pages, found with a style tree of each site.

Pages of one host are merged into a site style tree: nodes are paths of elements
with their presentation (tag, role, id and classes).  All text is in it, that of menus
and adverts included.  A node's importance weighs three things:

* presentation: how variably the node is laid out between the pages of its site;
* content: how evenly its texts are spread over them.  Text that most pages
  repeat is the site's, text of a single page is the page's own;
* what speaks against it: elements and names of menus, adverts and the like, text that
  consists of links, and a place beside the article that its page marks.

Texts and branches of low importance are cut from every page.  A name alone does not cut
a text that is the page's own, unless it can mean nothing else.  Inside an article own
paragraphs and repeated notices often share a path, so there each text is judged by itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitrace.llm.components import materialise
from lexitrace.operators.joins import small_side
from lexitrace.session import checkpoint_root, new_run_id

# Elements without text of their own, elements whose text is never read, and those that hold no article.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN_INLINE = frozenset("script style noscript template iframe object svg canvas button select textarea".split())
ASIDE = frozenset("nav footer aside form dialog menu".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that do not end a block.
INLINE = HIDDEN_INLINE | frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var".split()
)
# An opening tag on the left ends open elements on the right.
ENDS = {
    "body": {"head"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
# Parts of a role, id or class that name what is not the article, and parts that only say it is a box.
NOISE = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|menu|nav\w*|breadcrumbs?|sidebar|side|widget|masthead|footer|cookies?|consent|gdpr|notices?|"
    r"alert|popup|modal|overlay|newsletter|subscri\w+|signup|login|search|share|sharing|social|related|recommended|comments?|replies|reply|"
    r"respond|disqus|contentinfo|complementary|navigation|dialog|hidden"
)
BOX = re.compile(
    r"site|page|main|top|bottom|left|right|primary|secondary|global|user|post|article|box|slot|wrap|wrapper|container|area|section|block|"
    r"item|items|inner|outer|list|bar|buttons?|links?|icons?|posts?|articles?|stories|form|content|text|title|\d*"
)
# How much speaks against a node, taken off its importance.
CERTAIN, NAMED, HINTED, BESIDE, LINKS = 1.0, 0.8, 0.3, 0.3, 0.45
SPACE = re.compile(r"\s+")
# Pages a node must be on before its site can say anything about it.
MIN_PAGES = 5
MIN_IMPORTANCE = 0.3


@dataclass
class Element:
    tag: str
    path: int
    against: float
    article: bool
    header: bool = False
    hidden: bool = False


@dataclass
class Block:
    """Text between two block boundaries: its style path, what speaks against it, and whether an article holds it."""

    path: int
    against: float
    article: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return SPACE.sub(" ", "".join(self.parts)).strip()


class PageBlocks(HTMLParser):
    """Splits a page into blocks; tolerates missing end tags and cut-off pages."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", 0, 0.0, False)]
        self.blocks = [Block(0, 0.0, False)]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "br":
                self.blocks[-1].parts.append(" ")
            elif tag == "hr":
                self._block()
        elif tag in INLINE:
            self._push(tag, attrs)
        else:
            self._close({"p"})
            self._close(ENDS.get(tag, set()))
            self._push(tag, attrs)
            self._block()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if any(e.tag == tag for e in self.open):
            while self.open.pop().tag != tag:
                pass
        if tag not in INLINE:
            self._block()

    def handle_data(self, data: str) -> None:
        if not self.open[-1].hidden:
            self.blocks[-1].parts.append(data)
            if any(e.tag == "a" for e in self.open[-3:]):
                self.blocks[-1].linked += len(data.strip())

    def _push(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        above, page = self.open[-1], tag in ("html", "body")
        names = [v.lower() for k, v in attrs if v and k in ("role", "id", "class")]
        article = above.article or tag in ("article", "main")
        # The header of a site; that of an article holds its title.
        header = above.header or (not article and (tag == "header" or "header" in re.split(r"[-_ ]", " ".join(names))))
        against = 0.0 if page or tag in ("article", "main") else max([CERTAIN * (tag in ASIDE), *map(name_against, " ".join(names).split())])
        hidden = above.hidden or tag in HIDDEN_INLINE or tag == "head" or any(name == "hidden" for name, _ in attrs)
        path = xxhash.xxh64_intdigest(f"{above.path}>{tag}.{' '.join(names)}") >> 1
        self.open.append(Element(tag, path, max(above.against, against), article, header and not page, hidden))

    def _close(self, tags: set[str]) -> None:
        """End the nearest open element of ``tags``, unless a container lies between."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag not in INLINE:
                return

    def _block(self) -> None:
        top = self.open[-1]
        headline = any(e.tag in HEADINGS for e in self.open)
        named = (HINTED if headline else NAMED) if top.header else 0.0
        self.blocks.append(Block(top.path, max(top.against, named), top.article))


def name_against(name: str) -> float:
    """What a class, id or role says against its element: ``ad-box`` names an advert, ``share-price`` may not."""
    parts = [part for part in re.split(r"[-_]", name) if part]
    noise = [part for part in parts if NOISE.fullmatch(part)]
    if not noise:
        return 0.0
    return NAMED if all(part in noise or BOX.fullmatch(part) for part in parts) else HINTED


def page_blocks(html: str | None) -> list[Block]:
    """Blocks of a page that hold text, in page order."""
    parser = PageBlocks()
    parser.feed(html or "")
    parser.close()
    blocks = [block for block in parser.blocks if block.text]
    marked = any(block.article for block in blocks)
    for block in blocks:
        block.against += LINKS * min(1.0, block.linked / len(block.text)) + BESIDE * (marked and not block.article)
    return blocks


def candidates(blocks: list[Block]) -> list[Block]:
    """Blocks that would be kept of a page whose site is not known."""
    return [block for block in blocks if 1 - block.against >= MIN_IMPORTANCE]


def host_of(url) -> F.Column:
    """Host of a URL in lower case; empty where there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1), F.lit("")))


def _page_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pages with their blocks: style path, blocks on that path and what speaks against them, article or not, and text."""
    for frame in frames:
        columns = {"paths": [], "layouts": [], "against": [], "articles": [], "texts": []}
        for html in frame.pop("html"):
            blocks = page_blocks(html)
            layout, against = Counter(b.path for b in blocks), Counter()
            for b in blocks:
                against[b.path] += b.against / layout[b.path]
            columns["paths"].append([b.path for b in blocks])
            columns["layouts"].append([layout[b.path] for b in blocks])
            columns["against"].append([against[b.path] for b in blocks])
            columns["articles"].append([b.article for b in blocks])
            columns["texts"].append([b.text for b in blocks])
        yield frame.assign(**columns)


def page_table(pages: DataFrame) -> DataFrame:
    """Every row of ``pages`` with its host and blocks, parsed once and stored."""
    folder = f"{checkpoint_root(pages.sparkSession)}/page-blocks-{new_run_id()}"
    hosted = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), "html")
    kinds = {f.name: f.dataType.simpleString() for f in hosted.schema if f.name != "html"}
    schema = ", ".join(f"{name} {kind}" for name, kind in kinds.items())
    blocks = "paths array<long>, layouts array<int>, against array<double>, articles array<boolean>, texts array<string>"
    hosted.mapInPandas(_page_blocks, f"{schema}, {blocks}").write.parquet(folder)
    return pages.sparkSession.read.parquet(folder)


def dull_branches(blocks: DataFrame, min_pages: int = MIN_PAGES, min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """What to cut from the pages of each host, from a ``page_table``: ``host``, ``dull_paths``, ``dull_texts``.

    The importance of a text on a node is the mean of the node's layout entropy and
    of one minus the logarithm of the pages that hold the text, both to the base of
    the number of pages the node is on, weighted towards the text, less what speaks
    against the node.  On fewer than ``min_pages`` pages both count as one.  A node is cut
    if no text could be important there or, outside articles, if its texts are not on
    average.  Copies of a page count once.  ``dull_texts`` are hashes of path and text.
    """
    at = F.arrays_zip("paths", "layouts", "against", "articles", "texts")

    def entries(leaf: Callable[[Column], Column]) -> Column:
        return F.transform(at, lambda b: F.struct(
            b["paths"].alias("path"), b["layouts"].alias("layout"), b["against"].alias("against"), b["articles"].alias("article"), leaf(b).alias("leaf")
        ))

    texts, nodes = entries(lambda b: F.xxhash64(b["paths"], b["texts"])), entries(lambda b: F.lit(None).cast("long"))
    held = blocks.select("host", F.array_distinct(F.concat(texts, nodes)).alias("nodes")).distinct()
    counted = held.select("host", F.inline("nodes")).groupBy("host", "path", "article", "layout", "leaf")
    counted = materialise(counted.agg(F.count("*").alias("n"), F.sum("against").alias("against")))
    pages, known = F.col("pages"), F.col("pages") >= min_pages
    spread = F.aggregate("kinds", F.lit(0.0), lambda acc, n: acc - n / pages * F.log(n / pages))
    branches = (
        counted.where("leaf IS NULL")
        .groupBy("host", "path", "article")
        .agg(F.sum("n").alias("pages"), F.collect_list("n").alias("kinds"), F.sum("against").alias("against"))
        .select(
            "host",
            "path",
            "article",
            F.when(known, F.log("pages")).alias("base"),
            (0.8 + 0.2 * F.when(known, spread / F.log("pages")).otherwise(1.0) - F.col("against") / pages).alias("most"),
        )
    )
    leaves = counted.where("leaf IS NOT NULL").groupBy("host", "path", "leaf").agg(F.sum("n").alias("n"))
    importance = F.col("most") - F.coalesce(0.8 * F.log("n") / F.col("base"), F.lit(0.0))
    judged = leaves.join(small_side(branches), ["host", "path"]).select("host", "path", "article", "most", "leaf", importance.alias("importance"))
    low = F.col("importance") < min_importance
    merged = judged.groupBy("host", "path", "article", "most").agg(
        F.avg("importance").alias("importance"), F.collect_set(F.when(low & (F.col("most") >= min_importance), F.col("leaf"))).alias("leaves")
    )
    cut = (F.col("most") < min_importance) | (~F.col("article") & low)
    dull = merged.select("host", F.when(cut, F.col("path")).alias("cut"), F.when(~cut, F.col("leaves")).alias("leaves"))
    return dull.where("cut IS NOT NULL OR size(leaves) > 0").groupBy("host").agg(
        F.collect_set("cut").alias("dull_paths"), F.flatten(F.collect_list("leaves")).alias("dull_texts")
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Text that most pages of a site repeat in the same place is left out, also inside
    articles, and so are the site's menus, adverts, forms and the like.

    A null or empty page gives an empty text.  Character references are decoded,
    white space inside a block is one space, and blocks are joined by a line end.
    """
    blocks = page_table(pages)
    dull = small_side(materialise(dull_branches(blocks)))

    def own(b: Column) -> Column:
        repeated = F.array_contains("dull_texts", F.xxhash64(b["paths"], b["texts"]))
        return ~F.coalesce(repeated | F.array_contains("dull_paths", b["paths"]), F.lit(False))

    kept = F.filter(F.arrays_zip("paths", "texts"), own)
    return blocks.join(dull, "host", "left").select("page_id", "url", F.array_join(kept["texts"], "\n").alias("text"))
