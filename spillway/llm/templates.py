"""Main text of web pages by removing what a site repeats.

Menus, banners and footers come from a site's template, so the same element subtree recurs on
many of its pages.  Every page is parsed once into its elements; each subtree is hashed, Spark
counts on how many different pages of the host a hash occurs, and a subtree that recurs is
deleted wherever it stands.  What the site varies from page to page, such as adverts, is deleted by
its markup: elements and class names that declare what they are.  A page that marks its article
keeps that alone, without boxes of links that recur in it; running text is never deleted there.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.session import materialize, read_table_parquet

LEAST_PAGES = 5
LEAST_SHARE = 0.1
#: Share of linked text from which a subtree in an article is a box of links.
LINKS = 0.5
#: Most bytes of templates that every worker gets; beyond, they are joined to the pages by host.
SHARED_BYTES = 64 << 20
#: Parts that the pages of a host are split into in that join.
SPLITS = 32

#: Comments, tags and declarations.  In a tag, a quote only opens a value behind an equals sign.
MARKUP = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*)((?>[^>=]+|=\s*+(?:"[^"]*"|'[^']*')?)*+)(?:>|\Z)"""
                    r"""|<[!?/][^>]*(?:>|\Z)""", re.DOTALL)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
NAMES = {"class", "id", "role", "itemprop"}
#: Elements whose content is never text.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math", "select", "object"}
#: The end tag of each, and comments where the content is markup, as they may quote the tag.
RAW_END = {tag: re.compile(("<!--.*?(?:-->|\\Z)|" if tag in ("template", "svg", "math", "select", "object") else "")
                           + rf"</(?i:{tag})(?=[\s/>]|\Z)[^>]*(?:>|\Z)", re.DOTALL) for tag in RAW}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that run inside a line of text; all others begin a new block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
          "wbr", "img"}
#: A start tag that closes an open element of these kinds, as far up as the container.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = {"ul", "ol", "dl", "table", "article", "main", "section", "div", "body", "nav", "aside", "footer", "header"}
#: Elements, roles and words of class names and ids that declare page furniture.
FURNITURE = {"nav", "footer", "aside", "form", "button", "dialog", "menu", "head"}
FURNITURE_ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "menu", "menubar", "navigation",
                   "search", "toolbar"}
FURNITURE_WORDS = {
    "ad", "ads", "advert", "advertisement", "advertising", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "masthead", "menu", "nav", "navbar", "navigation",
    "newsletter", "notice", "notices", "popup", "promo", "promoted", "related", "replies", "share", "sharing", "sidebar",
    "social", "sponsor", "sponsored", "subscribe", "toolbar"}
#: Words beside them that leave a name's meaning as it is; any other word may change it.
NEUTRAL_WORDS = {
    "", "area", "articles", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "form", "global", "icons",
    "inner", "item", "items", "left", "links", "list", "main", "page", "panel", "post", "posts", "primary", "right", "secondary",
    "section", "site", "slot", "stories", "text", "thread", "top", "unit", "wrap", "wrapper"}
#: Elements whose id in an article is made from their words.
WORDED = {"h1", "h2", "h3", "h4", "h5", "h6", "p"}


def declares_furniture(name: str) -> bool:
    """Whether a whole class name or id says so: ``site-footer`` does, ``footer-theme`` does not."""
    words = re.split(r"(?:[-_]|\d+(?:x\d+)?)+", name.lower())
    return not FURNITURE_WORDS.isdisjoint(words) and all(w in FURNITURE_WORDS or w in NEUTRAL_WORDS for w in words)


class Element:
    """An element: its kind, what its markup declares, and where its text begins."""

    __slots__ = ("article", "blocks", "declared", "digest", "furniture", "holds_article", "marks", "named", "named_by_id",
                 "outer", "tag")

    def __init__(self, tag: str, outer: Element | None, attributes: dict[str, str], blocks: int):
        self.tag, self.outer, self.blocks, self.digest = tag, outer, blocks, 0
        classes = attributes.get("class", "").split()
        main = tag == "main" or attributes.get("role") == "main" or "articleBody" in attributes.get("itemprop", "").split()
        self.marks = main or tag == "article"
        self.declared = tag in FURNITURE or tag == "article" and not main and any(map(declares_furniture, classes))
        self.named = self.named_by_id = self.holds_article = self.furniture = self.article = False
        if not self.marks and tag not in ("html", "body"):
            self.named = attributes.get("role", "").lower() in FURNITURE_ROLES or any(map(declares_furniture, classes))
            self.named_by_id = declares_furniture(attributes.get("id", ""))


def judge(elements: list[Element]) -> None:
    """Tell furniture and articles apart; ``elements`` lists outer elements before inner ones.

    An element that holds a marked article is no furniture, whatever its name.  Articles within
    an ``article`` do not count for that, as they are its comments.
    """
    for element in elements:
        if element.marks and not element.declared:
            around, outer = [], element.outer
            while outer and not (outer.holds_article or outer.declared or outer.tag == "article"):
                around.append(outer)
                outer = outer.outer
            if not outer or outer.holds_article:
                for holder in around:
                    holder.holds_article = True
    for element in elements:
        outer = element.outer
        named = element.named or element.named_by_id and not (outer.article and element.tag in WORDED)
        element.furniture = (outer.furniture or element.declared or element.tag == "header" and not outer.article
                             or named and not element.holds_article)
        element.article = not element.furniture and (outer.article or element.marks)


class Page:
    """A parsed page: its main text in ``blocks``, and subtrees that a template may hold.

    ``hashes`` lists all subtrees to count, by a hash of their tags and text.  ``spans`` tells for
    those in the main text which blocks they hold: hash, first block, end.
    """

    def __init__(self, html: str):
        self._texts: list[tuple[str, Element]] = []
        self._linked = [0]
        self._subtrees: list[tuple[int, int, int, Element]] = []
        self._parse(html)
        furniture = [element.furniture for _, element in self._texts]
        marked = any(element.article for _, element in self._texts)
        kept = [element.article if marked else not out for out, (_, element) in zip(furniture, self._texts)]
        self.blocks = [text for keep, (text, _) in zip(kept, self._texts) if keep]
        places, in_article, letters = ([0, *accumulate(map(int, c))] for c in (
            kept, (element.article for _, element in self._texts), (len(text) for text, _ in self._texts)))
        self.hashes, self.spans = set(), []
        for digest, first, end, element in self._subtrees:
            if in_article[end] > in_article[first]:
                links = self._linked[end] - self._linked[first]
                if not element.outer.article or links < LINKS * (letters[end] - letters[first]):
                    continue  # it holds the article, or is running text of it
            self.hashes.add(digest)
            if places[end] > places[first]:
                self.spans.append((digest, places[first], places[end]))

    def _parse(self, html: str) -> None:
        open_elements = [Element("", None, {}, 0)]
        open_tags: Counter[str] = Counter()  # so that tags which close nothing cost no search
        elements: list[Element] = []
        line: list[str] = []
        at = linked = 0
        in_link = False

        def end_block() -> None:
            nonlocal linked
            text = " ".join(unescape("".join(line)).split())
            line.clear()
            if text:
                top = open_elements[-1]
                self._texts.append((text, top))
                self._linked.append(self._linked[-1] + linked)
                top.digest = xxhash.xxh64_intdigest(text.encode("utf-8", "replace"), top.digest)
            linked = 0

        def close() -> None:
            done = open_elements.pop()
            open_tags[done.tag] -= 1
            outer = open_elements[-1]
            own = xxhash.xxh64_intdigest(done.tag.encode("utf-8", "replace"), done.digest)
            if len(self._texts) > done.blocks:
                self._subtrees.append((own >> 1, done.blocks, len(self._texts), done))
            outer.digest = xxhash.xxh64_intdigest(own.to_bytes(8), outer.digest)

        while found := MARKUP.search(html, at):
            tag = (found[2] or "").lower()
            line.append(html[at:found.start()])
            linked += in_link * (found.start() - at)
            at = found.end()
            if not tag:
                continue
            if tag in RAW and not found[1]:
                if not found[3].endswith("/"):
                    ends = (m.end() for m in RAW_END[tag].finditer(html, at) if not m[0].startswith("<!--"))
                    at = next(ends, len(html))
                continue
            if tag in INLINE:
                if tag == "a":
                    in_link = not found[1]
                continue
            end_block()
            if found[1]:
                if open_tags[tag]:
                    while open_elements[-1].tag != tag:
                        close()
                    close()
                continue
            if tag in VOID:
                continue
            closes = CLOSES.get(tag, set()) | {"p"}
            for k in range(len(open_elements) - 1 if any(open_tags[t] for t in closes) else 0, 0, -1):
                if open_elements[k].tag in closes:
                    while len(open_elements) > k:
                        close()
                    break
                if open_elements[k].tag in CONTAINERS:
                    break
            attributes = {a[0].lower(): a[1] or a[2] or a[3] for a in reversed(ATTRIBUTE.findall(found[3]))
                          if a[0].lower() in NAMES} if found[3] else {}
            elements.append(Element(tag, open_elements[-1], attributes, len(self._texts)))
            open_elements.append(elements[-1])
            open_tags[tag] += 1
        line.append(html[at:])
        end_block()
        while len(open_elements) > 1:
            close()
        judge(elements)


PARSED = ("page_id long, url string, host string, content long, hashes array<long>, blocks array<string>, "
          "spans array<struct<hash:long,first:int,end:int>>")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Pages as in :class:`Page`, with their ``host`` and a hash ``content`` of their main text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("hash", pa.int64()), ("first", pa.int32()), ("end", pa.int32())])
        for batch in batches:
            parsed = [Page(html.as_py() or "") for html in batch.column("html")]
            contents = [xxhash.xxh64_intdigest("\0".join(p.blocks).encode("utf-8", "replace")) >> 1 for p in parsed]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(contents, pa.int64()), pa.array([sorted(p.hashes) for p in parsed], pa.list_(pa.int64())),
                 pa.array([p.blocks for p in parsed], pa.list_(pa.string())),
                 pa.array([[dict(zip(("hash", "first", "end"), s)) for s in p.spans] for p in parsed], pa.list_(span))],
                names=["page_id", "url", "host", "content", "hashes", "blocks", "spans"])

    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    return pages.select(F.col("page_id").cast("long"), "url", host.alias("host"), "html").mapInArrow(run, PARSED)


def site_templates(parsed: DataFrame, least_pages: int = LEAST_PAGES, least_share: float = LEAST_SHARE) -> DataFrame:
    """For each ``host`` the hashes of subtrees that its pages repeat, as a list ``template``.

    A subtree belongs to the template if it occurs on at least ``least_pages`` pages of the
    host and on ``least_share`` of them, so the list cannot grow with the host.  Pages with the
    same main text count as one, or else the story of a page with many copies would look like
    a template.
    """
    different = parsed.groupBy("host", "content").agg(F.min("hashes").alias("hashes"))
    totals = different.groupBy("host").agg(F.count("*").alias("host_pages"))
    return (different.select("host", F.explode("hashes").alias("hash"))
            .groupBy("host", "hash").agg(F.count("*").alias("n")).filter(F.col("n") >= least_pages)
            .join(totals, "host").filter(F.col("n") >= F.col("host_pages") * least_share)
            .groupBy("host").agg(F.collect_set("hash").alias("template")))


def _with_templates(parsed: DataFrame, templates: DataFrame, shared_bytes: int) -> DataFrame:
    """Add the ``template`` of its host to every page, without moving the pages if all templates are small."""
    size = templates.agg(F.sum(F.size("template") * 8 + F.octet_length("host") + 64)).first()[0] or 0
    if size <= shared_bytes:
        return parsed.join(F.broadcast(templates), "host", "left")
    # a host may have very many pages: they are split over tasks, each with the host's short list
    part = F.pmod(F.xxhash64("page_id", "content"), F.lit(SPLITS)).cast("int")
    spread = templates.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPLITS - 1))))
    return parsed.withColumn("part", part).join(spread.hint("merge"), ["host", "part"], "left")


def extract_pages(pages: DataFrame, shared_bytes: int = SHARED_BYTES, **options) -> DataFrame:
    """Main text of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored, whatever
    their names.  Returns one row per input row: ``page_id``, ``url``, ``text`` (blocks in
    page order, joined by one space) and ``n_chars``.  A NULL or empty page has an empty text,
    pages with a NULL or unreadable address share one host, and repeated rows and ids are
    extracted each for itself.  An empty table gives an empty result.
    """
    parsed, _ = materialize(parse_pages(pages), "parsed_pages")
    templates, _ = materialize(site_templates(parsed, **options), "site_templates")
    found = _with_templates(parsed.select("page_id", "url", "host", "content", "blocks", "spans"), templates, shared_bytes)
    repeated = F.filter("spans", lambda s: F.array_contains("template", s["hash"]))
    left = F.filter("blocks", lambda _, at: ~F.exists("repeated", lambda s: (s["first"] <= at) & (at < s["end"])))
    return (found.withColumn("repeated", F.coalesce(repeated, F.array().cast("array<struct<hash:long,first:int,end:int>>")))
            .select("page_id", "url", F.array_join(left, " ").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def pages_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract_pages(read_table_parquet(spark, tables_dir, "pages"))
