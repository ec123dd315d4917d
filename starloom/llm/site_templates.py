"""Main text of web pages, with what a site repeats on its pages removed.

Every page is parsed once into blocks of text, and each of its element subtrees gets a hash of
its tags and text.  Spark counts in how many different pages of a host
each subtree occurs; those on a fair share of its pages are the site's template and are cut out.
Elements that say what they are (menus, footers, adverts, forms) go even where a
host has too few pages to show a template.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.columns import with_text_columns
from starloom.session import new_work_dir

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe)(?![\w:-])[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|<[!?/][^>]*+>", re.I | re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>]++)))?""")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)

_INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                    "strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BOILERPLATE_TAGS = frozenset("nav header footer aside form button select dialog menu head".split())
#: Words in a class, id or role that mark an element as something other than the article.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement sponsor sponsored promo nav navbar navigation menu breadcrumb breadcrumbs "
    "header masthead footer sidebar aside widget cookie cookies consent gdpr notice banner popup modal newsletter "
    "subscribe share sharing social related recommended comment comments respond disqus search login "
    "contentinfo complementary".split())
#: Of these, words that name the topic or place of a heading or paragraph as often as a part of the page.
_AMBIGUOUS_WORDS = frozenset("header masthead menu navigation notice related search share sharing social login".split())
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote".split())
_ARTICLE_TAGS = frozenset(("article", "main"))
#: Elements that are the article's own text inside an article, however often they recur.
_CONTENT = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr td th "
                     "figure figcaption details summary address".split())
_CLOSES_ITSELF = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
                  "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}


class _Element:
    __slots__ = ("article", "dropped", "first", "parts", "tag")

    def __init__(self, tag: str, first: int, dropped: bool, article: bool):
        self.tag, self.first, self.dropped, self.article = tag, first, dropped, article
        self.parts = [tag]


def _is_marked(tag: str, attributes: str) -> bool:
    """Whether an element's class, id or role names it as boilerplate, or its attributes hide it."""
    for name, *value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(value).lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "style" and _NOT_SHOWN.search(value)):
            return True
        if name in ("class", "id", "role"):
            found = _BOILERPLATE_WORDS.intersection(re.split(r"[\s_-]+", value))
            if found and not (tag in _PROSE and found <= _AMBIGUOUS_WORDS):
                return True
    return False


def parse_page(html: str) -> tuple[list[str], list[tuple[int, int, int]]]:
    """The page's blocks of text, and its subtrees as (hash, first block, end).

    Blocks of marked boilerplate are left out.  Where article or main elements
    hold at least half of the text, only their blocks stay; shorter ones are teasers beside it.  Prose, lists, tables and single blocks inside an article are not
    listed as subtrees: a paragraph or an ingredient that recurs there is still part of the article.
    """
    blocks: list[tuple[str, bool]] = []
    subtrees: list[tuple[int, int, int, bool]] = []
    stack = [_Element("", 0, False, False)]
    pending: list[str] = []

    def end_block() -> None:
        text = " ".join(unescape("".join(pending)).split())
        pending.clear()
        top = stack[-1]
        if text and not top.dropped:
            blocks.append((text, top.article))
            top.parts.append(text)

    def close() -> None:
        end_block()
        done = stack.pop()
        if len(done.parts) > 1:
            h = xxhash.xxh3_64_intdigest("\0".join(done.parts)) - (1 << 63)
            stack[-1].parts.append(str(h))
            content = done.article and (done.tag in _CONTENT or len(blocks) - done.first < 2)
            if not content and done.tag not in _ARTICLE_TAGS:
                subtrees.append((h, done.first, len(blocks), done.article))

    at = 0
    for m in _TOKEN.finditer(html):
        if m.start() > at:
            pending.append(html[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag or tag in _INLINE:
            if tag == "br":
                pending.append(" ")
            continue
        if m["end"]:
            if any(e.tag == tag for e in stack):
                while stack[-1].tag != tag:
                    close()
                close()
            else:
                end_block()
            continue
        end_block()
        if tag in _EMPTY:
            continue
        while stack[-1].tag in _CLOSES_ITSELF.get(tag, ()) or stack[-1].tag == "p":
            close()
        attributes = m["attributes"]
        top = stack[-1]
        marked = tag in _BOILERPLATE_TAGS and not (tag == "header" and top.article)
        marked = marked or (bool(attributes) and tag not in ("html", "body", *_ARTICLE_TAGS) and _is_marked(tag, attributes))
        stack.append(_Element(tag, len(blocks), top.dropped or marked, top.article or tag in _ARTICLE_TAGS))
    pending.append(html[at:])
    while len(stack) > 1:
        close()
    end_block()

    size = sum(len(text) for text, _ in blocks)
    if 2 * sum(len(text) for text, article in blocks if article) < max(size, 1):
        return [text for text, _ in blocks], [(h, a, b) for h, a, b, _ in subtrees]
    place = [0]
    for _, article in blocks:
        place.append(place[-1] + article)
    kept = [(h, place[a], place[b]) for h, a, b, inside in subtrees if inside and place[b] > place[a]]
    return [text for text, article in blocks if article], kept


def main_text(pages: DataFrame, min_pages: int = 5, min_share: float = 0.1) -> DataFrame:
    """``pages`` (``url``, ``html``, any others) with ``main_text`` for ``html``: blocks joined by an empty line.

    A subtree is template when it occurs in at least ``min_pages`` different pages
    of its host and in at least ``min_share`` of them; copies of one page count once.  Pages without a host share one nameless
    host.  A null or empty page has an empty text.  Repeated rows are each
    returned.  An existing ``main_text`` is replaced.
    """
    spark = pages.sparkSession

    def start():
        def compute(column: pa.Array) -> list:
            blocks, nodes, pages = [], [], []
            for html in column.to_pylist():
                found, subtrees = parse_page(html or "")
                blocks.append(found)
                nodes.append([{"h": h, "a": a, "b": b} for h, a, b in subtrees])
                pages.append(xxhash.xxh3_64_intdigest("\n".join(found)) - (1 << 63))
            return [blocks, nodes, pages]

        return compute

    place = new_work_dir(spark, "parsed-pages")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    added = "_blocks array<string>, _nodes array<struct<h: long, a: int, b: int>>, _page long"
    (with_text_columns(pages.drop("main_text"), "html", added, start).drop("html")
     .withColumns({"_host": host, "_row": F.monotonically_increasing_id()}).write.parquet(place))
    parsed = spark.read.parquet(place)
    nodes = parsed.select("_row", "_host", "_page", F.inline("_nodes"))
    sizes = parsed.groupBy("_host").agg(F.count_distinct("_page").alias("_pages"))
    template = (nodes.groupBy("_host", "h").agg(F.count_distinct("_page").alias("_n")).where(F.col("_n") >= min_pages)
                .join(sizes, "_host").where(F.col("_n") >= min_share * F.col("_pages")).select("_host", "h"))
    cuts = (nodes.join(template, ["_host", "h"]).groupBy("_row")
            .agg(F.collect_set(F.struct("a", "b")).alias("_cuts")))
    kept = F.filter("_blocks", lambda _, i: ~F.exists(F.coalesce("_cuts", F.array()), lambda c: (c["a"] <= i) & (i < c["b"])))
    # Pages without a subtree that could go, such as plain articles, need no join.
    settled = parsed.where(F.size("_nodes") == 0).withColumn("_cuts", F.lit(None).cast(cuts.schema["_cuts"].dataType))
    return (parsed.where(F.size("_nodes") > 0).join(cuts, "_row", "left").unionByName(settled)
            .withColumn("main_text", F.array_join(kept, "\n\n"))
            .drop("_row", "_host", "_page", "_blocks", "_nodes", "_cuts"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return main_text(pages).select("page_id", "url", F.col("main_text").alias("text"),
                                   F.length("main_text").cast("long").alias("n_chars"))
