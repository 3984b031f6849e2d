"""Main text of web pages, found by what their markup says and by a style tree of their site.

The pages of a host are merged by the path of their elements.  A node whose
look and text hardly change from page to page (low entropy of its child
sequences, high entropy of its texts' spread over pages) is part of the site's
template, and its branches are removed from each page.
"""

from __future__ import annotations

import hashlib
import html
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import scratch_dir

THRESHOLD = 0.2
"""Importance below which a branch is part of the template (0: the same on every page, 1: always new)."""
LEAST_PAGES = 20
"""Different pages of a host that must hold a node before it is judged."""

# Elements that hold no article text, whatever their names say.
OUTSIDE = set("nav footer aside form button select option menu dialog noscript svg canvas object template audio video map head".split())
# Words in class, id or role that name such parts.
OUTSIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu sidebar footer header masthead "
    "breadcrumb breadcrumbs cookie cookies consent gdpr notice newsletter subscribe subscription popup modal overlay comment comments respond replies disqus "
    "share sharing social related recommended widget pagination pager toolbar search login signup complementary contentinfo dialog alert skip".split()
)
# An article of this name is a reader's comment; its other names say nothing against it.
COMMENT_WORDS = set("comment comments respond replies disqus".split())
ARTICLE_WORDS = set("article entry post story main".split())
# Parts of names such as skip-link.  A name inside a sentence counts only if these and the words above make up all of it, as share-price may be text.
PLAIN_PARTS = set("link links btn button buttons icon icons text label item list bar box wrap wrapper container".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt s samp small span strike strong sub sup time tt u var wbr img br acronym".split())
# An opening tag closes an open element of its group, as end tags may be left out.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = set("ul ol dl table article section main div body".split())
NESTING = 256
"""Open elements at most; deeper ones become siblings, as browsers make them at their own limit."""

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|iframe|xmp|noframes)\b.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'){0,200}+)>"
    r"|<(/?)([a-z][^\s/>]*+)([^>]*+)>"
    r"|<[!?/][^>]*+>",
    re.S | re.I,
)
_CUT_OFF = re.compile(r"<(?:[/!?]|[a-z])", re.I)
"""Start of a tag that the page's end cuts off."""
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_ABOUT_OTHERS = re.compile(r"\b(?:no|has|with|without)[-_][a-z]+", re.I)
"""Names such as no-sidebar, which tell what stands beside an element and not what it is."""
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_CLASS = re.compile(r"""\bclass\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"


class Block(NamedTuple):
    """A run of text between block boundaries."""

    path: str
    look: str
    text: str
    in_article: bool


class _Open(NamedTuple):
    tag: str
    path: str
    outside: bool
    in_article: bool


def _names_outside(tag: str, attributes: str, in_article: bool) -> bool:
    names = _ABOUT_OTHERS.sub(" ", " ".join(_NAMES.findall(attributes))).lower()
    if tag in INLINE:
        parts = (set(re.findall(r"[a-z]+", name)) for name in names.split())
        return any(p & OUTSIDE_WORDS and p <= OUTSIDE_WORDS | PLAIN_PARTS for p in parts) or bool(_HIDDEN.search(attributes))
    words = set(re.findall(r"[a-z]+", names))
    named = words & (COMMENT_WORDS if tag in ("article", "main") else OUTSIDE_WORDS)
    if named <= {"header"} and (in_article or words & ARTICLE_WORDS):
        named = set()  # the head of an article holds its title
    return bool(named) or bool(_HIDDEN.search(attributes))


def page_blocks(page: str) -> list[Block]:
    """Text blocks of a page in order, without parts that their markup marks as no article text.

    The time taken grows with the page's length, whatever is left open in it.
    """
    cut = _CUT_OFF.search(page, page.rfind(">") + 1)
    if cut and not _MARKUP.match(page, cut.start()):
        page = page[: cut.start()]
    stack = [_Open("", "", False, False)]
    blocks: list[Block] = []
    held: list[str] = []
    look: list[str] = []

    def end_block() -> None:
        if held:
            text = " ".join("".join(held).split())
            if text:
                top = next(x for x in reversed(stack) if x.tag not in INLINE)
                blocks.append(Block(top.path, ",".join(look), text, top.in_article))
        held.clear()
        look.clear()

    def close(tags: set[str], within: set[str]) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in tags:
                if not tags <= INLINE:
                    end_block()
                del stack[i:]
                return
            if stack[i].tag in within:
                return

    at = 0
    for m in _MARKUP.finditer(page):
        if m.start() > at and not stack[-1].outside:
            held.append(html.unescape(page[at : m.start()]))
        at = m.end()
        tag = (m[3] or m[6] or "").lower()
        if not tag:
            continue
        attributes = m[4] or m[7] or ""
        if tag in ("br", "wbr", "img"):
            held.append(" " if tag == "br" else "")
            continue
        if tag not in INLINE:
            end_block()
        if m[2] or m[5]:
            close({tag}, set() if tag not in INLINE else SCOPES)
            continue
        if tag in VOID:
            continue
        if tag in ("article", "main"):  # a part before it that was never closed ends here
            while any(x.tag in OUTSIDE for x in stack):
                stack.pop()
        elif tag in CLOSES:
            close(CLOSES[tag], SCOPES - {"div"})
        elif tag not in INLINE:
            close({"p"}, SCOPES)
        top = stack[-1]
        if len(stack) > NESTING:
            stack.pop()
        outside = top.outside or tag in OUTSIDE or tag == "header" and not top.in_article or (bool(attributes) and tag not in ("html", "body") and _names_outside(tag, attributes, top.in_article))
        if tag in INLINE:
            look.append(tag)
            stack.append(_Open(tag, top.path, outside, top.in_article))
        else:
            kind = re.sub(r"[\d\"']+", "", m_[1]).strip() if (m_ := _CLASS.search(attributes)) else ""
            path = next(x for x in reversed(stack) if x.tag not in INLINE).path
            stack.append(_Open(tag, f"{path}/{tag}" + f".{kind}" * bool(kind), outside, top.in_article or tag in ("article", "main")))
    if at < len(page) and not stack[-1].outside:
        held.append(html.unescape(page[at:]))
    end_block()
    inside = [b for b in blocks if b.in_article]
    return inside or blocks


def _short(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def site_templates(pages: DataFrame, url_col: str = "url", html_col: str = "html", threshold: float = THRESHOLD, least_pages: int = LEAST_PAGES) -> DataFrame:
    """(host, nodes): hashes of the paths in each host's merged tree whose importance is below the threshold.

    Pages with the same html count once.
    """

    def nodes(batches):
        for batch in batches:
            rows = set()
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                page_key = _short(page or "")
                for b in page_blocks(page or ""):
                    node = _short(b.path)
                    rows.update(((host, node, page_key, 0, 0), (host, node, page_key, 1, _short(b.look)), (host, node, page_key, 2, _short(b.text))))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True) if rows else [[]] * 5, [pa.string(), *[pa.int64()] * 4], strict=True)], ["host", "node", "page", "kind", "value"])

    seen = pages.select(F.regexp_extract(url_col, _HOST, 1).alias("host"), html_col).mapInArrow(nodes, "host string, node long, page long, kind long, value long").where("host <> ''")
    # Kind 0 counts a node's pages, 1 the pages with each look, 2 the pages with each text.
    spread = seen.distinct().groupBy("host", "node", "kind", "value").agg(F.count("*").alias("c"))
    c, kind = F.col("c"), F.col("kind")
    merged = spread.groupBy("host", "node").agg(
        F.max(F.when(kind == 0, c)).alias("m"),
        F.sum(F.when(kind == 1, c)).alias("looks"),
        F.sum(F.when(kind == 1, c * F.log(c))).alias("alike"),
        F.count(F.when(kind == 2, 1)).alias("texts"),
        F.sum(F.when(kind == 2, F.log(c))).alias("repeats"),
    )
    log_m = F.log("m")
    presentation = (F.log("looks") - F.col("alike") / F.col("looks")) / log_m
    content = 1 - F.col("repeats") / F.col("texts") / log_m
    low = merged.where((F.col("m") >= least_pages) & (F.greatest(presentation, content) < threshold))
    return low.groupBy("host").agg(F.collect_set("node").alias("nodes"))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", threshold: float = THRESHOLD, least_pages: int = LEAST_PAGES) -> DataFrame:
    """(id, url, text) for each page: its article's blocks in order, joined by an empty line.

    White space in a block becomes one space.  A null page counts as empty and
    gives an empty text; a page without a host in its url is judged by its
    markup alone.  Very long pages are read whole.  Template branches go only while they hold less than half of
    the page's text, so a site of near copies keeps its articles.  Repeated rows
    give repeated results; an empty table gives an empty one.
    """
    spark = pages.sparkSession
    path = scratch_dir(spark, "site-templates")
    site_templates(pages, url_col, html_col, threshold, least_pages).write.parquet(path)

    def extract(batches):
        for batch in batches:
            texts = []
            for page, low in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                blocks = page_blocks(page or "")
                if low:
                    low = set(low)
                    kept = [b for b in blocks if _short(b.path) not in low]
                    if 2 * sum(len(b.text) for b in kept) > sum(len(b.text) for b in blocks):
                        blocks = kept
                texts.append("\n\n".join(b.text for b in blocks))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["id", "url", "text"])

    kind = pages.schema[id_col].dataType.simpleString()
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), F.regexp_extract(url_col, _HOST, 1).alias("host"))
    judged = rows.join(spark.read.parquet(path), "host", "left").select("id", "url", "html", "nodes")
    return judged.mapInArrow(extract, f"id {kind}, url string, text string").select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text")
