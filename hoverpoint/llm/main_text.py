"""Main text of web pages: what is left of a page without its site's template."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverpoint.llm.tables import pages, saved
from hoverpoint.llm.url_rules import host_of

#: A subtree is template if it recurs on so many pages of its host, and on this share of them.
LEAST_PAGES, LEAST_SHARE = 10, 0.005
#: Inside an article it has to be on this share: cells, items and reprinted lists recur there too.
ARTICLE_SHARE = 0.5
#: Hashes of template subtrees that may be broadcast: 64 MB.
MOST_BROADCAST = 8_000_000

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+>|[^>]*(?:>|\Z))""", re.S)
ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "math", "object", "select", "button"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
          "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br"}
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre"}
CONTENT = {"article", "main"}
FURNITURE = {"head", "nav", "aside", "footer", "form", "dialog", "menu"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alertdialog", "form", "menu", "menubar"}
#: Words that name page furniture at the start of a class or id, after any of the words in PLACES.
LABELS = {"ad", "ads", "adsense", "advert", "advertisement", "adverts", "advertising", "alert", "aside", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
          "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
          "pager", "pagination", "popup", "promo", "promotion", "recommended", "related", "respond", "share", "sharing", "sidebar", "signup", "social", "sponsor",
          "sponsored", "subscribe", "toolbar", "widget", "widgets"}
PLACES = {"article", "bottom", "global", "left", "main", "page", "post", "primary", "reader", "right", "secondary", "site", "top", "user"}


class Part(NamedTuple):
    """An element: its kind, the range of text blocks inside it, and the range of its source."""

    kind: str  # content, furniture, header, prose or other
    first: int
    last: int
    begin: int
    end: int


def _kind(tag: str, attributes: str) -> str:
    if tag in FURNITURE:
        return "furniture"
    if attributes and tag not in ("html", "body", "main"):
        for name, *values in ATTRIBUTE.findall(attributes):
            name, value = name.lower(), "".join(values).lower()
            if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "role" and value in ROLES) or (name == "style" and re.search(r"display\s*:\s*none", value)):
                return "furniture"
            for token in value.split() if name in ("class", "id") else ():
                words = [w for w in re.split(r"[-_]+", token) if w]
                while len(words) > 1 and words[0] in PLACES:
                    words.pop(0)
                if words and (words[0] in LABELS and (tag != "article" or words[0].startswith("comment"))):
                    return "furniture"
                if words == ["header"]:
                    return "header"
    return "content" if tag in CONTENT else "header" if tag == "header" else "prose" if tag in PROSE else "other"


def read_page(html: str) -> tuple[list[str], list[Part]]:
    """The text blocks of a page in order, and its block elements.

    Tags needn't be closed: a paragraph or list item ends where the next begins, and an end
    tag closes what is open inside its element. Character references are decoded, white space in a
    block becomes one space, and a line break tag counts as white space.
    """
    blocks, parts, text, stack, at = [], [], [], [], 0

    def flush() -> None:
        if text:
            if block := " ".join("".join(text).split()):
                blocks.append(block)
            text.clear()

    def close(depth: int, end: int) -> None:
        flush()
        while len(stack) > depth:
            _, kind, first, begin = stack.pop()
            if len(blocks) > first:
                parts.append(Part(kind, first, len(blocks), begin, end))

    while tag := TAG.search(html, at):
        if tag.start() > at:
            text.append(unescape(html[at : tag.start()]))
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in RAW:
            if not tag[1] and not tag[0].endswith("/>"):
                end = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.I).search(html, at)
                at = end.end() if end else len(html)
        elif name in INLINE:
            if name == "br":
                text.append(" ")
        elif tag[1]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    close(depth, at)
                    break
            else:
                flush()
        else:
            if stack and stack[-1][0] in PROSE and stack[-1][0] != "blockquote" or stack and name == "li" == stack[-1][0]:
                close(len(stack) - 1, tag.start())
            flush()
            if name not in VOID:
                stack.append((name, _kind(name, tag[3]), len(blocks), tag.start()))
    text.append(unescape(html[at:]))
    close(0, len(html))
    return blocks, parts


def subtree_hashes(html: str, blocks: list[str], parts: list[Part]) -> list[tuple[int, bool, Part]]:
    """The subtrees that a template may consist of: hash, whether it holds half of the page's text or more, and element.

    Paragraphs and headings are content, however often they recur.
    """
    sizes = [0]
    for block in blocks:
        sizes.append(sizes[-1] + len(block))
    return [(xxhash.xxh3_64_intdigest(html[p.begin : p.end].encode("utf-8", "replace")) - (1 << 63), 2 * (sizes[p.last] - sizes[p.first]) >= sizes[-1], p)
            for p in parts if p.kind not in ("content", "prose")]


def main_text(html: str | None, template: set[int] = frozenset(), everywhere: set[int] = frozenset()) -> str:
    """The text of a page's articles, or else of its body, without template and furniture.

    `template` has the hashes of the subtrees that recur on the site, `everywhere` of those among them
    that are on so many pages that they go from articles too. Elements that name
    themselves as menus, notices and the like go too, be they ever so rare, unless an article
    lies in them; so do headers outside articles.
    """
    blocks, parts = read_page(html or "")
    content = [p for p in parts if p.kind == "content"]
    holds = lambda outer, inner: outer.begin < inner.begin and inner.end <= outer.end
    recurring = {p for h, _, p in subtree_hashes(html, blocks, parts)
                 if h in template and (h in everywhere or not any(holds(c, p) for c in content))} if template else set()
    gone = [p for p in parts if p in recurring or (p.kind in ("furniture", "header") and not any(holds(p, c) for c in content)
                                                   and not (p.kind == "header" and any(holds(c, p) for c in content)))]
    stay = [not content] * len(blocks)
    for value, ranges in ((True, content), (False, gone)):
        for p in ranges:
            stay[p.first : p.last] = [value] * (p.last - p.first)
    return "\n".join(b for b, s in zip(blocks, stay) if s)


def _hash_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a in range(0, len(batch), 256):
            part = batch.slice(a, 256)
            rows = [(host, h, half) for host, html in zip(part.column("host").to_pylist(), part.column("html").to_pylist())
                    for h, half in {(h, half) for h, half, _ in subtree_hashes(html, *read_page(html))}]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int64()),
                                              pa.array([int(r[2]) for r in rows], pa.int64())], ["host", "subtree", "half"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a in range(0, len(batch), 256):
            part = batch.slice(a, 256)
            sites: dict[str, tuple[set[int], set[int]]] = {}
            texts = []
            for host, html, *template in zip(part.column("host").to_pylist(), part.column("html").to_pylist(), part.column("template"), part.column("everywhere")):
                if host not in sites:
                    sites[host] = tuple(set(hashes.as_py() or ()) for hashes in template)
                texts.append(main_text(html, *sites[host]))
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(web: DataFrame) -> DataFrame:
    """Extract page_id, url and text from pages with page_id, url and html; one row for each input row.

    Every element subtree is hashed and counted over the pages of its host; those that recur
    on many of them are the site's template and are deleted, from articles only if they are on ARTICLE_SHARE of
    the pages. What holds half of the text or more on most of the pages that have it is content,
    on all of them. The counts are grouped sums, so a host with
    very many pages is no harder than others. A host's template has at most
    1 / LEAST_SHARE times as many subtrees as its average page. It reaches the pages by a broadcast if all templates together are
    small, else by a join that Spark can split. A null or blank page has an empty text. Pages
    whose url is null or has no host count as one site. Other columns are ignored.
    """
    web = web.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    counts = web.where("html is not null").select("host", "html").mapInArrow(_hash_subtrees, "host string, subtree long, half long")
    counts = counts.groupBy("host", "subtree").agg(F.count("*").alias("count"), F.sum("half").alias("halves")).where(2 * F.col("halves") <= F.col("count"))
    sizes = web.groupBy("host").agg(F.count("*").alias("pages"))
    many = F.greatest(F.lit(LEAST_PAGES), LEAST_SHARE * F.col("pages"))
    everywhere = F.when(F.col("count") >= ARTICLE_SHARE * F.col("pages"), F.col("subtree"))
    templates = saved(counts.join(sizes, "host").where(F.col("count") >= many).groupBy("host")
                      .agg(F.collect_list("subtree").alias("template"), F.collect_list(everywhere).alias("everywhere")), "templates")
    total = templates.agg(F.sum(F.size("template") + F.size("everywhere"))).first()[0] or 0
    return (web.join(F.broadcast(templates) if total <= MOST_BROADCAST else templates, "host", "left").select("page_id", "url", "html", "host", "template", "everywhere")
            .mapInArrow(_extract, "page_id long, url string, text string"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_main_text(pages(spark, data_dir)).withColumn("n_chars", F.char_length("text").cast("long"))
