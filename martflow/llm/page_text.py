"""Main text of web pages: the blocks that a site's style tree finds important."""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.joins import bounded_broadcast
from martflow.llm.text import stored

# Elements that never hold the text of an article.
ASIDE = {"nav", "header", "footer", "aside", "form", "script", "style", "noscript", "template", "head", "button", "select", "iframe", "svg", "dialog", "menu"}
# Class names, ids and roles that mark menus, notices, adverts and comments, each as a whole.
ASIDE_NAME = re.compile(
    r"(?:[a-z0-9]+[-_])*(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu|modal|nav|navbar|"
    r"navigation|newsletter|notice|popup|promo|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:[-_](?:area|bar|box|container|links|list|section))?"
    r"|(?:social[-_])?(?:share|sharing)(?:[-_](?:buttons|links))?|related(?:[-_](?:articles|links|posts|stories))?|complementary|contentinfo|search",
    re.I,
)
# Elements that hold one piece of text. Their ids often come from its words; they are judged with what surrounds them.
PIECES = {"h1", "h2", "h3", "h4", "h5", "h6", "p", "li", "dt", "dd", "td", "th", "pre", "blockquote", "caption", "figcaption"}
# Elements inside a line of text; all others begin a new block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title"}
# A new block closes an open one of these kinds.
CLOSED_BY_NEXT = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>|([^<]+|<)", re.S)
NAMES = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# On sites with this many pages, a block this alike on all of them is part of the site's frame.
LEAST_PAGES = 4
LEAST_IMPORTANCE = 0.3


class _Element:
    """An open element: its place in the tree, what it lies in, and the text seen in it so far."""

    __slots__ = ("name", "place", "aside", "article", "content", "size")

    def __init__(self, name: str, place: int, aside: tuple | None, article: list | None):
        self.name, self.place, self.aside, self.article = name, place, aside, article
        self.content = self.size = 0

    def add(self, content: int, size: int) -> None:
        self.content, self.size = (self.content * 1_000_003 + content) & _MASK, self.size + size


_MASK = (1 << 63) - 1


def _blocks(page: str) -> tuple[list[tuple[int, str, bool, bool]], dict[int, tuple[int, int]]]:
    """The text blocks of a page in order, and the nodes of its tree. Time grows with the page's length alone.

    Blocks are (place, text, inside an article, set aside), nodes (content, number of blocks) by place, with all that
    lies below. Headings, paragraphs and the like belong to the place that surrounds them. The article of a page
    is its article or main element with the most text of its own. What contains it is never set aside.
    """
    out, text, nodes = [], [], {}
    root = _Element("", 0, None, None)
    open_, counts = [root], Counter()
    # for each article or main element: unlike a comment or advert by name, length of its own text, the asides around it
    articles: list[list] = []
    asides = 0

    def end_block() -> None:
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            inner = open_[-1]
            if inner.article:
                inner.article[1] += len(words)
            inner.add(_number(words), 1)
            out.append((inner.place, words, inner.article is not None, inner.aside))
        text.clear()

    def close(depth: int) -> None:
        while len(open_) > depth:
            done = open_.pop()
            counts[done.name] -= 1
            if open_:
                open_[-1].add(done.content, done.size)
            if done.size and done.name not in PIECES:
                content, size = nodes.get(done.place, (0, 0))
                nodes[done.place] = (content * 1_000_003 + done.content) & _MASK, size + done.size

    at, last_tag = 0, page.rfind(">")
    while match := TOKEN.search(page, at) if at <= last_tag else None:
        at = match.end()
        closing, name, attributes, words = match.groups()
        if words is not None:
            text.append(words)
            continue
        if name is None:
            continue
        name = name.lower()
        if name not in INLINE:
            end_block()
        if closing:
            if counts[name] > 0:
                close(next(i for i in range(len(open_) - 1, -1, -1) if open_[i].name == name))
            continue
        if name in RAW:
            end = re.compile(f"</{name}", re.I).search(page, at)
            at = end.start() if end else len(page)
            continue
        if name in VOID or attributes.endswith("/"):
            continue
        if name in CLOSED_BY_NEXT:
            # an unclosed paragraph also ends the bold or linked text in it
            same = next(i for i in range(len(open_) - 1, -1, -1) if open_[i].name not in INLINE)
            if open_[same].name == name:
                close(same)
        marks = [(kind.lower(), value) for kind, *values in NAMES.findall(attributes) for value in "".join(values).split()] if attributes else []
        named = any(ASIDE_NAME.fullmatch(value) for kind, value in marks if kind != "id" or name not in PIECES)
        # the header of an article holds its headline
        aside = (name in ASIDE and not (name == "header" and counts["article"] > 0)) or (named and name not in ("html", "body", "article", "main"))
        if name not in INLINE or aside:
            around = open_[-1]
            label = " ".join([name, *(value for _, value in marks)])
            element = _Element(name, around.place if name in PIECES else _number(f"{around.place} {label}"), around.aside, around.article)
            if aside:
                asides += 1
                element.aside = (asides, around.aside)
            if name in ("article", "main"):
                element.article = [not named, 0, around.aside]
                articles.append(element.article)
            counts[name] += 1
            open_.append(element)
    if at <= len(page):
        # no tag ends from here on
        text.append(page[at:].partition("<!--")[0])
    end_block()
    close(0)
    around, link = set(), max(articles, key=lambda a: a[:2])[2] if articles else None
    while link:
        around.add(link[0])
        link = link[1]
    return [(place, words, main, bool(aside) and aside[0] not in around) for place, words, main, aside in out], nodes


def _site_frame(nodes: DataFrame) -> DataFrame:
    """Places of low importance per site: ``(host, frame)`` with the hashes of the places.

    The trees of a site's pages are laid over each other. For each place the entropy of its contents, with all below it,
    and of its presentation (how many blocks a page has there), as shares of the highest possible
    one, tell how much pages differ there; a menu or notice that every page repeats has neither. A heading that
    pages share stays, since the text around it differs.
    """
    views = F.explode(F.array(F.struct(F.lit("content").alias("view"), F.col("content").alias("value")), F.struct(F.lit("blocks").alias("view"), F.col("size").alias("value"))))
    seen = nodes.select("host", "place", views.alias("v")).groupBy("host", "place", "v.view", "v.value").agg(F.count("*").alias("n"))
    entropy = F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")
    views = seen.groupBy("host", "place", "view").agg(F.sum("n").alias("pages"), (entropy / F.log(F.sum("n"))).alias("variety"))
    places = views.where(F.col("pages") >= LEAST_PAGES).groupBy("host", "place").agg(F.max("variety").alias("importance"))
    return places.where(F.col("importance") < LEAST_IMPORTANCE).groupBy("host").agg(F.collect_list("place").alias("frame"))


def main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``(page_id, url, text, n_chars)``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. The text is that of the
    article: blocks in page order joined by a space, character references decoded, white space inside
    a block turned into single spaces. Menus, headers, footers, sidebars, forms, notices, adverts,
    comments, scripts and styles are left out by their element or its class, id and role, unless it
    contains the article. Blocks in places of low importance on their site are left out too, inside
    articles as well; only an article of nothing else stays whole, as on a site of equal pages. ``text``
    is empty where nothing is left or ``html`` is NULL; pages without a host are a site of their own
    kind. ``n_chars`` counts code points. Repeated rows stay.
    """
    block = "struct<place: long, text: string>"
    node = "struct<place: long, content: long, size: long>"
    schema = f"page_id long, url string, host string, marked boolean, blocks array<{block}>, nodes array<{node}>"

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # long pages make large results, so they leave in small batches
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                yield pa.RecordBatch.from_pylist([_page(*row.values()) for row in part.to_pylist()], schema=arrow)

    arrow = pa.schema(
        [
            ("page_id", pa.int64()),
            ("url", pa.string()),
            ("host", pa.string()),
            ("marked", pa.bool_()),
            ("blocks", pa.list_(pa.struct([("place", pa.int64()), ("text", pa.string())]))),
            ("nodes", pa.list_(pa.struct([("place", pa.int64()), ("content", pa.int64()), ("size", pa.int64())]))),
        ]
    )
    parsed = stored(pages.select("page_id", "url", "html").mapInArrow(parse, schema), "page-blocks")
    nodes = parsed.select("host", F.explode("nodes").alias("node")).select("host", "node.*")
    frames = stored(_site_frame(nodes), "site-frames")
    joined = parsed.drop("nodes").join(bounded_broadcast(frames), "host", "left")
    kept = F.filter("blocks", lambda b: F.col("frame").isNull() | ~F.array_contains("frame", b["place"]))
    kept = F.when(F.col("marked") & (F.size(kept) == 0), F.col("blocks")).otherwise(kept)
    text = F.array_join(F.transform(kept, lambda b: b["text"]), " ")
    return joined.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def _number(text: str) -> int:
    """A 63-bit number for a text, the same on every machine."""
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big") >> 1


def _page(page_id: int, url: str | None, page: str | None) -> dict:
    """The blocks of a page that may be its main text, and the places of its style tree."""
    found, nodes = _blocks(page or "")
    marked = any(main and not aside for _, _, main, aside in found)
    try:
        host = urlsplit(url or "").hostname or ""
    except ValueError:
        host = ""
    return {
        "page_id": page_id,
        "url": url,
        "host": host,
        "marked": marked,
        "blocks": [{"place": place, "text": text} for place, text, main, aside in found if not aside and main >= marked],
        "nodes": [{"place": place, "content": content, "size": size} for place, (content, size) in nodes.items()],
    }
