"""Extract the main text of web pages by deducing each host's page template.

A page is read as tokens: its elements, told apart by their path of tags and classes, and its
blocks of text, told apart by their path and what they say. Tokens that occur equally often on
every page share an occurrence vector and form an equivalence class. The class found once on
each page is the template's frame; classes that repeat nest inside its elements. Text that
comes with each element of a class belongs to the template, and what remains are the slots:
all of them make up the article, but for those whose names say that they stand beside it.
Vectors are compared by a random projection that adds up over pages, so a host of any size is
summed in parts and never gathered.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from zlib import crc32

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.tables import store, text_slices
from emporium.llm.url_filters import url_parts

ATTRIBUTES = r"(?:=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+)?+|[^>=]++)*+"
"""What stands between a tag's name and its end. As in browsers, only quotes after an equals sign hide a ``>``."""
MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title)\b{ATTRIBUTES}>.*?(?:</\1\b[^>]*>|\Z)|<(/?)([a-z][a-z0-9]*)({ATTRIBUTES})>|<[!?/][^>]*>", re.I | re.S)
ATTRIBUTE = re.compile(r"([^\s/=]++)\s*+(?:=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|(\S*+)))?+")
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
ENDS_ITSELF = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
"""Elements that an opening tag closes although their own end tag is missing."""
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "head"}
ASIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "footer", "masthead", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo", "promotion", "related", "share", "sharing", "sidebar", "social", "sponsored", "subscribe", "widget"}
"""Elements, and words of class, id or role, that hint at what isn't part of an article."""
WORD_ENDS = re.compile(r"[_-]+")
PLACES = {"area", "bar", "block", "bottom", "box", "container", "global", "inner", "left", "links", "list", "main", "outer", "page", "primary", "right", "secondary", "section", "site", "slot", "top", "wrapper"}
"""Words that may stand beside a hint in a name: ``site-footer`` is one, but not ``has-sidebar`` or ``related-work``."""
CONTENT = {"article", "body", "html", "main", "blockquote", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "table"}
"""Elements whose names are no hint."""
HEADING = re.compile(r"/h[1-6](?![^./])")
BELOW_HEADING = re.compile(r"(?:/(?:p|ul|ol|dl|table|blockquote|figure|pre)(?![^./]).*)?", re.S)
"""Where in a path a heading stands, and what may follow the heading's parent in the path of the text below it."""
LEAST_ARTICLE = 200
"""Next to text without hints, an element needs so many characters to overrule its hint."""


class Element:
    """An open element: its path, the innermost element from it outwards that has a hint, and the next one."""

    __slots__ = ("tag", "path", "link", "hinted", "outer", "headed")

    def __init__(self, tag: str, attributes: str, parent: Element | None) -> None:
        names = " ".join(sorted({w for name, *value in ATTRIBUTE.findall(attributes) if name.lower() in ("class", "id", "role") for w in "".join(value).lower().split()})) if attributes else ""
        own = f"{tag}.{names}" if names else tag
        self.tag, self.path = tag, f"{parent.path}/{own}" if parent else own
        self.link = tag == "a" or bool(parent and parent.link)
        named = bool(names) and tag not in CONTENT and any(w & ASIDE_NAMES and w <= ASIDE_NAMES | PLACES for w in map(set, map(WORD_ENDS.split, names.split())))
        header = tag == "header" and "/article" not in self.path and "/main" not in self.path
        self.outer = parent.hinted if parent else None
        self.hinted = self if tag in ASIDE or named or header else self.outer
        self.headed = False
        if tag == "h1" and self.hinted and self.hinted.tag == "header":
            self.hinted.headed = True


def text_key(path: str, text: str) -> int:
    """A 64-bit hash of a text and its place."""
    return xxhash.xxh64_intdigest(f"{path}\n{text}".encode()) - (1 << 63)


def beside_article(blocks: list[tuple[Element, str]]) -> list[bool]:
    """For each block, whether hints place it beside the article.

    A hint does not count for elements of one path that hold most of the page's text outside links,
    nor for a header with the headline.
    """
    chars: dict[str, int] = defaultdict(int)
    total, least = 0, 0
    for element, text in blocks:
        if not element.link:
            total += len(text)
            around = element.hinted
            if not around:
                least = LEAST_ARTICLE
            while around:
                chars[around.path] += len(text)
                around = around.outer

    def is_beside(element: Element) -> bool:
        around = element.hinted
        while around:
            if not around.headed and (chars[around.path] < least or 2 * chars[around.path] <= total):
                return True
            around = around.outer
        return False

    return [is_beside(element) for element, _ in blocks]


def parse(page: str) -> tuple[list[str], list[tuple[Element, str]]]:
    """Paths of all elements, and each block of text with the element that holds it.

    Text in scripts, styles and comments is skipped. Inline elements do not end a block.
    """
    root = Element("page", "", None)
    stack, paths, blocks, held, at = [root], [], [], [], 0

    def end_block() -> None:
        if held:
            if text := " ".join(unescape("".join(t for _, t in held)).split()):
                blocks.append((block_of(held), text))
            held.clear()

    for m in MARKUP.finditer(page):
        if m.start() > at:
            held.append((stack[-1], page[at : m.start()]))
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if m[2]:
            if tag not in INLINE:
                end_block()
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                del stack[depth:]
            continue
        if tag in VOID:
            if tag == "br":
                held.append((stack[-1], " "))
            elif tag == "hr":
                end_block()
            continue
        if tag not in INLINE:
            end_block()
            while stack[-1].tag in INLINE:
                stack.pop()
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in ENDS_ITSELF.get(tag, ()):
                    del stack[i:]
                    break
                if stack[i].tag not in INLINE:
                    break
        stack.append(Element(tag, m[4] or "", stack[-1]))
        paths.append(stack[-1].path)
    if at < len(page):
        held.append((stack[-1], page[at:]))
    end_block()
    return paths, blocks


def block_of(held: list[tuple[Element, str]]) -> Element:
    """The element of a block: the first that has text outside links, else the first with text."""
    texts = [e for e, t in held if not t.isspace()]
    return next((e for e in texts if not e.link), texts[0] if texts else held[0][0])


def page_tokens(pages: DataFrame) -> DataFrame:
    """For each ``host``, element ``path`` and ``text`` (NULL for the element itself): pages, occurrences and vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            sums: dict[tuple[str, str, int | None], list[int]] = defaultdict(lambda: [0, 0, 0])
            for i, host, page in zip(*(batch.column(c).to_pylist() for c in ("page_id", "host", "html")), strict=True):
                paths, blocks = parse(page or "")
                place = crc32(str(i).encode()) | 1
                tokens = Counter((host, path, None) for path in ["page", *paths])
                tokens.update((host, e.path, text_key(e.path, t)) for e, t in blocks)
                for token, n in tokens.items():
                    own = sums[token]
                    own[0] += 1
                    own[1] += n
                    own[2] += n * place
            columns = [*zip(*sums, strict=True), *zip(*sums.values(), strict=True)] if sums else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string()] * 2 + [pa.int64()] * 4, strict=True)], ["host", "path", "text", "pages", "n", "vector"])

    parts = pages.mapInArrow(run, "host string, path string, text long, pages long, n long, vector long")
    return parts.groupBy("host", "path", "text").agg(*(F.sum(c).alias(c) for c in ("pages", "n", "vector")))


def template_texts(tokens: DataFrame, min_pages: int = 4) -> DataFrame:
    """For each ``host``, the ``fixed`` texts of its template, as sorted keys.

    A text is the template's if it comes equally often with every element of a path around it, on
    at least ``min_pages`` pages and half of the host's.
    """
    whole = tokens.where((F.col("path") == "page") & F.col("text").isNull() & (F.col("pages") >= min_pages)).select("host", F.col("pages").alias("all_pages"))
    common = tokens.where(F.col("pages") >= min_pages).join(whole, "host").where("2 * pages >= all_pages")
    steps = F.split("path", "/")
    around = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda k: F.array_join(F.slice(steps, 1, k), "/"))
    texts = common.where("text IS NOT NULL").select("host", "text", "pages", F.col("n").alias("times"), F.col("vector").alias("sum"), F.explode(around).alias("path"))
    elements = common.where("text IS NULL").select("host", "path", "pages", "n", "vector")
    nested = texts.join(elements, ["host", "path", "pages"]).where("times % n = 0 AND sum = vector * (times DIV n)")
    return nested.groupBy("host").agg(F.array_sort(F.collect_set("text")).alias("fixed"))


def without_template(blocks: list[tuple[Element, str]], fixed: set[int]) -> list[tuple[Element, str]]:
    """The blocks that are not the template's.

    Articles of a host may share headings, such as "Introduction". These stay where text of the page's
    own stands right below them.
    """
    kept, below = [], None
    for element, text in reversed(blocks):
        heading = HEADING.search(element.path)
        if text_key(element.path, text) not in fixed:
            kept.append((element, text))
            below = below if heading else element.path
        elif not heading:
            below = None
        elif below and below.startswith(parent := element.path[: heading.start()]) and BELOW_HEADING.fullmatch(below, len(parent)):
            kept.append((element, text))
    return kept[::-1]


def article(page: str, fixed: set[int]) -> str:
    """The blocks of a page that are neither the template's nor beside the article, one to a line."""
    blocks = parse(page)[1]
    own = without_template(blocks, fixed) if fixed else blocks
    # Where nearly all text is on every page, the pages are copies of one article.
    if 10 * sum(len(t) for _, t in own) < sum(len(t) for (_, t), beside in zip(blocks, beside_article(blocks), strict=True) if not beside):
        own = blocks
    return "\n".join(t for (_, t), beside in zip(own, beside_article(own), strict=True) if not beside)


def extract_text(pages: DataFrame) -> DataFrame:
    """The article of every page (``page_id``, ``url``, ``html``) as plain text.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``. Blocks stand in page order, one to a line.
    Text that the template of a host repeats is left out, but for headings above a page's own text, and so are menus, headers, footers,
    sidebars, notices, adverts, forms and comments, unless what is named so holds most of the
    page's text. A NULL or empty page has an empty text. Pages without a host are taken as one
    host; repeated rows come out as often as they come in.
    """
    host, _ = url_parts("url")
    own = pages.select("page_id", "url", "html", host.alias("host"))
    fixed = store(template_texts(store(page_tokens(own), "page-tokens")), "template-texts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = [article(page or "", set(keys or ())) for page, keys in zip(batch.column("html").to_pylist(), batch.column("fixed").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    ids = pages.schema["page_id"].dataType.simpleString()
    found = own.join(fixed, "host", "left").select("page_id", "url", "html", "fixed").mapInArrow(run, f"page_id {ids}, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))
