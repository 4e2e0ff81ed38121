"""The main text of web pages, by maximum-scoring subsequences."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from minutebars.llm.common import spread_sample

# Elements whose content is code, data or a control, not text.
RAW = "script|style|noscript|template|svg|iframe|object|canvas|textarea|select|title|annotation-xml|annotation"
# Elements around an article that are never part of it.
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "head"}
# Words in class, id and role attributes that mark such parts.
ASIDE_NAMES = {
    "ad", "ads", "adv", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "masthead", "menu", "modal",
    "nav", "navbar", "navigation", "newsletter", "notice", "notices", "popup", "promo", "promotion", "related", "replies",
    "respond", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# Words that may stand beside these in the whole name of such a part: related-posts, ad-slot-2.
PART_WORDS = {
    "area", "article", "articles", "bar", "block", "bottom", "box", "button", "buttons", "container", "entry", "form", "google", "icons",
    "inline", "js", "left", "links", "list", "page", "post", "posts", "right", "section", "site", "slot", "stories", "top", "unit", "wrapper"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
ARTICLE_NAMES = {"articlebody"}
# End tags may be left out: these start tags end the open elements named, up to a list or table around them.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th", "caption"}}
ENDS |= dict.fromkeys(("thead", "tbody", "tfoot"), {"thead", "tbody", "tfoot", "tr", "td", "th", "caption"})
LISTS = {"ul", "ol", "menu", "dl", "table"}
# These end an open paragraph, up to a cell or button around them.
ENDS_P = HEADINGS | LISTS | set(ENDS) | {
    "address", "article", "aside", "blockquote", "center", "details", "dialog", "dir", "div", "fieldset", "figcaption", "figure", "footer",
    "form", "header", "hgroup", "hr", "main", "nav", "p", "pre", "search", "section", "summary"}
CELLS = {"td", "th", "caption", "table", "button"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "ruby", "rb", "rp", "rt", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr",
          # Parts of formulas.
          "math", "menclose", "merror", "mfrac", "mi", "mmultiscripts", "mn", "mo", "mover", "mpadded", "mphantom", "mroot", "mrow", "ms",
          "mspace", "msqrt", "mstyle", "msub", "msubsup", "msup", "mtable", "mtd", "mtext", "mtr", "munder", "munderover", "semantics"}

# Tags that mostly shape running text.
TEXT_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "figure", "figcaption", "article", "main"} | INLINE - {"a", "label"}

HIDDEN = re.compile(rf"<!--.*?(?:-->|\Z)|<svg\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*/>|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)", re.S | re.I)
TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>|<[a-zA-Z!?/][^<>]*\Z")
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
ID = re.compile(r"""\bid\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


@dataclass
class Block:
    """A run of text between block-level tags."""

    text: str
    words: int
    tags: list[str] = field(default_factory=list)  # block-level ones since the block before
    inner: list[str] = field(default_factory=list)  # inline ones
    article: bool = False


def named(attributes: str) -> set[str]:
    found = " ".join("".join(m) for m in NAMES.findall(attributes))
    return set(re.split(r"[\s_-]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", found).lower())) | set(found.lower().split())


def named_aside(tag: str, attributes: str) -> bool:
    """Whether an element inside an article is marked as no part of it.

    That takes a whole name: ``related-posts``, but not ``related-work``.  Ids of
    headings repeat their text, so they say nothing.
    """
    if tag in HEADINGS:
        attributes = ID.sub("", attributes)
    names = " ".join("".join(m) for m in NAMES.findall(attributes)).split()
    words = [re.split(r"[_-]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", n).lower()) for n in names]
    return any(ASIDE_NAMES & set(w) and all(x in ASIDE_NAMES or x in PART_WORDS or x.isdigit() or not x for x in w) for w in words)


@dataclass
class Element:
    """An open element, and what shows whether it holds the article."""

    name: str
    aside: bool = False
    article: bool = False
    at: int = -1  # where it starts in the page, if its own tag or names mark it
    whole_name: bool = False
    text_before: int = 0
    articles_before: int = 0


def still_open(open_: list[Element], tag: str) -> int:
    """How many of the open elements stay open when ``tag`` starts."""
    keep = len(open_)
    for ends, around in ((ENDS.get(tag), LISTS), ({"p"} if tag in ENDS_P else None, CELLS)):
        for i in range(keep - 1, -1, -1) if ends else ():
            if open_[i].name in ends:
                keep = i
            elif open_[i].name in around:
                break
    return keep


def blocks(page: str) -> list[Block]:
    """The page's text blocks outside the parts that never belong to an article.

    An element that is marked as such a part may still wrap the article, as a
    ``div`` of class ``has-sidebar`` or a form around the whole page do.
    """
    page = HIDDEN.sub(" ", page)
    wrappers: set[int] = set()
    found = list(outer_blocks(page, wrappers))
    return list(outer_blocks(page, wrappers)) if wrappers else found


def outer_blocks(page: str, wrappers: set[int]) -> Iterator[Block]:
    """Text blocks outside marked elements, except those that start in
    ``wrappers``.  If that is empty, it gets the starts of all marked elements that
    hold the article.

    They hold all the page's ``article`` and ``main`` elements, or more than half of
    its text.  If the whole name or the tag says what the element is, it takes both.
    """
    known = set(wrappers)
    open_: list[Element] = []
    marked_parts: list[tuple[int, bool, int, int]] = []  # start, whole name, text, articles
    aside = article = False
    pieces: list[str] = []
    tags: list[str] = []
    inner: list[str] = []
    last = text_read = articles = 0

    def leave(keep: int) -> None:
        for e in open_[keep:]:
            if e.at >= 0:
                marked_parts.append((e.at, e.whole_name, text_read - e.text_before, articles - e.articles_before))
        del open_[keep:]

    def finish() -> Iterator[Block]:
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            yield Block(text, text.count(" ") + 1, tags.copy(), inner.copy(), article)
            tags.clear()
        inner.clear()

    for m in TAG.finditer(page):
        if not aside:
            pieces.append(html.unescape(page[last:m.start()]))
        text_read += m.start() - last
        last = m.end()
        close, name, attributes = (m[1], m[2], m[3]) if m[2] else (m[4], m[5], m[6])
        if not name:
            continue
        name = name.lower()
        if name not in INLINE and not aside:
            yield from finish()
        elif name == "br":
            pieces.append(" ")
        if close:
            if any(name == e.name for e in open_):
                leave(max(i for i, e in enumerate(open_) if e.name == name))
            was, aside, article = aside, *((open_[-1].aside, open_[-1].article) if open_ else (False, False))
            if not was:
                (inner if name in INLINE else tags).append("/" + name)
            continue
        if name not in INLINE and (keep := still_open(open_, name)) < len(open_):
            leave(keep)
            aside, article = (open_[-1].aside, open_[-1].article) if open_ else (False, False)
        if name in VOID or attributes.endswith("/") and name in INLINE:
            if not aside:
                (inner if name in INLINE else tags).append(name)
            continue
        names = named(attributes) if attributes else set()
        whole = bool(names & ASIDE_NAMES) and named_aside(name, attributes)
        marked = bool(names & ASIDE_NAMES) and (not article or whole) and name not in ("html", "body", "main", "article")
        marked = marked or name in ASIDE or name == "header" and not article
        is_aside = marked and m.start() not in known
        is_article = name == "article" or bool(names & ARTICLE_NAMES)
        articles += (is_article or name == "main") and not names & ASIDE_NAMES
        if is_aside and not aside:
            yield from finish()
        elif not aside:
            (inner if name in INLINE else tags).append(name)
        open_.append(Element(name, aside or is_aside, article or is_article, m.start() if is_aside else -1,
                             whole or name in ASIDE and name != "form", text_read, articles))
        aside, article = aside or is_aside, article or is_article
    if not aside:
        pieces.append(html.unescape(page[last:]))
        yield from finish()
    text_read += len(page) - last
    leave(0)
    if not known:
        for start, whole, text, held in marked_parts:
            most, all_held = 2 * text > text_read, 0 < held == articles
            if (most and all_held) if whole else (most or all_held):
                wrappers.add(start)


@dataclass
class TagCosts:
    """What a tag costs, in words: the share of its uses outside labelled
    articles, times ``scale``.  Tags seen rarely stay near ``prior``, or near
    nothing if they mostly shape running text; links start higher."""

    outside: dict[str, float] = field(default_factory=dict)
    uses: dict[str, float] = field(default_factory=dict)
    scale: float = 32.0
    prior: float = 0.025
    weight: float = 5.0

    def cost(self, tag: str) -> float:
        name = tag.strip("/")
        prior = 0.001 if name in TEXT_TAGS else 4 * self.prior if name == "a" else self.prior
        share = (self.outside.get(tag, 0) + prior * self.weight) / (self.uses.get(tag, 0) + self.weight)
        return self.scale * share


def main_text(page: str, costs: TagCosts) -> str:
    """The blocks of the contiguous region with the highest score.

    Words score one each, tags their cost below zero; tags inside a labelled article
    cost nothing.  One pass keeps the best region that ends here and the best so far.
    """
    found = blocks(page)
    best, best_region, score, start = 0.0, (0, 0), 0.0, 0
    inside = False
    for i, block in enumerate(found):
        score -= 0 if inside and block.article else sum(map(costs.cost, block.tags))
        if score <= 0:
            score, start = 0.0, i
        score += block.words - (0 if block.article else sum(map(costs.cost, block.inner)))
        inside = block.article
        if score >= best:
            best, best_region = score, (start, i + 1)
    return "\n\n".join(b.text for b in found[slice(*best_region)])


def learn_tag_costs(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", max_rows: int = 2_000) -> TagCosts:
    """Tag costs from pages that label their article in the markup itself
    (an ``article`` element or ``articleBody`` property), at most ``max_rows``."""
    labelled = pages.where(F.col(html_col).rlike(r"(?i)<article[\s>]|articleBody"))
    some = spread_sample(labelled.select(F.col(id_col).alias("id")).where("id is not null"), "id", max_rows)
    rows = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html")).join(F.broadcast(some), "id").select("html")

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for part in parts:
            for page in part.column(0).to_pylist():
                before = False
                for block in blocks(page or ""):
                    seen.update((tag, block.article and (before or tag[0] != "/")) for tag in block.tags)
                    seen.update((tag, block.article) for tag in block.inner)
                    before = block.article
        yield pa.RecordBatch.from_arrays(
            [pa.array([t for t, _ in seen], pa.string()), pa.array([i for _, i in seen], pa.bool_()),
             pa.array(list(seen.values()), pa.int64())], ["tag", "inside", "n"])

    sums = rows.mapInArrow(count, "tag string, inside boolean, n long").groupBy("tag").agg(
        F.sum("n").alias("uses"), F.sum(F.when(~F.col("inside"), F.col("n")).otherwise(0)).alias("outside"))
    # As many different tags as the bounded sample holds.
    found = sums.where("uses > 1").collect()
    return TagCosts({r["tag"]: r["outside"] for r in found}, {r["tag"]: r["uses"] for r in found})


def extract_text(pages: DataFrame, costs: TagCosts, keep: list[str], html_col: str = "html") -> DataFrame:
    """``keep`` columns, ``text`` and its length ``n_chars`` for every page.

    Menus, headers, footers, sidebars, notices, adverts, forms, code and reader
    comments go first; of the rest the best region stays.  White space inside a
    block is one space, and two newlines join blocks.  Null, empty and wordless
    pages have an empty text.  Repeated rows are each read.
    """
    # Kept columns go under numbers, so their names can't clash with the results'.
    rows = pages.select(*[F.col(c).alias(f"kept {i}") for i, c in enumerate(keep)], F.col(html_col).cast("string").alias("page to read"))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])

    from pyspark.sql.pandas.types import to_arrow_schema
    arrow = to_arrow_schema(schema)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for i in range(0, part.num_rows, 500):
                some = part.slice(i, 500)
                texts = [main_text(page or "", costs) for page in some.column(some.num_columns - 1).to_pylist()]
                columns = [some.column(c) for c in range(some.num_columns - 1)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(texts, arrow.types[-2]), pa.array(map(len, texts), pa.int64(), size=len(texts))],
                    schema=arrow)

    return rows.mapInArrow(run, schema).toDF(*keep, "text", "n_chars")
