"""Main text of web pages, with site templates removed.

A page's element subtrees are hashed. Spark counts each hash over the pages of a host,
and subtrees that recur on most of them are the site's template: they are deleted, as
are elements that never hold main text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arbora.session import read_table

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[(?P<data>.*?)(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s/>][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript template iframe svg math canvas object noframes xmp".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text.
CHROME = RAW | frozenset("head nav header footer aside form button select menu dialog audio video map datalist".split())
#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that an opening tag of the same set closes.
SIBLINGS = ({"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"})
#: Names and words in class, id, role or label that mark parts around the article.
MARKS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus"
    " footer gdpr menu modal nav navbar navigation newsletter notice notices popup promo promoted promotion related replies reply share sharing"
    " sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Those of them that name comments, adverts and sign-ups even as part of a class name inside an article.
INSERTED = frozenset("ad ads advert advertisement adverts comment comments disqus newsletter promo sponsor sponsored subscribe".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: How surely an element is marked: by one word of a name, a whole id or label, or a whole class name, role or tag.
WORD, LABEL, WHOLE = 1, 2, 3
#: Depths from which elements that are not surely marked, and then all, put their content into the element around them.
DEEP, DEEPEST = 200, 400


@dataclass(slots=True)
class Element:
    tag: str
    chrome: bool = False
    children: list[Element | str] = field(default_factory=list)
    digest: int = 0
    #: "main" or "article" if such an element stands inside.
    holds: str = ""
    depth: int = 0


def parse(page: str) -> Element:
    """Tree of a page's elements; unclosed, stray and cut-off tags are tolerated."""
    root = Element("")
    marked: list[tuple[Element, int, int, Element | None]] = []
    open_elements, at, end = [root], 0, len(page)
    while at < end:
        found = _MARKUP.search(page, at)
        text = page[at : found.start() if found else end]
        if text:
            open_elements[-1].children.append(text)
        if not found:
            break
        at = found.end()
        if found["data"]:
            open_elements[-1].children.append(html.escape(found["data"]))
        if not found["tag"]:
            continue
        tag = found["tag"].lower()
        if found["close"]:
            for k in range(len(open_elements) - 1, 0, -1):
                if open_elements[k].tag == tag:
                    del open_elements[k:]
                    if open_elements[-1].depth >= DEEP and tag in BLOCKS:
                        open_elements[-1].children.append(Element("div"))
                    break
                if tag not in BLOCKS and open_elements[k].tag in BLOCKS:
                    break
            continue
        if tag in BLOCKS and open_elements[-1].tag != "" and any(x.tag == "p" for x in open_elements[-3:]):
            while any(x.tag == "p" for x in open_elements[-3:]):
                open_elements.pop()
        for names in SIBLINGS:
            if tag in names and open_elements[-1].tag in names:
                open_elements.pop()
        above = open_elements[-1]
        element = Element(tag, tag in RAW, depth=above.depth + 1)
        mark, inside = (WHOLE, WHOLE) if tag in CHROME else _mark(tag, found["attributes"])
        if above.depth >= (DEEPEST if mark > WORD or tag in ("article", "main") else DEEP) and tag not in RAW | VOID:
            if tag in BLOCKS:
                above.children.append(Element("div"))
            open_elements.append(Element(tag, children=above.children, depth=above.depth))
            continue
        if mark and tag not in RAW:
            around = next((x for x in reversed(open_elements) if x.tag in ("article", "main")), None)
            marked.append((element, mark, inside, around))
        if tag in ("article", "main"):
            for x in open_elements:
                x.holds = "main" if "main" in (tag, x.holds) else tag
        open_elements[-1].children.append(element)
        if tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = close.end() if close else end
        elif tag not in VOID:
            open_elements.append(element)
    _drop_chrome(root, marked)
    return root


def _mark(tag: str, attributes: str) -> tuple[int, int]:
    """How surely an element's attributes say that it is no main text, outside and inside an article; 0 if they don't."""
    if not attributes or tag in ("html", "body", "main", "article"):
        return 0, 0
    mark = inside = 0
    for name, *values in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name == "hidden":
            return WHOLE, WHOLE
        if name in ("class", "id", "role", "aria-label"):
            value = "".join(values).lower()
            if not MARKS.isdisjoint(value.split()) and (name in ("class", "role") or value.strip() in MARKS):
                mark = max(mark, WHOLE if name in ("class", "role") else LABEL)
                if name in ("class", "role") or tag not in HEADINGS and value.strip() in INSERTED:
                    inside = WHOLE
            elif tag not in HEADINGS and not MARKS.isdisjoint(words := re.split(r"[^a-z]+", value)):
                mark = max(mark, WORD)
                if name == "class" and not INSERTED.isdisjoint(words):
                    inside = max(inside, WORD)
    return mark, inside


def _drop_chrome(root: Element, marked: list[tuple[Element, int, int, Element | None]]) -> None:
    """Set ``chrome`` on marked elements, given with their innermost article or main element.

    Inside an article, or a main element without one, only tags, whole class names and
    roles, and names of comments, adverts and sign-ups count. What holds the main element or
    the page's article stays, and so does a form, or an element marked by a single word,
    that holds most of the text.
    """
    unsure, around_articles = [], []
    for element, mark, inside, around in marked:
        if around and (around.tag == "article" or around.holds != "article"):
            mark = inside
        if not mark or element.holds == "main" or element.holds and mark == WORD:
            continue
        if mark == WORD or element.tag == "form" and not element.holds:
            unsure.append(element)
            continue
        element.chrome = True
        if element.holds:
            around_articles.append(element)
    if unsure:
        half = _length(root) / 2
        for element in unsure:
            element.chrome = _length(element) <= half
    # Articles in there are teasers beside the text, or the text itself.
    longest = [(max(map(_length, _outermost(x, "article", in_chrome=True)), default=0), x) for x in around_articles]
    for length, element in sorted(longest, key=lambda x: -x[0]):
        element.chrome = length <= _length(root)


def _length(element: Element) -> int:
    """Characters of text outside chrome."""
    return sum(len(x.strip()) if isinstance(x, str) else 0 if x.chrome else _length(x) for x in element.children)


def _outermost(element: Element, *tags: str, in_chrome: bool = False) -> Iterator[Element]:
    """Outermost elements of some tags, those in chrome only if ``in_chrome``."""
    for child in element.children:
        if isinstance(child, Element) and (in_chrome or not child.chrome):
            if child.tag in tags:
                yield child
            else:
                yield from _outermost(child, *tags, in_chrome=in_chrome)


def digest(element: Element) -> int:
    """Hash each subtree by its tags and text, white space and chrome aside."""
    parts = [element.tag]
    for child in element.children:
        if isinstance(child, str):
            parts.append(" ".join(child.split()))
        elif not child.chrome:
            parts.append(str(digest(child)))
    element.digest = xxhash.xxh3_64_intdigest("\x00".join(parts)) - (1 << 63)
    return element.digest


def _inner(element: Element, prose: bool = False) -> Iterator[Element]:
    """Subtrees that a template may consist of: any outside an article, and containers other than prose inside it."""
    for child in element.children:
        if isinstance(child, Element) and not child.chrome and child.tag not in VOID:
            if not prose and child.tag not in ("html", "body", "main", "article") or prose and child.tag in ("div", "section", "ul", "ol", "table", "figure"):
                yield child
            yield from _inner(child, prose or child.tag in ("main", "article"))


def _parts(root: Element) -> list[Element]:
    """The elements that hold a page's main text, in page order.

    These are all main elements, or else the page. A page whose text stands mostly in
    article elements is narrowed to them and to top headlines.
    """
    mains = list(_outermost(root, "main"))
    if any(map(_length, mains)):
        return mains
    articles = list(_outermost(root, "article"))
    if articles and 2 * sum(map(_length, articles)) > _length(root):
        return list(_outermost(root, "article", "h1"))
    return [root]


def main_text(page: str | None, template: frozenset[int] | set[int] = frozenset()) -> str:
    """Text blocks of the page's main part, joined by blank lines, without chrome and ``template`` subtrees.

    Character references are decoded and white space inside a block becomes one space.
    """
    root = parse(page or "")
    if template:
        digest(root)
        for x in list(_inner(root)):
            x.chrome = x.digest in template
    blocks: list[list[str]] = [[]]

    def walk(x: Element) -> None:
        for child in x.children:
            if isinstance(child, str):
                blocks[-1].append(child)
            elif child.tag == "br":
                blocks[-1].append(" ")
            elif not child.chrome:
                if child.tag in BLOCKS:
                    blocks.append([])
                walk(child)
                if child.tag in BLOCKS:
                    blocks.append([])

    for part in _parts(root):
        blocks.append([])
        walk(part)
    return "\n\n".join(filter(None, (" ".join(html.unescape("".join(x)).split()) for x in blocks)))


#: Parts that each host's pages are dealt to.
HOST_SHARES = 32


def host(url: Column | str) -> Column:
    """Lower-case host of a URL; empty where there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url if isinstance(url, Column) else F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def site_templates(pages: DataFrame, share: float = 0.5, min_pages: int = 5) -> DataFrame:
    """Hashes of subtrees found on at least ``share`` of a host's pages, and ``min_pages``: ``host``, ``template``.

    Pages that are equal but for chrome count once, so an article with many copies is no template.
    At most an average page's subtrees divided by ``share`` can recur so often, which bounds the list of a host.
    """

    @F.arrow_udf("array<long>")
    def subtrees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = []
            for text in texts:
                page = digest(root := parse(text.as_py() or ""))
                found.append([page, *{x.digest for x in _inner(root)}])
            yield pa.array(found, pa.list_(pa.int64()))

    found = pages.select(host("url").alias("host"), subtrees("html").alias("subtrees"))
    distinct = found.groupBy("host", F.col("subtrees")[0].alias("page")).agg(F.first("subtrees").alias("subtrees"))
    # A page counts under the hash 0 in place of its own, which gives the host's number of pages.
    seen = distinct.select("host", F.explode(F.concat(F.array(F.lit(0).cast("long")), F.slice("subtrees", 2, F.size("subtrees")))).alias("subtree"))
    counts = seen.groupBy("host", "subtree").count().where(F.col("count") >= min_pages)
    totals = counts.where("subtree = 0").select("host", F.col("count").alias("pages"))
    often = counts.where("subtree != 0").join(totals, "host").where(F.col("count") >= share * F.col("pages"))
    return often.groupBy("host").agg(F.collect_list("subtree").alias("template"))


def extract_text(pages: DataFrame, column: str = "text") -> DataFrame:
    """Add the main text of every page's whole ``html``; a column of that name is replaced.

    Null or empty pages give an empty text. Pages without a readable URL share one host.
    Repeated rows stay.
    """

    @F.arrow_udf("string")
    def text(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, templates in batches:
            yield pa.array([main_text(t, set(x or ())) for t, x in zip(texts.to_pylist(), templates.to_pylist())], pa.string())

    # Each host's list goes to several tasks, so that one large host does not fill a single one.
    share = F.explode(F.sequence(F.lit(0), F.lit(HOST_SHARES - 1))).alias("_share")
    templates = site_templates(pages).select(F.col("host").alias("_host"), F.col("template").alias("_template"), share)
    keyed = pages.withColumns({"_host": host("url"), "_share": F.pmod(F.xxhash64("url", "html"), F.lit(HOST_SHARES)).cast("int")})
    joined = keyed.join(templates, ["_host", "_share"], "left")
    return joined.withColumn(column, text("html", "_template")).drop("_host", "_share", "_template")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages and its length in characters."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
