"""The main text of web pages, with the help of wrappers inferred from each host's pages.

A wrapper is a union-free expression for a host's template: tags, optional parts, repeated parts and text
slots. Pages are aligned tag by tag, parent by parent. A part that only some pages have becomes optional, one
that follows itself becomes repeated, and text that differs becomes a slot, while text that all pages share
stays constant. Folding repeats this way makes the result independent of the order in which pages are
aligned, so a host's pages are aligned on many machines at once and a very large host is no hot spot: the
wrapper is an aggregation over (host, place in the template).

The wrapper tells the template's constant texts and the part that holds most of the running text. An article
element is a hint only: where more text stands outside of it in that part, it is a teaser.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layercake.llm.shared import cut, free_name
from layercake.sources.tables import read_table

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|</([a-zA-Z][^\s/>]*)[^>]*>"""
    r"""|<([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)>""",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

RAW_TEXT = frozenset("script style textarea title noscript template iframe xmp noembed noframes".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s samp small "
    "span strike strong sub sup time tt u var wbr img picture source".split()
)
SPACING = frozenset("br td th".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What a new tag ends, if it is still open.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "option": {"option"}}
#: Tags whose text is never the article's.
APART = frozenset("nav aside footer header form menu dialog button select datalist svg canvas audio video object map head".split())
#: Words in class, id or role that mark such parts.
APART_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "notice notification alert popup modal overlay sidebar widget related recommended share sharing social menu "
    "navigation nav navbar breadcrumb breadcrumbs footer header masthead newsletter subscribe subscription login "
    "signup search pagination pager complementary contentinfo".split()
)
COMMENT_NAMES = frozenset("comment comments commentlist disqus replies respond discussion".split())
ARTICLE_NAMES = frozenset("article main".split())
CONSTANT_PAGES = 5  # pages that must share a text before it counts as part of the template
REGION_SHARE = 0.8
BROADCAST_BYTES = 64 << 20  # regions up to this size go to the pages; beyond it both are shuffled by host
#: Tags that hold pieces of an article, and so never the whole of it.
PIECES = "p|h[1-6]|ul|ol|dl|li|dt|dd|pre|blockquote|figure|figcaption|table|thead|tbody|tfoot|tr|caption"
#: Places of text that articles may well share: headings, and pieces that the template doesn't single out by a class.
SHAREABLE = rf"/(h[1-6](\..*)?|{PIECES})$"


class Block:
    """A block of text: its place in the template, its text, how much of it is links, and what it belongs to."""

    __slots__ = ("article", "links", "path", "text", "within")

    def __init__(self, path: str, text: str, links: int, within: str, article: str):
        self.path, self.text, self.links, self.within, self.article = path, text, links, within, article


def blocks(page: str | None) -> Iterator[Block]:
    """The blocks of a page in order; ``within`` is empty, or says why the block isn't article text."""
    page = page or ""
    # Open elements: tag, place, reason to leave the text out, enclosing article or main element.
    stack: list[tuple[str, str, str, str]] = [("", "", "", "")]
    parts: list[str] = []
    links = at = in_link = 0

    def flush() -> Block | None:
        nonlocal links
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        found = Block(stack[-1][1], text, links, stack[-1][2], stack[-1][3]) if text else None
        links = 0
        return found

    while True:
        token = TOKEN.search(page, at)
        text = page[at : token.start() if token else len(page)]
        if text:
            parts.append(text)
            links += len(text) * bool(in_link)
        if not token:
            break
        at = token.end()
        end, start = (token[1] or "").lower(), (token[2] or "").lower()
        tag = end or start
        if not tag:
            continue
        if start in RAW_TEXT and not token[0].endswith("/>"):
            closing = re.compile(rf"</{re.escape(start)}\s*>", re.IGNORECASE).search(page, at)
            at = closing.end() if closing else len(page)
            continue
        if tag in SPACING:
            parts.append(" ")
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = not end
            continue
        if found := flush():
            yield found
        in_link = 0
        if end:
            open_at = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == end), 0)
            if open_at:
                del stack[open_at:]
        elif start not in VOID:
            if stack[-1][0] == "p":
                stack.pop()
            while stack[-1][0] in ENDS.get(start, ()):
                stack.pop()
            stack.append(_opened(stack[-1], start, token[3] or ""))
    if found := flush():
        yield found


def _opened(parent: tuple[str, str, str, str], tag: str, attributes: str) -> tuple[str, str, str, str]:
    """The stack entry of an element below ``parent``."""
    _, path, within, article = parent
    names: list[str] = []
    for m in ATTRIBUTE.finditer(attributes):
        names += (m[2] or m[3] or m[4] or "").split()
    words = [[w.lower() for w in NAME.findall(name)] for name in names]
    marks = {w for own in words for w in (own[:1] + own[-1:])}  # "post-comments", but not "has-sidebar-left"
    label = f"{tag}.{'-'.join(words[0])}" if words and words[0] else tag
    if path.rpartition("/")[2] != label:  # elements nested in their own kind are one place
        path = f"{path}/{label}"
    if marks & COMMENT_NAMES:
        within = "comments"
    elif (tag in ARTICLE_NAMES or "main" in marks) and within in ("", "form", "named"):
        # A form or a styled box around a whole page doesn't make its article less of one.
        within = "named" if marks & APART_NAMES else ""
        article = "article" if tag == "article" or article == "article" else "main"
    elif not within:
        if tag in APART and not (tag == "header" and article):
            within = "form" if tag == "form" else tag
        elif marks & APART_NAMES and tag not in ("html", "body") and not (article and marks & APART_NAMES <= {"header"}):
            within = "named"
    return tag, path, within, article


def host_of(url: str) -> Column:
    """The host of a URL in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def infer_wrappers(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """The text places of each host's template.

    Columns: ``host``, ``path`` (tags with their first class, from the root), ``pages`` that have the place,
    ``optional`` (some pages lack it), ``repeated`` (a page has it more than once), ``constant`` (all pages
    have the same text there, and it is no heading or plain piece of text that articles may share), ``apart`` (never article text), ``characters`` and those in ``links``.
    """

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                own: dict[str, list] = {}
                for b in blocks(content.as_py()):
                    place = own.setdefault(b.path, [0, xxhash.xxh64(), bool(b.within), 0, 0])
                    place[0] += 1
                    place[1].update(b.text + "\n")
                    place[3] += len(b.text)
                    place[4] += min(b.links, len(b.text))
                rows += [(host, path, n, h.intdigest() >> 1, apart, size, links) for path, (n, h, apart, size, links) in own.items()]
                if own:
                    rows.append((host, "", 1, 0, True, 0, 0))
            kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 7, kinds)],
                names=["host", "path", "times", "content", "apart", "characters", "links"],
            )

    found = pages.select(host_of(url).alias("host"), F.col(f"`{page}`").cast("string")).mapInArrow(
        places, "host string, path string, times long, content long, apart boolean, characters long, links long"
    )
    merged = found.groupBy("host", "path").agg(
        F.count("*").alias("pages"), F.max("times").alias("times"), F.min("content").alias("low"), F.max("content").alias("high"),
        F.max("apart").alias("apart"), F.sum("characters").alias("characters"), F.sum("links").alias("links"),
    )
    whole = F.max("pages").over(Window.partitionBy("host"))
    return merged.select(
        "host", "path", "pages", (F.col("pages") < whole).alias("optional"), (F.col("times") > 1).alias("repeated"),
        ((F.col("low") == F.col("high")) & (F.col("pages") >= CONSTANT_PAGES) & ~F.col("path").rlike(SHAREABLE)).alias("constant"),
        "apart", "characters", "links",
    ).where("path != ''")


def text_regions(wrappers: DataFrame) -> DataFrame:
    """Per host the innermost container with most of the running text, and the template's constant places."""
    running = F.when(F.col("apart") | F.col("constant"), 0).otherwise(F.col("characters") - F.col("links"))
    steps = F.split("path", "/")
    above = F.transform(
        F.sequence(F.lit(1), F.size(steps)),
        lambda k: F.struct(F.array_join(F.slice(steps, F.lit(1), k), "/").alias("part"), (k < F.size(steps)).alias("holds")),
    )
    parts = wrappers.select("host", running.alias("running"), F.explode(above).alias("above")).groupBy("host", "above.part").agg(
        F.sum("running").alias("running"), F.max("above.holds").alias("holds")
    )
    parts = parts.where(F.col("holds") & ~F.col("part").rlike(rf"/({PIECES})(\.|/|$)"))
    most = F.max("running").over(Window.partitionBy("host"))
    region = parts.withColumn("most", most).where((F.col("running") >= REGION_SHARE * F.col("most")) & (F.col("most") > 0))
    region = region.groupBy("host").agg(F.max_by("part", F.struct(F.size(F.split("part", "/")), "part")).alias("region"))
    constant = wrappers.where("constant").groupBy("host").agg(
        F.collect_set("path").alias("constant"), F.collect_set(F.when(~F.col("optional"), F.col("path"))).alias("always")
    )
    return region.join(constant, "host", "full")


def main_text(page: str | None, region: str | None = None, constant: tuple[str, ...] = (), always: tuple[str, ...] = ()) -> str:
    """The article's blocks, two line ends apart.

    An article element decides, unless the host's text region has more text outside of it; else a main element;
    else the region without constant texts; and if the page has nothing there, all that isn't set apart.
    Constant texts that every page of the host has (``always``) are left out of articles too.
    """
    whole = [b for b in blocks(page) if not b.within]
    left = [b for b in whole if b.path not in always] or whole
    inside = [b for b in left if region is not None and f"{b.path}/".startswith(f"{region}/") and b.path not in constant]
    article = [b for b in left if b.article == "article"]
    if article and _running(b for b in inside if b.article != "article") > _running(article):
        return "\n\n".join(b.text for b in inside)
    for chosen in (
        article,
        [b for b in whole if b.article == "article"],
        [b for b in left if b.article],
        inside,
        [b for b in left if 2 * b.links <= len(b.text)],
    ):
        if chosen:
            return "\n\n".join(b.text for b in chosen)
    return ""


def _running(some: Iterable[Block]) -> int:
    """Characters outside links."""
    return sum(max(0, len(b.text) - b.links) for b in some)


def extract_text(pages: DataFrame, url: str = "url", page: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page in ``into`` (replaced if it exists).

    All rows and other columns stay. A null or empty page, and one without article text, gives an empty
    text. Pages without a host are a host of their own. ``pages`` is read twice.
    """
    host, region, constant, always = (free_name(pages, name) for name in ("host", "region", "constant", "always"))
    regions = cut(text_regions(cut(infer_wrappers(pages, url, page))).toDF(host, region, constant, always))
    size = regions.agg(F.sum(F.length(F.to_json(F.struct("*"))) + 64)).first()[0] or 0
    regions = F.broadcast(regions) if size <= BROADCAST_BYTES else regions

    def texts(own: pa.Array, parts: pa.Array, fixed: pa.Array, everywhere: pa.Array) -> pa.Array:
        rows = zip(own, parts.to_pylist(), fixed.to_pylist(), everywhere.to_pylist())
        return pa.array([main_text(content.as_py(), part, tuple(c or ()), tuple(e or ())) for content, part, c, e in rows], pa.string())

    texts.__annotations__ = dict.fromkeys(("own", "parts", "fixed", "everywhere", "return"), pa.Array)
    found = F.arrow_udf(texts, "string").asNondeterministic()(
        F.col(f"`{page}`").cast("string"), F.col(region), F.col(constant), F.col(always)
    )
    return pages.withColumn(host, host_of(url)).join(regions, host, "left").withColumn(into, found).drop(host, region, constant, always)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    texts = extract_text(read_table(spark, root, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
