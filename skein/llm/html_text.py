"""Main text of web pages, with each site's own template removed.

Every element's subtree gets a digest of its tags and text.  Spark counts the
digests over the pages of each host and of each of its sections (the first
part of the path); subtrees that stand on at least half of the different pages
of either are template and are deleted.  Elements that never hold article text
(menus, footers, forms, scripts, adverts, comments and the like) are left out
by their tags, roles and class names, so that a page of a little known host is
cleaned as well.  Inside an article, where names are often made from headings,
only names that clearly mark such elements count.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.staging import broadcast_if_small, staged
from skein.sources.tables import load_table

MIN_TEMPLATE_PAGES, MIN_TEMPLATE_SHARE = 5, 0.5

#: Blocks that hold the running text of an article.
_TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th figcaption".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|title|noscript|iframe|xmp)\b(?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
_MARKS = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[a-z]+")

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub"
    " sup time tt u var wbr math semantics mrow mi mn mo ms mtext mspace mstyle mpadded msup msub msubsup mfrac msqrt"
    " mroot mover munder munderover mmultiscripts".split()
)
_DROPPED_TAGS = set("head nav footer aside form button select option svg annotation annotation-xml template object canvas dialog menu".split())
#: Words in class names, ids and roles that mark what isn't article text.
_DROPPED_MARKS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent"
    " gdpr notice popup modal newsletter subscribe subscription paywall sidebar menu nav navbar navigation breadcrumb"
    " breadcrumbs footer comment comments disqus share sharing social related recommended widget toolbar search login".split()
)
#: Class names, whole or in part, and roles that mark it inside an article too.
_CLEAR_MARKS = set(
    "ad ads advert adverts advertisement sponsored promo newsletter paywall sidebar navbar breadcrumb breadcrumbs disqus gdpr".split()
)
_CLEAR_CLASSES = set(
    "comments comment-list comment-form comments-area share-buttons share-bar social-share social-links sharing-buttons"
    " related-posts related-articles related-stories related-links recommended-articles cookie-notice cookie-banner"
    " cookie-consent search-form search-box login-form subscribe-form nav-menu".split()
)
_CLEAR_ROLES = set("navigation search banner complementary contentinfo dialog alertdialog menu menubar toolbar".split())
_WHOLE_PAGE = {"html", "body", "article", "main"}
#: An opening tag ends an open element of these kinds, up to the nearest container.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_CONTAINERS = set("article main body section div table ul ol dl blockquote td th".split())


class _Element:
    __slots__ = ("tag", "parts", "dropped", "main", "holds_main")

    def __init__(self, tag: str, dropped: bool, main: bool):
        self.tag, self.dropped, self.main = tag, dropped, main
        self.parts: list[str | _Element] = []
        self.holds_main = False


def _is_dropped(tag: str, attributes: str, in_main: bool) -> bool:
    if tag in _DROPPED_TAGS or (tag == "header" and not in_main):
        return True
    if not attributes or tag in {"html", "body"}:
        return False
    named: dict[str, str] = {}
    for m in _MARKS.finditer(attributes):
        named.setdefault(m[1].lower(), (m[2] or m[3] or m[4] or "").lower())
    classes, role = named.get("class", ""), named.get("role", "")
    if tag in _WHOLE_PAGE:
        return not {"comment", "comments", "related", "sponsored"}.isdisjoint(_WORD.findall(classes))
    if in_main:
        names = set(classes.replace("_", "-").split())
        return not (
            _CLEAR_MARKS.isdisjoint(_WORD.findall(classes)) and _CLEAR_CLASSES.isdisjoint(names) and _CLEAR_ROLES.isdisjoint(role.split())
        )
    marks = set(_WORD.findall(" ".join(named.values())))
    return not marks.isdisjoint(_DROPPED_MARKS) or "header" in marks


def parse(page: str) -> _Element:
    """The element tree of a page.  Copes with unclosed, misplaced and cut-off
    tags; what a dropped element holds is kept out of the tree."""
    root = _Element("", False, False)
    path, at = [root], 0
    for m in _TOKEN.finditer(page):
        if m.start() > at and not path[-1].dropped:
            path[-1].parts.append(page[at : m.start()])
        at = m.end()
        if m[3] is None:
            continue
        tag = m[3].lower()
        if m[2]:
            for k in range(len(path) - 1, 0, -1):
                if path[k].tag == tag:
                    del path[k:]
                    break
            continue
        if tag not in _INLINE:
            ended = _ENDS.get(tag, {"p"} if tag != "br" else set())
            for k in range(len(path) - 1, 0, -1):
                if path[k].tag in ended:
                    del path[k:]
                    break
                if path[k].tag in _CONTAINERS:
                    break
        above = path[-1]
        main = above.main or tag in {"article", "main"}
        element = _Element(tag, above.dropped or _is_dropped(tag, m[4], above.main), main)
        if not element.dropped:
            above.parts.append(element)
            if main and not above.main:
                for e in path:
                    e.holds_main = True
        if tag not in _VOID and not m[4].endswith("/"):
            path.append(element)
    if at < len(page) and not path[-1].dropped:
        path[-1].parts.append(page[at:])
    return root


def _walk(element: _Element) -> Iterator[tuple[_Element, bool]]:
    """Every element twice: on the way in (False) and out (True)."""
    stack = [(element, False)]
    while stack:
        e, out = stack.pop()
        yield e, out
        if not out:
            stack.append((e, True))
            stack += [(x, False) for x in reversed(e.parts) if isinstance(x, _Element)]


def subtree_digests(root: _Element) -> dict[int, int]:
    """Digest of every element that holds text, by the element's identity."""
    found: dict[int, int] = {}
    for e, out in _walk(root):
        if out:
            parts = [
                str(found.get(id(x), "")) if isinstance(x, _Element) else " ".join(x.split()) for x in e.parts
            ]
            if any(parts):
                raw = "\0".join([e.tag, *parts]).encode("utf-8", "replace")
                found[id(e)] = int.from_bytes(blake2b(raw, digest_size=8).digest(), "big", signed=True)
    return found


def main_text(root: _Element, templates: set[int]) -> str:
    """The text of the article elements, or of the whole page if it has none,
    without the template subtrees.  Paragraphs and headings of an article stay
    even if many pages share them, as do words that are only set apart inside a
    block, as by <b>.  Blocks are joined by one space."""
    digests = subtree_digests(root) if templates else {}
    parts: list[str] = []

    def visit(only_main: bool) -> None:
        stack: list[str | _Element] = [root]
        while stack:
            e = stack.pop()
            if isinstance(e, str):
                parts.append(e)
            elif (
                e.tag in _INLINE or digests.get(id(e)) not in templates or e.holds_main or e is root
                or e.main and e.tag in _TEXT_BLOCKS
            ):
                inside = [x for x in e.parts if isinstance(x, _Element) or e.main or not only_main]
                gap = [] if e.tag in _INLINE or not e.tag else [" "]
                stack += [*gap, *reversed(inside), *gap]

    visit(root.holds_main)
    return " ".join(html.unescape("".join(parts)).split())


def host_of(url: Column) -> Column:
    """Host name in lower case; empty for a URL without one, or NULL."""
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1), F.lit(""))


def section_of(url: Column) -> Column:
    """First part of a URL's path with its slash; empty without one."""
    return F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]+(/[^/?#]+)", 1), F.lit(""))


def site_templates(pages: DataFrame) -> DataFrame:
    """host, section and ``templates``: the digests of the subtrees that recur
    there.  The section '' stands for the whole host.

    Copies of a page count once, so that an article published many times isn't
    taken for template.  At most twice as many subtrees as an average page has
    can stand on half of the pages, which bounds the lists."""

    def digest(column: pa.Array) -> pa.Array:
        trees = (parse(p.as_py() or "") for p in column)
        return pa.array([sorted(set(subtree_digests(t).values())) for t in trees], pa.list_(pa.int64()))

    different = staged(
        pages.select(
            host_of(F.col("url")).alias("host"), section_of(F.col("url")).alias("section"),
            F.arrow_udf(digest, "array<long>")("html").alias("digests"),
        )
        .where(F.size("digests") > 0).groupBy("host", F.xxhash64("digests").alias("page"))
        .agg(F.first("digests").alias("digests"), F.collect_set("section").alias("sections")),
        "page-digests",
    ).select("host", F.explode(F.array_union(F.array(F.lit("")), "sections")).alias("section"), "digests")
    totals = different.groupBy("host", "section").agg(F.count("*").alias("pages")).where(F.col("pages") >= MIN_TEMPLATE_PAGES)
    return (
        different.select("host", "section", F.explode("digests").alias("digest")).groupBy("host", "section", "digest").agg(F.count("*").alias("n"))
        .where(F.col("n") >= MIN_TEMPLATE_PAGES).join(totals, ["host", "section"])
        .where(F.col("n") >= MIN_TEMPLATE_SHARE * F.col("pages"))
        .groupBy("host", "section").agg(F.collect_set("digest").alias("templates"))
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """All columns and rows, plus ``text``, which replaces a column of that
    name.  Needs url and html; a NULL or empty page has the text ''."""

    def extract(column: pa.Array, of_host: pa.Array, of_section: pa.Array) -> pa.Array:
        rows = zip(column, of_host, of_section)
        return pa.array([main_text(parse(p.as_py() or ""), {*(h.as_py() or ()), *(s.as_py() or ())}) for p, h, s in rows], pa.string())

    templates = staged(site_templates(pages), "site-templates")
    of_host = templates.where("section = ''").select(F.col("host").alias("host_"), F.col("templates").alias("of_host_"))
    of_section = templates.where("section <> ''").select(
        F.col("host").alias("host_"), F.col("section").alias("section_"), F.col("templates").alias("of_section_")
    )
    joined = (
        pages.withColumn("host_", host_of(F.col("url"))).withColumn("section_", section_of(F.col("url")))
        .join(broadcast_if_small(of_host, 50_000), "host_", "left")
        .join(broadcast_if_small(of_section, 50_000), ["host_", "section_"], "left")
    )
    return joined.withColumn("text", F.arrow_udf(extract, "string")("html", "of_host_", "of_section_")).select(
        *(c for c in pages.columns if c != "text"), "text"
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    texts = extract_text(load_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
