"""Main text of web pages by wrapper induction.

Pages of one host share a wrapper: text that keeps standing in the same slot belongs to it,
slots whose text varies hold content. A slot is a kind of block at a place in the element
tree. Texts are counted over the distinct contents of a host, so an article that a host
shows many times isn't taken for its wrapper. Elements that say themselves what they are
(menus, footers, adverts, forms, comments) never enter a tree.
"""

from __future__ import annotations

import hashlib
import html
import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm import dedup
from attrition.session import cut_lineage, scratch_path

#: Text is constant when it is on this share of the contents that have its slot, and on so many at least.
CONSTANT_SHARE, CONSTANT_PAGES = 0.6, 5
#: Up to this size in total, wrappers are sent to every executor.
BROADCAST_BYTES = 16 << 20

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S
)
_RAW = frozenset("script style textarea title noscript iframe template xmp noembed noframes".split())
_SKIP = frozenset("nav footer aside form head button select option label dialog svg canvas audio video object menu".split())
_BLOCK = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hgroup "
    "hr li main ol p pre search section summary table tbody tfoot thead tr ul caption".split()
)
_TREE = frozenset("article blockquote div dl header main ol section table ul figure details".split())
_SPACE = frozenset("br td th img wbr".split())
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
_KIND = re.compile(r"""(?<![\w-])(?:class|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
_NOT_CONTENT = re.compile(
    r"(?!(?:has|with|without|no|is)[-_])(?:[a-z0-9]+[-_]+){0,2}(?:ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|"
    r"promos?|promotions?|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|sidebar|complementary|menu|nav|"
    r"navbar|navigation|breadcrumbs?|toolbar|footer|contentinfo|masthead|comments?|respond|replies|disqus|share|sharing|"
    r"social|related|recommended|newsletter|subscribe|subscription|signup|login|search|pagination|pager|widget)"
    r"(?:[-_]+[a-z0-9]+){0,2}", re.I
)
_NOT_ARTICLE = re.compile(r"(?:ads?|adverts?|sponsored|comments?)(?:[-_][a-z0-9]+)?", re.I)


def parse(page: str) -> tuple[list, bool]:
    """The tree of a page's possible content, and whether the page marks its article.

    A node is [key, children]; a leaf is [key, text]. An element's key is its tag and those
    of its class and role names that have no digits, as numbers tell pages apart. Text is decoded, its white space
    is single spaces, and a leaf never spans two blocks. Tags may be unclosed or crossed.
    """
    root: list = ["body", []]
    stack: list[tuple[str, list | None]] = [("", root)]  # tag and node; None below what isn't content
    text: list[str] = []
    leaf, at, marked, articles = "body", 0, False, 0

    def flush() -> None:
        if text:
            if said := " ".join(html.unescape("".join(text)).split()):
                node = next(n for _, n in reversed(stack) if n is not None)
                node[1].append([f"#{leaf}", said])
            text.clear()

    while True:
        found = _TOKEN.search(page, at)
        if stack[-1][1] is not None and (found.start() if found else len(page)) > at:
            text.append(page[at : found.start() if found else len(page)])
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag in _SPACE:
            text.append(" ")
        if found[1]:
            if tag in _BLOCK or tag in _SKIP:
                flush()
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k][0] == tag:
                        articles -= sum(t == "article" and n is not None for t, n in stack[k:])
                        del stack[k:]
                        break
                leaf = "body"
            continue
        if tag in _RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag not in _BLOCK and tag not in _SKIP:
            continue
        flush()
        leaf = tag
        if tag == "hr":
            continue
        if stack[-1] == ("p", None):  # a paragraph ends where the next block begins
            stack.pop()
        if tag in ("article", "main"):  # ends a menu or page header that was left open
            while len(stack) > 1 and stack[-1][1] is None and stack[-1][0] in ("nav", "header", "head", "ul", "li"):
                stack.pop()
        names = _names(_NAMED, found[3]) if found[3] else []
        unwanted = _NOT_ARTICLE if tag == "article" else _NOT_CONTENT
        if (
            stack[-1][1] is None or tag in _SKIP or tag == "header" and not articles or tag == "article" and articles
            or any(unwanted.fullmatch(n) for n in names)
        ):
            stack.append((tag, None))
        elif tag in _TREE:
            kinds = [n for n in _names(_KIND, found[3]) if not re.search(r"\d", n)] if names else []
            node = [" ".join([tag, *kinds]), []]
            stack[-1][1][1].append(node)
            stack.append((tag, node))
            articles += tag == "article"
            marked |= tag == "article"
    flush()
    return root, marked


def _names(pattern: re.Pattern, attributes: str) -> list[str]:
    return sorted({x for m in pattern.finditer(attributes) for x in "".join(m.groups("")).split()})


def _key(*parts: str) -> int:
    joined = "\0".join(parts).encode("utf-8", "replace")
    return int.from_bytes(hashlib.blake2b(joined, digest_size=8).digest(), "little", signed=True)


def blocks(tree: list) -> Iterator[tuple[str, bool, tuple[str, str]]]:
    """(text, whether inside an article, slots) of a tree's leaves in page order.

    A leaf has two slots, its path with the names of the elements and that of the tags alone:
    names tell layouts apart, but may also differ from page to page. A path is kept as a hash,
    so that deeply nested pages take no more time for each element than others.
    """

    def enter(node: list, inside: bool, named: str, bare: str) -> tuple[Iterator, bool, str, str]:
        tag = node[0].split(" ")[0]
        return iter(node[1]), inside or tag == "article", f"{_key(named, node[0]):x}/", f"{_key(bare, tag):x}>"

    open_nodes = [enter(tree, False, "", "")]
    while open_nodes:
        children, inside, named, bare = open_nodes[-1]
        child = next(children, None)
        if child is None:
            open_nodes.pop()
        elif child[0][0] == "#":
            yield child[1], inside, (named + child[0], bare + child[0])
        else:
            open_nodes.append(enter(child, inside, named, bare))


def content(tree: list, marked: bool, wrapper: frozenset[int] = frozenset()) -> list[str]:
    """The blocks of a page that its host's wrapper doesn't hold, in page order.

    If the page marks its article, only blocks inside it count.
    """
    return _outside(blocks(tree), marked, wrapper)


def _outside(leaves: Iterable, marked: bool, wrapper: frozenset[int]) -> list[str]:
    return [
        text for text, inside, slots in leaves
        if (inside or not marked) and not (wrapper and any(_key(s, text) in wrapper for s in slots))
    ]


def host(url: str = "url"):
    """The host of a page's address in lower case; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def _outline(page: pa.Array) -> pa.Array:
    """A hash of each page's texts, and its distinct texts by slot: hashes of the slot and of both."""
    keys, found = [], []
    for p in page:
        leaves = list(blocks(parse(p.as_py() or "")[0]))
        keys.append(_key(*(text for text, _, _ in leaves)))
        found.append([{"slot": _key(s), "mark": m} for m, s in {_key(s, text): s for text, _, slots in leaves for s in slots}.items()])
    kind = pa.list_(pa.struct([("slot", pa.int64()), ("mark", pa.int64())]))
    return pa.StructArray.from_arrays([pa.array(keys, pa.int64()), pa.array(found, kind)], names=["texts", "found"])


def _few(ids: DataFrame) -> DataFrame:
    """``ids``, broadcast when joined unless there are many."""
    return F.broadcast(ids) if ids.count() <= dedup.BROADCAST_IDS else ids


def repeated(outlines: DataFrame, copies: DataFrame, marks: DataFrame) -> DataFrame:
    """(host, mark, share) of texts on ``CONSTANT_PAGES`` or more contents of a host.

    ``outlines``: host, content, found of each page; ``copies``: the contents (content, as) of
    several pages and what they count as; ``marks``: the texts to count. ``share`` is that of
    the contents which have the slot. A page alone with its content repeats nothing of it and
    is counted where it is.
    """
    pages = outlines.join(copies, "content", "left").select(
        "host", F.coalesce("as", "content").alias("content"), F.col("as").isNull().alias("alone"), "found"
    )

    def once(found: Column, *fields: str) -> DataFrame:
        rows = pages.select("host", "content", "alone", F.explode(found).alias("f"))
        rows = rows.select("host", "content", "alone", *[F.col("f")[c].alias(c) for c in fields])
        rows = rows.join(marks, "mark", "left_semi").select(rows.columns) if "mark" in fields else rows
        return rows.where("alone").unionAll(rows.where("not alone").distinct())

    texts = once(F.col("found"), "slot", "mark").groupBy("host", "slot", "mark").agg(F.count("*").alias("n"))
    places = F.array_distinct(F.transform("found", lambda f: F.struct(f["slot"].alias("slot"))))
    slots = once(places, "slot").groupBy("host", "slot").agg(F.count("*").alias("contents"))
    return texts.where(F.col("n") >= CONSTANT_PAGES).join(slots, ["host", "slot"]).select("host", "mark", (F.col("n") / F.col("contents")).alias("share"))


def wrappers_of(constant: DataFrame) -> DataFrame:
    """One row per host: host, wrapper (the marks of its constant texts)."""
    return constant.groupBy("host").agg(F.array_join(F.array_sort(F.collect_set(F.col("mark").cast("string"))), ",").alias("wrapper"))


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """One row per host whose contents share constant text: host, wrapper.

    Pages with the same texts are one content, and so are near-duplicates. What stands on
    every page that has its slot is no sign of a copy, so pages are compared without it.
    Hosts that repeat no text often enough need no comparison.
    """
    named = pages.select(host().alias("host"), "html").where("host != ''")
    content = F.xxhash64("host", "texts").alias("content")
    outlined = named.select("host", F.arrow_udf(_outline, "texts long, found array<struct<slot: long, mark: long>>")("html").alias("o"))
    outlines = _stored(outlined.select("host", "o.*").select("host", content, "found"), "page-outlines")
    # Contents are no more than pages, so only texts of so many pages can be constant.
    marks = outlines.select(F.explode("found.mark").alias("mark")).groupBy("mark").count().where(F.col("count") >= CONSTANT_PAGES)
    marks = _few(cut_lineage(marks.select("mark")))
    equal = cut_lineage(outlines.groupBy("content").count().where("count > 1").select("content", F.col("content").alias("as")))
    often = cut_lineage(repeated(outlines, _few(equal), marks))
    if often.isEmpty():
        return wrappers_of(often)
    hosts = F.broadcast(often.select("host").distinct())
    compared = read_texts(named.join(hosts, "host", "left_semi"), wrappers_of(often.where("share = 1")), whole=True)
    classes = dedup.classes(_stored(compared.select(content.alias("doc_id"), "text"), "page-texts"))
    same = cut_lineage(classes.groupBy(F.col("doc_id").alias("content")).agg(F.min("class_key").alias("as"), F.count("*").alias("pages")))
    several = same.groupBy("as").agg(F.sum("pages").alias("pages")).where("pages > 1")
    copies = cut_lineage(same.select("content", "as").join(several, "as", "left_semi"))
    constant = repeated(outlines.join(hosts, "host", "left_semi"), _few(copies), marks)
    return wrappers_of(constant.where(F.col("share") >= CONSTANT_SHARE))


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` from compressed files, which take a fraction of the disk that a checkpoint of its rows takes."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_texts(pages: DataFrame, wrappers: DataFrame, whole: bool = False) -> DataFrame:
    """Add ``text`` to pages (host, html): their blocks outside the host's wrapper, joined by newlines.

    ``texts``, also added, is a hash of all blocks. ``whole``: also blocks outside a marked
    article. Wrappers are broadcast if they are small, else joined by host.
    """
    wrappers = cut_lineage(wrappers)
    size = wrappers.agg(F.sum(F.length("wrapper") + F.length("host"))).first()[0] or 0
    side = F.broadcast(wrappers) if size <= BROADCAST_BYTES else wrappers.hint("shuffle_hash")

    def read(page: pa.Array, wrapper: pa.Array) -> pa.Array:
        known = {w: frozenset(map(int, w.split(","))) if w else frozenset() for w in wrapper.unique().to_pylist()}
        keys, texts = [], []
        for p, w in zip(page, wrapper):
            tree, marked = parse(p.as_py() or "")
            leaves = list(blocks(tree))
            keys.append(_key(*(text for text, _, _ in leaves)))
            texts.append("\n".join(_outside(leaves, marked and not whole, known[w.as_py()])))
        return pa.StructArray.from_arrays([pa.array(keys, pa.int64()), pa.array(texts, pa.string())], names=["texts", "text"])

    read_page = F.arrow_udf(read, "texts long, text string")("html", "wrapper")
    return pages.join(side, "host", "left").withColumn("read", read_page).select(*pages.columns, "read.*")


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of each page: its blocks joined by newlines, empty if there are none.

    A null page is empty. Pages without a host are read without a wrapper.
    """
    named = pages.select(F.struct("*").alias("page"), host().alias("host"), "html")
    return read_texts(named, induce_wrappers(pages)).select("page.*", "text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages and its length."""
    pages = spark.read.parquet(os.path.join(data_dir, "pages.parquet"))
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
