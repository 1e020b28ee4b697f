"""Main text of web pages, by a template learned from all pages of a host.

The element trees of a host's pages are laid over each other. Texts that stay
the same on most pages are the host's template; all others are main text,
unless their element is marked as a menu, advert or the like.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.llm.common import join_unique, written
from meteomart.llm.hosts import url_host

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var".split())
#: Elements that never hold main text.
APART = frozenset("aside button dialog footer head header iframe nav noscript option script select style svg template textarea title".split())
#: Elements that are the page or its article, whatever their class says.
WHOLE = frozenset("html body main article".split())
#: Words in a class, id or role that mark menus, adverts, notices and comments, if the host's text is mostly elsewhere.
APART_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments cookie cookies disclaimer footer header "
    "menu modal nav navbar navigation newsletter notice pagination popup promo related reply replies share sharing sidebar social sponsored subscribe toolbar widget".split()
)
CONTAINERS = frozenset("article body div html main section table tbody td tr".split())
#: An opening tag ends an open element of these kinds.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
COMMENTS = frozenset("comment comments replies reply".split())
ADVERTS = frozenset("ad ads advert advertisement promo sponsored".split())
#: Comments and adverts are often longer than the article; they are main text only where they outweigh all else so many times.
COMMENTS_OUTWEIGH = 9
#: A text belongs to the template if at least so many different pages have it, and this share of the host's.
TEMPLATE_PAGES = 5
TEMPLATE_SHARE = 0.5
#: Different pages of a host that are remembered to tell shares by: those with the smallest checksums.
SAMPLE = 32
#: Templates that one task merges at a time.
MERGED_AT_ONCE = 32


class Element:
    """An element with the texts and elements in it, in order.

    ``label`` is the same on all pages of a host: the tag and the first class,
    up to its first digit. It ends in ``*`` if a name marks the element as no
    main text, and in ``**`` if it marks comments or an advert. The header of an
    article (``in_article``) is its headline, and so no mark.
    """

    __slots__ = ("tag", "label", "apart", "parts")

    def __init__(self, tag: str, classes: str = "", names: str = "", in_article: bool = False):
        words, marks = classes.lower().split(), f"{classes} {names}".lower().split()
        headline = {"header"} if in_article else set()
        parts = {w for n in marks for w in re.split("[-_]", n)} - headline
        self.tag, self.parts, self.apart = tag, [], tag in APART - headline
        self.label = f"{tag}.{re.split('[0-9]', words[0])[0]}" if words else tag
        if tag not in WHOLE and (tag == "form" or parts & APART_WORDS):
            self.label += "**" if COMMENTS.intersection(marks) or ADVERTS & parts else "*"

    def text(self) -> str:
        """The element's own text, without that of elements in it."""
        return " ".join("".join(p for p in self.parts if isinstance(p, str)).split())


class TreeBuilder(HTMLParser):
    """Builds the tree of a page, as far as its tags allow."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE or tag == "html":
            return
        if tag in VOID:
            self.open[-1].parts.append(Element(tag) if tag == "hr" else " ")
            return
        ends = ENDS.get(tag, {"p"})
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in ends:
                del self.open[k:]
            elif self.open[k].tag in CONTAINERS or self.open[k].tag in ("ul", "ol", "dl"):
                break
        named = {n: v or "" for n, v in attrs}
        new = Element(tag, named.get("class", ""), f"{named.get('id', '')} {named.get('role', '')}", any(e.tag == "article" for e in self.open))
        self.open[-1].parts.append(new)
        self.open.append(new)

    def handle_endtag(self, tag: str) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                del self.open[k:]
                return

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)


def parse(html: str | None) -> Element:
    """The tree of a page; a page without tags is an ``html`` element with its text."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def digest(text: str) -> str:
    return blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest()


# A template node is [pages, sample, chars, shared, children]: how many pages have it, the checksums of
# some of them, the length of all its texts, the length of each text that all of these pages have in it,
# by digest, and the nodes below it by label.


def skeleton(root: Element) -> list:
    """The template of a single page. Elements of one label in the same element become one node."""
    checksum = zlib.crc32("\n".join(blocks(root, {"kept": [], "template": []})).encode("utf-8", "replace"))
    top = [1, [checksum], 0, {}, {}]
    todo = [(root, top)]
    while todo:
        element, node = todo.pop()
        if text := element.text():
            node[2] += len(text)
            node[3][digest(text)] = len(text)
        for part in element.parts:
            if isinstance(part, Element) and not part.apart:
                todo.append((part, node[4].setdefault(part.label, [1, [checksum], 0, {}, {}])))
    return top


def merge(a: list, b: list) -> list:
    """One template for the pages of two; ``a`` is changed."""
    todo = [(a, b)]
    while todo:
        x, y = todo.pop()
        x[0] += y[0]
        if x[1] != y[1]:
            x[1] = sorted({*x[1], *y[1]})[:SAMPLE]
        x[2] += y[2]
        x[3] = {k: n for k, n in x[3].items() if k in y[3]}
        for label, node in y[4].items():
            if label in x[4]:
                todo.append((x[4][label], node))
            else:
                x[4][label] = node
    return a


def wrapper(template: list) -> dict:
    """What tells main text on a host: digests of the template's texts, and the marked labels that are kept all the same.

    Marked elements are kept, the largest first, as long as they hold more
    text than all that is kept without them.
    """
    pages, fixed, slots = set(template[1]), set(), Counter()
    todo = [(template, frozenset())]
    while todo:
        (count, sample, chars, shared, children), marks = todo.pop()
        if len(sample) >= TEMPLATE_PAGES and len(pages.intersection(sample)) >= TEMPLATE_SHARE * len(pages):
            fixed.update(shared)
            chars -= count * sum(shared.values())
        slots[marks] += max(chars, 0)
        todo += [(node, marks | {label} if label.endswith("*") else marks) for label, node in children.items()]
    kept: set[str] = set()
    while True:
        gain: Counter = Counter()
        for marks, chars in slots.items():
            left = marks - kept
            comments = {x for x in left if x.endswith("**")}
            for label in comments or left:
                gain[label] += chars / COMMENTS_OUTWEIGH if comments else chars
        best = max(sorted(gain), key=gain.__getitem__, default=None)
        if best is None or gain[best] <= sum(chars for marks, chars in slots.items() if marks <= kept):
            return {"kept": sorted(kept), "template": sorted(fixed)}
        kept.add(best)


def blocks(root: Element, wrap: dict) -> list[str]:
    """The texts between the tags of blocks, without those of the template and of marked elements that are not kept."""
    template, kept, out, run = set(wrap["template"]), set(wrap["kept"]), [], []

    def close() -> None:
        if text := " ".join("".join(run).split()):
            out.append(text)
        run.clear()

    todo: list = [root]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            run.append(part)
            continue
        close()
        if part is None or part.apart or (part.label.endswith("*") and part.label not in kept):
            continue
        fixed = template and digest(part.text()) in template
        todo.append(None)
        todo += [p for p in reversed(part.parts) if not (fixed and isinstance(p, str))]
    close()
    return out


def main_text(html: str | None, wrap: dict) -> str:
    """The main text of a page by its host's wrapper.

    White space in a block becomes one space, and blocks are joined by one
    line feed.
    """
    return "\n".join(blocks(parse(html), wrap))


def learn_wrappers(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``host`` and ``wrapper`` (JSON) of every host.

    Each task merges the pages it holds into one template a host. Those are
    brought together in rounds of at most ``MERGED_AT_ONCE``, so that no task
    holds the templates of all others for a host that is everywhere.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates: dict[str, list] = {}
        for b in batches:
            for host, page in zip(b.column(0), b.column(1)):
                own, key = skeleton(parse(page.as_py())), host.as_py()
                templates[key] = merge(templates[key], own) if key in templates else own
        part = pa.array([TaskContext.get().partitionId()] * len(templates), pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(list(templates), pa.string()), part, pa.array([json.dumps(t) for t in templates.values()], pa.string())], ["host", "part", "template"])

    def together(parts: pd.DataFrame) -> list:
        whole, *others = (json.loads(t) for t in parts["template"])
        for t in others:
            whole = merge(whole, t)
        return whole

    def some(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": parts["host"][:1], "part": parts["part"][:1] // MERGED_AT_ONCE, "template": [json.dumps(together(parts))]})

    def last(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": parts["host"][:1], "wrapper": [json.dumps(wrapper(together(parts)))]})

    hosts = pages.select(url_host(F.col(url)).alias("host"), html)
    templates, left = hosts.mapInArrow(each, "host string, part int, template string"), hosts.rdd.getNumPartitions()
    while left > MERGED_AT_ONCE:
        templates = templates.groupBy("host", F.floor(F.col("part") / MERGED_AT_ONCE)).applyInPandas(some, "host string, part int, template string")
        left = -(-left // MERGED_AT_ONCE)
    return templates.groupBy("host").applyInPandas(last, "host string, wrapper string")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page; null and empty pages have an empty one."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html")
    wrappers = written(learn_wrappers(pages), "wrappers")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, dict] = {}
        for b in batches:
            texts = []
            for page, wrap in zip(b.column(2), b.column(3).to_pylist()):
                if wrap not in known:
                    known = known if len(known) < 1000 else {}
                    known[wrap] = json.loads(wrap)
                texts.append(main_text(page.as_py(), known[wrap]))
            columns = [b.column(0), b.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    with_wrapper = join_unique(pages.withColumn("host", url_host(F.col("url"))), wrappers, "host")
    return with_wrapper.select("page_id", "url", "html", "wrapper").mapInArrow(each, "page_id bigint, url string, text string, n_chars bigint")
