"""The main text of web pages, from templates deduced across the pages of a host.

Every tag, told apart by name and class, and every line of text, told apart by the elements around
it, has an occurrence vector: how often it stands in each page of the host. Those with equal vectors
form an equivalence class. Classes that occur in nearly every page are the host's template; of their
tags only those count that come with their end. A line stands in no more pages than the elements
around it, so the template is nested. A page's text lies in its slots, the elements that also hold
lines of the page's own: a heading or sentence that all pages share stays beside them, while an
element outside an article with template lines alone is dropped, unless the page has no others. Slots inside menus, headers,
footers, adverts, forms and the like are dropped, and where the template has an article or main
element only the slots within it count, on pages that have one with text. Vectors are compared as sums of random page numbers, so
no host's pages are ever gathered in one place.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .common import written
from .url_filter import host_of

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b.*?"
    r"(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^<>\"'])*)>|<[!?][^>]*>",
    re.I | re.S)
_CLASS = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_OUTSIDE = {"nav", "header", "footer", "aside", "form", "head", "select", "button", "menu",
            "dialog"}
#: Class names of what surrounds an article, alone or with words that only tell where it stands.
_AROUND = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs",
           "comment", "comments", "consent", "cookie", "cookies", "footer", "header", "menu", "nav",
           "navbar", "navigation", "newsletter", "notice", "popup", "promo", "respond", "share",
           "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe"}
_PLACE = {"area", "bar", "block", "bottom", "box", "container", "form", "global", "inner", "item",
          "left", "links", "list", "main", "page", "primary", "right", "section", "site", "slot",
          "top", "widget", "wrapper"}
_INSIDE = {"article", "main"}
#: Elements that hold a whole page or a heading, whatever their class.
_KEPT = {"html", "body", "main", "article", "h1", "h2", "h3", "h4", "h5", "h6"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i",
           "img", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup",
           "time", "tt", "u", "var", "wbr", "label"}
#: Elements that hold one block.
_SINGLE = {"p", "li", "dt", "dd", "td", "th", "tr", "h1", "h2", "h3", "h4", "h5", "h6"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
         "track", "wbr"}


def _parts(page: str):
    """(text before, tag, closing, class) along a page; the last part has no tag."""
    at = 0
    for found in _TAG.finditer(page):
        name = found[3]
        label = " ".join(next(filter(None, x), "") for x in _CLASS.findall(found[4])) if (
            name and not found[2] and found[4]) else ""
        yield page[at:found.start()], (name or "").lower(), bool(found[2]), label
        at = found.end()
    rest = page[at:]
    yield re.sub(r"<[a-zA-Z/!][^>]*\Z", "", rest), "", False, ""


def _surrounds(label: str) -> bool:
    """Whether a class list, id or role has a name for something beside the article."""
    names = (set(re.split("[-_]+", name)) - {""} for name in label.lower().split())
    return any(parts & _AROUND and parts <= _AROUND | _PLACE for parts in names)


def _token(line: str, path: str) -> str:
    """What stands for a line of text among the tags of a template."""
    return "=" + blake2b(f"{path} {line}".encode(), digest_size=8).hexdigest()


def _tags(batches):
    for batch in batches:
        rows = {"row": [], "tag": [], "times": []}
        for i, page in enumerate(batch.column("html").to_pylist()):
            counts = Counter(("/" if closing else "") + name + (f".{label}" if label else "")
                             for _, name, closing, label in _parts(page or "") if name)
            counts.update(_token(line, path) for line, inside, path, _ in _lines(page or "")
                          if not inside)
            rows["row"] += [i] * len(counts)
            rows["tag"] += counts.keys()
            rows["times"] += counts.values()
        at = pa.array(rows["row"], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("host").take(at), batch.column("mark").take(at),
             pa.array(rows["tag"], pa.string()), pa.array(rows["times"], pa.int64())],
            ["host", "mark", "tag", "times"])


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, template): the tags and lines of the valid equivalence classes of each host of
    ``pages(host, url, html)``. A host with one page has no template lines."""
    marked = pages.select("host", "html", F.pmod(F.xxhash64("html", "url"), F.lit(
        1 << 31)).alias("mark"))
    tags = marked.mapInArrow(_tags, "host string, mark bigint, tag string, times bigint")
    vectors = written(tags.groupBy("host", "tag").agg(
        F.sum(F.col("mark") * F.col("times")).alias("vector"), F.count("*").alias("pages")).where(
        "pages > 1 or tag not like '=%'"), "vectors")
    sizes = pages.groupBy("host").agg(F.count("*").alias("all_pages"))
    classes = vectors.join(sizes, "host").where("pages >= 0.9 * all_pages").groupBy(
        "host", "vector").agg(F.collect_set("tag").alias("tags"))
    ends = F.filter("tags", lambda t: t.startswith("=") | ~t.startswith("/") & F.array_contains(
        "tags", F.concat(F.lit("/"), F.substring_index(t, ".", 1))))
    return classes.select("host", F.explode(ends).alias("tag")).groupBy("host").agg(
        F.array_sort(F.collect_set("tag")).alias("template"))


def _lines(page: str) -> list[tuple[str, bool, str, int]]:
    """(line, whether it lies in an article or main element, the nearest elements around it, the
    number of its box) of each block outside menus etc.

    A box is the nearest element around a line that can hold several blocks.
    """
    blocks, words, open_tags = [], [], []
    outside = inside = opened = 0

    def end_block() -> None:
        box = next((x[3] for x in reversed(open_tags) if x[0] not in _SINGLE), 0)
        blocks.append(("".join(words), inside > 0, "/".join(x[0] for x in open_tags[-4:]), box))
        words.clear()

    for text, name, closing, label in _parts(page):
        if text and not outside:
            words.append(text)
        if name == "br":
            words.append(" ")
            continue
        if name and name not in _INLINE and words:
            end_block()
        if not name or name in _VOID:
            continue
        if not closing:
            kept = name in _KEPT or name == "header" and inside
            away = not kept and (name in _OUTSIDE or _surrounds(label))
            within = name in _INSIDE
            if away or within or outside or name not in _INLINE and name != "p":
                opened += 1
                open_tags.append((name, away, within, opened))
                outside, inside = outside + away, inside + within
        elif any(x[0] == name for x in open_tags):
            while True:
                last, away, within, _ = open_tags.pop()
                outside, inside = outside - away, inside - within
                if last == name:
                    break
    end_block()
    lines = ((" ".join(html.unescape(b).split()), *where) for b, *where in blocks)
    return [x for x in lines if x[0]]


def main_text(page: str, template: set[str]) -> str:
    """The text of the slots that belong to the article, a line for each block."""
    lines = _lines(page)
    if any(t.split(".")[0] in _INSIDE for t in template) and any(x[1] for x in lines):
        lines = [x for x in lines if x[1]]
    slots = {x[3] for x in lines if x[1] or _token(x[0], x[2]) not in template}
    own = [x for x in lines if x[3] in slots]
    return "\n".join(x[0] for x in own or lines)


def _extracted(batches):
    for batch in batches:
        texts = [main_text(page or "", set(template or ())) for page, template in zip(
            batch.column("html").to_pylist(), batch.column("template").to_pylist())]
        yield batch.select(["page_id", "url"]).append_column("text", pa.array(texts, pa.string()))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row of ``pages(page_id, url, html)``.

    White space within a block becomes one space and blocks are joined by a line feed. A null or
    empty page has an empty text; pages without a host share one template.
    """
    ship_package(pages.sparkSession)
    hosted = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    templates = written(host_templates(hosted), "templates")
    return hosted.join(templates, "host", "left").select(
        "page_id", "url", "html", "template").mapInArrow(
        _extracted, "page_id bigint, url string, text string")
