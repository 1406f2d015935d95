"""Pattern extraction from stored page markup: menu links, post anchors and comments.

These operators read markup as crawled, including unclosed ``<p>`` and ``<b>``, ``</p>``
inside scripts and pages cut short. They are pattern extraction, not a full HTML parser.

Each is a column expression over one page's markup, so pages are read where they lie and only
what was found moves on. Scripts, styles and markup comments are removed first, so their content
is never text. Nesting is followed by counting ``<div>`` tags from the start of an element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.functions.html import attribute, has_class, once, visible_text

NON_TEXT = r"(?is)<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)|<!--.*?(?:-->|\z)"
# A tag that opens or closes a p or div, with everything up to the next one.
BLOCK = r"(?i)</?(?:p|div)\b[^>]*>[^<]*+(?:<(?!/?(?:p|div)\b[^>]*>)[^<]*+)*+"
ANCHOR = r"(?is)<a\b[^>]*>.*?(?:</a\s*>|\z)"
START_TAG = r"(?is)^<a\b[^>]*>"


def without_non_text(html: Column) -> Column:
    """Markup with scripts, styles and comments removed."""
    return F.regexp_replace(html, NON_TEXT, "")


def element_start(tag: str, attr: str, value: str) -> str:
    """Regex for a start tag ``tag`` whose attribute ``attr`` holds ``value`` (for class, as
    one whitespace-separated token)."""
    if attr == "class":
        val = rf"""(?:"(?:[^"]*\s)?{value}(?:\s[^"]*)?"|'(?:[^']*\s)?{value}(?:\s[^']*)?'|{value}(?=[\s>/]))"""
    else:
        val = rf"""(?:"{value}"|'{value}'|{value}(?=[\s>/]))"""
    return rf"(?is)<{tag}\b[^>]*\s{attr}\s*=\s*{val}[^>]*>"


def from_element(html: Column, tag: str, attr: str, value: str) -> Column:
    """The markup from the first matching start tag to the end ('' when there is none)."""
    return F.regexp_extract(html, "(" + element_start(tag, attr, value) + ".*)", 1)


def _div_step(piece: Column) -> Column:
    """What a piece that starts with a tag adds to the nesting of divs: 1, -1 or 0."""
    return (F.when(piece.rlike(r"(?i)^<div\b[^>]*(?<!/)>"), 1)
            .when(piece.rlike(r"(?i)^</div\b"), -1).otherwise(0))


def first_element(html: Column, tag: str, attr: str, value: str) -> Column:
    """The content of the first matching element, up to the end tag that closes it.

    An element other than a div ends at the latest where the div around it does.
    """
    start = element_start(tag, attr, value)
    pieces = F.split(F.regexp_replace(from_element(html, tag, attr, value), "^" + start, ""), r"(?i)(?=</?div\b[^>]*>)")
    first = F.struct(F.lit(1).alias("depth"), F.lit(0).alias("size"))

    def follow(seen: Column, piece: Column) -> Column:
        depth = seen["depth"] + _div_step(piece)
        size = F.when(depth > 0, seen["size"] + 1).otherwise(seen["size"])
        return F.when(seen["depth"] == 0, seen).otherwise(F.struct(depth.alias("depth"), size.alias("size")))

    return once(pieces, lambda all_: F.array_join(F.slice(all_, F.lit(1), F.aggregate(all_, first, follow)["size"]), ""))


# Menu ---------------------------------------------------------------------------------------

def menu_link(html: Column, container_id: str = "header-bottom-left", n: int = 5) -> Column:
    """The href, as written, of the first ``<a>`` in the ``n``-th list item (1-based) of the element with id
    ``container_id``; NULL when there are fewer items or the item has no ``<a>``."""
    items = F.split(first_element(without_non_text(html), "[a-z0-9]+", "id", container_id), r"(?i)<li\b")
    item = F.regexp_extract(F.get(items, n), r"(?is)^.*?(?=</li\s*>|</ul\s*>|\z)", 0)
    return attribute(F.nullif(F.regexp_extract(item, r"(?is)<a\b[^>]*>", 0), F.lit("")), "href")


def nth_menu_link(fetches: DataFrame, container_id: str = "header-bottom-left", n: int = 5) -> DataFrame:
    """Replace ``html`` by ``top_href``, the ``menu_link`` of each fetch."""
    return fetches.withColumn("top_href", menu_link(F.col("html"), container_id, n)).drop("html")


# Anchors ------------------------------------------------------------------------------------

def page_links(html: Column, css_class: str = "bylink") -> Column:
    """Array of the anchors whose class list holds ``css_class`` exactly, in markup order: ``href`` as
    written and ``anchor_text`` (visible text)."""
    anchors = F.regexp_extract_all(without_non_text(html), F.lit(ANCHOR), 0)

    def link(anchor: Column) -> Column:
        start = F.regexp_extract(anchor, START_TAG, 0)
        inner = F.regexp_replace(F.regexp_replace(anchor, START_TAG, ""), r"(?is)</a\s*>$", "")
        return F.struct(attribute(start, "href").alias("href"), visible_text(inner).alias("anchor_text"))

    return F.transform(F.filter(anchors, lambda a: has_class(F.regexp_extract(a, START_TAG, 0), css_class)), link)


def link_rows(fetches: DataFrame, links: str = "links") -> DataFrame:
    """One row per link of each fetch: its other columns, ``link_pos`` (0-based), ``href`` and ``anchor_text``."""
    keep = [c for c in fetches.columns if c != links]
    return fetches.select(*keep, F.posexplode(links).alias("link_pos", "_l")).select(*keep, "link_pos", "_l.href", "_l.anchor_text")


def extract_links(fetches: DataFrame, css_class: str = "bylink") -> DataFrame:
    """One row per matching anchor of each fetch (see ``page_links``), with the fetch's columns except html."""
    return link_rows(fetches.withColumn("links", page_links(F.col("html"), css_class)).drop("html"))


# Comments -----------------------------------------------------------------------------------

def page_comments(html: Column, max_comments: int | None = 8, container_class: str = "thread",
                  block_class: str = "comment") -> Column:
    """The first paragraph of each top-level comment in order, stopping at the first missing one.

    Top-level comments are direct child ``<div>`` elements of class ``block_class`` of the first ``<div>``
    of class ``container_class``. A comment's paragraph is its first ``<p>`` outside nested ``<div>``
    elements; a ``<p>`` ends at the next tag that opens or closes a p or div. Reading stops before
    the first comment with no paragraph, empty text, or a paragraph cut off by the end of the page, and
    after ``max_comments`` (None for no cap). A page without comments gives [].
    """
    blocks = F.regexp_extract_all(from_element(without_non_text(html), "div", "class", container_class), F.lit(BLOCK), 0)
    none = F.array().cast("array<string>")
    # waiting: inside a top-level comment whose paragraph has not come yet
    first = F.struct(F.lit(0).alias("depth"), F.lit(False).alias("waiting"), F.lit(False).alias("ended"), none.alias("found"))

    def follow(seen: Column, block: Column) -> Column:
        depth, waiting, found = seen["depth"], seen["waiting"], seen["found"]
        after = depth + _div_step(block)
        paragraph = waiting & (depth == 2) & block.rlike(r"(?i)^<p\b")
        opens = (depth == 1) & (after == 2)
        ended = (after == 0) | (waiting & (after == 1))
        if max_comments is not None:
            ended = ended | (F.size(found) >= max_comments)
        return F.when(seen["ended"], seen).otherwise(F.struct(
            after.alias("depth"),
            F.when(opens, has_class(F.regexp_extract(block, r"^<[^>]*>", 0), block_class)).otherwise(waiting & ~paragraph).alias("waiting"),
            ended.alias("ended"), F.when(paragraph, F.array_append(found, block)).otherwise(found).alias("found")))

    def readable(texts: Column) -> Column:
        empty = F.array_position(texts, F.lit(""))
        return F.when(empty > 0, F.slice(texts, F.lit(1), (empty - 1).cast("int"))).otherwise(texts)

    # The last block is left out: nothing follows it, so if it is a paragraph, the page ends inside.
    whole = once(blocks, lambda b: F.slice(b, F.lit(1), F.greatest(F.size(b) - 1, F.lit(0))))
    found = F.aggregate(whole, first, follow)["found"]
    if max_comments is not None:
        found = F.slice(found, 1, max_comments)
    return once(F.transform(found, visible_text), readable)


def thread_comments(fetches: DataFrame, max_comments: int | None = 8) -> DataFrame:
    """Replace ``html`` by ``comments``, the ``page_comments`` of each fetch."""
    return fetches.withColumn("comments", page_comments(F.col("html"), max_comments)).drop("html")
