"""Page extraction checked against a plain-Python reading of the same stored pages."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from htmlref import thread_comments as reference_comments
from threadlens.functions.html import visible_text
from threadlens.operators.pages import extract_links, nth_menu_link, thread_comments, without_non_text
from threadlens.sources.crawl import usable_fetches

LISTING = (
    '<div id="header-bottom-left"><ul><li><a href="/1">1</a></li><li><a href="/2">2</a></li>'
    '<li><a href="/3">3</a></li><li><a href="/4">4</a></li><li><a href="/r/pics/top/">top</a></li>'
    '</ul></div><a class="bylink comments" href="/r/pics/comments/a/">2 comments</a>'
    '<a class="notbylink" href="/no">no</a><a class="bylinkish" href="/no2">no</a>'
    '<a class="x bylink" href="https://forum.example/user/u/">pro&amp;file</a>'
)
THREAD = (
    '<script>var s="</p>";</script><div class="thread">'
    '<div class="comment"><p>Great <b>view</b>.</p><p>Second paragraph.</p>'
    '<div class="comment"><p>A reply.</p></div></div><div class="gap"></div>'
    '<div class="comment"><p>Fish &amp; chips<br>&#233;t&#xE9;</p></div><div class="gap"></div>'
    '<div class="comment"></div><div class="gap"></div>'
    '<div class="comment"><p>After the gap.</p></div>'
    '</div>'
)


def fetches(spark, rows):
    return spark.createDataFrame(
        [(i, dt.date(2024, 5, 1), "c", kind, f"u{i}", None, html) for i, (kind, html) in enumerate(rows)],
        "page_id long, run_date date, community string, kind string, url string, fetched_at timestamp, html string")


def test_listing_operators(spark):
    df = fetches(spark, [("listing", LISTING), ("listing", LISTING[:60])])
    tops = {r.page_id: r.top_href for r in nth_menu_link(df).collect()}
    assert tops == {0: "/r/pics/top/", 1: None}
    links = extract_links(df).orderBy("page_id", "link_pos").collect()
    assert [(r.link_pos, r.href, r.anchor_text) for r in links] == [
        (0, "/r/pics/comments/a/", "2 comments"), (1, "https://forum.example/user/u/", "pro&file")]


def test_thread_rules(spark):
    cut = THREAD.replace("After the gap.</p></div></div>", "After the")
    nested_first = '<div class="thread"><div class="comment"><div class="comment"><p>x</p></div><p>own</p></div></div>'
    df = fetches(spark, [("thread", THREAD), ("thread", cut), ("thread", "<p>no thread</p>"), ("thread", nested_first)])
    got = {r.page_id: r.comments for r in thread_comments(df).collect()}
    assert got[0] == ["Great view.", "Fish & chips\nété"]
    assert got[1] == got[0]
    assert got[2] == []
    assert got[3] == ["own"]
    for i, (_, html) in enumerate([("", THREAD), ("", cut), ("", "<p>no thread</p>"), ("", nested_first)]):
        assert got[i] == reference_comments(html), i


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_thread_comments_match_reference_on_stored_pages(spark, data_dir, scale):
    pages = spark.read.parquet(os.path.join(data_dir, scale, "crawl_pages.parquet"))
    threads = usable_fetches(pages, "thread")
    got = {(r.run_date, r.community, r.url): r.comments for r in thread_comments(threads).collect()}
    want = {(r.run_date, r.community, r.url): reference_comments(r.html)
            for r in threads.select("run_date", "community", "url", "html").collect()}
    assert got.keys() == want.keys()
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, (bad[:3], [got[k] for k in bad[:1]], [want[k] for k in bad[:1]])


def test_listing_links_on_stored_pages(spark, data_dir):
    pages = spark.read.parquet(os.path.join(data_dir, "sf0.01", "crawl_pages.parquet"))
    listings = usable_fetches(pages, "listing")
    n = extract_links(listings).count()
    assert n > 0
    assert extract_links(listings).where(F.col("href").isNull()).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_listing_operators_match_reference_on_stored_pages(spark, data_dir, scale):
    import html as html_lib

    from htmlref import listing_links as reference_links
    from htmlref import nth_menu_href

    pages = spark.read.parquet(os.path.join(data_dir, scale, "crawl_pages.parquet"))
    listings = usable_fetches(pages, "listing")
    got = {}
    for r in extract_links(listings).collect():
        got.setdefault(r.page_id, []).append((r.link_pos, html_lib.unescape(r.href), r.anchor_text))
    tops = {r.page_id: r.top_href for r in nth_menu_link(listings).collect()}
    for r in listings.select("page_id", "html").collect():
        want = reference_links(r.html)
        mine = [(h, t) for _, h, t in sorted(got.get(r.page_id, []))]
        assert mine == want, r.page_id
        want_top = nth_menu_href(r.html)
        assert (html_lib.unescape(tops[r.page_id]) if tops[r.page_id] else None) == want_top, r.page_id


def test_menu_item_without_a_link_and_text_edge_cases(spark):
    # Made-up markup: the fifth item has no link, and one follows the list.
    html = '<div id="header-bottom-left"><ul>' + '<li><a href="/a">x</a></li>' * 4 + '<li>top</li></ul><a href="/late">y</a></div>'
    assert nth_menu_link(spark.createDataFrame([(html,)], "html string")).first().top_href is None
    text = "caf&eacute; gr<script>x</script>eat &amp;eacute; I <3 you &bogus; <b>&lt;i&gt;</b>"
    got = spark.createDataFrame([(text,)], "t string").select(visible_text(without_non_text(F.col("t")))).first()[0]
    assert got == "café great &eacute; I <3 you &bogus; <i>"


def test_menus_end_with_their_own_element(spark):
    # Made-up markup: a div inside the menu closes before the fifth item, and another list follows the menu.
    each = [f'<li><div class="i"><a href="/{i}">{i}</a></div></li>' for i in range(1, 6)]
    items = "".join(each)
    pages = [f'<div id="header-bottom-left"><ul>{items}</ul></div>',
             f'<div><ul id="header-bottom-left"><li><div/></li>{each[0]}</ul></div><ul>{items}</ul>',
             f'<div id="header-bottom-left"><ul><li>1</li></ul></div><ul>{items}</ul>']
    got = nth_menu_link(spark.createDataFrame(list(enumerate(pages)), "page_id int, html string").coalesce(1)).collect()
    assert [r.top_href for r in got] == ["/5", None, None]


def test_references_are_decoded_once(spark):
    texts = ["&AMP; &amp;", "&#38;amp; &amp;lt; &#x26;#38;", "&nosuch; & &;", "&#128512;&#xD800;&NotEqualTilde;", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").coalesce(1).select(visible_text(F.col("t"))).collect()
    assert [r[0] for r in got] == ["& &", "&amp; &lt; &#38;", "&nosuch; & &;", "😀�≂̸", None]
