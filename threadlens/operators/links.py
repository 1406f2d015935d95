"""Post links of listing pages: cleaning, counting and gathering per community and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.scalar import sorted_link
from threadlens.operators.ordering import index_within_groups
from threadlens.session import checked_broadcast

BASE_URL = "https://forum.example"
DAY_COMMUNITY = ["run_date", "community"]


def page_count(url):
    """The integer ``count`` URL parameter of a listing page, 0 when absent."""
    raw = F.regexp_extract(url, r"[?&]count=([0-9]+)", 1)
    return F.coalesce(F.nullif(raw, F.lit("")).try_cast("long"), F.lit(0))


def resolve(href, base: str = BASE_URL):
    """Prefix a site-relative href (starting with '/') with ``base``; others stay as written."""
    return F.when(href.startswith("/"), F.concat(F.lit(base), href)).otherwise(href)


def restrict_to_seeds(rows: DataFrame, communities: DataFrame) -> DataFrame:
    """Keep rows whose community is listed (exact, case-sensitive).

    The crawl list is broadcast after a row-count check, so rows are never shuffled by
    community (a busy community would otherwise land in one task)."""
    return rows.join(checked_broadcast(communities.select("community").distinct()), "community", "left_semi")


def raw_links(listing_links: DataFrame, base: str = BASE_URL) -> DataFrame:
    """All anchors of each day's listing pages in page order, resolved, before any filtering.

    Page order sorts listing pages by their ``count`` parameter (then url), then anchors by
    position. Output: run_date, community, page_count, url, link_pos, href, link (resolved).
    """
    return listing_links.withColumn("page_count", page_count(F.col("url"))).withColumn(
        "link", resolve(F.col("href"), base))


def kept_links(listing_links: DataFrame, communities: DataFrame, base: str = BASE_URL,
               needle: str = "/user/") -> DataFrame:
    """Clean post links per (run_date, community): listed communities only, relative links
    resolved, profile links dropped, ``?sort=top`` appended, the first of repeats kept.

    Adds where the kept anchor stands (``page_count``, ``url``, ``raw_pos``) and its ``anchor_text``. Repeats are
    dropped by an aggregation keyed by link, so a busy community spreads over many tasks.
    """
    rows = raw_links(restrict_to_seeds(listing_links, communities), base)
    rows = exclude_links(rows, needle).withColumn("link", sorted_link(F.col("link")))
    first = rows.groupBy(*DAY_COMMUNITY, "link").agg(
        F.min(F.struct("page_count", "url", F.col("link_pos").alias("raw_pos"), "anchor_text")).alias("_first"))
    return first.select(*DAY_COMMUNITY, "link", "_first.*")


def daily_post_links(listing_links: DataFrame, communities: DataFrame, base: str = BASE_URL,
                     needle: str = "/user/") -> DataFrame:
    """``kept_links`` with ``link_pos``, their 0-based rank in page order (skew-safe, see ``index_within_groups``)."""
    kept = kept_links(listing_links.withColumn("anchor_text", F.lit("")), communities, base, needle).drop("anchor_text")
    return index_within_groups(kept, DAY_COMMUNITY, ["page_count", "url", "raw_pos"], "link_pos").select(*DAY_COMMUNITY, "link_pos", "link")


def comment_growth(kept: DataFrame) -> DataFrame:
    """How many comments each post has gained since its community last listed it, however long ago.

    ``n_comments`` is the number that ``anchor_text`` starts with, thousands commas ignored, or 0. ``prev_date``,
    ``prev_comments`` and ``gained`` are NULL on the first listing of a post in a community.
    """
    number = F.replace(F.regexp_extract("anchor_text", "^([0-9][0-9,]*)", 1), F.lit(","), F.lit(""))
    rows = kept.select(*DAY_COMMUNITY, "link", F.coalesce(number.try_cast("long"), F.lit(0)).alias("n_comments"))
    post = Window.partitionBy("community", "link").orderBy("run_date")
    rows = rows.withColumns({"prev_date": F.lag("run_date").over(post), "prev_comments": F.lag("n_comments").over(post)})
    return rows.withColumn("gained", F.col("n_comments") - F.col("prev_comments"))


def for_each_day(rows: DataFrame, days: list) -> DataFrame:
    """Repeat every row once per day in ``days`` (a short list: one entry per run date)."""
    return rows.withColumn("run_date", F.explode(F.array(*[F.lit(d) for d in days]).cast("array<date>")))


def links_per_community(listing_fetches: DataFrame, listing_links: DataFrame,
                        communities: DataFrame) -> DataFrame:
    """Raw link counts per listed community and run date with a usable listing, zero included.

    Every listed community gets a row for every such day; the day list is one value per
    run date, collected from the distinct dates only.
    """
    days = sorted(r[0] for r in listing_fetches.select("run_date").distinct().collect())
    listed = communities.select("community").distinct()
    counts = restrict_to_seeds(listing_links, communities).groupBy(*DAY_COMMUNITY).agg(
        F.count(F.lit(1)).alias("n_links"))
    if not days:
        return counts.select(*DAY_COMMUNITY, counts["n_links"].cast("long").alias("n_links")).where(F.lit(False))
    return for_each_day(listed, days).join(counts, DAY_COMMUNITY, "left").select(
        *DAY_COMMUNITY, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def collect_links(post_links: DataFrame) -> DataFrame:
    """Each (run_date, community)'s links as one list in link_pos order, with its length.

    The list is the output's value, so one community-day's links meet in one task.
    """
    lists = post_links.groupBy(*DAY_COMMUNITY).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("link_pos", "link"))), lambda x: x["link"]).alias("links"))
    return lists.withColumn("n_links", F.size("links").cast("int"))


def drop_null_links(links: DataFrame) -> DataFrame:
    """Remove the padding cells of a link matrix (NULL or empty links)."""
    return links.where(F.col("link").isNotNull() & (F.col("link") != ""))


def exclude_links(links: DataFrame, needle: str = "/user/") -> DataFrame:
    """Drop links containing ``needle`` anywhere (case-sensitive)."""
    return links.where(~F.col("link").contains(needle))
