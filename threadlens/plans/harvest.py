"""The daily crawl job over stored pages: listed posts and their first top comments.

Plan: each usable fetch is read once, where it lies, into the links or comments it holds
(``page_contents``). Every later step works on these small rows and never sees markup: the latest
fetch of each page is chosen, listings give cleaned daily post links, and a left join on
(run_date, community, link = url) adds the comments, one row per listed post.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators.links import DAY_COMMUNITY, daily_post_links, for_each_day, raw_links, restrict_to_seeds
from threadlens.operators.ordering import index_within_groups
from threadlens.operators.pages import link_rows, page_comments, page_links
from threadlens.sources.crawl import FETCH_KEY, is_usable, latest_fetches
from threadlens.session import list_paths
from threadlens.sources.files import per_day, run_dates, stamp, write_partitioned

THREAD_COLUMNS = ["run_date", "community", "link", "link_pos", "comments"]
PART_BYTES = 64 << 20  # about how much of a day's text file one task writes


def page_contents(pages: DataFrame, max_comments: int | None = 8) -> DataFrame:
    """What every usable fetch holds: ``links`` of a listing, leading ``comments`` of a thread.

    One row per fetch, replays and refetches included: page_id, run_date, community, kind, url, fetched_at,
    links and comments.
    """
    html, kind = F.col("html"), F.col("kind")
    return pages.where(is_usable()).select(
        "page_id", *FETCH_KEY, "fetched_at", F.when(kind == "listing", page_links(html)).alias("links"),
        F.when(kind == "thread", page_comments(html, max_comments)).alias("comments"))


def listing_links(contents: DataFrame) -> DataFrame:
    """bylink anchors of every latest listing fetch, in page order."""
    return link_rows(latest_fetches(contents.where("kind = 'listing'").drop("comments")))


def post_links(contents: DataFrame, communities: DataFrame) -> DataFrame:
    """Cleaned post links per (run_date, community)."""
    return daily_post_links(listing_links(contents), communities)


def thread_pages(contents: DataFrame) -> DataFrame:
    """Leading comments of every latest thread fetch."""
    return latest_fetches(contents.where("kind = 'thread'").drop("links"))


def attach_comments(links: DataFrame, threads: DataFrame) -> DataFrame:
    """Each post link with the comments of its thread page of the same day and community;
    a post with no usable page keeps []."""
    pages = threads.select("run_date", "community", F.col("url").alias("link"), F.col("comments").alias("_c"))
    return links.join(pages, ["run_date", "community", "link"], "left").withColumn(
        "comments", F.coalesce(F.col("_c"), F.array().cast("array<string>"))).select(*THREAD_COLUMNS)


def listed_threads(contents: DataFrame, communities: DataFrame) -> DataFrame:
    """One row per listed post and run date: run_date, community, link, link_pos, comments."""
    return attach_comments(post_links(contents, communities), thread_pages(contents))


def harvest_threads(pages: DataFrame, communities: DataFrame, max_comments: int = 8) -> DataFrame:
    """``listed_threads`` of stored pages."""
    return listed_threads(page_contents(pages, max_comments), communities)


def missing_thread_pages(pages: DataFrame, communities: DataFrame) -> DataFrame:
    """Listed posts without a usable thread page that day: reason 'failed' when some fetch
    of that url exists but none is usable, 'absent' when there is none."""
    links = post_links(page_contents(pages), communities)
    fetches = pages.select("run_date", "community", F.col("url").alias("link"), (is_usable() & (F.col("kind") == "thread")).alias("_usable"))
    seen = fetches.groupBy("run_date", "community", "link").agg(F.max("_usable").alias("_usable"))
    return links.join(seen, ["run_date", "community", "link"], "left").where("_usable IS NOT TRUE").select(
        "run_date", "community", "link",
        F.when(F.col("_usable").isNull(), F.lit("absent")).otherwise(F.lit("failed")).alias("reason"))


def total_comments(threads: DataFrame) -> DataFrame:
    """Per run date: posts harvested and comments saved (a cross-posted link counts in each)."""
    return threads.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("n_posts"), F.sum(F.size("comments")).cast("long").alias("n_comments"))


# Files --------------------------------------------------------------------------------------

def _dated_text(table: DataFrame, root: str, name_format: str, days: list, part_bytes: int) -> None:
    """Write one text folder per day from a stored (run_date, line_order, line) table.

    A day's lines are cut into ordered ranges of about ``part_bytes``. Each range is one task and one part
    file, so the files in order of name hold the lines in order.
    """
    sizes = table.groupBy("run_date").agg(F.sum(F.length("line") + 1).alias("size"))
    parts = {r.run_date: max(1, -(-r.size // part_bytes)) for r in sizes.collect()}  # one row per day

    def write(day) -> None:
        path = os.path.join(root, name_format.format(stamp=stamp(day)))
        (table.where(F.col("run_date") == F.lit(day)).repartitionByRange(parts.get(day, 1), "line_order").sortWithinPartitions("line_order")
         .select("line").write.mode("overwrite").text(path))

    per_day(write, days)


def comment_tree_lines(threads: DataFrame, communities: DataFrame, days: list) -> DataFrame:
    """One JSON line per listed community and day, ``{community: {link: [comments]}}`` with
    links in link_pos order; a community without posts gives ``{community: {}}``."""
    posts = threads.groupBy(*DAY_COMMUNITY).agg(F.map_from_entries(F.transform(
        F.array_sort(F.collect_list(F.struct("link_pos", "link", "comments"))),
        lambda x: F.struct(x["link"], x["comments"]))).alias("posts"))
    grid = for_each_day(communities.select("seed_pos", "community"), days)
    empty = F.map_from_entries(F.array().cast("array<struct<link:string,comments:array<string>>>"))
    return grid.join(posts, DAY_COMMUNITY, "left").select(
        "run_date", "community", F.col("seed_pos").alias("line_order"),
        F.to_json(F.create_map(F.col("community"), F.coalesce(F.col("posts"), empty))).alias("line"))


def write_comment_tree(threads: DataFrame, communities: DataFrame, root: str,
                       days: list | None = None, part_bytes: int = PART_BYTES) -> DataFrame:
    """Write ``root/comments/{dd_MM_yy}_forum.json`` per run date and read them back as
    (run_date, community, n_posts, n_comments)."""
    days = run_dates(threads) if days is None else days
    if not days:
        return threads.select("run_date", "community").where(F.lit(False))
    table = write_partitioned(comment_tree_lines(threads, communities, days), os.path.join(root, "comment_tree_table"), days)
    _dated_text(table, os.path.join(root, "comments"), "{stamp}_forum.json", days, part_bytes)
    return read_comment_tree_counts(threads.sparkSession, os.path.join(root, "comments"))


def read_comment_tree_counts(spark: SparkSession, comments_root: str) -> DataFrame:
    """Per (run_date, community) line of the written comment trees: n_posts and n_comments."""
    from threadlens.functions.scalar import stamp_to_date
    from threadlens.sources.comment_trees import TREE_SCHEMA

    lines = spark.read.text(os.path.join(comments_root, "*_forum.json"))
    day = stamp_to_date(F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]*)_forum\.json/", 1))
    parsed = lines.select(day.alias("run_date"), F.explode(F.from_json("value", TREE_SCHEMA)).alias("community", "posts"))
    return parsed.select(
        "run_date", "community", F.size("posts").cast("long").alias("n_posts"),
        F.aggregate(F.map_values("posts"), F.lit(0).cast("long"), lambda acc, c: acc + F.size(c)).alias("n_comments"))


def _csv_cell(c):
    """One CSV cell. A row must stay one line, so line breaks are percent-encoded, as in any valid URL."""
    c = F.replace(F.replace(c, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.rlike(r'[",]'), quoted).otherwise(c)


def link_matrix_cells(contents: DataFrame, communities: DataFrame) -> DataFrame:
    """Every bylink anchor of listed communities' latest listings in page order, resolved
    without a suffix: run_date, community, cell (0-based), link."""
    rows = raw_links(restrict_to_seeds(listing_links(contents), communities))
    ranked = index_within_groups(rows, DAY_COMMUNITY, ["page_count", "url", "link_pos"], "cell")
    return ranked.select(*DAY_COMMUNITY, "cell", "link")


def link_matrix_lines(cells: DataFrame, communities: DataFrame, days: list) -> DataFrame:
    """CSV lines of the wide link matrix per day: header ',0,1,...,n-1', then one row per
    listed community in seed_pos order, padded with empty cells to n."""
    per = cells.groupBy(*DAY_COMMUNITY).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("cell", "link"))), lambda x: x["link"]).alias("links"))
    spark = cells.sparkSession
    day_rows = spark.createDataFrame([(d,) for d in days], "run_date date")
    width = day_rows.join(per.groupBy("run_date").agg(F.max(F.size("links")).alias("n")), "run_date", "left").select(
        "run_date", F.coalesce("n", F.lit(0)).alias("n"))
    grid = for_each_day(communities.select("seed_pos", "community"), days)
    rows = grid.join(per, DAY_COMMUNITY, "left").join(width, "run_date", "left").withColumn(
        "n", F.coalesce("n", F.lit(0)))
    links = F.coalesce(F.col("links"), F.array().cast("array<string>"))
    padded = F.concat(links, F.array_repeat(F.lit(""), F.col("n") - F.size(links)))
    line = F.concat(_csv_cell(F.col("community")),
                    F.when(F.col("n") > 0, F.concat(F.lit(","), F.concat_ws(",", F.transform(padded, lambda link: F.coalesce(_csv_cell(link), F.lit(""))))))
                    .otherwise(F.lit("")))
    body = rows.select("run_date", (F.col("seed_pos") + 1).cast("double").alias("line_order"), line.alias("line"))
    header = width.select(
        "run_date", F.lit(float("-inf")).alias("line_order"),
        F.concat(F.lit(","), F.concat_ws(",", F.transform(
            F.when(F.col("n") > 0, F.sequence(F.lit(0), F.col("n") - 1)).otherwise(F.array().cast("array<int>")),
            lambda i: i.cast("string")))).alias("line"))
    return header.unionByName(body)


def write_link_matrix(contents: DataFrame, communities: DataFrame, root: str, days: list | None = None,
                      part_bytes: int = PART_BYTES) -> DataFrame:
    """Write ``root/{dd_MM_yy}_forum_links.csv`` per run date and read every cell back in
    long form, padding included: run_date, community, link_pos, link (NULL for padding)."""
    cells = link_matrix_cells(contents, communities)
    days = run_dates(contents.where("kind = 'listing'")) if days is None else days
    if not days:
        return cells.select("run_date", "community", F.col("cell").alias("link_pos"), "link").where(F.lit(False))
    table = write_partitioned(link_matrix_lines(cells, communities, days), os.path.join(root, "link_matrix_table"), days)
    _dated_text(table, root, "{stamp}_forum_links.csv", days, part_bytes)
    return read_link_matrix(contents.sparkSession, root, keep_padding=True)


def read_link_matrix(spark: SparkSession, root: str, keep_padding: bool = False) -> DataFrame:
    """Read the wide link-matrix files back as long rows: run_date (from the file stamp),
    community (the unnamed first column), link_pos (the column's position) and link.

    Each line is cut into its cells by itself, so files may differ in width and have any number of
    columns. The header is the one line that starts with a comma. Empty cells are dropped unless
    ``keep_padding``, which keeps them as NULL links.
    """
    from threadlens.functions.scalar import stamp_to_date

    pattern = os.path.join(root, "*_forum_links.csv")
    if not list_paths(spark, pattern):
        return spark.createDataFrame([], "run_date date, community string, link_pos int, link string")
    file_day = stamp_to_date(F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]*)_forum_links\.csv/", 1))
    lines = spark.read.text(pattern).select(file_day.alias("run_date"), "value").where(~F.col("value").startswith(","))
    quoted = F.col("cell").startswith('"')
    text = F.when(quoted, F.replace(F.expr("substring(cell, 2, length(cell) - 2)"), F.lit('""'), F.lit('"'))).otherwise(F.col("cell"))
    # A cell follows the start of the line or a comma. The first is the community.
    cells = lines.select("run_date", F.regexp_extract_all("value", F.lit(r'(?:^|,)((?:"[^"]*+")++|[^,]*+)'), F.lit(1)).alias("cells"))
    # The community is read before the cells become rows, or each row would cut the whole line again.
    rows = cells.select("run_date", F.get("cells", 0).alias("cell"), F.expr("slice(cells, 2, size(cells))").alias("cells"))
    named = rows.select("run_date", text.alias("community"), "cells").select("run_date", "community", F.posexplode("cells").alias("link_pos", "cell"))
    long = named.select("run_date", "community", "link_pos", F.nullif(text, F.lit("")).alias("link"))
    return long if keep_padding else long.where("link IS NOT NULL")
