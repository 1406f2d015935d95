"""Stored fetches of listing and thread pages: validation, de-duplication and quality counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FETCH_KEY = ["run_date", "community", "kind", "url"]
FETCH_COLUMNS = ["page_id", "run_date", "community", "kind", "url", "fetched_at", "html"]


def is_usable(status="http_status", html="html"):
    """A fetch is usable when its status is 200 and its markup is present."""
    return (F.col(status) == 200) & F.col(html).isNotNull()


def latest_fetches(rows: DataFrame) -> DataFrame:
    """The latest row per (run_date, community, kind, url), with all its columns.

    Ties on fetched_at keep the larger page_id; replayed rows (same page_id) are identical,
    so they fall out of the same ranking. run_date is kept as stored, even for late rows.
    """
    latest = Window.partitionBy(*FETCH_KEY).orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    return rows.withColumn("_rank", F.row_number().over(latest)).where("_rank = 1").drop("_rank")


def usable_fetches(pages: DataFrame, kind: str | None = None) -> DataFrame:
    """The latest usable fetch of each page with its markup, which this moves between tasks.

    To read what pages hold, extract first and choose afterwards: see ``plans.harvest.page_contents``.
    """
    rows = pages.where(is_usable())
    if kind is not None:
        rows = rows.where(F.col("kind") == kind)
    return latest_fetches(rows.select(*FETCH_COLUMNS))


def fetched_in_time(rows: DataFrame) -> DataFrame:
    """Rows fetched on their run date or before it (UTC): what was known when that day's job ran."""
    return rows.where(F.to_date("fetched_at") <= F.col("run_date"))


def fetch_rejections(pages: DataFrame) -> DataFrame:
    """Rows rejected by ``usable_fetches``, counted per reason.

    Reasons: 'replay' (extra copies of a page_id), 'failed_status' (status not 200),
    'null_html' (status 200 without markup) and 'superseded' (usable, but a later fetch of
    the same page wins). Only narrow columns are shuffled; the markup never moves.
    """
    narrow = pages.select("page_id", *FETCH_KEY, "fetched_at", "http_status",
                          F.col("html").isNull().alias("html_null"))
    per_id = narrow.groupBy("page_id").agg(
        (F.count(F.lit(1)) - 1).alias("copies"),
        F.first(F.struct(*[c for c in narrow.columns if c != "page_id"])).alias("r"),
    ).select("page_id", "copies", "r.*")
    usable = (F.col("http_status") == 200) & ~F.col("html_null")
    ranked = per_id.withColumn("_rank", F.when(usable, F.row_number().over(
        Window.partitionBy(*FETCH_KEY, usable).orderBy(F.col("fetched_at").desc(), F.col("page_id").desc()))))
    reason = (
        F.when(F.col("http_status") != 200, "failed_status")
        .when(F.col("html_null"), "null_html")
        .when(F.col("_rank") > 1, "superseded")
    )
    counts = ranked.select(reason.alias("reason"), "copies")
    per_reason = counts.where("reason IS NOT NULL").groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))
    replays = counts.agg(F.sum("copies").alias("n_rows")).select(F.lit("replay").alias("reason"), "n_rows")
    return per_reason.unionByName(replays)


def fetch_health(pages: DataFrame) -> DataFrame:
    """Crawl quality per (run_date, kind): fetches, replays, failures, truncation, lateness
    and refetched urls. Distinct page_ids count once."""
    per_id = pages.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("run_date").alias("run_date"), F.first("kind").alias("kind"),
        F.first("community").alias("community"), F.first("url").alias("url"),
        F.first("http_status").alias("http_status"), F.first("fetched_at").alias("fetched_at"),
        F.first(F.col("html").isNull()).alias("html_null"),
        F.first(F.col("html").contains("</html>")).alias("has_end"),
    )
    failed = (F.col("http_status") != 200) | F.col("html_null")
    truncated = (F.col("http_status") == 200) & ~F.col("html_null") & ~F.coalesce(F.col("has_end"), F.lit(False))
    late = F.to_date(F.col("fetched_at")) > F.col("run_date")
    base = per_id.groupBy("run_date", "kind").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        (F.sum("copies") - F.count(F.lit(1))).alias("n_replayed"),
        F.sum(failed.cast("long")).alias("n_failed"),
        F.sum(truncated.cast("long")).alias("n_truncated"),
        F.sum(late.cast("long")).alias("n_late"),
    )
    refetched = (
        per_id.groupBy("run_date", "kind", "community", "url").count().where("count > 1")
        .groupBy("run_date", "kind").agg(F.count(F.lit(1)).alias("n_refetched_urls"))
    )
    return base.join(refetched, ["run_date", "kind"], "left").select(
        "run_date", "kind", "n_fetches", "n_replayed", "n_failed", "n_truncated", "n_late",
        F.coalesce("n_refetched_urls", F.lit(0)).cast("long").alias("n_refetched_urls"),
    )
