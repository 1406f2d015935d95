"""Daily entry points: one stored-page run date, a resumable backfill of both eras, and the
original staged route kept for comparison."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators.ordering import with_row_index
from threadlens.plans import harvest
from threadlens.plans.keywords import keyword_extraction, keyword_sentiment
from threadlens.plans.posts import concat_comments, prepare_posts
from threadlens.plans.report import REPORT_COLUMNS, keep_links, positive_only, project_report, report_posts
from threadlens.session import list_paths, stable, written
from threadlens.sources.comment_trees import validate_comment_lines
from threadlens.sources.dictionaries import parse_lemma_dictionary, parse_lexicon
from threadlens.sources.files import stamp, write_partitioned, write_report


def page_posts(contents: DataFrame, communities: DataFrame) -> DataFrame:
    """Listed threads as posts: comments joined with one space ('' for none)."""
    return concat_comments(harvest.listed_threads(contents, communities))


def contents_report(contents: DataFrame, communities: DataFrame, lemma_lines: DataFrame,
                    lexicon_lines: DataFrame, stop: list[str]) -> DataFrame:
    """Positive posts of the run dates present in ``contents`` (see ``harvest.page_contents``)."""
    scored = keyword_sentiment(keyword_extraction(page_posts(contents, communities), stop),
                               parse_lemma_dictionary(lemma_lines), parse_lexicon(lexicon_lines))
    return project_report(positive_only(scored))


def page_report(pages: DataFrame, communities: DataFrame, lemma_lines: DataFrame,
                lexicon_lines: DataFrame, stop: list[str]) -> DataFrame:
    """``contents_report`` of stored pages."""
    return contents_report(harvest.page_contents(pages), communities, lemma_lines, lexicon_lines, stop)


def daily_run(pages: DataFrame, communities: DataFrame, lemma_lines: DataFrame, lexicon_lines: DataFrame,
              stop: list[str], root: str, run_date: dt.date | None = None) -> DataFrame:
    """Run one day, by default the latest in ``pages``: harvest its threads, write its comment tree
    and link matrix, score its posts and write its report folder, replacing any earlier run of
    that date only.

    Late fetches count for the run date they carry. Returns the stored report rows.
    """
    run_date = run_date or pages.agg(F.max("run_date")).first()[0]
    return _run_days(pages, communities, lemma_lines, lexicon_lines, stop, root, [run_date] if run_date else [])


def daily_run_range(pages: DataFrame, communities: DataFrame, lemma_lines: DataFrame, lexicon_lines: DataFrame,
                    stop: list[str], root: str, start_date: dt.date | None = None,
                    end_date: dt.date | None = None) -> DataFrame:
    """``daily_run`` for every date from ``start_date`` to ``end_date`` that has pages, in one pass.

    Both ends are included; by default they are the first and last date in ``pages``. Each date
    gets its own files and report, an empty one too. Other dates keep theirs.
    """
    days = [d for d in page_dates(pages) if (start_date or d) <= d <= (end_date or d)]
    return _run_days(pages, communities, lemma_lines, lexicon_lines, stop, root, days)


def _run_days(pages: DataFrame, communities: DataFrame, lemma_lines: DataFrame, lexicon_lines: DataFrame,
              stop: list[str], root: str, days: list[dt.date]) -> DataFrame:
    chosen = F.col("run_date").isin(days)
    contents = written(harvest.page_contents(pages.where(chosen)), "page_contents")
    threads = write_partitioned(harvest.listed_threads(contents, communities), os.path.join(root, "threads"), days)
    threads = threads.where(chosen)
    harvest.write_comment_tree(threads, communities, root, days)
    harvest.write_link_matrix(contents, communities, root, days)
    scored = keyword_sentiment(keyword_extraction(concat_comments(threads), stop),
                               parse_lemma_dictionary(lemma_lines), parse_lexicon(lexicon_lines))
    table = write_report(project_report(positive_only(scored)), root, days)
    return table.where(chosen).select(*REPORT_COLUMNS)


def tree_dates(comment_lines: DataFrame) -> list[dt.date]:
    """Run dates of readable comment-file lines (one value per day)."""
    valid = validate_comment_lines(comment_lines).where("reason IS NULL")
    return sorted(r[0] for r in valid.select("run_date").distinct().collect())


def page_dates(pages: DataFrame) -> list[dt.date]:
    return sorted(r[0] for r in pages.select("run_date").distinct().collect() if r[0] is not None)


def _completed(spark: SparkSession, path: str) -> set[dt.date]:
    """Dates recorded as finished by earlier batches (none before the first batch ends)."""
    if not list_paths(spark, os.path.join(path, "*.parquet")):
        return set()
    return {r[0] for r in spark.read.parquet(path).select("run_date").collect()}


def backfill_reports(comment_lines: DataFrame, pages: DataFrame, communities: DataFrame,
                     lemma_lines: DataFrame, lexicon_lines: DataFrame, stop: list[str], root: str,
                     dates_per_batch: int = 28, needle: str = "forum.example") -> DataFrame:
    """Rebuild the reports of every run date of both eras into ``root/report_table``
    (partitioned by run_date) and one CSV folder per day, in batches of dates.

    Each batch overwrites only its own partitions, then records its dates in
    ``root/completed``. A restarted backfill skips recorded dates and redoes the rest, so a
    stop at any point leaves no date missing or doubled.
    """
    spark = comment_lines.sparkSession
    done_path = os.path.join(root, "completed")
    done = _completed(spark, done_path)
    legacy = [d for d in tree_dates(comment_lines) if d not in done]
    recent = [d for d in page_dates(pages) if d not in done]
    batches = [("trees", legacy[i:i + dates_per_batch]) for i in range(0, len(legacy), dates_per_batch)]
    batches += [("pages", recent[i:i + dates_per_batch]) for i in range(0, len(recent), dates_per_batch)]
    for era, days in batches:
        if era == "trees":
            posts = prepare_posts(comment_lines).where(F.col("run_date").isin(days))
            report = report_posts(posts, lemma_lines, lexicon_lines, stop, needle)
        else:
            report = page_report(pages.where(F.col("run_date").isin(days)), communities,
                                 lemma_lines, lexicon_lines, stop)
        write_report(report, root, days)
        spark.createDataFrame([(d,) for d in days], "run_date date").write.mode("append").parquet(done_path)
    table = spark.read.parquet(os.path.join(root, "report_table"))
    return table.select(*REPORT_COLUMNS)


def all_reports(comment_lines: DataFrame, pages: DataFrame, communities: DataFrame, lemma_lines: DataFrame,
                lexicon_lines: DataFrame, stop: list[str], needle: str = "forum.example") -> DataFrame:
    """The rows ``backfill_reports`` stores, without its report table and dated folders: the
    comment-file report of every tree date and the stored-page report of every page date."""
    trees = report_posts(prepare_posts(comment_lines), lemma_lines, lexicon_lines, stop, needle)
    return trees.unionByName(page_report(pages, communities, lemma_lines, lexicon_lines, stop))


def legacy_staged_report(comment_lines: DataFrame, lemma_lines: DataFrame, lexicon_lines: DataFrame,
                         stop: list[str], root: str, needle: str = "forum.example") -> DataFrame:
    """The original route, reproduced: posts are written to an unquoted ``link,text`` staging
    file, read back with default CSV options (text is cut at its first comma or line break,
    and continuation lines become rows), filtered by a link substring, scored, and paired with
    their links by position in the file.

    The positional ids are assigned once on the stored staging rows, so the pairing is the
    same however the two branches are partitioned.
    """
    spark = comment_lines.sparkSession
    posts = prepare_posts(comment_lines)
    staging = os.path.join(root, "staging")
    lines = posts.select("run_date", F.concat_ws(",", "link", "text").alias("line"))
    header = posts.select("run_date").distinct().select("run_date", F.lit("link,text").alias("line"))
    ordered = header.withColumn("_o", F.lit(0)).unionByName(lines.withColumn("_o", F.lit(1)))
    for day in sorted(r[0] for r in posts.select("run_date").distinct().collect()):
        (ordered.where(F.col("run_date") == F.lit(day)).repartition(1).sortWithinPartitions("_o")
         .select("line").write.mode("overwrite").text(os.path.join(staging, f"{stamp(day)}_forum_to_process.csv")))
    read = spark.read.option("header", "true").csv(os.path.join(staging, "*_forum_to_process.csv"))
    day = F.try_to_date(F.regexp_extract(F.col("_metadata.file_path"), r"/([0-9_]{8})_forum_to_process\.csv/", 1), "dd_MM_yy")
    read = read.withColumn("run_date", day).withColumn("_file", F.col("_metadata.file_path"))
    staged = stable(with_row_index(read.withColumn("_row", F.monotonically_increasing_id()), ["_file", "_row"]))
    kept = keep_links(staged, needle)
    links = kept.select("row_id", "run_date", "link")
    texts = kept.select("row_id", F.coalesce("text", F.lit("")).alias("text"), F.lit("").alias("community"),
                        "run_date", F.col("row_id").cast("string").alias("link"))
    scored = keyword_sentiment(keyword_extraction(texts, stop, sep=","), parse_lemma_dictionary(lemma_lines),
                               parse_lexicon(lexicon_lines))
    scores = scored.select("row_id", "result_score_double")
    paired = links.join(scores, "row_id")
    return positive_only(paired).select("run_date", "link", "result_score_double")

