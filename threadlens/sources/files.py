"""File sinks and sources of the daily job: reports, staging CSVs, link matrices, comment trees.

Dated outputs are written once as a table partitioned by ``run_date``; the per-day folders
named by a ``dd_MM_yy`` stamp are then written one day at a time from that table, so each
day's write reads only its own partition and a rerun replaces only that day's folder.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.scalar import stamp_to_date
from threadlens.session import list_paths

# Options for staging and report CSVs. Quotes are doubled inside quoted fields and edge
# spaces are kept. NULL is written as \N and '' as "", so the two stay distinct.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
}
CSV_OPTIONS = {**CSV_READ_OPTIONS, "emptyValue": '""'}


def stamp(day: dt.date) -> str:
    """Python-side ``dd_MM_yy`` stamp of a date, for folder names."""
    return day.strftime("%d_%m_%y")


def run_dates(df: DataFrame) -> list[dt.date]:
    """The distinct run dates of ``df``: one value per day, never the rows themselves."""
    return sorted(r[0] for r in df.select("run_date").distinct().collect() if r[0] is not None)


def write_partitioned(df: DataFrame, path: str, dates: list[dt.date] | None = None,
                      fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as a table partitioned by run_date, replacing only the partitions written.

    With ``dates``, each of these is replaced: one without rows in ``df`` is empty afterwards.
    Returns the table read back, so later steps start from the stored rows.
    """
    spark = df.sparkSession
    folders = [os.path.join(path, f"run_date={day}") for day in dates or []]
    before = {folder: list_paths(spark, os.path.join(folder, "*")) for folder in folders}
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    out = df if dates is None else df.where(F.col("run_date").isin(dates))
    out.write.mode("overwrite").partitionBy("run_date").format(fmt).save(path)
    for folder, files in before.items():
        if files and list_paths(spark, os.path.join(folder, "*")) == files:  # Spark keeps partitions that get no rows
            spark.createDataFrame([], df.drop("run_date").schema).write.mode("overwrite").format(fmt).save(folder)
    return spark.read.schema(df.schema).format(fmt).load(path)


def write_dated_csv(table: DataFrame, root: str, name_format: str, columns: list[str],
                    dates: list[dt.date] | None = None, options: dict | None = None) -> list[str]:
    """Write one CSV folder per run date, ``root/<name_format with {stamp}>``, from a stored
    table partitioned by run_date. A rerun of a date replaces only that date's folder."""
    opts = dict(CSV_OPTIONS if options is None else options)

    def write(day: dt.date) -> str:
        path = os.path.join(root, name_format.format(stamp=stamp(day)))
        (table.where(F.col("run_date") == F.lit(day)).select(*columns)
         .write.mode("overwrite").options(**opts).csv(path))
        return path

    return per_day(write, dates if dates is not None else run_dates(table))


def per_day(action, days: list, parallel: int = 8) -> list:
    """Run a small per-day write for every day, several at once (each is its own Spark job
    over one stored partition, so they only share the cluster's task slots)."""
    days = list(days)
    if len(days) <= 1:
        return [action(d) for d in days]
    with ThreadPoolExecutor(max_workers=min(parallel, len(days))) as pool:
        return list(pool.map(action, days))


def write_report(report: DataFrame, root: str, dates: list[dt.date] | None = None) -> DataFrame:
    """Store the report partitioned by run_date under ``root/report_table`` and write one
    ``root/results/{dd_MM_yy}_results_forum`` CSV folder per day (header link,result_score_double).
    Returns the stored report table."""
    table = write_partitioned(report, os.path.join(root, "report_table"), dates)
    days = dates if dates is not None else run_dates(table)
    write_dated_csv(table, os.path.join(root, "results"), "{stamp}_results_forum",
                    ["link", "result_score_double"], days)
    return table


def read_dated_reports(spark: SparkSession, results_root: str,
                       run_date: dt.date | None = None) -> DataFrame:
    """Read report folders ``{dd_MM_yy}_results_forum`` back with their run date.

    Folders whose stamp is malformed are skipped; ``run_date`` selects one day.
    """
    glob = "*_results_forum" if run_date is None else f"{stamp(run_date)}_results_forum"
    df = (
        spark.read.options(**CSV_READ_OPTIONS)
        .schema("link string, result_score_double double")
        .csv(os.path.join(results_root, glob))
    )
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]*)_results_forum/[^/]*$", 1)
    day = F.when(folder.rlike(r"^[0-9]{2}_[0-9]{2}_[0-9]{2}$"), stamp_to_date(folder))
    out = df.withColumn("run_date", day).where(F.col("run_date").isNotNull())
    return out.select("run_date", "link", "result_score_double")


LOOKS_NULL = r"^\\+N$"


def write_post_csv(posts: DataFrame, root: str, dates: list[dt.date] | None = None) -> list[str]:
    """Write staging files ``{dd_MM_yy}_forum_to_process.csv`` (header link,text), quoted so
    that any text round-trips: commas, quotes, line breaks, edge spaces, '' versus NULL.

    A text that looks like the mark for NULL, backslashes and an N, is written with one more backslash.
    """
    text = F.when(F.col("text").rlike(LOOKS_NULL), F.concat(F.lit("\\"), "text")).otherwise(F.col("text"))
    table = write_partitioned(posts.select("run_date", "link", text.alias("text")), os.path.join(root, "posts_table"), dates)
    return write_dated_csv(table, root, "{stamp}_forum_to_process.csv", ["link", "text"], dates)


def read_post_csv(spark: SparkSession, root: str, legacy: bool = False) -> DataFrame:
    """Read staging files back as (run_date, link, text), all strings.

    ``legacy=True`` reads with Spark's default CSV options, as the original job did: text
    written without quoting is then cut at its first comma or line break.
    """
    reader = spark.read.option("header", "true")
    if not legacy:
        reader = reader.options(**CSV_READ_OPTIONS)
    df = reader.schema("link string, text string").csv(os.path.join(root, "*_forum_to_process.csv"))
    day = stamp_to_date(F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]*)_forum_to_process\.csv/", 1))
    text = F.col("text")
    if not legacy:
        text = F.when(text.rlike(LOOKS_NULL), F.expr("substring(text, 2)")).otherwise(text)
    return df.select(day.alias("run_date"), "link", text.alias("text"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as (source_file, line_no, line), line_no 1-based within each file.

    Used to load a lemma dictionary, a lexicon or comment-tree files from text. A large file
    may be split over several tasks in any order, so lines are ordered by the byte offset of
    their split, then by their position within it.
    """
    from threadlens.operators.ordering import with_row_index

    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_seq"))
    ranked = with_row_index(raw, ["source_file", "_block", "_seq"], "_g")
    starts = ranked.groupBy("source_file").agg(F.min("_g").alias("_s"))
    return ranked.join(starts, "source_file").select(
        "source_file", (F.col("_g") - F.col("_s") + 1).alias("line_no"), "line")


def read_comment_tree_files(spark: SparkSession, path: str) -> DataFrame:
    """Read comment-tree files (one JSON line per community) as comment_trees rows:
    source_file, line_no (0-based, file order) and body."""
    lines = read_text_lines(spark, path)
    return lines.select("source_file", (F.col("line_no") - 1).alias("line_no"), F.col("line").alias("body"))


def read_dictionary_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a dictionary text file (lemmas or lexicon) as (line_no, line)."""
    return read_text_lines(spark, path).select("line_no", "line")
