"""Streaming jobs over stored pages and comment-file lines arriving as files.

Sources are file streams of Parquet rows (one or more files in arrival order). Every job
keeps its progress in a checkpoint under its root folder, so a stopped job resumes where it
stopped with no row lost or counted twice, and runs with ``availableNow`` until the input
present at start is processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens import POST_KEY
from threadlens.plans import harvest
from threadlens.plans.daily import contents_report
from threadlens.plans.report import REPORT_COLUMNS
from threadlens.sources.comment_trees import flatten_trees, latest_posts, validate_comment_lines
from threadlens.sources.crawl import latest_fetches
from threadlens.streaming.incremental import DateStore, distinct_ids, run_to_end

PAGE_SCHEMA = ("page_id long, run_date date, fetched_at timestamp, community string, kind string, "
               "url string, http_status int, html string")
LINE_SCHEMA = "source_file string, line_no long, body string"


def file_stream(spark: SparkSession, path: str, schema: str,
                files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet table at ``path``, which is one file, a folder of part files or a glob.

    Spark takes a plain path for a folder; as a glob that only matches itself it may also be a file.
    """
    if not set(path) & set("*?[{"):
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def fetch_counts(pages: DataFrame) -> DataFrame:
    """Crawl counts per (run_date, community, kind): distinct fetches, usable ones, late ones
    and the latest fetch time."""
    per_id = pages.groupBy("page_id").agg(*[F.first(c).alias(c) for c in
                                           ["run_date", "community", "kind", "fetched_at", "usable"]])
    return per_id.groupBy("run_date", "community", "kind").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.sum(F.col("usable").cast("long")).alias("n_usable"),
        F.sum((F.to_date("fetched_at") > F.col("run_date")).cast("long")).alias("n_late"),
        F.max("fetched_at").alias("last_fetched_at"))


def streaming_fetch_counts(stream: DataFrame, root: str) -> DataFrame:
    """Running crawl counts per (run_date, community, kind), maintained batch by batch."""
    def read(batch: DataFrame) -> DataFrame:
        usable = (F.col("http_status") == 200) & F.col("html").isNotNull()
        return batch.select("page_id", "run_date", "community", "kind", "fetched_at", usable.alias("usable"))

    job = DateStore(root, read, lambda rows: distinct_ids(rows, "page_id"), fetch_counts)
    run_to_end(job.start(stream))
    return job.current(stream.sparkSession, "run_date date, community string, kind string, n_fetches long, "
                                            "n_usable long, n_late long, last_fetched_at timestamp")


def streaming_thread_harvest(stream: DataFrame, communities: DataFrame, root: str) -> DataFrame:
    """A threads table kept current from the page stream: each arriving listing (re)defines
    its day's posts, and each winning thread fetch sets their comments. Every page is read once."""
    job = DateStore(root, harvest.page_contents, latest_fetches, lambda contents: harvest.listed_threads(contents, communities))
    run_to_end(job.start(stream))
    return job.current(stream.sparkSession, "run_date date, community string, link string, link_pos int, "
                                            "comments array<string>").select(*harvest.THREAD_COLUMNS)


def streaming_attention_report(stream: DataFrame, communities: DataFrame, lemma_lines: DataFrame,
                               lexicon_lines: DataFrame, stop: list[str], root: str) -> DataFrame:
    """The positive report of the stored-page era, revised for a day whenever its pages land."""
    job = DateStore(root, harvest.page_contents, latest_fetches,
                    lambda contents: contents_report(contents, communities, lemma_lines, lexicon_lines, stop))
    run_to_end(job.start(stream))
    return job.current(stream.sparkSession, "run_date date, community string, link string, "
                                            "result_score_double double").select(*REPORT_COLUMNS)


def streaming_tree_ingest(stream: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Posts of the comment files kept current from a stream of lines: the largest line_no
    wins per post whatever the arrival order; unreadable lines go to a quarantine table.

    Returns (posts, quarantine)."""
    def read(batch: DataFrame) -> DataFrame:
        return flatten_trees(validate_comment_lines(distinct_ids(batch, "line_no")).where("reason IS NULL"))

    job = _TreeIngest(root, read, latest_posts, lambda posts: posts.select(*POST_KEY, "comments", "line_no"), f"{root.rstrip('/')}/quarantine")
    run_to_end(job.start(stream))
    spark = stream.sparkSession
    posts = job.current(spark, "run_date date, community string, link string, comments array<string>, line_no long")
    return posts.select(*POST_KEY, "comments", "line_no"), job.quarantine(spark)


class _TreeIngest(DateStore):
    """Adds a per-batch quarantine side table to the store."""

    def __init__(self, root, read, merge, result, quarantine_root):
        super().__init__(root, read, merge, result)
        self.quarantine_root = quarantine_root

    def process(self, batch: DataFrame, batch_id: int) -> None:
        checked = validate_comment_lines(distinct_ids(batch, "line_no"))
        checked.where("reason IS NOT NULL").select("source_file", "line_no", "run_date", "reason").write.mode(
            "overwrite").parquet(f"{self.quarantine_root}/batch_id={batch_id}")
        super().process(batch, batch_id)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        from threadlens.session import list_paths

        if not list_paths(spark, f"{self.quarantine_root}/batch_id=*"):
            return spark.createDataFrame([], "source_file string, line_no long, run_date date, reason string")
        return spark.read.parquet(self.quarantine_root).drop("batch_id").dropDuplicates(["line_no"])

