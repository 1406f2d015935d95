"""File round trips, reruns of one day, and stream restarts."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from threadlens.sources.files import read_dated_reports, read_post_csv, write_post_csv, write_report
from threadlens.streaming.jobs import PAGE_SCHEMA, file_stream, fetch_counts, streaming_fetch_counts
from threadlens.streaming.jobs import LINE_SCHEMA, streaming_tree_ingest
from threadlens.sources.comment_trees import parse_comment_trees, validate_comment_lines

D1, D2 = dt.date(2024, 4, 8), dt.date(2024, 4, 9)


def fresh():
    return tempfile.mkdtemp(prefix="threadlens-test-")


def test_post_csv_round_trip(spark):
    texts = ['comma, "quotes"', "line\nbreak\r\nand more", "  edge spaces  ", "", None, "Ünïcödé 🙂", "N\\", "\\N", "\\\\N", "a\\N", "\\"]
    posts = spark.createDataFrame([(D1, f"l{i}", t) for i, t in enumerate(texts)],
                                  "run_date date, link string, text string")
    root = fresh()
    write_post_csv(posts, root)
    assert os.path.isdir(os.path.join(root, "08_04_24_forum_to_process.csv"))
    back = {r.link: r.text for r in read_post_csv(spark, root).collect()}
    assert back == {f"l{i}": t for i, t in enumerate(texts)}


def test_legacy_read_cuts_text(spark):
    root = fresh()
    folder = os.path.join(root, "08_04_24_forum_to_process.csv")
    spark.createDataFrame([("link,text",), ("l1,Nice work, I love it",)], "value string").coalesce(1) \
        .write.text(folder)
    assert [r.text for r in read_post_csv(spark, root, legacy=True).collect()] == ["Nice work"]


def test_report_rerun_replaces_only_its_day(spark):
    root = fresh()
    rows = [(D1, "A", "a", 1.0), (D2, "A", "b", 2.0)]
    report = spark.createDataFrame(rows, "run_date date, community string, link string, result_score_double double")
    write_report(report, root)
    write_report(spark.createDataFrame([(D2, "A", "c", 3.0)], report.schema), root, [D2])
    os.makedirs(os.path.join(root, "results", "xx_04_24_results_forum"))
    got = sorted((str(r.run_date), r.link, r.result_score_double)
                 for r in read_dated_reports(spark, os.path.join(root, "results")).collect())
    assert got == [("2024-04-08", "a", 1.0), ("2024-04-09", "c", 3.0)]
    one = read_dated_reports(spark, os.path.join(root, "results"), D1).collect()
    assert [(r.link, r.run_date) for r in one] == [("a", D1)]


def _split_into_files(df, folder, order, n):
    for i, part in enumerate(range(n)):
        df.where(F.col(order) % n == part).coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}.parquet"))


def test_fetch_count_stream_resumes_to_batch_result(spark, sf001):
    pages = spark.read.parquet(os.path.join(sf001, "crawl_pages.parquet"))
    src = fresh()
    ordered = pages.withColumn("_b", (F.col("page_id") / 40).cast("long"))
    for b in sorted(r._b for r in ordered.select("_b").distinct().collect()):
        ordered.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(os.path.join(src, f"b{b:04d}"))
    root = fresh()
    # A first run that only sees part of the input, then a restart that sees all of it.
    first = file_stream(spark, os.path.join(src, "b000[0-2]"), PAGE_SCHEMA, files_per_batch=1)
    streaming_fetch_counts(first, root)
    rest = file_stream(spark, os.path.join(src, "*"), PAGE_SCHEMA, files_per_batch=2)
    got = streaming_fetch_counts(rest, root)
    usable = (F.col("http_status") == 200) & F.col("html").isNotNull()
    want = fetch_counts(pages.select("page_id", "run_date", "community", "kind", "fetched_at", usable.alias("usable")))
    assert sorted(got.collect()) == sorted(want.collect())


def test_tree_ingest_later_line_wins_in_any_order(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "comment_trees.parquet"))
    src = fresh()
    n = lines.count()
    assert n > 2
    # Files arrive in reverse line order, so earlier lines land after later ones.
    ordered = lines.withColumn("_b", (F.lit(n) - F.col("line_no")).cast("long"))
    for b in sorted(r._b for r in ordered.select("_b").distinct().collect()):
        ordered.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(os.path.join(src, f"b{b:05d}"))
    stream = file_stream(spark, os.path.join(src, "*"), LINE_SCHEMA, files_per_batch=3)
    posts, quarantine = streaming_tree_ingest(stream, fresh())
    want = parse_comment_trees(lines).select("run_date", "community", "link", "comments", "line_no")
    assert sorted(posts.collect()) == sorted(want.collect())
    rejected = validate_comment_lines(lines).where("reason IS NOT NULL").select("line_no", "reason").distinct()
    assert sorted(quarantine.select("line_no", "reason").collect()) == sorted(rejected.collect())


def test_page_streams_equal_batch_jobs(spark, data_dir, stop):
    from threadlens.plans.daily import page_report
    from threadlens.plans.harvest import harvest_threads
    from threadlens.sources.dictionaries import stop_words
    from threadlens.streaming.jobs import streaming_attention_report, streaming_thread_harvest

    folder = os.path.join(data_dir, "sf0.001")
    pages = spark.read.parquet(os.path.join(folder, "crawl_pages.parquet"))
    communities = spark.read.parquet(os.path.join(folder, "communities.parquet"))
    lemma_lines = spark.read.parquet(os.path.join(folder, "lemma_lines.parquet"))
    lexicon_lines = spark.read.parquet(os.path.join(folder, "lexicon_lines.parquet"))
    src = fresh()
    ordered = pages.withColumn("_b", (F.col("page_id") / 25).cast("long"))
    for b in sorted(r._b for r in ordered.select("_b").distinct().collect()):
        ordered.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(os.path.join(src, f"b{b:04d}"))
    stored = fresh()
    threads = streaming_thread_harvest(file_stream(spark, os.path.join(src, "*"), PAGE_SCHEMA, files_per_batch=2),
                                       communities, stored)
    assert sorted(threads.collect()) == sorted(harvest_threads(pages, communities).collect())
    stop = stop_words(spark)
    assert "html" not in threads.sparkSession.read.parquet(os.path.join(stored, "state")).columns
    report = streaming_attention_report(file_stream(spark, os.path.join(src, "*"), PAGE_SCHEMA, files_per_batch=3),
                                        communities, lemma_lines, lexicon_lines, stop, fresh())
    want = page_report(pages, communities, lemma_lines, lexicon_lines, stop)
    assert sorted(report.collect()) == sorted(want.collect())


def test_rerun_without_rows_empties_its_date_only(spark, tmp_path):
    first, second = dt.date(2024, 5, 1), dt.date(2024, 5, 2)
    schema = "run_date date, link string, result_score_double double"
    rows = spark.createDataFrame([(first, "a", 1.0), (second, "b", 2.0)], schema)
    write_report(rows, str(tmp_path), [first, second])
    table = write_report(rows.where("link = 'b'"), str(tmp_path), [first])
    assert [tuple(r) for r in table.select("run_date", "link").collect()] == [(second, "b")]
    assert [r.link for r in read_dated_reports(spark, str(tmp_path / "results")).collect()] == ["b"]
    again = write_report(rows, str(tmp_path), [first])
    assert sorted(r.link for r in again.collect()) == ["a", "b"]
