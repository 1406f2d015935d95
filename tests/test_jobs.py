"""Restart and rerun laws of the daily entry points."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from threadlens.plans import daily
from threadlens.sources.dictionaries import stop_words


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    return {t: spark.read.parquet(os.path.join(folder, f"{t}.parquet"))
            for t in ["comment_trees", "crawl_pages", "communities", "lemma_lines", "lexicon_lines"]}


def run_backfill(tables, stop, root, **kw):
    return daily.backfill_reports(tables["comment_trees"], tables["crawl_pages"], tables["communities"],
                                  tables["lemma_lines"], tables["lexicon_lines"], stop, root, **kw)


def test_backfill_resumes_after_a_stop(spark, tables, monkeypatch):
    stop = stop_words(spark)
    whole = sorted(run_backfill(tables, stop, tempfile.mkdtemp(), dates_per_batch=2).collect())
    assert whole and len(whole) == len(set((r.run_date, r.community, r.link) for r in whole))

    root = tempfile.mkdtemp()
    real = daily.write_report
    calls = {"n": 0}

    def failing(report, out, dates=None):
        calls["n"] += 1
        if calls["n"] == 3:
            raise RuntimeError("stopped on purpose")
        return real(report, out, dates)

    monkeypatch.setattr(daily, "write_report", failing)
    with pytest.raises(RuntimeError):
        run_backfill(tables, stop, root, dates_per_batch=2)
    monkeypatch.setattr(daily, "write_report", real)
    done_before = spark.read.parquet(os.path.join(root, "completed")).count()
    resumed = sorted(run_backfill(tables, stop, root, dates_per_batch=2).collect())
    assert resumed == whole
    completed = spark.read.parquet(os.path.join(root, "completed"))
    assert completed.count() == completed.select("run_date").distinct().count() > done_before


def test_daily_run_rerun_touches_only_its_day(spark, tables):
    stop = stop_words(spark)
    root = tempfile.mkdtemp()
    days = [dt.date(2024, 4, 22), dt.date(2024, 4, 29)]
    args = (tables["crawl_pages"], tables["communities"], tables["lemma_lines"], tables["lexicon_lines"], stop, root)
    first = sorted(daily.daily_run(*args, run_date=days[0]).collect())
    other = sorted(daily.daily_run(*args, run_date=days[1]).collect())
    other_folder = os.path.join(root, "results", "29_04_24_results_forum")
    before = sorted(os.listdir(other_folder))
    again = sorted(daily.daily_run(*args, run_date=days[0]).collect())
    assert first == again
    assert sorted(os.listdir(other_folder)) == before
    table = spark.read.parquet(os.path.join(root, "report_table"))
    assert sorted(table.where(F.col("run_date") == days[1]).select("link").collect()) == sorted(
        (r.link,) for r in other)
    for name in ["22_04_24_forum.json", "29_04_24_forum.json"]:
        assert os.path.isdir(os.path.join(root, "comments", name))
    assert os.path.isdir(os.path.join(root, "22_04_24_forum_links.csv"))


def test_range_of_days_gives_each_day_its_own_run(spark, tables):
    stop = stop_words(spark)
    args = (tables["crawl_pages"], tables["communities"], tables["lemma_lines"], tables["lexicon_lines"], stop)
    days = daily.page_dates(tables["crawl_pages"])[-2:]
    root = tempfile.mkdtemp()
    ranged = sorted(daily.daily_run_range(*args, root, start_date=days[0]).collect())
    single = tempfile.mkdtemp()
    assert ranged == sorted(r for d in days for r in daily.daily_run(*args, single, run_date=d).collect())
    reports = sorted(os.listdir(os.path.join(root, "results")))
    assert reports == sorted(f"{d:%d_%m_%y}_results_forum" for d in days)
    assert [r for r in ranged if r.run_date == days[1]] == sorted(daily.daily_run(*args, root).collect())


def test_report_rows_equal_the_stored_backfill(spark, tables):
    stop = stop_words(spark)
    stored = sorted(run_backfill(tables, stop, tempfile.mkdtemp()).collect())
    lazy = daily.all_reports(tables["comment_trees"], tables["crawl_pages"], tables["communities"],
                             tables["lemma_lines"], tables["lexicon_lines"], stop)
    assert sorted(lazy.collect()) == stored


def test_zip_join_pairs_each_link_with_its_own_score(spark, data_dir):
    from threadlens.plans import jobs

    folder = os.path.join(data_dir, "sf0.001")
    scored = jobs.keyword_sentiment_job(spark, folder).collect()
    ordered = sorted(scored, key=lambda r: (r.run_date, r.link, r.community))
    want = [(i, r.link, r.result_score_double) for i, r in enumerate(ordered)]
    got = sorted((r.row_id, r.link, r.result_score_double) for r in jobs.zip_join_job(spark, folder).collect())
    assert got == want
