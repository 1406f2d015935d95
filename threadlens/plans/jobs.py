"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

Inputs are Parquet tables named ``communities``, ``crawl_pages``, ``comment_trees``,
``lemma_lines`` and ``lexicon_lines``. Jobs that write files write under a fresh folder in
the shared checkpoint folder (``spark.checkpoint.dir``) and return their result as a
DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens import POST_KEY
from threadlens.functions.scalar import sentiment_label as label_of
from threadlens.operators import text as text_ops
from threadlens.operators import yake
from threadlens.operators.sentiment import lemmatize as lemmatize_tokens
from threadlens.operators import ordering
from threadlens.operators.sentiment import positive_terms, text_sentiment
from threadlens.operators import links as link_ops
from threadlens.operators import pages as page_ops
from threadlens.plans import analytics, daily, harvest, lexicon_review, related, revisions, trends
from threadlens.plans import keywords as kw
from threadlens.plans import posts as posts_plan
from threadlens.plans import report as report_plan
from threadlens.session import read_table, run_folder, stable, tune, written
from threadlens.sources import comment_trees as trees
from threadlens.sources import crawl
from threadlens.sources import dictionaries as dicts
from threadlens.sources import files
from threadlens.streaming import jobs as streams


def _start(spark: SparkSession) -> SparkSession:
    return tune(spark)


def _stop_words(spark: SparkSession) -> list[str]:
    return dicts.stop_words(spark)


def _tree_posts(spark: SparkSession, folder: str) -> DataFrame:
    return posts_plan.prepare_posts(read_table(spark, folder, "comment_trees"))


def _lemmas(spark: SparkSession, folder: str) -> DataFrame:
    return dicts.parse_lemma_dictionary(read_table(spark, folder, "lemma_lines"))


def _lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return dicts.parse_lexicon(read_table(spark, folder, "lexicon_lines"))


def _tree_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return kw.keyword_extraction(_tree_posts(spark, folder), _stop_words(spark))


# Sources and dictionaries ------------------------------------------------------------------

def parse_comment_trees_job(spark: SparkSession, folder: str) -> DataFrame:
    """Posts of the comment files; quarantined lines are written beside the run."""
    _start(spark)
    lines = read_table(spark, folder, "comment_trees")
    out = run_folder(spark, "parse_comment_trees")
    trees.quarantined_lines(lines).write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    return trees.parse_comment_trees(lines).select(*POST_KEY, "comments", "line_no")


def parse_lemma_dictionary_job(spark: SparkSession, folder: str) -> DataFrame:
    """One lemma per inflected form."""
    _start(spark)
    return _lemmas(spark, folder)


def parse_lexicon_job(spark: SparkSession, folder: str) -> DataFrame:
    """One weighted term per row."""
    _start(spark)
    return _lexicon(spark, folder)


def lemma_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Forms claimed by more than one lemma."""
    _start(spark)
    return dicts.lemma_conflicts(read_table(spark, folder, "lemma_lines"))


def lexicon_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Terms given more than one label."""
    _start(spark)
    return dicts.lexicon_conflicts(read_table(spark, folder, "lexicon_lines"))


# Posts and text ------------------------------------------------------------------------------

def prepare_posts_job(spark: SparkSession, folder: str) -> DataFrame:
    """One text per post of the comment files; writes the quoted staging files."""
    _start(spark)
    posts = _tree_posts(spark, folder)
    files.write_post_csv(posts, run_folder(spark, "prepare_posts"))
    return posts


def split_sentences_job(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    return text_ops.split_sentences(_tree_posts(spark, folder), POST_KEY)


def tokenize_sentences_job(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    return text_ops.sentence_tokens(_tree_posts(spark, folder), POST_KEY).select(*POST_KEY, "sent_id", "pos", "token")


def tokenize_text_job(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    return text_ops.tokenize_text(_tree_posts(spark, folder), POST_KEY)


def lemmatize_job(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    tokens = text_ops.tokenize_text(_tree_posts(spark, folder), POST_KEY)
    return lemmatize_tokens(tokens, _lemmas(spark, folder)).select(*POST_KEY, "pos", "token", "lemma")


def sentiment_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon score of each post's full text, without keyword extraction."""
    _start(spark)
    scored = text_sentiment(_tree_posts(spark, folder), POST_KEY, "text",
                            _lemmas(spark, folder), _lexicon(spark, folder))
    return scored.select(*POST_KEY, "n_matched", "score")


# Keywords ------------------------------------------------------------------------------------

def yake_term_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    docs = kw.by_post(_tree_posts(spark, folder))
    scores = yake.yake_term_scores(text_ops.sentence_tokens(docs, POST_KEY), POST_KEY, _stop_words(spark))
    return scores.select(*POST_KEY, "term", "tf", "is_stop", "score")


def yake_candidates_job(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    docs = kw.by_post(_tree_posts(spark, folder))
    return yake.yake_candidates(text_ops.sentence_tokens(docs, POST_KEY), POST_KEY, _stop_words(spark))


def yake_candidate_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    docs = kw.by_post(_tree_posts(spark, folder))
    scores = yake.yake_candidate_scores(text_ops.sentence_tokens(docs, POST_KEY), POST_KEY, _stop_words(spark))
    return scores.select(*POST_KEY, "keyword", "score")


def yake_keywords_job(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    docs = kw.by_post(_tree_posts(spark, folder))
    return yake.yake_keywords(text_ops.sentence_tokens(docs, POST_KEY), POST_KEY, _stop_words(spark))


def keyword_extraction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's seven best keywords and their joined string."""
    _start(spark)
    return _tree_keywords(spark, folder).select(*POST_KEY, "keywords", "keywords_string")


def keyword_sentiment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon score of each post's keyword string."""
    _start(spark)
    scored = kw.keyword_sentiment(_tree_keywords(spark, folder), _lemmas(spark, folder), _lexicon(spark, folder))
    return scored.select(*POST_KEY, "keywords_string", "result_score_double")


def first_keyword_sentiment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon score of each post's top-ranked keyword only."""
    _start(spark)
    scored = kw.first_keyword_sentiment(_tree_keywords(spark, folder), _lemmas(spark, folder), _lexicon(spark, folder))
    return scored.select(*POST_KEY, "first_keyword", "result_score_double")


def sentiment_label_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword score labelled positive (zero included) or negative."""
    _start(spark)
    scored = kw.keyword_sentiment(_tree_keywords(spark, folder), _lemmas(spark, folder), _lexicon(spark, folder))
    return scored.select(*POST_KEY, "result_score_double", label_of(F.col("result_score_double")).alias("label"))


def score_to_double_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-keyword score annotations of each post, read as one number when there is exactly one."""
    _start(spark)
    ann = kw.keyword_score_annotations(_tree_keywords(spark, folder), _lemmas(spark, folder), _lexicon(spark, folder))
    return ann.select(*POST_KEY, F.col("n_scores").cast("int").alias("n_scores"), "value")


def positive_attention_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship: positive posts of every comment-file run date, written one folder per day."""
    _start(spark)
    lines = read_table(spark, folder, "comment_trees")
    out = run_folder(spark, "positive_attention_report")
    trees.quarantined_lines(lines).write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    report = report_plan.positive_attention_report(
        lines, read_table(spark, folder, "lemma_lines"), read_table(spark, folder, "lexicon_lines"), _stop_words(spark)
    )
    return files.write_report(report, out).select(*report_plan.REPORT_COLUMNS)


# Stored pages --------------------------------------------------------------------------------

def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "crawl_pages")


def _contents(spark: SparkSession, folder: str) -> DataFrame:
    """What every stored page holds; the markup is not read again after this."""
    return harvest.page_contents(_pages(spark, folder))


def _communities(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "communities")


def usable_fetches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Latest good fetch per page; rejected rows are counted per reason beside the run."""
    _start(spark)
    pages = _pages(spark, folder)
    crawl.fetch_rejections(pages).write.mode("overwrite").parquet(
        os.path.join(run_folder(spark, "usable_fetches"), "rejections"))
    return crawl.usable_fetches(pages)


def fetch_health_job(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    return crawl.fetch_health(_pages(spark, folder))


def top_tab_links_job(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    listings = _pages(spark, folder).where(crawl.is_usable() & (F.col("kind") == "listing"))
    return crawl.latest_fetches(page_ops.nth_menu_link(listings)).select("page_id", "url", "top_href")


def listing_links_job(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    return harvest.listing_links(_contents(spark, folder)).select("page_id", "link_pos", "href", "anchor_text")


def daily_post_links_job(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    return harvest.post_links(_contents(spark, folder), _communities(spark, folder))


def thread_comments_job(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    return harvest.thread_pages(_contents(spark, folder)).select("page_id", "run_date", "community", "url", "comments")


def missing_thread_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    return harvest.missing_thread_pages(_pages(spark, folder), _communities(spark, folder))


def links_per_community_job(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    contents = _contents(spark, folder)
    return link_ops.links_per_community(contents.where("kind = 'listing'"), harvest.listing_links(contents), _communities(spark, folder))


def collect_links_job(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    return link_ops.collect_links(harvest.post_links(_contents(spark, folder), _communities(spark, folder)))


def harvest_threads_job(spark: SparkSession, folder: str) -> DataFrame:
    """The daily crawl job over every run date: threads, comment-tree files, link matrices
    and comment totals, written under a fresh run folder."""
    _start(spark)
    pages, communities = _pages(spark, folder), _communities(spark, folder)
    out = run_folder(spark, "harvest_threads")
    contents = written(harvest.page_contents(pages), "page_contents")
    threads = files.write_partitioned(harvest.listed_threads(contents, communities), os.path.join(out, "threads"))
    days = files.run_dates(pages)
    harvest.write_comment_tree(threads, communities, out, days)
    harvest.write_link_matrix(contents, communities, out, days)
    harvest.total_comments(threads).write.mode("overwrite").parquet(os.path.join(out, "total_comments"))
    return threads.select(*harvest.THREAD_COLUMNS)


def total_comments_job(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    return harvest.total_comments(harvest.harvest_threads(_pages(spark, folder), _communities(spark, folder)))


def write_comment_tree_job(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    threads = harvest.harvest_threads(_pages(spark, folder), _communities(spark, folder))
    return harvest.write_comment_tree(threads, _communities(spark, folder), run_folder(spark, "write_comment_tree"))


def write_link_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    return harvest.write_link_matrix(_contents(spark, folder), _communities(spark, folder),
                                     run_folder(spark, "write_link_matrix"))


def read_link_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    out = run_folder(spark, "read_link_matrix")
    harvest.write_link_matrix(_contents(spark, folder), _communities(spark, folder), out)
    return harvest.read_link_matrix(spark, out)


# Daily runs and reports ----------------------------------------------------------------------

def _dicts(spark: SparkSession, folder: str):
    return read_table(spark, folder, "lemma_lines"), read_table(spark, folder, "lexicon_lines")


def daily_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """The latest stored-page run date: files and report of that day."""
    _start(spark)
    lemma_lines, lexicon_lines = _dicts(spark, folder)
    return daily.daily_run(_pages(spark, folder), _communities(spark, folder), lemma_lines, lexicon_lines,
                           _stop_words(spark), run_folder(spark, "daily_run"))


def daily_run_range_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored-page run date: files and report of each day."""
    _start(spark)
    lemma_lines, lexicon_lines = _dicts(spark, folder)
    return daily.daily_run_range(_pages(spark, folder), _communities(spark, folder), lemma_lines, lexicon_lines,
                                 _stop_words(spark), run_folder(spark, "daily_run_range"))


def _backfill(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    lemma_lines, lexicon_lines = _dicts(spark, folder)
    return daily.backfill_reports(read_table(spark, folder, "comment_trees"), _pages(spark, folder),
                                  _communities(spark, folder), lemma_lines, lexicon_lines, _stop_words(spark),
                                  root or run_folder(spark, "backfill_reports"))


def _report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The backfill's report rows for both eras, without the dated folders. They are stored
    once in the checkpoint folder, because the analytics read them more than once."""
    lemma_lines, lexicon_lines = _dicts(spark, folder)
    stop = _stop_words(spark)
    trees_part = stable(report_plan.positive_attention_report(
        read_table(spark, folder, "comment_trees"), lemma_lines, lexicon_lines, stop))
    pages_part = stable(daily.page_report(_pages(spark, folder), _communities(spark, folder),
                                          lemma_lines, lexicon_lines, stop))
    return trees_part.unionByName(pages_part)


def backfill_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reports of every run date of both eras in one table partitioned by run_date."""
    _start(spark)
    return _backfill(spark, folder)


def read_dated_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill, then read every dated report folder back with its run date."""
    _start(spark)
    root = run_folder(spark, "read_dated_reports")
    _backfill(spark, folder, root)
    return files.read_dated_reports(spark, os.path.join(root, "results"))


def legacy_staged_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The original staged route, cut text and positional pairing included."""
    _start(spark)
    lemma_lines, lexicon_lines = _dicts(spark, folder)
    return daily.legacy_staged_report(read_table(spark, folder, "comment_trees"), lemma_lines, lexicon_lines,
                                      _stop_words(spark), run_folder(spark, "legacy_staged_report"))


def post_csv_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write quoted staging files per run date and read them back unchanged."""
    _start(spark)
    root = run_folder(spark, "post_csv_round_trip")
    files.write_post_csv(_tree_posts(spark, folder), root)
    return files.read_post_csv(spark, root)


def with_row_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dense 0-based ids of posts in (run_date, link, community) order."""
    _start(spark)
    posts = _tree_posts(spark, folder).select(*POST_KEY)
    return ordering.with_row_index(posts, ["run_date", "link", "community"])


def zip_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pair post links with keyword scores computed and partitioned separately, by position."""
    _start(spark)
    posts = _tree_posts(spark, folder).select(*POST_KEY)
    scored = kw.keyword_sentiment(_tree_keywords(spark, folder), _lemmas(spark, folder), _lexicon(spark, folder))
    order = ["run_date", "link", "community"]
    # The scores travel as their own list: spread round-robin, unlike the posts, which keep
    # the partitioning of their key.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    right = scored.select(*[F.col(c).alias("_" + c) for c in order], "result_score_double").repartition(n)
    paired = ordering.zip_join(posts.select(*order), right, order, ["_" + c for c in order])
    return paired.select("row_id", "link", "result_score_double")


# Analytics -----------------------------------------------------------------------------------

def seed_urls_job(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    return analytics.seed_urls(_communities(spark, folder))


def _threads(spark: SparkSession, folder: str) -> DataFrame:
    return harvest.harvest_threads(_pages(spark, folder), _communities(spark, folder))


def _unified(spark: SparkSession, folder: str) -> DataFrame:
    return posts_plan.unified_posts(_tree_posts(spark, folder), _threads(spark, folder))


def _all_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts of both eras keyed by (run_date, community, link)."""
    trees_posts = trees.parse_comment_trees(read_table(spark, folder, "comment_trees")).select(*POST_KEY)
    return trees_posts.unionByName(_threads(spark, folder).select(*POST_KEY))


def unified_posts_job(spark: SparkSession, folder: str) -> DataFrame:
    """One post-text table across both eras, written partitioned by run_date."""
    _start(spark)
    table = files.write_partitioned(_unified(spark, folder), os.path.join(run_folder(spark, "unified_posts"), "posts"))
    return table.select(*POST_KEY, "source", "n_comments", "text")


def community_daily_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    return analytics.community_daily_summary(_threads(spark, folder), _report_rows(spark, folder))


def keyword_trends_job(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    return analytics.keyword_trends(_tree_keywords(spark, folder))


def recurring_posts_job(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    return analytics.recurring_posts(_all_posts(spark, folder))


def crosspost_links_job(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    return analytics.crosspost_links(_all_posts(spark, folder))


def crosspost_community_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    return analytics.crosspost_community_groups(analytics.crosspost_links(_all_posts(spark, folder)),
                                                _communities(spark, folder))


def report_day_over_day_job(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    return analytics.report_day_over_day(_report_rows(spark, folder))


def top_communities_by_attention_job(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    return analytics.top_communities_by_attention(_report_rows(spark, folder))


def lexicon_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    return analytics.lexicon_coverage(_tree_posts(spark, folder), _lemmas(spark, folder), _lexicon(spark, folder))


def _all_comments(spark: SparkSession, folder: str) -> DataFrame:
    tree_threads = trees.parse_comment_trees(read_table(spark, folder, "comment_trees"))
    return analytics.comment_rows(tree_threads, _threads(spark, folder))


def comment_length_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    return analytics.comment_length_stats(_all_comments(spark, folder))


def approx_comment_length_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    return analytics.approx_comment_length_quantiles(_all_comments(spark, folder))


def approx_distinct_links_job(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    return analytics.approx_distinct_links(harvest.post_links(_contents(spark, folder), _communities(spark, folder)))


def approx_vocabulary_size_job(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    return analytics.approx_vocabulary_size(_tree_posts(spark, folder))


def approx_keyword_heavy_hitters_job(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    docs = kw.by_post(_tree_posts(spark, folder))
    ranked = yake.yake_keywords(text_ops.sentence_tokens(docs, POST_KEY), POST_KEY, _stop_words(spark))
    return analytics.keyword_heavy_hitters(ranked)


def report_with_keywords_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each reported post with its keyword string and the positive lexicon words in it."""
    _start(spark)
    report = _report_rows(spark, folder)
    posts = _unified(spark, folder).join(report.select(*POST_KEY), POST_KEY, "left_semi")
    extracted = kw.keyword_extraction(posts, _stop_words(spark))
    terms = positive_terms(extracted, POST_KEY, "keywords_string", _lemmas(spark, folder), _lexicon(spark, folder))
    return report.join(extracted.select(*POST_KEY, "keywords_string"), POST_KEY, "left").join(
        terms, POST_KEY, "left").select(
        *POST_KEY, "result_score_double", "keywords_string",
        F.coalesce("positive_terms", F.array().cast("array<string>")).alias("positive_terms"))


def community_top_keywords_job(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    return analytics.community_top_keywords(kw.keyword_extraction(_unified(spark, folder), _stop_words(spark)))


def keyword_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    return analytics.keyword_pairs(_tree_keywords(spark, folder))


def sentiment_by_community_day_job(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    scored = kw.keyword_sentiment(_tree_keywords(spark, folder), _lemmas(spark, folder), _lexicon(spark, folder))
    return analytics.sentiment_by_community_day(scored)


def community_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    listings = _contents(spark, folder).where("kind = 'listing'").select("community", "run_date")
    tree_days = trees.parse_comment_trees(read_table(spark, folder, "comment_trees")).select("community", "run_date")
    return analytics.community_activity(_communities(spark, folder), listings.unionByName(tree_days),
                                        _unified(spark, folder))


def quarantine_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    tree_rejects = trees.quarantined_lines(read_table(spark, folder, "comment_trees"))
    return analytics.quarantine_summary(tree_rejects, analytics.page_rejects(_pages(spark, folder)))


def comment_growth_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many comments each listed post gained since its last listing."""
    _start(spark)
    links = harvest.listing_links(_contents(spark, folder))
    return link_ops.comment_growth(link_ops.kept_links(links, _communities(spark, folder)))


def report_revisions_job(spark: SparkSession, folder: str) -> DataFrame:
    """What pages that arrived late changed in each day's report."""
    _start(spark)
    return revisions.report_revisions(written(_contents(spark, folder), "page_contents"), _communities(spark, folder),
                                      *_dicts(spark, folder), _stop_words(spark))


def suggest_lexicon_terms_job(spark: SparkSession, folder: str) -> DataFrame:
    """Terms missing from the lexicon that keep positive or negative company."""
    _start(spark)
    return lexicon_review.suggest_lexicon_terms(_unified(spark, folder), _lemmas(spark, folder), _lexicon(spark, folder))


def scoring_route_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of both keyword routes against the score of the full text."""
    _start(spark)
    return lexicon_review.scoring_route_quality(_unified(spark, folder), _lemmas(spark, folder), _lexicon(spark, folder), _stop_words(spark))


def lexicon_term_impact_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many reported posts hang on each lexicon term."""
    _start(spark)
    return lexicon_review.lexicon_term_impact(_unified(spark, folder), _lemmas(spark, folder), _lexicon(spark, folder), _stop_words(spark))


def keyword_bursts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a keyword is suddenly common across the posts of both eras."""
    _start(spark)
    return trends.keyword_bursts(_unified(spark, folder), _stop_words(spark))


def related_reported_posts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five reported posts most similar to each reported post, to combine into one themed piece."""
    _start(spark)
    # Stored step by step: one plan from markup to scores takes the driver over a gigabyte.
    contents = written(_contents(spark, folder), "page_contents")
    posts = report_plan.keep_links(_tree_posts(spark, folder), "forum.example").select(*POST_KEY, "text").unionByName(
        daily.page_posts(contents, _communities(spark, folder)).select(*POST_KEY, "text"))
    scored = report_plan.positive_only(report_plan.score_posts(posts, *_dicts(spark, folder), _stop_words(spark)))
    return related.related_posts(scored, _stop_words(spark))


# Streaming -----------------------------------------------------------------------------------

def _page_stream(spark: SparkSession, folder: str) -> DataFrame:
    return streams.file_stream(spark, os.path.join(folder, "crawl_pages.parquet"), streams.PAGE_SCHEMA)


def streaming_fetch_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Crawl counts maintained from the page stream."""
    _start(spark)
    return streams.streaming_fetch_counts(_page_stream(spark, folder), run_folder(spark, "streaming_fetch_counts"))


def streaming_thread_harvest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Threads table maintained from the page stream."""
    _start(spark)
    return streams.streaming_thread_harvest(_page_stream(spark, folder), _communities(spark, folder),
                                            run_folder(spark, "streaming_thread_harvest"))


def streaming_attention_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Positive report maintained from the page stream."""
    _start(spark)
    lemma_lines, lexicon_lines = _dicts(spark, folder)
    return streams.streaming_attention_report(_page_stream(spark, folder), _communities(spark, folder),
                                              lemma_lines, lexicon_lines, _stop_words(spark),
                                              run_folder(spark, "streaming_attention_report"))


def streaming_tree_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Comment-file posts maintained from a stream of lines."""
    _start(spark)
    lines = streams.file_stream(spark, os.path.join(folder, "comment_trees.parquet"), streams.LINE_SCHEMA)
    posts, _quarantine = streams.streaming_tree_ingest(lines, run_folder(spark, "streaming_tree_ingest"))
    return posts


def keyword_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's keywords, one row per keyword in rank order, with the keyword's own lexicon
    score, to show which keywords made a post's score."""
    _start(spark)
    per_keyword = _tree_keywords(spark, folder).select(
        *POST_KEY, F.posexplode("keywords").alias("kpos", "keyword"))
    scored = text_sentiment(per_keyword, [*POST_KEY, "kpos"], "keyword", _lemmas(spark, folder), _lexicon(spark, folder))
    return scored.select(*POST_KEY, (F.col("kpos") + 1).cast("int").alias("rank"), "keyword", "score")
