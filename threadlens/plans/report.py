"""The positive-attention report: posts whose keywords score strictly above zero."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens import POST_KEY
from threadlens.plans.keywords import keyword_extraction, keyword_sentiment
from threadlens.plans.posts import prepare_posts
from threadlens.sources.dictionaries import parse_lemma_dictionary, parse_lexicon

REPORT_COLUMNS = [*POST_KEY, "result_score_double"]


def keep_links(posts: DataFrame, needle: str) -> DataFrame:
    """Keep rows whose link contains ``needle`` (case-sensitive substring)."""
    return posts.where(F.col("link").contains(needle))


def positive_only(scored: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Keep scores strictly above ``threshold``; zero, negative and NULL scores are dropped."""
    return scored.where(F.col("result_score_double") > threshold)


def project_report(scored: DataFrame) -> DataFrame:
    """The report columns: run_date, community, link, result_score_double."""
    return scored.select(*REPORT_COLUMNS)


def score_posts(posts: DataFrame, lemma_lines: DataFrame, lexicon_lines: DataFrame,
                stop: list[str], sep: str = ", ") -> DataFrame:
    """Keywords and keyword score for posts (run_date, community, link, text)."""
    extracted = keyword_extraction(posts, stop, sep=sep)
    return keyword_sentiment(extracted, parse_lemma_dictionary(lemma_lines), parse_lexicon(lexicon_lines))


def report_posts(posts: DataFrame, lemma_lines: DataFrame, lexicon_lines: DataFrame,
                 stop: list[str], needle: str = "forum.example") -> DataFrame:
    """Report rows for posts: link filter, keyword score, strictly positive scores only."""
    scored = score_posts(keep_links(posts, needle), lemma_lines, lexicon_lines, stop)
    return project_report(positive_only(scored))


def positive_attention_report(comment_lines: DataFrame, lemma_lines: DataFrame,
                              lexicon_lines: DataFrame, stop: list[str],
                              needle: str = "forum.example") -> DataFrame:
    """The flagship report over every run date of the comment files."""
    return report_posts(prepare_posts(comment_lines), lemma_lines, lexicon_lines, stop, needle)
