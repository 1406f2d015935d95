"""How reports change when pages arrive late: the report of a day as first made, and as it stands now."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens import POST_KEY
from threadlens.plans.daily import page_posts
from threadlens.plans.keywords import keyword_extraction, keyword_sentiment
from threadlens.session import written
from threadlens.sources.crawl import fetched_in_time
from threadlens.sources.dictionaries import parse_lemma_dictionary, parse_lexicon


def post_versions(first: DataFrame, final: DataFrame) -> DataFrame:
    """Every text that a post has in either table of posts, once: POST_KEY, version, text, in_first and in_final.

    A post with the same text in both has one version, so that it is scored once.
    """
    old = first.select(*POST_KEY, F.col("text").alias("_old"))
    new = final.select(*POST_KEY, F.col("text").alias("_new"))
    both = old.join(new, POST_KEY, "full")
    texts = F.array_distinct(F.array_compact(F.array("_old", "_new")))
    return both.select(*POST_KEY, "_old", "_new", F.posexplode(texts).alias("version", "text")).select(
        *POST_KEY, "version", "text", F.coalesce(F.col("text") == F.col("_old"), F.lit(False)).alias("in_first"),
        F.coalesce(F.col("text") == F.col("_new"), F.lit(False)).alias("in_final"))


def report_changes(scored: DataFrame) -> DataFrame:
    """Compare the two reports in scored versions: one row per post with a score above 0 in either.

    Adds ``change`` ('added', 'dropped', 'rescored' or 'same'), ``first_score`` and ``final_score``.
    """
    score = F.when(F.col("result_score_double") > 0, F.col("result_score_double"))
    posts = scored.groupBy(*POST_KEY).agg(
        F.max(F.when(F.col("in_first"), score)).alias("first_score"), F.max(F.when(F.col("in_final"), score)).alias("final_score"))
    first, final = F.col("first_score"), F.col("final_score")
    change = F.when(first.isNull(), "added").when(final.isNull(), "dropped").when(first != final, "rescored").otherwise("same")
    return posts.where(first.isNotNull() | final.isNotNull()).select(*POST_KEY, change.alias("change"), "first_score", "final_score")


def report_revisions(contents: DataFrame, communities: DataFrame, lemma_lines: DataFrame, lexicon_lines: DataFrame,
                     stop: list[str]) -> DataFrame:
    """What late pages changed in each day's report.

    The first report of a run date knows only the pages fetched by its end (UTC); the final one knows all.
    ``contents`` comes from ``harvest.page_contents`` and is read several times, so store it before.
    """
    versions = written(post_versions(page_posts(fetched_in_time(contents), communities), page_posts(contents, communities)), "post_versions")
    key = [*POST_KEY, "version"]
    scored = keyword_sentiment(keyword_extraction(versions, stop, key=key), parse_lemma_dictionary(lemma_lines), parse_lexicon(lexicon_lines), key)
    return report_changes(scored)
