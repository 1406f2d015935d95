"""Keyword extraction and keyword sentiment for posts keyed by (run_date, community, link)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens import POST_KEY
from threadlens.functions.scalar import first_keyword, keywords_string, score_to_double
from threadlens.operators.sentiment import text_sentiment
from threadlens.operators.text import sentence_tokens
from threadlens.operators.yake import keyword_lists, yake_keywords
from threadlens.session import written

PART_CHARACTERS = 500_000  # about how much text one task reads; its words take some hundred times as much memory


def by_post(posts: DataFrame, key: list[str] = POST_KEY, text: str = "text") -> DataFrame:
    """Hash-partition posts by key once; every later per-post step reuses this partitioning.

    The posts are stored first, to know how much text they hold. The more it is, the more tasks share it, so that
    none needs more memory for many posts than for few.
    """
    posts = written(posts, "posts_by_key")
    size = posts.agg(F.sum(F.length(text))).first()[0] or 0
    return posts.repartition(size // PART_CHARACTERS + 1, *key)


def keyword_extraction(posts: DataFrame, stop: list[str], k: int = 7, sep: str = ", ",
                       key: list[str] = POST_KEY) -> DataFrame:
    """Add ``keywords`` (the ``k`` best YAKE keywords in rank order, [] when none) and
    ``keywords_string`` (joined with ``sep``) to every post.

    The result is stored, as scoring reads it more than once."""
    docs = by_post(posts, key)
    ranked = yake_keywords(sentence_tokens(docs, key), key, stop, k)
    lists = keyword_lists(ranked, key)
    keywords = F.coalesce(F.col("keywords"), F.array().cast("array<string>"))
    return written(
        docs.join(lists, key, "left")
        .withColumn("keywords", keywords)
        .withColumn("keywords_string", keywords_string(F.col("keywords"), sep)),
        "post_keywords",
    )


def keyword_sentiment(extracted: DataFrame, lemmas: DataFrame, lexicon: DataFrame,
                      key: list[str] = POST_KEY) -> DataFrame:
    """Add ``result_score_double``: the lexicon score of the keyword string (0.0 when empty)."""
    scored = text_sentiment(extracted, key, "keywords_string", lemmas, lexicon)
    return scored.withColumnRenamed("score", "result_score_double").drop("n_matched")


def first_keyword_sentiment(extracted: DataFrame, lemmas: DataFrame, lexicon: DataFrame,
                            key: list[str] = POST_KEY) -> DataFrame:
    """Score only the top-ranked keyword; NULL when a post has no keyword."""
    with_first = extracted.withColumn("first_keyword", first_keyword(F.col("keywords")))
    scored = text_sentiment(with_first, key, "first_keyword", lemmas, lexicon)
    return scored.withColumnRenamed("score", "result_score_double").drop("n_matched")


def keyword_score_annotations(extracted: DataFrame, lemmas: DataFrame, lexicon: DataFrame,
                              key: list[str] = POST_KEY) -> DataFrame:
    """Per post, ``scores``: each keyword's own lexicon score as a string, in keyword order,
    and ``value``: that array read as one number (NULL unless it holds exactly one score)."""
    per_keyword = extracted.select(*key, F.posexplode("keywords").alias("kpos", "keyword"))
    scored = text_sentiment(per_keyword, [*key, "kpos"], "keyword", lemmas, lexicon)
    arrays = scored.groupBy(*key).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("kpos", F.col("score").cast("string").alias("s")))),
            lambda x: x["s"],
        ).alias("scores")
    )
    scores = F.coalesce(F.col("scores"), F.array().cast("array<string>"))
    return (
        extracted.select(*key).join(arrays, key, "left")
        .withColumn("scores", scores)
        .withColumn("n_scores", F.size("scores"))
        .withColumn("value", score_to_double(F.col("scores")))
    )
