"""Work for the maintainers of the sentiment lexicon: terms to add or check, and how well the scoring routes do."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens import POST_KEY
from threadlens.operators.sentiment import lemmatize, match_lexicon, text_sentiment
from threadlens.operators.text import split_sentences, tokenize_text
from threadlens.plans.keywords import first_keyword_sentiment, keyword_extraction, keyword_sentiment
from threadlens.session import written


def suggest_lexicon_terms(posts: DataFrame, lemmas: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Terms missing from ``lexicon``, scored by the company they keep: term, n_sentences, n_positive, n_negative, score.

    A sentence is positive if any of its terms is, and negative if any is; it can be both. ``score`` compares
    the share of positive sentences that hold the term with that of negative ones, each with one
    sentence added. Above 1 it suggests a positive term, below 1 a negative one.
    """
    sentence = [*POST_KEY, "sent_id"]
    tokens = tokenize_text(split_sentences(posts, POST_KEY), sentence, "sentence").where(F.col("token").rlike(r"\p{L}"))
    terms = match_lexicon(lemmatize(tokens, lemmas), lexicon)
    # Each sentence's terms become one row, so that a repeated term counts once and both signs are known to all.
    sentences = written(terms.groupBy(*sentence).agg(
        F.collect_set(F.when(F.col("weight").isNull(), F.lower("lemma"))).alias("new_terms"),
        F.coalesce(F.max(F.col("weight") > 0), F.lit(False)).alias("positive"),
        F.coalesce(F.max(F.col("weight") < 0), F.lit(False)).alias("negative")).drop(*sentence), "sentence_terms")
    total = sentences.agg(F.count_if("positive").alias("p"), F.count_if("negative").alias("n")).first()
    counts = sentences.select(F.explode("new_terms").alias("term"), "positive", "negative").groupBy("term").agg(
        F.count(F.lit(1)).alias("n_sentences"), F.count_if("positive").alias("n_positive"), F.count_if("negative").alias("n_negative"))
    share = lambda count, all_: (F.col(count) + 1) / F.lit(float(all_ + 1))
    return counts.withColumn("score", share("n_positive", total.p) / share("n_negative", total.n))


def scoring_route_quality(posts: DataFrame, lemmas: DataFrame, lexicon: DataFrame, stop: list[str]) -> DataFrame:
    """How well two routes find the posts whose full text is positive, per run date and route.

    The routes score all keywords ('keywords') or only the best one ('first_keyword'); positive means above 0.
    Keywords are extracted once for both. ``precision`` and ``recall`` are NULL where nothing is positive to divide by.
    """
    rows = keyword_extraction(posts.select(*POST_KEY, "text"), stop)
    for route in (keyword_sentiment, first_keyword_sentiment):
        rows = route(rows, lemmas, lexicon).withColumn(f"_{route.__name__}", F.col("result_score_double") > 0).drop("result_score_double")
    rows = text_sentiment(rows, POST_KEY, "text", lemmas, lexicon)
    found = F.array(F.struct(F.lit("keywords").alias("route"), F.col("_keyword_sentiment").alias("found")),
                    F.struct(F.lit("first_keyword").alias("route"), F.col("_first_keyword_sentiment").alias("found")))
    per_route = rows.select("run_date", (F.col("score") > 0).alias("_text"), F.inline(found))
    counts = per_route.groupBy("run_date", "route").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_if("found").alias("n_positive"), F.count_if("_text").alias("n_text_positive"),
        F.count_if(F.col("found") & F.col("_text")).alias("n_both"))
    share = lambda of: F.try_divide(F.col("n_both").cast("double"), F.col(of))
    return counts.withColumns({"precision": share("n_positive"), "recall": share("n_text_positive")})


def lexicon_term_impact(posts: DataFrame, lemmas: DataFrame, lexicon: DataFrame, stop: list[str]) -> DataFrame:
    """How many posts hang on each lexicon term: term, weight, n_posts, n_lost, n_gained.

    ``n_posts`` have the term among their keywords. Without the term alone, ``n_lost`` of them would no longer
    score above 0, and ``n_gained`` would newly do so. A term that no post matches has three zeros.
    """
    rows = keyword_extraction(posts.select(*POST_KEY, "text"), stop)
    matched = match_lexicon(lemmatize(tokenize_text(rows, POST_KEY, "keywords_string"), lemmas), lexicon).where("weight IS NOT NULL")
    part = matched.groupBy(*POST_KEY, F.lower("lemma").alias("term")).agg(F.sum("weight").alias("part"))
    score = F.sum("part").over(Window.partitionBy(*POST_KEY))  # a post has seven keywords at most
    now, then = F.col("_score") > 0, F.col("_score") - F.col("part") > 0
    counts = part.withColumn("_score", score).groupBy("term").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_if(now & ~then).alias("n_lost"), F.count_if(~now & then).alias("n_gained"))
    return lexicon.select("term", "weight").join(counts, "term", "left").fillna(0, ["n_posts", "n_lost", "n_gained"])
