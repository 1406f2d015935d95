"""Lemmatization and lexicon scoring as broadcast equi-joins on token rows.

Both dictionaries are fixed-size text files; they are broadcast only after their row count
is checked (``checked_broadcast``), and otherwise joined with a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.operators.text import TEXT_TOKEN, tokenize_text
from threadlens.session import checked_broadcast


def lemmatize(tokens: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Add ``lemma``: the dictionary lemma whose form equals the token exactly, else the token."""
    forms = checked_broadcast(lemmas.select(F.col("form").alias("token"), F.col("lemma").alias("_lemma")))
    return tokens.join(forms, "token", "left").withColumn(
        "lemma", F.coalesce(F.col("_lemma"), F.col("token"))
    ).drop("_lemma")


def match_lexicon(lemmatized: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``label`` and ``weight`` for lemmas whose lower case is a lexicon term (NULL otherwise)."""
    terms = checked_broadcast(lexicon.select(F.col("term").alias("_term"), "label", "weight"))
    return lemmatized.join(terms, F.lower(F.col("lemma")) == F.col("_term"), "left").drop("_term")


def text_sentiment(docs: DataFrame, key: list[str], text: str, lemmas: DataFrame,
                   lexicon: DataFrame, pattern: str = TEXT_TOKEN) -> DataFrame:
    """Score each document's text: one row per input row, adding ``n_matched`` and ``score``.

    Tokens are lemmatized, lower-cased and looked up in the lexicon; ``score`` sums the
    weights of all matches, repeats counted, and is 0.0 when nothing matches. A NULL text
    gives a NULL score. The token rows never leave their document's partition.
    """
    tokens = tokenize_text(docs, key, text, pattern)
    matched = match_lexicon(lemmatize(tokens, lemmas), lexicon)
    per_doc = matched.groupBy(*key).agg(
        F.count("weight").alias("_n_matched"),
        F.sum("weight").alias("_score"),
    )
    return (
        docs.join(per_doc, key, "left")
        .withColumn("n_matched", F.coalesce(F.col("_n_matched"), F.lit(0)).cast("long"))
        .withColumn(
            "score",
            F.when(F.col(text).isNull(), F.lit(None).cast("double"))
            .otherwise(F.coalesce(F.col("_score"), F.lit(0.0))),
        )
        .drop("_n_matched", "_score")
    )


def positive_terms(docs: DataFrame, key: list[str], text: str, lemmas: DataFrame,
                   lexicon: DataFrame, pattern: str = TEXT_TOKEN) -> DataFrame:
    """Per document, the sorted distinct lower-cased lemmas that matched a +1 lexicon term."""
    tokens = tokenize_text(docs, key, text, pattern)
    matched = match_lexicon(lemmatize(tokens, lemmas), lexicon).where(F.col("weight") > 0)
    return matched.groupBy(*key).agg(
        F.array_sort(F.collect_set(F.lower("lemma"))).alias("positive_terms")
    )
