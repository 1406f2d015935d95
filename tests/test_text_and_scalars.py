"""Sentence and token rules, and the small scalar helpers."""

import datetime as dt

from pyspark.sql import functions as F

from threadlens.functions.html import decode_entities
from threadlens.functions.scalar import (date_stamp, first_keyword, keywords_string, score_to_double,
                                         sentiment_label, stamp_to_date)
from threadlens.operators.text import SENTENCE_TOKEN, sentences_of, tokens_of, TEXT_TOKEN


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first().out


def test_sentences(spark):
    got = one(spark, sentences_of(F.col("v")), "Great view, Dr. Lee! 3.5 stars...  Wow\nnext line?!  ")
    assert got == ["Great view, Dr.", "Lee!", "3.5 stars...", "Wow", "next line?!"]
    assert one(spark, sentences_of(F.col("v")), "") == []
    assert one(spark, sentences_of(F.col("v")), None) == []


def test_sentence_tokens(spark):
    assert one(spark, tokens_of(F.col("v"), SENTENCE_TOKEN), "(really), isn't it?! 10/10 good,great 3.5") == [
        "(", "really", ")", ",", "isn't", "it", "?", "!", "10/10", "good,great", "3.5"]


def test_text_tokens(spark):
    assert one(spark, tokens_of(F.col("v"), TEXT_TOKEN), "love,great view") == ["love,great", "view"]
    assert one(spark, tokens_of(F.col("v"), TEXT_TOKEN), 'great, "view" - rome;') == [
        "great", ",", '"', "view", '"', "-", "rome", ";"]


def test_scalars(spark):
    assert one(spark, date_stamp(F.col("v")), dt.date(2023, 5, 1), "v date") == "01_05_23"
    assert one(spark, stamp_to_date(F.col("v")), "comments/09_04_24_forum.json") == dt.date(2024, 4, 9)
    assert one(spark, stamp_to_date(F.col("v")), "comments/99_99_24_forum.json") is None
    assert one(spark, F.array_distinct(F.col("v")), ["b", "a", "b", "c", "a"], "v array<string>") == ["b", "a", "c"]
    assert one(spark, keywords_string(F.col("v")), [], "v array<string>") == ""
    assert one(spark, first_keyword(F.col("v")), [], "v array<string>") is None
    assert one(spark, score_to_double(F.col("v")), [], "v array<string>") is None
    assert one(spark, score_to_double(F.col("v")), ["1.0", "2.0"], "v array<string>") is None
    assert one(spark, score_to_double(F.col("v")), ["-2.0"], "v array<string>") == -2.0
    assert one(spark, sentiment_label(F.col("v")), 0.0, "v double") == "positive"
    assert one(spark, sentiment_label(F.col("v")), -1.0, "v double") == "negative"


def test_entities(spark):
    text = "Fish &amp; chips &quot;x&quot; &middot; &#233;t&#xE9; &#x1F642; &amp;lt; &copy;"
    assert one(spark, decode_entities(F.col("v")), text) == 'Fish & chips "x" · été 🙂 &lt; ©'
