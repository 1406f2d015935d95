"""Keyword sentiment on the hand-worked post, with a small made-up lexicon."""

import pytest

from threadlens import POST_KEY
from threadlens.operators.sentiment import text_sentiment
from threadlens.plans.keywords import (by_post, first_keyword_sentiment, keyword_extraction, keyword_score_annotations,
                                       keyword_sentiment)
from threadlens.sources.dictionaries import parse_lemma_dictionary, parse_lexicon

TEXT = "Great view. The view of Rome is great!"


@pytest.fixture(scope="module")
def dictionaries(spark):
    lemma_lines = spark.createDataFrame([(1, "love -> love\tloved\tloves"), (2, "hate -> hate\thated\thates")],
                                        "line_no long, line string")
    lexicon_lines = spark.createDataFrame(
        [(1, "great,positive"), (2, "love,positive"), (3, "awful,negative"), (4, "hate,negative")],
        "line_no long, line string")
    return parse_lemma_dictionary(lemma_lines), parse_lexicon(lexicon_lines)


@pytest.fixture(scope="module")
def posts(spark):
    import datetime as dt

    d = dt.date(2024, 4, 9)
    return spark.createDataFrame(
        [(d, "A", "l1", TEXT), (d, "A", "l2", ""), (d, "A", "l3", "the of and"), (d, "B", "l1", "123 !!!")],
        "run_date date, community string, link string, text string")


def test_text_score(spark, dictionaries):
    lemmas, lexicon = dictionaries
    docs = spark.createDataFrame([(1, "loved great awful"), (2, ""), (3, None)], "doc long, text string")
    got = {r.doc: (r.n_matched, r.score) for r in text_sentiment(docs, ["doc"], "text", lemmas, lexicon).collect()}
    assert got == {1: (3, 1.0), 2: (0, 0.0), 3: (0, None)}


def test_keyword_routes(posts, stop, dictionaries):
    lemmas, lexicon = dictionaries
    extracted = keyword_extraction(posts, stop)
    rows = {r.link if r.community == "A" else "b": r for r in extracted.collect()}
    assert rows["l1"].keywords == ["great", "view", "rome", "rome is great", "view of rome", "great view"]
    assert rows["l2"].keywords == [] and rows["l2"].keywords_string == ""
    assert rows["l3"].keywords == [] and rows["b"].keywords == []
    scored = {r.link: r.result_score_double for r in keyword_sentiment(extracted, lemmas, lexicon).collect()
              if r.community == "A"}
    assert scored == {"l1": 3.0, "l2": 0.0, "l3": 0.0}
    literal = keyword_sentiment(keyword_extraction(posts, stop, sep=","), lemmas, lexicon)
    assert {r.link: r.result_score_double for r in literal.collect() if r.community == "A"}["l1"] == 0.0
    first = {r.link: (r.first_keyword, r.result_score_double)
             for r in first_keyword_sentiment(extracted, lemmas, lexicon).collect() if r.community == "A"}
    assert first == {"l1": ("great", 1.0), "l2": (None, None), "l3": (None, None)}
    ann = {r.link: (r.scores, r.value) for r in keyword_score_annotations(extracted, lemmas, lexicon).collect()
           if r.community == "A"}
    assert ann["l1"] == (["1.0", "0.0", "0.0", "1.0", "0.0", "1.0"], None)
    assert ann["l2"] == ([], None)


def test_keywords_do_not_depend_on_other_posts_or_partitioning(posts, stop):
    alone = keyword_extraction(posts.where("link = 'l1' AND community = 'A'"), stop).first().keywords
    together = [r.keywords for r in keyword_extraction(posts.repartition(3), stop).collect()
                if r.link == "l1" and r.community == "A"][0]
    assert alone == together
    assert POST_KEY == ["run_date", "community", "link"]


def test_more_text_is_shared_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr("threadlens.plans.keywords.PART_CHARACTERS", 1000)
    posts = spark.range(400).selectExpr("DATE '2031-05-01' AS run_date", "'a' AS community", "string(id) AS link", "repeat('tea ', 10) AS text")
    assert by_post(posts.limit(20)).rdd.getNumPartitions() == 1
    assert by_post(posts).rdd.getNumPartitions() == 17
