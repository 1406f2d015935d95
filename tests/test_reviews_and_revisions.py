"""Lexicon suggestions, route quality and report revisions on hand-worked cases; all texts are made up."""

import datetime as dt

from pyspark.sql import functions as F

from threadlens.plans.lexicon_review import lexicon_term_impact, scoring_route_quality, suggest_lexicon_terms
from threadlens.plans.keywords import keyword_extraction, keyword_sentiment
from threadlens.plans.revisions import report_revisions

D1, D2, D3 = (dt.date(2031, 5, n) for n in (1, 2, 3))
POSTS = "run_date date, community string, link string, text string"


def tables(spark):
    lemmas = spark.createDataFrame([("grins", "grin"), ("Wails", "wail")], "form string, lemma string")
    lexicon = spark.createDataFrame([("grin", "positive", 1.0), ("wail", "negative", -1.0), ("cup", "neutral", 0.0)], "term string, label string, weight double")
    return lemmas, lexicon


def test_suggestions(spark):
    lemmas, lexicon = tables(spark)
    posts = spark.createDataFrame([(D1, "a", "x", "Tea grins tea. Tea wails 7! Wails and grins. Cup tea."), (D1, "a", "y", "Tea."), (D2, "a", "x", None)], POSTS)
    got = {r.term: (r.n_sentences, r.n_positive, r.n_negative, round(r.score, 9)) for r in suggest_lexicon_terms(posts, lemmas, lexicon).collect()}
    # "wails" is no form of the dictionary, which knows "Wails" only. Two sentences are positive and one is negative.
    assert got == {"tea": (4, 1, 0, round(2 / 3 / (1 / 2), 9)), "wails": (1, 0, 0, round(1 / 3 / (1 / 2), 9)), "and": (1, 1, 1, round(2 / 3 / (2 / 2), 9))}
    swapped = suggest_lexicon_terms(posts, lemmas, lexicon.withColumn("weight", -F.col("weight")))
    assert {r.term: round(1 / r.score, 6) for r in swapped.collect()} == {t: round(v[3], 6) for t, v in got.items()}


def test_route_quality(spark, stop):
    lemmas, lexicon = tables(spark)
    posts = [(D1, "a", "1", "grin"), (D1, "a", "2", "grin, wail, wail"), (D1, "a", "3", "cup"), (D1, "a", "4", ""), (D2, "a", "1", "cup"), (D3, "a", "1", "grin, wail")]
    got = {(r.run_date.day, r.route): tuple(r)[2:] for r in scoring_route_quality(spark.createDataFrame(posts, POSTS), lemmas, lexicon, stop).collect()}
    # Keywords count a repeated word once, so post 2 scores 0 by them; its best keyword is the repeated one.
    assert got[1, "keywords"] == (4, 1, 1, 1, 1.0, 1.0) and got[1, "first_keyword"] == (4, 1, 1, 1, 1.0, 1.0)
    assert got[2, "keywords"] == got[2, "first_keyword"] == (1, 0, 0, 0, None, None)
    # The full text scores 0, and so do both keywords together. Of two equal keywords the first in the alphabet leads.
    assert got[3, "keywords"] == (1, 0, 0, 0, None, None) and got[3, "first_keyword"] == (1, 1, 0, 0, 0.0, None)


def test_term_impact_equals_scoring_without_the_term(spark, stop):
    lemmas, lexicon = tables(spark)
    lexicon = lexicon.unionByName(spark.createDataFrame([("joy", "positive", 1.0), ("gone", "positive", 1.0)], lexicon.schema)).cache()
    texts = ["grin", "grins", "grin, joy", "grin, wail", "wail", "cup", "joy, cup", "grin, joy, wail", "", None, "grin, grins, wail", "tea"]
    posts = spark.createDataFrame([(D1, "a", str(i), t) for i, t in enumerate(texts)] + [(D2, "a", "0", "grin")], POSTS)
    extracted = keyword_extraction(posts, stop).cache()
    positive = lambda terms: {(r.run_date, r.link) for r in keyword_sentiment(extracted, lemmas, terms).where("result_score_double > 0").collect()}
    now = positive(lexicon)
    got = {r.term: r for r in lexicon_term_impact(posts, lemmas, lexicon, stop).collect()}
    assert set(got) == {"grin", "wail", "cup", "joy", "gone"}
    for term, row in got.items():
        then = positive(lexicon.where(F.col("term") != term))
        assert (row.n_lost, row.n_gained) == (len(now - then), len(then - now)), term
    assert [got[t].n_posts for t in ("wail", "cup", "joy", "gone")] == [4, 2, 3, 0] and got["grin"].n_lost and got["wail"].n_gained


def test_revisions(spark, stop):
    def at(day, hour=9):
        return dt.datetime(day.year, day.month, day.day, hour)

    def listing(n, day, fetched, links):
        return (n, day, "a", "listing", "https://forum.example/a", fetched, [(x, "1 comment") for x in links], None)

    def thread(n, day, fetched, link, *comments):
        return (n, day, "a", "thread", f"https://forum.example{link}?sort=top", fetched, None, list(comments))

    contents = spark.createDataFrame([
        listing(1, D1, at(D1), ["/same", "/dropped", "/added", "/rescored", "/never"]), thread(2, D1, at(D1), "/same", "grin"),
        thread(3, D1, at(D1), "/dropped", "grin"), thread(4, D1, at(D2), "/dropped", "cup"), thread(5, D1, at(D3), "/added", "grin"),
        thread(6, D1, at(D1), "/rescored", "grin"), thread(7, D1, at(D2, 0), "/rescored", "grin cup", "grin"), thread(8, D1, at(D2), "/never", "wail"),
        listing(9, D2, at(D3), ["/late"]), thread(10, D2, at(D2, 23), "/late", "grin")],
        "page_id long, run_date date, community string, kind string, url string, fetched_at timestamp, "
        "links array<struct<href:string,anchor_text:string>>, comments array<string>")
    lemma_lines = spark.createDataFrame([(1, "grin -> grins")], "line_no long, line string")
    lexicon_lines = spark.createDataFrame([(1, "grin,positive"), (2, "wail,negative")], "line_no long, line string")
    communities = spark.createDataFrame([(0, "a")], "seed_pos long, community string")
    got = report_revisions(contents, communities, lemma_lines, lexicon_lines, stop).collect()
    rows = {r.link.removeprefix("https://forum.example/").removesuffix("?sort=top"): (r.run_date, r.change, r.first_score, r.final_score) for r in got}
    more = rows["rescored"][3]
    assert more > 1 and rows == {"same": (D1, "same", 1.0, 1.0), "dropped": (D1, "dropped", 1.0, None), "added": (D1, "added", None, 1.0),
                                 "rescored": (D1, "rescored", 1.0, more), "late": (D2, "added", None, 1.0)}
