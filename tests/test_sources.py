"""Dictionary and comment-file readers on small made-up inputs, dirty lines included."""

import pytest

from pyspark.sql import functions as F

from threadlens.sources.comment_trees import TREE_SKELETON, parse_comment_trees, quarantined_lines, tree_skeleton
from threadlens.sources.dictionaries import (lemma_conflicts, lexicon_conflicts, parse_lemma_dictionary,
                                             parse_lexicon)


def lines(spark, texts):
    return spark.createDataFrame(list(enumerate(texts, start=1)), "line_no long, line string")


def test_lemma_dictionary(spark):
    src = lines(spark, ["# lemma -> forms", "", "   ", "love -> love\tloved\t\tloves \r",
                        " hate  ->  hated\thates", "Bell -> Bells", "bell -> bells\tBells",
                        "no arrow here", " -> orphan", "empty ->   ", "a -> b -> c"])
    got = {r.form: r.lemma for r in parse_lemma_dictionary(src).collect()}
    assert got == {"love": "love", "loved": "love", "loves": "love", "hated": "hate", "hates": "hate",
                   "Bells": "Bell", "bells": "bell", "b -> c": "a"}
    conflicts = [(r.form, r.lemmas, r.chosen) for r in lemma_conflicts(src).collect()]
    assert conflicts == [("Bells", ["Bell", "bell"], "Bell")]


def test_lexicon(spark):
    src = lines(spark, ["great,positive", " Great , POSITIVE", "awful,negative", "meh,neutral",
                        "pream,positive", "pream,negative", "", "nolabel", "a,b,c", " ,positive", "odd,unknown"])
    got = {r.term: (r.label, r.weight) for r in parse_lexicon(src).collect()}
    assert got == {"great": ("positive", 1.0), "awful": ("negative", -1.0), "meh": ("neutral", 0.0),
                   "pream": ("negative", -1.0), "odd": ("unknown", 0.0)}
    assert [(r.term, r.labels, r.chosen) for r in lexicon_conflicts(src).collect()] == [
        ("pream", ["negative", "positive"], "negative")]


@pytest.fixture(scope="module")
def tree_lines(spark):
    rows = [
        ("comments/09_04_24_forum.json", 0, '{"A": {"l1?sort=top": ["x, \\"y\\"", "\\u00e9"], "l2?sort=top": []}}'),
        ("comments/09_04_24_forum.json", 0, '{"A": {"l1?sort=top": ["x, \\"y\\"", "\\u00e9"], "l2?sort=top": []}}'),
        ("comments/09_04_24_forum.json", 1, '{"A": {"l3?sort=top": ["z"]}, "Q": {}}'),
        ("comments/09_04_24_forum.json", 5, '{"A": {"l1?sort=top": ["newer"]}}'),
        ("comments/09_04_24_forum.json", 2, '{"A": {"l4": ["cut'),
        ("comments/09_04_24_forum.json", 3, ""),
        ("comments/09_04_24_forum.json", 4, None),
        ("comments/09_04_24_forum.json", 6, '{"A": {"l5": [1, 2]}}'),
        ("comments/09_04_24_forum.json", 7, '{"A": ["x"]}'),
        ("comments/09_04_24_forum.json", 8, '{"A": {"l6": ["x", null]}}'),
        ("comments/10_04_24_forum.json", 9, '{"A": {"l1?sort=top": ["next day"]}}'),
    ]
    return spark.createDataFrame(rows, "source_file string, line_no long, body string")


def test_parse_comment_trees(spark, tree_lines):
    got = {(str(r.run_date), r.community, r.link): (r.comments, r.line_no)
           for r in parse_comment_trees(tree_lines).collect()}
    assert got == {
        ("2024-04-09", "A", "l1?sort=top"): (["newer"], 5),
        ("2024-04-09", "A", "l2?sort=top"): ([], 0),
        ("2024-04-09", "A", "l3?sort=top"): (["z"], 1),
        ("2024-04-10", "A", "l1?sort=top"): (["next day"], 9),
    }


def test_quarantine(spark, tree_lines):
    got = {r.line_no: r.reason for r in quarantined_lines(tree_lines).collect()}
    assert got == {2: "invalid", 3: "empty", 4: "null", 6: "invalid", 7: "invalid", 8: "invalid"}


def test_comment_line_with_very_many_links_parses(spark):
    links = ", ".join(f'"l{i}": ["a", "b"]' for i in range(50_000))
    body = '{"Town": {' + links + "}}"
    rows = spark.createDataFrame([(body,), (body[:-1],)], "body string").select(tree_skeleton(F.col("body")).rlike(TREE_SKELETON))
    assert [r[0] for r in rows.collect()] == [True, False]
