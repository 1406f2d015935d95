"""YAKE on the hand-worked text 'Great view. The view of Rome is great!'."""

import pytest

from threadlens.operators.text import sentence_tokens
from threadlens.operators.yake import yake_candidate_scores, yake_keywords, yake_term_scores

KEY = ["doc"]
TEXT = "Great view. The view of Rome is great!"


@pytest.fixture(scope="module")
def tokens(spark):
    docs = spark.createDataFrame([(1, TEXT), (2, ""), (3, None), (4, "the of and"), (5, "123 !!!")],
                                 "doc long, text string")
    return sentence_tokens(docs, KEY)


def test_term_scores(tokens, stop):
    rows = {r.term: r for r in yake_term_scores(tokens, KEY, stop).where("doc = 1").collect()}
    assert rows["great"].score == pytest.approx(1.047918, abs=1e-6)
    assert rows["view"].score == pytest.approx(1.047918, abs=1e-6)
    assert rows["rome"].score == pytest.approx(0.440251, abs=1e-6)
    assert rows["great"].freq == pytest.approx(0.935423, abs=1e-6)
    assert rows["rome"].case == pytest.approx(1.0)
    assert rows["the"].is_stop and not rows["rome"].is_stop


def test_candidate_scores(tokens, stop):
    rows = {r.keyword: r for r in yake_candidate_scores(tokens, KEY, stop).where("doc = 1").collect()}
    expected = {"great": 0.255850, "view": 0.255850, "rome": 0.305676, "rome is great": 0.348069,
                "view of rome": 0.348069, "great view": 0.354712}
    assert set(rows) == set(expected)
    for k, v in expected.items():
        assert rows[k].score == pytest.approx(v, abs=1e-6), k
    assert rows["great"].kf == 2 and rows["rome is great"].n_words == 3


def test_ranking_and_empty_documents(tokens, stop):
    ranked = yake_keywords(tokens, KEY, stop).orderBy("doc", "rank").collect()
    assert [r.keyword for r in ranked if r.doc == 1] == [
        "great", "view", "rome", "rome is great", "view of rome", "great view"]
    assert {r.doc for r in ranked} == {1}
