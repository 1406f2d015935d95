"""Text-file readers and the Pipeline wrappers."""

import datetime as dt
import os
import tempfile

from pyspark.ml import Pipeline

from threadlens.plans.transformers import KeywordExtractor, KeywordSentimentScorer, PositiveReport
from threadlens.sources.comment_trees import parse_comment_trees
from threadlens.sources.dictionaries import parse_lemma_dictionary, parse_lexicon
from threadlens.sources.files import read_comment_tree_files, read_dictionary_lines


def test_dictionary_and_tree_files(spark):
    root = tempfile.mkdtemp()
    with open(os.path.join(root, "lemmas.txt"), "w") as f:
        f.write("love -> loved\tloves\nhate -> hated\n")
    with open(os.path.join(root, "lexicon.txt"), "w") as f:
        f.write("great,positive\nlove,positive\nhate,negative\n")
    os.makedirs(os.path.join(root, "comments"))
    with open(os.path.join(root, "comments", "09_04_24_forum.json"), "w") as f:
        f.write('{"A": {"l1?sort=top": ["old"]}}\n{"A": {"l1?sort=top": ["new"]}}\n{"Q": {}}\n')
    lemmas = parse_lemma_dictionary(read_dictionary_lines(spark, os.path.join(root, "lemmas.txt")))
    assert sorted((r.form, r.lemma) for r in lemmas.collect()) == [("hated", "hate"), ("loved", "love"), ("loves", "love")]
    lexicon = parse_lexicon(read_dictionary_lines(spark, os.path.join(root, "lexicon.txt")))
    assert lexicon.count() == 3
    posts = parse_comment_trees(read_comment_tree_files(spark, os.path.join(root, "comments", "*.json"))).collect()
    assert [(r.run_date, r.link, r.comments, r.line_no) for r in posts] == [
        (dt.date(2024, 4, 9), "l1?sort=top", ["new"], 1)]


def test_pipeline_style(spark, stop):
    lemmas = parse_lemma_dictionary(spark.createDataFrame([(1, "love -> loved")], "line_no long, line string"))
    lexicon = parse_lexicon(spark.createDataFrame([(1, "great,positive")], "line_no long, line string"))
    posts = spark.createDataFrame([(dt.date(2024, 4, 9), "A", "l1", "Great view. The view of Rome is great!")],
                                  "run_date date, community string, link string, text string")
    model = Pipeline(stages=[KeywordExtractor(stop), KeywordSentimentScorer(lemmas, lexicon), PositiveReport()]).fit(posts)
    rows = model.transform(posts).collect()
    assert [(r.link, r.result_score_double) for r in rows] == [("l1", 3.0)]
