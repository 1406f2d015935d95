from pyspark.sql import functions as F

from threadlens.llm.toxicity import toxicity_scores, trained_weights


def test_model_tells_held_out_texts_apart(spark, pick, prose):
    rows = []
    for i in range(1200):
        words = prose(pick.randrange(20, 200)).split()
        if i % 4 == 0:  # made-up insults stand for toxic language
            for _ in range(2):
                words.insert(pick.randrange(len(words)), pick.choice(["zzgrub", "zzblat", "ZZsnik,"]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = trained_weights(docs.drop("label"), docs.where("doc_id % 5 <> 0"))
    scores = toxicity_scores(docs.where("doc_id % 5 = 0"), model).join(docs, "doc_id")
    right = scores.where((F.col("score") >= 0.3) == (F.col("label") == 1)).count()
    assert right >= 0.97 * scores.count() and scores.where("score < 0 OR score > 1").isEmpty()


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (1, "", None), (None, "a", None)], "doc_id long, text string, label int")
    model = trained_weights(docs, docs)
    assert [r.score for r in toxicity_scores(docs, model).collect()] == [0.5] * 3
    assert toxicity_scores(docs.limit(0), model).count() == 0
