"""Quality scores on made-up texts: held-out accuracy, and inputs that are not plain texts."""

from pyspark.sql import functions as F

from threadlens.llm.quality_scores import STATISTICS, fitted_discriminant, quality_scores, text_statistics


def test_junk_is_told_from_prose_it_never_saw(spark, prose, pick):
    def junk(i):
        text = prose(80)
        return [text.upper() + "!!", " ".join([text[:40]] * 12), text.replace(" ", " ### "), text.replace(" ", " | ")][i % 4]

    rows = [(i, prose(pick.randrange(30, 400)) + "." if i % 3 else junk(i // 3), int(i % 3 > 0), "x") for i in range(900)]
    statistics = text_statistics(spark.createDataFrame(rows, "doc_id long, text string, label int, statistics string"))
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 5], "doc_id long, label int")
    scores = {r.doc_id: r.score for r in quality_scores(statistics, fitted_discriminant(statistics.join(labels, "doc_id"))).collect()}
    unseen = [r for r in rows if r[0] % 5 == 0]
    assert sum((scores[i] >= 0.5) == label for i, _, label, _ in unseen) >= 0.97 * len(unseen)


def test_statistics_of_a_text(spark):
    docs = spark.createDataFrame([(1, "Ab ab, 7#\n\nx y\nx y"), (2, ""), (3, None), (3, None), (4, " \n\t")], "doc_id long, text string")
    rows = sorted((r.doc_id, *(round(x**2, 6) for x in r.statistics)) for r in text_statistics(docs).collect())
    names = dict(zip(STATISTICS, rows[0][1:]))
    size = 11  # characters other than white space
    assert [names[k] for k in STATISTICS[3:8]] == [round(x, 6) for x in (0, 1 / size, 1 / size, 1 / size, 1 / size)]
    assert names["repeated lines"] == round(1 / 3, 6)
    assert rows[1:] == [(i, *[0.0] * len(STATISTICS)) for i in (2, 3, 3, 4)]


def test_one_class_or_no_labels_give_a_constant(spark, prose):
    statistics = text_statistics(spark.createDataFrame([(i, prose(9)) for i in range(4)], "doc_id long, text string"))
    for label, want in ((None, 0.5), (1, 1.0), (0, 0.0)):
        model = fitted_discriminant(statistics.withColumn("label", F.lit(label).cast("int")))
        assert {r.score for r in quality_scores(statistics, model).collect()} == {want}


def test_very_long_and_missing_texts_get_a_score(spark, prose):
    docs = spark.createDataFrame([(i, prose(60) if i % 2 else "A! " * 60) for i in range(40)] + [(40, "word " * 400_000), (41, None)], "doc_id long, text string")
    statistics = text_statistics(docs)
    model = fitted_discriminant(statistics.where("doc_id < 40").withColumn("label", (F.col("doc_id") % 2).cast("int")))
    scores = quality_scores(statistics, model).collect()
    assert len(scores) == 42 and all(0 <= r.score <= 1 for r in scores)
    assert text_statistics(docs.limit(0)).collect() == []
