from pyspark.sql import functions as F

from threadlens.llm.expressions import sampled_texts


def test_samples_are_the_first_rows_by_hash_in_one_order(spark):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.concat(F.lit("t"), "id").alias("text"))
    labels = spark.range(0, 900, 3).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("label"))
    want = [r.doc_id for r in docs.join(labels, "doc_id").orderBy(F.xxhash64("doc_id")).limit(40).collect()]
    for parts in (1, 7):
        got = sampled_texts(docs.repartition(parts), docs.select("doc_id").join(labels, "doc_id"), 40).collect()
        assert [r.doc_id for r in got] == want and all(r.text == f"t{r.doc_id}" and r.label == r.doc_id % 2 for r in got)


def test_samples_of_repeated_rows_stay_within_the_limit(spark):
    docs = spark.createDataFrame([(1, "a")] * 50 + [(2, None), (None, "c")], "doc_id long, text string")
    assert sampled_texts(docs, docs.select("doc_id"), 20).count() == 20
    assert sampled_texts(docs.limit(0), docs.select("doc_id"), 20).count() == 0
