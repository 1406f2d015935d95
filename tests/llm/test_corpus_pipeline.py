import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def lines_of(prose, n):
    return "\n".join(prose(12).capitalize() + "." for _ in range(n))


@pytest.fixture
def made(spark, pick, prose, tmp_path):
    """Made-up documents with copies, repeated rows, NULLs and a benchmark passage, and the folder they lie in."""
    texts = {i: lines_of(prose, pick.randrange(6, 30)) for i in range(40)}
    item = "Which " + prose(40) + "?"
    rows = [(i, t, "en", pick.choice(["a", "b", None]), len(t)) for i, t in texts.items()]
    rows += [rows[3]] * 2 + [(50, texts[5] + "\nOne more line stands here.", "en", "a", 0), (51, texts[5], "en", "b", 0)]
    rows += [(60, lines_of(prose, 9) + "\n" + item, None, "a", 0), (None, lines_of(prose, 9), None, None, None)]
    rows += [(70, None, "en", "a", None), (71, "", "en", "a", 0), (72, "Too short.", "en", "a", 0)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return rows, str(tmp_path)


def test_each_stage_takes_effect(spark, made):
    rows, folder = made
    docs, kept = spark.createDataFrame(rows, SCHEMA), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, folder), "stage")
        kept[name] = docs.collect()
        if name != "sharding":
            assert docs.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    ids = {name: [r.doc_id for r in found] for name, found in kept.items()}
    clean = [*range(40), 3, 3, 50, 51, 60, None]
    key = lambda i: -1 if i is None else i
    assert sorted(ids["quality rules"], key=key) == sorted(clean, key=key)
    assert sorted(ids["near duplicates"], key=key) == [None, *range(40), 60]
    assert sorted(ids["benchmark decontamination"], key=key) == [None, *range(40)]
    whole = {r.doc_id: r.text for r in kept["benchmark decontamination"]}
    assert all(r.text in whole[r.doc_id] for r in kept["source mixing"])
    shards = {}
    for r in kept["sharding"]:
        shards.setdefault(r.shard, []).append(r.slot)
    assert len(kept["sharding"]) == len(kept["source mixing"])
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
