from collections import defaultdict

from pyspark.sql import functions as F

from threadlens.llm.source_mixing import mix_plan, mixed_texts, permuted, taken_words

SCHEMA = "doc_id long, text string, source string, n_chars long, start string"


def plain_targets(sizes, weights=(3, 1, 2)):
    """Share words by weight, fix sources that reach twice their size, and share again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    left, open_, target = 1.5 * sum(sizes.values()), set(order), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level >= 2 * sizes[s]}
        for s in full or open_:
            target[s] = 2 * sizes[s] if full else weight[s] * level
        left -= sum(target[s] for s in full)
        open_ -= full or open_
    return target


def made_docs(pick, prose):
    rows = []
    for i in range(300):
        source = pick.choice(["b", "a", "é", "Z", None, "b", "b", "b"])
        text = pick.choice([None, "", " "]) if i % 40 == 0 else f" {prose(pick.randrange(1, 700))}\n"
        rows.append((i, text, source, len(text or ""), "x"))
    return rows + [(1000, None, "empty", 0, "x")]


def test_targets_and_taken_words(spark, pick, prose):
    docs = spark.createDataFrame(made_docs(pick, prose), SCHEMA).repartition(6)
    rows = taken_words(*mix_plan(docs, block=64)).collect()
    assert len(rows) == 301
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    want = plain_targets(sizes)
    for r in rows:
        assert abs(r.target - want[r.source]) < 1e-6 * (1 + want[r.source]) and r.source_size == sizes[r.source]
        assert abs(taken[r.source] - r.target) <= 128
    again = taken_words(*mix_plan(docs.repartition(3), block=64)).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in rows}


def test_mixed_texts_are_pieces_of_their_documents(spark, pick, prose):
    rows = made_docs(pick, prose)
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixed_texts(docs, block=64)
    assert mixed.columns == [*docs.columns, "mix_shard", "mix_slot", "mix_offset"]
    whole, words = {r[0]: r[1] for r in rows}, 0
    for r in mixed.collect():
        assert r.text in whole[r.doc_id] and r.n_chars == len(r.text) and r.start == "x"
        words += len(r.text.split())
    assert words == taken_words(*mix_plan(docs, block=64)).agg(F.sum("taken")).first()[0]


def test_blocks_can_be_read_in_order(spark, pick, prose):
    rows = made_docs(pick, prose)
    mixed = mixed_texts(spark.createDataFrame(rows, SCHEMA), block=64).collect()
    blocks = defaultdict(list)
    for r in mixed:
        blocks[r.mix_shard, r.mix_slot].append((r.mix_offset, len(r.text.split()), r.source))
    assert sorted(blocks) == [(0, i) for i in range(len(blocks))]
    short = set()
    for pieces in blocks.values():
        ends = [0]
        for offset, words, _ in sorted(pieces, key=lambda p: p[0]):
            assert offset == ends[-1]
            ends.append(offset + words)
        assert len({source for _, _, source in pieces}) == 1
        if ends[-1] != 64:  # only the last block of a source is short
            short.add((pieces[0][2], ends[-1]))
    assert len(short) == len({source for source, _ in short})


def test_repeated_rows_and_null_ids_take_part(spark, prose):
    text, other = prose(3000), prose(900)
    rows = [(1, text, "a", 0, "x")] * 3 + [(None, other, "b", 0, "x"), (None, prose(500), "b", 0, "x"), (1, other, "a", 0, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    planned = taken_words(*mix_plan(docs, block=64)).agg(F.sum("taken")).first()[0]
    mixed = mixed_texts(docs, block=64).collect()
    assert sum(len(r.text.split()) for r in mixed) == planned
    assert any(r.doc_id is None and r.text in other for r in mixed)


def test_permutation_is_one(spark):
    for size in (1, 2, 7, 1000):
        got = spark.range(size).select(permuted(F.col("id"), F.lit(size), F.lit("k"))).collect()
        assert sorted(r[0] for r in got) == list(range(size))


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert taken_words(*mix_plan(empty)).count() == 0 and mixed_texts(empty).count() == 0
