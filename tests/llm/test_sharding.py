from collections import defaultdict

from pyspark.sql import functions as F

from threadlens.llm.sharding import cut_runs, shard_texts


def plain_capacity(sizes, shards):
    """Smallest capacity found by trying every one that some stretch of runs adds up to."""
    def used(most):
        n, fill = 1, 0
        for x in sizes:
            n, fill = (n, fill + x) if fill + x <= most else (n + 1, x)
        return n

    sums = {sum(sizes[i:j]) for i in range(len(sizes)) for j in range(i + 1, len(sizes) + 1)}
    return min(c for c in sums if c >= max(sizes) and used(c) <= shards)


def test_cuts_reach_the_smallest_capacity(spark, pick):
    for shards in (1, 3, 5, 40):
        sizes = [pick.choice([1, 5, 9, 30]) for _ in range(25)]
        cuts = cut_runs(spark.createDataFrame(list(enumerate(sizes)), "run int, bytes long"), shards)
        ends = [0, *cuts, 25]
        parts = [sum(sizes[a:b]) for a, b in zip(ends, ends[1:])]
        assert len(parts) <= shards and max(parts) == plain_capacity(sizes, shards)


def test_equal_texts_share_a_shard_and_slots_have_no_gaps(spark, pick, prose):
    texts = [prose(pick.randrange(1, 60)) for _ in range(3000)] + ["same text"] * 900 + [None, "", None]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, slot int").repartition(5)
    rows = shard_texts(docs, 16).collect()
    assert len(rows) == len(texts)
    slots, shard_of, size = defaultdict(list), defaultdict(set), defaultdict(int)
    for r in rows:
        slots[r.shard].append(r.slot)
        shard_of[r.text or ""].add(r.shard)
        size[r.shard] += len((r.text or "").encode()) + 1
    assert all(sorted(x) == list(range(len(x))) for x in slots.values()) and set(slots) <= set(range(16))
    assert all(len(x) == 1 for x in shard_of.values())
    assert max(size.values()) < 1.05 * sum(size.values()) / 16


def test_large_groups_leave_no_shard_empty(spark, pick, prose):
    texts = [prose(pick.randrange(1, 60)) for _ in range(3000)]
    rest = sum(len(t) + 1 for t in texts)
    for shares in ([1 / 3], [1 / 8], [0.05] * 6):
        groups = [f"{i} " + "x" * 998 for i, share in enumerate(shares) for _ in range(int(rest * share / (1 - sum(shares)) / 1001))]
        docs = spark.createDataFrame(list(enumerate(texts + groups)), "doc_id long, text string")
        size = {r.shard: r.bytes for r in shard_texts(docs, 16).groupBy("shard").agg(F.sum(F.length("text") + 1).alias("bytes")).collect()}
        assert set(size) == set(range(16))
        others = sorted(size.values())[: 15 if shares[0] > 1 / 16 else 16]
        assert others[-1] < 1.05 * others[0]


def test_empty_table(spark):
    assert shard_texts(spark.createDataFrame([], "doc_id long, text string")).columns == ["doc_id", "text", "shard", "slot"]
