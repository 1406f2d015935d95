"""Vector codes against a plain reading of the method, on made-up vectors."""

import hashlib
import math

import numpy as np

from threadlens.llm.vector_codes import compressed_vectors, nearest_entries, usable_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows, parts, entries, rounds):
    """Every part compared with every entry, in Python's unbounded integers."""
    rows = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    size = len(rows[0][1]) // parts
    cut = [[tuple(math.floor(256 * float(np.float32(x))) for x in r[1][p * size : (p + 1) * size]) for p in range(parts)] for r in rows]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def assign():
        return [[min((sum((a - b) ** 2 for a, b in zip(c[p], e)), i) for i, e in enumerate(books[p])) for p in range(parts)] for c in cut]

    for _ in range(rounds):
        near = assign()
        for p in range(parts):
            for i in range(len(books[p])):
                own = [c[p] for c, found in zip(cut, near) if found[p][1] == i]
                if own:
                    books[p][i] = tuple(sum(x) // len(own) for x in zip(*own))
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    out = [(r[0], "".join(f"{i:02x}" for _, i in found), sum(d for d, _ in found), r[2]) for r, found in zip(rows, assign())]
    totals = {label: sum(e for _, _, e, other in out if other == label) for *_, label in out}
    return sorted((i, code, error, totals[label], digest) for i, code, error, label in out)


def test_codes_equal_a_full_search(spark, pick):
    grid = [-1.5, -0.75, -0.004, 0.0, 0.1, 0.5, 2.0]  # few values, so that distances tie
    rows = [(i, [pick.choice(grid) for _ in range(12)], pick.choice([1, 2, None]), "x") for i in range(300)]
    rows += [(i, [pick.gauss(0, 1) for _ in range(12)], 3, "x") for i in range(300, 500)]
    rows += [(-3, None, 1, "x"), (-2, [0.5] * 11 + [None], 1, "x"), (-1, [float("nan")] + [0.0] * 11, 1, "x"), (600, [float("-inf")] * 12, 1, "x")]
    got = compressed_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), parts=4, entries=20, rounds=2)
    assert sorted((r.vec_id, r.code, r.error, r.label_error, r.codebooks_sha256) for r in got.collect()) == plain_codes(rows, 4, 20, 2)


def test_fewer_vectors_than_entries_and_none(spark):
    rows = [(1, [1.0, 2.0], 1, None), (2, [1.0, 2.0], None, None)]
    got = compressed_vectors(spark.createDataFrame(rows, SCHEMA), parts=2).collect()
    assert {(r.code, r.error, r.label_error) for r in got} == {("0000", 0, 0)}
    assert compressed_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_vectors_of_other_lengths_are_dropped(spark):
    rows = [(1, [1.0] * 4, 1, None), (2, [1.0] * 8, 1, None), (3, [1.0] * 3, 1, None), (4, [], 1, None)]
    assert [r.vec_id for r in usable_vectors(spark.createDataFrame(rows, SCHEMA), 2).collect()] == [1]


def test_search_survives_the_largest_components():
    most = (1 << 30) // 4
    points, entries = np.array([[most] * 4, [-most] * 4]), np.array([[-most] * 4, [most] * 4])
    index, best = nearest_entries(points, entries)
    assert index.tolist() == [1, 0] and best.tolist() == [0, 0]
