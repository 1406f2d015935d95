"""Positional operators and post-link cleaning."""

import datetime as dt

from pyspark.sql import functions as F

from threadlens.operators.links import daily_post_links
from threadlens.operators.ordering import first_n, index_within_groups, with_row_index, zip_join


def test_row_index_is_dense_and_partition_independent(spark):
    df = spark.range(100).select((F.col("id") * 7 % 100).alias("k"))
    a = {r.k: r.row_id for r in with_row_index(df.repartition(2), ["k"]).collect()}
    b = {r.k: r.row_id for r in with_row_index(df.repartition(4), ["k"], buckets=3).collect()}
    assert a == b == {k: k for k in range(100)}


def test_zip_join_pairs_by_position(spark):
    left = spark.range(100).select(F.col("id").alias("a")).repartition(2)
    right = spark.range(100).select(F.col("id").alias("b"), (F.col("id") * 10).alias("v")).repartition(4)
    pairs = zip_join(left, right, ["a"], ["b"]).collect()
    assert len(pairs) == 100 and all(r.a == r.b and r.v == 10 * r.a for r in pairs)


def test_index_within_groups(spark):
    rows = [("hot", i) for i in range(50)] + [("cold", 5), ("cold", 1)]
    df = spark.createDataFrame(rows, "g string, o long").repartition(5)
    got = {(r.g, r.o): r.pos for r in index_within_groups(df, ["g"], ["o"]).collect()}
    assert got[("cold", 1)] == 0 and got[("cold", 5)] == 1
    assert all(got[("hot", i)] == i for i in range(50))


def test_first_n_stops_at_gaps(spark):
    rows = [("a", p) for p in range(10)] + [("b", 0), ("b", 2), ("b", 3), ("c", 1)]
    got = first_n(spark.createDataFrame(rows, "t string, pos int"), ["t"], 8).collect()
    by = {}
    for r in got:
        by.setdefault(r.t, []).append(r.pos)
    assert {k: sorted(v) for k, v in by.items()} == {"a": list(range(8)), "b": [0]}


def test_daily_post_links(spark):
    d = dt.date(2024, 4, 22)
    rows = [
        (d, "A", "https://forum.example/r/A/top/?count=25&after=x", 0, "/r/A/comments/3/"),
        (d, "A", "https://forum.example/r/A/top/", 0, "/r/A/comments/1/"),
        (d, "A", "https://forum.example/r/A/top/", 1, "https://forum.example/user/u/"),
        (d, "A", "https://forum.example/r/A/top/", 2, "https://forum.example/r/A/comments/2/"),
        (d, "A", "https://forum.example/r/A/top/", 3, "/r/A/comments/1/"),
        (d, "B", "https://forum.example/r/B/top/", 0, "/r/A/comments/1/"),
        (d, "Z", "https://forum.example/r/Z/top/", 0, "/r/Z/comments/9/"),
    ]
    links = spark.createDataFrame(rows, "run_date date, community string, url string, link_pos int, href string")
    communities = spark.createDataFrame([(0, "A"), (1, "B")], "seed_pos long, community string")
    got = sorted((r.community, r.link_pos, r.link) for r in daily_post_links(links, communities).collect())
    assert got == [
        ("A", 0, "https://forum.example/r/A/comments/1/?sort=top"),
        ("A", 1, "https://forum.example/r/A/comments/2/?sort=top"),
        ("A", 2, "https://forum.example/r/A/comments/3/?sort=top"),
        ("B", 0, "https://forum.example/r/A/comments/1/?sort=top"),
    ]


def test_connected_components_and_groups(spark):
    from threadlens.plans.analytics import crosspost_community_groups

    d = dt.date(2024, 4, 22)
    cross = spark.createDataFrame(
        [(d, "l1", ["A", "B"]), (d, "l2", ["B", "C", "X"]), (d, "l3", ["D", "X"]), (d, "l4", ["E", "F"])],
        "run_date date, link string, communities array<string>")
    listed = spark.createDataFrame([(i, c) for i, c in enumerate("ABCDEG")], "seed_pos long, community string")
    got = {r.community: (r.group_root, r.group_size) for r in crosspost_community_groups(cross, listed).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 1), "E": ("E", 1), "G": ("G", 1)}


def test_row_index_holds_on_large_tables_with_other_columns(spark):
    rows = spark.range(200_000).selectExpr("pmod(id * 7919, 200000) AS k", "concat('x', id) AS other").repartition(7)
    found = with_row_index(rows, ["k"])
    assert found.count() == 200_000 and found.where("row_id <> k").isEmpty()


def test_group_positions_hold_on_large_tables_with_a_hot_group(spark):
    rows = spark.range(200_000).selectExpr(
        "if(id % 3 = 0, 0, id % 3000) AS g", "pmod(id * 7919, 200000) AS k", "concat('x', id) AS other").repartition(7)
    found = index_within_groups(rows, ["g"], ["k"])
    plain = rows.selectExpr("k", "row_number() OVER (PARTITION BY g ORDER BY k) - 1 AS want")
    assert found.count() == 200_000 and found.join(plain, "k").where("pos <> want").isEmpty()
