from threadlens.operators.graph import connected_components


def test_long_chain_gets_one_root(spark):
    nodes = spark.range(1001).toDF("node")
    edges = spark.range(999).selectExpr("id AS src", "id + 1 AS dst")
    roots = {r.node: r.root for r in connected_components(nodes, edges).collect()}
    assert set(roots[n] for n in range(1000)) == {0} and roots[1000] == 1000


def test_components_match_a_plain_search(spark):
    import random

    pick = random.Random(7)
    edges = [(pick.randrange(300), pick.randrange(300)) for _ in range(170)] + [(5, None), (8, 8)]
    near = {n: {n} for n in range(300)}
    for a, b in edges:
        if b is not None and near[a] is not near[b]:
            near[a] |= near[b]
            for n in near[b]:
                near[n] = near[a]
    found = connected_components(spark.range(300).toDF("node"), spark.createDataFrame(edges, "src long, dst long"))
    assert {r.node: r.root for r in found.collect()} == {n: min(near[n]) for n in range(300)}


def test_no_edges_leave_every_node_alone(spark):
    found = connected_components(spark.range(3).toDF("node"), spark.createDataFrame([], "src long, dst long"))
    assert sorted(map(tuple, found.collect())) == [(0, 0), (1, 1), (2, 2)]
