import re

from threadlens.llm.near_duplicates import near_duplicates


def plain_sets(text, length):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


def plain_groups(rows, length):
    """Smallest reachable id of each text, from comparing all pairs."""
    sets = {k: plain_sets(t, length) for k, t in rows}
    root = {k: k for k in sets}

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {k: (len(sets[k]), top(k), top(k) == k) for k in ids}


def edited(text, changes, pick):
    words = text.split(" ")
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"w{pick.randrange(10**6)}"
    return " ".join(words)


def found(spark, rows, length):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, length).collect()}


def test_groups_match_a_comparison_of_all_pairs(spark, pick, prose):
    texts = [None, "", " \n", "one", "ONE", "one two", "One  two", "ça va", "Ça va"]
    common = prose(60)
    for _ in range(12):
        base = prose(pick.randrange(20, 300))
        texts += [base, base.upper(), *(edited(base, pick.randrange(1, 12), pick) for _ in range(8))]
    texts += [f"{common} {prose(pick.randrange(5, 60))}" for _ in range(60)]  # a shared passage, no copies
    chain = prose(120)
    for _ in range(40):  # each step is close to the last, the ends are far apart
        chain = edited(chain, 2, pick)
        texts.append(chain)
    pick.shuffle(texts)
    rows = list(enumerate(texts))
    for length in (4, 5):
        assert found(spark, rows, length) == plain_groups(rows, length)


def test_large_group_of_near_copies_becomes_one(spark, pick, prose):
    base = prose(200)
    rows = [(i, edited(base, 1, pick)) for i in range(600)] + [(1000 + i, prose(50)) for i in range(20)]
    got = found(spark, rows, 4)
    assert {got[i][1] for i in range(600)} == {0}
    assert all(got[1000 + i][1:] == (1000 + i, True) for i in range(20))


def test_odd_rows(spark):
    assert found(spark, [], 5) == {}
    docs = spark.createDataFrame([(1, "a b c", "x"), (1, "a b c", "y"), (None, "a b c", "z"), (0, None, None)],
                                 "doc_id long, text string, component_id string")
    rows = sorted(map(tuple, near_duplicates(docs).collect()), key=str)
    assert rows == [(0, 0, 0, True), (1, 1, 1, True), (1, 1, 1, True), (None, 1, None, True)]
