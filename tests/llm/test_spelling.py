"""Spelling variants against a comparison of all words with each other, on made-up words."""

from collections import Counter

from threadlens.llm.spelling import letter_runs, one_letter_pairs, spelling_variants


def near(a, b):
    """Whether exactly one added, missing or other letter tells two words apart."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def plain_variants(words, shortest, least, times):
    n = {w: c for w, c in Counter(w for w in words if w and len(w) >= shortest).items() if c >= least}
    close = {w: [v for v in n if near(w, v)] for w in n}
    best = {w: min(close[w], key=lambda v: (-n[v], v)) if close[w] else None for w in n}
    form = {w: v if v and n[v] >= times * n[w] else None for w, v in best.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return sorted((w, form[w], root(w), n[w], len(close[w]), n[form[w]] if form[w] else None) for w in n)


def made_up_words(pick, n):
    """Few letters, so that words are dense and letters repeat."""
    return {"".join(pick.choice("abé") for _ in range(pick.randrange(3, 9))) for _ in range(n)}


def test_every_pair_is_found_once(spark, pick):
    words = sorted(made_up_words(pick, 500))
    got = sorted((r.a, r.b) for r in one_letter_pairs(spark.createDataFrame([(w,) for w in words], "word string")).collect())
    assert got == sorted((a, b) for i, a in enumerate(words) for b in words[i + 1 :] if near(a, b))


def test_forms_equal_a_full_comparison(spark, pick):
    words = [w for w in sorted(made_up_words(pick, 300)) for _ in range(pick.choice([1, 2, 3, 25, 40, 700]))] + [None, "", "ab"]
    got = spelling_variants(spark.createDataFrame([(w,) for w in words], "word string"), shortest=4, least=2, times=10)
    rows = sorted(tuple(r) for r in got.select("word", "form", "root", "n", "n_near", "form_n").collect())
    want = plain_variants(words, 4, 2, 10)
    assert rows == want and any(root not in (word, form) for word, form, root, *_ in want)


def test_long_words(spark, pick):
    long = "".join(pick.choice("abcdefgh") for _ in range(300))
    other = "".join(pick.choice("abcdefgh") for _ in range(200_000))
    words = [long, long[:150] + long[151:], long[:299], "x" + long, long[:10] + "z" + long[11:], long[:64], long[:63], other, long[:128], long[:129]]
    got = {(r.a, r.b) for r in one_letter_pairs(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert got == {(a, b) for a in words for b in words if a < b and near(a, b)} and len(got) == 6


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long, form string")).collect() == []
    docs = spark.createDataFrame([(1, None, 2), (2, "", 2), (3, "Éa Bcd-ÀÉx1 ab", 2)], "doc_id long, text string, word int")
    assert [r.word for r in letter_runs(docs, 2).collect()] == ["Éa", "bcd", "ÀÉx", "ab"]
