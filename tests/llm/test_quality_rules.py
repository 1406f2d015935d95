import re
from collections import Counter

from threadlens.llm.quality_rules import clean_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    words = WORD.findall(text or "")
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if seen[run] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(covered), len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_measures_match_a_plain_count(spark, pick, prose):
    texts = [None, "", "\n \n", "a b a b a b a b", "x", "über all 𝒳 y\x1fz\x0bw", "a b c\na b c\n\na b c d"]
    for _ in range(30):
        lines = [prose(pick.randrange(1, 30)) + pick.choice([".", "", "!!", " | ###"]) for _ in range(8)]
        texts.append("\n".join(pick.choice(lines) for _ in range(pick.randrange(1, 14))))
    texts.append(prose(30_000))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in clean_lines(docs).collect():
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert got == plain_measures(texts[r.doc.doc_id]), texts[r.doc.doc_id][:80]
        assert not (r.kept and r.base_failed)


def test_failing_lines_go_and_texts_that_lose_most_are_rejected(spark, prose):
    good = "\n".join(prose(20).capitalize() + "." for _ in range(4))
    junk = ["HOME | ABOUT | NEWS | LOGIN", "###***$$$ %%% buy &&& now", "Home", "Contact us", "News", "Licensed under the Example License."]
    shouted = "\n".join(" ".join(f"{w}!!" for w in prose(20).upper().split()) for _ in range(9))
    docs = spark.createDataFrame([(1, "\n".join([junk[0], good, *junk[1:]]), 5), (2, good + "\n" + shouted, 5), (3, good, 5)],
                                 "doc_id long, text string, kept int")
    rows = {r.doc.doc_id: r for r in clean_lines(docs).collect()}
    assert rows[1].text == good and rows[1].kept and rows[1].doc.kept == 5
    assert rows[2].text == good and not rows[2].kept
    assert rows[3].text == good and rows[3].kept


def test_ordinary_lines_and_headings_stay(spark, prose):
    good = "\n".join([
        "A day in the kitchen", "The cookies were still warm when she took them out of the oven.", "First steps", "In the hall",
        "JavaScript runs in every browser.", "They log in at nine and sign up for lunch.", "The law of copyright is old.",
        "The school debated a privacy policy.", prose(60).capitalize() + ".", "The end"])
    notices = ["We use cookies.", "Please enable JavaScript.", "© 2020 Example", "Log in to reply", "Read more...", "Released under the Example License."]
    docs = spark.createDataFrame([(1, good), (2, good + "\n" + "\n".join(notices)), (2, good)], "doc_id long, text string")
    assert [(r.text, r.kept) for r in clean_lines(docs).collect()] == [(good, True)] * 3


def test_empty_table(spark):
    assert clean_lines(spark.createDataFrame([], "text string")).count() == 0
