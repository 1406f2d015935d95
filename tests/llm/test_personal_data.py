import re
import time

from threadlens.llm.boosting import boosted
from threadlens.llm.personal_data import Taken, further_spans, luhn, pattern_spans, personal_spans, training_spans

# All addresses and numbers in this file are made up for the tests.


def test_patterns_by_hand():
    text = "é a.b@mail.example.com 10.0.0.1 999.1.1.1 4111 1111 1111 1111 4111111111111112 +1 (555) 010-9999 +12"
    assert [(k, text[s:e]) for k, s, e in pattern_spans(text)] == [
        (0, "a.b@mail.example.com"), (1, "10.0.0.1"), (3, "+1 (555) 010-9999")]
    assert [(k, a) for k, a, _ in pattern_spans("x 4111 1111 1111 1111.")] == [(2, 2)]
    assert luhn("79927398713") and not luhn("79927398710")


def plain_spans(text):
    """Every kind by one direct pattern, tried from every place of the text."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return [(k, *m.span()) for k, (pattern, holds) in enumerate(rules) for m in re.finditer(pattern, text) if holds(m)]


def test_patterns_match_a_direct_search(pick):
    pieces = ["a", "b.", "@", "@", ".c", "_", "-", "%", "1", "25", "300", ".", ".", " ", "+", "(", "é", "4111 1111 1111 1111", "+1 555 010 99", "a@b.c", "1.2.3.4"]
    for _ in range(20_000):
        text = "".join(pick.choice(pieces) for _ in range(pick.randrange(1, 16)))
        assert pattern_spans(text) == plain_spans(text), text


def test_long_runs_take_little_time():
    model = boosted(*training_spans())
    for text in ("7" * 1_000_000, "a" * 1_000_000 + " @", "a@" * 500_000, "@b.c " * 200_000):
        began = time.monotonic()
        assert not [s for s in pattern_spans(text) if s[0] != 0] and not further_spans(text, [], model)
        assert time.monotonic() - began < 5, text[:10]


def test_taken_spans(pick):
    for _ in range(500):
        spans = [(a, a + pick.randrange(1, 5)) for a in (pick.randrange(40) for _ in range(6))]
        taken = Taken(spans)
        for start in range(45):
            assert taken.meets(start, start + 3) == any(s < start + 3 and start < e for s, e in spans)
            if not taken.meets(start, start + 3):
                taken.add(start, start + 3)
                spans.append((start, start + 3))


def test_trees_accept_personal_numbers_and_leave_others():
    x, y = training_spans(seed=3)
    model = boosted(x, y)
    new_x, new_y = training_spans(800, seed=9)
    taken = model.scores(new_x) >= model.threshold
    assert new_y[taken].mean() > 0.95 and taken[new_y == 1].mean() > 0.6
    assert further_spans("the years from 1990-1995 and 12.50", [], model) == []


def test_common_forms_are_found_whole():
    model = boosted(*training_spans())
    for kind, lead, forms in (
        ("phone", "call ", ["5551234567", "07700 900123", "030 1234567", "(555)123-4567", "0049 170 1234567"]),
        ("email", "contact ", ["jane.roe AT example DOT com", "jane(at)example(dot)co(dot)uk"]),
    ):
        for form in forms:
            text = f"please {lead}{form} today"
            assert [(k, text[s:e]) for k, s, e in further_spans(text, [], model)] == [(kind, form)]
    assert further_spans("see order 5551234567 today", [], model) == []


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (None, "", 1), (2, "write to me@host.example.org", 1)], "doc_id long, text string, base int")
    rows = {r.doc_id: r for r in personal_spans(docs).collect()}
    assert rows[1].spans == rows[None].base == []
    assert [tuple(s) for s in rows[2].spans] == [("email", 9, 28)]
    assert personal_spans(docs.limit(0)).count() == 0
