import datetime as dt
import itertools
import math
import random

from threadlens.plans.trends import find_bursts, keyword_bursts

FIRST = dt.date(2031, 5, 1)


def plain_bursts(hits, totals):
    """Try every history of calm and bursting days."""
    n, p0 = len(totals), sum(hits) / sum(totals)
    part = lambda k, p: k * math.log(p) if k else 0.0
    cost = lambda i, p: -(part(hits[i], p) + part(totals[i] - hits[i], 1 - p))
    p1 = min(2 * p0, 0.9999)

    def price(states):
        begins = sum(b and not a for a, b in zip((0, *states), states))
        return round(sum(cost(i, p1 if b else p0) for i, b in enumerate(states)) + begins * 0.5 * math.log(n), 9), sum(states)

    best, found, i = min(itertools.product((0, 1), repeat=n), key=price), [], 0
    for state, run in itertools.groupby(best):
        days = range(i, i := i + len(list(run)))
        if state:
            found.append((days[0], days[-1], sum(hits[d] for d in days), round(sum(cost(d, p0) - cost(d, p1) for d in days), 6)))
    return found


def test_bursts_are_those_of_the_cheapest_history(spark):
    pick = random.Random(4)
    totals = [20, 5, 30, 12, 9, 40, 7, 18]
    dates = [FIRST + dt.timedelta(days=3 * i) for i in range(len(totals))]
    hits = {f"k{k}": [min(t, pick.choice([0, 0, 1, 2, t // 2, t])) for t in totals] for k in range(60)} | {"all": totals, "once": [0] * 7 + [1]}
    hits = {k: h for k, h in hits.items() if sum(h)}
    rows = [(k, d, n) for k, h in hits.items() for d, n in zip(dates, h) if n]
    got = find_bursts(spark.createDataFrame(rows, "keyword string, run_date date, n long"),
                      spark.createDataFrame(list(zip(dates, totals)), "run_date date, n long")).collect()
    found = {k: [] for k in hits}
    for r in sorted(got, key=lambda r: r.start_date):
        found[r.keyword].append((dates.index(r.start_date), dates.index(r.end_date), r.n_posts, round(r.weight, 6)))
    assert found == {k: plain_bursts(h, totals) for k, h in hits.items()} and sum(map(bool, found.values())) > 20


def test_bursts_of_posts(spark, stop):
    # Made-up posts: "tram" fills the third day.
    posts = [(FIRST + dt.timedelta(days=d), "a", str(i), "tram" if d == 2 or i == 0 else f"word{d}x{i}") for d in range(6) for i in range(9)]
    schema = "run_date date, community string, link string, text string"
    got = keyword_bursts(spark.createDataFrame(posts + [(FIRST, "a", "n", None)], schema), stop).where("keyword = 'tram'").collect()
    assert [(r.start_date.day, r.end_date.day, r.n_posts) for r in got] == [(3, 3, 9)]
    empty = keyword_bursts(spark.createDataFrame([], schema), stop)
    assert empty.columns == ["keyword", "start_date", "end_date", "n_posts", "weight"] and empty.count() == 0
