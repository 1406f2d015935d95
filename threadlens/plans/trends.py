"""Periods in which a keyword is suddenly common."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens import POST_KEY
from threadlens.plans.keywords import keyword_extraction
from threadlens.session import written

SPANS = "array<struct<start:int,end:int>>"


def _day_cost(hits: Column, posts: Column, share: Column) -> Column:
    """How unlikely it is that ``hits`` of a day's ``posts`` have the keyword, if ``share`` of all posts do."""
    part = lambda n, p: F.when(n == 0, F.lit(0.0)).otherwise(n * F.ln(p))
    return -(part(hits, share) + part(posts - hits, 1 - share))


def _better(one: Column, other: Column) -> Column:
    """The cheaper of two histories; of equally cheap ones that with fewer bursting days."""
    return F.when((other["cost"] < one["cost"]) | ((other["cost"] == one["cost"]) & (other["days"] < one["days"])), other).otherwise(one)


def _history(cost: Column, days: Column, spans: Column, start: Column) -> Column:
    return F.struct(cost.alias("cost"), days.cast("int").alias("days"), spans.cast(SPANS).alias("spans"), start.cast("int").alias("start"))


def _closed(burst: Column, end: Column) -> Column:
    """The spans of a history whose last burst ended on day ``end``."""
    return F.array_append(burst["spans"], F.struct(burst["start"].alias("start"), end.cast("int").alias("end")))


def bursting_spans(n_days: int, calm_cost: Column, burst_cost: Column, change: float) -> Column:
    """The bursts, as numbers of their first and last days, of the cheapest history of calm and bursting days.

    The costs are arrays with one element a day. Each begin of a burst costs ``change`` more.
    """
    none = F.lit(None)

    def next_day(state: Column, day: Column) -> Column:
        calm, burst = state["calm"], state["burst"]
        stay, begin = F.get(calm_cost, day), F.get(burst_cost, day)
        return F.struct(
            _better(_history(calm["cost"] + stay, calm["days"], calm["spans"], none),
                    _history(burst["cost"] + stay, burst["days"], _closed(burst, day - 1), none)).alias("calm"),
            _better(_history(calm["cost"] + begin + change, calm["days"] + 1, calm["spans"], day),
                    _history(burst["cost"] + begin, burst["days"] + 1, burst["spans"], burst["start"])).alias("burst"))

    def last(state: Column) -> Column:
        burst = state["burst"]
        return _better(state["calm"], _history(burst["cost"], burst["days"], _closed(burst, F.lit(n_days - 1)), none))["spans"]

    before = F.struct(_history(F.lit(0.0), F.lit(0), F.array(), none).alias("calm"),
                      _history(F.lit(float("inf")), F.lit(0), F.array(), none).alias("burst"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(n_days - 1)), before, next_day, last)


def find_bursts(hits: DataFrame, totals: DataFrame) -> DataFrame:
    """Bursts of each keyword: keyword, start_date, end_date, n_posts, weight.

    ``hits`` has (keyword, run_date, n), the posts with the keyword, and ``totals`` (run_date, n), all posts.
    On a bursting day a keyword is twice as likely as over all days. Beginning a burst costs half the
    logarithm of the number of days. ``weight`` is how much better bursting explains these days.
    Only one number a day comes to the driver, and one a day is gathered for a keyword.
    """
    days = totals.orderBy("run_date").collect()
    if not days:
        return hits.selectExpr("keyword", "run_date AS start_date", "run_date AS end_date", "n AS n_posts", "0D AS weight").limit(0)
    posts, dates = F.lit([r.n for r in days]), F.lit([r.run_date for r in days])
    per_day = hits.groupBy("keyword").agg(F.map_from_entries(F.collect_list(F.struct("run_date", "n"))).alias("_n"), F.sum("n").alias("_all"))
    share = F.col("_all") / F.lit(float(sum(r.n for r in days)))
    rows = per_day.select("keyword", F.transform(dates, lambda day: F.coalesce(F.try_element_at("_n", day), F.lit(0))).alias("_hits"),
                          share.alias("_calm"), F.least(2 * share, F.lit(0.9999)).alias("_burst"))
    costs = lambda of: F.transform("_hits", lambda n, i: _day_cost(n, F.get(posts, i), F.col(of)))
    rows = rows.withColumns({"_calm_cost": costs("_calm"), "_burst_cost": costs("_burst")})
    spans = rows.select("*", F.inline(bursting_spans(len(days), F.col("_calm_cost"), F.col("_burst_cost"), 0.5 * log(len(days)))))
    total = lambda of, kind: F.aggregate(F.slice(of, F.col("start") + 1, F.col("end") - F.col("start") + 1), F.lit(0).cast(kind), lambda a, b: a + b)
    return spans.select("keyword", F.get(dates, F.col("start")).alias("start_date"), F.get(dates, F.col("end")).alias("end_date"),
                        total("_hits", "long").alias("n_posts"), (total("_calm_cost", "double") - total("_burst_cost", "double")).alias("weight"))


def keyword_bursts(posts: DataFrame, stop: list[str]) -> DataFrame:
    """Periods in which one of the posts' seven best keywords is suddenly common; see ``find_bursts``."""
    rows = keyword_extraction(posts.select(*POST_KEY, "text"), stop)
    keywords = rows.select("run_date", F.explode(F.array_distinct("keywords")).alias("keyword"))
    hits = written(keywords.groupBy("keyword", "run_date").agg(F.count(F.lit(1)).alias("n")), "keyword_days")
    return find_bursts(hits, rows.groupBy("run_date").agg(F.count(F.lit(1)).alias("n")))
