"""Analytics queries on small made-up rows with hand-worked answers."""

import datetime as dt

from pyspark.sql import functions as F

from threadlens.plans import analytics

D = [dt.date(2024, 4, 8) + dt.timedelta(days=i) for i in range(6)]
REPORT = "run_date date, community string, link string, result_score_double double"


def test_report_day_over_day(spark):
    rows = [(D[0], "A", "x", 1.0), (D[0], "B", "x", 1.0), (D[0], "A", "y", 2.0),
            (D[1], "A", "y", 1.0), (D[1], "A", "z", 1.0), (D[3], "A", "z", 1.0)]
    got = {r.run_date: (r.n_reported, r.n_new, r.n_kept, r.n_dropped)
           for r in analytics.report_day_over_day(spark.createDataFrame(rows, REPORT)).collect()}
    assert got == {D[0]: (2, 2, 0, 0), D[1]: (2, 1, 1, 1), D[2]: (0, 0, 0, 2), D[3]: (1, 1, 0, 0)}


def test_recurring_and_crossposts(spark):
    posts = spark.createDataFrame(
        [(D[0], "A", "x"), (D[1], "A", "x"), (D[1], "A", "x"), (D[0], "A", "y"), (D[2], "A", "y"),
         (D[0], "B", "x"), (D[0], "C", "x"), (D[3], "C", "w")],
        "run_date date, community string, link string")
    rec = {(r.community, r.link): (r.first_date, r.last_date, r.n_days, r.consecutive)
           for r in analytics.recurring_posts(posts).collect()}
    assert rec == {("A", "x"): (D[0], D[1], 2, True), ("A", "y"): (D[0], D[2], 2, False)}
    cross = [(r.run_date, r.link, r.communities, r.n_communities) for r in analytics.crosspost_links(posts).collect()]
    assert cross == [(D[0], "x", ["A", "B", "C"], 3)]


def test_keyword_trends_and_top_keywords(spark):
    ext = spark.createDataFrame(
        [(D[0], "A", "p1", ["tea", "cake"]), (D[0], "B", "p2", ["tea"]), (D[1], "A", "p3", ["tea", "jam"]),
         (D[2], "A", "p4", ["jam"])],
        "run_date date, community string, link string, keywords array<string>")
    trends = {(r.run_date, r.keyword): (r.n_posts, r.n_communities, r.prev_n_posts)
              for r in analytics.keyword_trends(ext).collect()}
    assert trends[(D[0], "tea")] == (2, 2, 0)
    assert trends[(D[1], "tea")] == (1, 1, 2)
    assert trends[(D[2], "jam")] == (1, 1, 1)
    top = [(r.community, r.rank, r.keyword, r.n_posts)
           for r in analytics.community_top_keywords(ext, k=2).orderBy("community", "rank").collect()]
    assert top == [("A", 1, "jam", 2), ("A", 2, "tea", 2), ("B", 1, "tea", 1)]


def test_top_communities_and_summaries(spark):
    rows = [(D[0], "A", "a1", 1.0), (D[0], "A", "a2", 1.0), (D[0], "B", "b1", 3.0), (D[0], "B", "b2", 1.0),
            (D[0], "C", "c1", 5.0), (D[0], "D", "d1", 5.0)]
    top = [(r.rank, r.community, r.n_reported, r.total_score)
           for r in analytics.top_communities_by_attention(spark.createDataFrame(rows, REPORT)).orderBy("rank").collect()]
    assert top == [(1, "B", 2, 4.0), (2, "A", 2, 2.0), (3, "C", 1, 5.0)]
    threads = spark.createDataFrame(
        [(D[0], "A", "a1", 0, ["x", "y"]), (D[0], "A", "a9", 1, []), (D[0], "B", "b1", 0, ["z"])],
        "run_date date, community string, link string, link_pos int, comments array<string>")
    summary = {r.community: (r.n_posts, r.n_with_comments, r.n_comments, r.n_positive, r.share_positive)
               for r in analytics.community_daily_summary(threads, spark.createDataFrame(rows, REPORT)).collect()}
    assert summary == {"A": (2, 1, 2, 1, 0.5), "B": (1, 1, 1, 1, 1.0)}


def test_activity_and_quarantine(spark):
    communities = spark.createDataFrame([(0, "A"), (1, "Quiet")], "seed_pos long, community string")
    days = spark.createDataFrame([("A", D[0]), ("A", D[0]), ("A", D[2])], "community string, run_date date")
    posts = spark.createDataFrame([("A",), ("A",), ("A",)], "community string")
    got = {r.community: (r.n_days, r.n_posts, r.first_date, r.last_date)
           for r in analytics.community_activity(communities, days, posts).collect()}
    assert got == {"A": (2, 3, D[0], D[2]), "Quiet": (0, 0, None, None)}
    pages = spark.createDataFrame(
        [(1, D[0], 503, None), (1, D[0], 503, None), (2, D[0], 200, "<html>cut"), (3, D[0], 200, "<html></html>"),
         (4, D[1], 404, "<html>stub</html>")],
        "page_id long, run_date date, http_status int, html string")
    trees = spark.createDataFrame([(D[0], "invalid"), (D[0], "null")], "run_date date, reason string")
    summary = {(r.source, r.run_date, r.reason): r.n_rows
               for r in analytics.quarantine_summary(trees, analytics.page_rejects(pages)).collect()}
    assert summary == {("comment_trees", D[0], "invalid"): 1, ("comment_trees", D[0], "null"): 1,
                       ("crawl_pages", D[0], "failed"): 1, ("crawl_pages", D[0], "truncated"): 1,
                       ("crawl_pages", D[1], "failed"): 1}


def test_heavy_hitters_and_sketches(spark):
    ranked = spark.createDataFrame([("tea",)] * 30 + [("jam",)] * 5 + [(f"k{i}",) for i in range(2000)],
                                   "keyword string")
    got = {r.keyword: r.est_count for r in analytics.keyword_heavy_hitters(ranked, support=0.002).collect()}
    assert got == {"tea": 30, "jam": 5}
    links = spark.createDataFrame([(D[0], "A", f"l{i % 500}") for i in range(2000)],
                                  "run_date date, community string, link string")
    est = analytics.approx_distinct_links(links).first().n_links_approx
    assert abs(est - 500) <= 0.05 * 500 + 1
    comments = spark.createDataFrame([("A", "x" * n) for n in range(1, 1001)], "community string, text string")
    q = analytics.approx_comment_length_quantiles(comments).first()
    assert q.n_comments == 1000 and abs(q.p50 - 500) <= 11 and abs(q.p90 - 900) <= 11 and abs(q.p99 - 990) <= 11
    assert analytics.comment_length_stats(comments).where(F.col("max_chars") == 1000).count() == 1
