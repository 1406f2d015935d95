"""Reports built on posts, keywords and daily reports: trends, recurrences, cross-posts,
coverage, quality and sketches. All are aggregations with map-side combining; rankings use
per-group limits, so no hot community or day is sorted whole by one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens import POST_KEY
from threadlens.operators.graph import connected_components
from threadlens.operators.sentiment import lemmatize, match_lexicon
from threadlens.operators.text import tokenize_text
from threadlens.session import stable

DAY_COMMUNITY = ["run_date", "community"]
LETTER = r"\p{L}"


def seed_urls(communities: DataFrame, base: str = "https://forum.example/r/") -> DataFrame:
    """Listing URL of every listed community: ``base`` followed by the name as stored."""
    return communities.select("seed_pos", "community", F.concat(F.lit(base), F.col("community")).alias("url"))


def community_daily_summary(threads: DataFrame, report: DataFrame) -> DataFrame:
    """Per (run_date, community) of harvested threads: posts, posts with comments, comments
    and posts in that day's positive report, with the positive share."""
    reported = report.select(*POST_KEY).distinct().withColumn("_pos", F.lit(1))
    joined = threads.join(reported, POST_KEY, "left")
    out = joined.groupBy(*DAY_COMMUNITY).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum((F.size("comments") > 0).cast("long")).alias("n_with_comments"),
        F.sum(F.size("comments")).cast("long").alias("n_comments"),
        F.coalesce(F.sum("_pos"), F.lit(0)).cast("long").alias("n_positive"),
    )
    return out.withColumn("share_positive", F.col("n_positive") / F.col("n_posts"))


def keyword_trends(extracted: DataFrame) -> DataFrame:
    """Per (run_date, keyword): posts and communities holding it, and the previous calendar
    day's post count (0 when absent)."""
    rows = extracted.select(*POST_KEY, F.explode("keywords").alias("keyword"))
    per_community = rows.groupBy("run_date", "keyword", "community").agg(F.count(F.lit(1)).alias("_n"))
    today = per_community.groupBy("run_date", "keyword").agg(
        F.sum("_n").alias("n_posts"), F.count(F.lit(1)).alias("n_communities"))
    prev = today.select(F.date_add("run_date", 1).alias("run_date"), "keyword", F.col("n_posts").alias("_prev"))
    return today.join(prev, ["run_date", "keyword"], "left").select(
        "run_date", "keyword", F.col("n_posts").cast("long"), F.col("n_communities").cast("long"),
        F.coalesce("_prev", F.lit(0)).cast("long").alias("prev_n_posts"))


def post_days(posts: DataFrame) -> DataFrame:
    """Distinct (community, link, run_date) of a union of posts."""
    return posts.select("community", "link", "run_date").distinct()


def recurring_posts(posts: DataFrame) -> DataFrame:
    """Posts (community, link) found on 2 or more run dates, with first and last date, the
    number of days and whether the days form an unbroken run."""
    days = post_days(posts).groupBy("community", "link").agg(
        F.min("run_date").alias("first_date"), F.max("run_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"))
    return days.where(F.col("n_days") >= 2).withColumn(
        "consecutive", F.col("n_days") == F.datediff("last_date", "first_date") + 1)


def crosspost_links(posts: DataFrame) -> DataFrame:
    """(run_date, link) listed under 2 or more communities, with the sorted communities."""
    grouped = post_days(posts).groupBy("run_date", "link").agg(
        F.array_sort(F.collect_list("community")).alias("communities"))
    return grouped.withColumn("n_communities", F.size("communities").cast("int")).where("n_communities >= 2")


def crosspost_community_groups(crossposts: DataFrame, communities: DataFrame) -> DataFrame:
    """Connected groups of listed communities that share post links; each listed community
    gets its group's smallest name and size.

    Only listed communities are nodes. Within each cross-post, every listed community is
    joined to the smallest listed one, which connects the same groups as every pair would.
    """
    listed = communities.select("community").distinct()
    members = crossposts.select("run_date", "link", F.explode("communities").alias("community")).join(
        listed, "community", "left_semi")
    rows = members.groupBy("run_date", "link").agg(F.min("community").alias("src"),
                                                   F.collect_set("community").alias("members"))
    edges = rows.select("src", F.explode("members").alias("dst")).where("src <> dst").distinct()
    comp = connected_components(listed.select(F.col("community").alias("node")), edges)
    sizes = comp.groupBy("root").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "root").select(
        F.col("node").alias("community"), F.col("root").alias("group_root"), F.col("group_size").cast("long"))


def report_day_over_day(report: DataFrame) -> DataFrame:
    """Per calendar date from the first to the last report date: links reported, and links
    new, kept and dropped against the previous day's set (community ignored)."""
    links = report.select("run_date", "link").distinct()
    bounds = links.agg(F.min("run_date").alias("a"), F.max("run_date").alias("b"))
    calendar = bounds.select(F.explode(F.sequence("a", "b")).alias("run_date")).where("run_date IS NOT NULL")
    prev = links.select(F.date_add("run_date", 1).alias("run_date"), "link").withColumn("_was", F.lit(True))
    now = links.withColumn("_is", F.lit(True))
    both = now.join(prev, ["run_date", "link"], "full")
    per_day = both.groupBy("run_date").agg(
        F.sum(F.col("_is").isNotNull().cast("long")).alias("n_reported"),
        F.sum((F.col("_is").isNotNull() & F.col("_was").isNull()).cast("long")).alias("n_new"),
        F.sum((F.col("_is").isNotNull() & F.col("_was").isNotNull()).cast("long")).alias("n_kept"),
        F.sum((F.col("_is").isNull() & F.col("_was").isNotNull()).cast("long")).alias("n_dropped"),
    )
    cols = ["n_reported", "n_new", "n_kept", "n_dropped"]
    return calendar.join(per_day, "run_date", "left").select(
        "run_date", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols])


def letter_tokens(posts: DataFrame, key: list[str] = POST_KEY) -> DataFrame:
    """Whole-text tokens holding at least one letter."""
    return tokenize_text(posts, key).where(F.col("token").rlike(LETTER))


def lexicon_coverage(posts: DataFrame, lemmas: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per community: letter tokens, tokens changed by the lemma dictionary, tokens whose
    lemma is a +1 or -1 lexicon term, and the share reached by the lexicon."""
    matched = match_lexicon(lemmatize(letter_tokens(posts), lemmas), lexicon)
    out = matched.groupBy("community").agg(
        F.count(F.lit(1)).alias("n_tokens"),
        F.sum((F.col("lemma") != F.col("token")).cast("long")).alias("n_lemmatized"),
        F.sum((F.col("weight") == 1.0).cast("long")).alias("n_positive"),
        F.sum((F.col("weight") == -1.0).cast("long")).alias("n_negative"),
    )
    out = out.select("community", "n_tokens", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                                 for c in ["n_lemmatized", "n_positive", "n_negative"]])
    return out.withColumn("coverage", (F.col("n_positive") + F.col("n_negative")) / F.col("n_tokens"))


def top_communities_by_attention(report: DataFrame, k: int = 3) -> DataFrame:
    """Per run date, the ``k`` communities with the most reported posts (then the larger
    total score, then the name)."""
    per = report.groupBy(*DAY_COMMUNITY).agg(
        F.count(F.lit(1)).alias("n_reported"), F.sum("result_score_double").alias("total_score"))
    order = Window.partitionBy("run_date").orderBy(F.desc("n_reported"), F.desc("total_score"), "community")
    return per.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "run_date", F.col("rank").cast("int"), "community", "n_reported", "total_score")


def comment_rows(*comment_tables: DataFrame) -> DataFrame:
    """Every saved comment of tables holding (community, comments): community, text."""
    parts = [t.select("community", F.explode("comments").alias("text")) for t in comment_tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def comment_length_stats(comments: DataFrame) -> DataFrame:
    """Per community: comments, empty ones, mean and largest length (code points) and
    comments holding a line break."""
    length = F.length("text")
    return comments.groupBy("community").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.sum((length == 0).cast("long")).alias("n_empty"),
        F.avg(length).alias("avg_chars"),
        F.max(length).cast("long").alias("max_chars"),
        F.sum(F.col("text").contains("\n").cast("long")).alias("n_multiline"),
    )


def approx_comment_length_quantiles(comments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per community: exact comment count and approximate p50, p90 and p99 lengths (values
    that occur; rank error about 1/accuracy of the count)."""
    q = F.percentile_approx(F.length("text"), [0.5, 0.9, 0.99], accuracy)
    return comments.groupBy("community").agg(F.count(F.lit(1)).alias("n_comments"), q.alias("q")).select(
        "community", "n_comments", *[F.get("q", i).cast("long").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_distinct_links(post_links: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (run_date, community): HyperLogLog++ estimate of distinct links."""
    return post_links.groupBy(*DAY_COMMUNITY).agg(F.approx_count_distinct("link", rsd).alias("n_links_approx"))


def approx_vocabulary_size(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per community: exact letter-token count and estimated distinct lower-cased terms."""
    return letter_tokens(posts).groupBy("community").agg(
        F.count(F.lit(1)).alias("n_tokens"),
        F.approx_count_distinct(F.lower("token"), rsd).alias("n_terms_approx"))


def keyword_heavy_hitters(ranked: DataFrame, support: float = 0.001) -> DataFrame:
    """Keywords holding at least ``support`` of all ranked keyword rows, with their counts.

    Counts combine map-side per keyword, so the shuffle carries one row per distinct keyword
    and task; the threshold then keeps only the frequent ones.
    """
    counts = stable(ranked.groupBy("keyword").agg(F.count(F.lit(1)).alias("est_count")))
    total = counts.agg(F.sum("est_count")).first()[0] or 0
    return counts.where(F.col("est_count") >= F.lit(support * total))


def community_top_keywords(extracted: DataFrame, k: int = 10) -> DataFrame:
    """Per community, the ``k`` keywords held by the most posts, then by keyword."""
    rows = extracted.select("community", F.explode("keywords").alias("keyword"))
    per = rows.groupBy("community", "keyword").agg(F.count(F.lit(1)).alias("n_posts"))
    order = Window.partitionBy("community").orderBy(F.desc("n_posts"), "keyword")
    return per.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "community", F.col("rank").cast("int"), "keyword", "n_posts")


def keyword_pairs(extracted: DataFrame, min_posts: int = 3) -> DataFrame:
    """Unordered keyword pairs in one post's keyword list, counted over posts; pairs held by
    at least ``min_posts`` posts. A list has at most a handful of keywords, so the pairs per
    post are bounded."""
    kws = F.array_sort(F.array_distinct(F.col("keywords")))
    pairs = F.flatten(F.transform(kws, lambda a, i: F.transform(
        F.slice(kws, i + 2, F.greatest(F.size(kws) - i - 1, F.lit(1))),
        lambda b: F.struct(a.alias("keyword_a"), b.alias("keyword_b")))))
    rows = extracted.select(F.explode(F.filter(pairs, lambda p: p["keyword_a"] < p["keyword_b"])).alias("p"))
    return rows.groupBy("p.keyword_a", "p.keyword_b").agg(F.count(F.lit(1)).alias("n_posts")).where(
        F.col("n_posts") >= min_posts)


def sentiment_by_community_day(scored: DataFrame) -> DataFrame:
    """Per (run_date, community): posts, positive, negative and zero keyword scores, mean score."""
    s = F.col("result_score_double")
    return scored.groupBy(*DAY_COMMUNITY).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum((s > 0).cast("long")).alias("n_positive"),
        F.sum((s < 0).cast("long")).alias("n_negative"),
        F.sum((s == 0).cast("long")).alias("n_zero"),
        F.avg(s).alias("mean_score"),
    )


def community_activity(communities: DataFrame, active_days: DataFrame, posts: DataFrame) -> DataFrame:
    """Per listed community: days with data, posts, first and last date (zeros and NULLs when
    there is none). ``active_days`` holds (community, run_date); ``posts`` holds community."""
    days = active_days.select("community", "run_date").distinct().groupBy("community").agg(
        F.count(F.lit(1)).alias("n_days"), F.min("run_date").alias("first_date"), F.max("run_date").alias("last_date"))
    n_posts = posts.groupBy("community").agg(F.count(F.lit(1)).alias("n_posts"))
    return communities.select("seed_pos", "community").join(days, "community", "left").join(
        n_posts, "community", "left").select(
        "seed_pos", "community", F.coalesce("n_days", F.lit(0)).cast("long").alias("n_days"),
        F.coalesce("n_posts", F.lit(0)).cast("long").alias("n_posts"), "first_date", "last_date")


def quarantine_summary(tree_rejects: DataFrame, page_rejects: DataFrame) -> DataFrame:
    """Rejected input rows per (source, run_date, reason). A comment file without a readable date is 'invalid'."""
    reason = F.when(F.col("reason") == "bad_stamp", "invalid").otherwise(F.col("reason"))
    both = tree_rejects.select(F.lit("comment_trees").alias("source"), "run_date", reason.alias("reason")).unionByName(
        page_rejects.select(F.lit("crawl_pages").alias("source"), "run_date", "reason"))
    return both.groupBy("source", "run_date", "reason").agg(F.count(F.lit(1)).alias("n_rows"))


def page_rejects(pages: DataFrame) -> DataFrame:
    """Distinct fetches that are failed (status not 200 or no markup) or truncated (status
    200 without '</html>'): run_date, reason."""
    per_id = pages.groupBy("page_id").agg(
        F.first("run_date").alias("run_date"), F.first("http_status").alias("http_status"),
        F.first(F.col("html").isNull()).alias("html_null"),
        F.first(F.col("html").contains("</html>")).alias("has_end"))
    reason = (F.when((F.col("http_status") != 200) | F.col("html_null"), "failed")
              .when(~F.col("has_end"), "truncated"))
    return per_id.select("run_date", reason.alias("reason")).where("reason IS NOT NULL")
