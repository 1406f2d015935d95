"""YAKE keyword extraction (Campos et al., Information Sciences 509, 2020) as DataFrame steps.

Every step is keyed by the document, so one hash partitioning of the documents serves all
windows, aggregates and joins below; no step collects a document into one value.

Words match ``WORD``; their term is the lower case. Any other token is a barrier, and a
chunk is a run of words in one sentence with no barrier between them. Per term:

    case     = max(tf_acronym, tf_capitalised) / (1 + ln tf)
    position = ln(ln(3 + median of the distinct sentence ids holding it))
    freq     = tf / (mean_tf + sd_tf)              (mean and population sd over non-stop terms)
    rel      = 1 + (DL + DR) * tf / max_tf         (distinct / all adjacent neighbours, each side)
    spread   = sentences holding it / sentences
    S        = rel * position / (case + freq / rel + spread / rel)

Candidates are runs of ``min_n``..``max_n`` adjacent words in one chunk that neither start nor
end with a stop word. Walking a candidate's words in order from prod = 1 and sum = 0, a
non-stop word multiplies prod by S and adds S; an interior stop word w between a and b
multiplies prod by (2 - p) and subtracts (1 - p), where p = count(a w)/tf(a) * count(w b)/tf(b).
score = prod / (kf * (1 + sum)); lower is better.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"^\p{L}+(?:['’-]\p{L}+)?$"


def annotate_words(tokens: DataFrame, key: list[str], stop: list[str]) -> DataFrame:
    """Add word flags and adjacent-word context to sentence tokens.

    Output columns: key, sent_id, pos, token, term (NULL for barriers), is_stop, is_acronym,
    is_capitalised, prev_term and next_term (NULL unless the adjacent token is a word).
    """
    token = F.col("token")
    is_word = token.rlike(WORD)
    # Letters of scripts without case are neither upper nor lower.
    is_acronym = is_word & (token == F.upper(token)) & (token != F.lower(token)) & (F.length(token) >= 2)
    in_sentence = Window.partitionBy(*key, "sent_id").orderBy("pos")
    return (
        tokens.withColumn("term", F.when(is_word, F.lower(token)))
        .withColumn("is_stop", F.col("term").isin(stop))
        .withColumn("is_acronym", is_acronym)
        .withColumn(
            "is_capitalised",
            is_word & ~is_acronym & token.rlike(r"^\p{Lu}") & (F.col("pos") > 0),
        )
        .withColumn("prev_term", F.lag("term").over(in_sentence))
        .withColumn("next_term", F.lead("term").over(in_sentence))
    )


def _sentence_counts(tokens: DataFrame, key: list[str]) -> DataFrame:
    """Sentences per document, for tokens that do not carry ``n_sent`` already."""
    return tokens.groupBy(*key).agg((F.max("sent_id") + 1).alias("n_sent"))


def _term_stats(words: DataFrame, key: list[str]) -> DataFrame:
    sents = F.array_sort(F.collect_set("sent_id"))
    return words.groupBy(*key, "term").agg(
        F.count(F.lit(1)).alias("tf"),
        F.first("is_stop").alias("is_stop"),
        *([F.first("n_sent").alias("n_sent")] if "n_sent" in words.columns else []),
        F.sum(F.col("is_acronym").cast("long")).alias("tf_acronym"),
        F.sum(F.col("is_capitalised").cast("long")).alias("tf_capitalised"),
        F.count("prev_term").alias("left_all"),
        F.size(F.collect_set("prev_term")).alias("left_distinct"),
        F.count("next_term").alias("right_all"),
        F.size(F.collect_set("next_term")).alias("right_distinct"),
        sents.alias("sents"),
    )


def yake_term_scores(tokens: DataFrame, key: list[str], stop: list[str]) -> DataFrame:
    """Per (document, term): tf, is_stop, the five features and the word score ``score``."""
    words = annotate_words(tokens, key, stop).where(F.col("term").isNotNull())
    return _term_scores(words, tokens, key)


def _term_scores(words: DataFrame, tokens: DataFrame, key: list[str]) -> DataFrame:
    stats = _term_stats(words, key)
    non_stop_tf = F.when(~F.col("is_stop"), F.col("tf"))
    doc = Window.partitionBy(*key)
    n = F.size("sents")
    median = (F.get("sents", F.floor((n - 1) / 2).cast("int")) + F.get("sents", F.floor(n / 2).cast("int"))) / 2.0
    tf = F.col("tf")
    dl = F.when(F.col("left_all") > 0, F.col("left_distinct") / F.col("left_all")).otherwise(F.lit(0.0))
    dr = F.when(F.col("right_all") > 0, F.col("right_distinct") / F.col("right_all")).otherwise(F.lit(0.0))
    if "n_sent" not in stats.columns:
        stats = stats.join(_sentence_counts(tokens, key), key)
    scored = (
        stats.withColumns({
            "max_tf": F.max("tf").over(doc),
            "mean_tf": F.avg(non_stop_tf).over(doc),
            "sd_tf": F.stddev_pop(non_stop_tf).over(doc),
        })
        .withColumn("case", F.greatest("tf_acronym", "tf_capitalised") / (1 + F.log(tf)))
        .withColumn("position", F.log(F.log(3 + median)))
        .withColumn("freq", tf / (F.col("mean_tf") + F.col("sd_tf")))
        .withColumn("rel", 1 + (dl + dr) * tf / F.col("max_tf"))
        .withColumn("spread", n / F.col("n_sent"))
    )
    rel = F.col("rel")
    score = rel * F.col("position") / (F.col("case") + F.col("freq") / rel + F.col("spread") / rel)
    return scored.select(
        *key, "term", "tf", "is_stop", "case", "position", "freq", "rel", "spread",
        score.alias("score"),
    )


def _candidate_rows(tokens: DataFrame, key: list[str], stop: list[str],
                    min_n: int, max_n: int) -> DataFrame:
    """One row per candidate occurrence: key, keyword, n_words, prod, sum."""
    if not 1 <= min_n <= max_n:
        raise ValueError("need 1 <= min_n <= max_n")
    words = annotate_words(tokens, key, stop).where(F.col("term").isNotNull())
    pair = Window.partitionBy(*key, "term", "next_term")
    words = words.withColumn(
        "pair_count", F.when(F.col("next_term").isNotNull(), F.count(F.lit(1)).over(pair))
    )
    scores = _term_scores(words, tokens, key).select(*key, "term", "tf", F.col("score").alias("s"))
    enriched = words.join(scores, [*key, "term"])
    in_sentence = Window.partitionBy(*key, "sent_id").orderBy("pos")

    def ahead(name: str, j: int) -> Column:
        return F.col(name) if j == 0 else F.lead(name, j).over(in_sentence)

    for j in range(1, max_n):
        enriched = (
            enriched.withColumn(f"pos_{j}", ahead("pos", j))
            .withColumn(f"term_{j}", ahead("term", j))
            .withColumn(f"stop_{j}", ahead("is_stop", j))
            .withColumn(f"s_{j}", ahead("s", j))
            .withColumn(f"tf_{j}", ahead("tf", j))
            .withColumn(f"pc_{j}", ahead("pair_count", j))
        )

    def at(name: str, j: int) -> Column:
        if j == 0:
            return F.col({"term": "term", "stop": "is_stop", "s": "s", "tf": "tf", "pc": "pair_count"}[name])
        return F.col(f"{name}_{j}")

    cands = []
    for n in range(min_n, max_n + 1):
        ok = ~at("stop", 0) & ~at("stop", n - 1)
        for j in range(1, n):
            ok = ok & (F.col(f"pos_{j}") == F.col("pos") + j)
        prod, total = F.lit(1.0), F.lit(0.0)
        for j in range(n):
            if j in (0, n - 1):
                prod, total = prod * at("s", j), total + at("s", j)
            else:
                p = (at("pc", j - 1) / at("tf", j - 1)) * (at("pc", j) / at("tf", j + 1))
                prod = F.when(at("stop", j), prod * (2 - p)).otherwise(prod * at("s", j))
                total = F.when(at("stop", j), total - (1 - p)).otherwise(total + at("s", j))
        keyword = F.concat_ws(" ", *[at("term", j) for j in range(n)])
        cands.append(F.when(ok, F.struct(keyword.alias("keyword"), F.lit(n).alias("n_words"),
                                          prod.alias("prod"), total.alias("sum"))))
    exploded = enriched.select(*key, F.explode(F.filter(F.array(*cands), lambda c: c.isNotNull())).alias("c"))
    return exploded.select(*key, "c.keyword", "c.n_words", "c.prod", "c.sum")


def yake_candidate_scores(tokens: DataFrame, key: list[str], stop: list[str],
                          min_n: int = 1, max_n: int = 3) -> DataFrame:
    """One row per distinct candidate per document: key, keyword, n_words, kf and score."""
    rows = _candidate_rows(tokens, key, stop, min_n, max_n)
    grouped = rows.groupBy(*key, "keyword").agg(
        F.count(F.lit(1)).alias("kf"),
        F.max("n_words").alias("n_words"),
        F.max("prod").alias("prod"),
        F.max("sum").alias("sum"),
    )
    score = F.col("prod") / (F.col("kf") * (1 + F.col("sum")))
    return grouped.select(*key, "keyword", "n_words", "kf", score.alias("score"))


def yake_candidates(tokens: DataFrame, key: list[str], stop: list[str],
                    min_n: int = 1, max_n: int = 3) -> DataFrame:
    """One row per distinct candidate per document: key, keyword, n_words and kf."""
    rows = _candidate_rows(tokens, key, stop, min_n, max_n)
    return rows.groupBy(*key, "keyword").agg(
        F.max("n_words").alias("n_words"), F.count(F.lit(1)).alias("kf")
    )


def rank_keywords(candidate_scores: DataFrame, key: list[str], k: int = 7) -> DataFrame:
    """Keep each document's ``k`` best candidates: order by score rounded to 9 places, then
    keyword; ``rank`` is 1-based. Planned as a per-group limit, so no group is sorted whole."""
    order = Window.partitionBy(*key).orderBy(F.round("score", 9), "keyword")
    return (
        candidate_scores.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(*key, "rank", "keyword", "score")
    )


def yake_keywords(tokens: DataFrame, key: list[str], stop: list[str], k: int = 7,
                  min_n: int = 1, max_n: int = 3) -> DataFrame:
    """Each document's ``k`` best keywords: key, rank, keyword, score."""
    return rank_keywords(yake_candidate_scores(tokens, key, stop, min_n, max_n), key, k)


def keyword_lists(ranked: DataFrame, key: list[str]) -> DataFrame:
    """One row per document holding its keywords in rank order."""
    return ranked.groupBy(*key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "keyword"))), lambda x: x["keyword"])
        .alias("keywords")
    )
