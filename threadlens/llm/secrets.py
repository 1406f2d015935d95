"""Secrets in texts: assignments, access keys and hex keys by pattern, others by how they read.

Random strings and ordinary identifiers differ in which characters follow each other. A Markov
model of each is counted from labelled samples; a string whose log-likelihood ratio per step is
high enough reads as random and is reported too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.expressions import bound, sampled_texts
from threadlens.llm.words import WORD

ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
LEAST_RATIO = 0.35  # nats per step by which a string must read as random
CODES = 128  # the strings are ASCII
SPAN = "array<struct<start:int,kind_order:int,kind:string,end:int>>"


def found_spans(text: Column, pattern: str, order: int, kind: str, keep=None) -> Column:
    """Spans of a pattern's matches, leftmost first, in code points with exclusive ends.

    Splitting at the matches gives the lengths between them, and so every position.
    """
    def add(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]
        end = start + F.length(m["text"])
        span = F.struct(start.alias("start"), F.lit(order).alias("kind_order"), F.lit(kind).alias("kind"), end.alias("end"))
        kept = F.array_append(state["spans"], span)
        return F.struct(end.alias("at"), (F.when(keep(m["text"]), kept).otherwise(state["spans"]) if keep else kept).alias("spans"))

    def spans(between: Column) -> Column:
        matches = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                              lambda m, k: F.struct(F.length(F.get(between, k)).alias("gap"), m.alias("text")))
        return F.aggregate(matches, F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans")), add)["spans"]

    return F.when(text.rlike(pattern), bound(F.split(text, pattern, -1), spans)).otherwise(F.array().cast(SPAN))


def _steps(token: Column) -> Column:
    """Each pair of neighbouring characters as one number."""
    code = lambda i: F.ascii(F.substring(token, i, F.lit(1)))
    return F.transform(F.sequence(F.lit(1), F.length(token) - 1), lambda i: code(i) * CODES + code(i + 1))


def step_ratios(samples: DataFrame) -> Column:
    """The log-likelihood ratio of every character pair, random over ordinary, as a constant array.

    ``samples`` holds (token, random). Tokens under two characters, or not in ASCII, are left out.
    """
    steps = samples.where(r"token RLIKE '^[\\x21-\\x7E]{2,}$'").select("random", F.explode(_steps(F.col("token"))).alias("step"))
    counts = steps.groupBy("step").agg(F.count_if("random").alias("r"), F.count_if(~F.col("random")).alias("o"))
    every = samples.sparkSession.range(CODES * CODES).select(F.col("id").cast("int").alias("step")).join(counts, "step", "left").select(
        "step", F.floor(F.col("step") / CODES).alias("before"), F.coalesce("r", F.lit(0)).alias("r"), F.coalesce("o", F.lit(0)).alias("o"))
    # Pairs never seen count as a few sightings spread over the 64 usual characters.
    totals = every.groupBy("before").agg((F.sum("r") + 16).alias("_r"), (F.sum("o") + 16).alias("_o"))
    ratio = F.log((F.col("r") + 0.25) / F.col("_r")) - F.log((F.col("o") + 0.25) / F.col("_o"))
    found = every.join(totals, "before").select("step", F.round(ratio, 3).alias("ratio")).collect()  # CODES * CODES rows
    return F.split(F.lit(",".join(str(r.ratio) for r in sorted(found))), ",").cast("array<double>")


def labelled_samples(spark: SparkSession, docs: DataFrame, texts: int = 1000) -> DataFrame:
    """(token, random): made-up keys in common alphabets, and identifiers made of real words.

    Words come from at most ``texts`` documents, chosen by a hash of doc_id.
    """
    digest = F.sha2(F.col("id").cast("string"), 256)
    keys = spark.range(20_000).select(F.explode(F.array(
        F.substring(digest, 1, 32), F.regexp_replace(F.base64(F.unhex(digest)), "=", ""),
        F.substring(F.upper(F.regexp_replace(F.base64(F.unhex(digest)), "[^A-Za-z0-9]", "")), 1, 24))).alias("token"), F.lit(True).alias("random"))
    words = sampled_texts(docs.select("doc_id", "text"), docs.select("doc_id"), texts).select(
        F.filter(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD), F.lit(0)), lambda w: w.rlike("^[A-Za-z]{3,}$")).alias("w"))
    joined = F.transform("w", lambda w, i: F.concat(
        F.when(i % 4 == 3, F.upper(w)).otherwise(w), F.element_at(F.array(F.lit("_"), F.lit("-"), F.lit(""), F.lit("/")), (i % 4 + 1).cast("int")),
        F.when(i % 3 == 0, F.initcap(F.coalesce(F.get("w", i + 1), w))).otherwise(F.coalesce(F.get("w", i + 1), w)),
        F.when(i % 5 == 0, F.concat(F.lit("_"), (i % 100).cast("string"))).otherwise("")))
    return keys.unionByName(words.select(F.explode(joined).alias("token"), F.lit(False).alias("random")))


def reads_as_random(token: Column, ratios: Column) -> Column:
    """Whether a string's mean ratio per step reaches ``LEAST_RATIO``; it must hold a digit and a letter."""
    total = F.aggregate(_steps(token), F.lit(0.0), lambda sum_, step: sum_ + F.get(ratios, step))
    return token.rlike("[0-9]") & token.rlike("[A-Za-z]") & (total >= (F.length(token) - 1) * LEAST_RATIO)


def secret_spans(docs: DataFrame, ratios: Column) -> DataFrame:
    """Secrets in every text: (doc, base, spans), one row for each row of ``docs``.

    ``doc`` is the row as it came. ``base`` holds the spans found by pattern, in order of start and then
    of kind: assign, access, hex. ``spans`` also holds those that read as random and touch none of the
    others. ``ratios`` comes from ``step_ratios``. NULL and empty texts have no spans.
    """
    text = F.col("_text")
    base = F.sort_array(F.concat(
        found_spans(text, ASSIGN, 0, "assign", lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 8),
        found_spans(text, ACCESS, 1, "access"), found_spans(text, HEX, 2, "hex")))
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce("text", F.lit("")).alias("_text")).withColumn("base", base)
    rows = rows.withColumn("_more", found_spans(text, CANDIDATE, 3, "random", lambda m: m.rlike("[0-9]") & m.rlike("[A-Za-z]")))
    apart = F.filter("_more", lambda x: ~F.exists("base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"])))
    random = bound(ratios, lambda table: F.filter(apart, lambda x: reads_as_random(
        F.substring(text, x["start"] + 1, x["end"] - x["start"]), table)))
    more = F.when(F.size("_more") > 0, random).otherwise(F.col("_more"))
    return rows.select("doc", "base", F.sort_array(F.concat("base", more)).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
