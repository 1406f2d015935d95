"""Spelling variants: rare words that are one letter away from a much more frequent one.

All words are kept in one tree of letters, stored as a table of edges (node, letter). A search state
is a word with its place in the tree and what is left of it. States move down level by level by joins
with the edge table; one letter may be replaced or left out on the way. A state that reaches the end of
another word has found a neighbour.

Each word is spelled forwards and backwards, and letters are changed in the second half of a spelling
only. Near the root, where the tree is dense, a spelling just follows its own path. Every pair is found
from one side: from the smaller letter, or from the longer word. An edge with one word below holds the
rest of that word, so the search ends there by comparing the rest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.session import written

RUN = r"[A-Za-zÀ-ÿ]"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LONG = 64  # words from this length on are followed only as deep as another word shares their start


def letter_runs(docs: DataFrame, shortest: int = 1) -> DataFrame:
    """Every run of Latin letters in every text, with A to Z in lower case: (doc_id, word).

    Runs under ``shortest`` letters are left out. A NULL text has none.
    """
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"{RUN}{{{shortest},}}"), F.lit(0))).alias("word"))
    accented = F.col("word").rlike(r"[À-Þ]")  # lower() would change these too
    return runs.select("doc_id", F.when(accented, F.translate("word", CAPITALS, CAPITALS.lower())).otherwise(F.lower("word")).alias("word"))


def _from(text: Column, place: Column | int) -> Column:
    """The text from a place, counted from 1, to its end."""
    return F.substring(text, F.lit(place) if isinstance(place, int) else place, F.length(text))


def _first(text: Column) -> Column:
    return F.substring(text, F.lit(1), F.lit(1))


def _spellings(words: DataFrame) -> DataFrame:
    """Each word forwards and backwards, marked by its first character, and how deep to follow it."""
    both = words.select(F.explode(F.array(F.concat(F.lit(">"), "word"), F.concat(F.lit("<"), F.reverse("word")))).alias("spelled"))
    size = F.length("spelled")
    # A long spelling is followed to the first power of two at which no other one starts like it.
    probes = both.where(size >= LONG).select("spelled", F.explode(F.expr(
        f"transform(sequence({LONG.bit_length() - 1}, cast(floor(log2(length(spelled))) as int)), k -> shiftleft(1, k))")).alias("depth"))
    probes = probes.withColumn("start", F.xxhash64(F.substring(F.col("spelled"), F.lit(1), F.col("depth"))))
    alone = probes.groupBy("depth", "start").agg(F.count(F.lit(1)).alias("n"), F.min("spelled").alias("spelled")).where("n = 1")
    depths = alone.groupBy("spelled").agg(F.min("depth").alias("depth"))
    return both.where(size < LONG).select("spelled", size.alias("depth")).unionByName(
        both.where(size >= LONG).join(depths, "spelled", "left").select("spelled", F.coalesce("depth", size).alias("depth")))


def one_letter_pairs(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (distinct, column ``word``) that one added, missing or other letter tells apart: (a, b), once each."""
    half = F.floor((F.length("spelled") - 1) / 2).cast("int") + 1
    places = _spellings(words).where(half <= F.col("depth")).select("spelled", F.explode(F.sequence(half, F.col("depth"))).alias("at"))
    spelled, at = F.col("spelled"), F.col("at")
    paths = places.select("spelled", F.substring(spelled, F.lit(1), at).alias("node"),
                          F.substring(spelled, at + 1, F.lit(1)).alias("letter"), _from(spelled, at + 2).alias("rest"))
    edges = written(paths.groupBy("node", F.col("letter").alias("edge")).agg(F.count(F.lit(1)).alias("n"), F.min("rest").alias("tail"))
                    .select("node", "edge", F.when(F.col("n") == 1, F.col("tail")).alias("tail")), "letter_edges")

    edge, letter, rest = F.col("edge"), F.col("letter"), F.col("rest")
    replaced = edge > letter
    left_out = (edge == _first(rest)) & (edge != letter)
    changed = (paths.where("letter <> ''").join(edges, "node").where(replaced | left_out)
               .select("spelled", "node", "edge", "tail", F.explode(F.array_compact(F.array(
                   F.when(replaced, rest), F.when(left_out, _from(rest, 2))))).alias("rest")))
    found = []
    while True:
        # The edge leads to other words still (no tail), or to one whose rest must be the same.
        level = written(changed.where("tail IS NULL OR tail = rest").select(
            "spelled", F.concat("node", "edge").alias("node"), "tail", "rest"), "letter_states")
        found.append(level.where("tail IS NOT NULL").select("spelled", F.concat("node", "tail").alias("near")))
        states = level.where("tail IS NULL").drop("tail")
        if states.isEmpty():
            break
        changed = states.withColumn("edge", _first(rest)).join(edges, ["node", "edge"]).withColumn("rest", _from(rest, 2))

    def word(spelling: str) -> Column:
        letters = _from(F.col(spelling), 2)
        return F.when(F.col(spelling).startswith(">"), letters).otherwise(F.reverse(letters))

    pairs = reduce(DataFrame.unionByName, found).select(word("spelled").alias("_a"), word("near").alias("_b"))
    return pairs.select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow (word, root) to the end of each chain, doubling the steps covered in each pass."""
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("_onward"))
        forms = written(forms.join(onward, "root", "left").select(
            "word", F.coalesce("_onward", "root").alias("root"), F.col("_onward").isNotNull().alias("_moved")), "word_roots")
        if forms.where("_moved").isEmpty():
            return forms.drop("_moved")
        forms = forms.drop("_moved")


def spelling_variants(words: DataFrame, shortest: int = 7, least: int = 2, times: int = 10) -> DataFrame:
    """Group the words of ``words`` (column ``word``, one row for each occurrence) by their usual form.

    Words have ``shortest`` letters and ``least`` occurrences or more. Returns one row per word: ``word``, ``form``,
    ``root``, ``n``, ``n_near`` and ``form_n``. ``n_near`` counts the words one letter away. ``form`` is the most
    frequent of them, the smallest of equals, if it is at least ``times`` as frequent as the word; else it
    and ``form_n`` are NULL. ``root`` follows the forms to the last. NULL words count for nothing.
    """
    counted = written(words.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= least), "counted_words")
    pairs = written(one_letter_pairs(counted.select("word")), "word_pairs")
    both = pairs.toDF("word", "near").unionByName(pairs.toDF("near", "word"))
    near = both.join(counted.toDF("near", "near_n"), "near").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    frequent = -F.col("best.less") >= F.col("n") * times
    rows = written(counted.join(near, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, -F.col("best.less")).alias("form_n")), "word_forms")
    roots = _last_forms(rows.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
