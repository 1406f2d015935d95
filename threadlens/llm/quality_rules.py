"""Line-first cleaning: judge each line, remove those that fail, then judge what is left.

A line fails when

- punctuation: marks other than letters, digits and spaces are over 15% of it, four at least;
- navigation: separators such as ``|`` part it into pieces under 30 characters on average, or
  it is part of a menu, three or more lines in a row of three words at most without an ending mark;
- boilerplate: a line under 200 characters with a licence, cookie, login or similar notice. A word
  such as "cookies" alone is none, as stories and manuals use it too.

A text that loses more than half of its characters is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.expressions import bound
from threadlens.llm.words import words_of

BOILERPLATE = (
    r"(?i)all rights reserved|(?:copyright|©|\(c\))\s*(?:©|\(c\)|[0-9]{4})|lorem ipsum|click here\b|read more\W*$"
    r"|(?:licensed|released) under (?:cc\b|.*\blicen[cs]e)|\b(?:our|this site's) (?:terms of (?:use|service)|privacy policy)"
    r"|\b(?:accept|allow|manage) (?:all )?cookies|\b(?:we|site|website|page) uses? cookies"
    r"|\b(?:enable|requires?|turn on) javascript|\bsubscribe (?:now|to our)\b"
    r"|\b(?:sign|log) ?in (?:or (?:sign up|register)|to (?:continue|comment|reply|view))\b"
)
SEPARATOR, NO_SEPARATOR = r"[|»›•·]", r"[^|»›•·]+"


def passing_lines(lines: Column) -> Column:
    """The lines that break no rule. Each of ``lines`` must hold a word."""
    def passing(entry: Column) -> Column:
        def in_menu(i: Column) -> Column:
            near = [F.coalesce(F.get(entry, i + k), F.lit(False)) for k in (-2, -1, 0, 1, 2)]
            return near[2] & ((near[0] & near[1]) | (near[1] & near[3]) | (near[3] & near[4]))

        return F.filter(lines, lambda line, i: ~(in_menu(i) | line_fails(line)))

    return bound(F.transform(lines, menu_entry), passing)


def menu_entry(line: Column) -> Column:
    """Whether a line could stand in a menu: three words at most, without an ending mark."""
    return (F.length(line) < 60) & line.rlike(r"^\s*(?:\S+\s+){0,2}\S*[\p{L}\p{N}]\s*$")


def line_fails(line: Column) -> Column:
    """Whether one line breaks a rule by itself."""
    def marks(n: Column) -> Column:
        return (n >= 4) & (n * 100 > F.length(line) * 15)

    def pieces(n: Column) -> Column:
        return (n >= 2) & (F.length(line) < n * 30)

    return (
        bound(F.length(F.regexp_replace(line, r"[\p{L}\p{N}\p{M}\s]+", "")), marks)
        | (line.rlike(SEPARATOR) & bound(F.length(F.regexp_replace(line, NO_SEPARATOR, "")), pieces))
        | ((F.length(line) < 200) & line.rlike(BOILERPLATE))
    )


def repeated_run_words(words: Column) -> Column:
    """How many words lie in a run of three words that occurs more than once."""
    def runs(every: Column) -> Column:
        hashed = F.transform(every, lambda w, i: F.xxhash64(w, F.get(every, i + 1), F.get(every, i + 2)))
        return F.slice(hashed, 1, F.greatest(F.size(every) - 2, F.lit(0)))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeats(ordered: Column) -> Column:
        again = F.filter(ordered, lambda x, k: (F.get(ordered, k - 1)["run"] == x["run"]) | (F.get(ordered, k + 1)["run"] == x["run"]))
        return bound(F.sort_array(F.transform(again, lambda x: x["at"])), covered)

    def count(r: Column) -> Column:
        placed = F.transform(r, lambda run, at: F.struct(run.alias("run"), at.alias("at")))
        return F.when(F.size(F.array_distinct(r)) < F.size(r), bound(F.sort_array(placed), repeats)).otherwise(0)

    return bound(bound(words, runs), count)


def clean_lines(docs: DataFrame, most_lost: int = 50) -> DataFrame:
    """Measure and clean every text of ``docs``, which needs a column ``text``.

    Returns one row per row of ``docs``: ``doc`` (the row as it came, whatever its columns are
    called), ``text`` (the lines that pass), and ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` and ``kept``. ``base_failed`` marks texts
    under 50 words and those of which repeated runs of three words cover over half. ``kept`` is
    false for them and for texts that lose over ``most_lost`` percent of their characters. A NULL text
    counts as empty and is not kept.
    """
    text, words = F.col("_text"), F.col("_words")
    worded = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce("text", F.lit("")).alias("_text"))
    rows = rows.withColumn("_words", words_of(text)).withColumn("_lines", worded)
    measures = F.struct(
        F.array_join(passing_lines(F.col("_lines")), "\n").alias("text"),
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_run_words(words).cast("long").alias("n_repeat_words"),
        F.length(text).alias("_length"),
    )
    # As a generated row, so that a filter on the verdict does not measure every text a second time.
    rows = rows.select("doc", F.inline(F.array(measures)))
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    lost = (F.col("_length") - F.length("text")) * 100 > F.col("_length") * most_lost
    return rows.withColumn("base_failed", failed).withColumn("kept", ~failed & ~lost).drop("_length")
