"""The lemma dictionary, the sentiment lexicon and the stop-word list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.html import trim_space

# Lexicon label weights; any other label weighs 0.
DEFAULT_WEIGHTS = {"positive": 1.0, "negative": -1.0}


def _strip(col):
    return F.regexp_replace(col, r"^[ \t\r]+|[ \t\r]+$", "")


def lemma_entries(lines: DataFrame, key_sep: str = "->", value_sep: str = "\t") -> DataFrame:
    """Every (form, lemma) pair of the dictionary text, before repeats are resolved.

    Lines empty after trimming or starting with '#' are skipped; a line splits at its first
    ``key_sep``; forms are split on ``value_sep``, trimmed, empty pieces dropped. Case is kept.
    """
    line = F.col("line")
    trimmed = _strip(line)
    pos = F.instr(line, key_sep)
    usable = lines.where(
        line.isNotNull() & (trimmed != "") & ~trimmed.startswith("#") & (pos > 0)
    )
    split = usable.select(
        _strip(F.substring(line, F.lit(1), pos - 1)).alias("lemma"),
        F.split(F.substring(line, pos + len(key_sep), F.lit(1 << 30)), value_sep).alias("forms"),
    ).where(F.col("lemma") != "")
    return (
        split.select("lemma", F.explode("forms").alias("form"))
        .select(_strip(F.col("form")).alias("form"), "lemma")
        .where(F.col("form") != "")
    )


def parse_lemma_dictionary(lines: DataFrame) -> DataFrame:
    """One row per distinct form; a form under several lemmas takes the smallest lemma."""
    return lemma_entries(lines).groupBy("form").agg(F.min("lemma").alias("lemma"))


def lemma_conflicts(lines: DataFrame) -> DataFrame:
    """Forms claimed by two or more distinct lemmas, with the sorted lemmas and the one kept."""
    return (
        lemma_entries(lines)
        .groupBy("form")
        .agg(F.array_sort(F.collect_set("lemma")).alias("lemmas"))
        .where(F.size("lemmas") >= 2)
        .select("form", "lemmas", F.get("lemmas", 0).alias("chosen"))
    )


def lexicon_entries(lines: DataFrame, sep: str = ",", weights: dict | None = None) -> DataFrame:
    """Every (term, label, weight) of the lexicon text, before repeats are resolved.

    A line must split into exactly two fields; term and label are trimmed and lower-cased.
    """
    weights = DEFAULT_WEIGHTS if weights is None else weights
    fields = F.split(F.col("line"), F.lit(sep), -1)
    parts = lines.where(F.col("line").isNotNull()).select(fields.alias("f")).where(F.size("f") == 2)
    entries = parts.select(
        F.lower(trim_space(F.get("f", 0))).alias("term"),
        F.lower(trim_space(F.get("f", 1))).alias("label"),
    ).where(F.col("term") != "")
    weight = F.lit(0.0)
    for label, value in sorted(weights.items()):
        weight = F.when(F.col("label") == label, F.lit(float(value))).otherwise(weight)
    return entries.withColumn("weight", weight)


def parse_lexicon(lines: DataFrame, sep: str = ",", weights: dict | None = None) -> DataFrame:
    """One row per term; repeated terms take the smallest label, with its weight."""
    return (
        lexicon_entries(lines, sep, weights)
        .groupBy("term")
        .agg(F.min_by(F.struct("label", "weight"), "label").alias("e"))
        .select("term", "e.label", "e.weight")
    )


def lexicon_conflicts(lines: DataFrame) -> DataFrame:
    """Terms given two or more distinct labels, with the sorted labels and the one kept."""
    return (
        lexicon_entries(lines)
        .groupBy("term")
        .agg(F.array_sort(F.collect_set("label")).alias("labels"))
        .where(F.size("labels") >= 2)
        .select("term", "labels", F.get("labels", 0).alias("chosen"))
    )


def stop_words(spark: SparkSession, language: str = "english") -> list[str]:
    """Spark ML's default stop-word list for ``language`` (181 English words)."""
    from pyspark.ml.feature import StopWordsRemover

    spark.sparkContext  # the list is loaded through the running JVM
    return list(StopWordsRemover.loadDefaultStopWords(language))


def stop_words_table(spark: SparkSession, language: str = "english") -> DataFrame:
    """The stop-word list as a one-column table ``term``."""
    return spark.createDataFrame([(w,) for w in stop_words(spark, language)], "term string")
