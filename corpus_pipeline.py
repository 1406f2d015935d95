"""Prepare a document table for training: clean, deduplicate, decontaminate, mix and shard it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.decontamination import without_leaks
from threadlens.llm.expressions import without_repeats
from threadlens.llm.near_duplicates import near_duplicates
from threadlens.llm.quality_rules import clean_lines
from threadlens.llm.sharding import shard_texts
from threadlens.llm.source_mixing import mixed_texts
from threadlens.session import read_table, written


def keep_clean_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that fail them. NULL texts don't pass."""
    return clean_lines(docs).where("kept").select(*(
        F.col("text") if c == "text" else F.length("text").cast(t).alias(c) if c == "n_chars" else F.col("doc")[c].alias(c)
        for c, t in docs.dtypes))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: five-word runs that are 80% alike.

    Of rows with the same doc_id and text one stays. Documents without an id or words resemble no other.
    """
    others = near_duplicates(docs, length=5).where("NOT kept").select("doc_id")
    return without_repeats(docs, ["doc_id", "text"]).join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The weighted mix of all sources, as pieces of documents. Documents without words give none."""
    return mixed_texts(docs).select(*docs.columns)


def put_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix with each row's shard and its place there."""
    return shard_texts(docs, 16)


STAGES = [
    ("quality rules", keep_clean_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", put_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the documents of ``folder``, writing each result before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
