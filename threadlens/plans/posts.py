"""One text per post, from the older comment files and from harvested pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens import POST_KEY
from threadlens.sources.comment_trees import parse_comment_trees


def concat_comments(threads: DataFrame, sep: str = " ") -> DataFrame:
    """Add ``n_comments`` and ``text``: the comments joined in order with ``sep`` ('' for none)."""
    comments = F.coalesce(F.col("comments"), F.array().cast("array<string>"))
    return threads.withColumn("n_comments", F.size(comments)).withColumn(
        "text", F.array_join(comments, sep)
    )


def prepare_posts(comment_lines: DataFrame) -> DataFrame:
    """Posts of the comment files: run_date, community, link, n_comments, text."""
    return concat_comments(parse_comment_trees(comment_lines)).select(
        *POST_KEY, "n_comments", "text"
    )


def unified_posts(tree_posts: DataFrame, threads: DataFrame) -> DataFrame:
    """Posts of both eras: comment-file posts (source 'trees') and harvested threads ('pages')."""
    pages = concat_comments(threads).select(*POST_KEY, F.lit("pages").alias("source"), "n_comments", "text")
    trees = tree_posts.select(*POST_KEY, F.lit("trees").alias("source"), "n_comments", "text")
    return trees.unionByName(pages)
