"""The older crawler's daily comment files: one JSON line per community and day.

A valid line is a JSON object community -> object link -> array of strings. The shape is
checked on a skeleton of the line (string literals replaced by ``S``, whitespace removed),
which is a regular language because the tree has a fixed depth of three; ``from_json``
then decodes the strings. Invalid lines are quarantined with a reason, never dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.scalar import stamp_to_date

TREE_SCHEMA = "map<string,map<string,array<string>>>"

# A JSON string literal, written with possessive loops so long strings never recurse. The shapes below loop
# the same way over arrays and objects of any length.
_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_ARRAY = r"\[(?:S(?:,S)*+)?\]"
_INNER = rf"\{{(?:S:{_ARRAY}(?:,S:{_ARRAY})*+)?\}}"
TREE_SKELETON = rf"^\{{(?:S:{_INNER}(?:,S:{_INNER})*+)?\}}$"


def tree_skeleton(body):
    """The body with every string literal replaced by S and JSON whitespace removed."""
    return F.regexp_replace(F.regexp_replace(body, _JSON_STRING, "S"), r"[ \t\n\r]+", "")


def validate_comment_lines(lines: DataFrame) -> DataFrame:
    """Add ``run_date``, the parsed ``tree`` and a ``reason`` (NULL for valid lines).

    Reasons: 'null' (NULL body), 'empty' ('' body), 'bad_stamp' (no dd_MM_yy stamp in the
    file name) and 'invalid' (not a community -> link -> array-of-strings object).
    """
    spark = lines.sparkSession
    # Python's json module keeps the last of repeated keys; parse the same way.
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    parsed = F.from_json("body", TREE_SCHEMA)
    shape_ok = tree_skeleton(F.col("body")).rlike(TREE_SKELETON)
    return (
        lines.withColumn("run_date", stamp_to_date(F.col("source_file")))
        .withColumn("tree", F.when(shape_ok, parsed))
        .withColumn(
            "reason",
            F.when(F.col("body").isNull(), F.lit("null"))
            .when(F.col("body") == "", F.lit("empty"))
            .when(F.col("tree").isNull(), F.lit("invalid"))
            .when(F.col("run_date").isNull(), F.lit("bad_stamp")),
        )
    )


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Rejected lines, one per distinct line_no: source_file, line_no, run_date, reason."""
    checked = validate_comment_lines(lines)
    return (
        checked.where(F.col("reason").isNotNull())
        .select("source_file", "line_no", "run_date", "reason")
        .dropDuplicates(["line_no"])
    )


def flatten_trees(valid: DataFrame) -> DataFrame:
    """One row per (line, community, link) of valid parsed lines, comments in file order."""
    communities = valid.select(
        "run_date", "line_no", F.explode("tree").alias("community", "posts")
    )
    return communities.select(
        "run_date", "line_no", "community", F.explode("posts").alias("link", "comments")
    )


def latest_posts(posts: DataFrame) -> DataFrame:
    """One row per post (run_date, community, link); the comments with the largest line_no win.

    The aggregation is keyed by the post, so a busy community spreads over many tasks.
    """
    return posts.groupBy("run_date", "community", "link").agg(
        F.max_by("comments", "line_no").alias("comments"),
        F.max("line_no").alias("line_no"),
    )


def parse_comment_trees(lines: DataFrame) -> DataFrame:
    """The latest version of every post in valid lines (see ``latest_posts``).

    Replayed lines (same line_no) are identical, so they collapse in the same aggregation.
    Lines of one day for the same community with different links add up.
    """
    return latest_posts(flatten_trees(validate_comment_lines(lines).where(F.col("reason").isNull())))
