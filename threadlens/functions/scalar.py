"""Small scalar helpers of the report route."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STAMP_FORMAT = "dd_MM_yy"
SORT_SUFFIX = "?sort=top"


def date_stamp(day: Column) -> Column:
    """Format a date as the ``dd_MM_yy`` stamp used in file and folder names."""
    return F.date_format(day, STAMP_FORMAT)


def stamp_to_date(text: Column) -> Column:
    """Parse the first ``dd_MM_yy`` stamp found in ``text`` (years 20yy); NULL when malformed."""
    stamp = F.regexp_extract(text, r"(?<![0-9])([0-9]{2}_[0-9]{2}_[0-9]{2})(?![0-9])", 1)
    return F.try_to_date(F.nullif(stamp, F.lit("")), STAMP_FORMAT)


def sorted_link(link: Column, suffix: str = SORT_SUFFIX) -> Column:
    """Append the listing sort suffix; it becomes part of the post key."""
    return F.concat(link, F.lit(suffix))


def keywords_string(keywords: Column, sep: str = ", ") -> Column:
    """Join keywords into one string; an empty array gives ''."""
    return F.concat_ws(sep, keywords)


def first_keyword(keywords: Column) -> Column:
    """Element 0 of the keyword array, NULL when it is empty."""
    return F.get(keywords, 0)


def score_to_double(scores: Column) -> Column:
    """Join score strings with ',' and read a number: exactly one element gives it, else NULL."""
    return F.concat_ws(",", scores).try_cast("double")


def sentiment_label(score: Column) -> Column:
    """'positive' for a score of zero or more, 'negative' below zero."""
    return F.when(score >= 0, F.lit("positive")).when(score < 0, F.lit("negative"))


def unique_keywords(keywords: Column) -> Column:
    """Keywords with repeats removed, first occurrences kept in order."""
    return F.array_distinct(keywords)
