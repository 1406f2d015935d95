"""Small building blocks for array expressions, for numbering rows without one large window, and for samples."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.session import written

CELLS = 1024  # pieces that each group is numbered in


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def running_start(rows: DataFrame, group: list[str], order: list[str], size: Column, out: str) -> DataFrame:
    """Add ``out``: the sum of ``size`` over the rows before this one in its group.

    The order within a group is by a hash of ``order`` and then ``order`` itself. A group is
    summed in ``CELLS`` pieces, so one that holds a third of all rows is spread over many tasks.
    """
    rows = rows.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(CELLS)).cast("int")).withColumn("_add", size)
    earlier = Window.partitionBy(*group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy(*group, "_cell").agg(F.sum("_add").alias("_sum")).select(
        *group, "_cell", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*group, "_cell").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_own", F.coalesce(F.sum("_add").over(within), F.lit(0)))
            .join(cells, [*group, "_cell"]).withColumn(out, F.col("_before") + F.col("_own"))
            .drop("_cell", "_add", "_before", "_own"))


def sampled_texts(docs: DataFrame, ids: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows of ``docs`` whose doc_id is in ``ids``, with the columns of both, in one fixed order.

    They are chosen by a hash of doc_id. The ids are chosen first, so only the chosen texts ever move.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = ids.orderBy(*order).limit(most).distinct()
    return docs.join(F.broadcast(chosen), "doc_id").orderBy(*order, F.xxhash64("text")).limit(most)


def without_repeats(rows: DataFrame, by: list[str]) -> DataFrame:
    """``rows`` with one row of those that are equal in the columns ``by``; NULLs count as equal.

    Repeats are found by a hash, so only rows that may have one ever move.
    """
    key = F.xxhash64(*by)
    again = written(rows.groupBy(key.alias("_key")).count().where("count > 1").select("_key"), "repeats")
    keyed = rows.withColumn("_key", key)
    one = keyed.join(again, "_key", "left_semi").dropDuplicates(by)
    return keyed.join(again, "_key", "left_anti").unionByName(one).select(*rows.columns)
