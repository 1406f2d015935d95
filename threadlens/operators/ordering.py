"""Positional operators: dense row ids, per-group positions, positional pairing, first-n.

Dense ids never come from one global window. Rows are range-partitioned on the order,
numbered inside each range, and shifted by the sizes of the earlier ranges; the size table
has one row per range, so it is always small enough to broadcast. The numbered ranges are
written to the checkpoint folder before their sizes are taken: range boundaries come from a
sample, and two uses of one plan may sample twice and disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.session import stable


def with_row_index(df: DataFrame, order: list[str], out: str = "row_id",
                   buckets: int | None = None) -> DataFrame:
    """Add ``out``: the dense 0-based rank of each row in ``order`` (which must be total).

    The result does not depend on how ``df`` is partitioned.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = stable(ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_in_part", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_offset")
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(out, (F.col("_offset") + F.col("_in_part")).cast("long"))
        .drop("_pid", "_in_part", "_offset")
    )


def index_within_groups(df: DataFrame, group: list[str], order: list[str], out: str = "pos",
                        buckets: int | None = None) -> DataFrame:
    """Add ``out``: the dense 0-based rank of each row within its group, in ``order``.

    Safe for a group holding a large share of all rows: rows are range-partitioned on
    (group, order), so a hot group spreads over several ranges. A small table with one row
    per (range, group) gives each piece its offset within the group, and is joined back on
    (range, group), which splits a hot group as evenly as the ranges do. Group columns must
    not be NULL.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [*group, *order]
    ranged = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    tagged = stable(ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_in_part", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    pieces = tagged.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_in_part").alias("_first"))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    # Hash the small side on every join key, so the join never falls back to the group alone.
    pieces = pieces.repartition(n, "_pid", *group)
    return (
        tagged.join(pieces, ["_pid", *group])
        .withColumn(out, (F.col("_before") + F.col("_in_part") - F.col("_first")).cast("int"))
        .drop("_pid", "_in_part", "_first", "_before")
    )


def zip_join(left: DataFrame, right: DataFrame, left_order: list[str], right_order: list[str],
             how: str = "inner") -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right``, each in its own order.

    Both sides get dense ids from ``with_row_index``, so the pairing holds however either
    side is partitioned.
    """
    return with_row_index(left, left_order).join(with_row_index(right, right_order), "row_id", how)


def first_n(rows: DataFrame, key: list[str], n: int, pos: str = "pos") -> DataFrame:
    """Keep rows pos = 0, 1, ... up to the first missing position, at most ``n`` per key.

    Rows with pos >= n can never be kept and are removed before the window, so each key's
    window holds at most ``n`` rows however long its thread is.
    """
    candidates = rows.where((F.col(pos) >= 0) & (F.col(pos) < n))
    rn = F.row_number().over(Window.partitionBy(*key).orderBy(pos))
    return candidates.withColumn("_rn", rn).where(F.col(pos) == F.col("_rn") - 1).drop("_rn")
