"""Shards of nearly equal bytes that keep equal texts together.

Groups of equal texts are ordered by a hash and lie in ``RUNS`` runs of neighbouring hashes. Large
runs are placed first, each in the shard that holds least. The smallest shard capacity that
suffices for the other runs is then found by binary search over their sizes: a capacity is tried
by filling shards run after run. The shards are then cut at that capacity.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.expressions import bound, running_start
from threadlens.session import written

RUNS = 1 << 16  # a shard is off the best size by a run at most: 1/4096 of it with 16 shards
LARGE = 256  # runs over 1/256 of a shard are placed one by one; there are at most 256 for each shard


def _filled(runs: Column, capacity: Column, held: Column) -> Column:
    """Fill shards run after run: the runs that begin a new one."""
    def put(state: Column, run: Column) -> Column:
        fits = state["fill"] + run["bytes"] <= capacity
        return F.when(fits, F.struct((state["fill"] + run["bytes"]).alias("fill"), state["cuts"].alias("cuts"))).otherwise(
            F.struct((F.get(held, F.size(state["cuts"]) + 1) + run["bytes"]).alias("fill"), F.array_append(state["cuts"], run["run"]).alias("cuts")))

    empty = F.struct(F.get(held, F.lit(0)).alias("fill"), F.array().cast("array<int>").alias("cuts"))
    return F.aggregate(runs, empty, put)["cuts"]


def _enough(runs: Column, capacity: Column, held: Column) -> Column:
    """Whether the shards take all runs; ``fill`` is NULL once a run has found no room."""
    def put(state: Column, run: Column) -> Column:
        fits = state["fill"] + run["bytes"] <= capacity
        fresh = F.get(held, state["at"] + 1) + run["bytes"]
        return F.struct((state["at"] + F.when(fits, 0).otherwise(1)).alias("at"),
                        F.when(fits, state["fill"] + run["bytes"]).when(state["fill"].isNotNull() & (fresh <= capacity), fresh).alias("fill"))

    return F.aggregate(runs, F.struct(F.lit(0).alias("at"), F.get(held, F.lit(0)).alias("fill")), put)["fill"].isNotNull()


def place_large_runs(sizes: DataFrame, shards: int) -> tuple[list[int], list[list[int]]]:
    """Put each large run, the largest first, into the shard that holds least.

    Returns the bytes and the runs of each shard, in ascending order of bytes.
    """
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    filled = [(0, i, []) for i in range(shards)]
    for run, size in sizes.where(F.col("bytes") > total / shards / LARGE).orderBy(F.desc("bytes"), "run").select("run", "bytes").collect():
        held, i, runs = filled[0]
        heapq.heapreplace(filled, (held + size, i, [*runs, run]))
    filled.sort()
    return [held for held, _, _ in filled], [runs for _, _, runs in filled]


def cut_runs(sizes: DataFrame, shards: int, held: list[int] | None = None) -> list[int]:
    """The runs that begin shards 1, 2, ...; ``sizes`` holds (run, bytes), at most ``RUNS`` rows.

    ``held`` are the bytes already in each shard, in ascending order.
    """
    held = held or [0] * shards
    before = F.array(*(F.lit(x).cast("long") for x in held))
    one = sizes.groupBy().agg(F.sort_array(F.collect_list(F.struct("run", "bytes"))).alias("runs"), F.sum("bytes").alias("total"))

    def capacity(runs: Column) -> Column:
        def halve(ends: Column, _: Column) -> Column:
            def narrow(middle: Column) -> Column:
                enough = _enough(runs, middle, before)
                return F.struct(F.when(enough, ends["low"]).otherwise(middle + 1).alias("low"),
                                F.when(enough, middle).otherwise(ends["high"]).alias("high"))

            middle = F.floor((ends["low"] + ends["high"]) / 2).cast("long")
            return F.when(ends["low"] < ends["high"], bound(middle, narrow)).otherwise(ends)

        least = F.greatest(F.array_max(F.transform(runs, lambda r: r["bytes"])), F.ceil(F.col("total") / shards))
        span = F.struct(least.cast("long").alias("low"), (F.col("total") + held[0]).cast("long").alias("high"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(63)), span, halve)["low"]

    cuts = bound(F.col("runs"), lambda runs: bound(capacity(runs), lambda most: _filled(runs, most, before)))
    found = one.where("total IS NOT NULL").select(cuts).first()
    return found[0] if found else []


def sharded(rows: DataFrame, shards: int, key: str = "_key", size: str = "size") -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each shard) to ``rows``.

    ``key`` is a 64-bit hash that equal texts share, ``size`` the bytes of a row, and ``doc_id`` orders
    the slots. Columns named ``shard`` or ``slot`` are replaced. No group is split, so one of over
    1/``shards`` of all bytes makes its shard larger; the other shards share the rest equally.
    """
    run = F.shiftrightunsigned(key, 48).cast("int")
    sizes = written(rows.groupBy(run.alias("run")).agg(F.sum(size).alias("bytes")), "run_sizes")
    held, large = place_large_runs(sizes, shards)
    placed = [x for runs in large for x in runs]
    shard = F.lit(0)
    for cut in cut_runs(sizes.where(~F.col("run").isin(placed)), shards, held):
        shard = shard + (run >= cut).cast("int")
    for i, runs in enumerate(large):
        shard = F.when(run.isin(runs), i).otherwise(shard)
    return running_start(rows.withColumn("shard", shard), ["shard"], ["doc_id", key], F.lit(1), "slot").withColumn(
        "slot", F.col("slot").cast("long"))


def byte_size(text: Column) -> Column:
    """UTF-8 bytes of a text plus 1 for its end; 1 for NULL."""
    return F.octet_length(F.coalesce(text, F.lit(""))).cast("long") + 1


def text_key(text: Column) -> Column:
    """A hash that equal texts share; NULL counts as the empty text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def shard_texts(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``; see ``sharded``. An empty table stays empty."""
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    rows = docs.select(F.struct(*kept).alias("_doc"), "doc_id", text_key(F.col("text")).alias("_key"), byte_size(F.col("text")).alias("size"))
    return sharded(rows, shards).select("_doc.*", "shard", "slot")
