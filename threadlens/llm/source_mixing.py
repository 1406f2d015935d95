"""Mix sources to target weights from fixed-length blocks of words.

The words of a source, text after text, are cut into blocks. Each source gets as many draws
as its target needs. All draws are dealt to the places of the output in a pseudorandom order,
so a shard's source counts are a multinomial draw given the totals of the mix. The n-th draw of
a source takes the block that a pseudorandom permutation of its block numbers has at n: no block
comes again before all have come once. The mix is read in order of shard, slot and place in the block.
Reruns give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.llm.expressions import bound, running_start, without_repeats
from threadlens.llm.words import word_count
from threadlens.session import written

BLOCK_WORDS = 256
SHARD_BLOCKS = 4096
ROUNDS = 24  # of the permutation
_STRIDE = 1 << 16


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """Where a pseudorandom permutation of 0 to ``size - 1``, chosen by ``key``, takes ``index``.

    Each round pairs every number with another one and swaps the pair or leaves it, as a hash says.
    """
    def swap(x: Column, r: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(*key, r), size) - x, size)
        return bound(other, lambda y: F.when(F.pmod(F.xxhash64(*key, r, F.greatest(x, y)), F.lit(2)) == 0, x).otherwise(y))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("long"), swap)


def source_targets(sized: DataFrame, weights: tuple[int, ...], percent: int, most: int) -> DataFrame:
    """(place, source, source_size, target) of each source, in code-point order, NULL last.

    Sources share ``percent`` of all words by weight. None gets over ``most`` times its size; what it
    leaves is shared among the others. The window holds one row per source.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("place"), F.lit(len(weights))) + 1).cast("int"))
    placed = totals.withColumn(
        "place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1).withColumn("_w", weight)
    # Sources reach their limit in order of limit per weight; the rest share what is left.
    full = F.col("source_size") * most
    order = Window.orderBy(full / F.col("_w"), "place")
    left = F.sum("source_size").over(Window.partitionBy()) * percent / 100 - F.coalesce(
        F.sum(full).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = left / F.sum("_w").over(order.rowsBetween(0, Window.unboundedFollowing))
    # The first source below its limit sets the level; those after it would come out lower.
    shared = F.max(F.when(F.col("_full") > F.col("_w") * F.col("_level"), F.col("_level"))).over(Window.partitionBy())
    return placed.withColumn("_full", full).withColumn("_level", level).withColumn("_shared", shared).select(
        "place", "source", "source_size",
        F.least("_full", F.coalesce(F.col("_w") * F.col("_shared"), "_full")).cast("double").alias("target"))


def draws(targets: DataFrame, block: int, most: int) -> DataFrame:
    """(place, block, shard, slot): which block each place of the output takes."""
    blocks = F.ceil(F.col("source_size") / block)
    quota = F.least(blocks * most, F.round(F.col("target") * blocks / F.col("source_size")).cast("long"))
    quotas = written(targets.where("source_size > 0").withColumn("_blocks", blocks).withColumn("_quota", quota).withColumn(
        "_from", F.coalesce(F.sum("_quota").over(Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("place", "_blocks", "_quota", "_from"), "quotas")
    total = F.lit(quotas.agg(F.coalesce(F.sum("_quota"), F.lit(0))).first()[0])
    spans = quotas.where("_quota > 0").select("*", F.explode(F.sequence(F.lit(0), F.col("_quota") - 1, F.lit(_STRIDE))).alias("_span"))
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    each = spans.repartition(tasks, "place", "_span").select("*", F.explode(
        F.sequence(F.col("_span"), F.least("_quota", F.col("_span") + _STRIDE) - 1)).alias("_n"))
    place = permuted(F.col("_from") + F.col("_n"), total, F.lit("output"))
    index = permuted(F.pmod("_n", "_blocks"), F.col("_blocks"), F.col("place"), F.floor(F.col("_n") / F.col("_blocks")))
    return each.select("place", index.alias("block"), place.alias("_at")).select(
        "place", "block", F.floor(F.col("_at") / SHARD_BLOCKS).alias("shard"), F.pmod("_at", F.lit(SHARD_BLOCKS)).alias("slot"))


def text_key() -> Column:
    """What tells the texts of a mix apart. Rows that share it are copies."""
    return F.xxhash64("doc_id", "text", "source")


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), percent: int = 150, most: int = 2,
             block: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """What the mix takes of each text.

    Returns two tables. The first has (doc_id, source, size, source_size, target, place, start) for each
    row of ``docs``. The second has (place, start, doc_id, key, skip, words, shard, slot, offset) for each
    piece of a text in each place of the output: ``words`` words after the first ``skip``, which stand
    ``offset`` words into the block. ``key`` is the text's ``text_key``.
    A text without words, or NULL, has size 0 and no pieces. Equal rows are separate texts.
    """
    sized = written(docs.select("doc_id", "source", text_key().alias("key"), word_count(F.col("text")).alias("size")), "sizes")
    targets = written(source_targets(sized, weights, percent, most), "targets")
    known = sized.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    placed = written(running_start(known, ["place"], ["doc_id", "key"], F.col("size"), "start"), "placed")
    first, last = F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block)
    cut = placed.where("size > 0").select("place", "start", "doc_id", "key", "size", F.explode(F.sequence(first, last)).alias("block"))
    skip = F.greatest(F.col("block") * block - F.col("start"), F.lit(0))
    upto = F.least((F.col("block") + 1) * block - F.col("start"), F.col("size"))
    pieces = cut.withColumn("skip", skip).withColumn("words", upto - skip).drop("size")
    pieces = pieces.withColumn("offset", F.greatest(F.col("start") - F.col("block") * block, F.lit(0)))
    drawn = written(draws(targets, block, most), "draws")  # its size then decides how it is joined
    return placed.drop("key"), pieces.join(drawn, ["place", "block"]).drop("block")


def taken_words(placed: DataFrame, pieces: DataFrame) -> DataFrame:
    """``placed`` with ``taken``: the words that the mix takes of each text, repeats counted."""
    taken = pieces.groupBy("place", "start").agg(F.sum("words").alias("_taken"))
    return placed.join(taken, ["place", "start"], "left").withColumn(
        "taken", F.when(F.col("size") > 0, F.coalesce("_taken", F.lit(0))).otherwise(0).cast("long")).drop("_taken")


def mixed_texts(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: one row for each piece, with the columns of ``docs`` and its own ``text``.

    ``mix_shard``, ``mix_slot`` and ``mix_offset`` give its place; columns of ``docs`` with these names are
    replaced. In this order the pieces of each slot make up one block. A piece keeps the white space
    between its words. Repeated rows and rows with a NULL doc_id take part like all others.
    """
    _, pieces = mix_plan(docs, **options)
    takes = pieces.groupBy("key", F.col("doc_id").alias("_id")).agg(
        F.collect_list(F.struct("skip", "words", "shard", "slot", "offset")).alias("_takes"))
    spaced = F.regexp_extract_all(F.col("_doc.text"), F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    # The pieces of all copies of a text are cut from one of them.
    one = without_repeats(docs, ["doc_id", "text", "source"]).select(text_key().alias("_key"), F.struct("*").alias("_doc"))
    cut = one.join(takes, (F.col("_key") == F.col("key")) & F.col("_doc.doc_id").eqNullSafe(F.col("_id")))
    texts = bound(spaced, lambda words: F.transform("_takes", lambda t: F.struct(
        F.ltrim(F.array_join(F.slice(words, t["skip"].cast("int") + 1, t["words"].cast("int")), "")).alias("text"),
        t["shard"].alias("mix_shard"), t["slot"].alias("mix_slot"), t["offset"].alias("mix_offset"))))
    places = ["mix_shard", "mix_slot", "mix_offset"]
    return cut.select("_doc", F.explode(texts).alias("_piece")).select(
        *(F.col("_piece.text") if c == "text" else F.length("_piece.text").cast(t).alias(c) if c == "n_chars"
          else F.col("_doc")[c].alias(c) for c, t in docs.dtypes if c not in places), *(F.col("_piece")[c].alias(c) for c in places))
