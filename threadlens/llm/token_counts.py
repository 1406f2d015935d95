"""Token totals for every context limit from one exact histogram of encoded lengths."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE = 1 << 16  # characters that are encoded at once


def _pieces(text: str) -> Iterator[str]:
    """Parts of a long text, cut before a line break or space so that tokens stay the same."""
    start = 0
    while len(text) - start > PIECE:
        cut = start + PIECE
        while cut < len(text) and not (text[cut] == " " and text[cut - 1].isalnum() and text[cut + 1 : cut + 2].isalnum()):
            cut += 1
        yield text[start:cut]
        start = cut
    yield text[start:]


def encoded_lengths(docs: DataFrame, ranks_file: str) -> DataFrame:
    """(length): tokens in each text of ``docs`` under a byte-pair vocabulary; 0 for NULL.

    ``ranks_file`` holds a base64 token and its rank per line. It is read once and sent to the tasks.
    """
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    held = docs.sparkSession.sparkContext.broadcast(ranks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=held.value, special_tokens={})
        for batch in batches:
            lengths = [sum(len(encoding.encode_ordinary(p)) for p in _pieces(text or "")) for text in batch.column(0).to_pylist()]
            yield pa.record_batch({"length": pa.array(lengths, pa.int64())})

    return docs.select("text").mapInArrow(count, "length long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Answers for every context limit, from (length) of each document.

    One row per distinct length, in which the length is also the limit asked about:
    ``documents`` of that length, ``documents_over`` it, ``tokens_within`` documents that fit,
    ``truncated_tokens`` left when every document is cut at the limit, ``lost_tokens`` by that cut, and
    ``quantile``, the share of documents that fit. Limits between two lengths follow from the lower one:
    each document over it adds one token per step. NULL lengths are left out. The windows hold one row
    per distinct length, however many documents there are.
    """
    counts = lengths.where("length IS NOT NULL").groupBy("length").agg(F.count(F.lit(1)).alias("documents"))
    over = Window.orderBy(F.col("length").desc()).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    tokens = F.col("length") * F.col("documents")
    rows = counts.select(
        "length", "documents", F.coalesce(F.sum("documents").over(over), F.lit(0)).alias("documents_over"),
        F.coalesce(F.sum(tokens).over(over), F.lit(0)).alias("_tokens_over"),
        F.sum(tokens).over(every).alias("_tokens"), F.sum("documents").over(every).alias("_all"))
    cut = F.col("documents_over") * F.col("length")
    return rows.select(
        "length", "documents", "documents_over", (F.col("_tokens") - F.col("_tokens_over")).alias("tokens_within"),
        (F.col("_tokens") - F.col("_tokens_over") + cut).alias("truncated_tokens"), (F.col("_tokens_over") - cut).alias("lost_tokens"),
        (1 - F.col("documents_over") / F.col("_all")).alias("quantile"))
