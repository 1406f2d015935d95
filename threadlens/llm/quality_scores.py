"""Quality scores from a regularised quadratic discriminant over the statistics of whole texts.

Each class of labelled texts is described by the mean and covariance of its statistics. A covariance is
shrunk towards that of both classes together, and then towards its own diagonal, so that few examples or
constant statistics do no harm. A text's score is the logistic of the difference between the two log
densities, computed from Cholesky factors that are prepared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.words import hashed_texts, shingles

STATISTICS = ["words", "distinct words", "letters a word", "repeated runs", "capitals", "digits", "usual marks", "other marks", "lines", "repeated lines"]
CAPITAL, DIGIT, USUAL, OTHER, SPACE, LETTER = range(6)
POOLED, DIAGONAL, FLOOR = 0.05, 0.05, 1e-3  # shares of shrinkage, and the least variance of a statistic


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, LETTER)  # bytes of characters beyond ASCII count as letters
    for byte in range(128):
        char = chr(byte)
        if char.isupper():
            kinds[byte] = CAPITAL
        elif char.isdigit():
            kinds[byte] = DIGIT
        elif char in ".,;:?'\"()-":
            kinds[byte] = USUAL
        elif not char.isalpha():
            kinds[byte] = SPACE if char.isspace() else OTHER
    return kinds


KINDS = _byte_kinds()


def _line_counts(text: str) -> tuple[int, int]:
    lines = [line for line in text.split("\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def text_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics) of each row: ``STATISTICS``, as logarithms of counts and square roots of shares.

    NULL and empty texts have zeros throughout.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            rows = np.zeros((len(texts), len(STATISTICS)))
            for group in hashed_texts(texts):
                for i in range(len(group.first) - 1):
                    row = group.row + i
                    text = texts[row].as_py()
                    words = group.words[group.first[i] : group.first[i + 1]]
                    if not len(words):
                        continue
                    n, runs = len(words), max(len(words) - 2, 1)
                    kinds = np.bincount(KINDS[np.frombuffer(text.encode(), np.uint8)], minlength=6)
                    size = kinds.sum() - kinds[SPACE]
                    lines, repeated = _line_counts(text)
                    rows[row] = [np.log1p(n), np.log1p(len(np.unique(words))), np.log1p(size / n),
                                 np.sqrt(1 - len(shingles(words, 3)) / runs), *np.sqrt(kinds[[CAPITAL, DIGIT, USUAL, OTHER]] / size),
                                 np.log1p(lines), np.sqrt(repeated / lines)]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "statistics": pa.ListArray.from_arrays(
                np.arange(len(rows) + 1, dtype=np.int32) * len(STATISTICS), pa.array(rows.ravel()))})

    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {dict(docs.dtypes)['doc_id']}, statistics array<double>")


class Discriminant(NamedTuple):
    """For each class: its mean, the inverse of its covariance's Cholesky factor, and its log density at the mean."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    heights: list[float]


def fitted_discriminant(labelled: DataFrame) -> Discriminant | float:
    """Fit on every row of ``labelled`` (statistics, label 0 or 1); rows with a NULL are left out.

    Only sums over each class reach the driver. Without examples of both classes the result is a constant
    score: the label found, or 0.5 if there is none.
    """
    size = len(STATISTICS)
    x = [F.get("statistics", i) for i in range(size)]
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    sums = labelled.where("label IN (0, 1) AND statistics IS NOT NULL").groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.round(F.avg(v), 9) for v in x]).alias("mean"),
        F.array(*[F.round(F.avg(x[i] * x[j]), 9) for i, j in pairs]).alias("products")).orderBy("label").collect()
    if len(sums) < 2:
        return float(sums[0].label) if sums else 0.5
    total = sum(row.n for row in sums)
    means, spreads = [np.array(row["mean"]) for row in sums], []
    for row, mean in zip(sums, means):
        products = np.zeros((size, size))
        for (i, j), value in zip(pairs, row.products):
            products[i, j] = products[j, i] = value
        spreads.append(products - np.outer(mean, mean))
    pooled = sum(row.n / total * spread for row, spread in zip(sums, spreads))
    factors, heights = [], []
    for row, spread in zip(sums, spreads):
        spread = (1 - POOLED) * spread + POOLED * pooled
        spread = (1 - DIAGONAL) * spread + np.diag(DIAGONAL * np.diag(spread) + FLOOR)
        factor = np.linalg.cholesky(spread)
        factors.append(np.linalg.inv(factor))
        heights.append(float(np.log(row.n / total) - np.log(np.diag(factor)).sum()))
    return Discriminant(means, factors, heights)


def quality_scores(statistics: DataFrame, model: Discriminant | float) -> DataFrame:
    """(doc_id, score) of each row of ``statistics``: from 0 to 1, higher where label 1 is likelier."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if isinstance(model, float):
                scores = np.full(batch.num_rows, model)
            else:
                x = batch.column("statistics").flatten().to_numpy().reshape(batch.num_rows, len(STATISTICS))
                logs = [height - (((x - mean) @ factor.T) ** 2).sum(axis=1) / 2
                        for mean, factor, height in zip(model.means, model.factors, model.heights)]
                scores = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -30, 30)))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": scores})

    return statistics.mapInArrow(score, f"doc_id {dict(statistics.dtypes)['doc_id']}, score double")
