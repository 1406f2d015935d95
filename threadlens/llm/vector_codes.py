"""Short codes for vectors: each part of a vector is replaced by the index of its nearest codebook entry.

The nearest entry is found by equal-average search. The squared distance of two parts is at least the
squared gap between their component sums over the number of components. Entries are sorted by sum and
tried outward from the part's own sum, until that bound exceeds the best distance found.

All arithmetic is on integers, so results do not depend on how the rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.session import checked_broadcast, written

SCALE = 256  # steps per unit that components are rounded down to


def usable_vectors(vectors: DataFrame, parts: int) -> DataFrame:
    """Rows whose ``embedding`` can be coded: no NULL, NaN or infinite component, and ``parts`` equal parts.

    All vectors must be as long as that of the smallest vec_id; others are dropped too.
    """
    def finite(x: Column) -> Column:
        x = x.cast("double")
        return x.isNotNull() & (F.abs(x) < float("inf"))  # NaN is larger than infinity here

    whole = vectors.where(F.forall("embedding", finite) & (F.size("embedding") > 0) & (F.size("embedding") % parts == 0))
    first = whole.select("vec_id", F.size("embedding").alias("length")).orderBy("vec_id", "length").first()
    return whole.where(F.size("embedding") == (first.length if first else 0))


def scaled(embedding: pa.ListArray, parts: int) -> np.ndarray:
    """Vectors as integers of shape (rows, parts, components of a part).

    Components are held within a range in which no squared distance overflows: over a million for parts of four.
    """
    values = np.asarray(embedding.flatten().to_numpy(zero_copy_only=False), np.float64)
    rows = values.reshape(len(embedding), parts, -1)
    most = (1 << 30) // rows.shape[2]
    return np.clip(np.floor(rows * SCALE), -most, most).astype(np.int64)


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``points``, the index of the nearest row of ``entries`` and its squared distance.

    Ties go to the lower index. Every step tries the next entry of all rows that are still open.
    """
    size, sums = points.shape[1], points.sum(axis=1)
    order = np.argsort(entries.sum(axis=1), kind="stable")
    sorted_entries, sorted_sums = entries[order], entries.sum(axis=1)[order]
    far = np.iinfo(np.int64).max
    best, index = np.full(len(points), far), np.full(len(points), len(entries))
    right = np.searchsorted(sorted_sums, sums)
    left = right - 1
    open_ = np.arange(len(points))
    while len(open_):
        below, above, own = left[open_], right[open_], sums[open_]
        gap_below = np.where(below >= 0, own - sorted_sums[np.maximum(below, 0)], far)
        gap_above = np.where(above < len(entries), sorted_sums[np.minimum(above, len(entries) - 1)] - own, far)
        down = gap_below <= gap_above
        gap = np.minimum(gap_below, gap_above)
        hopeful = gap < far
        # Strictly larger: an entry at the bound itself may tie and have the lower index.
        hopeful[hopeful] = gap[hopeful] ** 2 <= np.minimum(best[open_][hopeful], far // size) * size
        open_, down = open_[hopeful], down[hopeful]
        at = np.where(down, left[open_], right[open_])
        left[open_[down]] -= 1
        right[open_[~down]] += 1
        distance = ((points[open_] - sorted_entries[at]) ** 2).sum(axis=1)
        better = (distance < best[open_]) | ((distance == best[open_]) & (order[at] < index[open_]))
        best[open_[better]], index[open_[better]] = distance[better], order[at[better]]
    return index, best


def _batches(rows: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in rows:
        if batch.num_rows:
            yield batch, scaled(batch.column("embedding"), parts)


def trained_codebooks(vectors: DataFrame, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks of shape (parts, entries, components), refined ``rounds`` times over all vectors.

    They start as the parts of the ``entries`` smallest vec_ids. Each round moves every entry to the
    mean of the parts nearest to it, rounded down; an entry nearest to none stays. Tasks add up their
    parts per entry, and only these sums reach the driver: parts * entries rows.
    """
    first = vectors.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(entries).toArrow()
    books = scaled(first.column("embedding").combine_chunks(), parts).transpose(1, 0, 2)

    def sums(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for _, points in _batches(rows, parts):
            for p in range(parts):
                index, _ = nearest_entries(points[:, p], books[p])
                np.add.at(total[p], index, points[:, p])
                count[p] += np.bincount(index, minlength=books.shape[1])
        part, entry = np.nonzero(count)
        component = np.arange(books.shape[2])
        yield pa.record_batch({"part": np.repeat(part, len(component)), "entry": np.repeat(entry, len(component)),
                               "component": np.tile(component, len(part)), "total": total[part, entry].ravel(),
                               "count": np.repeat(count[part, entry], len(component))})

    for _ in range(rounds):
        found = vectors.select("embedding").mapInArrow(sums, "part long, entry long, component long, total long, count long")
        means = found.groupBy("part", "entry", "component").agg(F.sum("total").alias("total"), F.sum("count").alias("count")).toArrow()
        part, entry, component, total, count = (means.column(c).to_numpy() for c in means.column_names)
        books = books.copy()
        books[part, entry, component] = total // count
    return books


def coded_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Add ``code``, two hex digits for each part's nearest entry, and ``error``, the sum of their squared distances."""
    parts = len(books)
    kept = [c for c in vectors.columns if c != "embedding"]

    def code(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, points in _batches(rows, parts):
            found = [nearest_entries(points[:, p], books[p]) for p in range(parts)]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            yield pa.record_batch([batch.column(c) for c in kept] + [
                pa.array([row.tobytes().hex() for row in codes]), pa.array(sum(error for _, error in found))], names=[*kept, "code", "error"])

    types = dict(vectors.dtypes)
    return vectors.select(*kept, "embedding").mapInArrow(code, ", ".join([*(f"{c} {types[c]}" for c in kept), "code string, error long"]))


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order of part, entry and place, comma-joined."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compressed_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """Code every vector of ``vectors`` (vec_id, embedding, label): vec_id, label, code, error, label_error
    and codebooks_sha256.

    ``label_error`` is the error summed over all vectors with the same label; NULL labels count as one.
    Rows that ``usable_vectors`` drops have no code. Repeated rows are coded each; with fewer vectors than
    ``entries`` the codebooks are as short. An empty table gives an empty result. ``entries`` is at most 256.
    """
    rows = usable_vectors(vectors.select("vec_id", "embedding", "label"), parts)
    if rows.isEmpty():
        return rows.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"),
                           F.lit(0).cast("long").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    books = trained_codebooks(rows, parts, entries, rounds)
    coded = written(coded_vectors(rows, books), "vector_codes")
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(checked_broadcast(totals), F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "label", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))
