"""Near-duplicate texts by an inverted join of MinHash signature coordinates.

Each text's set of word shingles is summarised by ``COORDINATES`` minima. Two texts with a
similarity of 0.8 agree on about four fifths of them, so a pair counts as a candidate when at
least ``MATCHES`` coordinates agree. Such a pair must share one of the
``COORDINATES - MATCHES + 1`` rarest (coordinate, value) entries of either text, so only these
are posted. Candidates are confirmed on the full shingle sets. A pair at exactly the least
similarity fails to reach ``MATCHES`` with a chance of about 1 in 20,000.

Groups of copies are never expanded into all pairs. Texts with equal sets are one class.
Then each posting list is tied to its first text, which joins a large group of near copies at
once. Texts that share a list but are still apart are paired where their rarest shingles meet, so
a passage that many texts share makes no pairs of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.words import hashed_texts, scrambled, shingles
from threadlens.operators.graph import connected_components
from threadlens.session import checked_broadcast, written

COORDINATES = 64
MATCHES = 38
COUNTERS = 1 << 18  # entries of the table of posting frequencies, whatever the input's size
_draw = np.random.default_rng(64)
_FLIPS = _draw.integers(0, 2**63, COORDINATES, dtype=np.uint64)
_FACTORS = _draw.integers(0, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _signature(runs: np.ndarray) -> np.ndarray:
    low = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(runs), 4096):  # bounds the memory that a very long text takes
        low = np.minimum(low, ((runs[i : i + 4096, None] ^ _FLIPS) * _FACTORS).min(axis=0))
    return (low >> np.uint64(32)).astype(np.uint32)


def _sets(batch: pa.RecordBatch, length: int) -> Iterator[np.ndarray]:
    for group in hashed_texts(batch.column("text")):
        for i in range(len(group.first) - 1):
            yield shingles(group.words[group.first[i] : group.first[i + 1]], length)


def fingerprints(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, signature, bytes) of each text; empty texts have no key.

    ``bytes`` holds the low byte of each coordinate of the signature.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signatures, low = [], [], [], []
            for runs in _sets(batch, length):
                sizes.append(len(runs))
                keys.append(hashlib.blake2b(runs.tobytes(), digest_size=16).digest() if len(runs) else None)
                signature = _signature(runs) if len(runs) else None
                signatures.append(signature.tobytes() if len(runs) else None)
                low.append(signature.astype(np.uint8).tobytes() if len(runs) else None)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()),
                "set_key": pa.array(keys, pa.binary()), "signature": pa.array(signatures, pa.binary()), "bytes": pa.array(low, pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(
        read, "doc_id long, n_shingles long, set_key binary, signature binary, bytes binary")


def _entries(signatures: pa.Array) -> np.ndarray:
    """One row per signature; each (coordinate, value) pair as a single number."""
    values = np.frombuffer(b"".join(signatures.to_pylist()), np.uint32).reshape(-1, COORDINATES)
    return values.astype(np.int64) * COORDINATES + np.arange(COORDINATES)


def _counters(entries: np.ndarray) -> np.ndarray:
    return (scrambled(entries.astype(np.uint64)) % np.uint64(COUNTERS)).astype(np.int64)


def frequencies(rows: DataFrame, numbers: Callable[[pa.RecordBatch], Iterable[np.ndarray]]) -> np.ndarray:
    """How often the numbers that ``numbers`` finds in a batch occur over all rows, in a table of fixed size.

    Numbers that share a counter share its count. That only blurs which of them counts as
    rarer; every task uses the same table, so the order is the same everywhere.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in numbers(batch):
                np.add.at(total, _counters(part), 1)
        used = np.flatnonzero(total)
        for i in range(0, len(used), 50_000):
            yield pa.record_batch({"counter": used[i : i + 50_000], "n": total[used[i : i + 50_000]]})

    counted = rows.mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    table = np.zeros(COUNTERS, np.int64)
    found = counted.toArrow()  # at most COUNTERS rows
    table[found.column("counter").to_numpy()] = found.column("n").to_numpy()
    return table


def postings(classes: DataFrame) -> DataFrame:
    """(entry, member) for the rarest entries of each class's signature."""
    counts = classes.sparkSession.sparkContext.broadcast(
        frequencies(classes.select("signature"), lambda batch: [_entries(batch.column("signature")).ravel()]))
    kept = COORDINATES - MATCHES + 1

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                entries = _entries(batch.column("signature"))
                counters = _counters(entries)
                order = np.lexsort((entries, counters, counts.value[counters]))[:, :kept]
                yield pa.record_batch({
                    "entry": np.take_along_axis(entries, order, 1).ravel(),
                    "member": np.repeat(batch.column("member").to_numpy(), kept)})

    return classes.select("member", "signature").mapInArrow(post, "entry long, member long")


def likely(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs (src, dst) whose signatures collide often enough, judged by a byte of each coordinate.

    Equal coordinates have equal bytes, so no pair is lost; others rarely agree on enough bytes.
    """
    sides = [classes.select(F.col("member").alias(end), F.col("bytes").alias(f"{end}_bytes")) for end in ("src", "dst")]
    both = pairs.select("src", "dst").join(sides[1], "dst").join(sides[0], "src")

    def collide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(f"{end}_bytes").to_pylist()), np.uint8).reshape(-1, COORDINATES)
                        for end in ("src", "dst"))
                yield batch.select(["src", "dst"]).filter(pa.array((a == b).sum(axis=1) >= MATCHES))

    return both.select("src", "dst", "src_bytes", "dst_bytes").mapInArrow(collide, "src long, dst long")


def shingle_sets(docs: DataFrame, members: DataFrame, length: int) -> DataFrame:
    """(member, runs) of the texts named in ``members``, once each; runs are the sorted hashes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                yield pa.record_batch({"member": part.column("doc_id"),
                                       "runs": pa.array([x.tobytes() for x in _sets(part, length)], pa.binary())})

    wanted = docs.select("doc_id", "text").join(checked_broadcast(members.toDF("doc_id").distinct()), "doc_id", "left_semi")
    return wanted.mapInArrow(read, "member long, runs binary").dropDuplicates(["member"])


def confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs (src, dst) whose full shingle sets are similar. Only texts of likely pairs are read again."""
    pairs = written(likely(pairs, classes), "likely")
    both = pairs
    for end in ("dst", "src"):
        both = both.join(shingle_sets(docs, pairs.select(end), length).toDF(end, f"{end}_runs"), end)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                a, b = (np.frombuffer(batch.column(f"{end}_runs")[i].as_buffer(), np.uint64) for end in ("src", "dst"))
                if 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)):
                    shared = len(np.intersect1d(a, b, assume_unique=True))
                    linked[i] = 100 * shared >= percent * (len(a) + len(b) - shared)
            yield batch.select(["src", "dst"]).filter(pa.array(linked))

    return both.select("src", "dst", "src_runs", "dst_runs").mapInArrow(confirm, "src long, dst long")


def rare_runs(docs: DataFrame, members: DataFrame, length: int, percent: int) -> DataFrame:
    """(entry, member, root, left, size): the rarest shingles of the texts in ``members`` (member, root).

    Two similar sets share ``percent`` of the larger one at least, so the rarest shingle that they
    share is among the rarest of each. ``left`` counts the set's shingles from this one on, in order
    of rarity: all that two sets can share if this is the first.
    """
    wanted = docs.select("doc_id", "text").join(checked_broadcast(members.toDF("doc_id", "root")), "doc_id")
    counts = docs.sparkSession.sparkContext.broadcast(frequencies(docs.select("text"), lambda batch: _sets(batch, length)))

    def rarest(runs: np.ndarray) -> np.ndarray:
        counters = _counters(runs)
        return runs[np.lexsort((runs, counters, counts.value[counters]))[: len(runs) * (100 - percent) // 100 + 1]]

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                sizes, kept = zip(*((len(runs), rarest(runs)) for runs in _sets(part, length)))
                counts_kept = np.array([len(k) for k in kept])
                place = np.arange(counts_kept.sum()) - np.repeat(np.cumsum(counts_kept) - counts_kept, counts_kept)
                size = np.repeat(sizes, counts_kept)
                yield pa.record_batch({
                    "entry": np.concatenate(kept).view(np.int64),
                    "member": np.repeat(part.column("doc_id").to_numpy(), counts_kept),
                    "root": np.repeat(part.column("root").to_numpy(), counts_kept), "left": size - place, "size": size})

    return wanted.mapInArrow(post, "entry long, member long, root long, left long, size long")


def pairs_apart(runs: DataFrame, percent: int) -> DataFrame:
    """The pairs (src, dst) of texts in different groups that may be similar, from ``rare_runs``.

    Texts outside a list's largest group are paired with all of the list, so no pair of groups is missed.
    """
    early = F.col("left") * (100 + percent) >= F.col("size") * (2 * percent)  # as the smaller of two sets must have it
    mixed = runs.groupBy("entry").agg(F.min("root").alias("_a"), F.max("root").alias("_b"), F.bool_or(early).alias("_early"))
    lists = written(runs.join(mixed.where("_a < _b AND _early").select("entry"), "entry").dropDuplicates(["entry", "member"]), "lists")
    largest = lists.groupBy("entry", "root").count().groupBy("entry").agg(F.max(F.struct("count", "root")).alias("_most"))
    minor = lists.join(largest, "entry").where("root <> _most.root").select(
        "entry", *(F.col(c).alias(f"_{c}") for c in ("member", "root", "left", "size")))
    enough = F.least("left", "_left") * (100 + percent) >= (F.col("size") + F.col("_size")) * percent
    return minor.join(lists, "entry").where((F.col("root") != F.col("_root")) & enough).select(
        F.least("member", "_member").alias("src"), F.greatest("member", "_member").alias("dst")).distinct()


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Group texts that are linked, directly or through others, by similar shingle sets.

    Returns (doc_id, n_shingles, component_id, kept) for each row of ``docs``. A-Z count as
    a-z. Two texts are linked when ``100 * shared >= percent * united`` over their distinct
    runs of ``length`` words; a text with fewer words is a single run. ``component_id`` is the
    smallest doc_id of the group, and that document is the one kept.

    Texts that are NULL or without a word are linked with nothing and kept. Rows that repeat a
    doc_id must repeat its text; they get the same answer. A NULL doc_id is linked with
    nothing and kept. Other columns are not read.
    """
    if percent < 80:
        raise ValueError("the number of matching coordinates is set for similarities of 80 percent and above")
    prints = written(fingerprints(docs, length), "fingerprints")
    known = prints.where("set_key IS NOT NULL AND doc_id IS NOT NULL")
    classes = written(known.groupBy("set_key").agg(F.min(F.struct("doc_id", "signature", "bytes")).alias("_first")).select(
        "set_key", F.col("_first.doc_id").alias("member"), "_first.signature", "_first.bytes"), "classes")
    posted = postings(classes)
    shared = posted.groupBy("entry").agg(F.min("member").alias("leader"), F.max("member").alias("_last")).where("leader < _last")
    posted = written(posted.join(shared.select("entry", "leader"), "entry"), "postings")

    ties = posted.where("member <> leader").select(F.col("leader").alias("src"), F.col("member").alias("dst")).distinct()
    links = written(confirmed(ties, classes, docs, length, percent), "links")
    groups = connected_components(posted.select(F.col("member").alias("node")), links)

    # What is left: lists whose texts are in different groups. A passage that many texts share fills long
    # lists, so their texts are paired by their rarest shingles instead.
    placed = posted.select("entry", "member").join(groups.toDF("member", "root"), "member")
    mixed = placed.groupBy("entry").agg(F.min("root").alias("_a"), F.max("root").alias("_b")).where("_a < _b")
    apart = written(placed.join(mixed.select("entry"), "entry").select("member", "root").distinct(), "apart")
    runs = written(rare_runs(docs, apart, length, percent), "runs")
    more = written(confirmed(pairs_apart(runs, percent), classes, docs, length, percent), "links")
    if not more.isEmpty():
        groups = connected_components(groups.select("node"), links.unionByName(more))

    roots = classes.join(groups.toDF("member", "_root"), "member", "left").select(
        "set_key", F.coalesce("_root", "member").alias("_root"))
    return prints.join(roots, "set_key", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("_root", "doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("_root", "doc_id"), F.lit(True)).alias("kept"))
