"""Words of whole texts, as Spark expressions and as hashes over Arrow batches.

A word is a run of characters other than the six ASCII white-space characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
GROUP_BYTES = 2 << 20  # texts are hashed in groups of about this size, to bound memory
_STEP = 0x9E3779B97F4A7C15  # odd multiplier of the rolling hash
_BYTE_CODES = np.random.default_rng(20240408).integers(1, 2**63, 256, dtype=np.uint64)
_PLACES = np.random.default_rng(5).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def words_of(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def word_count(text: Column) -> Column:
    """Number of words of a text, as a long; 0 for NULL."""
    return F.size(words_of(text)).cast("long")


def scrambled(x: np.ndarray) -> np.ndarray:
    """Spread hash values evenly over 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Hashed(NamedTuple):
    """Word hashes of consecutive texts: text ``i`` holds words ``first[i]`` to ``first[i + 1]``."""

    row: int  # position of the group's first text in the batch
    words: np.ndarray
    first: np.ndarray


def byte_classes(letters_only: bool, fold_ascii: bool) -> tuple[np.ndarray, np.ndarray]:
    """For each byte: whether it belongs to a word, and the code it is hashed by."""
    inside = np.ones(256, bool)
    if letters_only:
        inside[:128] = [chr(b).isalnum() for b in range(128)]
    else:
        inside[[9, 10, 11, 12, 13, 32]] = False
    codes = _BYTE_CODES.copy()
    if fold_ascii:
        codes[65:91] = codes[97:123]
    return inside, codes


def _group_hashes(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    part = inside[data]
    begins = part.copy()
    begins[1:] &= ~part[:-1]
    ends = part.copy()
    ends[:-1] &= ~part[1:]
    edge = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edge] = part[edge]
    ends[edge - 1] = part[edge - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        # A rolling hash of many words at once: each byte is weighed by its place in its word.
        j = max(i + 1, int(np.searchsorted(stops, starts[i] + GROUP_BYTES, "right")))
        lengths = stops[i:j] - starts[i:j]
        letters = np.flatnonzero(part[starts[i] : stops[j - 1]])
        before = np.cumsum(lengths) - lengths
        powers = np.full(int(lengths.max()), _STEP, np.uint64)
        powers[0] = 1
        weights = np.cumprod(powers)[np.arange(len(letters)) - np.repeat(before, lengths)]
        hashes[i:j] = np.add.reduceat(codes[data[letters + starts[i]]] * weights, before)
        i = j
    return scrambled(hashes), np.searchsorted(starts, bounds)


def hashed_texts(texts: pa.Array, letters_only: bool = False, fold_ascii: bool = True) -> Iterator[Hashed]:
    """Word hashes of every text of a batch, group by group; NULL has no words.

    ``fold_ascii`` hashes A-Z as a-z. ``letters_only`` also parts words at ASCII punctuation.
    Equal words have equal hashes in every task and run.
    """
    inside, codes = byte_classes(letters_only, fold_ascii)
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + GROUP_BYTES, "right")) - 1)
        upto = min(upto, len(texts))
        bounds = offsets[row : upto + 1] - offsets[row]
        words, first = _group_hashes(data[offsets[row] : offsets[upto]], bounds, inside, codes)
        yield Hashed(row, words, first)
        row = upto


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``length`` words; a shorter text is one run."""
    n = len(words)
    if not n:
        return words
    size = min(n, length)
    runs = np.full(n - size + 1, size, np.uint64)
    for k in range(size):
        runs = runs + words[k : n - size + 1 + k] * _PLACES[k]
    return np.unique(scrambled(runs))
