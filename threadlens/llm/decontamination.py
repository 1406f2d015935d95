"""Find benchmark items in training texts with a BM25 index of the items.

The index is small; the texts are the queries. Every passage of ``PASSAGE`` words, two cells of
half that length, is scored against the items. As in block-max WAND, upper bounds rule out most
of the work: first the best impact that each word has on any item, then its best impact on each
block of items. Only passages and blocks that can reach the threshold are scored exactly. Scores
are relative to the item's score against itself. Retrieved items are verified: runs of five words
found near the passage must cover enough of the item's question and of its answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from threadlens.llm.words import Hashed, hashed_texts, scrambled

PASSAGE = 64
CELL = PASSAGE // 2
THRESHOLD = 0.6  # of an item's score against itself
COVERED = 0.8  # of a question's or an answer's words
RUN = 5
ITEM_BLOCK = 4
INDEX_BYTES = 4 << 20  # benchmark text in one index; larger benchmarks take several
_PLACES = np.random.default_rng(77).integers(1, 2**63, RUN, dtype=np.uint64) | np.uint64(1)


def _hashed(texts: pa.Array) -> Iterator[Hashed]:
    return hashed_texts(pc.utf8_lower(texts), letters_only=True)


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        total = total + words[k : len(words) - size + 1 + k] * _PLACES[k]
    return scrambled(total)


def _with_next(sums: np.ndarray, same: np.ndarray) -> np.ndarray:
    """Each cell's sum plus that of the next cell, where it belongs to the same text."""
    return sums + np.append(sums[1:], 0) * same


class ItemIndex:
    """Impacts of words on benchmark items, with their upper bounds, and the items' words."""

    def __init__(self, items: list[tuple[object, str]]):
        self.ids, self.words, self.answer_from = [], [], []
        for item, text in items:
            # The last sentence, or all after the last line break before it, is the answer.
            question = re.sub(r"[^.!?\n]*[.!?\s]*$", "", text)
            words, first = (x := next(_hashed(pa.array([text, question])))).words, x.first
            if first[1]:
                self.ids.append(item)
                self.words.append(words[: first[1]])
                self.answer_from.append(int(first[2] - first[1]))
        lengths = np.array([len(w) for w in self.words], float)
        flat = np.concatenate([*self.words, np.empty(0, np.uint64)])
        owner = np.repeat(np.arange(len(lengths)), lengths.astype(int))
        self.vocabulary, term = np.unique(flat, return_inverse=True)
        pairs, count = np.unique(term * max(1, len(lengths)) + owner, return_counts=True)
        self.term, self.item = np.divmod(pairs, max(1, len(lengths)))
        per_term = np.bincount(self.term, minlength=len(self.vocabulary))
        rarity = np.log1p((len(lengths) - per_term + 0.5) / (per_term + 0.5))
        length_norm = 0.25 + 0.75 * lengths / max(1.0, lengths.mean() if len(lengths) else 1.0)
        impact = rarity[self.term] * count * 2.2 / (count + 1.2 * length_norm[self.item])
        own = np.bincount(self.item, impact, len(lengths)) * np.minimum(1, 0.75 * PASSAGE / np.maximum(lengths, 1))
        self.impact = impact / own[self.item]
        self.begin = np.searchsorted(self.term, np.arange(len(self.vocabulary) + 1))
        self.best = np.zeros(len(self.vocabulary))
        np.maximum.at(self.best, self.term, self.impact)
        self.block_best = np.zeros((len(self.vocabulary), -(-len(lengths) // ITEM_BLOCK)), np.float32)
        np.maximum.at(self.block_best, (self.term, self.item // ITEM_BLOCK), self.impact)
        self.seen = np.zeros(1 << 20, bool)  # rules out most other words without a search
        self.seen[self.vocabulary & np.uint64((1 << 20) - 1)] = True

    def terms(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the words that items hold, and their places in the vocabulary."""
        at = np.flatnonzero(self.seen[words & np.uint64((1 << 20) - 1)])
        place = np.minimum(np.searchsorted(self.vocabulary, words[at]), len(self.vocabulary) - 1)
        known = self.vocabulary[place] == words[at]
        return at[known], place[known]

    def reachable(self, cells: np.ndarray, cell: np.ndarray, term: np.ndarray, same: np.ndarray) -> np.ndarray:
        """Which passages, given by their first cells, can reach the threshold on some block of items."""
        out = np.zeros(len(cells), bool)
        step = max(1, (1 << 21) // (CELL * self.block_best.shape[1]))  # passages whose bounds fit in memory
        for i in range(0, len(cells), step):
            low, high = cells[i], cells[min(i + step, len(cells)) - 1] + 2
            for start in range(low, high, step):  # likely passages may lie far apart
                stop = min(start + step, high)
                a, b = np.searchsorted(cell, (start, stop + 1))
                sums = np.zeros((stop + 1 - start, self.block_best.shape[1]), np.float32)
                if a < b:
                    ends = np.flatnonzero(np.diff(cell[a:b], prepend=-1))
                    sums[cell[a:b][ends] - start] = np.add.reduceat(self.block_best[term[a:b]], ends, axis=0)
                here = np.flatnonzero((cells[i : i + step] >= start) & (cells[i : i + step] < stop)) + i
                at = cells[here] - start
                out[here] = ((sums[at] + sums[at + 1] * same[cells[here], None]) >= THRESHOLD).any(axis=1)
        return out

    def retrieved(self, terms: np.ndarray) -> list[tuple[int, float]]:
        """Items whose score against the distinct ``terms`` reaches the threshold."""
        blocks = np.flatnonzero(self.block_best[terms].sum(axis=0) >= THRESHOLD)
        if not len(blocks):
            return []
        entries = np.concatenate([np.arange(self.begin[t], self.begin[t + 1]) for t in terms])
        entries = entries[np.isin(self.item[entries] // ITEM_BLOCK, blocks)]
        scores = np.bincount(self.item[entries], self.impact[entries], len(self.ids))
        return [(int(i), float(scores[i])) for i in np.flatnonzero(scores >= THRESHOLD)]

    def overlap(self, item: int, near: np.ndarray) -> tuple[float, float]:
        """Shares of the question's and the answer's words that runs found in ``near`` cover."""
        words, split = self.words[item], self.answer_from[item]
        size = min(RUN, len(words))
        found = np.isin(_runs(words, size), _runs(near, size))
        covered = np.zeros(len(words), bool)
        for k in range(size):
            covered[k : k + len(found)] |= found
        answer = float(covered[split:].mean()) if split < len(words) else 1.0
        return float(covered[:split].mean()) if split else answer, answer

    def leaks(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, float, float, float]]:
        """(text, item, score, question overlap, answer overlap) of a group of texts, best passages."""
        if not len(words) or not self.ids:
            return
        at, place = self.terms(words)
        cells = -(-np.diff(first) // CELL)
        text = np.repeat(np.arange(len(cells)), cells)
        begin = first[text] + CELL * (np.arange(len(text)) - np.repeat(np.cumsum(cells) - cells, cells))
        same = np.append(text[1:] == text[:-1], False)
        # Distinct words of each cell; a passage is a cell and the next one of its text.
        cell, term = np.divmod(np.unique((np.searchsorted(begin, at, "right") - 1) * len(self.vocabulary) + place), len(self.vocabulary))
        likely = np.flatnonzero(_with_next(np.bincount(cell, self.best[term], len(begin)), same) >= THRESHOLD)
        likely = likely[self.reachable(likely, cell, term, same)]
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for c in likely:
            t, start = int(text[c]), int(begin[c])
            stop = min(start + PASSAGE, int(first[t + 1]))
            terms = np.unique(place[np.searchsorted(at, start) : np.searchsorted(at, stop)])
            for item, score in self.retrieved(terms):
                reach = len(self.words[item])
                near = words[max(int(first[t]), start - reach) : min(int(first[t + 1]), stop + reach)]
                question, answer = self.overlap(item, near)
                if question >= COVERED and answer >= COVERED:
                    best[t, item] = max(best.get((t, item), (0.0, 0.0, 0.0)), (score, question, answer))
        for (t, item), found in best.items():
            yield t, item, *found


def item_indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes over (item_id, text), each of at most about ``INDEX_BYTES`` of benchmark text."""
    block, size = [], 0
    for row in items.where("text IS NOT NULL").select("item_id", "text").toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= INDEX_BYTES:
            yield ItemIndex(block)
            block, size = [], 0
    yield ItemIndex(block)


def benchmark_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap) of every item found in a text.

    Case and ASCII punctuation don't matter. NULL and empty texts or items match nothing. Rows of
    ``docs`` that repeat are each reported. Other columns are not read.
    """
    id_type = dict(items.dtypes)["item_id"]
    out = f"doc_id {dict(docs.dtypes)['doc_id']}, item_id {id_type}, score double, question_overlap double, answer_overlap double"
    result = None
    for index in item_indexes(items):
        held = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(g.row + t, *rest) for g in _hashed(batch.column("text")) for t, *rest in held.value.leaks(g.words, g.first)]
                rows, item, score, question, answer = zip(*found) if found else ((),) * 5
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").take(pa.array(rows, pa.int64())),
                    "item_id": pa.array([held.value.ids[i] for i in item], None if item else pa.int64()),
                    "score": pa.array(score, pa.float64()), "question_overlap": pa.array(question, pa.float64()),
                    "answer_overlap": pa.array(answer, pa.float64())})

        part = docs.select("doc_id", "text").mapInArrow(search, out)
        result = part if result is None else result.unionByName(part)
    return result


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, with all their columns."""
    for index in item_indexes(items):
        held = docs.sparkSession.sparkContext.broadcast(index)

        def keep(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for g in _hashed(batch.column("text")):
                    for t, *_ in held.value.leaks(g.words, g.first):
                        clean[g.row + t] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
