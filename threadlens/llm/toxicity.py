"""Toxicity scores from logistic regression over hashed word n-grams and skip-grams.

The model is trained by FTRL-proximal: each weight has its own learning rate, and an L1 penalty
keeps weights at zero that few examples support. The weights that are left are few, and their
number is bounded by ``SLOTS``, so they are broadcast to score every text where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.expressions import sampled_texts
from threadlens.llm.words import hashed_texts, scrambled

SLOTS = 1 << 20
MAX_EXAMPLES = 12_000  # labelled texts that a model is fitted on
PASSES = 4
RATE, SMOOTH, L1, L2 = 0.5, 1.0, 10.0, 1.0


def text_slots(words: np.ndarray) -> np.ndarray:
    """Slots of a text's words, word pairs, and pairs with one word between, in text order."""
    near = words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]
    apart = words[:-2] * np.uint64(0xC2B2AE3D27D4EB4F) + words[2:]
    return (np.concatenate([words, scrambled(near), scrambled(apart)]) >> np.uint64(44)).astype(np.int64)


def _texts(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for g in hashed_texts(batch.column("text"), letters_only=True):
        for i in range(len(g.first) - 1):
            yield g.words[g.first[i] : g.first[i + 1]]


def fit(examples: list[tuple[np.ndarray, int]]) -> tuple[np.ndarray, np.ndarray, float]:
    """FTRL-proximal over (distinct slots, label): the slots with a weight, the weights and the bias."""
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        l1 = np.where(at == SLOTS, 0, L1)
        return np.where(np.abs(z[at]) <= l1, 0, (np.sign(z[at]) * l1 - z[at]) / ((SMOOTH + np.sqrt(n[at])) / RATE + L2))

    for _ in range(PASSES):
        for slots, label in examples:
            at = np.append(slots, SLOTS)  # the last is the bias
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / RATE * w
            n[at] += slope**2
    every = weights(np.arange(SLOTS + 1))
    used = np.flatnonzero(every[:SLOTS])
    return used, every[used], float(every[SLOTS])


def trained_weights(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit a model on the texts of ``docs`` that ``labels`` (doc_id, label) marks, at most ``max_examples`` of them.

    They are chosen by a hash of doc_id. Rows without a label are left out. With none left, every text scores 0.5.
    """
    labelled = docs.select("doc_id").join(labels.where("label IS NOT NULL").select("doc_id", "label"), "doc_id")
    chosen = sampled_texts(docs.select("doc_id", "text"), labelled, max_examples)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [(np.unique(text_slots(words)).astype(np.int32), label) for batch in batches
                    for words, label in zip(_texts(batch), batch.column("label").to_pylist())]
        used, weights, bias = fit(examples)
        yield pa.record_batch({"slot": np.append(used, SLOTS), "weight": np.append(weights, bias)})

    model = chosen.select("text", F.col("label").cast("int").alias("label")).coalesce(1).mapInArrow(learn, "slot long, weight double").toArrow()
    if not model.num_rows:
        return np.empty(0, np.int64), np.empty(0), 0.0
    slot, weight = model.column("slot").to_numpy(), model.column("weight").to_numpy()
    return slot[:-1], weight[:-1], float(weight[-1])


def toxicity_scores(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """(doc_id, score) of each row of ``docs``, from 0 to 1; NULL and empty texts get the bias alone."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, weights, bias = held.value
        table = np.zeros(SLOTS, np.float32)
        table[slots] = weights
        for batch in batches:
            scores = []
            for words in _texts(batch):
                at = text_slots(words)
                scores.append(bias + table[np.unique(at[table[at] != 0])].sum(dtype=float))
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "score": 1 / (1 + np.exp(-np.clip(np.array(scores, float), -30, 30)))})

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")
