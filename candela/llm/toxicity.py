"""Toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams and skip-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from candela.llm.tables import labelled_sample
from candela.llm.words import ALPHANUMERIC, WordTable, mix, word_tables

FEATURE_BITS = 20


def features(table: WordTable) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document, hashed feature) pairs: words, pairs of neighbours, and pairs with one word between."""
    owner, words = table.document_of_word(), table.hashes
    pairs, pair_hashes = table.grams(2)
    skips = table.grams(3)[0]
    skip_hashes = mix(words[skips] * np.uint64(3) + words[skips + 2])
    docs = np.concatenate([owner, owner[pairs], owner[skips]])
    hashes = np.concatenate([words, pair_hashes, skip_hashes]) >> np.uint64(64 - FEATURE_BITS)
    both = np.unique((docs.astype(np.int64) << FEATURE_BITS) | hashes.astype(np.int64))
    return both >> FEATURE_BITS, both & ((1 << FEATURE_BITS) - 1)


def ftrl(rows: list[tuple[int, np.ndarray]], alpha: float, l1: float, l2: float, epochs: int) -> np.ndarray:
    """Weights after FTRL-proximal passes over (label, feature ids); the last weight is the bias.

    Every coordinate has its own rate, falling with its squared gradients. A weight
    stays exactly zero until its evidence exceeds l1; the bias is not penalised.
    """
    size = (1 << FEATURE_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weight(ids: np.ndarray) -> np.ndarray:
        rate = (1 + np.sqrt(n[ids])) / alpha + l2
        penalty = np.where(ids == size - 1, 0, l1)
        return np.where(np.abs(z[ids]) <= penalty, 0, -(z[ids] - np.sign(z[ids]) * penalty) / rate)

    for _ in range(epochs):
        for label, ids in rows:
            ids = np.append(ids, size - 1)
            w = weight(ids)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[ids] += gradient - (np.sqrt(n[ids] + gradient**2) - np.sqrt(n[ids])) / alpha * w
            n[ids] += gradient**2
    return weight(np.arange(size))


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = 15_000, alpha: float = 1.0, l1: float = 8.0, l2: float = 0.1, epochs: int = 4) -> DataFrame:
    """Learn from about ``max_rows`` labelled documents; returns the nonzero weights (feature, weight).

    Features are computed in parallel; the passes over the bounded sample run in
    one task, in an order fixed by doc_id. Without labelled rows the result is empty.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, table in word_tables(batch["text"], ALPHANUMERIC, fold_case=True):
                docs, ids = features(table)
                rows = batch.slice(low, len(table.counts))
                cuts = np.searchsorted(docs, np.arange(len(rows) + 1))
                yield pa.record_batch({"place": rows["place"], "label": rows["label"], "ids": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids, pa.int32()))})

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(p, y, ids.values.to_numpy()) for b in batches for p, y, ids in zip(b["place"].to_pylist(), b["label"].to_pylist(), b["ids"], strict=True)]
        rows.sort(key=lambda row: row[0])
        if rows:
            weights = ftrl([row[1:] for row in rows], alpha, l1, l2, epochs)
            used = np.flatnonzero(weights)
            yield pa.record_batch({"feature": pa.array(used, pa.int32()), "weight": weights[used]})

    sample = labelled_sample(documents, labels, "toxic", max_rows).select(
        F.xxhash64("doc_id").alias("place"), "label", F.col("text").cast("binary").alias("text"))
    return sample.mapInArrow(hashed, "place long, label int, ids array<int>").repartition(1).mapInArrow(learn, "feature int, weight double")


def score_toxicity(documents: DataFrame, model: DataFrame) -> DataFrame:
    """(doc_id, score) of each whole text: the model's probability that its label is 1.

    Null and empty texts get the probability of a text without features. An empty model scores 0.5.
    The model is sent to all tasks; it has at most 2**20 + 1 rows, however large the corpus is.
    """
    rows = model.toPandas()
    used, values = rows["feature"].to_numpy(np.int32), rows["weight"].to_numpy(np.float64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros((1 << FEATURE_BITS) + 1)
        weights[used] = values
        for batch in batches:
            for low, table in word_tables(batch["text"], ALPHANUMERIC, fold_case=True):
                docs, ids = features(table)
                total = weights[-1] + np.bincount(docs, weights[ids], len(table.counts))
                yield pa.record_batch({"doc_id": batch["doc_id"].slice(low, len(total)), "score": 1 / (1 + np.exp(-np.clip(total, -30, 30)))})

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(score, "doc_id long, score double")
