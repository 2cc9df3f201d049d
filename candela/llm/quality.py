"""Quality classifier: a generalised additive model with pairwise interactions.

Each text is described by a few numbers. For every number, and for the most
useful pairs of numbers, cyclic boosting of shallow trees learns a lookup table over bins;
a score is a sum of table entries, so each number's effect can be read off and plotted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from candela.llm.tables import labelled_sample
from candela.llm.words import WordTable, word_tables

FEATURES = ["log_words", "word_bytes", "upper_share", "digit_share", "symbol_share", "sentence_marks", "distinct_words",
            "distinct_triples", "top_word_share", "line_words", "capital_words"]
_CLASSES = {"upper": range(65, 91), "digit": range(48, 58), "mark": b".!?", "line": b"\n",
            "symbol": [c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:!?'\"()-"]}


def _distinct(docs: np.ndarray, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of each document, and how often its most frequent one occurs."""
    keys, counts = np.unique((docs.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)), return_counts=True)
    owner, most = (keys >> np.uint64(44)).astype(np.int64), np.zeros(n, np.int64)
    np.maximum.at(most, owner, counts)
    return np.bincount(owner, minlength=n), most


def describe(table: WordTable) -> np.ndarray:
    """The FEATURES of each document, one row each; a document without words is all zeros."""
    n, words = len(table.counts), table.counts
    count = {}
    for name, members in _CLASSES.items():
        chosen = np.zeros(256, bool)
        chosen[list(members)] = True
        sums = np.concatenate(([0], np.cumsum(chosen[table.data], dtype=np.int64)))
        count[name] = np.diff(sums[table.offsets])
    owner = table.document_of_word()
    lengths = np.bincount(owner, table.ends - table.starts, n)
    capital = table.data[table.starts]
    capitals = np.bincount(owner, (capital >= 65) & (capital <= 90), n)
    distinct, most = _distinct(owner, table.hashes, n)
    at, triples = table.grams(3)
    triple_kinds = _distinct(owner[at], triples, n)[0]
    some, size = np.maximum(words, 1), np.maximum(lengths, 1)
    rows = np.stack([np.log1p(words), lengths / some, count["upper"] / size, count["digit"] / size, count["symbol"] / size, count["mark"] / some,
                     distinct / some, triple_kinds / np.maximum(words - 2, 1), most / some, words / (count["line"] + 1), capitals / some], axis=1)
    return rows * (words > 0)[:, None]


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """A tree over a histogram of one or two features, as its table of leaf values."""
    best = (1e-9, None)
    root = gradient.sum() ** 2 / (weight.sum() + 1)
    for axis in range(gradient.ndim if depth else 0):
        other = tuple(a for a in range(gradient.ndim) if a != axis)
        g, w = np.cumsum(gradient.sum(other)), np.cumsum(weight.sum(other))
        gain = (g**2 / (w + 1) + (g[-1] - g) ** 2 / (w[-1] - w + 1) - root)[:-1]
        if len(gain) and gain.max() > best[0]:
            best = (gain.max(), (axis, int(gain.argmax()) + 1))
    if best[1] is None:
        return np.full(gradient.shape, -gradient.sum() / (weight.sum() + 1))
    axis, cut = best[1]
    sides = zip(np.split(gradient, [cut], axis), np.split(weight, [cut], axis), strict=True)
    return np.concatenate([shallow_tree(g, w, depth - 1) for g, w in sides], axis)


@dataclass
class AdditiveModel:
    """Lookup tables by feature set: one table per feature and one per chosen pair."""

    edges: list[np.ndarray]
    base: float
    tables: dict[tuple[int, ...], np.ndarray]

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, i], "right") for i, e in enumerate(self.edges)])

    def score(self, rows: np.ndarray) -> np.ndarray:
        bins = self.bins(rows)
        total = self.base + sum((t[tuple(bins[list(f)])] for f, t in self.tables.items()), np.zeros(len(rows)))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_additive(rows: np.ndarray, labels: np.ndarray, bins: int = 32, pairs: int = 5, rounds: int = 150, rate: float = 0.1, depth: int = 2) -> AdditiveModel:
    """Boost one table after another in turn: first every feature, then the ``pairs`` pairs that explain most of the rest."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(rows) else np.empty(0) for column in rows.T]
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), {})
    if not len(rows):
        return model
    binned, total = model.bins(rows), np.full(len(rows), model.base)

    def histogram(chosen: tuple[int, ...]) -> tuple[tuple[int, ...], np.ndarray, np.ndarray, np.ndarray]:
        shape = tuple(len(edges[f]) + 1 for f in chosen)
        cell = np.ravel_multi_index(tuple(binned[list(chosen)]), shape)
        p = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        size = int(np.prod(shape))
        return shape, cell, np.bincount(cell, p - labels, size).reshape(shape), np.bincount(cell, p * (1 - p), size).reshape(shape)

    def boost(terms: list[tuple[int, ...]]) -> None:
        for term in terms:
            model.tables[term] = np.zeros([len(edges[f]) + 1 for f in term])
        for _ in range(rounds):
            for term in terms:
                _, cell, gradient, weight = histogram(term)
                step = rate * shallow_tree(gradient, weight, depth)
                model.tables[term] += step
                total[:] += step.ravel()[cell]

    def gain(pair: tuple[int, ...]) -> float:
        _, _, gradient, weight = histogram(pair)
        return float(-(gradient * shallow_tree(gradient, weight, depth)).sum())

    boost([(f,) for f in range(len(edges))])
    boost(sorted(combinations(range(len(edges)), 2), key=gain, reverse=True)[:pairs])
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> AdditiveModel:
    """Learn from about ``max_rows`` labelled documents outside the held-out fold.

    Only their numbers reach the Spark driver, at most ``max_rows`` short rows. Without labelled rows every text scores 0.5.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, table in word_tables(batch["text"]):
                rows = describe(table)
                values = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.float64()))
                yield pa.record_batch({**{c: batch[c].slice(low, len(rows)) for c in ("doc_id", "label")}, "features": values})

    chosen = labelled_sample(documents, labels, "quality", max_rows).select(F.col("doc_id").cast("long"), "label", "text")
    sample = chosen.mapInArrow(run, "doc_id long, label int, features array<double>").toPandas().sort_values("doc_id")
    rows = np.stack(sample["features"]) if len(sample) else np.empty((0, len(FEATURES)))
    return fit_additive(rows, sample["label"].to_numpy(np.float64))


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """(doc_id, score) of each whole text: the model's probability that its quality label is 1. Null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, table in word_tables(batch["text"]):
                scores = model.score(describe(table))
                yield pa.record_batch({"doc_id": batch["doc_id"].slice(low, len(scores)), "score": scores})

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(run, "doc_id long, score double")


def drop_poor_documents(documents: DataFrame, model: AdditiveModel, min_score: float = 0.3) -> DataFrame:
    """Documents that score at least ``min_score``, with the columns they had."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, table in word_tables(batch["text"]):
                good = model.score(describe(table)) >= min_score
                yield batch.slice(low, len(good)).filter(pa.array(good))

    return documents.mapInArrow(run, documents.schema)
