"""Repeated passages across documents, found by hashes of all word windows.

Every slice of the corpus gives an index of its word windows. Windows are kept together by an anchor: the
rarest-looking short word run (smallest hash) of each window. Equal windows have equal anchors, so they meet, and a
window that an earlier document also has is a match. Matching windows that follow each other
are joined into one passage, called a factor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from candela.llm.tables import key_groups, run_starts
from candela.llm.words import WordTable, mix, word_tables

ANCHOR_WORDS = 4
ENTRY = "bucket int, doc array<long>, start array<int>, n array<int>, windows array<long>"
SAMPLE = 16


def _seen_earlier(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each row, whether a row with the same key has a smaller doc."""
    order = np.argsort(keys)
    heads = run_starts(keys[order])
    result = np.empty(len(keys), bool)
    if len(keys):
        least = np.minimum.reduceat(docs[order], heads)
        result[order] = docs[order] > np.repeat(least, np.diff(np.append(heads, len(keys))))
    return result


def _factors(docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join matched windows that follow each other: (doc, first window, number of windows)."""
    order = np.lexsort((starts, docs))
    docs, starts = docs[order], starts[order]
    heads = run_starts(docs, starts - np.arange(len(starts)))
    return docs[heads], starts[heads], np.diff(np.append(heads, len(starts)))


def _lists(values: np.ndarray, cuts: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values, kind))


def _entries(bucket: np.ndarray, doc: np.ndarray, start: np.ndarray, n: np.ndarray, windows: np.ndarray) -> pa.RecordBatch:
    """One row per bucket; the arrays are sorted by bucket."""
    heads = run_starts(bucket)
    cuts = np.append(heads, len(bucket))
    sums = np.concatenate(([0], np.cumsum(n)))[cuts] if len(windows) else np.zeros(len(cuts), np.int64)
    return pa.record_batch({
        "bucket": pa.array(bucket[heads], pa.int32()), "doc": _lists(doc, cuts, pa.int64()),
        "start": _lists(start, cuts, pa.int32()), "n": _lists(n, cuts, pa.int32()), "windows": _lists(windows, sums, pa.int64())})


def _anchors(table: WordTable, at: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of the anchor of each window that starts at a word of ``at``."""
    runs = np.full(len(table.hashes), np.iinfo(np.uint64).max)
    short, short_hashes = table.grams(min(ANCHOR_WORDS, window))
    runs[short] = short_hashes
    anchor, where = runs[at], at.copy()
    for step in range(1, window - min(ANCHOR_WORDS, window) + 1):
        better = runs[at + step] < anchor
        anchor = np.where(better, runs[at + step], anchor)
        where[better] = at[better] + step
    return anchor, where


def _common_anchors(texts: DataFrame, window: int, most: int) -> np.ndarray:
    """The ``most`` anchors with the most windows in one of SAMPLE documents, sorted. They only decide how windows are dealt out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, table in word_tables(batch["text"]):
                anchors, n = np.unique(_anchors(table, table.grams(window)[0], window)[0], return_counts=True)
                yield pa.record_batch({"anchor": anchors.view(np.int64), "n": n.astype(np.int64)})

    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0).mapInArrow(count, "anchor long, n long")
    top = sample.groupBy("anchor").agg(F.sum("n").alias("n")).where(F.col("n") > window).orderBy(F.desc("n")).limit(most).collect()
    return np.sort(np.array([r["anchor"] for r in top], np.int64).view(np.uint64))


def _index(table: WordTable, ids: np.ndarray, window: int, buckets: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The index entries of one slice, and the factors already found inside it."""
    at, hashes = table.grams(window)
    if not len(at):
        return
    owner = table.document_of_word()
    docs = ids[owner[at]]
    place = (at - table.first[owner[at]]).astype(np.int32)
    known = _seen_earlier(hashes, docs)
    if known.any():
        doc, start, n = _factors(docs[known], place[known])
        yield _entries(np.full(len(doc), -1 - int(hashes[0] % np.uint64(buckets))), doc, start, n, np.empty(0, np.int64))
    at, hashes, docs, place = at[~known], hashes[~known], docs[~known], place[~known]
    anchor, where = _anchors(table, at, window)
    bucket = (mix(np.where(np.isin(anchor, common), hashes, anchor)) % np.uint64(buckets)).astype(np.int32)
    heads = run_starts(where, at - np.arange(len(at)), bucket)
    n = np.diff(np.append(heads, len(at)))
    bucket = bucket[heads]
    order = np.argsort(bucket, kind="stable")
    rows = np.repeat(heads[order], n[order]) + np.arange(n.sum()) - np.repeat(np.cumsum(n[order]) - n[order], n[order])
    first = heads[order]
    yield _entries(bucket[order], docs[first], place[first], n[order], hashes[rows].view(np.int64))


def _match(rows: pa.Table) -> pa.RecordBatch:
    """Find the windows of one bucket that an earlier document also has, joined into factors."""
    doc, start, n, windows = (rows[c].combine_chunks().flatten().to_numpy() for c in ("doc", "start", "n", "windows"))
    if len(windows):
        docs, starts = np.repeat(doc, n), np.repeat(start - np.cumsum(n) + n, n) + np.arange(len(windows))
        known = _seen_earlier(windows, docs)
        doc, start, n = _factors(docs[known], starts[known])
    return pa.record_batch({"doc_id": pa.array(doc, pa.int64()), "start": pa.array(start, pa.int32()), "n": pa.array(n, pa.int32())})


def repeated_passages(documents: DataFrame, window: int = 13, buckets: int | None = None) -> DataFrame:
    """Factors (doc_id, start, n): from word ``start`` on, n windows of ``window`` words also occur in a document with a smaller doc_id.

    Words are runs of non-space bytes of the whole text, unchanged. ``buckets`` (by default
    eight for each shuffle partition) sets how finely the index is dealt out; one task
    holds one bucket at a time. Windows are dealt out by their anchor, those of the most common anchors by their own hash, so that a
    phrase in very many documents does not fill one bucket. A window that many documents share reaches its bucket once
    per slice, for its smallest doc_id. Texts shorter than a window, null texts and
    rows with a null doc_id have no factors. Repeated rows of one doc_id do not count as other documents.
    """
    buckets = buckets or 8 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for low, table in word_tables(batch["text"]):
                yield from _index(table, ids[low : low + len(table.counts)], window, buckets, common)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(_match, key_groups(batches, "bucket"))

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).dropna()
    common = _common_anchors(texts, window, 4 * buckets)
    entries = texts.mapInArrow(index, ENTRY).repartition("bucket").sortWithinPartitions("bucket")
    return entries.mapInArrow(match, "doc_id long, start int, n int")


def with_repeated_words(documents: DataFrame, window: int = 13, buckets: int | None = None) -> DataFrame:
    """Every document with its factors as a list ``repeats`` of (start, n) windows; null if it has none."""
    found = repeated_passages(documents, window, buckets).groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_list(F.struct("start", "n")).alias("repeats"))
    return documents.drop("repeats").join(found.hint("shuffle_hash"), F.col("doc_id") == F.col("_id"), "left").drop("_id")


def without_repeats(documents: DataFrame, window: int = 13, buckets: int | None = None) -> DataFrame:
    """Documents without the words that repeat an earlier document.

    Returns (doc_id, n_words, n_removed, kept): a word goes if it lies in a window of ``window`` words that
    also occurs in a document with a smaller doc_id; kept joins the other words by one space, as binary UTF-8.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            for text, repeats in zip(batch["text"], batch["repeats"], strict=True):
                words = (text.as_py() or b"").split()
                totals.append(len(words))
                if repeats.is_valid:
                    gone = np.zeros(len(words) + 1, np.int32)
                    first, n = (repeats.values.field(c).to_numpy() for c in (0, 1))
                    np.add.at(gone, first, 1)
                    np.add.at(gone, first + n + window - 1, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0)]
                removed.append(totals[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_words": pa.array(totals, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.binary())})

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return with_repeated_words(texts, window, buckets).mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept binary")
