"""Ranked lexical search: the best documents of a corpus for each query text.

The documents are indexed in segments that fit into a task. For every term a segment holds the documents with it and
what the term adds to their scores. A sparse table over these lists gives the largest addition in any range of
documents, so the sum over a query's terms bounds the score of a whole range. The search always opens the ranges with the
highest bounds: it splits them at the document where one term adds most, scores that document, and drops ranges that
can't reach the best documents found so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from candela.llm.tables import run_starts, stored
from candela.llm.words import ALPHANUMERIC, word_tables

SEGMENT_DOCUMENTS = 16_384
SEGMENT_POSTINGS = 1 << 20
#: Ranges opened at once per query, and the number of postings up to which a range is scored outright.
WIDTH, SMALL = 32, 96
PLACE_BITS = 26
SEGMENT = "docs array<long>, sizes array<int>, terms array<int>, holders array<int>, doc array<int>, times array<int>"


@dataclass
class Queries:
    """A block of queries. Query i has the terms term[first[i]:first[i + 1]], as places in the sorted hashes of all terms."""

    ids: np.ndarray
    terms: np.ndarray
    term: np.ndarray
    first: np.ndarray

    @staticmethod
    def of(rows: list[tuple[int, str]]) -> Queries:
        owners, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        for low, table in word_tables(pa.array([text for _, text in rows], pa.string()), ALPHANUMERIC, fold_case=True):
            owners.append(table.document_of_word() + low)
            hashes.append(table.hashes)
        terms, term = np.unique(np.concatenate(hashes), return_inverse=True)
        owner, term = np.unique(np.stack([np.concatenate(owners), term]), axis=1)
        return Queries(np.array([i for i, _ in rows], np.int64), terms, term, np.searchsorted(owner, np.arange(len(rows) + 1)))


def spread(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places first, first + 1, ... of each run, one run after the other."""
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def build_segments(documents: DataFrame, terms: np.ndarray) -> DataFrame:
    """Index segments of whole documents for the terms with the given sorted hashes.

    A segment lists its documents (docs, ascending) and how many terms each has (sizes); then its terms, the number of holders of each, and for
    each holder its place in docs and the times it has the term.
    """

    def segment(parts: list[tuple]) -> pa.RecordBatch:
        docs, sizes, doc, term, times = (np.concatenate(column) for column in zip(*parts, strict=True))
        order = np.argsort(docs, kind="stable")
        place = np.empty(len(docs), np.int64)
        place[order] = np.arange(len(docs))
        doc = place[doc]
        inside = np.lexsort((doc, term))
        heads = run_starts(term[inside])
        columns = (docs[order], sizes[order], term[inside][heads], np.diff([*heads, len(term)]) if len(heads) else heads, doc[inside], times[inside])
        kinds = [pa.int64()] + [pa.int32()] * 5
        names = [field.split(" ")[0] for field in SEGMENT.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([column], pa.list_(kind)) for column, kind in zip(columns, kinds, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, n_docs, n_postings = [], 0, 0
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for low, table in word_tables(batch["text"], ALPHANUMERIC, fold_case=True):
                at = np.minimum(np.searchsorted(terms, table.hashes), max(0, len(terms) - 1))
                known = np.flatnonzero(terms[at] == table.hashes) if len(terms) else np.empty(0, np.int64)
                pairs, times = np.unique(table.document_of_word()[known] * len(terms) + at[known], return_counts=True)
                doc, term = np.divmod(pairs, max(1, len(terms)))
                parts.append((ids[low : low + len(table.counts)], table.counts, doc + n_docs, term, times))
                n_docs, n_postings = n_docs + len(table.counts), n_postings + len(pairs)
                if n_docs >= SEGMENT_DOCUMENTS or n_postings >= SEGMENT_POSTINGS:
                    yield segment(parts)
                    parts, n_docs, n_postings = [], 0, 0
        if parts:
            yield segment(parts)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).where("doc_id is not null").mapInArrow(run, SEGMENT)


@dataclass
class Best:
    """The best (score, document) pairs of each query so far, and the last of them where there are ``k``."""

    k: int
    query: np.ndarray
    score: np.ndarray
    doc: np.ndarray
    least_score: np.ndarray
    least_doc: np.ndarray

    @staticmethod
    def empty(queries: int, k: int) -> Best:
        none = np.empty(0, np.int64)
        return Best(k, none, none, none, np.ones(queries, np.int64), np.full(queries, np.iinfo(np.int64).max))

    def add(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        good = self.possible(query, score, doc)
        query, score, doc = (np.concatenate(pair) for pair in ((self.query, query[good]), (self.score, score[good]), (self.doc, doc[good])))
        order = np.lexsort((doc, -score, query))
        query, score, doc = query[order], score[order], doc[order]
        heads = run_starts(query)
        rank = np.arange(len(query)) - np.repeat(heads, np.diff([*heads, len(query)]))
        last = rank == self.k - 1
        self.least_score[query[last]], self.least_doc[query[last]] = score[last], doc[last]
        self.query, self.score, self.doc = query[rank < self.k], score[rank < self.k], doc[rank < self.k]

    def possible(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> np.ndarray:
        least = self.least_score[query]
        return (score > least) | ((score == least) & (doc <= self.least_doc[query]))


class Postings:
    """One segment with what each posting adds to a score, and its range maxima."""

    def __init__(self, row: dict, weights: np.ndarray, documents: int, length: int):
        self.docs, sizes, self.terms, holders, self.doc, times = (row[c].values.to_numpy() for c in ("docs", "sizes", "terms", "holders", "doc", "times"))
        self.ends = np.cumsum(holders, dtype=np.int64)
        self.term = np.repeat(np.arange(len(self.terms)), holders)
        self.key = self.term * len(self.docs) + self.doc
        scale = 50 + (50 * sizes.astype(np.int64) * documents) // length
        times = times.astype(np.int64)
        self.value = weights[self.terms[self.term]] * ((1_000_000_000 * times) // (1000 * times + 20 * scale[self.doc]))
        self.levels = np.empty((max(1, int(max(holders, default=0)).bit_length()), len(self.value)), np.int64)
        self.levels[0] = self.value << PLACE_BITS | np.arange(len(self.value))
        for level in range(1, len(self.levels)):
            step = 2 ** (level - 1)
            np.maximum(self.levels[level - 1][:-step], self.levels[level - 1][step:], out=self.levels[level][:-step])

    def largest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The largest value in each range of postings, with its place in the lowest PLACE_BITS bits."""
        level = np.frexp((high - low).astype(float))[1] - 1
        return np.maximum(self.levels[level, low], self.levels[level, high - (1 << level)])


class Ranges:
    """Document ranges of queries. Range i has ``size[i]`` terms; low and high are the postings of each term in the range."""

    def __init__(self, postings: Postings, query: np.ndarray, owner: np.ndarray, low: np.ndarray, high: np.ndarray):
        held = high > low
        owner, self.low, self.high = owner[held], low[held], high[held]
        heads = run_starts(owner)
        self.query, self.size = query[owner[heads]], np.diff([*heads, len(owner)]) if len(heads) else heads
        self.largest = postings.largest(self.low, self.high)
        self.bound = np.add.reduceat(self.largest >> PLACE_BITS, heads) if len(heads) else heads
        self.first_doc = np.minimum.reduceat(postings.docs[postings.doc[self.low]], heads) if len(heads) else heads

    def split(self, chosen: np.ndarray) -> tuple[Ranges, Ranges]:
        return self._only(chosen), self._only(~chosen)

    def _only(self, wanted: np.ndarray) -> Ranges:
        out, pairs = object.__new__(Ranges), np.repeat(wanted, self.size)
        for name in ("query", "size", "bound", "first_doc"):
            setattr(out, name, getattr(self, name)[wanted])
        for name in ("low", "high", "largest"):
            setattr(out, name, getattr(self, name)[pairs])
        return out

    def with_more(self, other: Ranges) -> Ranges:
        for name in ("query", "size", "bound", "first_doc", "low", "high", "largest"):
            setattr(self, name, np.concatenate((getattr(self, name), getattr(other, name))))
        return self


def search_segment(postings: Postings, queries: Queries, wanted: range, best: Best) -> None:
    """Add a segment's documents to the best of the queries numbered ``wanted``."""
    if not len(postings.terms):
        return
    term = queries.term[queries.first[wanted.start] : queries.first[wanted.stop]]
    owner = np.repeat(np.arange(len(wanted)), np.diff(queries.first[wanted.start : wanted.stop + 1]))
    at = np.minimum(np.searchsorted(postings.terms, term), len(postings.terms) - 1)
    here = postings.terms[at] == term
    high = postings.ends[at]
    low = np.where(at > 0, postings.ends[at - 1], 0)
    waiting = Ranges(postings, np.arange(wanted.start, wanted.stop), owner[here], low[here], high[here])
    while True:
        waiting, _ = waiting.split(best.possible(waiting.query, waiting.bound, waiting.first_doc))
        if not len(waiting.query):
            return
        order = np.lexsort((-waiting.bound, waiting.query))
        heads = run_starts(waiting.query[order])
        next_ones = np.zeros(len(order), bool)
        next_ones[order] = np.arange(len(order)) - np.repeat(heads, np.diff([*heads, len(order)])) < WIDTH
        opened, waiting = waiting.split(next_ones)
        count = np.add.reduceat(opened.high - opened.low, np.cumsum(opened.size) - opened.size)
        small, large = opened.split(count <= SMALL)
        if len(small.query):
            sizes = small.high - small.low
            posting = spread(small.low, sizes)
            owner = np.repeat(np.repeat(np.arange(len(small.query)), small.size), sizes)
            place = owner * len(postings.docs) + postings.doc[posting]
            order = np.argsort(place)
            heads = run_starts(place[order])
            owner, doc = np.divmod(place[order][heads], len(postings.docs))
            best.add(small.query[owner], np.add.reduceat(postings.value[posting[order]], heads), postings.docs[doc])
        if len(large.query):
            heads = np.cumsum(large.size) - large.size
            doc = postings.doc[np.maximum.reduceat(large.largest, heads) & ((1 << PLACE_BITS) - 1)]
            cut = np.searchsorted(postings.key, postings.term[large.low] * len(postings.docs) + np.repeat(doc, large.size))
            near = np.minimum(cut, len(postings.doc) - 1)
            found = (cut < large.high) & (postings.doc[near] == np.repeat(doc, large.size))
            best.add(large.query, np.add.reduceat(np.where(found, postings.value[near], 0), heads), postings.docs[doc])
            owner = np.repeat(np.arange(len(large.query)), large.size)
            for low, high in ((large.low, cut), (cut + found, large.high)):
                waiting.with_more(Ranges(postings, large.query, owner, low, high))


def _search(segments: DataFrame, queries: Queries, k: int, group: int = 512) -> DataFrame:
    """The best documents of each partition of segments for a block of queries: (item_id, doc_id, score)."""
    held = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n)
    totals = segments.agg(F.sum(F.size(F.filter("sizes", lambda n: n > 0))), F.sum(held)).first()
    documents, length = totals[0] or 0, totals[1] or 0
    holders = segments.select(F.inline(F.arrays_zip("terms", "holders"))).groupBy("terms").agg(F.sum("holders").alias("n")).collect()
    weights = np.zeros(len(queries.terms), np.int64)
    for row in holders:
        weights[row["terms"]] = math.floor(1000 * math.log((2 * documents + 2) / (2 * row["n"] + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best.empty(len(queries.ids), k)
        for batch in batches:
            for at in range(len(batch)):
                postings = Postings({name: batch[name][at] for name in batch.schema.names}, weights, documents, max(1, length))
                for low in range(0, len(queries.ids), group):
                    search_segment(postings, queries, range(low, min(low + group, len(queries.ids))), best)
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in (queries.ids[best.query], best.doc, best.score)], ["item_id", "doc_id", "score"])

    return segments.mapInArrow(run, "item_id long, doc_id long, score long")


def top_rows(scores: DataFrame, k: int, parts: int = 64) -> DataFrame:
    """The ``k`` highest scores of each item with their rank; equal scores by ascending doc_id. No item is ranked whole in one task."""
    order = [F.desc("score"), "doc_id"]
    part = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(parts))).orderBy(*order)
    best = scores.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k)
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).where(F.col("rank") <= k)


def search_documents(documents: DataFrame, items: DataFrame, k: int = 50, block_bytes: int = 16 << 20) -> DataFrame:
    """The ``k`` best documents for each item: (item_id, rank, doc_id, score), scores above 0 only.

    Terms are runs of ASCII letters, digits and other characters above U+007F; A-Z count as a-z. A rare term counts
    more, further occurrences in a document add less and less, and so does a term in a long document; all in whole numbers.
    Items with an equal item_id are one item with the terms of all their texts. Rows with a null id, null texts and items
    without known terms give nothing; repeated documents are ranked one by one, and an empty table gives no rows.
    Terms are compared by 64-bit hashes. Items are taken in blocks of about ``block_bytes`` bytes of text, each of which reads the documents once.
    """
    texts = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).dropna()
    texts = texts.groupBy("item_id").agg(F.concat_ws(" ", F.collect_set("text")).alias("text"))
    found, block, size = None, [], 0

    def searched() -> DataFrame:
        queries = Queries.of(block)
        scores = _search(stored(build_segments(documents, queries.terms), "segments"), queries, k)
        return scores if found is None else found.union(scores)

    for row in texts.toLocalIterator():
        block.append(tuple(row))
        size += len(row["text"])
        if size > block_bytes:
            found, block, size = searched(), [], 0
    if block or found is None:
        found = searched()
    return top_rows(found, k).select("item_id", F.col("rank").cast("int"), "doc_id", "score")
