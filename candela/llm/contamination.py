"""Benchmark items in training text: rare word pairs as seeds, then Smith-Waterman alignment.

An alignment that reaches an item's limit holds a known least number of the item's close word pairs: words
that follow each other, with at most one other word between them. So whichever close pairs of an item are left
out of the search, a copy still holds some of the others. Each slice of texts searches for the pairs that are
rarest in that slice, which keeps common phrases out of the search without losing a copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from candela.llm.tables import run_starts, stored
from candela.llm.words import ALPHANUMERIC, WordTable, hash_runs, word_tables

MATCH, MISMATCH, GAP = 2, -1, 1
LEAST_MATCHES = 3  # an alignment needs the score of this many matching words, or of the whole item if that is shorter
SEEDS_IN_COPY = 3
PORTION = 1 << 21  # seed hits, and cells of aligned passages, that are handled together
_FILTER_BITS = 22


def close_pairs(words: np.ndarray) -> np.ndarray:
    """A hash of each word with the next one, and with the one after that: an array (2, words). The last words have none (0)."""
    pairs = np.zeros((2, len(words)), np.uint64)
    for apart in (1, 2):
        pairs[apart - 1, :-apart] = words[:-apart] * np.uint64(0x9E3779B97F4A7C15) + words[apart:]
    return pairs


@dataclass
class Items:
    """A block of benchmark items and their close pairs.

    Item i has the words words[first[i]:first[i + 1]]. pairs[:, w] are the numbers, in ``known``, of the close pairs
    that begin at word w, or -1.
    """

    ids: np.ndarray
    first: np.ndarray
    words: np.ndarray
    least: np.ndarray  # the lowest score of a copy
    known: np.ndarray  # sorted distinct hashes of close pairs
    pairs: np.ndarray
    maybe: np.ndarray  # whether any known pair has these leading bits

    @staticmethod
    def of(ids: list[int], texts: list[str], min_score: float) -> Items:
        tables = [t for _, t in word_tables(pa.array(texts, pa.string()), ALPHANUMERIC, fold_case=True)]
        sizes = np.concatenate([t.counts for t in tables])
        first = np.concatenate(([0], np.cumsum(sizes)))
        words = np.concatenate([t.hashes for t in tables])
        least = np.maximum(np.ceil(MATCH * sizes * min_score - 1e-9), MATCH * np.minimum(sizes, LEAST_MATCHES)).astype(np.int64)
        hashes, left = close_pairs(words), np.repeat(first[1:], sizes) - np.arange(len(words))
        inside = np.stack([left > 1, left > 2])
        known, number = np.unique(hashes[inside], return_inverse=True)
        pairs = np.full(hashes.shape, -1)
        pairs[inside] = number
        maybe = np.zeros(1 << _FILTER_BITS, bool)
        maybe[known >> np.uint64(64 - _FILTER_BITS)] = True
        return Items(np.array(ids, np.int64), first, words, least, known, pairs, maybe)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place in the text, pair number) of each known close pair in a text, sorted by pair number."""
        places, numbers = [], []
        for hashes in close_pairs(words) if len(self.known) else []:
            at = np.flatnonzero(self.maybe[hashes >> np.uint64(64 - _FILTER_BITS)])
            number = np.minimum(np.searchsorted(self.known, hashes[at]), len(self.known) - 1)
            same = self.known[number] == hashes[at]
            places.append(at[same])
            numbers.append(number[same])
        place, number = np.concatenate([*places, np.empty(0, np.int64)]), np.concatenate([*numbers, np.empty(0, np.int64)])
        order = np.argsort(number, kind="stable")
        return place[order], number[order]


def align(passages: np.ndarray, item: np.ndarray) -> np.ndarray:
    """Best Smith-Waterman local score of each row of ``passages`` with an item, as a share of a full match.

    ``item`` holds the words of one item for all rows, or one item of the same length for each row.
    """
    steps = GAP * np.arange(passages.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(passages), passages.shape[1] + 1), np.int32)
    best = np.zeros(len(passages), np.int32)
    for word in np.atleast_2d(item).T:
        new = np.zeros_like(row)
        np.maximum(row[:, :-1] + np.where(passages == word[:, None], np.int32(MATCH), np.int32(MISMATCH)), row[:, 1:] - GAP, out=new[:, 1:])
        np.maximum(new, 0, out=new)
        row = np.maximum.accumulate(new + steps, axis=1) - steps  # gaps of any length in the item
        best = np.maximum(best, row.max(1))
    return best / (MATCH * item.shape[-1])


def _spread(low: np.ndarray, count: np.ndarray) -> np.ndarray:
    """low[0], low[0] + 1, ... (count[0] numbers), then the same from low[1], and so on."""
    return np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())


def _rarest(items: Items, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(words of the items whose close pairs are the seeds, seeds of each item), given how often each pair occurs.

    A copy holds close pairs from at least ``needed`` places of its item. So it holds at least SEEDS_IN_COPY of any
    choice that leaves out needed - SEEDS_IN_COPY places (all of them, if fewer are needed).
    """
    sizes = np.diff(items.first)
    needed = -(-items.least // MATCH) - 1
    count = np.where(sizes > 2, sizes - 1 - needed + np.minimum(needed, SEEDS_IN_COPY), 0)
    common = np.append(times, 0)[items.pairs].sum(0)
    common[items.first[1:][sizes > 0] - 1] = np.iinfo(np.int64).max  # the last word begins no pair
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((common, owner))
    return order[np.arange(len(order)) - items.first[owner] < count[owner]], count


def _windows(items: Items, table: WordTable) -> Iterator[tuple[np.ndarray, ...]]:
    """(item, document, first word, highest possible score) of each passage that may hold a copy; all passages of an item together.

    A seed at word t of a text and word i of an item lies on the diagonal t - i. The diagonals of one alignment differ by
    no more than the score that it may lose, so each alignment lies inside one of the overlapping passages.
    """
    place, number = items.find(table.hashes)
    begin = np.searchsorted(number, np.arange(len(items.known) + 1))
    times = np.diff(begin)
    seeds, count = _rarest(items, times)
    sizes = np.diff(items.first)
    item = np.searchsorted(items.first, seeds, "right") - 1
    apart = 4 * int(sizes.max(initial=0)) + 8  # documents lie so far apart that no passage reaches two of them
    starts = table.first[:-1] + apart * np.arange(1, len(table.first))
    place = place + apart * (1 + np.searchsorted(table.first, place, "right") - 1)
    width = MATCH * sizes - items.least + 1
    slots = (len(table.hashes) + apart * (len(table.first) + 1)) // width + 3
    hits = np.append(times, 0)[items.pairs[:, seeds]]
    total = np.cumsum(np.bincount(item, hits.sum(0), len(sizes)).astype(np.int64))
    for part in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(total // PORTION)) + 1):
        low, high = np.searchsorted(item, [part[0], part[-1] + 1]) if len(part) else (0, 0)
        if not hits[:, low:high].any():
            continue
        base = np.concatenate(([0], np.cumsum(slots[part] * sizes[part])))
        keys = []
        for pair, found in zip(items.pairs[:, seeds[low:high]], hits[:, low:high], strict=True):
            at = place[_spread(begin[pair], found)]
            mine = np.repeat(item[low:high], found)
            word = np.repeat(seeds[low:high], found) - items.first[mine]
            slot = (at - word) // width[mine]
            keys += [base[mine - part[0]] + (slot - back) * sizes[mine] + word for back in (0, 1)]
        keys = np.unique(np.concatenate(keys))
        mine = np.searchsorted(base, keys, "right") - 1
        slot = (keys - base[mine]) // sizes[part[0] + mine]
        heads = run_starts(mine, slot)
        seen = np.diff(np.append(heads, len(keys)))
        mine, slot = mine[heads] + part[0], slot[heads]
        bound = MATCH * (sizes[mine] - count[mine] + seen)
        possible = bound >= items.least[mine]
        mine, slot, bound = mine[possible], slot[possible], np.minimum(bound, MATCH * sizes[mine])[possible]
        start = slot * width[mine]
        owner = np.searchsorted(starts, start + 2 * width[mine] + sizes[mine], "left") - 1
        yield mine, owner, start - starts[owner] + table.first[owner], bound


def _scores(items: Items, table: WordTable, item: np.ndarray, owner: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Alignment score of each passage with its item."""
    scores = np.zeros(len(item), np.int64)
    sizes = np.diff(items.first)[item]
    shapes = np.stack([sizes, items.least[item]])
    order = np.lexsort(shapes)
    for same in np.split(order, run_starts(*shapes[:, order])[1:]):
        if not len(same):
            continue
        size, least = shapes[:, same[0]]
        width = 2 * (MATCH * size - least + 1) + size
        rows = max(1, PORTION // (8 * width))
        for part in np.split(same, np.arange(rows, len(same), rows)):
            index = start[part, None] + np.arange(width)
            inside = (index >= table.first[owner[part], None]) & (index < table.first[owner[part] + 1, None])
            passages = np.where(inside, table.hashes[np.clip(index, 0, len(table.hashes) - 1)], np.uint64(0))
            targets = items.words[items.first[item[part], None] + np.arange(size)]
            scores[part] = np.rint(align(passages, targets) * MATCH * size)
    return scores


def _copies(table: WordTable, items: Items) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(items, documents, scores) of the copies in one slice of texts."""
    sizes = np.diff(items.first)
    short = np.flatnonzero((sizes == 1) | (sizes == 2))
    if len(short):
        whole = np.flatnonzero((table.counts == 1) | (table.counts == 2))
        texts = hash_runs(table.hashes, table.first[whole], table.first[whole + 1])
        order = np.argsort(texts, kind="stable")
        wanted = hash_runs(items.words, items.first[short], items.first[short + 1])
        low, high = (np.searchsorted(texts[order], wanted, side) for side in ("left", "right"))
        yield np.repeat(short, high - low), whole[order[_spread(low, high - low)]], np.ones((high - low).sum())
    for item, owner, start, bound in _windows(items, table):
        order = np.lexsort((-bound, owner, item))
        item, owner, start, bound = item[order], owner[order], start[order], bound[order]
        heads = run_starts(item, owner)
        best = _scores(items, table, item[heads], owner[heads], start[heads])
        group = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(item))))
        open_ = bound > np.maximum(best, items.least[item[heads]] - 1)[group]
        open_[heads] = False
        np.maximum.at(best, group[open_], _scores(items, table, item[open_], owner[open_], start[open_]))
        found = best >= items.least[item[heads]]
        yield item[heads][found], owner[heads][found], best[found] / (MATCH * sizes[item[heads][found]])


def _compare(texts: DataFrame, items: Items) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for low, table in word_tables(batch["text"], ALPHANUMERIC, fold_case=True):
                for item, docs, scores in _copies(table, items):
                    yield pa.record_batch({"doc_id": pa.array(ids[low + docs], pa.int64()), "item_id": items.ids[item], "score": scores})

    return texts.mapInArrow(score, "doc_id long, item_id long, score double")


def _blocks(benchmark: DataFrame, max_bytes: int) -> Iterator[tuple[list[int], list[str]]]:
    ids, texts, size = [], [], 0
    for item_id, text in benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).dropna().toLocalIterator():
        if ids and size + len(text) > max_bytes:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(item_id)
        texts.append(text)
        size += len(text)
    if ids:
        yield ids, texts


def benchmark_copies(documents: DataFrame, benchmark: DataFrame, min_score: float = 0.5, block_bytes: int = 8 << 20) -> DataFrame:
    """Documents that hold a benchmark item, whole or edited: (doc_id, item_id, score).

    score is the best local alignment of the item's words with the text's, as a share of a full match. Every pair of a
    document and an item with a score of at least ``min_score`` is found, the same as by aligning every text with every
    item. The alignment must also score as much as LEAST_MATCHES matching words, or as the whole item if that
    is shorter. Items of one or two words are too short to tell a copy from chance: they are found only where they are
    the whole text. Case and punctuation do not count.

    Items are compared in blocks of about ``block_bytes`` characters, each with all documents, so only one block is in
    memory at a time. Null texts, items without words and rows with a null id match nothing. Repeated rows give
    repeated results, and an empty table gives none. Other columns are not read.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).dropna()
    found = texts.sparkSession.createDataFrame([], "doc_id long, item_id long, score double")
    for ids, items in _blocks(benchmark, block_bytes):
        found = found.union(_compare(texts, Items.of(ids, items, min_score)))
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, **options: float) -> DataFrame:
    """Documents without those that hold a benchmark item, with the columns they had."""
    leaks = stored(benchmark_copies(documents, benchmark, **options).select("doc_id").distinct(), "leaks")
    return documents.join(leaks, "doc_id", "left_anti").select(*documents.columns)
