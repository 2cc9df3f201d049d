"""SimHash near-duplicates: fingerprints and a binary-trie self-join."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from candela.llm.components import connected_components, spanning_links
from candela.llm.tables import split_hot_groups, stored

PAIRS_AT_ONCE = 1 << 19


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """64-bit SimHash of a text; 0 for a text without words.

    A-Z count as a-z, words are runs of non-space bytes, and every shingle of
    ``shingle_words`` words counts as often as it occurs (a shorter text is one
    shingle). A bit is set if more than half of the shingle hashes have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[i:j], 42) for i, j in zip(starts[:last].tolist(), ends[-last:].tolist(), strict=True)), np.uint64, last)
    ones = np.zeros(64, np.int64)
    for low in range(0, last, 1 << 16):
        ones += np.unpackbits(hashes[low : low + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > last).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint as a long) of each document's whole text; null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py() or b"", shingle_words) for t in batch["text"]), np.uint64, len(batch))
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": pa.array(prints.view(np.int64))})

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, fingerprint long")


def trie_links(values: np.ndarray, groups: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of values that differ in at most ``budget`` bits, by a self-join of binary tries.

    ``values`` are unsigned 64-bit integers, distinct and ascending inside each run
    of equal ``groups``; each run is one trie. A trie node is a range of
    the sorted values that share their leading bits. Pairs of nodes go down together: equal
    branches keep their count of differing bits, unequal ones add one, and a pair is pruned once its
    count exceeds the budget. Two nodes of one value each are compared at once. Returned
    links are enough to connect everything that is linked, so dense groups stay small.
    """
    edges = np.flatnonzero(np.diff(groups)) + 1
    low, high = np.concatenate(([0], edges)), np.concatenate((edges, [len(values)]))
    keep = high - low > 1
    low, high = low[keep], high[keep]
    work = [(0, low, high, low, high, np.zeros(len(low), np.int8))]
    found_a, found_b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while work:
        bit, a0, a1, b0, b1, wrong = work.pop()
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():
            x, y = a0[single], b0[single]
            close = (np.bitwise_count(values[x] ^ values[y]) <= budget) & (x != y)
            found_a.append(x[close])
            found_b.append(y[close])
            if sum(map(len, found_a)) > max(PAIRS_AT_ONCE, 2 * len(values)):
                x, y = spanning_links(np.concatenate(found_a), np.concatenate(found_b), len(values))
                found_a, found_b = [x], [y]
            a0, a1, b0, b1, wrong = (v[~single] for v in (a0, a1, b0, b1, wrong))
        if bit == 64 or not len(a0):
            continue
        if len(a0) > PAIRS_AT_ONCE:
            half = len(a0) // 2
            work += [(bit, *(v[:half] for v in (a0, a1, b0, b1, wrong))), (bit, *(v[half:] for v in (a0, a1, b0, b1, wrong)))]
            continue
        shift = np.uint64(63 - bit)
        ones = np.concatenate(([0], np.cumsum((values >> shift) & np.uint64(1), dtype=np.int64)))
        a, b = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])  # where the one-branches begin
        same = a0 == b0
        parts = [(a0, a, b0, b, wrong), (a, a1, b, b1, wrong), (a0, a, b, b1, wrong + 1), (a[~same], a1[~same], b0[~same], b[~same], wrong[~same] + 1)]
        parts = [np.concatenate(x) for x in zip(*parts, strict=True)]
        alive = (parts[1] > parts[0]) & (parts[3] > parts[2]) & (parts[4] <= budget) & ((parts[0] != parts[2]) | (parts[1] - parts[0] > 1))
        work.append((bit + 1, *(x[alive] for x in parts)))
    return spanning_links(np.concatenate(found_a), np.concatenate(found_b), len(values))


def _blocks(n: int) -> list[int]:
    """Bit masks that cut 64 bits into n nearly equal blocks."""
    cuts = [round(64 * i / n) for i in range(n + 1)]
    return [((1 << (high - low)) - 1) << low for low, high in zip(cuts, cuts[1:], strict=False)]


def near_fingerprints(prints: DataFrame, max_bits: int = 4, equal_blocks: int = 2, max_group: int = 4096) -> DataFrame:
    """Links (a, b) between ids whose fingerprints differ in at most ``max_bits`` bits.

    ``prints`` holds (id, fingerprint), fingerprints distinct. With max_bits + equal_blocks
    blocks, two close fingerprints agree in at least ``equal_blocks`` whole blocks,
    so each choice of that many blocks makes one table of tries keyed by those bits,
    and no close pair is missed. More equal blocks mean more tables and
    smaller tries. Tries of more than ``max_group`` values are joined in parts.
    """
    masks = [sum(chosen) for chosen in combinations(_blocks(max_bits + equal_blocks), equal_blocks)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    tables = F.array(*[F.struct(F.lit(i).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])
    keyed = prints.select("id", "fingerprint", F.explode(tables).alias("k")).select("id", "fingerprint", F.xxhash64("k.t", "k.bits").alias("trie"))
    units = split_hot_groups(keyed, ["trie"], "id", max_group).select(
        F.xxhash64("trie", "part_a", "part_b").alias("trie"), "fingerprint", "id")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((3, 0), np.int64)

        def links(rows: np.ndarray) -> pa.RecordBatch:
            rows = rows[:, np.lexsort((rows[1].view(np.uint64), rows[0]))]
            a, b = trie_links(rows[1].view(np.uint64), rows[0], max_bits)
            return pa.record_batch({"a": rows[2][a], "b": rows[2][b]})

        for batch in batches:
            rest = np.concatenate((rest, np.stack([batch[c].to_numpy() for c in ("trie", "fingerprint", "id")])), axis=1)
            if rest.shape[1] >= PAIRS_AT_ONCE and rest[0, 0] != rest[0, -1]:
                whole = int(np.searchsorted(rest[0], rest[0, -1]))  # the last trie may go on in the next batch
                yield links(rest[:, :whole])
                rest = rest[:, whole:]
        if rest.shape[1]:
            yield links(rest)

    return units.repartition("trie").sortWithinPartitions("trie").mapInArrow(join, "a long, b long")


def simhash_groups(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Near-duplicate groups, one row per input row: (doc_id, fingerprint as 16 hex digits, component_id).

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits;
    component_id is the smallest doc_id reachable over links, itself included. Documents without words (null, empty)
    share the fingerprint zero and are linked like others. Rows with a null doc_id have a null component. An empty table gives no rows.
    """
    prints = stored(fingerprints(documents, shingle_words), "simhash")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).where("id is not null")
    components = connected_components(near_fingerprints(distinct, max_bits))
    groups = distinct.join(components, distinct["id"] == components["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(groups, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def one_per_group(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group, with the columns it had.

    Of repeated rows of one doc_id one stays. Rows with a null doc_id all stay.
    """
    groups = simhash_groups(documents, shingle_words, max_bits)
    chosen = stored(groups.where("doc_id = component_id").select("doc_id").distinct(), "kept")
    named = documents.where("doc_id is not null").join(chosen, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.union(documents.where("doc_id is null")).select(*documents.columns)
