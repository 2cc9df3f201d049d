"""Best-fit packing of tokenised documents into fixed-length training sequences.

Packing depends only on how many pieces have each length, a table of at most one row per
length whatever the corpus size. The plan is made on that table: Martello and Toth's dominance reduction
fixes sequences that no other choice can beat, best fit places the rest. Spark then numbers the pieces of
each length and looks up their places.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window, functions as F

from candela.llm.tables import stored
from candela.llm.tokens import read_vocabulary, shared_encoder

#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_DOCUMENT = 2
#: Texts that the vocabulary encodes as one id wherever they stand.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The byte-level BPE vocabulary as rank lines; the folder defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def make_encoder(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks={base64.b64decode(word): int(rank) for word, rank in pairs}, special_tokens=SPECIAL_TOKENS)


def token_pieces(documents: DataFrame, ranks: bytes, vocabulary: bytes, capacity: int = 1024) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of each document's token ids and the end id.

    A document of more than ``capacity`` ids is cut into pieces of ``capacity`` ids, of which the first may be shorter. A
    null text counts as empty: its only id is the end id. The checksum is over little-endian unsigned 32-bit ids.
    ``vocabulary`` is the same vocabulary with its merges, for texts that the fast encoder gives up on, such as
    those with a million spaces in a row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = make_encoder(ranks)

        def encode(text: str) -> list[int]:
            try:
                return encoder.encode(text, allowed_special="all")
            except ValueError:
                return np.frombuffer(shared_encoder(vocabulary).encode([text])[0], "<u4").tolist()

        for batch in batches:
            rows = []
            for at, text in enumerate(batch["text"]):
                ids = np.array([*encode(text.as_py() or ""), END_OF_DOCUMENT], "<u4")
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                rows += [(at, piece, low, high - low, zlib.crc32(ids[low:high].tobytes())) for piece, (low, high) in enumerate(zip(cuts, cuts[1:], strict=False))]
            at, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.record_batch({"doc_id": batch["doc_id"].take(pa.array(at)), "piece": piece.astype(np.int32), "start": start, "length": length, "ids_crc32": crc})

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _larger_sum_possible(sizes: list[int], above: int, most: int) -> bool:
    """Whether pieces of the given sizes, each used any number of times, can add up to more than ``above`` and at most ``most``."""
    sums = 1
    for size in sizes:
        step = size
        while step <= most:
            sums |= sums << step
            step *= 2
        sums &= (1 << (most + 1)) - 1
    return sums >> (above + 1) != 0


def plan_sequences(counts: dict[int, int], capacity: int = 1024) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as (lengths in order, how many such sequences) for ``counts`` pieces of each length.

    Dominance reduction: a piece with its largest partner is fixed if no set of other pieces
    fills the space beside it better, for then any packing can be changed to hold this pair
    without using more sequences. This repeats until nothing is fixed. What remains goes, longest
    first, to the fullest sequence with room.
    """
    left = Counter({size: n for size, n in counts.items() if n})
    plan: list[tuple[tuple[int, ...], int]] = []
    fixed = True
    while fixed:
        fixed = False
        for size in sorted(left, reverse=True):
            while left[size]:
                room = capacity - size
                partners = [s for s, n in left.items() if s <= room and n > (s == size)]
                best = max(partners, default=0)
                if partners and best < room and _larger_sum_possible(partners, best, room):
                    break
                n = left[size] if not partners else left[size] // 2 if best == size else min(left[size], left[best])
                plan.append(((size, best) if partners else (size,), n))
                left[size] -= n
                if partners:
                    left[best] -= n
                fixed = True
        left = +left
    rooms: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for size in sorted(left, reverse=True):
        n = left[size]
        while n:
            room = min((r for r in rooms if r >= size), default=capacity)
            held, sequences = rooms[room].pop() if room in rooms else ((), max(1, n // (capacity // size)))
            if room in rooms and not rooms[room]:
                del rooms[room]
            each = min(room // size, n)
            used = min(sequences, n // each)
            if used < sequences and held:
                rooms.setdefault(room, []).append((held, sequences - used))
            rooms.setdefault(room - each * size, []).append((held + (size,) * each, used))
            n -= each * used
    return plan + [entry for entries in rooms.values() for entry in entries]


def pack_pieces(pieces: DataFrame, capacity: int = 1024, parts: int | None = None) -> DataFrame:
    """Add sequence_id and offset to each row of ``pieces``, by its length.

    Pieces of one length are interchangeable. They are numbered in ``parts`` parts (by default one per shuffle
    partition), so a length that very many pieces have is spread over tasks. An empty table gives no rows.
    """
    parts = parts or int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)).cast("int"))
    sizes = dealt.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    before = sizes.select("length", "_part", (F.sum("_n").over(Window.partitionBy("length").orderBy("_part")) - F.col("_n")).alias("_before"))
    plan = plan_sequences({r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}, capacity)
    used, slots, sequence = Counter(), [], 0
    for lengths, n in plan:
        offset = 0
        for length in lengths:
            slots.append((length << 44 | used[length], sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    slots.sort()
    first, sequences, offsets = np.array(slots, np.int64).reshape(-1, 3).T
    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = (batch["length"].to_numpy() << 44) | batch["_rank"].to_numpy()
            slot = np.searchsorted(first, key, "right") - 1
            columns = {c: batch[c] for c in names}
            yield pa.record_batch({**columns, "sequence_id": sequences[slot] + key - first[slot], "offset": offsets[slot]})

    number = F.row_number().over(Window.partitionBy("length", "_part").orderBy("doc_id", "piece"))
    ranked = dealt.withColumn("_number", number).join(before, ["length", "_part"]).withColumn("_rank", F.col("_before") + F.col("_number") - 1)
    schema = ", ".join(f"`{c}` {kind}" for c, kind in pieces.dtypes)
    return ranked.select(*pieces.columns, F.col("_rank").cast("long")).mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None, capacity: int = 1024) -> DataFrame:
    """Tokenise whole documents and pack them into few sequences: one row per piece, see token_pieces and pack_pieces."""
    return pack_pieces(stored(token_pieces(documents, read_ranks(tokenizer_dir), read_vocabulary(tokenizer_dir), capacity), "pieces"), capacity)
