"""Byte-level BPE ids of whole texts, and texts from ids: propose, verify, and merge only where that fails.

A text is split into words, and each new word of a batch gets a proposal: from its start, always the longest token
that fits. Merging would give exactly these tokens if no merge ever crosses a border between two of them, which
depends on each adjacent pair alone. Array operations test all pairs of the batch together. Only words
with a failing pair are merged rank by rank. Words seen before are looked up.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, functions as F
from tokenizers.pre_tokenizers import ByteLevel

#: How byte-level vocabularies split a text before merging.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: The same for texts of ASCII characters only, which the standard library splits faster.
ASCII_SPLIT = re.compile(r"""'(?:[stmd]|re|ve|ll)| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+""", re.ASCII)
PIECE_CHARS = 1 << 19
SLICE_CHARS = 2 << 20
#: New words are encoded in portions of this size, and at the latest when so many words wait for them.
PORTION, WAITING = 30_000, 400_000
CACHED_WORDS = 200_000
NEVER = np.iinfo(np.int64).max


def read_vocabulary(tokenizer_dir: str | None = None) -> bytes:
    """The vocabulary file byte_bpe_50k.json; the folder defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        return file.read()


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable ones themselves, then those from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=1)
def token_texts(file: bytes) -> list[bytes]:
    """The bytes of each token of a vocabulary file, by id."""
    content, letters = json.loads(file), byte_letters()
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    names = content["model"]["vocab"] | special
    words = [b""] * (max(names.values()) + 1)
    for name, token in names.items():
        words[token] = name.encode() if name in special else bytes(letters[c] for c in name)
    return words


def decode(ids: bytes, words: list[bytes]) -> str:
    """The text of packed ids; bytes that are no UTF-8 become U+FFFD."""
    return b"".join(map(words.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


class Vocabulary:
    """Tokens, and the merge that makes each of them.

    ``rank[t]`` is the merge's place in the order of merges, -1 for single bytes; ``left[t]`` and ``right[t]`` are its parts.
    """

    def __init__(self, file: bytes):
        content = json.loads(file)
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        names = content["model"]["vocab"]
        self.words = token_texts(file)
        self.byte = np.array([names[c] for c in sorted(letters, key=letters.get)])
        self.rank = np.full(len(self.words), -1)
        self.left, self.right = np.zeros_like(self.rank), np.zeros_like(self.rank)
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in content["model"]["merges"]]
        parts = np.array([(names[a], names[b], names[a + b]) for a, b in pairs])
        made = parts[:, 2]
        self.rank[made], self.left[made], self.right[made] = np.arange(len(parts)), parts[:, 0], parts[:, 1]
        keys = parts[:, 0] << 32 | parts[:, 1]
        self.order = np.argsort(keys)
        self.keys, self.made = keys[self.order], made[self.order]
        # A token whose own bytes merge otherwise is never the result of merging.
        sound = np.ones(len(self.words), bool)
        sound[made] = self.compatible(parts[:, 0], parts[:, 1], 2 * np.arange(len(parts)))
        for token in made:  # parts come before what is made of them
            sound[token] &= sound[self.left[token]] and sound[self.right[token]]
        self._build_trie([int(t) for t in (*self.byte, *made) if sound[t]])

    def _build_trie(self, tokens: list[int]) -> None:
        """Nodes are prefixes of tokens; edge[i], a node and a byte, leads to target[i]; ending[node] is the token that ends there or -1."""
        edges, ending = {}, [-1]
        for token in tokens:
            word, node = self.words[token], 0
            for byte in word:
                following = edges.get(node << 8 | byte)
                if following is None:
                    following = edges[node << 8 | byte] = len(ending)
                    ending.append(-1)
                node = following
            ending[node] = token
        self.edge = np.array(sorted(edges))
        self.target = np.array([edges[e] for e in self.edge.tolist()])
        self.ending = np.array(ending)
        # The node after each pair of bytes, or -1: most walks end here.
        self.second = np.full(1 << 16, -1)
        first = self.target[:256]
        pairs = np.flatnonzero(np.isin(self.edge >> 8, first))
        byte = np.zeros(len(ending), np.int64)
        byte[first] = self.edge[:256]
        self.second[byte[self.edge[pairs] >> 8] << 8 | self.edge[pairs] & 255] = self.target[pairs]

    def merge_rank(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rank, result) of merging each pair; the rank is NEVER where there is no such merge."""
        key = a.astype(np.int64) << 32 | b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.order[at], NEVER), self.made[at]

    def compatible(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether merging the bytes of a and b together gives just a and b, for each pair.

        Undoes the merges of both sides, latest first, and asks at each step whether the two tokens then at the border would
        have merged with each other first. Of equal merges the left one comes first; hence times are twice the
        rank, plus one for the right side. ``until`` limits the question to merges before that time.
        """
        good = np.ones(len(a), bool)
        at, until = np.arange(len(a)), np.full(len(a), NEVER) if until is None else until
        while len(at):
            rank, _ = self.merge_rank(a, b)
            crossed = (rank < NEVER) & (2 * np.minimum(rank, len(self.keys)) < until)
            good[at[crossed]] = False
            time_a, time_b = self.rank[a], self.rank[b]
            go = ~crossed & (np.maximum(time_a, time_b) >= 0)
            at, a, b, time_a, time_b = at[go], a[go], b[go], time_a[go], time_b[go]
            undo_a = time_a > time_b
            until = np.where(undo_a, 2 * time_a, 2 * time_b + 1)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return good

    def propose(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words one after the other, each the longest that fits, and how many each word has."""
        data = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.array([len(w) for w in words])
        ends = np.cumsum(lengths)
        stop = np.repeat(ends, lengths)
        longest, token = np.ones(len(data), np.int64), self.byte[data]
        start = np.flatnonzero(stop[:-1] == stop[1:])
        node, depth = self.second[data[start].astype(np.int64) << 8 | data[start + 1]], 2
        start, node = start[node >= 0], node[node >= 0]
        ends_here = self.ending[node] >= 0
        longest[start[ends_here]], token[start[ends_here]] = 2, self.ending[node[ends_here]]
        inside = start + 2 < stop[start]
        start, node = start[inside], node[inside]
        while len(start):
            step = node << 8 | data[start + depth]
            at = np.minimum(np.searchsorted(self.edge, step), len(self.edge) - 1)
            go = self.edge[at] == step
            start, node, depth = start[go], self.target[at[go]], depth + 1
            ends_here = self.ending[node] >= 0
            longest[start[ends_here]], token[start[ends_here]] = depth, self.ending[node[ends_here]]
            inside = start + depth < stop[start]
            start, node = start[inside], node[inside]
        places, sizes, jumps = [], [], longest.tolist()
        at = 0
        for end in ends.tolist():
            before = len(places)
            while at < end:
                places.append(at)
                at += jumps[at]
            sizes.append(len(places) - before)
        return token[places], np.array(sizes)

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """Tokens of words by merging: in every word the pair of the lowest rank, from the left, until none is left."""
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        tokens = self.byte[np.frombuffer(b"".join(words), np.uint8)]
        done: dict[int, np.ndarray] = {}

        def ranks(at: np.ndarray) -> np.ndarray:
            """Rank of the merge of each given token with the next one in its word."""
            following = np.minimum(at + 1, len(tokens) - 1)
            rank, _ = self.merge_rank(tokens[at], tokens[following])
            return np.where((following > at) & (owner[following] == owner[at]), rank, NEVER)

        rank = ranks(np.arange(len(tokens)))
        while len(tokens):
            heads = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            sizes = np.diff([*heads, len(tokens)])
            lowest = np.repeat(np.minimum.reduceat(rank, heads), sizes)
            finished = lowest == NEVER
            if finished.any():
                for head, size in zip(heads[finished[heads]], sizes[finished[heads]], strict=True):
                    done[int(owner[head])] = tokens[head : head + size]
                tokens, owner, rank = tokens[~finished], owner[~finished], rank[~finished]
                continue
            chosen = rank == lowest
            # In a run of one repeated token, every second pair merges.
            place = np.arange(len(tokens))
            first = np.maximum.accumulate(np.where(chosen & ~np.concatenate(([False], chosen[:-1])), place, 0))
            chosen &= (place - first) % 2 == 0
            merged = np.flatnonzero(chosen)
            tokens = tokens.copy()
            tokens[merged] = self.merge_rank(tokens[merged], tokens[merged + 1])[1]
            stay = np.ones(len(tokens), bool)
            stay[merged + 1] = False
            tokens, owner, rank = tokens[stay], owner[stay], rank[stay]
            now = merged - np.arange(len(merged))
            touched = np.unique(np.concatenate((now, now[now > 0] - 1)))
            rank[touched] = ranks(touched)
        return [done.get(i, np.empty(0, np.int64)) for i in range(len(words))]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, packed as little-endian unsigned 32-bit integers."""
        if not words:
            return []
        tokens, sizes = self.propose(words)
        owner = np.repeat(np.arange(len(words)), sizes)
        pairs = np.flatnonzero(owner[1:] == owner[:-1])
        fails = np.unique(owner[pairs[~self.compatible(tokens[pairs], tokens[pairs + 1])]])
        packed = tokens.astype("<u4").tobytes()
        ends = np.cumsum(sizes) * 4
        out = [packed[end - 4 * size : end] for end, size in zip(ends.tolist(), sizes.tolist(), strict=True)]
        for word, ids in zip(fails.tolist(), self.merge([words[i] for i in fails]), strict=True):
            out[word] = ids.astype("<u4").tobytes()
        return out


class KnownWords(dict):
    """Packed ids by word. ``latest`` holds the words of the current texts that came after the table was full."""

    latest: dict[str | bytes, bytes] = {}

    def __missing__(self, word: str | bytes) -> bytes:
        return self.latest[word]


class Encoder:
    """Encodes texts with a vocabulary and remembers the words it has seen, up to a fixed number."""

    def __init__(self, file: bytes):
        self.vocabulary = Vocabulary(file)
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.vocabulary.special)) + ")") if self.vocabulary.special else None
        self.letters = byte_letters()
        self.known = KnownWords((name, np.array([token], "<u4").tobytes()) for name, token in self.vocabulary.special.items())
        self.assigned: set[str] = set()

    def _split(self, text: str) -> list[str | bytes]:
        """The words of a text. Characters that Unicode has added lately are letters to some libraries only, so
        the tokenizer's own splitter then decides; its words are bytes."""
        if text.isascii():
            return ASCII_SPLIT.findall(text)
        new = set(text) - self.assigned
        if any(unicodedata.category(c) == "Cn" for c in new):
            return [bytes(self.letters[c] for c in word) for word, _ in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)]
        self.assigned |= new
        return SPLIT.findall(text)

    def _pieces(self, text: str) -> Iterator[list[str | bytes]]:
        """Words of the text, piece by piece. Pieces end where a single space begins a word."""
        for part in self.special.split(text) if self.special else [text]:
            if self.special and part in self.vocabulary.special:
                yield [part]
                continue
            low = 0
            while low < len(part):
                cut = min(low + PIECE_CHARS, len(part))
                while 0 < cut < len(part) and (part[cut] != " " or part[cut - 1].isspace() or part[cut + 1 : cut + 2].isspace() or cut + 1 == len(part)):
                    cut = part.find(" ", cut + 1)
                cut = cut if cut > 0 else len(part)
                yield self._split(part[low:cut])
                low = cut

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The packed ids of each text."""
        out, waiting, size = [], [], 0
        for text in texts:
            out.append([])
            for words in self._pieces(text):
                try:
                    out[-1].append(b"".join(map(self.known.__getitem__, words)))
                except KeyError:
                    waiting.append((out[-1], len(out[-1]), words))
                    out[-1].append(b"")
                    size += len(words)
                    if size > WAITING:
                        self._encode_waiting(waiting)
                        waiting, size = [], 0
        self._encode_waiting(waiting)
        return [b"".join(parts) for parts in out]

    def _encode_waiting(self, waiting: list[tuple[list[bytes], int, list[str | bytes]]]) -> None:
        """Encode word lists with new words, each into its place in a list of packed ids."""
        new = [w for w in set().union(*(words for _, _, words in waiting)) if w not in self.known]
        packed = []
        for low in range(0, len(new), PORTION):
            packed += self.vocabulary.encode_words([w if isinstance(w, bytes) else w.encode() for w in new[low : low + PORTION]])
        room = max(0, CACHED_WORDS - len(self.known))
        self.known.latest = dict(zip(new[room:], packed[room:], strict=True))
        self.known.update(zip(new[:room], packed, strict=False))
        for parts, at, words in waiting:
            parts[at] = b"".join(map(self.known.__getitem__, words))
        self.known.latest = {}


@lru_cache(maxsize=1)
def shared_encoder(vocabulary: bytes) -> Encoder:
    """One encoder per Python process, so that later tasks find the words that earlier ones met."""
    return Encoder(vocabulary)


def _in_slices(values: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes each."""
    low, held = 0, 0
    for at, length in enumerate(pc.binary_length(values).to_pylist()):
        held += length or 0
        if held > size:
            yield low, at + 1
            low, held = at + 1, 0
    if low < len(values):
        yield low, len(values)


def _with_column(df: DataFrame, source: str, target: str, kind: str, make) -> DataFrame:
    """Add ``target``, made from slices of ``source`` by the function that ``make()`` gives in each task."""
    names = [c for c in df.columns if c != target]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for low, high in _in_slices(batch.column(len(names)), SLICE_CHARS):
                part = batch.slice(low, high - low)
                new = pa.array(function(part.column(len(names)).to_pylist()), pa.binary() if kind == "binary" else pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], new], [*names, target])

    schema = ", ".join(f"`{field.name.replace('`', '``')}` {field.dataType.simpleString()}" for field in df.select(*names).schema)
    return df.select(*names, F.col(source).alias("_source")).mapInArrow(run, f"{schema}, `{target}` {kind}")


def encode_texts(documents: DataFrame, vocabulary: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add each text's token ids as one binary value of little-endian unsigned 32-bit integers.

    ``vocabulary`` is the content of a vocabulary file, see read_vocabulary. Ids are those of the tokenizers library without
    added special tokens; a special token's own text gets its id. A null text counts as empty and has no ids. Texts of any
    length are encoded whole; other columns stay, and one named like ``ids`` is replaced.
    """

    def make():
        encoder = shared_encoder(vocabulary)
        return lambda texts: encoder.encode(t or "" for t in texts)

    return _with_column(documents, text, ids, "binary", make)


def decode_texts(tokens: DataFrame, vocabulary: bytes, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that packed ids stand for, special tokens included. Null ids give an empty text."""

    def make():
        words = token_texts(vocabulary)
        return lambda values: [decode(v or b"", words) for v in values]

    return _with_column(tokens, ids, text, "string", make)
