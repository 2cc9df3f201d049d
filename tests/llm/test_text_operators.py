"""Document operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from candela.llm import contamination, licenses, lines, packing, passages, quality, simhash, toxicity
from candela.llm.components import connected_components
from candela.llm.words import ALPHANUMERIC, word_tables

DOCUMENT = "doc_id long, text string, lang string, score double, n_chars long"


def documents(spark, texts, first=0):
    """Documents with extra columns whose names clash with results."""
    return spark.createDataFrame([(first + i, t, "en", 7.0, len(t or "")) for i, t in enumerate(texts)], DOCUMENT)


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: odd ones, copies, edited copies, shared passages and a very long one."""
    rng = random.Random(3)
    base = [prose(i, 60 + i) for i in range(12)]
    passage = prose(99, 55)
    out = [None, "", "  \n ", "One", "One", "Zwei Wörter", *base, base[0], base[0] + " end", *[f"{prose(200 + i, 20)} {passage}\n{prose(300 + i, 20)}" for i in range(4)]]
    for text in base[:4]:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        out.append(" ".join(words))
    return [*out, "same " * 3000, prose(7, 20_000)]


def test_words_are_those_of_a_plain_split(texts):
    found = []
    for _, table in word_tables(pa.array(texts)):
        found += [bytes(table.data[i:j]) for i, j in zip(table.starts, table.ends, strict=True)]
    assert found == [w for t in texts for w in (t or "").encode().split()]
    (_, table), = word_tables(pa.array(["Ab,cd", "AB cd"]), ALPHANUMERIC, fold_case=True)
    assert table.hashes[:2].tolist() == table.hashes[2:].tolist()


def test_components_are_those_of_a_search(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 460)] + [(5, 5), (None, 3)]
    label = {n: n for pair in links if None not in pair and pair[0] != pair[1] for n in pair}
    for _ in label:
        for a, b in links:
            if a in label and b in label:
                label[a] = label[b] = min(label[a], label[b])
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in got} == label
    assert len(got) == len(label)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_repeated_passages(spark, texts):
    seen, expected = {}, []
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = set()
        for k in range(len(words) - 12):
            if seen.setdefault(tuple(words[k : k + 13]), i) < i:
                gone.update(range(k, k + 13))
        expected.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone)))
    got = passages.without_repeats(documents(spark, texts).repartition(5), buckets=7).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["n_words"], r["n_removed"], bytes(r["kept"])) for r in got] == expected
    assert passages.without_repeats(documents(spark, [])).count() == 0


def test_simhash_groups(spark, texts):
    def plain(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = [plain(t) for t in texts]
    label = list(range(len(texts)))
    for _ in label:
        label = [min(label[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4) for a in prints]
    frame = documents(spark, texts)
    got = simhash.simhash_groups(frame).orderBy("doc_id").collect()
    assert [(r["fingerprint"], r["component_id"]) for r in got] == [(f"{p:016x}", c) for p, c in zip(prints, label, strict=True)]
    kept = simhash.one_per_group(frame.union(frame))
    assert kept.columns == frame.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(label))


def test_hot_tries_are_joined_in_parts(spark):
    rng = np.random.default_rng(4)
    centre = int(rng.integers(1 << 62))
    values = sorted({centre ^ sum(1 << int(b) for b in rng.choice(60, 3, replace=False)) for _ in range(80)})
    links = simhash.near_fingerprints(spark.createDataFrame(list(enumerate(values)), "id long, fingerprint long"), max_group=10)
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    label = list(range(len(values)))
    for _ in label:
        label = [min(label[j] for j, b in enumerate(values) if (a ^ b).bit_count() <= 4) for a in values]
    assert [got.get(i, i) for i in range(len(values))] == label


def test_packing_round_trip(spark, texts, tmp_path_factory):
    import os

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [*texts, "It's 12,345 <|endoftext|>  中文 \U0001f600\t\n x"]
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    rows = packing.pack_documents(documents(spark, texts), folder).collect()
    for r in rows:
        piece = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert (len(piece), zlib.crc32(np.array(piece, "<u4").tobytes())) == (r["length"], r["ids_crc32"])
        assert r["length"] == 1024 or r["piece"] == 0
    assert sum(r["length"] for r in rows) == sum(map(len, ids))
    assert len({(r["doc_id"], r["start"]) for r in rows}) == len(rows)
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert ends[r["sequence_id"]] == r["offset"]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 1024
    assert packing.pack_documents(documents(spark, []), folder).count() == 0


def test_packing_plans_use_few_sequences():
    rng = random.Random(2)
    for _ in range(40):
        sizes = [rng.randint(1, 20) for _ in range(rng.randint(1, 9))]
        plan = packing.plan_sequences(Counter(sizes), 20)
        assert Counter(s for lengths, n in plan for s in lengths * n) == Counter(sizes)
        assert all(sum(lengths) <= 20 for lengths, _ in plan)
        used = sum(n for _, n in plan)

        def fits(left, rooms):
            return not left or any(r >= left[0] and fits(left[1:], [*rooms[:i], r - left[0], *rooms[i + 1 :]]) for i, r in enumerate(rooms) if r not in rooms[:i])

        assert used <= 1 or not fits(sorted(sizes, reverse=True), [20] * (used - 2))


def test_licence_places(spark):
    texts = [None, "", "Under the MIT License, and under the MIT license", "apache-license version 2; CC-BY-NC", "mit der license", "under the mit",
             "Permission is hereby granted, free of charge, to any one obtaining a copy", "under the KMIT license " * 2]
    got = licenses.scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [sorted(r["places"]) for r in got] == [[], [], [0, 5], [0, 4], [], [], [], []]
    assert [r["phrase_labels"] for r in got] == [[], [], ["mit"], ["apache-2", "cc-by-nc"], [], [], [], []]
    assert [r["labels"] for r in got][6] == ["mit"]
    assert [r["n_words"] for r in got][:4] == [0, 0, 9, 7]
    assert all(0 <= r["score"] <= 1 for r in got)
    assert licenses.scan_licenses(documents(spark, [])).count() == 0


def test_recurring_lines_go_and_copies_stay(spark):
    notice = "Posted by {} on 2024-01-{:02d} in News"
    names = ["Anna", "Ben", "Cleo", "Dan", "Eve", "Finn", "Gus"]
    pages = [f"{prose(i, 30)}\n{notice.format(n, i + 1)}\n{prose(i + 50, 30)}" for i, n in enumerate(names)]
    texts = [*pages, *[prose(500, 40)] * 8, None, "", "one\n\ntwo"]
    frame = documents(spark, texts)
    got = lines.drop_recurring_lines(frame)
    assert got.columns == frame.columns
    rows = {r["doc_id"]: r for r in got.collect()}
    assert rows[0]["text"] == pages[0]
    for i in range(1, len(pages)):
        assert rows[i]["text"] == f"{prose(i, 30)}\n{prose(i + 50, 30)}"
        assert rows[i]["n_chars"] == len(rows[i]["text"])
    assert [rows[i]["text"] for i in range(len(pages), len(texts))] == texts[len(pages) :]


def test_benchmark_copies(spark):
    items = [prose(i + 1000, 40) for i in range(20)]
    edited = items[1].split()
    edited[5] = "other"
    del edited[20]
    texts = [prose(1, 200), f"{prose(2, 50)} {items[0].upper()}. {prose(3, 50)}", " ".join(edited), None, "", items[3], prose(4, 5000) + " " + items[4]]
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (51, "a b"), (None, items[5])], "item_id long, text string")
    frame = documents(spark, texts)
    got = contamination.benchmark_copies(frame, benchmark, block_bytes=1500).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in got) == [(1, 0), (2, 1), (5, 3), (6, 4)]
    left = contamination.drop_contaminated(frame, benchmark)
    assert left.columns == frame.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [0, 3, 4]


def test_benchmark_copies_with_many_edits(spark):
    """The copies are corrupted on purpose: every fifth or sixth word is replaced."""
    items = [prose(i + 2000, 36) for i in range(4)]

    def edited(item, every):
        return " ".join("edit" if k % every == every - 1 else w for k, w in enumerate(item.split()))

    texts = [edited(items[0], 6), items[1], edited(items[1], 6), f"{prose(5, 90)} {edited(items[2], 5)} {prose(6, 90)}", prose(7, 300)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = contamination.benchmark_copies(documents(spark, texts), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in got) == [(0, 0), (1, 1), (2, 1), (3, 2)]


def test_alignment_is_smith_waterman():
    rng = np.random.default_rng(0)
    for _ in range(30):
        a, b = rng.integers(1, 5, 12), rng.integers(1, 5, 7)
        table = np.zeros((len(a) + 1, len(b) + 1))
        for i in range(1, len(a) + 1):
            for j in range(1, len(b) + 1):
                table[i, j] = max(0, table[i - 1, j - 1] + (2 if a[i - 1] == b[j - 1] else -1), table[i - 1, j] - 1, table[i, j - 1] - 1)
        assert contamination.align(a[None], b)[0] == table.max() / 14


def _labelled(spark, n=400):
    """Made-up documents: every third is rude, every fourth is shouted junk."""
    rows = [" ".join([prose(i, 40), *["nitwit"] * (i % 3 == 0)]) if i % 4 else "BUY!!! $$$ " * 30 for i in range(n)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0), int(i % 3 == 0 and i % 4 > 0)) for i in range(n)] + [(9999, None, None)], "doc_id long, quality int, toxic int")
    return documents(spark, [*rows, None, ""]), labels


def test_classifiers_on_held_out_documents(spark):
    frame, labels = _labelled(spark)
    truth = {r["doc_id"]: r for r in labels.collect()}
    held = lambda i: zlib.crc32(str(i).encode()) % 5 == 0
    toxic = toxicity.score_toxicity(frame, toxicity.fit_toxicity(frame, labels)).collect()
    model = quality.fit_quality(frame, labels)
    good = quality.score_quality(frame, model).collect()
    for rows, name in ((toxic, "toxic"), (good, "quality")):
        assert len(rows) == 402
        assert all(0 <= r["score"] <= 1 for r in rows)
        checked = [(r["score"] >= 0.5) == truth[r["doc_id"]][name] for r in rows if held(r["doc_id"]) and r["doc_id"] < 400]
        assert np.mean(checked) > 0.95
    left = quality.drop_poor_documents(frame, model)
    assert left.columns == frame.columns
    assert {r["doc_id"] % 4 for r in left.where("doc_id < 400").collect()} == {1, 2, 3}


def test_classifiers_without_labels(spark):
    frame, labels = documents(spark, ["a b", None]), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r["score"] for r in toxicity.score_toxicity(frame, toxicity.fit_toxicity(frame, labels)).collect()] == [0.5, 0.5]
    assert [r["score"] for r in quality.score_quality(frame, quality.fit_quality(frame, labels)).collect()] == [0.5, 0.5]


def test_checksum_of_kept_words_is_plain_sha256(spark):
    row = passages.without_repeats(documents(spark, ["a  b\nc"])).first()
    assert hashlib.sha256(bytes(row["kept"])).hexdigest() == hashlib.sha256(b"a b c").hexdigest()
