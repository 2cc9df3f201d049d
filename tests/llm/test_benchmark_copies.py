"""Copies of benchmark items against an alignment of every text with every item; all texts are made up and corrupted on purpose."""

from __future__ import annotations

import random
import re
import time

import pytest

from candela.llm.contamination import benchmark_copies


def score(text, item):
    """Smith-Waterman local score, cell by cell."""
    above, best = [0] * (len(text) + 1), 0
    for word in item:
        row = [0]
        for j, other in enumerate(text):
            row.append(max(0, above[j] + (2 if word == other else -1), above[j + 1] - 1, row[j] - 1))
        above, best = row, max(best, *row)
    return best


def brute_force(texts, items):
    found = {}
    for i, item in enumerate(items):
        item = re.findall(r"\w+", (item or "").lower())
        for d, text in enumerate(texts):
            text = re.findall(r"\w+", (text or "").lower())
            if len(item) > 2 and text:
                best = score(text, item)
                if best >= max(len(item), 2 * min(len(item), 3)):
                    found[d, i] = best / (2 * len(item))
            elif item and text == item:
                found[d, i] = 1.0
    return found


def edited(rng, words, share):
    out = []
    for word in words:
        kind = rng.random() / share
        if kind < 0.4:
            out.append(f"new{rng.randrange(50)}")
        elif kind < 0.7:
            out += [word, f"more{rng.randrange(50)}"]
        elif kind >= 1:
            out.append(word)
    return out


def copies(spark, texts, items):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = benchmark_copies(frame, benchmark, block_bytes=2000).collect()
    assert len({(r.doc_id, r.item_id) for r in rows}) == len(rows)
    return {(r.doc_id, r.item_id): r.score for r in rows}


@pytest.mark.parametrize("vocabulary", [25, 4000])
def test_equals_the_alignment_of_every_text_with_every_item(spark, vocabulary):
    rng = random.Random(vocabulary)

    def words(n):
        return [f"w{int(vocabulary * rng.random() ** 2)}" for _ in range(n)]

    items = [words(n) for n in [1, 2, 3, 3, 4, 5, 6, 7, 8, 9, 10, 12, 15, 20, 33, 40] * 2]
    texts = [words(rng.randrange(1, 60)) + edited(rng, rng.choice(items), rng.choice([0.01, 0.2, 0.4, 0.6])) + words(rng.randrange(40)) for _ in range(150)]
    texts += [*items[:6], [], *[edited(rng, i, 0.5) for i in items]]
    texts, items = [" ".join(t) for t in texts], [" ".join(i) for i in items]
    got, want = copies(spark, [*texts, None], [*items, None, ""]), brute_force(texts, items)
    assert len(want) > 100
    assert got == pytest.approx(want)


def test_copies_without_three_words_in_a_row(spark):
    item = [f"w{i}" for i in range(32)]
    third = " ".join("x" if i % 3 == 2 else w for i, w in enumerate(item))
    between = " ".join(f"{w} x" for w in item)
    assert copies(spark, [third, between, "a b x d e x g h"], [" ".join(item), "a b c d e f g h"]) == {(0, 0): 34 / 64, (1, 0): 33 / 64, (2, 1): 0.625}


@pytest.mark.parametrize("own_words", [3, 12])
def test_many_items_with_a_common_opening(spark, own_words):
    items = ["which of the following is " + " ".join(f"t{i}x{k}" for k in range(own_words)) for i in range(4000)]
    text = ". ".join("Which of the following is " + " ".join(f"s{i}x{k}" for k in range(own_words)) for i in range(4000))
    frame = spark.createDataFrame([(0, text), (1, items[7])], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    start = time.perf_counter()
    rows = benchmark_copies(frame, benchmark).where("score > 0.9 or doc_id = 0").collect()
    print(f"{own_words} own words: {time.perf_counter() - start:.1f} s")
    assert time.perf_counter() - start < 60
    assert len(rows) == (4001 if own_words == 3 else 1)  # five of eight words are above the limit, five of seventeen are not
