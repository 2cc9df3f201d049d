"""Ranked search against scoring every document, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from candela.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(UPPER))


def by_scoring_all(documents, items, k):
    counts = [(d, Counter(terms(t))) for d, t in documents]
    n, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for doc, count in counts:
            scale = 50 + 50 * count.total() * n // max(1, length)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (1_000_000_000 * count[t] // (1000 * count[t] + 20 * scale))
                        for t in set(terms(text)) if count[t])
            if score:
                scored.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return out


def found(spark, documents, items, k):
    return [tuple(r) for r in search.search_documents(
        spark.createDataFrame(documents, "doc_id long, text string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"), k).orderBy("item_id", "rank").collect()]


@pytest.mark.parametrize("postings", [60, 1 << 20])
def test_equals_scoring_every_document(spark, monkeypatch, postings):
    monkeypatch.setattr(search, "SEGMENT_POSTINGS", postings)
    monkeypatch.setattr(search, "SMALL", 3)
    monkeypatch.setattr(search, "WIDTH", 2)
    pick = random.Random(8)
    words = [f"{a}{b}" for a in ("Ka", "lo", "Été", "7", "mi") for b in ("", "r", "st", "9", "漢")]
    text = lambda size: " ".join(pick.choice(words[: pick.randint(1, 25)]) for _ in range(size))
    documents = [(d, text(pick.choice([0, 1, 5, 40]))) for d in range(400)]
    documents += [(1000 + d, documents[7][1] + " lost") for d in range(90)] + [(2000, None), (2001, "...")]
    items = [(i, text(pick.randint(1, 12))) for i in range(12)] + [(50, "lost"), (51, "nowhere"), (52, "")]
    assert found(spark, documents, items, 20) == by_scoring_all(documents, items, 20)


def test_nulls_repeated_rows_and_empty_tables(spark):
    documents = [(1, "red fox"), (1, "red fox"), (None, "red"), (2, "blue hen")]
    hits = found(spark, documents, [(5, "red"), (5, "hen red"), (None, "red"), (6, None)], 5)
    assert [(item, rank, doc) for item, rank, doc, _ in hits] == [(5, 1, 2), (5, 2, 1), (5, 3, 1)]
    assert found(spark, [], [(5, "red")], 5) == [] == found(spark, documents, [], 5)
