"""Licence notices in files, found through a positional index of rare licence words.

Every template's words and their positions are indexed. A file is looked up by the licence words in it
that are rarest in the corpus. Where several of them stand at the same distances as in a
template, the template is placed there, and the places where its mandatory key
phrase really stands are kept. All of it is built-in array functions on each row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

#: Characters that separate words once A-Z are lower case: all ASCII but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Template:
    """A notice and the part of it that must stand word for word. An exact template is only its phrase."""

    label: str
    notice: str
    phrase: str

    @property
    def words(self) -> list[str]:
        return self.notice.split()

    @property
    def phrase_words(self) -> list[str]:
        return self.phrase.split()

    @property
    def phrase_at(self) -> int:
        n = len(self.phrase_words)
        return next(i for i in range(len(self.words)) if self.words[i : i + n] == self.phrase_words)


#: Short phrases that name a licence by themselves.
PHRASES = [
    Template("mit", "under the mit license", "under the mit license"),
    Template("apache-2", "apache license version 2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc", "cc by nc"),
]
#: What the file headers of the GPL family say before and after the licence's name.
_FREE = "is free software you can redistribute it and or modify it under the terms of the"
_PUBLISHED = "as published by the free software foundation either version 3 of the license or at your option any later version"
#: Longer notices, recognised also when some of their words differ.
NOTICES = [
    Template("gpl", "this work is licensed under the gnu general public license version", "gnu general public license"),
    Template("gpl", f"this program {_FREE} gnu general public license {_PUBLISHED}", "gnu general public license"),
    Template("gpl", f"this program {_FREE} gnu general public license version 2 as published by the free software foundation", "gnu general public license"),
    Template("lgpl", f"this library {_FREE} gnu lesser general public license {_PUBLISHED}", "gnu lesser general public license"),
    Template("lgpl", f"this library {_FREE} gnu library general public license {_PUBLISHED}", "gnu library general public license"),
    Template("agpl", f"this program {_FREE} gnu affero general public license {_PUBLISHED}", "gnu affero general public license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy", "hereby granted free of charge"),
    Template("apache-2", "licensed under the apache license version 2 0 you may not use this file except in compliance with the license", "use this file except in compliance"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
]


def text_words(text: str) -> Column:
    """The words of a text column in order; null text has none."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS), "")


def word_rarity(documents: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency of each word of the fixed ``vocabulary`` over all documents."""
    found = documents.select(F.explode(F.array_intersect(text_words("text"), F.array(*map(F.lit, vocabulary)))).alias("word"))
    counts = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}
    total = max(counts.values(), default=0)
    return {word: math.log((total + 1) / (counts.get(word, 0) + 1)) + 1 for word in vocabulary}


def _places(template: Template, rarity: dict[str, float], votes: int) -> Column:
    """Word positions where the template's phrase stands, found from its ``votes`` rarest words.

    Each rare word met in the file votes for the start that its position in the template implies.
    """
    words = template.phrase_words
    rare = sorted(range(len(words)), key=lambda i: (-rarity[words[i]], i))[:votes]

    def starts(i: int) -> Column:
        return F.transform(F.filter("hits", lambda h: h["word"] == words[i]), lambda h: h["at"] - i)

    agreed = starts(rare[0])
    for other in map(starts, rare[1:]):
        agreed = F.array_intersect(agreed, other)
    return F.filter(agreed, lambda s: (s >= 0) & (F.slice("words", F.greatest(s, F.lit(0)) + 1, len(words)) == F.array(*map(F.lit, words))))


def _coverage(template: Template, rarity: dict[str, float], places: Column) -> Column:
    """Largest share of the template's words, weighted by rarity, that stand at their positions around a place of its phrase."""
    total = sum(rarity[w] for w in template.words)
    at = template.phrase_at

    def share(place: Column) -> Column:
        matched = [F.when(F.get("words", place + (i - at)) == w, rarity[w]).otherwise(0.0) for i, w in enumerate(template.words)]
        return sum(matched[1:], matched[0]) / total

    return F.coalesce(F.array_max(F.transform(places, share)), F.lit(0.0))


def scan_licenses(documents: DataFrame, phrases: list[Template] = PHRASES, notices: list[Template] = NOTICES, min_share: float = 0.6, votes: int = 2) -> DataFrame:
    """Licence labels of each file, one row per input row.

    Returns doc_id, n_words, places (word positions, from 0, of every exact phrase), phrase_labels, labels and score. phrase_labels
    are the labels of exact phrases, labels adds those of notices of which at least ``min_share`` stands in place; both
    are sorted lists without repeats. score is 1 with an exact phrase, else the best notice's share. Null and empty texts have no words, labels or score.
    """
    vocabulary = sorted({w for t in [*phrases, *notices] for w in t.words})
    rarity = word_rarity(documents, vocabulary)
    indexed = sorted({w for t in [*phrases, *notices] for w in sorted(t.phrase_words, key=lambda w: -rarity[w])[:votes]})
    words = documents.select("doc_id", text_words("text").alias("words"))
    numbered = F.transform("words", lambda w, i: F.when(w.isin(indexed), F.struct(w.alias("word"), i.alias("at"))))
    hits = words.withColumn("hits", F.filter(numbered, lambda h: h.isNotNull()))
    placed = hits.select("doc_id", "words", F.array(*[_places(t, rarity, votes) for t in phrases]).alias("exact"), F.array(*[_places(t, rarity, votes) for t in notices]).alias("near"))
    shares = placed.select("doc_id", F.size("words").alias("n_words"), "exact", F.array(*[_coverage(t, rarity, F.col("near")[i]) for i, t in enumerate(notices)]).alias("shares"))
    exact = F.array_compact(F.array(*[F.when(F.size(F.col("exact")[i]) > 0, t.label) for i, t in enumerate(phrases)]))
    near = F.array_compact(F.array(*[F.when(F.col("shares")[i] >= min_share, t.label) for i, t in enumerate(notices)]))
    return shares.select(
        "doc_id", F.col("n_words").cast("long"), F.flatten("exact").alias("places"), F.array_sort(F.array_distinct(exact)).alias("phrase_labels"),
        F.array_sort(F.array_union(exact, near)).alias("labels"), F.when(F.size(F.flatten("exact")) > 0, 1.0).otherwise(F.array_max("shares")).alias("score"))
