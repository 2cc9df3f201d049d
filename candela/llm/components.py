"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from candela.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id for every linked node.

    ``links`` holds (a, b) pairs of long ids in any order; repeated pairs and
    self-links are harmless, pairs with a null are ignored, and an empty table
    gives an empty result. Returns (node, component). Alternates large-star and
    small-star steps: each points neighbours at the smallest known id, until every
    component is a star around its smallest id. A step is an aggregate and a join on
    one key, whose hot groups Spark pre-combines and splits.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, seen = stored(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(
                edges.select("b", "b").distinct())
        seen = state
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.union(edges.join(lowest, "a").select("a", F.col("low").alias("b"))).where("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        edges = stored(small.union(lowest).distinct(), "links")


def spanning_links(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """At most n links that connect what the links a-b connect among nodes 0..n-1."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
        while (label[label] != label).any():
            label = label[label]
        if (label == before).all():
            break
    members = np.flatnonzero(label != np.arange(n))
    return members, label[members]
