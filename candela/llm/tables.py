"""Shared steps of the corpus operators: stored intermediates, label folds, hot-group splitting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from candela.sinks.storage import new_run_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once below the cluster's shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, whichever
    executors have been lost since.
    """
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id) -> F.Column:
    """True for the fifth of the documents that classifiers never learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` labelled documents outside the held-out fold, as (doc_id, text, label).

    The sample is drawn by a hash of doc_id, so it is the same in every run, and it is
    small enough to broadcast: max_rows bounds it. Of
    repeated label rows the largest label counts; rows without text or label are left out.
    """
    marks = (labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
             .where(~held_out("doc_id")).groupBy("doc_id").agg(F.max("label").alias("label")))
    share = min(1.0, max_rows / max(1, marks.count()))
    chosen = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    return documents.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id")


def split_hot_groups(df: DataFrame, keys: list[str], row_id: str, max_rows: int) -> DataFrame:
    """Prepare an all-pairs comparison inside groups so that no task gets a whole hot group.

    A group of up to ``max_rows`` rows stays one unit, (part_a, part_b) = (0, 0).
    A larger one is dealt into n parts by a hash of ``row_id``, and each pair of
    parts becomes a unit: every two rows of the group still meet, in exactly one
    unit if they are in different parts. Adds the columns part, part_a, part_b.
    """
    hot = (df.groupBy(*keys).count().where(F.col("count") > max_rows)
           .select(*keys, F.ceil(F.col("count") / max_rows).cast("int").alias("_n")))
    n = F.coalesce("_n", F.lit(1))
    return (df.join(hot, keys, "left")
            .withColumn("part", F.pmod(F.xxhash64(row_id), n).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), n - 1)))
            .withColumn("part_a", F.least("part", "_other")).withColumn("part_b", F.greatest("part", "_other"))
            .drop("_n", "_other"))


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Start of each run in which all keys are equal."""
    if not len(keys[0]):
        return np.empty(0, np.int64)
    return np.flatnonzero(np.concatenate(([True], np.any([k[1:] != k[:-1] for k in keys], axis=0))))


def key_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key, from batches sorted by an integer key; holds one group at a time."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = batch[key].to_numpy()
        heads = run_starts(keys)
        for low, high in zip(heads, [*heads[1:], len(keys)], strict=True):
            if held and keys[low] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(low, high - low))
            last = keys[low]
    if held:
        yield pa.Table.from_batches(held)
