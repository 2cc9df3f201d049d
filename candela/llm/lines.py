"""Boilerplate lines, found as recurring log templates.

A fixed-depth tree sorts lines as a log parser does: by their number of words, by their leading
words, then by the remaining constant words. Variable fields, such as numbers, dates, addresses and names, are
generalised. A template that recurs across documents is boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from candela.llm.tables import run_starts
from candela.llm.words import WordTable, hash_runs, mix, word_tables

LEADING_WORDS = 2
CONSTANT_WORDS = 2
LETTERS = bytes([*range(65, 91), *range(97, 123), *range(128, 256)])


def _marked(table: WordTable, members: bytes) -> np.ndarray:
    """Whether each word contains one of the given bytes."""
    chosen = np.zeros(256, bool)
    chosen[list(members)] = True
    sums = np.concatenate(([0], np.cumsum(chosen[table.data], dtype=np.int32)))
    return sums[table.ends] > sums[table.starts]


def _line_of_word(table: WordTable) -> np.ndarray:
    breaks = np.concatenate(([0], np.cumsum(table.data == 10)))
    return breaks[table.starts] - breaks[table.offsets[table.document_of_word()]]


def page_hashes(table: WordTable) -> np.ndarray:
    """A hash of each document's words and of the lines they stand in."""
    return hash_runs(mix(table.hashes + _line_of_word(table).astype(np.uint64)), table.first[:-1], table.first[1:])


def line_templates(table: WordTable, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, line number, template) of each line with at least ``min_words`` words.

    Words with a digit or an @ are variable fields. So are capitalised words after the leading words, unless
    that would leave less than half of the line constant. A line with fewer than CONSTANT_WORDS constant words that have letters,
    such as a row of a number table, has no fields: it shares a template only with lines of the same words.
    """
    owner, line = table.document_of_word(), _line_of_word(table)
    heads = run_starts(owner, line)
    ends = np.append(heads, len(line))[1:]
    sizes = ends - heads
    if not len(heads):
        return heads, heads, heads.astype(np.uint64)
    place = np.arange(len(line)) - np.repeat(heads, sizes)
    fields = _marked(table, b"0123456789@")
    capital = (table.data[table.starts] >= 65) & (table.data[table.starts] <= 90) & (place >= LEADING_WORDS)
    named = np.add.reduceat((fields | capital).astype(np.int64), heads) * 2 <= sizes
    fields |= capital & np.repeat(named, sizes)
    constant = np.add.reduceat((~fields & _marked(table, LETTERS)).astype(np.int64), heads)
    fields &= np.repeat(constant >= CONSTANT_WORDS, sizes)
    words = np.where(fields, np.uint64(0), table.hashes)
    leading = hash_runs(words, heads, np.minimum(heads + LEADING_WORDS, ends))
    rest = hash_runs(words, np.minimum(heads + LEADING_WORDS, ends), ends)
    template = mix(mix(leading + sizes.astype(np.uint64)) + rest)
    keep = sizes >= min_words
    return owner[heads][keep], line[heads][keep], template[keep]


def recurring_lines(documents: DataFrame, min_documents: int = 5, min_words: int = 3) -> DataFrame:
    """(doc_id, lines): numbers, from 0, of the lines to drop in each document that has any.

    Documents with the same words in the same lines are copies of one page. A line goes if its template occurs on at least
    ``min_documents`` different pages and this is not the page of the smallest doc_id that has it, which keeps it. So boilerplate goes
    however much of a document it makes up, also from copies, while text that recurs only because whole pages were copied
    stays, for near-duplicate removal to judge. Lines of fewer than ``min_words`` words stay. Null and empty texts
    and rows with a null doc_id have no such lines.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for low, table in word_tables(batch["text"]):
                owner, line, template = line_templates(table, min_words)
                page = page_hashes(table)[owner]
                first = np.zeros(len(owner), bool)
                first[np.unique(mix(template + owner.astype(np.uint64)), return_index=True)[1]] = True
                yield pa.record_batch({"doc_id": ids[low + owner], "line": line.astype(np.int32), "template": template.view(np.int64), "page": page.view(np.int64), "first": pa.array(first)})

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).dropna()
    lines = texts.mapInArrow(parse, "doc_id long, line int, template long, page long, first boolean")
    common = (lines.where("first").groupBy("template").agg(F.count_distinct("page").alias("n"), F.min(F.struct("doc_id", "page"))["page"].alias("_keeps"))
              .where(F.col("n") >= min_documents).select("template", "_keeps"))
    dropped = lines.select("doc_id", "line", "template", "page").join(common, "template").where("page != _keeps")
    return dropped.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))


def drop_recurring_lines(documents: DataFrame, **options: float) -> DataFrame:
    """Documents without their recurring lines (see recurring_lines), with the columns they had.

    Other lines keep their text and order. A column n_chars is set to the new length.
    """
    found = recurring_lines(documents, **options).select(F.col("doc_id").alias("id"), F.col("lines").alias("dropped"))
    rows = documents.select(F.col("doc_id").alias("id"), F.struct(*documents.columns).alias("row"))

    def without_dropped(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped")
        return F.array_join(F.transform(kept, lambda i: lines[i]), "\n")

    # The one-element array holds the split lines, so they are split once per text.
    kept = F.transform(F.array(F.split("row.text", "\n")), without_dropped)[0]
    joined = rows.join(found.hint("shuffle_hash"), "id", "left").withColumn("kept", F.when(F.col("dropped").isNotNull(), kept))
    changed = {"text": F.coalesce("kept", "row.text"), "n_chars": F.when(F.col("kept").isNull(), F.col("row")["n_chars"]).otherwise(F.length("kept").cast("long"))
               if "n_chars" in documents.columns else None}
    return joined.select(*[changed[c].alias(c) if c in changed else F.col("row")[c].alias(c) for c in documents.columns])
