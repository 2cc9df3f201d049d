"""The whole pipeline, and packing of texts with very long runs of white space. All texts are made up for the tests."""

from __future__ import annotations

import os
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from candela.llm.packing import pack_documents
from candela.sinks.storage import new_run_folder


def test_a_million_spaces_tabs_and_newlines_are_packed(spark):
    texts = [f"before{c * 1_000_000}after" for c in " \t\n"]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id", "piece").collect()
    for doc, text in enumerate(texts):
        ids = np.array([*library.encode(text).ids, 2], "<u4")
        mine = [r for r in rows if r.doc_id == doc]
        assert sum(r.length for r in mine) == len(ids) and all(r.length <= 1024 for r in mine)
        assert [r.ids_crc32 for r in mine] == [zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in mine]


def test_every_stage_keeps_what_the_next_one_needs(spark, sf0001):
    folder = new_run_folder(spark, "corpus-test")
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    item = "the lighthouse keeper counted seven grey boats before the storm reached the outer harbour wall"
    odd = [(9_000_001, None), (9_000_002, ""), (9_000_003, f"A quiet evening began. {item}. Nobody spoke of it again.")]
    odd = spark.createDataFrame(odd, "doc_id long, text string")
    documents.unionByName(odd, allowMissingColumns=True).withColumn("_id", F.lit(1)).write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{sf0001}/labels.parquet").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert 0 < len(kept) < documents.count() + 3 and 9_000_003 not in kept
    full = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert full.where("n > 1024 or n <> end").count() == 0


def test_empty_tables_give_no_sequences(spark):
    folder = new_run_folder(spark, "corpus-test")
    for name, schema in (("documents", "doc_id long, text string"), ("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
