"""Corpus jobs over a folder of tables, each taking (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from candela.llm.contamination import benchmark_copies
from candela.llm.embeddings import embedding_groups
from candela.llm.licenses import scan_licenses
from candela.llm.lines import drop_recurring_lines
from candela.llm.packing import pack_documents
from candela.llm.passages import without_repeats
from candela.llm.quality import fit_quality, score_quality
from candela.llm.search import search_documents
from candela.llm.simhash import simhash_groups
from candela.llm.tables import held_out
from candela.llm.tokens import decode_texts, encode_texts, read_vocabulary
from candela.llm.toxicity import fit_toxicity, score_toxicity
from candela.llm.warc import read_archives, write_archives
from candela.sinks.storage import new_run_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _predicted(scores: DataFrame, cut: float) -> DataFrame:
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= cut).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model learnt from labelled documents outside the held-out fold."""
    documents = _table(spark, data_dir, "documents")
    return _predicted(score_toxicity(documents, fit_toxicity(documents, _table(spark, data_dir, "labels"))), 0.5)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of at least 0.95."""
    return embedding_groups(_table(spark, data_dir, "embeddings"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in training sequences of 1,024 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, copied or edited."""
    return benchmark_copies(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most 4 bits."""
    return simhash_groups(_table(spark, data_dir, "documents"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document: how many, where and of which licences."""
    places = F.col("places")
    return scan_licenses(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"), F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records, then list the records that the archives hold."""
    path = new_run_folder(spark, "warc")
    write_archives(_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return drop_recurring_lines(_table(spark, data_dir, "documents")).select("doc_id", "text", "n_chars")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model learnt from labelled documents outside the held-out fold."""
    documents = _table(spark, data_dir, "documents")
    return _predicted(score_quality(documents, fit_quality(documents, _table(spark, data_dir, "labels"))), 0.3)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 13 or more words that an earlier document has."""
    return without_repeats(_table(spark, data_dir, "documents")).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text that they decode to, as counts and checksums."""
    vocabulary = read_vocabulary()
    decoded = decode_texts(encode_texts(_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary).drop("text"), vocabulary)
    return decoded.select("doc_id", F.expr("cast(octet_length(ids) / 4 as long)").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that best match the words of each benchmark item."""
    return search_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
